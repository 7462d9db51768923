"""The scam registry: explicit nested schemas for its table and JSON forms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# One row per reported scam, as stored in the registry table.
REGISTRY_SCHEMA = T.StructType([
    T.StructField("scam_id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("coin", T.StringType()),
    T.StructField("category", T.StringType()),
    T.StructField("subcategory", T.StringType()),
    T.StructField("addresses", T.ArrayType(T.StringType())),
    T.StructField("status", T.StringType()),
    T.StructField("description", T.StringType()),
])

# The registry as one JSON document mapping scam id to its entry.  A map type
# keeps every id as data; inference would make a column of each id.
REGISTRY_JSON_SCHEMA = T.StructType([
    T.StructField("result", T.MapType(T.StringType(), T.StructType([
        T.StructField("id", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("coin", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("subcategory", T.StringType()),
        T.StructField("addresses", T.ArrayType(T.StringType())),
        T.StructField("status", T.StringType()),
        T.StructField("description", T.StringType()),
    ]))),
])


def read_registry_table(spark: SparkSession, path: str) -> DataFrame:
    """The registry stored as a table, read with its explicit schema."""
    return spark.read.schema(REGISTRY_SCHEMA).parquet(path)


def read_registry_json(spark: SparkSession, path: str) -> DataFrame:
    """A JSON registry document (``{"result": {id: {...}}}``) as one row per scam.

    The scam id is the map key; it becomes ``scam_id`` when it is an integer.
    """
    doc = spark.read.schema(REGISTRY_JSON_SCHEMA).option("multiLine", "true").json(path)
    entries = doc.select(F.explode("result").alias("key", "entry"))
    return entries.select(
        F.col("key").try_cast("bigint").alias("scam_id"),
        *[F.col(f"entry.{c}").alias(c) for c in
          ("name", "url", "coin", "category", "subcategory", "addresses", "status", "description")],
    )
