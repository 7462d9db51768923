"""Projections and casts shared by the jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from ledgerlens.functions import fields as fx


def project_fields(lines: DataFrame, columns: Mapping[str, int]) -> DataFrame:
    """Pick comma-separated fields of ``raw_line`` by position, named as given."""
    f = fx.split_fields("raw_line")
    split = lines.select(f.alias("_f"))
    return split.select(*[fx.field("_f", i).alias(name) for name, i in columns.items()])


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast the named columns; cells that do not convert become NULL."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def positive_transfers(tx: DataFrame) -> DataFrame:
    """Typed transfers whose value is above zero."""
    return tx.where(F.col("value_wei") > 0)


def preview(df: DataFrame, order: Sequence[Column | str], n: int = 20) -> DataFrame:
    """The first n rows of a table in a stated order (a top-n, not a sample)."""
    return df.orderBy(*order).limit(n)


def numeric_cells(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(item, measure, value): one row per row and numeric column of a result, for comparing results.

    ``item`` joins the key values with '/'; ``value`` is the number as a double, NULL kept.
    """
    measures = [f.name for f in df.schema if isinstance(f.dataType, NumericType) and f.name not in keys]
    text = [F.col(k).cast("string") for k in keys]
    item = text[0] if len(keys) == 1 else F.concat_ws("/", *text)
    return df.select(item.alias("item"), *[F.col(c).cast("double").alias(c) for c in measures]).unpivot(
        ["item"], measures, "measure", "value")
