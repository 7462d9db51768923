"""Daily price quotes: typing the downloaded text cells."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions import fields as fx

PRICE_QUOTE_SCHEMA = ("quote_date string, unix_ts string, open string, high string, "
                      "low string, volume string, price string")
PRICE_COLUMNS = ("open", "high", "low", "volume", "price")


def parse_quote_day(text) -> F.Column:
    """A ``dd/MM/yyyy`` day, NULL when the text is not one."""
    return F.try_to_date(text, "dd/MM/yyyy")


def quote_columns() -> list[F.Column]:
    """Typed columns of a raw quote row: day, unix_ts and the five prices."""
    return [parse_quote_day(F.col("quote_date")).alias("day"),
            fx.as_long(F.col("unix_ts")).alias("unix_ts"),
            *[fx.as_plain_double(F.col(c)).alias(c) for c in PRICE_COLUMNS]]


def type_price_quotes(quotes: DataFrame) -> DataFrame:
    """Typed quotes: day, unix_ts and the five prices as plain numbers.

    Cells that are not plain decimal numbers ('-', NULL, '1,180.25', '3.2K')
    become NULL; no row is dropped.
    """
    return quotes.select(*quote_columns())


def read_daily_csv(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV of daily rows, every cell as text.

    Header names lose surrounding spaces and a byte-order mark; a ``Vol``
    column is called ``volume``; names are lower-cased.  Cells are left as text
    for the caller to type, so a bad cell never drops or shifts a row.
    """
    raw = (spark.read.option("header", "true").option("inferSchema", "false")
           .option("ignoreLeadingWhiteSpace", "true").option("ignoreTrailingWhiteSpace", "true")
           .option("mode", "PERMISSIVE").csv(path))
    renamed = {}
    for name in raw.columns:
        clean = name.replace("\ufeff", "").strip().lower()
        renamed[name] = "volume" if clean == "vol" else clean
    return raw.withColumnsRenamed(renamed)


# Header names of downloaded quote files, mapped onto the quote table's columns.
QUOTE_HEADER_NAMES = {"date": "quote_date", "quote_date": "quote_date", "timestamp": "unix_ts",
                      "unix_ts": "unix_ts", "open": "open", "high": "high", "low": "low",
                      "volume": "volume", "price": "price", "close": "price"}


def read_quote_csv(spark: SparkSession, path: str) -> DataFrame:
    """Quote rows from headed CSV files, as text cells in the quote table's layout.

    Header names are matched without case, spaces or byte-order mark, and
    ``Vol`` is the volume; cells stay text for ``type_price_quotes``.
    """
    raw = read_daily_csv(spark, path)
    named = {c: QUOTE_HEADER_NAMES[c] for c in raw.columns if c in QUOTE_HEADER_NAMES}
    out = raw.select(*[F.col(c).alias(n) for c, n in named.items()])
    for column in ("quote_date", "unix_ts") + PRICE_COLUMNS:
        if column not in out.columns:
            out = out.withColumn(column, F.lit(None).cast("string"))
    return out.select("quote_date", "unix_ts", *PRICE_COLUMNS)
