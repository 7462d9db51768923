"""Daily figures by the calendar of a chosen time zone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import fields as fx
from ledgerlens.functions import periods, rules
from ledgerlens.operators.scams import scam_transfers


def local_day_report(tx_lines: DataFrame, registry: DataFrame, tz: str) -> DataFrame:
    """Transactions, mean gas, mean gas price and scam value per calendar day of ``tz``.

    Scam value counts once per listing of its recipient.  Both parts are summed per
    day before they meet, and a day that only one of them has is kept.
    """
    gas = rules.gas_rows(tx_lines).groupBy(periods.local_day(F.col("epoch"), tz).alias("day")).agg(
        F.count(F.lit(1)).alias("n"), F.try_sum(F.col("gas").cast(fx.WEI)).alias("gas"),
        F.try_sum(F.col("gas_price_wei").cast(fx.WEI)).alias("price"))
    taken = scam_transfers(tx_lines, registry).groupBy(
        F.to_date(F.from_utc_timestamp("block_time", tz)).alias("day")).agg(F.try_sum("value_wei").alias("scam_wei"))
    days = gas.unionByName(taken, allowMissingColumns=True).groupBy("day").agg(
        F.max("n").alias("n"), F.max("gas").alias("gas"), F.max("price").alias("price"), F.max("scam_wei").alias("scam_wei"))
    return days.select(
        "day", F.date_format("day", periods.LABEL_FORMATS["short_day"]).alias("day_label"),
        F.date_format("day", periods.LABEL_FORMATS["short_month"]).alias("month_label"),
        F.coalesce("n", F.lit(0)).alias("tx_count"), (F.col("gas").cast("double") / F.col("n")).alias("mean_gas"),
        (F.col("price").cast("double") / F.col("n")).alias("mean_gas_price_wei"),
        F.coalesce("scam_wei", F.lit(0).cast(fx.WEI)).alias("scam_wei"))
