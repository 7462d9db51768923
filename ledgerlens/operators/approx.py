"""Approximate summaries computed in one bounded-memory pass.

Each of these replaces an exact aggregate whose state grows with the data
(distinct sets, sorted values, per-recipient counters) by a mergeable sketch
that Spark builds per partition and combines after the shuffle.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import fields as fx
from ledgerlens.functions import rules

# Relative standard error of the distinct-count sketch (HyperLogLog++).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
# Frequent-item sketch: counters kept, and candidates reported.
HEAVY_ITEMS_TRACKED = 10_000
HEAVY_CANDIDATES = 500
SKETCH_GROUPS = 256


def approx_daily_distinct_senders(tx_lines: DataFrame) -> DataFrame:
    """Approximate distinct senders (as written, '' included) per UTC day."""
    t = rules.transfers(tx_lines, positive=False, timed=True)
    return t.groupBy("day").agg(
        F.approx_count_distinct("sender", DISTINCT_RSD).cast("bigint").alias("senders_estimate"))


def approx_monthly_distinct_recipients(tx_lines: DataFrame) -> DataFrame:
    """Approximate distinct recipients ('' counting as one value) per UTC month."""
    t = rules.transfers(tx_lines, positive=False, timed=True)
    return t.groupBy(fx.month_of(F.col("day")).alias("month")).agg(
        F.approx_count_distinct("recipient", DISTINCT_RSD).cast("bigint").alias("recipients_estimate"))


def approx_monthly_value_quantiles(tx_lines: DataFrame) -> DataFrame:
    """Approximate median, 90th and 99th percentile of value per month; n exact."""
    rows = rules.activity_rows(tx_lines).select(
        fx.month_of(F.col("day")).alias("month"), F.col("value_wei").cast("double").alias("v"))
    q = F.percentile_approx("v", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = rows.groupBy("month").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("month", "n", F.col("q")[0].alias("p50_wei"), F.col("q")[1].alias("p90_wei"),
                      F.col("q")[2].alias("p99_wei"))


def approx_daily_gas_price_median(tx_lines: DataFrame) -> DataFrame:
    """Approximate median gas price per UTC day (a price of that day); n exact."""
    rows = rules.gas_rows(tx_lines)
    return rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("gas_price_wei", 0.5, QUANTILE_ACCURACY).alias("median_gas_price_wei"))


def approx_heavy_recipients(tx_lines: DataFrame, share: float = 0.01) -> DataFrame:
    """Recipients receiving at least ``share`` of all transfers, in one pass.

    A frequent-items sketch with ``HEAVY_ITEMS_TRACKED`` counters estimates
    each count within about N * 3.5 / 16384 (0.02% of N).  Reporting every
    estimate of at least 95% of the threshold therefore keeps every true
    heavy recipient and nothing below 90% of the threshold.
    """
    t = rules.transfers(tx_lines, positive=False, timed=True)
    # At most 1 / (0.9 * share) recipients can reach the reported level.
    candidates = max(HEAVY_CANDIDATES, math.ceil(1.2 / share))
    if candidates > HEAVY_ITEMS_TRACKED:
        raise ValueError(f"share must be at least {1.2 / HEAVY_ITEMS_TRACKED:.5f}")
    # Sketches of a few tasks each are merged side by side, and those of all groups at the end.
    groups = t.select("recipient", (F.spark_partition_id() % SKETCH_GROUPS).alias("group")).groupBy("group").agg(
        F.count(F.lit(1)).alias("n"), F.expr(f"approx_top_k_accumulate(recipient, {HEAVY_ITEMS_TRACKED})").alias("sketch"))
    summary = groups.agg(F.sum("n").alias("n"), F.expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {HEAVY_ITEMS_TRACKED}), {candidates})").alias("top"))
    items = summary.select("n", F.explode("top").alias("item"))
    return (items.select(F.col("item.item").alias("recipient"),
                         F.col("item.count").cast("bigint").alias("count_estimate"), "n")
            .where(F.col("count_estimate") >= F.lit(0.95 * share) * F.col("n"))
            .select("recipient", "count_estimate"))


SAMPLE_SEED = 42


def sample_lines(lines: DataFrame, fraction: float, seed: int = SAMPLE_SEED) -> DataFrame:
    """Keep each line occurrence independently with probability ``fraction``.

    The draw is a hash of the seed and the line's file path and row position,
    so it repeats exactly for a fixed seed whatever the partitioning, and two
    copies of the same text, or same-named files in different folders, are
    drawn independently.
    """
    position = lines.select("raw_line", F.col("_metadata.file_path").alias("_file"),
                            F.col("_metadata.row_index").alias("_row"))
    h = F.xxhash64(F.lit(seed), F.col("_file"), F.col("_row"))
    uniform = F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(2 ** 53))
    return position.where(uniform < F.lit(fraction)).select("raw_line")


def sampled_monthly_activity(tx_lines: DataFrame, fraction: float = 0.01,
                             seed: int = SAMPLE_SEED) -> DataFrame:
    """Monthly count and mean value estimated from a random sample of lines."""
    kept = rules.activity_rows(sample_lines(tx_lines, fraction, seed))
    grouped = kept.groupBy(fx.month_of(F.col("day")).alias("month")).agg(
        F.count(F.lit(1)).alias("_n"), F.try_sum("value_wei").alias("_sum"))
    return grouped.select(
        "month", F.round(F.col("_n") / F.lit(fraction)).cast("bigint").alias("tx_count_estimate"),
        (F.col("_sum").cast("string").cast("double") / F.col("_n")).alias("mean_value_wei"))


def gas_price_outlier_days(tx_lines: DataFrame, ratio: float = 3.0) -> DataFrame:
    """Days whose mean gas price is at least ``ratio`` times their median.

    The mean is exact; the median comes from the bounded-memory quantile
    sketch (exact for small days).  A high ratio marks a day lifted by a few
    extreme prices rather than by a broad rise in prices.
    """
    rows = rules.gas_rows(tx_lines)
    daily = rows.groupBy("day").agg(
        F.count(F.lit(1)).alias("n"),
        (F.try_sum(F.col("gas_price_wei").cast(fx.WEI)).cast("double") / F.count(F.lit(1))).alias("mean_gas_price_wei"),
        F.percentile_approx("gas_price_wei", 0.5, QUANTILE_ACCURACY).alias("median_gas_price_wei"),
        F.max("gas_price_wei").alias("max_gas_price_wei"))
    with_ratio = daily.withColumn(
        "mean_to_median", F.try_divide(F.col("mean_gas_price_wei"), F.col("median_gas_price_wei").cast("double")))
    return with_ratio.where(F.col("mean_to_median") >= F.lit(ratio))
