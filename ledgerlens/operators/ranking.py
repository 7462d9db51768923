"""Top-k helpers: global and per-group rankings without a single hot task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first k rows in ``order``, numbered from 1 (ties get distinct ranks).

    ``orderBy(...).limit(k)`` plans as a per-partition top-k merged once
    (TakeOrderedAndProject); the numbering window then sees at most k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int,
                    spread: Sequence[str], rank: str = "rank", buckets: int = 64) -> DataFrame:
    """The first k rows of each group in ``order``, numbered from 1.

    Ranking runs twice: first inside (group, hash of ``spread``) buckets, so a
    group with very many rows is cut to ``k * buckets`` candidates by many
    tasks, then once per group over those candidates only.  The result equals a
    single per-group ranking because every row of the true top k is also in
    the top k of its own bucket.
    """
    bucket = F.pmod(F.xxhash64(*[F.col(c) for c in spread]), F.lit(buckets))
    local = Window.partitionBy(*groups, "_bucket").orderBy(*order)
    candidates = (df.withColumn("_bucket", bucket)
                  .withColumn("_local", F.row_number().over(local))
                  .where(F.col("_local") <= k).drop("_bucket", "_local"))
    final = Window.partitionBy(*groups).orderBy(*order)
    return candidates.withColumn(rank, F.row_number().over(final)).where(F.col(rank) <= k)
