"""Join helpers: broadcasting only what is proven small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows a lookup side may have and still be copied to every executor.  Lookup
# rows here are an address and a few short fields, so this bounds the copy to
# a few hundred megabytes.
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark df for broadcast when its counted size is within ``max_rows``.

    Larger inputs are returned unmarked, so the join falls back to a shuffle
    join, which adaptive execution splits further when keys are skewed.
    """
    return F.broadcast(df) if df.limit(max_rows + 1).count() <= max_rows else df


def broadcast_marker(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT):
    """A function that marks df, or anything derived from it and no larger,
    for broadcast when df's counted size is within ``max_rows``.

    One count then serves every lookup cut from the same table.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast
    return lambda other: other
