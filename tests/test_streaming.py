"""Streaming jobs: restarts resume from the checkpoint without loss or repeats."""

import os

import pyarrow.parquet as pq
import pytest

from conftest import data_dir
from ledgerlens.sources.store import ChangelogTable


def arrive(folder, table, part, parts):
    """Drop one slice of the sf0.01 lines into the folder as a new export file."""
    n = table.num_rows
    lo, hi = part * n // parts, (part + 1) * n // parts
    pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"tx_lines_{part}.parquet"))


@pytest.fixture()
def landing(scratch):
    folder = os.path.join(scratch, "landing")
    os.makedirs(folder)
    table = pq.read_table(os.path.join(data_dir("sf0.01"), "tx_lines.parquet"))
    return folder, table


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_newest_rows_of_each_key(spark, scratch):
    log = ChangelogTable(spark, os.path.join(scratch, "log"))
    schema = spark.createDataFrame([], "k string, v int").schema

    def batch(*rows):
        return spark.createDataFrame(rows, schema)

    def current():
        return sorted(map(tuple, log.newest_groups(schema, ["k"]).collect()))

    assert log.is_empty() and current() == []
    log.append(batch(("a", 1), ("a", 1), ("b", 2), (None, 3), ("", 4)), 0, sort_by="v")
    assert not log.is_empty() and current() == [("", 4), ("a", 1), ("a", 1), ("b", 2)]
    plan = log.newest_groups(schema, ["k"])._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Relation [") == 1 and "Join" not in plan  # one batch has nothing older to tell apart
    log.append(batch(("a", 5), (None, 6)), 1, sort_by="v")
    assert current() == [("", 4), ("a", 5), ("b", 2)]
    log.compact(schema, ["k"], groups=True, sort_by="v")
    assert current() == [("", 4), ("a", 5), ("b", 2)]


def test_uncommitted_batch_is_ignored_and_rewritten(spark, scratch):
    log = ChangelogTable(spark, os.path.join(scratch, "log"))
    df = spark.createDataFrame([("a", 1)], "k string, v bigint")
    # A batch folder left by a run stopped after writing and before committing.
    df.selectExpr("k", "v", "CAST(0 AS BIGINT) AS batch_id") \
        .write.parquet(os.path.join(scratch, "log", "batch-00000000000000000000-stopped"))
    assert log.read_all(df.schema).count() == 0
    assert log.append(df, 0)
    assert log.read_all(df.schema).count() == 1
