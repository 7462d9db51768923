"""Stored tables: atomic commits, stop-and-resume, reruns and quarantine."""

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlens.operators import activity
from ledgerlens.sources.lines import LedgerTables
from ledgerlens.sources.sinks import write_report
from ledgerlens.sources.store import ChangelogTable, VersionedTable


def arrive(spark, folder, part, parts):
    """One part of the sf0.01 transaction lines arrives as a new export file."""
    lines = LedgerTables(spark, data_dir("sf0.01")).read("tx_lines")
    lines.where(F.pmod(F.xxhash64("raw_line"), F.lit(parts)) == part).write.parquet(f"{folder}/tx_lines_{part}.parquet")


def test_versioned_table_keeps_last_commit(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/t")
    table.publish(spark.range(3))
    table.publish(spark.range(5))
    assert table.read().count() == 5
    version = table.write_version(spark.range(7))
    assert table.read().count() == 5
    table.commit(version)
    assert table.read().count() == 7
    with pytest.raises(RuntimeError):
        table.commit(table.write_version(spark.range(1)), expected=0)


def test_report_replaces_previous_run(spark, scratch):
    df = activity.monthly_activity(LedgerTables(spark, data_dir("sf0.001")).tx_lines())
    write_report(df.limit(3), f"{scratch}/r")
    back = write_report(df, f"{scratch}/r")
    assert back.count() == df.count()


def test_changelog_skips_replayed_batches(spark, scratch):
    log = ChangelogTable(spark, f"{scratch}/log")
    df = spark.createDataFrame([("a", 1)], "k string, v bigint")
    assert log.append(df, 0)
    assert not log.append(df, 0)
    log.append(spark.createDataFrame([("a", 2)], "k string, v bigint"), 1)
    assert log.read_all(df.schema).count() == 2
    assert log.latest(df.schema, ["k"]).collect()[0]["v"] == 2


def test_changelog_compaction_keeps_latest_rows(spark, scratch):
    log = ChangelogTable(spark, f"{scratch}/log")
    schema = "k string, v bigint"
    for batch_id, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)]]):
        log.append(spark.createDataFrame(rows, schema), batch_id)
    df_schema = spark.createDataFrame([], schema).schema
    before = sorted(tuple(r) for r in log.latest(df_schema, ["k"]).collect())
    assert log.compact(df_schema, ["k"])
    assert log.pending_batches() == 0
    assert sorted(tuple(r) for r in log.latest(df_schema, ["k"]).collect()) == before
    assert not log.append(spark.createDataFrame([("a", 9)], schema), 1)
    log.append(spark.createDataFrame([("a", 4)], schema), 3)
    assert dict(tuple(r) for r in log.latest(df_schema, ["k"]).collect())["a"] == 4
    all_rows = ChangelogTable(spark, f"{scratch}/all")
    all_rows.append(spark.createDataFrame([("x", 1)], schema), 0)
    all_rows.append(spark.createDataFrame([("x", 1)], schema), 1)
    all_rows.compact(df_schema, None)
    assert all_rows.read_all(df_schema).count() == 2
