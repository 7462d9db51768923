"""Stored transactions after blocks were exported again."""

import pytest

from conftest import lines_frame
from ledgerlens.operators.transactions import scan_transactions
from ledgerlens.plans import corrections
from ledgerlens.sources.store import VersionedTable


def transactions(spark, *rows):
    """Made-up transactions by block number and value."""
    return scan_transactions(lines_frame(spark, [f"{block},0xa,0xb,{value},1,1,1500000000" for block, value in rows]))


def held(table):
    return sorted((r["block_number"], int(r["value_wei"])) for r in corrections.stored_transactions(table).collect())


def test_covered_blocks_hold_exactly_the_new_export(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/tx")
    far, absurd = 10 * corrections.BLOCKS_PER_FOLDER, 9_000_000_000_000_000_000
    corrections.store_transactions(table, transactions(
        spark, (1, 5), (1, 5), (2, 6), (3, 7), (3, 7), (far, 8), (far, 8), (absurd, 9), (-4, 1)))
    before = table.state()["folders"]
    covered = spark.createDataFrame([(2,), (3,), (3,), (4,), (None,)], "block_number bigint")
    again = transactions(spark, (3, 70), (4, 40), (4, 40), (far, 80))
    expected = [(-4, 1), (1, 5), (1, 5), (3, 70), (4, 40), (4, 40), (far, 8), (far, 8), (absurd, 9)]
    for _ in range(2):
        corrections.correct_blocks(table, covered, again)
        assert held(table) == expected
    after = table.state()["folders"]
    assert {name for name in before if before[name] != after[name]} == {"blocks=0"}


def test_stopped_correction_changes_nothing_until_rerun(spark, scratch, monkeypatch):
    table = VersionedTable(spark, f"{scratch}/tx")
    corrections.store_transactions(table, transactions(spark, (1, 5), (2, 6)))
    covered, none = spark.createDataFrame([(1,), (2,)], "block_number bigint"), transactions(spark, (9, 9)).limit(0)

    def stop(*_, **__):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(table, "commit", stop)
        corrections.correct_blocks(table, covered, none)
    assert held(table) == [(1, 5), (2, 6)]
    corrections.correct_blocks(table, covered, none)
    assert held(table) == []
    corrections.correct_blocks(table, covered, transactions(spark, (2, 3)))
    assert held(table) == [(2, 3)]


def test_rows_that_stay_are_not_shuffled(spark, scratch, monkeypatch):
    table = VersionedTable(spark, f"{scratch}/tx")
    corrections.store_transactions(table, transactions(spark, (1, 5), (2, 6)))
    plans, write = [], table.write_version

    def watched(df, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, **options)

    monkeypatch.setattr(table, "write_version", watched)
    corrections.correct_blocks(table, spark.createDataFrame([(1,)], "block_number bigint"), transactions(spark, (1, 7)))
    assert held(table) == [(1, 7), (2, 6)]
    assert plans[0].startswith("Union")  # only its second part, the new rows, is brought together by folder
    assert plans[0].count("RebalancePartitions") == 1


def test_covered_blocks_are_found_once(spark, scratch, monkeypatch):
    table = VersionedTable(spark, f"{scratch}/tx")
    corrections.store_transactions(table, transactions(spark, (1, 5), (2, 6), (2, 6)))
    plans, write = [], table.write_version

    def watched(df, **options):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return write(df, **options)

    monkeypatch.setattr(table, "write_version", watched)
    covered = corrections.stored_transactions(table).select("block_number").where("block_number % 2 = 1")
    corrections.correct_blocks(table, covered, transactions(spark, (1, 7)))
    assert held(table) == [(1, 7), (2, 6), (2, 6)]
    assert plans[0].count("Relation [") == 1  # the rows that stay; the covered blocks are not read from the table again
