"""Invariants that hold whatever the data: sums, shares and layout independence."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from ledgerlens.functions import fields as fx
from ledgerlens.operators import activity, contracts, scams
from ledgerlens.operators.ranking import top_k_per_group
from ledgerlens.sources.lines import LedgerTables


@pytest.fixture(scope="module")
def t(spark):
    return LedgerTables(spark, data_dir("sf0.01"))


def same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_daily_activity_adds_up_to_monthly(t):
    daily = activity.daily_activity_totals(t.tx_lines()).groupBy(fx.month_of(F.col("day")).alias("month")) \
        .agg(F.sum("tx_count").alias("tx_count"))
    monthly = activity.monthly_activity(t.tx_lines()).select("month", "tx_count")
    assert same(daily, monthly)


def test_daily_scam_value_adds_up_to_monthly(t):
    tx, reg = t.tx_lines(), t.scam_registry()
    daily = scams.daily_scam_value(tx, reg).groupBy(fx.month_of(F.col("day")).alias("month"), "category") \
        .agg(F.sum("value_wei").alias("value_wei"))
    assert same(daily, scams.monthly_scam_value(tx, reg))


def test_scam_shares_add_up_to_one(t):
    total = scams.scam_shares(t.tx_lines(), t.scam_registry()).agg(F.sum("share")).first()[0]
    assert total == pytest.approx(1.0, rel=1e-12)


def test_status_totals_add_up_to_category_totals(t):
    tx, reg = t.tx_lines(), t.scam_registry()
    by_status = scams.scam_value_by_status(tx, reg).groupBy("category").agg(
        F.sum("value_wei").alias("value_wei"), F.sum("transfer_rows").alias("transfer_rows"))
    assert same(by_status, scams.scam_totals(tx, reg))


def test_duplicated_contract_lines_change_nothing(t):
    once = contracts.contract_receipts(t.tx_lines(), t.contract_lines())
    twice = contracts.contract_receipts(t.tx_lines(), t.contract_lines().unionByName(t.contract_lines()))
    assert same(once, twice)


def test_repartitioned_input_changes_nothing(t):
    lines = t.tx_lines()
    assert same(contracts.value_by_recipient(lines), contracts.value_by_recipient(lines.repartition(13)))
    assert same(activity.daily_gas(lines), activity.daily_gas(lines.repartition(5, "raw_line")))


def test_bucketed_top_k_equals_plain_ranking(spark):
    # A made-up skewed table: one group holds most rows.
    rows = [("hot", f"k{i:04d}", (i * 7919) % 1000) for i in range(3000)] + \
           [("cold", f"k{i:04d}", i) for i in range(20)]
    df = spark.createDataFrame(rows, "g string, key string, v long")
    order = (F.col("v").desc(), F.col("key").asc())
    got = top_k_per_group(df, ["g"], order, 10, spread=["key"], buckets=16)
    plain = df.withColumn("rank", F.row_number().over(Window.partitionBy("g").orderBy(*order))) \
        .where(F.col("rank") <= 10)
    assert same(got.select("g", "key", "v", "rank"), plain.select("g", "key", "v", "rank"))
