"""Physical plans: built-in expressions only, pruned scans, broadcasts and top-k."""

import pytest

from conftest import data_dir
from ledgerlens.plans import analytics, batch
from ledgerlens.operators import contracts
from ledgerlens.sources.lines import LedgerTables


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [batch.monthly_overview, batch.scam_totals, batch.daily_price_features,
                                 batch.monthly_top_contracts, analytics.approx_heavy_recipients,
                                 batch.transaction_line_quality])
def test_no_python_in_the_plan(spark, job):
    plan = plan_of(job(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_scan_reads_only_the_line_column(spark):
    plan = plan_of(batch.value_by_recipient(spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<raw_line:string>" in plan


def test_scam_join_broadcasts_the_listings(spark):
    plan = plan_of(batch.scam_transfers(spark, data_dir("sf0.001")))
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_top_contracts_is_a_top_k(spark):
    t = LedgerTables(spark, data_dir("sf0.001"))
    df = contracts.top_contracts(t.transaction_and_contract_lines())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert "TakeOrderedAndProject" in plan


def test_mixed_scan_aggregates_in_one_shuffle(spark):
    t = LedgerTables(spark, data_dir("sf0.001"))
    df = contracts.top_contracts(t.transaction_and_contract_lines())
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(df)
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Exchange hashpartitioning") == 1
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" not in plan


def test_monthly_ranking_cuts_candidates_before_the_month_window(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = plan_of(batch.monthly_top_contracts(spark, data_dir("sf0.001")))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert plan.count("Window [") == 2
