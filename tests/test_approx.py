"""Sketch-based summaries against exact answers, within their promised error."""

import math

from conftest import data_dir
from ledgerlens.functions import fields as fx
from ledgerlens.functions import rules
from ledgerlens.operators import approx
from ledgerlens.sources.lines import LedgerTables
from pyspark.sql import functions as F


def _tx(spark, scale="sf0.01"):
    return LedgerTables(spark, data_dir(scale)).tx_lines()


def test_distinct_senders_within_tolerance(spark):
    tx = _tx(spark)
    exact = {r["day"]: r["n"] for r in rules.transfers(tx).groupBy("day").agg(
        F.count_distinct("sender").alias("n")).collect()}
    est = {r["day"]: r["senders_estimate"] for r in approx.approx_daily_distinct_senders(tx).collect()}
    assert set(exact) == set(est)
    errors = [abs(est[d] - exact[d]) / exact[d] for d in exact]
    assert max(errors) <= 0.15
    assert sum(e <= 0.05 for e in errors) >= 0.95 * len(errors)


def test_distinct_recipients_within_tolerance(spark):
    tx = _tx(spark)
    t = rules.transfers(tx)
    exact = {r["month"]: r["n"] for r in t.groupBy(fx.month_of(F.col("day")).alias("month")).agg(
        F.count_distinct("recipient").alias("n")).collect()}
    est = {r["month"]: r["recipients_estimate"] for r in approx.approx_monthly_distinct_recipients(tx).collect()}
    assert set(exact) == set(est)
    assert all(abs(est[m] - exact[m]) / exact[m] <= 0.15 for m in exact)


def test_quantile_ranks_within_one_percent(spark):
    tx = _tx(spark)
    values = {}
    for r in rules.activity_rows(tx).select(fx.month_of(F.col("day")).alias("m"), "value_wei").collect():
        values.setdefault(r["m"], []).append(float(r["value_wei"]))
    for row in approx.approx_monthly_value_quantiles(tx).collect():
        vs = sorted(values[row["month"]])
        n = len(vs)
        assert row["n"] == n
        for q, col in ((0.5, "p50_wei"), (0.9, "p90_wei"), (0.99, "p99_wei")):
            v = row[col]
            lo = sum(x < v for x in vs)
            hi = sum(x <= v for x in vs)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_gas_price_median_is_a_day_price(spark):
    tx = _tx(spark, "sf0.001")
    prices = {}
    for r in rules.gas_rows(tx).collect():
        prices.setdefault(r["day"], []).append(r["gas_price_wei"])
    for row in approx.approx_daily_gas_price_median(tx).collect():
        ps = sorted(prices[row["day"]])
        assert row["n"] == len(ps) and row["median_gas_price_wei"] in ps
        tol = max(1, 0.01 * len(ps))
        lo = sum(p < row["median_gas_price_wei"] for p in ps)
        hi = sum(p <= row["median_gas_price_wei"] for p in ps)
        assert lo - tol <= len(ps) / 2 <= hi + tol


def test_heavy_recipients(spark):
    tx = _tx(spark)
    t = rules.transfers(tx)
    n = t.count()
    exact = {r["recipient"]: r["c"] for r in t.groupBy("recipient").agg(F.count("*").alias("c")).collect()}
    got = {r["recipient"]: r["count_estimate"] for r in approx.approx_heavy_recipients(tx).collect()}
    assert {k for k, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n for k in got)
    assert all(abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_sample_is_repeatable_and_near_the_truth(spark):
    tx = _tx(spark, "sf0.1")
    a = sorted(approx.sampled_monthly_activity(tx).collect())
    b = sorted(approx.sampled_monthly_activity(_tx(spark, "sf0.1")).collect())
    assert a == b
    exact = {r["month"]: r["c"] for r in rules.activity_rows(tx).groupBy(
        fx.month_of(F.col("day")).alias("month")).agg(F.count("*").alias("c")).collect()}
    ok = sum(abs(r["tx_count_estimate"] - exact[r["month"]]) <= 4 * math.sqrt(99 * exact[r["month"]])
             for r in a)
    assert ok >= 0.99 * len(a)


def test_gas_price_outlier_days_match_exact_medians(spark):
    tx = _tx(spark)
    prices = {}
    for r in rules.gas_rows(tx).collect():
        prices.setdefault(r["day"], []).append(r["gas_price_wei"])
    expected = set()
    for day, ps in prices.items():
        ps.sort()
        median = ps[math.ceil(0.5 * len(ps)) - 1]
        if median and sum(ps) / len(ps) / median >= 3.0:
            expected.add(day)
    got = {r["day"]: r for r in approx.gas_price_outlier_days(tx).collect()}
    assert set(got) == expected and expected
    for day, row in got.items():
        assert row["max_gas_price_wei"] == max(prices[day]) and row["n"] == len(prices[day])
