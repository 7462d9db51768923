"""Price models: split, scoring formula, metrics and fit quality."""

import datetime as dt
import math

import numpy as np
import pytest

from conftest import data_dir
from ledgerlens.models import regression as rg
from ledgerlens.plans import pricing
from ledgerlens.sources.lines import LedgerTables
from ledgerlens.sources.prices import type_price_quotes
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def tables(spark):
    return LedgerTables(spark, data_dir("sf0.01"))


def test_model_report_has_five_evaluations(spark, scratch):
    report = pricing.price_model_report(spark, data_dir("sf0.001"), out_dir=f"{scratch}/report")
    keys = {(r["model"], r["dataset"]) for r in report.collect()}
    assert keys == {("high", "test"), ("low", "test"), ("low", "all"), ("high", "to_cutoff"),
                    ("low", "to_cutoff")}
    with pytest.raises(Exception):
        pricing.price_model_report(spark, data_dir("sf0.001"), out_dir=f"{scratch}/report")


def test_next_day_forecast_held_out_accuracy(spark):
    out = pricing.price_forecast_next_day(spark, data_dir("sf0.01")).where(F.col("next_price").isNotNull())
    rows = out.collect()
    assert rows and all(math.isfinite(r["forecast"]) for r in rows)
    # Every forecast day lies after the days that the model has learnt from.
    first = min(r["day"] for r in rows)
    quotes = type_price_quotes(LedgerTables(spark, data_dir("sf0.01")).price_quotes())
    train_mean = quotes.where(F.col("day") < F.lit(first)).agg(F.avg("price")).first()[0]
    model = np.mean([abs(r["forecast"] - r["next_price"]) for r in rows])
    naive = np.mean([abs(r["naive_forecast"] - r["next_price"]) for r in rows])
    constant = np.mean([abs(train_mean - r["next_price"]) for r in rows])
    assert model < 0.2 * constant
    assert model < 1.5 * naive


def test_backtest_learns_from_earlier_months_only(spark):
    first = dt.date(2020, 1, 1)
    days = [first + dt.timedelta(days=i) for i in range(150)]
    rows = spark.createDataFrame([(d, i, float(i % 7), 3.0 * i + i % 5) for i, d in enumerate(days)],
                                 "day date, unix_ts long, volume double, price double")
    models = {"both": ("unix_ts", "volume"), "one": ("volume",)}

    def tested(data):
        return {(r["model"], r["month"].month): r for r in rg.backtest(data, models, first).collect()}
    found = tested(rows)
    assert set(found) == {(m, n) for m in models for n in range(1, 6)}
    assert tuple(found["one", 1])[2:] == (0, 31, None, None, None, None)
    march = found["both", 3]
    mean = sum(3.0 * i + i % 5 for i in range(60)) / 60
    assert (march["train_rows"], march["test_rows"]) == (60, 31) and march["train_r2"] > 0.9
    assert march["baseline_mae"] == pytest.approx(sum(3.0 * i + i % 5 - mean for i in range(60, 91)) / 31)
    assert march["mae"] < march["baseline_mae"] / 10 and march["mae"] <= march["rmse"]
    changed = tested(rows.withColumn("price", F.when(F.month("day") > 3, 0.0).otherwise(F.col("price"))))
    assert all(found[m, n] == changed[m, n] for m in models for n in (2, 3)) and found["one", 5] != changed["one", 5]
