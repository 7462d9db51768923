"""Price model jobs: fitting, scoring, evaluation and a next-day forecast.

Fitted models are saved under the shared folder so later scoring runs can
load them; scored rows are saved as headed CSV files in a new folder.
"""

from __future__ import annotations

import os

from pyspark.ml.regression import LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.models import features as fe
from ledgerlens.models import regression as rg
from ledgerlens.operators import activity
from ledgerlens.session import fresh_dir
from ledgerlens.sources.lines import LedgerTables
from ledgerlens.sources.prices import read_daily_csv, read_quote_csv, type_price_quotes
from ledgerlens.sources.sinks import write_predictions, write_report
from ledgerlens.sources.store import VersionedTable


def high_feature_rows(price_quotes: DataFrame, tx_lines: DataFrame) -> DataFrame:
    """Complete feature rows on or before the cutoff: the six-feature model's rows."""
    return fe.complete_rows(fe.until(fe.daily_price_features(price_quotes, tx_lines)))


def low_feature_rows(price_quotes: DataFrame) -> DataFrame:
    """Complete typed quote rows of all dates: the two-feature model's rows."""
    return fe.complete_rows(type_price_quotes(price_quotes))


def _save_model(spark: SparkSession, model: LinearRegressionModel, name: str,
                out_dir: str | None = None) -> str:
    """Save a fitted model into a new folder (never over an existing one)."""
    path = os.path.join(out_dir or fresh_dir(spark, "price_models"), name)
    model.write().save(path)
    return path


def _saved_and_loaded(spark: SparkSession, model: LinearRegressionModel, name: str,
                      out_dir: str | None = None) -> LinearRegressionModel:
    """The saved copy of a model: what a later run would score with."""
    return LinearRegressionModel.load(_save_model(spark, model, name, out_dir))


def fit_high_feature_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Six-feature model to the cutoff; lists its coefficients and saves it."""
    t = LedgerTables(spark, data_dir)
    rows = high_feature_rows(t.price_quotes(), t.tx_lines())
    model = rg.fit(rows, fe.HIGH_FEATURES)
    _save_model(spark, model, "high", out_dir)
    return rg.coefficients(model, fe.HIGH_FEATURES, spark)


def fit_low_feature_model(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Two-feature model on all quote days; lists its coefficients and saves it."""
    rows = low_feature_rows(LedgerTables(spark, data_dir).price_quotes())
    model = rg.fit(rows, fe.LOW_FEATURES)
    _save_model(spark, model, "low", out_dir)
    return rg.coefficients(model, fe.LOW_FEATURES, spark)


def predict_prices(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every complete quote row scored by the two-feature model, saved as CSV."""
    rows = low_feature_rows(LedgerTables(spark, data_dir).price_quotes())
    model = _saved_and_loaded(spark, rg.fit(rows, fe.LOW_FEATURES), "low")
    scored = rg.predict_prices(model, rows, fe.LOW_FEATURES).select(
        "day", "volume", "price", "prediction")
    return write_predictions(scored, out_dir or fresh_dir(spark, "predict_prices"))


def prediction_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: the price beside both models' predictions (high NULL after the cutoff)."""
    t = LedgerTables(spark, data_dir)
    low_rows = low_feature_rows(t.price_quotes())
    high_rows = high_feature_rows(t.price_quotes(), t.tx_lines())
    low = _saved_and_loaded(spark, rg.fit(low_rows, fe.LOW_FEATURES), "low")
    high = _saved_and_loaded(spark, rg.fit(high_rows, fe.HIGH_FEATURES), "high")
    low_scored = (rg.predict_prices(low, low_rows, fe.LOW_FEATURES)
                  .select("day", "price", F.col("prediction").alias("low_prediction"))
                  .dropDuplicates(["day"]))
    high_scored = (rg.predict_prices(high, high_rows, fe.HIGH_FEATURES)
                   .select("day", F.col("prediction").alias("high_prediction"))
                   .dropDuplicates(["day"]))
    return low_scored.join(high_scored, "day", "left").select(
        "day", "price", "low_prediction", "high_prediction")


def forecast_after_cutoff(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Prices after the cutoff, forecast by a two-feature model of the days up to it.

    The model is saved, and only the loaded copy scores.  A negative forecast becomes 0.
    """
    rows = low_feature_rows(LedgerTables(spark, data_dir).price_quotes())
    fitted = rg.estimator().fit(rg.assemble_features(fe.until(rows), fe.LOW_FEATURES))
    model = _saved_and_loaded(spark, fitted, "until_cutoff", out_dir)
    later = rows.where(F.col("day") > F.lit(fe.FEATURE_CUTOFF))
    return rg.predict_prices(model, later, fe.LOW_FEATURES, floor=0.0).select("day", "volume", "price", "prediction")


def price_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both models as they would be used: fitted on past months only and scored on the next."""
    t = LedgerTables(spark, data_dir)
    rows = high_feature_rows(t.price_quotes(), t.tx_lines())
    return rg.backtest(rows, {"low": fe.LOW_FEATURES, "high": fe.HIGH_FEATURES}, fe.FIRST_TEST_MONTH)


def _typed_daily(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Cast cells of a headed daily file; bad cells become NULL."""
    return df.select(*[F.col(c).try_cast(t).alias(c) for c, t in types.items()])


def price_model_report(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                       quotes_csv: str | None = None) -> DataFrame:
    """Fit both models and report five evaluations, saving two scored sets.

    The daily activity and gas tables are first saved as headed files and
    read back as text, as the model's inputs are exchanged between jobs; both
    come from one scan of the lines (one row per day, cached while the two
    files are written).  The
    two model row sets hold one row per quote day, so they are cached while
    both models are fitted, scored and evaluated; the five evaluation rows
    are returned as a small table.  ``quotes_csv`` reads the quotes from
    downloaded headed files instead of the quote table.
    """
    t = LedgerTables(spark, data_dir)
    root = out_dir or fresh_dir(spark, "price_model_report")
    per_day = activity.activity_and_gas(t.tx_lines(), "day").persist()
    try:
        write_report(per_day.where(F.col("tx_count").isNotNull())
                     .select("day", "tx_count", "mean_value_wei"), f"{root}/daily_activity")
        write_report(per_day.where(F.col("gas_lines").isNotNull())
                     .select("day", "mean_gas", "mean_gas_price_wei"), f"{root}/daily_gas")
    finally:
        per_day.unpersist()
    daily = _typed_daily(read_daily_csv(spark, VersionedTable(spark, f"{root}/daily_activity").current_path()),
                         {"day": "date", "tx_count": "bigint", "mean_value_wei": "double"})
    gas = _typed_daily(read_daily_csv(spark, VersionedTable(spark, f"{root}/daily_gas").current_path()),
                       {"day": "date", "mean_gas": "double", "mean_gas_price_wei": "double"})
    raw_quotes = read_quote_csv(spark, quotes_csv) if quotes_csv else t.price_quotes()
    quotes = type_price_quotes(raw_quotes)
    complete = fe.complete_rows(quotes)
    high_rows = fe.complete_rows(
        fe.until(quotes).join(daily, "day", "left").join(gas, "day", "left")).persist()
    low_rows = complete.persist()
    high = rg.fit(high_rows, fe.HIGH_FEATURES)
    low = rg.fit(low_rows, fe.LOW_FEATURES)
    high_scored = rg.predict_prices(high, high_rows, fe.HIGH_FEATURES)
    low_scored = rg.predict_prices(low, low_rows, fe.LOW_FEATURES)
    write_predictions(low_scored.drop("unix_ts", "open", "high", "low"), f"{root}/low_all_dates")
    write_predictions(high_scored.drop("unix_ts", "open", "high", "low"), f"{root}/high_to_cutoff")
    evaluations = [
        ("high", "test", high_scored.where(~fe.in_training())),
        ("low", "test", low_scored.where(~fe.in_training())),
        ("low", "all", low_scored),
        ("high", "to_cutoff", high_scored),
        ("low", "to_cutoff", fe.until(low_scored)),
    ]
    out = None
    for model, dataset, scored in evaluations:
        one = rg.evaluate(scored).select(F.lit(model).alias("model"), F.lit(dataset).alias("dataset"),
                                         "n_rows", "mae", "rmse", "r2")
        out = one if out is None else out.unionByName(one)
    results = spark.createDataFrame(out.collect(), out.schema)
    high_rows.unpersist()
    low_rows.unpersist()
    return results


def next_day_rows(price_quotes: DataFrame, tx_lines: DataFrame) -> DataFrame:
    """Per quote day d: what is known at the end of d, and the close of d + 1.

    Known: the close, volume and the change since the previous close, with
    d's transaction count and mean gas price.  The label is the next day's
    close (NULL when that day has no quote).  Days are joined to their
    neighbours by date arithmetic, so no window has to hold all days.
    """
    quotes = type_price_quotes(price_quotes).where(F.col("day").isNotNull() & F.col("price").isNotNull())
    daily = quotes.groupBy("day").agg(F.avg("price").alias("price"), F.avg("volume").alias("volume"))
    prev = daily.select(F.date_add("day", 1).alias("day"), F.col("price").alias("prev_price"))
    nxt = daily.select(F.date_sub("day", 1).alias("day"), F.col("price").alias("next_price"))
    ledger = fe.daily_ledger_features(tx_lines).select("day", "tx_count", "mean_gas_price_wei")
    return (daily.join(prev, "day", "left").join(nxt, "day", "left").join(ledger, "day", "left")
            .withColumn("price_change", F.col("price") - F.col("prev_price")))


TRAINING_SHARE = 0.7
NEXT_DAY_FEATURES = ("price", "volume", "price_change", "tx_count", "mean_gas_price_wei")


def price_forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the next day's close from what is known at the end of each day.

    A linear model (same estimator as the price models) is fitted on the first
    ``TRAINING_SHARE`` of the days with complete features and a known next close.
    It forecasts only later days, up to the last one, whose next close is not
    known yet.  ``naive_forecast`` (tomorrow = today) is the baseline to beat.
    """
    t = LedgerTables(spark, data_dir)
    rows = next_day_rows(t.price_quotes(), t.tx_lines())
    usable = rows.na.drop(subset=list(NEXT_DAY_FEATURES))
    labelled = usable.where(F.col("next_price").isNotNull()).withColumn("label_price", F.col("next_price"))
    last_training_day = labelled.agg(F.date_from_unix_date(
        F.percentile_approx(F.unix_date("day"), TRAINING_SHARE))).first()[0]
    # A day's label is the next day's close, so that day must lie in the past as well.
    known = labelled.where(F.col("day") < F.lit(last_training_day))
    train = rg.assemble_features(known, NEXT_DAY_FEATURES).select(
        "features", F.col("label_price").alias(rg.LABEL)).persist()
    try:
        model = rg.estimator().fit(train)
    finally:
        train.unpersist()
    scored = rg.predict_prices(model, usable.where(F.col("day") >= F.lit(last_training_day)), NEXT_DAY_FEATURES)
    return scored.select(
        "day", "price", "next_price", F.col("prediction").alias("forecast"),
        F.col("price").alias("naive_forecast"))
