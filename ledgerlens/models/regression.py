"""Linear regressions of the daily price on quote and ledger features.

The models are same-day regressions: a row's features come from the label's
own day, so they explain the price rather than forecast it
(``next_day_forecast`` is the forecasting variant).  Both use least squares
with an elastic-net penalty (strength 0.3, L1 mix 0.8) on standardized
features with an unpenalized intercept and at most 10 solver iterations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.models.features import in_training

REG_PARAM = 0.3
ELASTIC_NET = 0.8
MAX_ITER = 10
LABEL = "price"


def estimator(max_iter: int = MAX_ITER, reg_param: float = REG_PARAM,
              elastic_net: float = ELASTIC_NET) -> LinearRegression:
    return LinearRegression(featuresCol="features", labelCol=LABEL, predictionCol="prediction",
                            maxIter=max_iter, regParam=reg_param, elasticNetParam=elastic_net,
                            fitIntercept=True, standardization=True)


def assemble_features(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add the feature vector; rows with a NULL or NaN feature are skipped."""
    cast = df.withColumns({c: F.col(c).cast("double") for c in columns})
    return VectorAssembler(inputCols=list(columns), outputCol="features",
                           handleInvalid="skip").transform(cast)


def fit(rows: DataFrame, columns: Sequence[str], **params) -> LinearRegressionModel:
    """Fit on the training days of ``rows`` (see ``features.in_training``).

    The assembled training set is cached for the solver's passes and
    released after the fit.
    """
    train = assemble_features(rows.where(in_training()), columns).select("features", LABEL)
    train = train.persist()
    try:
        return estimator(**params).fit(train)
    finally:
        train.unpersist()


def coefficients(model: LinearRegressionModel, columns: Sequence[str], spark) -> DataFrame:
    """One row per feature plus 'intercept', in the features' own units."""
    rows = [(c, float(v)) for c, v in zip(columns, model.coefficients.toArray())]
    rows.append(("intercept", float(model.intercept)))
    return spark.createDataFrame(rows, "feature string, coefficient double")


def prediction_of(model: LinearRegressionModel, columns: Sequence[str]) -> Column:
    """The model's formula as a column expression: intercept + sum(b_i * x_i).

    Scoring by expression keeps it inside generated code and needs no vector.
    """
    expr = F.lit(float(model.intercept))
    for c, b in zip(columns, model.coefficients.toArray()):
        expr = expr + F.lit(float(b)) * F.col(c).cast("double")
    return expr


def predict_prices(model: LinearRegressionModel, rows: DataFrame, columns: Sequence[str],
                   floor: float | None = None) -> DataFrame:
    """Add a prediction column; optionally floored (the fitted line can go negative)."""
    pred = prediction_of(model, columns)
    if floor is not None:
        pred = F.greatest(pred, F.lit(float(floor)))
    return rows.withColumn("prediction", pred)


def evaluate(scored: DataFrame) -> DataFrame:
    """n_rows, MAE, RMSE and R² of ``prediction`` against ``price``, in one pass."""
    err = F.col("prediction") - F.col(LABEL)
    out = scored.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.sum(err * err).alias("_sse"),
        (F.var_pop(LABEL) * F.count(F.lit(1))).alias("_sst"))
    return out.select("n_rows", "mae", "rmse",
                      (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2"))


def backtest(rows: DataFrame, models: dict[str, Sequence[str]], first_month: dt.date, fits_at_once: int = 4) -> DataFrame:
    """Per model and month from ``first_month`` on: fitted on all earlier months, scored on this one.

    ``rows`` has a day, the label and all features, without NULLs.  The errors stand
    beside those of always predicting the mean price of the training rows; without
    training rows they are NULL.  There is one fit per model and month, and all months
    are scored in one pass.
    """
    spark = rows.sparkSession
    rows = rows.withColumn("month", F.trunc("day", "month")).persist()
    try:
        months = [r["month"] for r in rows.where(F.col("month") >= F.lit(first_month)).select("month").distinct().collect()]

        def fitted(case: tuple[str, dt.date]) -> tuple:
            name, month = case
            train = assemble_features(rows.where(F.col("month") < F.lit(month)), models[name]).select("features", LABEL)
            count, mean = train.agg(F.count(F.lit(1)), F.avg(LABEL)).first()
            if not count:
                return name, month, 0, None, None, None, None
            model = estimator().fit(train)
            return name, month, count, mean, model.summary.r2, float(model.intercept), model.coefficients.toArray().tolist()

        with ThreadPool(fits_at_once) as pool:
            fits = pool.map(inheritable_thread_target(spark)(fitted), [(name, month) for name in models for month in months])
        fits = spark.createDataFrame(fits, "model string, month date, train_rows long, mean double, train_r2 double, "
                                           "intercept double, weights array<double>")
        terms = {name: F.array(*[F.col(c).cast("double") for c in columns]) for name, columns in models.items()}
        inputs = F.coalesce(*[F.when(F.col("model") == name, values) for name, values in terms.items()])
        prediction = F.col("intercept") + F.aggregate(F.zip_with(inputs, "weights", lambda x, w: x * w), F.lit(0.0), lambda a, b: a + b)
        error = prediction - F.col(LABEL)
        scored = rows.join(F.broadcast(fits), "month").groupBy("model", "month").agg(
            F.first("train_rows").alias("train_rows"), F.count(F.lit(1)).alias("test_rows"), F.first("train_r2").alias("train_r2"),
            F.avg(F.abs(error)).alias("mae"), F.sqrt(F.avg(error * error)).alias("rmse"),
            F.avg(F.abs(F.col(LABEL) - F.col("mean"))).alias("baseline_mae"))
        return spark.createDataFrame(scored.collect(), scored.schema)  # one row per model and month
    finally:
        rows.unpersist()
