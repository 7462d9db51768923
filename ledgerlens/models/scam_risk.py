"""How much an address behaves like the listed scam addresses.

A logistic regression over an address's behaviour as a recipient.  Addresses are
dealt into folds, and each is scored by the model fitted on the other folds, so
whether it is listed never affects its own score.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import rules
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.scams import listed_addresses
from ledgerlens.session import shared_dir

FOLDS = 3
BEHAVIOUR = ("payments", "payers", "payments_per_payer", "mean_value", "largest_value", "zero_share",
             "mean_gas", "mean_gas_price", "active_seconds", "payments_squared", "mean_value_squared")


def recipient_behaviour(tx_lines: DataFrame) -> DataFrame:
    """One row per non-empty recipient of the typed transactions, with its behaviour.

    Payments are summed per payer first, so that no task holds all of a busy recipient's.
    """
    t = rules.strict_transactions(tx_lines).where(F.col("to_address").isNotNull()).withColumn(
        "at", F.unix_timestamp("block_time"))
    per_payer = t.groupBy("to_address", "from_address").agg(
        F.count(F.lit(1)).alias("n"), F.try_sum("value_wei").alias("value"), F.max("value_wei").alias("largest"),
        F.count_if(F.col("value_wei") == 0).alias("zeros"), F.try_sum(F.col("gas").cast("decimal(38,0)")).alias("gas"),
        F.try_sum(F.col("gas_price_wei").cast("decimal(38,0)")).alias("price"), F.min("at").alias("first"), F.max("at").alias("last"))
    total = per_payer.groupBy(F.col("to_address").alias("address")).agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("payers"), F.try_sum("value").alias("value"),
        F.max("largest").alias("largest"), F.sum("zeros").alias("zeros"), F.try_sum("gas").alias("gas"),
        F.try_sum("price").alias("price"), (F.max("last") - F.min("first")).alias("span"))

    def size(amount: Column) -> Column:
        return F.log1p(F.greatest(F.coalesce(amount.cast("double"), F.lit(0.0)), F.lit(0.0)))

    n = F.col("n")
    measured = total.select(
        "address", size(n).alias("payments"), size(F.col("payers")).alias("payers"),
        size(n / F.col("payers")).alias("payments_per_payer"), size(F.col("value").cast("double") / n).alias("mean_value"),
        size(F.col("largest")).alias("largest_value"), (F.col("zeros") / n).alias("zero_share"),
        size(F.col("gas").cast("double") / n).alias("mean_gas"), size(F.col("price").cast("double") / n).alias("mean_gas_price"),
        size(F.col("span")).alias("active_seconds"))
    return measured.withColumns({"payments_squared": F.col("payments") ** 2, "mean_value_squared": F.col("mean_value") ** 2})


def scam_risk_scores(tx_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """(address, listed, score from 0 to 1) of every recipient.

    Listed and unlisted addresses weigh the same in total.  The penalty gives the fit
    one optimum, and it runs until it is reached, so scores do not depend on row order.
    Without an address of either kind to learn from, scores are 0.5.
    """
    shared_dir(tx_lines.sparkSession)
    listed = broadcast_if_small(listed_addresses(registry).select("address", F.lit(True).alias("is_listed")))
    rows = recipient_behaviour(tx_lines).join(listed, "address", "left").select(
        "*", F.col("is_listed").isNotNull().alias("listed"), F.pmod(F.xxhash64("address"), F.lit(FOLDS)).alias("fold"))
    rows = VectorAssembler(inputCols=list(BEHAVIOUR), outputCol="features").transform(rows).select(
        "address", "listed", "fold", "features", F.col("listed").cast("double").alias("label")).checkpoint()
    counts = {(r["fold"], r["listed"]): r["count"] for r in rows.groupBy("fold", "listed").count().collect()}
    scored = []
    for fold in range(FOLDS):
        known = {kind: sum(n for (other, is_listed), n in counts.items() if other != fold and is_listed == kind)
                 for kind in (True, False)}
        own = rows.where(F.col("fold") == fold)
        if not all(known.values()):
            scored.append(own.select("address", "listed", F.lit(0.5).alias("score")))
            continue
        weight = F.when(F.col("listed"), 0.5 / known[True]).otherwise(0.5 / known[False]) * sum(known.values())
        model = LogisticRegression(weightCol="weight", regParam=0.01, maxIter=500, tol=1e-12).fit(
            rows.where(F.col("fold") != fold).withColumn("weight", weight))
        scored.append(model.transform(own).select("address", "listed", vector_to_array("probability")[1].alias("score")))
    out = scored[0]
    for other in scored[1:]:
        out = out.unionByName(other)
    return out
