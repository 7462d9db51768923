"""Scams as cases: campaigns of scams that share addresses, and losses in dollars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import fields as fx
from ledgerlens.functions import reference_sql as R
from ledgerlens.operators import scams
from ledgerlens.operators.graph import connected_components
from ledgerlens.operators.joins import broadcast_if_small


def scam_campaigns(registry: DataFrame, tx_lines: DataFrame) -> DataFrame:
    """Scams linked by shared addresses, with what each campaign received counted once.

    Every scam of an address is linked to the address's first scam only, which
    groups the same scams as all pairs would.
    """
    listings = scams.listings(registry).select("address", "scam_id").distinct()
    links = listings.groupBy("address").agg(F.min("scam_id").alias("a")).join(listings, "address").select(
        "a", F.col("scam_id").alias("b"))
    campaigns = connected_components(links, registry.select(F.col("scam_id").alias("node"))).select(
        F.col("node").alias("scam_id"), F.col("component").alias("campaign_id"))
    addresses = listings.join(campaigns, "scam_id").select("campaign_id", "address").distinct()
    listed = broadcast_if_small(listings.select(F.col("address").alias("recipient")).distinct())
    receipts = scams.scam_rule_transfers(tx_lines).join(listed, "recipient", "left_semi").groupBy(
        F.col("recipient").alias("address")).agg(F.count(F.lit(1)).alias("n"), F.try_sum("value_wei").alias("value"))
    received = addresses.join(receipts, "address", "left").groupBy("campaign_id").agg(
        F.count(F.lit(1)).alias("addresses"), F.sum("n").alias("transfers"), fx.sum_of_sums("value", F.col("n").isNotNull()).alias("value_wei"))
    members = campaigns.groupBy("campaign_id").agg(F.sort_array(F.collect_list("scam_id")).alias("scam_ids"))
    none = F.col("transfers").isNull()
    return members.join(received, "campaign_id", "left").select(
        "campaign_id", "scam_ids", F.coalesce("addresses", F.lit(0)).alias("addresses"),
        F.coalesce("transfers", F.lit(0)).alias("transfers"),
        F.when(none, F.lit(0).cast(fx.WEI)).otherwise(F.col("value_wei")).alias("value_wei"))


def daily_market_prices(market_quotes: DataFrame, currency: str = "USD") -> DataFrame:
    """(price_day, price_usd, sources): the median close over each day's distinct quotes."""
    usable = market_quotes.where(
        F.col("day").isNotNull() & (F.col("currency") == currency) & (F.col("close") > 0)
        & (F.col("close") < float("inf"))).select("day", "source", "close").distinct()
    return usable.groupBy(F.col("day").alias("price_day")).agg(
        F.median("close").alias("price_usd"), F.sort_array(F.collect_set("source")).alias("sources"))


def scam_losses_usd(tx_lines: DataFrame, registry: DataFrame, market_quotes: DataFrame) -> DataFrame:
    """Value sent to scams per day and category, at the latest price known that day.

    The latest price is carried forward over rows of days, not of transfers, so the
    one window over all of them is bounded by the calendar.
    """
    losses = scams.daily_scam_value(tx_lines, registry).withColumn("quote", F.lit(None))
    prices = daily_market_prices(market_quotes).select(
        F.col("price_day").alias("day"), F.struct("price_day", "price_usd", "sources").alias("quote"))
    until_day = Window.orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    valued = (losses.withColumn("is_loss", F.lit(True)).unionByName(prices, allowMissingColumns=True)
              .withColumn("quote", F.last("quote", ignorenulls=True).over(until_day)).where("is_loss"))
    return valued.select("day", "category", "value_wei", "quote.*", (
        F.col("value_wei").cast("double") / scams.WEI_PER_ETHER * F.col("quote.price_usd")).alias("value_usd"))


SCAM_LOSSES_USD_SQL = f"""WITH {R.SCAM_MATCHES},
losses AS (SELECT day, category, sum(value_wei) AS value_wei FROM matches GROUP BY day, category),
usable AS (SELECT DISTINCT day, source, close FROM market_quotes
           WHERE day IS NOT NULL AND currency = 'USD' AND close > 0 AND isfinite(close)),
prices AS (SELECT day AS price_day, median(close) AS price_usd, list_sort(list(DISTINCT source)) AS sources
           FROM usable GROUP BY day)
SELECT day, category, value_wei, price_day, price_usd, sources,
       CAST(value_wei AS DOUBLE) / 1e18 * price_usd AS value_usd
FROM losses ASOF LEFT JOIN prices ON losses.day >= prices.price_day"""
