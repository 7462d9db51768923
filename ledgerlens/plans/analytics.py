"""Graph and approximate-summary jobs over a ledger table folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.functions import reference_sql as R
from ledgerlens.operators import approx, graph
from ledgerlens.session import shared_dir
from ledgerlens.sources.lines import LedgerTables


def _tables(spark: SparkSession, data_dir: str) -> LedgerTables:
    shared_dir(spark)
    return LedgerTables(spark, data_dir)


def transfer_graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of addresses linked by transfers."""
    return graph.transfer_graph_components(_tables(spark, data_dir).tx_lines())


def address_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of addresses in the who-paid-whom graph."""
    return graph.address_pagerank(_tables(spark, data_dir).tx_lines())


def scam_exposure_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Addresses paid by scam addresses within three hops."""
    t = _tables(spark, data_dir)
    return graph.scam_exposure_hops(t.tx_lines(), t.scam_registry())


def approx_daily_distinct_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct senders per day."""
    return approx.approx_daily_distinct_senders(_tables(spark, data_dir).tx_lines())


def approx_monthly_distinct_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct recipients per month."""
    return approx.approx_monthly_distinct_recipients(_tables(spark, data_dir).tx_lines())


def approx_monthly_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate value percentiles per month."""
    return approx.approx_monthly_value_quantiles(_tables(spark, data_dir).tx_lines())


def approx_daily_gas_price_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median gas price per day."""
    return approx.approx_daily_gas_price_median(_tables(spark, data_dir).tx_lines())


def approx_heavy_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recipients of at least one percent of all transfers."""
    return approx.approx_heavy_recipients(_tables(spark, data_dir).tx_lines())


def gas_price_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose mean gas price is three or more times their median."""
    return approx.gas_price_outlier_days(_tables(spark, data_dir).tx_lines())


def sampled_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly activity estimated from a one-percent sample of lines."""
    return approx.sampled_monthly_activity(_tables(spark, data_dir).read("tx_lines"))


# Exposure hops restated with one CTE per hop.
SCAM_EXPOSURE_HOPS_SQL = f"""WITH {R.TX_PARSED},
edges AS (SELECT DISTINCT from_address AS sender, to_address AS recipient FROM tx_parsed
          WHERE n_fields = 7 AND value_wei > 0 AND epoch IS NOT NULL AND to_address <> ''),
hop0 AS (SELECT DISTINCT address FROM (SELECT unnest(addresses) AS address FROM scam_registry)
         WHERE address IS NOT NULL),
hop1 AS (SELECT recipient AS address, count(*) AS sources FROM edges
         WHERE sender IN (SELECT address FROM hop0) AND recipient NOT IN (SELECT address FROM hop0)
         GROUP BY recipient),
seen1 AS (SELECT address FROM hop0 UNION SELECT address FROM hop1),
hop2 AS (SELECT recipient AS address, count(*) AS sources FROM edges
         WHERE sender IN (SELECT address FROM hop1) AND recipient NOT IN (SELECT address FROM seen1)
         GROUP BY recipient),
seen2 AS (SELECT address FROM seen1 UNION SELECT address FROM hop2),
hop3 AS (SELECT recipient AS address, count(*) AS sources FROM edges
         WHERE sender IN (SELECT address FROM hop2) AND recipient NOT IN (SELECT address FROM seen2)
         GROUP BY recipient)
SELECT address, 1 AS hop, sources FROM hop1
UNION ALL SELECT address, 2, sources FROM hop2
UNION ALL SELECT address, 3, sources FROM hop3"""
