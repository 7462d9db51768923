"""Scam attribution: registry listings matched exactly to transfer recipients.

A transfer counts in full once per listing of its recipient: an address
listed by three scams, or twice by one, attributes the value that many times.
Categories, statuses and addresses are compared exactly as written, so
'phishing', 'Phishing ' and NULL are groups of their own, and a mixed-case
listing never matches a ledger address.

For the aggregates, transfers are first cut to listed recipients and summed
per (recipient, day); only those partial sums meet the listings.  The hot
recipients of the ledger therefore never become hot join keys, and the
listing join handles a few rows per address and day instead of every transfer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import fields as fx
from ledgerlens.functions import reference_sql as R
from ledgerlens.functions import rules
from ledgerlens.operators.joins import broadcast_if_small, broadcast_marker
from ledgerlens.operators.ranking import top_k

PIVOT_CATEGORIES = ("Phishing", "Fake ICO", "Scamming")
PIVOT_COLUMNS = ("phishing_wei", "fake_ico_wei", "scamming_wei")
WEI_PER_ETHER = 1e18


def scam_addresses(registry: DataFrame) -> DataFrame:
    """One row per scam and listed address element, repeats and NULLs kept."""
    return registry.select("scam_id", F.explode("addresses").alias("address"),
                           "category", "status", "url")


def listings(registry: DataFrame) -> DataFrame:
    """Listings that can match a recipient: non-NULL addresses, repeats kept."""
    return (scam_addresses(registry).where(F.col("address").isNotNull())
            .select("address", "scam_id", "category", "status"))


def listed_addresses(registry: DataFrame) -> DataFrame:
    """Distinct listed addresses with the number of distinct scams listing each."""
    return listings(registry).groupBy("address").agg(
        F.count_distinct("scam_id").alias("scams"))


def scam_rule_transfers(tx_lines: DataFrame) -> DataFrame:
    """Transfers under the scam rule: at least 7 fields, integer value and time."""
    return rules.transfers(tx_lines, at_least_seven=True, positive=False, timed=True)


def scam_transfers(tx_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Every transfer to a listed address, once per listing, with scam and category."""
    lookup = broadcast_if_small(listings(registry))
    t = scam_rule_transfers(tx_lines)
    joined = t.join(lookup, t["recipient"] == lookup["address"])
    return joined.select("block_time", "recipient", "value_wei", "scam_id", "category", "status")


def _listed_daily_receipts(tx_lines: DataFrame, registry: DataFrame, mark=None) -> DataFrame:
    """Per listed recipient and UTC day: exact sum, count, first and last time.

    ``mark`` is the broadcast decision for lookups cut from the registry's
    listings (see ``broadcast_marker``); it is counted here when not given.
    """
    mark = mark or broadcast_marker(listings(registry))
    listed = mark(listed_addresses(registry).select("address"))
    t = scam_rule_transfers(tx_lines)
    kept = t.join(listed, t["recipient"] == listed["address"], "left_semi")
    return kept.groupBy("recipient", "day").agg(
        F.try_sum("value_wei").alias("value_wei"), F.count(F.lit(1)).alias("transfer_rows"),
        F.min("epoch").alias("first_epoch"), F.max("epoch").alias("last_epoch"))


def scam_matches(tx_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Daily partial sums of matched transfers, once per listing.

    Columns: day, recipient, scam_id, category, status, value_wei,
    transfer_rows, first_epoch, last_epoch.  Summing any of them over days
    gives the same totals as summing the rows of ``scam_transfers``.
    """
    lookup = listings(registry)
    mark = broadcast_marker(lookup)
    daily = _listed_daily_receipts(tx_lines, registry, mark)
    lookup = mark(lookup)
    joined = daily.join(lookup, daily["recipient"] == lookup["address"])
    return joined.select("day", "recipient", "scam_id", "category", "status", "value_wei",
                         "transfer_rows", "first_epoch", "last_epoch")


def _value_by(matches: DataFrame, *keys: Column | str) -> DataFrame:
    return matches.groupBy(*keys).agg(fx.sum_of_sums("value_wei").alias("value_wei"))


def monthly_scam_value(tx_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Exact value per UTC month and category, every category spelling kept."""
    m = scam_matches(tx_lines, registry)
    return _value_by(m, fx.month_of(F.col("day")).alias("month"), "category")


def daily_scam_value(tx_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Exact value per UTC day and category."""
    return _value_by(scam_matches(tx_lines, registry), "day", "category")


def scam_categories(registry: DataFrame) -> DataFrame:
    """Distinct categories compared exactly, with the number of scams in each."""
    return registry.groupBy("category").agg(F.count(F.lit(1)).alias("scam_count"))


def scams_by_address(registry: DataFrame) -> DataFrame:
    """Each listed address with the ascending ids of every listing of it."""
    return listings(registry).groupBy("address").agg(
        F.sort_array(F.collect_list("scam_id")).alias("scam_ids"),
        F.count(F.lit(1)).alias("listings"))


def scam_totals(tx_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """All-time value and matched transfer rows per category."""
    return scam_matches(tx_lines, registry).groupBy("category").agg(
        fx.sum_of_sums("value_wei").alias("value_wei"),
        F.try_sum("transfer_rows").cast("bigint").alias("transfer_rows"))


def scam_value_by_status(tx_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """All-time value and matched rows per category and reported status."""
    return scam_matches(tx_lines, registry).groupBy("category", "status").agg(
        fx.sum_of_sums("value_wei").alias("value_wei"),
        F.try_sum("transfer_rows").cast("bigint").alias("transfer_rows"))


def scam_shares(tx_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Each category's share of all scam value (NULL when the total is zero)."""
    totals = scam_totals(tx_lines, registry)
    grand = totals.agg(fx.sum_of_sums("value_wei").cast("string").cast("double")).scalar()
    share = F.try_divide(F.col("value_wei").cast("string").cast("double"), grand)
    return totals.select("category", "value_wei", share.alias("share"))


def leading_scam_by_month(tx_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """The category with the most value in each month (ties: name, NULL last).

    A value beyond 38 digits is NULL and counts as the most.
    """
    monthly = monthly_scam_value(tx_lines, registry)
    order = Window.partitionBy("month").orderBy(
        F.col("value_wei").desc_nulls_first(), F.col("category").asc_nulls_last())
    return (monthly.withColumn("_r", F.row_number().over(order)).where(F.col("_r") == 1)
            .select("month", "category", "value_wei"))


def scam_frequency(tx_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Days each category received a positive daily sum, and the first and last."""
    # A sum beyond 38 digits is NULL, and positive.
    daily = daily_scam_value(tx_lines, registry).where(F.coalesce(F.col("value_wei") > 0, F.lit(True)))
    return daily.groupBy("category").agg(
        F.count(F.lit(1)).alias("active_days"), F.min("day").alias("first_day"),
        F.max("day").alias("last_day"))


def scam_activity_span(tx_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Per scam: first and last matched transfer time, value and match count."""
    m = scam_matches(tx_lines, registry)
    return m.groupBy("scam_id", "category").agg(
        fx.epoch_to_time(F.min("first_epoch")).alias("first_seen"),
        fx.epoch_to_time(F.max("last_epoch")).alias("last_seen"),
        fx.sum_of_sums("value_wei").alias("value_wei"),
        F.try_sum("transfer_rows").cast("bigint").alias("transfer_rows"))


def top_scam_recipients(tx_lines: DataFrame, registry: DataFrame, k: int = 20) -> DataFrame:
    """The k listed addresses that received the most value (once per transfer)."""
    mark = broadcast_marker(listings(registry))
    received = _listed_daily_receipts(tx_lines, registry, mark).groupBy("recipient").agg(
        fx.sum_of_sums("value_wei").alias("received_wei"))
    listed = mark(listed_addresses(registry))
    joined = received.join(listed, received["recipient"] == listed["address"]).select(
        "address", "received_wei", "scams")
    order = (F.col("received_wei").desc_nulls_first(), F.col("address").asc())
    return top_k(joined, order, k).select(F.col("rank").cast("int"), "address", "received_wei", "scams")


def unmatched_scam_listings(tx_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Listed addresses that no transfer paid, flagged canonical or not."""
    paid = _listed_daily_receipts(tx_lines, registry).select(
        F.col("recipient").alias("address")).distinct()
    listed = listed_addresses(registry)
    return listed.join(paid, "address", "left_anti").select(
        "address", fx.is_canonical_address(F.col("address")).alias("canonical"), "scams")


def scam_pivot(long: DataFrame, period: str, categories=PIVOT_CATEGORIES,
               names=PIVOT_COLUMNS) -> DataFrame:
    """One row per period with a Wei column per category, 0 where none.

    Periods matched only by other categories are rows of zeros; a value beyond
    38 digits is NULL.
    """
    def cell(category: str) -> Column:
        mine = F.coalesce(F.col("category") == category, F.lit(False))
        return F.when(F.bool_or(mine), fx.sum_of_sums("value_wei", mine)).otherwise(F.lit(0).cast(fx.WEI))
    return long.groupBy(period).agg(*[cell(c).alias(n) for c, n in zip(categories, names)])


def monthly_scam_report(tx_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Monthly pivot of scam value for Phishing, Fake ICO and Scamming."""
    return scam_pivot(monthly_scam_value(tx_lines, registry), "month")


def daily_scam_report(tx_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Daily pivot of scam value for Phishing, Fake ICO and Scamming."""
    return scam_pivot(daily_scam_value(tx_lines, registry), "day")


def wei_to_ether(wei: Column) -> Column:
    """Exact Wei as Ether in double, converted from the exact decimal text."""
    return wei.cast("string").cast("double") / F.lit(WEI_PER_ETHER)


def monthly_scam_report_ether(tx_lines: DataFrame, registry: DataFrame) -> DataFrame:
    """The monthly pivot with each amount also in Ether."""
    wide = monthly_scam_report(tx_lines, registry)
    return wide.withColumns({n.replace("_wei", "_ether"): wei_to_ether(F.col(n)) for n in PIVOT_COLUMNS})


def scam_ids_by_address(registry: DataFrame) -> DataFrame:
    """Each listed address with the ascending distinct ids of scams listing it."""
    return listings(registry).groupBy("address").agg(
        F.sort_array(F.collect_set("scam_id")).alias("scam_ids"))


SCAM_ADDRESSES_SQL = """
SELECT scam_id, unnest(addresses) AS address, category, status, url FROM scam_registry"""

SCAM_TRANSFERS_SQL = f"""WITH {R.SCAM_MATCHES}
SELECT block_time, recipient, value_wei, scam_id, category, status FROM matches"""

MONTHLY_SCAM_VALUE_SQL = f"""WITH {R.SCAM_MATCHES}
SELECT {R.month('day')} AS month, category, sum(value_wei) AS value_wei FROM matches GROUP BY ALL"""

DAILY_SCAM_VALUE_SQL = f"""WITH {R.SCAM_MATCHES}
SELECT day, category, sum(value_wei) AS value_wei FROM matches GROUP BY ALL"""

SCAM_CATEGORIES_SQL = """
SELECT category, count(*) AS scam_count FROM scam_registry GROUP BY category"""

SCAMS_BY_ADDRESS_SQL = """WITH l AS (
  SELECT scam_id, unnest(addresses) AS address FROM scam_registry)
SELECT address, list_sort(list(scam_id)) AS scam_ids, count(*) AS listings
FROM l WHERE address IS NOT NULL GROUP BY address"""

SCAM_TOTALS_SQL = f"""WITH {R.SCAM_MATCHES}
SELECT category, sum(value_wei) AS value_wei, count(*) AS transfer_rows FROM matches GROUP BY ALL"""

SCAM_VALUE_BY_STATUS_SQL = f"""WITH {R.SCAM_MATCHES}
SELECT category, status, sum(value_wei) AS value_wei, count(*) AS transfer_rows
FROM matches GROUP BY ALL"""

SCAM_SHARES_SQL = f"""WITH {R.SCAM_MATCHES},
totals AS (SELECT category, sum(value_wei) AS value_wei FROM matches GROUP BY ALL)
SELECT category, value_wei,
       CASE WHEN (SELECT sum(value_wei) FROM totals) <> 0 THEN
         CAST(CAST(value_wei AS VARCHAR) AS DOUBLE)
         / CAST(CAST((SELECT sum(value_wei) FROM totals) AS VARCHAR) AS DOUBLE) END AS share
FROM totals"""

LEADING_SCAM_BY_MONTH_SQL = f"""WITH {R.SCAM_MATCHES},
monthly AS (SELECT {R.month('day')} AS month, category, sum(value_wei) AS value_wei
            FROM matches GROUP BY ALL),
ranked AS (SELECT *, row_number() OVER (PARTITION BY month
                                        ORDER BY value_wei DESC, category ASC NULLS LAST) AS r
           FROM monthly)
SELECT month, category, value_wei FROM ranked WHERE r = 1"""

SCAM_FREQUENCY_SQL = f"""WITH {R.SCAM_MATCHES},
daily AS (SELECT day, category, sum(value_wei) AS value_wei FROM matches GROUP BY ALL)
SELECT category, count(*) AS active_days, min(day) AS first_day, max(day) AS last_day
FROM daily WHERE value_wei > 0 GROUP BY category"""

SCAM_ACTIVITY_SPAN_SQL = f"""WITH {R.SCAM_MATCHES}
SELECT scam_id, category, min(block_time) AS first_seen, max(block_time) AS last_seen,
       sum(value_wei) AS value_wei, count(*) AS transfer_rows
FROM matches GROUP BY scam_id, category"""

TOP_SCAM_RECIPIENTS_SQL = f"""WITH {R.TX_PARSED},
l AS (SELECT scam_id, unnest(addresses) AS address FROM scam_registry),
listed AS (SELECT address, count(DISTINCT scam_id) AS scams FROM l
           WHERE address IS NOT NULL GROUP BY address),
received AS (
  SELECT to_address AS address, sum(value_wei) AS received_wei FROM tx_parsed
  WHERE {R.SCAMS} AND to_address IN (SELECT address FROM listed) GROUP BY to_address),
ranked AS (
  SELECT r.address, r.received_wei, s.scams,
         row_number() OVER (ORDER BY r.received_wei DESC, r.address) AS rank
  FROM received r JOIN listed s ON r.address = s.address)
SELECT CAST(rank AS INTEGER) AS rank, address, received_wei, scams FROM ranked WHERE rank <= 20"""

UNMATCHED_SCAM_LISTINGS_SQL = f"""WITH {R.TX_PARSED},
l AS (SELECT scam_id, unnest(addresses) AS address FROM scam_registry),
listed AS (SELECT address, count(DISTINCT scam_id) AS scams FROM l
           WHERE address IS NOT NULL GROUP BY address)
SELECT address, regexp_full_match(address, '0x[0-9a-f]{{40}}') AS canonical, scams FROM listed
WHERE address NOT IN (SELECT to_address FROM tx_parsed WHERE {R.SCAMS} AND to_address IS NOT NULL)"""


def _pivot_sql(period: str) -> str:
    return f"""WITH {R.SCAM_MATCHES},
periods AS (SELECT {period} AS period, category, value_wei FROM matches)
SELECT period,
       CAST(coalesce(sum(value_wei) FILTER (WHERE category = 'Phishing'), 0) AS DECIMAL(38,0)) AS phishing_wei,
       CAST(coalesce(sum(value_wei) FILTER (WHERE category = 'Fake ICO'), 0) AS DECIMAL(38,0)) AS fake_ico_wei,
       CAST(coalesce(sum(value_wei) FILTER (WHERE category = 'Scamming'), 0) AS DECIMAL(38,0)) AS scamming_wei
FROM periods GROUP BY period"""


MONTHLY_SCAM_REPORT_SQL = _pivot_sql(R.month("day")).replace("SELECT period,", "SELECT period AS month,", 1)
DAILY_SCAM_REPORT_SQL = _pivot_sql("day").replace("SELECT period,", "SELECT period AS day,", 1)

MONTHLY_SCAM_REPORT_ETHER_SQL = f"""WITH wide AS ({MONTHLY_SCAM_REPORT_SQL})
SELECT month, phishing_wei, fake_ico_wei, scamming_wei,
       CAST(CAST(phishing_wei AS VARCHAR) AS DOUBLE) / 1e18 AS phishing_ether,
       CAST(CAST(fake_ico_wei AS VARCHAR) AS DOUBLE) / 1e18 AS fake_ico_ether,
       CAST(CAST(scamming_wei AS VARCHAR) AS DOUBLE) / 1e18 AS scamming_ether
FROM wide"""
