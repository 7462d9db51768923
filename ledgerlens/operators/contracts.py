"""Value received by recipients and contracts, and the contract rankings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import fields as fx
from ledgerlens.functions import reference_sql as R
from ledgerlens.functions import rules
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.ranking import top_k, top_k_per_group


def scan_contracts(contract_lines: DataFrame) -> DataFrame:
    """Field 0 of every five-field contract line, exactly as written, repeats kept."""
    f = fx.split_fields("raw_line")
    return (contract_lines.select(f.alias("_f"))
            .where(F.size("_f") == 5).select(fx.field("_f", 0).alias("address")))


def contract_row_counts(contract_lines: DataFrame) -> DataFrame:
    """How many five-field lines list each contract address."""
    return scan_contracts(contract_lines).groupBy("address").agg(
        F.count(F.lit(1)).alias("line_count"))


def scan_mixed_lines(lines: DataFrame) -> DataFrame:
    """Transaction and contract lines read as one input, told apart by shape.

    Seven fields with an integer value make a 'transfer' to field 2; five
    fields make a 'contract' at field 0; other lines give nothing.
    """
    p = rules.parse_transaction_lines(lines, ("to_address", "value_wei"))
    n = F.col("n_fields")
    kind = F.when((n == 7) & F.col("value_wei").isNotNull(), F.lit("transfer")).when(n == 5, F.lit("contract"))
    address = F.when(n == 7, F.col("to_address")).otherwise(F.substring_index("raw_line", ",", 1))
    return (p.select(kind.alias("kind"), address.alias("address"), F.when(n == 7, F.col("value_wei")).alias("value_wei"))
            .where(F.col("kind").isNotNull()))


def value_by_recipient(tx_lines: DataFrame) -> DataFrame:
    """Exact total and count of positive transfers per recipient ('' kept).

    Partial aggregation before the shuffle absorbs the hottest recipients.
    """
    t = rules.transfers(tx_lines, positive=True, timed=False)
    return t.groupBy(F.col("recipient")).agg(
        F.try_sum("value_wei").alias("total_wei"),
        F.count(F.lit(1)).alias("transfer_count"))


def _receipts_from_mixed(mixed: DataFrame) -> DataFrame:
    """Positive totals of recipients that are contracts, from classified lines.

    Transfers and contract names meet in a single aggregation keyed by
    address, so the semi join costs no shuffle beyond the one the totals need
    and repeated contract lines cannot multiply a total.
    """
    positive = (F.col("kind") == "transfer") & (F.col("value_wei") > 0)
    grouped = mixed.groupBy("address").agg(
        F.try_sum(F.when(positive, F.col("value_wei"))).alias("total_wei"),
        F.bool_or(positive).alias("_received"), F.bool_or(F.col("kind") == "contract").alias("_contract"))
    return grouped.where(F.col("_contract") & F.col("_received")).select("address", "total_wei")


def contract_receipts(tx_lines: DataFrame, contract_lines: DataFrame) -> DataFrame:
    """Positive value received by every known contract (one row per address)."""
    t = rules.transfers(tx_lines, positive=True, timed=False).select(
        F.lit("transfer").alias("kind"), F.col("recipient").alias("address"), "value_wei")
    c = scan_contracts(contract_lines).select(
        F.lit("contract").alias("kind"), "address", F.lit(None).cast(fx.WEI).alias("value_wei"))
    return _receipts_from_mixed(t.unionByName(c))


def rank_order():
    """Largest total first (NULL stands for one beyond 38 digits), ties broken by ascending address."""
    return (F.col("total_wei").desc_nulls_first(), F.col("address").asc())


def top_contracts(mixed_lines: DataFrame, k: int = 10) -> DataFrame:
    """The k contracts that received the most positive value, ranked from 1.

    Takes transaction and contract lines as one input (``scan_mixed_lines``).
    """
    receipts = _receipts_from_mixed(scan_mixed_lines(mixed_lines))
    return top_k(receipts, rank_order(), k).select(
        F.col("rank").cast("int"), "address", "total_wei")


def monthly_top_contracts(tx_lines: DataFrame, contract_lines: DataFrame, k: int = 10) -> DataFrame:
    """The k contracts with the most positive value received in each UTC month."""
    t = rules.transfers(tx_lines, positive=True, timed=True)
    monthly = t.groupBy(fx.month_of(F.col("day")).alias("month"),
                        F.col("recipient").alias("address")).agg(
        F.try_sum("value_wei").alias("total_wei"))
    contracts = scan_contracts(contract_lines).distinct()
    known = monthly.join(contracts, "address", "left_semi")
    ranked = top_k_per_group(known, ["month"], rank_order(), k, spread=["address"])
    return ranked.select("month", F.col("rank").cast("int"), "address", "total_wei")


def contract_value_share(tx_lines: DataFrame, contract_lines: DataFrame, k: int = 10) -> DataFrame:
    """Top-k contracts with their share of all value received by contracts.

    The grand total is a scalar subquery, so no row is paired with every other.
    """
    receipts = contract_receipts(tx_lines, contract_lines)
    grand = receipts.agg(fx.sum_of_sums("total_wei").cast("double")).scalar()
    ranked = top_k(receipts, rank_order(), k)
    share = F.col("total_wei").cast("double") / grand
    running = Window.orderBy("rank").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranked.withColumn("share", share)
            .withColumn("cumulative_share", F.try_sum("share").over(running))
            .select(F.col("rank").cast("int"), "address", "total_wei", "share", "cumulative_share"))


def label_contracts(top: DataFrame, labels: DataFrame) -> DataFrame:
    """Attach every exactly matching hand-made label; unlabelled rows stay."""
    return top.join(labels, "address", "left").select(
        "rank", "address", "total_wei", "contract_name", "contract_kind")


VALUE_BY_RECIPIENT_SQL = f"""WITH {R.RECIPIENT_TOTALS}
SELECT recipient, total_wei, transfer_count FROM recipient_totals"""

CONTRACT_RECEIPTS_SQL = f"""WITH {R.RECIPIENT_TOTALS}, {R.CONTRACT_ADDRESSES}
SELECT recipient AS address, total_wei FROM recipient_totals
WHERE recipient IN (SELECT address FROM contract_addresses)"""

CONTRACT_ROW_COUNTS_SQL = f"""WITH {R.CONTRACT_ADDRESSES}
SELECT address, count(*) AS line_count FROM contract_addresses GROUP BY address"""

SCAN_CONTRACTS_SQL = f"""WITH {R.CONTRACT_ADDRESSES} SELECT address FROM contract_addresses"""

SCAN_MIXED_LINES_SQL = f"""WITH all_lines AS (
  SELECT raw_line FROM tx_lines UNION ALL SELECT raw_line FROM contract_lines),
split AS (SELECT string_split(raw_line, ',') AS f FROM all_lines)
SELECT CASE WHEN len(f) = 7 THEN 'transfer' ELSE 'contract' END AS kind,
       CASE WHEN len(f) = 7 THEN f[3] ELSE f[1] END AS address,
       CASE WHEN len(f) = 7 THEN {R.wei('f[4]')} END AS value_wei
FROM split WHERE (len(f) = 7 AND {R.wei('f[4]')} IS NOT NULL) OR len(f) = 5"""

MIXED_RANKED = f"""all_lines AS (
  SELECT raw_line FROM tx_lines UNION ALL SELECT raw_line FROM contract_lines),
mixed_split AS (SELECT string_split(raw_line, ',') AS f FROM all_lines),
mixed_totals AS (
  SELECT f[3] AS address, sum({R.wei('f[4]')}) AS total_wei
  FROM mixed_split WHERE len(f) = 7 AND {R.wei('f[4]')} > 0 GROUP BY f[3]),
mixed_contracts AS (SELECT f[1] AS address FROM mixed_split WHERE len(f) = 5),
ranked AS (
  SELECT address, total_wei, row_number() OVER (ORDER BY total_wei DESC, address) AS rank
  FROM mixed_totals WHERE address IN (SELECT address FROM mixed_contracts))"""

TOP_CONTRACTS_REPORT_SQL = f"""WITH {MIXED_RANKED}
SELECT CAST(rank AS INTEGER) AS rank, address, total_wei FROM ranked WHERE rank <= 10"""

MONTHLY_TOP_CONTRACTS_SQL = f"""WITH {R.TX_PARSED}, {R.CONTRACT_ADDRESSES},
monthly AS (
  SELECT {R.month(R.day('epoch'))} AS month, to_address AS address, sum(value_wei) AS total_wei
  FROM tx_parsed WHERE n_fields = 7 AND value_wei > 0 AND epoch IS NOT NULL
    AND to_address IN (SELECT address FROM contract_addresses)
  GROUP BY ALL),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY month ORDER BY total_wei DESC, address) AS rank
  FROM monthly)
SELECT month, CAST(rank AS INTEGER) AS rank, address, total_wei FROM ranked WHERE rank <= 10"""

CONTRACT_VALUE_SHARE_SQL = f"""WITH {R.RECIPIENT_TOTALS}, {R.CONTRACT_ADDRESSES},
receipts AS (
  SELECT recipient AS address, total_wei FROM recipient_totals
  WHERE recipient IN (SELECT address FROM contract_addresses)),
ranked AS (
  SELECT address, total_wei,
         CAST(total_wei AS DOUBLE) / (SELECT CAST(sum(total_wei) AS DOUBLE) FROM receipts) AS share,
         row_number() OVER (ORDER BY total_wei DESC, address) AS rank
  FROM receipts)
SELECT CAST(rank AS INTEGER) AS rank, address, total_wei, share,
       sum(share) OVER (ORDER BY rank ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cumulative_share
FROM ranked WHERE rank <= 10"""

LABELLED_TOP_CONTRACTS_SQL = f"""WITH {MIXED_RANKED}
SELECT CAST(r.rank AS INTEGER) AS rank, r.address, r.total_wei, l.contract_name, l.contract_kind
FROM ranked r LEFT JOIN contract_labels l ON r.address = l.address
WHERE r.rank <= 10"""


def contract_gas_trend(tx_lines: DataFrame, contract_lines: DataFrame, k: int = 10) -> DataFrame:
    """Monthly transactions, mean gas and share of gas by kind of recipient.

    Kinds: ``top`` for the k contracts that received the most value of all, other
    ``contract``s, ``creation`` for no recipient, and ``other`` addresses.  Gas is
    summed per recipient before recipients are looked up.
    """
    p = rules.parse_transaction_lines(tx_lines, (*rules.RULE_COLUMNS["gas"], "to_address"))
    per_recipient = p.where(rules.rule_predicate(p, "gas")).groupBy(
        fx.month_of(fx.epoch_to_day(F.col("epoch"))).alias("month"), F.col("to_address").alias("address")).agg(
        F.count(F.lit(1)).alias("n"), F.try_sum(F.col("gas").cast(fx.WEI)).alias("gas"))
    known = broadcast_if_small(scan_contracts(contract_lines).distinct().withColumn("known", F.lit(True)))
    top = top_contracts(tx_lines.select("raw_line").unionByName(contract_lines), k).select("address", F.lit(True).alias("top"))
    group = (F.when(F.col("top"), "top").when(F.col("known"), "contract")
             .when(F.col("address") == "", "creation").otherwise("other"))
    groups = per_recipient.join(known, "address", "left").join(F.broadcast(top), "address", "left").groupBy(
        "month", group.alias("recipient_group")).agg(F.sum("n").alias("tx_count"), F.try_sum("gas").alias("gas"))
    month_gas = F.try_sum("gas").over(Window.partitionBy("month")).cast("double")
    total = F.col("gas").cast("double")
    return groups.select("month", "recipient_group", "tx_count", (total / F.col("tx_count")).alias("mean_gas"),
                         F.try_divide(total, month_gas).alias("gas_share"))


CONTRACT_GAS_TREND_SQL = f"""WITH {R.RECIPIENT_TOTALS}, {R.CONTRACT_ADDRESSES},
top AS (SELECT recipient FROM recipient_totals WHERE recipient IN (SELECT address FROM contract_addresses)
        ORDER BY total_wei DESC, recipient LIMIT 10),
lines AS (SELECT {R.month(R.day('epoch'))} AS month, CAST(gas AS DECIMAL(38,0)) AS gas,
                 CASE WHEN to_address IN (SELECT recipient FROM top) THEN 'top'
                      WHEN to_address IN (SELECT address FROM contract_addresses) THEN 'contract'
                      WHEN to_address = '' THEN 'creation' ELSE 'other' END AS recipient_group
          FROM tx_parsed WHERE {R.GAS}),
months AS (SELECT month, sum(gas) AS month_gas FROM lines GROUP BY month)
SELECT month, recipient_group, count(*) AS tx_count, CAST(sum(gas) AS DOUBLE) / count(*) AS mean_gas,
       CAST(sum(gas) AS DOUBLE) / nullif(CAST(any_value(month_gas) AS DOUBLE), 0) AS gas_share
FROM lines JOIN months USING (month) GROUP BY month, recipient_group"""
