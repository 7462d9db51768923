"""Transaction activity and gas, per UTC day and month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import fields as fx
from ledgerlens.functions import reference_sql as R
from ledgerlens.functions import rules


def exact_mean(total: Column, count: Column) -> Column:
    """An exact decimal sum divided by a count, as a double.

    The sum goes through its decimal text so that the last digits of a
    26-digit total survive, and every engine rounds the same way.
    """
    return total.cast("string").cast("double") / count


def _activity_by(rows: DataFrame, period: Column, name: str) -> DataFrame:
    grouped = rows.groupBy(period.alias(name)).agg(
        F.count(F.lit(1)).alias("tx_count"), F.try_sum("value_wei").alias("total_value_wei"))
    return grouped.select(name, "tx_count",
                          exact_mean(F.col("total_value_wei"), F.col("tx_count")).alias("mean_value_wei"),
                          "total_value_wei")


def daily_activity_totals(tx_lines: DataFrame) -> DataFrame:
    """Per UTC day: count, exact value sum and mean of activity-rule lines."""
    return _activity_by(rules.activity_rows(tx_lines), F.col("day"), "day")


def daily_activity(tx_lines: DataFrame) -> DataFrame:
    """Per UTC day: transaction count and mean value, zero values included."""
    return daily_activity_totals(tx_lines).drop("total_value_wei")


def monthly_activity(tx_lines: DataFrame) -> DataFrame:
    """Per UTC month: transaction count and mean value over transactions."""
    rows = rules.activity_rows(tx_lines)
    return _activity_by(rows, fx.month_of(F.col("day")), "month").drop("total_value_wei")


def _gas_by(rows: DataFrame, period: Column, name: str) -> DataFrame:
    grouped = rows.groupBy(period.alias(name)).agg(
        F.count(F.lit(1)).alias("_n"), F.try_sum("gas").alias("_gas"),
        F.try_sum("gas_price_wei").alias("_price"))
    return grouped.select(
        name,
        (F.col("_gas").cast("double") / F.col("_n")).alias("mean_gas"),
        (F.col("_price").cast("double") / F.col("_n")).alias("mean_gas_price_wei"))


def daily_gas(tx_lines: DataFrame) -> DataFrame:
    """Per UTC day: plain means of gas and gas price over gas-rule lines.

    Sums are carried as decimals so a day of extreme prices cannot overflow.
    """
    rows = rules.gas_rows(tx_lines).select(
        "day", F.col("gas").cast("decimal(38,0)").alias("gas"),
        F.col("gas_price_wei").cast("decimal(38,0)").alias("gas_price_wei"))
    return _gas_by(rows, F.col("day"), "day")


def monthly_gas(tx_lines: DataFrame) -> DataFrame:
    """Per UTC month: plain means of gas and gas price (not means of days)."""
    rows = rules.gas_rows(tx_lines).select(
        "day", F.col("gas").cast("decimal(38,0)").alias("gas"),
        F.col("gas_price_wei").cast("decimal(38,0)").alias("gas_price_wei"))
    return _gas_by(rows, fx.month_of(F.col("day")), "month")


def activity_and_gas(tx_lines: DataFrame, period: str = "day") -> DataFrame:
    """Activity and gas per UTC day or month from a single scan of the lines.

    Each line is parsed once and offered to both rules (as two rows, one per
    rule); one aggregation then yields tx_count, total_value_wei and
    mean_value_wei of the activity rule beside gas_lines, mean_gas and
    mean_gas_price_wei of the gas rule.  Parts a period lacks are NULL.
    """
    p = rules.parse_transaction_lines(
        tx_lines, rules.RULE_COLUMNS["activity"] + rules.RULE_COLUMNS["gas"])
    a_day = fx.epoch_to_day(F.col("epoch_number"))
    g_day = fx.epoch_to_day(F.col("epoch"))
    offers = F.array(
        F.struct(F.lit("a").alias("rule"), a_day.alias("day"),
                 F.col("value_rounded_wei").alias("value_wei"),
                 F.lit(None).cast("decimal(38,0)").alias("gas"),
                 F.lit(None).cast("decimal(38,0)").alias("gas_price_wei"),
                 rules.rule_predicate(p, "activity").alias("ok")),
        F.struct(F.lit("g").alias("rule"), g_day.alias("day"),
                 F.lit(None).cast("decimal(38,0)").alias("value_wei"),
                 F.col("gas").cast("decimal(38,0)").alias("gas"),
                 F.col("gas_price_wei").cast("decimal(38,0)").alias("gas_price_wei"),
                 rules.rule_predicate(p, "gas").alias("ok")))
    rows = (p.select(F.inline(offers)).where(F.col("ok"))
            .withColumn("period", F.col("day") if period == "day" else fx.month_of(F.col("day"))))
    is_a = F.col("rule") == "a"
    is_g = F.col("rule") == "g"
    grouped = rows.groupBy("period").agg(
        F.count_if(is_a).alias("tx_count"), F.try_sum("value_wei").alias("total_value_wei"),
        F.count_if(is_g).alias("gas_lines"), F.try_sum("gas").alias("_gas"),
        F.try_sum("gas_price_wei").alias("_price"))
    gas_n = F.nullif(F.col("gas_lines"), F.lit(0))
    return grouped.select(
        F.col("period").alias(period),
        F.nullif(F.col("tx_count"), F.lit(0)).alias("tx_count"),
        "total_value_wei",
        exact_mean(F.col("total_value_wei"), F.nullif(F.col("tx_count"), F.lit(0))).alias("mean_value_wei"),
        gas_n.alias("gas_lines"),
        (F.col("_gas").cast("double") / gas_n).alias("mean_gas"),
        (F.col("_price").cast("double") / gas_n).alias("mean_gas_price_wei"))


def daily_active_addresses(tx_lines: DataFrame) -> DataFrame:
    """Per UTC day: transfers and exact distinct senders, recipients and addresses.

    Transfers: exactly 7 fields with integer value and timestamp.  Addresses are
    compared as written; the empty recipient of contract creations is not an
    address.  Each line is offered once per side (plus once to count it), the
    (day, address) pairs are de-duplicated by one shuffle, and a second small
    aggregation counts them per day: one scan, and no task ever holds a day's
    set of addresses.
    """
    t = rules.transfers(tx_lines, positive=False, timed=True)
    none = F.lit(None).cast("string")
    sides = F.array(F.struct(F.lit("t").alias("side"), none.alias("address")),
                    F.struct(F.lit("s").alias("side"), F.col("sender").alias("address")),
                    F.struct(F.lit("r").alias("side"), F.col("recipient").alias("address")))
    ends = t.select("day", F.inline(sides)).where((F.col("side") == "t") | (F.col("address") != ""))
    per_key = ends.groupBy("day", "address").agg(
        F.count_if(F.col("side") == "t").alias("_transfers"),
        F.max((F.col("side") == "s").cast("int")).alias("_sends"),
        F.max((F.col("side") == "r").cast("int")).alias("_receives"))
    return per_key.groupBy("day").agg(
        F.try_sum("_transfers").cast("bigint").alias("transfers"),
        F.try_sum(F.when(F.col("address").isNotNull(), F.col("_sends"))).alias("_s"),
        F.try_sum(F.when(F.col("address").isNotNull(), F.col("_receives"))).alias("_r"),
        F.count("address").alias("addresses")
    ).select("day", "transfers", F.coalesce(F.col("_s"), F.lit(0)).cast("bigint").alias("senders"),
             F.coalesce(F.col("_r"), F.lit(0)).cast("bigint").alias("recipients"),
             F.col("addresses").cast("bigint").alias("addresses"))


def sender_retention(tx_lines: DataFrame) -> DataFrame:
    """Per month in which senders started, and later month: how many of them sent, and how often."""
    tx = rules.strict_transactions(tx_lines).where(F.col("from_address") != "")
    months = tx.groupBy(F.col("from_address").alias("sender"), fx.month_of(F.to_date("block_time")).alias("month")).agg(
        F.count(F.lit(1)).alias("n"))
    started = months.withColumn("cohort", F.min("month").over(Window.partitionBy("sender")))
    active = started.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("n").alias("tx_count"))
    # All senders of a cohort are active in its own month.
    size = F.max(F.when(F.col("month").eqNullSafe(F.col("cohort")), F.col("active"))).over(Window.partitionBy("cohort"))
    return active.withColumn("cohort_size", size).select(
        "cohort", "month", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"), "tx_count")


DAILY_ACTIVITY_SQL = f"""WITH {R.ACTIVITY_ROWS}
SELECT day, count(*) AS tx_count, {R.mean('sum(value_wei)', 'count(*)')} AS mean_value_wei
FROM activity GROUP BY day"""

MONTHLY_ACTIVITY_SQL = f"""WITH {R.ACTIVITY_ROWS}
SELECT {R.month('day')} AS month, count(*) AS tx_count,
       {R.mean('sum(value_wei)', 'count(*)')} AS mean_value_wei
FROM activity GROUP BY 1"""

DAILY_GAS_SQL = f"""WITH {R.GAS_ROWS}
SELECT day, CAST(sum(CAST(gas AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS mean_gas,
       CAST(sum(CAST(gas_price_wei AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS mean_gas_price_wei
FROM gas_rows GROUP BY day"""

MONTHLY_GAS_SQL = f"""WITH {R.GAS_ROWS}
SELECT {R.month('day')} AS month, CAST(sum(CAST(gas AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS mean_gas,
       CAST(sum(CAST(gas_price_wei AS DECIMAL(38,0))) AS DOUBLE) / count(*) AS mean_gas_price_wei
FROM gas_rows GROUP BY 1"""

DAILY_ACTIVE_ADDRESSES_SQL = f"""WITH {R.TX_PARSED},
t AS (SELECT {R.day('epoch')} AS day, from_address, to_address FROM tx_parsed WHERE {R.TIMED_TRANSFER}),
ends AS (SELECT day, from_address AS address FROM t WHERE from_address <> ''
         UNION ALL SELECT day, to_address FROM t WHERE to_address <> '')
SELECT t.day, t.transfers, coalesce(s.senders, 0) AS senders, coalesce(r.recipients, 0) AS recipients,
       coalesce(a.addresses, 0) AS addresses
FROM (SELECT day, count(*) AS transfers FROM t GROUP BY day) t
LEFT JOIN (SELECT day, count(DISTINCT from_address) AS senders FROM t WHERE from_address <> '' GROUP BY day) s
  ON t.day = s.day
LEFT JOIN (SELECT day, count(DISTINCT to_address) AS recipients FROM t WHERE to_address <> '' GROUP BY day) r
  ON t.day = r.day
LEFT JOIN (SELECT day, count(DISTINCT address) AS addresses FROM ends GROUP BY day) a ON t.day = a.day"""

SENDER_RETENTION_SQL = f"""WITH {R.TX_PARSED},
months AS (SELECT from_address AS sender, {R.month(R.day('epoch'))} AS month, count(*) AS n
           FROM tx_parsed WHERE {R.STRICT} AND from_address <> '' GROUP BY ALL),
started AS (SELECT *, min(month) OVER (PARTITION BY sender) AS cohort FROM months),
sizes AS (SELECT cohort, count(DISTINCT sender) AS cohort_size FROM started GROUP BY cohort)
SELECT s.cohort, month, cohort_size, count(*) AS active, count(*) / cohort_size AS retention, sum(n) AS tx_count
FROM started s JOIN sizes ON s.cohort IS NOT DISTINCT FROM sizes.cohort GROUP BY s.cohort, month, cohort_size"""
