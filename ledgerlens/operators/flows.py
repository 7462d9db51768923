"""Money flows over ordinary and internal transfers: statements, exposure, cash-outs.

Payments are first summed per sender, recipient and month, so that the busiest
addresses are small before any join sees them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.functions import fields as fx
from ledgerlens.functions import reference_sql as R
from ledgerlens.functions import rules
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.scams import listed_addresses
from ledgerlens.session import shared_dir


def _checkpoint(df: DataFrame) -> DataFrame:
    shared_dir(df.sparkSession)
    return df.checkpoint()


def monthly_address_balances(lines: DataFrame) -> DataFrame:
    """Opening balance, received, sent and closing balance per address and month.

    Every positive transfer counts for both of its sides.  Balances start at zero
    with an address's first month; they may be negative, because fees, mined coins
    and earlier history are not in the lines.  A total beyond 38 digits is NULL.
    """
    t = rules.transfers(lines, positive=True)
    nothing = F.lit(0).cast(fx.WEI)
    sides = F.array(
        F.struct(F.col("recipient").alias("address"), F.col("value_wei").alias("received"), nothing.alias("sent")),
        F.struct(F.col("sender").alias("address"), nothing.alias("received"), F.col("value_wei").alias("sent")))
    months = (t.select(fx.month_of(F.col("day")).alias("month"), F.inline(sides)).where(F.col("address") != "")
              .groupBy("address", "month").agg(F.try_sum("received").alias("received_wei"),
                                               F.try_sum("sent").alias("sent_wei")))
    by_month = Window.partitionBy("address").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # A balance is unknown from the first month on whose change is.
    known = ~F.bool_or(F.col("change").isNull()).over(so_far)
    closed = months.withColumn("change", F.try_subtract("received_wei", "sent_wei")).withColumn(
        "closing_wei", F.when(known, F.try_sum("change").over(so_far)))
    return closed.select("address", "month", F.lag("closing_wei", 1, 0).over(by_month).cast(fx.WEI).alias("opening_wei"),
                         "received_wei", "sent_wei", "closing_wei")


def monthly_payments(lines: DataFrame) -> DataFrame:
    """(sender, recipient, month, value_wei, transfers) of positive transfers with a recipient."""
    t = rules.transfers(lines, positive=True).where(F.col("recipient") != "")
    return t.groupBy("sender", "recipient", fx.month_of(F.col("day")).alias("month")).agg(
        F.try_sum("value_wei").alias("value_wei"), F.count(F.lit(1)).alias("transfers"))


def stored_payments(lines: DataFrame) -> DataFrame:
    """The monthly payments, kept for the steps that go over them again and again."""
    return _checkpoint(monthly_payments(lines))


def payment_steps(payments: DataFrame, start: DataFrame, steps: int, barred: DataFrame | None = None) -> DataFrame:
    """(address, step): how few payments lead from the ``start`` addresses to an address.

    Addresses in ``barred`` are neither returned nor followed.
    """
    def allowed(addresses: DataFrame) -> DataFrame:
        return addresses if barred is None else addresses.join(broadcast_if_small(barred), "address", "left_anti")

    reached = _checkpoint(allowed(start.select("address").distinct()).withColumn("step", F.lit(0)))
    for step in range(1, steps + 1):
        payers = reached.where(F.col("step") == step - 1).select(F.col("address").alias("sender"))
        paid = payments.join(broadcast_if_small(payers), "sender", "left_semi").select(
            F.col("recipient").alias("address")).distinct()
        new = allowed(paid).join(broadcast_if_small(reached.select("address")), "address", "left_anti")
        reached = _checkpoint(reached.unionByName(new.withColumn("step", F.lit(step))))
    return reached


def scam_exposure_value(lines: DataFrame, registry: DataFrame, hops: int = 3, payments: DataFrame | None = None) -> DataFrame:
    """Value, transfers and recipients per hop away from listed scam addresses, and month.

    ``payments`` are the ``stored_payments`` of the lines, if they exist already.
    """
    payments = stored_payments(lines) if payments is None else payments
    steps = payment_steps(payments, listed_addresses(registry), hops)
    payers = broadcast_if_small(steps.select(F.col("address").alias("sender"), (F.col("step") + 1).alias("hop")))
    reached = broadcast_if_small(steps.select(F.col("address").alias("recipient"), F.col("step").alias("hop")))
    per_recipient = payments.join(payers, "sender").join(reached, ["recipient", "hop"]).groupBy(
        "hop", "month", "recipient").agg(fx.sum_of_sums("value_wei").alias("value_wei"), F.sum("transfers").alias("transfers"))
    return per_recipient.groupBy("hop", "month").agg(
        fx.sum_of_sums("value_wei").alias("value_wei"), F.sum("transfers").alias("transfers"),
        F.count(F.lit(1)).alias("recipients"))


def scam_cash_outs(lines: DataFrame, registry: DataFrame, labels: DataFrame, intermediaries: int = 2,
                   payments: DataFrame | None = None) -> DataFrame:
    """What named services received from scam addresses, directly or through intermediaries.

    Money is not followed through a service, since what leaves it belongs to others.
    ``payments`` are the ``stored_payments`` of the lines, if they exist already.
    """
    services = _checkpoint(labels.groupBy(F.col("address").alias("service")).agg(
        F.sort_array(F.collect_set("contract_name")).alias("names")))
    payments = stored_payments(lines) if payments is None else payments
    steps = payment_steps(payments, listed_addresses(registry), intermediaries,
                          barred=services.select(F.col("service").alias("address")))
    arrived = payments.withColumnRenamed("recipient", "service").join(broadcast_if_small(services), "service")
    per_sender = arrived.join(broadcast_if_small(steps.withColumnRenamed("address", "sender")), "sender").groupBy(
        "service", "step", "names", "sender").agg(
        fx.sum_of_sums("value_wei").alias("value_wei"), F.sum("transfers").alias("transfers"))
    return per_sender.groupBy("service", "step", "names").agg(
        fx.sum_of_sums("value_wei").alias("value_wei"), F.sum("transfers").alias("transfers"),
        F.count(F.lit(1)).alias("senders"))


def scam_money_trail(lines: DataFrame, registry: DataFrame) -> DataFrame:
    """Every address that scam money can have reached: first block, transfers and value.

    A transfer to a listed address is suspect, and so is one whose sender received a
    suspect transfer in the same or a lower block.  The lowest such block of each
    address is followed from payment to payment until none falls any more; only
    addresses whose block has just fallen pay on in the next round.
    """
    p = rules.parse_transaction_lines(lines, ("block_number", "from_address", "to_address", "value_wei"))
    transfers = p.where((p["n_fields"] == 7) & p["block_number"].isNotNull() & (p["value_wei"] > 0) & (p["to_address"] != "")).select(
        "block_number", F.col("from_address").alias("sender"), F.col("to_address").alias("recipient"), "value_wei")
    listed = broadcast_if_small(listed_addresses(registry).select(F.col("address").alias("recipient"), F.lit(True).alias("listed")))
    paid = transfers.groupBy("sender", "recipient", "block_number").agg(
        F.count(F.lit(1)).alias("transfers"), F.try_sum("value_wei").alias("value_wei"))
    paid = _checkpoint(paid.join(listed, "recipient", "left").withColumn("listed", F.coalesce("listed", F.lit(False))))

    lowest = F.min("block_number").alias("first_block")
    reached = _checkpoint(paid.where("listed").groupBy(F.col("recipient").alias("sender")).agg(lowest))
    fallen = reached
    while not fallen.isEmpty():
        onward = paid.where(~F.col("listed")).join(broadcast_if_small(fallen), "sender").where(
            F.col("block_number") >= F.col("first_block")).groupBy(F.col("recipient").alias("sender")).agg(lowest)
        known = reached.withColumnRenamed("first_block", "known")
        fallen = _checkpoint(onward.join(known, "sender", "left").where(
            F.col("known").isNull() | (F.col("first_block") < F.col("known"))).drop("known"))
        reached = _checkpoint(reached.unionByName(fallen).groupBy("sender").agg(F.min("first_block").alias("first_block")))

    suspect = paid.join(broadcast_if_small(reached), "sender", "left").where(
        F.col("listed") | (F.col("block_number") >= F.col("first_block")))
    return suspect.groupBy(F.col("recipient").alias("address")).agg(
        F.bool_or("listed").alias("listed"), lowest, F.sum("transfers").alias("transfers"), fx.sum_of_sums("value_wei").alias("value_wei"))


_ALL_TRANSFERS = f"""{R.tx_parsed("(SELECT raw_line FROM tx_lines UNION ALL SELECT raw_line FROM internal_lines)")},
paid AS (SELECT from_address AS sender, to_address AS recipient, value_wei, {R.month(R.day('epoch'))} AS month
         FROM tx_parsed WHERE n_fields = 7 AND value_wei > 0 AND epoch IS NOT NULL)"""

_LISTED = """
listed AS (SELECT DISTINCT address FROM (SELECT unnest(addresses) AS address FROM scam_registry)
           WHERE address IS NOT NULL)"""

MONTHLY_ADDRESS_BALANCES_SQL = f"""WITH {_ALL_TRANSFERS},
sides AS (SELECT recipient AS address, month, value_wei AS received, 0 AS sent FROM paid
          UNION ALL SELECT sender, month, 0, value_wei FROM paid),
months AS (SELECT address, month, sum(received) AS received_wei, sum(sent) AS sent_wei
           FROM sides WHERE address <> '' GROUP BY address, month),
closed AS (SELECT *, sum(received_wei - sent_wei) OVER (PARTITION BY address ORDER BY month) AS closing_wei FROM months)
SELECT address, month, coalesce(lag(closing_wei) OVER (PARTITION BY address ORDER BY month), 0) AS opening_wei,
       received_wei, sent_wei, closing_wei
FROM closed"""

SCAM_EXPOSURE_VALUE_SQL = f"""WITH {_ALL_TRANSFERS}, {_LISTED},
p AS (SELECT * FROM paid WHERE recipient <> ''),
h0 AS (SELECT address, 0 AS hop FROM listed),
h1 AS (FROM h0 UNION ALL SELECT DISTINCT recipient, 1 FROM p WHERE sender IN (SELECT address FROM h0 WHERE hop = 0)
       AND recipient NOT IN (SELECT address FROM h0)),
h2 AS (FROM h1 UNION ALL SELECT DISTINCT recipient, 2 FROM p WHERE sender IN (SELECT address FROM h1 WHERE hop = 1)
       AND recipient NOT IN (SELECT address FROM h1)),
h3 AS (FROM h2 UNION ALL SELECT DISTINCT recipient, 3 FROM p WHERE sender IN (SELECT address FROM h2 WHERE hop = 2)
       AND recipient NOT IN (SELECT address FROM h2))
SELECT r.hop, month, sum(value_wei) AS value_wei, count(*) AS transfers, count(DISTINCT recipient) AS recipients
FROM p JOIN h3 s ON sender = s.address JOIN h3 r ON recipient = r.address AND r.hop = s.hop + 1
GROUP BY r.hop, month"""

SCAM_CASH_OUTS_SQL = f"""WITH {_ALL_TRANSFERS}, {_LISTED},
p AS (SELECT * FROM paid WHERE recipient <> ''),
services AS (SELECT address AS service, coalesce(list_sort(list(DISTINCT contract_name)
             FILTER (WHERE contract_name IS NOT NULL)), []) AS names FROM contract_labels GROUP BY address),
s0 AS (SELECT address, 0 AS step FROM listed WHERE address NOT IN (SELECT service FROM services)),
s1 AS (FROM s0 UNION ALL SELECT DISTINCT recipient, 1 FROM p WHERE sender IN (SELECT address FROM s0)
       AND recipient NOT IN (SELECT address FROM s0) AND recipient NOT IN (SELECT service FROM services)),
s2 AS (FROM s1 UNION ALL SELECT DISTINCT recipient, 2 FROM p WHERE sender IN (SELECT address FROM s1 WHERE step = 1)
       AND recipient NOT IN (SELECT address FROM s1) AND recipient NOT IN (SELECT service FROM services))
SELECT service, step, names, sum(value_wei) AS value_wei, count(*) AS transfers, count(DISTINCT sender) AS senders
FROM p JOIN services ON recipient = service JOIN s2 ON sender = s2.address GROUP BY service, step, names"""

SCAM_MONEY_TRAIL_SQL = f"""WITH RECURSIVE {_ALL_TRANSFERS}, {_LISTED},
moved AS (SELECT from_address AS sender, to_address AS recipient, block_number, value_wei,
                 to_address IN (SELECT address FROM listed) AS listed
          FROM tx_parsed WHERE n_fields = 7 AND block_number IS NOT NULL AND value_wei > 0 AND to_address <> ''),
reached AS (SELECT DISTINCT recipient AS address, block_number FROM moved WHERE listed
            UNION SELECT m.recipient, m.block_number FROM reached r JOIN moved m
                  ON m.sender = r.address AND m.block_number >= r.block_number),
firsts AS (SELECT address, min(block_number) AS first_block FROM reached GROUP BY address)
SELECT recipient AS address, bool_or(listed) AS listed, min(block_number) AS first_block, count(*) AS transfers,
       sum(value_wei) AS value_wei
FROM moved LEFT JOIN firsts ON sender = address WHERE listed OR block_number >= first_block GROUP BY recipient"""
