"""Checks of one export against another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import fields as fx
from ledgerlens.functions import reference_sql as R
from ledgerlens.functions import rules


def reconcile_blocks(tx_lines: DataFrame, block_lines: DataFrame) -> DataFrame:
    """Transactions found per block beside the number that the block states.

    Equal lines count once; they are compared by digest, so that whole lines are
    not shuffled.  ``status`` is no_block, conflict, complete, missing or surplus.
    """
    lines = rules.parse_transaction_lines(tx_lines, ("block_number",)).where(
        (F.col("n_fields") >= 7) & F.col("block_number").isNotNull())
    found = lines.select("block_number", F.unhex(F.sha2("raw_line", 256)).alias("line")).distinct().groupBy(
        "block_number").agg(F.count(F.lit(1)).alias("found"))
    blocks = fx.parse_lines(block_lines, {"block_number": lambda f: fx.as_long(fx.field(f, 0)),
                                          "stated": lambda f: fx.as_long(fx.field(f, 8))})
    stated = blocks.where((F.col("n_fields") == 9) & F.col("block_number").isNotNull() & F.col("stated").isNotNull()
                          ).groupBy("block_number").agg(F.min("stated").alias("low"), F.max("stated").alias("high"))
    both = found.join(stated, "block_number", "full").withColumns({
        "found": F.coalesce("found", F.lit(0)), "expected": F.when(F.col("low") == F.col("high"), F.col("low"))})
    status = (F.when(F.col("low").isNull(), "no_block").when(F.col("expected").isNull(), "conflict")
              .when(F.col("found") == F.col("expected"), "complete")
              .when(F.col("found") < F.col("expected"), "missing").otherwise("surplus"))
    return both.select("block_number", "expected", "found", status.alias("status"))


RECONCILE_BLOCKS_SQL = f"""WITH {R.TX_PARSED},
t AS (SELECT block_number, count(DISTINCT raw_line) AS found FROM tx_parsed
      WHERE n_fields >= 7 AND block_number IS NOT NULL GROUP BY block_number),
lines AS (SELECT string_split(raw_line, ',') AS f FROM block_lines),
numbers AS (SELECT {R.long_('f[1]')} AS block_number, {R.long_('f[9]')} AS stated FROM lines WHERE len(f) = 9),
b AS (SELECT block_number, min(stated) AS low, max(stated) AS high FROM numbers
      WHERE block_number IS NOT NULL AND stated IS NOT NULL GROUP BY block_number)
SELECT block_number, CASE WHEN low = high THEN low END AS expected, coalesce(found, 0) AS found,
       CASE WHEN low IS NULL THEN 'no_block' WHEN low <> high THEN 'conflict'
            WHEN coalesce(found, 0) = low THEN 'complete' WHEN coalesce(found, 0) < low THEN 'missing'
            ELSE 'surplus' END AS status
FROM t FULL JOIN b USING (block_number)"""
