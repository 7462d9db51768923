"""Transaction line scans: typed rows, quarantine, rule quality and repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import reference_sql as R
from ledgerlens.functions import rules
from ledgerlens.operators.joins import broadcast_if_small


def scan_transactions(lines: DataFrame) -> DataFrame:
    """Typed transactions from lines whose seven fields all parse.

    One row per accepted line occurrence; the empty recipient is NULL.
    """
    return rules.strict_transactions(lines)


def rejected_transaction_lines(lines: DataFrame) -> DataFrame:
    """Lines the strict scan rejects, unchanged, with the first failing check."""
    p = rules.parse_transaction_lines(lines, rules.RULE_COLUMNS["strict"])
    reason = rules.rejection_reason(p)
    return p.select("raw_line", reason.alias("reason")).where(F.col("reason").isNotNull())


def transaction_line_quality(lines: DataFrame) -> DataFrame:
    """Accepted and rejected line counts under each job's rule, in one pass."""
    needed = {c for r in rules.RULES for c in rules.RULE_COLUMNS[r]}
    p = rules.parse_transaction_lines(lines, needed)
    counts = p.agg(
        F.count(F.lit(1)).alias("total"),
        *[F.count_if(rules.rule_predicate(p, r)).alias(r) for r in rules.RULES],
    )
    stacked = ", ".join(f"'{r}', `{r}`" for r in rules.RULES)
    return counts.selectExpr(f"stack({len(rules.RULES)}, {stacked}) AS (rule, accepted)", "total") \
        .select("rule", F.col("accepted").cast("bigint").alias("accepted"),
                (F.col("total") - F.col("accepted")).cast("bigint").alias("rejected"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Lines, compared byte for byte, that occur more than once, with copies.

    Hashes are counted first, so only lines whose hash repeats are moved and compared.
    """
    hashed = lines.select("raw_line", F.xxhash64("raw_line").alias("_hash"))
    repeated = hashed.groupBy("_hash").count().where("count > 1").select("_hash")
    lines = hashed.join(broadcast_if_small(repeated), "_hash", "left_semi")
    return (lines.groupBy("raw_line").agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


SCAN_TRANSACTIONS_SQL = f"""WITH {R.TX_PARSED}
SELECT block_number, from_address, NULLIF(to_address, '') AS to_address, value_wei, gas,
       gas_price_wei, {R.time('epoch')} AS block_time
FROM tx_parsed WHERE {R.STRICT}"""

REJECTED_TRANSACTION_LINES_SQL = f"""WITH {R.TX_PARSED}
SELECT raw_line,
       CASE WHEN n_fields <> 7 THEN 'field_count'
            WHEN block_number IS NULL THEN 'block_number'
            WHEN value_wei IS NULL THEN 'value'
            WHEN gas IS NULL THEN 'gas'
            WHEN gas_price_wei IS NULL THEN 'gas_price'
            ELSE 'block_timestamp' END AS reason
FROM tx_parsed WHERE NOT ({R.STRICT})"""

TRANSACTION_LINE_QUALITY_SQL = f"""WITH {R.TX_PARSED},
flags AS (
  SELECT ({R.ACTIVITY}) AS activity, coalesce({R.CONTRACTS}, false) AS contracts,
         ({R.GAS}) AS gas, ({R.SCAMS}) AS scams FROM tx_parsed)
SELECT 'activity' AS rule, count_if(activity) AS accepted, count(*) - count_if(activity) AS rejected FROM flags
UNION ALL SELECT 'contracts', count_if(contracts), count(*) - count_if(contracts) FROM flags
UNION ALL SELECT 'gas', count_if(gas), count(*) - count_if(gas) FROM flags
UNION ALL SELECT 'scams', count_if(scams), count(*) - count_if(scams) FROM flags"""

REPEATED_TRANSACTION_LINES_SQL = """
SELECT raw_line, count(*) AS copies FROM tx_lines GROUP BY raw_line HAVING count(*) > 1"""
