"""A block list of scam addresses that does not depend on how the registry writes them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.functions import fields as fx
from ledgerlens.functions import reference_sql as R
from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.operators.scams import listings, scam_rule_transfers


def cleaned(text: Column | str) -> Column:
    """Text without surrounding white space, in lower case."""
    return F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))


def clean_listings(registry: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(listings with their clean address, quarantine of elements that are no address)."""
    rows = registry.select("scam_id", "category", F.explode("addresses").alias("written")).withColumn("address", cleaned("written"))
    good = fx.is_canonical_address(F.col("address"))
    return rows.where(good), rows.where(~good).select("scam_id", F.col("written").alias("element"))


def scam_block_list(listed: DataFrame, tx_lines: DataFrame) -> DataFrame:
    """One row per clean address: scams, categories, whether it is listed as written, and what it received."""
    category = cleaned("category")
    addresses = listed.groupBy("address").agg(
        F.array_sort(F.collect_set("scam_id")).alias("scam_ids"),
        F.array_sort(F.collect_set(F.nullif(category, F.lit("")))).alias("categories"),
        F.bool_or(F.col("written") == F.col("address")).alias("as_written"))
    paid = scam_rule_transfers(tx_lines).select(cleaned("recipient").alias("address"), "value_wei").join(
        broadcast_if_small(addresses.select("address")), "address", "left_semi").groupBy("address").agg(
        F.count(F.lit(1)).alias("transfers"), F.try_sum("value_wei").alias("value_wei"))
    return addresses.join(paid, "address", "left").select(
        *addresses.columns, F.coalesce("transfers", F.lit(0)).alias("transfers"),
        F.when(F.col("transfers").isNull(), F.lit(0).cast(fx.WEI)).otherwise(F.col("value_wei")).alias("value_wei"))


SCAM_BLOCK_LIST_SQL = rf"""WITH {R.TX_PARSED},
elements AS (SELECT scam_id, category, unnest(addresses) AS written FROM scam_registry),
listed AS (SELECT *, lower(regexp_replace(written, '^\s+|\s+$', '', 'g')) AS address,
                  nullif(lower(regexp_replace(category, '^\s+|\s+$', '', 'g')), '') AS clean_category FROM elements),
good AS (SELECT * FROM listed WHERE regexp_full_match(address, '0x[0-9a-f]{{40}}')),
paid AS (SELECT lower(regexp_replace(to_address, '^\s+|\s+$', '', 'g')) AS address, count(*) AS transfers, sum(value_wei) AS value_wei
         FROM tx_parsed WHERE {R.SCAMS} GROUP BY 1)
SELECT g.address, list_sort(list(DISTINCT scam_id)) AS scam_ids,
       coalesce(list_sort(list(DISTINCT clean_category) FILTER (WHERE clean_category IS NOT NULL)), []) AS categories,
       bool_or(written = g.address) AS as_written, coalesce(any_value(transfers), 0) AS transfers,
       CAST(coalesce(any_value(value_wei), 0) AS DECIMAL(38,0)) AS value_wei
FROM good g LEFT JOIN paid ON g.address = paid.address GROUP BY g.address"""
