"""Batch jobs over a ledger table folder.

Every function takes a session and the folder holding the ledger tables
(``tx_lines.parquet``, ``block_lines.parquet``, ``contract_lines.parquet``,
``scam_registry.parquet``, ``price_quotes.parquet``,
``contract_labels.parquet``) and returns the result as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlens.models import features
from ledgerlens.operators import activity, contracts, insights, miners, scams, transactions
from ledgerlens.session import job_dir
from ledgerlens.sources.lines import LedgerTables
from ledgerlens.sources.prices import type_price_quotes
from ledgerlens.sources.store import VersionedTable


def _tables(spark: SparkSession, data_dir: str) -> LedgerTables:
    return LedgerTables(spark, data_dir)


# Scans and line quality.

def scan_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed transactions of lines whose seven fields all parse."""
    return transactions.scan_transactions(_tables(spark, data_dir).tx_lines())


def rejected_transaction_lines(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Transaction lines the strict scan rejects, with the first failing check.

    They are written to a quarantine folder, replacing the previous run's, and read back.
    """
    quarantine = VersionedTable(spark, out_dir or job_dir(spark, "rejected_transaction_lines", data_dir))
    quarantine.publish(transactions.rejected_transaction_lines(_tables(spark, data_dir).tx_lines()))
    return quarantine.read()


def transaction_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept and dropped line counts under each job's acceptance rule."""
    return transactions.transaction_line_quality(_tables(spark, data_dir).tx_lines())


def repeated_transaction_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction lines occurring more than once, with their number of copies."""
    return transactions.repeated_lines(_tables(spark, data_dir).tx_lines())


def scan_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract addresses of five-field contract lines, repeats kept."""
    return contracts.scan_contracts(_tables(spark, data_dir).contract_lines())


def scan_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Miner and integer size of block lines."""
    return miners.scan_blocks(_tables(spark, data_dir).block_lines())


def scan_mixed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transaction and contract lines read as one input, classified by shape."""
    t = _tables(spark, data_dir)
    return contracts.scan_mixed_lines(t.transaction_and_contract_lines())


def scam_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The registry flattened to one row per scam and listed address."""
    return scams.scam_addresses(_tables(spark, data_dir).scam_registry())


def scan_price_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed daily price quotes; cells that are not plain numbers are NULL."""
    return type_price_quotes(_tables(spark, data_dir).price_quotes())


# Recipients, contracts and miners.

def value_by_recipient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact positive value received per recipient."""
    return contracts.value_by_recipient(_tables(spark, data_dir).tx_lines())


def contract_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Positive value received by every known contract."""
    t = _tables(spark, data_dir)
    return contracts.contract_receipts(t.tx_lines(), t.contract_lines())


def contract_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract lines per contract address."""
    return contracts.contract_row_counts(_tables(spark, data_dir).contract_lines())


def monthly_top_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten contracts receiving the most positive value in each month."""
    t = _tables(spark, data_dir)
    return contracts.monthly_top_contracts(t.tx_lines(), t.contract_lines())


def contract_value_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top-ten contracts with their share of all value received by contracts."""
    t = _tables(spark, data_dir)
    return contracts.contract_value_share(t.tx_lines(), t.contract_lines())


def labelled_top_contracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ranked top-ten contracts with their hand-made names and kinds."""
    t = _tables(spark, data_dir)
    top = contracts.top_contracts(t.transaction_and_contract_lines())
    return contracts.label_contracts(top, t.contract_labels())


def size_by_miner(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total mined block size per miner."""
    return miners.size_by_miner(_tables(spark, data_dir).block_lines())


def monthly_miner_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mined size per month and miner with the miner's share of the month."""
    return miners.monthly_miner_size(_tables(spark, data_dir).block_lines())


# Scam attribution.

def _tx_and_registry(spark, data_dir):
    t = _tables(spark, data_dir)
    return t.tx_lines(), t.scam_registry()


def scam_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transfer to a listed scam address, once per listing."""
    return scams.scam_transfers(*_tx_and_registry(spark, data_dir))


def monthly_scam_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact scam value per month and category."""
    return scams.monthly_scam_value(*_tx_and_registry(spark, data_dir))


def daily_scam_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact scam value per day and category."""
    return scams.daily_scam_value(*_tx_and_registry(spark, data_dir))


def scam_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct registry categories with their scam counts."""
    return scams.scam_categories(_tables(spark, data_dir).scam_registry())


def scams_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted index from listed address to the scams listing it."""
    return scams.scams_by_address(_tables(spark, data_dir).scam_registry())


def scam_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time scam value per category."""
    return scams.scam_totals(*_tx_and_registry(spark, data_dir))


def scam_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each category's share of all scam value."""
    return scams.scam_shares(*_tx_and_registry(spark, data_dir))


def leading_scam_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most lucrative scam category of each month."""
    return scams.leading_scam_by_month(*_tx_and_registry(spark, data_dir))


def scam_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active days and first and last day per scam category."""
    return scams.scam_frequency(*_tx_and_registry(spark, data_dir))


def scam_activity_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last receipt, value and matches per scam."""
    return scams.scam_activity_span(*_tx_and_registry(spark, data_dir))


def scam_value_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """All-time scam value per category and status."""
    return scams.scam_value_by_status(*_tx_and_registry(spark, data_dir))


def top_scam_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty listed addresses that received the most value."""
    return scams.top_scam_recipients(*_tx_and_registry(spark, data_dir))


def unmatched_scam_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listed addresses that no transfer paid."""
    return scams.unmatched_scam_listings(*_tx_and_registry(spark, data_dir))


def monthly_scam_report_ether(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly scam pivot with amounts also in Ether."""
    return scams.monthly_scam_report_ether(*_tx_and_registry(spark, data_dir))


# Overviews and report tables.

def monthly_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: activity, gas means and scam value together."""
    return insights.monthly_overview(*_tx_and_registry(spark, data_dir))


def peak_activity_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest months."""
    return insights.peak_activity_months(_tables(spark, data_dir).tx_lines())


def peak_gas_price_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten days with the highest mean gas price."""
    return insights.peak_gas_price_days(_tables(spark, data_dir).tx_lines())


def monthly_activity_ether(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly activity with the mean value in Wei, Gwei and Ether."""
    return insights.monthly_activity_ether(_tables(spark, data_dir).tx_lines())


def daily_value_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily transferred value in US dollars."""
    t = _tables(spark, data_dir)
    return insights.daily_value_usd(t.tx_lines(), t.price_quotes())


def daily_price_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote rows joined with the day's activity and gas means."""
    t = _tables(spark, data_dir)
    return features.daily_price_features(t.price_quotes(), t.tx_lines())


def activity_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of daily transaction count with price and gas."""
    return insights.activity_correlations(daily_price_features(spark, data_dir))


def train_test_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeatable training or testing flag of each complete quote day."""
    return features.train_test_days(_tables(spark, data_dir).price_quotes())


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: transaction count and mean value."""
    return activity.daily_activity(_tables(spark, data_dir).tx_lines())


def monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: transaction count and mean value."""
    return activity.monthly_activity(_tables(spark, data_dir).tx_lines())


def daily_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: mean gas and mean gas price."""
    return activity.daily_gas(_tables(spark, data_dir).tx_lines())


def monthly_gas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per month: plain means of gas and gas price over the month's lines."""
    return activity.monthly_gas(_tables(spark, data_dir).tx_lines())


def contract_creation_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC month: contracts created, how many are tokens, and value they got.

    Contracts are the loaded contract table (one row per address, its first
    creation line); value_to_new_contracts_wei is the positive value sent in
    the creation month to the contracts created that month (0 when none, NULL
    beyond 38 digits).
    """
    from pyspark.sql import functions as F

    from ledgerlens.functions import fields as fx
    from ledgerlens.functions import rules
    from ledgerlens.plans.ingest import typed_contracts

    t = _tables(spark, data_dir)
    created, _ = typed_contracts(t.contract_lines())
    created = created.select("address", "is_erc20", "is_erc721",
                             fx.month_of(F.to_date("created_at")).alias("month"))
    received = (rules.transfers(t.tx_lines(), positive=True, timed=True)
                .groupBy(F.col("recipient").alias("address"), fx.month_of(F.col("day")).alias("month"))
                .agg(F.try_sum("value_wei").alias("value_wei"), F.lit(True).alias("received")))
    joined = created.join(received, ["address", "month"], "left")
    return joined.groupBy("month").agg(
        F.count(F.lit(1)).alias("contracts_created"),
        F.count_if("is_erc20").alias("erc20_created"),
        F.count_if("is_erc721").alias("erc721_created"),
        F.when(F.bool_or("received"), fx.sum_of_sums("value_wei", F.coalesce("received", F.lit(False))))
        .otherwise(F.lit(0).cast(fx.WEI)).alias("value_to_new_contracts_wei"))


def daily_miner_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: share of mined size taken by the largest 1, 5 and 25 miners."""
    return miners.daily_miner_concentration(_tables(spark, data_dir).block_lines())


def daily_active_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: transfers and exact distinct senders, recipients and addresses."""
    return activity.daily_active_addresses(_tables(spark, data_dir).tx_lines())


def block_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many block lines each block rule keeps and drops."""
    return miners.block_line_quality(_tables(spark, data_dir).block_lines())
