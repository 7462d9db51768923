"""Jobs that follow money and check exports, over a ledger table folder."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.models import scam_risk
from ledgerlens.operators import activity, contracts, exports, flows, local_days, scam_cases, scam_lists
from ledgerlens.operators.projections import numeric_cells
from ledgerlens.plans.ingest import publish_with_quarantine
from ledgerlens.session import job_dir
from ledgerlens.sources.lines import LedgerTables
from ledgerlens.sources.store import VersionedTable


def monthly_address_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account statement of every address, month by month."""
    return flows.monthly_address_balances(LedgerTables(spark, data_dir).all_transfer_lines())


def scam_exposure_value(spark: SparkSession, data_dir: str, payments: DataFrame | None = None) -> DataFrame:
    """Value that reached addresses one to three payments away from scam addresses."""
    t = LedgerTables(spark, data_dir)
    return flows.scam_exposure_value(t.all_transfer_lines(), t.scam_registry(), payments=payments)


def scam_cash_outs(spark: SparkSession, data_dir: str, payments: DataFrame | None = None) -> DataFrame:
    """Named services where scam money arrived, so that they can be asked for help."""
    t = LedgerTables(spark, data_dir)
    return flows.scam_cash_outs(t.all_transfer_lines(), t.scam_registry(), t.contract_labels(), payments=payments)


def scam_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scams that share addresses, grouped, with the value each group received."""
    t = LedgerTables(spark, data_dir)
    return scam_cases.scam_campaigns(t.scam_registry(), t.tx_lines())


def scam_losses_usd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scam value per day and category in US dollars, naming the quotes used."""
    t = LedgerTables(spark, data_dir)
    return scam_cases.scam_losses_usd(t.tx_lines(), t.scam_registry(), t.market_quotes())


def scam_risk_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How scam-like every receiving address behaves, to find scams nobody has reported."""
    t = LedgerTables(spark, data_dir)
    return scam_risk.scam_risk_scores(t.tx_lines(), t.scam_registry())


def reconcile_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blocks whose transactions are complete, missing or too many in the export."""
    t = LedgerTables(spark, data_dir)
    return exports.reconcile_blocks(t.tx_lines(), t.block_lines())


def contract_gas_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly gas of transactions to top contracts, other contracts and other addresses."""
    t = LedgerTables(spark, data_dir)
    return contracts.contract_gas_trend(t.tx_lines(), t.contract_lines())


def local_day_report(spark: SparkSession, data_dir: str, tz: str = "America/New_York") -> DataFrame:
    """Daily gas and scam figures by the calendar of a time zone."""
    t = LedgerTables(spark, data_dir)
    return local_days.local_day_report(t.tx_lines(), t.scam_registry(), tz)


def scam_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """When scam money can first have reached each address, and how much came that way."""
    t = LedgerTables(spark, data_dir)
    return flows.scam_money_trail(t.all_transfer_lines(), t.scam_registry())


def scam_block_list(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The published block list of scam addresses, replacing the previous one, read back.

    Registry elements that are no address go to its quarantine.
    """
    t = LedgerTables(spark, data_dir)
    listed, bad = scam_lists.clean_listings(t.scam_registry())
    table = VersionedTable(spark, out_dir or job_dir(spark, "scam_block_list", data_dir))
    publish_with_quarantine(table, scam_lists.scam_block_list(listed, t.tx_lines()), bad)
    return table.read()


def sender_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many senders of each starting month still send in every later month."""
    return activity.sender_retention(LedgerTables(spark, data_dir).tx_lines())


# Investigations that can be run together by name, with the columns that identify a row of each.
INVESTIGATIONS = {
    "scam_exposure_value": (scam_exposure_value, ("hop", "month")),
    "scam_cash_outs": (scam_cash_outs, ("service", "step")),
    "scam_campaigns": (scam_campaigns, ("campaign_id",)),
    "reconcile_blocks": (reconcile_blocks, ("block_number",)),
    "contract_gas_trend": (contract_gas_trend, ("month", "recipient_group")),
    "local_day_report": (local_day_report, ("day",)),
}


def _made_once(spark: SparkSession, data_dir: str, jobs: Iterable[str]) -> dict[str, dict[str, DataFrame]]:
    """By job, the arguments that hold what it would otherwise make from the lines just as another job does."""
    given: dict[str, dict[str, DataFrame]] = {name: {} for name in jobs}
    if {"scam_exposure_value", "scam_cash_outs"} <= given.keys():
        payments = flows.stored_payments(LedgerTables(spark, data_dir).all_transfer_lines())
        given["scam_exposure_value"]["payments"] = given["scam_cash_outs"]["payments"] = payments
    return given


def run_investigations(spark: SparkSession, data_dir: str, jobs: Iterable[str] = tuple(INVESTIGATIONS)) -> DataFrame:
    """The figures of the named investigations side by side: job, item, measure, value.

    ``data_dir`` may hold tables or the exported files themselves (see ``LedgerTables``).
    """
    jobs = list(dict.fromkeys(jobs))
    if unknown := set(jobs) - set(INVESTIGATIONS):
        raise ValueError(f"unknown investigations {sorted(unknown)}; choose from {sorted(INVESTIGATIONS)}")
    if not jobs:
        raise ValueError(f"name at least one investigation of {sorted(INVESTIGATIONS)}")
    given, made = _made_once(spark, data_dir, jobs), [(name, *INVESTIGATIONS[name]) for name in jobs]
    return reduce(DataFrame.unionByName, [
        numeric_cells(job(spark, data_dir, **given[name]), keys).select(F.lit(name).alias("job"), "*") for name, job, keys in made])
