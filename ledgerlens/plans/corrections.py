"""Replacing the transactions of blocks that a node exported again.

Stored transactions lie in folders of neighbouring blocks.  A correction writes new
folders only for the neighbourhoods that it touches; one commit then names, for every
neighbourhood, the version that holds it.  A run stopped before its commit changes
nothing, and applying the same export again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.operators.joins import broadcast_if_small
from ledgerlens.session import shared_dir
from ledgerlens.sources.store import VersionedTable

STORED = ("block_number BIGINT, from_address STRING, to_address STRING, value_wei DECIMAL(38,0), gas BIGINT, "
          "gas_price_wei BIGINT, block_time TIMESTAMP")
BLOCKS_PER_FOLDER = 50_000
# Blocks beyond this many folders share the last one, so that a few absurd block
# numbers cannot make a commit grow.
LAST_FOLDER = 5_000


def _folder() -> Column:
    number = F.floor(F.greatest(F.col("block_number"), F.lit(0)) / BLOCKS_PER_FOLDER)
    return F.least(number, F.lit(LAST_FOLDER)).cast("int").alias("blocks")


def _gathered(transactions: DataFrame) -> DataFrame:
    """``transactions`` with their folder, those of one folder brought together."""
    return transactions.select("*", _folder()).hint("rebalance", "blocks")


def _publish(table: VersionedTable, transactions: DataFrame, others: dict[str, str], expected: int) -> None:
    """Write ``transactions``, gathered by folder, and commit them beside the ``others`` that stay, by folder and version."""
    version = table.write_version(transactions, partition_by=["blocks"])
    written = {name: version for name in table.folders(version) if name.startswith("blocks=")}
    table.commit(version, state={"folders": others | written}, expected=expected)


def _read(table: VersionedTable, folders: dict[str, str]) -> DataFrame:
    if not folders:
        return table.spark.createDataFrame([], STORED)
    return table.spark.read.schema(STORED).parquet(*[f"{table.root}/{v}/{name}" for name, v in sorted(folders.items())])


def store_transactions(table: VersionedTable, transactions: DataFrame) -> None:
    """Make ``transactions``, repeats included, the whole content of the table."""
    _publish(table, _gathered(transactions), {}, table.commit_number())


def stored_transactions(table: VersionedTable) -> DataFrame:
    """All transactions of the last commit."""
    return _read(table, table.state()["folders"])


def correct_blocks(table: VersionedTable, covered: DataFrame, exported: DataFrame) -> None:
    """Give every covered block exactly the transactions that ``exported`` has for it.

    ``covered`` (block_number) also names blocks that turned out empty; they lose all
    their transactions.  Exported rows of other blocks are ignored, and other blocks
    keep their rows, repeats included.
    """
    expected, folders = table.commit_number(), table.state()["folders"]
    shared_dir(table.spark)
    # Each step below looks the blocks up, and finding them may take a scan of the whole table.
    covered = covered.select("block_number").dropna().distinct().checkpoint()
    # At most LAST_FOLDER + 1 names.
    touched = {f"blocks={r['blocks']}" for r in covered.select(_folder()).distinct().collect()}
    looked_up = broadcast_if_small(covered)
    kept = _read(table, {name: v for name, v in folders.items() if name in touched}).join(looked_up, "block_number", "left_anti")
    # Rows that stay are read folder by folder, and remain together unless the join has to shuffle them.
    kept = _gathered(kept) if looked_up is covered else kept.select("*", _folder())
    replaced = _gathered(exported.join(looked_up, "block_number", "left_semi"))
    _publish(table, kept.unionByName(replaced), {name: v for name, v in folders.items() if name not in touched}, expected)
