"""Readers for exported ledger lines and the ledger table folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.rules import typed_rows, with_lines
from ledgerlens.session import has_shared_dir, job_dir, use_utc
from ledgerlens.sources.prices import PRICE_QUOTE_SCHEMA, read_quote_csv
from ledgerlens.sources.registry import read_registry_json, read_registry_table
from ledgerlens.sources.sinks import CSV_OPTIONS
from ledgerlens.sources.store import StoredFiles, VersionedTable

LINE_TABLES = ("tx_lines", "block_lines", "contract_lines", "internal_lines")
TABLES = LINE_TABLES + ("scam_registry", "price_quotes", "market_quotes", "contract_labels")


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw lines as one ``raw_line`` column, from Parquet or plain text.

    Parquet inputs must carry a ``raw_line`` string column; anything else is
    read as text, one row per line, with the layout fixed rather than inferred.
    Only a line feed ends a line; a carriage return belongs to its last field.
    """
    paths = [path] if isinstance(path, str) else list(path)
    parquet = [p for p in paths if p.rstrip("/").endswith(".parquet")]
    text = [p for p in paths if p not in parquet]
    frames = []
    if parquet:
        frames.append(spark.read.schema("raw_line string").parquet(*parquet))
    if text:
        frames.append(spark.read.text(text, lineSep="\n").select(F.col("value").alias("raw_line")))
    out = frames[0]
    for other in frames[1:]:
        out = out.unionByName(other)
    return out


def scan_transactions(spark: SparkSession, path: str | list[str], profile: str = "strict") -> DataFrame:
    """Typed transaction rows of a line source under a named acceptance profile."""
    return typed_rows(read_lines(spark, path), profile)


def parsed_table(spark: SparkSession, path: str) -> VersionedTable:
    """Where the parsed form of the transaction lines at ``path`` is kept."""
    return VersionedTable(spark, job_dir(spark, "parsed_lines", path))


class LedgerTables:
    """The ledger's tables in one folder, in whatever form they were exported.

    A table is the first of ``<name>.parquet``, ``<name>.txt``, ``<name>.csv``,
    ``<name>.json`` and ``<name>`` that the folder holds; each may be a file or a
    folder of part files.  Lines may be Parquet or text, the registry Parquet or one
    JSON document, and quotes and labels Parquet or headed comma-separated files.
    """

    ENDINGS = (".parquet", ".txt", ".csv", ".json", "")

    def __init__(self, spark: SparkSession, data_dir: str):
        use_utc(spark)
        self.spark = spark
        self.data_dir = data_dir
        self.files = StoredFiles(spark)
        self._names: set[str] | None = None

    def path(self, name: str) -> str:
        if self._names is None:
            self._names = set(self.files.list_names(self.data_dir))
        ending = next((e for e in self.ENDINGS if name + e in self._names), ".parquet")
        return os.path.join(self.data_dir, name + ending)

    def read(self, name: str) -> DataFrame:
        """A table as stored, without use of its parsed form."""
        return read_lines(self.spark, self.path(name)) if name in LINE_TABLES else getattr(self, name)()

    def _columns(self, name: str, schema: str) -> DataFrame:
        path = self.path(name)
        if path.endswith(".parquet"):
            return self.spark.read.schema(schema).parquet(path)
        return self.spark.read.schema(schema).options(**CSV_OPTIONS, multiLine="true", escape='"').csv(path)

    def tx_lines(self) -> DataFrame:
        """Transaction lines, in parsed form if ``parse_transaction_table`` made it from these very files."""
        path = self.path("tx_lines")
        if has_shared_dir(self.spark):
            parsed = parsed_table(self.spark, path)
            if parsed.state().get("source") == self.files.fingerprint(path):
                return parsed.read()
        return read_lines(self.spark, path)

    def block_lines(self) -> DataFrame:
        return self.read("block_lines")

    def contract_lines(self) -> DataFrame:
        return self.read("contract_lines")

    def all_transfer_lines(self) -> DataFrame:
        """Transaction lines together with internal transfers, which have the same form."""
        return with_lines(self.tx_lines(), self.read("internal_lines"))

    def transaction_and_contract_lines(self) -> DataFrame:
        """Both kinds of lines as one input, to be told apart by their number of fields."""
        return with_lines(self.tx_lines(), self.contract_lines())

    def market_quotes(self) -> DataFrame:
        return self._columns("market_quotes", "source string, day date, currency string, close double")

    def scam_registry(self) -> DataFrame:
        path = self.path("scam_registry")
        return (read_registry_table if path.endswith(".parquet") else read_registry_json)(self.spark, path)

    def price_quotes(self) -> DataFrame:
        path = self.path("price_quotes")
        return self._columns("price_quotes", PRICE_QUOTE_SCHEMA) if path.endswith(".parquet") else read_quote_csv(self.spark, path)

    def contract_labels(self) -> DataFrame:
        return self._columns("contract_labels", "address string, contract_name string, contract_kind string")
