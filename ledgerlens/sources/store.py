"""A versioned table folder with atomic commits.

Every write goes to a new version folder; a version becomes visible only when
a small commit file naming it is added to ``_commits/``.  Readers take the
highest commit, so a job stopped at any point leaves the previous version in
place, a rerun never sees half a write, and nothing that an earlier run wrote
is ever deleted or overwritten.  Commits carry a JSON payload for job state
(for example which input has been processed), so state and data change in one
step.  All file access goes through the Hadoop file system of the path, so the
same code works on local disks, HDFS and object stores.
"""

from __future__ import annotations

import json
import time
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMMITS = "_commits"


class StoredFiles:
    """Minimal access to the file system of a path: small control files and what a folder holds."""

    def __init__(self, spark: SparkSession):
        self.jvm = spark._jvm
        self.conf = spark._jsc.hadoopConfiguration()

    def _path(self, path: str):
        p = self.jvm.org.apache.hadoop.fs.Path(path)
        return p, p.getFileSystem(self.conf)

    def exists(self, path: str) -> bool:
        p, fs = self._path(path)
        return bool(fs.exists(p))

    def list_names(self, folder: str) -> list[str]:
        p, fs = self._path(folder)
        if not fs.exists(p):
            return []
        return [s.getPath().getName() for s in fs.listStatus(p)]

    def fingerprint(self, path: str) -> str:
        """Changes when files of a folder are added, removed or rewritten with another size."""
        p, fs = self._path(path)
        summary = fs.getContentSummary(p)
        return f"{summary.getFileCount()}:{summary.getLength()}:{fs.getFileStatus(p).getModificationTime()}"

    def read_text(self, path: str) -> str:
        p, fs = self._path(path)
        stream = fs.open(p)
        try:
            return self.jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> bool:
        """Write a new file atomically; False when the name is already taken."""
        p, fs = self._path(path)
        tmp, _ = self._path(f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}.tmp")
        out = fs.create(tmp, False)
        try:
            out.write(bytearray(text.encode("utf-8")))
        finally:
            out.close()
        if fs.exists(p) or not fs.rename(tmp, p):
            fs.delete(tmp, False)
            return False
        return True


class VersionedTable:
    """A table whose readers always see exactly one committed version."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = StoredFiles(spark)

    def _commit_numbers(self) -> list[int]:
        names = self._files.list_names(f"{self.root}/{COMMITS}")
        return sorted(int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit())

    def last_commit(self) -> dict[str, Any] | None:
        """The newest commit record, or None before the first commit."""
        numbers = self._commit_numbers()
        if not numbers:
            return None
        text = self._files.read_text(f"{self.root}/{COMMITS}/{numbers[-1]:020d}.json")
        return json.loads(text)

    def exists(self) -> bool:
        return self.last_commit() is not None

    def state(self) -> dict[str, Any]:
        record = self.last_commit()
        return dict(record.get("state", {})) if record else {}

    def current_path(self) -> str | None:
        record = self.last_commit()
        return f"{self.root}/{record['version']}" if record else None

    def read(self, schema=None) -> DataFrame:
        record = self.last_commit()
        if record is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        reader = self.spark.read.format(record.get("format", "parquet"))
        if schema is not None:
            reader = reader.schema(schema)
        for key, value in record.get("options", {}).items():
            reader = reader.option(key, value)
        return reader.load(f"{self.root}/{record['version']}")

    def write_version(self, df: DataFrame, fmt: str = "parquet",
                      partition_by: list[str] | None = None,
                      options: dict[str, str] | None = None) -> str:
        """Write df into a new, not yet visible version folder; returns its name."""
        version = f"v-{time.time_ns()}-{uuid.uuid4().hex[:8]}"
        writer = df.write.format(fmt).mode("errorifexists")
        for key, value in (options or {}).items():
            writer = writer.option(key, value)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.save(f"{self.root}/{version}")
        return version

    def commit(self, version: str, fmt: str = "parquet",
               options: dict[str, str] | None = None,
               state: dict[str, Any] | None = None, expected: int | None = None) -> int:
        """Make a written version current, together with the job state.

        ``expected`` is the commit number the caller read before writing; when
        another run committed in between, the commit fails instead of
        overwriting that run's work.
        """
        numbers = self._commit_numbers()
        current = numbers[-1] if numbers else -1
        if expected is not None and expected != current:
            raise RuntimeError(f"{self.root} changed while writing (commit {current})")
        number = current + 1
        record = {"version": version, "format": fmt, "options": options or {},
                  "state": state or {}, "committed_at": time.time()}
        if not self._files.create_text(f"{self.root}/{COMMITS}/{number:020d}.json",
                                       json.dumps(record, sort_keys=True)):
            raise RuntimeError(f"commit {number} of {self.root} was taken by another run")
        return number

    def commit_number(self) -> int:
        numbers = self._commit_numbers()
        return numbers[-1] if numbers else -1

    def folders(self, version: str) -> list[str]:
        """The names of what lies directly in a written version's folder."""
        return self._files.list_names(f"{self.root}/{version}")

    def publish(self, df: DataFrame, fmt: str = "parquet",
                partition_by: list[str] | None = None,
                options: dict[str, str] | None = None,
                state: dict[str, Any] | None = None) -> str:
        """Write df as the new current version in one atomic step."""
        expected = self.commit_number()
        version = self.write_version(df, fmt, partition_by, options)
        self.commit(version, fmt, options, state, expected)
        return f"{self.root}/{version}"


BASES = "_bases"


class ChangelogTable:
    """An append-only table of micro-batch outputs, each committed once.

    Every batch is written to its own folder and committed under its batch
    id; a batch that was already committed is skipped, so a stream that
    replays batches after a restart never writes anything twice.  Appends are
    cheap at any table size; ``latest`` reconciles upserts at read time by
    keeping the newest row of each key.  ``compact`` folds the committed
    batches into one base snapshot, so reads stay a few folders however long
    the stream has run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = StoredFiles(spark)

    def _read_records(self, folder_name: str) -> list[dict[str, Any]]:
        folder = f"{self.root}/{folder_name}"
        names = sorted(n for n in self._files.list_names(folder) if n.endswith(".json"))
        return [json.loads(self._files.read_text(f"{folder}/{n}")) for n in names]

    def _base(self) -> dict[str, Any] | None:
        bases = self._read_records(BASES)
        return bases[-1] if bases else None

    def _records(self) -> list[dict[str, Any]]:
        return self._read_records(COMMITS)

    def committed_batches(self) -> set[int]:
        return {int(r["batch_id"]) for r in self._records()}

    def _write(self, df: DataFrame, batch_id: int, version: str, sort_by: str | None) -> None:
        rows = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
        if sort_by:  # so that a filter on this column skips most of each file
            rows = rows.hint("rebalance", sort_by).sortWithinPartitions(sort_by)
        rows.write.mode("errorifexists").parquet(f"{self.root}/{version}")

    def append(self, df: DataFrame, batch_id: int, sort_by: str | None = None) -> bool:
        """Write one batch's rows (with ``batch_id``) unless already committed."""
        base = self._base()
        if batch_id in self.committed_batches() or (base and batch_id <= base["upto"]):
            return False
        version = f"batch-{batch_id:020d}-{uuid.uuid4().hex[:8]}"
        self._write(df, batch_id, version, sort_by)
        record = {"batch_id": batch_id, "version": version, "committed_at": time.time()}
        return self._files.create_text(f"{self.root}/{COMMITS}/{batch_id:020d}.json",
                                       json.dumps(record, sort_keys=True))

    def _paths(self) -> tuple[list[str], int]:
        base = self._base()
        upto = base["upto"] if base else -1
        paths = [f"{self.root}/{base['version']}"] if base else []
        paths += [f"{self.root}/{r['version']}" for r in self._records() if int(r["batch_id"]) > upto]
        return paths, upto

    def is_empty(self) -> bool:
        """Whether no batch was committed yet."""
        return not self._paths()[0]

    def pending_batches(self) -> int:
        """Committed batches not yet folded into the base snapshot."""
        return len(self._paths()[0]) - (1 if self._base() else 0)

    def read_all(self, schema) -> DataFrame:
        """Every committed row, with the ``batch_id`` that wrote it."""
        return self._read(self._paths()[0], schema)

    def _read(self, paths: list[str], schema) -> DataFrame:
        full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
        if not paths:
            return self.spark.createDataFrame([], full)
        return self.spark.read.schema(full).parquet(*paths)

    def latest(self, schema, keys: list[str]) -> DataFrame:
        """The newest committed row of every key."""
        rows = self.read_all(schema)
        values = [f.name for f in schema.fields if f.name not in keys]
        newest = rows.groupBy(*keys).agg(
            F.max_by(F.struct(*values), F.col("batch_id")).alias("_v"))
        return newest.select(*keys, *[F.col(f"_v.{v}").alias(v) for v in values])

    def newest_groups(self, schema, keys: list[str], only: DataFrame | None = None,
                      where: Column | None = None) -> DataFrame:
        """All rows written by the newest batch of every key; rows with a NULL key are left out.

        For sinks where a batch rewrites every row of the keys it touches
        (for example all sessions of a sender).  ``only`` (a frame of keys)
        restricts the result to those keys before anything is shuffled, and
        ``where`` to rows that batches sorted by its column hold close together.
        """
        paths, _ = self._paths()
        rows = self._read(paths, schema).dropna(subset=keys)
        if where is not None:
            rows = rows.where(where)
        if only is not None:
            rows = rows.join(only.select(*keys).distinct(), list(keys), "left_semi")
        if len(paths) < 2:  # a single batch or snapshot holds nothing older
            return rows.select(*[f.name for f in schema.fields])
        newest = rows.groupBy(*keys).agg(F.max("batch_id").alias("_newest"))
        return (rows.join(newest, list(keys)).where(F.col("batch_id") == F.col("_newest"))
                .select(*[f.name for f in schema.fields]))

    def compact(self, schema, keys: list[str] | None = None, groups: bool = False,
                sort_by: str | None = None) -> bool:
        """Fold every committed batch into a new base snapshot.

        With ``keys`` the base keeps the newest row of each key (an upsert
        sink), or with ``groups`` every row of each key's newest batch;
        without keys it keeps every row (an append sink).  Batch folders
        stay where they are; readers simply start from the newest base.
        """
        records = self._records()
        if not records:
            return False
        upto = max(int(r["batch_id"]) for r in records)
        base = self._base()
        if base and base["upto"] >= upto:
            return False
        if keys and groups:
            rows = self.newest_groups(schema, keys)
        elif keys:
            rows = self.latest(schema, keys)
        else:
            rows = self.read_all(schema).drop("batch_id")
        version = f"base-{upto:020d}-{uuid.uuid4().hex[:8]}"
        self._write(rows, upto, version, sort_by)
        record = {"upto": upto, "version": version, "committed_at": time.time()}
        return self._files.create_text(f"{self.root}/{BASES}/{upto:020d}.json",
                                       json.dumps(record, sort_keys=True))
