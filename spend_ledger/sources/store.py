"""A versioned store of Parquet and CSV tables with atomic multi-table commits.

Spark's overwrite mode deletes the old files first, so a job that fails midway would lose the
ledger. Instead, every write goes to a new directory, and a small manifest, renamed into place after
the last write, lists the directories that make up each table. Nothing is ever deleted: earlier
versions stay readable, and the output of a failed run is never referenced by a manifest.

A table may be partitioned by an integer, such as a month. The manifest then lists each
partition's directories, so a job reads and replaces only the partitions affected by its batch.
"""

from __future__ import annotations

import json
import logging
import threading
import uuid
from collections import Counter
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from spend_ledger.operators.keyed import skew_join
from spend_ledger.session import empty_table, hadoop_path, map_concurrently
from spend_ledger.sources.csv_files import read_csv, write_csv

# Compaction threshold: a table or partition with this many parts is rewritten as a single part.
MAX_PARTS = 32

_PARTITION_COLUMN = "partition"

# Maximum concurrent partition writers per task. Beyond this, Spark sorts the remaining rows.
_MAX_OPEN_FILES = 64
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_open_files_lock = threading.Lock()
_changed_sessions: list[SparkSession] = []
_running_writes = 0

_log = logging.getLogger(__name__)


class MissingTableError(LookupError):
    """The table has never been written and has no seed."""


class ConcurrentWriteError(RuntimeError):
    """Another job committed first. None of this run's writes are visible, so it is safe to retry."""


@dataclass(frozen=True)
class TableWrite:
    """A pending write to one table.

    Without ``part``, it overwrites the table. With it, the rows are appended under that name, replacing
    only an existing part of the same name (which makes replays idempotent) and the partitions listed in
    ``replacing``. ``check`` validates the rows as read back from storage and can raise to abort the commit.
    ``notes`` and the high-water mark of ``id_column`` are stored as table metadata.
    ``clustered`` means the rows are already distributed by partition, so they are written without a shuffle.
    ``csv_compression`` is the codec for CSV files and may differ between parts of a table.
    """

    table: str
    rows: DataFrame
    part: str | None = None
    csv: bool = False
    check: Callable[[DataFrame], object] | None = None
    notes: dict = field(default_factory=dict)
    partition_by: Column | None = None
    replacing: Collection[int | None] = ()
    id_column: str | None = None
    clustered: bool = False
    csv_compression: str | None = None


def collect_partitions(df: DataFrame, partition_by: Column) -> set[int]:
    """Collect the distinct partition values in ``df``."""
    return {partition for (partition,) in df.select(partition_by).distinct().collect()}


def _parse_partition(part: str) -> int | None:
    _, separator, partition = part.rpartition(f"/{_PARTITION_COLUMN}=")
    return int(partition) if separator else None


@contextmanager
def _concurrent_file_writers(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers for partitioned writes, unless the session already configures them.

    A write fails if the config is unset between planning and execution, so it stays set until the last write finishes.
    """
    global _running_writes
    with _open_files_lock:
        if spark.conf.get(_OPEN_FILES_SETTING, None) is None:
            spark.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
            _changed_sessions.append(spark)
        _running_writes += 1
    try:
        yield
    finally:
        with _open_files_lock:
            _running_writes -= 1
            while _changed_sessions and not _running_writes:
                _changed_sessions.pop().conf.unset(_OPEN_FILES_SETTING)


class Store:
    """A snapshot of the tables under ``root`` at the given version, or the latest by default.

    ``seeds`` maps table names to loaders used until the table is first written, so an existing
    ledger or merchant map can be adopted without copying it. Only one writer at a time is supported.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        seeds: Mapping[str, Callable[[], DataFrame]] | None = None,
        version: int | None = None,
    ):
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        self._manifest = self._load(
            max(self.versions(), default=-1) if version is None else version
        )

    @property
    def version(self) -> int:
        """The zero-based version of this snapshot, or -1 before the first commit."""
        return self._manifest["version"]

    @property
    def next_part(self) -> str:
        """A part name not used by any earlier commit."""
        return f"v{self.version + 1}"

    def versions(self) -> list[int]:
        fs, versions_dir = hadoop_path(self.spark, f"{self.root}/_versions")
        names = (
            [status.getPath().getName() for status in fs.listStatus(versions_dir)]
            if fs.exists(versions_dir)
            else []
        )
        return sorted(
            int(name.removesuffix(".json")) for name in names if name.endswith(".json")
        )

    def reopen(self, version: int | None = None) -> Store:
        return Store(self.spark, self.root, self.seeds, version)

    def tables(self) -> list[str]:
        return sorted(self._manifest["tables"])

    def parts(self, table: str) -> dict[str, str]:
        """Return the path of each committed part of a table, keyed by part name."""
        entry = self._manifest["tables"].get(table, {"parts": {}})
        return {
            name: f"{self.root}/{rel_path}" for name, rel_path in entry["parts"].items()
        }

    def notes(self, table: str) -> dict:
        return self._manifest["tables"].get(table, {"notes": {}})["notes"]

    def progress(self, job: str) -> int:
        """Return the last step committed by ``job``, or -1 if there is none."""
        return self._manifest["progress"].get(job, -1)

    def __contains__(self, table: str) -> bool:
        return table in self._manifest["tables"] or table in self.seeds

    def read(
        self,
        table: str,
        or_empty: StructType | None = None,
        partitions: Collection[int | None] | None = None,
    ) -> DataFrame:
        """Read a table or selected partitions. A missing table raises unless ``or_empty`` provides a schema."""
        if table in self._manifest["tables"]:
            entry = self._manifest["tables"][table]
            parts = self.parts(table)
            paths = [
                parts[name]
                for name in parts
                if partitions is None or _parse_partition(name) in partitions
            ]
            return self._scan(paths, StructType.fromJson(entry["schema"]), entry["csv"])
        if table in self.seeds:
            return self.seeds[table]()
        if or_empty is None:
            raise MissingTableError(f"There is no table '{table}' in {self.root}.")
        return empty_table(self.spark, or_empty)

    def extend(
        self,
        table: str,
        df: DataFrame,
        compact: Callable[[DataFrame], DataFrame] = lambda df: df,
        partition_by: Column | None = None,
    ) -> TableWrite:
        """Build a write that appends ``df`` as a new part without rewriting existing data.

        A seed, or a table or partition with too many parts, is instead unioned with ``df`` and rewritten via ``compact``.
        """
        if table in self and table not in self.tables():
            return TableWrite(
                table,
                compact(self.read(table).unionByName(df)),
                partition_by=partition_by,
            )
        part_counts = Counter(map(_parse_partition, self.parts(table)))
        if to_compact := {
            partition for partition, count in part_counts.items() if count >= MAX_PARTS
        }:
            df = compact(self.read(table, partitions=to_compact).unionByName(df))
        return TableWrite(
            table,
            df,
            part=self.next_part,
            partition_by=partition_by,
            replacing=to_compact,
        )

    def unseen(self, table: str, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows of ``df`` whose key is not yet in the table."""
        return (
            skew_join(df, self.read(table).select(*key), key, "left_anti")
            if table in self
            else df
        )

    def fresh_ids(self, table: str, id_column: str) -> Column:
        """Generate unique IDs for new rows, greater than any existing value of ``id_column``."""
        max_id = self._manifest["tables"].get(table, {}).get("highest_id")
        if max_id is None and table in self:
            max_id = self.read(table).agg(F.max(id_column)).first()[0]
        return monotonically_increasing_id() + (max_id or 0) + 1

    def commit(
        self, writes: Sequence[TableWrite], progress: Mapping[str, int] | None = None
    ) -> None:
        """Write all tables, then publish them atomically as the next version."""
        if writes or progress:
            self.publish(self.prepare(writes, progress))

    def prepare(
        self, writes: Sequence[TableWrite], progress: Mapping[str, int] | None = None
    ) -> dict:
        """Write the data files without making them visible to readers, and return the manifest to publish."""
        if len({write.table for write in writes}) < len(writes):
            raise ValueError("A commit can write each table only once.")
        entries = map_concurrently(self.spark, self._write, writes)
        tables = self._manifest["tables"] | {
            write.table: entry for write, entry in zip(writes, entries)
        }
        merged_progress = {**self._manifest["progress"], **(progress or {})}
        return {
            "version": self.version + 1,
            "tables": tables,
            "progress": merged_progress,
        }

    def publish(self, manifest: dict) -> None:
        fs, temp_path = hadoop_path(
            self.spark, f"{self.root}/_versions/{uuid.uuid4().hex}.draft"
        )
        _, final_path = self._manifest_path(manifest["version"])
        stream = fs.create(temp_path, False)
        try:
            stream.write(json.dumps(manifest).encode())
        finally:
            stream.close()
        if fs.exists(final_path) or not fs.rename(temp_path, final_path):
            raise ConcurrentWriteError(
                f"Version {manifest['version']} of {self.root} already exists."
            )
        self._manifest = manifest
        _log.info("Published version %d of %s", self.version, self.root)

    def _write(self, write: TableWrite) -> dict:
        """Write one table's rows and return its new manifest entry."""
        rel_path = f"{write.table}/{self.next_part}-{uuid.uuid4().hex}"
        output_path = f"{self.root}/{rel_path}"
        schema = write.rows.schema
        subdirs = self._write_files(write, output_path)
        _log.info("Wrote %s to %s", write.table, output_path)

        previous_entry = (
            self._manifest["tables"].get(write.table, {}) if write.part else {}
        )
        retained_parts = {
            name: path
            for name, path in previous_entry.get("parts", {}).items()
            if _parse_partition(name) not in write.replacing
        }
        new_parts = {
            (write.part or self.next_part) + subdir: rel_path + subdir
            for subdir in subdirs
        }
        entry = {
            "parts": retained_parts | new_parts,
            "csv": write.csv,
            "schema": schema.jsonValue(),
            "notes": write.notes,
        }
        if write.check or write.id_column:
            written = self._scan(
                [output_path + subdir for subdir in subdirs], schema, write.csv
            )

            def record_max_id(df: DataFrame) -> None:
                max_id = df.agg(F.max(write.id_column)).first()[0]
                entry["highest_id"] = max(
                    max_id or 0, previous_entry.get("highest_id", 0)
                )

            hooks = [
                hook
                for hook in (write.check, write.id_column and record_max_id)
                if hook
            ]
            map_concurrently(self.spark, lambda hook: hook(written), hooks)
        return entry

    def _write_files(self, write: TableWrite, output_path: str) -> list[str]:
        if write.csv:
            write_csv(write.rows, output_path, write.csv_compression)
        elif write.partition_by is None:
            write.rows.write.parquet(output_path)
        else:
            df = write.rows.withColumn(_PARTITION_COLUMN, write.partition_by)
            if not write.clustered:
                # Rebalance so that small partitions get one file and large ones are split across tasks.
                df = df.hint("rebalance", _PARTITION_COLUMN)
            with _concurrent_file_writers(df.sparkSession):
                df.write.partitionBy(_PARTITION_COLUMN).parquet(
                    output_path, compression="zstd"
                )
            fs, path = hadoop_path(self.spark, output_path)
            names = (status.getPath().getName() for status in fs.listStatus(path))
            return [
                f"/{name}" for name in names if name.startswith(f"{_PARTITION_COLUMN}=")
            ]
        return [""]

    def _scan(self, paths: list[str], schema: StructType, csv: bool) -> DataFrame:
        if not paths:
            return empty_table(self.spark, schema)
        return (
            read_csv(self.spark, paths, schema)
            if csv
            else self.spark.read.schema(schema).parquet(*paths)
        )

    def _manifest_path(self, version: int):
        return hadoop_path(self.spark, f"{self.root}/_versions/{version:010d}.json")

    def _load(self, version: int) -> dict:
        if version < 0:
            return {"version": -1, "tables": {}, "progress": {}}
        fs, path = self._manifest_path(version)
        stream = fs.open(path)
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()
