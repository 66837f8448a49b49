"""Spark session setup, shared scratch storage and concurrent actions."""

from __future__ import annotations

import io
import re
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing
from contextvars import ContextVar, copy_context
from functools import cache
from pathlib import Path
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

import spend_ledger

T = TypeVar("T")
R = TypeVar("R")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Repeated merchant names compress well, so Spark would otherwise underestimate large tables and broadcast them.
    "spark.sql.sources.fileCompressionFactor": "4",
    # An import generates many small query plans and rebuilds them for every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # The ledger is partitioned by month; listing its directories on the driver is faster than launching a job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

_shipped = weakref.WeakSet()
_shipping = threading.Lock()
_active_scratch: ContextVar[Scratch | None] = ContextVar("open_scratch", default=None)


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session with the recommended settings. Results do not depend on them."""
    return (
        SparkSession.builder.appName("spend-ledger")
        .config(map={**SETTINGS, **(settings or {})})
        .getOrCreate()
    )


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from unions and joins."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).filter(lit(False))


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop file system and path for a location on any storage that Spark can access."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


@cache
def _create_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(
        prefix="spend-ledger-", ignore_cleanup_errors=True
    )


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``.

    Only a single-machine session may go without one, and then gets a folder that lasts until Python exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach."
        )
    return _create_temp_dir().name


class Scratch:
    """A unique temporary directory for intermediate tables, created under the shared directory.

    It is deleted at the end of a ``with`` block, or otherwise when the application exits.
    ``compression`` sets the Parquet codec for staged tables and defaults to the session's codec.
    """

    def __init__(self, spark: SparkSession, compression: str | None = None):
        self.spark = spark
        self._compression = compression
        self._root = f"{shared_folder(spark).rstrip('/')}/scratch-{uuid.uuid4().hex}"
        self._files, self._folder = hadoop_path(spark, self._root)
        self._stages: dict[DataFrame, str] = {}
        self._files.mkdirs(self._folder)
        self._files.deleteOnExit(self._folder)

    @staticmethod
    def of_job(spark: SparkSession) -> Scratch:
        """Return the enclosing ``with`` block's scratch, so staged data is deleted when the job ends, or a new one."""
        return _active_scratch.get() or Scratch(spark)

    def path(self, name: str) -> str:
        return f"{self._root}/{name}"

    def stage(self, df: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``df`` as Parquet and return a DataFrame that reads it back.

        Unlike caching, this survives executor loss and truncates the lineage. Unlike checkpointing,
        it gives downstream steps column pruning and accurate size statistics for join planning.
        In a loop, pass the previous iteration's staged DataFrame as ``replacing`` to delete its files.
        """
        location = self.path(uuid.uuid4().hex)
        df.write.parquet(location, compression=self._compression)
        if previous_location := self._stages.pop(replacing, None):
            self._files.delete(hadoop_path(self.spark, previous_location)[1], True)
        staged_df = self.spark.read.schema(df.schema).parquet(location)
        self._stages[staged_df] = location
        return staged_df

    def stage_all(self, *dfs: DataFrame) -> list[DataFrame]:
        """Stage independent DataFrames concurrently."""
        return map_concurrently(self.spark, self.stage, dfs)

    def __enter__(self) -> Scratch:
        self._opened = _active_scratch.set(self)
        return self

    def __exit__(self, *exc_info) -> None:
        _active_scratch.reset(self._opened)
        self._files.cancelDeleteOnExit(self._folder)
        self._files.delete(self._folder, True)


def map_concurrently(
    spark: SparkSession, action: Callable[[T], R], items: Sequence[T]
) -> list[R]:
    """Run one Spark action per item concurrently, so that small writes do not leave the cluster idle."""
    if len(items) < 2:
        return [action(item) for item in items]
    with ThreadPoolExecutor(len(items)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def ship_package(spark: SparkSession) -> None:
    """Distribute this package once per SparkContext via the shared directory, so executors need not install it."""
    package_dir = Path(spend_ledger.__file__).parent
    with _shipping:
        if spark.sparkContext in _shipped or not package_dir.is_dir():
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for module_path in package_dir.rglob("*.py"):
                archive.writestr(
                    module_path.relative_to(package_dir.parent).as_posix(),
                    module_path.read_bytes(),
                )
        location = Scratch(spark).path(f"{package_dir.name}-{uuid.uuid4().hex}.zip")
        fs, path = hadoop_path(spark, location)
        with closing(fs.create(path)) as stream:
            stream.write(zip_buffer.getvalue())
        spark.sparkContext.addPyFile(fs.makeQualified(path).toString())
        _shipped.add(spark.sparkContext)
