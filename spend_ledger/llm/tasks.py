"""Helpers for running NumPy and Arrow code over texts in Spark tasks with bounded memory."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from sys import getsizeof
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from spend_ledger.llm.documents import sanitized_text
from spend_ledger.session import ship_package

# Approximate size of each slice of texts. A single text is never split, even if it is larger.
SLICE_BYTES = 2 << 20

# Added to each row's text size to limit the row count in slices of very short texts.
_ROW_OVERHEAD_BYTES = 512
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def configure_workers(spark: SparkSession) -> None:
    """Ship this package to the executors and set the Arrow batch size limit, unless one is already configured."""
    ship_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, str(8 << 20))


def _iter_slices(texts: pa.Array) -> Iterator[slice]:
    slice_ids = (
        np.cumsum(
            pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
        )
        // SLICE_BYTES
    )
    boundaries = [0, *(np.flatnonzero(np.diff(slice_ids)) + 1).tolist(), len(texts)]
    for start, end in pairwise(boundaries):
        yield slice(start, end)
        # Workers are reused across tasks, and Arrow's memory pool would otherwise retain freed memory.
        pa.default_memory_pool().release_unused()


def _slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[row_slice]
        for batch in batches
        if batch.num_rows
        for row_slice in _iter_slices(batch["text"])
    )


def apply_text_udf(
    docs: DataFrame, func: Callable[[pa.Array], pa.Array], data_type: str
) -> Column:
    """Return a column with one value per text in ``docs``, computed by applying ``func`` to each slice of texts."""
    configure_workers(docs.sparkSession)

    @arrow_udf(data_type)
    def text_udf(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _iter_slices(texts)]
        )

    return text_udf(sanitized_text(docs))


def map_texts(
    df: DataFrame, func: Callable[[pa.RecordBatch], dict], schema: str
) -> DataFrame:
    """Map each slice of rows to any number of output rows, which ``func`` returns as a dict of columns.

    The ``text`` column must not contain nulls.
    """
    configure_workers(df.sparkSession)
    return df.mapInArrow(
        lambda batches: (
            pa.record_batch(func(batch)) for batch in _slice_batches(batches)
        ),
        schema,
    )


def take_doc_keys(batch: pa.RecordBatch, row_indices: np.ndarray) -> dict:
    """Return the document key columns of ``batch`` at ``row_indices``."""
    return {
        "doc_id": batch["doc_id"].take(row_indices),
        "text_hash": batch["text_hash"].take(row_indices),
    }


def count_buckets(
    df: DataFrame, bucket_func: Callable[[pa.RecordBatch], np.ndarray], num_buckets: int
) -> np.ndarray:
    """Return a histogram of the bucket ids that ``bucket_func`` produces over all rows.

    Each task pre-aggregates to one total per bucket, so its output is bounded regardless of skew or corpus size.
    """
    configure_workers(df.sparkSession)

    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(num_buckets, np.int64)
        for batch in _slice_batches(batches):
            totals += np.bincount(bucket_func(batch), minlength=num_buckets)
        nonempty_buckets = np.flatnonzero(totals)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "total": totals[nonempty_buckets]}
        )

    partial_counts = df.mapInArrow(count_partition, "bucket long, total long")
    bucket_totals = (
        partial_counts.groupBy("bucket").agg(F.sum("total").alias("total")).toArrow()
    )
    counts = np.zeros(num_buckets, np.int64)
    counts[bucket_totals["bucket"].to_numpy()] = bucket_totals["total"].to_numpy()
    return counts


class WorkerSingleton:
    """An object built lazily from broadcast data, once per Python worker, and reused across tasks."""

    def __init__(self, spark: SparkSession, factory: Callable[..., Any], *data: Any):
        self._build = factory
        self._shared = spark.sparkContext.broadcast({"data": data})

    def get(self) -> Any:
        state = self._shared.value
        if "built" not in state:
            state["built"] = self._build(*state["data"])
        return state["built"]


class Memo(dict):
    """A memoization cache with dict-speed lookups. It is cleared when its keys and values exceed ``max_bytes``."""

    def __init__(self, func: Callable[[Any], Any], max_bytes: int = 64 << 20):
        self._compute = func
        self._max_bytes = max_bytes
        self._bytes = 0

    def __missing__(self, key: Any) -> Any:
        if self._bytes > self._max_bytes:
            self.clear()
            self._bytes = 0
        value = self[key] = self._compute(key)
        self._bytes += getsizeof(key) + getsizeof(value)
        return value


class ArrowLRUCache:
    """An LRU cache for a string-to-bytes function, backed by Arrow arrays to use far less memory than a dict.

    It keeps the most recently used entries that fit in ``max_bytes``.
    """

    _OFFSET_BYTES = 12

    def __init__(self, func: Callable[[str], bytes], max_bytes: int = 14 << 20):
        self._compute, self._max_bytes = func, max_bytes
        self.entries = self._computed(pa.array([], pa.large_string()))

    def _computed(self, keys: pa.LargeStringArray) -> pa.RecordBatch:
        return pa.record_batch(
            {
                "key": keys,
                "value": pa.array(map(self._compute, keys.to_pylist()), pa.binary()),
            }
        )

    def look_up(self, keys: pa.LargeStringArray) -> pa.BinaryArray:
        is_requested = pc.is_in(self.entries["key"], keys)
        hits = self.entries.filter(is_requested)
        requested = pa.concat_batches(
            [hits, self._computed(keys.filter(pc.invert(pc.is_in(keys, hits["key"]))))]
        )
        self.entries = self.entries.filter(pc.invert(is_requested))
        self.entries = pa.concat_batches(self._fitting([requested, self.entries]))
        return requested["value"].take(pc.index_in(keys, requested["key"]))

    def _fitting(self, batches: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        remaining_bytes = self._max_bytes
        for batch in batches:
            entry_sizes = (
                sum(pc.binary_length(column).to_numpy() for column in batch.columns)
                + self._OFFSET_BYTES
            )
            yield batch[
                : np.searchsorted(np.cumsum(entry_sizes), remaining_bytes, side="right")
            ]
            remaining_bytes -= entry_sizes.sum()
