"""Helpers for running streaming queries that write to a store."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from spend_ledger.session import Scratch
from spend_ledger.sources.store import Store, TableWrite

_SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def run_available_now(
    stream: DataFrame,
    store: Store,
    job: str,
    process_batch: Callable[[DataFrame, int], None],
    output_mode: str = "append",
    state_partitions: int | None = None,
) -> None:
    """Pass all available input to ``process_batch`` in micro-batches, blocking until the query finishes.

    The checkpoint is kept under the store root, so the two are moved, backed up and lost together. No job
    sets a watermark, because statements can arrive years late and must still be counted. ``state_partitions``
    overrides the session's shuffle partition count to avoid spreading a small state over many files.
    """
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{store.root}/_streams/{job}")
        .trigger(availableNow=True)
        .foreachBatch(process_batch)
    )
    # A query copies the session config on start, so the override can be reverted right afterwards.
    conf = stream.sparkSession.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS_SETTING)
    conf.set(_SHUFFLE_PARTITIONS_SETTING, state_partitions or original_partitions)
    try:
        query = writer.start()
    finally:
        conf.set(_SHUFFLE_PARTITIONS_SETTING, original_partitions)
    query.awaitTermination()


def run_exactly_once(
    stream: DataFrame,
    store: Store,
    job: str,
    build_writes: Callable[[DataFrame, Scratch], Sequence[TableWrite]],
) -> None:
    """Like :func:`run_available_now`, but commit each batch's writes with its ID so replayed batches are skipped."""

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id > store.progress(job):
            with Scratch(store.spark) as scratch:
                store.commit(build_writes(batch, scratch), {job: batch_id})

    run_available_now(stream, store, job, commit_batch)
