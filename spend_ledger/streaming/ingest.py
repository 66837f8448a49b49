"""Streaming ingestion of statement files and cash API responses into the ledger.

Each micro-batch runs as a regular import in upsert mode. Input that has already been ingested is
skipped, so replayed batches and redelivered files have no effect.
"""

from dataclasses import replace

from pyspark.sql import DataFrame

from spend_ledger.jobs.imports import CardImport, CashImport, run_import
from spend_ledger.jobs.ledger import Ledger
from spend_ledger.streaming.runner import run_available_now


def ingest_statements(ledger: Ledger, source: CardImport) -> None:
    """Import all available files from ``source.files``, which must be a streaming DataFrame."""

    def import_batch(batch: DataFrame, _: int) -> None:
        run_import(ledger, replace(source, files=batch), upsert=True)

    run_available_now(source.files, ledger.store, "ingest_statements", import_batch)


def ingest_cash(ledger: Ledger, responses: DataFrame) -> None:
    """Import all available responses from a stream. The pages of one fetch may span multiple micro-batches."""

    def import_batch(batch: DataFrame, _: int) -> None:
        run_import(ledger, CashImport(batch), upsert=True)

    run_available_now(responses, ledger.store, "ingest_cash", import_batch)
