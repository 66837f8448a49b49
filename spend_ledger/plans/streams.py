"""Queries that replay the input tables through the streaming jobs.

Each table is delivered out of order in three batches, and the job is stopped and restarted between
batches. Each query returns the persisted output after the final batch.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spend_ledger.jobs.imports import CardImport
from spend_ledger.plans.sandbox import RUN_DATE, create_temp_ledger, create_temp_store
from spend_ledger.schemas import CASH_CARD_NUMBER, MERCHANT_KEY
from spend_ledger.sources.tables import Tables
from spend_ledger.streaming import ingest, quality, review, spend
from spend_ledger.streaming.replay import Feed, replay


def ingest_inbox_incrementally(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Ingest the statement files as a stream and return the resulting ledger."""
    tables = Tables(spark, data_dir)
    ledger = create_temp_ledger(tables)
    replay(
        lambda files: ingest.ingest_statements(
            ledger, CardImport(files, tables.replies, tables.corrections, run_date)
        ),
        Feed(tables.statement_files, "file_id"),
    )
    return ledger.read()


def stream_cash_upserts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert entries from streamed cash service responses and return the ledger's cash rows."""
    tables = Tables(spark, data_dir)
    ledger = create_temp_ledger(tables)
    replay(
        lambda responses: ingest.ingest_cash(ledger, responses),
        Feed(tables.cash_pages, "response_id"),
    )
    return ledger.read().filter(col("card_number") == CASH_CARD_NUMBER)


def stream_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate streamed statement rows into spend per month and category."""
    tables = Tables(spark, data_dir)
    store = create_temp_store(tables)
    replay(
        lambda rows: spend.track_monthly_spend(
            store, rows, tables.merchant_map, tables.vocabulary
        ),
        Feed(tables.statement_rows, "row_id"),
    )
    return spend.monthly_spend(store)


def stream_unknown_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the categorization requests appended on each household's first purchase from an unknown merchant."""
    tables = Tables(spark, data_dir)
    store = create_temp_store(tables)
    replay(
        lambda rows: review.request_unknown_merchants(
            store, rows, tables.merchant_map, tables.vocabulary
        ),
        Feed(tables.statement_rows, "row_id"),
    )
    return review.read_requests(store).select(*MERCHANT_KEY, "description")


def stream_review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize released and pending purchases per household from separate purchase and correction streams."""
    tables = Tables(spark, data_dir)
    store = create_temp_store(tables)

    def run_backlog_job(rows: DataFrame, corrections: DataFrame) -> None:
        review.track_backlog(
            store,
            rows,
            corrections,
            tables.merchant_map,
            tables.replies,
            tables.vocabulary,
        )

    replay(
        run_backlog_job,
        Feed(tables.statement_rows, "row_id"),
        Feed(tables.corrections, "correction_id"),
    )
    return review.summarize_backlog(store)


def stream_violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally count violations in streamed statement rows per arrival day, column and rule."""
    tables = Tables(spark, data_dir)
    store = create_temp_store(tables)
    replay(
        lambda rows: quality.track_violations(store, rows),
        Feed(tables.statement_rows, "row_id"),
    )
    return quality.violation_report(store)
