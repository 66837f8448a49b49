"""End-to-end plans that import raw statement files and API responses into the ledger."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from spend_ledger.functions.money import total
from spend_ledger.jobs import exports, maintenance, outputs
from spend_ledger.jobs.imports import (
    CardImport,
    CashImport,
    ImportRejectedError,
    consolidate,
    run_strict_import,
    run_import,
)
from spend_ledger.jobs.ledger import Ledger
from spend_ledger.operators.categorize import filter_resolved
from spend_ledger.operators.failures import (
    collect_file_failures,
    collect_ledger_failures,
    collect_response_failures,
)
from spend_ledger.operators.keyed import sparse_left_join, union_all
from spend_ledger.plans.categories import build_categorized_purchases
from spend_ledger.plans.sandbox import RUN_DATE, create_temp_ledger, create_temp_store
from spend_ledger.schemas import CATEGORY_CORRECTIONS, LEDGER, LEDGER_COLUMNS
from spend_ledger.session import Scratch, empty_table
from spend_ledger.sources import cash_pages, statements
from spend_ledger.sources.tables import Tables

ADDED_CATEGORIES = ("presents", "sundries")

_FACT_COLUMNS = ("household_id", "kind", "debit")


def import_card_statements(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Import the statement files in the inbox and return the updated ledger."""
    tables = Tables(spark, data_dir)
    ledger = create_temp_ledger(tables)
    run_import(
        ledger,
        CardImport(
            tables.statement_files, tables.replies, tables.corrections, run_date
        ),
    )
    return ledger.read()


def import_inbox_strictly(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Import each household's inbox atomically, and report its outcome, stored row counts and total debit."""
    tables = Tables(spark, data_dir)
    ledger = create_temp_ledger(tables)
    files_df = tables.statement_files
    # The job raises if any household is rejected. Suppress the error so the report can show which ones and why.
    with suppress(ImportRejectedError):
        run_strict_import(
            ledger, CardImport(files_df, tables.replies, tables.corrections, run_date)
        )

    store = ledger.store
    is_from_file = col("delivery_id").isNotNull()
    failures_df = store.read(outputs.IMPORT_FAILURES)
    consumed_df = store.read(
        outputs.CONSUMED_FILES, or_empty=statements.validate_files(files_df).schema
    )
    dfs_by_metric = {
        "bad_files": failures_df.filter(is_from_file & col("row_no").isNull()),
        "record_violations": failures_df.filter(
            is_from_file & col("row_no").isNotNull()
        ),
        "ledger_violations": failures_df.filter(~is_from_file),
        "snapshot_rows": store.read(exports.snapshot_table(run_date), or_empty=LEDGER),
        "queued_purchases": store.read(outputs.REVIEW_QUEUE, or_empty=LEDGER),
        "files_consumed": consumed_df.filter(col("verdict") == "accepted"),
        "ledger_rows": ledger.stored(),
    }
    facts_df = union_all(
        df.select(
            "household_id",
            lit(metric),
            "debit" if metric == "ledger_rows" else lit(None),
        ).toDF(*_FACT_COLUMNS)
        for metric, df in (dfs_by_metric | {"files": files_df}).items()
    )
    count_exprs = [
        count_if(col("kind") == metric).alias(metric)
        for metric in (*dfs_by_metric, "files")
    ]
    is_rejected = (
        col("bad_files") + col("record_violations") + col("ledger_violations") > 0
    )
    outcome = (
        when(is_rejected, "refused")
        .when(col("snapshot_rows") == 0, "nothing_new")
        .otherwise("imported")
    )
    summary_df = (
        facts_df.groupBy("household_id")
        .agg(*count_exprs, total("debit").alias("total_debit"))
        .filter(col("files") > 0)
    )
    return summary_df.select(
        "household_id", outcome.alias("outcome"), *dfs_by_metric, "total_debit"
    )


def release_review_queue(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Import the same files twice, first without and then with manual corrections, and return the ledger."""
    tables = Tables(spark, data_dir)
    ledger = create_temp_ledger(tables)
    for corrections_df in (
        empty_table(spark, CATEGORY_CORRECTIONS),
        tables.corrections,
    ):
        run_import(
            ledger,
            CardImport(
                tables.statement_files, tables.replies, corrections_df, run_date
            ),
            upsert=True,
        )
    return ledger.read()


def import_cash_entries(
    spark: SparkSession, data_dir: str, count_repeats: bool = False
) -> DataFrame:
    """Import the cash API responses and return the updated ledger."""
    tables = Tables(spark, data_dir)
    ledger = create_temp_ledger(tables)
    run_import(ledger, CashImport(tables.cash_pages, count_repeats))
    return ledger.read()


def import_cash_with_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the cash API responses, keeping identical same-day purchases as separate ledger rows."""
    return import_cash_entries(spark, data_dir, count_repeats=True)


def readmit_quarantined_rows(
    spark: SparkSession,
    data_dir: str,
    added_categories: Sequence[str] = ADDED_CATEGORIES,
) -> DataFrame:
    """Import cash, reprocess the quarantine with added categories, and return the ledger with recovered rows flagged."""
    tables = Tables(spark, data_dir)
    initial_ledger = create_temp_ledger(tables)
    run_import(initial_ledger, CashImport(tables.cash_pages))
    ledger = Ledger(
        initial_ledger.store, tables.vocabulary.changed(adding=added_categories)
    )
    recovered_df = maintenance.reprocess_quarantine(ledger).select(
        "precedence", lit(True).alias("readmitted")
    )
    flagged_df = sparse_left_join(ledger.stored(), recovered_df, ["precedence"]).fillna(
        {"readmitted": False}
    )
    return flagged_df.select(*LEDGER_COLUMNS, "readmitted")


def consolidate_sources(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Import cash entries and card statements in a single run and return the updated ledger."""
    return consolidate(spark, data_dir, Scratch(spark).path("store"), run_date).read()


def write_import_snapshot(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Write the categorized statement purchases to the run date's CSV snapshot and read them back."""
    tables = Tables(spark, data_dir)
    batch_df = Scratch(spark).stage(
        filter_resolved(build_categorized_purchases(tables)).select(
            "row_id", *LEDGER_COLUMNS
        )
    )
    return exports.write_snapshot(
        create_temp_store(tables),
        batch_df,
        tables.vocabulary,
        run_date,
        "statement_rows",
    )


def violation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations that a cash and card import would quarantine, by table, column and rule."""
    tables = Tables(spark, data_dir)
    files_df, responses_df = Scratch(spark).stage_all(
        statements.parse_files(tables.statement_files),
        cash_pages.explode_responses(cash_pages.parse_responses(tables.cash_pages)),
    )
    vocabulary = tables.vocabulary
    failure_dfs = (
        collect_file_failures(files_df),
        collect_response_failures(responses_df, vocabulary),
        collect_ledger_failures(tables.history, vocabulary),
    )
    return (
        union_all(failure_dfs)
        .groupBy("table_name", "column_name", "rule")
        .agg(count("*").alias("violations"))
    )
