"""Plans for parsing, validating and auditing cash entries and their paginated API fetches."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from spend_ledger.jobs import maintenance, outputs
from spend_ledger.operators import cash, fetches, patterns
from spend_ledger.plans.sandbox import create_temp_ledger, create_temp_store
from spend_ledger.schemas import FETCH_KEY
from spend_ledger.session import Scratch
from spend_ledger.sources.cash_pages import (
    select_entries,
    select_failures,
    flatten_entries,
    parse_responses,
    explode_responses,
)
from spend_ledger.sources.store import TableWrite
from spend_ledger.sources.tables import Tables

_ENTRY_KEY = ("response_id", "entry_no")
_TRANSACTION_COLUMNS = ("txn_date", "business_or_person_original", "debit", "credit")


def flatten_cash_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten valid responses into one typed row per entry and quarantine failed responses."""
    tables = Tables(spark, data_dir)
    exploded_df = Scratch(spark).stage(
        explode_responses(parse_responses(tables.cash_pages))
    )
    create_temp_store(tables).commit(
        [TableWrite(outputs.REJECTED_RESPONSES, select_failures(exploded_df))]
    )
    entry_columns = (
        "entry_id",
        "payee",
        "date_text",
        "txn_date",
        "category_name",
        "debit",
        "credit",
    )
    return select_entries(exploded_df).select(
        *_ENTRY_KEY, "fetch_id", "household_id", *entry_columns
    )


def validate_cash_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one violation per missing, malformed or out-of-vocabulary value in the cash entries."""
    tables = Tables(spark, data_dir)
    entries_df = flatten_entries(parse_responses(tables.cash_pages))
    violations_df = cash.entry_checks(tables.vocabulary).violations(
        entries_df, *_ENTRY_KEY, "household_id"
    )
    return violations_df.select(*_ENTRY_KEY, "column_name", "household_id", "rule")


def _cash_rows(
    tables: Tables, extract_entries: Callable[[DataFrame], DataFrame] = flatten_entries
) -> DataFrame:
    entries_df = extract_entries(parse_responses(tables.cash_pages))
    return cash.to_ledger_rows(
        cash.entry_checks(tables.vocabulary).accepted(entries_df)
    )


def number_cash_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each valid entry a sequence number among identical entries in the same fetch."""
    cash_df = _cash_rows(Tables(spark, data_dir)).select(
        *_ENTRY_KEY, *FETCH_KEY, *_TRANSACTION_COLUMNS, "sequence_no", "entry_id"
    )
    return cash.number_entries(cash_df).drop("entry_id")


def cash_card_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current cash entries that would duplicate or overwrite a card purchase in the ledger, and report which."""
    tables = Tables(spark, data_dir)
    return patterns.find_cash_card_duplicates(
        _cash_rows(tables, cash.current_entries), tables.history
    )


def audit_cash_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each fetch is complete, so that incomplete fetches can be retried."""
    return fetches.audit_fetches(
        parse_responses(Tables(spark, data_dir).cash_pages)
    ).drop("started_at")


def follow_cash_cursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the pages of each fetch by following its pagination cursors."""
    return fetches.follow_cursors(parse_responses(Tables(spark, data_dir).cash_pages))


def cash_entry_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the entries added, edited or deleted between consecutive complete fetches."""
    return cash.detect_entry_changes(
        parse_responses(Tables(spark, data_dir).cash_pages)
    )


def remove_stale_cash_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete cash rows that no longer exist in the source from the ledger, and return the deleted rows."""
    tables = Tables(spark, data_dir)
    removed_df = maintenance.remove_stale_cash(
        create_temp_ledger(tables), tables.cash_pages
    )
    return removed_df.select("row_id", "household_id", *_TRANSACTION_COLUMNS)
