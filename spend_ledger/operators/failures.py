"""Collect the files, responses and rows rejected by an import into a common schema.

Each failure records the ``table_name``, the household, the file, response or batch as ``delivery_id``,
the ``row_no`` within that delivery, the column, the rule and, where it can be shown, the value.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, inline_outer, lit

from spend_ledger.operators.cards import statement_checks
from spend_ledger.operators.cash import entry_checks
from spend_ledger.operators.ledger import ledger_checks
from spend_ledger.operators.validation import Checks
from spend_ledger.operators.vocabulary import Vocabulary
from spend_ledger.sources import cash_pages, statements


def _location_columns(
    table: str, delivery_col: str | None, row_col: str | None
) -> list[Column]:
    delivery_id, row_no = (
        (col(name) if name else lit(None)).cast("long")
        for name in (delivery_col, row_col)
    )
    columns = {
        "table_name": lit(table),
        "household_id": col("household_id"),
        "delivery_id": delivery_id,
    }
    return [
        *(column.alias(name) for name, column in columns.items()),
        row_no.alias("row_no"),
    ]


def _collect_row_failures(
    df: DataFrame, checks: Checks, table: str, delivery_col: str | None, row_col: str
) -> DataFrame:
    return checks.rejected(df).select(
        *_location_columns(table, delivery_col, row_col), inline_outer("reasons")
    )


def collect_file_failures(unpacked: DataFrame) -> DataFrame:
    """Return rejected statement files and the row-level validation failures in accepted files."""
    row_failures = _collect_row_failures(
        statements.select_records(unpacked),
        statement_checks(),
        "statement_files",
        "file_id",
        "row_no",
    )
    rejected_files = statements.rejected_files(statements.select_verdicts(unpacked))
    location_cols = _location_columns("statement_files", "file_id", None)
    return row_failures.union(
        rejected_files.select(
            *location_cols, lit("file_bytes"), "verdict", "missing_columns"
        )
    )


def collect_response_failures(unpacked: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return unusable cash page responses and the entry-level validation failures in usable responses."""
    checks = entry_checks(vocabulary)
    location_cols = _location_columns("cash_pages", "response_id", None)
    entry_failures = _collect_row_failures(
        cash_pages.select_entries(unpacked),
        checks,
        "cash_pages",
        "response_id",
        "entry_no",
    )
    status = col("http_status").cast("string")
    return entry_failures.union(
        cash_pages.select_failures(unpacked).select(
            *location_cols, lit("response_body"), "reason", status
        )
    )


def collect_ledger_failures(history: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return _collect_row_failures(
        history, ledger_checks(vocabulary), "transaction_history", None, "row_id"
    )
