from decimal import Decimal

import pytest

from spend_ledger.operators import cards
from spend_ledger.operators.validation import ValidationError
from spend_ledger.schemas import STATEMENT_ROWS
from tests.support import make_timestamp, make_statement_row, table, values


def purchases(spark, *rows):
    return cards.clean_purchases(table(spark, STATEMENT_ROWS, rows))


def test_clean_purchases_rejects_misnamed_columns(spark):
    column_renames = {"description": "payee", "debit": "Debit"}
    df = table(spark, STATEMENT_ROWS, [make_statement_row(1)]).withColumnsRenamed(
        column_renames
    )
    with pytest.raises(ValidationError) as exc_info:
        cards.clean_purchases(df)
    assert exc_info.value.problems == [
        "column description is missing",
        "column debit is missing",
    ]


def test_reports_all_violations_in_one_error(spark):
    rows = [
        make_statement_row(1, debit="abc", transaction_date="2024"),
        make_statement_row(2, "", "NaN"),
        make_statement_row(3),
    ]
    with pytest.raises(ValidationError) as exc_info:
        cards.statement_checks().enforce(table(spark, STATEMENT_ROWS, rows))
    assert exc_info.value.problems == [
        "debit breaks 'type' in 2 rows",
        "description breaks 'missing' in 1 rows",
        "transaction_date breaks 'type' in 1 rows",
    ]


def test_drops_only_rows_with_null_debit(spark):
    rows = [
        make_statement_row(1, debit=None, credit="9"),
        make_statement_row(2, debit="0"),
        make_statement_row(3, debit="-1.005"),
    ]
    assert values(purchases(spark, *rows), "row_id", "debit") == [
        (2, Decimal(0)),
        (3, Decimal("-1.01")),
    ]


def test_keeps_repeat_purchases_and_deduplicates_downloads(spark):
    first_download = [
        make_statement_row(1, "SHOP", "5"),
        make_statement_row(2, "shop", "5.00", card_no="01111"),
    ]
    second_download = [make_statement_row(3, file_id=2, arrived_at=make_timestamp(1))]
    numbered_df = cards.number_occurrences(
        purchases(spark, *first_download, *second_download)
    )
    assert values(numbered_df, "row_id", "sequence_no") == [(1, 1), (2, 2), (3, 1)]
    assert values(
        cards.deduplicate_downloads(numbered_df), "sequence_no", "row_id", "copies"
    ) == [(1, 3, 2), (2, 2, 1)]
