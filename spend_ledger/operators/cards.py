"""Validate, clean and deduplicate raw card statement rows into typed purchases with sequence numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lower, struct

from spend_ledger.functions.dates import iso_day, descending_time_key
from spend_ledger.functions.money import is_amount, to_money
from spend_ledger.functions.text import is_null_or_empty, merchant_key
from spend_ledger.operators.keyed import first_per_key, add_row_number
from spend_ledger.operators.validation import Checks, Rule
from spend_ledger.schemas import FILE_KEY, LEDGER_KEY, STATEMENT_FIELDS

# Within one file, rows matching on these columns are repeat purchases (e.g. two equal fares on one day), not duplicates.
PURCHASE_KEY = ("txn_date", "card_number", "business_or_person_original", "debit")


def statement_checks() -> Checks:
    """Build the statement validation rules: only amounts are optional, and non-empty values must be well formed."""
    required_columns = (
        "transaction_date",
        "posted_date",
        "card_no",
        "description",
        "category",
    )
    format_checks = {
        "transaction_date": iso_day(col("transaction_date")).isNotNull(),
        "posted_date": iso_day(col("posted_date")).isNotNull(),
        "card_no": col("card_no").rlike(r"\A[0-9]{1,9}\z"),
        "debit": is_amount(col("debit")),
        "credit": is_amount(col("credit")),
    }
    is_missing = {name: is_null_or_empty(col(name)) for name in STATEMENT_FIELDS.names}
    rules = [Rule(name, "missing", is_missing[name]) for name in required_columns]
    rules += [
        Rule(name, "type", ~is_missing[name] & ~is_valid, shown=True)
        for name, is_valid in format_checks.items()
    ]
    return Checks(STATEMENT_FIELDS, rules)


def clean_rows(statement_rows: DataFrame) -> DataFrame:
    """Cast valid statement rows, including payments, and rename their columns to match the ledger.

    Columns other than the seven statement fields pass through unchanged.
    """
    description = lower("description")
    return (
        statement_checks()
        .accepted(statement_rows)
        .select(
            *[
                name
                for name in statement_rows.columns
                if name not in STATEMENT_FIELDS.names
            ],
            col("transaction_date").try_cast("date").alias("txn_date"),
            col("card_no").try_cast("int").alias("card_number"),
            description.alias("business_or_person_original"),
            lower("category").alias("category_original"),
            to_money(col("debit")).alias("debit"),
            to_money(col("credit")).alias("credit"),
            merchant_key(description).alias("business_or_person"),
        )
    )


def clean_purchases(statement_rows: DataFrame) -> DataFrame:
    """Return cleaned rows with a non-null debit, even if zero or negative. Payments and refunds have no debit."""
    return clean_rows(statement_rows).filter(col("debit").isNotNull())


def number_occurrences(purchases: DataFrame, order_column: str = "row_id") -> DataFrame:
    """Add ``sequence_no``, the row number among identical purchases ordered by ``order_column``.

    Numbering restarts in each file, so a repeat purchase gets its own ledger key, while a
    purchase that reappears in another download keeps the same key.
    """
    # Colocate a household's purchases at each merchant: the rows are similar, so they compress well.
    cluster_columns = ["household_id", "business_or_person_original"]
    return add_row_number(
        purchases,
        [*FILE_KEY, *PURCHASE_KEY],
        [order_column],
        "sequence_no",
        together=cluster_columns,
    )


def deduplicate_downloads(numbered_df: DataFrame) -> DataFrame:
    """Keep the row from the latest download for each ledger key, with the key's row count in ``copies``."""
    sort_key = struct(descending_time_key("arrived_at"), "row_id")
    return first_per_key(numbered_df, LEDGER_KEY, sort_key, count("*").alias("copies"))


def count_occurrences(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Count each transaction's occurrences as ``times``, the maximum count for any single file and card.

    This equals the row count after numbering and deduplication, but avoids a sort.
    """
    download_counts = df.groupBy(*key_columns, "file_id", "card_number").count()
    return download_counts.groupBy(*key_columns).agg(F.max("count").alias("times"))
