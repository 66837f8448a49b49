"""Validate cash entries, convert them to ledger rows and detect changes between fetches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, lit, lower, struct, when

from spend_ledger.functions.dates import utc_date
from spend_ledger.functions.text import is_null_or_empty
from spend_ledger.operators.fetches import (
    get_complete_fetches,
    pair_consecutive_fetches,
    get_latest_fetches,
)
from spend_ledger.operators.keyed import first_per_key, add_row_number, salted_join
from spend_ledger.operators.validation import Checks, Rule
from spend_ledger.operators.vocabulary import Vocabulary
from spend_ledger.schemas import CASH_CARD_NUMBER, CASH_ENTRY_FIELDS, FETCH_KEY
from spend_ledger.session import Scratch
from spend_ledger.sources.cash_pages import flatten_entries

_ENTRY_ORDER_COLUMNS = ("response_id", "entry_no")


def entry_checks(vocabulary: Vocabulary) -> Checks:
    """Build the cash entry validation rules.

    Payee, date and an allowed category (case-insensitive) are required. Amounts must be numeric if present.
    """
    date_missing = is_null_or_empty(col("date_text"))
    category_missing = is_null_or_empty(col("category_name"))
    rules = [
        Rule("payee", "missing", is_null_or_empty(col("payee"))),
        Rule("txn_date", "missing", date_missing),
        Rule("txn_date", "type", ~date_missing & col("txn_date").isNull()),
        Rule("category", "missing", category_missing),
        Rule(
            "category",
            "vocabulary",
            ~category_missing & ~vocabulary.allows(lower("category_name")),
        ),
        Rule("debit", "type", col("debit_json").isNotNull() & col("debit").isNull()),
        Rule("credit", "type", col("credit_json").isNotNull() & col("credit").isNull()),
    ]
    return Checks(CASH_ENTRY_FIELDS, rules)


def to_ledger_rows(entries: DataFrame) -> DataFrame:
    """Add the ledger columns to valid entries.

    Digits are not stripped from payees. Every entry gets ``sequence_no`` 1, so identical entries on
    the same day deduplicate to one ledger row unless :func:`number_entries` renumbers them.
    """
    payee = lower("payee")
    category = lower("category_name")
    return entries.withColumns(
        {
            "card_number": lit(CASH_CARD_NUMBER),
            "business_or_person_original": payee,
            "business_or_person": payee,
            "category_original": category,
            "category": category,
            "sequence_no": lit(1),
        }
    )


def _deduplicate_within_fetch(entries: DataFrame) -> DataFrame:
    position = struct(*_ENTRY_ORDER_COLUMNS)
    keyed_df = entries.withColumn(
        "_anonymous", when(col("entry_id").isNull(), position)
    )
    return first_per_key(
        keyed_df, [*FETCH_KEY, "entry_id", "_anonymous"], position
    ).drop("_anonymous")


def number_entries(
    ledger_rows: DataFrame, amount_columns: Sequence[str] = ("debit", "credit")
) -> DataFrame:
    """Assign ``sequence_no`` among entries with the same fetch, date, payee and ``amount_columns``.

    Entries are first deduplicated by ID, in case a page was stored twice.
    """
    deduplicated_df = Scratch.of_job(ledger_rows.sparkSession).stage(
        _deduplicate_within_fetch(ledger_rows)
    )
    partition_keys = [*FETCH_KEY, "txn_date", "business_or_person_original", "_amounts"]
    keyed_df = deduplicated_df.withColumn("_amounts", struct(*amount_columns)).drop(
        "sequence_no"
    )
    numbered_df = add_row_number(
        keyed_df, partition_keys, _ENTRY_ORDER_COLUMNS, "sequence_no"
    )
    return numbered_df.select(*ledger_rows.columns)


def current_entries(pages: DataFrame) -> DataFrame:
    """Return the entries of each household's latest complete fetch.

    Entries are deduplicated by ID, in case a page was stored twice.
    """
    latest_fetches = get_latest_fetches(get_complete_fetches(pages)).select(*FETCH_KEY)
    entries, latest_fetches = Scratch.of_job(pages.sparkSession).stage_all(
        flatten_entries(pages), latest_fetches
    )
    return _deduplicate_within_fetch(
        salted_join(entries, latest_fetches, FETCH_KEY, "left_semi")
    )


def detect_entry_changes(pages: DataFrame) -> DataFrame:
    """Return the entries added, edited or deleted between consecutive complete fetches."""
    content = struct("payee", "date_text", "category_name", "debit", "credit").alias(
        "content"
    )
    entries = (
        flatten_entries(pages)
        .filter(col("entry_id").isNotNull())
        .select(*FETCH_KEY, "entry_id", *_ENTRY_ORDER_COLUMNS, content)
    )
    entries, fetches = Scratch.of_job(pages.sparkSession).stage_all(
        entries, get_complete_fetches(pages)
    )
    comparison = struct("fetch_id", "previous_fetch_id").alias("comparison")
    exploded_pairs = pair_consecutive_fetches(fetches).select(
        "household_id",
        comparison,
        explode(array("fetch_id", "previous_fetch_id")).alias("fetch_id"),
    )
    entry_version = struct(*_ENTRY_ORDER_COLUMNS, "content")
    is_later_fetch = col("fetch_id") == col("comparison.fetch_id")
    change_kind = (
        when(col("before").isNull(), "added")
        .when(col("after").isNull(), "deleted")
        .when(col("before.content") != col("after.content"), "edited")
    )
    return (
        salted_join(entries, exploded_pairs, FETCH_KEY)
        .groupBy(
            "household_id",
            "comparison.fetch_id",
            "entry_id",
            "comparison.previous_fetch_id",
        )
        .agg(
            F.min(when(~is_later_fetch, entry_version)).alias("before"),
            F.min(when(is_later_fetch, entry_version)).alias("after"),
        )
        .withColumn("change_kind", change_kind)
        .filter(col("change_kind").isNotNull())
        .drop("before", "after")
    )


def find_stale_rows(history: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the cash rows in the ledger that no longer exist in the source.

    Rows are compared only with the household's latest complete fetch, and only if dated before the day it started.
    """
    join_keys = ["household_id", "txn_date", "business_or_person_original", "_debit"]
    null_safe_debit = struct("debit")
    entries = (
        flatten_entries(pages)
        .withColumns(
            {"business_or_person_original": lower("payee"), "_debit": null_safe_debit}
        )
        .select(*join_keys, "fetch_id", *_ENTRY_ORDER_COLUMNS)
    )
    entries, latest_fetches = Scratch.of_job(pages.sparkSession).stage_all(
        entries, get_latest_fetches(get_complete_fetches(pages))
    )
    source_keys = (
        salted_join(entries, latest_fetches, FETCH_KEY, "left_semi")
        .select(*join_keys)
        .distinct()
    )

    cash_df = history.filter(
        (col("card_number") == CASH_CARD_NUMBER)
        & col("business_or_person_original").isNotNull()
    )
    covered_df = salted_join(cash_df, latest_fetches, ["household_id"]).filter(
        col("txn_date") < utc_date("started_at")
    )
    stale_df = salted_join(
        covered_df.withColumn("_debit", null_safe_debit),
        source_keys,
        join_keys,
        "left_anti",
    )
    return stale_df.select(*history.columns)
