"""Validation rules for ledger rows, and precedence rules for deduplicating and merging them."""

from collections.abc import Sequence
from enum import IntEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    floor,
    lit,
    struct,
    when,
    xxhash64,
)

from spend_ledger.functions.dates import descending_time_key, epoch_month
from spend_ledger.operators.keyed import first_per_key, reduce_by_key, skew_join
from spend_ledger.operators.validation import Checks, Rule
from spend_ledger.operators.vocabulary import Vocabulary
from spend_ledger.schemas import LEDGER, LEDGER_COLUMNS, LEDGER_KEY, TOTAL

# Each merge task writes one file per month in its period. A longer period packs better but produces smaller files.
_PERIOD_MONTHS = 6


class Source(IntEnum):
    """The source of a ledger row. Lower values take precedence in a merge."""

    CARD = 0
    CASH = 1
    BATCH = 2
    STORED = 3


def ledger_checks(vocabulary: Vocabulary) -> Checks:
    """Build the ledger checks: only amounts may be null, and the category must be in the vocabulary."""
    required_cols = [name for name in LEDGER_COLUMNS if name not in ("debit", "credit")]
    category = col("category")
    vocabulary_rule = Rule(
        "category",
        "vocabulary",
        category.isNotNull() & ~vocabulary.allows(category),
        shown=True,
    )
    return Checks(
        LEDGER,
        [
            *(Rule(name, "missing", col(name).isNull()) for name in required_cols),
            vocabulary_rule,
        ],
    )


def _precedence(
    source: Source,
    received_col: str | None,
    delivery_col: str | None,
    position_col: str,
) -> Column:
    """Build a sort key that orders by source, then latest delivery, then position within the delivery."""
    zero = lit(0).cast("long")
    return struct(
        lit(source.value).alias("source"),
        (descending_time_key(received_col) if received_col else zero).alias("age"),
        (col(delivery_col) if delivery_col else zero).alias("unit"),
        col(position_col).cast("long").alias("position"),
    ).alias("precedence")


def _with_precedence(
    df: DataFrame,
    source: Source,
    received_col: str,
    delivery_col: str | None,
    position_col: str,
) -> DataFrame:
    return df.select(
        *LEDGER_COLUMNS, _precedence(source, received_col, delivery_col, position_col)
    )


def rank_card_rows(purchases: DataFrame) -> DataFrame:
    return _with_precedence(purchases, Source.CARD, "arrived_at", "file_id", "row_no")


def rank_cash_rows(entries: DataFrame) -> DataFrame:
    return _with_precedence(
        entries, Source.CASH, "fetched_at", "response_id", "entry_no"
    )


def rank_batch_rows(batches: DataFrame) -> DataFrame:
    return _with_precedence(batches, Source.BATCH, "imported_at", None, "row_id")


def rank_stored_rows(history: DataFrame) -> DataFrame:
    """Select ``row_id``, the ledger columns and ``precedence``. Previously merged rows keep their precedence."""
    precedence = (
        "precedence"
        if "precedence" in history.columns
        else _precedence(Source.STORED, None, None, "row_id")
    )
    return history.select("row_id", *LEDGER_COLUMNS, precedence)


def _first_per_key_by_period(
    df: DataFrame, key: Sequence[str], order_by: Column
) -> DataFrame:
    """Keep the first row per key. Each partition covers a few months, so writing by month needs no extra shuffle.

    Each period is range-partitioned by description, which co-locates repeat purchases so that they compress well.
    Partitioning by day would increasingly scatter them as the ledger grows, raising the storage cost per row.
    """
    period = (
        floor(epoch_month("txn_date") / _PERIOD_MONTHS) if "txn_date" in key else lit(0)
    )
    description_first_key = sorted(
        key, key=lambda name: name != "business_or_person_original"
    )

    def deduplicate(subset_df: DataFrame) -> DataFrame:
        return first_per_key(subset_df, [*description_first_key, "_period"], order_by)

    with_period = df.withColumn("_period", period)
    return reduce_by_key(
        with_period, ["_period", *description_first_key], deduplicate, in_ranges=True
    ).drop("_period")


def deduplicate_by_precedence(
    ranked: DataFrame, key: Sequence[str] = LEDGER_KEY
) -> DataFrame:
    """Keep the row with the smallest ``precedence`` value for each key.

    Taking a minimum is associative, commutative and idempotent, so ranked rows can be merged in
    any order, in any batches and any number of times with the same result.
    """
    return _first_per_key_by_period(ranked, key, col("precedence"))


def upsert_ranked_rows(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str] = LEDGER_KEY
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``: like :func:`deduplicate_by_precedence`, but incoming rows always win."""
    combined = stored.withColumn("_old", lit(True)).unionByName(
        incoming.withColumn("_old", lit(False))
    )
    return _first_per_key_by_period(combined, key, struct("_old", "precedence")).drop(
        "_old"
    )


def ledger_sort_order() -> list[Column]:
    """Return the display order: by household, then newest date first, then category and merchant."""
    return [
        asc("household_id"),
        desc("txn_date"),
        asc("category"),
        asc("business_or_person"),
        asc("row_id"),
    ]


def _latest_import_first() -> Column:
    return struct(descending_time_key("imported_at"), "row_id")


def rebuild_from_batches(batches: DataFrame) -> DataFrame:
    """Rebuild the ledger from valid backup rows alone, with each row's ``batch_id`` and ``times_imported``."""
    ranked = batches.select(
        *LEDGER_COLUMNS, "batch_id", _latest_import_first().alias("place")
    )
    per_batch = first_per_key(ranked, [*LEDGER_KEY, "batch_id"], col("place"))
    restored = first_per_key(
        per_batch, LEDGER_KEY, col("place"), count("*").alias("times_imported")
    )
    return restored.select(*LEDGER_COLUMNS, "batch_id", "times_imported")


def build_change_log(batches: DataFrame, history: DataFrame) -> DataFrame:
    """Preview a merge of valid rows, classifying each key in ``batches`` as insert, update or unchanged."""
    content = struct(*[name for name in LEDGER_COLUMNS if name not in LEDGER_KEY])
    incoming = struct(
        _latest_import_first().alias("place"), "batch_id", content.alias("content")
    )
    stored = struct("row_id", content.alias("content"))
    combined = batches.select(*LEDGER_KEY, incoming.alias("new")).unionByName(
        history.select(*LEDGER_KEY, stored.alias("old")), allowMissingColumns=True
    )
    change_kind = (
        when(col("old").isNull(), "insert")
        .when(col("old.content") == col("new.content"), "unchanged")
        .otherwise("update")
    )

    def deduplicate_each_side(df: DataFrame) -> DataFrame:
        return df.groupBy(*LEDGER_KEY).agg(
            F.min("new").alias("new"), F.min("old").alias("old")
        )

    return (
        reduce_by_key(combined, LEDGER_KEY, deduplicate_each_side)
        .filter(col("new").isNotNull())
        .select(
            *LEDGER_KEY,
            change_kind.alias("change_kind"),
            col("old.content.category").alias("old_category"),
            col("new.content.category").alias("new_category"),
            "new.batch_id",
        )
    )


def find_key_collisions(df: DataFrame) -> DataFrame:
    """Find ledger keys shared by multiple transactions that differ in card number or credit.

    Collisions are rare, so candidates are first found by hash and only their rows are counted exactly.
    """
    variant_hash = xxhash64("card_number", "credit")
    hashed = df.select(
        *LEDGER_KEY, "card_number", "credit", xxhash64(*LEDGER_KEY).alias("hashed_key")
    )
    candidate_keys = (
        hashed.groupBy("hashed_key")
        .agg((F.min(variant_hash) != F.max(variant_hash)).alias("is_mixed"))
        .filter("is_mixed")
    )
    candidate_rows = skew_join(hashed, candidate_keys, ["hashed_key"], "left_semi")
    per_card = candidate_rows.distinct().groupBy(*LEDGER_KEY, "card_number").count()
    hidden_debit = coalesce(col("debit") * (col("variants") - 1), lit(0)).cast(TOTAL)
    return (
        per_card.groupBy(*LEDGER_KEY)
        .agg(F.sum("count").alias("variants"), count("*").alias("cards"))
        .filter(col("variants") > 1)
        .withColumn("hidden_debit", hidden_debit)
    )
