"""Categorize purchases per household using the merchant map, then model replies, then manual corrections."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from spend_ledger.functions.text import normalize_label
from spend_ledger.operators.keyed import (
    household_filter,
    prefilter_by_keys,
    reduce_by_key,
    salted_join,
    union_all,
)
from spend_ledger.operators.vocabulary import Vocabulary
from spend_ledger.schemas import MERCHANT_KEY

# Sources of a merchant's category, highest priority first.
DECISION_SOURCES = ("map", "model", "human")
UNDECIDED = "none"


@dataclass(frozen=True)
class CategorySources:
    """The vocabulary and lookup tables used to resolve merchant categories."""

    vocabulary: Vocabulary
    merchant_map: DataFrame
    replies: DataFrame
    corrections: DataFrame

    def about(self, batch: DataFrame) -> CategorySources:
        """Prefilter the sources to the merchants in ``batch`` to avoid shuffling unrelated rows."""
        tables = (self.merchant_map, self.replies, self.corrections)
        in_batch_households = household_filter(batch)
        filtered_tables = (
            prefilter_by_keys(table.filter(in_batch_households), batch, MERCHANT_KEY)
            for table in tables
        )
        return CategorySources(self.vocabulary, *filtered_tables)


def is_failed_reply() -> Column:
    """Return a predicate matching logged model replies that have an error or no answer."""
    return col("error_text").isNotNull() | col("answer").isNull()


def filter_valid_mappings(merchant_map: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return mappings with a non-null merchant and an allowed category, including duplicates and conflicts."""
    return merchant_map.filter(
        col("business_or_person").isNotNull() & vocabulary.allows(col("category"))
    )


def deduplicate_mappings(merchant_map: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Keep one category per household and merchant so that the lookup join cannot duplicate purchases."""
    return (
        filter_valid_mappings(merchant_map, vocabulary)
        .groupBy(*MERCHANT_KEY)
        .agg(F.min("category").alias("category"))
    )


def lookup_category(
    purchases: DataFrame, merchant_map: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Add the household's stored ``category``, which is null for unmapped merchants."""
    return salted_join(
        purchases, deduplicate_mappings(merchant_map, vocabulary), MERCHANT_KEY, "left"
    )


def _build_category_candidates(
    df: DataFrame,
    source: str,
    vocabulary: Vocabulary,
    label: Column,
    place: Column,
    objection: Column,
) -> DataFrame:
    rank = lit(DECISION_SOURCES.index(source)).alias("rank")
    candidate = struct(
        rank,
        place.alias("place"),
        label.alias("category"),
        lit(source).alias("decided_by"),
    )
    failure = struct(rank, place.alias("place"), objection.alias("reason"))
    return df.select(
        *MERCHANT_KEY,
        when(vocabulary.allows(label), candidate).alias("choice"),
        failure.alias("setback"),
    )


def _order_key(timestamp: Column, entry_id: Column) -> Column:
    return struct(
        timestamp.cast("timestamp").alias("at"), entry_id.cast("long").alias("id")
    )


def resolve_merchant_categories(sources: CategorySources) -> DataFrame:
    """Resolve each merchant's category in a single aggregation over all three sources.

    The first allowed category is selected, ordered by source priority and then by time. ``reason``
    comes from the last attempt and explains why a merchant is left uncategorized.
    """
    vocabulary = sources.vocabulary
    map_candidates = _build_category_candidates(
        sources.merchant_map,
        "map",
        vocabulary,
        label=col("category"),
        place=_order_key(lit(None), lit(None)),
        objection=lit("not_asked"),
    )
    model_candidates = _build_category_candidates(
        sources.replies,
        "model",
        vocabulary,
        label=when(~is_failed_reply(), normalize_label(col("answer"))),
        place=_order_key(col("replied_at"), col("reply_id")),
        objection=when(is_failed_reply(), "model_error").otherwise("invalid_answer"),
    )
    human_candidates = _build_category_candidates(
        sources.corrections,
        "human",
        vocabulary,
        label=normalize_label(col("typed_category")),
        place=_order_key(col("entered_at"), col("correction_id")),
        objection=lit("invalid_correction"),
    )

    def aggregate_candidates(candidates: DataFrame) -> DataFrame:
        return candidates.groupBy(*MERCHANT_KEY).agg(
            F.min("choice").alias("choice"), F.max("setback").alias("setback")
        )

    resolved = reduce_by_key(
        union_all([map_candidates, model_candidates, human_candidates]),
        MERCHANT_KEY,
        aggregate_candidates,
    )
    return resolved.select(
        *MERCHANT_KEY, "choice.category", "choice.decided_by", "setback.reason"
    )


def categorize(purchases: DataFrame, sources: CategorySources) -> DataFrame:
    """Add ``category``, ``decided_by`` and, where no category was found, the ``reason``.

    The card issuer's category is never used as a fallback, because households keep this ledger
    to replace it with their own.
    """
    return salted_join(
        purchases, resolve_merchant_categories(sources), MERCHANT_KEY, "left"
    ).withColumns(
        {
            "decided_by": coalesce("decided_by", lit(UNDECIDED)),
            "reason": when(
                col("category").isNull(), coalesce("reason", lit("not_asked"))
            ),
        }
    )


def filter_resolved(categorized: DataFrame) -> DataFrame:
    """Return the purchases that have a category and are ready to merge into the ledger."""
    return categorized.filter(col("category").isNotNull()).drop("decided_by", "reason")


def filter_unresolved(categorized: DataFrame) -> DataFrame:
    """Return the purchases that need manual review, keeping the columns required to merge them later."""
    return categorized.filter(col("category").isNull()).drop("category", "decided_by")


def extract_learned_mappings(categorized: DataFrame) -> DataFrame:
    """Return mappings for merchants resolved by the model or a manual correction, with the source as ``origin``."""
    learned = categorized.filter(col("decided_by").isin("model", "human"))
    return learned.select(
        *MERCHANT_KEY, "category", col("decided_by").alias("origin")
    ).distinct()


def extend_merchant_map(
    merchant_map: DataFrame, learned: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Drop duplicate and invalid rows from the stored map and append the newly learned mappings."""
    return (
        deduplicate_mappings(merchant_map, vocabulary)
        .withColumn("origin", lit("map"))
        .unionByName(learned)
    )
