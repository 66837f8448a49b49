"""Build categorization prompts for the model, and process its replies and manual corrections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exists,
    format_string,
    lit,
    min_by,
    struct,
    when,
)

from spend_ledger.functions.dates import month_start
from spend_ledger.functions.money import safe_divide, total
from spend_ledger.functions.text import normalize_label
from spend_ledger.operators.categorize import is_failed_reply, filter_valid_mappings
from spend_ledger.operators.keyed import salted_join, skew_join
from spend_ledger.operators.vocabulary import Vocabulary
from spend_ledger.schemas import CASH_CARD_NUMBER, MERCHANT_KEY, TOTAL

# The label the model is instructed to return when no category applies.
NO_CATEGORY = "no category"

QUESTION_TEMPLATE = "A card statement shows the merchant '%s'. Answer with its category and nothing else."


def instruction(vocabulary: Vocabulary) -> str:
    """Build the model's system prompt. It is generated from the vocabulary so that the two stay in sync."""
    lines = [
        "Sort merchants from card statements, in any language, into exactly one of these categories:"
    ]
    for category in vocabulary.categories:
        terms = ", ".join(vocabulary.terms(category))
        lines.append(
            f"- {category} (for example: {terms})" if terms else f"- {category}"
        )
    lines.append(
        f"If several fit equally well, choose the more specific one. If none fits, answer '{NO_CATEGORY}'."
    )
    return "\n".join(lines)


def summarize_merchants(
    purchases: DataFrame, order_cols: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Return one row per household and merchant, with its count of ``purchases`` and its first ``description``."""
    return purchases.groupBy(*MERCHANT_KEY).agg(
        min_by("business_or_person_original", struct(*order_cols)).alias("description"),
        count("*").alias("purchases"),
    )


def build_requests(
    merchants: DataFrame, merchant_map: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Build a ``question`` for each merchant from :func:`summarize_merchants` that its household has not categorized."""
    mapped = (
        filter_valid_mappings(merchant_map, vocabulary)
        .select(*MERCHANT_KEY, lit(True).alias("known"))
        .distinct()
    )
    # Avoid an anti join: Spark could push it below the merchant aggregation and join every purchase.
    unmapped = (
        merchants.join(mapped, list(MERCHANT_KEY), "left")
        .filter(col("known").isNull())
        .drop("known")
    )
    return unmapped.withColumn(
        "question", format_string(QUESTION_TEMPLATE, "description")
    )


def with_verdicts(replies: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add the normalised ``label`` and a ``verdict``. Only a complete category name is accepted."""
    label = col("label")
    verdict = (
        when(is_failed_reply(), "error")
        .when(vocabulary.allows(label), "accepted")
        .when(label == NO_CATEGORY, "declined")
        .when(
            (label != "")
            & exists(vocabulary.as_array(), lambda category: category.contains(label)),
            "fragment",
        )
        .otherwise("rejected")
    )
    return replies.withColumn("label", normalize_label(col("answer"))).withColumn(
        "verdict", verdict
    )


def build_worksheet(review_queue: DataFrame) -> DataFrame:
    """Summarize the review queue per merchant and reason, with a null ``typed_category`` for the reviewer to fill in."""
    latest_purchase = F.max(
        struct("txn_date", "business_or_person_original", "category_original")
    ).alias("latest")
    return (
        review_queue.groupBy(*MERCHANT_KEY, "reason")
        .agg(
            latest_purchase,
            count("*").alias("purchases"),
            total("debit").alias("spend"),
        )
        .select(*MERCHANT_KEY, "latest.*", "purchases", "spend", "reason")
        .withColumn("typed_category", lit(None).cast("string"))
    )


def _parse_corrections(corrections: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each correction's chronological sort key (``place``) and its ``choice``, null if the category is invalid."""
    sort_key = struct("entered_at", "correction_id").alias("place")
    label = normalize_label(col("typed_category"))
    choice = when(vocabulary.allows(label), struct(sort_key, label.alias("category")))
    return corrections.filter(col("business_or_person").isNotNull()).select(
        *MERCHANT_KEY, sort_key, choice.alias("choice")
    )


def first_valid_choices(corrections: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each merchant's earliest valid ``choice``. The ``choice`` struct sorts by entry time."""
    valid_corrections = _parse_corrections(corrections, vocabulary).filter(
        col("choice").isNotNull()
    )
    return valid_corrections.groupBy(*MERCHANT_KEY).agg(F.min("choice").alias("choice"))


def human_categories(corrections: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the earliest valid category entered for each merchant as ``human_category``."""
    return first_valid_choices(corrections, vocabulary).select(
        *MERCHANT_KEY, col("choice.category").alias("human_category")
    )


def latest_valid_choices(corrections: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return the latest valid ``category`` entered for each merchant."""
    valid_corrections = _parse_corrections(corrections, vocabulary).filter(
        col("choice").isNotNull()
    )
    return valid_corrections.groupBy(*MERCHANT_KEY).agg(
        F.max("choice")["category"].alias("category")
    )


def correction_outcomes(
    corrections: DataFrame, released_purchases: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Return each corrected merchant's accepted category, number of attempts and released purchase totals."""
    parsed_corrections = _parse_corrections(corrections, vocabulary).distinct()
    accepted_choices = parsed_corrections.groupBy(*MERCHANT_KEY).agg(
        F.min("choice").alias("accepted")
    )
    is_attempt = col("accepted").isNull() | (col("place") <= col("accepted.place"))
    attempt_counts = (
        skew_join(parsed_corrections, accepted_choices, MERCHANT_KEY)
        .groupBy(*MERCHANT_KEY, "accepted.category")
        .agg(count_if(is_attempt).alias("attempts"))
    )
    released_totals = released_purchases.groupBy(*MERCHANT_KEY).agg(
        count("*").alias("purchases"), F.sum("debit").alias("debit")
    )
    return attempt_counts.join(released_totals, list(MERCHANT_KEY), "left").select(
        *attempt_counts.columns,
        coalesce("purchases", lit(0)).alias("released_purchases"),
        coalesce("debit", lit(0)).cast(TOTAL).alias("released_debit"),
    )


def find_category_changes(history: DataFrame, choices: DataFrame) -> DataFrame:
    """Find card rows in the ledger whose category differs from their merchant's category in ``choices``."""
    new_categories = choices.withColumnRenamed("category", "new_category")
    card_rows = history.filter(
        col("card_number") != CASH_CARD_NUMBER
    ).withColumnRenamed("category", "old_category")
    return (
        salted_join(card_rows, new_categories, MERCHANT_KEY)
        .filter(~col("new_category").eqNullSafe(col("old_category")))
        .select("row_id", *MERCHANT_KEY, "debit", "old_category", "new_category")
    )


def monthly_coverage(categorized: DataFrame) -> DataFrame:
    """Summarize purchases per month and categorization source (``decided_by``), including those still pending."""
    per_merchant = categorized.groupBy(
        month_start("txn_date").alias("month_start"), "decided_by", *MERCHANT_KEY
    ).agg(count("*").alias("purchases"), F.sum("debit").alias("spend"))
    month_total = F.sum("purchases").over(Window.partitionBy("month_start"))
    return (
        per_merchant.groupBy("month_start", "decided_by")
        .agg(
            F.sum("purchases").alias("purchases"),
            count("*").alias("merchants"),
            total("spend").alias("spend"),
        )
        .withColumn("purchase_share", safe_divide(col("purchases"), month_total))
    )


def model_confusion_matrix(
    replies: DataFrame, corrections: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Build the confusion matrix of human versus model categories, as merchant counts."""
    accepted_reply = when(
        col("verdict") == "accepted", struct("replied_at", "reply_id", "label")
    )
    predictions = (
        with_verdicts(replies, vocabulary)
        .groupBy(*MERCHANT_KEY)
        .agg(F.min(accepted_reply)["label"].alias("model_category"))
    )
    category_total = F.sum("merchants").over(Window.partitionBy("human_category"))
    return (
        human_categories(corrections, vocabulary)
        .join(predictions, list(MERCHANT_KEY))
        .groupBy("human_category", "model_category")
        .agg(count("*").alias("merchants"))
        .withColumn("share", safe_divide(col("merchants"), category_total))
    )
