"""Plans for categorizing purchases using the merchant map, model predictions and manual corrections."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from spend_ledger.functions.money import total
from spend_ledger.jobs import maintenance, merchants, outputs
from spend_ledger.operators import audits, review
from spend_ledger.operators.cards import clean_purchases, number_occurrences
from spend_ledger.operators.categorize import categorize, lookup_category
from spend_ledger.operators.classify import Classifier, make_keyword_classifier
from spend_ledger.operators.keyed import union_all
from spend_ledger.plans.sandbox import create_temp_ledger, create_temp_store
from spend_ledger.schemas import MERCHANT_KEY
from spend_ledger.sources.tables import Tables

CATEGORY_REPLACEMENTS = {
    "exercise": "health care",
    "pet care": "merchandise",
    "presents": "merchandise",
}


def _categorize_statement_rows(tables: Tables) -> DataFrame:
    return categorize(clean_purchases(tables.statement_rows), tables.category_sources)


def build_categorized_purchases(tables: Tables) -> DataFrame:
    """Return the statement purchases with all ledger columns and the source of each category."""
    return categorize(
        number_occurrences(clean_purchases(tables.statement_rows)),
        tables.category_sources,
    )


def build_pending_requests(tables: Tables) -> DataFrame:
    """Build classifier requests for all unmapped merchants in the statement rows."""
    merchant_summary_df = review.summarize_merchants(
        clean_purchases(tables.statement_rows)
    )
    return review.build_requests(
        merchant_summary_df, tables.merchant_map, tables.vocabulary
    )


def lookup_merchant_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each purchase with the household's mapped category and that category's hint terms."""
    tables = Tables(spark, data_dir)
    enriched_df = lookup_category(
        clean_purchases(tables.statement_rows), tables.merchant_map, tables.vocabulary
    )
    hint_terms = tables.vocabulary.hint_of(col("category")).alias("hint_terms")
    return enriched_df.select(
        "row_id", *MERCHANT_KEY, "category_original", "debit", "category", hint_terms
    )


def categorize_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categorize each purchase using the merchant map, falling back to the model and then to manual corrections."""
    categorized_df = _categorize_statement_rows(Tables(spark, data_dir))
    return categorized_df.select(
        "row_id", *MERCHANT_KEY, "category_original", "category", "decided_by"
    )


def learn_merchant_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add merchants categorized by the model or manually to the merchant map, and return the updated map."""
    tables = Tables(spark, data_dir)
    store = create_temp_ledger(tables).store
    store.commit(
        [
            merchants.build_merchant_map_update(
                store, _categorize_statement_rows(tables), tables.vocabulary
            )
        ]
    )
    return store.read(outputs.MERCHANT_MAP)


def build_classifier_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one classifier request per unmapped merchant along with the shared prompt, and return the requests."""
    tables = Tables(spark, data_dir)
    store = create_temp_store(tables)
    merchants.publish_requests(store, build_pending_requests(tables), tables.vocabulary)
    return store.read(outputs.CLASSIFIER_REQUESTS)


def classify_unknown_merchants(
    spark: SparkSession, data_dir: str, classifier: Classifier | None = None
) -> DataFrame:
    """Call a classifier once per unmapped merchant, and return the logged replies with their outcomes.

    The default classifier matches on the vocabulary's hint terms and fails on descriptions over 100 characters.
    """
    tables = Tables(spark, data_dir)
    store = create_temp_store(tables)
    classifier = classifier or make_keyword_classifier(
        tables.vocabulary, max_length=100
    )
    merchants.classify_requests(store, build_pending_requests(tables), classifier)
    replies_df = review.with_verdicts(
        store.read(outputs.MODEL_REPLIES), tables.vocabulary
    )
    outcome = when(col("verdict").isin("error", "accepted"), col("verdict")).otherwise(
        "rejected"
    )
    return replies_df.select(*MERCHANT_KEY, "answer", outcome.alias("outcome"))


def accept_model_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each logged model reply against the vocabulary and return its verdict."""
    tables = Tables(spark, data_dir)
    replies_df = review.with_verdicts(tables.replies, tables.vocabulary)
    return replies_df.select("reply_id", *MERCHANT_KEY, "label", "verdict").distinct()


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the queue of purchases that need manual categorization, with a reason for each."""
    tables = Tables(spark, data_dir)
    store = create_temp_store(tables)
    store.commit(
        [merchants.build_review_queue_update(build_categorized_purchases(tables))]
    )
    purchase_columns = (
        "txn_date",
        "business_or_person_original",
        "business_or_person",
        "category_original",
        "debit",
    )
    return store.read(outputs.REVIEW_QUEUE).select(
        "row_id", "household_id", *purchase_columns, "sequence_no", "reason"
    )


def apply_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Release the purchases resolved by manual corrections, and report the outcome per merchant."""
    tables = Tables(spark, data_dir)
    store = create_temp_store(tables)
    merchants.release_corrected_purchases(
        store, build_categorized_purchases(tables), tables.vocabulary
    )
    return review.correction_outcomes(
        tables.corrections, store.read(outputs.RELEASED_PURCHASES), tables.vocabulary
    )


def recategorize_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the latest manual corrections to the ledger and merchant map, and return the recategorized rows."""
    tables = Tables(spark, data_dir, optional=["merchant_map"])
    return maintenance.recategorize(create_temp_ledger(tables), tables.corrections)


def retire_categories(
    spark: SparkSession,
    data_dir: str,
    replacements: Mapping[str, str] = CATEGORY_REPLACEMENTS,
) -> DataFrame:
    """Remap retired categories to their replacements, and count the resulting rows per household and category."""
    tables = Tables(spark, data_dir)
    ledger = create_temp_ledger(tables)
    remapped_df = maintenance.retire_categories(ledger, tables.categories, replacements)
    dfs_by_metric = {
        "ledger_rows": ledger.stored(),
        "moved_rows": remapped_df.withColumn("debit", lit(None)),
        "map_rows": ledger.store.read(outputs.MERCHANT_MAP).withColumn(
            "debit", lit(None)
        ),
    }
    group_columns = ("household_id", "category")
    facts_df = union_all(
        df.select(*group_columns, "debit", lit(metric).alias("kind"))
        for metric, df in dfs_by_metric.items()
    )
    ledger_count, moved_count, map_count = (
        count_if(col("kind") == metric).alias(metric) for metric in dfs_by_metric
    )
    return facts_df.groupBy(*group_columns).agg(
        ledger_count, moved_count, total("debit").alias("total_debit"), map_count
    )


def categorization_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize monthly purchases by category source: merchant map, model, manual or uncategorized."""
    return review.monthly_coverage(_categorize_statement_rows(Tables(spark, data_dir)))


def model_answer_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confusion matrix of model versus manual categories for merchants labeled by both."""
    tables = Tables(spark, data_dir)
    return review.model_confusion_matrix(
        tables.replies, tables.corrections, tables.vocabulary
    )


def category_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare allowed categories with those in use, to show drift and the rows that retiring one would invalidate."""
    tables = Tables(spark, data_dir)
    return audits.summarize_category_usage(
        tables.categories, tables.merchant_map, tables.history
    )
