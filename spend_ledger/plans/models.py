"""Machine learning queries that return model output alongside the data needed to evaluate it."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from spend_ledger.models import categories, habits
from spend_ledger.operators.categorize import deduplicate_mappings
from spend_ledger.operators.review import human_categories
from spend_ledger.plans.categories import build_pending_requests
from spend_ledger.plans.sandbox import create_temp_store
from spend_ledger.schemas import MERCHANT_KEY
from spend_ledger.sources.tables import Tables

# Default train/test cutoff: models are trained on data before this date and evaluated on the rest.
HOLDOUT_START = date(2024, 1, 1)


def train_category_classifier(
    spark: SparkSession, data_dir: str, cutoff: date = HOLDOUT_START
) -> DataFrame:
    """Train and save a category classifier, then reload it to predict merchants first seen in the holdout period."""
    tables = Tables(spark, data_dir)
    store = create_temp_store(tables)
    train_df, test_df = categories.split_by_date(
        tables.history, tables.vocabulary, cutoff
    )
    categories.CategoryModel.fit(
        train_df, categories.purchase_tokens(), tables.vocabulary
    ).save(store)
    test_df = test_df.select(
        "row_id", "category", "business_or_person", "category_original"
    )
    predictions = categories.predict(categories.CategoryModel.load(store), test_df)
    return predictions.select("row_id", "category", "predicted_category", "confidence")


def suggest_unknown_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the top three categories per unknown merchant, joined with the manually assigned category, if any."""
    tables = Tables(spark, data_dir)
    mappings = deduplicate_mappings(tables.merchant_map, tables.vocabulary)
    suggestions = categories.suggest_categories(
        mappings, build_pending_requests(tables), tables.vocabulary
    )
    return suggestions.join(
        human_categories(tables.corrections, tables.vocabulary),
        list(MERCHANT_KEY),
        "left",
    )


def flag_suspect_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how likely each merchant mapping is to be mislabeled, based on similar names across all households."""
    tables = Tables(spark, data_dir)
    return categories.suspicion(
        deduplicate_mappings(tables.merchant_map, tables.vocabulary), tables.vocabulary
    )


def forecast_category_spend(
    spark: SparkSession, data_dir: str, start: date = HOLDOUT_START
) -> DataFrame:
    """Return forecast and actual spend per household and category for the quarter beginning at ``start``."""
    tables = Tables(spark, data_dir)
    return habits.forecast_quarter(tables.history, tables.vocabulary, start)


def segment_households(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster households into five segments by purchase profile."""
    tables = Tables(spark, data_dir)
    return habits.segment(
        habits.build_purchase_profiles(tables.history, tables.vocabulary)
    )
