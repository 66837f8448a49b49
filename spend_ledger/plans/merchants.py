"""Merchant map queries: export, conflict detection, category consensus and fuzzy name matching."""

from pyspark.sql import DataFrame, SparkSession

from spend_ledger.jobs import exports
from spend_ledger.operators import aliases, audits, similarity
from spend_ledger.operators.cards import clean_purchases
from spend_ledger.operators.categorize import (
    deduplicate_mappings,
    filter_valid_mappings,
)
from spend_ledger.plans.categories import build_pending_requests
from spend_ledger.plans.sandbox import create_temp_store
from spend_ledger.sources.tables import Tables


def export_merchant_map_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the deduplicated merchant map to CSV and read it back."""
    tables = Tables(spark, data_dir)
    return exports.export_merchant_map(create_temp_store(tables), tables.merchant_map)


def merchant_map_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find merchants that a household has mapped to more than one category."""
    tables = Tables(spark, data_dir)
    return audits.find_mapping_conflicts(
        tables.merchant_map, tables.history, tables.vocabulary
    )


def merchant_category_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most common category for each merchant mapped by at least three households."""
    tables = Tables(spark, data_dir)
    return audits.compute_category_consensus(tables.merchant_map, tables.vocabulary)


def merchant_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group merchant names from all households' maps by near-identical spelling."""
    return aliases.find_alias_groups(Tables(spark, data_dir).merchant_map)


def spread_categories_to_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate categories from a household's mapped merchants to their unmapped aliases, without using the model."""
    tables = Tables(spark, data_dir)
    return aliases.propagate_categories(
        deduplicate_mappings(tables.merchant_map, tables.vocabulary),
        build_pending_requests(tables),
    )


def approx_similar_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most similar mapped name for each merchant that no household has mapped."""
    tables = Tables(spark, data_dir)
    valid_mappings = filter_valid_mappings(tables.merchant_map, tables.vocabulary)
    return similarity.find_most_similar(
        clean_purchases(tables.statement_rows), valid_mappings
    )
