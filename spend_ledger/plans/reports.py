"""Spending reports."""

from pyspark.sql import DataFrame, SparkSession

from spend_ledger.jobs import outputs
from spend_ledger.operators import estimates, patterns, reports
from spend_ledger.operators.cards import clean_purchases, clean_rows
from spend_ledger.plans.sandbox import create_temp_store
from spend_ledger.sources.store import TableWrite
from spend_ledger.sources.tables import Tables


def spending_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's monthly, yearly and all-time spend across all cards and cash."""
    return reports.spending_overview(Tables(spark, data_dir).history)


def monthly_spend_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's spend per month and category."""
    return reports.monthly_spend_by_category(Tables(spark, data_dir).history)


def year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare yearly spend per category with the previous year."""
    return reports.year_over_year(Tables(spark, data_dir).history)


def spend_by_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly debit and credit totals for each card and for cash."""
    return reports.spend_by_account(Tables(spark, data_dir).history)


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five merchants by spend for each household and year."""
    return reports.top_merchants(Tables(spark, data_dir).history)


def spending_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each household's monthly spend time series with running and trailing totals."""
    return reports.spending_trend(Tables(spark, data_dir).history)


def issuer_category_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of household categories for each card issuer category."""
    return reports.issuer_crosswalk(Tables(spark, data_dir).history)


def statements_to_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate raw statement rows into spend per month and category, deduplicating purchases."""
    tables = Tables(spark, data_dir)
    return reports.statement_spend(
        clean_purchases(tables.statement_rows), tables.merchant_map, tables.vocabulary
    )


def net_spend_after_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly card spend net of refunds, which the import excludes."""
    return patterns.net_spend(clean_rows(Tables(spark, data_dir).statement_rows))


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscriptions and monthly bills, with their duration and price changes."""
    return patterns.find_recurring_charges(Tables(spark, data_dir).history)


def unusual_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier purchases far above the household's median for the category."""
    return patterns.find_unusual_purchases(Tables(spark, data_dir).history)


def approx_merchant_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct merchant and household counts per category from stored monthly sketches."""
    tables = Tables(spark, data_dir)
    store = create_temp_store(tables)
    store.commit(
        [
            TableWrite(
                outputs.REACH_SKETCHES,
                estimates.build_monthly_reach_sketches(tables.history),
            )
        ]
    )
    return estimates.estimate_reach_by_period(store.read(outputs.REACH_SKETCHES))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of amounts per category and year, across all households."""
    return estimates.estimate_amount_quantiles(Tables(spark, data_dir).history)


def approx_frequent_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent merchants by purchase count, whose categories are most worth reviewing."""
    return estimates.find_frequent_merchants(Tables(spark, data_dir).history)
