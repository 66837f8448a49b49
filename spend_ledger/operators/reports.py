"""Spending reports computed from the ledger as stored. Spend is the sum of debits.

Every report aggregates first, so window functions run over periods, accounts or merchants rather
than a household's individual transactions.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    explode,
    lag,
    lead,
    lit,
    row_number,
    sequence,
    when,
    year,
)

from spend_ledger.functions.dates import (
    month_from_epoch_month,
    epoch_month,
    month_start,
)
from spend_ledger.functions.money import safe_divide, total
from spend_ledger.operators.cards import count_occurrences
from spend_ledger.operators.categorize import deduplicate_mappings
from spend_ledger.operators.vocabulary import Vocabulary
from spend_ledger.schemas import CASH_CARD_NUMBER, MERCHANT_KEY, TOTAL


def _dated_debits(history: DataFrame) -> DataFrame:
    debits = history.filter(col("txn_date").isNotNull() & col("debit").isNotNull())
    return debits.withColumn("spend_year", year("txn_date"))


def spending_overview(history: DataFrame) -> DataFrame:
    """Roll up each household's card and cash spend by month, by year and overall."""
    monthly_spend = (
        _dated_debits(history)
        .groupBy("household_id", "spend_year", F.month("txn_date").alias("spend_month"))
        .agg(count("*").alias("purchases"), F.sum("debit").alias("spend"))
    )
    rollup_cols = ["household_id", "spend_year", "spend_month"]
    period_kind = (
        when(col("spend_year").isNull(), "all")
        .when(col("spend_month").isNull(), "year")
        .otherwise("month")
    )
    return (
        monthly_spend.groupingSets(
            [rollup_cols, rollup_cols[:2], rollup_cols[:1]], *rollup_cols
        )
        .agg(F.sum("purchases").alias("purchases"), total("spend").alias("spend"))
        .select(
            "household_id",
            period_kind.alias("period_kind"),
            "spend_year",
            "spend_month",
            "purchases",
            "spend",
        )
    )


def monthly_spend_by_category(history: DataFrame) -> DataFrame:
    """Return spend per household, month and category, with each category's share of the monthly total."""
    month_total = F.sum("spend").over(Window.partitionBy("household_id", "month_start"))
    return (
        _dated_debits(history)
        .groupBy(
            "household_id", month_start("txn_date").alias("month_start"), "category"
        )
        .agg(count("*").alias("purchases"), total("debit").alias("spend"))
        .withColumn("month_share", safe_divide(col("spend"), month_total))
    )


def year_over_year(history: DataFrame) -> DataFrame:
    """Compare yearly spend per category with the prior calendar year. Comparisons are null if that year has no data."""
    prior_year_window = (
        Window.partitionBy("household_id", "category")
        .orderBy("spend_year")
        .rangeBetween(-1, -1)
    )
    spend = col("spend")
    prior_spend = col("prior_spend")
    return (
        _dated_debits(history)
        .filter(col("category").isNotNull())
        .groupBy("household_id", "category", "spend_year")
        .agg(total("debit").alias("spend"))
        .withColumn("prior_spend", F.max(spend).over(prior_year_window))
        .withColumns(
            {
                "spend_change": (spend - prior_spend).cast(TOTAL),
                "spend_ratio": safe_divide(spend, prior_spend),
            }
        )
    )


def spend_by_account(history: DataFrame) -> DataFrame:
    """Return yearly debit and credit totals for each card and for cash."""
    account_kind = when(col("card_number") == CASH_CARD_NUMBER, "cash").otherwise(
        "card"
    )
    year_total = F.sum("spend").over(Window.partitionBy("household_id", "spend_year"))
    return (
        history.filter(col("txn_date").isNotNull() & col("card_number").isNotNull())
        .groupBy(
            "household_id",
            year("txn_date").alias("spend_year"),
            "card_number",
            account_kind.alias("account_kind"),
        )
        .agg(
            count("*").alias("transactions"),
            total("debit").alias("spend"),
            total("credit").alias("received"),
        )
        .withColumn("year_share", safe_divide(col("spend"), year_total))
    )


def top_merchants(history: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` merchants by spend per household and year.

    Spark applies the ``top_n`` limit within each task before shuffling for the ranking window.
    """
    rank_window = Window.partitionBy("household_id", "spend_year").orderBy(
        desc("spend"), "business_or_person"
    )
    return (
        _dated_debits(history)
        .filter(col("business_or_person").isNotNull())
        .groupBy("household_id", "spend_year", "business_or_person")
        .agg(
            total("debit").alias("spend"),
            count("*").alias("purchases"),
            F.max("txn_date").alias("last_date"),
        )
        .withColumn("spend_rank", row_number().over(rank_window))
        .filter(col("spend_rank") <= top_n)
        .select(
            "household_id",
            "spend_year",
            "spend_rank",
            "business_or_person",
            "spend",
            "purchases",
            "last_date",
        )
    )


def spending_trend(history: DataFrame) -> DataFrame:
    """Return a gap-filled monthly series with year-to-date, trailing 12-month and same-month prior-year spend."""
    month_window = Window.partitionBy("household_id").orderBy("month")
    active_months = (
        _dated_debits(history)
        .groupBy("household_id", epoch_month("txn_date").alias("month"))
        .agg(total("debit").alias("spend"))
        .withColumn(
            "quiet_months",
            coalesce(lead("month").over(month_window) - col("month") - 1, lit(0)),
        )
    )
    month = col("month") + col("step")
    gap_filled = active_months.select(
        "*", explode(sequence(lit(0), "quiet_months")).alias("step")
    ).select(
        "household_id",
        month.alias("month"),
        month_from_epoch_month(month).alias("month_start"),
        when(col("step") == 0, col("spend")).otherwise(0).cast(TOTAL).alias("spend"),
    )
    ytd_window = Window.partitionBy("household_id", year("month_start")).orderBy(
        "month"
    )
    trailing_spend = when(
        row_number().over(month_window) >= 12,
        F.sum("spend").over(month_window.rowsBetween(-11, 0)),
    )
    return gap_filled.select(
        "household_id",
        "month_start",
        "spend",
        F.sum("spend").over(ytd_window).cast(TOTAL).alias("year_to_date"),
        trailing_spend.cast(TOTAL).alias("trailing_12"),
        lag("spend", 12).over(month_window).alias("year_before"),
    )


def monthly_totals(
    purchase_counts: DataFrame, merchant_map: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Sum purchases and spend at known merchants per household, month and category, weighting rows by ``times``.

    Rows are pre-aggregated by merchant and month so that no merchant becomes a hot key in the lookup join.
    """
    per_merchant = purchase_counts.groupBy(
        *MERCHANT_KEY, month_start("txn_date").alias("month_start")
    ).agg(
        F.sum("times").alias("purchases"),
        total(col("debit") * col("times")).alias("spend"),
    )
    return sum_by_category(
        per_merchant.join(
            deduplicate_mappings(merchant_map, vocabulary), list(MERCHANT_KEY)
        )
    )


def sum_by_category(subtotals: DataFrame) -> DataFrame:
    """Sum ``purchases`` and ``spend`` per household, month and category."""
    return subtotals.groupBy("household_id", "month_start", "category").agg(
        F.sum("purchases").alias("purchases"), total("spend").alias("spend")
    )


def statement_spend(
    purchases: DataFrame, merchant_map: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Compute monthly spend at known merchants directly from statements, deduplicating re-downloaded purchases."""
    purchase_counts = count_occurrences(
        purchases, [*MERCHANT_KEY, "txn_date", "business_or_person_original", "debit"]
    )
    return monthly_totals(purchase_counts, merchant_map, vocabulary)


def issuer_crosswalk(history: DataFrame) -> DataFrame:
    """Aggregate all card purchases by issuer label and ledger category, flagging each label's most frequent category."""
    category_cols = ["category_original", "category"]
    label_window = Window.partitionBy("category_original")
    return (
        history.dropna(subset=[*category_cols, "debit"])
        .filter(col("card_number") != CASH_CARD_NUMBER)
        .groupBy(*category_cols)
        .agg(
            count("*").alias("purchases"),
            count_distinct("household_id").alias("households"),
            total("debit").alias("spend"),
        )
        .withColumn(
            "label_share",
            safe_divide(col("purchases"), F.sum("purchases").over(label_window)),
        )
        .withColumn(
            "is_main",
            row_number().over(label_window.orderBy(desc("purchases"), "category")) == 1,
        )
    )
