"""Approximate statistics across all households, using sketches whose size does not grow with the ledger."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile_approx,
    when,
    xxhash64,
    year,
)

from spend_ledger.functions.dates import month_start
from spend_ledger.schemas import MONEY

# 2**14 registers: at most 16 KB per sketch and a standard error under 1 %.
_SKETCH_PRECISION = 14

# The rank error of an approximate quantile is at most 1 / accuracy of the group's row count.
_QUANTILE_ACCURACY = 2_000
_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def build_monthly_reach_sketches(history: DataFrame) -> DataFrame:
    """Compute a row count and HyperLogLog sketches of merchants and households per category and month."""
    # Hash merchant names first because the sketch ignores empty strings.
    merchant_hash = xxhash64("business_or_person")
    return (
        history.filter(
            col("txn_date").isNotNull()
            & col("category").isNotNull()
            & col("business_or_person").isNotNull()
        )
        .groupBy("category", month_start("txn_date").alias("month_start"))
        .agg(
            count("*").alias("transactions"),
            hll_sketch_agg(merchant_hash, _SKETCH_PRECISION).alias("merchants"),
            hll_sketch_agg("household_id", _SKETCH_PRECISION).alias("households"),
        )
    )


def estimate_reach_by_period(sketches: DataFrame) -> DataFrame:
    """Merge monthly sketches into approximate distinct counts per category, for each year and overall."""
    period_kind = when(col("spend_year").isNull(), "all").otherwise("year")
    return (
        sketches.withColumn("spend_year", year("month_start"))
        .groupingSets(
            [["category", "spend_year"], ["category"]], "category", "spend_year"
        )
        .agg(
            F.sum("transactions").alias("transactions"),
            hll_sketch_estimate(hll_union_agg("merchants")).alias("merchants_estimate"),
            hll_sketch_estimate(hll_union_agg("households")).alias(
                "households_estimate"
            ),
        )
        .select(
            "category",
            period_kind.alias("period_kind"),
            "spend_year",
            "transactions",
            "merchants_estimate",
            "households_estimate",
        )
    )


def estimate_amount_quantiles(history: DataFrame) -> DataFrame:
    """Estimate the p50, p90 and p99 purchase amounts per category and year."""
    estimates = percentile_approx(
        col("debit").cast("double"), list(_QUANTILES.values()), _QUANTILE_ACCURACY
    )
    stats = (
        history.filter(
            col("txn_date").isNotNull()
            & col("category").isNotNull()
            & (col("debit") > 0)
        )
        .groupBy("category", year("txn_date").alias("spend_year"))
        .agg(
            count("*").alias("purchases"),
            F.min("debit").alias("min_debit"),
            F.max("debit").alias("max_debit"),
            estimates.alias("estimates"),
        )
    )
    # Clamp to the observed range: the sketch uses doubles, so very large amounts can round to just outside it.
    quantiles = [
        greatest(
            least(col("estimates")[index].try_cast(MONEY), "max_debit"), "min_debit"
        ).alias(name)
        for index, name in enumerate(_QUANTILES)
    ]
    return stats.select("category", "spend_year", "purchases", "max_debit", *quantiles)


def find_frequent_merchants(history: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return the merchants with more than ``min_share`` of all purchases, without shuffling the long tail.

    A frequent-items sketch yields at most ``2 / min_share`` candidates with no false negatives. A
    second scan counts those exactly and groups all other merchants into one extra row, so the
    unpartitioned window that computes the total reads only a few rows.
    """
    key = col("business_or_person")
    merchants = history.filter(key.isNotNull() & col("debit").isNotNull()).select(
        key, xxhash64(key).alias("hashed")
    )
    candidates = merchants.freqItems(["hashed"], min_share / 2).first()[0]
    return (
        merchants.groupBy(
            when(col("hashed").isin(candidates), key).alias("business_or_person")
        )
        .agg(count("*").alias("purchases_estimate"))
        .withColumn(
            "total_purchases", F.sum("purchases_estimate").over(Window.partitionBy())
        )
        .filter(
            key.isNotNull()
            & (col("purchases_estimate") > min_share * col("total_purchases"))
        )
    )
