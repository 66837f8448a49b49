"""Household spend forecasting and segmentation."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array,
    bool_or,
    coalesce,
    col,
    collect_list,
    floor,
    greatest,
    lit,
    map_from_entries,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from spend_ledger.functions.dates import epoch_month
from spend_ledger.functions.money import total
from spend_ledger.operators.vocabulary import Vocabulary
from spend_ledger.session import Scratch


def forecast_quarter(
    history: DataFrame, vocabulary: Vocabulary, start_date: date
) -> DataFrame:
    """Forecast spend per household and category for three months, beginning with the month of ``start_date``.

    The forecast is the median of the previous four quarters. Household spending is irregular, and
    the median is robust to one-off large purchases and the year-end peak. ``previous_spend`` and
    ``actual_spend`` are included for evaluating the forecast once the quarter ends.
    """
    first_day = lit(start_date.replace(day=1))
    in_range = (col("txn_date") >= add_months(first_day, -12)) & (
        col("txn_date") < add_months(first_day, 3)
    )
    quarter = col("quarter")
    spend_by_quarter = {
        offset: total(when(quarter == offset, col("debit"))) for offset in range(-4, 1)
    }
    sorted_past_spend = sort_array(
        array(*[spend_by_quarter[offset].cast("double") for offset in range(-4, 0)])
    )
    return (
        history.filter(
            in_range & col("debit").isNotNull() & vocabulary.allows(col("category"))
        )
        .withColumn(
            "quarter", floor((epoch_month("txn_date") - epoch_month(first_day)) / 3)
        )
        .groupBy("household_id", "category")
        .agg(
            spend_by_quarter[-1].alias("previous_spend"),
            spend_by_quarter[0].alias("actual_spend"),
            greatest((sorted_past_spend[1] + sorted_past_spend[2]) / 2, lit(0.0)).alias(
                "forecast_spend"
            ),
            bool_or(quarter < 0).alias("has_past"),
        )
        .filter("has_past")
        .drop("has_past")
    )


def build_purchase_profiles(
    history: DataFrame, vocabulary: Vocabulary, min_purchases: int = 20
) -> DataFrame:
    """Return each household's number of ``purchases`` and a ``profile`` array of each category's share of them."""
    category_counts = map_from_entries(collect_list(struct("category", "count")))
    category_shares = transform(
        vocabulary.as_array(),
        lambda category: coalesce(try_element_at("counts", category), lit(0))
        / col("purchases"),
    )
    return (
        history.filter((col("debit") > 0) & vocabulary.allows(col("category")))
        .groupBy("household_id", "category")
        .count()
        .groupBy("household_id")
        .agg(F.sum("count").alias("purchases"), category_counts.alias("counts"))
        .filter(col("purchases") >= min_purchases)
        .select("household_id", "purchases", category_shares.alias("profile"))
    )


def segment(profiles: DataFrame, num_segments: int = 5, seed: int = 0) -> DataFrame:
    """Cluster households by purchase profile using k-means."""
    profiles = Scratch.of_job(profiles.sparkSession).stage(profiles)
    if profiles.isEmpty():
        return profiles.select("household_id", "purchases", lit(0).alias("segment_no"))
    features_df = profiles.withColumn("features", array_to_vector("profile"))
    # Use the row solver: the block solver fails when there are fewer distinct profiles than clusters.
    model = KMeans(
        k=num_segments, seed=seed, maxIter=50, solver="row", predictionCol="segment_no"
    ).fit(features_df)
    return model.transform(features_df).select(
        "household_id", "purchases", "segment_no"
    )
