"""Detect spending patterns: recurring charges, refunds, outliers and duplicate entries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    floor,
    lag,
    lit,
    max_by,
    unix_date,
    when,
)

from spend_ledger.functions.dates import month_start
from spend_ledger.functions.money import total
from spend_ledger.functions.text import stem
from spend_ledger.operators.cards import count_occurrences
from spend_ledger.operators.keyed import (
    reduce_by_key,
    salted_join,
    skew_join,
    null_safe_semi_join,
)
from spend_ledger.schemas import CASH_CARD_NUMBER, MERCHANT_KEY, MONEY, TOTAL
from spend_ledger.session import Scratch

# Histogram band width for the median search. A band holds at most 10,000 distinct amounts.
_BAND_WIDTH = 100


def find_recurring_charges(
    history: DataFrame, interval_days: tuple[int, int] = (27, 33), min_charges: int = 4
) -> DataFrame:
    """Find sequences of roughly monthly charges from the same merchant.

    Charges are first reduced to one per merchant and day, so window partition size is bounded by
    the number of days.
    """
    date_window = Window.partitionBy(*MERCHANT_KEY).orderBy("txn_date")
    is_within_interval = datediff(
        "txn_date", lag("txn_date").over(date_window)
    ).between(*interval_days)
    is_charge = (
        col("txn_date").isNotNull()
        & col("business_or_person").isNotNull()
        & (col("debit") > 0)
    )
    charges = history.filter(is_charge).select(
        *MERCHANT_KEY, "txn_date", col("debit").alias("amount")
    )

    def aggregate_daily_max(df: DataFrame) -> DataFrame:
        return df.groupBy(*MERCHANT_KEY, "txn_date").agg(
            F.max("amount").alias("amount")
        )

    return (
        reduce_by_key(charges, MERCHANT_KEY, aggregate_daily_max)
        .withColumn(
            "previous_amount", when(is_within_interval, lag("amount").over(date_window))
        )
        .withColumn(
            "first_date",
            F.max(when(col("previous_amount").isNull(), col("txn_date"))).over(
                date_window
            ),
        )
        .groupBy(*MERCHANT_KEY, "first_date")
        .agg(
            F.max("txn_date").alias("last_date"),
            count("*").alias("charges"),
            total("amount").alias("total_amount"),
            max_by("amount", "txn_date").alias("last_amount"),
            count_if(col("amount") != col("previous_amount")).alias("price_changes"),
        )
        .filter(col("charges") >= min_charges)
    )


def net_spend(cleaned_rows: DataFrame, refund_days: int = 90) -> DataFrame:
    """Compute monthly card spend before and after refunds from cleaned statement rows.

    A credit is a refund if the same merchant charged at least as much in the preceding
    ``refund_days``. Credits are compared with a rolling maximum of each merchant's daily debits,
    which avoids joining them to individual purchases.
    """
    debit = col("debit")
    credit = col("credit")
    occurrences = col("times")
    transactions = cleaned_rows.filter(debit.isNotNull() | (credit > 0)).withColumn(
        "credit", when(debit.isNull(), credit)
    )
    daily_key = [*MERCHANT_KEY, "txn_date"]
    txn_counts = count_occurrences(
        transactions, [*daily_key, "business_or_person_original", "debit", "credit"]
    )
    txn_counts = Scratch.of_job(cleaned_rows.sparkSession).stage(
        txn_counts.drop("business_or_person_original")
    )
    lookback_window = (
        Window.partitionBy(*MERCHANT_KEY)
        .orderBy(unix_date("txn_date"))
        .rangeBetween(-refund_days, 0)
    )
    refund_limits = (
        txn_counts.groupBy(*daily_key)
        .agg(F.max(debit).alias("largest"), count(credit).alias("credits"))
        .withColumn("refundable", F.max("largest").over(lookback_window))
        .filter((col("credits") > 0) & col("refundable").isNotNull())
        .select(*daily_key, "refundable")
    )
    is_refund = coalesce(credit <= col("refundable"), lit(False))
    return (
        skew_join(
            txn_counts.filter(credit.isNotNull()), refund_limits, daily_key, "left"
        )
        .unionByName(txn_counts.filter(debit.isNotNull()), allowMissingColumns=True)
        .groupBy("household_id", month_start("txn_date").alias("month_start"))
        .agg(
            total(debit * occurrences).alias("gross_spend"),
            total(when(is_refund, credit * occurrences)).alias("refunds"),
            total(when(~is_refund, credit * occurrences)).alias("other_credits"),
        )
        .withColumn("net_spend", (col("gross_spend") - col("refunds")).cast(TOTAL))
    )


def exact_median(
    amount_counts: DataFrame, group_cols: Sequence[str], min_rows: int = 1
) -> DataFrame:
    """Compute the lower ``median`` of each group of ``amount, count`` rows with a total count of at least ``min_rows``.

    A histogram of the amounts locates the band that contains the median, and only that band is sorted.
    """
    banded = amount_counts.withColumn(
        "band", floor(col("amount").cast("double") / _BAND_WIDTH)
    )
    group_window = Window.partitionBy(*group_cols)
    median_band = (
        banded.groupBy(*group_cols, "band")
        .agg(F.sum("count").alias("in_band"))
        .withColumns(
            {
                "in_group": F.sum("in_band").over(group_window),
                "below": F.sum("in_band").over(group_window.orderBy("band"))
                - col("in_band"),
            }
        )
        .withColumn("place", ceil(col("in_group") / 2) - col("below"))
        .filter((col("in_group") >= min_rows) & col("place").between(1, col("in_band")))
        .select(*group_cols, "band", "place")
    )
    return (
        banded.join(median_band, [*group_cols, "band"])
        .withColumn(
            "up_to",
            F.sum("count").over(
                Window.partitionBy(*group_cols, "band").orderBy("amount")
            ),
        )
        .filter(col("up_to") >= col("place"))
        .groupBy(*group_cols, "band")
        .agg(F.min("amount").alias("median"))
        .drop("band")
    )


def find_unusual_purchases(
    history: DataFrame, mad_threshold: int = 15, min_rows: int = 20
) -> DataFrame:
    """Find purchases more than ``mad_threshold`` median absolute deviations above the household's category median."""
    group_cols = ["household_id", "category"]
    purchases = history.filter(col("category").isNotNull() & (col("debit") > 0)).select(
        "row_id", *group_cols, "debit"
    )
    amount_counts = purchases.groupBy(*group_cols, col("debit").alias("amount")).count()
    medians = exact_median(amount_counts, group_cols, min_rows).withColumnRenamed(
        "median", "median_debit"
    )
    abs_deviation = F.abs(col("amount") - col("median_debit")).cast(MONEY)
    deviations = skew_join(amount_counts, medians, group_cols).withColumn(
        "amount", abs_deviation
    )
    deviations = Scratch.of_job(history.sparkSession).stage(deviations)
    group_stats = (
        exact_median(deviations, [*group_cols, "median_debit"])
        .filter(col("median") > 0)
        .withColumnRenamed("median", "median_deviation")
    )
    return (
        salted_join(purchases, group_stats, group_cols)
        .filter(
            col("debit") - col("median_debit") > mad_threshold * col("median_deviation")
        )
        .select(*purchases.columns, "median_debit", "median_deviation")
    )


def find_cash_card_duplicates(cash_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Find cash entries that likely duplicate a card purchase: same household, date, amount and merchant stem.

    ``effect`` is the result of importing the entry: ``replaces`` if it has the same ledger key as
    a matching card row and would overwrite it, or ``doubles`` if the purchase would be counted twice.
    """
    payment_key = ["household_id", "txn_date", "debit"]
    name_col = "business_or_person_original"
    cash_entries = cash_rows.select(
        *payment_key, name_col, "entry_id", stem(col(name_col)).alias("stem")
    ).filter(col("stem") != "")
    cash_entries = Scratch.of_job(history.sparkSession).stage(cash_entries)
    card_by_name = (
        null_safe_semi_join(
            history.filter(col("card_number") != CASH_CARD_NUMBER),
            cash_entries,
            payment_key,
        )
        .groupBy(*payment_key, name_col)
        .agg(
            count("*").alias("rows"),
            F.min("row_id").alias("row_id"),
            F.max(expr("sequence_no = 1")).alias("hit"),
        )
    )
    card_by_name = Scratch.of_job(history.sparkSession).stage(card_by_name)
    card_by_stem = card_by_name.groupBy(
        *payment_key, stem(col(name_col)).alias("stem")
    ).agg(F.sum("rows").alias("card_rows"), F.min("row_id").alias("first_card_row_id"))
    matched = skew_join(
        skew_join(cash_entries, card_by_stem, [*payment_key, "stem"]),
        card_by_name,
        [*payment_key, name_col],
        "left",
    )
    effect = when(col("hit"), "replaces").otherwise("doubles")
    return matched.select(
        *payment_key,
        name_col,
        "entry_id",
        "card_rows",
        "first_card_row_id",
        effect.alias("effect")
    )
