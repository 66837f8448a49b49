"""Streaming aggregation of spend by month and category from individual statement rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from spend_ledger.functions.dates import month_partition
from spend_ledger.operators.cards import clean_purchases
from spend_ledger.operators.keyed import household_filter
from spend_ledger.operators.reports import monthly_totals, sum_by_category
from spend_ledger.operators.vocabulary import Vocabulary
from spend_ledger.schemas import MERCHANT_KEY
from spend_ledger.session import Scratch
from spend_ledger.sources.store import Store, TableWrite, collect_partitions
from spend_ledger.streaming.runner import run_exactly_once

PURCHASE_COUNTS_TABLE = "live/purchase_sightings"
MONTHLY_SPEND_TABLE = "live/monthly_spend"

_PURCHASE_KEY = (*MERCHANT_KEY, "txn_date", "business_or_person_original", "debit")
_PURCHASE_COUNT_KEY = (*_PURCHASE_KEY, "file_id", "card_number")
_TOTALS_SCHEMA = "household_id long, month_start date, category string, purchases long, spend decimal(28,2)"


def _sum_purchase_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy(*_PURCHASE_COUNT_KEY).agg(F.sum("count").alias("count"))


def _compute_count_deltas(
    new_counts: DataFrame, previous_counts: DataFrame
) -> DataFrame:
    """Return, as ``times``, the increase in each purchase's maximum count over all (file, card) pairs."""
    all_counts = previous_counts.withColumn("before", col("count")).unionByName(
        new_counts.withColumn("before", lit(0))
    )
    return (
        all_counts.groupBy(*_PURCHASE_COUNT_KEY)
        .agg(F.sum("before").alias("before"), F.sum("count").alias("after"))
        .groupBy(*_PURCHASE_KEY)
        .agg((F.max("after") - F.max("before")).alias("times"))
        .filter(col("times") > 0)
    )


def track_monthly_spend(
    store: Store,
    statement_rows: DataFrame,
    merchant_map: DataFrame,
    vocabulary: Vocabulary,
) -> None:
    """Incrementally update the monthly totals with all available statement rows.

    Purchase counts are partitioned by month. A micro-batch reads only the affected months and appends
    only its own counts and increments.
    """

    def build_writes(batch: DataFrame, scratch: Scratch) -> list[TableWrite]:
        new_counts = scratch.stage(batch.groupBy(*_PURCHASE_COUNT_KEY).count())
        month = month_partition("txn_date")
        is_batch_household = household_filter(new_counts)
        previous_counts = store.read(
            PURCHASE_COUNTS_TABLE,
            new_counts.schema,
            collect_partitions(new_counts, month),
        ).filter(is_batch_household)
        increments = monthly_totals(
            _compute_count_deltas(new_counts, previous_counts),
            merchant_map.filter(is_batch_household),
            vocabulary,
        )
        return [
            store.extend(
                PURCHASE_COUNTS_TABLE, new_counts, _sum_purchase_counts, month
            ),
            store.extend(
                MONTHLY_SPEND_TABLE,
                increments,
                sum_by_category,
                month_partition("month_start"),
            ),
        ]

    run_exactly_once(
        clean_purchases(statement_rows).select(*_PURCHASE_COUNT_KEY),
        store,
        "monthly_spend",
        build_writes,
    )


def monthly_spend(store: Store) -> DataFrame:
    """Return the monthly totals as of the last committed micro-batch."""
    return sum_by_category(
        store.read(MONTHLY_SPEND_TABLE, or_empty=StructType.fromDDL(_TOTALS_SCHEMA))
    )
