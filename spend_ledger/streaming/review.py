"""Streaming work queues for merchants awaiting classification and purchases awaiting manual review.

State is hash-partitioned into buckets by merchant, so a micro-batch reads and writes only the affected buckets.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from spend_ledger.functions.money import total
from spend_ledger.operators.cards import clean_purchases, number_occurrences
from spend_ledger.operators.categorize import (
    CategorySources,
    categorize,
    filter_unresolved,
)
from spend_ledger.operators.keyed import household_filter, salted_join
from spend_ledger.operators.review import (
    build_requests,
    first_valid_choices,
    summarize_merchants,
)
from spend_ledger.operators.vocabulary import Vocabulary
from spend_ledger.schemas import (
    CATEGORY_CORRECTIONS,
    LEDGER,
    MERCHANT_KEY,
    STATEMENT_ROWS,
)
from spend_ledger.session import Scratch, empty_table
from spend_ledger.sources.store import Store, TableWrite, collect_partitions
from spend_ledger.streaming.runner import run_exactly_once

REQUESTS_TABLE = "live/classifier_requests"
WAITING_TABLE = "live/waiting_purchases"
RELEASED_TABLE = "live/released_purchases"
CORRECTED_TABLE = "live/corrected_merchants"

_REQUEST_SCHEMA = (
    "household_id long, business_or_person string, description string, question string"
)

# Part of the on-disk layout, so it cannot be changed for an existing store.
_NUM_BUCKETS = 32


def _merchant_bucket() -> Column:
    return pmod(xxhash64(*MERCHANT_KEY), lit(_NUM_BUCKETS))


def _earliest_choices(choices: DataFrame) -> DataFrame:
    return choices.groupBy(*MERCHANT_KEY).agg(F.min("choice").alias("choice"))


def request_unknown_merchants(
    store: Store,
    statement_rows: DataFrame,
    merchant_map: DataFrame,
    vocabulary: Vocabulary,
) -> None:
    """Append a classifier request the first time an unknown merchant appears for a household.

    The requests table also serves as deduplication state, so a merchant is never requested twice.
    """

    def build_writes(batch: DataFrame, scratch: Scratch) -> list[TableWrite]:
        merchants = scratch.stage(summarize_merchants(batch).drop("purchases"))
        requests = build_requests(
            merchants, merchant_map.filter(household_filter(merchants)), vocabulary
        )
        existing_requests = store.read(
            REQUESTS_TABLE,
            requests.schema,
            collect_partitions(merchants, _merchant_bucket()),
        )
        return [
            store.extend(
                REQUESTS_TABLE,
                requests.join(existing_requests, list(MERCHANT_KEY), "left_anti"),
                partition_by=_merchant_bucket(),
            )
        ]

    purchases = clean_purchases(statement_rows).select(
        "row_id", *MERCHANT_KEY, "business_or_person_original"
    )
    run_exactly_once(purchases, store, "unknown_merchants", build_writes)


def read_requests(store: Store) -> DataFrame:
    return store.read(REQUESTS_TABLE, or_empty=StructType.fromDDL(_REQUEST_SCHEMA))


def track_backlog(
    store: Store,
    statement_rows: DataFrame,
    corrections: DataFrame,
    merchant_map: DataFrame,
    replies: DataFrame,
    vocabulary: Vocabulary,
) -> None:
    """Queue purchases that neither the merchant map nor the model can categorize until a valid correction arrives.

    ``statement_rows`` and ``corrections`` are streams and may interleave in any order. Each purchase is released once.
    Its category and occurrence number can depend on later rows, so :func:`read_released_purchases` adds them on read.
    """
    purchases = clean_purchases(statement_rows)
    automatic_sources = CategorySources(
        vocabulary,
        merchant_map,
        replies,
        empty_table(store.spark, CATEGORY_CORRECTIONS),
    )
    is_correction = col("correction_id").isNotNull()

    def build_writes(batch: DataFrame, scratch: Scratch) -> list[TableWrite]:
        new_purchases = batch.filter(~is_correction).select(*purchases.columns)
        new_purchases, new_choices = scratch.stage_all(
            new_purchases, first_valid_choices(batch.filter(is_correction), vocabulary)
        )
        buckets = collect_partitions(
            new_purchases.select(*MERCHANT_KEY).union(
                new_choices.select(*MERCHANT_KEY)
            ),
            _merchant_bucket(),
        )
        unresolved = filter_unresolved(
            categorize(new_purchases, automatic_sources.about(new_purchases))
        )
        backlog = scratch.stage(unresolved).unionByName(
            store.read(WAITING_TABLE, unresolved.schema, buckets)
        )
        corrected_merchants = _earliest_choices(
            new_choices.unionByName(
                store.read(CORRECTED_TABLE, new_choices.schema, buckets)
            )
        )
        released, waiting = (
            salted_join(backlog, corrected_merchants, MERCHANT_KEY, how)
            for how in ("left_semi", "left_anti")
        )
        return [
            store.extend(
                CORRECTED_TABLE, new_choices, _earliest_choices, _merchant_bucket()
            ),
            store.extend(RELEASED_TABLE, released.drop("reason")),
            TableWrite(
                WAITING_TABLE,
                waiting,
                part=store.next_part,
                partition_by=_merchant_bucket(),
                replacing=buckets,
            ),
        ]

    events = purchases.unionByName(
        corrections.select(*CATEGORY_CORRECTIONS.names), allowMissingColumns=True
    )
    run_exactly_once(events, store, "review_backlog", build_writes)


def read_released_purchases(store: Store) -> DataFrame:
    """Return the released purchases with all ledger columns, ready to merge.

    Occurrences are numbered within each file, and the category comes from the merchant's earliest valid correction.
    The result does not depend on the arrival order of purchases and corrections.
    """
    if RELEASED_TABLE not in store:
        empty_purchases = clean_purchases(empty_table(store.spark, STATEMENT_ROWS))
        return number_occurrences(empty_purchases).withColumn(
            "category", lit(None).cast("string")
        )
    categories = _earliest_choices(store.read(CORRECTED_TABLE)).select(
        *MERCHANT_KEY, "choice.category"
    )
    return salted_join(
        number_occurrences(store.read(RELEASED_TABLE)), categories, MERCHANT_KEY
    )


def summarize_backlog(store: Store) -> DataFrame:
    """Summarize released and waiting purchases per household."""
    waiting = store.read(WAITING_TABLE, or_empty=LEDGER).select(
        *MERCHANT_KEY, "debit", lit(True).alias("waits")
    )
    released = store.read(RELEASED_TABLE, or_empty=LEDGER).select(
        "household_id", lit(False).alias("waits")
    )
    return (
        waiting.unionByName(released, allowMissingColumns=True)
        .groupBy("household_id")
        .agg(
            count_if(~col("waits")).alias("released_purchases"),
            count_if("waits").alias("waiting_purchases"),
            count_distinct("business_or_person").alias("waiting_merchants"),
            total("debit").alias("waiting_debit"),
        )
    )
