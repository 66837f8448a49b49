"""Merchant categorization jobs: call the classifier, update the merchant map and maintain the review queue."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit, pmod, xxhash64

from spend_ledger.jobs import outputs
from spend_ledger.models.categories import CategoryModel, predict
from spend_ledger.operators.categorize import (
    UNDECIDED,
    is_failed_reply,
    extend_merchant_map,
    extract_learned_mappings,
    filter_resolved,
    filter_unresolved,
)
from spend_ledger.operators.classify import Classifier, call_classifier
from spend_ledger.operators.keyed import salted_join
from spend_ledger.operators.ledger import ledger_checks
from spend_ledger.operators.review import instruction, build_worksheet
from spend_ledger.operators.vocabulary import Vocabulary
from spend_ledger.schemas import (
    CATEGORY_CORRECTIONS,
    MERCHANT_KEY,
    MERCHANT_MAP,
    MODEL_REPLIES,
)
from spend_ledger.session import Scratch
from spend_ledger.sources.store import Store, TableWrite

# Target classifier calls per task, which is roughly how many are repeated when a task is retried.
CALLS_PER_TASK = 5_000


def publish_requests(store: Store, requests: DataFrame, vocabulary: Vocabulary) -> None:
    """Write the classifier requests and their shared instruction for batch inference."""
    instruction_df = store.spark.range(1, numPartitions=1).select(
        lit(instruction(vocabulary)).alias("instruction")
    )
    store.commit(
        [
            TableWrite(outputs.CLASSIFIER_REQUESTS, requests),
            TableWrite(outputs.CLASSIFIER_INSTRUCTION, instruction_df),
        ]
    )


def classify_requests(
    store: Store,
    requests: DataFrame,
    classifier: Classifier,
    concurrency: int | None = None,
) -> None:
    """Classify each merchant that has no successful reply yet, and log both replies and failures.

    Requests are sent in batches of ``concurrency`` fixed-size tasks. Each batch is committed immediately,
    so its calls are not repeated after a later failure. Failed calls are retried on the next run.
    """
    spark = store.spark
    num_tasks = concurrency or store.spark.sparkContext.defaultParallelism
    answered_df = store.read(outputs.MODEL_REPLIES, or_empty=MODEL_REPLIES).filter(
        ~is_failed_reply()
    )
    with Scratch(spark) as scratch:
        pending_df = scratch.stage(
            requests.select(*MERCHANT_KEY, "description").join(
                answered_df, list(MERCHANT_KEY), "left_anti"
            )
        )
        num_batches = max(
            1, math.ceil(pending_df.count() / (num_tasks * CALLS_PER_TASK))
        )
        batched_df = pending_df.withColumn(
            "wave", pmod(xxhash64(*MERCHANT_KEY), lit(num_batches))
        )
        if num_batches > 1:
            batched_df.hint("rebalance", "wave").write.partitionBy("wave").parquet(
                scratch.path("waves")
            )
            batched_df = spark.read.parquet(scratch.path("waves"))
        for batch_id in range(num_batches):
            _log_replies(
                store,
                call_classifier(
                    batched_df.filter(col("wave") == batch_id), classifier, num_tasks
                ),
            )


def classify_review_queue(
    store: Store, model: CategoryModel, min_confidence: float = 0.95
) -> None:
    """Log a trained model's high-confidence predictions for queued merchants. The next import applies them."""
    predictions_df = predict(model, build_worksheet(store.read(outputs.REVIEW_QUEUE)))
    confident_df = predictions_df.filter(
        col("confidence") >= min_confidence
    ).withColumnRenamed("predicted_category", "answer")
    _log_replies(store, confident_df.withColumn("error_text", lit(None).cast("string")))


def _log_replies(store: Store, answers: DataFrame) -> None:
    replies_df = answers.withColumns(
        {
            "reply_id": store.fresh_ids(outputs.MODEL_REPLIES, "reply_id"),
            "replied_at": current_timestamp(),
        }
    )
    store.commit(
        [store.extend(outputs.MODEL_REPLIES, replies_df.select(*MODEL_REPLIES.names))]
    )


def record_corrections(store: Store, corrections: DataFrame) -> None:
    """Log ``household_id, business_or_person, typed_category`` rows as they are. The next import applies them."""
    entries_df = corrections.withColumns(
        {
            "correction_id": store.fresh_ids(outputs.CORRECTIONS, "correction_id"),
            "entered_at": current_timestamp(),
        }
    )
    store.commit(
        [
            store.extend(
                outputs.CORRECTIONS, entries_df.select(*CATEGORY_CORRECTIONS.names)
            )
        ]
    )


def build_merchant_map_update(
    store: Store,
    categorized: DataFrame,
    vocabulary: Vocabulary,
    exempt_households: DataFrame | None = None,
) -> TableWrite:
    """Build the write that saves newly resolved merchants. ``categorized`` must be derived from this store's map.

    An imported map (one with no ``origin`` column) is rewritten once and deduplicated, except for the rows
    of ``exempt_households``. Later updates only append.
    """
    existing_df = store.read(outputs.MERCHANT_MAP, or_empty=MERCHANT_MAP)
    learned_df = extract_learned_mappings(categorized)
    if "origin" in existing_df.columns:
        return store.extend(outputs.MERCHANT_MAP, learned_df)
    if exempt_households is not None:
        exempt_df = salted_join(
            existing_df, exempt_households, ["household_id"], "left_semi"
        )
        learned_df = learned_df.unionByName(
            exempt_df.select(*MERCHANT_MAP.names, lit("map").alias("origin"))
        )
        existing_df = salted_join(
            existing_df, exempt_households, ["household_id"], "left_anti"
        )
    return TableWrite(
        outputs.MERCHANT_MAP, extend_merchant_map(existing_df, learned_df, vocabulary)
    )


def build_merchant_map_replacement(
    store: Store, keys: DataFrame, mappings: DataFrame, origin: str
) -> TableWrite:
    """Build the write that replaces map rows matching ``keys`` (joined on all its columns) with ``mappings``."""
    existing_df = store.read(outputs.MERCHANT_MAP, or_empty=MERCHANT_MAP)
    replacements_df = (
        mappings.withColumn("origin", lit(origin))
        if "origin" in existing_df.columns
        else mappings
    )
    retained_df = salted_join(existing_df, keys, keys.columns, "left_anti")
    return TableWrite(
        outputs.MERCHANT_MAP,
        retained_df.unionByName(replacements_df, allowMissingColumns=True),
    )


def build_review_queue_update(categorized: DataFrame) -> TableWrite:
    """Build the write that overwrites the review queue with the unresolved purchases."""
    return TableWrite(outputs.REVIEW_QUEUE, filter_unresolved(categorized))


def release_corrected_purchases(
    store: Store, categorized: DataFrame, vocabulary: Vocabulary
) -> None:
    """Write manually resolved, already numbered purchases as merge-ready rows, and keep unresolved ones queued."""
    with Scratch(store.spark) as scratch:
        manual_review_df = scratch.stage(
            categorized.filter(col("decided_by").isin("human", UNDECIDED))
        )
        released_write = TableWrite(
            outputs.RELEASED_PURCHASES,
            filter_resolved(manual_review_df),
            check=ledger_checks(vocabulary).enforce,
        )
        store.commit([released_write, build_review_queue_update(manual_review_df)])
