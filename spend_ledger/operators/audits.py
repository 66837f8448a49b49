"""Control totals and data quality reports for statements, batches and merchant maps."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bool_or,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    lit,
    min_by,
    size,
    sort_array,
    struct,
    when,
)

from spend_ledger.functions.money import safe_divide, total
from spend_ledger.functions.text import is_null_or_empty
from spend_ledger.operators.cards import (
    clean_purchases,
    number_occurrences,
    statement_checks,
)
from spend_ledger.operators.categorize import deduplicate_mappings
from spend_ledger.operators.keyed import salted_join, union_all, null_safe_semi_join
from spend_ledger.operators.ledger import ledger_checks
from spend_ledger.operators.vocabulary import Vocabulary
from spend_ledger.schemas import BATCH, FILE_KEY, LEDGER_KEY, MERCHANT_KEY
from spend_ledger.session import Scratch


def reconcile_statements(statement_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Compute per-file control totals, counting each row as invalid, without debit, already in the ledger, or new."""
    is_invalid = statement_checks().failed()
    file_counts = (
        statement_rows.select(
            *FILE_KEY,
            is_invalid.alias("invalid"),
            is_null_or_empty(col("debit")).alias("no_debit"),
        )
        .groupBy(*FILE_KEY)
        .agg(
            count("*").alias("rows_read"),
            count_if("invalid").alias("invalid_rows"),
            count_if(~col("invalid") & col("no_debit")).alias("no_debit_rows"),
        )
    )
    numbered_df = number_occurrences(clean_purchases(statement_rows)).select(
        "file_id", *LEDGER_KEY
    )
    numbered_df = Scratch.of_job(statement_rows.sparkSession).stage(numbered_df)
    matched_history = null_safe_semi_join(history, numbered_df, LEDGER_KEY)
    existing_keys = matched_history.select(
        *LEDGER_KEY, lit(True).alias("known")
    ).distinct()
    purchases = salted_join(numbered_df, existing_keys, LEDGER_KEY, "left").select(
        *FILE_KEY, "debit", col("known").isNotNull().alias("known")
    )
    is_known = col("known")
    return (
        file_counts.unionByName(purchases, allowMissingColumns=True)
        .groupBy(*FILE_KEY)
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("rows_read", "invalid_rows", "no_debit_rows")
            ],
            count_if(is_known).alias("known_rows"),
            count_if(~is_known).alias("new_rows"),
            total(when(is_known, col("debit"))).alias("known_debit"),
            total(when(~is_known, col("debit"))).alias("new_debit"),
        )
    )


def find_coverage_gaps(statement_rows: DataFrame, min_days: int = 21) -> DataFrame:
    """Find gaps of at least ``min_days`` between the posting date ranges of a household's downloads.

    Files with the same start date are merged first, so each window partition has at most one row per day.
    """
    posted_date = col("posted_date").try_cast("date")
    valid_df = statement_checks().accepted(statement_rows)
    file_ranges = valid_df.groupBy(*FILE_KEY).agg(
        F.min(posted_date).alias("first"), F.max(posted_date).alias("last")
    )
    merged_ranges = file_ranges.groupBy("household_id", "first").agg(
        F.max("last").alias("last")
    )
    preceding_window = (
        Window.partitionBy("household_id")
        .orderBy("first")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        merged_ranges.select(
            "household_id",
            date_add(F.max("last").over(preceding_window), 1).alias("gap_start"),
            date_sub("first", 1).alias("gap_end"),
        )
        .withColumn("gap_days", datediff("gap_end", "gap_start") + 1)
        .filter(col("gap_days") >= min_days)
    )


def validate_batches(batches: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each batch's counts of rows, invalid rows and violations, and the names of its failed checks."""
    checks = ledger_checks(vocabulary)
    violation_counts = {
        f"{rule.column}:{rule.name}": count_if(rule.broken) for rule in checks.rules
    }
    failed_checks = concat_ws(
        "|",
        *[when(violation_counts[name] > 0, name) for name in sorted(violation_counts)],
    )
    return batches.groupBy(*BATCH).agg(
        count("*").alias("batch_rows"),
        count_if(checks.failed()).alias("bad_rows"),
        sum(violation_counts.values()).alias("violations"),
        when(failed_checks != "", failed_checks).alias("failed_checks"),
    )


def summarize_category_usage(
    categories: DataFrame, merchant_map: DataFrame, history: DataFrame
) -> DataFrame:
    """Count the rows and households for every category that is allowed or in use."""
    usage_df = union_all(
        [
            categories.select(
                "category",
                lit(None).alias("household_id"),
                lit("list").alias("seen_in"),
            ),
            merchant_map.select(
                "category", "household_id", lit("map").alias("seen_in")
            ),
            history.select("category", "household_id", lit("ledger").alias("seen_in")),
        ]
    )
    seen_in = col("seen_in")
    return (
        usage_df.filter(col("category").isNotNull())
        .groupBy("category")
        .agg(
            bool_or(seen_in == "list").alias("in_vocabulary"),
            count_if(seen_in == "map").alias("map_rows"),
            count_if(seen_in == "ledger").alias("ledger_rows"),
            count_distinct("household_id").alias("households"),
        )
    )


def find_mapping_conflicts(
    merchant_map: DataFrame, history: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Find merchants that a household maps to multiple categories, with the number of affected ledger rows."""
    category = col("category")
    conflicts = (
        merchant_map.filter(col("business_or_person").isNotNull())
        .groupBy(*MERCHANT_KEY)
        .agg(
            sort_array(collect_set(category)).alias("categories"),
            F.min(when(vocabulary.allows(category), category)).alias("chosen_category"),
            count("*").alias("map_rows"),
        )
        .filter(size("categories") > 1)
        .withColumn("categories", array_join("categories", "|"))
    )
    ledger_counts = history.groupBy(*MERCHANT_KEY).agg(count("*").alias("ledger_rows"))
    return conflicts.join(ledger_counts, list(MERCHANT_KEY), "left").fillna(
        {"ledger_rows": 0}
    )


def compute_category_consensus(
    merchant_map: DataFrame, vocabulary: Vocabulary, min_voters: int = 3
) -> DataFrame:
    """Return the most common category for each merchant, counting one vote per household."""
    vote_counts = (
        deduplicate_mappings(merchant_map, vocabulary)
        .groupBy("business_or_person", "category")
        .count()
    )
    return (
        vote_counts.groupBy("business_or_person")
        .agg(
            min_by("category", struct(-col("count"), "category")).alias("category"),
            F.max("count").alias("votes"),
            F.sum("count").alias("voters"),
        )
        .filter(col("voters") >= min_voters)
        .withColumn("agreement", safe_divide(col("votes"), col("voters")))
    )
