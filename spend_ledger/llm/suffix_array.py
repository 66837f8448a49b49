"""Distributed suffix array construction and repeat detection over symbol sequences.

The input has one row of document key, ``position`` and ``symbol`` per element. A gap in the
positions ends a segment (the ``stretch`` column), and suffixes never cross segment boundaries.
"Earlier" refers to the order by document key and then position.

Each suffix gets a compact ``key`` that sorts the same way as the full suffix. It starts as the
first ``INITIAL_PREFIX_LENGTH`` symbols. Each prefix doubling pass appends the rank of the key one
prefix length ahead, which doubles the number of symbols covered. Identical suffixes share one
array entry, so they are deduplicated before sorting.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_position,
    call_function,
    coalesce,
    col,
    collect_list,
    expr,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    struct,
    when,
    zip_with,
)

from spend_ledger.llm.documents import DOC_KEY
from spend_ledger.llm.ordering import with_sort_id, with_row_number
from spend_ledger.llm.tasks import configure_workers
from spend_ledger.operators.keyed import skew_join, union_all
from spend_ledger.session import Scratch

INITIAL_PREFIX_LENGTH = 8

# Entries per block when traversing the array. Unresolved entries are then merged in groups of this many blocks.
BLOCK = 1024

_SUFFIX_KEY = [*DOC_KEY, "position"]


def _build_initial_keys(symbols: DataFrame) -> DataFrame:
    """Return each suffix with its ``length``, its offset in the segment (``behind``) and its initial key."""
    segment_id = col("position") - row_number().over(
        Window.partitionBy(*DOC_KEY).orderBy("position")
    )
    segment_window = Window.partitionBy(*DOC_KEY, "stretch").orderBy("position")
    full_segment_window = segment_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        symbols.repartition(*DOC_KEY)
        .distinct()
        .withColumn("stretch", segment_id)
        .select(
            *_SUFFIX_KEY,
            (row_number().over(segment_window) - 1).alias("behind"),
            (F.max("position").over(full_segment_window) - col("position") + 1).alias(
                "length"
            ),
            collect_list("symbol")
            .over(segment_window.rowsBetween(0, INITIAL_PREFIX_LENGTH - 1))
            .alias("key"),
        )
    )


def compute_suffix_keys(symbols: DataFrame, scratch: Scratch) -> DataFrame:
    """Run prefix doubling until every key covers its full suffix.

    Each pass processes only the segments longer than the current prefix length.
    """
    suffixes = scratch.stage(_build_initial_keys(symbols))
    completed_dfs = []
    prefix_length = INITIAL_PREFIX_LENGTH
    max_length = suffixes.agg(F.max("length")).first()[0] or 0
    while prefix_length < max_length:
        needs_doubling = col("behind") + col("length") > prefix_length
        completed_dfs.append(suffixes.filter(~needs_doubling))
        ranks = with_sort_id(
            suffixes.filter(col("behind") >= prefix_length).select("key").distinct(),
            ["key"],
            "rank",
        )
        second_half_rank = lead("rank", prefix_length).over(
            Window.partitionBy(*DOC_KEY).orderBy("position")
        )
        doubled_key = when(
            col("length") > prefix_length, array_append("key", second_half_rank)
        ).otherwise(col("key"))
        ranked_df = skew_join(suffixes.filter(needs_doubling), ranks, ["key"], "left")
        suffixes = scratch.stage(ranked_df.withColumn("key", doubled_key).drop("rank"))
        prefix_length *= 2
    return union_all([*completed_dfs, suffixes])


def build_suffix_array(suffixes: DataFrame, scratch: Scratch) -> tuple[DataFrame, int]:
    """Return the distinct suffixes with their sorted index (``place``) and ``first`` occurrence, and their count."""
    distinct_suffixes = suffixes.groupBy("key").agg(
        F.min(struct(*_SUFFIX_KEY, "length")).alias("first")
    )
    return with_row_number(distinct_suffixes, ["key"], "place", scratch)


def _extend_lcp(pairs: DataFrame) -> DataFrame:
    """Extend ``lcp`` by the match length the two keys guarantee. A pair stays ``open`` if it may match further."""
    element_matches = zip_with(
        "first_key", "previous_key", lambda a, b: a.eqNullSafe(b)
    )
    common_key_length = (
        array_position(array_append(element_matches, False), False) - 1
    ).cast("int")
    matched_length = call_function(
        "shiftleft",
        least("equal", lit(INITIAL_PREFIX_LENGTH)),
        greatest(col("equal") - INITIAL_PREFIX_LENGTH, lit(0)),
    )
    max_lcp = least("first.length", "previous.length")
    lcp = least(col("lcp") + matched_length, max_lcp)
    is_unresolved = (col("equal") >= INITIAL_PREFIX_LENGTH) & (lcp < max_lcp)
    compared_df = pairs.withColumn("equal", coalesce(common_key_length, lit(0)))
    return compared_df.select(
        "place", "first", "previous", lcp.alias("lcp"), is_unresolved.alias("open")
    )


def compute_lcp_array(
    suffix_array: DataFrame, suffixes: DataFrame, scratch: Scratch
) -> DataFrame:
    """Return each entry's ``place``, start and longest common prefix length (``lcp``) with the previous entry.

    Comparing the keys gives the most significant bit of the LCP. Pairs that match on the whole
    initial prefix skip the matched symbols and compare the keys at that offset, which resolves at
    least one more bit per pass.
    """
    entries = suffix_array.select("place", "first", col("key").alias("first_key"))
    previous_entries = suffix_array.select(col("place") + 1, "first", "key").toDF(
        "place", "previous", "previous_key"
    )
    pass_dfs = [
        scratch.stage(
            _extend_lcp(
                entries.join(previous_entries, "place", "left").withColumn(
                    "lcp", lit(0)
                )
            )
        )
    ]
    key_lookup = suffixes.filter(col("behind") >= INITIAL_PREFIX_LENGTH).select(
        *_SUFFIX_KEY, "key"
    )
    while not (pairs := pass_dfs[-1].filter("open")).isEmpty():
        for side in ("first", "previous"):
            join_cols = {name: col(side)[name] for name in DOC_KEY} | {
                "position": col(side).position + col("lcp")
            }
            pairs = pairs.withColumns(join_cols).join(
                key_lookup.withColumnRenamed("key", f"{side}_key"), _SUFFIX_KEY
            )
        pass_dfs.append(scratch.stage(_extend_lcp(pairs)))
    return (
        union_all(pass_dfs)
        .filter(~col("open"))
        .select("place", "lcp", *[f"first.{name}" for name in _SUFFIX_KEY])
    )


def _traverse_lcp_intervals(block: pa.Table) -> pa.Table:
    """Traverse the LCP intervals of a block of adjacent entries bottom-up.

    When two children of an interval merge, the later suffix is recorded as a match of the earlier
    one, with the interval's depth as its length, and only the earlier one is propagated. Matches
    are returned with a ``source_id``. Entries whose interval may continue in another block are
    returned with a null ``source_id``, at most two per depth.
    """
    columns = (
        block.sort_by("place")
        .select(["place", "lcp", *_SUFFIX_KEY])
        .to_pydict()
        .values()
    )
    stack, matches = [], []
    for index, lcp, *start in zip(*columns):
        while len(stack) > 1 and stack[-1][1] >= max(lcp, stack[-2][1]):
            (_, depth, right), (left_index, left_lcp, left) = stack.pop(), stack.pop()
            earlier, later = sorted((left, right))
            stack.append((left_index, left_lcp, earlier))
            if depth:
                matches.append((left_index, depth, *later, earlier[0]))
        stack.append((index, lcp, start))
    rows = matches + [(index, lcp, *start, None) for index, lcp, start in stack]
    return pa.table(list(zip(*rows)), schema=block.drop_columns("block").schema)


def _find_longest_previous_matches(
    lcp_array: DataFrame, size: int, scratch: Scratch
) -> DataFrame:
    """Return the longest prefix of each suffix array entry that also occurs earlier, if any."""
    spark = lcp_array.sparkSession
    configure_workers(spark)
    # A trailing sentinel with an LCP of 0 closes the remaining intervals.
    sentinel = spark.range(size, size + 1).select(
        "id", *[lit(0)] * (len(lcp_array.columns) - 1)
    )
    entries = lcp_array.union(sentinel).withColumn("source_id", lit(None).cast("long"))
    match_dfs = []
    block_size = 1
    while not match_dfs or block_size <= size:
        block_size *= BLOCK
        blocks = entries.withColumn("block", expr(f"place div {block_size}")).groupBy(
            "block"
        )
        traversed_df = scratch.stage(
            blocks.applyInArrow(_traverse_lcp_intervals, entries.schema.toNullable())
        )
        match_dfs.append(traversed_df.filter(col("source_id").isNotNull()))
        entries = traversed_df.filter(col("source_id").isNull())
    return union_all(match_dfs).select(
        *_SUFFIX_KEY, col("lcp").alias("length"), "source_id"
    )


def find_repeated_runs(symbols: DataFrame, scratch: Scratch) -> DataFrame:
    """Return the maximal symbol runs that also occur earlier, as document key and ``position, length, source_id``.

    ``source_id`` identifies a document with an earlier occurrence. Runs may overlap each other or
    their source. Ids must not be null. Input rows are deduplicated.
    """
    suffixes = compute_suffix_keys(symbols, scratch)
    suffix_array, size = build_suffix_array(suffixes, scratch)
    prefix_matches = _find_longest_previous_matches(
        compute_lcp_array(suffix_array, suffixes, scratch), size, scratch
    )
    duplicate_suffixes = skew_join(suffixes, suffix_array, ["key"]).filter(
        struct(*_SUFFIX_KEY, "length") != col("first")
    )
    matches = prefix_matches.unionByName(
        duplicate_suffixes.select(
            *_SUFFIX_KEY, "length", col("first.doc_id").alias("source_id")
        )
    )
    end = col("position") + col("length")
    is_maximal = end > lag(end, 1, 0).over(
        Window.partitionBy(*DOC_KEY).orderBy("position")
    )
    return matches.withColumn("maximal", is_maximal).filter("maximal").drop("maximal")
