"""Fuzzy matching of merchant aliases: keys whose stems are within an edit distance of one."""

import uuid
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    col,
    collect_set,
    explode,
    left,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    struct,
    substr,
    when,
    xxhash64,
)

from spend_ledger.functions.text import stem
from spend_ledger.operators.graph import connected_components, with_roots
from spend_ledger.operators.keyed import salted_join
from spend_ledger.schemas import MERCHANT_KEY
from spend_ledger.session import Scratch

# Shorter stems cause too many false matches between different merchants that are one edit apart.
MIN_STEM_LENGTH = 8

_BLOCK_LETTERS = 128

_SPELLING_KEY = ("household_id", "node")


def _with_stem(keys: DataFrame) -> DataFrame:
    """Add each key's ``stem``, or null if it is too short for fuzzy matching."""
    stem_col = stem(col("business_or_person"))
    return keys.withColumn("stem", when(length(stem_col) >= MIN_STEM_LENGTH, stem_col))


def _build_stem_nodes(keys: DataFrame, scratch: Scratch) -> DataFrame:
    """Assign a ``node`` ID to each distinct stem, staging the result to keep the IDs stable."""
    stems = keys.filter(col("stem").isNotNull()).select("stem").distinct()
    return scratch.stage(stems.withColumn("node", monotonically_increasing_id()))


def _pattern(first: Column, second: Column) -> Column:
    return struct(first.alias("first"), second.alias("second"))


def _generate_wildcard_patterns(nodes: DataFrame) -> DataFrame:
    """Generate a 128-bit hash for every single-wildcard substitution or insertion in each stem.

    Each hash combines the block containing the wildcard with a digest of the text outside that
    block. All positions in a block share the digest, which keeps hashing cheap for very long names.
    """
    text = col("stem")
    start = col("start")
    replaced = col("replaced")
    block, split_pos = col("block"), col("cut")
    width = _BLOCK_LETTERS - 1 + replaced
    prefix = left(block, split_pos)
    suffix = substr(block, split_pos + replaced + 1)
    return (
        nodes.select(
            "*",
            explode(sequence(lit(0), length(text), lit(_BLOCK_LETTERS))).alias("start"),
        )
        .select("*", explode(lit([0, 1])).alias("replaced"))
        .select(
            "node",
            replaced,
            substr(text, start + 1, width).alias("block"),
            xxhash64(left(text, start), substr(text, start + width + 1)).alias(
                "around"
            ),
        )
        .filter(length(block) >= replaced)
        .repartition(
            nodes.sparkSession.sparkContext.defaultParallelism, "node", "around"
        )
        .select("*", explode(sequence(lit(0), length(block) - replaced)).alias("cut"))
        .withColumns(
            {
                "first": xxhash64("around", prefix, suffix),
                "second": xxhash64(suffix, prefix, "around"),
            }
        )
    )


def _find_shared_patterns(nodes: DataFrame) -> DataFrame:
    """Return ``pattern, hub, node`` rows for each wildcard pattern matched by two or more stems.

    Stems share a pattern if and only if they are at most one edit apart, so all stems of a pattern
    are linked without pairwise comparison. They differ in a single letter, so the group size is
    bounded by the size of the alphabet.
    """
    return (
        _generate_wildcard_patterns(nodes)
        .groupBy("first", "second")
        .agg(collect_set("node").alias("nodes"))
        .filter(size("nodes") > 1)
        .select(
            _pattern(col("first"), col("second")).alias("pattern"),
            array_min("nodes").alias("hub"),
            explode("nodes").alias("node"),
        )
    )


def find_alias_groups(merchants: DataFrame) -> DataFrame:
    """Group distinct merchant keys into the connected components of the fuzzy-match graph."""
    scratch = Scratch.of_job(merchants.sparkSession)
    key = col("business_or_person")
    keys = scratch.stage(
        _with_stem(merchants.filter(key.isNotNull()).select(key).distinct())
    )
    nodes = _build_stem_nodes(keys, scratch)
    edges = _find_shared_patterns(nodes).select(
        col("node").alias("a"), col("hub").alias("b")
    )
    keys_with_roots = salted_join(
        keys, with_roots(nodes, connected_components(edges, scratch)), ["stem"]
    )
    groups = keys_with_roots.groupBy("root").agg(
        F.min(key).alias("group_key"), F.count("*").alias("group_size")
    )
    singletons = keys.filter(col("stem").isNull()).select(
        key, key.alias("group_key"), lit(1).alias("group_size")
    )
    return (
        salted_join(keys_with_roots, groups, ["root"])
        .select(*singletons.columns)
        .unionByName(singletons)
    )


def _multi_source_bfs(node_patterns: DataFrame, scratch: Scratch) -> DataFrame:
    """Run a breadth-first search from all categorized nodes over ``household_id, node, pattern, category`` rows.

    Categories propagate through shared patterns rather than pairwise edges. Each iteration writes
    only the new frontier. The graph is undirected, so the visited check needs only the last two frontiers.
    """
    join_keys = ["household_id", "pattern"]
    output_dir = scratch.path(uuid.uuid4().hex)
    targets = node_patterns.filter(col("category").isNull()).drop("category")
    sources = node_patterns.dropna(subset="category")
    reader = node_patterns.sparkSession.read.schema(
        "household_id long, node long, category string"
    )
    frontiers = []
    for hops in count(1):
        pattern_categories = sources.groupBy(*join_keys).agg(
            F.min("category").alias("category")
        )
        next_frontier = (
            targets.join(pattern_categories, join_keys)
            .groupBy(*_SPELLING_KEY)
            .agg(F.min("category").alias("category"))
        )
        for visited in frontiers[-2:]:
            next_frontier = next_frontier.join(
                visited, list(_SPELLING_KEY), "left_anti"
            )
        next_frontier.write.parquet(f"{output_dir}/hops={hops}")
        frontiers.append(reader.parquet(f"{output_dir}/hops={hops}"))
        if frontiers[-1].isEmpty():
            return reader.parquet(output_dir)
        sources = targets.join(frontiers[-1], list(_SPELLING_KEY))


def propagate_categories(known_df: DataFrame, unknown_df: DataFrame) -> DataFrame:
    """Assign unknown merchants the category of the household's nearest known alias, with the distance in ``hops``.

    Patterns are computed once per stem and shared across households.
    """
    scratch = Scratch.of_job(known_df.sparkSession)
    keys = known_df.select(*MERCHANT_KEY, "category").unionByName(
        unknown_df.select(*MERCHANT_KEY), allowMissingColumns=True
    )
    keys = scratch.stage(_with_stem(keys))
    nodes = _build_stem_nodes(keys, scratch)
    # Add a self-loop per node to link a household's known and unknown keys that have the same stem.
    self_patterns = nodes.select(
        "node", _pattern(col("node"), col("node")).alias("pattern")
    )
    patterns = _find_shared_patterns(nodes).drop("hub").unionByName(self_patterns)

    merchant_nodes = scratch.stage(
        salted_join(keys, nodes, ["stem"], "left").drop("stem")
    )
    node_patterns = salted_join(
        merchant_nodes.select(*_SPELLING_KEY, "category").distinct(), patterns, ["node"]
    )
    propagated_df = _multi_source_bfs(scratch.stage(node_patterns), scratch)
    uncategorized_df = merchant_nodes.filter(col("category").isNull()).drop("category")
    return salted_join(uncategorized_df, propagated_df, _SPELLING_KEY, "left").select(
        *MERCHANT_KEY, "category", "hops"
    )
