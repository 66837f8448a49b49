"""Near-duplicate detection using MinHash LSH buckets and star-shaped candidate edges.

1. Documents with identical shingle sets are collapsed into one node, so exact duplicates add no further work.
2. Each bucket forms a star graph: members are compared with a single centre on their full shingle
   sets. This yields at most one edge per node and band, regardless of bucket size.
3. A star misses pairs that are similar to each other but not to the centre. Buckets that still span
   multiple connected components therefore go through exact prefix filtering, which only searches
   for edges between different components.

A similar pair is therefore missed only if it shares no bucket; see :class:`MinHash` for that probability.
"""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    bit_xor,
    col,
    count,
    desc,
    explode,
    first,
    least,
    min_by,
    row_number,
    size,
    struct,
    to_json,
    xxhash64,
)

from spend_ledger.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_findings,
    select_keyed_texts,
)
from spend_ledger.llm.minhash import MinHash
from spend_ledger.llm.tasks import take_doc_keys, map_texts, apply_text_udf
from spend_ledger.llm.words import to_list_array
from spend_ledger.operators.graph import connected_components, with_roots
from spend_ledger.operators.keyed import salted_join, skew_join
from spend_ledger.session import Scratch


def _compute_sketches(docs: DataFrame, minhash: MinHash) -> DataFrame:
    def sketch_batch(batch: pa.RecordBatch) -> dict:
        shingles, offsets = minhash.shingle_sets(batch["text"])
        buckets = minhash.buckets(minhash.signatures(shingles, offsets))
        return {
            **take_doc_keys(batch, np.arange(batch.num_rows)),
            "n_shingles": np.diff(offsets),
            "set_digest": [
                xxhash.xxh3_128_digest(shingles[start:end])
                for start, end in pairwise(offsets)
            ],
            "buckets": to_list_array(
                buckets.ravel(), np.arange(batch.num_rows + 1) * minhash.bands
            ),
        }

    schema = (
        f"{DOC_KEY_SCHEMA}, n_shingles long, set_digest binary, buckets array<long>"
    )
    return map_texts(select_keyed_texts(docs), sketch_batch, schema)


def _is_comparable() -> Column:
    return col("doc_id").isNotNull() & (col("n_shingles") > 0)


def _find_candidate_buckets(nodes: DataFrame) -> DataFrame:
    """Return ``bucket, node, members`` for buckets with more than one member."""
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    shared_buckets = (
        entries.groupBy("bucket")
        .agg(count("*").alias("members"))
        .filter(col("members") > 1)
    )
    return skew_join(entries, shared_buckets, ["bucket"])


def _compute_shingle_sets(
    docs: DataFrame, nodes: DataFrame, minhash: MinHash, scratch: Scratch
) -> DataFrame:
    """Compute full shingle sets for the given nodes only, since a set takes more space than its text."""

    def shingle_texts(texts: pa.Array) -> pa.Array:
        shingles, offsets = minhash.shingle_sets(texts)
        return to_list_array(shingles.view(np.int64), offsets)

    candidate_docs = join_findings(
        select_keyed_texts(docs),
        scratch.stage(nodes.select("node.*").distinct()),
        "left_semi",
    )
    texts = candidate_docs.dropDuplicates(DOC_KEY)
    return texts.select(
        struct(*DOC_KEY).alias("node"),
        apply_text_udf(texts, shingle_texts, "array<long>").alias("shingles"),
    )


def star_edges(buckets: DataFrame) -> DataFrame:
    """Return edges from the centre ``a`` of each bucket to its other members ``b``.

    The centre is the member whose buckets have the largest total size. This picks the most representative
    text in a cluster, and usually the same one in every band, which keeps the number of distinct edges low.
    """
    node_weights = buckets.groupBy("node").agg(F.sum("members").alias("company"))
    centres = (
        buckets.join(node_weights, "node")
        .groupBy("bucket")
        .agg(F.max(struct("company", "node")).node.alias("a"))
    )
    edges = skew_join(buckets, centres, ["bucket"]).select("a", col("node").alias("b"))
    return edges.filter(col("a") != col("b")).distinct()


def _meets_jaccard_threshold(
    shared: Column, size_a: Column, size_b: Column, percent: int
) -> Column:
    return (
        shared.cast("long") * (100 + percent)
        >= (size_a.cast("long") + size_b) * percent
    )


def _confirm(edges: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Keep edges whose full shingle sets meet the Jaccard threshold. High-degree nodes are salted to handle skew."""
    with_set_a = salted_join(edges, sets.toDF("a", "set_a"), ["a"])
    with_both_sets = skew_join(with_set_a, sets.toDF("b", "set_b"), ["b"])
    is_similar = _meets_jaccard_threshold(
        size(array_intersect("set_a", "set_b")), size("set_a"), size("set_b"), percent
    )
    return with_both_sets.filter(is_similar).select("a", "b")


def _find_unresolved_nodes(buckets: DataFrame, components: DataFrame) -> DataFrame:
    """Return ``node, root`` for members of buckets that span components and have pairs not covered by their star."""
    members = with_roots(buckets.filter(col("members") > 2), components)
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("root") != F.max("root")).alias("mixed"))
        .filter("mixed")
    )
    return (
        skew_join(members, mixed_buckets, ["bucket"], "left_semi")
        .select("node", "root")
        .distinct()
    )


def _build_prefix_index(sets: DataFrame, percent: int) -> DataFrame:
    """Index the shingles that could be the rarest one a set shares with a similar set in another component.

    ``room`` is the upper bound on the overlap in that case. Shingles confined to one component are
    ignored, so a text with enough unique content is pruned regardless of its boilerplate.
    Sets that differ only in such shingles have the same ``shape`` fingerprint.
    """
    entries = sets.select(
        "node",
        xxhash64("root").alias("part"),
        size("shingles").alias("size"),
        explode("shingles").alias("shingle"),
    )
    shingle_stats = entries.groupBy("shingle").agg(
        count("*").alias("sets"), (F.min("part") < F.max("part")).alias("spans")
    )
    frequency_window = Window.partitionBy("node").orderBy(desc("sets"), "shingle")
    fingerprint = xxhash64(
        bit_xor("shingle").over(Window.partitionBy("node")), "size"
    ).alias("shape")
    return (
        skew_join(entries, shingle_stats.filter("spans"), ["shingle"])
        .select(
            "shingle",
            "node",
            "part",
            "size",
            row_number().over(frequency_window).alias("room"),
            fingerprint,
        )
        .filter(
            _meets_jaccard_threshold(col("room"), col("size"), col("room"), percent)
        )
    )


def _build_template_edges(prefixes: DataFrame, percent: int) -> DataFrame:
    """Build star edges for each ``shape`` whose sets are similar, such as a template with one variable field.

    Any set similar to a member is also similar to the centre, so the other members need no further edges.
    """
    is_similar = _meets_jaccard_threshold(
        col("room"), col("size"), col("size"), percent
    )
    template_nodes = (
        prefixes.filter(is_similar).select("shape", col("node").alias("b")).distinct()
    )
    edges = skew_join(
        template_nodes,
        template_nodes.groupBy("shape").agg(F.min("b").alias("a")),
        ["shape"],
    )
    return edges.filter(col("a") != col("b")).select("a", "b")


def _build_cross_component_edges(prefixes: DataFrame, percent: int) -> DataFrame:
    """Return cross-component candidate edges that pass the size and prefix filters, with ``a`` as the smaller set.

    Sets are first joined to per-component aggregates, so pairs within a component are never enumerated.
    """
    prefixes_a = prefixes.filter(
        _meets_jaccard_threshold(col("room"), col("size"), col("size"), percent)
    )
    prefixes_a = prefixes_a.toDF("shingle", "a", "part_a", "size_a", "room_a")
    component_bounds = prefixes_a.groupBy("shingle", "part_a").agg(
        F.min("size_a").alias("size_a"), F.max("room_a").alias("room_a")
    )
    is_candidate = _meets_jaccard_threshold(
        least("room", "room_a"), col("size"), col("size_a"), percent
    )
    is_candidate &= (col("size_a") <= col("size")) & (col("part_a") != col("part"))
    component_matches = (
        skew_join(prefixes, component_bounds, ["shingle"])
        .filter(is_candidate)
        .drop("size_a", "room_a")
    )
    is_ordered_pair = (col("size_a") < col("size")) | (col("a") < col("node"))
    edges = skew_join(component_matches, prefixes_a, ["shingle", "part_a"]).filter(
        is_candidate & is_ordered_pair
    )
    return edges.select("a", col("node").alias("b")).distinct()


def _find_components(
    docs: DataFrame, nodes: DataFrame, minhash: MinHash, scratch: Scratch
) -> DataFrame:
    buckets = scratch.stage(_find_candidate_buckets(nodes))
    sets, candidate_edges = scratch.stage_all(
        _compute_shingle_sets(docs, buckets, minhash, scratch), star_edges(buckets)
    )
    components = connected_components(
        _confirm(candidate_edges, sets, minhash.percent), scratch
    )

    unresolved_sets = scratch.stage(
        sets.join(_find_unresolved_nodes(buckets, components), "node")
    )
    prefixes = scratch.stage(_build_prefix_index(unresolved_sets, minhash.percent))
    template_edges = scratch.stage(_build_template_edges(prefixes, minhash.percent))
    deduped_prefixes = prefixes.join(
        template_edges.select(col("b").alias("node")), "node", "left_anti"
    ).select(*prefixes.columns)
    cross_edges = scratch.stage(
        _build_cross_component_edges(
            deduped_prefixes.drop("shape"), minhash.percent
        ).unionByName(template_edges)
    )
    if cross_edges.isEmpty():
        return components
    missed_edges = _confirm(
        cross_edges, unresolved_sets.select("node", "shingles"), minhash.percent
    )
    return connected_components(
        components.toDF("a", "b").unionByName(missed_edges), scratch
    )


def _assign_components(
    docs: DataFrame, minhash: MinHash, scratch: Scratch
) -> DataFrame:
    """Return each row's key, ``n_shingles`` and ``root``, the smallest key in its connected component."""
    sketches = scratch.stage(_compute_sketches(docs, minhash))
    by_digest = sketches.filter(_is_comparable()).groupBy("set_digest")
    nodes = scratch.stage(
        by_digest.agg(
            F.min(struct(*DOC_KEY)).alias("node"), first("buckets").alias("buckets")
        )
    )
    roots = with_roots(
        nodes.select("set_digest", "node"),
        _find_components(docs, nodes, minhash, scratch),
    )
    comparable = skew_join(
        sketches.filter(_is_comparable()), roots, ["set_digest"]
    ).select(*DOC_KEY, "n_shingles", "root")
    non_comparable = sketches.filter(~_is_comparable()).select(
        *DOC_KEY, "n_shingles", struct(*DOC_KEY).alias("root")
    )
    return comparable.unionByName(non_comparable)


def find_near_duplicate_groups(
    docs: DataFrame, scratch: Scratch, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row.

    ``component_id`` is the smallest id in the connected component, and that document is ``kept``. Duplicate
    rows get the same result. Rows with no words or a null id are never matched and are always kept;
    a null id gives a null component. Shingles are compared by their 64-bit hashes.
    """
    is_root = col("root") == struct(*DOC_KEY)
    assignments = _assign_components(docs, minhash, scratch)
    return assignments.select(
        "doc_id",
        "n_shingles",
        col("root.doc_id").alias("component_id"),
        is_root.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, scratch: Scratch, minhash: MinHash = MinHash()
) -> DataFrame:
    """Return the documents kept by :func:`find_near_duplicate_groups`, with all their columns.

    Rows with the same id and text are deduplicated, keeping the one whose JSON serialization sorts first.
    """
    is_root = col("root") == struct(*DOC_KEY)
    key_counts = (
        _assign_components(docs, minhash, scratch)
        .groupBy(*DOC_KEY, is_root.alias("kept"))
        .count()
    )
    duplicate_keys = scratch.stage(key_counts.filter(~col("kept") | (col("count") > 1)))
    unique_docs = join_findings(docs, duplicate_keys, "left_anti")
    kept_duplicate_keys = duplicate_keys.filter("kept")
    if kept_duplicate_keys.isEmpty():
        return unique_docs
    duplicate_rows = join_findings(docs, kept_duplicate_keys, "left_semi").select(
        struct("*").alias("row")
    )
    deduped_rows = duplicate_rows.groupBy("row.doc_id", "row.text").agg(
        min_by("row", to_json("row")).alias("row")
    )
    return unique_docs.union(deduped_rows.select("row.*"))
