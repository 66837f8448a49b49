"""Fuzzy-match new merchant names to known ones by Jaccard similarity of character trigrams.

Candidates come from banded MinHash LSH, so unrelated names are rarely compared and the cost scales
with the number of names. The false negative rate is about 1 in 800 at the 0.6 threshold, and far
lower above it. Each candidate's similarity is computed exactly.

Bucket sizes are not capped. Names in oversized buckets, such as a shop with many order codes, go
through an exact search instead, which avoids an all-pairs comparison:

1. With trigrams ordered from rare to common, similar names share one of their first few
   (prefix filter), and the position of the first shared one bounds their similarity (positional
   filter; Xiao et al., "Efficient Similarity Joins for Near Duplicate Detection", 2008).
2. Known names with the same trigram, position and size form a block with a common upper bound.
   A new name is first compared with one representative of each of its blocks.
3. The rest of a block is compared only if its upper bound exceeds the best similarity so far.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_min,
    bit_count,
    bool_or,
    col,
    count,
    count_if,
    desc,
    explode,
    floor,
    least,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    row_number,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from spend_ledger.functions.hashing import hash_to_bitmask
from spend_ledger.functions.text import triples
from spend_ledger.operators.keyed import skew_join
from spend_ledger.session import Scratch

_BANDS, _BAND_ROWS = 48, 4

# Buckets with more known names than this use the exact search. This affects the strategy, not the results.
CROWDED = 32

_BLOCKING_KEY = ("triple", "known_size", "known_rest")


def _jaccard(shared: Column) -> Column:
    return shared / (col("new_size") + col("known_size") - shared)


def _bitmap(hashes: Column) -> Column:
    """Build a 64-bit set signature. Each bit that differs between two signatures implies an unshared element."""
    return aggregate(
        hashes, lit(0).cast("long"), lambda acc, x: acc.bitwiseOR(hash_to_bitmask(x))
    )


def _lsh_buckets(names: DataFrame) -> DataFrame:
    """Return one row per name and band, with its LSH ``bucket``."""

    def minhash(band_row: int) -> Column:
        return array_min(
            transform(
                "triples",
                lambda trigram: xxhash64(trigram, col("band") * _BAND_ROWS + band_row),
            )
        )

    bands = names.repartition("id").withColumn(
        "band", explode(sequence(lit(1), lit(_BANDS)))
    )
    bucket = xxhash64(*map(minhash, range(_BAND_ROWS)))
    return bands.select("id", "is_known", "size", "bitmap", bucket.alias("bucket"))


def _trigram_prefixes(names: DataFrame, threshold: float) -> DataFrame:
    """Return each name's rarest trigrams. ``rest`` counts the trigrams from that position onward, inclusive."""
    postings = names.select(
        "id", "is_known", "size", "bitmap", explode("triples").alias("triple")
    )
    frequencies = postings.groupBy("triple").agg(
        count_if("is_known").alias("frequency")
    )
    frequency_window = Window.partitionBy("id").orderBy(desc("frequency"), "triple")
    return (
        skew_join(postings, frequencies, ["triple"])
        .withColumn("rest", row_number().over(frequency_window))
        .filter((col("rest") / col("size") >= threshold) & (col("frequency") > 0))
        .drop("frequency")
    )


def _select_join_side(
    df: DataFrame, side: str, *columns: str, shared: tuple[str, ...] = ()
) -> DataFrame:
    side_df = df.filter(col("is_known") == (side == "known"))
    return side_df.select(
        *shared, *[col(name).alias(f"{side}_{name}") for name in columns]
    )


def _compare(pairs: DataFrame, names: DataFrame, threshold: float) -> DataFrame:
    """Return the pairs that meet the threshold, with their exact ``similarity``."""
    hamming_distance = bit_count(col("new_bitmap").bitwiseXOR(col("known_bitmap")))
    upper_bound = _jaccard(
        floor((col("new_size") + col("known_size") - hamming_distance) / 2)
    )
    candidates = (
        pairs.filter(upper_bound >= threshold).select("new_id", "known_id").distinct()
    )
    for side in ("known", "new"):
        candidates = skew_join(
            candidates,
            _select_join_side(names, side, "id", "name", "size", "triples"),
            [f"{side}_id"],
        )
    similarity = _jaccard(size(array_intersect("new_triples", "known_triples")))
    return candidates.select(
        "new_id", "new_name", "known_name", similarity.alias("similarity")
    ).filter(col("similarity") >= threshold)


def _select_best_matches(matches: DataFrame) -> DataFrame:
    best_match = F.max(struct("similarity", "known_name")).alias("best")
    return (
        matches.groupBy("new_id", "new_name")
        .agg(best_match)
        .select("new_id", "new_name", "best.*")
    )


def _find_exact_matches(
    names: DataFrame, threshold: float, scratch: Scratch
) -> DataFrame:
    """Run an exact similarity search over ``names``. The result includes each new name's best match, and possibly others."""
    prefixes = scratch.stage(_trigram_prefixes(names, threshold))
    probes = _select_join_side(
        prefixes, "new", "id", "size", "rest", "bitmap", shared=("triple",)
    )
    postings = _select_join_side(
        prefixes, "known", "id", "size", "rest", "bitmap", shared=("triple",)
    )
    blocks = postings.groupBy(*_BLOCKING_KEY).agg(
        F.min("known_id").alias("known_id"),
        min_by("known_bitmap", "known_id").alias("known_bitmap"),
        count("*").alias("members"),
    )
    upper_bound = _jaccard(least("new_rest", "known_rest"))

    representative_pairs = skew_join(probes, blocks, ["triple"]).filter(
        upper_bound >= threshold
    )
    initial_matches = scratch.stage(
        _select_best_matches(_compare(representative_pairs, names, threshold))
    )

    probes = probes.join(
        initial_matches.select("new_id", "similarity"), "new_id", "left"
    ).fillna({"similarity": 0.0})
    multi_name_blocks = blocks.filter(col("members") > 1).select(*_BLOCKING_KEY)
    candidate_blocks = skew_join(probes, multi_name_blocks, ["triple"]).filter(
        (upper_bound >= threshold) & (upper_bound > col("similarity"))
    )
    additional_matches = _compare(
        skew_join(candidate_blocks, postings, _BLOCKING_KEY), names, threshold
    )
    return initial_matches.unionByName(additional_matches)


def find_most_similar(
    observed: DataFrame, known: DataFrame, threshold: float = 0.6
) -> DataFrame:
    """For each merchant key in ``observed`` but not in ``known``, find the most similar known key that meets ``threshold``."""
    scratch = Scratch.of_job(observed.sparkSession)
    name = col("business_or_person").alias("name")
    merchant_keys = observed.select(name, lit(False).alias("is_known")).union(
        known.select(name, lit(True))
    )
    names = scratch.stage(
        merchant_keys.filter(length("name") >= 3)
        .groupBy("name")
        .agg(bool_or("is_known").alias("is_known"))
        .withColumn(
            "triples",
            transform(triples(col("name")), lambda trigram: xxhash64(trigram)),
        )
        .withColumns(
            {
                "size": size("triples"),
                "bitmap": _bitmap(col("triples")),
                "id": monotonically_increasing_id(),
            }
        )
    )
    buckets = scratch.stage(_lsh_buckets(names))
    bucket_sizes = buckets.groupBy("bucket").agg(
        count_if("is_known").alias("known"), count("*").alias("all")
    )
    mixed_buckets = scratch.stage(
        skew_join(
            buckets,
            bucket_sizes.filter(col("known").between(1, col("all") - 1)),
            ["bucket"],
        )
    )
    small_buckets = mixed_buckets.filter(col("known") <= CROWDED)
    oversized_buckets = mixed_buckets.filter(col("known") > CROWDED)

    join_sides = (
        _select_join_side(
            small_buckets, side, "id", "size", "bitmap", shared=("bucket",)
        )
        for side in ("new", "known")
    )
    matches = _compare(skew_join(*join_sides, ["bucket"]), names, threshold)
    if not oversized_buckets.isEmpty():
        exact_search_names = scratch.stage(
            names.join(oversized_buckets, "id", "left_semi")
        )
        matches = matches.unionByName(
            _find_exact_matches(exact_search_names, threshold, scratch)
        )
    return _select_best_matches(matches).select(
        col("new_name").alias("business_or_person"),
        col("known_name").alias("similar_key"),
        "similarity",
    )
