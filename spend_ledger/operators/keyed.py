"""Skew-tolerant joins, deduplication and row numbering."""

import math
from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    map_from_arrays,
    min_by,
    pmod,
    row_number,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    timestamp_micros,
    try_element_at,
    unix_micros,
    when,
)

from spend_ledger.functions.hashing import hash_to_bitmask, key_hash
from spend_ledger.schemas import ROW_IDS
from spend_ledger.session import Scratch

# Row count above which a key may be treated as hot and split across several tasks.
HOT_ROWS = 50_000

# Target rows per task. Sorting or grouping this many takes about 100 MB, which avoids spilling.
TASK_ROWS = 250_000

# Maximum number of key hashes to broadcast.
BROADCAST_KEYS = 2_000_000

_NUM_BUCKETS = 4096

# Maximum number of 64-bit words in a key bitset. The false positive rate is about 3% with a million keys.
_KEY_SET_WORDS = 1 << 19

# Above this many households in a batch, a household filter is not selective enough to be worthwhile.
_FEW_HOUSEHOLDS = 10_000


def union_all(tables: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name."""
    return reduce(DataFrame.unionByName, tables)


def _key_bucket(df: DataFrame, key: Sequence[str]) -> Column:
    return pmod(key_hash(df.schema, key), lit(_NUM_BUCKETS)).cast("int")


def _find_skewed_buckets(
    df: DataFrame, key: Sequence[str], limit: int
) -> tuple[dict[int, int], float]:
    """Return the sizes of the key buckets with more than ``limit`` rows, and the mean size of all buckets.

    The number of buckets is fixed, so this scans the key columns but shuffles very little data.
    """
    large_bucket = when(col("count") > limit, struct("bucket", "count"))
    bucket_sizes = df.groupBy(_key_bucket(df, key).alias("bucket")).count()
    large_buckets, total_rows = bucket_sizes.agg(
        collect_list(large_bucket), F.sum("count")
    ).first()
    return dict(large_buckets), (total_rows or 0) / _NUM_BUCKETS


def estimate_num_partitions(spark: SparkSession, num_rows: float) -> int:
    """Return enough partitions to process ``num_rows`` in memory and, unless the input is small, use all cores."""
    return max(
        1,
        math.ceil(num_rows / TASK_ROWS),
        min(spark.sparkContext.defaultParallelism, math.ceil(num_rows / HOT_ROWS)),
    )


def _plan_skew_handling(df: DataFrame, key: Sequence[str]) -> tuple[Column | None, int]:
    """Return a predicate matching hot key buckets (None if there are none) and the partition count for ``df``."""
    large_buckets, mean_size = _find_skewed_buckets(df, key, HOT_ROWS)
    hot_buckets = [
        bucket
        for bucket, size in large_buckets.items()
        if size - mean_size > max(HOT_ROWS, 10 * math.sqrt(mean_size))
    ]
    return (
        _key_bucket(df, key).isin(hot_buckets) if hot_buckets else None
    ), estimate_num_partitions(df.sparkSession, mean_size * _NUM_BUCKETS)


def reduce_by_key(
    df: DataFrame,
    key: Sequence[str],
    reduce_fn: Callable[[DataFrame], DataFrame],
    in_ranges: bool = False,
) -> DataFrame:
    """Shuffle once into evenly sized partitions and apply ``reduce_fn``, which must group by at least ``key``.

    Intended for aggregations that retain most rows. Map-side aggregation would then sort or hash whole input splits
    for no benefit, so only hot keys are pre-aggregated. ``reduce_fn`` must therefore preserve the columns and give the
    same result when applied in stages. With ``in_ranges``, range partitioning keeps adjacent keys together.
    """
    is_hot, num_partitions = _plan_skew_handling(df, key)
    if is_hot is not None:
        df = df.filter(~is_hot).unionByName(reduce_fn(df.filter(is_hot)))
    return reduce_fn(
        df.repartitionByRange(num_partitions, *key)
        if in_ranges
        else df.repartition(num_partitions, *key)
    )


def split_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may occur in ``keys_df`` and rows whose key does not, without a shuffle.

    Only hashes are compared, so the first result may contain false positives and needs an exact match afterwards.
    ``keys_df`` must have at most ``BROADCAST_KEYS`` rows.
    """
    hashed_key = key_hash(df.schema, key)
    broadcast_hashes = broadcast(keys_df.select(hashed_key.alias("_key_hash")))
    hash_matches = hashed_key == col("_key_hash")
    return df.join(broadcast_hashes, hash_matches, "left_semi"), df.join(
        broadcast_hashes, hash_matches, "left_anti"
    )


def prefilter_by_keys(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return a superset of the rows whose key occurs in ``keys_df``, without shuffling ``df``.

    The keys are broadcast as a bitset of bounded size, so ``keys_df`` can be any size: more keys only raise the
    false positive rate. An exact match must follow. Rows with the same key are kept or dropped together.
    """
    hashed_key = key_hash(df.schema, key)
    word_index = pmod(shiftright(hashed_key, 6), lit(_KEY_SET_WORDS))
    bitmask = hash_to_bitmask(hashed_key)
    bitset = keys_df.groupBy(word_index.alias("_word")).agg(
        bit_or(bitmask).alias("_bits")
    )
    is_bit_set = (word_index == col("_word")) & (col("_bits").bitwiseAND(bitmask) != 0)
    return df.join(broadcast(bitset), is_bit_set, "left_semi")


def sparse_left_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join without shuffling unmatched rows, provided ``right`` is small enough to broadcast its key hashes."""
    if right.count() > BROADCAST_KEYS:
        return salted_join(left, right, key, "left")
    candidate_df, unmatched_df = split_by_keys(left, right, key)
    return salted_join(candidate_df, right, key, "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def skew_join(
    left: DataFrame, right: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split a hot key of ``left`` across tasks.

    Spark splits a skewed join only if both sides come directly from a shuffle and no downstream
    operator relies on the join's partitioning. An adjacent aggregation on the same key breaks these
    conditions. Adding the key's hash to the join key gives the join its own partitioning. No join
    hint is used, so Spark can still broadcast a small side.
    """
    hashed_key = key_hash(left.schema, key)
    left = left.withColumn("_key_hash", hashed_key)
    right = right.withColumn("_key_hash", hashed_key)
    return left.join(right, ["_key_hash", *key], how).drop("_key_hash")


def salted_join(
    left: DataFrame,
    right: DataFrame,
    key: Sequence[str],
    how: str = "inner",
    limit: int = HOT_ROWS,
) -> DataFrame:
    """Run a :func:`skew_join`, detecting hot keys by row count and salting them.

    AQE measures skew in compressed bytes, so it can miss a million copies of one row. The salt is
    derived from row IDs, which keeps it deterministic across task retries, and only the few matching
    rows of ``right`` are replicated. Counting evaluates the key of ``left`` an extra time, so
    ``left`` should be close to a plain scan. ``how`` is inner, left, left_semi or left_anti.
    """
    large_buckets, mean_size = _find_skewed_buckets(left, key, limit)
    rows_per_salt = max(limit, 4 * mean_size)
    salt_counts = {
        bucket: math.ceil(size / rows_per_salt)
        for bucket, size in large_buckets.items()
        if size > rows_per_salt
    }
    if not salt_counts:
        return skew_join(left, right, key, how)
    salts_by_bucket = map_from_arrays(
        lit(list(salt_counts)), lit(list(salt_counts.values()))
    )
    num_salts = coalesce(
        try_element_at(salts_by_bucket, _key_bucket(left, key)), lit(1)
    )
    id_cols = [
        name for name in left.columns if name in ROW_IDS and name not in key
    ] or left.columns
    left = left.withColumn("_salt", pmod(F.hash(*id_cols), num_salts))
    right = right.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return skew_join(left, right, [*key, "_salt"], how).drop("_salt")


def household_filter(batch: DataFrame) -> Column:
    """Return a predicate that keeps at least the households in ``batch``, using an IN list to allow pushdown."""
    households = (
        batch.select("household_id").dropna().distinct().take(_FEW_HOUSEHOLDS + 1)
    )
    if not 0 < len(households) <= _FEW_HOUSEHOLDS:
        return lit(bool(households))
    return expr(
        f"household_id IN ({', '.join(str(household) for (household,) in households)})"
    )


def null_safe_semi_join(
    df: DataFrame, keys_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the rows whose key occurs in ``keys_df``, treating null key values as equal.

    Both sides are repartitioned to sort in memory. Hot keys are joined separately so that Spark can split them.
    """
    is_hot, num_partitions = _plan_skew_handling(df, key)
    key_struct = struct(*key)
    distinct_keys = keys_df.select(*key).distinct().select(key_struct.alias("_key"))
    non_hot_df = (df if is_hot is None else df.filter(~is_hot)).repartition(
        num_partitions, key_struct
    )
    matched_df = non_hot_df.join(
        distinct_keys.repartition(num_partitions, "_key").hint("merge"),
        key_struct == col("_key"),
    )
    if is_hot is not None:
        hot_df = df.filter(is_hot).withColumn("_key", key_struct)
        hot_keys = keys_df.filter(is_hot).select(key_struct.alias("_key")).distinct()
        matched_df = matched_df.unionByName(
            skew_join(hot_df, hot_keys, ["_key"], "left_semi")
        )
    return matched_df.drop("_key")


def filter_new_deliveries(
    deliveries: DataFrame, processed: DataFrame, key: Sequence[str], received_col: str
) -> DataFrame:
    """Return the deliveries whose key is not in ``processed``.

    The earliest new delivery is found without reading payloads. A filter on its timestamp is then
    pushed down to the scan, so older payloads are neither read nor shuffled.
    """
    processed_keys = processed.select(*key)
    earliest_micros = (
        skew_join(deliveries, processed_keys, key, "left_anti")
        .agg(F.min(unix_micros(received_col)))
        .first()[0]
    )
    cutoff = timestamp_micros(lit(earliest_micros).cast("long"))
    return skew_join(
        deliveries.filter(col(received_col) >= cutoff), processed_keys, key, "left_anti"
    )


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Column, *extra_aggs: Column
) -> DataFrame:
    """Keep the row with the smallest ``order_by`` value for each key, and append any ``extra_aggs``.

    Null key values are treated as equal. Rows are partially aggregated before the shuffle.
    """
    payload = struct(*[name for name in df.columns if name not in key])
    grouped = df.groupBy(*key).agg(
        min_by(payload, order_by).alias("_first"), *extra_aggs
    )
    return grouped.select("*", "_first.*").select(
        *df.columns, *grouped.columns[len(key) + 1 :]
    )


def add_sliced_row_number(
    df: DataFrame,
    group: Sequence[str],
    slice_by: str,
    order_by: Sequence[str],
    name: str,
) -> DataFrame:
    """Add a 1-based row number per group as column ``name``, without sorting a whole group in one task.

    Rows are ordered by ``slice_by`` and then ``order_by``. Each slice is numbered independently and offset
    by the row count of the preceding slices, so the group-level window needs only one row per slice.
    Group columns must not be null; wrap nullable ones in a struct.
    """
    slice_key = [*group, slice_by]
    preceding_slices = (
        Window.partitionBy(*group)
        .orderBy(slice_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        df.groupBy(*slice_key)
        .count()
        .select(*slice_key, F.sum("count").over(preceding_slices).alias("_offset"))
        .filter(col("_offset").isNotNull())
    )
    return (
        df.withColumn(
            name, row_number().over(Window.partitionBy(*slice_key).orderBy(*order_by))
        )
        .join(offsets, slice_key, "left")
        .select(*df.columns, (col(name) + coalesce("_offset", lit(0))).alias(name))
    )


def add_row_number(
    df: DataFrame,
    group: Sequence[str],
    order_by: Sequence[str],
    name: str,
    limit: int = HOT_ROWS,
    *,
    together: Sequence[str] = (),
) -> DataFrame:
    """Add a 1-based row number per group as column ``name``, ordered by the ``order_by`` columns.

    Groups are nearly always small enough for a single window, but bucket sizes are checked for skew.
    A bucket that exceeds the mean by more than ``limit`` rows, and by more than random variation
    explains, is range-partitioned and numbered by :func:`add_sliced_row_number` instead. Range
    boundaries are sampled, so the result is staged to keep them stable across reads.

    Groups with equal values in ``together``, a subset of ``group``, are co-located in partitions of bounded size.
    """
    partition_cols = together or group
    large_buckets, mean_size = _find_skewed_buckets(df, partition_cols, limit)
    hot_buckets = {
        bucket: size
        for bucket, size in large_buckets.items()
        if size - mean_size > max(limit, 10 * math.sqrt(mean_size))
    }
    window = Window.partitionBy(*dict.fromkeys([*partition_cols, *group])).orderBy(
        *order_by
    )

    def number_with_window(subset_df: DataFrame) -> DataFrame:
        partitioned_df = (
            subset_df.repartition(
                estimate_num_partitions(df.sparkSession, mean_size * _NUM_BUCKETS),
                *together,
            )
            if together
            else subset_df
        )
        return partitioned_df.withColumn(name, row_number().over(window))

    if not hot_buckets:
        return number_with_window(df)

    scratch = Scratch.of_job(df.sparkSession)
    is_hot = _key_bucket(df, partition_cols).isin(list(hot_buckets))
    num_ranges = min(
        math.ceil(sum(hot_buckets.values()) / limit),
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    hot_df = scratch.stage(df.filter(is_hot)).repartitionByRange(
        num_ranges, *group, *order_by
    )
    hot_df = scratch.stage(hot_df.withColumn("_range", spark_partition_id()))
    # Set the partition count explicitly: duplicates compress so well that AQE would coalesce all ranges into one task.
    hot_numbered = add_sliced_row_number(
        hot_df.repartition(num_ranges, *group, "_range"),
        group,
        "_range",
        order_by,
        name,
    )
    non_hot_numbered = number_with_window(df.filter(~is_hot))
    return non_hot_numbered.unionByName(
        hot_numbered.select(*df.columns, col(name).cast("int"))
    )
