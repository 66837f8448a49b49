"""Deterministic shuffling and sharding using only Spark SQL expressions.

Rows are numbered, and a seeded permutation maps each row number to a shuffled position. Positions
are assigned to shards round-robin, so shard and slot are the remainder and quotient of a division.
Shard sizes differ by at most one row, slots are contiguous, and no per-shard sort is needed.
Duplicate texts are shuffled like any other rows.

The permutation is a Feistel network over a rectangular domain slightly larger than the row count,
with cycle walking (Black and Rogaway, "Ciphers with Arbitrary Finite Domains", 2002).
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    to_json,
    when,
    xxhash64,
)

from spend_ledger.llm.ordering import with_row_number
from spend_ledger.session import Scratch

_FEISTEL_ROUND_PAIRS = 3


def _feistel_permute(index: Column, height: int, width: int, seed: int) -> Column:
    def apply_round(
        value: Column, other_half: Column, round_index: int, modulus: int
    ) -> Column:
        return (
            value
            + pmod(
                xxhash64(lit(seed).cast("long"), lit(round_index), other_half),
                lit(modulus),
            )
        ) % modulus

    row = call_function("div", index, lit(width))
    column = index % width
    for pair_index in range(_FEISTEL_ROUND_PAIRS):
        row = apply_round(row, column, 2 * pair_index, height)
        column = apply_round(column, row, 2 * pair_index + 1, width)
    return row * width + column


def permute(df: DataFrame, index_col: str, size: int, seed: int) -> DataFrame:
    """Apply a seeded permutation to the values 0 to ``size - 1`` in ``index_col``.

    Out-of-range results are permuted again until they are back in range (cycle walking). A walk
    never repeats a value, so the number of out-of-range values in the domain bounds the iterations.
    """
    width = math.isqrt(size) + 1
    height = max(1, -(-size // width))
    index = col(index_col)

    def cycle_walk_step(acc: Column, _: Column) -> Column:
        return when(acc < size, acc).otherwise(
            _feistel_permute(acc, height, width, seed)
        )

    in_range_index = aggregate(
        array_repeat(index, height * width - size), index, cycle_walk_step
    )
    permuted_df = df.withColumn(
        index_col, _feistel_permute(index.cast("long"), height, width, seed)
    )
    return permuted_df.withColumn(
        index_col, when(index < size, index).otherwise(in_range_index)
    )


def assign_shards(
    df: DataFrame, num_shards: int, scratch: Scratch, seed: int = 0
) -> DataFrame:
    """Add or replace the zero-based ``shard`` and ``slot`` columns.

    The result depends only on the rows and the seed. Rows are numbered by ``doc_id`` (nulls first)
    and then by a hash of all columns. Duplicate rows get separate slots. All columns are shuffled,
    so select only the ones you need beforehand.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard.")
    row_struct = struct("*")
    keyed_df = df.select(
        "doc_id",
        xxhash64(to_json(row_struct)).alias("content"),
        row_struct.alias("row"),
    )
    # Materialize so range sampling does not recompute the input. The last sort key avoids skew from duplicate rows.
    staged_df = scratch.stage(
        keyed_df.withColumn("copy", monotonically_increasing_id())
    )
    numbered_df, num_rows = with_row_number(
        staged_df, ["doc_id", "content", "copy"], "place", scratch
    )
    shard = (col("place") % num_shards).cast("int")
    slot = call_function("div", col("place"), lit(num_shards))
    sharded_row = col("row").withField("shard", shard).withField("slot", slot)
    return (
        permute(numbered_df, "place", num_rows, seed)
        .select(sharded_row.alias("row"))
        .select("row.*")
    )


def write_shards(
    df: DataFrame, output_dir: str, num_shards: int, seed: int = 0
) -> None:
    """Write a new Parquet dataset with one ``shard=<n>`` partition directory per shard.

    Multiple tasks can write to a shard. Reading its files in name order yields rows in slot order.
    """
    with Scratch(df.sparkSession) as scratch:
        sharded_df = assign_shards(df, num_shards, scratch, seed).repartitionByRange(
            "shard", "slot"
        )
        sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy(
            "shard"
        ).parquet(output_dir)
