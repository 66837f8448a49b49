import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from spend_ledger.llm.ordering import with_row_number
from spend_ledger.llm.sharding import assign_shards, permute, write_shards
from tests.llm.corpora import (
    assert_extra_columns_kept,
    as_multiset,
    make_documents,
    edge_case_rows,
)


def permutation(spark, size: int, seed: int = 0) -> list[int]:
    return [row.id for row in permute(spark.range(size), "id", size, seed).collect()]


@pytest.mark.parametrize("size", [0, 1, 2, 3, 16, 17, 101, 2551])
def test_permute_is_bijective_for_any_size(spark, size):
    assert sorted(permutation(spark, size)) == list(range(size))


def test_positions_are_uncorrelated_with_input_order_neighbours_and_other_seeds(spark):
    positions = np.array(permutation(spark, 10_000))
    for other in (
        np.arange(10_000),
        np.roll(positions, 1),
        permutation(spark, 10_000, seed=1),
    ):
        assert abs(np.corrcoef(positions, other)[0, 1]) < 0.04


def test_positions_beyond_32_bits_stay_distinct_and_in_range(spark):
    size = 30_000_000_001
    positions = {
        row.id
        for row in permute(spark.range(size - 500, size), "id", size, 0).collect()
    }
    assert len(positions) == 500 and 0 <= min(positions) and max(positions) < size


def test_row_numbers_are_contiguous_across_range_partitions(spark, scratch, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    numbered_df, row_count = with_row_number(
        spark.range(1000).withColumn("down", -col("id")), ["down"], "number", scratch
    )
    assert row_count == 1000 and as_multiset(numbered_df) == as_multiset(
        (n, -n, 999 - n) for n in range(1000)
    )


def test_edge_case_rows_are_sharded_evenly_regardless_of_partitioning(spark, scratch):
    docs = make_documents(spark, edge_case_rows())
    sharded_df = assign_shards(docs, 4, scratch)
    assert as_multiset(sharded_df.select("shard", "slot")) == as_multiset(
        (position % 4, position // 4) for position in range(len(edge_case_rows()))
    )
    assert as_multiset(sharded_df.select("doc_id", "text")) == as_multiset(
        edge_case_rows()
    )
    assert as_multiset(sharded_df) == as_multiset(
        assign_shards(docs.repartition(7), 4, scratch)
    )
    assert_extra_columns_kept(sharded_df.drop("shard", "slot"))


def test_shard_files_are_sorted_by_slot(spark, tmp_path, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    duplicate_docs = make_documents(spark, [(n, "same") for n in range(90)]).withColumn(
        "slot", lit("old")
    )
    write_shards(duplicate_docs, f"{tmp_path}/out", 3)
    for shard in range(3):
        files = sorted(tmp_path.glob(f"out/shard={shard}/*.parquet"))
        assert len(files) > 1
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))
