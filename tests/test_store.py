from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import col, raise_error, when

from spend_ledger.session import Scratch, shared_folder
from spend_ledger.sources import store as store_module
from spend_ledger.sources.store import (
    ConcurrentWriteError,
    MissingTableError,
    Store,
    TableWrite,
)
from tests.support import values


def test_reading_missing_table_raises(store):
    with pytest.raises(MissingTableError):
        store.read("numbers")


def test_table_can_be_overwritten_by_query_that_reads_it(spark, store):
    store.commit([TableWrite("numbers", spark.range(2))])
    store.commit(
        [TableWrite("numbers", store.read("numbers").withColumn("id", col("id") + 10))]
    )
    assert values(store.reopen().read("numbers"), "id") == [10, 11]
    assert values(store.reopen(0).read("numbers"), "id") == [0, 1]


def test_commit_is_atomic_when_a_write_fails(spark, store):
    store.commit([TableWrite("first", spark.range(1))])
    failing_df = spark.range(100).withColumn(
        "id", when(col("id") < 99, col("id")).otherwise(raise_error("lost"))
    )
    with pytest.raises(Exception, match="lost"):
        store.commit(
            [TableWrite("first", spark.range(5)), TableWrite("second", failing_df)]
        )
    for reader in (store, store.reopen()):
        assert (reader.version, reader.tables(), reader.read("first").count()) == (
            0,
            ["first"],
            1,
        )


def test_commit_rejects_concurrent_write(spark, store):
    concurrent_store = store.reopen()
    store.commit([TableWrite("numbers", spark.range(1))])
    with pytest.raises(ConcurrentWriteError):
        concurrent_store.commit([TableWrite("numbers", spark.range(2))])
    assert store.reopen().read("numbers").count() == 1


def test_commit_rejects_multiple_writes_to_same_table(spark, store):
    with pytest.raises(ValueError, match="only once"):
        store.commit(
            [
                store.extend("numbers", spark.range(1)),
                store.extend("numbers", spark.range(2)),
            ]
        )


def test_append_preserves_seed_data_and_limits_part_count(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PARTS", 2)
    store = Store(spark, str(tmp_path), {"numbers": lambda: spark.range(1)})
    for number in range(1, 5):
        store.commit([store.extend("numbers", spark.range(number, number + 1))])
        assert len(store.parts("numbers")) <= 2
    assert values(store.read("numbers"), "id") == [0, 1, 2, 3, 4]


def _make_mock_cluster_session(conf: dict) -> SimpleNamespace:
    return SimpleNamespace(
        conf=conf,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    assert (
        shared_folder(
            _make_mock_cluster_session({"spark.checkpoint.dir": "hdfs:///shared"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(_make_mock_cluster_session({}))


def test_scratch_cleans_up_only_its_own_directory(spark):
    other_scratch_df = Scratch(spark).stage(spark.range(3))
    with Scratch(spark) as scratch:
        staged_path = Path(urlparse(scratch.stage(spark.range(3)).inputFiles()[0]).path)
        assert staged_path.exists()
    assert not staged_path.exists()
    assert other_scratch_df.count() == 3


def test_stage_deletes_replaced_data_only_from_same_scratch(spark):
    scratch = Scratch(spark)
    other_scratch_df = Scratch(spark).stage(spark.range(3))
    staged_df = scratch.stage(other_scratch_df, replacing=other_scratch_df)
    replaced_path = Path(urlparse(staged_df.inputFiles()[0]).path)
    assert (
        scratch.stage(staged_df, replacing=staged_df).count()
        == other_scratch_df.count()
        == 3
    )
    assert not replaced_path.exists()
