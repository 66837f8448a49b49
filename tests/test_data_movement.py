"""Tests for the shuffle and write volume of the jobs. All rows are synthetic."""

import gzip
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, spark_partition_id, when

from spend_ledger.jobs import outputs
from spend_ledger.jobs import ledger as ledger_jobs
from spend_ledger.operators import cards, keyed
from spend_ledger.operators.categorize import categorize
from spend_ledger.operators.ledger import deduplicate_by_precedence, rank_stored_rows
from spend_ledger.plans import (
    imports,
    imports_sql,
    ledger_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)
from spend_ledger.plans.sandbox import create_temp_ledger
from spend_ledger.schemas import (
    MERCHANT_MAP,
    STATEMENT_FILES,
    STATEMENT_ROWS,
    TRANSACTION_HISTORY,
)
from spend_ledger.sources.tables import Tables
from tests import support
from tests.support import (
    TEST_DATE,
    assert_matches_sql,
    make_timestamp,
    make_batch_row,
    ledger_row,
    values,
)

STORED = 600


def count_shuffled_rows(df) -> int:
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    return sum(
        int(float(count))
        for count in re.findall(r"ShuffleQueryStage .*rowCount=([\d.E+]+)", plan)
    )


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write a two-month ledger and a few inputs from each source that insert or update its rows."""
    history_rows = [
        ledger_row(
            n,
            f"shop {n}",
            "5.00" if n % 3 else None,
            txn_date=TEST_DATE.replace(month=5 + n % 2),
        )
        for n in range(STORED)
    ]
    return support.write_input_tables(
        tmp_path_factory.mktemp("movement"),
        transaction_history=[
            *history_rows,
            ledger_row(-1, "shop 2", category="presents"),
        ],
        import_batches=[
            make_batch_row(
                n,
                f"shop {2 * n}",
                "5.00" if n else None,
                category="dining",
                imported_at=make_timestamp(1000 * n),
            )
            for n in range(6)
        ],
        statement_files=[
            support.statement_file(n, *map(support.line, (f"SHOP {n}", "KIOSK")))
            for n in range(6)
        ],
        cash_pages=[
            support.make_cash_page_row(n, support.entry(str(n), f"Shop {n}"))
            for n in range(6)
        ],
        merchant_map=[support.make_mapping_row("shop ", "dining")],
        category_corrections=[support.make_correction_row(1, "kiosk", "home")],
    )


@pytest.fixture
def ledger_shuffles(monkeypatch) -> list[int]:
    """Record the number of rows shuffled by each ledger write."""
    counts = []
    original_parquet = DataFrameWriter.parquet

    def count_and_write(writer, path, **options):
        if Path(path).parent.name == outputs.LEDGER:
            counts.append(count_shuffled_rows(writer._df))
        original_parquet(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", count_and_write)
    monkeypatch.setattr(ledger_jobs, "_MIN_FILE_ROWS", 10, raising=False)
    return counts


def assert_shuffled_once(counts: list[int]) -> None:
    assert STORED <= sum(counts) < 1.2 * STORED


def test_merge_matches_sql_when_batch_is_too_large_to_broadcast(
    spark, folder, ledger_shuffles, monkeypatch
):
    monkeypatch.setattr(ledger_jobs, "BROADCAST_KEYS", 1)
    tables = Tables(spark, folder)
    ledger = create_temp_ledger(tables)
    for batches_df in (tables.batches.limit(0), tables.batches):
        ledger_jobs.merge_batches(ledger, batches_df)
    assert_matches_sql(ledger.read(), folder, ledger_sql.MERGE_INTO_HISTORY)
    assert ledger_shuffles[-1] > STORED / 2


@pytest.mark.parametrize("in_ranges", [False, True])
def test_hot_key_is_pre_aggregated_before_shuffle(spark, monkeypatch, in_ranges):
    def aggregate_min_id(input_df):
        return input_df.groupBy("key").agg(F.min("id").alias("id"))

    monkeypatch.setattr(keyed, "HOT_ROWS", 500)
    df = spark.range(5000, numPartitions=4).withColumn(
        "key", when(col("id") < 200, col("id") % 100)
    )
    reduced_df = keyed.reduce_by_key(df, ["key"], aggregate_min_id, in_ranges)
    assert (
        values(reduced_df) == values(aggregate_min_id(df))
        and count_shuffled_rows(reduced_df) < 300
    )


def test_statement_stream_shuffles_ledger_once(spark, folder, ledger_shuffles):
    assert_matches_sql(
        streams.ingest_inbox_incrementally(spark, folder),
        folder,
        imports_sql.IMPORT_CARD_STATEMENTS,
    )
    assert_shuffled_once(ledger_shuffles)


def test_readmitting_quarantined_rows_adds_no_ledger_shuffle(
    spark, folder, ledger_shuffles, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    result_df = imports.readmit_quarantined_rows(spark, folder)
    assert_matches_sql(result_df, folder, imports_sql.READMIT_QUARANTINED_ROWS)
    assert len(ledger_shuffles) == 2
    assert_shuffled_once([*ledger_shuffles, count_shuffled_rows(result_df)])


def test_cash_stream_shuffles_ledger_once(spark, folder, ledger_shuffles):
    assert_matches_sql(
        streams.stream_cash_upserts(spark, folder),
        folder,
        streams_sql.STREAM_CASH_UPSERTS,
    )
    assert_shuffled_once(ledger_shuffles)


def test_releasing_review_queue_does_not_reshuffle_other_rows(
    spark, folder, ledger_shuffles
):
    assert_matches_sql(
        imports.release_review_queue(spark, folder),
        folder,
        imports_sql.RELEASE_REVIEW_QUEUE,
    )
    assert_shuffled_once(ledger_shuffles)


@pytest.mark.parametrize("hot_rows", [500, 50_000])
def test_null_safe_semi_join_bounds_partition_size(spark, monkeypatch, hot_rows):
    monkeypatch.setattr(keyed, "HOT_ROWS", hot_rows)
    monkeypatch.setattr(keyed, "TASK_ROWS", 200, raising=False)
    df = spark.range(4000).withColumn("key", when(col("id") < 3000, col("id")))
    matched_df = keyed.null_safe_semi_join(df, df.filter("id % 10 = 0"), ["key"])
    assert values(matched_df, "id") == [*range(0, 3000, 10), *range(3000, 4000)]
    assert (
        count_shuffled_rows(matched_df) < 5000
        and matched_df.rdd.getNumPartitions() >= 20
    )


def test_consolidating_sources_shuffles_ledger_once(spark, folder, ledger_shuffles):
    assert_matches_sql(
        imports.consolidate_sources(spark, folder),
        folder,
        imports_sql.CONSOLIDATE_SOURCES,
    )
    assert_shuffled_once(ledger_shuffles)


def test_recurring_charges_partition_count_scales_with_input(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed, "TASK_ROWS", 20, raising=False)
    charges = [
        ledger_row(
            n, f"club {n // 10}", str(n), txn_date=TEST_DATE.replace(month=1 + n % 5)
        )
        for n in range(1, 401)
    ]
    data_dir = support.write_input_tables(tmp_path, transaction_history=charges)
    recurring_df = reports.recurring_charges(spark, data_dir)
    assert_matches_sql(recurring_df, data_dir, reports_sql.RECURRING_CHARGES)
    assert recurring_df.rdd.getNumPartitions() == 20


def test_card_import_shuffles_ledger_once(spark, folder, ledger_shuffles):
    assert_matches_sql(
        imports.import_card_statements(spark, folder),
        folder,
        imports_sql.IMPORT_CARD_STATEMENTS,
    )
    assert_shuffled_once(ledger_shuffles)


def test_merge_colocates_repeat_purchases_with_high_partition_count(spark, monkeypatch):
    monkeypatch.setattr(keyed, "TASK_ROWS", 60)
    charges = [
        ledger_row(
            n, f"club {n % 100}", txn_date=TEST_DATE.replace(month=1 + n // 100 % 12)
        )
        for n in range(1300)
    ]
    deduplicated_df = deduplicate_by_precedence(
        rank_stored_rows(support.table(spark, TRANSACTION_HISTORY, charges))
    )
    rows = deduplicated_df.withColumn("task", spark_partition_id()).collect()
    assert sorted(row.row_id for row in rows) == list(range(1200))
    partition_ids = {row.task for row in rows}
    assert len(partition_ids) >= 20
    assert len({(row.task, row.business_or_person) for row in rows}) <= 200 + len(
        partition_ids
    )
    assert len({(row.task, row.txn_date.month) for row in rows}) <= 6 * (
        len(partition_ids) + 1
    )


@pytest.mark.parametrize("few_households", [0, 10])
def test_categorize_shuffles_only_merchants_in_batch(
    spark, tmp_path, monkeypatch, few_households
):
    monkeypatch.setattr(keyed, "_FEW_HOUSEHOLDS", few_households)
    data_dir = support.write_input_tables(
        tmp_path,
        merchant_map=[
            support.make_mapping_row(f"shop {n}", "home") for n in range(200)
        ],
        model_replies=[
            support.make_reply_row(n, f"bar {n}", "dining" if n else "?")
            for n in range(200)
        ],
        category_corrections=[
            support.make_correction_row(n, f"stall {n}", "groceries")
            for n in range(200)
        ],
    )
    expected = [
        (None, None, "not_asked"),
        ("bar 0", None, "invalid_answer"),
        ("bar 1", "dining", None),
        ("new", None, "not_asked"),
        ("shop 1", "home", None),
        ("stall 1", "groceries", None),
    ]
    batch_df = support.table(
        spark,
        MERCHANT_MAP,
        [support.make_mapping_row(merchant, None) for merchant, *_ in expected],
    ).drop("category")
    categorized_df = categorize(
        batch_df, Tables(spark, data_dir).category_sources.about(batch_df)
    )
    assert (
        values(categorized_df, "business_or_person", "category", "reason") == expected
    )
    assert count_shuffled_rows(categorized_df) < 100


def test_prefilter_has_no_false_negatives_with_undersized_bitset(spark, monkeypatch):
    monkeypatch.setattr(keyed, "_KEY_SET_WORDS", 2)
    df = spark.range(-500, 500)
    keys_df = df.filter("id % 10 = 0").select(col("id").cast("int"))
    filtered_ids = values(keyed.prefilter_by_keys(df, keys_df, ["id"]), "id")
    assert (
        set(range(-500, 500, 10)) <= set(filtered_ids)
        and len(set(filtered_ids)) == len(filtered_ids) < 1000
    )


def test_number_occurrences_colocates_merchants_in_bounded_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(keyed, "TASK_ROWS", 40)
    rows = [
        support.make_statement_row(n, f"SHOP {n % 50}", f"{n // 100}.00")
        for n in range(400)
    ]
    numbered_df = cards.number_occurrences(
        cards.clean_purchases(support.table(spark, STATEMENT_ROWS, rows))
    )
    assert values(numbered_df, "row_id", "sequence_no") == [
        (n, 1 + n // 50 % 2) for n in range(400)
    ]
    merchant_partitions = set(
        numbered_df.select(
            "business_or_person_original", spark_partition_id()
        ).collect()
    )
    assert len(merchant_partitions) == 50 and numbered_df.rdd.getNumPartitions() == 10


def test_add_row_number_splits_skewed_colocation_key_across_partitions(spark):
    df = spark.range(3000).withColumns(
        {"shop": greatest("id", lit(1999)), "fare": col("id") % 100}
    )
    numbered_df = keyed.add_row_number(
        df, ["shop", "fare"], ["id"], "number", limit=200, together=["shop"]
    )
    assert values(numbered_df, "id", "number") == [
        (n, 1 + n // 100 if n < 2000 else 1) for n in range(3000)
    ]
    assert (
        max(values(numbered_df.groupBy(spark_partition_id()).count(), "count")) <= 1000
    )
