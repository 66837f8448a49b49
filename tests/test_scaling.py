"""Test scalability and skew handling by inspecting query plans and lowering size thresholds."""

import re
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id, when

from spend_ledger.operators import keyed, vocabulary
from spend_ledger.plans import cards, cash, categories, reports
from tests.support import values


def get_final_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 5000)
    return spark.range(-9000, 21_000, numPartitions=8).withColumn("key", key)


def test_add_row_number_uses_one_shuffle_without_skew(lopsided):
    plan = get_final_plan(
        keyed.add_row_number(
            lopsided.where("key > 0"), ["key"], ["id"], "number", limit=1000
        )
    )
    assert plan.count("Exchange") == 1


@pytest.mark.parametrize("id_spacing", [1, 10**12])
def test_add_row_number_splits_hot_key_and_matches_window_result(lopsided, id_spacing):
    df = lopsided.withColumn("id", col("id") * id_spacing)
    result_df = keyed.add_row_number(df, ["key"], ["id"], "number", limit=1000)
    expected_df = df.withColumn(
        "number", row_number().over(Window.partitionBy("key").orderBy("id"))
    )
    assert result_df.dtypes == expected_df.dtypes and values(result_df) == values(
        expected_df
    )
    partition_counts = Counter(
        partition_id
        for key, partition_id in result_df.select("key", spark_partition_id()).collect()
        if key == 0
    )
    assert max(partition_counts.values()) <= partition_counts.total() / 2


def test_skew_join_splits_hot_key_between_two_aggregations(lopsided, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    joined_df = keyed.skew_join(
        lopsided, lopsided.groupBy("key").count(), ["key"], "left"
    )
    assert "skew=true" in get_final_plan(
        joined_df.groupBy("key").agg(F.sum(col("id") * col("count")))
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, configure, how):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    left_df = lopsided.withColumn("key", when(col("id") % 5 != 1, col("key")))
    right_df = spark.range(3000).select(
        (col("id") % 2000).cast("int").alias("key"), col("id").alias("value")
    )
    assert values(
        keyed.salted_join(left_df, right_df, ["key"], how, limit=1000)
    ) == values(left_df.join(right_df, "key", how))


def test_salted_join_distributes_hot_key_without_aqe(spark, lopsided, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    joined_df = keyed.salted_join(
        lopsided, spark.range(5000).toDF("key"), ["key"], limit=200
    )
    assert (
        max(values(joined_df.groupBy(spark_partition_id()).count(), "count"))
        < lopsided.count() / 5
    )


@pytest.mark.parametrize(("few", "kept"), [(10, [2, 3]), (1, [1, 2, 3, 4])])
def test_household_filter_retains_all_batch_households(spark, monkeypatch, few, kept):
    monkeypatch.setattr(keyed, "_FEW_HOUSEHOLDS", few)
    history_df = spark.range(1, 5).toDF("household_id")
    predicate = keyed.household_filter(history_df.where("household_id IN (2, 3)"))
    assert values(history_df.where(predicate), "household_id") == kept


def test_skew_join_matches_int_and_long_keys(spark):
    int_keys_df = spark.range(5).select(col("id").cast("int"))
    assert keyed.skew_join(spark.range(5), int_keys_df, ["id"]).count() == 5
    assert keyed.skew_join(int_keys_df, spark.range(5), ["id"]).count() == 5


def test_oversized_vocabulary_is_rejected(spark):
    categories_df = spark.range(vocabulary.MAX_LISTINGS + 1).selectExpr(
        "string(id) AS category", "'' AS hint_terms"
    )
    with pytest.raises(ValueError, match="more than"):
        vocabulary.Vocabulary.from_table(categories_df)
    assert vocabulary.Vocabulary.from_table(
        categories_df.withColumn("category", lit("home"))
    ).categories == ["home"]


@pytest.mark.parametrize(
    "query",
    [
        cards.read_card_statements,
        cash.validate_cash_entries,
        categories.categorize_purchases,
    ],
)
def test_parsing_and_categorization_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, query
):
    assert not re.search(
        "Python|Pandas|InArrow|Cartesian|NestedLoop",
        get_final_plan(query(spark, sample_dir)),
    )


def test_response_json_is_parsed_once(spark, sample_dir):
    plan = get_final_plan(cash.validate_cash_entries(spark, sample_dir))
    assert (
        plan.count("parseJson(concat(")
        == sum("parseJson" in line for line in plan.splitlines())
        == 1
    )


def test_reports_use_column_pruning_and_predicate_pushdown(spark, sample_dir):
    plan = get_final_plan(reports.spending_overview(spark, sample_dir))
    assert (
        "ReadSchema: struct<household_id:bigint,txn_date:date,debit:decimal(18,2)>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(txn_date), IsNotNull(debit)]" in plan


def test_top_merchants_applies_window_group_limit_before_shuffle(spark, sample_dir):
    assert re.search(
        r"WindowGroupLimit .*, 5, Partial",
        get_final_plan(reports.top_merchants(spark, sample_dir)),
    )
