"""Evaluate the models on held-out data and check for data leakage."""

from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col

from spend_ledger.models import categories, habits
from spend_ledger.plans import models
from spend_ledger.plans.categories_sql import CATEGORY_CTES, LABEL_CTES
from spend_ledger.plans.merchants_sql import MERCHANT_CATEGORY_CONSENSUS
from spend_ledger.schemas import MERCHANT_KEY, MERCHANT_MAP, TRANSACTION_HISTORY
from spend_ledger.sources.tables import Tables
from tests.support import (
    VOCABULARY,
    run_duckdb_query,
    ledger_row,
    make_mapping_row,
    table,
    values,
    write_input_tables,
)

ALL_MODELS = [
    models.train_category_classifier,
    models.suggest_unknown_categories,
    models.flag_suspect_mappings,
    models.forecast_category_spend,
    models.segment_households,
]


@pytest.fixture(params=["sf0.01", "sf0.1"])
def folder(request, data_root) -> str:
    return str(data_root / request.param)


def test_classifier_accuracy_on_held_out_merchants(spark, folder):
    predictions_pdf = models.train_category_classifier(spark, folder).toPandas()
    test_rows_sql = f"""
        WITH {LABEL_CTES}, labelled AS (
            FROM transaction_history
            WHERE business_or_person IS NOT NULL AND card_number <> -1 AND category IN (FROM vocabulary))
        SELECT row_id FROM labelled WHERE txn_date IS NOT NULL
        QUALIFY min(txn_date) OVER (PARTITION BY household_id, business_or_person) >= DATE '2024-01-01'"""
    assert sorted(predictions_pdf.row_id) == sorted(
        row_id for (row_id,) in run_duckdb_query(folder, test_rows_sql).fetchall()
    )
    assert predictions_pdf.confidence.between(0, 1).all()
    assert (
        predictions_pdf.predicted_category == predictions_pdf.category
    ).mean() >= 0.85


def test_held_out_labels_do_not_leak_into_classifier(spark, tmp_path):
    train_rows = [
        ledger_row(1, "corner bistro", category="dining", txn_date=date(2023, 12, 31))
    ]
    test_rows = [
        ledger_row(n, "bistro", None, category_original=None, txn_date=date(2024, 1, 1))
        for n in range(2, 30)
    ]
    predictions_df = models.train_category_classifier(
        spark, write_input_tables(tmp_path, transaction_history=train_rows + test_rows)
    )
    assert (
        values(predictions_df, "category", "predicted_category")
        == [("home", "dining")] * 28
    )


def test_top_suggestion_accuracy_against_human_labels(spark, folder):
    suggestions_pdf = (
        models.suggest_unknown_categories(spark, folder)
        .toPandas()
        .sort_values([*MERCHANT_KEY, "choice_no"])
    )
    top_choice_pdf = suggestions_pdf[suggestions_pdf.choice_no == 1]
    requests_sql = f"""
        WITH {CATEGORY_CTES}
        SELECT household_id, business_or_person, human_category FROM requests NATURAL LEFT JOIN by_human"""
    assert set(
        top_choice_pdf[[*MERCHANT_KEY, "human_category"]].itertuples(index=False)
    ) == set(run_duckdb_query(folder, requests_sql).fetchall())
    assert list(suggestions_pdf.choice_no) == [1, 2, 3] * len(top_choice_pdf)
    assert not suggestions_pdf.duplicated([*MERCHANT_KEY, "suggested_category"]).any()
    assert (
        suggestions_pdf.score.between(0, 1).all()
        and (np.diff(suggestions_pdf.score.to_numpy().reshape(-1, 3)) <= 0).all()
    )
    labelled_pdf = top_choice_pdf.dropna(subset="human_category")
    assert (
        labelled_pdf.suggested_category == labelled_pdf.human_category
    ).mean() >= 0.75


def test_unseen_and_empty_names_fall_back_to_most_frequent_categories(spark):
    mappings_df = table(
        spark,
        MERCHANT_MAP,
        [
            make_mapping_row("a", "home"),
            make_mapping_row("b", "home"),
            make_mapping_row("", "dining"),
        ],
    )
    unknown_df = table(
        spark,
        MERCHANT_MAP,
        [make_mapping_row("", None), make_mapping_row("never seen", None)],
    )
    suggestions_df = categories.suggest_categories(
        mappings_df, unknown_df, VOCABULARY, choices=2
    )
    assert (
        values(suggestions_df, "choice_no", "suggested_category")
        == [(1, "home")] * 2 + [(2, "dining")] * 2
    )


def test_suspicion_auc_for_mappings_that_differ_from_consensus(spark, folder):
    flagged_pdf = models.flag_suspect_mappings(spark, folder).toPandas()
    expected_mappings = run_duckdb_query(
        folder, f"WITH {LABEL_CTES} FROM mapped"
    ).fetchall()
    assert sorted(
        flagged_pdf[[*MERCHANT_KEY, "category"]].itertuples(index=False)
    ) == sorted(expected_mappings)
    assert (
        flagged_pdf.suspicion.between(0, 1).all()
        and flagged_pdf.likely_category.notna().all()
    )
    consensus = {
        row[0]: row[1]
        for row in run_duckdb_query(folder, MERCHANT_CATEGORY_CONSENSUS).fetchall()
    }
    labelled_pdf = flagged_pdf[flagged_pdf.business_or_person.isin(consensus)]
    is_mismatch = labelled_pdf.category != labelled_pdf.business_or_person.map(
        consensus
    )
    mann_whitney_u = (
        labelled_pdf.suspicion.rank()[is_mismatch].sum()
        - is_mismatch.sum() * (is_mismatch.sum() + 1) / 2
    )
    assert mann_whitney_u / (is_mismatch.sum() * (~is_mismatch).sum()) >= 0.95


def test_single_household_mapping_is_scored_without_its_own_label(spark):
    bakery_rows = [
        make_mapping_row(f"{name} bakery", "dining") for name in ("old", "new", "best")
    ]
    hardware_rows = [
        make_mapping_row(f"{name} hardware", "home") for name in ("old", "new", "best")
    ]
    mappings_df = table(
        spark,
        MERCHANT_MAP,
        [*bakery_rows, *hardware_rows, make_mapping_row("rare little bakery", "home")],
    )
    *_, most_suspect = values(
        categories.suspicion(mappings_df, VOCABULARY),
        "suspicion",
        *MERCHANT_KEY,
        "likely_category",
    )
    assert most_suspect[0] > 0.5 and most_suspect[1:] == (
        1,
        "rare little bakery",
        "dining",
    )


def test_forecast_outperforms_previous_quarter_and_zero_baselines(spark, folder):
    forecast_df = models.forecast_category_spend(spark, folder)
    actuals_sql = f"""
        WITH {LABEL_CTES}
        SELECT household_id, category,
            coalesce(sum(debit) FILTER (txn_date BETWEEN '2023-10-01' AND '2023-12-31'), 0),
            coalesce(sum(debit) FILTER (txn_date BETWEEN '2024-01-01' AND '2024-03-31'), 0)
        FROM transaction_history WHERE debit IS NOT NULL AND category IN (FROM vocabulary)
        GROUP BY ALL HAVING bool_or(year(txn_date) = 2023)"""
    assert values(forecast_df.drop("forecast_spend")) == sorted(
        run_duckdb_query(folder, actuals_sql).fetchall()
    )
    amounts = values(forecast_df, "previous_spend", "actual_spend", "forecast_spend")
    previous, actual, predicted = np.array(amounts, float).T
    assert (predicted >= 0).all()
    assert np.abs(predicted - actual).sum() <= 0.9 * min(
        np.abs(previous - actual).sum(), np.abs(actual).sum()
    )


def test_target_quarter_does_not_leak_into_forecast(spark, awkward_dir):
    history_df = Tables(spark, awkward_dir).history
    quarter_start = date(2024, 1, 1)
    full_history_forecast, truncated_history_forecast = (
        values(
            habits.forecast_quarter(df, VOCABULARY, quarter_start).drop("actual_spend")
        )
        for df in (history_df, history_df.where(col("txn_date") < quarter_start))
    )
    assert full_history_forecast and full_history_forecast == truncated_history_forecast


def test_segments_have_low_inertia_and_assign_households_to_nearest_centroid(
    spark, folder
):
    segments_pdf = (
        models.segment_households(spark, folder)
        .toPandas()
        .set_index("household_id")
        .sort_index()
    )
    tables = Tables(spark, folder)
    purchases_df = tables.history.where(
        (col("debit") > 0) & col("category").isin(tables.vocabulary.categories)
    )
    counts = (
        purchases_df.select("household_id", "category")
        .toPandas()
        .value_counts()
        .unstack(fill_value=0)
        .sort_index()
    )
    counts = counts[counts.sum(axis=1) >= 20]
    assert segments_pdf.purchases.to_dict() == counts.sum(axis=1).to_dict()
    profiles = counts.div(counts.sum(axis=1), axis=0)
    centroids = profiles.groupby(segments_pdf.segment_no).mean()
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    squared_distances = (
        (profiles.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == segments_pdf.segment_no).mean() >= 0.95
    total_sum_of_squares = ((profiles - profiles.mean()) ** 2).to_numpy().sum()
    assert (
        squared_distances[
            np.arange(len(squared_distances)), segments_pdf.segment_no
        ].sum()
        <= 0.7 * total_sum_of_squares
    )


@pytest.mark.parametrize("households", [1, 3])
def test_segmentation_handles_fewer_distinct_profiles_than_segments(spark, households):
    history_df = table(
        spark,
        TRANSACTION_HISTORY,
        [ledger_row(n, household_id=n % households) for n in range(60)],
    )
    assert (
        values(
            habits.segment(habits.build_purchase_profiles(history_df, VOCABULARY)),
            "segment_no",
        )
        == [0] * households
    )


@pytest.mark.parametrize("model", ALL_MODELS)
def test_models_handle_edge_case_and_empty_tables(spark, awkward_dir, empty_dir, model):
    result_pdf = model(spark, awkward_dir).drop("human_category").toPandas()
    assert len(result_pdf) and result_pdf.notna().all(axis=None)
    assert model(spark, empty_dir).isEmpty()
