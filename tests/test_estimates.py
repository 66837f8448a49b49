"""Tests that compare approximate aggregations with exact results."""

from bisect import bisect_left, bisect_right

import pytest

from spend_ledger.plans import reports
from tests.support import run_duckdb_query


@pytest.fixture(params=["large", "awkward", "empty"])
def folder(request, data_root, awkward_dir, empty_dir) -> str:
    return {
        "large": str(data_root / "sf0.1"),
        "awkward": awkward_dir,
        "empty": empty_dir,
    }[request.param]


def test_approx_distinct_counts_are_within_three_percent(spark, folder):
    sql = """
        SELECT category, year(txn_date), count(*), count(DISTINCT business_or_person), count(DISTINCT household_id)
        FROM transaction_history WHERE txn_date IS NOT NULL AND category IS NOT NULL AND business_or_person IS NOT NULL
        GROUP BY category, ROLLUP (year(txn_date))"""
    exact = {row[:2]: row[2:] for row in run_duckdb_query(folder, sql).fetchall()}
    estimates = reports.approx_merchant_reach(spark, folder).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        transaction_count, *distinct_counts = exact[row.category, row.spend_year]
        assert (row.transactions, row.period_kind) == (
            transaction_count,
            "year" if row.spend_year else "all",
        )
        assert [row.merchants_estimate, row.households_estimate] == pytest.approx(
            distinct_counts, rel=0.03
        )


def test_approx_quantiles_are_within_rank_error_bound(spark, folder):
    sql = """
        SELECT category, year(txn_date), list(debit ORDER BY debit) FROM transaction_history
        WHERE txn_date IS NOT NULL AND category IS NOT NULL AND debit > 0 GROUP BY ALL"""
    exact = {row[:2]: row[2] for row in run_duckdb_query(folder, sql).fetchall()}
    estimates = reports.approx_amount_quantiles(spark, folder).collect()
    assert len(estimates) == len(exact)
    for row in estimates:
        debits = exact[row.category, row.spend_year]
        assert (row.purchases, row.max_debit) == (len(debits), debits[-1])
        assert debits[0] <= row.p50 <= row.p90 <= row.p99 <= debits[-1]
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert bisect_left(debits, estimate) <= (quantile + 0.001) * len(debits) + 1
            assert (
                bisect_right(debits, estimate) >= (quantile - 0.001) * len(debits) - 1
            )
