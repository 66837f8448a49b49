"""Test reports and audits against hand-calculated results. All names, amounts and model replies are synthetic."""

from datetime import date
from decimal import Decimal

import pytest

from spend_ledger.plans import cards, cash, categories, merchants, reports, streams
from tests.support import (
    TEST_DATE,
    make_timestamp,
    make_correction_row,
    entry,
    ledger_row,
    make_mapping_row,
    make_cash_page_row,
    make_reply_row,
    make_statement_row,
    values,
    write_input_tables,
)

MAY = date(2024, 5, 1)
JUNE = date(2024, 6, 1)
NEW_YEARS_EVE = date(2023, 12, 31)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given input tables and collects its sorted rows."""
    return lambda query, **tables: values(
        query(spark, write_input_tables(tmp_path, **tables))
    )


@pytest.mark.parametrize(
    "query", [reports.statements_to_monthly_spend, streams.stream_monthly_spend]
)
def test_monthly_spend_keeps_repeat_purchases_and_deduplicates_across_files(run, query):
    rows = [
        make_statement_row(1, "FARE #1", "2.50"),
        make_statement_row(2, "Fare #1", "2.5"),
        make_statement_row(3, "FARE #1", "2.50", file_id=2),
        make_statement_row(4, "FARE #1", "2.50", card_no="2222"),
        make_statement_row(5, "FARE #2", "-1", transaction_date="2024-05-31"),
        make_statement_row(6, "FARE #2", "0", transaction_date="2024-06-01"),
        make_statement_row(7, "FARE #3", None, credit="9"),
        make_statement_row(8, "FARE #4", "$9"),
        make_statement_row(9, "FARE", "9"),
        make_statement_row(10, "FARE #1", "9", household_id=2),
    ]
    mappings = [
        make_mapping_row("fare ", category)
        for category in ("home", "car/bike/metro", "car/bike/metro", "bus")
    ]
    assert run(query, statement_rows=rows, merchant_map=mappings) == [
        (1, MAY, "car/bike/metro", 3, 4),
        (1, JUNE, "car/bike/metro", 1, 0),
    ]


def test_spending_overview(run):
    rows = [
        ledger_row(1, amount="7", txn_date=NEW_YEARS_EVE),
        ledger_row(2, txn_date=date(2024, 1, 1), card_number=-1),
        ledger_row(3, category=None, credit=Decimal(99)),
        ledger_row(4, amount="-2"),
        ledger_row(5, amount=None, household_id=2),
        ledger_row(6, txn_date=None),
    ]
    assert run(reports.spending_overview, transaction_history=rows) == [
        (1, "all", None, None, 4, 15),
        (1, "month", 2023, 12, 1, 7),
        (1, "month", 2024, 1, 1, 5),
        (1, "month", 2024, 5, 2, 3),
        (1, "year", 2023, None, 1, 7),
        (1, "year", 2024, None, 3, 8),
    ]


def test_monthly_spend_by_category(run):
    rows = [
        ledger_row(1),
        ledger_row(2),
        ledger_row(3, category=None),
        ledger_row(4, category="Home"),
    ]
    rows += [
        ledger_row(5, txn_date=JUNE),
        ledger_row(6, amount="-5", txn_date=JUNE, category="dining"),
    ]
    rows += [ledger_row(7, amount=None), ledger_row(8, txn_date=None)]
    assert run(reports.monthly_spend_by_category, transaction_history=rows) == [
        (1, MAY, None, 1, 5, 0.25),
        (1, MAY, "Home", 1, 5, 0.25),
        (1, MAY, "home", 2, 10, 0.5),
        (1, JUNE, "dining", 1, -5, None),
        (1, JUNE, "home", 1, 5, None),
    ]


def test_spend_by_account(run):
    rows = [
        ledger_row(1, amount="15"),
        ledger_row(2, amount=None),
        ledger_row(3, card_number=-1),
    ]
    rows += [
        ledger_row(4, amount=None, credit=Decimal(8), txn_date=NEW_YEARS_EVE),
        ledger_row(5, card_number=None),
    ]
    assert run(reports.spend_by_account, transaction_history=rows) == [
        (1, 2023, 1111, "card", 1, 0, 8, None),
        (1, 2024, -1, "cash", 1, 5, 0, 0.25),
        (1, 2024, 1111, "card", 2, 15, 0, 0.75),
    ]


def test_top_merchants_breaks_ties_by_code_point(run):
    rows = [
        ledger_row(n, name)
        for n, name in enumerate(["é", "z", "a ", "a", "B", "c", None])
    ]
    rows += [
        ledger_row(7, "z", "0.01", txn_date=JUNE),
        ledger_row(8, "a", None, txn_date=JUNE),
    ]
    assert [
        row[2:] for row in run(reports.top_merchants, transaction_history=rows)
    ] == [
        (1, "z", Decimal("5.01"), 2, JUNE),
        (2, "B", 5, 1, TEST_DATE),
        (3, "a", 5, 1, TEST_DATE),
        (4, "a ", 5, 1, TEST_DATE),
        (5, "c", 5, 1, TEST_DATE),
    ]


def test_issuer_category_crosswalk(run):
    rows = [
        ledger_row(1),
        ledger_row(2, household_id=2),
        ledger_row(3, category="car"),
        ledger_row(4, category="car"),
    ]
    rows += [
        ledger_row(5, card_number=-1),
        ledger_row(6, card_number=None),
        ledger_row(7, amount=None),
    ]
    assert run(
        reports.issuer_category_crosswalk,
        transaction_history=[*rows, ledger_row(8, category=None)],
    ) == [
        ("retail", "car", 2, 1, 10, 0.5, True),
        ("retail", "home", 2, 2, 10, 0.5, False),
    ]


def test_frequent_merchants(run):
    names = (
        ["big"] * 900
        + ["often "] * 5
        + ["often", None]
        + [f"rare {n}" for n in range(1094)]
    )
    rows = [
        *(ledger_row(n, name) for n, name in enumerate(names)),
        ledger_row(9999, "big", None),
    ]
    assert run(reports.approx_frequent_merchants, transaction_history=rows) == [
        ("big", 900, 2000),
        ("often ", 5, 2000),
    ]


def test_lookup_merchant_category(run):
    rows = [
        make_statement_row(n, description)
        for n, description in enumerate(["SHOP 1", "SHOP", "77", "KIOSK"])
    ]
    mappings = [
        make_mapping_row("shop ", "home"),
        make_mapping_row("shop ", "dining"),
        make_mapping_row("shop ", "car"),
        make_mapping_row("", "home"),
    ]
    mappings += [
        make_mapping_row(None, "dining"),
        make_mapping_row("kiosk", "home", household_id=2),
        make_mapping_row("kiosk", "Home"),
    ]
    assert run(
        categories.lookup_merchant_category, statement_rows=rows, merchant_map=mappings
    ) == [
        (0, 1, "shop ", "retail", 5, "dining", "café, bistro"),
        (1, 1, "shop", "retail", 5, None, None),
        (2, 1, "", "retail", 5, "home", None),
        (3, 1, "kiosk", "retail", 5, None, None),
    ]


def test_reconcile_statements(run):
    rows = [
        make_statement_row(1),
        make_statement_row(2),
        make_statement_row(3, debit=None),
        make_statement_row(4, None, None),
    ]
    rows += [make_statement_row(5, debit="7", file_id=2)]
    history_rows = [ledger_row(1, category=None), ledger_row(2)]
    assert run(
        cards.reconcile_statements,
        statement_rows=rows,
        transaction_history=history_rows,
    ) == [
        (1, 1, 4, 1, 1, 1, 1, 5, 5),
        (1, 2, 1, 0, 0, 0, 1, 0, 7),
    ]


def test_category_usage(run):
    category_rows = [{"category": name} for name in ("home", "home", "dining", None)]
    mappings = [
        make_mapping_row("a", "home"),
        make_mapping_row("a", "home"),
        make_mapping_row(None, "home ", 2),
        make_mapping_row("b", None),
    ]
    history_rows = [
        ledger_row(1, txn_date=None),
        ledger_row(2, household_id=2),
        ledger_row(3, category=None),
    ]
    assert run(
        categories.category_usage,
        spend_categories=category_rows,
        merchant_map=mappings,
        transaction_history=history_rows,
    ) == [
        ("dining", True, 0, 0, 0),
        ("home", True, 2, 2, 2),
        ("home ", False, 1, 0, 1),
    ]


def test_merchant_map_conflicts(run):
    categories_by_merchant = {
        "shop": ["home", "car", "home", None],
        "odd": "xX",
        "calm": ["home", "home", None],
        None: "ab",
    }
    mappings = [
        make_mapping_row(name, category)
        for name, merchant_categories in categories_by_merchant.items()
        for category in merchant_categories
    ]
    rows = [ledger_row(1), ledger_row(2, category=None), ledger_row(3, household_id=2)]
    assert run(
        merchants.merchant_map_conflicts,
        merchant_map=mappings,
        transaction_history=rows,
    ) == [
        (1, "odd", "X|x", None, 2, 0),
        (1, "shop", "car|home", "home", 4, 2),
    ]


def test_merchant_category_consensus(run):
    votes = [
        (1, "home"),
        (1, "home"),
        (2, "home"),
        (3, "home"),
        (3, "dining"),
        (4, "dining"),
        (5, "car"),
    ]
    mappings = [
        make_mapping_row("shop", category, household_id)
        for household_id, category in votes
    ]
    mappings += [
        make_mapping_row(name, "home", n)
        for name, household_count in [("two", 2), ("three", 3), (None, 3)]
        for n in range(household_count)
    ]
    assert run(merchants.merchant_category_consensus, merchant_map=mappings) == [
        ("shop", "dining", 2, 4, 0.5),
        ("three", "home", 3, 3, 1.0),
    ]


def test_cash_entry_changes_skips_incomplete_fetch(run):
    pages = [
        make_cash_page_row(1, entry("same"), entry("edit"), entry("gone"), entry(None)),
        make_cash_page_row(2, entry("stray"), fetch_id=2, next_cursor="never answered"),
        make_cash_page_row(
            3,
            entry("same", debit=5.001),
            entry("same", debit=6),
            entry("edit", "stall 7"),
            entry("new"),
            fetch_id=3,
        ),
    ]
    assert run(cash.cash_entry_changes, cash_pages=pages) == [
        (1, 3, "edit", 1, "edited"),
        (1, 3, "gone", 1, "deleted"),
        (1, 3, "new", 1, "added"),
    ]


def test_cash_card_duplicates_distinguishes_double_counting_from_replacement(run):
    current_entries = [
        entry("a", "SHOP #1"),
        entry("b", "Shop"),
        entry("c", "Shop", debit=6),
        entry("d", "Stall"),
    ]
    pages = [
        make_cash_page_row(1, entry("deleted", "Shop")),
        *(
            make_cash_page_row(
                n, *current_entries, fetch_id=2, fetched_at=make_timestamp(1)
            )
            for n in (2, 3)
        ),
    ]
    history_rows = [
        ledger_row(7, "shop #1"),
        ledger_row(8, "shop", sequence_no=2),
        ledger_row(9, "stall", card_number=-1),
    ]
    assert run(
        cash.cash_card_duplicates, cash_pages=pages, transaction_history=history_rows
    ) == [
        (1, TEST_DATE, 5, "shop", "b", 2, 7, "doubles"),
        (1, TEST_DATE, 5, "shop #1", "a", 2, 7, "replaces"),
    ]


def test_categorization_coverage(run):
    rows = [
        make_statement_row(n, description, file_id=n)
        for n, description in enumerate("AABC")
    ]
    rows += [
        make_statement_row(4 + n, "D", transaction_date="2024-06-01", household_id=n)
        for n in (1, 2)
    ]
    assert run(
        categories.categorization_coverage,
        statement_rows=rows,
        merchant_map=[make_mapping_row("a", "home")],
        model_replies=[
            make_reply_row(1, "a", "dining"),
            make_reply_row(2, "b", " Dining"),
            make_reply_row(3, "c", "din"),
        ],
        category_corrections=[
            make_correction_row(1, "b", "home"),
            make_correction_row(2, "c", "HOME"),
            make_correction_row(3, "d", "hom"),
        ],
    ) == [
        (MAY, "human", 1, 1, 5, 0.25),
        (MAY, "map", 2, 1, 10, 0.5),
        (MAY, "model", 1, 1, 5, 0.25),
        (JUNE, "none", 2, 2, 10, 1.0),
    ]


def test_model_answer_agreement(run):
    corrections = [
        make_correction_row(n, name, "Home") for n, name in enumerate("abc")
    ] * 2 + [make_correction_row(9, "a", "dining")]
    replies = [
        make_reply_row(1, "a", "home", error_text="cut off"),
        make_reply_row(2, "a", "dining"),
        make_reply_row(3, "a", "home"),
    ]
    replies += [make_reply_row(4, "b", "no category"), make_reply_row(5, "d", "home")]
    assert run(
        categories.model_answer_agreement,
        category_corrections=corrections,
        model_replies=replies,
    ) == [
        ("home", None, 1, 0.5),
        ("home", "dining", 1, 0.5),
    ]


def test_stream_violation_report_groups_by_utc_arrival_date(run):
    rows = [
        make_statement_row(5, debit="x"),
        make_statement_row(3, None, "y", arrived_at=make_timestamp(23.99)),
        make_statement_row(1),
    ]
    rows += [
        make_statement_row(2, debit="z", arrived_at=make_timestamp(-0.01)),
        make_statement_row(4, arrived_at=make_timestamp(24)),
    ]
    assert run(streams.stream_violation_report, statement_rows=rows) == [
        (date(2024, 5, 31), "debit", "type", 1, 2, 1),
        (JUNE, "debit", "type", 2, 3, 3),
        (JUNE, "description", "missing", 1, 3, 3),
    ]
