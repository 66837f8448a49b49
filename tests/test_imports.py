import pytest

from spend_ledger.jobs import maintenance, outputs
from spend_ledger.jobs.imports import (
    CardImport,
    CashImport,
    consolidate,
    open_ledger,
    run_import,
)
from spend_ledger.jobs.ledger import Ledger
from spend_ledger.jobs.merchants import classify_review_queue
from spend_ledger.models.categories import CategoryModel, purchase_tokens
from spend_ledger.plans import imports_sql
from spend_ledger.plans.imports import violation_report
from spend_ledger.schemas import CATEGORY_CORRECTIONS, LEDGER, STATEMENT_FILES
from spend_ledger.sources.store import Store
from spend_ledger.sources.tables import Tables
from tests import support
from tests.support import (
    TEST_DATE,
    STATEMENT_CSV_HEADER,
    read_published_tables,
    make_correction_row,
    entry,
    line,
    make_cash_page_row,
    statement_file,
    table,
    values,
)


@pytest.fixture(scope="module")
def household_dir(tmp_path_factory) -> str:
    """Write input tables with one example of each import scenario. The model replies are synthetic."""
    purchases = [
        line("SHOP #1"),
        line("SHOP #1"),
        line("BISTRO"),
        line("GROCER"),
        line("RIDDLE 9"),
        line("OOPS", "$5"),
    ]
    return support.write_input_tables(
        tmp_path_factory.mktemp("household"),
        statement_files=[
            statement_file(1, *purchases, line("PAYMENT", "", "100")),
            statement_file(2, line("SHOP #1")),
            statement_file(
                3,
                line("LOST"),
                header=STATEMENT_CSV_HEADER.lower(),
                file_name="lower.csv",
            ),
            statement_file(4, line("NOTE"), file_name="notes.txt"),
        ],
        cash_pages=[
            make_cash_page_row(
                1,
                entry("a"),
                entry("b", "Bistro"),
                entry("c", category="gifts"),
                next_cursor="p",
            ),
            make_cash_page_row(2, entry("d"), start_cursor="p"),
            make_cash_page_row(3, http_status=502),
        ],
        transaction_history=[
            support.ledger_row(1, "old"),
            support.ledger_row(2, "broken", category=None),
        ],
        merchant_map=[support.make_mapping_row("shop ", "home")] * 2,
        model_replies=[
            support.make_reply_row(1, "bistro", " Dining"),
            support.make_reply_row(2, "grocer", "car"),
        ],
        category_corrections=[make_correction_row(1, "grocer", "GROCERIES\t")],
    )


@pytest.fixture(scope="module")
def imported(spark, household_dir, tmp_path_factory):
    return consolidate(
        spark, household_dir, str(tmp_path_factory.mktemp("store")), TEST_DATE
    )


def make_card_import(tables: Tables, **overrides) -> CardImport:
    defaults = {
        "files": tables.statement_files,
        "replies": tables.replies,
        "corrections": tables.corrections,
    }
    return CardImport(run_date=TEST_DATE, **defaults | overrides)


def test_ledger_merges_both_sources_with_card_precedence(imported):
    assert values(
        imported.read(),
        "business_or_person_original",
        "sequence_no",
        "card_number",
        "category",
    ) == [
        ("bistro", 1, 1111, "dining"),
        ("grocer", 1, 1111, "groceries"),
        ("old", 1, 1111, "home"),
        ("shop #1", 1, 1111, "home"),
        ("shop #1", 2, 1111, "home"),
        ("stall 7", 1, -1, "dining"),
    ]


@pytest.mark.parametrize(
    ("name", "columns", "expected"),
    [
        (
            outputs.REJECTED_FILES,
            ["file_name", "verdict"],
            [("lower.csv", "bad_header")],
        ),
        (outputs.REJECTED_CARD_ROWS, ["row_no", "reasons.bad_value"], [(6, ["$5"])]),
        (outputs.REJECTED_RESPONSES, ["http_status", "reason"], [(502, "http_error")]),
        (
            outputs.REJECTED_CASH_ENTRIES,
            ["entry_id", "reasons.rule"],
            [("c", ["vocabulary"])],
        ),
        (outputs.REJECTED_LEDGER_ROWS, ["row_id", "reasons.rule"], [(2, ["missing"])]),
        (
            outputs.REVIEW_QUEUE,
            ["business_or_person_original", "reason"],
            [("riddle 9", "not_asked")],
        ),
        (
            outputs.MERCHANT_MAP,
            ["category", "origin"],
            [("dining", "model"), ("groceries", "human"), ("home", "map")],
        ),
        (outputs.CONSUMED_FILES, ["file_id"], [1, 2, 3, 4]),
    ],
)
def test_side_output(imported, name, columns, expected):
    assert values(imported.store.read(name), *columns) == expected


def test_second_run_writes_nothing(spark, household_dir, imported):
    assert (
        consolidate(spark, household_dir, imported.store.root, TEST_DATE).store.version
        == imported.store.version
    )


@pytest.mark.parametrize(
    "stop_at", [outputs.MERCHANT_MAP, outputs.LEDGER, outputs.CONSUMED_FILES]
)
def test_rerun_after_interruption_produces_same_outputs(
    spark, household_dir, imported, tmp_path, monkeypatch, stop_at
):
    original_write = Store._write

    def failing_write(store, write):
        if write.table == stop_at:
            raise InterruptedError
        return original_write(store, write)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Store, "_write", failing_write)
        consolidate(spark, household_dir, str(tmp_path), TEST_DATE)
    assert Store(spark, str(tmp_path)).tables() == []
    assert read_published_tables(
        consolidate(spark, household_dir, str(tmp_path), TEST_DATE).store
    ) == read_published_tables(imported.store)


def test_classifier_is_called_only_for_merchants_without_replies(
    spark, household_dir, tmp_path
):
    ledger = consolidate(
        spark,
        household_dir,
        str(tmp_path),
        TEST_DATE,
        classifier=lambda description: "Home",
    )
    assert values(
        ledger.store.read(outputs.MODEL_REPLIES), "business_or_person", "answer"
    ) == [("riddle ", "Home")]
    assert ("riddle 9", "home") in values(
        ledger.read(), "business_or_person_original", "category"
    )


def test_saved_model_classifies_review_queue_above_confidence_threshold(
    spark, household_dir, tmp_path
):
    ledger = consolidate(spark, household_dir, str(tmp_path), TEST_DATE)
    train_df = table(
        spark,
        LEDGER,
        [support.ledger_row(n, "riddle bar", category="dining") for n in range(30)],
    )
    CategoryModel.fit(train_df, purchase_tokens(), ledger.vocabulary).save(ledger.store)
    for min_confidence, expected_answers in [(1.0, []), (0.95, ["dining"])]:
        classify_review_queue(
            ledger.store, CategoryModel.load(ledger.store.reopen()), min_confidence
        )
        assert (
            values(ledger.store.read(outputs.MODEL_REPLIES), "answer")
            == expected_answers
        )
    merged_df = consolidate(spark, household_dir, str(tmp_path), TEST_DATE).read()
    assert ("riddle 9", "dining") in values(
        merged_df, "business_or_person_original", "category"
    )


def test_inbox_files_are_ingested_once_and_left_in_place(
    spark, household_dir, tmp_path
):
    statement_path = tmp_path / "inbox" / "household_id=1" / "_may.csv"
    statement_path.parent.mkdir(parents=True)
    statement_path.write_bytes(statement_file(1, line("SHOP 77"))["file_bytes"])
    for _ in range(2):
        ledger = consolidate(
            spark,
            household_dir,
            str(tmp_path / "out"),
            TEST_DATE,
            inbox=str(tmp_path / "inbox"),
        )
    assert (ledger.store.version, statement_path.exists()) == (0, True)
    assert "shop 77" in values(ledger.read(), "business_or_person_original")


def test_count_repeats_keeps_identical_cash_entries(spark, household_dir, tmp_path):
    tables = Tables(spark, household_dir)
    ledger = open_ledger(tables, str(tmp_path))
    run_import(ledger, CashImport(tables.cash_pages, count_repeats=True))
    assert values(
        ledger.read().filter("business_or_person = 'stall 7'"), "sequence_no"
    ) == [1, 2]


def test_cash_then_card_import_matches_combined_run(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    ledger = open_ledger(tables, str(tmp_path))
    run_import(ledger, CashImport(tables.cash_pages))
    run_import(ledger, make_card_import(tables))
    support.assert_matches_sql(
        ledger.read(), awkward_dir, imports_sql.CONSOLIDATE_SOURCES
    )


def set_up_tables_and_ledger(spark, base_dir, **rows_by_table) -> tuple[Tables, Ledger]:
    tables = Tables(spark, support.write_input_tables(base_dir / "in", **rows_by_table))
    return tables, open_ledger(tables, str(base_dir / "out"))


def test_count_repeats_keeps_all_same_day_credits(spark, tmp_path):
    credit_entries = [
        entry(entry_id, "Aunt", debit=None, credit=credit)
        for entry_id, credit in zip("abc", (20, 10, 10))
    ]
    tables, ledger = set_up_tables_and_ledger(
        spark, tmp_path, cash_pages=[make_cash_page_row(1, *credit_entries)]
    )
    run_import(ledger, CashImport(tables.cash_pages, count_repeats=True))
    assert values(ledger.read(), "sequence_no", "credit") == [(1, 20), (2, 10), (3, 10)]


def test_empty_cash_import_still_deduplicates_and_validates_stored_ledger(
    spark, tmp_path
):
    stored_rows = [
        support.ledger_row(1),
        support.ledger_row(2),
        support.ledger_row(3, category="car"),
    ]
    tables, ledger = set_up_tables_and_ledger(
        spark, tmp_path, transaction_history=stored_rows
    )
    for _ in range(2):
        run_import(ledger, CashImport(tables.cash_pages))
    assert (ledger.store.version, ledger.stored().count()) == (0, 1)
    assert values(ledger.store.read(outputs.REJECTED_LEDGER_ROWS), "row_id") == [3]


def test_violation_report_counts_match_quarantine_tables(spark, awkward_dir, tmp_path):
    read = consolidate(spark, awkward_dir, str(tmp_path), TEST_DATE).store.read
    expected = []
    for table_name, reasons_df in [
        (
            "statement_files",
            read(outputs.REJECTED_FILES).selectExpr(
                "'file_bytes' AS column_name", "verdict AS rule"
            ),
        ),
        (
            "statement_files",
            read(outputs.REJECTED_CARD_ROWS).selectExpr("inline(reasons)"),
        ),
        (
            "cash_pages",
            read(outputs.REJECTED_RESPONSES).selectExpr(
                "'response_body' AS column_name", "reason AS rule"
            ),
        ),
        (
            "cash_pages",
            read(outputs.REJECTED_CASH_ENTRIES).selectExpr("inline(reasons)"),
        ),
        (
            "transaction_history",
            read(outputs.REJECTED_LEDGER_ROWS).selectExpr("inline(reasons)"),
        ),
    ]:
        assert not reasons_df.isEmpty()
        expected += [
            (table_name, *row)
            for row in values(reasons_df.groupBy("column_name", "rule").count())
        ]
    assert values(violation_report(spark, awkward_dir)) == sorted(expected)


def test_recategorized_purchase_keeps_category_after_reimport(spark, tmp_path):
    tables, ledger = set_up_tables_and_ledger(
        spark, tmp_path, merchant_map=[support.make_mapping_row("shop", "home")]
    )
    first_df, second_df = (
        table(spark, STATEMENT_FILES, [statement_file(n, line("SHOP"))]) for n in (1, 2)
    )
    run_import(ledger, make_card_import(tables, files=first_df))
    maintenance.recategorize(
        ledger,
        table(spark, CATEGORY_CORRECTIONS, [make_correction_row(1, "shop", "Dining")]),
    )
    run_import(ledger, make_card_import(tables, files=second_df))
    assert values(ledger.read(), "category") == ["dining"]


def test_reprocessing_quarantine_preserves_precedence_and_refreshes_reasons(
    spark, tmp_path
):
    merchant_categories = [
        ("a", "gifts"),
        ("a", "home"),
        ("b", "home"),
        ("b", "gifts"),
        ("c", "home"),
    ]
    stored_rows = [
        support.ledger_row(n, name, category=category)
        for n, (name, category) in enumerate(merchant_categories)
    ]
    entries = [
        entry("x", "C", category="Gifts"),
        entry("y", category="gifts", day="soon"),
    ]
    tables, original_ledger = set_up_tables_and_ledger(
        spark,
        tmp_path,
        transaction_history=stored_rows,
        cash_pages=[make_cash_page_row(1, *entries)],
    )
    run_import(original_ledger, CashImport(tables.cash_pages))
    ledger = Ledger(original_ledger.store, tables.vocabulary.changed(adding=["gifts"]))
    for expected_count in (3, 0):
        assert maintenance.reprocess_quarantine(ledger).count() == expected_count
        merged_rows = values(ledger.read(), "business_or_person", "category")
        assert merged_rows == [("a", "gifts"), ("b", "home"), ("c", "gifts")]
        assert ledger.store.read(outputs.REJECTED_LEDGER_ROWS).isEmpty()
        assert values(
            ledger.store.read(outputs.REJECTED_CASH_ENTRIES), "reasons.column_name"
        ) == [["txn_date"]]


def test_merge_after_retiring_category_preserves_all_transactions(spark, tmp_path):
    stored_rows = [
        support.ledger_row(1, category="dining"),
        support.ledger_row(2, "other"),
    ]
    mappings = [
        support.make_mapping_row("shop", "dining"),
        support.make_mapping_row("shop", "home"),
    ]
    tables, original_ledger = set_up_tables_and_ledger(
        spark, tmp_path, transaction_history=stored_rows, merchant_map=mappings
    )
    categories_df = tables.categories.selectExpr("*", "'kept' AS note")
    assert [
        maintenance.retire_categories(
            original_ledger, categories_df, {"dining": "home"}
        ).count()
        for _ in range(2)
    ] == [1, 0]
    ledger = open_ledger(tables, original_ledger.store.root)
    run_import(ledger, CashImport(tables.cash_pages))
    expected_categories = [
        (name, "kept") for name in ("car/bike/metro", "groceries", "home")
    ]
    assert (
        values(ledger.store.read(outputs.CATEGORIES), "category", "note")
        == expected_categories
    )
    assert "dining" not in ledger.vocabulary.categories
    assert values(ledger.read(), "category") == ["home", "home"]
    assert values(ledger.store.read(outputs.MERCHANT_MAP)) == [(1, "shop", "home")]
    with pytest.raises(ValueError, match="dining"):
        maintenance.retire_categories(ledger, categories_df, {"groceries": "dining"})
