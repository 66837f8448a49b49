from datetime import date
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spend_ledger.jobs import ledger as ledger_jobs
from spend_ledger.jobs import maintenance, outputs
from spend_ledger.jobs.imports import open_ledger
from spend_ledger.jobs.ledger import (
    Ledger,
    ScheduledMerge,
    create_ledger,
    merge_batches,
    rebuild_from_backups,
)
from spend_ledger.operators.ledger import deduplicate_by_precedence, rank_batch_rows
from spend_ledger.operators.validation import ValidationError
from spend_ledger.schemas import (
    FULL_LEDGER_KEY,
    IMPORT_BATCHES,
    LEDGER_KEY,
    TRANSACTION_HISTORY,
)
from spend_ledger.sources.store import MissingTableError, Store
from spend_ledger.sources.tables import Tables
from tests.support import (
    VOCABULARY,
    make_timestamp,
    make_batch_row,
    ledger_row,
    table,
    values,
)


@pytest.fixture
def ledger_of(spark, tmp_path):
    def build_ledger(*rows, key=LEDGER_KEY):
        seeds = {outputs.LEDGER: lambda: table(spark, TRANSACTION_HISTORY, rows)}
        return Ledger(Store(spark, str(tmp_path / "store"), seeds), VOCABULARY, key)

    return build_ledger


def batches(spark, *rows):
    return table(spark, IMPORT_BATCHES, rows)


def test_merge_raises_until_ledger_is_created(spark, store):
    ledger = Ledger(store, VOCABULARY)
    with pytest.raises(MissingTableError):
        merge_batches(ledger, batches(spark, make_batch_row(1)))
    create_ledger(store)
    merge_batches(ledger, batches(spark, make_batch_row(1)))
    create_ledger(store)
    assert ledger.read().count() == 1


def test_merge_is_idempotent(spark, ledger_of):
    duplicate_rows = [ledger_row(2, "gift", None), ledger_row(3, "gift", None)]
    ledger = ledger_of(ledger_row(1), *duplicate_rows, ledger_row(4, txn_date=None))
    incoming_df = batches(
        spark,
        make_batch_row(1, category="dining"),
        make_batch_row(2, "new"),
        make_batch_row(3, "bad", category="car"),
    )
    for _ in range(2):
        merge_batches(ledger, incoming_df)
        merged_rows = values(ledger.read(), "business_or_person", "category")
        assert merged_rows == [("gift", "home"), ("new", "home"), ("shop", "dining")]
        for quarantine_table, expected in [
            (outputs.REJECTED_LEDGER_ROWS, (4, ["txn_date"], ["missing"])),
            (outputs.REJECTED_BATCH_ROWS, (3, ["category"], ["vocabulary"])),
        ]:
            assert values(
                ledger.store.read(quarantine_table),
                "row_id",
                "reasons.column_name",
                "reasons.rule",
            ) == [expected]


@pytest.mark.parametrize(("key", "rows"), [(LEDGER_KEY, 2), (FULL_LEDGER_KEY, 4)])
def test_full_key_distinguishes_card_numbers_and_credits(spark, ledger_of, key, rows):
    ledger = ledger_of(
        ledger_row(1), ledger_row(2, "aunt", None, credit=Decimal(10)), key=key
    )
    incoming_df = batches(
        spark,
        make_batch_row(1, card_number=2222),
        make_batch_row(2, "aunt", None, credit=Decimal(20)),
    )
    merge_batches(ledger, incoming_df)
    assert ledger.read().count() == rows


def test_invalid_merge_result_is_not_published(spark, ledger_of):
    ledger = ledger_of(ledger_row(1))
    with pytest.raises(ValidationError):
        ledger.store.commit(
            ledger.merge(
                rank_batch_rows(batches(spark, make_batch_row(1, category="car")))
            )
        )
    assert ledger.store.reopen().version == -1


_ROWS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from("ab"), st.sampled_from([None, "0", "5"]), st.integers(0, 2)
    ),
    min_size=6,
)


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(_ROWS_STRATEGY, st.integers(0, 6))
def test_deduplication_is_independent_of_batching(spark, records, split_index):
    rows = [
        make_batch_row(row_id, name, amount, imported_at=make_timestamp(hour))
        for row_id, (name, amount, hour) in enumerate(records)
    ]
    first_df, second_df = (
        rank_batch_rows(batches(spark, *chunk))
        for chunk in (rows[:split_index], rows[split_index:])
    )
    deduplicated_df = deduplicate_by_precedence(
        deduplicate_by_precedence(second_df)
        .unionByName(first_df)
        .unionByName(first_df)
        .repartition(3)
    )
    best_by_key = {}
    for row_id, (name, amount, hour) in enumerate(records):
        best_by_key[name, amount] = min(
            best_by_key.get((name, amount), (1, 0)), (-hour, row_id)
        )
    assert values(deduplicated_df, "precedence.position") == sorted(
        row_id for _, row_id in best_by_key.values()
    )


def test_upsert_ignores_late_arriving_updates_and_keeps_row_ids_unique(
    spark, ledger_of
):
    ledger = ledger_of(
        ledger_row(1), ledger_row(2, "untouched", txn_date=date(2020, 1, 1))
    )
    for step, (hour, category) in enumerate(
        [(1, "groceries"), (5, "dining"), (2, "home"), (3, "home"), (4, "home")]
    ):
        new_row = make_batch_row(2, "new", txn_date=date(2023, step + 1, 1))
        incoming_df = batches(
            spark,
            make_batch_row(1, category=category, imported_at=make_timestamp(hour)),
            new_row,
        )
        ledger.store.commit(ledger.upsert(rank_batch_rows(incoming_df)))
    assert values(ledger.read().filter("business_or_person = 'shop'"), "category") == [
        "dining"
    ]
    assert len(set(values(ledger.stored(), "row_id"))) == ledger.read().count() == 7


@pytest.mark.parametrize("how", [Ledger.merge, Ledger.upsert])
def test_incremental_merge_scans_and_rewrites_only_affected_partitions(
    spark, ledger_of, capsys, how
):
    ledger = ledger_of(
        *(ledger_row(month, txn_date=date(2024, month, 9)) for month in (3, 4, 5))
    )
    merge_batches(ledger, batches(spark))
    files_before = set(ledger.read().inputFiles())
    (may_file,) = (file for file in files_before if "=202405/" in file)

    (write,) = how(
        ledger,
        rank_batch_rows(
            batches(
                spark, make_batch_row(1, category="dining"), make_batch_row(2, "new")
            )
        ),
    )
    assert write.rows.inputFiles() == [may_file]
    ledger.store.commit([write])
    files_after = set(ledger.read().inputFiles())
    assert len(files_after) == 3 and files_before - files_after == {may_file}
    merged_rows = values(ledger.read(), "business_or_person", "category")
    assert merged_rows == [
        ("new", "home"),
        ("shop", "dining"),
        ("shop", "home"),
        ("shop", "home"),
    ]
    ledger.read().explain()
    assert capsys.readouterr().out.count("FileScan") == 1


@pytest.mark.parametrize("max_parts", [1, 32])
def test_first_upsert_after_category_removal_revalidates_all_rows(
    spark, ledger_of, monkeypatch, max_parts
):
    monkeypatch.setattr("spend_ledger.sources.store.MAX_PARTS", max_parts)
    original_ledger = ledger_of(
        ledger_row(1),
        ledger_row(2, "bistro", category="dining", txn_date=date(2020, 1, 1)),
    )
    merge_batches(original_ledger, batches(spark))
    ledger = Ledger(original_ledger.store, VOCABULARY.changed(dropping=["dining"]))
    for _ in range(3):
        ledger.store.commit(
            ledger.upsert(rank_batch_rows(batches(spark, make_batch_row(1, "new"))))
        )
        assert values(ledger.stored(), "business_or_person") == ["new", "shop"]
        assert values(
            ledger.store.read(outputs.REJECTED_LEDGER_ROWS), "business_or_person"
        ) == ["bistro"]


def test_ledger_merged_on_full_key_can_revert_to_default_key(spark, ledger_of):
    full_key_ledger = ledger_of(
        ledger_row(1), ledger_row(2, card_number=2222), key=FULL_LEDGER_KEY
    )
    merge_batches(full_key_ledger, batches(spark))
    default_key_ledger = Ledger(full_key_ledger.store, VOCABULARY)
    assert (full_key_ledger.read().count(), default_key_ledger.read().count()) == (2, 1)
    merge_batches(default_key_ledger, batches(spark))
    assert default_key_ledger.stored().count() == 1


def test_restart_retries_only_uncommitted_run(spark, ledger_of):
    ledger = ledger_of(ledger_row(1, "a"))
    incoming_df = batches(
        spark,
        *(
            make_batch_row(hour, name, imported_at=make_timestamp(hour))
            for hour, name in enumerate("bcd")
        )
    )
    interrupted_merge = ScheduledMerge(
        ledger, incoming_df, [make_timestamp(1), make_timestamp(2)]
    )
    for _ in range(2):
        ledger.store.publish(interrupted_merge.prepare_next())
    interrupted_merge.prepare_next()

    reopened_ledger = Ledger(ledger.store.reopen(), VOCABULARY)
    assert (
        reopened_ledger.store.version,
        values(reopened_ledger.read(), "business_or_person"),
    ) == (1, ["a", "b"])
    for _ in range(2):
        ScheduledMerge(
            reopened_ledger, incoming_df, [make_timestamp(1), make_timestamp(2)]
        ).finish()
    assert reopened_ledger.store.versions() == [0, 1, 2, 3]
    assert values(reopened_ledger.read(), "business_or_person") == list("abcd")


def test_restore_does_not_overwrite_existing_ledger(spark, ledger_of):
    with pytest.raises(FileExistsError):
        rebuild_from_backups(
            ledger_of(ledger_row(1)).store, batches(spark), VOCABULARY, make_timestamp()
        )


def test_batch_validation_reports_all_failures_and_admits_only_valid_batches(
    spark, store
):
    incoming_df = batches(
        spark,
        make_batch_row(1),
        make_batch_row(2, category="car", txn_date=None),
        make_batch_row(3, batch_id=2),
    )
    ledger_jobs.validate_and_admit_batches(store, incoming_df, VOCABULARY)
    assert values(store.read(outputs.ADMITTED_BATCHES), "row_id") == [3]
    assert values(store.read(outputs.BATCH_FAILURES), "row_id", "column_name") == [
        (2, "category"),
        (2, "txn_date"),
    ]


def test_remove_stale_cash_leaves_other_rows_unchanged(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    ledger = open_ledger(tables, str(tmp_path))
    removed_df = maintenance.remove_stale_cash(ledger, tables.cash_pages)
    assert not removed_df.isEmpty()
    assert values(ledger.stored().unionByName(removed_df)) == values(tables.history)
    assert maintenance.remove_stale_cash(ledger, tables.cash_pages).isEmpty()


def test_recategorize_updates_only_reported_categories(spark, awkward_dir, tmp_path):
    tables = Tables(spark, awkward_dir)
    ledger = open_ledger(tables, str(tmp_path))
    changes = dict(
        values(
            maintenance.recategorize(ledger, tables.corrections),
            "row_id",
            "new_category",
        )
    )
    assert changes
    assert values(ledger.stored().drop("category")) == values(
        tables.history.drop("category")
    )
    before, after = (
        dict(values(df, "row_id", "category"))
        for df in (tables.history, ledger.stored())
    )
    assert after == before | changes
    assert maintenance.recategorize(ledger, tables.corrections).isEmpty()
