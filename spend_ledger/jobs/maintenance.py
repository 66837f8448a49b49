"""Maintenance jobs that correct stored rows. Each job logs and returns the affected rows."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, map_from_arrays, try_element_at

from spend_ledger.jobs import outputs
from spend_ledger.jobs.ledger import Ledger
from spend_ledger.jobs.merchants import build_merchant_map_replacement
from spend_ledger.operators.cash import entry_checks, find_stale_rows, to_ledger_rows
from spend_ledger.operators.keyed import union_all
from spend_ledger.operators.ledger import rank_cash_rows, rank_stored_rows
from spend_ledger.operators.review import find_category_changes, latest_valid_choices
from spend_ledger.schemas import CASH_CARD_NUMBER, MERCHANT_KEY, MERCHANT_MAP
from spend_ledger.session import Scratch
from spend_ledger.sources.cash_pages import parse_responses
from spend_ledger.sources.store import TableWrite


def remove_stale_cash(ledger: Ledger, responses: DataFrame) -> DataFrame:
    """Delete cash rows whose source entries have been deleted or edited. A merge never removes these rows."""
    ledger_df = ledger.stored()
    is_cash = col("card_number").eqNullSafe(CASH_CARD_NUMBER)
    with Scratch(ledger.store.spark) as scratch:
        stale_df = scratch.stage(find_stale_rows(ledger_df, parse_responses(responses)))
        current_cash_df = ledger_df.filter(is_cash).join(
            stale_df.select("row_id"), "row_id", "left_anti"
        )
        retained_df = ledger_df.filter(~is_cash).unionByName(current_cash_df)
        ledger.store.commit(
            [ledger.amend(retained_df), TableWrite(outputs.REMOVED_ROWS, stale_df)]
        )
    return ledger.store.read(outputs.REMOVED_ROWS)


def recategorize(ledger: Ledger, corrections: DataFrame) -> DataFrame:
    """Backfill past card purchases with the latest manual category correction for their merchant.

    The merchant map is updated too; otherwise the next overlapping download would revert the corrections.
    """
    store, ledger_df = ledger.store, ledger.stored()
    with Scratch(store.spark) as scratch:
        choices_df = scratch.stage(latest_valid_choices(corrections, ledger.vocabulary))
        changes_df = scratch.stage(find_category_changes(ledger_df, choices_df))
        updated_df = ledger_df.join(
            changes_df.select("row_id", "new_category"), "row_id", "left"
        )
        updated_df = updated_df.withColumn(
            "category", coalesce("new_category", "category")
        ).select(*ledger_df.columns)
        merchant_map_write = build_merchant_map_replacement(
            store, choices_df.select(*MERCHANT_KEY), choices_df, "human"
        )
        store.commit(
            [
                ledger.amend(updated_df),
                merchant_map_write,
                TableWrite(outputs.RESTATED_ROWS, changes_df),
            ]
        )
    return store.read(outputs.RESTATED_ROWS)


def reprocess_quarantine(ledger: Ledger) -> DataFrame:
    """Upsert quarantined cash entries and ledger rows that now pass validation into the ledger.

    Each row keeps the precedence it had when it was rejected, so the result is the same as if it
    had been valid then. Cash entries are restored as occurrence 1. Rows that are still invalid stay
    in quarantine with updated rejection reasons.
    """
    store = ledger.store
    empty_df = rank_stored_rows(ledger.stored()).drop("row_id").limit(0)
    if not ledger.is_clean:
        store.commit(ledger.merge(empty_df))
    quarantines = [
        (
            outputs.REJECTED_LEDGER_ROWS,
            ledger.checks,
            lambda df: rank_stored_rows(df).drop("row_id"),
        ),
        (
            outputs.REJECTED_CASH_ENTRIES,
            entry_checks(ledger.vocabulary),
            lambda df: rank_cash_rows(to_ledger_rows(df)),
        ),
    ]
    valid_dfs, writes = [empty_df], []
    for table, checks, rank_fn in quarantines:
        if table in store:
            valid_dfs.append(rank_fn(checks.accepted(store.read(table))))
            writes.append(TableWrite(table, checks.rejected(store.read(table))))
    ranked_df = union_all(valid_dfs)
    store.commit(
        [
            *ledger.upsert(ranked_df),
            *writes,
            TableWrite(outputs.REPROCESSED_ROWS, ranked_df),
        ]
    )
    return store.read(outputs.REPROCESSED_ROWS)


def retire_categories(
    ledger: Ledger, categories: DataFrame, successors: Mapping[str, str]
) -> DataFrame:
    """Replace categories with their successors in the ledger, merchant map and category list in one commit.

    Removing a category from the list alone would quarantine its rows on the next merge.
    The store records the retired names and excludes them from the vocabulary from then on.
    """
    store = ledger.store
    ledger_df = ledger.stored()
    category = col("category")
    retired = sorted({*store.notes(outputs.CATEGORIES).get("retired", []), *successors})
    if retired_successors := sorted(set(successors.values()) & set(retired)):
        raise ValueError(
            f"Successors cannot be retired themselves: {', '.join(retired_successors)}."
        )
    map_arrays = (
        lit(list(names)).cast("array<string>")
        for names in (successors, successors.values())
    )
    new_category = coalesce(
        try_element_at(map_from_arrays(*map_arrays), category), category
    )
    merchant_map_df = store.read(outputs.MERCHANT_MAP, or_empty=MERCHANT_MAP)
    moved_df = ledger_df.filter(category != new_category).withColumns(
        {"old_category": category, "category": new_category}
    )
    active_categories_df = categories.filter(
        category.isNull() | ~category.isin(retired)
    )
    store.commit(
        [
            ledger.amend(ledger_df.withColumn("category", new_category)),
            TableWrite(
                outputs.MERCHANT_MAP,
                merchant_map_df.withColumn("category", new_category).distinct(),
            ),
            TableWrite(
                outputs.CATEGORIES, active_categories_df, notes={"retired": retired}
            ),
            TableWrite(
                outputs.MOVED_ROWS,
                moved_df.select("row_id", "household_id", "old_category", "category"),
            ),
        ]
    )
    return store.read(outputs.MOVED_ROWS)
