"""Import card statements and cash entries into one validated, categorised ledger.

Each run ends in a single atomic commit covering the quarantine, review queue, merchant map, snapshot,
ledger and consumed-input log. Input is therefore never marked as consumed before it is in the ledger,
and a run that fails at any point can safely be retried.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spend_ledger.jobs import outputs
from spend_ledger.jobs.exports import snapshot_writes
from spend_ledger.jobs.ledger import Ledger
from spend_ledger.jobs.merchants import classify_requests, build_merchant_map_update
from spend_ledger.operators import cards, cash
from spend_ledger.operators.categorize import (
    CategorySources,
    categorize,
    filter_resolved,
    filter_unresolved,
)
from spend_ledger.operators.classify import Classifier
from spend_ledger.operators.failures import (
    collect_file_failures,
    collect_ledger_failures,
)
from spend_ledger.operators.keyed import filter_new_deliveries, salted_join, union_all
from spend_ledger.operators.ledger import rank_card_rows, rank_cash_rows
from spend_ledger.operators.review import summarize_merchants
from spend_ledger.operators.validation import ValidationError
from spend_ledger.schemas import (
    FETCH_KEY,
    FILE_KEY,
    LEDGER_COLUMNS,
    LEDGER_KEY,
    MERCHANT_MAP,
)
from spend_ledger.session import Scratch, map_concurrently
from spend_ledger.sources import cash_pages, statements
from spend_ledger.sources.inbox import read_inbox
from spend_ledger.sources.store import Store, TableWrite
from spend_ledger.sources.tables import Tables

# Input tables that may be missing during an import.
OPTIONAL_TABLES = (
    "cash_pages",
    "merchant_map",
    "model_replies",
    "category_corrections",
)

_RESPONSE_KEY = (*FETCH_KEY, "response_id")


class ImportRejectedError(ValidationError):
    """Raised when a strict import rejects one or more households."""


@dataclass(frozen=True)
class SourceBatch:
    """One source's output for a run: ranked rows for the ledger, if any, and writes to other tables."""

    ranked: DataFrame | None = None
    writes: Sequence[TableWrite] = ()


def _union_with_stored(store: Store, table: str, df: DataFrame) -> DataFrame:
    """Union ``df`` with the rows that other jobs have written to the log table, if it exists."""
    return (
        df.unionByName(store.read(table), allowMissingColumns=True)
        if table in store
        else df
    )


def _filter_unconsumed(
    store: Store,
    consumed_table: str,
    deliveries: DataFrame,
    key: Sequence[str],
    timestamp_col: str,
) -> DataFrame:
    """Return the deliveries that have not been consumed yet."""
    return (
        filter_new_deliveries(
            deliveries, store.read(consumed_table), key, timestamp_col
        )
        if consumed_table in store
        else deliveries
    )


def _filter_by_households(
    df: DataFrame, households: DataFrame, how: str = "left_semi"
) -> DataFrame:
    return salted_join(df, households, ["household_id"], how).select(*df.columns)


@dataclass(frozen=True)
class CardImport:
    """Statement files to import, with the logged model replies and manual corrections.

    Purchases in the review queue are reprocessed on every run, and leave the queue once their merchant is
    resolved. If ``classifier`` is set, merchants with no reply or a model error are sent to it first.
    """

    files: DataFrame
    replies: DataFrame
    corrections: DataFrame
    run_date: date
    classifier: Classifier | None = None
    layout: statements.CsvLayout = statements.CARD_STATEMENT

    def take_in(self, ledger: Ledger, scratch: Scratch) -> SourceBatch:
        return self.process(self.open_files(ledger.store, scratch), ledger, scratch)

    def open_files(self, store: Store, scratch: Scratch) -> DataFrame:
        """Parse the unconsumed files and return their validation verdicts and records."""
        files = _filter_unconsumed(
            store, outputs.CONSUMED_FILES, self.files, FILE_KEY, "arrived_at"
        )
        return scratch.stage(statements.parse_files(files, self.layout))

    def process(
        self,
        parsed: DataFrame,
        ledger: Ledger,
        scratch: Scratch,
        excluded_households: DataFrame | None = None,
    ) -> SourceBatch:
        """Clean and categorise parsed files, leaving the data of ``excluded_households`` unchanged."""
        store = ledger.store
        vocabulary = ledger.vocabulary
        queued_dfs, retained_dfs = (
            [store.read(outputs.REVIEW_QUEUE)] if outputs.REVIEW_QUEUE in store else []
        ), []
        if excluded_households is not None:
            retained_dfs = [
                _filter_by_households(df, excluded_households) for df in queued_dfs
            ]
            parsed, *queued_dfs = (
                _filter_by_households(df, excluded_households, "left_anti")
                for df in (parsed, *queued_dfs)
            )
        verdicts = statements.select_verdicts(parsed)
        records = statements.select_records(parsed)

        numbered = cards.number_occurrences(cards.clean_purchases(records), "row_no")
        purchases = scratch.stage(
            union_all([numbered, *(df.drop("reason") for df in queued_dfs)])
        )
        if self.classifier:
            self._ask_classifier(ledger, purchases)
        categorized = scratch.stage(
            categorize(purchases, self._sources(ledger, purchases))
        )

        batch = filter_resolved(categorized).select(
            *LEDGER_COLUMNS, "file_id", "row_no", "arrived_at"
        )
        snapshot = snapshot_writes(
            batch, vocabulary, self.run_date, store.next_part, "gzip"
        )
        if not snapshot and verdicts.isEmpty():
            return SourceBatch()
        writes = [
            store.extend(outputs.REJECTED_FILES, statements.rejected_files(verdicts)),
            store.extend(
                outputs.REJECTED_CARD_ROWS, cards.statement_checks().rejected(records)
            ),
            TableWrite(
                outputs.REVIEW_QUEUE,
                union_all([filter_unresolved(categorized), *retained_dfs]),
            ),
            build_merchant_map_update(
                store, categorized, vocabulary, excluded_households
            ),
            *snapshot,
            store.extend(outputs.CONSUMED_FILES, verdicts),
        ]
        return SourceBatch(rank_card_rows(batch) if snapshot else None, writes)

    def _sources(self, ledger: Ledger, purchases: DataFrame) -> CategorySources:
        merchant_map = ledger.store.read(outputs.MERCHANT_MAP, or_empty=MERCHANT_MAP)
        replies = _union_with_stored(ledger.store, outputs.MODEL_REPLIES, self.replies)
        corrections = _union_with_stored(
            ledger.store, outputs.CORRECTIONS, self.corrections
        )
        return CategorySources(
            ledger.vocabulary, merchant_map, replies, corrections
        ).about(purchases)

    def _ask_classifier(self, ledger: Ledger, purchases: DataFrame) -> None:
        merchants = categorize(
            summarize_merchants(purchases, ["file_id", "row_no"]),
            self._sources(ledger, purchases),
        )
        unclassified = merchants.filter(col("reason").isin("not_asked", "model_error"))
        classify_requests(ledger.store, unclassified, self.classifier)


@dataclass(frozen=True)
class CashImport:
    """Cash service responses to import.

    Identical entries on the same day are deduplicated into one ledger row, unless ``count_repeats`` is set
    to number them, which requires all pages of a fetch in the same run. The stored ledger is cleaned
    even if there are no entries.
    """

    responses: DataFrame
    count_repeats: bool = False

    def take_in(self, ledger: Ledger, scratch: Scratch) -> SourceBatch:
        store = ledger.store
        checks = cash.entry_checks(ledger.vocabulary)
        responses = _filter_unconsumed(
            store,
            outputs.CONSUMED_RESPONSES,
            self.responses,
            _RESPONSE_KEY,
            "fetched_at",
        )
        exploded = scratch.stage(
            cash_pages.explode_responses(cash_pages.parse_responses(responses))
        )
        entries = cash_pages.select_entries(exploded)
        ledger_rows = cash.to_ledger_rows(checks.accepted(entries))
        nothing_to_merge = ledger.is_clean and ledger_rows.isEmpty()
        if nothing_to_merge and exploded.isEmpty():
            return SourceBatch()
        writes = [
            store.extend(
                outputs.REJECTED_RESPONSES, cash_pages.select_failures(exploded)
            ),
            store.extend(outputs.REJECTED_CASH_ENTRIES, checks.rejected(entries)),
            store.extend(outputs.CONSUMED_RESPONSES, responses.select(*_RESPONSE_KEY)),
        ]
        if nothing_to_merge:
            return SourceBatch(writes=writes)
        if self.count_repeats:
            ledger_rows = cash.number_entries(
                ledger_rows,
                [name for name in ("debit", "credit") if name in ledger.key],
            )
        return SourceBatch(rank_cash_rows(ledger_rows), writes)


def run_import(
    ledger: Ledger, *sources: CardImport | CashImport, upsert: bool = False
) -> None:
    """Import new data from the sources. Pass at most one source of each type.

    Card rows take precedence over cash rows, and both overwrite stored rows. With ``upsert`` they only
    overwrite rows from earlier deliveries, which handles out-of-order arrival.
    """
    store = ledger.store
    ledger.stored()
    with Scratch(store.spark, "zstd") as scratch:
        batches = map_concurrently(
            store.spark, lambda source: source.take_in(ledger, scratch), sources
        )
        writes = [write for batch in batches for write in batch.writes]
        if ranked_dfs := [
            batch.ranked for batch in batches if batch.ranked is not None
        ]:
            writes += (ledger.upsert if upsert else ledger.merge)(union_all(ranked_dfs))
        store.commit(writes)


def run_strict_import(ledger: Ledger, source: CardImport) -> None:
    """Import new files atomically per household.

    A single invalid file, record or stored row rejects the household: its data is unchanged and its files
    stay pending. Other households are imported. All failures are written to one report, and if there are
    any, an :class:`ImportRejectedError` summarizing them is raised after the commit.
    """
    store = ledger.store
    with Scratch(store.spark) as scratch:
        parsed = source.open_files(store, scratch)
        households = parsed.select("household_id").distinct()
        ledger_failures = _filter_by_households(
            collect_ledger_failures(ledger.stored(), ledger.vocabulary), households
        )
        failures = scratch.stage(
            collect_file_failures(parsed).unionByName(ledger_failures)
        )
        batch = source.process(
            parsed,
            ledger,
            scratch,
            scratch.stage(failures.select("household_id").distinct()),
        )
        merge_writes = (
            [] if batch.ranked is None else ledger.merge_own_households(batch.ranked)
        )
        store.commit(
            [
                *batch.writes,
                *merge_writes,
                TableWrite(outputs.IMPORT_FAILURES, failures),
            ]
        )
    failure_counts = (
        store.read(outputs.IMPORT_FAILURES)
        .groupBy("table_name", "column_name", "rule")
        .count()
        .collect()
    )
    if failure_counts:
        raise ImportRejectedError(
            sorted(
                "%s.%s breaks '%s' in %d rows" % tuple(row) for row in failure_counts
            )
        )


def open_ledger(
    tables: Tables, store_root: str, key: Sequence[str] = LEDGER_KEY
) -> Ledger:
    """Open the ledger at ``store_root``, seeded with the history and merchant map in ``tables``."""
    seeds = {
        outputs.LEDGER: lambda: tables.history,
        outputs.MERCHANT_MAP: lambda: tables.merchant_map,
    }
    store = Store(tables.spark, store_root, seeds)
    return Ledger(
        store,
        tables.vocabulary.changed(
            dropping=store.notes(outputs.CATEGORIES).get("retired", [])
        ),
        key,
    )


def consolidate(
    spark: SparkSession,
    data_dir: str,
    store_root: str,
    run_date: date,
    inbox: str | None = None,
    household_id: int | None = None,
    classifier: Classifier | None = None,
    upsert: bool = False,
) -> Ledger:
    """Import cash and card data from the tables in ``data_dir`` into the store at ``store_root``.

    This is the main entry point. Statements are read from the ``inbox`` directory if given, and otherwise
    from the statement files table. If ``household_id`` is set, all inbox files belong to that household.
    Cash responses previously fetched into the store are imported too.
    """
    tables = Tables(spark, data_dir, OPTIONAL_TABLES)
    ledger = open_ledger(tables, store_root)
    cash_import = CashImport(
        _union_with_stored(ledger.store, outputs.CASH_PAGES, tables.cash_pages)
    )
    with Scratch(spark):
        files = (
            read_inbox(spark, inbox, household_id) if inbox else tables.statement_files
        )
        card_import = CardImport(
            files, tables.replies, tables.corrections, run_date, classifier
        )
        run_import(ledger, cash_import, card_import, upsert=upsert)
    return ledger
