"""The stored ledger, and the jobs that merge batches of ledger rows into it."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    input_file_name,
    lit,
    monotonically_increasing_id,
)

from spend_ledger.functions.dates import month_partition
from spend_ledger.jobs import outputs
from spend_ledger.operators.audits import validate_batches
from spend_ledger.operators.keyed import BROADCAST_KEYS, salted_join, split_by_keys
from spend_ledger.operators.ledger import (
    deduplicate_by_precedence,
    ledger_checks,
    upsert_ranked_rows,
    rank_batch_rows,
    rank_stored_rows,
    rebuild_from_batches,
)
from spend_ledger.operators.validation import Checks, require_columns
from spend_ledger.operators.vocabulary import Vocabulary
from spend_ledger.schemas import BATCH, LEDGER_COLUMNS, LEDGER_KEY, TRANSACTION_HISTORY
from spend_ledger.sources.store import Store, TableWrite

_SCHEDULED_MERGE = "scheduled_merge"

# A month with fewer rows to a file than this is shuffled whole by a merge, which joins its files.
_MIN_FILE_ROWS = 5_000


@dataclass(frozen=True)
class Ledger:
    """The ledger table of a store, with the vocabulary and the key that it is kept under.

    It is partitioned by month. The day is part of the key, so a merge reads and rewrites only the
    months of its batch. The exception is a ledger that is not known to be clean: one that was taken
    over or reloaded, whose key has changed or that has lost a category. Then every row is checked, once.

    The methods that change it return writes, for the caller to commit with its other outputs.
    Merged rows keep the ``precedence`` that they won with and get a fresh ``row_id``.
    """

    store: Store
    vocabulary: Vocabulary
    key: Sequence[str] = LEDGER_KEY

    @cached_property
    def checks(self) -> Checks:
        return ledger_checks(self.vocabulary)

    @property
    def is_clean(self) -> bool:
        """Whether the stored rows are known to be valid under this vocabulary and unique under this key."""
        met = self.store.notes(outputs.LEDGER)
        return met.get("key") == list(self.key) and set(met["categories"]) <= set(
            self.vocabulary.categories
        )

    def stored(self, months: set[int] | None = None) -> DataFrame:
        """The rows as they lie in the store. Raises if the table is missing or lacks a ledger column."""
        return require_columns(
            self.store.read(outputs.LEDGER, partitions=months), TRANSACTION_HISTORY
        )

    def read(self) -> DataFrame:
        """One valid row per key, even if the ledger is not clean."""
        rows = self.stored()
        if not self.is_clean:
            rows = deduplicate_by_precedence(
                rank_stored_rows(self.checks.accepted(rows)), self.key
            )
        return rows.select(*LEDGER_COLUMNS)

    def merge(self, ranked: DataFrame) -> list[TableWrite]:
        """Add valid ranked rows, which beat all stored ones.

        Invalid stored rows move to quarantine. The result is checked again as read back.
        """
        return self._rewrite(
            ranked, lambda stored: upsert_ranked_rows(stored, ranked, self.key)
        )

    def upsert(self, ranked: DataFrame) -> list[TableWrite]:
        """Like :meth:`merge`, but new and stored rows compete by precedence: an old delivery that comes late loses."""
        return self._rewrite(
            ranked,
            lambda stored: deduplicate_by_precedence(
                stored.unionByName(ranked), self.key
            ),
        )

    def merge_own_households(self, ranked: DataFrame) -> list[TableWrite]:
        """Like :meth:`merge`, for households whose stored rows are valid. All others' rows stay, however dirty."""
        if self.is_clean:
            return self.merge(ranked)
        households = ranked.select("household_id").distinct()
        own = salted_join(
            rank_stored_rows(self.stored()), households, ["household_id"], "left_semi"
        )
        return [
            self.replace_households(
                households, upsert_ranked_rows(own.drop("row_id"), ranked, self.key)
            )
        ]

    def replace_households(
        self, households: DataFrame, ranked: DataFrame
    ) -> TableWrite:
        """Put valid ranked rows in place of all that these households have. The ledger is not clean afterwards.

        ``ranked`` is written as it lies, so each of its tasks should hold few months.
        """
        others = salted_join(
            rank_stored_rows(self.stored()), households, ["household_id"], "left_anti"
        )
        others = (
            others.withColumn("_month", month_partition("txn_date"))
            .hint("rebalance", "_month")
            .drop("_month")
        )
        own = ranked.withColumn(
            "row_id", self.store.fresh_ids(outputs.LEDGER, "row_id")
        )

        def check(written: DataFrame) -> None:
            self.checks.enforce(
                self.checks.rejected(written).join(
                    households, "household_id", "left_semi"
                )
            )

        return self._write(
            rank_stored_rows(others.unionByName(own)), check=check, clustered=True
        )

    def amend(self, rows: DataFrame) -> TableWrite:
        """Replace the ledger by ``rows``, which come from :meth:`stored` with no key or id changed."""
        return self._write(
            rows,
            notes=self._standard if self.is_clean else self.store.notes(outputs.LEDGER),
        )

    @property
    def _standard(self) -> dict:
        return {"key": list(self.key), "categories": self.vocabulary.categories}

    def _quiet_months(self, incoming: dict[int, int]) -> set[int]:
        """The months that get few rows for their size, in which only stored rows with an incoming key are shuffled.

        The quietest come first, for as long as their incoming keys can be broadcast.
        """
        stored = self.stored(set(incoming))
        placed = stored.select(
            month_partition("txn_date").alias("month"), input_file_name().alias("file")
        )
        sizes = (
            placed.groupBy("month", "file")
            .count()
            .groupBy("month")
            .agg(F.sum("count"), count("*"))
            .collect()
        )
        quiet, room = set(), BROADCAST_KEYS
        for month, rows, files in sorted(
            sizes, key=lambda size: incoming[size[0]] / size[1]
        ):
            if rows >= files * _MIN_FILE_ROWS and incoming[month] <= min(room, rows):
                quiet.add(month)
                room -= incoming[month]
        return quiet

    def _rewrite(
        self, ranked: DataFrame, winners_among: Callable[[DataFrame], DataFrame]
    ) -> list[TableWrite]:
        checked = {
            "check": self.checks.enforce,
            "notes": self._standard,
            "clustered": True,
        }
        if self.is_clean:
            incoming = dict(
                ranked.groupBy(month_partition("txn_date")).count().collect()
            )
            months = set(incoming)
            quiet = self._quiet_months(incoming)
            busy = self.stored(months - quiet).drop("row_id")
            if quiet:
                few = ranked.filter(month_partition("txn_date").isin(sorted(quiet)))
                contested, untouched = split_by_keys(
                    self.stored(quiet).drop("row_id"), few, self.key
                )
                winners = winners_among(busy.unionByName(contested)).unionByName(
                    untouched
                )
            else:
                winners = winners_among(busy)
            rows = winners.select(
                self.store.fresh_ids(outputs.LEDGER, "row_id").alias("row_id"), "*"
            )
            return [
                self._write(
                    rows, part=self.store.next_part, replacing=months, **checked
                )
            ]
        stored = rank_stored_rows(self.stored())
        winners = winners_among(self.checks.accepted(stored).drop("row_id"))
        return [
            self._write(
                winners.select(monotonically_increasing_id().alias("row_id"), "*"),
                **checked,
            ),
            self.store.extend(
                outputs.REJECTED_LEDGER_ROWS, self.checks.rejected(stored)
            ),
        ]

    def _write(self, rows: DataFrame, **options) -> TableWrite:
        return TableWrite(
            outputs.LEDGER,
            rows,
            partition_by=month_partition("txn_date"),
            id_column="row_id",
            **options,
        )


def create_ledger(store: Store) -> None:
    """Start an empty ledger. No job does this by itself, lest a wrong path pass for a new household."""
    if outputs.LEDGER not in store:
        store.commit(
            [
                TableWrite(
                    outputs.LEDGER,
                    store.read(outputs.LEDGER, or_empty=TRANSACTION_HISTORY),
                )
            ]
        )


def _build_batch_writes(ledger: Ledger, batches: DataFrame) -> list[TableWrite]:
    store, checks = ledger.store, ledger.checks
    invalid = store.unseen(
        outputs.REJECTED_BATCH_ROWS, checks.rejected(batches), [*BATCH, "row_id"]
    )
    merged = ledger.merge(rank_batch_rows(checks.accepted(batches)))
    return [*merged, store.extend(outputs.REJECTED_BATCH_ROWS, invalid)]


def merge_batches(ledger: Ledger, batches: DataFrame) -> None:
    """Merge import batches into the ledger and quarantine what is invalid. Merging twice equals merging once."""
    ledger.store.commit(_build_batch_writes(ledger, batches))


@dataclass(frozen=True)
class ScheduledMerge:
    """Merges batches in successive runs, each publishing a ledger version.

    Run 0 only cleans the stored ledger, each further run takes the rows imported before its
    cutoff, and a last one takes the rest. The store records which runs are done.
    """

    ledger: Ledger
    batches: DataFrame
    cutoffs: Sequence[datetime]

    def prepare_next(self) -> dict | None:
        """Write the first unfinished run and return its manifest for publishing; None if all are done."""
        run = self.ledger.store.progress(_SCHEDULED_MERGE) + 1
        if run > len(self.cutoffs) + 1:
            return None
        due = lit(run > 0)
        if run > 1:
            due &= col("imported_at") >= self.cutoffs[run - 2]
        if 0 < run <= len(self.cutoffs):
            due &= col("imported_at") < self.cutoffs[run - 1]
        return self.ledger.store.prepare(
            _build_batch_writes(self.ledger, self.batches.filter(due)),
            {_SCHEDULED_MERGE: run},
        )

    def finish(self) -> None:
        while manifest := self.prepare_next():
            self.ledger.store.publish(manifest)


def rebuild_from_backups(
    store: Store, batches: DataFrame, vocabulary: Vocabulary, moment: datetime
) -> None:
    """Restore the ledger as the backups had it before ``moment``, into a store that has none."""
    if outputs.LEDGER in store:
        raise FileExistsError(
            f"{store.root} already holds a ledger; restore into a new location."
        )
    checks = ledger_checks(vocabulary)
    backups = batches.filter(col("imported_at") < moment)
    restored = rebuild_from_batches(checks.accepted(backups)).withColumn(
        "row_id", monotonically_increasing_id()
    )
    store.commit(
        [
            TableWrite(outputs.LEDGER, restored),
            TableWrite(outputs.REJECTED_BATCH_ROWS, checks.rejected(backups)),
        ]
    )


def validate_and_admit_batches(
    store: Store, batches: DataFrame, vocabulary: Vocabulary
) -> DataFrame:
    """Admit each batch whole or not at all. Returns the verdicts, with ``rows_written`` as read back."""
    checks = ledger_checks(vocabulary)
    failures = checks.violations(batches, *BATCH, "row_id")
    admitted = salted_join(
        batches, checks.rejected(batches).select(*BATCH).distinct(), BATCH, "left_anti"
    )
    store.commit(
        [
            TableWrite(outputs.ADMITTED_BATCHES, admitted),
            TableWrite(outputs.BATCH_FAILURES, failures),
            TableWrite(outputs.BATCH_VERDICTS, validate_batches(batches, vocabulary)),
        ]
    )
    written = (
        store.read(outputs.ADMITTED_BATCHES)
        .groupBy(*BATCH)
        .agg(count("*").alias("rows_written"))
    )
    return (
        store.read(outputs.BATCH_VERDICTS)
        .join(written, list(BATCH), "left")
        .fillna({"rows_written": 0})
    )
