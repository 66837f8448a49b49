"""Load household-maintained CSV files, either to bootstrap a store or to apply later edits.

Ledger and merchant files are both passed as one row per file, as returned by
:func:`spend_ledger.sources.inbox.read_inbox`. An unquoted empty field is null and a quoted one is the
empty string. For files from tools that never quote empty strings, ``unquoted`` reads a blank merchant
key as the empty string where possible.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from spend_ledger.jobs import outputs
from spend_ledger.jobs.ledger import Ledger
from spend_ledger.jobs.merchants import build_merchant_map_replacement
from spend_ledger.operators.keyed import union_all
from spend_ledger.operators.ledger import rank_stored_rows
from spend_ledger.schemas import FILE_KEY, LEDGER_COLUMNS
from spend_ledger.session import Scratch
from spend_ledger.sources import household_files
from spend_ledger.sources.household_files import HISTORY_FILE, MERCHANT_FILE
from spend_ledger.sources.statements import (
    select_records,
    rejected_files,
    parse_files,
    select_verdicts,
)
from spend_ledger.sources.store import Store, TableWrite


class _ParsedHouseholdFiles(NamedTuple):
    """Rows and household ids from the accepted files, plus quarantine writes for rejected files and records."""

    history_records: DataFrame
    mappings: DataFrame
    history_owners: DataFrame
    mapping_owners: DataFrame
    reports: list[TableWrite]


def _read_household_files(
    store: Store,
    history_files: DataFrame,
    merchant_files: DataFrame,
    unquoted: bool,
    scratch: Scratch,
) -> _ParsedHouseholdFiles:
    parsed_dfs = scratch.stage_all(
        parse_files(history_files, HISTORY_FILE),
        parse_files(merchant_files, MERCHANT_FILE),
    )
    verdicts = [select_verdicts(df) for df in parsed_dfs]
    records = [select_records(df) for df in parsed_dfs]
    histories, merchants = (
        map(household_files.restore_empty_keys, records) if unquoted else records
    )
    rejected_by_table = {
        outputs.REJECTED_FILES: rejected_files(union_all(verdicts)),
        outputs.REJECTED_HISTORY_RECORDS: household_files.history_file_checks().rejected(
            histories
        ),
    }
    return _ParsedHouseholdFiles(
        histories,
        household_files.merchant_rows(merchants),
        *(
            df.filter(col("verdict") == "accepted").select("household_id").distinct()
            for df in verdicts
        ),
        [
            store.extend(table, store.unseen(table, df, FILE_KEY))
            for table, df in rejected_by_table.items()
        ],
    )


def bootstrap_from_files(
    store: Store,
    history_files: DataFrame,
    merchant_files: DataFrame,
    unquoted: bool = False,
) -> None:
    """Initialize a store with ledgers and merchant maps as is. Unparseable files and records are quarantined."""
    if outputs.LEDGER in store or outputs.MERCHANT_MAP in store:
        raise FileExistsError(
            f"{store.root} already holds a ledger or a merchant map; reload the files instead."
        )
    with Scratch(store.spark, "zstd") as scratch:
        parsed = _read_household_files(
            store, history_files, merchant_files, unquoted, scratch
        )
        history = household_files.history_rows(parsed.history_records)
        writes = [
            TableWrite(outputs.LEDGER, history),
            TableWrite(outputs.MERCHANT_MAP, parsed.mappings),
        ]
        store.commit([*writes, *parsed.reports])


def reload_files(
    ledger: Ledger,
    history_files: DataFrame,
    merchant_files: DataFrame,
    unquoted: bool = False,
) -> None:
    """Overwrite each household's stored rows with its edited files, so that edits and deletions take effect.

    A header-only file deletes the household's rows from that table, and a file with a missing column
    overwrites nothing. Invalid records are quarantined. Other households' rows are unchanged.
    """
    store, checks = ledger.store, ledger.checks
    with Scratch(store.spark, "zstd") as scratch:
        parsed = _read_household_files(
            store, history_files, merchant_files, unquoted, scratch
        )
        ranked = rank_stored_rows(
            household_files.history_rows(parsed.history_records, by_month=True)
        )
        # Staging gives the household lists accurate size statistics, so joins need not shuffle the stored tables.
        rows, history_households, mapping_households = scratch.stage_all(
            ranked, parsed.history_owners, parsed.mapping_owners
        )
        invalid = checks.rejected(rows)
        quarantined = store.read(outputs.REJECTED_LEDGER_ROWS, or_empty=invalid.schema)
        join_condition = [
            invalid[name].eqNullSafe(quarantined[name]) for name in LEDGER_COLUMNS
        ]
        store.commit(
            [
                ledger.replace_households(history_households, checks.accepted(rows)),
                build_merchant_map_replacement(
                    store, mapping_households, parsed.mappings, "map"
                ),
                store.extend(
                    outputs.REJECTED_LEDGER_ROWS,
                    invalid.join(quarantined, join_condition, "left_anti"),
                ),
                *parsed.reports,
            ]
        )
