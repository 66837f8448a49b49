"""Temporary stores that isolate queries with writes, so each call starts from the input tables."""

from collections.abc import Sequence
from datetime import date

from spend_ledger.jobs.imports import open_ledger
from spend_ledger.jobs.ledger import Ledger
from spend_ledger.schemas import LEDGER_KEY
from spend_ledger.session import Scratch
from spend_ledger.sources.store import Store
from spend_ledger.sources.tables import Tables

# The default run date is fixed, rather than the current date, to keep results reproducible.
RUN_DATE = date(2025, 3, 31)


def create_temp_store(tables: Tables) -> Store:
    return Store(tables.spark, Scratch(tables.spark).path("store"))


def create_temp_ledger(
    tables: Tables, key_columns: Sequence[str] = LEDGER_KEY
) -> Ledger:
    return open_ledger(tables, Scratch(tables.spark).path("store"), key_columns)
