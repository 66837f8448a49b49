"""Command-line entry point for scheduled jobs. Run ``python -m spend_ledger`` or pass this file to ``spark-submit``."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import SparkSession

from spend_ledger.jobs import exports, maintenance, outputs
from spend_ledger.jobs.adopt import bootstrap_from_files, reload_files
from spend_ledger.jobs.imports import (
    OPTIONAL_TABLES,
    CardImport,
    consolidate,
    run_strict_import,
    open_ledger,
)
from spend_ledger.jobs.merchants import record_corrections
from spend_ledger.operators.validation import ValidationError
from spend_ledger.session import build_session
from spend_ledger.sources.csv_files import read_worksheets
from spend_ledger.sources.inbox import read_inbox, stream_inbox
from spend_ledger.sources.store import Store
from spend_ledger.sources.tables import Tables
from spend_ledger.streaming.ingest import ingest_statements


def _open_tables(spark: SparkSession, given: Namespace) -> Tables:
    return Tables(spark, given.tables, OPTIONAL_TABLES)


def _bootstrap(spark: SparkSession, given: Namespace) -> None:
    """Initialize a store from households' existing ledger and merchant files."""
    histories, merchants = (
        read_inbox(spark, folder, given.household)
        for folder in (given.histories, given.merchants)
    )
    bootstrap_from_files(
        Store(spark, given.store), histories, merchants, given.unquoted
    )


def _reload(spark: SparkSession, given: Namespace) -> None:
    """Overwrite households' stored data with their edited ledger and merchant files."""
    histories, merchants = (
        read_inbox(spark, folder, given.household)
        for folder in (given.histories, given.merchants)
    )
    reload_files(
        open_ledger(_open_tables(spark, given), given.store),
        histories,
        merchants,
        given.unquoted,
    )


def _import(spark: SparkSession, given: Namespace) -> None:
    """Import new cash responses and card statements."""
    consolidate(
        spark,
        given.tables,
        given.store,
        given.run_date,
        given.inbox,
        given.household,
        upsert=given.upsert,
    )


def _import_strict(spark: SparkSession, given: Namespace) -> None:
    """Import new card statements atomically per household, and fail if any household is rejected."""
    tables = _open_tables(spark, given)
    files = (
        read_inbox(spark, given.inbox, given.household)
        if given.inbox
        else tables.statement_files
    )
    source = CardImport(files, tables.replies, tables.corrections, given.run_date)
    run_strict_import(open_ledger(tables, given.store), source)


def _stream_inbox(spark: SparkSession, given: Namespace) -> None:
    """Upsert the statements that have arrived in the inbox since the last run."""
    tables = _open_tables(spark, given)
    files = stream_inbox(
        spark, given.inbox, f"{given.store}/landed_files", given.household
    )
    source = CardImport(files, tables.replies, tables.corrections, given.run_date)
    ingest_statements(open_ledger(tables, given.store), source)


def _export(spark: SparkSession, given: Namespace) -> None:
    """Export the ledger, the merchant map and a review queue worksheet as CSV."""
    ledger = open_ledger(_open_tables(spark, given), given.store)
    exports.export_ledger(ledger.store, ledger.stored(), ledger.vocabulary)
    exports.export_merchant_map(ledger.store, ledger.store.read(outputs.MERCHANT_MAP))
    if outputs.REVIEW_QUEUE in ledger.store:
        exports.export_worksheet(ledger.store)


def _export_household_files(spark: SparkSession, given: Namespace) -> None:
    """Write one ledger file and one merchant file per household, which can be edited and reloaded."""
    ledger = open_ledger(_open_tables(spark, given), given.store)
    merchant_map = ledger.store.read(outputs.MERCHANT_MAP)
    exports.export_household_files(
        ledger.store, ledger.stored(), merchant_map, ledger.vocabulary, given.folder
    )


def _reprocess_quarantine(spark: SparkSession, given: Namespace) -> None:
    """Restore quarantined rows that are valid under the current category list."""
    maintenance.reprocess_quarantine(
        open_ledger(_open_tables(spark, given), given.store)
    )


def _retire_category(spark: SparkSession, given: Namespace) -> None:
    """Retire a category by merging it into another."""
    tables = _open_tables(spark, given)
    maintenance.retire_categories(
        open_ledger(tables, given.store),
        tables.categories,
        {given.category: given.into},
    )


def _record_corrections(spark: SparkSession, given: Namespace) -> None:
    """Record category corrections from worksheets, to be applied by the next import."""
    record_corrections(
        Store(spark, given.store), read_worksheets(spark, given.worksheets)
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="spend_ledger")
    subparsers = parser.add_subparsers(required=True)

    def add_job(
        name: str, handler: Callable[[SparkSession, Namespace], None]
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--store", required=True, help="folder of the output tables"
        )
        subparser.set_defaults(run=handler)
        return subparser

    bootstrap = add_job("adopt", _bootstrap)
    reload = add_job("reload", _reload)
    export_files = add_job("hand-out", _export_household_files)
    batch = add_job("import", _import)
    strict = add_job("import-strictly", _import_strict)
    stream = add_job("follow", _stream_inbox)
    export = add_job("export", _export)
    correct = add_job("correct", _record_corrections)
    reprocess = add_job("readmit", _reprocess_quarantine)
    retire = add_job("retire", _retire_category)
    for subparser in (
        reload,
        export_files,
        batch,
        strict,
        stream,
        export,
        reprocess,
        retire,
    ):
        subparser.add_argument(
            "--tables", required=True, help="folder of the input tables"
        )
    for subparser in (batch, strict, stream):
        subparser.add_argument(
            "--inbox", required=subparser is stream, help="folder of statement files"
        )
        subparser.add_argument(
            "--run-date",
            type=date.fromisoformat,
            default=date.today(),
            help="names the backup",
        )
    for subparser in (bootstrap, reload, batch, strict, stream):
        subparser.add_argument(
            "--household",
            type=int,
            help="owner of all files, if not in household_id=<id>/ folders",
        )
    for subparser in (bootstrap, reload):
        subparser.add_argument(
            "--histories", required=True, help="folder of ledger files"
        )
        subparser.add_argument(
            "--merchants", required=True, help="folder of merchant map files"
        )
        subparser.add_argument(
            "--unquoted",
            action="store_true",
            help="the files write empty merchant keys as blanks",
        )
    batch.add_argument(
        "--upsert",
        action="store_true",
        help="let new rows beat only those of earlier deliveries",
    )
    export_files.add_argument(
        "--folder", required=True, help="where to create histories/ and merchants/"
    )
    retire.add_argument("--category", required=True, help="the category to retire")
    retire.add_argument("--into", required=True, help="its successor")
    correct.add_argument(
        "--worksheets", required=True, help="a filled-in worksheet, or a folder of them"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print the output paths of the tables it changed."""
    args = _build_parser().parse_args(argv)
    spark = build_session()
    store_before = Store(spark, args.store)
    try:
        args.run(spark, args)
    except ValidationError as error:
        raise SystemExit("\n".join(error.problems)) from error
    store_after = store_before.reopen()
    print(
        f"published version {store_after.version}"
        if store_after.version > store_before.version
        else "nothing new"
    )
    for table in store_after.tables():
        for path in sorted(
            set(store_after.parts(table).values())
            - set(store_before.parts(table).values())
        ):
            print(f"{table}\t{path}")


if __name__ == "__main__":
    main()
