"""Queries that ingest, validate, clean and deduplicate card statements."""

from pyspark.sql import DataFrame, SparkSession

from spend_ledger.jobs import outputs
from spend_ledger.operators import audits, cards, overlaps
from spend_ledger.plans.sandbox import create_temp_store
from spend_ledger.schemas import FILE_KEY, LEDGER_KEY, STATEMENT_FIELDS
from spend_ledger.sources import statements
from spend_ledger.sources.store import TableWrite
from spend_ledger.sources.tables import Tables


def discover_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation result for each inbox file, including the headers missing from rejected files."""
    return statements.validate_files(Tables(spark, data_dir).statement_files)


def read_card_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the records of all accepted files as string columns, and log rejected files to quarantine."""
    tables = Tables(spark, data_dir)
    rejected = statements.rejected_files(
        statements.validate_files(tables.statement_files)
    )
    create_temp_store(tables).commit([TableWrite(outputs.REJECTED_FILES, rejected)])
    records = statements.read_records(tables.statement_files)
    return records.select("file_id", "row_no", "household_id", *STATEMENT_FIELDS.names)


def validate_card_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report every missing or malformed field in the statement rows."""
    violations = cards.statement_checks().violations(
        Tables(spark, data_dir).statement_rows, "row_id", *FILE_KEY
    )
    return violations.select("row_id", "column_name", *FILE_KEY, "rule", "bad_value")


def clean_card_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid debit rows with typed columns, lowercased text and a merchant key."""
    statement_rows = Tables(spark, data_dir).statement_rows
    return cards.clean_purchases(
        statement_rows.select("row_id", *FILE_KEY, *STATEMENT_FIELDS.names)
    )


def number_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign sequence numbers to identical purchases within each file."""
    numbered = cards.number_occurrences(clean_card_rows(spark, data_dir))
    return numbered.select("row_id", *FILE_KEY, *cards.PURCHASE_KEY, "sequence_no")


def dedup_overlapping_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate purchases across overlapping downloads, keeping genuine repeat purchases."""
    numbered = cards.number_occurrences(
        cards.clean_purchases(Tables(spark, data_dir).statement_rows)
    )
    projected = numbered.select(
        *LEDGER_KEY, "row_id", "file_id", "card_number", "arrived_at"
    )
    return cards.deduplicate_downloads(projected).drop("arrived_at")


def reconcile_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-file control totals that account for every row."""
    tables = Tables(spark, data_dir)
    return audits.reconcile_statements(tables.statement_rows, tables.history)


def statement_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges of three weeks or more not covered by any of a household's downloads."""
    return audits.find_coverage_gaps(Tables(spark, data_dir).statement_rows)


def statement_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each household's downloads into connected components linked by shared purchases."""
    groups = overlaps.find_overlap_groups(clean_card_rows(spark, data_dir))
    return groups.select(
        *FILE_KEY,
        "overlapping_files",
        "group_file_id",
        "group_files",
        "first_date",
        "last_date"
    )
