"""Streaming report of data quality violations in incoming statement rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct, when
from pyspark.sql.types import StructType

from spend_ledger.functions.dates import utc_date
from spend_ledger.operators.cards import statement_checks
from spend_ledger.operators.validation import require_columns
from spend_ledger.schemas import STATEMENT_ROWS
from spend_ledger.sources.store import Store, TableWrite
from spend_ledger.streaming.runner import run_available_now

VIOLATION_REPORT_TABLE = "live/violation_report"

_STATE_PARTITIONS = 4
_REPORT_SCHEMA = "arrival_day date, column_name string, rule string, violations long, first_row_id long, rows_checked long"


def track_violations(store: Store, statement_rows: DataFrame) -> None:
    """Count violations per UTC arrival day, column and rule.

    The counts are kept in Spark's state store, one row per day. Each micro-batch overwrites the whole
    report, so a replay cannot double-count.
    """
    rule_aggs = [
        struct(
            lit(rule.column).alias("column_name"),
            lit(rule.name).alias("rule"),
            count_if(rule.broken).alias("violations"),
            F.min(when(rule.broken, col("row_id"))).alias("first_row_id"),
        )
        for rule in statement_checks().rules
    ]
    daily_counts = (
        require_columns(statement_rows, STATEMENT_ROWS)
        .groupBy(utc_date("arrived_at").alias("arrival_day"))
        .agg(array(*rule_aggs).alias("tallies"), count("*").alias("rows_checked"))
    )

    def write_report(batch: DataFrame, _: int) -> None:
        report = batch.select("arrival_day", inline("tallies"), "rows_checked").filter(
            col("violations") > 0
        )
        store.commit([TableWrite(VIOLATION_REPORT_TABLE, report)])

    run_available_now(
        daily_counts,
        store,
        "violation_report",
        write_report,
        output_mode="complete",
        state_partitions=_STATE_PARTITIONS,
    )


def violation_report(store: Store) -> DataFrame:
    return store.read(
        VIOLATION_REPORT_TABLE, or_empty=StructType.fromDDL(_REPORT_SCHEMA)
    )
