"""DuckDB SQL equivalents of :mod:`spend_ledger.plans.streams`. Each stream's final output matches its batch job's."""

from spend_ledger.plans.cards_sql import PURCHASE_CTES
from spend_ledger.plans.categories_sql import CATEGORY_CTES
from spend_ledger.plans.imports_sql import IMPORT_CARD_STATEMENTS, IMPORT_CASH_ENTRIES
from spend_ledger.plans.reports_sql import STATEMENTS_TO_MONTHLY_SPEND

INGEST_INBOX_INCREMENTALLY = IMPORT_CARD_STATEMENTS

STREAM_CASH_UPSERTS = f"SELECT * FROM ({IMPORT_CASH_ENTRIES}) WHERE card_number = -1"

STREAM_MONTHLY_SPEND = STATEMENTS_TO_MONTHLY_SPEND

STREAM_REVIEW_BACKLOG = f"""
WITH {CATEGORY_CTES}
SELECT household_id, count(*) FILTER (decided_by = 'human') AS released_purchases,
    count(*) FILTER (decided_by = 'none') AS waiting_purchases,
    count(DISTINCT business_or_person) FILTER (decided_by = 'none') AS waiting_merchants,
    coalesce(sum(debit) FILTER (decided_by = 'none'), 0)::DECIMAL(28,2) AS waiting_debit
FROM categorized WHERE decided_by IN ('human', 'none') GROUP BY ALL"""

STREAM_VIOLATION_REPORT = f"""
WITH {PURCHASE_CTES},
arrivals AS (
    SELECT row_id, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_day,
        count(*) OVER (PARTITION BY arrival_day) AS rows_checked
    FROM statement_rows)
SELECT arrival_day, column_name, rule, count(*) AS violations, min(row_id) AS first_row_id, rows_checked
FROM card_violations JOIN arrivals USING (row_id) GROUP BY ALL"""
