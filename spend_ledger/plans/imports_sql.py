"""DuckDB SQL equivalents of :mod:`spend_ledger.plans.imports`."""

from spend_ledger.plans.cards_sql import (
    CLEANING_CTES,
    FILE_CTES,
    LEDGER_KEY,
    VOCABULARY_CTES,
)
from spend_ledger.plans.cash_sql import NUMBER_CASH_OCCURRENCES, VALID_ENTRY_CTES
from spend_ledger.plans.categories_sql import CATEGORY_CTES, DECISION_CTES, LABEL_CTES
from spend_ledger.plans.ledger_sql import COLUMNS, VALID_ROW_CTES, VALIDATE_LEDGER

_IMPORT_CTES = f"""{LABEL_CTES}, {FILE_CTES},
card_rows AS (SELECT *, row_number() OVER (ORDER BY file_id, row_no) AS row_id FROM file_records),
{CLEANING_CTES}, {DECISION_CTES}, {VALID_ENTRY_CTES}, {VALID_ROW_CTES},
from_cards AS (
    SELECT {COLUMNS}, 0 AS source, row_number() OVER (ORDER BY arrived_at DESC, row_id) AS place
    FROM categorized WHERE category IS NOT NULL),
from_cash AS (
    SELECT household_id, txn_date, -1 AS card_number, lower(payee) AS business_or_person_original,
        lower(category_name) AS category_original, debit, credit, lower(payee) AS business_or_person,
        lower(category_name) AS category, 1 AS sequence_no, 1 AS source,
        row_number() OVER (ORDER BY fetched_at DESC, response_id, entry_no) AS place
    FROM valid_entries),
from_ledger AS (SELECT {COLUMNS}, 2 AS source, row_id AS place FROM stored)"""

_DEDUP_CLAUSE = (
    f"QUALIFY row_number() OVER (PARTITION BY {LEDGER_KEY} ORDER BY source, place) = 1"
)

IMPORT_CARD_STATEMENTS = f"""
WITH {_IMPORT_CTES} SELECT {COLUMNS} FROM (FROM from_cards UNION ALL FROM from_ledger) {_DEDUP_CLAUSE}"""

RELEASE_REVIEW_QUEUE = IMPORT_CARD_STATEMENTS

IMPORT_CASH_ENTRIES = f"""
WITH {_IMPORT_CTES} SELECT {COLUMNS} FROM (FROM from_cash UNION ALL FROM from_ledger) {_DEDUP_CLAUSE}"""

IMPORT_CASH_WITH_REPEATS = f"""
WITH {_IMPORT_CTES},
numbered AS (
    SELECT response_id, entry_no, row_number() OVER (ORDER BY fetched_at DESC, response_id, entry_no) AS place
    FROM valid_entries),
repeats AS (
    SELECT c.* REPLACE (
        (row_number() OVER (PARTITION BY n.household_id, fetch_id, n.txn_date, n.business_or_person_original, n.debit
                            ORDER BY response_id, entry_no))::INT AS sequence_no)
    FROM from_cash c JOIN numbered USING (place) JOIN ({NUMBER_CASH_OCCURRENCES}) n USING (response_id, entry_no))
SELECT {COLUMNS} FROM (FROM repeats UNION ALL FROM from_ledger) {_DEDUP_CLAUSE}"""

CONSOLIDATE_SOURCES = f"""
WITH {_IMPORT_CTES}
SELECT {COLUMNS} FROM (FROM from_cards UNION ALL FROM from_cash UNION ALL FROM from_ledger) {_DEDUP_CLAUSE}"""

WRITE_IMPORT_SNAPSHOT = f"""
WITH {CATEGORY_CTES}
SELECT 'transactions_2025-03-31' AS snapshot_name, row_id, {COLUMNS} FROM categorized WHERE category IS NOT NULL"""

VIOLATION_REPORT = f"""
WITH {_IMPORT_CTES}
SELECT table_name, column_name, rule, count(*) AS violations
FROM (SELECT 'statement_files' AS table_name, column_name, rule FROM card_violations
      UNION ALL SELECT 'statement_files', 'file_bytes', verdict FROM file_verdicts
                WHERE verdict IN ('empty', 'bad_header')
      UNION ALL SELECT 'cash_pages', column_name, rule FROM entry_violations
      UNION ALL SELECT 'cash_pages', 'response_body',
                    CASE WHEN http_status = 200 THEN 'unreadable_body' WHEN http_status IS NULL THEN 'no_response'
                         ELSE 'http_error' END
                FROM cash_pages ANTI JOIN usable USING (response_id)
      UNION ALL SELECT 'transaction_history', column_name, rule FROM ({VALIDATE_LEDGER}))
GROUP BY ALL"""

IMPORT_INBOX_STRICTLY = f"""
WITH {_IMPORT_CTES},
counted AS (
    SELECT household_id, bad_files, accepted,
        (SELECT count(*) FROM card_violations v WHERE v.household_id = f.household_id) AS record_violations,
        (SELECT count(*) FROM ({VALIDATE_LEDGER}) v WHERE v.household_id = f.household_id) AS ledger_violations,
        (SELECT count(category) FROM categorized c WHERE c.household_id = f.household_id) AS new_rows,
        (SELECT count(*) - count(category) FROM categorized c WHERE c.household_id = f.household_id) AS queued
    FROM (SELECT household_id, count(*) FILTER (verdict IN ('empty', 'bad_header')) AS bad_files,
              count(*) FILTER (verdict = 'accepted') AS accepted
          FROM file_verdicts GROUP BY household_id) f),
judged AS (
    SELECT *, CASE WHEN bad_files + record_violations + ledger_violations > 0 THEN 'refused'
                   WHEN new_rows = 0 THEN 'nothing_new' ELSE 'imported' END AS outcome
    FROM counted),
imported AS (FROM judged WHERE outcome = 'imported'),
merged AS (FROM (FROM from_cards UNION ALL FROM from_ledger) {_DEDUP_CLAUSE}),
kept AS (
    SELECT household_id, count(*) AS ledger_rows, sum(debit) AS total_debit
    FROM (SELECT household_id, debit FROM merged SEMI JOIN imported USING (household_id)
          UNION ALL SELECT household_id, debit FROM transaction_history ANTI JOIN imported USING (household_id))
    GROUP BY household_id)
SELECT household_id, outcome, bad_files, record_violations, ledger_violations,
    if(outcome = 'refused', 0, new_rows) AS snapshot_rows, if(outcome = 'refused', 0, queued) AS queued_purchases,
    if(outcome = 'refused', 0, accepted) AS files_consumed, coalesce(ledger_rows, 0) AS ledger_rows,
    coalesce(total_debit, 0)::DECIMAL(28,2) AS total_debit
FROM judged LEFT JOIN kept USING (household_id)"""

_EXTENDED_VOCABULARY_CTES = f"""listed_{VOCABULARY_CTES},
vocabulary AS (FROM listed_vocabulary UNION VALUES ('presents'), ('sundries'))"""

READMIT_QUARANTINED_ROWS = f"""
WITH {_IMPORT_CTES.replace(VOCABULARY_CTES, _EXTENDED_VOCABULARY_CTES)}
SELECT {COLUMNS}, category NOT IN (FROM listed_vocabulary) AS readmitted
FROM (FROM from_cash UNION ALL FROM from_ledger) {_DEDUP_CLAUSE}"""
