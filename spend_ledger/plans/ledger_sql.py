"""DuckDB SQL equivalents of the queries in :mod:`spend_ledger.plans.ledger`."""

from spend_ledger.plans.cards_sql import LEDGER_KEY, VOCABULARY_CTES

COLUMNS = """household_id, txn_date, card_number, business_or_person_original, category_original, debit, credit,
    business_or_person, category, sequence_no"""

_IS_VALID = """txn_date IS NOT NULL AND card_number IS NOT NULL AND business_or_person_original IS NOT NULL
    AND category_original IS NOT NULL AND business_or_person IS NOT NULL AND sequence_no IS NOT NULL
    AND category IN (FROM vocabulary)"""

# These CTEs must follow VOCABULARY_CTES in the query.
VALID_ROW_CTES = f"""
valid_history AS (FROM transaction_history WHERE {_IS_VALID}),
stored AS (FROM valid_history QUALIFY row_number() OVER (PARTITION BY {LEDGER_KEY} ORDER BY row_id) = 1)"""

_BATCH_CTES = f"""{VOCABULARY_CTES}, {VALID_ROW_CTES},
valid_batches AS (FROM import_batches WHERE {_IS_VALID}),
pooled AS (FROM valid_batches UNION ALL BY NAME FROM valid_history)"""

_PRECEDENCE_ORDER = "ORDER BY imported_at DESC NULLS LAST, row_id"

# Requires a checked_rows CTE defined earlier in the query.
_VIOLATION_CTES = """
violations AS (
    SELECT row_id, column_name, household_id, 'missing' AS rule, NULL AS bad_value
    FROM (SELECT row_id, household_id,
              unnest(['txn_date', 'card_number', 'business_or_person_original', 'category_original',
                      'business_or_person', 'category', 'sequence_no']) AS column_name,
              unnest([txn_date::VARCHAR, card_number::VARCHAR, business_or_person_original, category_original,
                      business_or_person, category, sequence_no::VARCHAR]) AS value
          FROM checked_rows)
    WHERE value IS NULL
    UNION ALL
    SELECT row_id, 'category', household_id, 'vocabulary', category FROM checked_rows
    WHERE category IS NOT NULL AND category NOT IN (FROM vocabulary))"""

VALIDATE_LEDGER = f"""
WITH {VOCABULARY_CTES}, checked_rows AS (FROM transaction_history), {_VIOLATION_CTES} FROM violations"""

BATCH_VIOLATIONS = f"""
WITH {VOCABULARY_CTES}, checked_rows AS (FROM import_batches), {_VIOLATION_CTES} FROM violations"""

MERGE_INTO_HISTORY = f"""
WITH {_BATCH_CTES}
SELECT {COLUMNS} FROM pooled QUALIFY row_number() OVER (PARTITION BY {LEDGER_KEY} {_PRECEDENCE_ORDER}) = 1"""

MERGE_HISTORY_FULL_KEY = f"""
WITH {_BATCH_CTES}
SELECT {COLUMNS} FROM pooled QUALIFY row_number() OVER (PARTITION BY {LEDGER_KEY}, card_number,
    credit {_PRECEDENCE_ORDER}) = 1"""

MERGE_CHANGE_LOG = f"""
WITH {_BATCH_CTES},
incoming AS (FROM valid_batches QUALIFY row_number() OVER (PARTITION BY {LEDGER_KEY} {_PRECEDENCE_ORDER}) = 1)
SELECT n.household_id, n.txn_date, n.business_or_person_original, n.debit, n.sequence_no,
    CASE WHEN o.row_id IS NULL THEN 'insert'
         WHEN (n.card_number, n.category_original, n.credit, n.business_or_person, n.category) IS NOT DISTINCT FROM
              (o.card_number, o.category_original, o.credit, o.business_or_person, o.category) THEN 'unchanged'
         ELSE 'update' END AS change_kind,
    o.category AS old_category, n.category AS new_category, n.batch_id
FROM incoming n LEFT JOIN stored o ON o.household_id = n.household_id AND o.txn_date = n.txn_date
    AND o.business_or_person_original = n.business_or_person_original AND o.debit IS NOT DISTINCT FROM n.debit
    AND o.sequence_no = n.sequence_no"""

LEDGER_KEY_COLLISIONS = f"""
WITH {_BATCH_CTES}
SELECT {LEDGER_KEY}, count(DISTINCT (card_number, credit)) AS variants, count(DISTINCT card_number) AS cards,
    coalesce(debit::DECIMAL(28,2) * (variants - 1), 0)::DECIMAL(28,2) AS hidden_debit
FROM pooled GROUP BY {LEDGER_KEY} HAVING variants > 1"""

GATE_IMPORT_BATCHES = f"""
WITH {VOCABULARY_CTES}, checked_rows AS (FROM import_batches), {_VIOLATION_CTES}
SELECT b.household_id, batch_id, count(DISTINCT b.row_id) AS batch_rows, count(DISTINCT v.row_id) AS bad_rows,
    count(rule) AS violations,
    string_agg(DISTINCT column_name || ':' || rule, '|' ORDER BY column_name || ':' || rule) AS failed_checks,
    CASE WHEN count(rule) = 0 THEN batch_rows ELSE 0 END AS rows_written
FROM import_batches b LEFT JOIN violations v ON v.row_id = b.row_id GROUP BY b.household_id, batch_id"""

RESUME_INTERRUPTED_MERGE = f"""
WITH {_BATCH_CTES},
offered AS (
    SELECT *, unnest(range(CASE WHEN imported_at IS NULL THEN 0
                                WHEN imported_at < TIMESTAMPTZ '2024-08-01 00:00:00+00' THEN 1
                                WHEN imported_at < TIMESTAMPTZ '2024-11-01 00:00:00+00' THEN 2
                                ELSE 3 END, 4))::INT AS version_no
    FROM pooled),
published AS (FROM offered QUALIFY row_number() OVER (PARTITION BY version_no, {LEDGER_KEY} {_PRECEDENCE_ORDER}) = 1)
SELECT version_no, household_id, category, count(*) AS ledger_rows, coalesce(sum(debit), 0)::DECIMAL(28,2)
    AS total_debit
FROM published GROUP BY ALL"""

REBUILD_HISTORY_FROM_SNAPSHOTS = f"""
WITH {_BATCH_CTES}
SELECT {COLUMNS}, batch_id, count(DISTINCT batch_id) OVER (PARTITION BY {LEDGER_KEY}) AS times_imported
FROM valid_batches WHERE imported_at < TIMESTAMPTZ '2024-10-01 00:00:00+00'
QUALIFY row_number() OVER (PARTITION BY {LEDGER_KEY} {_PRECEDENCE_ORDER}) = 1"""

EXPORT_HISTORY_CSV = f"""
WITH {VOCABULARY_CTES}, {VALID_ROW_CTES}
SELECT household_id,
    row_number() OVER (PARTITION BY household_id ORDER BY txn_date DESC, category, business_or_person, row_id)
        AS line_no,
    txn_date, card_number, business_or_person_original, category_original, debit, credit, business_or_person, category,
    sequence_no
FROM valid_history"""

_CSV_RECORD_EXPR = r"""array_to_string(list_transform(fields, lambda field: CASE
    WHEN field = '' OR regexp_matches(field, '[,"\r\n]') THEN '"' || replace(field, '"', '""') || '"'
    ELSE coalesce(field, '') END), ',')"""

EXPORT_HOUSEHOLD_FILES = f"""
WITH households AS (SELECT household_id FROM transaction_history UNION SELECT household_id FROM merchant_map),
records AS (
    SELECT household_id, 'transactions_history.csv' AS file_name, 0::BIGINT AS line_no,
        ['date', 'card_number', 'business_or_person_original', 'category_original', 'debit', 'credit',
         'business_or_person', 'category', 'sequence'] AS fields
    FROM households
    UNION ALL
    SELECT household_id, 'transactions_history.csv', line_no,
        [txn_date::VARCHAR, card_number::VARCHAR, business_or_person_original, category_original,
         regexp_replace(debit::VARCHAR, '0$', ''), regexp_replace(credit::VARCHAR, '0$', ''), business_or_person,
         category, sequence_no::VARCHAR]
    FROM ({EXPORT_HISTORY_CSV})
    UNION ALL SELECT household_id, 'categorized_businesses.csv', 0, ['business_or_person', 'category'] FROM households
    UNION ALL
    SELECT DISTINCT household_id, 'categorized_businesses.csv', NULL, [business_or_person, category] FROM merchant_map)
SELECT household_id, file_name, line_no, {_CSV_RECORD_EXPR} AS record_text FROM records"""
