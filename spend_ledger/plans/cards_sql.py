"""DuckDB SQL equivalents of :mod:`spend_ledger.plans.cards`. ``*_CTES`` are shared common table expressions."""

LEDGER_KEY = "household_id, txn_date, business_or_person_original, debit, sequence_no"

VOCABULARY_CTES = "vocabulary AS (SELECT DISTINCT category FROM spend_categories WHERE category IS NOT NULL)"

FILE_CTES = r"""
file_texts AS (
    SELECT *, coalesce(array_to_string(list_transform(
        regexp_extract_all(hex(file_bytes), '..'), lambda pair: chr(('0x' || pair)::INT)), ''), '') AS text
    FROM statement_files),
file_lines AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS row_no
    FROM (SELECT file_id, list_filter(list_transform(
                  regexp_extract_all(text, '(?:"[^"]*"|[^\n])*\n?'), lambda line: regexp_replace(line, '\r?\n$', '')),
                  lambda line: line <> '') AS lines
          FROM file_texts WHERE lower(file_name) LIKE '%csv')),
file_fields AS (
    SELECT file_id, row_no, list_transform(
        regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda field: nullif(CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END, ''))
            AS fields
    FROM file_lines),
file_verdicts AS (
    SELECT f.*, h.fields AS header,
        list_filter(['Transaction Date', 'Posted Date', 'Card No.', 'Description', 'Category', 'Debit', 'Credit'],
                    lambda heading: list_position(h.fields, heading) IS NULL) AS lacking,
        CASE WHEN lower(file_name) NOT LIKE '%csv' THEN 'ignored'
             WHEN regexp_full_match(text, '[\r\n]*') THEN 'empty'
             WHEN len(lacking) > 0 THEN 'bad_header' ELSE 'accepted' END AS verdict
    FROM file_texts f LEFT JOIN file_fields h ON h.file_id = f.file_id AND h.row_no = 0),
file_records AS (
    SELECT file_id, row_no, household_id, arrived_at,
        fields[list_position(header, 'Transaction Date')] AS transaction_date,
        fields[list_position(header, 'Posted Date')] AS posted_date,
        fields[list_position(header, 'Card No.')] AS card_no,
        fields[list_position(header, 'Description')] AS description,
        fields[list_position(header, 'Category')] AS category,
        fields[list_position(header, 'Debit')] AS debit,
        fields[list_position(header, 'Credit')] AS credit
    FROM file_verdicts JOIN file_fields USING (file_id) WHERE verdict = 'accepted' AND row_no > 0)"""

# The enclosing query must define card_rows before these CTEs.
CLEANING_CTES = r"""
card_fields AS (
    SELECT row_id, household_id, file_id,
        unnest(['transaction_date', 'posted_date', 'card_no', 'description', 'category', 'debit', 'credit'])
            AS column_name,
        nullif(unnest([transaction_date, posted_date, card_no, description, category, debit, credit]), '') AS value
    FROM card_rows),
card_violations AS (
    SELECT row_id, column_name, household_id, file_id,
        CASE WHEN value IS NULL THEN 'missing' ELSE 'type' END AS rule, value AS bad_value
    FROM card_fields
    WHERE CASE WHEN value IS NULL THEN column_name NOT IN ('debit', 'credit')
               WHEN column_name LIKE '%date' THEN NOT regexp_full_match(value, '\d{4}-\d\d-\d\d')
                   OR value LIKE '0000%' OR try_cast(value AS DATE) IS NULL
               WHEN column_name = 'card_no' THEN NOT regexp_full_match(value, '\d{1,9}')
               WHEN column_name IN ('debit', 'credit') THEN NOT regexp_full_match(value, '-?\d{1,15}(\.\d+)?') END),
cleaned AS (
    SELECT row_id, household_id, file_id, arrived_at,
        try_cast(transaction_date AS DATE) AS txn_date, try_cast(posted_date AS DATE) AS posted_date,
        try_cast(card_no AS INT) AS card_number,
        lower(description) AS business_or_person_original, lower(category) AS category_original,
        try_cast(debit AS DECIMAL(18,2)) AS debit, try_cast(credit AS DECIMAL(18,2)) AS credit,
        regexp_replace(lower(description), '[\p{Nd}#]', '', 'g') AS business_or_person
    FROM card_rows ANTI JOIN card_violations USING (row_id)),
purchases AS (
    SELECT *, (row_number() OVER (
        PARTITION BY household_id, file_id, txn_date, card_number, business_or_person_original, debit
        ORDER BY row_id))::INT AS sequence_no
    FROM cleaned WHERE debit IS NOT NULL)"""

PURCHASE_CTES = f"""
card_rows AS (FROM statement_rows), {CLEANING_CTES},
distinct_purchases AS (
    SELECT *, count(*) OVER (PARTITION BY {LEDGER_KEY}) AS copies FROM purchases
    QUALIFY row_number() OVER (PARTITION BY {LEDGER_KEY} ORDER BY arrived_at DESC, row_id) = 1)"""

DISCOVER_STATEMENTS = f"""
WITH {FILE_CTES}
SELECT file_id, household_id, file_name, octet_length(file_bytes) AS size_bytes, verdict,
    CASE WHEN verdict = 'bad_header' THEN array_to_string(lacking, '|') END AS missing_columns
FROM file_verdicts"""

READ_CARD_STATEMENTS = (
    f"WITH {FILE_CTES} SELECT * EXCLUDE (arrived_at) FROM file_records"
)

VALIDATE_CARD_ROWS = f"WITH {PURCHASE_CTES} FROM card_violations"

CLEAN_CARD_ROWS = f"WITH {PURCHASE_CTES} SELECT * EXCLUDE (arrived_at, posted_date, sequence_no) FROM purchases"

NUMBER_OCCURRENCES = f"""
WITH {PURCHASE_CTES}
SELECT row_id, household_id, file_id, txn_date, card_number, business_or_person_original, debit, sequence_no
FROM purchases"""

DEDUP_OVERLAPPING_STATEMENTS = f"""
WITH {PURCHASE_CTES} SELECT {LEDGER_KEY}, row_id, file_id, card_number, copies FROM distinct_purchases"""

RECONCILE_STATEMENTS = f"""
WITH {PURCHASE_CTES},
known AS (FROM purchases SEMI JOIN transaction_history USING ({LEDGER_KEY})),
classed AS (
    SELECT r.household_id, r.file_id, c.debit,
        CASE WHEN c.row_id IS NULL THEN 'invalid' WHEN c.debit IS NULL THEN 'no_debit'
             WHEN r.row_id IN (SELECT row_id FROM known) THEN 'known' ELSE 'new' END AS class
    FROM statement_rows r LEFT JOIN cleaned c ON c.row_id = r.row_id)
SELECT household_id, file_id, count(*) AS rows_read,
    count(*) FILTER (class = 'invalid') AS invalid_rows, count(*) FILTER (class = 'no_debit') AS no_debit_rows,
    count(*) FILTER (class = 'known') AS known_rows, count(*) FILTER (class = 'new') AS new_rows,
    coalesce(sum(debit) FILTER (class = 'known'), 0)::DECIMAL(28,2) AS known_debit,
    coalesce(sum(debit) FILTER (class = 'new'), 0)::DECIMAL(28,2) AS new_debit
FROM classed GROUP BY ALL"""

STATEMENT_COVERAGE_GAPS = f"""
WITH {PURCHASE_CTES},
spans AS (
    SELECT household_id, min(posted_date) AS opens, max(posted_date) AS closes
    FROM cleaned GROUP BY household_id, file_id),
gaps AS (
    SELECT a.household_id, a.closes + 1 AS gap_start, min(b.opens) - 1 AS gap_end
    FROM spans a JOIN spans b ON a.household_id = b.household_id AND b.closes > a.closes GROUP BY ALL)
SELECT *, (gap_end - gap_start + 1)::INT AS gap_days FROM gaps WHERE gap_days >= 21"""

STATEMENT_OVERLAP_GROUPS = f"""
WITH RECURSIVE {PURCHASE_CTES},
touching AS (
    SELECT DISTINCT household_id, a.file_id, b.file_id AS other
    FROM purchases a JOIN purchases b USING (household_id, txn_date, card_number, business_or_person_original, debit)),
connected AS (
    FROM touching
    UNION
    SELECT c.household_id, c.file_id, t.other
    FROM connected c JOIN touching t ON t.household_id = c.household_id AND t.file_id = c.other),
spans AS (
    SELECT household_id, file_id AS other, min(txn_date) AS opens, max(txn_date) AS closes FROM purchases GROUP BY ALL),
direct AS (SELECT household_id, file_id, count(*) - 1 AS overlapping_files FROM touching GROUP BY ALL)
SELECT household_id, file_id, overlapping_files, min(other) AS group_file_id, count(*) AS group_files,
    min(opens) AS first_date, max(closes) AS last_date
FROM connected JOIN spans USING (household_id, other) JOIN direct USING (household_id, file_id) GROUP BY ALL"""
