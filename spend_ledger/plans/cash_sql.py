"""DuckDB SQL equivalents of :mod:`spend_ledger.plans.cash`."""

from spend_ledger.plans.cards_sql import VOCABULARY_CTES

ENTRY_CTES = r"""
usable AS (
    SELECT *, body ->> '$.next_cursor' AS next_cursor, json_extract(body, '$.results[*]') AS results
    FROM (SELECT * EXCLUDE (response_body), try_cast(response_body AS JSON) AS body
          FROM cash_pages WHERE http_status = 200)
    WHERE json_type(body, '$.results') = 'ARRAY'),
raw_entries AS (
    SELECT response_id, entry_no, fetch_id, household_id, fetched_at, entry ->> '$.id' AS entry_id,
        entry ->> '$.properties.person_or_business.title[0].plain_text' AS payee,
        entry ->> '$.properties.date.date.start' AS date_text,
        entry ->> '$.properties.category.select.name' AS category_name,
        nullif((entry -> '$.properties.debit.number')::VARCHAR, 'null') AS debit_json,
        nullif((entry -> '$.properties.credit.number')::VARCHAR, 'null') AS credit_json
    FROM (SELECT response_id, fetch_id, household_id, fetched_at, unnest(results) AS entry,
              generate_subscripts(results, 1)::INT AS entry_no FROM usable)),
entries AS (
    SELECT *,
        CASE WHEN regexp_matches(date_text, '^\d{4}-\d\d-\d\d') AND date_text NOT LIKE '0000%'
             THEN try_cast(date_text[:10] AS DATE) END AS txn_date,
        CASE WHEN regexp_matches(debit_json, '^-?\d|^"-?\d+(\.\d+)?"$')
             THEN try_cast(trim(debit_json, '"') AS DECIMAL(18,2)) END AS debit,
        CASE WHEN regexp_matches(credit_json, '^-?\d|^"-?\d+(\.\d+)?"$')
             THEN try_cast(trim(credit_json, '"') AS DECIMAL(18,2)) END AS credit
    FROM raw_entries)"""

# The enclosing query must define vocabulary before these CTEs.
VALID_ENTRY_CTES = f"""{ENTRY_CTES},
entry_violations AS (
    FROM (SELECT response_id, entry_no, unnest(['payee', 'txn_date', 'category', 'debit', 'credit']) AS column_name,
              household_id, unnest([
                  CASE WHEN coalesce(payee, '') = '' THEN 'missing' END,
                  CASE WHEN coalesce(date_text, '') = '' THEN 'missing' WHEN txn_date IS NULL THEN 'type' END,
                  CASE WHEN coalesce(category_name, '') = '' THEN 'missing'
                       WHEN lower(category_name) NOT IN (FROM vocabulary) THEN 'vocabulary' END,
                  CASE WHEN debit_json IS NOT NULL AND debit IS NULL THEN 'type' END,
                  CASE WHEN credit_json IS NOT NULL AND credit IS NULL THEN 'type' END]) AS rule
          FROM entries)
    WHERE rule IS NOT NULL),
valid_entries AS (FROM entries ANTI JOIN entry_violations USING (response_id, entry_no))"""

FETCH_CTES = f"""{ENTRY_CTES},
answered AS (
    SELECT household_id, fetch_id, count(*) AS usable_responses,
        bool_or(start_cursor IS NULL) AND bool_or(next_cursor IS NULL)
            AND list_has_all(list(start_cursor), list(next_cursor)) AS is_complete
    FROM usable GROUP BY ALL),
fetches AS (
    FROM (SELECT household_id, fetch_id, count(*) AS responses, min(fetched_at) AS started_at
          FROM cash_pages GROUP BY ALL)
    LEFT JOIN answered USING (household_id, fetch_id))"""

FLATTEN_CASH_JSON = f"""
WITH {ENTRY_CTES}
SELECT response_id, entry_no, fetch_id, household_id, entry_id, payee, date_text, txn_date, category_name, debit, credit
FROM entries"""

VALIDATE_CASH_ENTRIES = (
    f"WITH {VOCABULARY_CTES}, {VALID_ENTRY_CTES} FROM entry_violations"
)

NUMBER_CASH_OCCURRENCES = f"""
WITH {VOCABULARY_CTES}, {VALID_ENTRY_CTES},
kept AS (
    FROM valid_entries
    QUALIFY entry_id IS NULL
        OR row_number() OVER (PARTITION BY household_id, fetch_id, entry_id ORDER BY response_id, entry_no) = 1)
SELECT response_id, entry_no, household_id, fetch_id, txn_date, lower(payee)
    AS business_or_person_original, debit, credit,
    (row_number() OVER (PARTITION BY household_id, fetch_id, txn_date, lower(payee), debit, credit
                        ORDER BY response_id, entry_no))::INT AS sequence_no
FROM kept"""

AUDIT_CASH_FETCHES = f"""
WITH {FETCH_CTES},
ids AS (SELECT household_id, fetch_id, count(DISTINCT entry_id) AS entry_ids FROM entries GROUP BY ALL)
SELECT household_id, fetch_id, responses, responses - coalesce(usable_responses, 0) AS unusable_responses,
    coalesce(entry_ids, 0) AS entries, coalesce(is_complete, false) AS is_complete
FROM fetches LEFT JOIN ids USING (household_id, fetch_id)"""

FOLLOW_CASH_CURSORS = f"""
WITH RECURSIVE {ENTRY_CTES},
links AS (
    SELECT household_id, fetch_id, response_id, start_cursor, next_cursor, len(results) AS size FROM usable
    QUALIFY row_number() OVER (PARTITION BY household_id, fetch_id, start_cursor ORDER BY response_id) = 1),
walk AS (
    SELECT *, [response_id] AS visited, 0::BIGINT AS entries_before FROM links WHERE start_cursor IS NULL
    UNION ALL
    SELECT l.*, list_append(w.visited, l.response_id), w.entries_before + w.size
    FROM walk w JOIN links l
        ON l.household_id = w.household_id AND l.fetch_id = w.fetch_id AND l.start_cursor = w.next_cursor
    WHERE NOT list_contains(w.visited, l.response_id))
SELECT household_id, fetch_id, len(visited)::INT AS page_no, response_id, size AS entries, entries_before FROM walk"""

CASH_ENTRY_CHANGES = f"""
WITH {FETCH_CTES},
pairs AS (
    SELECT household_id, fetch_id AS later,
        lag(fetch_id) OVER (PARTITION BY household_id ORDER BY started_at, fetch_id) AS earlier
    FROM fetches WHERE is_complete QUALIFY earlier IS NOT NULL),
states AS (
    SELECT household_id, fetch_id, entry_id, (payee, date_text, category_name, debit, credit) AS content
    FROM entries WHERE entry_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY household_id, fetch_id, entry_id ORDER BY response_id, entry_no) = 1),
sides AS (FROM pairs JOIN states USING (household_id))
SELECT household_id, later AS fetch_id, entry_id, earlier AS previous_fetch_id,
    CASE WHEN a.fetch_id IS NULL THEN 'added' WHEN b.fetch_id IS NULL THEN 'deleted' ELSE 'edited' END AS change_kind
FROM (FROM sides WHERE fetch_id = earlier) a
FULL JOIN (FROM sides WHERE fetch_id = later) b USING (household_id, later, earlier, entry_id)
WHERE a.content IS DISTINCT FROM b.content"""

REMOVE_STALE_CASH_ROWS = f"""
WITH {FETCH_CTES},
latest AS (
    FROM fetches WHERE is_complete
    QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY started_at DESC, fetch_id DESC) = 1)
SELECT row_id, household_id, txn_date, business_or_person_original, debit, credit
FROM transaction_history h JOIN latest f USING (household_id)
WHERE card_number = -1 AND business_or_person_original IS NOT NULL
    AND txn_date < make_timestamp(epoch_us(started_at))::DATE
    AND NOT EXISTS (
        FROM entries e
        WHERE e.household_id = h.household_id AND e.fetch_id = f.fetch_id AND e.txn_date = h.txn_date
            AND e.debit IS NOT DISTINCT FROM h.debit AND lower(e.payee) = h.business_or_person_original)"""

CASH_CARD_DUPLICATES = rf"""
WITH {FETCH_CTES},
latest AS (
    FROM fetches WHERE is_complete
    QUALIFY row_number() OVER (PARTITION BY household_id ORDER BY started_at DESC, fetch_id DESC) = 1),
current_entries AS (
    FROM entries SEMI JOIN latest USING (household_id, fetch_id)
    QUALIFY entry_id IS NULL
        OR row_number() OVER (PARTITION BY household_id, entry_id ORDER BY response_id, entry_no) = 1),
noted AS (
    SELECT household_id, txn_date, debit, lower(payee) AS payee, entry_id, response_id, entry_no,
        regexp_replace(lower(payee), '\PL', '', 'g') AS letters
    FROM current_entries ANTI JOIN ({VALIDATE_CASH_ENTRIES}) USING (response_id, entry_no))
SELECT household_id, txn_date, debit, payee AS business_or_person_original, entry_id, count(*) AS card_rows,
    min(row_id) AS first_card_row_id,
    CASE WHEN bool_or(payee = h.business_or_person_original AND sequence_no = 1) THEN 'replaces' ELSE 'doubles' END
        AS effect
FROM noted JOIN transaction_history h USING (household_id, txn_date, debit)
WHERE card_number <> -1 AND letters <> ''
    AND letters = regexp_replace(lower(h.business_or_person_original), '\PL', '', 'g')
GROUP BY household_id, txn_date, debit, payee, entry_id, response_id, entry_no"""
