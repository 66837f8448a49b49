"""DuckDB SQL equivalents of :mod:`spend_ledger.plans.categories`."""

from spend_ledger.plans.cards_sql import PURCHASE_CTES, VOCABULARY_CTES

MERCHANT_KEY = "household_id, business_or_person"

_SURROUNDING_SPACE = r"'^[\t-\r\x85\p{Z}]+|[\t-\r\x85\p{Z}]+$'"

LABEL_CTES = f"""{VOCABULARY_CTES},
mapped AS (
    SELECT {MERCHANT_KEY}, min(category) AS map_category FROM merchant_map
    WHERE business_or_person IS NOT NULL AND category IN (FROM vocabulary) GROUP BY ALL),
replies AS (
    SELECT DISTINCT *, lower(regexp_replace(answer, {_SURROUNDING_SPACE}, '', 'g')) AS label FROM model_replies),
typed AS (
    SELECT DISTINCT *, lower(regexp_replace(typed_category, {_SURROUNDING_SPACE}, '', 'g')) AS label
    FROM category_corrections WHERE business_or_person IS NOT NULL),
by_model AS (
    SELECT {MERCHANT_KEY}, first(label ORDER BY replied_at, reply_id) AS model_category FROM replies
    WHERE error_text IS NULL AND label IN (FROM vocabulary) GROUP BY ALL),
by_human AS (
    SELECT {MERCHANT_KEY}, first(label ORDER BY entered_at, correction_id) AS human_category,
        last(label ORDER BY entered_at, correction_id) AS latest_category
    FROM typed WHERE label IN (FROM vocabulary) GROUP BY ALL)"""

# The enclosing query must define the label CTEs and purchases before these CTEs.
DECISION_CTES = f"""
categorized AS (
    SELECT *, coalesce(map_category, model_category, human_category) AS category,
        CASE WHEN map_category IS NOT NULL THEN 'map' WHEN model_category IS NOT NULL THEN 'model'
             WHEN human_category IS NOT NULL THEN 'human' ELSE 'none' END AS decided_by
    FROM purchases LEFT JOIN mapped USING ({MERCHANT_KEY}) LEFT JOIN by_model USING ({MERCHANT_KEY})
    LEFT JOIN by_human USING ({MERCHANT_KEY})),
requests AS (
    SELECT {MERCHANT_KEY}, arg_min(business_or_person_original, row_id) AS description, count(*) AS purchases
    FROM categorized WHERE map_category IS NULL GROUP BY ALL)"""

CATEGORY_CTES = f"{LABEL_CTES}, {PURCHASE_CTES}, {DECISION_CTES}"

LOOKUP_MERCHANT_CATEGORY = f"""
WITH {CATEGORY_CTES}
SELECT row_id, {MERCHANT_KEY}, category_original, debit, map_category AS category,
    (SELECT min(hint_terms) FROM spend_categories s WHERE s.category = map_category) AS hint_terms
FROM categorized"""

CATEGORIZE_PURCHASES = f"""
WITH {CATEGORY_CTES} SELECT row_id, {MERCHANT_KEY}, category_original, category, decided_by FROM categorized"""

LEARN_MERCHANT_MAPPINGS = f"""
WITH {CATEGORY_CTES}
SELECT {MERCHANT_KEY}, map_category AS category, 'map' AS origin FROM mapped
UNION
SELECT {MERCHANT_KEY}, category, decided_by FROM categorized WHERE category IS NOT NULL"""

BUILD_CLASSIFIER_REQUESTS = f"""
WITH {CATEGORY_CTES}
SELECT *, 'A card statement shows the merchant ''' || description || '''. Answer with its category and nothing else.'
    AS question
FROM requests"""

CLASSIFY_UNKNOWN_MERCHANTS = f"""
WITH {CATEGORY_CTES},
terms AS (SELECT category, trim(unnest(string_split(hint_terms, ',')), ' ') AS term FROM spend_categories)
SELECT {MERCHANT_KEY},
    CASE WHEN length(description) <= 100 THEN coalesce(
        (SELECT min(category) FROM terms WHERE term <> '' AND contains(description, term)), 'no category') END
            AS answer,
    CASE WHEN length(description) > 100 THEN 'error'
         WHEN EXISTS (FROM terms WHERE category IS NOT NULL AND term <> '' AND contains(description, term))
             THEN 'accepted'
         ELSE 'rejected' END AS outcome
FROM requests"""

ACCEPT_MODEL_ANSWERS = f"""
WITH {LABEL_CTES}
SELECT reply_id, {MERCHANT_KEY}, label,
    CASE WHEN error_text IS NOT NULL OR answer IS NULL THEN 'error'
         WHEN label IN (FROM vocabulary) THEN 'accepted'
         WHEN label = 'no category' THEN 'declined'
         WHEN label <> '' AND EXISTS (FROM vocabulary WHERE contains(category, label)) THEN 'fragment'
         ELSE 'rejected' END AS verdict
FROM replies"""

REVIEW_QUEUE = f"""
WITH {CATEGORY_CTES},
last_replies AS (
    SELECT {MERCHANT_KEY}, last(error_text IS NOT NULL OR answer IS NULL ORDER BY replied_at, reply_id) AS failed
    FROM replies GROUP BY ALL),
tried AS (SELECT DISTINCT {MERCHANT_KEY}, true AS corrected FROM typed)
SELECT row_id, household_id, txn_date, business_or_person_original, business_or_person, category_original, debit,
    sequence_no,
    CASE WHEN corrected THEN 'invalid_correction' WHEN failed IS NULL THEN 'not_asked'
         WHEN failed THEN 'model_error' ELSE 'invalid_answer' END AS reason
FROM categorized LEFT JOIN last_replies USING ({MERCHANT_KEY}) LEFT JOIN tried USING ({MERCHANT_KEY})
WHERE decided_by = 'none'"""

APPLY_CORRECTIONS = f"""
WITH {CATEGORY_CTES},
tries AS (
    SELECT {MERCHANT_KEY}, coalesce(min(attempt) FILTER (label IN (FROM vocabulary)), count(*)) AS attempts
    FROM (SELECT *, row_number() OVER (PARTITION BY {MERCHANT_KEY} ORDER BY entered_at, correction_id) AS attempt
          FROM typed)
    GROUP BY {MERCHANT_KEY}),
released AS (
    SELECT {MERCHANT_KEY}, count(*) AS freed, sum(debit) AS debit FROM categorized WHERE decided_by = 'human' GROUP BY ALL)
SELECT {MERCHANT_KEY}, human_category AS category, attempts, coalesce(freed, 0) AS released_purchases,
    coalesce(debit, 0)::DECIMAL(28,2) AS released_debit
FROM tries LEFT JOIN by_human USING ({MERCHANT_KEY}) LEFT JOIN released USING ({MERCHANT_KEY})"""

RECATEGORIZE_HISTORY = f"""
WITH {LABEL_CTES}
SELECT row_id, {MERCHANT_KEY}, debit, category AS old_category, latest_category AS new_category
FROM transaction_history JOIN by_human USING ({MERCHANT_KEY})
WHERE card_number <> -1 AND category IS DISTINCT FROM latest_category"""

CATEGORIZATION_COVERAGE = f"""
WITH {CATEGORY_CTES},
months AS (
    SELECT date_trunc('month', txn_date)::DATE AS month_start, decided_by, count(*) AS purchases,
        count(DISTINCT ({MERCHANT_KEY})) AS merchants, sum(debit)::DECIMAL(28,2) AS spend
    FROM categorized GROUP BY ALL)
SELECT *, purchases / sum(purchases) OVER (PARTITION BY month_start) AS purchase_share FROM months"""

MODEL_ANSWER_AGREEMENT = f"""
WITH {LABEL_CTES},
cells AS (
    SELECT human_category, model_category, count(*) AS merchants
    FROM by_human SEMI JOIN replies USING ({MERCHANT_KEY}) LEFT JOIN by_model USING ({MERCHANT_KEY}) GROUP BY ALL)
SELECT *, merchants / sum(merchants) OVER (PARTITION BY human_category) AS share FROM cells"""

CATEGORY_USAGE = f"""
WITH {VOCABULARY_CTES},
carried AS (
    SELECT category, household_id FROM merchant_map UNION SELECT category, household_id FROM transaction_history)
SELECT category, category IN (FROM vocabulary) AS in_vocabulary,
    (SELECT count(*) FROM merchant_map m WHERE m.category = c.category) AS map_rows,
    (SELECT count(*) FROM transaction_history h WHERE h.category = c.category) AS ledger_rows,
    (SELECT count(*) FROM carried u WHERE u.category = c.category) AS households
FROM (FROM vocabulary UNION SELECT category FROM carried) c WHERE category IS NOT NULL"""

_REPLACEMENT_CATEGORY = """CASE WHEN category = 'exercise' THEN 'health care'
    WHEN category IN ('pet care', 'presents') THEN 'merchandise' ELSE category END"""

RETIRE_CATEGORIES = f"""
SELECT household_id, successor AS category, count(row_id) AS ledger_rows, count(*) FILTER (moved) AS moved_rows,
    coalesce(sum(debit), 0)::DECIMAL(28,2) AS total_debit, count(*) - count(row_id) AS map_rows
FROM (SELECT household_id, {_REPLACEMENT_CATEGORY} AS successor, row_id, debit, successor <> category AS moved
      FROM transaction_history
      UNION ALL BY NAME SELECT DISTINCT household_id, {_REPLACEMENT_CATEGORY} AS successor, business_or_person FROM merchant_map)
GROUP BY household_id, successor"""
