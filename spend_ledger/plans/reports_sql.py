"""DuckDB SQL queries that compute exact results for :mod:`spend_ledger.plans.reports`."""

from spend_ledger.plans.cards_sql import PURCHASE_CTES
from spend_ledger.plans.categories_sql import CATEGORY_CTES, MERCHANT_KEY

_DEBIT_CTES = """
debits AS (
    SELECT *, year(txn_date)::INT AS spend_year, date_trunc('month', txn_date)::DATE AS month_start
    FROM transaction_history WHERE txn_date IS NOT NULL AND debit IS NOT NULL)"""

_TOTALS = "count(*) AS purchases, sum(debit)::DECIMAL(28,2) AS spend"

SPENDING_OVERVIEW = f"""
WITH {_DEBIT_CTES}
SELECT household_id, 'month' AS period_kind, spend_year, month(txn_date)::INT AS spend_month, {_TOTALS}
FROM debits GROUP BY ALL
UNION ALL SELECT household_id, 'year', spend_year, NULL, {_TOTALS} FROM debits GROUP BY ALL
UNION ALL SELECT household_id, 'all', NULL, NULL, {_TOTALS} FROM debits GROUP BY ALL"""

MONTHLY_SPEND_BY_CATEGORY = f"""
WITH {_DEBIT_CTES}
SELECT *, spend::DOUBLE / nullif(sum(spend) OVER (PARTITION BY household_id, month_start), 0)::DOUBLE AS month_share
FROM (SELECT household_id, month_start, category, {_TOTALS} FROM debits GROUP BY ALL)"""

YEAR_OVER_YEAR = f"""
WITH {_DEBIT_CTES},
years AS (SELECT household_id, category, spend_year, {_TOTALS} FROM debits WHERE category IS NOT NULL GROUP BY ALL)
SELECT y.household_id, y.category, y.spend_year, y.spend, p.spend AS prior_spend,
    (y.spend - p.spend)::DECIMAL(28,2) AS spend_change, y.spend::DOUBLE / nullif(p.spend, 0)::DOUBLE AS spend_ratio
FROM years y LEFT JOIN years p
    ON p.household_id = y.household_id AND p.category = y.category AND p.spend_year = y.spend_year - 1"""

SPEND_BY_ACCOUNT = """
SELECT *, spend::DOUBLE / nullif(sum(spend) OVER (PARTITION BY household_id, spend_year), 0)::DOUBLE AS year_share
FROM (SELECT household_id, year(txn_date)::INT AS spend_year, card_number,
          CASE WHEN card_number = -1 THEN 'cash' ELSE 'card' END AS account_kind, count(*) AS transactions,
          coalesce(sum(debit), 0)::DECIMAL(28,2) AS spend, coalesce(sum(credit), 0)::DECIMAL(28,2) AS received
      FROM transaction_history WHERE txn_date IS NOT NULL AND card_number IS NOT NULL GROUP BY ALL)"""

TOP_MERCHANTS = f"""
WITH {_DEBIT_CTES}
SELECT household_id, spend_year,
    (row_number() OVER (PARTITION BY household_id, spend_year ORDER BY spend DESC, business_or_person))::INT
        AS spend_rank,
    business_or_person, spend, purchases, last_date
FROM (SELECT {MERCHANT_KEY}, spend_year, {_TOTALS}, max(txn_date) AS last_date
      FROM debits WHERE business_or_person IS NOT NULL GROUP BY ALL)
QUALIFY spend_rank <= 5"""

SPENDING_TREND = f"""
WITH {_DEBIT_CTES},
calendar AS (
    SELECT household_id, unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE
        AS month_start
    FROM debits GROUP BY household_id),
months AS (
    SELECT household_id, month_start, coalesce(sum(debit), 0)::DECIMAL(28,2) AS spend
    FROM calendar LEFT JOIN debits USING (household_id, month_start) GROUP BY ALL)
SELECT *,
    (sum(spend) OVER (PARTITION BY household_id, year(month_start) ORDER BY month_start))::DECIMAL(28,2)
        AS year_to_date,
    CASE WHEN count(*) OVER twelve = 12 THEN sum(spend) OVER twelve END::DECIMAL(28,2) AS trailing_12,
    lag(spend, 12) OVER (PARTITION BY household_id ORDER BY month_start) AS year_before
FROM months WINDOW twelve AS (PARTITION BY household_id ORDER BY month_start ROWS 11 PRECEDING)"""

ISSUER_CATEGORY_CROSSWALK = """
SELECT *, purchases / sum(purchases) OVER (PARTITION BY category_original) AS label_share,
    row_number() OVER (PARTITION BY category_original ORDER BY purchases DESC, category) = 1 AS is_main
FROM (SELECT category_original, category, count(*) AS purchases, count(DISTINCT household_id) AS households,
          sum(debit)::DECIMAL(28,2) AS spend
      FROM transaction_history
      WHERE category_original IS NOT NULL AND category IS NOT NULL AND debit IS NOT NULL AND card_number <> -1
      GROUP BY ALL)"""

STATEMENTS_TO_MONTHLY_SPEND = f"""
WITH {CATEGORY_CTES}
SELECT household_id, date_trunc('month', txn_date)::DATE AS month_start, map_category AS category, {_TOTALS}
FROM distinct_purchases JOIN mapped USING ({MERCHANT_KEY}) GROUP BY ALL"""

NET_SPEND_AFTER_REFUNDS = f"""
WITH {PURCHASE_CTES},
credits AS (
    SELECT DISTINCT {MERCHANT_KEY}, txn_date, business_or_person_original, credit, row_number() OVER (
        PARTITION BY household_id, file_id, txn_date, card_number, business_or_person_original, credit) AS sequence_no
    FROM cleaned WHERE debit IS NULL AND credit > 0),
movements AS (
    SELECT household_id, txn_date, debit FROM distinct_purchases
    UNION ALL BY NAME
    SELECT household_id, txn_date, credit, EXISTS (
        FROM purchases p WHERE p.household_id = c.household_id AND p.business_or_person = c.business_or_person
            AND c.txn_date - p.txn_date BETWEEN 0 AND 90 AND p.debit >= c.credit) AS is_refund
    FROM credits c)
SELECT household_id, date_trunc('month', txn_date)::DATE AS month_start,
    coalesce(sum(debit), 0)::DECIMAL(28,2) AS gross_spend,
    coalesce(sum(credit) FILTER (is_refund), 0)::DECIMAL(28,2) AS refunds,
    coalesce(sum(credit) FILTER (NOT is_refund), 0)::DECIMAL(28,2) AS other_credits,
    (gross_spend - refunds)::DECIMAL(28,2) AS net_spend
FROM movements GROUP BY household_id, month_start"""

RECURRING_CHARGES = f"""
WITH {_DEBIT_CTES},
days AS (
    SELECT {MERCHANT_KEY}, txn_date, max(debit) AS amount
    FROM debits WHERE business_or_person IS NOT NULL AND debit > 0 GROUP BY ALL),
steps AS (
    SELECT *, coalesce(txn_date - lag(txn_date) OVER dated BETWEEN 27 AND 33, false) AS continues,
        amount <> lag(amount) OVER dated AS differs
    FROM days WINDOW dated AS (PARTITION BY {MERCHANT_KEY} ORDER BY txn_date)),
runs AS (SELECT *, count(*) FILTER (NOT continues) OVER (PARTITION BY {MERCHANT_KEY} ORDER BY txn_date) AS run FROM steps)
SELECT {MERCHANT_KEY}, min(txn_date) AS first_date, max(txn_date) AS last_date, count(*) AS charges,
    sum(amount)::DECIMAL(28,2) AS total_amount, arg_max(amount, txn_date) AS last_amount,
    count(*) FILTER (continues AND differs) AS price_changes
FROM runs GROUP BY {MERCHANT_KEY}, run HAVING charges >= 4"""

UNUSUAL_PURCHASES = """
WITH spent AS (FROM transaction_history WHERE category IS NOT NULL AND debit > 0),
medians AS (
    SELECT household_id, category, list(debit ORDER BY debit)[(count(*) + 1) // 2] AS median_debit
    FROM spent GROUP BY ALL HAVING count(*) >= 20),
deviations AS (
    SELECT household_id, category, median_debit,
        list_sort(list(abs(debit - median_debit)))[(count(*) + 1) // 2]::DECIMAL(18,2) AS median_deviation
    FROM spent JOIN medians USING (household_id, category) GROUP BY ALL)
SELECT row_id, household_id, category, debit, median_debit, median_deviation
FROM spent JOIN deviations USING (household_id, category)
WHERE median_deviation > 0 AND debit - median_debit > 15 * median_deviation::DECIMAL(28,2)"""

APPROX_FREQUENT_MERCHANTS = """
SELECT business_or_person, count(*) AS purchases_estimate, (sum(count(*)) OVER ())::BIGINT AS total_purchases
FROM transaction_history WHERE business_or_person IS NOT NULL AND debit IS NOT NULL GROUP BY business_or_person
QUALIFY purchases_estimate > 0.002 * total_purchases"""
