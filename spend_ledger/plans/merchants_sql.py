"""DuckDB SQL equivalents of :mod:`spend_ledger.plans.merchants`, using the all-pairs comparisons Spark avoids."""

from spend_ledger.plans.categories_sql import CATEGORY_CTES, LABEL_CTES, MERCHANT_KEY

_STEM = r"regexp_replace(lower(business_or_person), '\P{L}', '', 'g')"

# Requires a keys(stem) CTE. DuckDB's levenshtein counts bytes, so it only prefilters candidate pairs;
# the character-level check then compares the two stems, skipping their first mismatch.
_LINK_CTES = """
stems AS (SELECT DISTINCT stem FROM keys WHERE length(stem) >= 8),
near AS (
    SELECT a.stem AS a, b.stem AS b FROM stems a JOIN stems b ON a.stem[:3] = b.stem[:3]
    UNION
    SELECT a.stem, b.stem FROM stems a JOIN stems b ON a.stem[-3:] = b.stem[-3:]),
links AS (
    SELECT a, b
    FROM (SELECT a, b, list_position(list_transform(range(1, length(a) + 2), lambda i: a[i] = b[i]), false) AS cut
          FROM near WHERE CASE WHEN abs(length(a) - length(b)) <= 1 THEN levenshtein(a, b) <= 4 END)
    WHERE a = b OR a[cut + 1:] = b[cut + 1:] OR a[cut:] = b[cut + 1:] OR a[cut + 1:] = b[cut:])"""

EXPORT_MERCHANT_MAP_CSV = f"SELECT DISTINCT {MERCHANT_KEY}, category FROM merchant_map"

MERCHANT_MAP_CONFLICTS = f"""
WITH {LABEL_CTES},
conflicts AS (
    SELECT {MERCHANT_KEY}, string_agg(DISTINCT category, '|' ORDER BY category) AS categories, count(*) AS map_rows
    FROM merchant_map WHERE business_or_person IS NOT NULL GROUP BY ALL HAVING count(DISTINCT category) > 1)
SELECT {MERCHANT_KEY}, categories, map_category AS chosen_category, map_rows, count(row_id) AS ledger_rows
FROM conflicts LEFT JOIN mapped USING ({MERCHANT_KEY}) LEFT JOIN transaction_history USING ({MERCHANT_KEY}) GROUP BY ALL"""

MERCHANT_CATEGORY_CONSENSUS = f"""
WITH {LABEL_CTES},
tallies AS (SELECT business_or_person, map_category AS category, count(*) AS votes FROM mapped GROUP BY ALL)
SELECT *, (sum(votes) OVER (PARTITION BY business_or_person))::BIGINT AS voters, votes / voters AS agreement
FROM tallies
QUALIFY voters >= 3 AND row_number() OVER (PARTITION BY business_or_person ORDER BY votes DESC, category) = 1"""

MERCHANT_ALIAS_GROUPS = f"""
WITH RECURSIVE
keys AS (SELECT DISTINCT business_or_person, {_STEM} AS stem FROM merchant_map WHERE business_or_person IS NOT NULL),
{_LINK_CTES},
reached AS (
    SELECT a AS stem, a AS origin FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT b, origin FROM reached JOIN links ON a = stem),
roots AS (SELECT stem, min(origin) AS root FROM reached GROUP BY ALL)
SELECT business_or_person, min(business_or_person) OVER alike AS group_key, count(*) OVER alike AS group_size
FROM keys LEFT JOIN roots USING (stem)
WINDOW alike AS (PARTITION BY root, CASE WHEN root IS NULL THEN business_or_person END)"""

SPREAD_CATEGORIES_TO_ALIASES = f"""
WITH RECURSIVE {CATEGORY_CTES},
keys AS (SELECT *, {_STEM} AS stem FROM (FROM mapped UNION ALL SELECT {MERCHANT_KEY}, NULL FROM requests)),
{_LINK_CTES},
edges AS (
    SELECT x.household_id, x.business_or_person AS source, y.business_or_person AS target
    FROM keys x JOIN links ON x.stem = a JOIN keys y ON y.stem = b AND y.household_id = x.household_id),
reached({MERCHANT_KEY}, category, hops) USING KEY ({MERCHANT_KEY}) AS (
    SELECT *, 0 FROM mapped
    UNION ALL
    SELECT e.household_id, e.target, min(r.category), min(r.hops) + 1
    FROM reached r JOIN edges e ON e.household_id = r.household_id AND e.source = r.business_or_person
    ANTI JOIN recurring.reached s ON s.household_id = e.household_id AND s.business_or_person = e.target
    GROUP BY e.household_id, e.target)
SELECT {MERCHANT_KEY}, category, hops FROM requests LEFT JOIN reached USING ({MERCHANT_KEY})"""

# Tie-breaking between equally similar names is unspecified, so this query returns all ties.
CLOSEST_KNOWN_NAMES = f"""
WITH {CATEGORY_CTES},
names AS (
    SELECT business_or_person AS name, bool_or(known) AS known
    FROM (SELECT business_or_person, true AS known FROM mapped UNION SELECT business_or_person, false FROM purchases)
    GROUP BY ALL),
triples AS (
    SELECT *, count(*) OVER (PARTITION BY name) AS size
    FROM (SELECT DISTINCT name, known, substr(name, unnest(range(1, length(name) - 1)), 3) AS triple FROM names)),
pairs AS (
    SELECT n.name AS business_or_person, k.name AS similar_key, count(*) / (n.size + k.size - count(*)) AS similarity
    FROM triples n JOIN triples k USING (triple) WHERE k.known AND NOT n.known GROUP BY n.name, k.name, n.size, k.size)
FROM pairs WHERE similarity >= 0.6::DOUBLE
QUALIFY rank() OVER (PARTITION BY business_or_person ORDER BY similarity DESC) = 1"""
