"""Parse the cash service's paginated, nested JSON responses into one typed row per entry."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    from_json,
    get,
    is_variant_null,
    lit,
    posexplode_outer,
    regexp_replace,
    struct,
    substring,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from spend_ledger.functions.dates import iso_day
from spend_ledger.functions.money import json_money

ENTRIES_PER_PAGE = 100

_RESPONSE_COLUMNS = ("response_id", "fetch_id", "household_id", "fetched_at")

# The entry fields used by the jobs. Amounts are kept as variants so that a non-numeric value
# can be reported as invalid instead of being treated as missing.
ENTRY_SCHEMA = """struct<
    id: string,
    properties: struct<
        person_or_business: struct<title: array<struct<plain_text: string>>>,
        date: struct<date: struct<start: string>>,
        category: struct<select: struct<name: string>>,
        debit: struct<number: variant>,
        credit: struct<number: variant>>>"""

_ENVELOPE_SCHEMA = "struct<parts: array<struct<results: array<{entry}>, next_cursor: string, seal: string>>, corrupt: string>"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_AMOUNT_PATTERN = (
    r'"number"[ \t\r\n]*:[ \t\r\n]*(-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][-+]?\d++)?)'
)


def _parse_envelope_fallback(envelope: Column) -> Column:
    """Parse an envelope that is too large for a variant or has duplicate keys, matching the variant parser's output.

    Each entry is extracted as a string and parsed separately, so a malformed entry does not affect the others.
    Extraction would convert numbers to floats, so amounts are temporarily quoted.
    """

    def parse_entry(entry_json: Column) -> Column:
        raw_json = regexp_replace(
            entry_json, r'"number as text":"([^"]*)"', '"number":$1'
        )
        return coalesce(
            try_variant_get(try_parse_json(raw_json), "$", ENTRY_SCHEMA),
            from_json(raw_json, ENTRY_SCHEMA),
        )

    quoted_json = regexp_replace(envelope, _AMOUNT_PATTERN, '"number as text":"$1"')
    parsed_envelope = from_json(
        quoted_json, _ENVELOPE_SCHEMA.format(entry="string"), _STRICT_JSON_OPTIONS
    )
    parts = get(
        F.filter(array(parsed_envelope), lambda record: record.corrupt.isNull()), 0
    ).parts
    return transform(
        parts,
        lambda part: part.withField("results", transform(part.results, parse_entry)),
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Add ``results`` and ``next_cursor`` columns, which are null for failed or unparseable responses.

    JSON parsers stop after the first value, so the body is wrapped in an array, followed by a sentinel
    (``seal``) containing its hash. The body is exactly one complete JSON value if the sentinel is parsed
    as the second element. Casting from a variant then nulls only the fields that do not match the schema.
    For duplicate keys, the last value is used.
    """
    body = when(col("http_status") == 200, col("response_body"))
    body_hash = xxhash64("response_body").cast("string")
    envelope = concat(
        lit('{"parts":['), body, lit(',{"seal":"'), body_hash, lit('"}]}')
    )
    parts = try_variant_get(
        try_parse_json(envelope), "$", _ENVELOPE_SCHEMA.format(entry=ENTRY_SCHEMA)
    ).parts
    # Use a generator (explode) so each page is parsed only once, however many filters reference it.
    parsed_df = responses.withColumn(
        "parts", explode(array(coalesce(parts, _parse_envelope_fallback(envelope))))
    )
    page = get("parts", 0)
    is_valid = (get("parts", 1).seal == body_hash) & page.results.isNotNull()
    return parsed_df.select(
        *responses.columns,
        when(is_valid, page.results).alias("results"),
        when(is_valid, page.next_cursor).alias("next_cursor"),
    )


def _failure_struct() -> Column:
    status = col("http_status")
    reason = (
        when(status.isNull(), "no_response")
        .when(status != 200, "http_error")
        .otherwise("unreadable_body")
    )
    return when(
        col("results").isNull(),
        struct("start_cursor", status, "response_body", reason.alias("reason")),
    )


def explode_responses(pages: DataFrame) -> DataFrame:
    """Return one row per entry and one per response without entries, so all outputs share a single parse.

    Split the result with :func:`select_entries` and :func:`select_failures`.
    """
    properties = col("entry.properties")

    def extract_amount_json(field_name: str) -> Column:
        number = properties[field_name]["number"]
        return when(~is_variant_null(number), to_json(number)).alias(
            f"{field_name}_json"
        )

    return (
        pages.withColumn("failure", _failure_struct())
        .select(
            *_RESPONSE_COLUMNS,
            "failure",
            posexplode_outer("results").alias("index", "entry"),
        )
        .select(
            *_RESPONSE_COLUMNS,
            "failure",
            (col("index") + 1).alias("entry_no"),
            col("entry.id").alias("entry_id"),
            get(properties["person_or_business"]["title"], 0)["plain_text"].alias(
                "payee"
            ),
            properties["date"]["date"]["start"].alias("date_text"),
            properties["category"]["select"]["name"].alias("category_name"),
            extract_amount_json("debit"),
            extract_amount_json("credit"),
        )
    )


def select_failures(exploded_df: DataFrame) -> DataFrame:
    """Return failed or unparseable responses with their ``reason``. They must not be treated as empty pages."""
    return exploded_df.filter(col("failure").isNotNull()).select(
        *_RESPONSE_COLUMNS, "failure.*"
    )


def select_entries(exploded_df: DataFrame) -> DataFrame:
    """Return all entries, valid or not, with typed columns. ``debit_json`` and ``credit_json`` keep the raw amounts."""
    typed_columns = {
        "txn_date": iso_day(substring("date_text", 1, 10)),
        "debit": json_money(col("debit_json")),
        "credit": json_money(col("credit_json")),
    }
    return (
        exploded_df.filter(col("entry_no").isNotNull())
        .drop("failure")
        .withColumns(typed_columns)
    )


def flatten_entries(pages: DataFrame) -> DataFrame:
    """Flatten parsed responses into one typed row per entry."""
    return select_entries(explode_responses(pages))
