"""Licence detection by hashing canonicalized text, using only Spark SQL expressions.

Canonicalization removes common differences between copies of a licence: case, whitespace, punctuation,
list numbers, copyright lines and regional spellings. Matching is otherwise exact, so a licence with
one word changed is not detected. Each document is looked up as a whole, by paragraph and by line,
which also detects standalone headers and notices within a longer text.
"""

import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    collect_set,
    concat,
    from_json,
    inline,
    lit,
    lower,
    posexplode,
    regexp_replace,
    replace,
    sha2,
    sort_array,
    split,
    unhex,
    when,
)

from spend_ledger.llm.documents import DOC_KEY, select_keyed_texts
from spend_ledger.llm.known_licences import build_licence_texts
from spend_ledger.session import Scratch

_COPYRIGHT_SIGN_PATTERN = r"(?:©|\(c\))"
_LINE_START_PATTERN = r"(?md)^[^\p{L}\p{N}\n©(]*+"

# Require a copyright sign or a year, to avoid matching wrapped lines that happen to start with "copyright".
_COPYRIGHT_PATTERN = (
    rf"(?:copyright[ :]*+(?:{_COPYRIGHT_SIGN_PATTERN}|\d{{4}}|[<\[{{]y)|©|\(c\) *\d{{4}})[^\n]*+"
    r"(?:\n[^\p{L}\p{N}\n]*+all rights reserved)?"
)
_LIST_NUMBER_PATTERN = r"\(?(?:\d{1,2}|[a-z])[.)](?=[ \t]+\p{L})"
_IGNORED_PATTERN = (
    rf"{_LINE_START_PATTERN}(?:{_COPYRIGHT_PATTERN}|{_LIST_NUMBER_PATTERN})"
)

# Maps words or stems that are equivalent in a licence to their canonical spelling.
_SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analyse": "analyze",
    "authoris": "authoriz",
    "centre": "center",
    "favour": "favor",
    "fulfill": "fulfil",
    "https": "http",
    "judgement": "judgment",
    "licenc": "licens",
    "offence": "offense",
    "organis": "organiz",
    "owner": "holder",
    "programme": "program",
    "recognis": "recogniz",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
    "&": "and",
}


def _canonicalize_lines(text: Column) -> Column:
    """Canonicalize the text, preserving line breaks."""
    stripped = regexp_replace(
        regexp_replace(lower(text), _IGNORED_PATTERN, ""), r"[^\p{L}\p{N}&\n]+", ""
    )
    return reduce(
        lambda acc, pair: replace(acc, *map(lit, pair)),
        _SPELLING_VARIANTS.items(),
        stripped,
    )


def _digest(canonical_lines: Column) -> Column:
    return unhex(sha2(replace(canonical_lines, lit("\n")), 256))


def canonical_digest(text: Column) -> Column:
    """Return the SHA-256 digest of the canonicalized text."""
    return _digest(_canonicalize_lines(text))


def built_in_licences(spark: SparkSession) -> DataFrame:
    """Return ``licence, text`` for common short licences, standard headers and one-sentence notices."""
    licences_json = json.dumps(
        [{"licence": licence, "text": text} for licence, text in build_licence_texts()]
    )
    return spark.range(1, numPartitions=1).select(
        inline(
            from_json(
                lit(licences_json), "array<struct<licence: string, text: string>>"
            )
        )
    )


def read_licences(spark: SparkSession, directory: str) -> DataFrame:
    """Read ``licence, text`` from a directory with one ``<identifier>`` or ``<identifier>.txt`` file per licence."""
    licence_id = regexp_replace("_metadata.file_name", r"\.txt$", "")
    return spark.read.text(directory, wholetext=True).select(
        licence_id.alias("licence"), col("value").alias("text")
    )


def compute_licence_digests(known_licences: DataFrame) -> DataFrame:
    """Return one ``licence`` per ``digest``, breaking ties by smallest identifier. Blank texts are dropped."""
    digests = known_licences.select(
        "licence", canonical_digest(col("text")).alias("digest")
    ).dropna()
    non_blank = digests.filter(col("digest") != _digest(lit("")))
    return non_blank.groupBy("digest").agg(F.min("licence").alias("licence"))


def scan_licences(
    docs: DataFrame, scratch: Scratch, known_licences: DataFrame | None = None
) -> DataFrame:
    """Return each document's ``doc_id``, ``canonical_sha256`` and matches in ``known_licences`` (``licence, text``).

    ``whole_text_licence`` is the licence matching the entire text, or null. ``licences`` lists all
    whole-text, paragraph and line matches, sorted by identifier. A null or empty text matches nothing.
    Duplicate rows produce a single output row, and null ids are preserved.
    """
    known_licences = (
        built_in_licences(docs.sparkSession)
        if known_licences is None
        else known_licences
    )
    # Stage the lookup table so Spark knows its size and can broadcast it when it is small enough.
    digests = scratch.stage(compute_licence_digests(known_licences).coalesce(1))
    texts = select_keyed_texts(docs).select(
        *DOC_KEY, _canonicalize_lines(col("text")).alias("text")
    )
    segments = array_distinct(
        concat(array("text"), split("text", r"\n\n"), split("text", "\n"))
    )
    joined = (
        texts.select(*DOC_KEY, posexplode(segments).alias("number", "unit"))
        .select(
            *DOC_KEY,
            (col("number") == 0).alias("whole"),
            _digest(col("unit")).alias("digest"),
        )
        .join(digests, "digest", "left")
        .filter(col("whole") | col("licence").isNotNull())
    )
    return (
        joined.groupBy(*DOC_KEY)
        .agg(
            lower(F.hex(F.max(when(col("whole"), col("digest"))))).alias(
                "canonical_sha256"
            ),
            F.max(when(col("whole"), col("licence"))).alias("whole_text_licence"),
            sort_array(collect_set("licence")).alias("licences"),
        )
        .drop("text_hash")
    )
