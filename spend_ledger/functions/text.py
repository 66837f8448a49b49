"""Text normalization and tokenization for merchant names and category labels."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)

# Every character with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def is_null_or_empty(text: Column) -> Column:
    """Return true for a null or empty string. Whitespace-only strings are not considered empty."""
    return text.isNull() | (text == "")


def merchant_key(description: Column) -> Column:
    """Strip store numbers from a lowercased description, so that a chain's branches share a key.

    The result is not trimmed, because stored merchant maps distinguish ``'shop '`` from ``'shop'``.
    """
    return regexp_replace(description, r"[\p{Nd}#]+", "")


def normalize_label(label: Column) -> Column:
    """Trim and lowercase a category label from a user or model to match the vocabulary."""
    return lower(btrim(label, lit(WHITESPACE)))


def stem(name: Column) -> Column:
    """Lowercase a name and remove all non-letter characters. Accented letters are kept."""
    return regexp_replace(lower(name), r"\P{L}+", "")


def words(text: Column) -> Column:
    """Tokenize text into lowercase sequences of letters."""
    return regexp_extract_all(lower(text), lit(r"\p{L}+"), 0)


def triples(text: Column) -> Column:
    """Return the distinct character trigrams of a string, extracted in a single pass."""
    return array_distinct(regexp_extract_all(text, lit(r"(?s)(?=(...))."), 1))
