"""Expressions for monetary amounts. Amounts are always decimals because they are both summed and used as keys."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import btrim, coalesce, lit, try_divide, when

from spend_ledger.schemas import MONEY, TOTAL

_STATEMENT_AMOUNT_PATTERN = r"\A-?[0-9]{1,15}(\.[0-9]+)?\z"
_JSON_AMOUNT_PATTERN = (
    r'\A(-?[0-9]+(\.[0-9]+)?([eE][-+]?[0-9]+)?|"-?[0-9]+(\.[0-9]+)?")\z'
)


def is_amount(text: Column) -> Column:
    """Return true for a plain decimal. Currency symbols, separators, exponents and ``NaN`` are rejected."""
    return text.rlike(_STATEMENT_AMOUNT_PATTERN)


def to_money(text: Column) -> Column:
    """Parse an amount, rounding to cents with ties away from zero. Invalid input becomes null."""
    return when(text != "", text).try_cast(MONEY)


def json_money(json_text: Column) -> Column:
    """Parse an amount from a raw JSON number, or from a JSON string containing a plain decimal."""
    return when(
        json_text.rlike(_JSON_AMOUNT_PATTERN), btrim(json_text, lit('"'))
    ).try_cast(MONEY)


def total(amount: Column | str) -> Column:
    """Return the exact sum of a group's amounts, or 0 if it has none."""
    return coalesce(F.sum(amount), lit(0)).cast(TOTAL)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))
