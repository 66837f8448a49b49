"""Date and timestamp expressions. None of them depend on the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    add_months,
    coalesce,
    date_from_unix_date,
    floor,
    lit,
    month,
    trunc,
    unix_micros,
    unix_seconds,
    when,
    year,
)

_SECONDS_PER_DAY = 86_400


def iso_day(text: Column) -> Column:
    """Parse a strict yyyy-MM-dd date, or return null. A plain cast would also accept ``'2024'``."""
    return when(
        text.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), text.try_cast("date")
    )


def month_start(date_col: Column | str) -> Column:
    return trunc(date_col, "month")


def epoch_month(date_col: Column | str) -> Column:
    """Return the number of months since January 1970, so that consecutive months differ by one."""
    return (year(date_col) - 1970) * 12 + month(date_col) - 1


def month_partition(date_col: Column | str) -> Column:
    """Return the month partition value as a yyyyMM integer, or 0 for a null date."""
    return coalesce(year(date_col) * 100 + month(date_col), lit(0))


def month_from_epoch_month(months_since_epoch: Column) -> Column:
    """Convert an :func:`epoch_month` value to the first day of that month."""
    return add_months(date_from_unix_date(lit(0)), months_since_epoch)


def utc_date(timestamp: Column | str) -> Column:
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def descending_time_key(timestamp: Column | str) -> Column:
    """Return a sort key that orders later timestamps first, for use in an ascending composite key."""
    return -unix_micros(timestamp)
