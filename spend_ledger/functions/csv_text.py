"""Column expressions for parsing and formatting CSV text stored in a string column.

Spark's CSV reader and ``from_csv`` bind fields by position to a single schema. Statement downloads
vary in column order and count, so these expressions return arrays instead. The patterns use
possessive quantifiers, so they never backtrack and run in linear time on any input.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    replace,
    when,
)

# A quote only opens a quoted section at the start of a field. An unmatched quote in mid-field is
# treated as literal text, so it cannot consume the following records.
_QUOTED_FIELD_PATTERN = r'(?:"[^"]*+")++'
_RECORD_PATTERN = rf'(?:[^"\r\n]++|(?<![^,\n]){_QUOTED_FIELD_PATTERN}|"|\r(?!\n))++'
_LINE_ENDINGS_PATTERN = r"(?:\r?\n)*+"


def first_line(text: Column) -> Column:
    """Return the first non-empty line, without a byte order mark."""
    return regexp_extract(text, r"\A\x{FEFF}?(?:\r?\n)*+((?:[^\r\n]++|\r(?!\n))*+)", 1)


def split_records(text: Column) -> Column:
    """Split on line endings outside quotes, skipping empty lines."""
    return regexp_extract_all(
        text, lit(rf"\G{_LINE_ENDINGS_PATTERN}({_RECORD_PATTERN})"), 1
    )


def runs(text: Column, chunk_size: int) -> Column:
    """Split CSV text into chunks of ``chunk_size`` complete records. The last chunk may be smaller."""
    return regexp_extract_all(
        text,
        lit(rf"\G(?:{_LINE_ENDINGS_PATTERN}{_RECORD_PATTERN}){{1,{chunk_size}}}+"),
        0,
    )


def split_fields(record: Column) -> Column:
    """Split on commas outside quotes. The fields keep their quotes; see :func:`field_value`."""
    return regexp_extract_all(
        concat(lit(","), record), lit(f",((?:{_QUOTED_FIELD_PATTERN})?+[^,]*+)"), 1
    )


def field_text(field: Column) -> Column:
    """Unquote a field without trimming it. An unquoted empty field is null; a quoted one is the empty string."""
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    unescaped = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    return when(is_quoted, unescaped).when(field != "", field)


def field_value(field: Column) -> Column:
    """Like :func:`field_text`, but an empty field is null whether or not it is quoted."""
    return when(field != '""', field_text(field))


def quote_field(text: Column) -> Column:
    """Format text as a CSV field, quoting only when necessary. The inverse of :func:`field_text`."""
    quoted = concat(lit('"'), replace(text, lit('"'), lit('""')), lit('"'))
    return (
        when(text.isNull(), "")
        .when((text == "") | text.rlike('[,"\r\n]'), quoted)
        .otherwise(text)
    )
