"""Downloaded CSV files: checking their headers and splitting them into records."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    decode,
    explode,
    get,
    lit,
    octet_length,
    posexplode_outer,
    size,
    struct,
    transform,
    try_validate_utf8,
    when,
)

from spend_ledger.functions import csv_text
from spend_ledger.schemas import STATEMENT_HEADINGS

# A file above this size leaves its first task in runs of so many records.
_SMALL_FILE_BYTES = 1 << 17
_RECORDS_PER_RUN = 2_000

_FILE_METADATA_COLUMNS = ("file_id", "household_id", "arrived_at")


@dataclass(frozen=True)
class CsvLayout:
    """A kind of CSV file: the heading under which each of our columns stands, and the encoding.

    With ``keeps_empty_text`` a quoted empty field is the empty text. Otherwise it is null, like a bare one.
    """

    headings: Mapping[str, str]
    encoding: str
    keeps_empty_text: bool = False

    def text(self) -> Column:
        """The content of a file; null if it is meant to be UTF-8 and is not."""
        if self.encoding.upper() == "UTF-8":
            return try_validate_utf8(col("file_bytes").cast("string"))
        return decode("file_bytes", self.encoding)

    def lacking(self, header: Column) -> Column:
        return array_except(lit(list(self.headings.values())), header)

    def positions(self, header: Column) -> Column:
        return array(
            *[
                array_position(header, heading).cast("int") - 1
                for heading in self.headings.values()
            ]
        )


CARD_STATEMENT = CsvLayout(STATEMENT_HEADINGS, "ISO-8859-1")


def _has_csv_suffix() -> Column:
    return col("file_name").rlike(r"(?i)csv\z")


def _with_header(files: DataFrame, layout: CsvLayout) -> DataFrame:
    """Add the ``header`` names. Coming from a generator, they are not parsed again in each filter."""
    names = transform(
        csv_text.split_fields(csv_text.first_line(layout.text())), csv_text.field_value
    )
    return files.select(
        "*", explode(array(when(_has_csv_suffix(), names))).alias("header")
    )


def _verdict_struct(layout: CsvLayout) -> Column:
    lacking = layout.lacking(col("header"))
    verdict = (
        when(~_has_csv_suffix(), "ignored")
        .when(size(lacking) == 0, "accepted")
        .when(layout.text().isNull(), "bad_encoding")
        .when(layout.text().rlike(r"[^\r\n]"), "bad_header")
        .otherwise("empty")
    )
    return struct(
        "file_name",
        octet_length("file_bytes").cast("long").alias("size_bytes"),
        verdict.alias("verdict"),
        when(verdict == "bad_header", array_join(lacking, "|")).alias(
            "missing_columns"
        ),
    )


def validate_files(files: DataFrame, layout: CsvLayout = CARD_STATEMENT) -> DataFrame:
    """Give each file a ``verdict``: ignored (not named as CSV), empty, bad_encoding, bad_header or accepted."""
    return select_verdicts(
        _with_header(files, layout).withColumn("file", _verdict_struct(layout))
    )


def rejected_files(discovered: DataFrame) -> DataFrame:
    """The files that are named as CSV but cannot be read in the layout."""
    return discovered.filter(~col("verdict").isin("ignored", "accepted"))


def split_files(files: DataFrame, layout: CsvLayout = CARD_STATEMENT) -> DataFrame:
    """One row per ``record`` of the accepted files, with the header as ``row_no`` 0, and one row per other file.

    A file's first row carries the verdict on it. The task that holds a large file only cuts it into
    runs of records, which are spread over the cluster for all further work.
    """
    header, text = col("header"), layout.text()
    is_small = octet_length("file_bytes") <= _SMALL_FILE_BYTES
    runs = when(is_small, array(text)).otherwise(csv_text.runs(text, _RECORDS_PER_RUN))
    accepted_runs = when(_has_csv_suffix() & (size(layout.lacking(header)) == 0), runs)
    return (
        _with_header(files, layout)
        .select(
            *_FILE_METADATA_COLUMNS,
            _verdict_struct(layout),
            layout.positions(header),
            accepted_runs,
        )
        .toDF(*_FILE_METADATA_COLUMNS, "file", "positions", "runs")
        .select(
            *_FILE_METADATA_COLUMNS,
            "file",
            "positions",
            posexplode_outer("runs").alias("run_no", "run"),
        )
        .repartition("file_id", "run_no")
        .select(
            "*",
            posexplode_outer(csv_text.split_records(col("run"))).alias(
                "place", "record"
            ),
        )
        .withColumn(
            "row_no",
            coalesce(
                col("run_no").cast("long") * _RECORDS_PER_RUN + col("place"), lit(0)
            ),
        )
        .select(
            *_FILE_METADATA_COLUMNS,
            "row_no",
            when(col("row_no") == 0, col("file")).alias("file"),
            "positions",
            "record",
        )
    )


def parse_files(files: DataFrame, layout: CsvLayout = CARD_STATEMENT) -> DataFrame:
    """Verdicts and text fields from one pass over the files. Columns are matched by heading, file by file.

    Take it apart with :func:`verdicts_of` and :func:`records_of`.
    """
    read = csv_text.field_text if layout.keeps_empty_text else csv_text.field_value
    values = [
        read(get("fields", col("positions")[n])).alias(name)
        for n, name in enumerate(layout.headings)
    ]
    records = split_files(files, layout).withColumn(
        "fields", csv_text.split_fields(col("record"))
    )
    return records.select(
        "file_id", "row_no", "household_id", "arrived_at", *values, "file"
    )


def select_verdicts(unpacked: DataFrame) -> DataFrame:
    return unpacked.filter(col("file").isNotNull()).select(
        "file_id", "household_id", "file.*"
    )


def select_records(unpacked: DataFrame) -> DataFrame:
    return unpacked.filter(col("row_no") > 0).drop("file")


def read_records(files: DataFrame, layout: CsvLayout = CARD_STATEMENT) -> DataFrame:
    """One row of text fields per data record of the accepted files, numbered by ``row_no``."""
    return select_records(parse_files(files, layout))
