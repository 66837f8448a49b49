"""Read and write spreadsheet-friendly CSV files that round-trip losslessly."""

import re
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    struct,
)
from pyspark.sql.types import StructType

from spend_ledger.operators.keyed import skew_join
from spend_ledger.operators.ledger import ledger_sort_order
from spend_ledger.operators.validation import require_columns
from spend_ledger.schemas import LEDGER_COLUMNS, SPEND_CATEGORIES
from spend_ledger.session import Scratch

# Multiline CSV files are not splittable, and spreadsheets are limited to about a
# million rows, so larger outputs roll over into additional files.
ROWS_PER_FILE = 1_000_000

# Follow RFC 4180: quotes are escaped by doubling, and there is no other escape character.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write a new CSV directory, with nulls as empty fields, empty strings as ``""`` and whitespace preserved."""
    df.write.options(
        **_CSV_OPTIONS,
        lineSep="\n",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=ROWS_PER_FILE,
    ).csv(path, compression=compression)


def read_csv(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Read directories written by :func:`write_csv`. Raises if a directory is missing."""
    # Spark reads any string equal to nullValue as null, so use a sentinel to preserve empty strings.
    null_sentinel = uuid.uuid4().hex
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, lineSep="\n", multiLine=True, nullValue=null_sentinel
    )
    return reader.csv(paths)


def read_categories(spark: SparkSession, path: str) -> DataFrame:
    """Read the manually maintained category file by column name. Hints are optional; unnamed columns are dropped."""
    categories = spark.read.options(**_CSV_OPTIONS, multiLine=True).csv(path)
    if "hint_terms" not in categories.columns:
        categories = categories.withColumn("hint_terms", lit(None).cast("string"))
    unnamed_columns = [
        name for name in categories.columns if re.fullmatch(r"_c\d+|Unnamed: \d+", name)
    ]
    return require_columns(categories, SPEND_CATEGORIES).drop(*unnamed_columns)


def read_worksheets(spark: SparkSession, path: str) -> DataFrame:
    """Read the review worksheet rows that have a manually entered category."""
    worksheets = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False
    ).csv(path)
    reviewed = worksheets.filter(col("typed_category").isNotNull()).fillna(
        {"business_or_person": ""}
    )
    return reviewed.select(
        col("household_id").cast("long"), "business_or_person", "typed_category"
    )


def sort_for_export(ledger: DataFrame) -> DataFrame:
    """Sort ledger rows for export. A large household may span multiple files."""
    return ledger.orderBy(*ledger_sort_order()).select(*LEDGER_COLUMNS)


def with_line_numbers(export: DataFrame) -> DataFrame:
    """Add a per-household ``line_no`` in file order to an export read directly from CSV.

    The files are parsed once. A household's rows are contiguous, so they are numbered by offset without a sort.
    """
    file_name = col("_metadata.file_name")
    file_order = struct(
        regexp_extract(file_name, r"^part-(\d+)", 1).cast("int").alias("task"),
        regexp_extract(file_name, r"c(\d+)\.csv", 1).cast("int").alias("continuation"),
    )
    indexed = export.select(
        "*", file_order.alias("file"), monotonically_increasing_id().alias("place")
    )
    indexed = Scratch.of_job(export.sparkSession).stage(indexed)
    group_key = ["household_id", "file"]
    group_stats = indexed.groupBy(*group_key).agg(
        count("*").alias("size"), F.max("place").alias("last")
    )
    offset = F.sum("size").over(
        Window.partitionBy("household_id").orderBy("file")
    ) - col("last")
    with_offsets = skew_join(
        indexed, group_stats.select(*group_key, offset.alias("lift")), group_key
    )
    return with_offsets.select(
        *export.columns, (col("place") + col("lift")).alias("line_no")
    )
