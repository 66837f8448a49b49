"""Find statement files that share purchases and group them into connected components.

A purchase can appear in a very large number of files, so file pairs are never generated. Instead,
each file gets an index within its household, and the files containing a purchase are stored as a
bitmap of those indexes (32,768 per row). A file's neighbours are the union of its purchases' bitmaps.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_bit_position,
    bitmap_bucket_number,
    bitmap_construct_agg,
    bitmap_count,
    bitmap_or_agg,
    col,
    count,
    lit,
    monotonically_increasing_id,
    struct,
    substr,
    when,
)

from spend_ledger.operators.cards import PURCHASE_KEY
from spend_ledger.operators.graph import connected_components, with_roots
from spend_ledger.operators.keyed import add_row_number, salted_join
from spend_ledger.schemas import FILE_KEY
from spend_ledger.session import Scratch

_PURCHASE_KEY = ("household_id", *PURCHASE_KEY)


def _distinct_file_purchases(purchases: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per file and purchase. ``purchase`` is null unless it appears in multiple files."""
    deduplicated = scratch.stage(purchases.select("file_id", *_PURCHASE_KEY).distinct())
    shared_keys = (
        deduplicated.groupBy(*_PURCHASE_KEY)
        .agg(count("*").alias("holders"))
        .filter(col("holders") > 1)
    )
    purchase = when(col("holders").isNotNull(), struct(*_PURCHASE_KEY)).alias(
        "purchase"
    )
    joined = salted_join(deduplicated, shared_keys, _PURCHASE_KEY, "left")
    return scratch.stage(joined.select(*FILE_KEY, "txn_date", purchase))


def _build_file_nodes(file_purchases: DataFrame, scratch: Scratch) -> DataFrame:
    """Return one row per file, with a unique ``node`` ID and its date-ordered index in the household (``place``)."""
    files = file_purchases.groupBy(*FILE_KEY).agg(
        F.min("txn_date").alias("first_date"), F.max("txn_date").alias("last_date")
    )
    nodes = scratch.stage(files.withColumn("node", monotonically_increasing_id()))
    return add_row_number(
        nodes, ["household_id"], ["first_date", "last_date", "file_id"], "place"
    )


def _holder_bitmaps(memberships: DataFrame) -> DataFrame:
    """Join each file and purchase to the bitmaps of all files with that purchase, trimmed of trailing zero bytes."""
    bit_position = bitmap_bit_position("place")
    bitmap = substr(
        bitmap_construct_agg(bit_position),
        lit(1),
        (F.max(bit_position) / 8 + 1).cast("int"),
    )
    bitmaps = memberships.groupBy(
        "purchase", bitmap_bucket_number("place").alias("bucket")
    ).agg(bitmap.alias("bitmap"))
    return salted_join(memberships, bitmaps, ["purchase"])


def _count_neighbours(memberships: DataFrame) -> DataFrame:
    """For each file, count the other files that share a purchase with it."""
    return (
        _holder_bitmaps(memberships)
        .groupBy("node", "bucket")
        .agg(bitmap_count(bitmap_or_agg("bitmap")).alias("files"))
        .groupBy("node")
        .agg((F.sum("files") - 1).alias("overlapping_files"))
    )


def find_overlap_groups(purchases: DataFrame) -> DataFrame:
    """Return each file's number of directly overlapping files and its overlap group (connected component)."""
    scratch = Scratch.of_job(purchases.sparkSession)
    file_purchases = _distinct_file_purchases(purchases, scratch)
    files = _build_file_nodes(file_purchases, scratch)
    shared_purchases = file_purchases.filter(col("purchase").isNotNull())
    memberships = scratch.stage(
        salted_join(shared_purchases, files, FILE_KEY).select(
            "purchase", "node", "place"
        )
    )

    min_nodes = memberships.groupBy("purchase").agg(F.min("node").alias("b"))
    edges = salted_join(
        memberships.withColumnRenamed("node", "a"), min_nodes, ["purchase"]
    )
    files_with_roots = with_roots(
        files.drop("place"), connected_components(edges, scratch)
    )
    group_stats = files_with_roots.groupBy("root").agg(
        F.min("file_id").alias("group_file_id"),
        count("*").alias("group_files"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    )
    overlap_counts = files_with_roots.drop("first_date", "last_date").join(
        _count_neighbours(memberships), "node", "left"
    )
    return salted_join(
        overlap_counts.fillna({"overlapping_files": 0}), group_stats, ["root"]
    ).drop("root", "node")
