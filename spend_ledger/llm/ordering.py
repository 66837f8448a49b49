"""Global row ordering without moving all rows into a single-partition window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from spend_ledger.session import Scratch


def with_sort_id(df: DataFrame, order_by: Sequence[str], output_col: str) -> DataFrame:
    """Add a monotonically increasing, non-consecutive id ordered by the ``order_by`` columns.

    Tied rows must be interchangeable so that task retries produce the same result.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    return sorted_df.withColumn(output_col, monotonically_increasing_id())


def with_row_number(
    df: DataFrame, order_by: Sequence[str], output_col: str, scratch: Scratch
) -> tuple[DataFrame, int]:
    """Add a zero-based row number ordered by ``order_by``, and return the DataFrame and its row count.

    Each range partition is numbered independently, then offset by the row count of the preceding partitions.
    Only the offsets table, with one row per shuffle partition, is processed in a single task or broadcast.
    """
    ranked = scratch.stage(
        with_sort_id(df, order_by, output_col).withColumn(
            "_range", spark_partition_id()
        )
    )
    partition_stats = ranked.groupBy("_range").agg(
        count("*").alias("size"), F.max(output_col).alias("last")
    )
    offset = F.sum("size").over(Window.orderBy("_range")) - 1 - col("last")
    offsets = scratch.stage(partition_stats.select("_range", offset.alias("_lift")))
    numbered = ranked.join(broadcast(offsets), "_range").withColumn(
        output_col, col(output_col) + col("_lift")
    )
    return numbered.drop("_range", "_lift"), ranked.count()
