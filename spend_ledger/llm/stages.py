"""Run pipeline stages with checkpoints, so an interrupted job resumes after its last completed stage."""

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, octet_length

from spend_ledger.llm.documents import sanitized_text
from spend_ledger.operators.keyed import union_all
from spend_ledger.session import Scratch, hadoop_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]

_FINISHED_MARKER = "_FINISHED"


def _find_completed_attempt(
    spark: SparkSession, stage_dir: str, upstream_id: str
) -> str | None:
    """Return the id of a completed attempt in ``stage_dir`` built from attempt ``upstream_id``, if any."""
    fs, path = hadoop_path(spark, stage_dir)
    attempt_ids = (
        sorted(status.getPath().getName() for status in fs.listStatus(path))
        if fs.exists(path)
        else []
    )
    markers = {
        attempt_id: hadoop_path(
            spark, f"{stage_dir}/{attempt_id}/{_FINISHED_MARKER}-{upstream_id}"
        )[1]
        for attempt_id in attempt_ids
    }
    return next(
        (attempt_id for attempt_id, marker in markers.items() if fs.exists(marker)),
        None,
    )


def run_stages(
    docs: DataFrame, stages: Sequence[tuple[str, Stage]], data_dir: str, output_dir: str
) -> dict[str, str]:
    """Write each stage's output as Parquet under ``output_dir`` and return the paths by stage name.

    Each attempt writes to a new directory and adds a marker file on success, so nothing is
    overwritten. A stage is skipped if it has a completed output built from the previous stage's
    output. Changes to ``docs`` or to a stage's code are not detected and need a new ``output_dir``.
    """
    spark = docs.sparkSession
    output_paths = {}
    upstream_id = "input"
    for name, stage in stages:
        stage_dir = f"{output_dir.rstrip('/')}/{name}"
        attempt_id = _find_completed_attempt(spark, stage_dir, upstream_id)
        if attempt_id is None:
            attempt_id = uuid.uuid4().hex
            with Scratch(spark):
                stage(spark, docs, data_dir).write.parquet(f"{stage_dir}/{attempt_id}")
            fs, marker = hadoop_path(
                spark, f"{stage_dir}/{attempt_id}/{_FINISHED_MARKER}-{upstream_id}"
            )
            fs.create(marker, False).close()
        output_paths[name], upstream_id = f"{stage_dir}/{attempt_id}", attempt_id
        docs = spark.read.parquet(output_paths[name])
    return output_paths


def summarize_stages(results: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``stage``, ``n_rows`` and ``text_bytes`` for each result, in order.

    ``text_bytes`` is null for results without a ``text`` column.
    """

    def summarize_stage(step: int, name: str, df: DataFrame) -> DataFrame:
        text_bytes = (
            coalesce(F.sum(octet_length(sanitized_text(df))), lit(0))
            if "text" in df.columns
            else lit(None)
        )
        return df.agg(lit(step), lit(name), count("*"), text_bytes).toDF(
            "step", "stage", "n_rows", "text_bytes"
        )

    return (
        union_all(
            summarize_stage(step, *result)
            for step, result in enumerate(results.items())
        )
        .orderBy("step")
        .drop("step")
    )
