"""Corpus preprocessing pipeline: filter, deduplicate, decontaminate and tokenize raw documents.

Each stage is called as ``stage(spark, docs, sf_dir)`` on the full output of the previous stage.
``sf_dir`` is the directory containing the ``documents``, ``labels`` and ``benchmark`` tables. All stages
except the last preserve their input columns, and every stage returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from spend_ledger.llm.byte_pairs import encode_and_decode
from spend_ledger.llm.decontamination import drop_contaminated
from spend_ledger.llm.line_dedup import drop_duplicate_lines
from spend_ledger.llm.minhash import MinHash
from spend_ledger.llm.near_duplicates import drop_near_duplicates
from spend_ledger.llm.queries import (
    BPE_RANKS_FILE,
    fit_quality_model_from_labels,
    read_table,
    compute_token_digests,
)
from spend_ledger.llm.stages import summarize_stages, run_stages
from spend_ledger.llm.tokenizer_files import tokenizer_path
from spend_ledger.session import Scratch, build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are null, short, repetitive or unlike those labelled good. Rows are scored independently."""
    return fit_quality_model_from_labels(docs, sf_dir).keep(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove later occurrences of repeated line spans, drop documents left without words, and recompute ``n_chars``.

    Rows with a null text or id pass through unchanged. Duplicate rows receive the same edits.
    """
    deduplicated = drop_duplicate_lines(docs, Scratch.of_job(spark))
    if "n_chars" not in docs.columns:
        return deduplicated
    return deduplicated.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Rows without words or an id pass through."""
    return drop_near_duplicates(
        docs, Scratch.of_job(spark), MinHash(shingle_words=5, percent=80)
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row that contains a benchmark item, including rows without an id. Null texts pass through."""
    return drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark"), Scratch.of_job(spark)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids (none for a null text), with digests of the ids and of the decoded bytes."""
    return compute_token_digests(
        encode_and_decode(docs, tokenizer_path(BPE_RANKS_FILE)), "token_ids"
    )


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("byte_pair_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, materializing each result as Parquet in the shared directory.

    Once a result is materialized, the previous result and the stage's intermediate tables are released.
    """
    job_scratch = Scratch.of_job(spark)
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        with Scratch(spark):
            docs = job_scratch.stage(stage(spark, docs, sf_dir), replacing=docs)
    return docs


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run or resume the pipeline, persisting each stage's output, and print a per-stage summary."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "--tables", required=True, help="folder with documents, labels and benchmark"
    )
    parser.add_argument(
        "--output", required=True, help="folder for the results of these tables"
    )
    args, spark = parser.parse_args(argv), spark or build_session()
    docs = read_table(spark, args.tables)
    output_paths = run_stages(docs, STAGES, args.tables, args.output)
    results = {name: spark.read.parquet(path) for name, path in output_paths.items()}
    summarize_stages({"documents": docs, **results}).show(truncate=False)
    print(f"Token ids: {output_paths[STAGES[-1][0]]}")


if __name__ == "__main__":
    main()
