"""Queries that run the corpus operators on a data directory, each called as ``query(spark, data_dir)``.

The directory must contain ``documents.parquet``; some queries also need ``labels.parquet`` or ``benchmark.parquet``.
Large outputs, such as token ids, are reported as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    sha2,
    size,
    transform,
)

from spend_ledger.llm.byte_pairs import encode_and_decode
from spend_ledger.llm.decontamination import find_contamination
from spend_ledger.llm.documents import join_labels, sanitized_text
from spend_ledger.llm.licences import scan_licences
from spend_ledger.llm.line_dedup import deduplicate_lines
from spend_ledger.llm.minhash import MinHash
from spend_ledger.llm.near_duplicates import find_near_duplicate_groups
from spend_ledger.llm.quality import QualityModel
from spend_ledger.llm.secret_scan import BASE_RULES, find_secrets
from spend_ledger.llm.sharding import assign_shards
from spend_ledger.llm.token_counts import count_tokens
from spend_ledger.llm.tokenizer_files import tokenizer_path
from spend_ledger.llm.toxicity import ToxicityModel
from spend_ledger.session import Scratch

BPE_RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
NUM_SHARDS = 24
TOXICITY_THRESHOLD = 0.3


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def compute_token_digests(tokenized: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    return tokenized.select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("token_ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
        *extra_cols,
    )


def byte_pair_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode every text to show that BPE tokenization is lossless."""
    return compute_token_digests(
        encode_and_decode(read_table(spark, data_dir), tokenizer_path(BPE_RANKS_FILE))
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with at least 80% Jaccard similarity on word bigrams, and mark the first of each group as kept."""
    return find_near_duplicate_groups(
        read_table(spark, data_dir),
        Scratch(spark),
        MinHash(shingle_words=2, percent=80),
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove runs of lines that occur earlier in the corpus, and report the source of each removed run."""
    return deduplicate_lines(read_table(spark, data_dir), Scratch(spark))


def secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the credentials in each text as ``kind:start:end``, with counts and a digest for the base rules."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir), Scratch(spark)).select(
        "doc_id",
        *[
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the known licences that match each document's full text or any of its paragraphs or lines."""
    return scan_licences(read_table(spark, data_dir), Scratch(spark))


def shard_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, with its record size and checksum.

    A record consists of the text and an 8-byte id. Shards are balanced with the ``rows`` strategy, under
    which adding a shard would move nearly every record, so ``grown_shard`` is null.
    """
    docs = read_table(spark, data_dir)
    text_bytes = sanitized_text(docs).cast("binary")
    records = docs.select(
        "doc_id",
        (length(text_bytes).cast("long") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
    )
    assignments = assign_shards(
        records.withColumn("law", lit("rows")), NUM_SHARDS, Scratch(spark)
    )
    return assignments.withColumn("grown_shard", lit(None).cast("int"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's length in bytes and tokens, and whether it exceeds the context window."""
    counts = count_tokens(
        read_table(spark, data_dir), tokenizer_path(WORD_TOKENIZER_FILE), Scratch(spark)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return (document, benchmark item) pairs where the document contains the item, verbatim or edited."""
    return find_contamination(
        read_table(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        Scratch(spark),
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on the labels of about 75% of the ids, then score every document."""
    docs = read_table(spark, data_dir)
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    model = ToxicityModel.fit(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def fit_quality_model_from_labels(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit a quality model with ``docs`` as the raw corpus and those labelled high quality as the trusted set."""
    positive_labels = read_table(docs.sparkSession, data_dir, "labels").filter(
        col("quality") == 1
    )
    return QualityModel.fit(
        docs, join_labels(docs, positive_labels.select("doc_id"), "left_semi")
    )


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the filter."""
    docs = read_table(spark, data_dir)
    return fit_quality_model_from_labels(docs, data_dir).judge(docs)
