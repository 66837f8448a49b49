"""Document keys and helpers for joining per-document results back to the corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, make_valid_utf8, xxhash64

DOC_KEY = ["doc_id", "text_hash"]
DOC_KEY_SCHEMA = "doc_id long, text_hash long"

# Broadcast up to this many keys (16 bytes each). Above this threshold, the texts are shuffled.
BROADCAST_KEYS = 1_000_000


def sanitized_text(docs: DataFrame) -> Column:
    """Return ``text`` as non-null, valid UTF-8. Spark accepts malformed UTF-8, but Arrow and Python reject it."""
    return coalesce(make_valid_utf8(docs["text"].cast("string")), lit(""))


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the document key and sanitized ``text`` of every row."""
    text = sanitized_text(docs)
    return docs.select(
        docs["doc_id"].cast("long"),
        xxhash64(text).alias("text_hash"),
        text.alias("text"),
    )


def document_join_condition(docs: DataFrame, findings: DataFrame) -> Column:
    """Build the condition that joins documents to findings on the document key. The id comparison is null-safe."""
    return docs["doc_id"].eqNullSafe(findings["doc_id"]) & (
        xxhash64(sanitized_text(docs)) == findings["text_hash"]
    )


def _with_join_hint(keys: DataFrame) -> DataFrame:
    """Count the keys and hint a broadcast join if small enough, else a shuffle hash join to avoid sorting the texts."""
    return keys.hint("broadcast" if keys.count() <= BROADCAST_KEYS else "shuffle_hash")


def join_findings(docs: DataFrame, findings: DataFrame, how: str) -> DataFrame:
    """Join documents to a staged table with one narrow row per key, and drop that table's key columns."""
    joined_df = docs.join(
        _with_join_hint(findings), document_join_condition(docs, findings), how
    )
    return (
        joined_df
        if how in ("left_semi", "left_anti")
        else joined_df.drop(*[findings[name] for name in DOC_KEY])
    )


def join_labels(docs: DataFrame, labels: DataFrame, how: str) -> DataFrame:
    """Join documents to a narrow table of labels on ``doc_id``."""
    return docs.join(_with_join_hint(labels), "doc_id", how)
