"""Count tokens without materializing token ids.

A tokenizer splits a text into pre-tokens and encodes each one independently. The model therefore
runs once per distinct pre-token in the corpus, and a document's token count is a sum weighted by
its pre-token frequencies.

Pre-token frequencies are heavily skewed. A bounded number of short, frequent pre-tokens are
broadcast-joined and aggregated map-side. Only the long tail is shuffled.
"""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    explode,
    expr,
    least,
    lit,
    octet_length,
    sequence,
    when,
)
from tokenizers import Regex, Tokenizer
from tokenizers.pre_tokenizers import ByteLevel, Split

from spend_ledger.llm.documents import DOC_KEY, DOC_KEY_SCHEMA, select_keyed_texts
from spend_ledger.llm.tasks import Memo, WorkerSingleton, take_doc_keys, map_texts
from spend_ledger.llm.tokenizer_files import load_tokenizer_file
from spend_ledger.llm.words import Words, count_pairs
from spend_ledger.session import Scratch

# Limits on the broadcast table: the number of pre-tokens and the byte length of each.
MAX_FREQUENT_PRE_TOKENS = 1 << 18
_MAX_FREQUENT_PRE_TOKEN_BYTES = 64

# Words of visible Latin characters. These are stable across Unicode versions and under NFC, and each lowercases to a
# single character, so they can be split with vectorized Arrow functions.
_LATIN_WORD_PATTERN = r"^[!-~\x{a1}-\x{12f}\x{131}-\x{24f}]*$"
_PLAIN_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)


class WordTokenizer:
    """Exposes the pre-tokenizer and model of a ``tokenizers`` JSON definition as separate steps.

    Pre-tokens must be regex matches that contain no whitespace.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        config = json.loads(tokenizer_json)
        match config["pre_tokenizer"]:
            case {
                "pretokenizers": [
                    {
                        "type": "Split",
                        "pattern": {"Regex": pattern},
                        "behavior": "Removed",
                        "invert": True,
                    },
                    {
                        "type": "ByteLevel",
                        "add_prefix_space": False,
                        "use_regex": False,
                    },
                ]
            }:
                self._pattern = pattern
                self._splitter = Split(Regex(pattern), "removed", invert=True)
                self._to_bytes = ByteLevel(add_prefix_space=False, use_regex=False)
            case _:
                raise ValueError(
                    "The tokenizer must keep the matches of a pattern, and then map their bytes."
                )
        if any(
            re.search(r"\s", pre_token)
            for pre_token, _ in self._splitter.pre_tokenize_str("a b\t1 \n.\v,\fc\r")
        ):
            raise ValueError("The tokenizer must drop white space.")
        added_tokens = config["added_tokens"]
        if any(
            token["normalized"]
            or token["single_word"]
            or re.search(r"\s", token["content"])
            for token in added_tokens
        ):
            raise ValueError("Added tokens must be plain strings without white space.")
        self._added = {token["content"] for token in added_tokens}
        self._added_pattern = (
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) or " "
        )
        normalizer = config["normalizer"] or {"normalizers": []}
        self._normalizers = normalizer.get("normalizers", [normalizer])
        self._spelt_out = Memo(self._spell_out)

    def _spell_out(self, word: str) -> str:
        """Pre-tokenize any word with the ``tokenizers`` library and join the pre-tokens with spaces."""
        pre_tokens = []
        for part in re.split(f"({self._added_pattern})", word):
            if part in self._added:
                pre_tokens.append(part)
            else:
                normalized = (
                    self._tokenizer.normalizer.normalize_str(part)
                    if self._normalizers
                    else part
                )
                pre_tokens += [
                    pre_token
                    for pre_token, _ in self._splitter.pre_tokenize_str(normalized)
                ]
        return " ".join(pre_tokens)

    def split(self, texts: pa.Array) -> Words:
        words = Words.split(texts)
        vocab = words.vocabulary
        normalized_vocab = (
            pc.utf8_lower(vocab)
            if {"type": "Lowercase"} in self._normalizers
            else vocab
        )
        is_plain_latin = pc.and_not(
            *(
                pc.match_substring_regex(vocab, pattern)
                for pattern in (_LATIN_WORD_PATTERN, self._added_pattern)
            )
        )
        needs_fallback = pc.invert(
            pc.and_(
                is_plain_latin,
                all(step in _PLAIN_NORMALIZERS for step in self._normalizers),
            )
        )
        fallback_splits = pa.array(
            [
                self._spelt_out[word]
                for word in vocab.filter(needs_fallback).to_pylist()
            ],
            vocab.type,
        )
        vectorized_splits = pc.replace_substring_regex(
            normalized_vocab, self._pattern, r"\0 "
        )
        return words.respelt(
            pc.replace_with_mask(vectorized_splits, needs_fallback, fallback_splits)
        )

    def pieces(self, pre_token: str) -> int:
        if pre_token in self._added:
            return 1
        return sum(
            len(self._tokenizer.model.tokenize(data))
            for data, _ in self._to_bytes.pre_tokenize_str(pre_token)
        )


def _count_pieces_per_pre_token(
    texts: DataFrame, tokenizer: WorkerSingleton
) -> DataFrame:
    def count_occurrences(batch: pa.RecordBatch) -> dict:
        words = tokenizer.get().split(batch["text"])
        frequencies = np.bincount(words.codes, minlength=len(words.vocabulary))
        return {"pre_token": words.vocabulary.cast("string"), "uses": frequencies}

    def count_pieces(batch: pa.RecordBatch) -> dict:
        piece_counts = pa.array(
            map(tokenizer.get().pieces, batch["text"].to_pylist()), pa.int64()
        )
        return {
            "pre_token": batch["text"],
            "uses": batch["uses"],
            "pieces": piece_counts,
        }

    partial_counts = map_texts(
        texts.select("text"), count_occurrences, "pre_token string, uses long"
    )
    pre_token_counts = partial_counts.groupBy(col("pre_token").alias("text")).agg(
        F.sum("uses").alias("uses")
    )
    return map_texts(
        pre_token_counts, count_pieces, "pre_token string, uses long, pieces long"
    )


def _count_pre_tokens(texts: DataFrame, tokenizer: WorkerSingleton) -> DataFrame:
    """Return each row's pre-token frequencies, plus one record per row with a null pre-token and the text's byte size."""

    def count_frequencies(batch: pa.RecordBatch) -> dict:
        words = tokenizer.get().split(batch["text"])
        num_rows = batch.num_rows
        row_indices, codes, frequencies = count_pairs(words.owners(), words.codes)
        return {
            **take_doc_keys(batch, np.concatenate([np.arange(num_rows), row_indices])),
            "n_bytes": pa.concat_arrays(
                [
                    pc.binary_length(batch["text"]).cast("int64"),
                    pa.nulls(len(frequencies), "int64"),
                ]
            ),
            "pre_token": pa.concat_arrays(
                [
                    pa.nulls(num_rows, "string"),
                    words.vocabulary.cast("string").take(codes),
                ]
            ),
            "uses": np.concatenate([np.zeros(num_rows, np.int64), frequencies]),
        }

    return map_texts(
        texts,
        count_frequencies,
        f"{DOC_KEY_SCHEMA}, n_bytes long, pre_token string, uses long",
    )


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    scratch: Scratch,
    max_broadcast_rows: int = MAX_FREQUENT_PRE_TOKENS,
) -> DataFrame:
    """Return ``doc_id``, UTF-8 ``n_bytes`` and ``n_tokens`` for every row, including duplicates and rows with a null id.

    No BOS or EOS tokens are added, and texts are not truncated. A special token's string counts as
    one token. Null or empty texts have zero bytes and zero tokens.
    """
    tokenizer_json = load_tokenizer_file(docs.sparkSession, tokenizer_file)
    WordTokenizer(tokenizer_json)
    tokenizer = WorkerSingleton(docs.sparkSession, WordTokenizer, tokenizer_json)
    texts = select_keyed_texts(docs)
    vocab_df = scratch.stage(_count_pieces_per_pre_token(texts, tokenizer))

    short_df = vocab_df.filter(
        octet_length("pre_token") <= _MAX_FREQUENT_PRE_TOKEN_BYTES
    )
    frequent_df = short_df.filter(
        col("uses") >= _find_frequency_cutoff(short_df, max_broadcast_rows)
    ).select("pre_token", "pieces")
    partial_counts = (
        _count_pre_tokens(texts, tokenizer)
        .join(broadcast(frequent_df), "pre_token", "left")
        .groupBy(*DOC_KEY, when(col("pieces").isNull(), col("pre_token")).alias("rare"))
        .agg(
            F.sum(col("uses") * coalesce("pieces", lit(1))).alias("amount"),
            F.max("n_bytes").alias("n_bytes"),
            count("n_bytes").alias("copies"),
        )
    )
    # Salt the null join key of each document's frequent pre-token subtotal to avoid skew. The salted key never matches.
    join_key = coalesce("rare", concat_ws(" ", lit(""), *DOC_KEY))
    joined_df = partial_counts.join(
        vocab_df.drop("uses").hint("shuffle_hash"), join_key == col("pre_token"), "left"
    )
    totals = joined_df.groupBy(*DOC_KEY).agg(
        F.sum(col("amount") * coalesce("pieces", lit(1))).alias("tokens"),
        F.max("n_bytes").alias("n_bytes"),
        F.sum("copies").alias("copies"),
    )
    doc_counts = totals.select(
        "doc_id", "n_bytes", expr("tokens div copies").alias("n_tokens"), "copies"
    )
    return _replicate_rows(doc_counts, "copies")


def _find_frequency_cutoff(vocab_df: DataFrame, max_entries: int) -> int:
    """Return the lowest frequency threshold that at most ``max_entries`` pre-tokens reach.

    It is computed from the frequency histogram, whose row count is at most on the order of the
    square root of the total number of occurrences.
    """
    cumulative_count = F.sum("count").over(Window.orderBy(desc("uses")))
    histogram = vocab_df.groupBy("uses").count().withColumn("entries", cumulative_count)
    return (
        histogram.filter(col("entries") > max_entries).agg(F.max("uses")).first()[0]
        or 0
    ) + 1


def _replicate_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row ``count_col`` times, exploding in chunks to keep the arrays small."""
    chunk_size = 1 << 16
    chunks_df = df.withColumn(
        "_start", explode(sequence(lit(0), col(count_col) - 1, lit(chunk_size)))
    )
    chunk_length = least(col(count_col) - col("_start"), lit(chunk_size)).cast("int")
    return chunks_df.withColumn(
        "_copy", explode(array_repeat(lit(0), chunk_length))
    ).drop(count_col, "_start", "_copy")
