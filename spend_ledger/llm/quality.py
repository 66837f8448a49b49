"""Quality filtering using count-based heuristics and a likelihood ratio against trusted text.

Two multinomial models are fitted over hashed unigrams and bigrams, one on trusted documents and one
on the full raw corpus (as in Xie et al., "Data Selection for Language Models via Importance
Resampling", 2023). A document's score is the mean log ratio of its n-grams. Case is preserved and runs
of symbols are treated as tokens, because all-caps text and markup are strong signals of low quality.

Typical text is about equally likely under both models and scores near zero. There is no sampling:
every document is compared with a fixed threshold within its partition, without a shuffle.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame

from spend_ledger.llm.documents import sanitized_text
from spend_ledger.llm.tasks import count_buckets, apply_text_udf
from spend_ledger.llm.words import Words, hash_to_bucket
from spend_ledger.session import map_concurrently

NUM_BUCKETS = 1 << 14

# Documents are dropped if their mean n-gram log-likelihood ratio (trusted to raw) is below this threshold.
MIN_LOG_RATIO = math.log(2 / 3)

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

_SYMBOL_PATTERN = "[#*$%&|<>]"

# Additive smoothing for both models, so that low-count buckets have little effect on the score.
_PRIOR_PSEUDOCOUNT = 5

_QUALITY_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, kept boolean, log_ratio double"
)


def _hash_ngrams_to_buckets(
    words: Words, num_buckets: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash bucket and text index of each unigram and bigram."""
    tokens = words.with_symbols_apart()
    hashes = tokens.hashes()
    text_indices = tokens.owners()
    bigram_mask = tokens.fits(2)
    ngrams = np.concatenate([hashes, tokens.windows(hashes, 2)[bigram_mask]])
    return hash_to_bucket(ngrams, num_buckets), np.concatenate(
        [text_indices, text_indices[bigram_mask]]
    )


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text that belong to a trigram repeated within that text."""
    starts = np.flatnonzero(words.fits(3))
    trigrams = (words.windows(words.hashes(), 3) + words.owners().view(np.uint64))[
        starts
    ]
    order = np.argsort(trigrams)
    duplicate_indices = np.flatnonzero(np.diff(trigrams[order]) == 0)
    repeat_starts = starts[
        np.concatenate([order[duplicate_indices], order[duplicate_indices + 1]])
    ]
    covered = np.zeros(len(words.codes), bool)
    covered[repeat_starts] = covered[repeat_starts + 1] = covered[repeat_starts + 2] = (
        True
    )
    return words.total(covered)


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _compute_text_stats(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    return {
        "n_words": words.sizes(),
        "word_chars": words.total(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes]
        ),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, _SYMBOL_PATTERN).to_numpy()[
                words.codes
            ]
        ),
        "n_dup_lines": np.fromiter(
            map(_count_duplicate_lines, texts.cast(pa.large_binary()).to_pylist()),
            np.int64,
        ),
        "n_repeat_words": _count_repeated_words(words),
    }


@dataclass(frozen=True, eq=False)
class QualityModel:
    """Per-bucket log ratios of trusted to raw probability, and the minimum mean score needed to keep a document."""

    log_ratios: np.ndarray
    threshold: float = MIN_LOG_RATIO

    @classmethod
    def fit(
        cls,
        raw_docs: DataFrame,
        trusted_docs: DataFrame,
        num_buckets: int = NUM_BUCKETS,
        threshold: float = MIN_LOG_RATIO,
    ) -> "QualityModel":
        """Fit on all n-grams in ``text`` of both DataFrames. If either has no n-grams, all log ratios are zero."""

        def hash_batch(batch: pa.RecordBatch) -> np.ndarray:
            return _hash_ngrams_to_buckets(Words.split(batch["text"]), num_buckets)[0]

        def count_ngrams(docs: DataFrame) -> np.ndarray:
            return count_buckets(
                docs.select(sanitized_text(docs).alias("text")), hash_batch, num_buckets
            )

        raw_counts, trusted_counts = map_concurrently(
            raw_docs.sparkSession, count_ngrams, [raw_docs, trusted_docs]
        )
        min_total = min(raw_counts.sum(), trusted_counts.sum())
        observed, expected = (
            counts * (min_total / max(counts.sum(), 1))
            for counts in (trusted_counts, raw_counts)
        )
        return cls(
            np.log((observed + _PRIOR_PSEUDOCOUNT) / (expected + _PRIOR_PSEUDOCOUNT)),
            threshold,
        )

    def _judge(self, texts: pa.Array) -> pa.Array:
        words = Words.split(texts)
        stats = _compute_text_stats(texts, words)
        buckets, text_indices = _hash_ngrams_to_buckets(words, len(self.log_ratios))
        sums = np.bincount(text_indices, self.log_ratios[buckets], len(texts))
        ngram_counts = np.bincount(text_indices, None, len(texts))
        score = sums / np.maximum(ngram_counts, 1)
        is_repetitive = (
            100 * stats["n_repeat_words"] > MAX_REPEAT_PERCENT * stats["n_words"]
        )
        base_failed = (stats["n_words"] < MIN_WORDS) | is_repetitive
        result = stats | {
            "base_failed": base_failed,
            "kept": ~base_failed & (score >= self.threshold),
            "log_ratio": score,
        }
        return pa.StructArray.from_arrays(list(result.values()), list(result))

    def _verdict(self, docs: DataFrame) -> Column:
        return apply_text_udf(docs, self._judge, _QUALITY_SCHEMA)

    def judge(self, docs: DataFrame) -> DataFrame:
        """Return quality metrics and a ``kept`` flag for every row, including duplicates and rows with a null id.

        Words are split on ASCII whitespace. ``word_chars`` counts their code points and ``n_symbols``
        their markup characters. ``n_dup_lines`` counts non-blank lines that duplicate an earlier line,
        and ``n_repeat_words`` counts words in repeated trigrams. ``base_failed`` is set for texts that are
        too short or too repetitive, including null and empty texts, whose metrics are all zero.
        Other texts are ``kept`` if their ``log_ratio`` meets the threshold.
        """
        return docs.select("doc_id", self._verdict(docs).alias("verdict")).select(
            "doc_id", "verdict.*"
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that :meth:`judge` marks as ``kept``, preserving all columns."""
        return docs.filter(self._verdict(docs).kept)
