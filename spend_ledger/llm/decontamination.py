"""Detect exact and edited copies of benchmark items in training documents.

Words are lowercased runs of letters and digits. An item's seeds are its rare n-grams: those with a
low probability under the corpus unigram frequencies, regardless of how many items share them. The
n-gram's own count is unsuitable because it is highest for the items that leaked most. Seeds are
joined to the n-grams of all documents, and the passages around the hits are aligned with the item.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    bit_xor,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    greatest,
    inline,
    lit,
    pmod,
    row_number,
    shiftright,
    struct,
)

from spend_ledger.functions.hashing import hash_to_bitmask
from spend_ledger.llm.alignment import GAP, MATCH, Alignment, align
from spend_ledger.llm.documents import (
    DOC_KEY,
    DOC_KEY_SCHEMA,
    join_findings,
    select_keyed_texts,
    document_join_condition,
)
from spend_ledger.llm.tasks import count_buckets, take_doc_keys, map_texts
from spend_ledger.llm.words import (
    Words,
    to_list_array,
    hash_to_bucket,
    hash_strings,
    sizes_to_offsets,
)
from spend_ledger.operators.keyed import skew_join
from spend_ledger.session import Scratch

_WORD_BUCKETS = 1 << 16

# The bitset that filters out non-seed n-grams before the join is capped at 32 MB, regardless of the seed count.
_BITS_PER_SEED, _MAX_BITS = 1024, 1 << 28


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for seed selection and match acceptance.

    Every n-gram of ``seed_words`` words with a per-position probability of at most ``max_chance`` is a seed.
    Each item also keeps its ``min_seeds`` rarest n-grams, regardless of probability. Since those may all
    fall in a shared passage, it also keeps the ``min_seeds`` n-grams shared by the fewest items, treating
    counts up to ``max_items`` as ties.

    A match must reach ``min_similarity`` of the item's maximum score, or the score of ``enough_words``
    consecutive matching words. The threshold has a floor of ``fewest_words`` matching words, and items
    shorter than that must match verbatim.
    """

    seed_words: int = 3
    max_chance: float = 1e-8
    max_items: int = 20
    min_seeds: int = 4
    min_similarity: float = 0.5
    enough_words: int = 13
    fewest_words: int = 8

    def required_score(self, item_length: int) -> float:
        required_words = max(
            self.fewest_words, min(self.enough_words, self.min_similarity * item_length)
        )
        return MATCH * min(item_length, required_words)


def _hash_words_to_buckets(batch: pa.RecordBatch) -> np.ndarray:
    words = Words.split(batch["text"]).plain()
    return hash_to_bucket(hash_strings(words.vocabulary), _WORD_BUCKETS)[words.codes]


def _prepare_items(
    items: DataFrame, word_counts: np.ndarray, config: MatchConfig
) -> DataFrame:
    """Return the word hashes, n-gram hashes and n-gram log probabilities of each distinct ``item`` text."""
    word_log_probs = np.log(
        (word_counts + 1) / (word_counts.sum() + _WORD_BUCKETS)
    ).astype(np.float32)

    def extract_ngrams(batch: pa.RecordBatch) -> dict:
        words = Words.split(batch["text"]).plain()
        hashes = words.hashes()
        is_ngram_start = words.fits(config.seed_words)
        starts = np.flatnonzero(is_ngram_start)
        offsets = sizes_to_offsets(words.total(is_ngram_start))
        ngram_log_probs = sum(
            word_log_probs[hash_to_bucket(hashes[starts + k], _WORD_BUCKETS)]
            for k in range(config.seed_words)
        )
        return {
            "item": batch["text_hash"],
            "words": to_list_array(hashes.view(np.int64), words.offsets),
            "seed": to_list_array(
                words.windows(hashes, config.seed_words)[starts].view(np.int64), offsets
            ),
            "chance": to_list_array(ngram_log_probs, offsets),
        }

    schema = "item long, words array<long>, seed array<long>, chance array<float>"
    return map_texts(
        items.select("text_hash", "text").distinct(), extract_ngrams, schema
    )


def _select_seeds(prepared_items: DataFrame, config: MatchConfig) -> DataFrame:
    ngrams_df = prepared_items.select(
        "item", inline(array_distinct(arrays_zip("seed", "chance")))
    )
    item_counts_df = ngrams_df.groupBy("seed").agg(
        greatest(count("*"), lit(config.max_items)).alias("items")
    )
    is_rare = col("chance") <= math.log(config.max_chance)
    item_window = Window.partitionBy("item")
    is_rarest = (
        row_number().over(item_window.orderBy("chance", "seed")) <= config.min_seeds
    )
    is_least_shared = (
        row_number().over(item_window.orderBy("items", "chance", "seed"))
        <= config.min_seeds
    )
    seeds_df = (
        skew_join(ngrams_df, item_counts_df, ["seed"])
        .withColumn("chosen", is_rare | is_rarest | is_least_shared)
        .filter("chosen")
    )
    return seeds_df.select("seed", "item")


def _build_seed_bitset(seeds: DataFrame) -> np.ndarray:
    num_bits = min(_MAX_BITS, 1 << (_BITS_PER_SEED * (seeds.count() + 1)).bit_length())
    bit_index = pmod("seed", lit(num_bits))
    bitmasks = (
        seeds.groupBy(shiftright(bit_index, 6).alias("place"))
        .agg(bit_or(hash_to_bitmask(bit_index)).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
    return bitset


def _find_seed_hits(
    texts: DataFrame, seeds: DataFrame, config: MatchConfig
) -> DataFrame:
    """For each document and item that share a seed, return the word ``positions`` of those seeds in the document.

    Seeds that belong to the same set of items form a ``family``. Hits are aggregated per family before
    the join to items, so a shared passage produces one row per item rather than one per item and word.
    """
    broadcast_bitset = texts.sparkSession.sparkContext.broadcast(
        _build_seed_bitset(seeds)
    )

    def extract_candidate_ngrams(batch: pa.RecordBatch) -> dict:
        words = Words.split(batch["text"]).plain()
        bitset = broadcast_bitset.value
        ngrams = words.windows(words.hashes(), config.seed_words).view(np.int64)
        starts = np.flatnonzero(
            bitset[ngrams >> 6 & len(bitset) - 1] >> (ngrams & 63) & 1
        )
        rows = np.searchsorted(words.offsets, starts, side="right") - 1
        return {
            **take_doc_keys(batch, rows),
            "position": starts - words.offsets[rows],
            "seed": ngrams[starts],
        }

    ngrams_df = map_texts(
        texts, extract_candidate_ngrams, f"{DOC_KEY_SCHEMA}, position long, seed long"
    )
    families_df = seeds.groupBy("seed").agg(bit_xor("item").alias("family"))
    family_items_df = (
        skew_join(seeds, families_df, ["seed"]).select("family", "item").distinct()
    )
    family_hits_df = (
        skew_join(ngrams_df, families_df, ["seed"])
        .groupBy(*DOC_KEY, "family")
        .agg(collect_set("position").alias("part"))
    )
    positions = flatten(collect_list("part")).alias("positions")
    return (
        skew_join(family_hits_df, family_items_df, ["family"])
        .groupBy(*DOC_KEY, "item")
        .agg(positions)
    )


def _find_best_alignment(
    item: np.ndarray, words: np.ndarray, hits: list[int]
) -> Alignment:
    """Align the item around each cluster of hits, padded by the longest span that can still score above zero."""
    max_span = len(item) * (1 + MATCH // -GAP)
    positions = np.sort(hits)
    best = Alignment(0, 0, 0)
    for cluster in np.split(
        positions, np.flatnonzero(np.diff(positions) > 2 * max_span) + 1
    ):
        passage_start = max(0, int(cluster[0]) - max_span)
        score, start, end = align(item, words[passage_start : cluster[-1] + max_span])
        if score > best.score:
            best = Alignment(score, passage_start + start, passage_start + end)
    return best


def _find_matches(
    docs: DataFrame, items: DataFrame, config: MatchConfig, scratch: Scratch
) -> DataFrame:
    def score_candidates(batch: pa.RecordBatch) -> dict:
        words = Words.split(batch["text"]).plain()
        matches = []
        hashes = np.split(words.hashes().view(np.int64), words.offsets[1:-1])
        for row, candidates in enumerate(batch["suspects"]):
            for item, item_words, hits in (
                candidate.values() for candidate in candidates.as_py()
            ):
                best = _find_best_alignment(np.array(item_words), hashes[row], hits)
                if best.score >= config.required_score(len(item_words)):
                    matches.append((row, item, len(item_words), *best))
        rows, *columns = np.array(matches, np.int64).reshape(-1, 6).T
        return take_doc_keys(batch, rows) | dict(
            zip(("item", "item_words", "score", "start_word", "end_word"), columns)
        )

    texts_df = select_keyed_texts(docs)
    word_counts = count_buckets(
        texts_df.select("text"), _hash_words_to_buckets, _WORD_BUCKETS
    )
    prepared_items_df = scratch.stage(_prepare_items(items, word_counts, config))
    hits_df = scratch.stage(
        _find_seed_hits(
            texts_df, scratch.stage(_select_seeds(prepared_items_df, config)), config
        )
    )
    candidates_agg = collect_list(struct("item", "words", "positions")).alias(
        "suspects"
    )
    candidates_df = (
        skew_join(hits_df, prepared_items_df.select("item", "words"), ["item"])
        .groupBy(*DOC_KEY)
        .agg(candidates_agg)
    )
    hit_docs_df = join_findings(
        texts_df, scratch.stage(hits_df.select(*DOC_KEY).distinct()), "left_semi"
    )
    joined_df = hit_docs_df.join(
        candidates_df, document_join_condition(hit_docs_df, candidates_df)
    ).select(hit_docs_df["*"], "suspects")
    schema = f"{DOC_KEY_SCHEMA}, item long, item_words long, score long, start_word long, end_word long"
    return map_texts(joined_df, score_candidates, schema)


def _key_benchmark_items(benchmark: DataFrame) -> DataFrame:
    return select_keyed_texts(benchmark.select(col("item_id").alias("doc_id"), "text"))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Return one row per matching pair of document and benchmark item (``item_id, text``).

    Each row describes the best alignment (the first on a tie): its ``score``, its ``similarity`` to the
    whole item, and its span from ``start_word`` to ``end_word`` (exclusive). Duplicate rows in either table
    count once, and null ids are reported as null. Texts with fewer words than a seed never match.
    """
    items_df = _key_benchmark_items(benchmark)
    item_ids_df = items_df.select(
        col("text_hash").alias("item"), col("doc_id").alias("item_id")
    ).distinct()
    matches_df = skew_join(
        _find_matches(docs, items_df, config, scratch).distinct(), item_ids_df, ["item"]
    )
    similarity = col("score") / (MATCH * col("item_words"))
    return matches_df.select(
        "doc_id",
        "item_id",
        "score",
        similarity.alias("similarity"),
        "start_word",
        "end_word",
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    scratch: Scratch,
    config: MatchConfig = MatchConfig(),
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all input columns."""
    matches_df = _find_matches(docs, _key_benchmark_items(benchmark), config, scratch)
    return join_findings(
        docs, scratch.stage(matches_df.select(*DOC_KEY).distinct()), "left_anti"
    )
