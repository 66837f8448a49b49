"""Toxicity scoring with a factorization machine over hashed terms.

Terms are a text's distinct lowercased words and their prefixes, which generalize to inflections
not seen in training. Unlike a linear model, a factorization machine can learn interactions, such
as an insult and a group name that are harmless separately but toxic together.

Spark counts the terms in all labelled texts, and the most discriminative ones get dedicated
features. The rest are hashed into shared features, since a term that is uninformative alone may
still matter in an interaction. The model is trained on a bounded sample of the labelled texts and
then scores every document without a shuffle.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, desc, greatest, lit, log

from spend_ledger.llm.documents import join_labels, select_keyed_texts
from spend_ledger.llm.factorization import (
    FactorizationMachine,
    FeatureSets,
    TrainingConfig,
)
from spend_ledger.llm.tasks import map_texts, apply_text_udf
from spend_ledger.llm.words import (
    Words,
    to_list_array,
    hash_to_bucket,
    count_pairs,
    hash_strings,
    sizes_to_offsets,
    mix64,
)
from spend_ledger.session import Scratch

# Maximum training sample size. Each text is held in memory as a list of distinct 2-byte feature ids.
MAX_ROWS = 40_000

# Number of terms with a dedicated feature, and number of hashed features shared by all other terms.
MAX_FEATURES = 2048
SHARED_FEATURES = 1 << 15

_HASH_BUCKETS = 1 << 26
_STEM_LENGTHS = (4, 5)
_MIN_DOC_FREQUENCY = 2

# Shared features form far more pairs than dedicated ones, so their factors need more regularization to avoid overfitting.
_SHARED_FACTOR_PENALTY = 3.0


def _extract_hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, hashed term) pairs in sorted order."""
    words = Words.split(texts).plain()
    row_indices, codes, _ = count_pairs(words.owners(), words.codes)
    stem_hashes = [
        mix64(hash_strings(pc.utf8_slice_codeunits(words.vocabulary, 0, length)))
        for length in _STEM_LENGTHS
    ]
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()[codes]
    hashes_and_masks = zip(
        [hash_strings(words.vocabulary), *stem_hashes],
        [word_lengths >= length for length in (1, *_STEM_LENGTHS)],
    )
    row_term_pairs = [
        (row_indices[mask], hash_to_bucket(hashes, _HASH_BUCKETS)[codes[mask]])
        for hashes, mask in hashes_and_masks
    ]
    return count_pairs(*map(np.concatenate, zip(*row_term_pairs)))[:2]


def _build_feature_sets(texts: pa.Array, features: np.ndarray) -> FeatureSets:
    """Encode terms in ``features`` by their index, and hash all other terms into the shared feature ids that follow."""
    row_indices, terms = _extract_hashed_terms(texts)
    term_indices = (
        pc.index_in(terms, pa.array(features, pa.int64())).fill_null(-1).to_numpy()
    )
    row_indices, feature_ids, _ = count_pairs(
        row_indices,
        np.where(
            term_indices >= 0, term_indices, len(features) + terms % SHARED_FEATURES
        ),
    )
    return FeatureSets(
        feature_ids, sizes_to_offsets(np.bincount(row_indices, minlength=len(texts)))
    )


def _count_terms(batch: pa.RecordBatch) -> dict:
    row_indices, terms = _extract_hashed_terms(batch["text"])
    encoded_terms = pc.dictionary_encode(pa.array(terms))
    term_indices = encoded_terms.indices.to_numpy()
    is_toxic = batch["toxic"].to_numpy()[row_indices] > 0
    doc_counts, toxic_counts = (
        np.bincount(indices, minlength=len(encoded_terms.dictionary))
        for indices in (term_indices, term_indices[is_toxic])
    )
    return {
        "term": encoded_terms.dictionary,
        "texts": doc_counts,
        "toxic": toxic_counts,
    }


def _build_training_examples(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row per distinct labelled text. A text is toxic if any of its labels is."""
    doc_labels = labels.groupBy("doc_id").agg(
        F.max((col("toxic").cast("double") > 0).cast("int")).alias("toxic")
    )
    labelled_df = join_labels(select_keyed_texts(docs), doc_labels.dropna(), "inner")
    return labelled_df.groupBy("text_hash", "text").agg(F.max("toxic").alias("toxic"))


def _select_top_terms(
    examples: DataFrame, num_examples: int, num_toxic: int, limit: int
) -> pa.Table:
    """Return the terms most associated with either label by G statistic, with their log odds ``ratio``."""
    grouped_counts = map_texts(
        examples, _count_terms, "term long, texts long, toxic long"
    ).groupBy("term")
    term_counts = grouped_counts.agg(
        F.sum("texts").alias("texts"), F.sum("toxic").alias("toxic")
    )
    toxic_rate = (num_toxic + 0.5) / (num_examples + 1)
    class_stats = [
        (col("toxic"), toxic_rate),
        (col("texts") - col("toxic"), 1 - toxic_rate),
    ]
    g_statistic = sum(
        observed * log(greatest(observed, lit(1)) / (prior * col("texts")))
        for observed, prior in class_stats
    )
    toxic_log_freq, clean_log_freq = (
        log(observed / prior + 1) for observed, prior in class_stats
    )
    top_terms = (
        term_counts.filter(col("texts") >= _MIN_DOC_FREQUENCY)
        .orderBy(desc(g_statistic), "term")
        .limit(limit)
    )
    return (
        top_terms.select("term", (toxic_log_freq - clean_log_freq).alias("ratio"))
        .toArrow()
        .sort_by("term")
    )


@dataclass(frozen=True, eq=False)
class ToxicityModel:
    features: np.ndarray
    machine: FactorizationMachine

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_rows: int = MAX_ROWS,
        max_features: int = MAX_FEATURES,
        training: TrainingConfig = TrainingConfig(),
    ) -> "ToxicityModel":
        """Train on the documents that have a non-null ``toxic`` label in ``labels``.

        Texts are deduplicated so that duplicates cannot dominate training. The sample is the
        ``max_rows`` texts with the lowest hashes. With no labels, every text scores 0.1.
        """
        if not 0 < max_features <= np.iinfo(np.int16).max:
            raise ValueError("Feature numbers must fit in 16 bits.")
        with Scratch(docs.sparkSession) as scratch:
            examples = scratch.stage(_build_training_examples(docs, labels))
            num_examples, num_toxic = examples.agg(
                count("*"), count_if(col("toxic") == 1)
            ).first()
            top_terms = _select_top_terms(
                examples, num_examples, num_toxic, max_features
            )
            features = top_terms["term"].to_numpy()

            def featurize(batch: pa.RecordBatch) -> dict:
                feature_ids, offsets = _build_feature_sets(batch["text"], features)
                feature_lists = to_list_array(
                    feature_ids.astype(np.uint16).view(np.int16), offsets
                )
                return {
                    "text_hash": batch["text_hash"],
                    "toxic": batch["toxic"],
                    "features": feature_lists,
                }

            hash_cutoff = (
                examples.select("text_hash")
                .orderBy("text_hash")
                .limit(max_rows)
                .agg(F.max("text_hash"))
                .first()[0]
            )
            sampled_df = examples.filter(col("text_hash") <= lit(hash_cutoff))
            featurized_df = map_texts(
                sampled_df,
                featurize,
                "text_hash long, toxic int, features array<smallint>",
            )
            sample = featurized_df.toArrow().sort_by("text_hash")
        feature_lists = sample["features"].combine_chunks()
        feature_sets = FeatureSets(
            feature_lists.flatten().to_numpy().view(np.uint16),
            sizes_to_offsets(feature_lists.value_lengths().to_numpy()),
        )
        log_odds_ratios = np.concatenate(
            [top_terms["ratio"].to_numpy(), np.zeros(SHARED_FEATURES)]
        )
        weight_penalties = 1 / (np.abs(log_odds_ratios) + 0.1)
        factor_penalties = np.repeat(
            [1.0, _SHARED_FACTOR_PENALTY], [len(features), SHARED_FEATURES]
        )
        return cls(
            features,
            FactorizationMachine.fit(
                feature_sets,
                sample["toxic"].to_numpy(),
                weight_penalties,
                training,
                factor_penalties,
            ),
        )

    def _scores(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            self.machine.probabilities(_build_feature_sets(texts, self.features))
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and a ``score`` from 0 to 1 for every row, including duplicates and rows with a null id.

        The score depends only on the text. Null or empty texts are scored as having no terms.
        """
        return docs.select(
            "doc_id", apply_text_udf(docs, self._scores, "double").alias("score")
        )
