import random

import numpy as np
import pytest

from spend_ledger.llm.factorization import (
    FactorizationMachine,
    FeatureSets,
    TrainingConfig,
)
from spend_ledger.llm.toxicity import MAX_FEATURES, ToxicityModel
from tests.llm.corpora import as_multiset, make_documents, edge_case_rows, random_text


def make_labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def test_scores_match_brute_force_pairwise_sum():
    rng = np.random.default_rng(0)
    model = FactorizationMachine(-1.0, rng.normal(size=6), rng.normal(size=(6, 3)))
    samples = [[], [0, 2, 5], [], [3], [1, 2, 3, 4], []]
    interactions = [
        sum(
            model.factors[a] @ model.factors[b]
            for a in features
            for b in features
            if a < b
        )
        for features in samples
    ]
    margins = (
        np.array([-1 + model.weights[features].sum() for features in samples])
        + interactions
    )
    feature_sets = FeatureSets(
        np.array(sum(samples, [])), np.cumsum([0, *map(len, samples)])
    )
    assert model.probabilities(feature_sets) == pytest.approx(
        1 / (1 + np.exp(-margins))
    )


def test_learns_interactions_that_linear_model_cannot(spark):
    # Synthetic data: each word is toxic for one of two fictional groups and harmless for the other.
    rng, rows, labels = random.Random(0), [], []
    for n in range(1200):
        word = rng.choice(["muddy", "dusty"])
        group = rng.choice(["elves", "gnomes"])
        rows.append((n, f"{random_text(rng, 10)} {word} {random_text(rng, 5)} {group}"))
        labels.append((n, int((word == "muddy") == (group == "elves"))))
    docs = make_documents(spark, rows)

    def held_out_accuracy(config: TrainingConfig) -> float:
        model = ToxicityModel.fit(
            docs, make_labels(spark, labels[:1000]), max_rows=800, training=config
        )
        return np.mean(
            [
                (score >= 0.5) == labels[n][1]
                for n, score in model.score(docs).collect()
                if n >= 1000
            ]
        )

    assert held_out_accuracy(TrainingConfig()) > 0.97
    assert held_out_accuracy(TrainingConfig(factors=0)) < 0.7


def test_learns_interactions_when_vocabulary_exceeds_max_features(spark):
    # Synthetic data: each fictional group and insult appears equally often in toxic and non-toxic texts.
    rng = random.Random(0)
    pairs = ["muddy gnomes", "muddy elves", "dusty elves", "dusty gnomes"]
    docs = make_documents(
        spark, [(n, f"{random_text(rng, 30)} {pairs[n % 4]}") for n in range(2400)]
    )
    model = ToxicityModel.fit(
        docs, make_labels(spark, [(n, n % 2) for n in range(2000)])
    )
    assert len(model.features) == MAX_FEATURES
    assert (
        np.mean(
            [
                (score >= 0.5) == n % 2
                for n, score in model.score(docs).collect()
                if n >= 2000
            ]
        )
        > 0.97
    )


def test_handles_edge_case_rows_and_labels(spark):
    rows = [*edge_case_rows(), *[(100 + n, f"grr {n}") for n in range(6)]]
    labels = (
        [(n, 0) for n in range(14)]
        + [(100 + n, 1) for n in range(6)]
        + [(100, 0), (3, None), (None, 1), (999, 1)]
    )
    docs = make_documents(spark, rows)
    scored_rows = (
        ToxicityModel.fit(docs, make_labels(spark, labels)).score(docs).collect()
    )
    assert as_multiset(row[:1] for row in scored_rows) == as_multiset(
        row[:1] for row in rows
    )
    assert all(
        (0.5 < score <= 1) if (n or 0) >= 100 else (0 <= score < 0.3)
        for n, score in scored_rows
    )
    assert len({score for n, score in scored_rows if n in (0, 1, 2, 3)}) == 1
    assert as_multiset(
        ToxicityModel.fit(docs.repartition(5), make_labels(spark, labels[::-1])).score(
            docs
        )
    ) == as_multiset(scored_rows)


def test_scores_are_constant_without_labels(spark):
    docs = make_documents(spark, [(1, "some words"), (2, None)])
    scored_df = ToxicityModel.fit(docs, make_labels(spark, [])).score(docs)
    assert [row.score for row in scored_df.collect()] == pytest.approx([0.1, 0.1])
