import math
import random
from collections import Counter
from itertools import pairwise

import pytest

from spend_ledger.llm.quality import QualityModel
from tests.llm.corpora import (
    assert_extra_columns_kept,
    as_multiset,
    make_documents,
    edge_case_rows,
    random_text,
    split_words,
)


def reference_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + k
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = sum(map((text or "").count, "#*$%&|<>"))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_counts_match_reference_for_edge_cases_and_threshold_boundaries(spark):
    numbers = [str(n) for n in range(60)]
    boundary_cases = [
        numbers[:49],
        numbers[:50],
        numbers[:45] + numbers[:15],
        numbers[:44] + numbers[:15],
    ]
    rows = [
        *edge_case_rows(),
        (40, "a a a a"),
        (41, "x <b>\nx <b>\r\nx <b>\n \n \n#*$%&|"),
    ]
    rows += enumerate(map(" ".join, boundary_cases), 50)
    docs = make_documents(spark, rows)
    result = QualityModel.fit(docs, make_documents(spark, [])).judge(docs)
    assert as_multiset(result) == as_multiset(
        (n, *reference_counts(text), not reference_counts(text)[-1], 0.0)
        for n, text in rows
    )
    assert {row.doc_id for row in result.filter("kept").collect()} == {51, 52}


def test_score_is_mean_log_ratio_of_unigrams_and_bigrams(spark):
    rows = [(1, "a b a b c"), (2, "c | c | d"), (3, "a")]
    ngrams = {n: [*text.split(), *pairwise(text.split())] for n, text in rows}
    raw_counts = Counter(sum(ngrams.values(), []))
    trusted_counts = Counter(ngrams[1])
    log_ratios = {
        gram: math.log(
            (trusted_counts[gram] + 5)
            / (raw_counts[gram] * trusted_counts.total() / raw_counts.total() + 5)
        )
        for gram in raw_counts
    }
    docs = make_documents(spark, rows)
    scored_df = QualityModel.fit(docs, make_documents(spark, rows[:1])).judge(docs)
    scores = {row.doc_id: row.log_ratio for row in scored_df.collect()}
    assert scores == pytest.approx(
        {
            n: sum(map(log_ratios.get, doc_ngrams)) / len(doc_ngrams)
            for n, doc_ngrams in ngrams.items()
        }
    )


def test_keeps_unseen_clean_text_of_any_length_and_drops_noisy_text(spark):
    rng = random.Random(3)
    clean_texts = [random_text(rng, rng.choice([60, 200, 2000])) for _ in range(90)]
    noisy_texts = [
        random_text(rng, 200).replace(" ", noise)
        for noise in (" | ", "### ", "!! ")
        for _ in range(4)
    ]
    docs = make_documents(spark, enumerate(clean_texts + noisy_texts))
    filtered_df = QualityModel.fit(docs, docs.filter("doc_id < 30")).keep(docs)
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(90))
    assert_extra_columns_kept(filtered_df)
