import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spend_ledger.llm import decontamination
from spend_ledger.llm import documents as document_joins
from spend_ledger.llm.alignment import GAP, MATCH, MISMATCH, align
from spend_ledger.llm.decontamination import (
    MatchConfig,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    assert_extra_columns_kept,
    as_multiset,
    make_documents,
    edge_case_rows,
    random_text,
)

ITEM = "Which of these rivers flows north through the old salt desert?"


def reference_score(item, passage) -> int:
    prev_row, best_score = [0] * (len(passage) + 1), 0
    for item_word in item:
        row = [0]
        for j, passage_word in enumerate(passage):
            diagonal_score = prev_row[j] + (
                MATCH if item_word == passage_word else MISMATCH
            )
            row.append(max(0, diagonal_score, prev_row[j + 1] + GAP, row[-1] + GAP))
        prev_row, best_score = row, max(best_score, *row)
    return best_score


def make_benchmark(spark, rows):
    return make_documents(spark, rows).withColumnRenamed("doc_id", "item_id")


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.integers(0, 3), max_size=12), st.lists(st.integers(0, 3), max_size=25)
)
def test_alignment_matches_reference_smith_waterman(item, passage):
    score, start, end = align(np.array(item), np.array(passage))
    assert (
        score
        == reference_score(item, passage)
        == reference_score(item, passage[start:end])
    )


@pytest.mark.parametrize("beyond_bounds", [False, True])
def test_seeded_search_matches_all_pairs_alignment(
    spark, scratch, monkeypatch, beyond_bounds
):
    if beyond_bounds:
        monkeypatch.setattr(decontamination, "_MAX_BITS", 64)
        monkeypatch.setattr(document_joins, "BROADCAST_KEYS", 0)
    rng = random.Random(1)
    items = [
        (n, "which of the following " + random_text(rng, rng.randint(12, 40)))
        for n in range(25)
    ]

    def apply_random_edits(text: str, rate: float) -> str:
        edit_options = (
            ["", random_text(rng, 1), f"{word} {random_text(rng, 1)}", word]
            for word in text.split()
        )
        return " ".join(
            rng.choices(options, [rate, rate, rate, 3 - 3 * rate])[0]
            for options in edit_options
        )

    leaks = [
        apply_random_edits(rng.choice(items)[1], n % 5 / 10) for n in range(40)
    ] + [items[0][1]] * 30
    snippets = leaks + ["which of the following"] * 20
    rows = [
        (n, f"{random_text(rng, n % 30)} {snippet} {random_text(rng, 20)}")
        for n, snippet in enumerate(snippets)
    ]
    scores = (
        (n, k, reference_score(item.split(), text.split()))
        for n, text in rows
        for k, item in items
    )
    expected = [
        (n, k, score)
        for n, k, score in scores
        if score >= MatchConfig().required_score(len(items[k][1].split()))
    ]

    result = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), scratch
    )
    assert as_multiset(result.select("doc_id", "item_id", "score")) == as_multiset(
        expected
    )
    assert 64 <= len(expected) <= len(leaks)


@pytest.mark.parametrize(
    "matching", [MatchConfig(), MatchConfig(max_chance=1e-30)], ids=["rare", "common"]
)
def test_detects_shared_passage_without_question_text(spark, scratch, matching):
    rng = random.Random(2)
    passage = random_text(rng, 40)
    questions = [random_text(rng, 10) for _ in range(25)]
    items = [(n, f"{passage} {question}") for n, question in enumerate(questions)]
    # Make the question words more frequent in the corpus than the passage words.
    filler_text = " ".join(rng.choices(" ".join(questions).split(), k=2000))
    rows = [
        (0, f"{random_text(rng, 20)} {passage} {random_text(rng, 20)}"),
        (1, items[7][1]),
        (2, filler_text),
    ]
    expected = [
        (n, k, reference_score(item.split(), text.split()))
        for n, text in rows[:2]
        for k, item in items
    ]
    result = find_contamination(
        make_documents(spark, rows), make_benchmark(spark, items), scratch, matching
    )
    assert as_multiset(result.select("doc_id", "item_id", "score")) == as_multiset(
        expected
    )


def test_handles_edge_case_documents_and_benchmark_items(spark, scratch):
    unmatched_items = [(2, None), (3, ""), (4, "one"), (5, "old salt desert sun")]
    items = make_benchmark(
        spark, [(1, ITEM), (1, ITEM), (None, ITEM), *unmatched_items]
    )
    contaminated_rows = [
        (50, f"Quiz: {ITEM.upper()}"),
        (50, f"Quiz: {ITEM.upper()}"),
        (None, "pad " * 1_000_000 + ITEM),
    ]
    docs = make_documents(
        spark,
        [*edge_case_rows(), *contaminated_rows, (50, "a clean text under the same id")],
    )
    assert as_multiset(find_contamination(docs, items, scratch)) == as_multiset(
        (n, item_id, 22, 1.0, start, start + 11)
        for n, start in [(50, 1), (None, 1_000_000)]
        for item_id in (1, None)
    )
    clean_df = drop_contaminated(docs, items, scratch)
    assert as_multiset(docs.select("doc_id", "text")) - as_multiset(
        clean_df.select("doc_id", "text")
    ) == as_multiset(contaminated_rows)
    assert_extra_columns_kept(clean_df)


def test_empty_benchmark_drops_no_documents(spark, scratch):
    assert (
        drop_contaminated(
            make_documents(spark, [(1, ITEM)]), make_benchmark(spark, []), scratch
        ).count()
        == 1
    )
