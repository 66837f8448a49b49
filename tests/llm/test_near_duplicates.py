import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from spend_ledger.llm import documents as document_joins
from spend_ledger.llm import near_duplicates
from spend_ledger.llm.minhash import MinHash
from spend_ledger.llm.near_duplicates import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    star_edges,
)
from tests.llm.corpora import (
    assert_extra_columns_kept,
    as_multiset,
    make_documents,
    edge_case_rows,
    random_text,
    split_words,
)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = split_words((text or "").encode().lower().decode())
    return {
        tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))
    } - {()}


def brute_force_clusters(rows, size: int):
    shingle_sets = {n: shingles(text, size) for n, text in rows}
    component = {n: n for n in shingle_sets}
    for a, b in combinations(shingle_sets, 2):
        if shingle_sets[a] and 100 * len(shingle_sets[a] & shingle_sets[b]) >= 80 * len(
            shingle_sets[a] | shingle_sets[b]
        ):
            low, high = sorted((component[a], component[b]))
            component = {
                n: low if label == high else label for n, label in component.items()
            }
    return as_multiset(
        (n, len(shingle_sets[n]), component[n], component[n] == n) for n, _ in rows
    )


def generate_near_duplicates(seed: int) -> list[tuple[int, str]]:
    """Generate edit chains, copies above and below the similarity threshold, and short texts sharing a passage."""
    rng, texts = random.Random(seed), []
    for _ in range(8):
        words = random_text(rng, rng.randint(30, 90)).split()
        for _ in range(14):
            edited = list(words)
            for position in rng.sample(range(len(words)), rng.randint(0, 4)):
                edited[position] = random_text(rng, 1)
            texts.append(" ".join(edited))
            words = rng.choice([words, edited])
    passage = random_text(rng, 60)
    texts += [f"{random_text(rng, rng.randint(4, 30))} {passage}" for _ in range(50)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("size", [2, 5])
def test_groups_match_brute_force(spark, scratch, size):
    rows = generate_near_duplicates(size)
    assert as_multiset(
        find_near_duplicate_groups(make_documents(spark, rows), scratch, MinHash(size))
    ) == brute_force_clusters(rows, size)


def test_recovers_pairs_missed_by_star_edges(spark, scratch, monkeypatch):
    monkeypatch.setattr(
        near_duplicates,
        "star_edges",
        lambda buckets: star_edges(buckets.filter("members = 2")),
    )
    monkeypatch.setattr(document_joins, "BROADCAST_KEYS", 0)
    rows = generate_near_duplicates(7)
    assert as_multiset(
        find_near_duplicate_groups(make_documents(spark, rows), scratch, MinHash(2))
    ) == brute_force_clusters(rows, 2)


def test_avoids_all_pairs_comparison_for_many_documents_just_below_threshold(
    spark, scratch, monkeypatch
):
    template = random_text(random.Random(0), 50).split()
    edge_counts = []
    original_confirm = near_duplicates._confirm

    def confirm_spy(edges, *args):
        edge_counts.append(edges.count())
        return original_confirm(edges, *args)

    monkeypatch.setattr(near_duplicates, "_confirm", confirm_spy)
    rows = [
        (n, " ".join([*template[: 10 + n % 30], f"field{n}", *template[11 + n % 30 :]]))
        for n in range(1500)
    ]
    result = find_near_duplicate_groups(make_documents(spark, rows), scratch)
    assert as_multiset(result) == as_multiset((n, 46, n % 30, n < 30) for n, _ in rows)
    assert sum(edge_counts) < 20 * len(rows)


def test_star_edge_count_is_bucket_size_minus_one(spark):
    bucket = spark.range(3000).select(
        lit(1).alias("bucket"), col("id").alias("node"), lit(3000).alias("members")
    )
    assert star_edges(bucket).count() == 2999


@pytest.mark.parametrize("words", [4, 40, 4000])
def test_signature_agreement_estimates_jaccard_similarity(words):
    minhash, estimates = MinHash(shingle_words=1), []
    for trial in range(30):
        tokens = [f"w{trial}x{n}" for n in range(words)]
        texts = pa.array(
            [" ".join(tokens[: words * 3 // 4]), " ".join(tokens[words // 4 :])]
        )
        signature_a, signature_b = minhash.signatures(*minhash.shingle_sets(texts))
        assert signature_a.all()
        estimates.append(np.mean(signature_a == signature_b))
    assert np.mean(estimates) == pytest.approx(0.5, abs=0.03)


def test_handles_edge_case_rows_and_threshold_boundary(spark, scratch):
    rows = [
        *edge_case_rows(),
        *enumerate(
            ["a b c d e", "A B c d e f", "É b", "é b", "p q r s", "p q r s t"], 20
        ),
    ]
    result = as_multiset(
        find_near_duplicate_groups(make_documents(spark, rows), scratch, MinHash(2))
    )
    expected = brute_force_clusters(
        [row for row in rows if row[0] is not None and row[1] != "another text"], 2
    )
    assert result == expected + as_multiset(
        [(6, 1, 6, True), *[(None, 1, None, True)] * 2, (None, 0, None, True)]
    )
    assert {
        (21, 5, 20, False),
        (23, 1, 23, True),
        (25, 4, 25, True),
        (4, 1, -5, False),
        (1, 0, 1, True),
    } <= set(result)


def test_keeps_one_row_per_group(spark, scratch):
    rows = [
        (3, "same words"),
        (2, "Same  words"),
        (2, "Same  words"),
        (5, None),
        (6, None),
        (None, "same words"),
    ]
    deduped_df = drop_near_duplicates(make_documents(spark, rows), scratch)
    assert as_multiset(deduped_df.select("doc_id", "text")) == as_multiset(rows[2:])
    assert_extra_columns_kept(deduped_df)
