"""Test connected components, alias groups, file overlaps and name similarity against brute-force results."""

import itertools
import random
import string

import pytest

from spend_ledger.operators import aliases, overlaps, similarity
from spend_ledger.operators.cards import clean_purchases
from spend_ledger.operators.graph import connected_components
from spend_ledger.plans import cards_sql, merchants, merchants_sql
from spend_ledger.schemas import MERCHANT_MAP, STATEMENT_ROWS
from spend_ledger.session import Scratch
from spend_ledger.sources.tables import Tables
from tests.support import (
    assert_matches_sql,
    run_duckdb_query,
    make_mapping_row,
    make_statement_row,
    table,
    values,
    write_input_tables,
)


def compute_shortest_distances(sources, get_neighbours) -> dict:
    distances = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbour in get_neighbours(node):
            if neighbour not in distances:
                distances[neighbour] = distances[node] + 1
                queue.append(neighbour)
    return distances


def is_one_deletion_apart(first: str, second: str) -> bool:
    shorter, longer = sorted(
        ("".join(filter(str.isalpha, key.lower())) for key in (first, second)), key=len
    )
    if len(shorter) == len(longer):
        return len(shorter) >= 8 and sum(a != b for a, b in zip(shorter, longer)) <= 1
    return len(shorter) >= 8 and any(
        longer[:pos] + longer[pos + 1 :] == shorter for pos in range(len(longer))
    )


def generate_spelling_variants(count: int, seed: int) -> list[str]:
    """Generate keys by applying one or two random edits to an earlier key."""
    rng = random.Random(seed)
    keys = ["aabbaabbé", "bakery of rome", "x" * 300 + "yz" * 200]
    while len(keys) < count:
        key = rng.choice(keys[-12:])
        for _ in range(rng.choice([1, 1, 1, 2])):
            pos = rng.randrange(len(key) + 1)
            inserted = rng.choice(["", "a", "B", "é", "市", "\U00010428", " ", "7"])
            key = key[:pos] + inserted + key[pos + rng.randrange(2) :]
        keys += [key] * (key not in keys)
    return keys + ["", "short", "short!"]


def test_connected_components_on_chain_star_and_random_edges(spark):
    rng = random.Random(1)
    edges = (
        [(n, n + 1) for n in range(500)]
        + [(1999, n) for n in range(1000, 1500)]
        + [(7, 7)]
    )
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    neighbours = {}
    for a, b in edges:
        neighbours.setdefault(a, []).append(b)
        neighbours.setdefault(b, []).append(a)
    roots = {
        node: min(compute_shortest_distances([node], neighbours.get))
        for node in neighbours
    }
    result_df = connected_components(
        spark.createDataFrame(edges, "a long, b long"), Scratch(spark)
    )
    assert values(result_df) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


@pytest.mark.parametrize("block_letters", [1, 3, 128])
def test_alias_groups_match_brute_force(spark, monkeypatch, block_letters):
    monkeypatch.setattr(aliases, "_BLOCK_LETTERS", block_letters)
    keys = generate_spelling_variants(150, seed=1)
    neighbours = {
        key: [other for other in keys if is_one_deletion_apart(key, other)]
        for key in keys
    }
    groups = {key: compute_shortest_distances([key], neighbours.get) for key in keys}
    result_df = aliases.find_alias_groups(
        table(
            spark,
            MERCHANT_MAP,
            [make_mapping_row(key, None) for key in [*keys, *keys, None]],
        )
    )
    assert values(result_df) == sorted(
        (key, min(group), len(group)) for key, group in groups.items()
    )


def test_transposition_counts_as_two_edits(spark):
    keys_df = table(
        spark,
        MERCHANT_MAP,
        [make_mapping_row("abcdefghij", None), make_mapping_row("abcdfeghij", None)],
    )
    assert values(aliases.find_alias_groups(keys_df), "group_size") == [1, 1]


def test_categories_propagate_along_shortest_path_within_household(spark):
    rng = random.Random(2)
    known_rows = []
    unknown_rows = []
    expected = []
    for household_id in (1, 2):
        keys = rng.sample(generate_spelling_variants(150, seed=2), 140)
        known_categories = {
            key: rng.choice(["dining", "home", "groceries"]) for key in keys[:25]
        }
        known_rows += [
            make_mapping_row(key, category, household_id)
            for key, category in known_categories.items()
        ]
        neighbours = {
            key: [other for other in keys if is_one_deletion_apart(key, other)]
            for key in keys
        }
        for key in keys[25:]:
            distances = compute_shortest_distances([key], neighbours.get)
            candidates = [
                (hops, known_categories[other])
                for other, hops in distances.items()
                if other in known_categories
            ]
            hops, category = min(candidates, default=(None, None))
            unknown_rows.append(make_mapping_row(key, None, household_id))
            expected.append((household_id, key, category, hops))
    result_df = aliases.propagate_categories(
        table(spark, MERCHANT_MAP, known_rows), table(spark, MERCHANT_MAP, unknown_rows)
    )
    assert max(hops or 0 for *_, hops in expected) >= 3
    assert values(result_df) == sorted(expected)


def test_overlap_groups_match_sql_on_random_purchases(spark, tmp_path, configure):
    rng = random.Random(3)
    rows = [
        make_statement_row(
            row_id, debit=str(int(rng.expovariate(0.01))), file_id=rng.randrange(150)
        )
        for row_id in range(300)
    ]
    input_dir = write_input_tables(tmp_path, statement_rows=rows)
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    groups_df = overlaps.find_overlap_groups(
        clean_purchases(Tables(spark, input_dir).statement_rows)
    )
    assert_matches_sql(groups_df, input_dir, cards_sql.STATEMENT_OVERLAP_GROUPS)


def test_purchase_shared_by_many_files_is_counted_without_pairwise_join(spark):
    num_files = 60_000
    statements_df = table(
        spark,
        STATEMENT_ROWS,
        [make_statement_row(n, file_id=n) for n in range(num_files)],
    )
    grouped = overlaps.find_overlap_groups(clean_purchases(statements_df)).groupBy(
        "overlapping_files", "group_file_id", "group_files"
    )
    assert values(grouped.count()) == [(num_files - 1, 0, num_files, num_files)]


def track_row_counts(monkeypatch, module, func_name: str) -> list[int]:
    """Patch a function to record the larger of its input and output row counts on each call."""
    counts, original = [], getattr(module, func_name)

    def counting_wrapper(df, *args):
        result_df = original(df, *args)
        counts.append(max(df.count(), result_df.count()))
        return result_df

    monkeypatch.setattr(module, func_name, counting_wrapper)
    return counts


def test_joined_row_count_scales_linearly_with_overlapping_files(spark, monkeypatch):
    rng = random.Random(5)
    joined_counts = track_row_counts(monkeypatch, overlaps, "_holder_bitmaps")
    for num_files in (400, 800):
        file_debits = [
            (n, debit) for n in range(num_files) for debit in rng.sample(range(20), 10)
        ]
        rows = [
            make_statement_row(0, debit=str(debit), file_id=n)
            for n, debit in file_debits
        ]
        overlaps.find_overlap_groups(
            clean_purchases(table(spark, STATEMENT_ROWS, rows))
        )
    assert joined_counts == [4000, 8000]


def test_candidate_count_scales_roughly_linearly_with_names(spark, monkeypatch):
    rng = random.Random(6)
    candidate_counts = track_row_counts(monkeypatch, similarity, "_compare")
    for size in (5000, 10_000):
        names = [
            "".join(rng.choices(string.ascii_lowercase, k=14)) for _ in range(2 * size)
        ]
        join_sides = (
            names[:size] + [f"{name}x" for name in names[size::10]],
            names[size:],
        )
        similarity.find_most_similar(
            *(
                table(
                    spark, MERCHANT_MAP, [make_mapping_row(key, None) for key in side]
                )
                for side in join_sides
            )
        )
    assert (
        len(candidate_counts) == 2 and candidate_counts[1] < 2.1 * candidate_counts[0]
    )


def jaccard_similarity(first: str, second: str) -> float:
    a, b = (
        {key[start : start + 3] for start in range(len(key) - 2)}
        for key in (first, second)
    )
    return len(a & b) / len(a | b) if a and b else 0.0


@pytest.mark.parametrize("crowded", [0, 32, 1000])
def test_most_similar_name_matches_brute_force(spark, monkeypatch, crowded):
    monkeypatch.setattr(similarity, "CROWDED", crowded)
    shared_prefix_keys = [
        f"mail order house*{a}{b}{c}"
        for a, b, c in itertools.product("abcdef", repeat=3)
    ]
    keys = list(
        dict.fromkeys(generate_spelling_variants(400, seed=4) + shared_prefix_keys)
    )
    random.Random(4).shuffle(keys)
    known_keys = ["abcde", *keys[:150]]
    new_keys = ["abcdefg", *keys[150:]]
    seen_df, mapped_df = (
        table(spark, MERCHANT_MAP, [make_mapping_row(key, None) for key in side])
        for side in (new_keys + known_keys, known_keys)
    )
    matches = values(similarity.find_most_similar(seen_df, mapped_df))
    best_scores = {
        key: max(jaccard_similarity(key, other) for other in known_keys)
        for key in new_keys
    }
    assert [(key, score) for key, _, score in matches] == sorted(
        item for item in best_scores.items() if item[1] >= 0.6
    )
    assert all(
        other in known_keys and jaccard_similarity(key, other) == score
        for key, other, score in matches
    )


def test_similar_merchants_match_sql_on_sample_data(spark, sample_dir):
    matches = values(merchants.approx_similar_merchants(spark, sample_dir))
    closest_matches = run_duckdb_query(
        sample_dir, merchants_sql.CLOSEST_KNOWN_NAMES
    ).fetchall()
    assert [row[0] for row in matches] == sorted({row[0] for row in closest_matches})
    assert set(matches) <= set(closest_matches)
