import os.path
import random

import pytest

from spend_ledger.llm import suffix_array
from spend_ledger.llm.line_dedup import deduplicate_lines, drop_duplicate_lines
from tests.llm.corpora import (
    assert_extra_columns_kept,
    as_multiset,
    make_documents,
    edge_case_rows,
)

LONG_LINE = "This line by itself is long enough to be worth deleting."


def brute_force_dedup(rows, min_chars: int):
    """Deduplicate lines by comparing each suffix of non-blank lines with every earlier suffix."""
    seen_suffixes, results = [], []
    for doc_id, text in sorted(rows):
        lines = text.split("\n")
        non_blank = [
            (line_no, line.strip(" \t\v\f\r"))
            for line_no, line in enumerate(lines)
            if line.strip(" \t\v\f\r")
        ]
        deleted = set()
        for start in range(len(non_blank)):
            suffix = [line for _, line in non_blank[start:]]
            run = max(
                (os.path.commonprefix([suffix, other]) for other in seen_suffixes),
                key=len,
                default=[],
            )
            if run and sum(map(len, run)) >= min_chars:
                deleted.update(
                    range(non_blank[start][0], non_blank[start + len(run) - 1][0] + 1)
                )
            seen_suffixes.append(suffix)
        results.append(
            (
                doc_id,
                "\n".join(line for n, line in enumerate(lines) if n not in deleted),
                len(deleted),
            )
        )
    return as_multiset(results)


def generate_overlapping_sequences(seed: int) -> list[list[int]]:
    """Generate sequences over a small alphabet that share substrings, including some periodic sequences."""
    rng = random.Random(seed)
    sequences = [[0] * 70, [0, 1] * 21]
    for _ in range(16):
        source = rng.choice(sequences)
        start = rng.randrange(len(source))
        prefix = rng.choices(range(4), k=rng.randint(1, 12))
        sequences.append([*prefix, *source[start : start + 60], rng.randrange(9)])
    rng.shuffle(sequences)
    return sequences


def test_suffix_array_and_lcp_match_naive_sort(spark, scratch):
    sequences = generate_overlapping_sequences(1)
    rows = [
        (n, 0, position, symbol)
        for n, seq in enumerate(sequences)
        for position, symbol in enumerate(seq)
    ]
    symbols = spark.createDataFrame(
        rows, "doc_id long, text_hash long, position int, symbol long"
    )
    suffixes = suffix_array.compute_suffix_keys(symbols, scratch)
    suffix_array_df, size = suffix_array.build_suffix_array(suffixes, scratch)
    entries = (
        suffix_array.compute_lcp_array(suffix_array_df, suffixes, scratch)
        .orderBy("place")
        .collect()
    )

    expected = sorted(
        {tuple(seq[position:]) for seq in sequences for position in range(len(seq))}
    )
    assert [entry.place for entry in entries] == list(range(size))
    assert [
        tuple(sequences[entry.doc_id][entry.position :]) for entry in entries
    ] == expected
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([(), *expected], expected)
    ]
    assert [entry.lcp for entry in entries] == expected_lcp


@pytest.mark.parametrize(("block", "min_chars"), [(8, 30), (1024, 100)])
def test_deduplication_matches_brute_force(
    spark, scratch, monkeypatch, block, min_chars
):
    monkeypatch.setattr(suffix_array, "BLOCK", block)
    rng = random.Random(block)
    rows = [
        (
            n,
            "".join(
                "é" * (3 + 2 * symbol) + rng.choice(["\n", "\n", "\r\n", "\n \n "])
                for symbol in seq
            ),
        )
        for n, seq in enumerate(generate_overlapping_sequences(block))
    ]
    result = deduplicate_lines(make_documents(spark, rows), scratch, min_chars)
    assert as_multiset(result.drop("runs")) == brute_force_dedup(rows, min_chars)


def test_removes_short_lines_only_within_longer_duplicate_run(spark, scratch):
    rows = [
        (1, f"Home\n{LONG_LINE}\n}}"),
        (2, "Home\nsomething else\n}"),
        (3, f"new\nHome\n\n{LONG_LINE}\n}}\nend"),
    ]
    result_by_id = {
        row.doc_id: row
        for row in deduplicate_lines(make_documents(spark, rows), scratch).collect()
    }
    assert [result_by_id[n].text for n in (1, 2, 3)] == [
        rows[0][1],
        rows[1][1],
        "new\nend",
    ]
    assert [[tuple(run) for run in result_by_id[n].runs] for n in (1, 2, 3)] == [
        [],
        [],
        [(1, 4, 1)],
    ]


def test_removes_short_boilerplate_between_unique_lines(spark, scratch):
    frequent_line = "Share this page with a friend."
    rare_line = "Read on"
    rows = [
        (n, f"opening {n}\n{frequent_line if n < 30 else rare_line}\nending {n}")
        for n in range(32)
    ]
    expected = [
        (n, text if n in (0, 30) else f"opening {n}\nending {n}") for n, text in rows
    ]
    assert as_multiset(
        deduplicate_lines(make_documents(spark, rows), scratch).select("doc_id", "text")
    ) == as_multiset(expected)


def test_removes_single_word_line_with_high_document_frequency(spark, scratch):
    rows = [
        (n, f"Advertisement\nopening {n}\n}}\nending {n}" + "\nYes." * (n < 3))
        for n in range(20)
    ]
    rows += [rows[1]] * 20
    expected = [
        (n, text.removeprefix("Advertisement\n") if n else text) for n, text in rows
    ]
    assert as_multiset(
        drop_duplicate_lines(make_documents(spark, rows), scratch).select(
            "doc_id", "text"
        )
    ) == as_multiset(expected)


def test_keeps_edge_case_rows_and_drops_fully_duplicated_documents(spark, scratch):
    rows = [*edge_case_rows(), (30, LONG_LINE), (30, LONG_LINE), (None, LONG_LINE)]
    deduped_df = drop_duplicate_lines(
        make_documents(spark, [*rows, (31, f" {LONG_LINE}\n"), (32, rows[13][1])]),
        scratch,
    )
    assert as_multiset(deduped_df.select("doc_id", "text")) == as_multiset(
        (n, "la di da\n" if n == 12 else text) for n, text in rows
    )
    assert_extra_columns_kept(deduped_df)
