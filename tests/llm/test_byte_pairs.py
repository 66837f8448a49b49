import base64
import os
import random
from itertools import pairwise, product
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from spend_ledger.llm.byte_pairs import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode,
    encode,
    encode_and_decode,
)
from spend_ledger.llm.queries import BPE_RANKS_FILE
from spend_ledger.llm.tasks import Memo, ArrowLRUCache
from spend_ledger.llm.tokenizer_files import tokenizer_path
from tests.llm.corpora import as_multiset, make_documents, edge_case_rows


def build_tiktoken_encoding(rank_file: bytes) -> tiktoken.Encoding:
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, rank_file.splitlines())
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def coders() -> tuple[BytePairCodec, tiktoken.Encoding]:
    rank_file = Path(os.environ["TOKENIZER_DIR"], BPE_RANKS_FILE).read_bytes()
    return BytePairCodec(rank_file), build_tiktoken_encoding(rank_file)


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text("ast'l 1.\n\t\x1c \u0085 é€漢🙂", max_size=30), min_size=1, max_size=4
    )
)
def test_token_ids_match_tiktoken(coders, texts):
    codec, reference = coders
    assert codec.encode(pa.array(texts)).to_pylist() == [
        reference.encode_ordinary(text) for text in texts
    ]


def test_pretokenization_matches_tiktoken_across_unicode_versions(coders):
    codec, reference = coders
    # The apostrophe starts a contraction after a letter or digit; otherwise it attaches to the preceding character.
    texts = [
        f"{chr(code)}'s"
        for code in (
            *range(0xD800),
            *range(0xE000, 0x20000),
            *range(0x20000, 0x40000, 16),
        )
    ]
    encoded = codec.encode(pa.array(texts)).to_pylist()
    assert [
        text
        for text, ids in zip(texts, encoded)
        if ids != reference.encode_ordinary(text)
    ] == []


@settings(max_examples=200, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, max_size=14),
    st.text("ab", max_size=40),
)
def test_backtracking_matches_bpe_merging_for_arbitrary_ranks(merged_tokens, text):
    tokens = [bytes([value]) for value in range(256)] + [
        token.encode() for token in merged_tokens
    ]
    rank_file = b"\n".join(
        b"%s %d" % (base64.b64encode(token), rank) for rank, token in enumerate(tokens)
    )
    assert BytePairCodec(rank_file).encode(pa.array([text]))[
        0
    ].as_py() == build_tiktoken_encoding(rank_file).encode_ordinary(text)


def test_pair_compatibility_matches_bpe_merging():
    rng = random.Random(0)
    words = [
        "".join(letters)
        for size in range(2, 6)
        for letters in product("ab", repeat=size)
    ]
    for _ in range(60):
        tokens = [*map(chr, range(256)), *rng.sample(words, rng.randint(5, 40))]
        ranks = {token: rank for rank, token in enumerate(tokens)}
        lines = (
            b"%s %d" % (base64.b64encode(token.encode("latin-1")), rank)
            for token, rank in ranks.items()
        )
        codec = BytePairCodec(b"\n".join(lines))
        for left, right in product(["a", "b", *tokens[256:]], repeat=2):
            parts = list(left + right)
            while merges := [
                (ranks[a + b], i)
                for i, (a, b) in enumerate(pairwise(parts))
                if a + b in ranks
            ]:
                rank, i = min(merges)
                parts[i : i + 2] = [tokens[rank]]
            assert codec._stay_apart(ranks[left] << 32 | ranks[right]) == (
                parts == [left, right]
            )


def test_compatibility_checks_are_linear_in_piece_length(coders, monkeypatch):
    codec, checks = coders[0], []

    class CountingMemo(Memo):
        def __getitem__(self, pair):
            checks.append(pair)
            return super().__getitem__(pair)

    monkeypatch.setattr(codec, "_compatible", CountingMemo(codec._stay_apart))
    text = "thether" * 30_000
    assert codec.decode(codec.encode(pa.array([text])))[0].as_py() == text.encode()
    assert len(checks) < 3 * len(text)


def test_edge_case_rows_round_trip(spark, coders):
    rows = edge_case_rows()
    ranks_path = tokenizer_path(BPE_RANKS_FILE)
    expected = as_multiset(
        (n, tuple(coders[1].encode_ordinary(text or "")), (text or "").encode())
        for n, text in rows
    )
    docs = make_documents(spark, rows)
    for result in (
        encode_and_decode(docs, ranks_path),
        decode(encode(docs, ranks_path), ranks_path),
    ):
        assert (
            as_multiset(
                (n, tuple(ids), bytes(data)) for n, ids, data in result.collect()
            )
            == expected
        )


def test_unknown_and_null_ids_decode_to_null(spark):
    rows = [([64],), ([64, 99_999],), ([-1],), ([None],), (None,), ([],)]
    token_ids_df = spark.createDataFrame(rows, "token_ids array<int>")
    decoded_df = decode(token_ids_df.coalesce(1), tokenizer_path(BPE_RANKS_FILE))
    assert [row.decoded for row in decoded_df.collect()] == [
        b"a",
        None,
        None,
        None,
        None,
        b"",
    ]


def test_rejects_vocabulary_with_missing_bytes():
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairCodec(b"YQ== 0")


def test_memo_is_cleared_when_full():
    memo = Memo(str.upper, max_bytes=1000)
    assert [memo[f"word {n}"] for n in range(100)] == [f"WORD {n}" for n in range(100)]
    assert len(memo) < 20


def test_arrow_cache_evicts_least_recently_used_entries():
    cache_misses = []
    cache = ArrowLRUCache(
        lambda key: cache_misses.append(key) or key.upper().encode(), max_bytes=3 * 14
    )
    for keys in (
        ["a", "b", "c"],
        ["d", "a"],
        [],
        ["a", "b", "d"],
        ["c"],
        ["long" * 20],
    ):
        assert cache.look_up(pa.array(keys, pa.large_string())).to_pylist() == [
            key.upper().encode() for key in keys
        ]
        assert cache.entries.num_rows <= 3
    assert cache_misses == ["a", "b", "c", "d", "c", "long" * 20]
