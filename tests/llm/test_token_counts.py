import os
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from spend_ledger.llm.queries import WORD_TOKENIZER_FILE
from spend_ledger.llm.token_counts import WordTokenizer, count_tokens
from spend_ledger.llm.tokenizer_files import tokenizer_path
from tests.llm.corpora import as_multiset, make_documents, edge_case_rows


@pytest.fixture(scope="module")
def counters():
    """Return two token-counting functions: one using WordTokenizer and a reference using the `tokenizers` library."""
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], WORD_TOKENIZER_FILE).read_bytes()
    word_tokenizer = WordTokenizer(tokenizer_json)
    reference_tokenizer = Tokenizer.from_buffer(tokenizer_json)

    def count_by_pre_tokens(text: str) -> int:
        pre_tokens = word_tokenizer.split(pa.array([text]))
        return sum(
            map(
                word_tokenizer.pieces,
                pre_tokens.vocabulary.take(pre_tokens.codes).to_pylist(),
            )
        )

    return count_by_pre_tokens, lambda text: len(
        reference_tokenizer.encode(text, add_special_tokens=False)
    )


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.text(max_size=3)
        | st.sampled_from([" ", "'s", "'LL", "A", "12", ".", "́", "<|endoftext|>"])
    )
)
def test_summed_pre_token_counts_match_reference_tokenizer(counters, parts):
    count_actual, count_expected = counters
    assert count_actual("".join(parts)) == count_expected("".join(parts))


def test_latin_character_counts_match_reference_tokenizer(counters):
    count_actual, count_expected = counters
    for char in map(chr, range(0x260)):
        text = f"{char} a{char}b {char}{char}. 1{char}2 '{char} -{char}-"
        assert count_actual(text) == count_expected(text), repr(char)


@pytest.mark.parametrize("frequent", [0, 50, 100_000])
def test_edge_case_counts_match_reference_for_any_frequent_word_limit(
    spark, scratch, counters, frequent
):
    rows = edge_case_rows()
    counts_df = count_tokens(
        make_documents(spark, rows),
        tokenizer_path(WORD_TOKENIZER_FILE),
        scratch,
        frequent,
    )
    assert as_multiset(counts_df) == as_multiset(
        (n, len((text or "").encode()), counters[1](text or "")) for n, text in rows
    )


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="must keep the matches"):
        WordTokenizer(
            Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json").read_bytes()
        )
