"""Linear-time byte-level BPE using longest-match search with backtracking.

Two tokens are compatible if applying BPE to their concatenated bytes yields the same two tokens. A
token sequence is the BPE encoding of its bytes if and only if all adjacent pairs are compatible, so
it can be built left to right: take the longest token compatible with the previous one, and backtrack
when there is none. Every prefix has a unique encoding, so no position is reached twice.

Rows are encoded within their partitions, without a shuffle.
"""

import base64
from array import array
from itertools import pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from spend_ledger.llm.tasks import (
    Memo,
    ArrowLRUCache,
    WorkerSingleton,
    configure_workers,
    apply_text_udf,
)
from spend_ledger.llm.tokenizer_files import load_tokenizer_file
from spend_ledger.llm.words import Words, to_list_array, sizes_to_offsets

# Pre-tokenizes text into separately encoded pieces: contractions, words, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup tables indexed by byte value: ASCII letters, and possible leading bytes of a whitespace character.
_IS_LETTER = np.array([bytes([value]).isalpha() for value in range(256)])
_MAY_BE_SPACE = np.isin(np.arange(256), [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3])

_PAIR_CACHE_BYTES = 9 << 20

# Sentinel rank for a merge that never happens.
_NO_MERGE_RANK = 1 << 31

_SPLIT_LATIN = regex.compile(SPLIT_PATTERN)
_BEYOND_LATIN = regex.compile(r"[^\x00-\u024f]")
_UNICODE_SPLITTER = Split(Regex(SPLIT_PATTERN), "isolated")


def split_pieces(text: str) -> list[str]:
    """Pre-tokenize text with the split pattern, using the same Unicode letter and digit classes as tiktoken.

    ``regex`` is faster but follows a newer Unicode version, so it is only used for the fully assigned Latin blocks.
    """
    if text.isascii() or not _BEYOND_LATIN.search(text):
        return _SPLIT_LATIN.findall(text)
    return [piece for piece, _ in _UNICODE_SPLITTER.pre_tokenize_str(text)]


def _split_at_safe_boundaries(texts: pa.Array) -> Words:
    """Split texts where the split pattern is guaranteed to, so the regex only has to run on distinct segments.

    Safe boundaries are before a space followed by non-whitespace, and between an ASCII letter and an ASCII non-letter.
    """
    encoded = texts.cast(pa.large_binary()).to_pylist()
    data = np.frombuffer(b"".join(encoded), np.uint8)
    text_offsets = sizes_to_offsets([len(text) for text in encoded])
    is_letter = _IS_LETTER[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    spaces = np.flatnonzero(data[:-1] == 0x20)
    is_boundary[
        spaces[~_MAY_BE_SPACE[data[spaces + 1]] & ~np.isin(spaces + 1, text_offsets)]
    ] = True
    is_boundary[text_offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    ).dictionary_encode()
    return Words(
        segments.dictionary,
        segments.indices.to_numpy(),
        np.searchsorted(boundaries, text_offsets),
    )


class BytePairCodec:
    """BPE encoder and decoder built from a rank file with one base64 token and its rank per line.

    Bytes are stored as Latin-1 strings, one character per byte, because the Aho-Corasick automaton matches strings.
    """

    def __init__(self, rank_file: bytes):
        entries = (line.split() for line in rank_file.splitlines() if line.strip())
        self._ranks = {
            base64.b64decode(token).decode("latin-1"): int(rank)
            for token, rank in entries
        }
        if any(chr(byte) not in self._ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary must have a token for each of the 256 bytes."
            )
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        self._tokens = [
            tokens_by_rank.get(rank, "") for rank in range(max(tokens_by_rank) + 1)
        ]
        self._bytes = pa.array(
            [token.encode("latin-1") or None for token in self._tokens], pa.binary()
        )
        self._lengths = [len(token) for token in self._tokens]
        self._shorter = [self._longest_proper_prefix(token) for token in self._tokens]
        self._automaton = ahocorasick.Automaton()
        for token, rank in self._ranks.items():
            self._automaton.add_word(token, (len(token) - 1, rank))
        self._automaton.make_automaton()
        self._edges = Memo(self._trace_edges)
        self._compatible, self._packed_ids = Memo(
            self._stay_apart, _PAIR_CACHE_BYTES
        ), ArrowLRUCache(self._encode_stretch)

    def _longest_proper_prefix(self, token: str) -> int | None:
        prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
        return next(
            (self._ranks[prefix] for prefix in prefixes if prefix in self._ranks), None
        )

    def _trace_edges(self, token: int) -> tuple[tuple, tuple] | None:
        """Return the merge history of a token's left and right edges, or None if its bytes never merge into it.

        Each history lists the successive parts at that edge, each followed by the highest rank merged
        up to and including the merge that replaces it.
        """
        parts = list(self._tokens[token])
        ranks = self._ranks
        left_edge = [parts[0], -1]
        right_edge = [parts[-1], -1]
        while merges := [
            (ranks[a + b], index)
            for index, (a, b) in enumerate(pairwise(parts))
            if a + b in ranks
        ]:
            rank, index = min(merges)
            parts[index : index + 2] = [self._tokens[rank]]
            for edge, edge_index in ((left_edge, 0), (right_edge, len(parts) - 1)):
                edge[-1] = max(edge[-1], rank)
                if index == edge_index:
                    edge += [parts[index], -1]
        return (
            ((*left_edge[:-1], _NO_MERGE_RANK), (*right_edge[:-1], _NO_MERGE_RANK))
            if len(parts) == 1
            else None
        )

    def _stay_apart(self, packed_pair: int) -> bool:
        """Check whether merging two tokens' bytes, lowest rank and leftmost first, yields the same two tokens.

        Each token merges as it would in isolation, unless a merge across the boundary takes priority
        before either adjacent part is replaced.
        """
        left = self._edges[packed_pair >> 32]
        right = self._edges[packed_pair & 0xFFFFFFFF]
        if not (left and right):
            return False
        suffixes = left[1]
        prefixes = right[0]
        ranks = self._ranks
        i = 0
        j = 0
        while True:
            boundary_rank = ranks.get(suffixes[i] + prefixes[j], _NO_MERGE_RANK)
            suffix_rank = suffixes[i + 1]
            prefix_rank = prefixes[j + 1]
            if boundary_rank < suffix_rank and boundary_rank <= prefix_rank:
                return False
            if prefix_rank < suffix_rank:
                j += 2
            elif suffix_rank < _NO_MERGE_RANK:
                i += 2
            else:
                return True

    def _backtrack(self, data: str) -> list[int]:
        longest_matches = {
            end - offset: token for end, (offset, token) in self._automaton.iter(data)
        }
        lengths = self._lengths
        prefix_tokens = self._shorter
        compatible = self._compatible
        size = len(data)
        tokens, position, token = [], 0, longest_matches[0]
        while position < size:
            if token is None:
                position -= lengths[tokens[-1]]
                token = prefix_tokens[tokens.pop()]
            elif tokens and not compatible[tokens[-1] << 32 | token]:
                token = prefix_tokens[token]
            else:
                tokens.append(token)
                position += lengths[token]
                token = longest_matches.get(position)
        return tokens

    def _encode_stretch(self, segment: str) -> bytes:
        ids = []
        for piece in split_pieces(segment):
            data = piece.encode().decode("latin-1")
            ids += [self._ranks[data]] if data in self._ranks else self._backtrack(data)
        return array("i", ids).tobytes()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        segments = _split_at_safe_boundaries(texts)
        packed = self._packed_ids.look_up(segments.vocabulary)
        joined = pc.binary_join(to_list_array(packed, np.array([0, len(packed)])), b"")[
            0
        ].as_py()
        ids = np.frombuffer(joined, np.int32)
        sizes = pc.binary_length(packed).to_numpy() // 4
        return to_list_array(*segments.expand(ids, sizes_to_offsets(sizes)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes. The result is null if the list is null or has a null or unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._bytes.take(
            pa.array(flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._bytes)))
        )
        joined = pc.binary_join(
            to_list_array(
                tokens,
                sizes_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy()),
            ),
            b"",
        )
        return pc.if_else(ids.is_valid(), joined, None)


def _load_codec(spark: SparkSession, rank_file: str) -> WorkerSingleton:
    return WorkerSingleton(spark, BytePairCodec, load_tokenizer_file(spark, rank_file))


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Return ``doc_id`` and ``token_ids`` for every row, including duplicates and rows with a null id.

    Null or empty text yields an empty array. Special tokens are not recognized and are encoded as ordinary text.
    """
    codec = _load_codec(docs.sparkSession, rank_file)
    token_ids = apply_text_udf(
        docs, lambda texts: codec.get().encode(texts), "array<int>"
    )
    return docs.select("doc_id", token_ids.alias("token_ids"))


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Decode ``token_ids`` into a new or replaced ``decoded`` column, which is null if any id is null or unknown.

    The column is binary because a slice of a text's token ids may end in the middle of a multi-byte character.
    """
    configure_workers(encoded.sparkSession)
    codec = _load_codec(encoded.sparkSession, rank_file)

    @arrow_udf("binary")
    def to_bytes(ids: pa.Array) -> pa.Array:
        return codec.get().decode(ids)

    return encoded.withColumn("decoded", to_bytes("token_ids"))


def encode_and_decode(docs: DataFrame, rank_file: str) -> DataFrame:
    """Apply :func:`encode` followed by :func:`decode`, using one Python UDF call instead of two."""
    codec = _load_codec(docs.sparkSession, rank_file)

    def round_trip(texts: pa.Array) -> pa.Array:
        ids = codec.get().encode(texts)
        return pa.StructArray.from_arrays(
            [ids, codec.get().decode(ids)], ["token_ids", "decoded"]
        )

    result_struct = apply_text_udf(
        docs, round_trip, "token_ids array<int>, decoded binary"
    )
    return docs.select("doc_id", result_struct.alias("coded")).select(
        "doc_id", "coded.*"
    )
