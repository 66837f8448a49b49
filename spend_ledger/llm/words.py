"""Vectorized word tokenization and n-gram hashing for a batch of texts, using flat arrays."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_NON_WORD_PATTERN = r"[^\pL\pM\pN]+"


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on 64-bit integers with full avalanche."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def combine_hashes(hash_arrays: list[np.ndarray]) -> np.ndarray:
    """Combine hash arrays element-wise. The result depends on the order of the arrays."""
    combined = hash_arrays[0]
    for hashes in hash_arrays[1:]:
        combined = combined * _HASH_MULTIPLIER + hashes
    return mix64(combined)


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def hash_to_bucket(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes uniformly to at most 2**32 buckets, preserving their sort order."""
    return ((hashes >> np.uint64(32)) * np.uint64(num_buckets) >> np.uint64(32)).view(
        np.int64
    )


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges given by ``starts`` and ``sizes``."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of consecutive rows that are equal in all columns."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(changed)


def count_pairs(
    major: np.ndarray, minor: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct pairs from two columns of 31-bit integers, with their counts."""
    pairs = np.sort(major.astype(np.int64) << 32 | minor)
    run_starts = find_run_starts(pairs)
    return (
        pairs[run_starts] >> 32,
        pairs[run_starts] & 0xFFFFFFFF,
        np.diff(run_starts, append=len(pairs)),
    )


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Text ``i`` consists of the ``vocabulary`` entries ``codes[offsets[i]:offsets[i + 1]]``.
    String operations run once per distinct word; everything else uses the integer codes.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Words:
        """Tokenize on ASCII whitespace, dropping empty tokens."""
        tokens = pc.ascii_split_whitespace(texts)
        encoded = pc.dictionary_encode(tokens.flatten())
        codes = encoded.indices.to_numpy()
        empty_indices = np.flatnonzero(
            codes == pc.index(encoded.dictionary, "").as_py()
        )
        offsets = sizes_to_offsets(pc.list_value_length(tokens).to_numpy())
        return cls(
            encoded.dictionary,
            np.delete(codes, empty_indices),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    def expand(
        self, values: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map each word to its vocabulary entry's list of values. Return the flattened values and per-text offsets."""
        sizes = np.diff(offsets)[self.codes]
        return (
            values[concat_ranges(offsets[self.codes], sizes)],
            sizes_to_offsets(sizes)[self.offsets],
        )

    def respelt(self, replacements: pa.Array) -> Words:
        """Replace each vocabulary entry with the zero or more words of its replacement string."""
        tokenized = self.split(replacements)
        return Words(
            tokenized.vocabulary, *self.expand(tokenized.codes, tokenized.offsets)
        )

    def plain(self) -> Words:
        """Normalize to lowercase alphanumeric tokens."""
        return self.respelt(
            pc.replace_substring_regex(
                pc.utf8_lower(self.vocabulary), _NON_WORD_PATTERN, " "
            )
        )

    def with_symbols_apart(self) -> Words:
        """Split words into separate alphanumeric and non-alphanumeric tokens."""
        return self.respelt(
            pc.replace_substring_regex(self.vocabulary, _NON_WORD_PATTERN, r" \0 ")
        )

    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that contains each word."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.sizes())

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def total(self, word_values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(sizes_to_offsets(word_values)[self.offsets])

    def windows(self, hashes: np.ndarray, ngram_size: int) -> np.ndarray:
        """Hash the n-gram starting at each word, truncated at the end of its text."""
        shifted_hashes = [hashes]
        last_word_indices = self.offsets[1:][self.sizes() > 0] - 1
        for _ in range(ngram_size - 1):
            shifted_hashes.append(np.roll(shifted_hashes[-1], -1))
            shifted_hashes[-1][last_word_indices] = 0
        return combine_hashes(shifted_hashes)

    def fits(self, ngram_size: int) -> np.ndarray:
        """Return a mask of the words that start a complete n-gram within their text."""
        return np.arange(ngram_size, len(self.codes) + ngram_size) <= np.repeat(
            self.offsets[1:], self.sizes()
        )
