"""Shingle sets and their banded MinHash signatures.

A single hash function partitions a set into bins, and each bin keeps its minimum (Li, Owen and Zhang,
"One Permutation Hashing", 2012). Each empty bin follows its own random probe sequence, shared by all
sets, and copies the first non-empty bin (Shrivastava, "Optimal Densification for Fast and Accurate
Minwise Hashing", 2017). The probability that two sets collide in a bin equals their Jaccard similarity.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spend_ledger.llm.words import (
    Words,
    hash_to_bucket,
    combine_hashes,
    sizes_to_offsets,
    find_run_starts,
    mix64,
)

_PROBE_BATCH_SIZE = 1 << 20


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over ``shingle_words``-word shingles, with a Jaccard similarity threshold of ``percent``.

    Each band has ``band_rows`` bins. The number of bands is chosen so that the false negative rate for a
    pair exactly at the threshold is at most ``miss_rate``. More rows mean fewer false positives, but more bands.
    """

    shingle_words: int = 5
    percent: int = 80
    band_rows: int = 6
    miss_rate: float = 1e-6

    def __post_init__(self):
        if min(self.shingle_words, self.band_rows) < 1 or not (
            0 < self.percent <= 100 and 0 < self.miss_rate < 1
        ):
            raise ValueError(f"Settings out of range: {self}")

    @property
    def bands(self) -> int:
        band_miss_prob = 1 - (self.percent / 100) ** self.band_rows
        return (
            math.ceil(math.log(self.miss_rate, band_miss_prob)) if band_miss_prob else 1
        )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct 64-bit shingle hashes as a flat array with per-text offsets.

        ASCII letters are lowercased. A text shorter than ``shingle_words`` yields one shingle of all its words.
        """
        words = Words.split(pc.ascii_lower(texts))
        start_mask = words.fits(self.shingle_words)
        start_mask[words.offsets[:-1][words.sizes() > 0]] = True
        shingles = words.windows(words.hashes(), self.shingle_words)[start_mask]
        text_indices = words.owners()[start_mask]
        for start, end in pairwise(
            [*find_run_starts(text_indices).tolist(), len(text_indices)]
        ):
            shingles[start:end].sort()
        distinct = find_run_starts(text_indices, shingles)
        return shingles[distinct], sizes_to_offsets(
            np.bincount(text_indices[distinct], minlength=len(texts))
        )

    def signatures(self, shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the signature matrix, with one row per set. Empty sets get an all-zero signature."""
        sizes = np.diff(offsets)
        num_bins = self.bands * self.band_rows
        cells = np.repeat(np.arange(len(sizes)) * num_bins, sizes) + hash_to_bucket(
            shingles, num_bins
        )
        min_indices = find_run_starts(cells)
        values = np.zeros(len(sizes) * num_bins, np.uint64)
        filled = np.zeros(len(sizes) * num_bins, bool)
        values[cells[min_indices]], filled[cells[min_indices]] = (
            shingles[min_indices],
            True,
        )

        empty_cells = np.flatnonzero(~filled & np.repeat(sizes > 0, num_bins))
        num_attempts = 0
        bin_seeds = mix64(np.arange(1, num_bins + 1, dtype=np.uint64))[:, None]
        while len(empty_cells):
            attempts = np.arange(
                num_attempts,
                num_attempts
                + max(1, min(num_attempts, _PROBE_BATCH_SIZE // len(empty_cells))),
                dtype=np.uint64,
            )
            bins = empty_cells % num_bins
            probed_cells = (empty_cells - bins)[:, None] + hash_to_bucket(
                mix64(bin_seeds + attempts), num_bins
            )[bins]
            source_cells = probed_cells[
                np.arange(len(empty_cells)), filled[probed_cells].argmax(axis=1)
            ]
            values[empty_cells] = values[source_cells]
            empty_cells = empty_cells[~filled[source_cells]]
            num_attempts = num_attempts + len(attempts)
        return values.reshape(len(sizes), num_bins)

    def buckets(self, signatures: np.ndarray) -> np.ndarray:
        """Return one LSH bucket key per set and band. Keys include the band index to keep bands separate."""
        bins = signatures.reshape(len(signatures), self.band_rows, self.bands)
        band_indices = np.arange(self.bands, dtype=np.uint64)
        return combine_hashes([*bins.swapaxes(0, 1), band_indices]).view(np.int64)
