"""Shingle sets and their HyperMinHash sketches (Yu and Weber, 2020).

Each shingle hashes to one of 512 buckets. A bucket's 16-bit register encodes its minimum hash like
a float, using the number of leading zeros and the ten bits after the first set bit. 0 means empty.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.arrays import (
    sizes_to_offsets,
    combine_hashes,
    parent_indices,
    ranges,
    run_starts,
)
from larder.llm.text import Words

BUCKET_BITS, MANTISSA_BITS = 9, 10
BUCKETS = 2**BUCKET_BITS

# Allowed false negative rate: the probability that two sets exactly at the threshold share no band.
_MISS_RATE = 1e-5


@dataclass(frozen=True)
class ShingleSets:
    """The distinct shingles of each text, stored as concatenated runs of sorted 64-bit hashes."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, shingle_words: int) -> ShingleSets:
        """Build word shingle sets from ASCII-lowercased texts.

        A text with fewer than ``shingle_words`` words yields one shingle, or none if it is empty.
        """
        words = Words.of(pc.ascii_lower(texts))
        shingles = word_hashes = words.hashes()
        words_left = np.repeat(words.counts, words.counts) - ranges(0, words.counts)
        for step in range(1, shingle_words):
            extended = combine_hashes(shingles, np.roll(word_hashes, -step))
            shingles = np.where(words_left > step, extended, shingles)
        sizes = np.maximum(words.counts - shingle_words + 1, words.counts > 0)
        shingles = shingles[ranges(sizes_to_offsets(words.counts)[:-1], sizes)]
        offsets = sizes_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct_indices = run_starts(parent_indices(sizes), shingles)
        return cls(
            shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
        )

    def __getitem__(self, text: int) -> np.ndarray:
        return self.hashes[self.bounds[text] : self.bounds[text + 1]]

    @property
    def sizes(self) -> np.ndarray:
        """The number of distinct shingles in each text."""
        return np.diff(self.bounds)

    def sketches(self) -> np.ndarray:
        """Compute the sketches, with one row of registers per text."""
        text_indices = parent_indices(self.sizes)
        bucket_ids = self.hashes >> 64 - BUCKET_BITS
        min_indices = run_starts(text_indices, bucket_ids)
        fraction, exponent = np.frexp(
            (self.hashes[min_indices] << BUCKET_BITS >> 11 | 1).astype(float)
        )
        leading_zeros = 53 - exponent
        mantissa = ((2 * fraction - 1) * 2**MANTISSA_BITS).astype(np.int32)
        registers = np.zeros((len(self.sizes), BUCKETS), np.uint16)
        registers[text_indices[min_indices], bucket_ids[min_indices]] = (
            leading_zeros + 1 << MANTISSA_BITS | mantissa
        )
        return registers

    def are_similar(self, left: int, right: int, threshold_percent: int) -> bool:
        """Return whether two sets' exact Jaccard similarity is at least ``threshold_percent``."""
        combined = np.concatenate([self[left], self[right]])
        combined.sort()
        intersection_size = np.count_nonzero(combined[1:] == combined[:-1])
        return 100 * intersection_size >= threshold_percent * (
            len(combined) - intersection_size
        )


class Banding:
    """LSH banding with the longest bands that still find nearly every pair at the threshold."""

    def __init__(self, threshold: float) -> None:
        def false_negative_rate(length: int) -> float:
            return (1 - threshold**length) ** (BUCKETS // length)

        self.length = max(
            (n for n in range(1, BUCKETS + 1) if false_negative_rate(n) <= _MISS_RATE),
            default=1,
        )
        # Densification (Shrivastava, 2017): fill each empty bucket from the first non-empty one in
        # its own fixed, pseudorandom probe order. Otherwise short texts would all collide on their
        # empty bands.
        bucket_ids = np.arange(BUCKETS, dtype=np.uint64)
        sort_keys = combine_hashes(bucket_ids[:, None], bucket_ids) * ~np.eye(
            BUCKETS, dtype=bool
        )
        self._lenders = sort_keys.argsort(axis=0)
        self._turns = self._lenders.argsort(axis=0).astype(np.int16)

    def keys(self, sketches: np.ndarray) -> np.ndarray:
        """Return a 64-bit key for each band of each sketch."""
        probe_ranks = [
            self._turns[sketch > 0].min(axis=0, initial=BUCKETS - 1)
            for sketch in sketches
        ]
        densified = np.take_along_axis(
            sketches, self._lenders[probe_ranks, np.arange(BUCKETS)], axis=1
        )
        n_bands = BUCKETS // self.length
        keys = np.arange(n_bands, dtype=np.uint64)
        for i in range(self.length):
            keys = combine_hashes(keys, densified[:, i * n_bands : (i + 1) * n_bands])
        return keys.view(np.int64)


def estimate_similarity(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Jaccard estimate and the number of non-empty buckets for each pair of sketches.

    Different shingles can produce equal registers. For every 1,023 buckets that match only in their
    leading zeros, one more is expected to match in the mantissa by chance, and is subtracted.
    """

    def count_true(mask: np.ndarray) -> np.ndarray:
        return np.bitwise_count(mask.view(np.uint64)).sum(axis=1, dtype=np.int64)

    differing_bits = left ^ right
    n_used = count_true((left | right) > 0)
    n_equal = count_true(differing_bits == 0)
    expected_collisions = (
        count_true(differing_bits < 2**MANTISSA_BITS) - n_equal
    ) / (2**MANTISSA_BITS - 1)
    return (n_equal - (BUCKETS - n_used) - expected_collisions) / np.maximum(
        n_used, 1
    ), n_used
