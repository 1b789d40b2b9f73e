"""Build a bin-packing plan for sequences using only the histogram of piece lengths.

The histogram has at most ``capacity`` entries regardless of corpus size, and each packing pattern
covers many sequences, so the plan stays small.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from typing import NamedTuple

import numpy as np


class PackingPattern(NamedTuple):
    """An ordered combination of piece lengths and the number of sequences that use it."""

    lengths: tuple[int, ...]
    sequences: int


def plan_sequences(histogram: Mapping[int, int], capacity: int) -> list[PackingPattern]:
    """Fill sequences exactly, longest pieces first, then pack the rest with best-fit decreasing."""
    pool = _PiecePool(histogram, capacity)
    patterns = []
    for length in sorted(histogram, reverse=True):
        while pool.counts[length] and (lengths := pool.exact_fill(length)):
            patterns.append(pool.consume(lengths))
    return patterns + _best_fit_decreasing(pool.counts, capacity)


class _PiecePool:
    """Unassigned pieces, indexed for subset-sum lookups of one, two or three lengths.

    Arrays are indexed directly by sum: ``counts`` counts single pieces, and ``_pairs`` counts
    ordered pairs of available lengths. Triples are found by looking up the complement of a single
    length in ``_pairs``.
    """

    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self._capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self.counts[list(histogram)] = list(histogram.values())
        self._pairs = np.convolve(np.sign(self.counts), np.sign(self.counts))

    def exact_fill(self, first_length: int) -> tuple[int, ...] | None:
        """Find available lengths that exactly fill a sequence starting with ``first_length``.

        Until the gap can be filled with at most three pieces, greedily add the longest piece that
        takes up no more than a third of it. Return ``None`` if no exact fit is found.
        """
        remaining = self.counts.copy()
        selected = []
        gap = self._capacity
        length = first_length
        while True:
            selected.append(length)
            remaining[length] -= 1
            gap -= length
            if (complement := self._complement(remaining, gap)) is not None:
                return (*selected, *complement)
            if not len(candidates := np.flatnonzero(remaining[: gap // 3 + 1])):
                return None
            length = int(candidates[-1])

    def consume(self, lengths: tuple[int, ...]) -> PackingPattern:
        """Allocate half of the sequences the scarcest length allows, leaving options for later gaps."""
        unique_lengths, required = np.unique(lengths, return_counts=True)
        n_sequences = (int((self.counts[unique_lengths] // required).min()) + 1) // 2
        for length, per_sequence in zip(unique_lengths, required):
            self.counts[length] -= n_sequences * per_sequence
            if not self.counts[length]:
                self._pairs[length : length + self._capacity + 1] -= 2 * np.sign(
                    self.counts
                )
                self._pairs[2 * length] -= 1
        return PackingPattern(lengths, n_sequences)

    def _complement(self, remaining: np.ndarray, gap: int) -> tuple[int, ...] | None:
        """Find up to three lengths that sum to ``gap``, preferring fewer, then more frequent ones."""
        if gap == 0:
            return ()
        if remaining[gap]:
            return (gap,)
        if self._pairs[gap] and (pair := _most_available_pair(remaining, gap)):
            return pair
        candidates = np.flatnonzero(
            (remaining[: gap + 1] > 0) & (self._pairs[gap::-1] > 0)
        )
        for length in candidates[
            np.argsort(-remaining[candidates], kind="stable")
        ].tolist():
            available = remaining.copy()
            available[length] -= 1
            if pair := _most_available_pair(available, gap - length):
                return (length, *pair)
        return None


def _most_available_pair(counts: np.ndarray, total: int) -> tuple[int, int] | None:
    pair_counts = np.minimum(counts[: total + 1], counts[total::-1])
    if total % 2 == 0:
        pair_counts[total // 2] //= 2
    shorter = int(pair_counts.argmax())
    return (total - shorter, shorter) if pair_counts[shorter] else None


def _best_fit_decreasing(counts: np.ndarray, capacity: int) -> list[PackingPattern]:
    """Pack pieces using best-fit decreasing, processing sequences with the same pattern together."""
    by_gap: dict[int, list[PackingPattern]] = defaultdict(list)
    for length in np.flatnonzero(counts)[::-1].tolist():
        n_pieces = int(counts[length])
        while n_pieces:
            gap = next(
                (gap for gap in range(length, capacity) if by_gap.get(gap)), capacity
            )
            best_fit = (
                by_gap[gap].pop() if gap < capacity else PackingPattern((), n_pieces)
            )
            repeats = min(gap // length, n_pieces)
            n_filled = min(best_fit.sequences, n_pieces // repeats)
            by_gap[gap - repeats * length].append(
                PackingPattern(best_fit.lengths + (length,) * repeats, n_filled)
            )
            if best_fit.lengths and n_filled < best_fit.sequences:
                by_gap[gap].append(
                    PackingPattern(best_fit.lengths, best_fit.sequences - n_filled)
                )
            n_pieces -= repeats * n_filled
    return [pattern for gap in sorted(by_gap) for pattern in by_gap[gap]]
