"""Byte-level prediction by partial matching (PPM) with frozen counts (Cleary and Witten, 1984).

Each tree node is a byte string packed into an integer below a leading sentinel bit. Dropping the
node's last byte gives the context in which that byte was counted, and dropping its first byte gives
the same event one order lower.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from larder.llm.arrays import binary_buffers

MAX_ORDER = 6

# Prepended to each text as context for its first bytes. This byte never occurs in UTF-8.
_START_PADDING = b"\xff"


def byte_ngrams(texts: pa.Array, order: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each byte packed with its ``order`` preceding bytes, and each text's byte length."""
    raw = texts.cast(pa.binary()).fill_null(b"")
    content, offsets = binary_buffers(
        pc.binary_join_element_wise(_START_PADDING * order, raw, b"")
    )
    ngrams = content.astype(np.uint32 if order < 4 else np.uint64)
    for _ in range(order):
        ngrams[1:] = ngrams[:-1] << 8 | content[1:]
    return (
        np.delete(ngrams, offsets[:-1, None] + np.arange(order)),
        np.diff(offsets) - order,
    )


@dataclass(frozen=True)
class ContextTree:
    """N-gram counts for one language, with per-context statistics for escape probabilities.

    Escapes follow method C: a context gets one escape count per distinct byte seen in it. Bytes
    already predicted by a longer context are excluded, so the probabilities of all 256 bytes sum to
    exactly 1.
    """

    nodes: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    # Per context: total count, number of distinct bytes, and those bytes' total one order lower.
    tallies: np.ndarray

    @classmethod
    def of(cls, nodes: np.ndarray, counts: np.ndarray) -> ContextTree:
        """Build a tree from node counts. Each node's lower-order suffix must also be present."""
        sort_indices = np.argsort(nodes)
        nodes, counts = nodes[sort_indices], counts[sort_indices].astype(np.float64)
        n_bytes = np.searchsorted(
            256 ** np.arange(1, MAX_ORDER + 2), nodes, side="right"
        )
        lower_order_counts = _lookup_sorted(
            nodes, counts, _last_bytes(nodes, n_bytes - 1)
        )
        contexts, context_indices = np.unique(nodes >> 8, return_inverse=True)
        context_stats = [
            np.bincount(context_indices, weights)
            for weights in (counts, None, lower_order_counts)
        ]
        return cls(nodes, counts, contexts, np.array(context_stats))

    def code_lengths(self, ngrams: np.ndarray, order: int) -> np.ndarray:
        """Return the bits needed to encode each n-gram's last byte, given ``order`` context bytes."""
        bits = np.zeros(len(ngrams))
        pending = np.argsort(ngrams)
        n_excluded = excluded_total = np.zeros(len(ngrams))
        for n_bytes in range(order + 1, 0, -1):
            nodes = _last_bytes(ngrams[pending].astype(np.int64), n_bytes)
            count = _lookup_sorted(self.nodes, self.counts, nodes)
            total, n_distinct, lower_order_total = _lookup_sorted(
                self.contexts, self.tallies, nodes >> 8
            )
            escapes = np.maximum(n_distinct, 1)
            probability = np.where(count > 0, count, escapes) / (
                total - excluded_total + escapes
            )
            bits[pending] -= np.log2(probability)
            pending, n_excluded, excluded_total = (
                x[count == 0] for x in (pending, n_distinct, lower_order_total)
            )
        bits[pending] += np.log2(256 - n_excluded)
        return bits


def _last_bytes(packed: np.ndarray, n_bytes: np.ndarray | int) -> np.ndarray:
    sentinel_bit = np.int64(1) << 8 * n_bytes
    return packed & sentinel_bit - 1 | sentinel_bit


def _lookup_sorted(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray
) -> np.ndarray:
    """Look up the values for ``query_keys`` in sorted ``keys``, returning 0 for missing keys."""
    indices = np.minimum(np.searchsorted(keys, query_keys), len(keys) - 1)
    return values[..., indices] * (keys[indices] == query_keys)
