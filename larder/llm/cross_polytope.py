"""Multiprobe cross-polytope LSH for angular distance (Andoni et al., 2015)."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_MIN_WIDTH = 16
_ROUNDS = 3
_MAX_BATCH_ELEMENTS = 2**18


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to each column in O(d log d) time."""
    width = len(columns)
    result = np.ascontiguousarray(columns / width**0.5)
    for level in range(width.bit_length() - 1):
        upper, lower = result.reshape(width >> level + 1, 2, -1).swapaxes(0, 1)
        upper[:], lower[:] = upper + lower, upper - lower
    return result


@dataclass(frozen=True)
class PolytopeTable:
    """An LSH table whose bucket ids encode the nearest signed axis under each of several rotations.

    A rotation is three rounds of random ``signs`` and a Hadamard transform. The last rotation may
    use fewer ``axes``, so that the number of buckets can be any power of two.
    """

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimension: int, min_buckets: float, seed: tuple[int, ...]
    ) -> PolytopeTable:
        """Create a random table with one full cross-polytope, adding more to reach ``min_buckets``."""
        width = max(2 ** (dimension - 1).bit_length(), _MIN_WIDTH)
        axes = [width]
        while (min_buckets := min_buckets / (2 * axes[-1])) > 1:
            axes.append(min(2 ** int(np.ceil(np.log2(min_buckets)) - 1), width))
        signs = np.random.default_rng(seed).choice(
            [-1, 1], (len(axes), _ROUNDS, width, 1)
        )
        return cls(signs.astype(np.float32), tuple(axes))

    @property
    def n_buckets(self) -> int:
        """The number of buckets. Bucket ids range from 0 to ``n_buckets - 1``."""
        return int(np.prod(2 * np.array(self.axes)))

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return the bucket id of each vector. Vectors must be non-zero."""
        bucket_ids = np.zeros(len(vectors), np.int64)
        for similarities in self._nearness(vectors):
            bucket_ids = bucket_ids * similarities.shape[1] + similarities.argmax(
                axis=1
            )
        return bucket_ids

    def probes(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` buckets most likely to hold each vector's neighbours, best first."""
        n_probes = min(n_probes, self.n_buckets)
        batch_size = _MAX_BATCH_ELEMENTS // (n_probes * 2 * self.axes[0]) + 1
        batches = np.split(vectors, range(batch_size, len(vectors), batch_size))
        return np.concatenate(
            [self._best_buckets(batch, n_probes) for batch in batches]
        )

    def _best_buckets(self, vectors: np.ndarray, n_probes: int) -> np.ndarray:
        """Return the ``n_probes`` lowest-cost buckets for each vector.

        An axis's cost is its squared similarity gap to the nearest axis. Costs sum over rotations.
        """
        bucket_ids = np.zeros((len(vectors), 1), np.int64)
        costs = np.zeros((len(vectors), 1))
        for similarities in self._nearness(vectors):
            axis_costs = np.square(
                similarities.max(axis=1, keepdims=True) - similarities
            )
            costs = (costs[:, :, None] + axis_costs[:, None, :]).reshape(
                len(vectors), -1
            )
            best_indices = costs.argsort(axis=1, kind="stable")[:, :n_probes]
            prefix_indices, axis = np.divmod(best_indices, similarities.shape[1])
            bucket_ids = (
                np.take_along_axis(bucket_ids, prefix_indices, axis=1)
                * similarities.shape[1]
                + axis
            )
            costs = np.take_along_axis(costs, best_indices, axis=1)
        return bucket_ids

    def _nearness(self, vectors: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the cosine similarity of each vector to each signed axis, per rotation."""
        scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
        unit_vectors = np.zeros((self.signs.shape[2], len(vectors)), np.float32)
        unit_vectors[: vectors.shape[1]] = scaled.T / np.linalg.norm(scaled, axis=1)
        for rotation_signs, n_axes in zip(self.signs, self.axes):
            rotated = unit_vectors
            for signs in rotation_signs:
                rotated = hadamard_transform(signs * rotated)
            yield np.hstack([rotated[:n_axes].T, -rotated[:n_axes].T])
