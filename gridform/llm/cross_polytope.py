"""Cross-polytope hashing (Andoni et al., "Practical and Optimal LSH for Angular Distance", 2015).

Three rounds of random sign flips and a fast Hadamard transform approximate a random rotation. A
unit vector hashes to the nearest signed axis after rotation. Each table's key concatenates several
such hashes. The last may use fewer axes so that the key has exactly the requested number of bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

_ROTATION_ROUNDS = 3


def hadamard_transform(vectors: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Walsh-Hadamard transform to rows whose length is a power of two."""
    num_vectors, dim = vectors.shape
    columns, stride = vectors.T.copy(), 1
    while stride < dim:
        pairs = columns.reshape(dim // (2 * stride), 2, stride * num_vectors)
        pairs[:, 0], pairs[:, 1] = pairs[:, 0] + pairs[:, 1], pairs[:, 0] - pairs[:, 1]
        stride *= 2
    return columns.T / np.sqrt(dim)


@dataclass(frozen=True)
class CrossPolytopeHash:
    """Hashes directions relative to ``centre`` into ``tables`` tables with ``bits``-bit keys.

    A bucket id stores the table index in its high bits and the key in its low bits.
    """

    centre: np.ndarray
    tables: int
    bits: int
    seed: int = 0

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Return each vector's primary bucket in each table."""
        return self.probes(vectors, 1)[:, :, 0]

    def probes(self, vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` lowest-cost buckets for each vector and table, best first.

        A bucket's cost is the sum, over its hashes, of the gap between the projection onto the
        nearest axis and the projection onto the bucket's axis.
        """
        directions = self._directions(vectors)
        probes_per_table = []
        for table in range(self.tables):
            buckets, costs = np.full((len(vectors), 1), table), np.zeros(
                (len(vectors), 1)
            )
            for rotated in self._rotations(directions, table):
                projections = np.hstack([rotated, -rotated])
                axis_costs = projections.max(axis=1, keepdims=True) - projections
                axes = _lowest_cost_indices(axis_costs, num_probes)
                # Prune by rank: (i + 1)(j + 1) - 1 pairs dominate the i-th prefix and j-th axis.
                ranks = np.outer(
                    np.arange(buckets.shape[1]) + 1, np.arange(axes.shape[1]) + 1
                )
                prefix, axis = np.nonzero(ranks <= num_probes)
                buckets = buckets[:, prefix] * projections.shape[1] + axes[:, axis]
                costs = (
                    costs[:, prefix] + np.take_along_axis(axis_costs, axes, 1)[:, axis]
                )
                best = _lowest_cost_indices(costs, num_probes)
                buckets, costs = (
                    np.take_along_axis(x, best, 1) for x in (buckets, costs)
                )
            probes_per_table.append(buckets)
        return np.stack(probes_per_table, axis=1)

    def _directions(self, vectors: np.ndarray) -> np.ndarray:
        """Centre, L2-normalise and zero-pad to a power-of-two length. ``centre`` maps to zero."""
        centred = vectors - self.centre
        norms = np.linalg.norm(centred, axis=1, keepdims=True)
        padding = (1 << (len(self.centre) - 1).bit_length()) - len(self.centre)
        return np.pad(centred / np.where(norms > 0, norms, 1), [(0, 0), (0, padding)])

    def _rotations(self, directions: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the rotated coordinates used by each hash function of a table."""
        rng = np.random.default_rng([self.seed, table])
        dim = directions.shape[1]
        for remaining_bits in range(self.bits, 0, -dim.bit_length()):
            rotated = directions
            for signs in rng.choice([-1.0, 1.0], (_ROTATION_ROUNDS, dim)):
                rotated = hadamard_transform(rotated * signs)
            yield rotated[:, : 1 << (remaining_bits - 1)]


def _lowest_cost_indices(costs: np.ndarray, k: int) -> np.ndarray:
    if k == 1:
        return costs.argmin(axis=1)[:, None]
    return np.argsort(costs, axis=1, kind="stable")[:, :k]
