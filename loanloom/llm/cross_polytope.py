"""Cross-polytope LSH, based on Andoni et al., "Practical and Optimal LSH for Angular Distance" (2015).

A unit vector is randomly rotated and hashed to the nearest signed axis. The rotation is approximated by three
rounds of random sign flips and a fast Hadamard transform. Each table's bucket id concatenates several such
hashes. The last may use only a subset of the axes, so the number of buckets can be any power of two.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_ROTATION_ROUNDS = 3


def hadamard_transform(columns: np.ndarray) -> np.ndarray:
    """Apply the orthonormal Hadamard transform to each column in O(d log d). Length d must be a power of two."""
    size, half = len(columns), len(columns) // 2
    for _ in range(size.bit_length() - 1):
        evens = columns[0::2]
        odds = columns[1::2]
        columns = np.empty_like(columns)
        np.add(evens, odds, out=columns[:half])
        np.subtract(evens, odds, out=columns[half:])
    return columns / math.sqrt(size)


class CrossPolytopes(NamedTuple):
    """Hash functions for a set of cross-polytope LSH tables.

    ``signs`` is indexed by (table, polytope, round, coordinate). ``axes`` is the number of axes per polytope.
    """

    signs: np.ndarray
    axes: tuple[int, ...]

    @classmethod
    def draw(
        cls, dimension: int, tables: int, bucket_bits: int, seed: int
    ) -> "CrossPolytopes":
        padded_dim = 1 << (dimension - 1).bit_length()
        num_full_polytopes, remaining_bits = divmod(
            bucket_bits, padded_dim.bit_length()
        )
        axes = (padded_dim,) * num_full_polytopes + (
            (2 ** (remaining_bits - 1),) if remaining_bits else ()
        )
        shape = (tables, len(axes), _ROTATION_ROUNDS, padded_dim)
        return cls(np.random.default_rng(seed).choice(np.float32([-1, 1]), shape), axes)

    @property
    def buckets_per_table(self) -> int:
        return math.prod(2 * num_axes for num_axes in self.axes)

    def buckets(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return each vector's bucket id in every table. Bucket ids are unique across tables."""
        bucket_ids = np.tile(np.arange(len(self.signs)), (len(unit_vectors), 1))
        for table in range(len(self.signs)):
            for similarities in self._closeness(unit_vectors, table):
                bucket_ids[:, table] = bucket_ids[:, table] * similarities.shape[
                    1
                ] + similarities.argmax(axis=1)
        return bucket_ids

    def probes(self, unit_vectors: np.ndarray, num_probes: int) -> np.ndarray:
        """Return the ``num_probes`` buckets most likely to hold neighbours, per vector and table, best first.

        The log-probability that a neighbour hashes to an axis increases with the vector's cosine similarity to
        that axis, so buckets are ranked by the sum of similarities over their polytopes.
        """
        probes_per_table = []
        for table in range(len(self.signs)):
            bucket_ids = np.full((len(unit_vectors), 1), table)
            scores = np.zeros((len(unit_vectors), 1))
            for similarities in self._closeness(unit_vectors, table):
                num_vertices = similarities.shape[1]
                nearest = np.argsort(-similarities, axis=1, kind="stable")
                # Prune (bucket rank, vertex rank) pairs that are dominated by too many others to reach the top k.
                min_rank = np.outer(
                    np.arange(1, scores.shape[1] + 1), np.arange(1, num_vertices + 1)
                )
                rows, cols = np.nonzero(min_rank <= num_probes)
                candidate_scores = scores[:, rows] + np.take_along_axis(
                    similarities, nearest[:, cols], axis=1
                )
                top_k = np.argsort(-candidate_scores, axis=1, kind="stable")[
                    :, :num_probes
                ]
                bucket_ids = np.take_along_axis(
                    bucket_ids[:, rows] * num_vertices + nearest[:, cols], top_k, axis=1
                )
                scores = np.take_along_axis(candidate_scores, top_k, axis=1)
            probes_per_table.append(bucket_ids)
        return np.stack(probes_per_table, axis=1)

    def _closeness(self, unit_vectors: np.ndarray, table: int) -> Iterator[np.ndarray]:
        """Yield the cosine similarities between rotated vectors and signed axes for each polytope in a table."""
        padded = np.zeros((self.signs.shape[-1], len(unit_vectors)), np.float32)
        padded[: unit_vectors.shape[1]] = unit_vectors.T
        for signs_per_round, num_axes in zip(self.signs[table], self.axes):
            rotated = padded
            for signs in signs_per_round:
                rotated = hadamard_transform(rotated * signs[:, None])
            yield np.hstack([rotated[:num_axes].T, -rotated[:num_axes].T])
