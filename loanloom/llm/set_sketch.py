"""SetSketch, based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).

Every element of a set has an exponentially distributed value in each register. A register stores only the
set's minimum value, quantised to exponentially spaced levels and clipped to 16 bits. The sketch of a union is
the element-wise maximum of the sketches. Two sketches match in a register with probability at least the
Jaccard similarity of their sets, which makes bands of registers locality-sensitive.
"""

import math

import numpy as np

from loanloom.llm.arrays import GOLDEN_GAMMA, segment_ids, mix64

REGISTER_DTYPE = np.dtype("<u2")

# Ratio between adjacent levels and rate of the exponential distribution. Together they cover any cardinality.
_BASE = 1.001
_RATE = 20.0
_MAX_REGISTER_VALUE = np.iinfo(REGISTER_DTYPE).max

_POINTS_PER_BATCH = 100_000
_SIMILARITY_GRID = np.linspace(0, 1, 51)


def sketch(elements: np.ndarray, sizes: np.ndarray, num_registers: int) -> np.ndarray:
    """Compute one row of registers per set. ``elements`` holds the sets' concatenated 64-bit hashes.

    Each element generates an ascending sequence of points with exponential gaps, and each point is assigned
    to a random register. Sampling stops once an element's last point exceeds every register's minimum, so
    n elements and m registers need about n + m log m points rather than n times m.
    """
    minima = np.full((len(sizes), num_registers), np.inf)
    set_ids = segment_ids(sizes)
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        num_steps = max(1, min(num_drawn, _POINTS_PER_BATCH // len(elements)))
        bits = mix64(
            elements
            + np.arange(num_drawn, num_drawn + num_steps, dtype=np.uint64)[:, None]
            * GOLDEN_GAMMA
        )
        high = (bits >> 24).view(np.int64)
        low = (bits & 0xFFFFFF).view(np.int64)
        points = last_points - np.cumsum(np.log((high + 0.5) / 2**40), axis=0)
        np.minimum.at(
            minima.ravel(),
            (set_ids * num_registers + (low * num_registers >> 24)).ravel(),
            points.ravel(),
        )
        active_idx = np.flatnonzero(points[-1] < minima.max(axis=1)[set_ids])
        elements = elements[active_idx]
        set_ids = set_ids[active_idx]
        last_points = points[-1, active_idx]
        num_drawn += num_steps
    levels = np.floor(1 - np.log(minima / (_RATE * num_registers)) / math.log(_BASE))
    return np.clip(levels, 0, _MAX_REGISTER_VALUE).astype(REGISTER_DTYPE)


def merge(sketches: np.ndarray) -> np.ndarray:
    """Merge sketches into the sketch of the union of their sets."""
    return sketches.max(axis=0)


class JointEstimate:
    """Estimates the Jaccard similarity between one set and each of several others from their sketches.

    The counts of higher, lower and equal registers are multinomial, with probabilities that depend only on
    the similarity and the two set sizes. Using all three is more accurate than counting only equal registers.
    """

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._higher = (registers > other_registers).sum(axis=1, keepdims=True)
        self._lower = (registers < other_registers).sum(axis=1, keepdims=True)
        self._equal = len(registers) - self._higher - self._lower
        self._share = (size / (size + other_sizes))[:, None]
        self._ceiling = (np.minimum(size, other_sizes) / np.maximum(size, other_sizes))[
            :, None
        ]

    def similarity(self) -> np.ndarray:
        """Return the maximum-likelihood similarities, to within 0.01."""
        best_idx = self._log_likelihood(self._ceiling * _SIMILARITY_GRID).argmax(axis=1)
        return self._ceiling[:, 0] * _SIMILARITY_GRID[best_idx]

    def may_reach(self, threshold: float, min_ratio: float) -> np.ndarray:
        """Return False where set sizes rule out ``threshold`` or its likelihood ratio is below ``min_ratio``.

        The likelihood ratio test applies only to estimates below the threshold.
        """
        estimate = self.similarity()
        threshold_log_likelihood = self._log_likelihood(
            np.minimum(threshold, self._ceiling)
        )
        is_plausible = (
            threshold_log_likelihood - self._log_likelihood(estimate[:, None])
        )[:, 0] >= math.log(min_ratio)
        return (self._ceiling[:, 0] >= threshold) & (
            (estimate >= threshold) | is_plausible
        )

    def _log_likelihood(self, similarity: np.ndarray) -> np.ndarray:
        p_higher = _higher_register_probability(
            self._share - (1 - self._share) * similarity
        )
        p_lower = _higher_register_probability(
            1 - self._share - self._share * similarity
        )
        outcomes = (
            (self._higher, p_higher),
            (self._lower, p_lower),
            (self._equal, 1 - p_higher - p_lower),
        )
        return sum(
            count * np.log(np.maximum(probability, 1e-300))
            for count, probability in outcomes
        )


def _higher_register_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    """Return the probability that a set's register is higher, given its exclusive fraction of the union."""
    return -np.log1p(-exclusive_fraction * (_BASE - 1) / _BASE) / math.log(_BASE)
