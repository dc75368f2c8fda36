"""SetSketch (Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog", VLDB 2021).

Each element draws an exponential random value per register. A register stores the minimum,
quantized to a power of ``BASE``: ``floor(1 - log(minimum) / log(BASE))``. The sketch of a union is
the element-wise maximum of the sketches, and the probability that two sets have the same value in
a register approximates their Jaccard similarity.
"""

from typing import NamedTuple

import numpy as np

from gridform.llm.arrays import (
    GOLDEN_GAMMA,
    combine_hashes,
    mix64,
    offsets_to_row_indices,
)

NUM_REGISTERS = 256
REGISTER_TYPE = np.uint16
# With this base and rate, 16-bit registers cover cardinalities from 1 to 10**18.
BASE = 1.001
RATE = 20.0

# The bands a document shares with a group are stored in one signed 64-bit mask.
MAX_BANDS = 63
# A pair is pruned only if its estimate is this many standard deviations below the threshold.
_NUM_STD_DEVS = 5.0


def compute_sketches(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute the registers of each set in a ragged array of hashes. Empty sets get all zeros.

    Each element's values are drawn in ascending order from a Poisson process, and each point is
    assigned to a random register. An element stops early once its latest point exceeds every
    register minimum of its set, which for a large set happens after the first point.
    """
    minima = np.full((len(offsets) - 1, NUM_REGISTERS), np.inf)
    set_indices = offsets_to_row_indices(offsets)
    last_points = np.zeros(len(elements))
    num_drawn = 0
    while len(elements):
        batch_size = 1 + num_drawn // 2
        increments = (
            np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)
            * GOLDEN_GAMMA
        )
        bits = mix64(increments[:, None] + elements).view(np.int64)
        uniform = ((bits >> 12) + (2.0**51 + 0.5)) * 2.0**-52
        points = last_points - np.cumsum(np.log(uniform), axis=0)
        flat_indices = set_indices * NUM_REGISTERS + (bits & (NUM_REGISTERS - 1))
        np.minimum.at(minima.ravel(), flat_indices.ravel(), points.ravel())
        active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_indices])
        elements = elements[active]
        set_indices = set_indices[active]
        last_points = points[-1][active]
        num_drawn += batch_size
    levels = np.floor(1 - np.log(minima / (RATE * NUM_REGISTERS)) / np.log(BASE))
    return np.clip(levels, 0, np.iinfo(REGISTER_TYPE).max).astype(REGISTER_TYPE)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of their union."""
    return np.maximum(left, right)


class Banding(NamedTuple):
    bands: int
    rows: int

    @classmethod
    def for_threshold(cls, threshold: float, max_miss_rate: float = 1e-5) -> "Banding":
        """Choose the most selective LSH banding within ``max_miss_rate`` at the threshold."""
        for rows in range(NUM_REGISTERS // 8, 0, -1):
            bands = min(NUM_REGISTERS // rows, MAX_BANDS)
            if (1 - threshold**rows) ** bands <= max_miss_rate:
                return cls(bands, rows)
        raise ValueError(
            f"the similarity {threshold} is too low to be found by banding"
        )

    def keys(self, registers: np.ndarray) -> np.ndarray:
        """Hash the band number and register values into one LSH key per sketch and band."""
        values = registers[:, : self.bands * self.rows].reshape(
            -1, self.bands, self.rows
        )
        keys = mix64(np.arange(1, self.bands + 1, dtype=np.uint64))
        for row in range(self.rows):
            keys = combine_hashes(keys, values[:, :, row].astype(np.uint64))
        return keys.view(np.int64)


class JointEstimate:
    """Likelihood model for the Jaccard similarity of one set with others, all of known size.

    Uses the number of registers that are greater than, less than and equal to the other set's.
    """

    def __init__(
        self,
        registers: np.ndarray,
        size: int,
        other_registers: np.ndarray,
        other_sizes: np.ndarray,
    ):
        self._above = np.count_nonzero(registers > other_registers, axis=1)
        self._below = np.count_nonzero(registers < other_registers, axis=1)
        self._own = size / (size + other_sizes)
        self._other = other_sizes / (size + other_sizes)

    def most_likely(self) -> np.ndarray:
        """Return the maximum-likelihood estimate, using the closed form for a base near 1."""
        u, v = self._own, self._other
        u_term = u**2 * (NUM_REGISTERS - self._above)
        v_term = v**2 * (NUM_REGISTERS - self._below)
        root = np.sqrt(
            (u_term - v_term) ** 2 + 4 * self._above * self._below * (u * v) ** 2
        )
        return (u_term + v_term - root) / (2 * NUM_REGISTERS * u * v)

    def log_likelihood(self, similarity: np.ndarray | float) -> np.ndarray:
        p_above = _register_difference_probability(self._own - self._other * similarity)
        p_below = _register_difference_probability(self._other - self._own * similarity)
        counts = (self._above, self._below, NUM_REGISTERS - self._above - self._below)
        probs = (p_above, p_below, 1 - p_above - p_below)
        return sum(
            n * np.log(np.maximum(p, 1e-12)) for n, p in zip(counts, probs, strict=True)
        )

    def may_reach(self, threshold: float) -> np.ndarray:
        """Return False only where a likelihood-ratio test rules out reaching ``threshold``."""
        estimate = self.most_likely()
        lr_statistic = 2 * (
            self.log_likelihood(estimate) - self.log_likelihood(threshold)
        )
        return (estimate >= threshold) | (lr_statistic <= _NUM_STD_DEVS**2)


def _register_difference_probability(exclusive_fraction: np.ndarray) -> np.ndarray:
    return -np.log1p(-np.maximum(exclusive_fraction, 0) * (BASE - 1) / BASE) / np.log(
        BASE
    )
