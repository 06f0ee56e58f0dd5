"""Inner product bounds from per-segment means and standard deviations.

On a segment of ``m`` components, each vector is its mean plus a residual that sums to zero. The
inner product of two segments is therefore ``m`` times the product of their means, plus the inner
product of their residuals. By Cauchy-Schwarz, the latter's magnitude is at most ``m`` times the
product of their standard deviations. Subdividing segments can only tighten the bounds (Hwang, Han
and Ahn, 2012).
"""

from typing import NamedTuple

import numpy as np

from ferryline.llm.arrays import Columns

# Ordered from coarse to fine. Each length divides the previous one.
SEGMENT_LENGTHS = (16, 4, 2)
# Segment stats are float32, so bounds are widened by this fraction of the product of the norms.
ROUNDING_TOLERANCE = 2.0**-20
# Cost of gathering one pair's stats, relative to the per-pair cost of a matrix multiplication.
GATHER_COST = 16


class Summarised(NamedTuple):
    """Integer vectors with their norms, and means and standard deviations per segment length."""

    values: np.ndarray
    norms: np.ndarray
    levels: list[Columns]

    @classmethod
    def of(cls, values: np.ndarray, segment_stats: np.ndarray) -> "Summarised":
        """Build an instance from vectors and their ``compute_segment_stats`` output."""
        counts = np.repeat([values.shape[1] // length for length in SEGMENT_LENGTHS], 2)
        parts = np.split(segment_stats, np.cumsum(counts)[:-1], axis=1)
        parts = [np.ascontiguousarray(part, np.float64) for part in parts]
        norms = np.sqrt(
            SEGMENT_LENGTHS[0] * (parts[0] ** 2 + parts[1] ** 2).sum(axis=1)
        )
        return cls(values, norms, list(zip(parts[::2], parts[1::2])))

    def part(self, rows: slice, width: int) -> "Summarised":
        """Select ``rows``, truncated to ``width``, beyond which the other operand must be zero."""
        levels = [
            tuple(stats[rows, : width // length] for stats in level)
            for length, level in zip(SEGMENT_LENGTHS, self.levels)
        ]
        return Summarised(self.values[rows, :width], self.norms[rows], levels)


def padded_width(n_components: int) -> int:
    """Return a vector's width after zero-padding it to a whole number of segments."""
    return max(-(-n_components // SEGMENT_LENGTHS[0]), 1) * SEGMENT_LENGTHS[0]


def compute_segment_stats(values: np.ndarray) -> np.ndarray:
    """Return each padded vector's segment means, then standard deviations, per segment length."""
    segmented = [
        values.reshape(len(values), -1, n).astype(np.float64) for n in SEGMENT_LENGTHS
    ]
    stats = [
        stat
        for segments in segmented
        for stat in (segments.mean(axis=2), segments.std(axis=2))
    ]
    return np.hstack(stats).astype("<f4")


def inner_product_bounds(
    left: Summarised, right: Summarised, pairs: Columns, level: int
) -> Columns:
    """Return lower and upper bounds on each pair's inner product, using the stats at ``level``."""
    centre, radius = (
        SEGMENT_LENGTHS[level] * _pair_inner_products(left_stats, right_stats, pairs)
        for left_stats, right_stats in zip(left.levels[level], right.levels[level])
    )
    radius += ROUNDING_TOLERANCE * left.norms[pairs[0]] * right.norms[pairs[1]]
    return centre - radius, centre + radius


def filter_pairs(
    left: Summarised,
    right: Summarised,
    pairs: Columns,
    least: np.ndarray,
    greatest: np.ndarray,
) -> Columns:
    """Return the pairs whose score may lie in ``[least, greatest]``, given per left vector.

    Each level checks only the pairs that the coarser levels could not prune.
    """
    for level in range(len(SEGMENT_LENGTHS)):
        lower, upper = inner_product_bounds(left, right, pairs, level)
        is_candidate = (upper >= least[pairs[0]]) & (lower <= greatest[pairs[0]])
        pairs = tuple(indices[is_candidate] for indices in pairs)
    return pairs


def _pair_inner_products(
    left: np.ndarray, right: np.ndarray, pairs: Columns
) -> np.ndarray:
    if GATHER_COST * len(pairs[0]) > len(left) * len(right):
        return (left @ right.T)[pairs]
    return np.einsum("ij,ij->i", left[pairs[0]], right[pairs[1]])
