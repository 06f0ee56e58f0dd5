"""Compressed integer sequences with vectorised random access and no full decoding.

``encode`` returns an array of 64-bit words, starting with a small header. The constructors take
such an array, which may be a view of a memory-mapped file.
"""

from functools import cached_property

import numpy as np

# Lookup table from each byte value to the positions of its set bits, in ascending order.
_SET_BITS = np.argsort(
    1
    - np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"),
    axis=1,
    kind="stable",
)


class PackedIntegers:
    """Non-negative integers, bit-packed at a fixed width that fits the largest value."""

    def __init__(self, words: np.ndarray):
        self.width, self._words = int(words[0]), words[1:]

    @staticmethod
    def encode(values: np.ndarray, width: int | None = None) -> np.ndarray:
        width = int(values.max(initial=0)).bit_length() if width is None else width
        bit_offsets = np.arange(len(values)) * width
        values = values.astype(np.uint64)
        shifts = (bit_offsets & 63).view(np.uint64)
        words = np.zeros(len(values) * width // 64 + 2, np.uint64)
        np.add.at(words, bit_offsets >> 6, values << shifts)
        np.add.at(words, (bit_offsets >> 6) + 1, values >> 1 >> 63 - shifts)
        return np.append(np.uint64(width), words)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        bit_offsets = indices * self.width
        if self.width <= 56:
            unaligned_view = np.ndarray(
                8 * len(self._words) - 7, "<i8", self._words, strides=(1,)
            )
            return (
                unaligned_view[bit_offsets >> 3] >> (bit_offsets & 7)
                & (1 << self.width) - 1
            )
        word_idx = bit_offsets >> 6
        shifts = (bit_offsets & 63).view(np.uint64)
        combined = (
            self._words[word_idx] >> shifts
            | self._words[word_idx + 1] << 1 << 63 - shifts
        )
        return combined.view(np.int64) & (1 << self.width) - 1


class EliasFano:
    """A non-decreasing sequence encoded in about ``2 + log2(last / length)`` bits per entry.

    The low bits of the entries are bit-packed. Entry ``i`` with high bits ``h`` sets bit ``h + i``
    of a bitmap, so the ``h``-th zero marks the end of the bucket of entries with high bits ``h``.
    """

    def __init__(self, words: np.ndarray):
        self.length, self.last, num_bitmap_words = map(int, words[:3])
        self._bitmap = words[3 : 3 + num_bitmap_words]
        self._lows = PackedIntegers(words[3 + num_bitmap_words :])

    @staticmethod
    def encode(values: np.ndarray) -> np.ndarray:
        last = int(values.max(initial=0))
        width = max((last // max(len(values), 1)).bit_length() - 1, 0)
        bits = np.zeros(((last >> width) + len(values)) // 64 * 64 + 64, bool)
        bits[(values >> width) + np.arange(len(values))] = True
        bitmap = np.packbits(bits, bitorder="little").view("<u8")
        header = np.array([len(values), last, len(bitmap)], np.uint64)
        lows = PackedIntegers.encode(values & (1 << width) - 1, width)
        return np.concatenate([header, bitmap, lows])

    @cached_property
    def _ones(self) -> "_BitFinder":
        return _BitFinder(self._bitmap, 1)

    @cached_property
    def _zeros(self) -> "_BitFinder":
        return _BitFinder(self._bitmap, 0)

    def __getitem__(self, indices: np.ndarray) -> np.ndarray:
        return (self._ones.select(indices) - indices) << self._lows.width | self._lows[
            indices
        ]

    def successor(self, targets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of the first entry >= each target, and whether it is an exact match."""
        clamped = np.minimum(targets, self.last)
        high = clamped >> self._lows.width
        low = clamped & (1 << self._lows.width) - 1
        zero_ranks = np.append(np.maximum(high - 1, 0), high)
        indices, ends = np.split(self._zeros.select(zero_ranks) - zero_ranks, 2)
        indices *= high > 0

        # Vectorised binary search with halving steps, each applied to buckets at least that large.
        bucket_sizes = ends - indices
        for step in 1 << np.arange(int(bucket_sizes.max(initial=0)).bit_length())[::-1]:
            active = np.flatnonzero(bucket_sizes >= step)
            start = indices[active]
            stop = np.minimum(start + step, ends[active])
            indices[active] = start + (stop - start) * (
                self._lows[stop - 1] < low[active]
            )
        in_range = targets <= self.last
        is_match = in_range & (indices < ends) & (self._lows[indices] == low)
        return np.where(in_range, indices, self.length), is_match


class _BitFinder:
    """Select index that finds the n-th one or zero of a bitmap using per-word prefix counts."""

    def __init__(self, bitmap: np.ndarray, bit: int):
        self._bitmap = bitmap
        self._flip = np.uint64(0 if bit else 2**64 - 1)
        counts = np.bitwise_count(bitmap ^ self._flip)
        self._before = np.cumsum(counts, dtype=np.int64) - counts

    def select(self, ranks: np.ndarray) -> np.ndarray:
        if len(ranks) > 2 * len(self._bitmap):
            # With several queries per word, a single scan of the bitmap is faster.
            bits = np.unpackbits(
                (self._bitmap ^ self._flip).view(np.uint8), bitorder="little"
            )
            return np.flatnonzero(bits.view(bool))[ranks]
        word_idx = np.searchsorted(self._before, ranks, side="right") - 1
        bits = self._bitmap[word_idx] ^ self._flip
        remaining = (ranks - self._before[word_idx]).astype(np.uint8)
        bit_offsets = np.zeros(len(ranks), np.uint8)
        for width in (32, 16, 8):
            lower_popcount = np.bitwise_count(bits & np.uint64((1 << width) - 1))
            in_upper_half = remaining >= lower_popcount
            remaining -= lower_popcount * in_upper_half
            shift = in_upper_half * np.uint8(width)
            bits >>= shift
            bit_offsets += shift
        return (
            (word_idx << 6) + bit_offsets + _SET_BITS[bits.astype(np.uint8), remaining]
        )
