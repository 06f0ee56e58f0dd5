"""Arithmetic and top-k selection on bit-sliced numbers (Rinfret, O'Neil and O'Neil, 2001).

A bit-sliced number is an array whose first axis indexes *slices*, least significant first, and
whose last axis is a row bitmap packed into 64-bit words. Slice ``i`` holds bit ``i`` of every row's
value, so each word operation processes 64 rows. Intermediate axes index queries or attributes.
"""

import numpy as np

# Attributes per subset-sum lookup table. Tables are precomputed and reused across queries.
ATTRIBUTES_PER_TABLE = 6


def to_bitmaps(bits: np.ndarray) -> np.ndarray:
    """Pack booleans along the last axis into zero-padded 64-bit words."""
    padding = [(0, 0)] * (bits.ndim - 1) + [(0, -bits.shape[-1] % 64)]
    return np.ascontiguousarray(np.packbits(np.pad(bits, padding), -1, "little")).view(
        "<u8"
    )


def from_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    """Unpack the output of ``to_bitmaps`` into booleans, including any padding."""
    return np.unpackbits(bitmaps.view(np.uint8), axis=-1, bitorder="little").view(bool)


def slice_attributes(values: np.ndarray) -> np.ndarray:
    """Bit-slice each column of an unsigned integer matrix."""
    bit_width = max(int(values.max(initial=0)).bit_length(), 1)
    return np.stack(
        [
            to_bitmaps((values.T >> np.uint64(bit) & 1).astype(bool))
            for bit in range(bit_width)
        ]
    )


def add_into(total: np.ndarray, addend: np.ndarray) -> None:
    """Ripple-carry add ``addend`` to ``total`` in place. ``total`` must be wide enough for it."""
    carry = np.zeros_like(total[0])
    for bit, bit_slice in enumerate(total):
        if bit < len(addend):
            half_sum = bit_slice ^ addend[bit]
            next_carry = bit_slice & addend[bit] | half_sum & carry
        else:
            half_sum = bit_slice
            next_carry = bit_slice & carry
        np.bitwise_xor(half_sum, carry, out=bit_slice)
        carry = next_carry


def subset_sums(attributes: np.ndarray) -> list[np.ndarray]:
    """Build a lookup table per attribute group. Entry ``m`` sums the subset with bitmask ``m``."""
    bit_width, num_attributes, num_words = attributes.shape
    tables = []
    for start in range(0, num_attributes, ATTRIBUTES_PER_TABLE):
        group = attributes[:, start : start + ATTRIBUTES_PER_TABLE]
        table = np.zeros(
            (bit_width + (ATTRIBUTES_PER_TABLE - 1).bit_length(), 1, num_words),
            np.uint64,
        )
        for attribute in range(group.shape[1]):
            with_attribute = table.copy()
            add_into(with_attribute, group[:, attribute, None])
            table = np.concatenate([table, with_attribute], axis=1)
        tables.append(table)
    return tables


def weighted_sums(tables: list[np.ndarray], weights: np.ndarray) -> np.ndarray:
    """Compute each row's weighted sum per query, up to an additive constant.

    ``weights`` has one row of signed weights per query. Each weight bit selects a subset of the
    attributes, whose sum is shifted by the bit position and accumulated. The sign bit has negative
    weight, so its sum is complemented before adding, which subtracts it up to a constant.
    """
    sign_bit = int(np.maximum(weights, ~weights).max(initial=0)).bit_length()
    bit_width = len(tables[0]) + (len(tables) - 1).bit_length()
    shape = (len(weights), tables[0].shape[-1])
    total = np.zeros((bit_width + sign_bit + 1, *shape), np.uint64)
    for bit in range(sign_bit + 1):
        partial_sum = np.zeros((bit_width, *shape), np.uint64)
        for i, table in enumerate(tables):
            group = (
                weights[:, i * ATTRIBUTES_PER_TABLE :][:, :ATTRIBUTES_PER_TABLE] >> bit
                & 1
            )
            add_into(partial_sum, table[:, group @ (1 << np.arange(group.shape[1]))])
        add_into(total[bit:], ~partial_sum if bit == sign_bit else partial_sum)
    return total


def top_rows(scores: np.ndarray, eligible: np.ndarray, k: int) -> np.ndarray:
    """Return a mask of the ``k`` highest-scoring eligible rows for each query.

    Slices are scanned from most to least significant, classifying rows as ``above`` the cutoff,
    still ``tied`` with it, or eliminated. Any remaining slots are filled from the tied rows in
    row order.
    """
    above, tied = np.zeros_like(eligible), eligible
    for bit_slice in scores[::-1]:
        candidates = above | tied & bit_slice
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        above = np.where(exceeds_k, above, candidates)
        tied = tied & np.where(exceeds_k, bit_slice, ~bit_slice)
    above = from_bitmaps(above)
    tied = from_bitmaps(tied)
    return above | tied & (tied.cumsum(axis=1) <= k - above.sum(axis=1, keepdims=True))
