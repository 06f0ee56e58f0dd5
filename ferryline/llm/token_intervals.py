"""Align two tokenisations of the same bytes by merging overlapping token intervals."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from ferryline.llm.arrays import text_bytes

# Separator after a serialised id: within a side, after side A, after side B, and at the end.
SEPARATORS = (",", "|", ";", "")


class Tokens(NamedTuple):
    """Flattened token ids for a batch of texts, with per-text offsets and token byte lengths."""

    ids: np.ndarray
    offsets: np.ndarray
    lengths: np.ndarray


class Alignment:
    """Alignment groups and links for ``a`` and ``b``, which must cover the same texts without gaps.

    Attributes:
        group_starts: Start byte of each group across all texts, plus the final end offset.
        first_a, first_b: Index of each group's first token on each side, plus the final end index.
        link_a, link_b: Token indices of each overlapping pair, ordered by position.
        group_offsets, link_offsets: Per-text offsets into the groups and links.
    """

    def __init__(self, a: Tokens, b: Tokens):
        self.a, self.b = a, b
        ends = np.concatenate([np.cumsum(a.lengths), np.cumsum(b.lengths)])
        starts = ends - np.concatenate([a.lengths, b.lengths])
        is_b = np.repeat([False, True], [len(a.ids), len(b.ids)])
        order = np.lexsort((is_b, starts))
        max_ends = np.append(0, np.maximum.accumulate(ends[order]))
        is_group_start = starts[order] >= max_ends[:-1]

        # Each group starts with a token from A. Every later token in the group overlaps exactly
        # one preceding token: the most recent one from the other side.
        cumulative_b = np.cumsum(order >= len(a.ids))
        start_idx = np.flatnonzero(is_group_start)
        link_idx = np.flatnonzero(~is_group_start)
        self.group_starts = np.append(max_ends[start_idx], max_ends[-1])
        self.first_b = np.append(cumulative_b[start_idx], len(b.ids))
        self.first_a = np.append(start_idx, len(order)) - self.first_b
        self.link_b = cumulative_b[link_idx] - 1
        self.link_a = link_idx - self.link_b - 1
        self.group_offsets = np.searchsorted(self.first_a, a.offsets)
        self.link_offsets = np.searchsorted(self.link_a, a.offsets)

    def notation(self, labels: pa.Array) -> pa.Array:
        """Serialise each text's groups as ``a1,a2|b1;a3|b2,b3``, using ``id_labels`` output."""
        a = self.a
        b = self.b
        first_a = self.first_a
        first_b = self.first_b
        merged_ids = np.empty(len(a.ids) + len(b.ids), np.int64)
        merged_ids[
            np.arange(len(a.ids)) + np.repeat(first_b[:-1], np.diff(first_a))
        ] = a.ids
        merged_ids[np.arange(len(b.ids)) + np.repeat(first_a[1:], np.diff(first_b))] = (
            b.ids
        )
        text_offsets = a.offsets + b.offsets
        separators = np.zeros(len(merged_ids), np.int8)
        separators[first_a[1:] + first_b[:-1] - 1] = SEPARATORS.index("|")
        separators[first_a[1:] + first_b[1:] - 1] = SEPARATORS.index(";")
        separators[text_offsets[text_offsets > 0] - 1] = SEPARATORS.index("")
        data, offsets = text_bytes(
            labels.take(merged_ids * len(SEPARATORS) + separators)
        )
        return pa.LargeStringArray.from_buffers(
            len(text_offsets) - 1,
            pa.py_buffer(offsets[text_offsets]),
            pa.py_buffer(data),
        )


def id_labels(ids: int) -> pa.Array:
    """Return the decimal label of every id below ``ids``, once per separator."""
    labels = [
        f"{token_id}{separator}" for token_id in range(ids) for separator in SEPARATORS
    ]
    return pa.array(labels, pa.large_string())
