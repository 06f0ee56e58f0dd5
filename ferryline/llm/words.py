"""Tokenize and hash batches of texts directly on their UTF-8 bytes.

Words are delimited by ASCII whitespace: space, tab, line feed, vertical tab, form feed and carriage
return. Words and n-grams are identified by 64-bit hashes.
"""

import numpy as np
import pyarrow as pa

from ferryline.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    text_bytes,
)

_PREFIX_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


class TokenizedTexts:
    """Word boundaries for a batch of texts.

    Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` starts at word ``offsets[t]``.
    """

    def __init__(self, texts: pa.Array):
        self.data, self.text_offsets = text_bytes(texts)
        in_word = np.pad(~is_space(self.data), 1)
        prev_in_word = in_word[:-1]
        next_in_word = in_word[1:]
        is_text_boundary = np.zeros(len(prev_in_word), bool)
        is_text_boundary[self.text_offsets] = True
        self.starts = np.flatnonzero(next_in_word & (is_text_boundary | ~prev_in_word))
        self.ends = np.flatnonzero(prev_in_word & (is_text_boundary | ~next_in_word))
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    def hashes(self, fold_case: bool = False) -> np.ndarray:
        """Return one hash per word. ``fold_case`` lowercases ASCII letters before hashing."""
        padded = np.pad(self.data, (0, 8))
        if fold_case:
            padded += ((padded >= ord("A")) & (padded <= ord("Z"))) * np.uint8(
                ord("a") - ord("A")
            )
        uint64_view = np.ndarray(len(self.data) + 1, "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = splitmix64(
            uint64_view[self.starts] & _PREFIX_BYTE_MASKS[np.minimum(lengths, 8)]
        )

        long_words = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_words] - 1) // 8
        word_indices = np.repeat(long_words, tail_block_counts)
        byte_offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_blocks = uint64_view[self.starts[word_indices] + byte_offsets]
        tail_blocks &= _PREFIX_BYTE_MASKS[
            np.minimum(lengths[word_indices] - byte_offsets, 8)
        ]
        hashes[long_words] += row_sums(
            splitmix64(splitmix64(tail_blocks) + byte_offsets.view(np.uint64)),
            lengths_to_offsets(tail_block_counts),
        )
        return splitmix64(hashes + lengths.view(np.uint64))


def hash_ngrams(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return a combined hash for each sliding window of ``ngram_size`` consecutive hashes."""
    ngram_count = max(len(hashes) - ngram_size + 1, 0)
    combined = np.zeros(ngram_count, np.uint64)
    for offset in range(ngram_size):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + ngram_count]
    return splitmix64(combined)
