"""One shard of a trigram model as an Elias-Fano trie in a memory-mapped file.

The layout follows Pibiri and Venturini, "Efficient Data Structures for Massive N-Gram Datasets"
(2017). A trie has four levels, each with one quantised cost per node:

    middle word -+- last word                 bigram probability
     (backoff)   +- first word -- last word   trigram probability
                     (backoff)

The deepest level stores each word as its rank among the successors of the middle word.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs

from ferryline.llm.arrays import Columns, lengths_to_offsets, run_starts
from ferryline.llm.elias_fano import EliasFano, PackedIntegers
from ferryline.llm.kneser_ney import NgramOrder
from ferryline.llm.trigrams import ID_BITS
from ferryline.sources import files

# A cost is a negative log10 probability in these units. Eight bits cover probabilities down to 1e-8.
COST_UNIT = 1 / 32
SHARDS_PER_FOLDER = 10_000

_LABEL_BITS = 32


def quantise(probabilities: np.ndarray) -> np.ndarray:
    """Convert each probability to the nearest integer cost."""
    return np.rint(-np.log10(probabilities) / COST_UNIT).astype(np.int64)


class _Level:
    """One trie level, with nodes sorted by parent and label.

    ``_pointers`` holds the start offset of each parent's children. ``_labels`` holds each child's
    label offset by the previous parent's last value, so the level forms one increasing sequence.
    """

    def __init__(self, sections: Iterator[np.ndarray]):
        self._pointers = EliasFano(next(sections))
        self._labels = EliasFano(next(sections))
        self.costs = PackedIntegers(next(sections))

    @staticmethod
    def encode(
        parents: np.ndarray, labels: np.ndarray, weights: np.ndarray, n_parents: int
    ) -> Columns:
        deltas = np.where(run_starts(parents), labels + 1, np.diff(labels, prepend=0))
        return (
            EliasFano.encode(
                lengths_to_offsets(np.bincount(parents, minlength=n_parents))
            ),
            EliasFano.encode(lengths_to_offsets(deltas)),
            PackedIntegers.encode(quantise(weights)),
        )

    def find(self, parents: np.ndarray, labels: np.ndarray) -> Columns:
        """Return the child index and sibling rank for each (parent, label) pair, or -1 if missing.

        A parent or label of -1 never matches.
        """
        valid_indices = np.flatnonzero((parents >= 0) & (labels >= 0))
        pairs, inverse = np.unique(
            parents[valid_indices] << _LABEL_BITS | labels[valid_indices],
            return_inverse=True,
        )
        is_parent_start = run_starts(pairs >> _LABEL_BITS)
        query_labels = pairs & (1 << _LABEL_BITS) - 1
        unique_parents = pairs[is_parent_start] >> _LABEL_BITS
        parent_indices = np.cumsum(is_parent_start) - 1
        starts = self._pointers[unique_parents]
        ends = self._pointers[unique_parents + 1]
        positions, is_exact_match = self._labels.successor(
            self._labels[starts][parent_indices] + query_labels + 1
        )
        found = is_exact_match & (positions <= ends[parent_indices])
        children, ranks = np.full((2, len(parents)), -1)
        children[valid_indices] = np.where(found, positions - 1, -1)[inverse]
        ranks[valid_indices] = np.where(
            found, positions - 1 - starts[parent_indices], -1
        )[inverse]
        return children, ranks


class NgramTrie:
    """A compressed n-gram trie that is queried in place, without decompression."""

    def __init__(self, content: bytes | pa.Buffer):
        data = np.frombuffer(content, "<u8")
        self._bits = int(data[0])
        header_size = 2 + int(data[1])
        sections = iter(
            np.split(data[header_size:], data[2 : header_size - 1].astype(np.int64))
        )
        self._middles, self._bigrams, self._contexts, self._trigrams = (
            _Level(sections) for _ in range(4)
        )
        self.appendix = [section.view("<i8") for section in sections]

    @staticmethod
    def encode(
        bigrams: NgramOrder,
        trigrams: NgramOrder,
        bits: int = ID_BITS,
        extra_sections: Columns = (),
    ) -> bytes:
        """Encode a shard's bigram and trigram probabilities as a trie, with ``bits`` bits per word.

        The 64-bit integer arrays in ``extra_sections`` are appended unchanged.
        """
        middle_ids = bigrams.contexts
        mask = (1 << bits) - 1
        bigram_parents = np.cumsum(run_starts(bigrams.ngrams >> bits)) - 1
        context_parents = np.searchsorted(middle_ids, trigrams.contexts >> bits)
        trigram_parents = np.cumsum(run_starts(trigrams.ngrams >> bits)) - 1
        bigram_starts = np.searchsorted(bigrams.ngrams, middle_ids << bits)
        ranks = trigrams.endings - bigram_starts[context_parents][trigram_parents]
        sections = [
            *_Level.encode(0 * middle_ids, middle_ids, bigrams.backoffs, 1),
            *_Level.encode(
                bigram_parents,
                bigrams.ngrams & mask,
                bigrams.probabilities,
                len(middle_ids),
            ),
            *_Level.encode(
                context_parents,
                trigrams.contexts & mask,
                trigrams.backoffs,
                len(middle_ids),
            ),
            *_Level.encode(
                trigram_parents, ranks, trigrams.probabilities, len(trigrams.contexts)
            ),
            *(values.view(np.uint64) for values in extra_sections),
        ]
        section_ends = np.cumsum(
            [len(section) for section in sections], dtype=np.uint64
        )
        header = np.array([bits, len(sections)], np.uint64)
        return np.concatenate([header, section_ends, *sections]).astype("<u8").tobytes()

    def costs(self, trigrams: np.ndarray, unigram_costs: np.ndarray) -> np.ndarray:
        """Return the cost of each trigram's last word given its first two."""
        bits, mask = self._bits, (1 << self._bits) - 1
        last_ids = trigrams & mask
        middle_nodes, _ = self._middles.find(0 * last_ids, trigrams >> 2 * bits)
        bigram_nodes, ranks = self._bigrams.find(middle_nodes, last_ids)
        context_nodes, _ = self._contexts.find(middle_nodes, trigrams >> bits & mask)
        trigram_nodes, _ = self._trigrams.find(context_nodes, ranks)

        costs = unigram_costs[last_ids].astype(np.int64)
        costs[middle_nodes >= 0] += self._middles.costs[middle_nodes[middle_nodes >= 0]]
        costs[bigram_nodes >= 0] = self._bigrams.costs[bigram_nodes[bigram_nodes >= 0]]
        costs[context_nodes >= 0] += self._contexts.costs[
            context_nodes[context_nodes >= 0]
        ]
        costs[trigram_nodes >= 0] = self._trigrams.costs[
            trigram_nodes[trigram_nodes >= 0]
        ]
        return costs


def write_trie(folder: str, shard: int, content: bytes) -> None:
    """Write a shard file atomically. Task retries write the same bytes, so this is idempotent."""
    filesystem, path = _locate(folder, shard)
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path) as file:
        file.write(content)
    filesystem.move(temp_path, path)


def open_trie(folder: str, shard: int) -> NgramTrie:
    """Memory-map a shard file, or read it in full if its filesystem is not mounted locally."""
    filesystem, path = _locate(folder, shard)
    with filesystem.open_input_file(path) as file:
        return NgramTrie(file.read_buffer())


def _locate(folder: str, shard: int) -> tuple[fs.FileSystem, str]:
    filesystem, path = files.resolve_arrow_path(
        f"{folder}/{shard // SHARDS_PER_FOLDER}/{shard}.trie"
    )
    is_local = isinstance(filesystem, fs.LocalFileSystem)
    return fs.LocalFileSystem(use_mmap=True) if is_local else filesystem, path
