"""Build and search the lattice of all SentencePiece segmentations of a text.

Nodes are byte positions and edges are pieces. A forward Viterbi pass computes the best prefix score
at every node. These scores are an exact heuristic for a backward A* search, which therefore finds
complete paths in score order.

Every path passes through any position that no piece can span. Texts are split into *segments* at
those positions, and the lattice is computed once per distinct segment. Scores are integers so that
sums compare exactly.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from ferryline.llm.arrays import (
    Columns,
    joined,
    lengths_to_offsets,
    row_indices,
    run_starts,
    text_bytes,
)

SCORE_UNIT = 1e-6
# An out-of-vocabulary character scores this much below the worst piece, as in SentencePiece.
UNKNOWN_PENALTY = 10.0
NO_ALTERNATIVE = 1 << 62
# Build edges in blocks of this many bytes, since they can use up to 1000x the memory of the input.
LATTICE_BYTES = 1 << 16

_SPACE_MARK = "\u2581"


class PieceVocabulary:
    """A model's UTF-8 pieces and their scores, with the whitespace marker replaced by a space.

    A unigram model's scores are log probabilities. A BPE model only stores its merge order, so
    piece probabilities are derived from rank using Zipf's law.
    """

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)]
        )
        if not all(map(processor.is_byte, self.byte_ids.tolist())):
            raise ValueError("encoding without loss needs a model with byte fallback")
        self.adds_space = processor.normalize("a").startswith(_SPACE_MARK)
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self.ids = {
            processor.id_to_piece(piece_id).replace(_SPACE_MARK, " ").encode(): piece_id
            for piece_id in range(len(processor))
            if not any(check(piece_id) for check in special_checks)
        }

        normal_ids = list(self.ids.values())
        normal_scores = np.array(
            [processor.get_score(piece_id) for piece_id in normal_ids]
        )
        if (normal_scores == np.rint(normal_scores)).all():
            ranks = np.arange(1, len(normal_ids) + 1)
            normal_scores = -np.log(ranks) - math.log((1 / ranks).sum())
        scores = np.zeros(len(processor))
        scores[normal_ids] = normal_scores
        scores[self.byte_ids[~is_continuation_byte(np.arange(256))]] = (
            normal_scores.min() - UNKNOWN_PENALTY
        )
        self.scores = np.rint(scores / SCORE_UNIT).astype(np.int64)

        surfaces = {piece_id: piece for piece, piece_id in self.ids.items()}
        surfaces |= {
            piece_id: bytes([byte])
            for byte, piece_id in enumerate(self.byte_ids.tolist())
        }
        self.surfaces = pa.array(
            [surfaces.get(piece_id, b"") for piece_id in range(len(processor))]
        )
        self.longest = max(map(len, self.ids))
        self._index_prefixes()

    def _index_prefixes(self) -> None:
        """Build a trie of the pieces, indexing each prefix by its parent's id and its last byte."""
        prefix_ids, transitions = {b"": 0}, []
        self.can_span = np.zeros((256, 256), bool)
        self.can_span[:, is_continuation_byte(np.arange(256))] = True
        for piece in self.ids:
            for length in range(1, len(piece) + 1):
                if piece[:length] not in prefix_ids:
                    prefix_ids[piece[:length]] = len(prefix_ids)
                    transitions.append(
                        prefix_ids[piece[: length - 1]] << 8 | piece[length - 1]
                    )
            self.can_span[list(piece[:-1]), list(piece[1:])] = True
        self._steps = pd.Index(transitions)
        self._piece_of = np.array([self.ids.get(prefix, -1) for prefix in prefix_ids])

    def edges(self, data: np.ndarray, max_lengths: np.ndarray) -> Columns:
        """Return the start, length and id of each piece in ``data`` within ``max_lengths[start]``."""
        is_lead = ~is_continuation_byte(data)
        starts, piece_edges = np.flatnonzero(is_lead), []
        char_lengths = np.diff(starts, append=len(data))
        char_length_at = np.zeros(len(data), np.int64)
        has_piece = np.zeros(len(data), bool)
        char_length_at[starts] = char_lengths
        prefixes = np.zeros(len(starts), np.int64)
        for length in range(1, self.longest + 1):
            prefixes = (
                self._steps.get_indexer(prefixes << 8 | data[starts + length - 1]) + 1
            )
            ids = self._piece_of[prefixes]
            matched = starts[ids >= 0]
            piece_edges.append((matched, np.full(len(matched), length), ids[ids >= 0]))
            has_piece[matched[char_length_at[matched] == length]] = True
            can_extend = (prefixes > 0) & (max_lengths[starts] > length)
            starts = starts[can_extend]
            prefixes = prefixes[can_extend]
        fallback_idx = np.flatnonzero(~np.repeat(has_piece[is_lead], char_lengths))
        return joined(
            [
                (
                    fallback_idx,
                    np.ones_like(fallback_idx),
                    self.byte_ids[data[fallback_idx]],
                ),
                *piece_edges,
            ]
        )

    def edges_into(self, segment: bytes, end: int) -> Iterator[tuple[int, int]]:
        """Yield the start and id of every piece that ends at byte offset ``end`` of a segment."""
        for start in range(max(end - self.longest, 0), end):
            if (piece_id := self.ids.get(segment[start:end])) is not None:
                yield start, piece_id
        char_start, char_end = end - 1, end
        while is_continuation_byte(segment[char_start]):
            char_start -= 1
        while char_end < len(segment) and is_continuation_byte(segment[char_end]):
            char_end += 1
        if segment[char_start:char_end] not in self.ids:
            yield end - 1, int(self.byte_ids[segment[end - 1]])


def is_continuation_byte(data):
    """Return whether a byte, or each byte in an array, is a UTF-8 continuation byte."""
    return data & 0xC0 == 0x80


def viterbi(segments: pa.Array, vocabulary: PieceVocabulary) -> Columns:
    """Run a vectorised Viterbi search over a batch of segments, advancing one byte per step.

    Returns the best paths' piece ids, the piece count per segment, the score gap between each
    segment's two best paths, and the forward scores: one per byte plus one per segment.
    """
    data, offsets = text_bytes(segments)
    sizes = np.diff(offsets)
    first_nodes = offsets[:-1] + np.arange(len(sizes))
    n_nodes = len(data) + len(sizes)
    forward = np.full(n_nodes, -NO_ALTERNATIVE)
    min_loss = np.full(n_nodes, NO_ALTERNATIVE)
    forward[first_nodes] = 0
    best_id = np.zeros(n_nodes, np.int32)
    best_length = np.zeros(n_nodes, np.uint16)
    for start in range(0, len(data), LATTICE_BYTES):
        tails, heads, ids, step_offsets = _edges_into_block(
            data, offsets, start, vocabulary
        )
        path_scores = vocabulary.scores[ids]
        for step in map(slice, step_offsets, step_offsets[1:]):
            path_scores[step] += forward[tails[step]]
            np.maximum.at(forward, heads[step], path_scores[step])

        losses = forward[heads] - path_scores
        tied = np.flatnonzero(losses == 0)[::-1]
        best = tied[np.unique(heads[tied], return_index=True)[1]]
        best_id[heads[best]], best_length[heads[best]] = (
            ids[best],
            heads[best] - tails[best],
        )
        losses[best] = NO_ALTERNATIVE
        np.minimum.at(min_loss, heads, losses)

    on_path = np.zeros(n_nodes, bool)
    positions = first_nodes + sizes
    while len(positions := positions[best_length[positions] > 0]):
        on_path[positions] = True
        positions = positions - best_length[positions]
    piece_counts = np.add.reduceat(on_path, first_nodes, dtype=np.int64)
    gaps = np.minimum.reduceat(min_loss[on_path], lengths_to_offsets(piece_counts)[:-1])
    return best_id[on_path], piece_counts, gaps, forward


def _edges_into_block(
    data: np.ndarray, offsets: np.ndarray, start: int, vocabulary: PieceVocabulary
) -> Columns:
    """Return the tails, heads and ids of the edges ending in a block, and each step's offset."""
    low = max(start - vocabulary.longest, 0)
    high = min(start + LATTICE_BYTES, len(data))
    while low and is_continuation_byte(data[low]):
        low -= 1
    while high < len(data) and is_continuation_byte(data[high]):
        high += 1
    segment_idx = row_indices(np.diff(offsets.clip(low, high)))
    max_lengths = np.minimum(offsets[segment_idx + 1], high) - np.arange(low, high)
    starts, lengths, ids = vocabulary.edges(data[low:high], max_lengths)
    ends = low + starts + lengths
    segment_idx = segment_idx[starts]
    in_block = np.flatnonzero((ends > start) & (ends <= start + LATTICE_BYTES))
    depths = (ends - np.maximum(offsets[segment_idx], start))[in_block]
    by_depth = np.argsort(
        depths.astype(np.min_scalar_type(depths.max())), kind="stable"
    )
    order = in_block[by_depth]
    step_offsets = np.flatnonzero(run_starts(depths[by_depth]))
    heads = (ends + segment_idx)[order]
    return (
        heads - lengths[order],
        heads,
        ids[order],
        np.append(step_offsets, len(order)),
    )


def find_n_best_paths(
    segment: bytes, forward: Sequence[int], vocabulary: PieceVocabulary, n_best: int
) -> list[tuple[int, list[int]]]:
    """Return a segment's n-best paths in order, as (loss relative to the best path, piece ids)."""
    # Prefer the hypothesis nearest the start when losses are equal, so ties add no extra work.
    counter, paths = count(), []
    agenda = [(0, len(segment), next(counter), None)]
    while agenda and len(paths) < n_best:
        loss, node, _, suffix = agenda.pop(0)
        if node == 0:
            ids = []
            while suffix:
                piece_id, suffix = suffix
                ids.append(piece_id)
            paths.append((loss, ids))
            continue
        for start, piece_id in vocabulary.edges_into(segment, node):
            edge_loss = (
                forward[node] - forward[start] - int(vocabulary.scores[piece_id])
            )
            agenda.append((loss + edge_loss, start, next(counter), (piece_id, suffix)))
        # Pruning is safe: with an exact heuristic, each hypothesis completes with no further loss.
        agenda = sorted(agenda)[:n_best]
    return paths
