"""SentencePiece encoding with n-best segmentations, and decoding.

Neither needs a shuffle. The alternative segmentations of a long text differ from the best one in
only a few places, so they are stored as edits to it.
"""

from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, col, concat, make_valid_utf8, reverse, size

from ferryline.llm.arrays import (
    binary_array,
    flatten,
    joined,
    list_array,
    lengths_to_offsets,
    row_sums,
    run_starts,
    take_rows,
    text_bytes,
)
from ferryline.llm.piece_lattice import (
    LATTICE_BYTES,
    NO_ALTERNATIVE,
    SCORE_UNIT,
    PieceVocabulary,
    find_n_best_paths,
    viterbi,
)
from ferryline.llm.tasks import (
    OutputColumns,
    get_or_build_cached,
    with_computed_columns,
)

# Larger batches have fewer distinct segments relative to their size.
BATCH_BYTES = 4 << 20

_ENCODED_SCHEMA = (
    "ids array<int>, score double, alternatives array<struct<score: double,"
    " edits: array<struct<start: int, length: int, ids: array<int>>>>>"
)


def encode_pieces(docs: DataFrame, model: bytes, n_best: int = 1) -> DataFrame:
    """Add the ``ids`` and ``score`` of the best segmentation of each full ``text``.

    Scores are log probabilities. ``model`` is a serialised SentencePiece model with byte fallback.
    Texts are not normalised, so they round-trip exactly. With a BPE model the best path is a valid
    encoding, but may differ from the one its merge rules would produce.

    ``alternatives`` holds up to ``n_best - 1`` next-best segmentations in rank order, with ties
    broken deterministically. Each edit replaces ``length`` ids of the best segmentation, beginning
    at ``start``, with its own ``ids``; see ``apply_edits``. An empty text has no ids and score 0, a
    null text produces nulls, and invalid UTF-8 is read as U+FFFD. Rows are encoded independently,
    and existing columns with the three output names are replaced. Empty input gives empty output.
    """
    if n_best < 1:
        raise ValueError("n_best must be at least 1")
    encode = partial(_encode, model=_broadcast_model(docs, model), n_best=n_best)
    return with_computed_columns(
        docs, [make_valid_utf8("text")], encode, _ENCODED_SCHEMA, BATCH_BYTES
    )


def decode_pieces(df: DataFrame, model: bytes, ids: Column | str = "ids") -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from ``ids``, or null if ``ids`` is null.

    Control, null and out-of-vocabulary ids are skipped. Invalid UTF-8 sequences are replaced with
    U+FFFD.
    """
    decoded = with_computed_columns(
        df, [ids], partial(_decode, model=_broadcast_model(df, model)), "decoded binary"
    )
    return decoded.withColumn("decoded", make_valid_utf8(col("decoded").cast("string")))


def apply_edits(ids: Column, edits: Column) -> Column:
    """Reconstruct an alternative by applying ``edits`` to the best segmentation's ``ids``."""

    def apply_edit(acc: Column, edit: Column) -> Column:
        suffix = F.slice(acc, edit["start"] + edit["length"] + 1, size(acc))
        return concat(F.slice(acc, 1, edit["start"]), edit["ids"], suffix)

    return aggregate(reverse(edits), ids, apply_edit)


def _broadcast_model(df: DataFrame, model: bytes) -> Broadcast:
    """Validate and broadcast a model, so that an unsupported one fails before any job starts."""
    PieceVocabulary(model)
    return df.sparkSession.sparkContext.broadcast(model)


class _Segments:
    """A batch's distinct segments and their best paths, with alternatives computed on demand."""

    def __init__(self, segments: pa.Array, vocabulary: PieceVocabulary, n_best: int):
        self._segments = segments
        self._vocabulary = vocabulary
        self._n_best = n_best
        _, offsets = text_bytes(segments)
        bounds = [
            *np.flatnonzero(run_starts(offsets[:-1] // LATTICE_BYTES)),
            len(segments),
        ]
        viterbi_results = [
            viterbi(segments[start:end], vocabulary)
            for start, end in zip(bounds, bounds[1:])
        ]
        self.ids, piece_counts, self.gaps, self._forward = joined(
            viterbi_results or [np.zeros((4, 0), np.int32)]
        )
        self.id_offsets = lengths_to_offsets(piece_counts)
        self._nodes = offsets + np.arange(len(offsets))
        self.scores = self._forward[self._nodes[1:] - 1]

    def detours(self, index: int) -> list[tuple[int, list[int]]]:
        """Return the score loss and ids of each next-best path for the segment at ``index``."""
        best_ids = self.ids[
            self.id_offsets[index] : self.id_offsets[index + 1]
        ].tolist()
        forward = memoryview(self._forward[self._nodes[index] : self._nodes[index + 1]])
        paths = find_n_best_paths(
            self._segments[index].as_py(), forward, self._vocabulary, self._n_best
        )
        return [path for path in paths if path[1] != best_ids]


def _encode(texts: pa.Array, model: Broadcast, n_best: int) -> OutputColumns:
    vocabulary = get_or_build_cached(PieceVocabulary, model.value)
    data, offsets = text_bytes(texts)
    if vocabulary.adds_space:
        is_nonempty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][is_nonempty], ord(" "))
        offsets = offsets + lengths_to_offsets(is_nonempty)
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~vocabulary.can_span.take(
        data[:-1].astype(np.uint16) << 8 | data[1:]
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    dict_encoded = binary_array(data, boundaries).dictionary_encode()
    codes = dict_encoded.indices.to_numpy()
    segment_offsets = np.searchsorted(boundaries, offsets)

    segments = _Segments(dict_encoded.dictionary, vocabulary, n_best)
    ids, id_offsets = take_rows(segments.ids, segments.id_offsets, codes)
    scores = row_sums(segments.scores[codes], segment_offsets)
    gaps = segments.gaps[codes]
    get_next_best_paths = cache(segments.detours)

    def find_alternatives(first: int, end: int, score: int) -> list:
        """Find a text's next-best paths. Only segments with the smallest score gaps can vary."""
        paths = [(0, [])]
        for index in np.sort(
            first + np.argsort(gaps[first:end], kind="stable")[: n_best - 1]
        ):
            if gaps[index] < NO_ALTERNATIVE:
                start = id_offsets[index] - id_offsets[first]
                length = id_offsets[index + 1] - id_offsets[index]
                paths += [
                    (loss + extra_loss, [*edits, (start, length, replacement_ids)])
                    for loss, edits in paths
                    for extra_loss, replacement_ids in get_next_best_paths(codes[index])
                ]
                paths = sorted(paths)[:n_best]
        return [((score - loss) * SCORE_UNIT, edits) for loss, edits in paths[1:]]

    is_null = texts.is_null().to_numpy(zero_copy_only=False)
    alternatives = map(find_alternatives, segment_offsets, segment_offsets[1:], scores)
    return (
        pc.if_else(is_null, None, list_array(ids, id_offsets[segment_offsets])),
        pa.array(scores * SCORE_UNIT, mask=is_null),
        [
            None if row_is_null else row
            for row_is_null, row in zip(is_null, alternatives)
        ],
    )


def _decode(lists: pa.Array, model: Broadcast) -> OutputColumns:
    vocabulary = get_or_build_cached(PieceVocabulary, model.value)
    ids, offsets = flatten(lists)
    in_vocabulary = (ids >= 0) & (ids < len(vocabulary.surfaces))
    surfaces = vocabulary.surfaces.take(ids[in_vocabulary].astype(np.int64))
    data, byte_offsets = text_bytes(surfaces)
    texts = binary_array(data, byte_offsets[lengths_to_offsets(in_vocabulary)[offsets]])
    if vocabulary.adds_space:
        texts = pc.if_else(
            pc.starts_with(texts, " "), pc.binary_slice(texts, 1, 2**31), texts
        )
    return [pc.if_else(lists.is_valid(), texts, None)]
