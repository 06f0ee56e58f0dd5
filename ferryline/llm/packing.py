"""Pack documents into training sequences with online, bounded-space best-fit bin packing.

Each task keeps a fixed number of open windows. A document fills as many complete sequences as it
can, and its remainder goes into the best-fitting open window. If none fits, the fullest window is
emitted and replaced by a new one. Windows that are still open when the tasks end are merged in a
second stage, which is the only shuffle.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import partial
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ferryline.llm.tasks import (
    Batches,
    OutputColumns,
    map_batches,
    materialize,
    get_or_build_cached,
)
from ferryline.llm.tokens import ID_TYPE, TextEncoder

# Each merge repacks the open windows of this many tasks, leaving at most one short sequence.
TASKS_PER_MERGE = 8
# Larger batches have fewer distinct words relative to their size.
PORTION_BYTES = 4 << 20

_ID_BYTES = ID_TYPE.itemsize
_TASK_SHIFT = 32
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens int, token_ids binary, pieces array<struct<"
    "doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>, is_open boolean"
)


def pack_documents(
    docs: DataFrame,
    tokenizer: bytes,
    capacity: int = 1024,
    separator_id: int = 0,
    open_windows: int = 64,
    max_padding: int = 4,
) -> DataFrame:
    """Pack every token of every ``text`` exactly once into sequences of up to ``capacity`` tokens.

    ``tokenizer`` is the content of a ``tokenizers`` file. Each document is encoded as its token ids
    followed by ``separator_id``; a null or empty text yields only the separator. A window that
    would be emitted with more than ``max_padding`` free slots is first filled with a prefix of the
    current piece. Set ``max_padding`` to ``capacity`` to never split a document that fits in one
    sequence.

    Each output row has ``sequence_id``, ``n_tokens``, the unpadded ``token_ids`` as little-endian
    uint32 values, and ``pieces``. A piece begins at ``offset`` in the sequence and covers
    ``length`` of the ``doc_tokens`` tokens of ``doc_id``, beginning at ``start``. Every row of
    ``docs`` is packed, even if its ``doc_id`` is null or duplicated, and other columns are ignored.
    Which documents share a sequence depends on how ``docs`` is partitioned. Empty input produces no
    sequences.
    """
    if capacity < 1 or open_windows < 1 or max_padding < 0:
        raise ValueError(
            "capacity and open_windows must be positive, and max_padding not negative"
        )
    limits = _PackingLimits(capacity, open_windows, max_padding)
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)
    pack = partial(
        _pack_texts, tokenizer=tokenizer_bc, separator_id=separator_id, limits=limits
    )
    windows = materialize(
        map_batches(
            docs.select("doc_id", "text"), pack, _SEQUENCE_SCHEMA, PORTION_BYTES
        )
    )

    def merge_group(group: pa.Table) -> pa.Table:
        return _repack_open_windows(group, limits)

    group_key = expr(f"shiftright(sequence_id, {_TASK_SHIFT}) div {TASKS_PER_MERGE}")
    merged = (
        windows.filter("is_open")
        .groupBy(group_key)
        .applyInArrow(merge_group, _SEQUENCE_SCHEMA)
    )
    return windows.filter("NOT is_open").unionByName(merged).drop("is_open")


class _PackingLimits(NamedTuple):
    capacity: int
    open_windows: int
    max_padding: int


class _Piece(NamedTuple):
    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def length(self) -> int:
        return len(self.ids) // _ID_BYTES

    def part(self, start: int, end: int) -> "_Piece":
        ids = self.ids[start * _ID_BYTES : end * _ID_BYTES]
        return _Piece(self.doc_id, self.doc_tokens, self.start + start, ids)


@dataclass(slots=True)
class _Window:
    room: int
    pieces: list[_Piece] = field(default_factory=list)

    def add(self, piece: _Piece) -> None:
        self.pieces.append(piece)
        self.room -= piece.length


_REMAINING_CAPACITY_KEY = attrgetter("room")


class _BestFitPacker:
    """A best-fit bin packer with a bounded number of ``open`` windows, sorted fullest first."""

    def __init__(self, limits: _PackingLimits):
        self.limits = limits
        self.open: list[_Window] = []

    def place(self, piece: _Piece) -> Iterator[_Window]:
        """Add a piece of at most ``capacity`` tokens and yield any windows closed as a result."""
        fits = self.open and self.open[-1].room >= piece.length
        if piece.length == self.limits.capacity:
            yield _Window(0, [piece])
        elif not fits and len(self.open) == self.limits.open_windows:
            fullest = self.open.pop(0)
            remainder = self._top_up(fullest, piece)
            yield fullest
            yield from self.place(remainder)
        else:
            best_idx = bisect_left(self.open, piece.length, key=_REMAINING_CAPACITY_KEY)
            window = self.open.pop(best_idx) if fits else _Window(self.limits.capacity)
            window.add(piece)
            if window.room:
                insort(self.open, window, key=_REMAINING_CAPACITY_KEY)
            else:
                yield window

    def close(self) -> Iterator[_Window]:
        """Flush the open windows, filling the fullest with pieces from the emptiest."""
        while self.open:
            window = self.open.pop(0)
            while self.open and window.room > self.limits.max_padding:
                emptiest = self.open[-1]
                piece = emptiest.pieces.pop()
                emptiest.room += piece.length
                remainder = self._top_up(window, piece)
                if remainder.length:
                    emptiest.add(remainder)
                elif not emptiest.pieces:
                    self.open.pop()
            yield window

    def _top_up(self, window: _Window, piece: _Piece) -> _Piece:
        """Fill a window exceeding ``max_padding`` with a piece's prefix; return the remainder."""
        if window.room <= self.limits.max_padding:
            return piece
        prefix_length = min(window.room, piece.length)
        window.add(piece.part(0, prefix_length))
        return piece.part(prefix_length, piece.length)


def _windows_to_columns(
    windows: list[_Window], sequence_ids: Iterable[int], is_open: bool
) -> OutputColumns:
    token_ids = [b"".join(piece.ids for piece in window.pieces) for window in windows]
    pieces = []
    for window in windows:
        structs, offset = [], 0
        for piece in window.pieces:
            structs.append(
                (piece.doc_id, piece.start, piece.length, piece.doc_tokens, offset)
            )
            offset += piece.length
        pieces.append(structs)
    assigned_ids = [sequence_id for _, sequence_id in zip(windows, sequence_ids)]
    token_counts = [len(ids) // _ID_BYTES for ids in token_ids]
    return assigned_ids, token_counts, token_ids, pieces, [is_open] * len(windows)


def _sequence_ids(partition_id: int, merged: bool) -> Iterator[int]:
    """Iterate over a partition's id range. The upper half is reserved for merged sequences."""
    half_range = 1 << (_TASK_SHIFT - 1)
    first_id = (partition_id << _TASK_SHIFT) + merged * half_range
    return iter(range(first_id, first_id + half_range))


def _pack_texts(
    batches: Batches, tokenizer: Broadcast, separator_id: int, limits: _PackingLimits
) -> Iterator[OutputColumns]:
    packer = _BestFitPacker(limits)
    encoder = get_or_build_cached(TextEncoder, tokenizer.value)
    sequence_ids = _sequence_ids(TaskContext.get().partitionId(), merged=False)
    for batch in batches:
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], separator_id)
        offsets = (offsets + np.arange(len(offsets))).tolist()
        closed = []
        for doc_id, doc_start, doc_end in zip(
            batch["doc_id"].to_pylist(), offsets, offsets[1:]
        ):
            for start in range(doc_start, doc_end, limits.capacity):
                chunk = ids[start : min(start + limits.capacity, doc_end)].tobytes()
                closed += packer.place(
                    _Piece(doc_id, doc_end - doc_start, start - doc_start, chunk)
                )
        yield _windows_to_columns(closed, sequence_ids, is_open=False)
    yield _windows_to_columns(packer.open, sequence_ids, is_open=True)


def _repack_open_windows(group: pa.Table, limits: _PackingLimits) -> pa.Table:
    """Repack the pieces in the open windows of a group of tasks, longest first."""
    rows = group.sort_by("sequence_id").to_pylist()
    pieces = [
        _Piece(
            piece["doc_id"],
            piece["doc_tokens"],
            piece["start"],
            row["token_ids"][piece["offset"] * _ID_BYTES :][
                : piece["length"] * _ID_BYTES
            ],
        )
        for row in rows
        for piece in row["pieces"]
    ]
    packer = _BestFitPacker(limits._replace(open_windows=len(rows)))
    pieces.sort(key=attrgetter("length"), reverse=True)
    windows = [window for piece in pieces for window in packer.place(piece)]
    windows += packer.close()
    sequence_ids = _sequence_ids(rows[0]["sequence_id"] >> _TASK_SHIFT, merged=True)
    return pa.table(
        list(_windows_to_columns(windows, sequence_ids, is_open=False)),
        schema=group.schema,
    )
