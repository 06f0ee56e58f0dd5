"""Shuffle integer columns in compressed blocks when one Spark row per entry is too expensive.

Each block is sorted by its first column, the key, and stored in a row with its shuffle ``target``.
Partitioning directly across too many targets would leave about one entry per block. In that case
the shuffle runs in stages: entries go to groups of targets first and are then partitioned further.
"""

import math
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from ferryline.llm.arrays import (
    Columns,
    coalesce_batches,
    joined,
    run_starts,
    sum_by_key,
)
from ferryline.llm.tasks import (
    Batches,
    OutputColumns,
    map_batches,
    get_shuffle_partitions,
)

BLOCK_SCHEMA = "target int, block binary"
# Number of entries a task buffers before partitioning or processing them.
ENTRIES_AT_ONCE = 1 << 20
# Maximum number of targets, or target groups, that a batch is split across in one stage.
FAN_OUT = 256

# Block header: column count and entry count.
_HEADER = struct.Struct("<BI")

EntryProducer = Callable[[Batches], Iterable[Columns]]
Partitioner = Callable[..., np.ndarray]


def pack(keys: np.ndarray, *values: np.ndarray) -> bytes:
    """Encode columns as a block, using delta-encoded keys and byte planes to improve compression.

    Sparse columns are stored as a bitmap followed by their nonzero values.
    """
    planes, sparse_flags = [], []
    for column in (np.diff(keys, prepend=0), *values):
        nonzero = column != 0
        sparse_flags.append(bool(2 * np.count_nonzero(nonzero) < len(keys)))
        if sparse_flags[-1]:
            planes.append(np.packbits(nonzero))
            column = column[nonzero]
        if len(column):
            planes.extend(
                np.ascontiguousarray(column, "<i8")[:, None].view(np.uint8).T.copy()
            )
    stream = zstandard.ZstdCompressor(level=1).compressobj(sum(map(len, planes)))
    parts = [_HEADER.pack(len(sparse_flags), len(keys)), bytes(sparse_flags)]
    for plane in planes:
        # Flush to entropy-code each plane separately, since their byte distributions differ widely.
        parts += [
            stream.compress(plane),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*parts, stream.flush()])


def unpack(block: bytes) -> Columns:
    """Decode a block into its columns."""
    num_columns, num_entries = _HEADER.unpack_from(block)
    data = np.frombuffer(
        zstandard.decompress(block[_HEADER.size + num_columns :]), np.uint8
    )
    columns = np.zeros((num_columns, num_entries), np.int64)
    bitmap_bytes = -(-num_entries // 8)
    for column, is_sparse in zip(
        columns, block[_HEADER.size : _HEADER.size + num_columns]
    ):
        positions, num_stored = slice(None), num_entries
        if is_sparse:
            positions = np.flatnonzero(np.unpackbits(data[:bitmap_bytes]).view(bool))
            data = data[bitmap_bytes:]
            num_stored = len(positions)
        planes = data[: 8 * num_stored].reshape(8, num_stored)
        data = data[8 * num_stored :]
        column[positions] = np.stack(list(planes), axis=-1).view("<i8")[:, 0]
    return np.cumsum(columns[0], out=columns[0]), *columns[1:]


def build_shuffle_blocks(
    frame: DataFrame,
    produce: EntryProducer,
    target_of: Partitioner,
    num_targets: int,
    summed: bool = True,
    key_columns: int = 1,
) -> DataFrame:
    """Pack the sorted entries that ``produce`` yields per partition into ``BLOCK_SCHEMA`` rows.

    ``target_of`` maps each entry's first ``key_columns`` columns to a target below ``num_targets``.
    Set ``summed`` if the values are ultimately summed by those columns. This enables partial
    aggregation in intermediate stages, which reduces the data shuffled to hot targets.
    """
    stride = 1
    while stride * FAN_OUT < num_targets:
        stride *= FAN_OUT
    while True:
        partition_fn = partial(
            _partition_entries,
            produce=produce,
            target_of=target_of,
            stride=stride,
            key_columns=key_columns,
        )
        blocks = map_batches(frame, partition_fn, BLOCK_SCHEMA)
        if stride == 1:
            return blocks
        # Salt each group to spread it across as many tasks as it has targets.
        salt = spark_partition_id() % stride
        num_partitions = get_shuffle_partitions(frame.sparkSession)
        frame = blocks.repartition(num_partitions, "target", salt).sortWithinPartitions(
            "target"
        )
        produce = partial(_combine_blocks, summed=summed, key_columns=key_columns)
        stride //= FAN_OUT


def repartition_by_target(blocks: DataFrame) -> DataFrame:
    """Repartition and sort blocks by target, assigning targets to partitions round-robin."""
    num_partitions = get_shuffle_partitions(blocks.sparkSession)
    return blocks.repartitionById(num_partitions, "target").sortWithinPartitions(
        "target"
    )


def iter_rows(batches: Batches) -> Iterator[tuple]:
    """Yield each row of the Arrow batches as a tuple."""
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


def sum_batches_by_key(
    entry_batches: Iterable[Columns], most: float = math.inf, key_columns: int = 1
) -> Iterator[Columns]:
    """Sum values by key, flushing the partial sums whenever they reach ``most`` distinct keys."""
    totals: list[Columns] = []
    for batch in coalesce_batches(entry_batches, ENTRIES_AT_ONCE):
        totals = [sum_by_key(*joined([*totals, batch]), key_columns=key_columns)]
        if len(totals[0][0]) >= most:
            yield totals.pop()
    yield from totals


def entries_by_target(batches: Batches) -> Iterator[tuple[int, Iterator[Columns]]]:
    """Yield each target with its decoded blocks. The partition must be sorted by target."""
    for target, rows in groupby(iter_rows(batches), itemgetter(0)):
        yield target, (unpack(block) for _, block in rows)


def _partition_entries(
    batches: Batches,
    produce: EntryProducer,
    target_of: Partitioner,
    stride: int,
    key_columns: int,
) -> Iterator[OutputColumns]:
    for columns in produce(batches):
        targets = target_of(*columns[:key_columns]) // stride
        order = np.argsort(
            targets.astype(np.min_scalar_type(targets.max())), kind="stable"
        )
        targets, columns = targets[order], [column[order] for column in columns]
        offsets = [*np.flatnonzero(run_starts(targets)), len(targets)]
        slices = map(slice, offsets, offsets[1:])
        yield targets[offsets[:-1]], [
            pack(*(column[run] for column in columns)) for run in slices
        ]


def _combine_blocks(
    batches: Batches, summed: bool, key_columns: int
) -> Iterator[Columns]:
    for _, entry_batches in entries_by_target(batches):
        if summed:
            yield from sum_batches_by_key(entry_batches, ENTRIES_AT_ONCE, key_columns)
            continue
        for columns in coalesce_batches(entry_batches, ENTRIES_AT_ONCE):
            order = np.argsort(columns[0], kind="stable")
            yield tuple(column[order] for column in columns)
