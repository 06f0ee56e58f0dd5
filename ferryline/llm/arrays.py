"""Task-local ragged arrays, stored as flat NumPy values and offsets, with Arrow conversions."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

Columns = tuple[np.ndarray, ...]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each flattened value, given the row lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + lengths[i])``."""
    offsets = lengths_to_offsets(lengths)
    indices = np.repeat(starts - offsets[:-1], lengths)
    indices += np.arange(offsets[-1])
    return indices


def take_rows(values: np.ndarray, offsets: np.ndarray, rows: np.ndarray) -> Columns:
    """Return the values and offsets of the selected rows."""
    lengths = np.diff(offsets)[rows]
    return values[concat_ranges(offsets[rows], lengths)], lengths_to_offsets(lengths)


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row along the last axis. Empty rows sum to 0."""
    nonempty = np.diff(offsets) > 0
    sums = np.zeros((*values.shape[:-1], len(nonempty)), values.dtype)
    sums[..., nonempty] = np.add.reduceat(values, offsets[:-1][nonempty], axis=-1)
    return sums


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of entries that are equal in all columns."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def argsort_keys(
    keys: np.ndarray, *tiebreakers: np.ndarray, stable: bool = False
) -> np.ndarray:
    """Argsort by multiple columns. Fastest when the first column determines most of the order."""
    order = np.argsort(keys, stable=stable)
    if tiebreakers:
        is_run_start = run_starts(keys[order])
        run_ids = np.cumsum(is_run_start) - 1
        needs_sort = np.zeros(len(keys), bool)
        needs_sort[
            run_ids[run_starts(*(col[order] for col in tiebreakers)) & ~is_run_start]
        ] = True
        positions = np.flatnonzero(needs_sort[run_ids])
        tied = order[positions]
        order[positions] = tied[
            np.lexsort([col[tied] for col in (*tiebreakers[::-1], keys)])
        ]
    return order


def sum_by_key(*columns: np.ndarray, key_columns: int = 1) -> Columns:
    """Group by the first ``key_columns`` columns and sum the rest, in ascending key order."""
    order = argsort_keys(*columns[:key_columns])
    keys = [column[order] for column in columns[:key_columns]]
    starts = np.flatnonzero(run_starts(*keys))
    sums = (np.add.reduceat(column[order], starts) for column in columns[key_columns:])
    return *(column[starts] for column in keys), *sums


def count_keys(*keys: np.ndarray) -> Columns:
    """Return the sorted distinct keys of one or more columns, with their counts."""
    if len(keys) == 1:
        return np.unique(keys[0], return_counts=True)
    order, is_run_start = sorted_runs(*keys)
    starts = np.flatnonzero(is_run_start)
    unique_indices = order[starts]
    return *(column[unique_indices] for column in keys), np.diff(
        starts, append=len(order)
    )


def sorted_runs(
    keys: np.ndarray, *tiebreakers: np.ndarray, stable: bool = False
) -> Columns:
    """Return the sort order and run-start mask for ``keys`` and mostly zero ``tiebreakers``."""
    order = np.argsort(keys)
    is_run_start = run_starts(keys[order])
    run_ids = np.cumsum(is_run_start) - 1
    index_bits = len(keys).bit_length()
    if stable:
        # Two vectorised sorts are faster than one stable sort.
        order = np.sort(run_ids << index_bits | order) & (1 << index_bits) - 1
    if tiebreakers:
        has_tiebreaker = np.logical_or.reduce([col != 0 for col in tiebreakers])[order]
        needs_sort = np.zeros(len(keys), bool)
        needs_sort[
            run_ids[has_tiebreaker & ~(is_run_start & np.roll(is_run_start, -1))]
        ] = True
        positions = np.flatnonzero(needs_sort[run_ids])
        tied = order[positions]
        order[positions] = tied = tied[
            argsort_keys(*(col[tied] for col in (keys, *tiebreakers)), stable=True)
        ]
        is_run_start[positions] |= run_starts(*(col[tied] for col in tiebreakers))
    return order, is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is faster than hashing at high cardinality."""
    sorted_values = np.sort(values)
    return sorted_values[run_starts(sorted_values)]


def search_sorted_keys(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return each key's insertion index, searching in sorted order for cache locality."""
    order = np.argsort(keys)
    positions = np.empty(len(keys), np.int64)
    positions[order] = np.searchsorted(sorted_keys, keys[order])
    return positions


def joined(batches: Iterable[Columns]) -> Columns:
    """Concatenate the rows of batches that have the same columns."""
    return tuple(np.concatenate(columns) for columns in zip(*batches))


def coalesce_batches(batches: Iterable[Columns], min_entries: int) -> Iterator[Columns]:
    """Merge consecutive batches until they reach ``min_entries``. The last may be smaller."""
    pending, num_entries = [], 0
    for batch in batches:
        pending.append(batch)
        num_entries += len(batch[0])
        if num_entries >= min_entries:
            merged = joined(pending)
            pending = []
            num_entries = 0
            yield merged
    if num_entries:
        yield joined(pending)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a pseudorandom permutation of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def flatten(lists: pa.Array) -> Columns:
    """Return the values and offsets of an Arrow list array, treating nulls as empty lists."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)


def list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def text_bytes(texts: pa.Array) -> Columns:
    """Return the bytes and offsets of an Arrow string array, treating nulls as empty strings."""
    _, offsets, data = (
        filled := texts.cast(pa.large_binary()).fill_null(b"")
    ).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(filled) + 1, 8 * filled.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def byte_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from possibly overlapping slices of ``data``."""
    return binary_array(
        data[concat_ranges(starts, ends - starts)], lengths_to_offsets(ends - starts)
    )
