"""Helpers to run NumPy code on size-bounded batches in Spark tasks and materialize the results."""

import ctypes
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import Any, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, min_by, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ferryline.frames import checkpoint
from ferryline.llm.arrays import lengths_to_offsets, run_starts
from ferryline.session import distribute_package

# Processing a batch takes roughly 20 to 100 times its size in memory.
BATCH_BYTES = 1 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

Batches = Iterator[pa.RecordBatch]
OutputColumns = Sequence[np.ndarray | pa.Array | list]
Tool = TypeVar("Tool")

# Per-process cache for ``get_or_build_cached``, and the keys accessed by the current task.
_worker_cache: dict[tuple[Callable, bytes], Any] = {}
_accessed_cache_keys: set[tuple[Callable, bytes]] = set()


def map_batches(
    df: DataFrame,
    func: Callable[[Batches], Iterable[OutputColumns]],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition's batches. It must yield columns matching ``schema``."""
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(_split_batches(batches, batch_bytes)):
            yield _to_record_batch(columns, arrow_schema)
        _release_task_memory()

    return df.mapInArrow(process_partition, schema)


def with_computed_columns(
    df: DataFrame,
    inputs: Sequence[Column | str],
    func: Callable[..., OutputColumns],
    schema: str,
    batch_bytes: int = BATCH_BYTES,
) -> DataFrame:
    """Add the columns in ``schema``, replacing any existing columns of the same name.

    ``func`` takes a batch of each input as an Arrow array, and returns one row per input row.
    """
    _prepare_session(df.sparkSession)
    arrow_schema = to_arrow_schema(result_type := StructType.fromDDL(schema))

    def process_partition(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in _split_batches(
            map(pa.RecordBatch.from_struct_array, arrays), batch_bytes
        ):
            yield _to_record_batch(func(*batch.columns), arrow_schema).to_struct_array()
        _release_task_memory()

    # Spark would evaluate a deterministic UDF a second time for a filter on its result.
    compute_udf = arrow_udf(process_partition, result_type).asNondeterministic()
    temp_col = unused_column_name(df)
    computed = df.withColumn(temp_col, compute_udf(struct(*inputs)))
    return computed.withColumns(
        {field: col(temp_col)[field] for field in arrow_schema.names}
    ).drop(temp_col)


def get_or_build_cached(build: Callable[[bytes], Tool], source: bytes) -> Tool:
    """Return ``build(source)``, cached on the worker until a task finishes without accessing it."""
    _accessed_cache_keys.add(key := (build, source))
    if key not in _worker_cache:
        _worker_cache[key] = build(source)
    return _worker_cache[key]


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared directory and clean up its upstream shuffle files."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_KEY)
    conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        # A DataFrame captures this setting at creation, so create a new one.
        return checkpoint(df.select("*"))
    finally:
        conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)


def deduplicate_by_id(
    df: DataFrame, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Cast ids to long, drop null ids, and keep the first row per id according to ``order_by``.

    Ids are expected to be unique, and verifying that shuffles only the id column.
    """
    valid_df = df.withColumn(id_column, col(id_column).cast("long")).dropna(
        subset=id_column
    )
    if valid_df.groupBy(id_column).count().where("count > 1").isEmpty():
        return valid_df
    temp_col = unused_column_name(df)
    first_row = min_by(struct("*"), struct(*order_by)).alias(temp_col)
    return valid_df.groupBy(id_column).agg(first_row).select(f"{temp_col}.*")


def deduplicate_texts_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null ``doc_id``, keeping the ``text`` that sorts first."""
    return deduplicate_by_id(docs.select("doc_id", "text"), "doc_id", ["text"])


def unused_column_name(df: DataFrame) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    return "_" * max(map(len, df.columns)) + "work"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to the executors and cap the Arrow batch size unless it is already set.

    Several copies of each batch are held off-heap, and the default limit is 64 MB per batch.
    """
    distribute_package(spark)
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, 8 * BATCH_BYTES)


def _release_task_memory() -> None:
    """Evict unused cache entries and return freed memory to the OS.

    Workers are reused across tasks, so retained memory would add to every later job's footprint.
    """
    for key in _worker_cache.keys() - _accessed_cache_keys:
        del _worker_cache[key]
    _accessed_cache_keys.clear()
    pa.default_memory_pool().release_unused()
    # glibc retains memory freed by NumPy and the tokenizers until it is explicitly trimmed.
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def _split_batches(batches: Batches, batch_bytes: int) -> Batches:
    """Split batches into slices of about ``batch_bytes`` bytes. Oversized rows are never split."""
    for batch in batches:
        row_sizes = sum(_row_bytes(column) for column in batch.columns)
        bounds = [
            *np.flatnonzero(
                run_starts(lengths_to_offsets(row_sizes)[:-1] // batch_bytes)
            ),
            len(batch),
        ]
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def _row_bytes(column: pa.Array) -> np.ndarray:
    if column.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return 8 + pc.binary_length(column).fill_null(0).to_numpy().astype(np.int64)
    if pa.types.is_list(column.type):
        return 8 + 8 * column.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    return np.full(len(column), 8)


def _to_record_batch(columns: OutputColumns, arrow_schema: pa.Schema) -> pa.RecordBatch:
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, arrow_schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)
