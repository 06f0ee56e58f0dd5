"""Select or drop any number of rows from a blob table without shuffling the blob contents.

Jobs operate on keys and track each row's *address*: its file and its row index within that file.
Addresses small enough to broadcast are joined to only the files they reference. Larger sets are
repartitioned to match the table's buckets if it is bucketed by id, which takes a single job
regardless of size. Otherwise they are split into broadcastable *address ranges*, each written by
a separate job. Only keys are ever transferred between executors.

Addresses with few additional columns can first be *compressed* to one bit each in a *bitmask*
covering a block of rows. A table has a fixed number of blocks, which bounds the number of address
ranges regardless of the number of keys.
"""

import math
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    broadcast,
    col,
    count,
    expr,
    lit,
    replace,
    struct,
    xxhash64,
)

from ferryline.frames import (
    MAX_BROADCAST_BYTES,
    Measured,
    get_broadcast_threshold,
    checkpoint,
    checkpoint_with_metrics,
)
from ferryline.operators.filters import union_all
from ferryline.operators.ordering import with_row_numbers
from ferryline.session import make_work_path, map_concurrently
from ferryline.sources import files

ADDRESS = "address"
# Metadata keys on an id column: the bucket count of the file layout (each file holds ids from a
# single bucket) and the bucket count Spark uses for bucketed joins.
FILE_BUCKETS = "file_buckets"
JOIN_BUCKETS = "join_buckets"

# By default, Parquet checks its buffer size only every 100 to 10,000 rows, so large blobs can
# exhaust a task's memory between checks.
BLOB_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "8",
}

# Minimum target size of an address range, even if the broadcast threshold is lower.
MIN_PORTION_BYTES = 1 << 20
# Per-task targets for coalescing selective reads, to avoid writing many small files.
ROWS_PER_TASK = 1000
SCANNED_BYTES_PER_TASK = 1 << 30

AddressRanges = Sequence[DataFrame]

# Each bitmask is a single long, keyed by the address of the first row in its block.
_MASK, _ROWS_PER_MASK = "row_mask", 64
_STRETCH = f"({ADDRESS}.row & -{_ROWS_PER_MASK})"
_BIT = f"int({ADDRESS}.row % {_ROWS_PER_MASK})"


def get_column_metadata(rows: DataFrame, key: str) -> Any:
    """Return the metadata value for ``key`` from the first column that has it, or None."""
    return next(
        (field.metadata[key] for field in rows.schema if key in field.metadata), None
    )


def file_number(path: Column) -> Column:
    """Hash a path to the file id used in addresses, normalizing an empty URI authority."""
    return xxhash64(replace(path, lit(":///"), lit(":/")))


def in_files(file_ids: Iterable[int]) -> Column:
    """Build a predicate matching rows in the given files, letting Spark skip all other files."""
    id_list = ", ".join(f"{file_id}L" for file_id in file_ids) or "NULL"
    return expr(f"{ADDRESS}.file IN ({id_list})")


def addressed(rows: DataFrame) -> DataFrame:
    """Add the ``address`` column if missing, first writing rows to Parquet if not file-backed."""
    if ADDRESS in rows.columns:
        return rows
    try:
        file_metadata = rows.metadataColumn("_metadata")
    except AnalysisException:
        spark = rows.sparkSession
        staging_dir = make_work_path(spark, "rows")
        rows.write.options(**BLOB_WRITE_OPTIONS).parquet(staging_dir)
        return addressed(
            spark.read.schema(rows.schema).parquet(files.literal(staging_dir))
        )
    address = struct(
        file_number(file_metadata["file_path"]).alias("file"),
        file_metadata["row_index"].alias("row"),
        file_metadata["file_size"].alias("file_size"),
    )
    return rows.withColumn(ADDRESS, address)


def compress_addresses(table: DataFrame, chosen: Measured) -> Measured:
    """Compress distinct addresses into bitmasks for ``fetch`` or ``without``.

    Input small enough to broadcast is returned unchanged. Otherwise, non-address columns shared
    with the table are dropped. Each block gets one bitmask per combination of remaining values,
    so compression works best with low-cardinality labels, such as merge actions.
    """
    if chosen.fits_broadcast:
        return chosen
    label_columns = [
        column for column in chosen.frame.columns if column not in table.columns
    ]
    block_address = col(ADDRESS).withField("row", expr(_STRETCH)).alias(ADDRESS)
    mask = expr(f"bit_or(shiftleft(1L, {_BIT})) AS {_MASK}")
    return checkpoint_with_metrics(
        chosen.frame.groupBy(block_address, *label_columns).agg(mask)
    )


def fetch(table: DataFrame, chosen: Measured) -> AddressRanges:
    """Return the table rows at the ``chosen`` addresses, with any extra columns from ``chosen``.

    ``table`` must have an ``address`` column. A bucketed join also requires ``stream_id`` in
    ``chosen``. When no bucketed join is used, files with no selected rows are skipped.
    """
    shared_columns = [
        column for column in chosen.frame.columns if column in table.columns
    ]
    num_buckets = get_column_metadata(table, JOIN_BUCKETS)
    if num_buckets and "stream_id" in shared_columns and not chosen.fits_broadcast:
        return [_join_by_bucket(table, chosen, shared_columns, num_buckets)]

    def fetch_range(range_df: DataFrame) -> DataFrame:
        count_expr = (
            F.sum(bit_count(_MASK)) if _MASK in range_df.columns else count("*")
        )
        file_stats = (
            range_df.groupBy(f"{ADDRESS}.file", f"{ADDRESS}.file_size")
            .agg(count_expr)
            .collect()
        )
        num_tasks = max(
            sum(file_size for _, file_size, _ in file_stats) / SCANNED_BYTES_PER_TASK,
            sum(row_count for _, _, row_count in file_stats) / ROWS_PER_TASK,
        )
        matched_df = _join_address_range(
            table.filter(in_files(file_id for file_id, _, _ in file_stats)),
            range_df,
            shared_columns,
        )
        return matched_df.coalesce(max(math.ceil(num_tasks), 1))

    return map_concurrently(
        table.sparkSession, fetch_range, _split_address_ranges(chosen)
    )


def without(table: DataFrame, dropped: Measured) -> AddressRanges:
    """Return the table rows whose ``address`` is not in ``dropped``."""
    ranges = _split_address_ranges(dropped)
    starts = map_concurrently(
        table.sparkSession, lambda df: df.agg(F.min(ADDRESS)).first()[0], ranges[1:]
    )
    return [
        _join_address_range(
            table.filter(_in_address_range(start, end)),
            range_df,
            [ADDRESS],
            "left_anti",
        )
        for range_df, start, end in zip(ranges, [None, *starts], [*starts, None])
    ]


def union_address_ranges(ranges: AddressRanges) -> DataFrame:
    """Union address ranges that have no blob contents, keeping at most one broadcast in the plan."""
    return union_all([*map(checkpoint, ranges[1:]), ranges[0]])


def _join_address_range(
    table: DataFrame, range_df: DataFrame, join_keys: list[str], how: str = "inner"
) -> DataFrame:
    """Join the table to an address range on ``join_keys``, or by bitmask if it is compressed."""
    if _MASK not in range_df.columns:
        return table.join(range_df, join_keys, how)
    in_block = f"{ADDRESS}.file = _at.file AND {_STRETCH} = _at.row"
    join_condition = expr(f"{in_block} AND getbit({_MASK}, {_BIT}) = 1")
    return table.join(
        range_df.withColumnRenamed(ADDRESS, "_at"), join_condition, how
    ).drop("_at", _MASK)


def _join_by_bucket(
    table: DataFrame, chosen: Measured, shared: Sequence[str], buckets: int
) -> DataFrame:
    """Join by bucket, using shuffle hash if a bucket's keys fit in memory and sort-merge if not."""
    duplicate_columns = set(shared) - {"stream_id", ADDRESS}
    keys_df = chosen.frame.drop(*duplicate_columns).withColumnsRenamed(
        {"stream_id": "_id", ADDRESS: "_at"}
    )
    strategy = (
        "shuffle_hash"
        if chosen.size_bytes / buckets <= MAX_BROADCAST_BYTES
        else "merge"
    )
    # An equality on the address would become a second join key and make Spark shuffle the table.
    join_condition = expr(f"stream_id = _id AND {ADDRESS} >= _at AND {ADDRESS} <= _at")
    return table.join(
        keys_df.repartition(buckets, "_id").hint(strategy), join_condition
    ).drop("_id", "_at")


def _split_address_ranges(chosen: Measured) -> AddressRanges:
    """Split addresses into consecutive ranges, with broadcast hints unless broadcasting is off."""
    spark = chosen.frame.sparkSession
    threshold = get_broadcast_threshold(spark)
    rows_per_range = max(
        chosen.rows * max(threshold, MIN_PORTION_BYTES) // max(chosen.size_bytes, 1), 1
    )
    ranges = [chosen.frame]
    if (
        chosen.rows > rows_per_range
        and (row_count := chosen.frame.count()) > rows_per_range
    ):
        staging_dir = make_work_path(spark, "portions")
        numbered_df = with_row_numbers(chosen.frame, [], [ADDRESS], "portion")
        numbered_df = numbered_df.withColumn(
            "portion", expr(f"(portion - 1) DIV {rows_per_range}")
        )
        numbered_df.write.partitionBy("portion").parquet(staging_dir)
        reader = spark.read.schema(chosen.frame.schema)
        paths = (
            f"{staging_dir}/portion={index}"
            for index in range(math.ceil(row_count / rows_per_range))
        )
        ranges = [reader.parquet(files.literal(path)) for path in paths]
    return ranges if threshold < 0 else [broadcast(range_df) for range_df in ranges]


def _in_address_range(start: Row | None, end: Row | None) -> Column:
    """Build a predicate for addresses in [start, end). File-only conditions enable file pruning."""
    file_col = f"{ADDRESS}.file"
    row_col = f"{ADDRESS}.row"
    conditions = ["true"]
    if start:
        conditions += [
            f"{file_col} >= {start.file}L",
            f"({file_col} > {start.file}L OR {row_col} >= {start.row})",
        ]
    if end:
        conditions += [
            f"{file_col} <= {end.file}L",
            f"({file_col} < {end.file}L OR {row_col} < {end.row})",
        ]
    return expr(" AND ".join(conditions))
