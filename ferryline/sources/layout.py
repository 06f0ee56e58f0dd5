"""Partition layout of warehouse tables, and partitioned writes that collect row metrics.

The target is partitioned by tenant, table and *id bucket*, so a blob's key determines its
partition. Buckets use the same hash as Spark's ``bucketBy``, so rows from a store bucketed by id
are already clustered and produce large files without a shuffle.
"""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import xor
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, pmod

from ferryline.errors import WriteValidationError
from ferryline.functions.paths import depth
from ferryline.functions.text import sanitize_folder_name
from ferryline.operators.contents import (
    BLOB_WRITE_OPTIONS,
    FILE_BUCKETS,
    get_column_metadata,
)
from ferryline.operators.filters import union_all
from ferryline.schemas import TENANT_TABLES
from ferryline.sources.tables import conform

BUCKET = "bucket"
# For each table, maps partition columns to the source columns they are derived from.
PARTITIONS = {
    "target_blobs": {
        "tenant_folder": "tenant",
        "table_folder": "table_name",
        BUCKET: "stream_id",
    },
    "staged_blobs": {"tenant_folder": "tenant"},
    "blob_versions": {"tenant_folder": "tenant"},
    "deletion_ledger": {BUCKET: "blob_id"},
}

# Each bucket is shared by all tables, so with dozens of tables a partition holds about 1 GB.
STORE_BYTES_PER_BUCKET = 32 << 30
# Rebalance by partition columns if a task would otherwise write more buckets than this.
MAX_BUCKETS_PER_TASK = 16

_DIGEST_COLUMNS = ("table_name", "stream_id", "step")


class Written(NamedTuple):
    """Write metrics: rows ``added``, their ``digest``, and existing rows retained (``spared``)."""

    added: int = 0
    digest: int = 0
    spared: int = 0

    @classmethod
    def total(cls, metrics: Iterable["Written"]) -> "Written":
        """Aggregate the metrics of multiple writes."""
        added_counts, digests, retained_counts = zip(cls(), *metrics)
        return cls(sum(added_counts), reduce(xor, digests), sum(retained_counts))

    @classmethod
    def expected(cls, rows: DataFrame) -> "Written":
        """Compute the expected metrics for appending rows with these keys and steps."""
        return cls(*rows.agg(*_build_write_metrics(rows, "true")).first())

    def require(self, due: "Written") -> None:
        """Raise unless the added row count and digest match the expected metrics in ``due``."""
        if (self.added, self.digest) != (due.added, due.digest):
            suffix = " others" * (self.added == due.added)
            raise WriteValidationError(
                f"{due.added} rows were due, but {self.added}{suffix} were written"
            )


def compute_bucket_count(
    size_bytes: int, bytes_per_bucket: int = STORE_BYTES_PER_BUCKET
) -> int:
    """Return the bucket count, rounded up to a power of two so smaller counts divide larger ones."""
    return 1 << max(math.ceil(size_bytes / bytes_per_bucket) - 1, 0).bit_length()


def derive_partition_values(
    name: str, buckets: int, columns: Sequence[str]
) -> dict[str, Column]:
    """Return expressions for the partition columns that can be derived from ``columns``."""
    return {
        partition: (
            pmod(F.hash(column), buckets)
            if partition == BUCKET
            else sanitize_folder_name(column)
        )
        for partition, column in PARTITIONS.get(name, {}).items()
        if column in columns
    }


def build_partition_filter(keys_df: DataFrame, name: str, buckets: int) -> Column:
    """Build a predicate that prunes a scan to the partitions the given keys map to."""
    partition_exprs = derive_partition_values(name, buckets, keys_df.columns)
    if not partition_exprs:
        return lit(True)
    # Safe to collect: one row per partition is less than Spark's own file listing holds.
    partitions = (
        keys_df.select(concat_ws("/", *partition_exprs.values())).distinct().collect()
    )
    in_list = ", ".join(f"'{partition}'" for (partition,) in partitions) or "NULL"
    return expr(f"concat_ws('/', {', '.join(partition_exprs)}) IN ({in_list})")


def mark_bucketed(rows: DataFrame, name: str, buckets: int) -> DataFrame:
    """Record a bucketed table's bucket count in column metadata so writes skip the shuffle."""
    id_column = PARTITIONS.get(name, {}).get(BUCKET)
    return rows.withMetadata(id_column, {FILE_BUCKETS: buckets}) if id_column else rows


def observe_write_metrics(
    rows: DataFrame, is_added: str = "true"
) -> tuple[DataFrame, Observation]:
    """Return the rows and an observation that holds the ``Written`` fields after the write."""
    observation = Observation()
    return rows.observe(observation, *_build_write_metrics(rows, is_added)), observation


def write_partitioned(
    name: str,
    folder: str,
    buckets: int,
    added_df: DataFrame | None,
    retained_df: DataFrame | None = None,
    order: Sequence[str] = (),
) -> Written:
    """Write a table's rows to a new folder. Blobs are sorted by ``order``, then by path depth."""
    dfs = [
        _repartition_for_write(df, name, buckets).withColumn("is_added", lit(is_added))
        for df, is_added in [(retained_df, False), (added_df, True)]
        if df is not None
    ]
    rows, observation = observe_write_metrics(union_all(dfs), "is_added")
    partition_columns = list(PARTITIONS.get(name, {}))
    if name in TENANT_TABLES:
        rows = rows.withColumn("depth", depth())
        rows = rows.sortWithinPartitions(
            *partition_columns, "table_name", *order, "depth"
        )
    options = BLOB_WRITE_OPTIONS if "file_stream" in rows.columns else {}
    rows.drop("is_added", "depth").write.partitionBy(partition_columns).options(
        **options
    ).parquet(folder)
    return Written(**observation.get)


def _repartition_for_write(rows: DataFrame, name: str, buckets: int) -> DataFrame:
    """Add partition columns, and rebalance if a task would write to too many buckets."""
    partition_exprs = derive_partition_values(name, buckets, rows.columns)
    output_df = conform(rows, name).withColumns(partition_exprs)
    buckets_per_task = buckets // math.gcd(
        buckets, get_column_metadata(rows, FILE_BUCKETS) or 1
    )
    if BUCKET in partition_exprs and buckets_per_task > MAX_BUCKETS_PER_TASK:
        return output_df.hint("rebalance", *partition_exprs)
    return output_df


def _build_write_metrics(rows: DataFrame, is_added: str) -> list[Column]:
    hash_args = (
        ", ".join(column for column in _DIGEST_COLUMNS if column in rows.columns) or "0"
    )
    return [
        expr(f"count(if({is_added}, 1, NULL)) AS added"),
        expr(
            f"coalesce(bit_xor(if({is_added}, xxhash64({hash_args}), 0)), 0) AS digest"
        ),
        expr(f"count(if({is_added}, NULL, 1)) AS spared"),
    ]
