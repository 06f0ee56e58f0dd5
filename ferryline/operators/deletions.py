"""Detect blobs deleted at the source and use tombstones to remove them from targets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from ferryline.frames import checkpoint_with_metrics
from ferryline.schemas import BLOB_KEY, BLOB_KEY_ID_FIRST


def is_tombstoned() -> Column:
    """Check that a tombstone exists and ``modified_on`` is null or no later than ``deleted_on``."""
    return expr(
        "deleted_on IS NOT NULL AND (modified_on IS NULL OR modified_on <= deleted_on)"
    )


def filter_delete_enabled(tombstones: DataFrame, config: DataFrame) -> DataFrame:
    """Filter tombstones to tables with ``include_deletes`` enabled."""
    enabled_tables = config.filter("include_deletes").select("table_name")
    return tombstones.join(enabled_tables, "table_name", "left_semi")


def get_latest_tombstones(tombstones: DataFrame) -> DataFrame:
    """Return the latest deletion time and the tombstone count for each table and blob."""
    return tombstones.groupBy("table_name", col("blob_id").alias("stream_id")).agg(
        expr("max(deleted_on) AS deleted_on"), expr("count(*) AS tombstones")
    )


def find_tombstoned_keys(target: DataFrame, tombstones: DataFrame) -> DataFrame:
    """Return the keys of target rows that the tombstones mark for deletion."""
    latest_tombstones = get_latest_tombstones(tombstones)
    target_versions = target.select(*BLOB_KEY, "modified_on")
    return (
        target_versions.join(latest_tombstones, BLOB_KEY_ID_FIRST)
        .filter(is_tombstoned())
        .select(BLOB_KEY_ID_FIRST)
    )


def detect_source_deletes(
    target: DataFrame, blobs: DataFrame, config: DataFrame, tombstones: DataFrame
) -> DataFrame:
    """Find rows in active target tables that are missing from the source and not yet tombstoned.

    An empty source table is treated as a misconfiguration rather than a mass deletion.
    """
    active_tables = config.filter("is_active").select("table_name", "source_table")
    active_tables = active_tables.join(
        blobs.select("source_table").distinct(), "source_table", "left_semi"
    )
    return (
        target.select(*BLOB_KEY, "modified_on", "name")
        .join(checkpoint_with_metrics(active_tables).side, "table_name")
        .join(blobs, ["stream_id", "source_table"], "left_anti")
        .join(get_latest_tombstones(tombstones), BLOB_KEY_ID_FIRST, "left")
        .filter(~is_tombstoned())
        .selectExpr("table_name", "stream_id AS blob_id", "name")
    )
