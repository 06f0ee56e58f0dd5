"""Queries that run each streaming job over all available data and read back its sink table."""

from pyspark.sql import DataFrame, SparkSession

from ferryline.functions.content import content_md5
from ferryline.plans.delta import INPUT_TABLES
from ferryline.queries import sql_parts as sql
from ferryline.queries.scenario import request, create_sandbox
from ferryline.schemas import BLOB_KEY, VERSION_KEY
from ferryline.sources.tables import stream_table
from ferryline.streaming.consumer import (
    follow_deltas,
    follow_tombstones,
    follow_versions,
)
from ferryline.streaming.extract import follow_changes
from ferryline.streaming.monitoring import follow_errors, follow_progress


def stream_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract from a stream of metadata changes and return the rows appended to the target."""
    warehouse = create_sandbox(spark, data_dir, INPUT_TABLES)
    initial_snapshot = warehouse.snapshot()
    changes = stream_table(spark, data_dir, "blob_metadata")
    follow_changes(warehouse, changes, request()).awaitTermination()
    appended = warehouse.snapshot().newer_than(initial_snapshot).read("target_blobs")
    return appended.select(*BLOB_KEY, "path_locator", content_md5())


_OPEN_WINDOWS_SQL = (
    f"(SELECT * REPLACE (TIMESTAMP 'infinity' AS window_end) FROM {sql.windows()})"
)
STREAM_EXTRACT_SQL = f"""
SELECT table_name, stream_id, path_locator, {sql.MD5} FROM {sql.moved(_OPEN_WINDOWS_SQL)}
"""


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a stream of deltas and return each version with the first run to deliver it."""
    warehouse = create_sandbox(spark, data_dir, [])
    follow_versions(
        warehouse, stream_table(spark, data_dir, "staged_blobs")
    ).awaitTermination()
    return warehouse.read("blob_versions").select(*VERSION_KEY, "run_id")


STREAM_DEDUPE_SQL = """
SELECT table_name, stream_id, modified_on, first(run_id ORDER BY received_at, run_id) AS run_id
FROM staged_blobs GROUP BY ALL
"""


def stream_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of deltas into a consumer's tables and return the resulting rows."""
    warehouse = create_sandbox(spark, data_dir, ["target_blobs"])
    existing = warehouse.read("target_blobs").selectExpr(
        *BLOB_KEY, "run_id AS held_run_id"
    )
    follow_deltas(
        warehouse, stream_table(spark, data_dir, "staged_blobs")
    ).awaitTermination()
    merged = warehouse.read("target_blobs").select(
        *VERSION_KEY, "run_id", "name", content_md5()
    )
    return merged.join(existing, BLOB_KEY, "left").selectExpr(
        *BLOB_KEY,
        "nullif(run_id, held_run_id) AS run_id",
        "modified_on",
        "name",
        "content_md5",
    )


STREAM_LATEST_SQL = f"""
SELECT table_name, stream_id, run_id, modified_on, name, {sql.MD5} FROM {sql.LATEST_VERSIONS}
"""


def stream_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply a stream of tombstones and return each blob's latest tombstone and its outcome."""
    warehouse = create_sandbox(spark, data_dir, ["target_blobs", "table_config"])
    follow_tombstones(
        warehouse, stream_table(spark, data_dir, "deletion_log")
    ).awaitTermination()
    return warehouse.read("deletion_ledger")


STREAM_DELETIONS_SQL = """
SELECT d.*, CASE WHEN t.tenant IS NULL THEN 'unknown'
                 WHEN t.modified_on > d.deleted_on THEN 'outdated' ELSE 'deleted' END AS effect
FROM (SELECT table_name, blob_id, max(deleted_on) AS deleted_on, count(*) AS tombstones
      FROM deletion_log JOIN table_config USING (table_name) WHERE include_deletes GROUP BY ALL) d
LEFT JOIN target_blobs t ON t.table_name = d.table_name AND t.stream_id = d.blob_id
"""


def stream_error_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify a stream of errors and return the counts per day and table."""
    warehouse = create_sandbox(spark, data_dir, ["error_rules"])
    follow_errors(
        warehouse, stream_table(spark, data_dir, "run_errors")
    ).awaitTermination()
    return warehouse.read("daily_errors")


STREAM_ERROR_ALERTS_SQL = f"""
SELECT occurred_at::DATE AS error_day, table_name, count(*) AS error_count,
       count(*) FILTER (is_fatal) AS fatal_errors,
       min(occurred_at) FILTER (is_fatal) AS first_fatal_at
FROM {sql.CLASSIFIED_ERRORS} GROUP BY ALL
"""


def stream_run_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the progress log and return the status and copied row count per run and table."""
    warehouse = create_sandbox(spark, data_dir, [])
    follow_progress(
        warehouse, stream_table(spark, data_dir, "run_steps")
    ).awaitTermination()
    return warehouse.read("table_progress")


STREAM_RUN_PROGRESS_SQL = """
SELECT run_id, table_name,
       CASE WHEN 'Failed' IN list(status) THEN 'Failed'
            WHEN 'FailedNonFatal' IN list(status) THEN 'FailedNonFatal'
            WHEN list_has_all(list(step_number) FILTER (status = 'Completed'), [1, 2, 3])
            THEN 'Completed' ELSE 'InProgress' END AS table_state,
       coalesce(sum(rows_processed) FILTER (status = 'InProgress'), 0)::BIGINT AS rows_moved,
       count(*) FILTER (status = 'Error') AS skipped_batches, max(batch_completed_at) AS last_seen
FROM run_steps GROUP BY run_id, table_name
"""
