"""Consumer-side merge, deletion and validation queries."""

from collections.abc import Callable
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ferryline.functions.content import content_md5
from ferryline.operators import versions
from ferryline.operators.batches import assign_batches
from ferryline.operators.merges import upsert
from ferryline.plans import consumer
from ferryline.queries import sql_parts as sql
from ferryline.queries.scenario import NOW, create_sandbox
from ferryline.schemas import (
    BLOB_KEY,
    BLOB_KEY_ID_FIRST,
    VERSION_KEY_ID_FIRST,
    RUN_TABLE_KEY,
    STAGED_BLOB_KEY,
    VERSION_KEY,
)
from ferryline.sources.tables import read_table, read_tables

MERGE_TABLES = ("target_blobs", "staged_blobs")

_PARTITION_BY_BLOB_SQL = "PARTITION BY table_name, stream_id"
_TOMBSTONE_MATCH_SQL = """d.table_name = t.table_name AND d.blob_id = t.stream_id
    AND d.deleted_on >= coalesce(t.modified_on, '-infinity')"""


def _run_merge(
    spark: SparkSession, data_dir: str, merge_fn: Callable[..., DataFrame]
) -> DataFrame:
    """Run a merge and return the target table with each row's ``action``.

    ``run_id`` and ``updated_at`` are null unless this merge set them.
    """
    warehouse = create_sandbox(spark, data_dir, MERGE_TABLES)
    actions = merge_fn(warehouse, warehouse.read("staged_blobs"), NOW)
    merged_df = (
        warehouse.read("target_blobs").select("*", content_md5()).drop("file_stream")
    )
    return merged_df.join(actions, BLOB_KEY_ID_FIRST, "left").withColumns(
        {
            "action": expr("coalesce(action, 'keep')"),
            "run_id": expr("if(action <> 'skip', run_id, NULL)"),
            "updated_at": expr("if(action = 'update', updated_at, NULL)"),
        }
    )


def merge_latest_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all staged deltas, keeping the latest versions, and return target rows and actions."""
    return _run_merge(spark, data_dir, consumer.merge_newer).select(
        *BLOB_KEY,
        "action",
        "run_id",
        "modified_on",
        "name",
        "path_locator",
        "content_md5",
    )


MERGE_LATEST_WINS_SQL = f"""
SELECT table_name, stream_id,
       CASE WHEN NOT was_held THEN 'insert' WHEN run_id IS NOT NULL THEN 'update'
            WHEN was_staged THEN 'skip' ELSE 'keep' END AS action,
       run_id, modified_on, name, path_locator, {sql.MD5}
FROM {sql.LATEST_VERSIONS}
"""


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each blob's last received row, ignoring version; return target rows and actions."""
    return _run_merge(spark, data_dir, consumer.merge_overwriting).select(
        *BLOB_KEY,
        "action",
        "name",
        "modified_on",
        "creation_time",
        "updated_at",
        "content_md5",
    )


MERGE_UPSERT_SQL = f"""
WITH incoming AS (
    FROM staged_blobs
    QUALIFY row_number() OVER ({_PARTITION_BY_BLOB_SQL} ORDER BY received_at DESC, run_id DESC) = 1)
SELECT table_name, stream_id, if(t.tenant IS NULL, 'insert', 'update') AS action,
       i.name, i.modified_on, coalesce(t.creation_time, i.creation_time) AS creation_time,
       if(action = 'update', TIMESTAMP '{NOW}', NULL) AS updated_at,
       md5(i.file_stream) AS content_md5
FROM incoming i LEFT JOIN target_blobs t USING (table_name, stream_id)
UNION ALL
SELECT table_name, stream_id, 'keep', name, modified_on, creation_time, NULL, md5(file_stream)
FROM target_blobs ANTI JOIN incoming USING (table_name, stream_id)
"""


def merge_insert_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an insert-only merge and return the target table with new rows flagged."""
    was_inserted = expr("action = 'insert' AS was_inserted")
    return _run_merge(spark, data_dir, consumer.merge_missing).select(
        *BLOB_KEY, was_inserted, "run_id", "modified_on", "name", "content_md5"
    )


MERGE_INSERT_MISSING_SQL = f"""
SELECT table_name, stream_id, run_id IS NOT NULL AS was_inserted, run_id, modified_on, name,
       {sql.MD5}
FROM (FROM target_blobs UNION ALL BY NAME FROM staged_blobs)
QUALIFY row_number() OVER ({_PARTITION_BY_BLOB_SQL} ORDER BY received_at NULLS FIRST, run_id) = 1
"""


def merge_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert staged versions into the target's versions, with a null-safe ``modified_on`` match."""
    target_df, staged_df = read_tables(spark, data_dir, *MERGE_TABLES)
    deduplicated_df = versions.deduplicate_by_arrival(
        staged_df.select(*versions.VERSION_ARRIVAL_KEY, "name"), VERSION_KEY_ID_FIRST
    )
    return upsert(
        target_df.select(*VERSION_KEY, "name", "run_id"),
        deduplicated_df,
        VERSION_KEY_ID_FIRST,
    )


MERGE_NULL_SAFE_SQL = f"""
SELECT table_name, stream_id, modified_on, name, run_id,
       CASE WHEN run_id IS NULL THEN 'keep'
            WHEN bool_or(run_id IS NULL) OVER ({_PARTITION_BY_BLOB_SQL}, modified_on) THEN 'update'
            ELSE 'insert' END AS action
FROM (FROM target_blobs UNION ALL BY NAME FROM staged_blobs)
QUALIFY row_number() OVER ({_PARTITION_BY_BLOB_SQL}, modified_on ORDER BY received_at NULLS LAST, run_id) = 1
"""


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each delivery's insert, update and skip counts for a sequential merge."""
    warehouse = create_sandbox(spark, data_dir, MERGE_TABLES)
    consumer.write_delivery_audit(warehouse)
    return warehouse.read("delivery_audit")


MERGE_AUDIT_SQL = f"""
WITH history AS (
    SELECT *, coalesce(modified_on, '-infinity') AS version,
           max(version) OVER ({_PARTITION_BY_BLOB_SQL} ORDER BY received_at NULLS FIRST, run_id
                              ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS best
    FROM (FROM target_blobs UNION ALL BY NAME FROM {sql.STAGED}))
SELECT run_id, table_name, count(*) AS staged_rows, count(*) FILTER (best IS NULL) AS inserted,
       count(*) FILTER (version > best) AS updated, count(*) FILTER (version <= best) AS skipped
FROM history WHERE run_id IS NOT NULL GROUP BY ALL
"""


def merge_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each target table's rows and a sample of its content against staging."""
    return versions.reconcile(*read_tables(spark, data_dir, *MERGE_TABLES))


def _build_reconcile_sql(target_sql: str) -> str:
    return f"""
WITH compared AS (
    SELECT table_name, e.run_id IS NOT NULL AS expected, t.tenant IS NOT NULL AS held,
           held AND e.modified_on > coalesce(t.modified_on, '-infinity') AS behind,
           expected AND held AND e.modified_on IS NOT DISTINCT FROM t.modified_on
               AND md5(stream_id)[1] IN ('0', '1') AS checked,
           e.file_stream IS DISTINCT FROM t.file_stream OR e.name IS DISTINCT FROM t.name AS differs
    FROM (FROM staged_blobs
          QUALIFY row_number() OVER ({_PARTITION_BY_BLOB_SQL} ORDER BY {sql.NEWEST_FIRST}) = 1) e
    FULL JOIN {target_sql} t USING (table_name, stream_id))
SELECT table_name, count(*) FILTER (expected) AS expected_rows,
       count(*) FILTER (held) AS target_rows, count(*) FILTER (NOT held) AS missing,
       count(*) FILTER (behind) AS stale, count(*) FILTER (checked) AS sampled,
       count(*) FILTER (checked AND differs) AS mismatched,
       missing + stale + mismatched = 0 AS passed
FROM compared GROUP BY table_name
"""


MERGE_RECONCILE_SQL = _build_reconcile_sql("target_blobs")


def merge_then_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge, then reconcile. Only content mismatches between equal versions remain."""
    warehouse = create_sandbox(spark, data_dir, MERGE_TABLES)
    consumer.merge_newer(warehouse, warehouse.read("staged_blobs"), NOW)
    return versions.reconcile(*map(warehouse.read, MERGE_TABLES))


MERGE_THEN_RECONCILE_SQL = _build_reconcile_sql(sql.LATEST_VERSIONS)


def staging_retention(
    spark: SparkSession, data_dir: str, retention_days: int = 7
) -> DataFrame:
    """Purge merged deliveries older than ``retention_days`` from staging.

    Returns every delivery and whether it was dropped.
    """
    warehouse = create_sandbox(spark, data_dir, MERGE_TABLES)
    return consumer.clear_staging(warehouse, NOW - timedelta(days=retention_days))


STAGING_RETENTION_SQL = f"""
SELECT run_id, table_name, max(s.received_at) AS received_at, count(*) AS staged_rows,
       count(*) FILTER (t.tenant IS NULL OR s.modified_on > coalesce(t.modified_on, '-infinity'))
           AS unmerged_rows,
       unmerged_rows = 0 AND max(s.received_at) < TIMESTAMP '{NOW}' - INTERVAL 7 DAY AS dropped
FROM {sql.STAGED} s LEFT JOIN target_blobs t USING (table_name, stream_id)
GROUP BY run_id, table_name
"""


def latest_per_blob(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping deltas, keeping the latest version of each blob."""
    staged_df = read_table(spark, data_dir, "staged_blobs")
    latest_df = versions.deduplicate_deltas(
        staged_df.select(*versions.VERSION_ARRIVAL_KEY, "name", content_md5())
    )
    return latest_df.select(
        *BLOB_KEY, "run_id", "modified_on", "name", "content_md5", "deliveries"
    )


LATEST_PER_BLOB_SQL = f"""
SELECT table_name, stream_id, run_id, modified_on, name, {sql.MD5},
       count(DISTINCT run_id) OVER ({_PARTITION_BY_BLOB_SQL}) AS deliveries
FROM staged_blobs QUALIFY row_number() OVER ({_PARTITION_BY_BLOB_SQL} ORDER BY {sql.NEWEST_FIRST}) = 1
"""


def blob_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged blob version with its first run, delivery count and superseded time."""
    return versions.version_history(read_table(spark, data_dir, "staged_blobs"))


BLOB_VERSION_HISTORY_SQL = f"""
SELECT table_name, stream_id, row_number() OVER by_age::INT AS version_number, modified_on,
       lead(modified_on) OVER by_age AS superseded_on,
       first(run_id ORDER BY received_at, run_id) AS first_run_id,
       count(DISTINCT run_id) AS deliveries, count(DISTINCT [file_stream]) > 1 AS contents_differ
FROM staged_blobs GROUP BY table_name, stream_id, modified_on
WINDOW by_age AS ({_PARTITION_BY_BLOB_SQL} ORDER BY modified_on NULLS FIRST)
"""


def merge_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the blobs that would share a name within a folder after the merge."""
    target_df, staged_df = read_tables(spark, data_dir, *MERGE_TABLES)
    return versions.find_name_conflicts(
        versions.get_names_after_merge(target_df, staged_df)
    )


MERGE_NAME_CONFLICTS_SQL = f"""
SELECT table_name, stream_id, parent_path_locator, name,
       count(*) OVER (PARTITION BY table_name, parent_path_locator, lower(name)) AS group_size
FROM {sql.LATEST_VERSIONS} WHERE name IS NOT NULL QUALIFY group_size > 1
"""


def batch_assign(
    spark: SparkSession, data_dir: str, batch_size: int | None = 10
) -> DataFrame:
    """Assign staged blobs to numbered batches within each run, table and step."""
    staged_keys = (
        read_table(spark, data_dir, "staged_blobs")
        .select(*STAGED_BLOB_KEY, "step")
        .distinct()
    )
    return assign_batches(staged_keys, [*RUN_TABLE_KEY, "step"], batch_size)


BATCH_ASSIGN_SQL = f"""
SELECT run_id, table_name, stream_id, step,
       (ahead // 10 + 1)::INT AS batch_number, (ahead % 10 + 1)::INT AS batch_position
FROM (SELECT *, rank() OVER (PARTITION BY run_id, table_name, step ORDER BY stream_id) - 1 AS ahead
      FROM {sql.STAGED})
"""


def apply_deletions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply tombstones to tables with deletes enabled and return the remaining rows."""
    warehouse = create_sandbox(
        spark, data_dir, ["target_blobs", "deletion_log", "table_config"]
    )
    consumer.apply_tombstones(warehouse)
    return warehouse.read("target_blobs").select(
        *VERSION_KEY, "path_locator", content_md5()
    )


APPLY_DELETIONS_SQL = f"""
SELECT table_name, stream_id, modified_on, path_locator, {sql.MD5} FROM target_blobs t
WHERE NOT EXISTS (
    FROM deletion_log d JOIN table_config USING (table_name)
    WHERE include_deletes AND {_TOMBSTONE_MATCH_SQL})
"""


def deletion_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log and return new tombstones for target blobs that no longer exist in the source."""
    tables = ["target_blobs", "source_blobs", "table_config", "deletion_log"]
    return consumer.log_deletions(create_sandbox(spark, data_dir, tables), NOW)


DELETION_DETECT_SQL = f"""
SELECT table_name, stream_id AS blob_id, TIMESTAMP '{NOW}' AS deleted_on, name
FROM target_blobs t JOIN table_config c USING (table_name)
ANTI JOIN source_blobs USING (source_table, stream_id)
WHERE is_active AND source_table IN (SELECT source_table FROM source_blobs)
  AND NOT EXISTS (FROM deletion_log d WHERE {_TOMBSTONE_MATCH_SQL})
"""
