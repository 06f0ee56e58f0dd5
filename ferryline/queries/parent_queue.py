"""Queries that populate, inspect and drain the queue of missing parent folders."""

from pyspark.sql import DataFrame, SparkSession

from ferryline.frames import checkpoint_with_metrics
from ferryline.functions.content import content_md5
from ferryline.operators.contents import ADDRESS, addressed, fetch, union_address_ranges
from ferryline.operators.joins import null_safe_semi_join
from ferryline.operators.parent_queue import (
    mark_processed,
    get_next_batches,
    queue_report,
    find_unqueued_parents,
)
from ferryline.plans.delta import INPUT_TABLES
from ferryline.plans.parents import drain_queue, enqueue_parents
from ferryline.queries import sql_parts as sql
from ferryline.queries.scenario import STOPPED_RUN_ID, request, create_sandbox
from ferryline.schemas import BLOB_KEY, FILE_ATTRIBUTES
from ferryline.sources.tables import read_table, read_tables


def extract_missing_parents(
    spark: SparkSession, data_dir: str, run_id: str = STOPPED_RUN_ID
) -> DataFrame:
    """Enqueue and return a run's missing parents, with business unit and eligible child count."""
    return enqueue_parents(
        create_sandbox(spark, data_dir, [*INPUT_TABLES, "parent_queue"]),
        run_id,
        request(),
    )


EXTRACT_MISSING_PARENTS_SQL = f"""
WITH eligible AS {sql.eligible(sql.windows())}
SELECT table_name, stream_id, min(business_unit) AS business_unit, count(*) AS eligible_children
FROM {sql.parents("eligible")}
ANTI JOIN (FROM eligible WHERE parent_path_locator IS NULL) USING (table_name, stream_id)
ANTI JOIN target_blobs USING (table_name, stream_id)
ANTI JOIN (FROM parent_queue WHERE run_id = '{STOPPED_RUN_ID}') USING (table_name, stream_id)
GROUP BY ALL
"""


def parent_queue_drain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the queue entries left by interrupted runs and return each folder's outcome."""
    tables = ["parent_queue", "table_config", "source_blobs", "target_blobs"]
    return drain_queue(create_sandbox(spark, data_dir, tables))


PARENT_QUEUE_DRAIN_SQL = """
SELECT q.table_name, q.stream_id,
       CASE WHEN t.tenant IS NOT NULL THEN 'held' WHEN b.stream_id IS NOT NULL THEN 'loaded'
            ELSE 'absent' END AS outcome,
       entries_marked,
       if(outcome = 'loaded', b.name, NULL) AS name,
       if(outcome = 'loaded', b.path_locator, NULL) AS path_locator
FROM (SELECT table_name, stream_id, count(*) AS entries_marked
      FROM parent_queue WHERE NOT processed GROUP BY ALL) q
LEFT JOIN target_blobs t ON t.table_name = q.table_name AND t.stream_id = q.stream_id
LEFT JOIN table_config c ON c.table_name = q.table_name
LEFT JOIN source_blobs b ON b.source_table = c.source_table AND b.stream_id = q.stream_id
"""


def next_batch(spark: SparkSession, data_dir: str, batch_size: int = 10) -> DataFrame:
    """Return the next batch of pending folders for each run and table."""
    return get_next_batches(read_table(spark, data_dir, "parent_queue"), batch_size)


NEXT_BATCH_SQL = """
SELECT run_id, table_name, stream_id,
       row_number() OVER (PARTITION BY run_id, table_name ORDER BY stream_id)::INT
           AS batch_position,
       count(*) OVER (PARTITION BY run_id, table_name) AS waiting
FROM parent_queue WHERE NOT processed QUALIFY batch_position <= 10
"""


def parent_queue_report(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """List queued folders in order, with their names and paths, for one run or all runs."""
    return queue_report(
        *read_tables(spark, data_dir, "parent_queue", "source_blobs"), run_id
    )


PARENT_QUEUE_REPORT_SQL = """
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY table_name, created_at, stream_id)
           AS line_number,
       table_name, stream_id, business_unit, processed, created_at,
       source_table IS NOT NULL AS in_source, name, path_locator
FROM parent_queue LEFT JOIN source_blobs USING (stream_id)
"""


def not_loaded_or_queued(
    spark: SparkSession, data_dir: str, run_id: str = STOPPED_RUN_ID
) -> DataFrame:
    """Return folders queued by earlier runs that are in neither the target nor this run's queue."""
    queue_df, target_df = read_tables(spark, data_dir, "parent_queue", "target_blobs")
    return find_unqueued_parents(
        queue_df.select(BLOB_KEY).distinct(), target_df, queue_df, run_id
    )


NOT_LOADED_OR_QUEUED_SQL = f"""
SELECT table_name, stream_id FROM parent_queue
EXCEPT SELECT table_name, stream_id FROM target_blobs
EXCEPT SELECT table_name, stream_id FROM parent_queue WHERE run_id = '{STOPPED_RUN_ID}'
"""


def fetch_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch the full source row for each pending folder in the queue."""
    queue_df, blobs = read_tables(spark, data_dir, "parent_queue", "source_blobs")
    pending_ids = checkpoint_with_metrics(
        queue_df.filter("NOT processed").select("stream_id").distinct()
    )
    blobs = addressed(blobs)
    projected_df = blobs.select(
        ADDRESS, "stream_id", "source_table", content_md5(), *FILE_ATTRIBUTES
    )
    matched_addresses = checkpoint_with_metrics(
        null_safe_semi_join(blobs.select("stream_id", ADDRESS), pending_ids)
    )
    return union_address_ranges(fetch(projected_df, matched_addresses)).select(
        projected_df.drop(ADDRESS).columns
    )


FETCH_BY_KEYS_SQL = f"""
SELECT stream_id, source_table, {sql.MD5}, {sql.ATTRIBUTES} FROM source_blobs
WHERE stream_id IN (SELECT stream_id FROM parent_queue WHERE NOT processed)
"""


def queue_mark_processed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the queue with entries marked processed if their folder is already in the target."""
    return mark_processed(*read_tables(spark, data_dir, "parent_queue", "target_blobs"))


QUEUE_MARK_PROCESSED_SQL = """
SELECT q.* REPLACE (q.processed OR t.tenant IS NOT NULL AS processed)
FROM parent_queue q LEFT JOIN target_blobs t USING (table_name, stream_id)
"""
