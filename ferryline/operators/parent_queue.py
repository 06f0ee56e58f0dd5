"""Operators for the queue of parent folders that runs need to backfill."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, count, lit

from ferryline.operators.batches import resolve_batch_size
from ferryline.operators.contents import ADDRESS
from ferryline.operators.filters import apply_optional_filters
from ferryline.operators.joins import skew_safe_join
from ferryline.operators.ordering import first_n_per_group, with_row_numbers
from ferryline.schemas import (
    BLOB_KEY,
    BLOB_KEY_ID_FIRST,
    RUN_TABLE_KEY,
    STAGED_BLOB_KEY,
)


def find_unqueued_parents(
    parents: DataFrame, target: DataFrame, queue: DataFrame, run_id: str
) -> DataFrame:
    """Return parents that are neither in the target table nor already queued by this run."""
    existing_keys = target.select(BLOB_KEY).unionByName(
        apply_optional_filters(queue, run_id=run_id).select(BLOB_KEY)
    )
    return parents.join(existing_keys, BLOB_KEY_ID_FIRST, "left_anti").select(
        parents.columns
    )


def get_next_batches(queue: DataFrame, batch_size: int | None) -> DataFrame:
    """Return the next batch of pending entries per run and table, with the total pending count."""
    pending = queue.filter("NOT processed").select(STAGED_BLOB_KEY)
    batch = first_n_per_group(
        pending,
        RUN_TABLE_KEY,
        ["stream_id"],
        resolve_batch_size(batch_size),
        "batch_position",
    )
    return batch.join(
        pending.groupBy(RUN_TABLE_KEY).agg(count("*").alias("waiting")), RUN_TABLE_KEY
    )


def resolve_pending_folders(
    queue: DataFrame, config: DataFrame, blobs: DataFrame, target: DataFrame
) -> DataFrame:
    """Return each table's distinct pending folders with an ``outcome``: held, loaded or absent."""
    pending = queue.filter("NOT processed").groupBy(BLOB_KEY).count()
    target_keys = target.selectExpr(*BLOB_KEY, "true AS held")
    source_blobs = blobs.select(
        "source_table", "stream_id", "name", "path_locator", ADDRESS
    )
    outcome = """CASE WHEN held THEN 'held'
                      WHEN path_locator IS NOT NULL THEN 'loaded'
                      ELSE 'absent' END"""
    return (
        pending.join(target_keys, BLOB_KEY_ID_FIRST, "left")
        .join(config.select("table_name", "source_table"), "table_name", "left")
        .join(source_blobs, ["stream_id", "source_table"], "left")
        .selectExpr(
            *BLOB_KEY,
            f"{outcome} AS outcome",
            "count AS entries_marked",
            "if(held, NULL, name) AS name",
            "if(held, NULL, path_locator) AS path_locator",
            ADDRESS,
        )
    )


def mark_processed(queue: DataFrame, loaded: DataFrame) -> DataFrame:
    """Set ``processed`` on every queue entry whose folder is in ``loaded``."""
    pending_keys = queue.filter("NOT processed").select(BLOB_KEY).distinct()
    loaded_keys = pending_keys.join(
        loaded.select(BLOB_KEY), BLOB_KEY_ID_FIRST, "left_semi"
    )
    flagged = skew_safe_join(
        queue, loaded_keys.withColumn("done", lit(True)), BLOB_KEY_ID_FIRST
    )
    return flagged.withColumn("processed", coalesce("done", "processed")).select(
        queue.columns
    )


def queue_report(
    queue: DataFrame, blobs: DataFrame, run_id: str | None = None
) -> DataFrame:
    """Number each run's queue entries in report order and add their source name and path."""
    entries = apply_optional_filters(queue, run_id=run_id)
    folders = blobs.selectExpr(
        "stream_id", "true AS in_source", "name", "path_locator"
    ).join(entries.select("stream_id").distinct(), "stream_id", "left_semi")
    order = ["table_name", "created_at", "stream_id"]
    numbered = with_row_numbers(entries, ["run_id"], order, "line_number")
    return skew_safe_join(numbered, folders, ["stream_id"]).selectExpr(
        "run_id",
        "line_number",
        *BLOB_KEY,
        "business_unit",
        "processed",
        "created_at",
        "coalesce(in_source, false) AS in_source",
        "name",
        "path_locator",
    )
