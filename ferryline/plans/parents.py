"""Populate and drain the parent queue independently of an extract."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ferryline.frames import checkpoint, checkpoint_with_metrics
from ferryline.functions.times import moment, utc_now
from ferryline.operators.contents import ADDRESS, addressed, fetch
from ferryline.operators.parent_queue import (
    find_unqueued_parents,
    resolve_pending_folders,
)
from ferryline.operators.selection import (
    direct_parents,
    eligible_roots,
    with_tenant_and_source,
)
from ferryline.plans.consumer import merge_pending
from ferryline.plans.delta import Delta, Inputs
from ferryline.plans.request import ExtractRequest
from ferryline.plans.rewrites import replace_where
from ferryline.schemas import BLOB_KEY, BLOB_KEY_ID_FIRST, PARENTS_STEP
from ferryline.sources.layout import Written
from ferryline.sources.warehouse import Warehouse


def enqueue_parents(
    warehouse: Warehouse, run_id: str, request: ExtractRequest
) -> DataFrame:
    """Enqueue the parent folders of a run's changed blobs and return the new entries.

    Skips folders that exist in the target, are copied by step 1, or were already queued by the run.
    """
    now = request.started_at or utc_now()
    with warehouse.update() as draft:
        delta = Delta(Inputs.of(draft.base), request)
        eligible_df = checkpoint(delta.eligible())
        parents = direct_parents(eligible_df, delta.blobs).join(
            eligible_roots(eligible_df, delta.blobs), BLOB_KEY_ID_FIRST, "left_anti"
        )
        unqueued_df = find_unqueued_parents(
            parents, delta.inputs.target, draft.base.read("parent_queue"), run_id
        )
        entries = checkpoint(
            unqueued_df.select(*BLOB_KEY, "business_unit", "eligible_children")
        )
        tracking_columns = {
            "run_id": lit(run_id),
            "processed": lit(False),
            "created_at": moment(now),
        }
        draft.append("parent_queue", entries.withColumns(tracking_columns))
    return entries


def drain_queue(warehouse: Warehouse) -> DataFrame:
    """Load pending folders from all runs, mark their entries processed and return the outcomes."""
    merge_pending(warehouse)
    with warehouse.update() as draft:
        queue = draft.base.read("parent_queue")
        config, _, _, blobs, target, catalog_tables = Inputs.of(draft.base)
        blobs = addressed(blobs)
        outcomes = checkpoint_with_metrics(
            resolve_pending_folders(queue, config, blobs, target)
        )
        folders_to_load = outcomes.frame.filter("outcome = 'loaded'").select(
            *BLOB_KEY, ADDRESS
        )
        load_plan = checkpoint_with_metrics(
            with_tenant_and_source(folders_to_load, config).withColumn(
                "step", lit(PARENTS_STEP)
            )
        )
        folder_dfs = [
            df.withColumn("modified_on", lit(None)) for df in fetch(blobs, load_plan)
        ]
        written = (
            catalog_tables.append(folder_dfs, ())
            if catalog_tables
            else draft.append("target_blobs", folder_dfs)
        )
        written.require(Written.expected(load_plan.frame))
        is_pending = ~col("processed")
        processed_df = queue.filter(is_pending).withColumn("processed", lit(True))
        replace_where(draft, "parent_queue", is_pending, processed_df)
    return outcomes.frame.drop(ADDRESS)
