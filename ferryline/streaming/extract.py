"""Streaming extract driven by metadata changes."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ferryline.frames import checkpoint, checkpoint_with_metrics
from ferryline.functions.text import qualify_table_name
from ferryline.functions.times import moment
from ferryline.operators.routing import materialize_with_bounds, get_single_tenant
from ferryline.plans.consumer import merge_pending
from ferryline.plans.delta import Delta, Inputs, select_run_tables, apply_exclusions
from ferryline.plans.request import ExtractRequest
from ferryline.plans.source_keys import (
    read_source_keys,
    refresh_source_keys,
    skip_store_validation,
)
from ferryline.sources.warehouse import Draft, Warehouse
from ferryline.streaming.sink import follow


def follow_changes(
    warehouse: Warehouse,
    changes: DataFrame,
    request: ExtractRequest = ExtractRequest(),
    interval: str | None = None,
) -> StreamingQuery:
    """Append blobs and folders that are referenced by incoming changes but missing from the target.

    Each table's window starts where a batch run's would at query start, and is open-ended.
    The stream tracks its own offsets, so it does not update the watermarks or the run log.

    Batches are planned against ``source_keys``, so each reads only the store files that are new
    or contain a blob to copy, and only the target partitions that its blobs belong to.
    Catalog tables are read directly.
    """
    if request.constraints:
        raise ValueError(
            "a stream sees each change once, so it can't put batches off until later"
        )
    merge_pending(warehouse)
    uses_catalog = warehouse.snapshot().pointer.catalog is not None
    tables = select_run_tables(warehouse.read("table_config"), request)
    if uses_catalog:
        # Streamed rows still identify their metadata tables by plain name.
        source_table = qualify_table_name(
            "source_database", "source_schema", "source_table"
        )
        tables = tables.withColumn("source_table", source_table)
    tables = materialize_with_bounds(
        tables.withColumn("window_end", moment(datetime.max))
    )

    def extract_catalog_batch(draft: Draft, batch_df: DataFrame) -> None:
        inputs = Inputs.of(draft.base, get_single_tenant(tables))._replace(
            metadata=batch_df
        )
        delta = Delta(inputs, request, tables)
        if (plan := checkpoint_with_metrics(delta.plan())).rows:
            delta.store(draft, plan, order=())

    def extract_batch(draft: Draft, batch_df: DataFrame) -> None:
        base = draft.base
        source_keys = apply_exclusions(read_source_keys(base), base)
        empty_target = base.only().read("target_blobs")
        inputs = Inputs(
            tables.frame, base.read("tenant_units"), batch_df, source_keys, empty_target
        )
        delta = Delta(inputs, request, tables)
        selected = checkpoint(delta.selected())
        plan = checkpoint_with_metrics(
            delta.needed(selected, base.read("target_blobs", near=selected))
        )
        if plan.rows:
            blobs = skip_store_validation(base).located("source_blobs")
            Delta(inputs._replace(blobs=blobs), request, tables).store(
                draft, plan, order=()
            )

    if uses_catalog:
        return follow(changes, warehouse, "changes", extract_catalog_batch, interval)
    return follow(
        changes,
        warehouse,
        "changes",
        extract_batch,
        interval,
        lambda _: refresh_source_keys(warehouse),
    )
