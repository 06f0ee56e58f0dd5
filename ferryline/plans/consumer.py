"""Consumer jobs that merge staged deltas into the target tables and apply deletes.

Each job plans its changes from keys alone. It reads only the target partitions for those keys and
rewrites only the ones that contain an updated or deleted row, so its cost scales with the size of
the change rather than the size of the target.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, when

from ferryline.errors import MergeValidationError
from ferryline.frames import checkpoint, checkpoint_with_metrics
from ferryline.functions.times import moment, utc_now
from ferryline.operators import versions
from ferryline.operators.contents import ADDRESS, addressed, compress_addresses, fetch
from ferryline.operators.deletions import (
    find_tombstoned_keys,
    filter_delete_enabled,
    detect_source_deletes,
)
from ferryline.operators.joins import null_safe_anti_join
from ferryline.plans.rewrites import replace_keys
from ferryline.schemas import BLOB_KEY, BLOB_KEY_ID_FIRST, RUN_TABLE_KEY, TOMBSTONE_KEY
from ferryline.session import run_concurrently
from ferryline.sources.layout import Written
from ferryline.sources.tables import conform
from ferryline.sources.warehouse import Draft, Warehouse

Planner = Callable[[DataFrame, DataFrame], DataFrame]

_ORDER_INDEPENDENT_PLANNER = partial(versions.plan_latest_wins, any_order=True)


def merge_newer(
    warehouse: Warehouse,
    staged: DataFrame,
    now: datetime | None = None,
    any_order: bool = False,
) -> DataFrame:
    """Upsert staged blobs, updating only to newer versions. Returns the action for each key."""
    return _merge(
        warehouse, staged, partial(versions.plan_latest_wins, any_order=any_order), now
    )


def merge_missing(
    warehouse: Warehouse, staged: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Insert the first-received row of each new blob, with no updates. Returns each key's action."""
    return _merge(warehouse, staged, versions.plan_insert_missing, now)


def merge_overwriting(
    warehouse: Warehouse, staged: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Upsert each blob's last-received row regardless of version. Keeps existing creation times."""
    creation_time = coalesce("first_created", "creation_time")
    return _merge(
        warehouse, staged, versions.plan_overwrite, now, creation_time=creation_time
    )


def _merge(
    warehouse: Warehouse,
    staged: DataFrame,
    planner: Planner,
    now: datetime | None,
    **overrides: Column,
) -> DataFrame:
    merge_pending(warehouse)
    with warehouse.update() as draft:
        return _apply_merge_plan(draft, staged, planner, now, **overrides)


def _apply_merge_plan(
    draft: Draft,
    staged: DataFrame,
    planner: Planner,
    now: datetime | None,
    **overrides: Column,
) -> DataFrame:
    """Apply and log a merge plan. Raises if the written row count does not match the plan."""
    merged_at, staged = moment(now or utc_now()), addressed(staged)
    target = draft.base.read("target_blobs", near=staged.select(BLOB_KEY))
    plan = checkpoint_with_metrics(
        planner(target, staged), due="count(if(action = 'skip', NULL, 1))"
    )
    merge_log = versions.count_actions(plan.frame).withColumn("merged_at", merged_at)
    overrides["updated_at"] = when(col("action") == "update", merged_at)

    def write_upserts() -> Written:
        upserts = fetch(
            staged,
            compress_addresses(staged, plan.narrowed("*", where="action <> 'skip'")),
        )
        rows = [df.withColumns(overrides) for df in upserts]
        updated_keys = plan.few(*BLOB_KEY_ID_FIRST, where="action = 'update'")
        return replace_keys(draft, "target_blobs", updated_keys, rows)

    written, _ = run_concurrently(
        draft.base.spark, write_upserts, lambda: draft.append("merge_log", merge_log)
    )
    actual, expected = (
        written.spared + count for count in (written.added, plan.totals["due"])
    )
    if actual != expected:
        raise MergeValidationError(
            f"the merged partitions have {actual} rows instead of {expected}"
        )
    return plan.side.select(*BLOB_KEY, "action")


def merge_pending(warehouse: Warehouse) -> None:
    """Apply pending streaming upserts and deletes. Jobs that modify the target call this first.

    Pending rows are compared with the target again, so they cannot overwrite a newer version that
    another job merged in the meantime.
    """
    with warehouse.update() as draft:
        if draft.base.paths("pending_blobs"):
            _apply_merge_plan(
                draft,
                draft.base.located("pending_blobs"),
                _ORDER_INDEPENDENT_PLANNER,
                None,
            )
            draft.replace("pending_blobs")
    with warehouse.update() as draft:
        if draft.base.paths("pending_deletions"):
            _delete_tombstoned_rows(draft, draft.base.read("pending_deletions"))
            draft.replace("pending_deletions")


def read_current_blobs(warehouse: Warehouse) -> DataFrame:
    """Return the target as ``merge_pending`` would leave it, for reads while a stream is running."""
    snapshot = warehouse.snapshot()
    current = snapshot.read("target_blobs")
    if snapshot.paths("pending_blobs"):
        pending = snapshot.located("pending_blobs")
        upsert_plan = checkpoint_with_metrics(
            _ORDER_INDEPENDENT_PLANNER(current, pending).filter("action <> 'skip'")
        ).side
        upserts = conform(
            pending.join(upsert_plan, ADDRESS, "left_semi"), "target_blobs"
        )
        current = upserts.unionByName(
            current.join(upsert_plan, BLOB_KEY_ID_FIRST, "left_anti")
        )
    if snapshot.paths("pending_deletions"):
        tombstoned_keys = checkpoint_with_metrics(
            find_tombstoned_keys(current, snapshot.read("pending_deletions"))
        )
        current = current.join(tombstoned_keys.side, BLOB_KEY_ID_FIRST, "left_anti")
    return current


def write_delivery_audit(warehouse: Warehouse) -> None:
    """Record what each staged delivery would insert, update and skip if merged in order."""
    with warehouse.update() as draft:
        target, staged = map(draft.base.read, ("target_blobs", "staged_blobs"))
        draft.replace("delivery_audit", versions.audit_deliveries(target, staged))


def clear_staging(warehouse: Warehouse, received_before: datetime) -> DataFrame:
    """Drop expired deliveries from staging, except those that still have unmerged rows.

    Returns every delivery with a ``dropped`` flag.
    """
    is_expired = col("received_at") < moment(received_before)
    with warehouse.update() as draft:
        unmerged_counts = versions.unmerged_rows(
            *map(draft.base.read, ("target_blobs", "staged_blobs"))
        )
        deliveries = checkpoint_with_metrics(
            unmerged_counts.withColumn(
                "dropped", is_expired & expr("unmerged_rows = 0")
            )
        )
        replace_keys(
            draft, "staged_blobs", deliveries.narrowed(*RUN_TABLE_KEY, where="dropped")
        )
    return deliveries.frame


def apply_tombstones(warehouse: Warehouse) -> int:
    """Delete tombstoned blobs from tables with deletes enabled. Returns the number deleted."""
    merge_pending(warehouse)
    with warehouse.update() as draft:
        return _delete_tombstoned_rows(
            draft,
            filter_delete_enabled(
                *map(draft.base.read, ("deletion_log", "table_config"))
            ),
        )


def _delete_tombstoned_rows(draft: Draft, tombstones: DataFrame) -> int:
    keys = tombstones.selectExpr("table_name", "blob_id AS stream_id")
    tombstoned_keys = checkpoint_with_metrics(
        find_tombstoned_keys(draft.base.read("target_blobs", near=keys), tombstones)
    )
    replace_keys(draft, "target_blobs", tombstoned_keys)
    return tombstoned_keys.rows


def log_deletions(warehouse: Warehouse, now: datetime | None = None) -> DataFrame:
    """Log and return a tombstone for each target blob that no longer exists in the source."""
    with warehouse.update() as draft:
        target, source, config, deletion_log = map(
            draft.base.read,
            ("target_blobs", "source_blobs", "table_config", "deletion_log"),
        )
        source_deletes = checkpoint(
            detect_source_deletes(target, source, config, deletion_log)
        )
        tombstones = source_deletes.withColumn("deleted_on", moment(now or utc_now()))
        new_entries = null_safe_anti_join(
            tombstones, deletion_log, TOMBSTONE_KEY
        ).selectExpr(
            *TOMBSTONE_KEY,
            "'source comparison' AS source",
            "'No longer in the shared store' AS reason",
            "deleted_on AS created_at",
        )
        draft.append("deletion_log", new_entries)
    return tombstones.select(*TOMBSTONE_KEY, "name")
