"""Deliver a tenant's blobs to its consumer: export, verify, clear, restore, and replay."""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit

from ferryline.frames import Measured, checkpoint, checkpoint_with_metrics
from ferryline.functions.guids import deterministic_guid
from ferryline.functions.text import sanitize_folder_name
from ferryline.functions.times import moment, utc_now
from ferryline.operators.chunks import (
    read_verified_chunks,
    get_chunked_contents,
    validate_chunks,
    with_chunk_checksums,
)
from ferryline.operators.contents import ADDRESS, addressed, fetch
from ferryline.operators.filters import union_all, apply_optional_filters
from ferryline.operators.hierarchy import PARENT, PATH, with_relative_paths
from ferryline.operators.joins import null_safe_semi_join
from ferryline.operators.watermarks import rewind_watermarks
from ferryline.operators.windows import DELTA
from ferryline.plans.consumer import merge_pending, merge_newer
from ferryline.plans.delta import read_target_blobs, get_catalog_tables
from ferryline.plans.extract import RunResult, run_extract
from ferryline.plans.request import ExtractRequest
from ferryline.plans.rewrites import list_storage_folders, replace_keys
from ferryline.schemas import (
    BLOB_KEY,
    BLOB_KEY_ID_FIRST,
    CHILDREN_STEP,
    PARENTS_STEP,
    ROOTS_STEP,
)
from ferryline.sources import exports, files
from ferryline.sources.exports import CORRUPT, DEFAULT_STRIPES, INTACT, MISSING
from ferryline.sources.share import write_files
from ferryline.sources.warehouse import Draft, Snapshot, Warehouse

logger = logging.getLogger(__name__)


def export_targets(
    warehouse: Warehouse,
    root: str,
    name: str,
    tenant: str | None = None,
    stripes: int = DEFAULT_STRIPES,
    compress: bool = True,
) -> DataFrame:
    """Write and verify an export of the tables of one or all tenants. Returns the manifest."""
    return _write_export(warehouse.snapshot(), root, name, tenant, stripes, compress)


def _write_export(
    snapshot: Snapshot,
    root: str,
    name: str,
    tenant: str | None,
    stripes: int,
    compress: bool,
) -> DataFrame:
    rows = apply_optional_filters(read_target_blobs(snapshot, tenant), tenant=tenant)
    if tenant is not None:
        configs = apply_optional_filters(
            snapshot.read("table_config"), target_database=tenant
        )
        if configs.isEmpty() and rows.isEmpty():
            raise ValueError(f"unknown tenant {tenant!r}")
    chunks = None
    if snapshot.paths("blob_chunks"):
        chunks = read_verified_chunks(
            get_chunked_contents(rows, "tenant"), snapshot.read("blob_chunks")
        )
    manifest = exports.write_export(rows, root, name, stripes, tenant, compress, chunks)
    return manifest.drop(*exports.EXPORT_PARTITION_COLUMNS)


def verify_export(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Return a delivered export's manifest with each stripe's state, without restoring it."""
    manifest = exports.check_stripes(spark, root, name)
    for stripe in manifest.filter(col("state") != INTACT).toLocalIterator():
        logger.warning("%s is %s", stripe.stripe_name, stripe.state)
    return manifest.drop(*exports.EXPORT_PARTITION_COLUMNS)


def summarize_restorability(manifest: DataFrame) -> DataFrame:
    """Count a verified manifest's stripes by tenant and state, and flag whether all are intact."""
    return manifest.groupBy("tenant").agg(
        expr("sum(row_count) AS manifest_rows"),
        *(
            expr(f"CAST(count_if(state = '{state}') AS INT) AS {state}_stripes")
            for state in (INTACT, MISSING, CORRUPT)
        ),
        expr(f"bool_and(state = '{INTACT}') AS restorable"),
    )


def export_directory(
    warehouse: Warehouse, root: str, tenant: str | None = None
) -> DataFrame:
    """Export the tables of one or all tenants as a directory tree under a new or empty folder.

    Returns each blob's path, and the size and checksum of the written file.
    """
    if files.glob(warehouse.spark, f"{files.literal(root)}/*"):
        raise FileExistsError(f"{root} is not empty")
    snapshot = warehouse.snapshot()
    qualified_root = files.qualify_path(warehouse.spark, root)
    catalog_tables = get_catalog_tables(snapshot, tenant)
    target = (
        catalog_tables.target()
        if catalog_tables
        else snapshot.located("target_blobs", tenant)
    )
    target = addressed(apply_optional_filters(target, tenant=tenant))
    hierarchy = target.select(
        *BLOB_KEY, "name", PATH, PARENT, "is_directory", "chunks", ADDRESS
    )
    paths = with_relative_paths(hierarchy).withColumn(
        "top_folder", sanitize_folder_name("table_name")
    )
    paths = checkpoint_with_metrics(
        paths.drop("name", PATH, PARENT), large="count(chunks)"
    )
    inline_blobs = fetch(
        target.select(ADDRESS, "file_stream"),
        paths.narrowed("*", where="chunks IS NULL"),
    )
    output_dfs = [df.drop(ADDRESS, "chunks") for df in inline_blobs]
    if paths.totals["large"]:
        chunked_contents = get_chunked_contents(
            paths.frame, *paths.frame.drop(ADDRESS, "chunks").columns
        )
        chunks = read_verified_chunks(chunked_contents, snapshot.read("blob_chunks"))
        # Files must be written sequentially, so send each file's chunks to one task in offset order.
        sorted_chunks = chunks.repartition(*BLOB_KEY_ID_FIRST).sortWithinPartitions(
            *BLOB_KEY_ID_FIRST, "chunk_offset"
        )
        output_dfs.append(sorted_chunks.drop("content_id", "chunk_offset"))
    return union_all(checkpoint(write_files(df, qualified_root)) for df in output_dfs)


def clear_target(warehouse: Warehouse, tenant: str) -> None:
    """Delete a tenant's target rows, except those with a null name."""
    if not tenant:
        raise ValueError("clearing needs a tenant")
    merge_pending(warehouse)
    with warehouse.update() as draft:
        _clear_tenant_rows(draft, tenant)


def _clear_tenant_rows(draft: Draft, tenant: str) -> None:
    """Rewrite only the folders with rows to delete, copying their remaining rows to a new folder."""
    should_delete = col("tenant").eqNullSafe(tenant) & isnotnull("name")
    if folders := list_storage_folders(
        draft.base.located("target_blobs", tenant).filter(should_delete)
    ):
        remaining_rows = (
            draft.base.only(target_blobs=folders)
            .read("target_blobs")
            .filter(~should_delete)
        )
        draft.rewrite("target_blobs", folders, remaining_rows)


def delivery_id(name: str) -> Column:
    """Return the deterministic ``run_id`` used to stage a tenant's rows from the named export."""
    return deterministic_guid("tenant", lit(name))


def restore_export(
    consumer: Warehouse, root: str, name: str, received_at: datetime | None = None
) -> DataFrame:
    """Verify an export and stage its rows, replacing any from a previous restore of that export.

    Nothing is staged if a chunked file is missing any chunks. Other deliveries stay in staging.
    Returns the rows staged for this delivery.
    """
    inferred_step = f"""CASE WHEN parent_path_locator IS NULL THEN {ROOTS_STEP}
                           WHEN is_directory THEN {PARENTS_STEP}
                           ELSE {CHILDREN_STEP} END"""
    manifest = exports.check_stripes(consumer.spark, root, name)
    blobs, chunks = exports.read_export(manifest, root, name)
    rows = blobs.withColumns(
        {
            "run_id": delivery_id(name),
            "received_at": moment(received_at or utc_now()),
            "step": expr(f"coalesce(step, {inferred_step})"),
        }
    )
    deliveries = checkpoint_with_metrics(
        manifest.filter("stripe = 1").select(delivery_id(name).alias("run_id"))
    )
    with consumer.update() as draft:
        replace_keys(draft, "staged_blobs", deliveries, rows)
        staged = null_safe_semi_join(
            draft.result.newer_than(draft.base).read("staged_blobs"), deliveries
        )
        if (chunked_contents := get_chunked_contents(staged, "tenant")).rows:
            _restore_chunks(draft, chunked_contents, chunks)
    return staged


def _restore_chunks(
    draft: Draft, chunked_contents: Measured, delivered_chunks: DataFrame
) -> None:
    """Append the chunks of contents missing from the consumer, deduplicated across tenants."""
    existing_contents = draft.base.read("blob_chunks").filter("chunk_offset = 0")
    new_contents = chunked_contents.frame.join(
        existing_contents.select("content_id"), "content_id", "left_anti"
    )
    new_contents = checkpoint_with_metrics(
        new_contents.groupBy("content_id").agg(F.min("tenant").alias("tenant"))
    )
    draft.append(
        "blob_chunks",
        with_chunk_checksums(null_safe_semi_join(delivered_chunks, new_contents)),
    )
    validate_chunks(chunked_contents, draft.result.read("blob_chunks"))


def ship(
    warehouse: Warehouse,
    request: ExtractRequest,
    root: str,
    stripes: int = DEFAULT_STRIPES,
) -> str:
    """Extract for one tenant, export its tables, and clear them. Returns the export's name.

    Clearing the target lets the next run copy a blob again, which is how updates reach the consumer.
    """
    name = _find_unused_export_name(warehouse, request, root)
    run_extract(warehouse, request)
    # The delete and the export use the same snapshot, so only exported rows are deleted. The delete
    # commits only when the block exits, after the export has been verified.
    with warehouse.update() as draft:
        _clear_tenant_rows(draft, request.tenant)
        _write_export(draft.base, root, name, request.tenant, stripes, compress=True)
    return name


def receive(
    consumer: Warehouse, root: str, name: str, received_at: datetime | None = None
) -> DataFrame:
    """Verify, restore and merge one export. Returns the action taken for each blob."""
    return merge_newer(
        consumer, restore_export(consumer, root, name, received_at), received_at
    )


def replay(
    warehouse: Warehouse, request: ExtractRequest, since: datetime, root: str
) -> RunResult:
    """Backfill a missed period: rewind a tenant's watermarks, then rerun the extract and export."""
    name = _find_unused_export_name(warehouse, request, root)
    with warehouse.update() as draft:
        config = draft.base.read("table_config")
        draft.replace(
            "table_config",
            rewind_watermarks(config, since, request.tenant, request.table),
        )
    result = run_extract(warehouse, replace(request, run_type=DELTA))
    export_targets(warehouse, root, name, request.tenant)
    return result


def _find_unused_export_name(
    warehouse: Warehouse, request: ExtractRequest, root: str
) -> str:
    """Return the export name, or raise if taken: a shipped export is the only copy of cleared rows."""
    if request.tenant is None:
        raise ValueError("a shipment needs a tenant")
    name = exports.format_export_name(request.started_at or utc_now())
    if exports.is_exported(warehouse.spark, root, name, request.tenant):
        raise FileExistsError(
            f"{request.tenant} has an export {name} in {root} already"
        )
    return name
