"""Export, restore and cleanup jobs, and end-to-end delivery from the source to a consumer."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ferryline.functions.content import content_md5, size_bytes
from ferryline.operators.windows import DELTA, FULL
from ferryline.plans import delivery
from ferryline.queries import sql_parts as sql
from ferryline.queries.scenario import (
    EXPORTED_AT,
    MAIN_TENANT,
    NOW,
    RUN_TABLES,
    request,
    create_sandbox,
)
from ferryline.schemas import BLOB_KEY, FILE_ATTRIBUTES
from ferryline.session import make_work_path
from ferryline.sources.exports import format_export_name

SHIPPED_TENANT = "bexmoor_store"
FULL_RUN_START = datetime(2025, 6, 3, 4)


def striped_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each tenant as four verified stripes and return the manifest with tenant totals."""
    warehouse = create_sandbox(spark, data_dir, ["target_blobs"])
    export_root = make_work_path(spark, "export")
    tenant_window = Window.partitionBy("tenant")
    return delivery.export_targets(
        warehouse, export_root, format_export_name(EXPORTED_AT)
    ).select(
        "tenant",
        "stripe",
        "stripe_name",
        F.sum("row_count").over(tenant_window).alias("tenant_rows"),
        F.sum("total_bytes").over(tenant_window).alias("tenant_bytes"),
        "row_count",
        "total_bytes",
        "checksum",
    )


def export_restore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all tenants, restore the export to a consumer and return its staged rows."""
    export_root = make_work_path(spark, "export")
    export_name = format_export_name(EXPORTED_AT)
    producer = create_sandbox(spark, data_dir, ["target_blobs"])
    consumer = create_sandbox(spark, data_dir, [])
    if not delivery.export_targets(producer, export_root, export_name).isEmpty():
        delivery.restore_export(consumer, export_root, export_name, EXPORTED_AT)
    return consumer.read("staged_blobs").select(
        "tenant",
        *BLOB_KEY,
        "modified_on",
        size_bytes(),
        content_md5(),
        *FILE_ATTRIBUTES,
    )


EXPORT_RESTORE_SQL = f"""
SELECT tenant, table_name, stream_id, modified_on, octet_length(file_stream) AS size_bytes,
       {sql.MD5}, {sql.ATTRIBUTES}
FROM target_blobs
"""


def directory_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all tables as a directory tree and return each blob's path, size and checksum."""
    warehouse = create_sandbox(spark, data_dir, ["target_blobs"])
    export_root = make_work_path(spark, "share")
    return delivery.export_directory(warehouse, export_root).select(
        *BLOB_KEY,
        "relative_path",
        "is_directory",
        "renamed",
        "size_bytes",
        "content_md5",
    )


DIRECTORY_EXPORT_SQL = """
WITH RECURSIVE placed AS (
    SELECT *, (SELECT min(stream_id) FROM target_blobs WHERE is_directory
               AND table_name = t.table_name AND path_locator = t.parent_path_locator) AS folder
    FROM target_blobs t),
named AS (
    SELECT *, name IS NULL OR name IN ('', '.', '..') OR contains(name, '/')
              OR contains(name, chr(0)) OR strlen(name) > 255 OR EXISTS (
                  FROM (SELECT *, unnest([lower(name), lower(stream_id)]) AS label FROM placed)
                  WHERE table_name = p.table_name AND folder IS NOT DISTINCT FROM p.folder
                    AND stream_id <> p.stream_id AND label = lower(p.name)) AS renamed
    FROM placed p),
descended AS (
    SELECT *, if(renamed, stream_id, name) AS relative_path FROM named WHERE folder IS NULL
    UNION ALL
    SELECT n.*, d.relative_path || '/' || if(n.renamed, n.stream_id, n.name)
    FROM descended d JOIN named n ON n.table_name = d.table_name AND n.folder = d.stream_id)
SELECT table_name, stream_id, relative_path, is_directory, renamed,
       if(is_directory, NULL, octet_length(coalesce(file_stream, ''))) AS size_bytes,
       if(is_directory, NULL, md5(coalesce(file_stream, ''))) AS content_md5
FROM descended
"""


def target_clear(
    spark: SparkSession, data_dir: str, tenant: str = MAIN_TENANT
) -> DataFrame:
    """Clear one tenant's tables after delivery and return all remaining target rows."""
    warehouse = create_sandbox(spark, data_dir, ["target_blobs"])
    delivery.clear_target(warehouse, tenant)
    remaining_df = warehouse.read("target_blobs")
    return remaining_df.select(
        "tenant", *BLOB_KEY, "name", "path_locator", content_md5()
    )


TARGET_CLEAR_SQL = f"""
SELECT tenant, table_name, stream_id, name, path_locator, {sql.MD5}
FROM target_blobs WHERE tenant <> '{MAIN_TENANT}' OR name IS NULL
"""


def delivery_cycle(
    spark: SparkSession, data_dir: str, tenant: str = SHIPPED_TENANT
) -> DataFrame:
    """Deliver a Full run, then a Delta, and return the consumer's merged rows with their origin."""
    producer = create_sandbox(
        spark, data_dir, [name for name in RUN_TABLES if name != "target_blobs"]
    )
    consumer = create_sandbox(spark, data_dir, [])
    export_root = make_work_path(spark, "export")
    for run_type, started_at in ((FULL, FULL_RUN_START), (DELTA, NOW)):
        run_request = request(run_type=run_type, tenant=tenant, started_at=started_at)
        delivery.receive(
            consumer,
            export_root,
            delivery.ship(producer, run_request, export_root),
            started_at,
        )
    is_from_delta = col("run_id") == delivery.delivery_id(format_export_name(NOW))
    delivery_type = when(is_from_delta, DELTA).otherwise(FULL).alias("delivery")
    return consumer.read("target_blobs").select(
        *BLOB_KEY, delivery_type, "modified_on", content_md5()
    )


_SHIPPED_SQL = f"is_active AND target_database = '{SHIPPED_TENANT}'"
_FULL_WINDOWS_SQL = sql.windows(_SHIPPED_SQL, sql.FULL_START, FULL_RUN_START)
_DELTA_WINDOWS_SQL = sql.windows(
    _SHIPPED_SQL, f"TIMESTAMP '{FULL_RUN_START}' - 2 * {sql.BUFFER}"
)
DELIVERY_CYCLE_SQL = f"""
SELECT table_name, stream_id,
       CASE WHEN f.step IS NULL THEN 'Delta'
            WHEN f.name IS NOT NULL AND d.modified_on > coalesce(f.modified_on, '-infinity')
            THEN 'Delta' ELSE 'Full' END AS delivery,
       if(delivery = 'Delta', d.modified_on, f.modified_on) AS modified_on,
       md5(coalesce(f.file_stream, d.file_stream)) AS content_md5
FROM {sql.moved(_FULL_WINDOWS_SQL, held=sql.EMPTY_TARGET)} f
FULL JOIN {sql.moved(_DELTA_WINDOWS_SQL, held=sql.EMPTY_TARGET)} d USING (table_name, stream_id)
"""
