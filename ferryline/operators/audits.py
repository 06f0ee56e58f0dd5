"""Integrity, completeness and ownership audits for the blob store and tenant tables."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, lit, struct

from ferryline.frames import checkpoint, checkpoint_with_metrics
from ferryline.functions.content import content_digest, content_md5, size_bytes
from ferryline.functions.times import is_later, moment
from ferryline.operators.filters import union_all
from ferryline.operators.hierarchy import PARENT, PATH, key_as_parents, get_parent_paths
from ferryline.operators.joins import skew_safe_join
from ferryline.operators.ordering import with_running_aggregates, max_before
from ferryline.operators.routing import (
    changed_blob_id,
    normalize_tenant_units,
    materialize_with_bounds,
    route_changes,
    get_changes_in_window,
)
from ferryline.operators.run_logs import covered_stretches
from ferryline.operators.selection import direct_parents, find_eligible_blobs
from ferryline.schemas import BLOB_KEY, BLOB_KEY_ID_FIRST, FILE_FLAGS, VERSION_KEY


def inspect_blobs(blobs: DataFrame) -> DataFrame:
    """Return each blob's size, MD5 hash and any ``problem`` that would affect copying it."""
    scope_columns = ["source_table"]
    join_keys = [PARENT, "source_table"]
    missing_parents = get_parent_paths(blobs, scope_columns).join(
        key_as_parents(blobs, scope_columns), join_keys, "left_anti"
    )
    output_columns = ["stream_id", "source_table", "name", PATH, PARENT]
    blob_stats = blobs.select(
        *output_columns, "is_directory", size_bytes(), content_md5()
    )
    return skew_safe_join(
        blob_stats, missing_parents.withColumn("absent", lit(True)), join_keys
    ).selectExpr(
        *output_columns,
        "size_bytes",
        "content_md5",
        """CASE WHEN absent THEN 'absent_parent'
                WHEN name IS NULL THEN 'no_name'
                WHEN NOT is_directory AND size_bytes IS NULL THEN 'no_content'
                WHEN NOT is_directory AND size_bytes = 0 THEN 'empty_file' END AS problem""",
    )


def file_coverage(
    blobs: DataFrame, metadata: DataFrame, config: DataFrame, units: DataFrame
) -> DataFrame:
    """Count files and bytes per source table by coverage: routed, or the reason they are not."""
    link_columns = ["source_table", "metadata_table", "metadata_id_column"]
    tenant_links = config.selectExpr(*link_columns, "target_database AS tenant")
    # One row per source-to-metadata link, with all business units it routes to any tenant.
    links = (
        tenant_links.join(normalize_tenant_units(units), "tenant", "left")
        .groupBy(link_columns)
        .agg(collect_set("business_unit").alias("routed_units"))
    )
    routing_status = (
        metadata.join(checkpoint_with_metrics(links).side, "metadata_table")
        .groupBy("source_table", changed_blob_id().alias("stream_id"))
        .agg(
            expr(
                "count_if(array_contains(routed_units, upper(business_unit))) > 0 AS routed"
            )
        )
    )
    configured_sources = config.selectExpr(
        "source_table", "true AS configured"
    ).distinct()
    coverage_sql = """CASE WHEN configured IS NULL THEN 'no_config'
                       WHEN routed IS NULL THEN 'no_metadata'
                       WHEN routed THEN 'routed'
                       ELSE 'no_tenant' END AS coverage"""
    return (
        blobs.filter("NOT is_directory")
        .select("source_table", "stream_id", size_bytes())
        .join(routing_status, ["stream_id", "source_table"], "left")
        .join(configured_sources, "source_table", "left")
        .groupBy("source_table", expr(coverage_sql))
        .agg(
            expr("count(*) AS file_count"),
            expr("sum(zeroifnull(size_bytes)) AS total_bytes"),
        )
    )


def foreign_rows(
    target: DataFrame,
    config: DataFrame,
    units: DataFrame,
    metadata: DataFrame,
    blobs: DataFrame,
) -> DataFrame:
    """Find target blobs their tenant never owned, excluding direct parents of owned blobs."""
    owned_blobs = checkpoint(
        find_eligible_blobs(route_changes(metadata, config, units), blobs)
    )
    allowed_keys = union_all(
        df.select(BLOB_KEY) for df in (owned_blobs, direct_parents(owned_blobs, blobs))
    )
    output_columns = [*BLOB_KEY, "tenant", "name", "is_directory"]
    return (
        target.select(output_columns)
        .join(config.select("table_name", "source_table"), "table_name")
        .join(allowed_keys, BLOB_KEY_ID_FIRST, "left_anti")
        .join(blobs, ["stream_id", "source_table"], "left_semi")
        .select(output_columns)
    )


def find_undelivered_changes(
    tables: DataFrame,
    units: DataFrame,
    metadata: DataFrame,
    blobs: DataFrame,
    delivered_dfs: Sequence[DataFrame],
    since: datetime,
) -> DataFrame:
    """Find blobs changed between ``since`` and the watermark, after any delivered version."""
    audit_windows = tables.filter("last_high_water IS NOT NULL").withColumns(
        {"window_start": moment(since), "window_end": col("last_high_water")}
    )
    expected_blobs = find_eligible_blobs(
        get_changes_in_window(metadata, materialize_with_bounds(audit_windows), units),
        blobs,
    )
    delivered_versions = union_all(df.select(VERSION_KEY) for df in delivered_dfs)
    latest_delivered = delivered_versions.groupBy(BLOB_KEY_ID_FIRST).agg(
        expr("max(modified_on) AS shipped_on")
    )
    return (
        expected_blobs.join(latest_delivered, BLOB_KEY_ID_FIRST, "left")
        .selectExpr(*BLOB_KEY, "modified_on AS due_on", "shipped_on")
        .filter(is_later("due_on", "shipped_on"))
    )


def changes_in_gaps(
    steps: DataFrame, config: DataFrame, units: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Count the changes and distinct blobs in each gap between a table's completed windows.

    Only a gap with changes needs a replay, which must start at or before its ``gap_from``.
    """
    intervals = covered_stretches(steps).filter("gap_from IS NOT NULL")
    gaps = checkpoint(
        intervals.selectExpr("table_name", "gap_from", "covered_from AS gap_to")
    )
    bounds = gaps.groupBy("table_name").agg(
        expr("min(gap_from) AS window_start"), expr("max(gap_to) AS window_end")
    )
    changes = get_changes_in_window(
        metadata, materialize_with_bounds(config.join(bounds, "table_name")), units
    )
    change_counts = changes.groupBy(
        *BLOB_KEY_ID_FIRST, col("changed_at").alias("instant")
    ).count()
    # As-of join per table: match each change to the latest gap that started before it.
    timeline = union_all([change_counts, gaps.withColumnRenamed("gap_from", "instant")])
    order_by = ["instant", "gap_to", "stream_id"]
    gap_counts = (
        with_running_aggregates(
            timeline, ["table_name"], order_by, closes=max_before("gap_to")
        )
        .filter("stream_id IS NOT NULL AND instant <= closes")
        .groupBy("table_name", col("closes").alias("gap_to"))
        .agg(expr("sum(count) AS changes"), expr("count(DISTINCT stream_id) AS blobs"))
    )
    gaps_with_counts = gaps.join(gap_counts, ["table_name", "gap_to"], "left").fillna(0)
    return gaps_with_counts.select(*gaps.columns, "changes", "blobs")


def compare_with_source(target: DataFrame, blobs: DataFrame) -> DataFrame:
    """Classify each target blob's drift from source: gone, content, location, attributes, none."""
    compared_fields = struct(
        size_bytes(),
        content_digest(),
        struct("name", PATH, PARENT).alias("location"),
        struct("creation_time", "last_write_time", *FILE_FLAGS).alias("attributes"),
    )
    source_blobs = blobs.select("stream_id", compared_fields.alias("source"))
    return (
        target.select(*BLOB_KEY, compared_fields.alias("held"))
        .join(source_blobs, "stream_id", "left")
        .selectExpr(
            *BLOB_KEY,
            """CASE WHEN source IS NULL THEN 'gone'
                    WHEN held.content_digest <> source.content_digest THEN 'content'
                    WHEN held.location <> source.location THEN 'location'
                    WHEN held.attributes <> source.attributes THEN 'attributes'
                    ELSE 'none' END AS drift""",
            "held.size_bytes AS target_bytes",
            "source.size_bytes AS source_bytes",
        )
    )
