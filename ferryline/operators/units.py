"""Validate tenants' business unit lists and report on record entitlements."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    upper,
    when,
)

from ferryline.frames import checkpoint_with_metrics
from ferryline.functions.guids import is_guid
from ferryline.functions.text import truncate
from ferryline.operators.ordering import deduplicate_by_rank
from ferryline.operators.routing import normalize_tenant_units

MAX_UNIT_NAME, MAX_ORGANISATION = 100, 50


def _normalize_lines(lines: DataFrame) -> DataFrame:
    return lines.withColumns(
        {
            "business_unit": upper("business_unit"),
            "unit_name": truncate("unit_name", MAX_UNIT_NAME),
        }
    )


def validate_unit_lines(lines: DataFrame) -> DataFrame:
    """Normalize submitted lines and add a ``verdict``: accepted, or the rejection reason."""
    is_incomplete = "business_unit IS NULL OR unit_name IS NULL OR organisation IS NULL"
    rejection_reason = (
        when(expr(is_incomplete), "missing_value")
        .when(~is_guid("business_unit"), "bad_guid")
        .when(length("organisation") > MAX_ORGANISATION, "too_long")
    )
    first_valid_line = F.min(when(rejection_reason.isNull(), col("line_no"))).over(
        Window.partitionBy("tenant", upper("business_unit"))
    )
    dedup_status = when(col("line_no") > first_valid_line, "repeated").otherwise(
        "accepted"
    )
    return _normalize_lines(
        lines.withColumn("verdict", coalesce(rejection_reason, dedup_status))
    )


def deduplicate_unit_lines(lines: DataFrame) -> DataFrame:
    """Return the first normalized line per tenant and unit id, even if other fields are missing."""
    with_id = _normalize_lines(lines.filter("business_unit IS NOT NULL"))
    return deduplicate_by_rank(with_id, ["tenant", "business_unit"], col("line_no"))


def _normalize_record_ids(metadata: DataFrame) -> DataFrame:
    return metadata.withColumns(
        {name: upper(name) for name in ("record_id", "business_unit")}
    )


def unlisted_units(metadata: DataFrame, units: DataFrame) -> DataFrame:
    """Find units that own records but are on no tenant's list. Null units form a single group."""
    return (
        _normalize_record_ids(metadata)
        .join(normalize_tenant_units(units), "business_unit", "left_anti")
        .groupBy("business_unit")
        .agg(
            expr("count(*) AS metadata_rows"),
            expr("count(DISTINCT metadata_table, record_id) AS record_count"),
            expr("max(modified_on) AS last_modified_on"),
        )
    )


def tenant_overlap(metadata: DataFrame, units: DataFrame) -> DataFrame:
    """Count the records common to each tenant pair, through a shared unit or different units.

    Records are pre-aggregated by the tenant sets of their units, so pairs are generated once per
    combination of tenant sets rather than once per record.
    """
    tenants_by_unit = (
        normalize_tenant_units(units)
        .groupBy("business_unit")
        .agg(expr("sort_array(collect_set(tenant)) AS audience"))
    )
    combinations = (
        _normalize_record_ids(metadata)
        .join(checkpoint_with_metrics(tenants_by_unit).side, "business_unit")
        .groupBy("metadata_table", "record_id")
        .agg(expr("sort_array(collect_set(audience)) AS audiences"))
        .groupBy("audiences")
        .agg(count("*").alias("records"))
        .withColumn("tenants", expr("array_distinct(flatten(audiences))"))
    )
    has_shared_unit = "exists(audiences, it -> size(array_intersect(it, array(tenant_a, tenant_b))) = 2)"
    return (
        combinations.withColumn("tenant_a", explode("tenants"))
        .withColumn("tenant_b", expr("explode(filter(tenants, it -> it > tenant_a))"))
        .groupBy("tenant_a", "tenant_b")
        .agg(
            expr("sum(records) AS common_records"),
            expr(f"sum(if({has_shared_unit}, records, 0)) AS via_shared_unit"),
        )
        .withColumn("via_transfer", expr("common_records - via_shared_unit"))
    )
