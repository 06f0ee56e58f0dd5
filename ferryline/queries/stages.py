"""Intermediate stages of the scheduled extract, for debugging why a blob was or wasn't copied."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ferryline.frames import checkpoint_with_metrics
from ferryline.functions.content import content_md5, size_bytes
from ferryline.operators.filters import apply_optional_filters
from ferryline.operators.joins import null_safe_anti_join
from ferryline.operators.routing import scope_to_tenants
from ferryline.operators.selection import direct_parents
from ferryline.plans.delta import INPUT_TABLES, Delta, Inputs
from ferryline.queries import sql_parts as sql
from ferryline.queries.scenario import (
    MAIN_TENANT,
    SHARED_UNIT,
    request,
    create_sandbox,
    preview_scheduled_delta,
)
from ferryline.schemas import (
    BLOB_KEY,
    CHILDREN_STEP,
    FILE_ATTRIBUTES,
    ROOTS_STEP,
    VERSION_KEY,
)
from ferryline.sources.tables import read_table, read_tables

_ELIGIBLE_SQL = sql.eligible(sql.windows())
_EXTRACTED_SQL = sql.moved(sql.windows())


def tenant_scope_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each metadata row to every tenant that lists its business unit."""
    scoped = scope_to_tenants(
        *read_tables(spark, data_dir, "blob_metadata", "tenant_units")
    )
    return scoped.select(
        "tenant", "business_unit", "metadata_table", "record_id", "modified_on"
    )


TENANT_SCOPE_JOIN_SQL = f"""
SELECT tenant, unit AS business_unit, metadata_table, record_id, modified_on
FROM blob_metadata JOIN {sql.DISTINCT_TENANT_UNITS} ON unit = upper(business_unit)
"""


def change_window_filter(
    spark: SparkSession, data_dir: str, unit: str | None = None
) -> DataFrame:
    """Return the changes in each enabled table's next window, even those with no source blob."""
    changes = preview_scheduled_delta(spark, data_dir, unit=unit).changes()
    return changes.select(*BLOB_KEY, "business_unit", "changed_at")


CHANGE_WINDOW_FILTER_SQL = f"""
SELECT table_name, stream_id, business_unit, changed_at FROM {sql.changes(sql.windows())}
WHERE changed_at > window_start AND changed_at <= window_end
"""


def single_unit_filter(
    spark: SparkSession, data_dir: str, unit: str = SHARED_UNIT
) -> DataFrame:
    """Return one business unit's changes in the next window of each table they are routed to."""
    return change_window_filter(spark, data_dir, unit)


SINGLE_UNIT_FILTER_SQL = (
    f"{CHANGE_WINDOW_FILTER_SQL} AND business_unit = '{SHARED_UNIT}'"
)


def blob_metadata_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the changes in the next windows to source blobs, deduplicated by table and blob."""
    eligible = preview_scheduled_delta(spark, data_dir).eligible()
    return eligible.select(*VERSION_KEY, "business_unit", "path_locator")


BLOB_METADATA_JOIN_SQL = f"""
SELECT table_name, stream_id, modified_on, business_unit, path_locator FROM {_ELIGIBLE_SQL}
"""


def root_child_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changed root and child blobs for each table."""
    eligible = preview_scheduled_delta(spark, data_dir).eligible()
    return eligible.groupBy("table_name").agg(
        expr("count_if(parent_path_locator IS NULL) AS roots"),
        expr("count(parent_path_locator) AS children"),
    )


ROOT_CHILD_SPLIT_SQL = f"""
SELECT table_name, count(*) FILTER (parent_path_locator IS NULL) AS roots,
       count(*) - roots AS children
FROM {_ELIGIBLE_SQL} GROUP BY table_name
"""


def not_in_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the changed blobs that are not yet in their target tables."""
    delta = preview_scheduled_delta(spark, data_dir)
    return null_safe_anti_join(
        delta.eligible().select(VERSION_KEY), delta.inputs.target, BLOB_KEY
    )


NOT_IN_TARGET_SQL = f"""
SELECT table_name, stream_id, modified_on
FROM {_ELIGIBLE_SQL} ANTI JOIN target_blobs USING (table_name, stream_id)
"""


def parent_min_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimum business unit of changed blobs per parent, loaded or not."""
    delta = preview_scheduled_delta(spark, data_dir)
    parents = direct_parents(delta.eligible(), delta.blobs)
    return parents.select(*BLOB_KEY, "business_unit", "eligible_children")


PARENT_MIN_UNIT_SQL = f"""
SELECT table_name, stream_id, min(business_unit) AS business_unit, count(*) AS eligible_children
FROM {sql.parents(_ELIGIBLE_SQL)} GROUP BY ALL
"""


def extract_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview step 1: changed root blobs that are missing from the target."""
    return apply_optional_filters(
        preview_scheduled_delta(spark, data_dir).plan(), step=ROOTS_STEP
    ).select(VERSION_KEY)


EXTRACT_ROOTS_SQL = (
    f"SELECT table_name, stream_id, modified_on FROM {_EXTRACTED_SQL} WHERE step = 1"
)


def extract_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview step 3: changed child blobs not already in the target or copied as parents."""
    plan = preview_scheduled_delta(spark, data_dir).plan()
    return apply_optional_filters(plan, step=CHILDREN_STEP).select(VERSION_KEY)


EXTRACT_CHILDREN_SQL = (
    f"SELECT table_name, stream_id, modified_on FROM {_EXTRACTED_SQL} WHERE step = 3"
)


def blob_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the delta without logs or watermarks; return the full target with all attributes."""
    warehouse = create_sandbox(spark, data_dir, INPUT_TABLES)
    with warehouse.update() as transaction:
        delta = Delta(Inputs.of(transaction.base), request())
        delta.store(transaction, checkpoint_with_metrics(delta.plan()))
    target = warehouse.read("target_blobs")
    return target.select("tenant", *VERSION_KEY, content_md5(), *FILE_ATTRIBUTES)


BLOB_APPEND_SQL = f"""
SELECT tenant, table_name, stream_id, modified_on, {sql.MD5}, {sql.ATTRIBUTES}
FROM (SELECT m.*, target_database AS tenant FROM {_EXTRACTED_SQL} m JOIN table_config USING (table_name)
      UNION ALL BY NAME FROM target_blobs)
"""


def optional_filters(
    spark: SparkSession,
    data_dir: str,
    tenant: str | None = MAIN_TENANT,
    table: str | None = None,
) -> DataFrame:
    """Return the target blobs, optionally filtered by tenant, table or both."""
    target = apply_optional_filters(
        read_table(spark, data_dir, "target_blobs"), tenant=tenant, table_name=table
    )
    return target.select("tenant", *VERSION_KEY, "name", size_bytes())


OPTIONAL_FILTERS_SQL = f"""
SELECT tenant, table_name, stream_id, modified_on, name, octet_length(file_stream) AS size_bytes
FROM target_blobs WHERE tenant = '{MAIN_TENANT}'
"""
