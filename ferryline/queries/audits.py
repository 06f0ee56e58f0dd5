"""Data quality audits of source blobs, their metadata and the data delivered to tenants."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ferryline.functions.guids import normalize_guid
from ferryline.operators import audits
from ferryline.operators.configs import select_active_configs
from ferryline.operators.filters import drop_excluded_blobs
from ferryline.operators.metadata import distinct_changes, normalize_guids
from ferryline.operators.units import tenant_overlap, unlisted_units
from ferryline.plans.delta import INPUT_TABLES, Inputs
from ferryline.plans.intake import quarantine_metadata
from ferryline.queries import run_logs
from ferryline.queries import sql_parts as sql
from ferryline.queries.scenario import EXCLUDED_FOLDER_ID, NOW, create_sandbox
from ferryline.schemas import FILE_FLAGS
from ferryline.sources.tables import read_table, read_tables

FIRST_STAGED_WINDOW = datetime(2025, 5, 13)


def blob_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each blob's size, checksum and any problem that would affect copying it."""
    return audits.inspect_blobs(read_table(spark, data_dir, "source_blobs"))


BLOB_SCAN_SQL = f"""
SELECT stream_id, source_table, name, path_locator, parent_path_locator,
       octet_length(file_stream) AS size_bytes, {sql.MD5},
       CASE WHEN parent_path_locator IS NOT NULL AND NOT EXISTS (
                FROM source_blobs
                WHERE source_table = c.source_table AND path_locator = c.parent_path_locator)
            THEN 'absent_parent'
            WHEN name IS NULL THEN 'no_name'
            WHEN NOT is_directory AND file_stream IS NULL THEN 'no_content'
            WHEN NOT is_directory AND size_bytes = 0 THEN 'empty_file' END AS problem
FROM source_blobs c
"""


def metadata_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all configured metadata tables into one schema, using their configured columns."""
    return distinct_changes(
        *read_tables(spark, data_dir, "blob_metadata", "table_config")
    )


METADATA_SCAN_SQL = f"""
SELECT metadata_table, metadata_id_column, metadata_modified_on_col,
       {sql.CHANGED_BLOB_ID} AS stream_id, upper(business_unit) AS business_unit,
       {sql.CHANGE_TIME} AS changed_at, count(*) AS copies
FROM (SELECT DISTINCT metadata_table, metadata_id_column, metadata_modified_on_col
      FROM table_config WHERE {sql.HAS_VALID_COLUMNS})
JOIN blob_metadata USING (metadata_table)
WHERE stream_id IS NOT NULL GROUP BY ALL
"""


def metadata_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate metadata and return both valid and quarantined rows with their validation result."""
    warehouse = create_sandbox(spark, data_dir, ["blob_metadata"])
    quarantine_metadata(warehouse, NOW)
    valid_df = warehouse.read("clean_metadata").withColumn("verdict", lit("ok"))
    quarantined_df = normalize_guids(warehouse.read("quarantined_metadata"))
    return valid_df.unionByName(quarantined_df).drop("created_on")


METADATA_VALIDATE_SQL = f"""
SELECT if(regexp_full_match(record_id, {sql.GUID}), upper(record_id), NULL) AS record_id,
       metadata_table,
       if(regexp_full_match(template_id, {sql.GUID}), upper(template_id), NULL) AS template_id,
       if(regexp_full_match(business_unit, {sql.GUID}), upper(business_unit), NULL)
           AS business_unit,
       modified_on, captured_at,
       CASE WHEN NOT regexp_full_match(m.record_id, {sql.GUID}) THEN 'bad_id'
            WHEN m.business_unit IS NULL THEN 'no_unit'
            WHEN NOT regexp_full_match(m.business_unit, {sql.GUID}) THEN 'bad_unit'
            WHEN modified_on IS NULL THEN 'no_time'
            WHEN modified_on <= '2000-07-01' THEN 'too_old'
            WHEN modified_on > '{NOW}' THEN 'future' ELSE 'ok' END AS verdict
FROM blob_metadata m
"""


def guid_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each raw business unit ID with its normalized GUID and metadata row count."""
    unit_counts_df = (
        read_table(spark, data_dir, "blob_metadata").groupBy("business_unit").count()
    )
    return unit_counts_df.select(
        "business_unit", normalize_guid("business_unit"), "count"
    ).toDF("spelling", "business_unit", "metadata_rows")


GUID_NORMALIZE_SQL = f"""
SELECT spelling,
       if(regexp_full_match(spelling, {sql.GUID}), upper(spelling), NULL) AS business_unit,
       count(*) AS metadata_rows
FROM (SELECT business_unit AS spelling FROM blob_metadata) GROUP BY ALL
"""


def blob_metadata_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count files per source table that are routed to a tenant, and unrouted files by reason."""
    table_names = ("source_blobs", "blob_metadata", "table_config", "tenant_units")
    return audits.file_coverage(*read_tables(spark, data_dir, *table_names))


BLOB_METADATA_COVERAGE_SQL = f"""
WITH links AS (
    SELECT source_table, {sql.CHANGED_BLOB_ID} AS stream_id, bool_or(unit IS NOT NULL) AS routed
    FROM table_config JOIN blob_metadata USING (metadata_table)
    LEFT JOIN {sql.DISTINCT_TENANT_UNITS} ON tenant = target_database AND unit = upper(business_unit) GROUP BY ALL)
SELECT source_table,
       CASE WHEN source_table NOT IN (SELECT source_table FROM table_config) THEN 'no_config'
            WHEN routed THEN 'routed' WHEN NOT routed THEN 'no_tenant'
            ELSE 'no_metadata' END AS coverage,
       count(*) AS file_count, coalesce(sum(octet_length(file_stream)), 0)::BIGINT AS total_bytes
FROM source_blobs LEFT JOIN links USING (source_table, stream_id)
WHERE NOT is_directory GROUP BY source_table, coverage
"""


def unrouted_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find business units that own records but have no tenant to route their files to."""
    return unlisted_units(
        *read_tables(spark, data_dir, "blob_metadata", "tenant_units")
    )


UNROUTED_UNITS_SQL = f"""
SELECT upper(business_unit) AS business_unit, count(*) AS metadata_rows,
       count(DISTINCT (metadata_table, upper(record_id))) AS record_count,
       max(modified_on) AS last_modified_on
FROM blob_metadata ANTI JOIN {sql.DISTINCT_TENANT_UNITS} ON unit = upper(business_unit) GROUP BY ALL
"""


def shared_unit_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records common to each pair of tenants, via a shared unit or a transfer."""
    return tenant_overlap(
        *read_tables(spark, data_dir, "blob_metadata", "tenant_units")
    )


SHARED_UNIT_OVERLAP_SQL = f"""
WITH reached AS (
    SELECT DISTINCT metadata_table, upper(record_id) AS record, tenant, unit
    FROM blob_metadata JOIN {sql.DISTINCT_TENANT_UNITS} ON unit = upper(business_unit))
SELECT tenant_a, tenant_b, count(*) AS common_records, count(*) FILTER (shared) AS via_shared_unit,
       count(*) FILTER (NOT shared) AS via_transfer
FROM (SELECT metadata_table, record, a.tenant AS tenant_a, b.tenant AS tenant_b,
             bool_or(a.unit = b.unit) AS shared
      FROM reached a JOIN reached b USING (metadata_table, record)
      WHERE a.tenant < b.tenant GROUP BY ALL)
GROUP BY ALL
"""


def tenant_isolation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows in a tenant's tables that it neither owns nor needs as a parent folder."""
    config_df, units_df, metadata_df, blobs_df, target_df, _ = Inputs.in_folder(
        spark, data_dir
    )
    return audits.foreign_rows(target_df, config_df, units_df, metadata_df, blobs_df)


TENANT_ISOLATION_AUDIT_SQL = f"""
WITH owned AS (
    SELECT DISTINCT table_name, stream_id, parent_path_locator
    FROM {sql.changes("table_config")} JOIN source_blobs USING (source_table, stream_id))
SELECT table_name, stream_id, tenant, t.name, t.is_directory
FROM target_blobs t JOIN table_config USING (table_name)
JOIN source_blobs b USING (source_table, stream_id)
ANTI JOIN owned USING (table_name, stream_id)
WHERE NOT EXISTS (
    FROM owned o WHERE o.table_name = t.table_name AND o.parent_path_locator = b.path_locator)
"""


def missed_changes(
    spark: SparkSession, data_dir: str, since: datetime = FIRST_STAGED_WINDOW
) -> DataFrame:
    """Find changes up to each watermark that are missing from both staging and the target."""
    config_df, units_df, metadata_df, blobs_df, *delivered_dfs = read_tables(
        spark, data_dir, *INPUT_TABLES, "staged_blobs"
    )
    blobs_df = drop_excluded_blobs(blobs_df, [EXCLUDED_FOLDER_ID])
    return audits.find_undelivered_changes(
        select_active_configs(config_df),
        units_df,
        metadata_df,
        blobs_df,
        delivered_dfs,
        since,
    )


_BEHIND_WATERMARK_SQL = f"""(
    SELECT *, TIMESTAMP '{FIRST_STAGED_WINDOW}' AS window_start, last_high_water AS window_end
    FROM table_config WHERE {sql.ENABLED})"""
MISSED_CHANGES_SQL = f"""
SELECT table_name, stream_id, e.modified_on AS due_on, max(s.modified_on) AS shipped_on
FROM {sql.eligible(_BEHIND_WATERMARK_SQL)} e
LEFT JOIN (FROM target_blobs UNION ALL BY NAME FROM staged_blobs) s USING (table_name, stream_id)
GROUP BY ALL HAVING shipped_on IS NULL OR shipped_on < due_on
"""


def gap_replay_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find time ranges that no completed run covered and count the changes to replay in each."""
    table_names = ("run_steps", "table_config", "tenant_units", "blob_metadata")
    return audits.changes_in_gaps(*read_tables(spark, data_dir, *table_names))


GAP_REPLAY_PLAN_SQL = f"""
SELECT g.table_name, gap_from, covered_from AS gap_to, count(stream_id) AS changes,
       count(DISTINCT stream_id) AS blobs
FROM ({run_logs.WINDOW_GAP_AUDIT_SQL}) g LEFT JOIN {sql.changes("table_config")} c
  ON c.table_name = g.table_name AND changed_at > gap_from AND changed_at <= covered_from
WHERE gap_from IS NOT NULL GROUP BY ALL
"""


def target_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each target blob with its current source and classify any drift."""
    return audits.compare_with_source(
        *read_tables(spark, data_dir, "target_blobs", "source_blobs")
    )


def _any_column_differs_sql(*columns: str) -> str:
    return " OR ".join(f"t.{column} IS DISTINCT FROM s.{column}" for column in columns)


TARGET_DRIFT_SQL = f"""
SELECT table_name, stream_id,
       CASE WHEN source_table IS NULL THEN 'gone'
            WHEN {_any_column_differs_sql("file_stream")} THEN 'content'
            WHEN {_any_column_differs_sql("name", "path_locator", "parent_path_locator")} THEN 'location'
            WHEN {_any_column_differs_sql("creation_time", "last_write_time", *FILE_FLAGS)} THEN 'attributes'
            ELSE 'none' END AS drift,
       octet_length(t.file_stream) AS target_bytes, octet_length(s.file_stream) AS source_bytes
FROM target_blobs t LEFT JOIN source_blobs s USING (stream_id)
"""
