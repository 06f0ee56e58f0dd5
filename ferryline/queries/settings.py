"""Queries for managing business unit lists, table configs, watermarks and purges."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from ferryline.operators import configs
from ferryline.operators.routing import route_changes
from ferryline.operators.watermarks import list_watermarks
from ferryline.operators.windows import next_windows
from ferryline.plans import maintenance, setup
from ferryline.queries import sql_parts as sql
from ferryline.queries.scenario import MAIN_TENANT, NEW_YEAR, NOW, create_sandbox
from ferryline.schemas import WATERMARK_COLUMNS
from ferryline.sources.tables import read_table, read_tables

SEEDED_TENANTS = ("dravik_store", "galdrin_store", "kelvra_store")
RESET_TENANT = "elstrow_store"
PURGED_DATABASE = "corvane_store"
RETIRING_DATABASE = "blob_annex"
OLD_DATABASES = ("blob_vault", "blob_annex")
RESTORED_DATABASE = "blob_restore"
RESTORE_POINT = datetime(2025, 6, 15)
PURGE_TABLES = ("table_config", *maintenance.DEPENDENT_LOGS)

_DATABASES_SQL = "source_database, target_database, metadata_database"


def unit_list_import(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import the submitted unit lists and return each normalised row with its validation result."""
    submitted_units = read_table(spark, data_dir, "tenant_units")
    return setup.import_units(create_sandbox(spark, data_dir, []), submitted_units)


UNIT_LIST_IMPORT_SQL = f"""
SELECT tenant, line_no, upper(business_unit) AS business_unit, unit_name[:100] AS unit_name,
       organisation,
       coalesce(fault, if(row_number() OVER (
           PARTITION BY tenant, upper(business_unit), fault ORDER BY line_no) = 1,
           'accepted', 'repeated')) AS verdict
FROM (SELECT *, CASE WHEN business_unit || unit_name || organisation IS NULL THEN 'missing_value'
                     WHEN NOT regexp_full_match(business_unit, {sql.GUID}) THEN 'bad_guid'
                     WHEN length(organisation) > 50 THEN 'too_long' END AS fault
      FROM tenant_units)
"""


def seed_tenant_config(
    spark: SparkSession, data_dir: str, tenants: Sequence[str] = SEEDED_TENANTS
) -> DataFrame:
    """Upsert tenant configs from a template tenant and return all configs with the action taken."""
    warehouse = create_sandbox(spark, data_dir, ["table_config"])
    return setup.seed_configs(warehouse, MAIN_TENANT, tenants, NOW).select(
        "table_name",
        "action",
        *configs.RESEED_COLUMNS,
        "created_at",
        "updated_at",
        "tenant_extract",
        "last_high_water",
        "is_initial_load_done",
    )


SEED_TENANT_CONFIG_SQL = f"""
WITH seeded AS {sql.build_seeded_configs(MAIN_TENANT, list(SEEDED_TENANTS))},
merged AS (
    SELECT table_name, if(c.created_at IS NULL, 'insert', 'update') AS action, s.target_database,
           s.source_table, s.metadata_table, s.safety_buffer_minutes, true AS include_updates,
           false AS include_deletes, s.is_active, coalesce(c.created_at, '{NOW}') AS created_at,
           if(action = 'update', TIMESTAMP '{NOW}', NULL) AS updated_at,
           c.tenant_extract, c.last_high_water, c.is_initial_load_done
    FROM seeded s LEFT JOIN table_config c USING (table_name)
    UNION ALL
    SELECT table_name, 'keep', {", ".join(configs.RESEED_COLUMNS)}, created_at, updated_at,
           tenant_extract, last_high_water, is_initial_load_done
    FROM table_config ANTI JOIN seeded USING (table_name))
SELECT * REPLACE (
    coalesce(tenant_extract, bool_and(tenant_extract) OVER (PARTITION BY target_database), true)
        AS tenant_extract,
    coalesce(is_initial_load_done, false) AS is_initial_load_done)
FROM merged
"""


def config_union(
    spark: SparkSession, data_dir: str, tenants: Sequence[str] = SEEDED_TENANTS
) -> DataFrame:
    """Preview the seeded configs for the given tenants, with the change count for each config."""
    config, units, metadata = read_tables(
        spark, data_dir, "table_config", "tenant_units", "blob_metadata"
    )
    seeded = configs.build_tenant_configs(config, MAIN_TENANT, tenants)
    counts = configs.with_row_counts(
        seeded, {"changes": route_changes(metadata, seeded, units)}
    )
    return counts.select(
        "table_name", "target_database", "source_table", "is_active", "changes"
    )


CONFIG_UNION_SQL = f"""
WITH seeded AS {sql.build_seeded_configs(MAIN_TENANT, list(SEEDED_TENANTS))}
SELECT table_name, s.target_database, s.source_table, s.is_active, count(stream_id) AS changes
FROM seeded s LEFT JOIN {sql.changes("seeded")} USING (table_name) GROUP BY ALL
"""


def config_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run pre-flight checks on each config's name, columns, tables and unit list."""
    tables = ("table_config", "tenant_units", "source_blobs", "blob_metadata")
    return configs.validate_configs(*read_tables(spark, data_dir, *tables))


CONFIG_VALIDATE_SQL = f"""
SELECT *, name_ok AND columns_ok AND has_source AND has_metadata AND has_units AS is_valid
FROM (SELECT table_name, nullif(parts[-3], '') AS name_database,
             nullif(parts[-2], '') AS name_schema, nullif(parts[-1], '') AS name_table,
             parts = [target_database, target_schema, target_table]
                 AND NOT list_contains(parts, '') AS name_ok,
             {sql.HAS_VALID_COLUMNS} AS columns_ok,
             source_table IN (SELECT source_table FROM source_blobs) AS has_source,
             metadata_table IN (SELECT metadata_table FROM blob_metadata) AS has_metadata,
             target_database IN (SELECT tenant FROM {sql.DISTINCT_TENANT_UNITS} WHERE unit IS NOT NULL)
                 AS has_units
      FROM (SELECT *, string_split(table_name, '.') AS parts FROM table_config))
"""


def enabled_tables(
    spark: SparkSession,
    data_dir: str,
    tenant: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Return the tables that a run would process, with their current row counts."""
    config, target = read_tables(spark, data_dir, "table_config", "target_blobs")
    active_configs = configs.select_active_configs(config, tenant, table)
    counts = configs.with_row_counts(active_configs, {"held_rows": target})
    return counts.select("table_name", "target_database", "source_table", "held_rows")


ENABLED_TABLES_SQL = f"""
SELECT table_name, target_database, source_table, count(stream_id) AS held_rows
FROM table_config LEFT JOIN target_blobs USING (table_name) WHERE {sql.ENABLED} GROUP BY ALL
"""


def distinct_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the enabled tables and their total rows for each enabled tenant."""
    return (
        enabled_tables(spark, data_dir)
        .groupBy("target_database")
        .agg(expr("count(*) AS table_count"), expr("sum(held_rows) AS held_rows"))
    )


DISTINCT_TARGETS_SQL = f"""
SELECT target_database, count(DISTINCT table_name) AS table_count, count(stream_id) AS held_rows
FROM table_config LEFT JOIN target_blobs USING (table_name) WHERE {sql.ENABLED} GROUP BY ALL
"""


def database_role_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tables that depend on each database, by role (source, target or metadata)."""
    return configs.database_roles(read_table(spark, data_dir, "table_config"))


DATABASE_ROLE_COUNTS_SQL = f"""
SELECT database_name, count(*) AS tables_affected,
       count(*) FILTER (source_database = database_name) AS as_source,
       count(*) FILTER (target_database = database_name) AS as_target,
       count(*) FILTER (metadata_database = database_name) AS as_metadata,
       count(*) FILTER (target_database = database_name AND {sql.ENABLED}) > 0 AS is_enabled_tenant
FROM (SELECT DISTINCT unnest([{_DATABASES_SQL}]) AS database_name FROM table_config)
JOIN table_config ON database_name IN ({_DATABASES_SQL})
GROUP BY database_name
"""


def window_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each enabled table's next Delta and Full windows, with their metadata row counts."""
    config, metadata = read_tables(spark, data_dir, "table_config", "blob_metadata")
    return next_windows(configs.select_active_configs(config), metadata, NOW)


WINDOW_BOUNDS_SQL = f"""
SELECT table_name, run_type, window_start, window_end,
       count(*) FILTER ({sql.CHANGE_TIME} > window_start AND {sql.CHANGE_TIME} <= window_end)
           AS metadata_rows
FROM (SELECT 'Delta' AS run_type, * FROM {sql.windows()}
      UNION ALL SELECT 'Full', * FROM {sql.windows(start=sql.FULL_START)})
LEFT JOIN blob_metadata USING (metadata_table)
GROUP BY ALL
"""


def watermark_report(
    spark: SparkSession,
    data_dir: str,
    tenant: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Return each stored watermark with the status of the run that set it."""
    return list_watermarks(
        *read_tables(spark, data_dir, "table_config", "runs"), tenant, table
    )


WATERMARK_REPORT_SQL = f"""
SELECT table_name, row_number() OVER (ORDER BY table_name)::INT AS list_position, target_database,
       source_database, metadata_database, {", ".join(WATERMARK_COLUMNS)}, status AS last_run_status
FROM table_config LEFT JOIN runs ON run_id = last_run_id WHERE is_initial_load_done IS NOT NULL
"""


def watermark_reset(
    spark: SparkSession,
    data_dir: str,
    to: datetime = NEW_YEAR,
    tenant: str | None = RESET_TENANT,
    table: str | None = None,
) -> DataFrame:
    """Reset the selected watermarks and return all watermarks with their old and new values."""
    warehouse = create_sandbox(spark, data_dir, ["table_config"])
    watermarks = maintenance.reset_watermarks(warehouse, to, tenant, table, apply=True)
    return watermarks.select(
        "table_name", "was_reset", "previous_high_water", *WATERMARK_COLUMNS
    )


WATERMARK_RESET_SQL = f"""
SELECT table_name, target_database = '{RESET_TENANT}' AS was_reset,
       last_high_water AS previous_high_water,
       if(was_reset, TIMESTAMP '{NEW_YEAR}', last_high_water) AS last_high_water,
       if(was_reset, NULL, last_run_id) AS last_run_id,
       if(was_reset, NULL, last_run_completed_at) AS last_run_completed_at,
       was_reset OR is_initial_load_done AS is_initial_load_done
FROM table_config c WHERE c.is_initial_load_done IS NOT NULL
"""


def watermark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync watermarks with the progress log and return them all, flagging those that advanced."""
    warehouse = create_sandbox(spark, data_dir, ["table_config", "run_steps"])
    watermarks = maintenance.catch_up_watermarks(warehouse)
    return watermarks.select("table_name", "advanced", *WATERMARK_COLUMNS)


WATERMARK_ADVANCE_SQL = """
WITH completed AS (FROM run_steps WHERE status = 'Completed' AND step_number IN (1, 2, 3)),
finishes AS (
    FROM completed
    SEMI JOIN (SELECT run_id, table_name FROM completed GROUP BY ALL
               HAVING count(DISTINCT step_number) = 3) USING (run_id, table_name)
    WHERE step_number = 3 AND window_end IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name
        ORDER BY batch_completed_at DESC, run_id DESC, batch_number DESC) = 1)
SELECT table_name,
       coalesce(batch_completed_at > coalesce(last_run_completed_at, '-infinity'), false)
           AS advanced,
       if(advanced, window_end, last_high_water) AS last_high_water,
       if(advanced, run_id, last_run_id) AS last_run_id,
       if(advanced, batch_completed_at, last_run_completed_at) AS last_run_completed_at,
       if(advanced, true, is_initial_load_done) AS is_initial_load_done
FROM table_config LEFT JOIN finishes USING (table_name)
"""


def purge_preview(
    spark: SparkSession, data_dir: str, database: str = RETIRING_DATABASE
) -> DataFrame:
    """Dry-run a purge: list the configs that use a database, with their dependent row counts."""
    return maintenance.preview_purge(
        create_sandbox(spark, data_dir, PURGE_TABLES), database
    ).configs


PURGE_PREVIEW_SQL = f"""
SELECT table_name, source_database = '{RETIRING_DATABASE}' AS as_source,
       target_database = '{RETIRING_DATABASE}' AS as_target,
       metadata_database = '{RETIRING_DATABASE}' AS as_metadata, is_active,
       (SELECT count(*) FROM run_steps WHERE table_name = c.table_name) AS step_rows,
       (SELECT count(*) FROM parent_queue WHERE table_name = c.table_name) AS queue_rows,
       (SELECT count(*) FROM deletion_log WHERE table_name = c.table_name) AS deletion_rows,
       is_initial_load_done IS NOT NULL AS has_watermark
FROM table_config c WHERE '{RETIRING_DATABASE}' IN ({_DATABASES_SQL})
"""


def purge_cascade(
    spark: SparkSession, data_dir: str, database: str = PURGED_DATABASE
) -> DataFrame:
    """Purge a database from all control tables at once; return deleted and remaining row counts."""
    return maintenance.purge_database(
        create_sandbox(spark, data_dir, PURGE_TABLES), database
    )


PURGE_CASCADE_SQL = f"""
WITH affected AS (
    SELECT table_name FROM table_config WHERE '{PURGED_DATABASE}' IN ({_DATABASES_SQL}))
SELECT control_table, count(*) FILTER (goes) AS rows_deleted,
       count(*) FILTER (NOT goes) AS rows_left
FROM (SELECT 'run_steps' AS control_table, table_name IN (FROM affected) AS goes FROM run_steps
      UNION ALL SELECT 'parent_queue', table_name IN (FROM affected) FROM parent_queue
      UNION ALL SELECT 'deletion_log', table_name IN (FROM affected) FROM deletion_log
      UNION ALL SELECT 'table_config', table_name IN (FROM affected) FROM table_config
      UNION ALL SELECT 'watermarks', table_name IN (FROM affected) FROM table_config
                WHERE is_initial_load_done IS NOT NULL
      UNION ALL SELECT 'tenants', target_database = '{PURGED_DATABASE}' FROM table_config
                WHERE tenant_extract IS NOT NULL GROUP BY target_database)
GROUP BY control_table HAVING rows_deleted > 0
"""


def store_cutover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cut all tenants over to a restored copy of the blob store and return all configs."""
    warehouse = create_sandbox(spark, data_dir, PURGE_TABLES)
    report = maintenance.cut_over(
        warehouse, OLD_DATABASES, RESTORED_DATABASE, RESTORE_POINT, NOW
    )
    return report.select(
        "table_name",
        "was_moved",
        "source_database",
        "metadata_database",
        "last_high_water",
        "log_rows_purged",
        "configs_kept",
        "tenant_extract",
    )


STORE_CUTOVER_SQL = f"""
WITH logs AS (
    SELECT table_name FROM run_steps UNION ALL SELECT table_name FROM parent_queue
    UNION ALL SELECT table_name FROM deletion_log)
SELECT table_name, was_moved,
       if(source_database IN {OLD_DATABASES}, '{RESTORED_DATABASE}', source_database)
           AS source_database,
       if(metadata_database IN {OLD_DATABASES}, '{RESTORED_DATABASE}', metadata_database)
           AS metadata_database,
       if(was_moved, TIMESTAMP '{RESTORE_POINT}', last_high_water) AS last_high_water,
       (SELECT count(*) FROM logs WHERE table_name = c.table_name AND was_moved) AS log_rows_purged,
       count(*) FILTER (NOT was_moved) OVER tenant AS configs_kept,
       coalesce(bool_and(tenant_extract) OVER tenant, nullif(bool_or(was_moved) OVER tenant, false))
           AS tenant_extract
FROM (SELECT *, list_has_any([{_DATABASES_SQL}], {list(OLD_DATABASES)}) AS was_moved
      FROM table_config) c
WINDOW tenant AS (PARTITION BY target_database)
"""
