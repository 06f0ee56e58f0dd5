"""Extract queries: scheduled runs, resumed runs, replays and tenant onboarding."""

import uuid
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from ferryline.errors import ExtractFailed
from ferryline.functions.content import content_md5, size_bytes
from ferryline.operators.configs import select_active_configs, with_qualified_names
from ferryline.operators.constraints import PARENT_FOREIGN_KEY
from ferryline.operators.filters import union_all, apply_optional_filters
from ferryline.operators.run_logs import compute_table_states
from ferryline.operators.selection import (
    Steps,
    all_ancestors,
    direct_parents,
    eligible_children,
)
from ferryline.operators.windows import FULL
from ferryline.plans.delivery import replay
from ferryline.plans.delta import INPUT_TABLES, read_target_blobs
from ferryline.plans.extract import SINGLE_TABLE, run_extract, run_scheduled
from ferryline.plans.failures import COLUMNS, TABLES
from ferryline.plans.migration import move_to_catalog
from ferryline.plans.setup import import_configs, onboard_tenant
from ferryline.queries import sql_parts as sql
from ferryline.queries.scenario import (
    EXCLUDED_FOLDER_ID,
    MAIN_TABLE,
    MAIN_TENANT,
    NEW_YEAR,
    NOW,
    RUN_OPTIONS,
    RUN_TABLES,
    SHARED_UNIT,
    STOPPED_RUN_ID,
    request,
    create_sandbox,
    preview_scheduled_delta,
)
from ferryline.schemas import (
    BLOB_KEY,
    BLOB_KEY_ID_FIRST,
    CONFIG_SETTING_COLUMNS,
    FILE_ATTRIBUTES,
    TABLE_BATCH_KEY,
)
from ferryline.session import make_work_path
from ferryline.sources.warehouse import Warehouse

PAUSED_TENANT = "dravik_store"
MISCONFIGURED_TENANT = "istrel_store"
REPLAYED_TENANT = "corvane_store"
NEW_TENANT = "kelvra_store"
EARLIER_RUN_START = datetime(2025, 6, 27, 4)
SMALL_BATCH = 10
MISNAMED_TABLE_TENANT = "hollen_store"
CORRECTED_TABLE_NAMES = {
    "meta_invoices_old": "meta_invoice_copies",
    "print_archive_old": "print_archive",
}
REPAIRED_RUN_START = datetime(2025, 7, 1, 6)

_VERSIONS_SQL = f"SELECT table_name, stream_id, step, modified_on, {sql.MD5} FROM"


def _select_versions(stored_df: DataFrame) -> DataFrame:
    return stored_df.select(*BLOB_KEY, "step", "modified_on", content_md5())


def _run_allowing_failure(warehouse: Warehouse, **settings: Any) -> str:
    """Run an extract and return its run ID, even if it fails on a config or constraint error."""
    try:
        return run_extract(warehouse, request(**settings)).run_id
    except ExtractFailed as error:
        if error.__cause__ is not None:
            raise
        return error.run_id


def _get_table_outcomes(warehouse: Warehouse, run_id: str, tenant: str) -> DataFrame:
    """Return the run outcome and current watermark for each of a tenant's active tables."""
    states = compute_table_states(
        apply_optional_filters(warehouse.read("run_steps"), run_id=run_id)
    )
    active_configs = select_active_configs(warehouse.read("table_config"), tenant)
    return active_configs.join(states, "table_name", "left").selectExpr(
        "table_name",
        "coalesce(table_state, 'NotRun') AS outcome",
        "last_high_water AS high_water",
    )


def extract_all_tenants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled extract for all enabled tenants and return the appended rows."""
    warehouse = create_sandbox(spark, data_dir)
    initial_snapshot = warehouse.snapshot()
    run_scheduled(warehouse, **RUN_OPTIONS)
    appended_df = warehouse.snapshot().newer_than(initial_snapshot).read("target_blobs")
    return appended_df.select(
        "tenant", *BLOB_KEY, "step", "path_locator", "modified_on", content_md5()
    )


EXTRACT_ALL_TENANTS_SQL = f"""
SELECT target_database AS tenant, table_name, stream_id, step, path_locator, modified_on, {sql.MD5}
FROM {sql.moved(sql.windows())} JOIN table_config USING (table_name)
"""


def extract_delta(
    spark: SparkSession, data_dir: str, tenant: str = PAUSED_TENANT
) -> DataFrame:
    """Return the rows appended by a Delta run for one tenant, even if its extract flag is off."""
    stored_df = run_extract(
        create_sandbox(spark, data_dir), request(tenant=tenant)
    ).stored
    return stored_df.select(
        *BLOB_KEY, "step", "path_locator", "modified_on", content_md5()
    )


EXTRACT_DELTA_SQL = f"""
SELECT table_name, stream_id, step, path_locator, modified_on, {sql.MD5}
FROM {sql.moved(sql.windows(f"is_active AND target_database = '{PAUSED_TENANT}'"))}
"""


def extract_single_table(
    spark: SparkSession, data_dir: str, table: str = MAIN_TABLE
) -> DataFrame:
    """Incrementally load one table and return all its rows, with ``step`` set only on new ones."""
    warehouse = create_sandbox(spark, data_dir)
    run_id = run_scheduled(warehouse, SINGLE_TABLE, table, **RUN_OPTIONS)
    step = when(col("run_id") == run_id, col("step")).alias("step")
    return apply_optional_filters(
        warehouse.read("target_blobs"), table_name=table
    ).select("stream_id", step, "modified_on", content_md5(), *FILE_ATTRIBUTES)


EXTRACT_SINGLE_TABLE_SQL = f"""
SELECT stream_id, step, modified_on, {sql.MD5}, {sql.ATTRIBUTES}
FROM (FROM {sql.moved(sql.windows())} UNION ALL BY NAME FROM target_blobs)
WHERE table_name = '{MAIN_TABLE}'
"""


def extract_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows appended by a Full run, which ignores watermarks and looks back 25 years."""
    return _select_versions(
        run_extract(create_sandbox(spark, data_dir), request(run_type=FULL)).stored
    )


EXTRACT_FULL_SQL = f"{_VERSIONS_SQL} {sql.moved(sql.windows(start=sql.FULL_START))}"


def extract_single_unit(
    spark: SparkSession, data_dir: str, unit: str = SHARED_UNIT
) -> DataFrame:
    """Extract one business unit's changes and return the rows appended for its tenants."""
    return _select_versions(
        run_extract(create_sandbox(spark, data_dir), request(unit=unit)).stored
    )


EXTRACT_SINGLE_UNIT_SQL = f"""
{_VERSIONS_SQL} {sql.moved(sql.windows(), only=f"business_unit = '{SHARED_UNIT}'")}
"""


def extract_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the scheduled extract and return each step's window, row count and total bytes."""
    return preview_scheduled_delta(spark, data_dir).preview()


EXTRACT_PREVIEW_SQL = f"""
SELECT table_name, step, window_start, window_end, count(stream_id) AS row_count,
       coalesce(sum(octet_length(file_stream)), 0)::BIGINT AS total_bytes
FROM (SELECT *, unnest([1, 2, 3]) AS step FROM {sql.windows()})
LEFT JOIN {sql.moved(sql.windows())} USING (table_name, step)
GROUP BY ALL
"""


def batch_running_total(
    spark: SparkSession, data_dir: str, batch_size: int = SMALL_BATCH
) -> DataFrame:
    """Run without config validation and return the logged batches, running totals and summaries."""
    warehouse = create_sandbox(spark, data_dir, INPUT_TABLES)
    run_extract(warehouse, request(batch_size=batch_size, checks=()))
    return warehouse.read("run_steps").select(
        *TABLE_BATCH_KEY, "status", "rows_processed", "total_rows_processed"
    )


BATCH_RUNNING_TOTAL_SQL = f"""
WITH steps AS (SELECT table_name, step, row_count FROM ({EXTRACT_PREVIEW_SQL})),
batches AS (
    SELECT table_name, step, position // {SMALL_BATCH} + 1 AS batch, count(*) AS size
    FROM (SELECT *, unnest(range(row_count)) AS position FROM steps) GROUP BY ALL
    UNION ALL
    SELECT table_name, step, ceil(row_count / {SMALL_BATCH}) + 1, 0 FROM steps WHERE step <> 2)
SELECT table_name, step::TINYINT AS step_number, batch::INT AS batch_number,
       'InProgress' AS status, size AS rows_processed,
       sum(size) OVER (PARTITION BY table_name, step ORDER BY batch)::BIGINT AS total_rows_processed
FROM batches
UNION ALL SELECT table_name, step::TINYINT, 0, 'Completed', 0, row_count FROM steps
"""


def extract_resume(
    spark: SparkSession, data_dir: str, run_id: str = STOPPED_RUN_ID
) -> DataFrame:
    """Resume a run's incomplete steps using its logged windows and return the appended rows."""
    stored_df = run_extract(
        create_sandbox(spark, data_dir), request(run_id=run_id)
    ).stored
    return stored_df.select(*BLOB_KEY, "step", content_md5())


_LOGGED_SQL = f"FROM run_steps WHERE run_id = '{STOPPED_RUN_ID}'"
_NOT_COMPLETED_SQL = (
    f"table_name NOT IN (SELECT table_name {_LOGGED_SQL} AND status = 'Completed'"
)
_RESUMED_WINDOWS_SQL = f"""(
    SELECT *, coalesce(logged_start, {sql.DELTA_START}) AS window_start
    FROM (SELECT *, coalesce(logged_end, run_started_at - {sql.BUFFER}) AS window_end
          FROM table_config JOIN runs ON run_id = '{STOPPED_RUN_ID}'
          LEFT JOIN (SELECT table_name, min(window_start) AS logged_start,
                            max(window_end) AS logged_end
                     {_LOGGED_SQL} GROUP BY ALL) USING (table_name)
          WHERE {sql.ENABLED}))"""
_RESUMED_ROWS_SQL = sql.moved(
    _RESUMED_WINDOWS_SQL,
    roots=f"eligible WHERE parent_path_locator IS NULL AND {_NOT_COMPLETED_SQL} AND step_number = 1)",
    folders=f"{sql.parents('eligible')} WHERE {_NOT_COMPLETED_SQL} AND step_number = 2)",
    children=f"eligible WHERE parent_path_locator IS NOT NULL AND {_NOT_COMPLETED_SQL} AND step_number = 3)",
)
EXTRACT_RESUME_SQL = (
    f"SELECT table_name, stream_id, step, {sql.MD5} FROM {_RESUMED_ROWS_SQL}"
)


def extract_error_policy(
    spark: SparkSession, data_dir: str, tenant: str = MISCONFIGURED_TENANT
) -> DataFrame:
    """Extract a misconfigured tenant and return each table's stored outcome and watermark."""
    warehouse = create_sandbox(spark, data_dir)
    run_id = _run_allowing_failure(
        warehouse, tenant=tenant, keep_going=False, checks=[COLUMNS]
    )
    run_record = apply_optional_filters(warehouse.read("runs"), run_id=run_id).first()
    return _get_table_outcomes(warehouse, run_id, tenant).withColumn(
        "run_status", lit(run_record.status)
    )


EXTRACT_ERROR_POLICY_SQL = f"""
WITH checked AS (
    SELECT *, NOT ({sql.HAS_VALID_COLUMNS}) AS broken, coalesce((
        SELECT is_fatal FROM error_rules
        WHERE coalesce(applies_to_table = table_name, true) AND coalesce(applies_to_step = 1, true)
          AND coalesce(error_number = 207, true)
          AND coalesce('Unknown column' ILIKE message_pattern, true)
        ORDER BY applies_to_table IS NULL, applies_to_step IS NULL, error_number IS NULL,
                 message_pattern IS NULL, rule_id LIMIT 1), true) AS fatal
    FROM table_config WHERE is_active AND target_database = '{MISCONFIGURED_TENANT}'),
stopped AS (SELECT *, min(table_name) FILTER (broken AND fatal) OVER () AS stop FROM checked)
SELECT table_name,
       CASE WHEN table_name = stop THEN 'Failed' WHEN table_name > stop THEN 'NotRun'
            WHEN broken THEN 'FailedNonFatal' ELSE 'Completed' END AS outcome,
       if(outcome = 'Completed', TIMESTAMP '{NOW}' - {sql.BUFFER}, last_high_water) AS high_water,
       CASE WHEN stop IS NOT NULL THEN 'Failed'
            WHEN bool_or(broken) OVER () THEN 'SucceededWithErrors'
            ELSE 'Succeeded' END AS run_status
FROM stopped
"""


def extract_config_repair(
    spark: SparkSession, data_dir: str, tenant: str = MISNAMED_TABLE_TENANT
) -> DataFrame:
    """Return per-table outcomes for a run with invalid table names and a rerun after fixing them.

    Watermarks do not advance for failed tables, so the second run loads their entire backlog.
    """
    warehouse = create_sandbox(spark, data_dir, INPUT_TABLES)

    def run_and_summarize(run_number: int, started_at: datetime) -> DataFrame:
        run_id = _run_allowing_failure(
            warehouse,
            tenant=tenant,
            started_at=started_at,
            keep_going=False,
            checks=[TABLES],
        )
        append_stats = (
            apply_optional_filters(warehouse.read("target_blobs"), run_id=run_id)
            .groupBy("table_name")
            .agg(
                count("*").alias("rows_appended"),
                F.sum(size_bytes()).alias("bytes_appended"),
            )
        )
        outcomes = _get_table_outcomes(warehouse, run_id, tenant).join(
            append_stats, "table_name", "left"
        )
        return outcomes.fillna(0).select(
            lit(run_number).alias("run_number"),
            "table_name",
            "outcome",
            *append_stats.columns[1:],
            "high_water",
        )

    first_run_df = run_and_summarize(1, NOW)
    configs = apply_optional_filters(
        warehouse.read("table_config"), target_database=tenant
    )
    corrected_configs = configs.replace(
        CORRECTED_TABLE_NAMES, subset=["source_table", "metadata_table"]
    )
    import_configs(
        warehouse,
        corrected_configs.subtract(configs).select(CONFIG_SETTING_COLUMNS),
        NOW,
    )
    return first_run_df.union(run_and_summarize(2, REPAIRED_RUN_START))


def _repair_outcomes_sql(configs_sql: str, started_at: datetime) -> str:
    config_filter = f"is_active AND target_database = '{MISNAMED_TABLE_TENANT}'"
    return f"""(
    SELECT *, CASE WHEN table_name = stop THEN 'Failed' WHEN table_name > stop THEN 'NotRun'
                   ELSE 'Completed' END AS outcome,
           if(outcome = 'Completed', window_end, last_high_water) AS high_water
    FROM (SELECT *, min(table_name) FILTER (
                        source_table NOT IN (SELECT source_table FROM source_blobs)
                        OR metadata_table NOT IN (SELECT metadata_table FROM blob_metadata))
                    OVER () AS stop
          FROM {sql.windows(config_filter, started_at=started_at, configs=configs_sql)}))"""


_REPAIRED_CONFIG_SQL = f"""(
    SELECT c.* REPLACE (
        coalesce(MAP {CORRECTED_TABLE_NAMES}[c.source_table], c.source_table) AS source_table,
        coalesce(MAP {CORRECTED_TABLE_NAMES}[c.metadata_table], c.metadata_table) AS metadata_table,
        high_water AS last_high_water)
    FROM table_config c JOIN run_1 USING (table_name))"""
_TARGET_AFTER_FIRST_RUN_SQL = "(FROM target_blobs UNION ALL BY NAME FROM rows_1)"
EXTRACT_CONFIG_REPAIR_SQL = f"""
WITH run_1 AS {_repair_outcomes_sql("table_config", NOW)},
rows_1 AS {sql.moved("(FROM run_1 WHERE outcome = 'Completed')")},
run_2 AS {_repair_outcomes_sql(_REPAIRED_CONFIG_SQL, REPAIRED_RUN_START)},
rows_2 AS {sql.moved("(FROM run_2 WHERE outcome = 'Completed')", held=_TARGET_AFTER_FIRST_RUN_SQL)}
SELECT run_number, table_name, outcome, count(stream_id) AS rows_appended,
       coalesce(sum(octet_length(file_stream)), 0)::BIGINT AS bytes_appended, high_water
FROM (SELECT 1 AS run_number, * FROM run_1 UNION ALL SELECT 2, * FROM run_2)
LEFT JOIN (SELECT 1 AS run_number, * FROM rows_1 UNION ALL SELECT 2, * FROM rows_2)
USING (run_number, table_name)
GROUP BY ALL
"""


def extract_batch_error_recovery(
    spark: SparkSession, data_dir: str, batch_size: int = SMALL_BATCH
) -> DataFrame:
    """Run an extract with the parent foreign key enforced, then rerun without the constraint.

    The first run logs and skips batches containing orphans and does not advance those tables'
    watermarks, so the second run loads all skipped rows. Returns one row per stored blob, with
    the ``attempt`` that stored it and, if it caused a batch to fail, that batch and its error.
    """
    warehouse = create_sandbox(spark, data_dir)
    initial_snapshot = warehouse.snapshot()
    run_id = _run_allowing_failure(
        warehouse, batch_size=batch_size, constraints=[PARENT_FOREIGN_KEY]
    )
    run_extract(warehouse, request(batch_size=batch_size))
    changes = warehouse.snapshot().newer_than(initial_snapshot)
    errors = apply_optional_filters(
        changes.read("run_errors"), run_id=run_id
    ).selectExpr(
        "table_name",
        "source_key AS stream_id",
        "batch_number AS failed_batch",
        "error_number",
        "error_scope",
    )
    attempt = when(col("run_id") == run_id, 1).otherwise(2).alias("attempt")
    stored_df = changes.read("target_blobs").select(
        *BLOB_KEY, "step", attempt, content_md5()
    )
    return stored_df.join(errors, BLOB_KEY, "left")


def extract_with_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a Delta extract that also updates stale target blobs and return the upserted rows."""
    stored_df = run_extract(
        create_sandbox(spark, data_dir), request(refresh=True)
    ).stored
    action = expr("if(updated_at IS NULL, 'insert', 'update') AS action")
    return stored_df.select(*BLOB_KEY, action, "step", "modified_on", content_md5())


EXTRACT_WITH_UPDATES_SQL = f"""
SELECT table_name, stream_id, if(t.tenant IS NULL, 'insert', 'update') AS action,
       step, m.modified_on, md5(m.file_stream) AS content_md5
FROM {sql.moved(sql.windows(), held=sql.EMPTY_TARGET)} m
JOIN table_config USING (table_name) LEFT JOIN target_blobs t USING (table_name, stream_id)
WHERE t.tenant IS NULL OR include_updates AND m.modified_on > coalesce(t.modified_on, '-infinity')
"""


def late_data_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows appended by each of two consecutive point-in-time Delta runs.

    Each run reads only the data captured by its start time.
    """
    warehouse = create_sandbox(spark, data_dir)
    return union_all(
        run_extract(
            warehouse, request(started_at=started_at, point_in_time=True)
        ).stored.select(
            *BLOB_KEY, lit(run_number).alias("run_number"), "step", "modified_on"
        )
        for run_number, started_at in enumerate([EARLIER_RUN_START, NOW], 1)
    )


_FIRST_RUN_SQL = sql.moved(
    sql.windows(started_at=EARLIER_RUN_START),
    only=f"captured_at <= '{EARLIER_RUN_START}'",
)
_SECOND_RUN_SQL = sql.moved(
    sql.windows(start=f"TIMESTAMP '{EARLIER_RUN_START}' - 2 * {sql.BUFFER}"),
    only=f"captured_at <= '{NOW}'",
    held="(FROM target_blobs UNION ALL BY NAME FROM first_run)",
)
LATE_DATA_OVERLAP_SQL = f"""
WITH first_run AS {_FIRST_RUN_SQL}
SELECT table_name, stream_id, 1 AS run_number, step, modified_on FROM first_run
UNION ALL SELECT table_name, stream_id, 2, step, modified_on FROM {_SECOND_RUN_SQL}
"""


def _select_visible_permanent_children(
    eligible: DataFrame, blobs: DataFrame
) -> DataFrame:
    excluded_ids = blobs.filter("is_hidden OR is_temporary").select("stream_id")
    return eligible_children(eligible, blobs).join(
        excluded_ids, "stream_id", "left_anti"
    )


def _select_parents_and_grandparents(
    eligible: DataFrame, blobs: DataFrame
) -> DataFrame:
    parents = direct_parents(eligible, blobs)
    return parents.unionByName(direct_parents(parents, blobs))


def custom_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run an extract with custom step selectors and return the appended rows.

    The selectors exclude hidden and temporary children and include grandparents for one table.
    """
    selectors = Steps(
        children=_select_visible_permanent_children,
        parents_by_table={MAIN_TABLE: _select_parents_and_grandparents},
    )
    stored_df = run_extract(
        create_sandbox(spark, data_dir), request(steps=selectors)
    ).stored
    return stored_df.select(*BLOB_KEY, "step", "modified_on")


_CUSTOM_ROWS_SQL = sql.moved(
    sql.windows(),
    folders=f"""(FROM {sql.parents("eligible")} UNION ALL
                 FROM {sql.parents(sql.parents("eligible"))} WHERE table_name = '{MAIN_TABLE}')""",
    children="eligible WHERE NOT (parent_path_locator IS NULL OR is_hidden OR is_temporary)",
)
CUSTOM_STEP_SQL = (
    f"SELECT table_name, stream_id, step, modified_on FROM {_CUSTOM_ROWS_SQL}"
)


def ancestor_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all ancestors in a Delta run and return the appended rows with ancestor distance."""
    result = run_extract(
        create_sandbox(spark, data_dir), request(steps=Steps(parents=all_ancestors))
    )
    return result.stored.join(result.moved, BLOB_KEY_ID_FIRST).select(
        *BLOB_KEY, "step", "distance"
    )


ANCESTOR_CLOSURE_SQL = f"""
WITH RECURSIVE climbed AS (
    SELECT table_name, source_table, stream_id, parent_path_locator, 0 AS distance
    FROM {sql.eligible(sql.windows())}
    UNION
    SELECT c.table_name, p.source_table, p.stream_id, p.parent_path_locator, c.distance + 1
    FROM climbed c JOIN {sql.NON_EXCLUDED_BLOBS} p
      ON p.source_table = c.source_table AND p.path_locator = c.parent_path_locator)
SELECT table_name, stream_id,
       min(CASE WHEN distance > 0 THEN 2 WHEN parent_path_locator IS NULL THEN 1 ELSE 3 END)
           AS step,
       min(distance) AS distance
FROM climbed ANTI JOIN target_blobs USING (table_name, stream_id)
GROUP BY ALL
"""


def replay_window(
    spark: SparkSession,
    data_dir: str,
    tenant: str = REPLAYED_TENANT,
    since: datetime = NEW_YEAR,
) -> DataFrame:
    """Replay a missed time window, write a new export and return the appended rows."""
    export_root = make_work_path(spark, "export")
    return _select_versions(
        replay(
            create_sandbox(spark, data_dir), request(tenant=tenant), since, export_root
        ).stored
    )


_REPLAYED_WINDOWS_SQL = sql.windows(
    f"is_active AND target_database = '{REPLAYED_TENANT}'",
    f"TIMESTAMP '{NEW_YEAR}' - {sql.BUFFER}",
)
REPLAY_WINDOW_SQL = f"{_VERSIONS_SQL} {sql.moved(_REPLAYED_WINDOWS_SQL)}"


def tenant_onboard(
    spark: SparkSession, data_dir: str, tenant: str = NEW_TENANT
) -> DataFrame:
    """Onboard a tenant using another as a template and return the rows of its initial full load."""
    warehouse = create_sandbox(
        spark, data_dir, [name for name in RUN_TABLES if name != "target_blobs"]
    )
    tenant_units = warehouse.read("tenant_units")
    return _select_versions(
        onboard_tenant(
            warehouse, request(tenant=tenant), MAIN_TENANT, tenant_units
        ).stored
    )


_ONBOARDED_WINDOWS_SQL = sql.windows(
    "is_active",
    sql.FULL_START,
    configs=sql.build_seeded_configs(MAIN_TENANT, [NEW_TENANT]),
)
TENANT_ONBOARD_SQL = (
    f"{_VERSIONS_SQL} {sql.moved(_ONBOARDED_WINDOWS_SQL, held=sql.EMPTY_TARGET)}"
)


def catalog_migrate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate to catalog tables, run an extract and return all rows of the named target tables.

    For rows added by the run, ``copied_from`` is the source table name. Database names get a
    unique prefix so that other tables in the catalog are not affected.
    """
    warehouse = create_sandbox(spark, data_dir)
    move_to_catalog(
        warehouse, make_work_path(spark, "catalog"), f"trial_{uuid.uuid4().hex}_"
    )
    run_id = run_extract(warehouse, request(checks=[TABLES, COLUMNS])).run_id
    sources = with_qualified_names(warehouse.read("table_config")).select(
        "table_name", "source_table"
    )
    copied_from = when(col("run_id") == run_id, col("source_table")).alias(
        "copied_from"
    )
    target_df = read_target_blobs(warehouse.snapshot()).select(
        *BLOB_KEY, "run_id", content_md5()
    )
    return target_df.join(sources, "table_name").select(
        *BLOB_KEY, copied_from, "content_md5"
    )


CATALOG_MIGRATE_SQL = f"""
WITH configs AS (
    SELECT *, concat_ws('.', source_database, source_schema, source_table) AS source
    FROM {sql.windows()}),
held AS (FROM target_blobs SEMI JOIN configs USING (table_name)),
sources AS (
    FROM (SELECT table_name AS source, * FROM held
          UNION ALL BY NAME
          FROM (SELECT DISTINCT source, source_table FROM configs)
          JOIN source_blobs USING (source_table)
          WHERE source NOT IN (SELECT table_name FROM configs))
    WHERE stream_id <> '{EXCLUDED_FOLDER_ID}'),
eligible AS (
    SELECT c.table_name, c.source, s.stream_id, s.parent_path_locator, s.file_stream,
           CASE metadata_modified_on_col WHEN 'modified_on' THEN m.modified_on
                                         WHEN 'created_on' THEN m.created_on END AS changed_at
    FROM configs c JOIN blob_metadata m USING (metadata_table)
    JOIN tenant_units u
      ON u.tenant = c.target_database AND upper(u.business_unit) = upper(m.business_unit)
    JOIN sources s ON s.source = c.source AND s.stream_id = upper(
        CASE metadata_id_column WHEN 'record_id' THEN record_id
                                WHEN 'template_id' THEN template_id END)
    WHERE changed_at > window_start AND changed_at <= window_end),
wanted AS (
    SELECT table_name, stream_id, source, file_stream FROM eligible
    UNION
    SELECT e.table_name, p.stream_id, e.source, p.file_stream FROM eligible e
    JOIN sources p ON p.source = e.source AND p.path_locator = e.parent_path_locator)
SELECT table_name, stream_id, source AS copied_from, {sql.MD5}
FROM wanted ANTI JOIN held USING (table_name, stream_id)
UNION ALL SELECT table_name, stream_id, NULL, {sql.MD5} FROM held
"""
