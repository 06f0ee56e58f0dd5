"""Shared DuckDB SQL fragments used to build the queries' reference statements."""

from datetime import datetime

from ferryline.queries.scenario import EXCLUDED_FOLDER_ID, NOW
from ferryline.schemas import FILE_ATTRIBUTES

ATTRIBUTES = ", ".join(FILE_ATTRIBUTES)
MD5 = "md5(file_stream) AS content_md5"
ENABLED = "is_active AND tenant_extract"
BUFFER = "to_minutes(safety_buffer_minutes)"
DELTA_START = f"coalesce(last_high_water - {BUFFER}, window_end - INTERVAL 365 DAY)"
FULL_START = "window_end - INTERVAL 25 YEAR"
GUID = "'[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}'"
HAS_VALID_COLUMNS = """metadata_id_column IN ('record_id', 'template_id')
    AND metadata_modified_on_col IN ('modified_on', 'created_on')"""
CHANGED_BLOB_ID = """upper(CASE metadata_id_column
    WHEN 'record_id' THEN record_id WHEN 'template_id' THEN template_id END)"""
CHANGE_TIME = """CASE metadata_modified_on_col
    WHEN 'modified_on' THEN modified_on WHEN 'created_on' THEN created_on END"""
NON_EXCLUDED_BLOBS = (
    f"(SELECT * FROM source_blobs WHERE stream_id <> '{EXCLUDED_FOLDER_ID}')"
)
DISTINCT_TENANT_UNITS = (
    "(SELECT DISTINCT tenant, upper(business_unit) AS unit FROM tenant_units)"
)
STAGED = "(SELECT DISTINCT * FROM staged_blobs)"
EMPTY_TARGET = "(SELECT * FROM target_blobs WHERE false)"
NEWEST_FIRST = "modified_on DESC NULLS LAST, received_at NULLS FIRST, run_id"

LATEST_VERSIONS = f"""(
    SELECT *, bool_or(run_id IS NULL) OVER blob AS was_held,
           bool_or(run_id IS NOT NULL) OVER blob AS was_staged
    FROM (FROM target_blobs UNION ALL BY NAME FROM staged_blobs)
    WINDOW blob AS (PARTITION BY table_name, stream_id)
    QUALIFY row_number() OVER (PARTITION BY table_name, stream_id ORDER BY {NEWEST_FIRST}) = 1)"""

RULE_MATCHES = """(
    SELECT e.error_id, e.occurred_at, r.rule_id, r.is_fatal, r.error_scope,
           row_number() OVER (PARTITION BY e.error_id ORDER BY
               r.applies_to_table IS NULL, r.applies_to_step IS NULL,
               r.error_number IS NULL, r.message_pattern IS NULL, r.rule_id) = 1 AS decides
    FROM run_errors e JOIN error_rules r
      ON (r.applies_to_table IS NULL OR r.applies_to_table = e.table_name)
     AND (r.applies_to_step IS NULL OR r.applies_to_step = coalesce(e.step_number, 0))
     AND (r.error_number IS NULL OR r.error_number = e.error_number)
     AND (r.message_pattern IS NULL OR e.error_message ILIKE r.message_pattern))"""

CLASSIFIED_ERRORS = f"""(
    SELECT e.*, m.rule_id, coalesce(m.is_fatal, true) AS is_fatal, m.error_scope AS ruled_scope
    FROM run_errors e LEFT JOIN {RULE_MATCHES} m ON m.error_id = e.error_id AND m.decides)"""


def windows(
    predicate: str = ENABLED,
    start: str = DELTA_START,
    started_at: datetime = NOW,
    configs: str = "table_config",
) -> str:
    """Build a subquery that adds extraction window bounds to the matching configs."""
    return f"""(
    SELECT *, {start} AS window_start
    FROM (SELECT *, TIMESTAMP '{started_at}' - {BUFFER} AS window_end
          FROM {configs} WHERE {predicate}))"""


def changes(configs: str) -> str:
    """Build a subquery of the metadata changes for the given configs, with no time filter."""
    return f"""(
    SELECT c.*, m.captured_at, upper(m.business_unit) AS business_unit,
           {CHANGED_BLOB_ID} AS stream_id, {CHANGE_TIME} AS changed_at
    FROM {configs} c JOIN blob_metadata m USING (metadata_table)
    JOIN {DISTINCT_TENANT_UNITS} u ON u.tenant = c.target_database AND u.unit = upper(m.business_unit)
    WHERE {HAS_VALID_COLUMNS} AND {CHANGED_BLOB_ID} IS NOT NULL)"""


def eligible(configs: str, only: str = "true") -> str:
    """Build a subquery of the blobs that changed within their config's window."""
    return f"""(
    SELECT c.table_name, c.modified_on, c.business_unit, b.*
    FROM (SELECT table_name, source_table, stream_id,
                 max(changed_at) AS modified_on, min(business_unit) AS business_unit
          FROM {changes(configs)}
          WHERE changed_at > window_start AND changed_at <= window_end AND {only}
          GROUP BY ALL) c
    JOIN {NON_EXCLUDED_BLOBS} b USING (source_table, stream_id))"""


def parents(children: str) -> str:
    """Build a subquery that returns the direct parent of each row in `children`."""
    return f"""(
    SELECT c.table_name, c.business_unit, p.*
    FROM {children} c JOIN {NON_EXCLUDED_BLOBS} p
      ON p.source_table = c.source_table AND p.path_locator = c.parent_path_locator)"""


def moved(
    configs: str,
    only: str = "true",
    held: str = "target_blobs",
    roots: str = "eligible WHERE parent_path_locator IS NULL",
    folders: str = parents("eligible"),
    children: str = "eligible WHERE parent_path_locator IS NOT NULL",
) -> str:
    """Build a subquery of the rows the three extract steps copy, each skipping existing rows."""
    select_keys = "SELECT table_name, stream_id FROM"
    return f"""(
    WITH eligible AS {eligible(configs, only)},
    held AS ({select_keys} {held}),
    step_1 AS ({select_keys} {roots} EXCEPT FROM held),
    step_2 AS ({select_keys} {folders} EXCEPT FROM held EXCEPT FROM step_1),
    step_3 AS ({select_keys} {children} EXCEPT FROM held EXCEPT FROM step_2)
    SELECT table_name, step, e.modified_on, b.*
    FROM (SELECT *, 1 AS step FROM step_1 UNION ALL SELECT *, 2 FROM step_2
          UNION ALL SELECT *, 3 FROM step_3)
    LEFT JOIN eligible e USING (table_name, stream_id)
    JOIN source_blobs b USING (stream_id))"""


def build_seeded_configs(template_tenant: str, tenants: list[str]) -> str:
    """Build a subquery that clones one template config per source table for each tenant."""
    return f"""(
    SELECT * REPLACE (tenant || '.dbo.' || source_table AS table_name, tenant AS target_database,
                      240 AS safety_buffer_minutes)
    FROM (SELECT *, unnest({tenants}) AS tenant
          FROM (FROM table_config WHERE target_database = '{template_tenant}'
                QUALIFY table_name = min(table_name) OVER (PARTITION BY source_table))))"""
