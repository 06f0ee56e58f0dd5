"""Folder hierarchy queries over the source blob store and staged deliveries."""

from pyspark.sql import DataFrame, SparkSession

from ferryline.operators import hierarchy
from ferryline.operators.filters import drop_excluded_blobs
from ferryline.queries import sql_parts as sql
from ferryline.queries.scenario import EXCLUDED_FOLDER_ID
from ferryline.sources.tables import read_table, read_tables

_PARENT_JOIN_SQL = (
    "p.source_table = c.source_table AND p.path_locator = c.parent_path_locator"
)
_PARENT_IN_TARGET_SQL = """EXISTS (
    FROM target_blobs WHERE table_name = c.table_name AND path_locator = c.parent_path_locator)"""


def parent_self_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each blob to its parent, dropping blobs that have none."""
    joined_df = hierarchy.with_parent(read_table(spark, data_dir, "source_blobs"))
    output_columns = ["stream_id", "source_table", "name", "parent_id", "parent_name"]
    return joined_df.filter("parent_id IS NOT NULL").select(output_columns)


PARENT_SELF_JOIN_SQL = f"""
SELECT c.stream_id, c.source_table, c.name, p.stream_id AS parent_id, p.name AS parent_name
FROM source_blobs c JOIN source_blobs p ON {_PARENT_JOIN_SQL}
"""


def exclude_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter out the excluded folder as extracts do, leaving its children with a null parent ID."""
    blobs = drop_excluded_blobs(
        read_table(spark, data_dir, "source_blobs"), [EXCLUDED_FOLDER_ID]
    )
    output_columns = ["stream_id", "source_table", "parent_path_locator", "parent_id"]
    return hierarchy.with_parent(blobs).select(output_columns)


EXCLUDE_IDS_SQL = f"""
SELECT c.stream_id, c.source_table, c.parent_path_locator, p.stream_id AS parent_id
FROM {sql.NON_EXCLUDED_BLOBS} c LEFT JOIN {sql.NON_EXCLUDED_BLOBS} p ON {_PARENT_JOIN_SQL}
"""


def folder_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each blob's full path from folder names, as it would appear on a file share."""
    return hierarchy.readable_paths(read_table(spark, data_dir, "source_blobs"))


FOLDER_PATHS_SQL = f"""
WITH RECURSIVE descended AS (
    SELECT stream_id, source_table, path_locator, coalesce(name, '') AS full_path,
           1 AS chain_length, stream_id AS top_id, parent_path_locator IS NULL AS is_rooted
    FROM source_blobs c ANTI JOIN source_blobs p ON {_PARENT_JOIN_SQL}
    UNION ALL
    SELECT c.stream_id, c.source_table, c.path_locator, full_path || '/' || coalesce(c.name, ''),
           chain_length + 1, top_id, is_rooted
    FROM descended p JOIN source_blobs c ON {_PARENT_JOIN_SQL})
SELECT stream_id, full_path, chain_length, top_id, is_rooted FROM descended
"""


def folder_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the file count, folder count, total bytes and depth of each folder's subtree."""
    return hierarchy.folder_totals(read_table(spark, data_dir, "source_blobs"))


FOLDER_ROLLUP_SQL = f"""
WITH RECURSIVE below AS (
    SELECT stream_id, source_table, path_locator, NULL::BOOLEAN AS is_directory,
           0::BIGINT AS size, 0 AS level
    FROM source_blobs WHERE source_blobs.is_directory
    UNION ALL
    SELECT p.stream_id, c.source_table, c.path_locator, c.is_directory,
           octet_length(c.file_stream), level + 1
    FROM below p JOIN source_blobs c ON {_PARENT_JOIN_SQL})
SELECT stream_id, source_table, count(*) FILTER (NOT is_directory) AS file_count,
       count(*) FILTER (is_directory) AS folder_count, sum(size)::BIGINT AS total_bytes,
       max(level) AS levels_below
FROM below GROUP BY ALL
"""


def parent_first_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a load order for each delivery that puts folders before their children."""
    return hierarchy.load_order(read_table(spark, data_dir, "staged_blobs"))


PARENT_FIRST_ORDER_SQL = f"""
SELECT run_id, table_name, stream_id,
       (len(string_split(path_locator, '/')) - 2)::INT AS depth, step,
       row_number() OVER (PARTITION BY run_id, table_name ORDER BY depth, step, stream_id)
           AS load_position
FROM {sql.STAGED}
"""


def orphan_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return staged rows whose parent folder is missing from both their delivery and the target."""
    return hierarchy.orphans(
        *read_tables(spark, data_dir, "staged_blobs", "target_blobs")
    )


ORPHAN_CHECK_SQL = f"""
SELECT run_id, table_name, stream_id, parent_path_locator,
       count(*) OVER (PARTITION BY run_id, table_name, parent_path_locator) AS siblings
FROM {sql.STAGED} c
WHERE parent_path_locator IS NOT NULL AND NOT {_PARENT_IN_TARGET_SQL} AND NOT EXISTS (
    FROM staged_blobs
    WHERE run_id = c.run_id AND table_name = c.table_name AND path_locator = c.parent_path_locator)
"""


def orphan_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each staged row a load wave, or flag it as blocked by a missing ancestor."""
    return hierarchy.load_waves(
        *read_tables(spark, data_dir, "staged_blobs", "target_blobs")
    )


ORPHAN_CLOSURE_SQL = f"""
WITH RECURSIVE loaded AS (
    SELECT run_id, table_name, stream_id, path_locator, 1 AS wave FROM staged_blobs c
    WHERE parent_path_locator IS NULL OR {_PARENT_IN_TARGET_SQL}
    UNION
    SELECT c.run_id, c.table_name, c.stream_id, c.path_locator, wave + 1
    FROM loaded p JOIN staged_blobs c ON c.run_id = p.run_id AND c.table_name = p.table_name
     AND c.parent_path_locator = p.path_locator)
SELECT run_id, table_name, stream_id, min(wave) AS wave, min(wave) IS NULL AS blocked
FROM staged_blobs LEFT JOIN loaded USING (run_id, table_name, stream_id) GROUP BY ALL
"""
