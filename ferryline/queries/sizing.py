"""Estimates and models for choosing buffers, batch sizes and stripe counts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ferryline.operators import sizing
from ferryline.sources.tables import read_table, read_tables

ANALYSIS_PERIOD = (datetime(2025, 4, 8), datetime(2025, 6, 24))
FIRST_WEEKLY_RUN = datetime(2025, 4, 8, 4)
WEEKLY_RUNS = 13
CANDIDATE_BUFFER_MINUTES = [0, 60, 240, 1440]


def approx_delta_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct changed records per tenant and week."""
    return sizing.weekly_changes(
        *read_tables(spark, data_dir, "blob_metadata", "tenant_units")
    )


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate change capture lag and compare it with the default safety buffer."""
    return sizing.capture_lag(read_table(spark, data_dir, "blob_metadata"))


def approx_payload_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the file size distribution for each source table."""
    return sizing.payload_sizes(read_table(spark, data_dir, "source_blobs"))


def approx_hot_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find folders whose direct children make up at least 1% of all source blobs."""
    return sizing.hot_folders(read_table(spark, data_dir, "source_blobs"))


APPROX_HOT_FOLDERS_SQL = """
SELECT source_table, parent_path_locator, count(*) AS approx_children
FROM source_blobs WHERE parent_path_locator IS NOT NULL
GROUP BY ALL HAVING 100 * count(*) >= (SELECT count(*) FROM source_blobs)
"""


def safety_buffer_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the changes a quarter's weekly runs would miss or read twice, per candidate buffer."""
    metadata = read_table(spark, data_dir, "blob_metadata")
    return sizing.compute_buffer_tradeoff(
        metadata,
        ANALYSIS_PERIOD,
        FIRST_WEEKLY_RUN,
        WEEKLY_RUNS,
        CANDIDATE_BUFFER_MINUTES,
    )


SAFETY_BUFFER_TRADEOFF_SQL = f"""
WITH versions AS (
    SELECT metadata_table, upper(record_id) AS record, modified_on, min(captured_at) AS readable
    FROM blob_metadata
    WHERE modified_on > '{ANALYSIS_PERIOD[0]}' AND modified_on <= '{ANALYSIS_PERIOD[1]}'
    GROUP BY ALL),
weekly AS (
    SELECT TIMESTAMP '{FIRST_WEEKLY_RUN}' + to_weeks(week) AS start,
           unnest({CANDIDATE_BUFFER_MINUTES}) AS buffer_minutes
    FROM range({WEEKLY_RUNS}) weeks(week)),
readings AS (
    SELECT metadata_table, record, modified_on, buffer_minutes, count(*) FILTER (
        readable <= start AND modified_on <= start - to_minutes(buffer_minutes)
        AND modified_on > start - INTERVAL 7 DAY - to_minutes(2 * buffer_minutes)) AS reads
    FROM versions, weekly GROUP BY ALL)
SELECT metadata_table, buffer_minutes, count(*) AS version_count,
       count(*) FILTER (reads = 0) AS missed, count(*) FILTER (reads = 2) AS read_twice
FROM readings GROUP BY ALL
"""


def batch_duration_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear batch duration model per step: fixed seconds, seconds per row and RMSE."""
    return sizing.batch_costs(read_table(spark, data_dir, "run_steps"))


BATCH_DURATION_MODEL_SQL = """
WITH timed AS (
    SELECT step_number, rows_processed AS size, epoch(batch_completed_at - batch_started_at) AS took
    FROM run_steps WHERE status = 'InProgress'),
lines AS (
    SELECT step_number, covar_pop(took, size) / nullif(var_pop(size), 0) AS seconds_per_row,
           avg(took) - seconds_per_row * avg(size) AS fixed_seconds
    FROM timed GROUP BY step_number)
SELECT step_number, count(*) AS batches, fixed_seconds, seconds_per_row,
       sqrt(avg((took - fixed_seconds - seconds_per_row * size) ** 2)) AS rmse_seconds
FROM timed JOIN lines USING (step_number) GROUP BY ALL
"""
