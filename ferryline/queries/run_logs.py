"""Reports on runs and their progress."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_replace, trim

from ferryline.functions.text import name_part, qualify_table_name, quote_name
from ferryline.functions.times import format_time, seconds_between, shift_timestamp
from ferryline.operators import run_logs
from ferryline.operators.lineage import trace_versions
from ferryline.operators.windows import DEFAULT_BUFFER_MINUTES, Lookback
from ferryline.schemas import BATCH_KEY, FAILURE_BATCH, SUMMARY_BATCH
from ferryline.sources.tables import read_table, read_tables

_ALL_STEPS_SQL = """(
    SELECT DISTINCT run_id, table_name, unnest([1, 2, 3])::TINYINT AS step_number FROM run_steps)
    LEFT JOIN run_steps s USING (run_id, table_name, step_number)"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run with its error and failed step counts."""
    return run_logs.summarize_runs(
        *read_tables(spark, data_dir, "runs", "run_steps", "run_errors")
    )


RUN_SUMMARY_SQL = """
SELECT *, (SELECT count(*) FROM run_errors WHERE run_id = r.run_id) AS error_count,
       (SELECT count(*) FROM run_steps
        WHERE run_id = r.run_id AND status IN ('Failed', 'FailedNonFatal', 'Error')) AS failed_steps
FROM runs r
"""


def recent_runs(spark: SparkSession, data_dir: str, limit: int = 50) -> DataFrame:
    """Return the most recently started runs."""
    return run_logs.newest_runs(read_table(spark, data_dir, "runs"), limit)


RECENT_RUNS_SQL = """
SELECT run_id, row_number() OVER (ORDER BY run_started_at DESC, run_id)::INT AS list_position,
       * EXCLUDE (run_id)
FROM runs QUALIFY list_position <= 50
"""


def run_progress(
    spark: SparkSession, data_dir: str, run_id: str | None = None
) -> DataFrame:
    """Return the progress log for one or all runs, numbered by table, step and batch."""
    return run_logs.progress_lines(read_table(spark, data_dir, "run_steps"), run_id)


RUN_PROGRESS_SQL = """
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY table_name, step_number, batch_number)
           AS line_number,
       * EXCLUDE (run_id)
FROM run_steps
"""


def pending_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incomplete steps for each table that a run started."""
    return run_logs.unfinished_steps(*read_tables(spark, data_dir, "runs", "run_steps"))


PENDING_STEPS_SQL = f"""
SELECT run_id, table_name, step_number, r.status AS run_status, count(s.status) > 0 AS was_started,
       coalesce(max(total_rows_processed), 0) AS rows_so_far
FROM {_ALL_STEPS_SQL} LEFT JOIN runs r USING (run_id)
GROUP BY ALL HAVING count(*) FILTER (s.status = 'Completed') = 0
"""


def step_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each step's batch row counts with the total in its summary row."""
    return run_logs.check_step_totals(read_table(spark, data_dir, "run_steps"))


STEP_TOTALS_SQL = f"""
SELECT run_id, table_name, step_number, count(*) FILTER (status = 'InProgress') AS batches,
       coalesce(sum(rows_processed) FILTER (status = 'InProgress'), 0)::BIGINT AS rows_moved,
       count(*) FILTER (status = 'Error') AS skipped_batches,
       max(total_rows_processed) FILTER (batch_number = 0 AND status = 'Completed') AS logged_total,
       logged_total = rows_moved AS agrees
FROM {_ALL_STEPS_SQL} GROUP BY run_id, table_name, step_number
"""


def window_gap_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each table's completed windows into contiguous intervals and report the gaps."""
    return run_logs.covered_stretches(read_table(spark, data_dir, "run_steps"))


WINDOW_GAP_AUDIT_SQL = """
WITH finished AS (
    FROM run_steps WHERE step_number = 3 AND status = 'Completed' AND window_start < window_end),
openings AS (
    SELECT DISTINCT table_name, window_start AS covered_from FROM finished w
    WHERE NOT EXISTS (FROM finished WHERE table_name = w.table_name
                      AND window_start < w.window_start AND window_end >= w.window_start))
SELECT w.table_name, covered_from, max(window_end) AS covered_to, count(*) AS window_count,
       lag(max(window_end)) OVER (PARTITION BY w.table_name ORDER BY covered_from) AS gap_from
FROM finished w ASOF JOIN openings o ON o.table_name = w.table_name AND window_start >= covered_from
GROUP BY w.table_name, covered_from
"""


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that started on a table while another run was still writing to it."""
    return run_logs.concurrent_writers(read_table(spark, data_dir, "run_steps"))


OVERLAPPING_RUNS_SQL = """
WITH spans AS (
    SELECT run_id, table_name, min(batch_started_at) AS started_at,
           max(batch_completed_at) AS ended_at
    FROM run_steps GROUP BY ALL)
SELECT s.*, count(*) AS open_runs
FROM spans s JOIN spans o ON o.table_name = s.table_name AND o.run_id <> s.run_id
 AND o.started_at <= s.started_at AND o.ended_at > s.started_at
GROUP BY ALL
"""


def run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each target blob to the runs whose completed windows cover its change time."""
    return trace_versions(
        *read_tables(spark, data_dir, "target_blobs", "run_steps", "runs")
    )


RUN_LINEAGE_SQL = """
SELECT t.*, run_type, requested_by
FROM (SELECT t.table_name, stream_id, modified_on, count(s.run_id) AS covering_windows,
             first(s.run_id ORDER BY batch_completed_at, s.run_id) AS first_run_id,
             min(batch_completed_at) AS finished_at
      FROM target_blobs t
      LEFT JOIN (FROM run_steps WHERE step_number = 3 AND status = 'Completed') s
        ON s.table_name = t.table_name AND modified_on > window_start AND modified_on <= window_end
      GROUP BY ALL) t
LEFT JOIN runs ON run_id = first_run_id
"""


def qualified_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and validate the three-part table names in the progress log."""
    parts = [name_part("table_name", from_right) for from_right in (3, 2, 1)]
    return (
        read_table(spark, data_dir, "run_steps")
        .groupBy("table_name")
        .count()
        .select(
            "table_name",
            *parts,
            qualify_table_name(*parts).eqNullSafe(col("table_name")),
            "count",
        )
        .toDF(
            "table_name",
            "name_database",
            "name_schema",
            "name_table",
            "is_sound",
            "log_rows",
        )
    )


QUALIFIED_NAMES_SQL = """
SELECT table_name, nullif(parts[-3], '') AS name_database, nullif(parts[-2], '') AS name_schema,
       nullif(parts[-1], '') AS name_table,
       len(parts) = 3 AND NOT list_contains(parts, '') AS is_sound, log_rows
FROM (SELECT table_name, string_split(table_name, '.') AS parts, count(*) AS log_rows
      FROM run_steps GROUP BY ALL)
"""


def date_arithmetic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's duration and window bounds, given the default buffer and no watermark."""
    lookback = Lookback()
    window_end = shift_timestamp("run_started_at", "MINUTE", -DEFAULT_BUFFER_MINUTES)
    duration_seconds = seconds_between(col("run_started_at"), col("run_completed_at"))
    return read_table(spark, data_dir, "runs").select(
        "run_id",
        window_end.alias("window_end"),
        shift_timestamp(window_end, "DAY", -lookback.first_delta_days).alias(
            "first_delta_start"
        ),
        shift_timestamp(window_end, "YEAR", -lookback.full_years).alias("full_start"),
        duration_seconds.cast("double").alias("seconds_taken"),
    )


DATE_ARITHMETIC_SQL = """
SELECT run_id, run_started_at - INTERVAL 240 MINUTE AS window_end,
       window_end - INTERVAL 365 DAY AS first_delta_start,
       window_end - INTERVAL 25 YEAR AS full_start,
       date_diff('microsecond', run_started_at, run_completed_at) / 1e6 AS seconds_taken
FROM runs
"""


def date_formatting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each completed table's window and completion time for consumer notifications."""
    steps = read_table(spark, data_dir, "run_steps")
    return steps.filter(f"step_number = 3 AND batch_number = {SUMMARY_BATCH}").select(
        "run_id",
        "table_name",
        format_time("window_start", "iso").alias("changed_after"),
        format_time("window_end", "iso").alias("changed_through"),
        format_time("batch_completed_at", "plain").alias("finished_at"),
        format_time("batch_completed_at", "stamp").alias("file_stamp"),
    )


DATE_FORMATTING_SQL = """
SELECT run_id, table_name, strftime(window_start, '%Y-%m-%dT%H:%M:%S.%g') AS changed_after,
       strftime(window_end, '%Y-%m-%dT%H:%M:%S.%g') AS changed_through,
       strftime(batch_completed_at, '%Y-%m-%d %H:%M:%S') AS finished_at,
       strftime(batch_completed_at, '%Y%m%d_%H%M') AS file_stamp
FROM run_steps WHERE step_number = 3 AND batch_number = 0
"""


def null_case_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each progress log row with its step name, entry type and error message or row total."""
    return read_table(spark, data_dir, "run_steps").selectExpr(
        *BATCH_KEY,
        """CASE step_number WHEN 1 THEN 'roots' WHEN 2 THEN 'parents' WHEN 3 THEN 'children'
                            ELSE 'set-up' END AS step_name""",
        f"""CASE batch_number WHEN {SUMMARY_BATCH} THEN 'summary'
                              WHEN {FAILURE_BATCH} THEN 'failure'
                              ELSE 'batch ' || CAST(batch_number AS STRING) END AS entry""",
        "coalesce(error_message, CAST(total_rows_processed AS STRING) || ' rows so far') AS note",
    )


NULL_CASE_CAST_SQL = """
SELECT run_id, table_name, step_number, batch_number,
       coalesce(MAP {1: 'roots', 2: 'parents', 3: 'children'}[step_number], 'set-up') AS step_name,
       coalesce(MAP {0: 'summary', 999999: 'failure'}[batch_number], 'batch ' || batch_number)
           AS entry,
       coalesce(error_message, total_rows_processed || ' rows so far') AS note
FROM run_steps
"""


def string_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format errors for alerting: quote the table name and put the full message on one line."""
    normalized_message = trim(regexp_replace("error_message", r"[ \t\r\n]+", " "))
    return read_table(spark, data_dir, "run_errors").select(
        "error_id",
        quote_name("table_name").alias("quoted_table"),
        normalized_message.alias("message"),
    )


STRING_CLEANUP_SQL = r"""
SELECT error_id, '[' || replace(table_name, ']', ']]') || ']' AS quoted_table,
       trim(regexp_replace(error_message, '[ \t\r\n]+', ' ', 'g'), ' ') AS message
FROM run_errors
"""
