"""Reports on run headers, the progress log and the error log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    expr,
    inline,
    row_number,
    to_date,
    when,
)

from ferryline.frames import checkpoint
from ferryline.operators.error_rules import ErrorClassifier
from ferryline.operators.filters import union_all, apply_optional_filters
from ferryline.operators.joins import skew_safe_join
from ferryline.operators.ordering import (
    with_running_aggregates,
    deduplicate_by_rank,
    max_before,
    with_row_numbers,
    sum_before,
)
from ferryline.schemas import (
    BATCH_KEY,
    CHILDREN_STEP,
    COPY_STEPS,
    FAILURE_BATCH,
    RUN_HEADER_COLUMNS,
    STEP_KEY,
    SUMMARY_BATCH,
    TABLE_BATCH_KEY,
)

TABLE_RUN_KEY = ["run_id", "table_name"]
ERRORS_PER_SLICE = 10_000


def newest_runs(runs: DataFrame, count: int = 50) -> DataFrame:
    """Return the ``count`` most recently started runs, numbered newest first."""
    order_by = [desc("run_started_at"), asc("run_id")]
    position = row_number().over(Window.orderBy(order_by)).alias("list_position")
    return (
        runs.orderBy(order_by)
        .limit(count)
        .select("run_id", position, *RUN_HEADER_COLUMNS[1:])
    )


def summarize_runs(runs: DataFrame, steps: DataFrame, errors: DataFrame) -> DataFrame:
    """Return each run's header with counts of its errors and its failed or skipped log rows."""
    failed = steps.filter("status IN ('Failed', 'FailedNonFatal', 'Error')")
    return (
        runs.select(RUN_HEADER_COLUMNS)
        .join(
            errors.groupBy("run_id").agg(F.count("*").alias("error_count")),
            "run_id",
            "left",
        )
        .join(
            failed.groupBy("run_id").agg(F.count("*").alias("failed_steps")),
            "run_id",
            "left",
        )
        .fillna(0, ["error_count", "failed_steps"])
    )


def progress_lines(steps: DataFrame, run_id: str | None = None) -> DataFrame:
    """Return each run's log rows, numbered in table, step and batch order."""
    lines = with_row_numbers(
        apply_optional_filters(steps, run_id=run_id),
        ["run_id"],
        TABLE_BATCH_KEY,
        "line_number",
    )
    return lines.select("run_id", "line_number", *steps.drop("run_id").columns)


def _aggregate_by_copy_step(steps: DataFrame, **aggregates: str) -> DataFrame:
    """Compute SQL aggregates for steps 1 to 3 of each table a run started, even unlogged steps."""

    def build_step_struct(step: int) -> str:
        fields = (
            f"{aggregate} FILTER (WHERE step_number = {step}) AS {name}"
            for name, aggregate in aggregates.items()
        )
        return f"struct(CAST({step} AS TINYINT) AS step_number, {', '.join(fields)})"

    all_steps = expr(f"array({', '.join(map(build_step_struct, COPY_STEPS))}) AS steps")
    return (
        steps.groupBy(TABLE_RUN_KEY)
        .agg(all_steps)
        .select(*TABLE_RUN_KEY, inline("steps"))
    )


def unfinished_steps(runs: DataFrame, steps: DataFrame) -> DataFrame:
    """Return the steps a restart would still need to complete for each table a run started."""
    step_stats = _aggregate_by_copy_step(
        steps,
        completions="count_if(status = 'Completed')",
        log_rows="count(*)",
        reached="max(total_rows_processed)",
    )
    return (
        step_stats.filter("completions = 0")
        .join(runs.select("run_id", "status"), "run_id", "left")
        .selectExpr(
            *STEP_KEY,
            "status AS run_status",
            "log_rows > 0 AS was_started",
            "coalesce(reached, 0) AS rows_so_far",
        )
    )


def check_step_totals(steps: DataFrame) -> DataFrame:
    """Sum each step's batch row counts and compare the result with its logged summary total."""
    is_summary = f"batch_number = {SUMMARY_BATCH} AND status = 'Completed'"
    totals = _aggregate_by_copy_step(
        steps,
        batches="count_if(status = 'InProgress')",
        rows_moved="sum(if(status = 'InProgress', rows_processed, 0))",
        skipped_batches="count_if(status = 'Error')",
        logged_total=f"max(if({is_summary}, total_rows_processed, NULL))",
    )
    return totals.fillna(0, "rows_moved").withColumn(
        "agrees", expr("logged_total = rows_moved")
    )


def all_steps_completed() -> Column:
    """Return an aggregate that is true if a run's log rows for a table complete every copy step."""
    checks = (
        f"bool_or(step_number = {step} AND status = 'Completed')" for step in COPY_STEPS
    )
    return expr(" AND ".join(checks))


def compute_table_states(steps: DataFrame) -> DataFrame:
    """Compute the state and progress of each table in each run. Supports streaming input."""
    state = (
        when(expr("bool_or(status = 'Failed')"), "Failed")
        .when(expr("bool_or(status = 'FailedNonFatal')"), "FailedNonFatal")
        .when(all_steps_completed(), "Completed")
        .otherwise("InProgress")
    )
    return steps.groupBy(TABLE_RUN_KEY).agg(
        state.alias("table_state"),
        expr("sum(if(status = 'InProgress', rows_processed, 0)) AS rows_moved"),
        expr("count_if(status = 'Error') AS skipped_batches"),
        expr("max(batch_completed_at) AS last_seen"),
    )


def daily_error_counts(errors: DataFrame, rules: ErrorClassifier) -> DataFrame:
    """Count total and fatal errors per day and table. Supports streaming input."""
    return (
        rules.classify(errors)
        .groupBy(to_date("occurred_at").alias("error_day"), "table_name")
        .agg(
            expr("count(*) AS error_count"),
            expr("count_if(is_fatal) AS fatal_errors"),
            expr("min(if(is_fatal, occurred_at, NULL)) AS first_fatal_at"),
        )
    )


def run_outcomes(
    runs: DataFrame, errors: DataFrame, rules: ErrorClassifier
) -> DataFrame:
    """Derive each run's outcome and fatal messages by classifying its errors with ``rules``."""
    fatal_message = expr("if(is_fatal, error_message, NULL) AS message")
    # Deduplicate first so that each message is collected only once per run.
    messages = (
        rules.classify(errors)
        .groupBy("run_id", fatal_message)
        .agg(expr("count(*) AS errors"), expr("min(error_id) AS first_id"))
    )
    # Concatenate in two stages to bound the collect_list size. The final string still contains
    # all of a run's fatal messages.
    concat_sql = (
        "array_join(sort_array(collect_list((first_id, message))).message, '; ')"
    )
    message_agg = expr(f"if(count(message) > 0, {concat_sql}, NULL) AS message")
    per_slice = messages.groupBy(
        "run_id", expr(f"first_id DIV {ERRORS_PER_SLICE}")
    ).agg(
        expr("sum(if(message IS NULL, 0, errors)) AS fatal"),
        expr("min(first_id) AS first_id"),
        message_agg,
    )
    per_run = per_slice.groupBy("run_id").agg(expr("sum(fatal) AS fatal"), message_agg)
    return runs.join(per_run, "run_id", "left").selectExpr(
        "run_id",
        """CASE WHEN fatal > 0 THEN 'Failed'
                WHEN fatal = 0 THEN 'SucceededWithErrors'
                ELSE 'Succeeded' END AS outcome""",
        "coalesce(fatal, 0) AS fatal_errors",
        "message AS fatal_messages",
    )


def build_failure_rows(
    errors: DataFrame, rules: ErrorClassifier, steps: DataFrame
) -> DataFrame:
    """Convert errors to progress-log rows, each with its step's row count before the error."""
    table_errors = errors.filter("table_name IS NOT NULL").fillna(
        0, ["step_number", "batch_number"]
    )
    classified = rules.classify(
        table_errors.withColumn("in_batch", expr("error_scope = 'Batch'"))
    )
    is_skipped = "in_batch AND NOT is_fatal"
    log_rows = classified.selectExpr(
        *STEP_KEY,
        f"if({is_skipped}, batch_number, {FAILURE_BATCH}) AS batch_number",
        f"if({is_skipped}, 'Error', if(is_fatal, 'Failed', 'FailedNonFatal')) AS status",
        "batch_number AS at_batch",
        "error_id",
        "error_message",
    )
    failures = checkpoint(deduplicate_by_rank(log_rows, BATCH_KEY, col("error_id")))
    progress = steps.filter("status = 'InProgress'").selectExpr(
        *STEP_KEY, "batch_number AS at_batch", "total_rows_processed AS reached"
    )
    progress = skew_safe_join(
        progress, failures.select(STEP_KEY).distinct(), STEP_KEY, "left_semi"
    )
    # Take a running max per step. A failure has a null `reached`, so it sorts before its own batch.
    timeline = with_running_aggregates(
        union_all([failures, progress]),
        STEP_KEY,
        ["at_batch", "reached"],
        best=max_before("reached"),
    )
    return timeline.filter("error_id IS NOT NULL").selectExpr(
        *BATCH_KEY,
        "status",
        "coalesce(best, 0) AS total_rows_processed",
        "error_id",
        "error_message",
    )


def covered_stretches(steps: DataFrame) -> DataFrame:
    """Merge each table's overlapping or adjacent completed windows and report preceding gaps."""
    table_key = ["table_name"]
    order_by = ["window_start", "window_end"]
    completed = steps.filter(
        f"step_number = {CHILDREN_STEP} AND status = 'Completed' AND window_start < window_end"
    )
    windows = completed.groupBy(*table_key, *order_by).count()
    windows = with_running_aggregates(
        windows, table_key, order_by, reach=max_before("window_end")
    )
    windows = windows.withColumn(
        "opens", expr("if(window_start <= reach, NULL, window_start)")
    )
    windows = with_running_aggregates(
        windows, table_key, order_by, opened=max_before("opens")
    )
    return windows.groupBy(
        *table_key, coalesce("opens", "opened").alias("covered_from")
    ).agg(
        expr("max(window_end) AS covered_to"),
        expr("sum(count) AS window_count"),
        expr("max(reach) FILTER (WHERE opens IS NOT NULL) AS gap_from"),
    )


def concurrent_writers(steps: DataFrame) -> DataFrame:
    """Find runs that started a table while other runs were writing it, and count those others."""
    intervals = steps.groupBy(TABLE_RUN_KEY).agg(
        expr("min(batch_started_at) AS started_at"),
        expr("max(batch_completed_at) AS ended_at"),
    )
    # Use a sweep line to avoid a self-join. Each interval emits +1 at its start and -1 at its end.
    # A probe event sorts after all changes at the same timestamp and reads the writer count.
    events = intervals.selectExpr(
        "*", "if(ended_at > started_at, 1, 0) AS writes"
    ).selectExpr(
        "*",
        """inline(array(
               (started_at AS instant, false AS probe, writes AS change),
               (ended_at AS instant, false AS probe, -writes AS change),
               (started_at AS instant, true AS probe, 0 AS change)))""",
    )
    order_by = ["instant", "probe", "run_id"]
    writer_counts = with_running_aggregates(
        events, ["table_name"], order_by, writers=sum_before("change")
    )
    return writer_counts.filter("probe AND writers > writes").selectExpr(
        *TABLE_RUN_KEY, "started_at", "ended_at", "writers - writes AS open_runs"
    )
