"""Statistics for tuning safety buffers, batch sizes and stripe counts."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    expr,
    floor,
    get,
    inline,
    percentile_approx,
    upper,
    xxhash64,
)

from ferryline.functions.content import size_bytes
from ferryline.functions.times import moment, seconds_between
from ferryline.operators.routing import scope_to_tenants
from ferryline.operators.windows import DEFAULT_BUFFER_MINUTES

PERCENTILES = (50, 90, 99)
# Quantile rank error is at most 1 in 10,000 rows; distinct count error is about 0.8%.
QUANTILE_ACCURACY = 10_000
SKETCH_LOG_SIZE = 14


def _with_quantiles(
    df: DataFrame, group_col: str, value_col: str, *aggs: str
) -> DataFrame:
    """Compute the SQL aggregates and approximate percentiles of ``value_col`` for each group."""
    fractions = [percent / 100 for percent in PERCENTILES]
    quantiles = percentile_approx(value_col, fractions, QUANTILE_ACCURACY).alias(
        "spread"
    )
    quantile_cols = {
        f"p{percent}_{value_col}": get("spread", i)
        for i, percent in enumerate(PERCENTILES)
    }
    return (
        df.groupBy(group_col)
        .agg(*map(expr, aggs), quantiles)
        .withColumns(quantile_cols)
        .drop("spread")
    )


def payload_sizes(blobs: DataFrame) -> DataFrame:
    """Compute the file count, total size and size distribution for each source table."""
    sizes = blobs.withColumn("bytes", size_bytes()).filter("bytes IS NOT NULL")
    aggs = [
        "count(*) AS file_count",
        "sum(bytes) AS total_bytes",
        "max(bytes) AS max_bytes",
    ]
    return _with_quantiles(sizes, "source_table", "bytes", *aggs)


def capture_lag(
    metadata: DataFrame, buffer_minutes: int = DEFAULT_BUFFER_MINUTES
) -> DataFrame:
    """Compute capture lag percentiles per metadata table and count lags exceeding the buffer."""
    lag = floor(seconds_between(col("modified_on"), col("captured_at"))).cast("long")
    lags = metadata.filter("modified_on IS NOT NULL").withColumn("seconds", lag)
    aggs = [
        "count(*) AS row_count",
        f"count_if(seconds > {buffer_minutes * 60}) AS over_buffer",
    ]
    return _with_quantiles(lags, "metadata_table", "seconds", *aggs)


def weekly_changes(metadata: DataFrame, units: DataFrame) -> DataFrame:
    """Count metadata rows and estimate distinct records per tenant and week."""
    sketch = (
        f"hll_sketch_agg(xxhash64(metadata_table, upper(record_id)), {SKETCH_LOG_SIZE})"
    )
    week_start = "date_sub(to_date(modified_on), weekday(to_date(modified_on)))"
    return (
        scope_to_tenants(metadata.filter("modified_on IS NOT NULL"), units)
        .groupBy("tenant", expr(f"{week_start} AS week_start"))
        .agg(
            expr("count(*) AS metadata_rows"),
            expr(f"hll_sketch_estimate({sketch}) AS approx_records"),
        )
    )


def hot_folders(blobs: DataFrame, share: float = 0.01) -> DataFrame:
    """Find folders whose direct children make up at least ``share`` of all blobs.

    Only the candidates identified by a frequent-items sketch are counted.
    """
    folder_key = ["source_table", "parent_path_locator"]
    children = (
        blobs.select(folder_key).dropna().withColumn("mark", xxhash64(*folder_key))
    )
    (candidates,) = children.freqItems(["mark"], share / 2).first()
    return (
        children.filter(col("mark").isin(candidates))
        .groupBy(folder_key)
        .agg(count("*").alias("approx_children"))
        .filter(col("approx_children") / max(blobs.count(), 1) >= share)
    )


def compute_buffer_tradeoff(
    metadata: DataFrame,
    period: tuple[datetime, datetime],
    first_run_at: datetime,
    num_runs: int,
    buffers: Sequence[int],
    run_interval: timedelta = timedelta(days=7),
) -> DataFrame:
    """Count the versions missed or read twice per metadata table and buffer size in minutes.

    Simulates ``num_runs`` runs, ``run_interval`` apart, over the versions modified in ``period``.
    """
    modified_on = col("modified_on")
    interval_seconds = int(run_interval.total_seconds())

    def to_offset_seconds(time_col: str) -> Column:
        return ceil(seconds_between(moment(first_run_at), col(time_col))).cast("long")

    def count_runs_before(offset_sql: str) -> str:
        return (
            f"least(greatest(ceil(({offset_sql}) / {interval_seconds}), 0), {num_runs})"
        )

    def build_buffer_stats(minutes: int) -> str:
        # A version is read once it has been captured and is at least one buffer old, until it
        # falls outside the run's window.
        start_run = count_runs_before(f"greatest(readable, changed + {60 * minutes})")
        end_run = count_runs_before(f"changed + {interval_seconds + 120 * minutes}")
        return f"""({minutes} AS buffer_minutes,
                    count(*) AS version_count,
                    count_if({end_run} - {start_run} <= 0) AS missed,
                    count_if({end_run} - {start_run} = 2) AS read_twice)"""

    return (
        metadata.filter(
            (modified_on > moment(period[0])) & (modified_on <= moment(period[1]))
        )
        .groupBy("metadata_table", upper("record_id"), "modified_on")
        .agg(F.min("captured_at").alias("captured_at"))
        .withColumns(
            {
                "changed": to_offset_seconds("modified_on"),
                "readable": to_offset_seconds("captured_at"),
            }
        )
        .groupBy("metadata_table")
        .agg(expr(f"array({', '.join(map(build_buffer_stats, buffers))}) AS tallies"))
        .select("metadata_table", inline("tallies"))
    )


def batch_costs(steps: DataFrame) -> DataFrame:
    """Fit a linear regression of batch duration on row count per step and report its RMSE."""
    duration = seconds_between(col("batch_started_at"), col("batch_completed_at"))
    batches = steps.filter("status = 'InProgress'").select(
        "step_number",
        col("rows_processed").alias("size"),
        duration.cast("double").alias("seconds"),
    )
    size_varies = "min(size) < max(size)"
    coefficients = batches.groupBy("step_number").agg(
        expr("count(*) AS batches"),
        expr(
            f"if({size_varies}, regr_intercept(seconds, size), NULL) AS fixed_seconds"
        ),
        expr(f"if({size_varies}, regr_slope(seconds, size), NULL) AS seconds_per_row"),
    )
    # Compute RMSE in a second pass, as deriving it from variances loses precision on a close fit.
    rmse = expr("sqrt(avg(pow(seconds - fixed_seconds - seconds_per_row * size, 2)))")
    # Safe to broadcast: step_number is one byte, so there are at most 256 rows.
    fitted = batches.join(broadcast(coefficients), "step_number")
    return fitted.groupBy(coefficients.columns).agg(rmse.alias("rmse_seconds"))
