"""Extraction windows: the range of change times that a run reads for each table.

A window ends one safety buffer before the run starts, and begins one buffer before the end of the
previous window. The overlap captures late-arriving changes.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit

from ferryline.frames import checkpoint_with_metrics
from ferryline.functions.times import moment, shift_timestamp
from ferryline.operators.filters import union_all
from ferryline.operators.ordering import with_running_aggregates, sum_before
from ferryline.operators.routing import (
    change_time,
    in_window_bounds,
    materialize_with_bounds,
)

DELTA, FULL = "Delta", "Full"
DEFAULT_BUFFER_MINUTES = 240


@dataclass(frozen=True)
class Lookback:
    """Lookback periods for runs that do not start from a watermark."""

    first_delta_days: int = 365
    full_years: int = 25


def validate_run_type(run_type: str) -> None:
    """Raise ValueError for an unknown run type, which would otherwise execute as a Delta run."""
    if run_type not in (DELTA, FULL):
        raise ValueError(f"run type must be {DELTA} or {FULL}, not {run_type!r}")


def with_windows(
    tables: DataFrame,
    run_type: str,
    started_at: datetime,
    lookback: Lookback = Lookback(),
) -> DataFrame:
    """Add ``window_start`` and ``window_end`` to each config, preserving any existing bounds."""
    validate_run_type(run_type)
    buffer_offset = -coalesce("safety_buffer_minutes", lit(DEFAULT_BUFFER_MINUTES))

    def resolve_bound(name: str, default: Column) -> Column:
        return coalesce(name, default) if name in tables.columns else default

    end = resolve_bound(
        "window_end", shift_timestamp(moment(started_at), "MINUTE", buffer_offset)
    )
    if run_type == FULL:
        start = shift_timestamp(end, "YEAR", -lookback.full_years)
    else:
        start = coalesce(
            shift_timestamp("last_high_water", "MINUTE", buffer_offset),
            shift_timestamp(end, "DAY", -lookback.first_delta_days),
        )
    return tables.withColumns(
        {"window_start": resolve_bound("window_start", start), "window_end": end}
    )


def next_windows(
    tables: DataFrame, metadata: DataFrame, started_at: datetime
) -> DataFrame:
    """Return each config's next Delta and Full windows with metadata row counts over all units."""
    windows = materialize_with_bounds(
        union_all(
            with_windows(tables, run_type, started_at).withColumn(
                "run_type", lit(run_type)
            )
            for run_type in (DELTA, FULL)
        )
    )
    feed_key = ["metadata_table", "metadata_modified_on_col"]
    output_cols = ["table_name", "run_type", "window_start", "window_end"]
    feeds = checkpoint_with_metrics(windows.frame.select(feed_key).distinct())
    changes = metadata.filter(in_window_bounds(windows)).join(
        feeds.side, "metadata_table"
    )
    change_counts = changes.groupBy(*feed_key, change_time().alias("instant")).count()
    # A window's row count is its feed's running total at the end minus the total at the start.
    bounds = windows.frame.selectExpr(
        *feed_key,
        *output_cols,
        "stack(2, window_start, -1, window_end, 1) AS (instant, sign)",
    )
    order_by = ["instant", "table_name"]
    running_totals = with_running_aggregates(
        union_all([change_counts, bounds]),
        feed_key,
        order_by,
        saves=sum_before("count"),
    )
    row_count = expr("greatest(sum(sign * saves), 0) AS metadata_rows")
    return running_totals.filter("sign IS NOT NULL").groupBy(output_cols).agg(row_count)
