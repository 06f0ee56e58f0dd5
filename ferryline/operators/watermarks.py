"""Manage watermarks, which record the end of each table's last fully copied window.

Watermarks are stored in the config table. A config has one if ``is_initial_load_done`` is not null.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, isnotnull, lit, when

from ferryline.functions.times import moment
from ferryline.operators.filters import given
from ferryline.operators.ordering import with_row_numbers
from ferryline.operators.run_logs import TABLE_RUN_KEY, all_steps_completed
from ferryline.schemas import CHILDREN_STEP, WATERMARK_COLUMNS

HAS_WATERMARK = "is_initial_load_done IS NOT NULL"


def _update_where(config: DataFrame, condition: Column, **values: Column) -> DataFrame:
    return config.withColumns(
        {
            name: when(condition, value).otherwise(col(name))
            for name, value in values.items()
        }
    )


def advance_watermarks(config: DataFrame, completions: DataFrame) -> DataFrame:
    """Advance watermarks to the end of each completed window, even if no rows were copied.

    ``completions`` has one row per table_name, with its window_end, run_id and completed_at.
    The result includes an ``advanced`` flag.
    """
    flagged = config.join(completions, "table_name", "left").withColumn(
        "advanced", isnotnull("window_end")
    )
    updated = _update_where(
        flagged,
        col("advanced"),
        last_high_water=col("window_end"),
        last_run_id=col("run_id"),
        last_run_completed_at=col("completed_at"),
        is_initial_load_done=lit(True),
    )
    return updated.select(*config.columns, "advanced")


def find_unrecorded_completions(config: DataFrame, steps: DataFrame) -> DataFrame:
    """Return each table's latest logged completion if its watermark does not reflect it yet."""
    closes_window = f"step_number = {CHILDREN_STEP} AND status = 'Completed' AND window_end IS NOT NULL"
    last_completion = f"max((batch_completed_at, run_id, batch_number, window_end)) FILTER (WHERE {closes_window})"
    return (
        steps.filter("status = 'Completed'")
        .groupBy(TABLE_RUN_KEY)
        .agg(
            all_steps_completed().alias("finished"),
            expr(f"{last_completion} AS finish"),
        )
        .filter("finished AND finish IS NOT NULL")
        .groupBy("table_name")
        .agg(F.max("finish").alias("finish"))
        .join(config.select("table_name", "last_run_completed_at"), "table_name")
        .filter(
            "last_run_completed_at IS NULL OR last_run_completed_at < finish.batch_completed_at"
        )
        .selectExpr(
            "table_name",
            "finish.window_end",
            "finish.run_id",
            "finish.batch_completed_at AS completed_at",
        )
    )


def reset_existing_watermarks(
    config: DataFrame,
    watermark: datetime,
    tenant: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Manually reset existing watermarks, adding ``was_reset`` and ``previous_high_water``."""
    should_reset = expr(HAS_WATERMARK) & given(target_database=tenant, table_name=table)
    flagged = config.withColumns(
        {"was_reset": should_reset, "previous_high_water": col("last_high_water")}
    )
    return override_watermarks(flagged, col("was_reset"), watermark)


def override_watermarks(
    config: DataFrame, condition: Column, watermark: datetime
) -> DataFrame:
    """Set matching configs' watermarks, clear their last run and mark their initial load done."""
    return _update_where(
        config,
        condition,
        last_high_water=moment(watermark),
        last_run_id=lit(None),
        last_run_completed_at=lit(None),
        is_initial_load_done=lit(True),
    )


def rewind_watermarks(
    config: DataFrame, watermark: datetime, tenant: str, table: str | None = None
) -> DataFrame:
    """Rewind a tenant's active tables so that their next run starts from ``watermark``."""
    should_rewind = col("is_active") & given(target_database=tenant, table_name=table)
    return _update_where(config, should_rewind, last_high_water=moment(watermark))


def list_watermarks(
    config: DataFrame,
    runs: DataFrame,
    tenant: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """List watermarks by table, with their databases and the status of the run that set them."""
    watermarks = config.filter(HAS_WATERMARK).filter(
        given(target_database=tenant, table_name=table)
    )
    statuses = runs.selectExpr("run_id AS last_run_id", "status AS last_run_status")
    numbered = with_row_numbers(watermarks, [], ["table_name"], "list_position")
    statuses = statuses.join(watermarks, "last_run_id", "left_semi")
    return numbered.join(statuses, "last_run_id", "left").select(
        "table_name",
        col("list_position").cast("int"),
        "target_database",
        "source_database",
        "metadata_database",
        *WATERMARK_COLUMNS,
        "last_run_status",
    )
