"""Streaming aggregations over the error log and the progress log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ferryline.operators.error_rules import ErrorClassifier
from ferryline.operators.run_logs import (
    TABLE_RUN_KEY,
    daily_error_counts,
    compute_table_states,
)
from ferryline.plans.rewrites import upsert_rows
from ferryline.sources.warehouse import Draft, Warehouse
from ferryline.streaming.sink import follow


def follow_errors(
    warehouse: Warehouse, errors: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``daily_errors``, classifying errors with the rules in effect at query start."""
    counts = daily_error_counts(errors, ErrorClassifier(warehouse.read("error_rules")))
    return _write_totals_stream(
        warehouse, "daily_errors", counts, ["error_day", "table_name"], interval
    )


def follow_progress(
    warehouse: Warehouse, steps: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Maintain ``table_progress``: the state and transferred row count per run and table."""
    return _write_totals_stream(
        warehouse,
        "table_progress",
        compute_table_states(steps),
        TABLE_RUN_KEY,
        interval,
    )


def _write_totals_stream(
    warehouse: Warehouse,
    name: str,
    totals: DataFrame,
    key: Sequence[str],
    interval: str | None,
) -> StreamingQuery:
    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        upsert_rows(draft, name, batch_df, key)

    return follow(totals, warehouse, name, upsert_batch, interval)
