"""Split a step's rows into numbered batches for logging, validation and processing."""

from collections.abc import Callable, Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ferryline.operators.ordering import with_row_numbers
from ferryline.schemas import FAILURE_BATCH, PARENTS_STEP, SUMMARY_BATCH

DEFAULT_BATCH_SIZE = 5000


def resolve_batch_size(batch_size: int | None) -> int:
    """Return ``batch_size`` if it is positive, otherwise the default."""
    return batch_size if batch_size and batch_size > 0 else DEFAULT_BATCH_SIZE


def assign_batches(
    df: DataFrame, partition_by: Sequence[str], batch_size: int | None
) -> DataFrame:
    """Add ``batch_number`` and ``batch_position``, ordered by ``stream_id`` per partition."""
    batch_size = resolve_batch_size(batch_size)
    return with_row_numbers(df, partition_by, ["stream_id"], "_position").selectExpr(
        *df.columns,
        f"CAST((_position - 1) DIV {batch_size} + 1 AS INT) AS batch_number",
        f"CAST((_position - 1) % {batch_size} + 1 AS INT) AS batch_position",
    )


def store_with_bisection(
    batches: range, write_batches: Callable[[range], None]
) -> Iterator[tuple[int, Exception]]:
    """Write batches in order, bisecting failed ranges to isolate the failing batches.

    Yields ``(batch_number, error)`` for each failing batch before any later batch is written.
    """
    pending = [batches] if batches else []
    while pending:
        batch_range = pending.pop()
        try:
            write_batches(batch_range)
        except Exception as error:
            if midpoint := len(batch_range) // 2:
                pending += [batch_range[midpoint:], batch_range[:midpoint]]
            else:
                yield batch_range[0], error


def build_progress_rows(
    totals: DataFrame, batch_size: int | None, *passthrough_columns: str
) -> DataFrame:
    """Build progress log rows for completed steps: one per batch, plus a summary.

    ``totals`` needs ``table_name``, ``step_number``, ``row_count`` and ``passthrough_columns``.
    The roots and children steps end with an empty batch to show that no rows remain. Only the last
    non-empty batch can be partial, so counts are derived without numbering individual blobs.
    """
    batch_size = resolve_batch_size(batch_size)
    block_size = 100_000
    steps = totals.selectExpr(
        "table_name",
        "CAST(step_number AS TINYINT) AS step_number",
        "row_count",
        *passthrough_columns,
        f"(row_count + {batch_size - 1}) DIV {batch_size} + if(step_number = {PARENTS_STEP}, 0, 1) AS batches",
    )
    is_summary = f"batch = {SUMMARY_BATCH}"
    remaining_rows = f"greatest(row_count - (batch - 1) * {batch_size}, 0)"
    # Explode in blocks so that a step with millions of batches is spread across many tasks.
    return (
        steps.selectExpr(
            "*", f"explode(sequence({SUMMARY_BATCH}L, batches, {block_size})) AS first"
        )
        .repartition("table_name", "step_number", "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {block_size - 1}, batches))) AS batch",
        )
        .selectExpr(
            "table_name",
            "step_number",
            "CAST(batch AS INT) AS batch_number",
            f"if({is_summary}, 'Completed', 'InProgress') AS status",
            f"if({is_summary}, 0, least({remaining_rows}, {batch_size})) AS rows_processed",
            f"if({is_summary}, row_count, least(batch * {batch_size}, row_count)) AS total_rows_processed",
            *passthrough_columns,
        )
    )


def continue_batch_numbering(
    log_rows: DataFrame, prior_progress: DataFrame | None
) -> DataFrame:
    """Offset batch numbers and running totals to resume from each step's prior progress.

    The offsets are ``last_batch`` and ``rows_before`` in ``prior_progress``. Numbering skips the
    reserved ``FAILURE_BATCH``.
    """
    if prior_progress is None:
        with_offsets = log_rows.selectExpr("*", "0 AS last_batch", "0 AS rows_before")
    else:
        join_keys = ["table_name", "step_number"]
        offset_columns = ["last_batch", "rows_before"]
        with_offsets = log_rows.join(
            prior_progress.select(*join_keys, *offset_columns), join_keys, "left"
        ).fillna(0, offset_columns)
    batch_number_sql = "batch_number + last_batch"
    renumbered_sql = f"""CASE WHEN status NOT IN ('InProgress', 'Error') THEN batch_number
                          WHEN {batch_number_sql} < {FAILURE_BATCH} THEN {batch_number_sql}
                          ELSE {batch_number_sql} + 1 END"""
    updates = {
        "batch_number": expr(renumbered_sql),
        "total_rows_processed": expr("total_rows_processed + rows_before"),
    }
    return with_offsets.withColumns(updates).select(log_rows.columns)
