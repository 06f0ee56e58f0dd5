"""Persist a run's state: header, progress log, errors, parent queue and watermarks."""

import time
from collections.abc import Sequence
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, monotonically_increasing_id

from ferryline.frames import create_local_dataframe, checkpoint_with_metrics
from ferryline.functions.times import moment
from ferryline.operators.batches import continue_batch_numbering, build_progress_rows
from ferryline.operators.filters import given, union_all
from ferryline.operators.watermarks import advance_watermarks
from ferryline.plans.rewrites import replace_where, upsert_rows
from ferryline.plans.run import PreparedRun
from ferryline.schemas import (
    BATCH_KEY,
    BLOB_KEY,
    COPY_STEPS,
    STAGED_BLOB_KEY,
    FAILURE_BATCH,
    PARENTS_STEP,
    SCHEMAS,
    TABLE_BATCH_KEY,
    TABLE_STEP_KEY,
)
from ferryline.session import run_concurrently
from ferryline.sources.warehouse import Draft, Warehouse

_BATCH_TIME_COLUMNS = ["batch_started_at", "batch_completed_at"]


@dataclass
class _JournalBuffer:
    """Journal entries that have not been flushed yet."""

    step_ends: list[DataFrame] = field(default_factory=list)
    batch_rows: list[DataFrame] = field(default_factory=list)
    errors: list[DataFrame] = field(default_factory=list)


class RunJournal:
    """Buffers a run's events and writes them in a single update on flush or close."""

    def __init__(self, warehouse: Warehouse, run: PreparedRun, opened_at: datetime):
        self._warehouse = warehouse
        self._spark = warehouse.spark
        self._run = run
        self._clock = (opened_at, time.monotonic())
        self._run_id = run.request.run_id
        self._resumed = run.logged is not None
        self._notes = _JournalBuffer()
        self._had_errors = False
        self.fatal_messages: list[str] = []

    def now(self) -> datetime:
        """Return ``opened_at`` plus the time elapsed since the journal was created."""
        opened_at, monotonic_start = self._clock
        return opened_at + timedelta(seconds=time.monotonic() - monotonic_start)

    def open(self) -> None:
        """Log a new run as in progress."""
        if not self._resumed:
            with self._warehouse.update() as draft:
                draft.append("runs", self._header())

    def end_steps(self, step_results: DataFrame, started_at: datetime) -> None:
        """Buffer the ``row_count``, status (``ending``) and any ``reason`` per table and step."""
        self._notes.step_ends.append(self._timed(step_results, started_at))

    def fail(self, errors: DataFrame, fatal_message: str | None = None) -> None:
        """Buffer classified errors and mark their steps as failed."""
        self._add_errors(errors)
        if fatal_message is not None:
            self.fatal_messages.append(fatal_message)
        step_results = errors.filter("table_name IS NOT NULL").selectExpr(
            *TABLE_STEP_KEY,
            "0L AS row_count",
            "if(is_fatal, 'Failed', 'FailedNonFatal') AS ending",
            "error_message AS reason",
        )
        self.end_steps(step_results, self.now())

    def add_batches(
        self, batch_rows: DataFrame, errors: DataFrame, started_at: datetime
    ) -> None:
        """Buffer the batches of incomplete steps, along with the errors of rejected batches."""
        self._add_errors(errors)
        self._notes.batch_rows.append(self._timed(batch_rows, started_at))

    def queue_parents(self, draft: Draft, plan: DataFrame) -> None:
        """Enqueue a plan's parents, marking them as processed unless they were ``withheld``."""
        entries = plan.filter(f"step = {PARENTS_STEP}").select(
            lit(self._run_id).alias("run_id"),
            *BLOB_KEY,
            "business_unit",
            expr("NOT withheld AS processed"),
            moment(self.now()).alias("created_at"),
        )
        self._add(draft, "parent_queue", entries, STAGED_BLOB_KEY)

    def flush(self) -> None:
        """Write the buffered logs and advance the watermarks of completed tables."""
        with self._warehouse.update() as draft:
            self._store_notes(draft)

    def close(self) -> str:
        """Flush the journal, record the run's final status and return that status."""
        run_filter = given(run_id=self._run_id)
        with self._warehouse.update() as draft:
            if self._resumed and not self._had_errors:
                self._had_errors = (
                    not draft.base.read("run_errors").filter(run_filter).isEmpty()
                )
            success_status = "SucceededWithErrors" if self._had_errors else "Succeeded"
            status = "Failed" if self.fatal_messages else success_status
            message = "; ".join(self.fatal_messages) or None
            header = self._header(
                status=status, run_completed_at=self.now(), error_message=message
            )
            run_concurrently(
                self._spark,
                lambda: replace_where(draft, "runs", run_filter, header),
                lambda: self._store_notes(draft),
            )
        return status

    def _header(self, **overrides: object) -> DataFrame:
        return create_local_dataframe(
            self._spark, [self._run.header | overrides], SCHEMAS["runs"]
        )

    def _timed(self, df: DataFrame, started_at: datetime) -> DataFrame:
        return df.withColumns(
            dict(zip(_BATCH_TIME_COLUMNS, map(moment, (started_at, self.now()))))
        )

    def _add_errors(self, errors: DataFrame) -> None:
        self._had_errors = True
        log_columns = [
            column for column in errors.columns if column in SCHEMAS["run_errors"].names
        ]
        self._notes.errors.append(
            errors.select(*log_columns, moment(self.now()).alias("occurred_at"))
        )

    def _add(self, draft: Draft, table: str, df: DataFrame, key: Sequence[str]) -> None:
        """Append log rows, or upsert on resume, the only case where the keys may already exist."""
        if self._resumed:
            upsert_rows(draft, table, df, key)
        else:
            draft.append(table, df)

    def _store_notes(self, draft: Draft) -> None:
        buffer, self._notes = self._notes, _JournalBuffer()
        step_results = union_all(buffer.step_ends) if buffer.step_ends else None

        def write_watermarks() -> None:
            config = draft.base.read("table_config")
            draft.replace(
                "table_config", advance_watermarks(config, self._finishes(step_results))
            )

        def write_steps() -> None:
            self._add(
                draft,
                "run_steps",
                self._log_rows(step_results, buffer.batch_rows),
                BATCH_KEY,
            )

        def write_errors() -> None:
            error_log = draft.base.read("run_errors")
            draft.append("run_errors", self._error_rows(buffer.errors, error_log))

        jobs = [write_errors] if buffer.errors else []
        jobs += [write_watermarks, write_steps] if buffer.step_ends else []
        run_concurrently(self._spark, *jobs)

    def _finishes(self, step_results: DataFrame) -> DataFrame:
        """Return tables that completed every step and whose watermark this run has not set yet."""
        completed_counts = (
            step_results.filter("ending = 'Completed'").groupBy("table_name").count()
        )
        set_by_this_run = col("last_run_id").eqNullSafe(self._run_id)
        needs_update = ~(set_by_this_run & expr("last_high_water <=> window_end"))
        completed_tables = (
            completed_counts.filter(col("count") == len(COPY_STEPS))
            .join(self._windows().filter(needs_update), "table_name")
            .select(
                "table_name",
                "window_end",
                lit(self._run_id).alias("run_id"),
                moment(self.now()).alias("completed_at"),
            )
        )
        return (
            broadcast(completed_tables)
            if self._run.tables.fits_broadcast
            else completed_tables
        )

    def _windows(self) -> DataFrame:
        """Return the run's tables. Empty for single-unit runs, which must not record a window."""
        return self._run.tables.side.filter(lit(self._run.request.unit is None))

    def _log_rows(
        self, step_results: DataFrame, batch_rows: Sequence[DataFrame]
    ) -> DataFrame:
        if self._resumed:
            step_results = step_results.join(
                self._run.logged, TABLE_STEP_KEY, "left"
            ).filter("completed IS NOT TRUE")
            step_results = step_results.withColumn(
                "row_count", expr("row_count + zeroifnull(unlogged)")
            )
        batch_size = self._run.request.batch_size
        completed_df = build_progress_rows(
            step_results.filter("ending = 'Completed'"),
            batch_size,
            *_BATCH_TIME_COLUMNS,
        )
        failed_df = step_results.filter("ending <> 'Completed'").selectExpr(
            *TABLE_STEP_KEY,
            *_BATCH_TIME_COLUMNS,
            f"{FAILURE_BATCH} AS batch_number",
            "ending AS status",
            "0L AS rows_processed",
            "row_count AS total_rows_processed",
            "reason AS error_message",
        )
        windows = self._windows().select("table_name", "window_start", "window_end")
        return (
            continue_batch_numbering(
                union_all([completed_df, failed_df, *batch_rows]), self._run.logged
            )
            .join(windows, "table_name", "left")
            .withColumn("run_id", lit(self._run_id))
        )

    def _error_rows(
        self, errors: Sequence[DataFrame], error_log: DataFrame
    ) -> DataFrame:
        """Assign error ids above the log's maximum. Gaps only occur with very many errors."""
        (max_id,) = error_log.selectExpr("zeroifnull(max(error_id))").first()
        errors_df = checkpoint_with_metrics(
            union_all([error_log.limit(0), *errors]).fillna(0, "batch_number")
        ).packed()
        return errors_df.sortWithinPartitions(
            "occurred_at", *TABLE_BATCH_KEY
        ).withColumns(
            {
                "error_id": monotonically_increasing_id() + max_id + 1,
                "run_id": lit(self._run_id),
            }
        )
