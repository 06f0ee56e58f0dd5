"""Copy a run's tables and decide whether to continue or abort when some of them fail."""

from collections.abc import Iterator, Sequence
from dataclasses import replace
from datetime import datetime
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, struct

from ferryline.frames import (
    Measured,
    checkpoint,
    create_local_dataframe,
    checkpoint_with_metrics,
)
from ferryline.operators import constraints
from ferryline.operators.batches import assign_batches, store_with_bisection
from ferryline.operators.contents import ADDRESS
from ferryline.operators.error_rules import ErrorClassifier
from ferryline.operators.filters import union_all
from ferryline.operators.ordering import deduplicate_by_rank, with_row_numbers
from ferryline.operators.routing import materialize_with_bounds, get_single_tenant
from ferryline.plans.delta import Delta, read_target_blobs
from ferryline.plans.failures import (
    error_number,
    find_existing_tables,
    is_job_failure,
    with_setup_faults,
)
from ferryline.plans.journal import RunJournal
from ferryline.plans.run import PreparedRun
from ferryline.schemas import (
    COPY_STEPS,
    INT,
    SETUP_STEP,
    TABLE_BATCH_KEY,
    TABLE_STEP_KEY,
    TEXT,
    build_schema,
)
from ferryline.session import run_concurrently
from ferryline.sources.warehouse import Draft, Warehouse

_MOVED_SCHEMA = build_schema(table_name=TEXT, stream_id=TEXT, action=TEXT, distance=INT)
_SKIP_BATCH_CONDITION = "NOT is_fatal AND error_scope <> 'Table'"


class _ValidatedPlan(NamedTuple):
    """The tables that passed validation, their plan with a ``withheld`` flag, and rejected batches."""

    delta: Delta
    plan: Measured
    refused: DataFrame | None


class Copier:
    """Copies all tables in one Spark plan, or one per source table, and logs to the run journal.

    Attributes:
        moved: The key, action and distance of every row written so far.
        stopped: Whether a fatal error occurred during the copy, as opposed to before it.
        cause: The exception that aborted the run, if any.
    """

    def __init__(self, warehouse: Warehouse, run: PreparedRun, journal: RunJournal):
        self._warehouse = warehouse
        self._journal = journal
        self._run, self._request = run, run.request
        self._has_copied = False
        self.moved = create_local_dataframe(warehouse.spark, [], _MOVED_SCHEMA)
        self.stopped = False
        self.cause: Exception | None = None

    def copy_all(self) -> None:
        """Open the run and copy its valid tables until all are done or a fatal error occurs."""
        try:
            _, plan = run_concurrently(
                self._warehouse.spark, self._journal.open, self._plan_ahead
            )
            plan, planning_error = (
                (None, plan) if isinstance(plan, Exception) else (plan, None)
            )
            tables = self._sound_tables(plan)
        except Exception as error:
            # Tables that could not be validated are never copied, regardless of the error rules.
            self._stop(
                _attribute_fatal_error(self._run.tables, [SETUP_STEP], error), error
            )
            return
        if planning_error and tables is self._run.tables:
            self._recover(tables, None, (), planning_error)
            return
        for group in (
            self._by_source(tables.frame) if self._request.by_source else [tables]
        ):
            self._attempt(group, plan)

    def _plan_ahead(self) -> Measured | Exception | None:
        """Return the plan for all tables, the planning error, or None when copying by source."""
        if self._request.by_source:
            return None
        try:
            return self._plan(Delta(self._run.inputs, self._request, self._run.tables))
        except Exception as error:
            return error

    def _plan(self, delta: Delta) -> Measured:
        rows = delta.plan(self._run.finished_steps).withColumn("withheld", lit(False))
        return checkpoint_with_metrics(rows, served="collect_set(table_name)")

    def _sound_tables(self, plan: Measured | None) -> Measured:
        """Log the tables that fail setup validation and return the valid tables that should run."""
        tables = self._run.tables
        inputs = self._run.inputs
        planned_tables = (
            plan.totals["served"] if plan and self._request.steps.follow_changes else []
        )
        blobs, metadata = find_existing_tables(
            tables.frame, planned_tables, inputs.blobs, inputs.metadata
        )
        flagged = with_setup_faults(
            tables.frame, inputs.units, blobs, metadata, self._request.checks
        )
        checked = checkpoint_with_metrics(flagged, faults="count(error_number)")
        if not checked.totals["faults"]:
            return tables
        faults = self._rules.classify(checked.frame.filter("error_number IS NOT NULL"))
        valid_tables = checked.frame.filter("error_number IS NULL").select(
            tables.frame.columns
        )
        return replace(
            tables,
            frame=self._fail_in_turn(faults, valid_tables, self._request.keep_going),
        )

    @cached_property
    def _rules(self) -> ErrorClassifier:
        return ErrorClassifier(self._warehouse.read("error_rules"))

    def _by_source(self, tables: DataFrame) -> Iterator[Measured]:
        sources = tables.groupBy("source_table").agg(
            F.min("table_name").alias("first_table")
        )
        sources = checkpoint_with_metrics(
            with_row_numbers(sources, [], ["first_table"], "turn")
        )
        for source_number in range(1, sources.rows + 1):
            if not self.stopped:
                source = sources.frame.filter(col("turn") == source_number)
                yield materialize_with_bounds(
                    tables.join(source, "source_table", "left_semi")
                )

    def _fail_in_turn(
        self, faults: DataFrame, valid_tables: DataFrame, keep_going: bool = False
    ) -> DataFrame:
        """Log errors in table name order up to the first fatal one. Returns valid tables before it."""
        fatal_table_expr = "if(is_fatal, table_name, NULL)"
        errors = checkpoint_with_metrics(
            faults,
            table=f"min({fatal_table_expr})",
            message=f"min_by(error_message, {fatal_table_expr})",
        )
        cutoff_table = None if keep_going else errors.totals["table"]
        within_cutoff = (
            lit(True) if cutoff_table is None else col("table_name") <= cutoff_table
        )
        self._journal.fail(errors.frame.filter(within_cutoff), errors.totals["message"])
        return valid_tables.filter(within_cutoff)

    def _attempt(
        self, tables: Measured, plan: Measured | None, steps: Sequence[int] = COPY_STEPS
    ) -> bool:
        """Commit the given steps' rows, then log the result. Returns whether all were written."""
        if self.stopped:
            return False
        if self._has_copied and steps == COPY_STEPS:
            self._journal.flush()
        started_at, validated = self._journal.now(), None
        try:
            with self._warehouse.update() as draft:
                validated = self._screen(draft, tables, plan, steps)
                accepted = validated.plan.narrowed("*", where="NOT withheld")
                *_, step_results = run_concurrently(
                    self._warehouse.spark,
                    lambda: validated.delta.store(draft, accepted),
                    lambda: self._journal.queue_parents(draft, validated.plan.frame),
                    lambda: _summarize_steps(validated, steps),
                )
        except Exception as error:
            if validated and self._may_skip_batches(validated, steps, error):
                return self._store_by_batch(validated, steps)
            tables, steps = (
                (validated.delta.tables, steps) if validated else (tables, ())
            )
            self._recover(tables, plan, steps, error)
            return False
        return self._log_stored(validated, step_results, started_at)

    def _log_stored(
        self, validated: _ValidatedPlan, step_results: Measured, started_at: datetime
    ) -> bool:
        """Log step results to the journal. Returns whether all of their rows were written."""
        self._journal.end_steps(step_results.frame, started_at)
        if step_results.totals["withheld"]:
            batch_logs = constraints.build_incomplete_step_logs(
                validated.plan.frame, validated.refused
            )
            self._journal.add_batches(batch_logs, validated.refused, started_at)
        written = validated.plan.frame.filter("NOT withheld")
        self.moved = self.moved.unionByName(written.select(_MOVED_SCHEMA.names))
        self._has_copied = True
        return not step_results.totals["withheld"]

    def _screen(
        self,
        draft: Draft,
        tables: Measured,
        plan: Measured | None,
        steps: Sequence[int],
    ) -> _ValidatedPlan:
        """Check constraints. A fatal violation fails its table; any other withholds its batch."""
        target = self._run.inputs.target
        checks = self._request.constraints
        if checks or plan is None:
            target = read_target_blobs(draft.base, get_single_tenant(tables))
        delta = Delta(self._run.inputs._replace(target=target), self._request, tables)
        plan = plan or self._plan(delta)
        rows = plan.frame.filter(col("step").isin(*steps))
        if tables is not self._run.tables:
            rows = rows.join(tables.side, "table_name", "left_semi")
        plan = replace(plan, frame=rows)
        if not checks:
            return _ValidatedPlan(delta, plan, None)
        attributes = delta.blobs.drop("file_stream", ADDRESS)
        rows = attributes.join(
            plan.side.drop("withheld"), ["stream_id", "source_table"]
        )
        batched = checkpoint(self._in_batches(rows))
        rejected = checkpoint(
            constraints.find_rejected_batches(batched, target, checks, self._rules)
        )
        fatal_errors = deduplicate_by_rank(
            rejected.filter("is_fatal"), ["table_name"], struct(TABLE_BATCH_KEY)
        )
        if not fatal_errors.isEmpty():
            self.stopped = True
            valid_tables = tables.frame.join(fatal_errors, "table_name", "left_anti")
            tables = materialize_with_bounds(
                self._fail_in_turn(fatal_errors, valid_tables)
            )
            delta = Delta(delta.inputs, self._request, tables)
            batched = batched.join(tables.side, "table_name", "left_semi")
            rejected = rejected.join(tables.side, "table_name", "left_semi")
        flagged = constraints.mark_withheld(batched, rejected)
        columns = [*plan.frame.columns, "step_number", "batch_number"]
        return _ValidatedPlan(
            delta, checkpoint_with_metrics(flagged.select(columns)), rejected
        )

    def _in_batches(self, rows: DataFrame) -> DataFrame:
        rows = rows.withColumn("step_number", col("step").cast("tinyint"))
        return assign_batches(rows, TABLE_STEP_KEY, self._request.batch_size)

    def _may_skip_batches(
        self, validated: _ValidatedPlan, steps: Sequence[int], error: Exception
    ) -> bool:
        """Return whether a write error is isolated to one table and step, and fails only its batch.

        Constraints were validated for the whole step and may not hold for a subset of its rows.
        """
        tables = validated.delta.tables
        if len(steps) > 1 or self._request.constraints or self.stopped:
            return False
        return (
            not self._verdicts(tables, steps, error)
            .filter(_SKIP_BATCH_CONDITION)
            .isEmpty()
        )

    def _store_by_batch(self, validated: _ValidatedPlan, steps: Sequence[int]) -> bool:
        """Retry a failed step, withholding only the batches that still fail."""
        started_at = self._journal.now()
        delta = validated.delta
        plan = checkpoint_with_metrics(
            self._in_batches(validated.plan.frame), last="zeroifnull(max(batch_number))"
        )

        def write_batches(batches: range) -> None:
            rows = plan.narrowed(
                "*", where=f"batch_number BETWEEN {batches[0]} AND {batches[-1]}"
            )
            with self._warehouse.update() as draft:
                self._journal.queue_parents(draft, rows.frame)
                delta.store(draft, rows)

        errors, last_batch = {}, plan.totals["last"]
        for batch, error in store_with_bisection(
            range(1, last_batch + 1), write_batches
        ):
            classified = checkpoint_with_metrics(
                self._verdicts(delta.tables, steps, error).withColumn(
                    "batch_number", lit(batch)
                ),
                is_fatal="max(is_fatal)",
                goes_on=f"max({_SKIP_BATCH_CONDITION})",
            )
            errors[batch] = classified.frame
            if classified.totals["is_fatal"]:
                self.stopped, self.cause = True, error
                self._journal.fatal_messages.append(_format_error(error))
            if (
                not classified.totals["goes_on"]
                or len(errors) >= self._request.max_failed_batches
            ):
                last_batch = batch
                break
        batch_number = col("batch_number")
        flagged = plan.frame.withColumn(
            "withheld", batch_number.isin(list(errors)) | (batch_number > last_batch)
        )
        rejected = union_all(errors.values()) if errors else None
        validated = _ValidatedPlan(delta, replace(plan, frame=flagged), rejected)
        return self._log_stored(
            validated, _summarize_steps(validated, steps, self.stopped), started_at
        )

    def _verdicts(
        self, tables: Measured, steps: Sequence[int], error: Exception
    ) -> DataFrame:
        """Classify an error for each table and step. Only job failures can be non-fatal."""
        candidate_errors = _attribute_fatal_error(tables, steps, error)
        can_continue = is_job_failure(error) and not self.stopped
        return (
            self._rules.classify(candidate_errors) if can_continue else candidate_errors
        )

    def _recover(
        self,
        tables: Measured,
        plan: Measured | None,
        steps: Sequence[int],
        error: Exception,
    ) -> None:
        """Log a failure after retrying to isolate its table (if it may be non-fatal) and its step.

        ``steps`` are the steps that were being written, or empty if planning failed.
        """
        table_count = tables.frame.count()
        can_continue = is_job_failure(error) and not self.stopped
        classified = self._verdicts(
            tables, steps if len(steps) == 1 else [SETUP_STEP, *steps], error
        )
        has_non_fatal = not classified.filter("NOT is_fatal").isEmpty()
        if table_count > 1 and has_non_fatal:
            numbered = checkpoint(
                with_row_numbers(tables.frame, [], ["table_name"], "place")
            )
            for predicate in (
                f"place <= {table_count // 2}",
                f"place > {table_count // 2}",
            ):
                self._attempt(
                    materialize_with_bounds(numbered.filter(predicate).drop("place")),
                    plan,
                )
        elif table_count == 1 and len(steps) > 1 and can_continue:
            for step in steps:
                if not self._attempt(tables, plan, [step]):
                    break
        elif has_non_fatal:
            self._journal.fail(classified)
        else:
            self._stop(classified, error)

    def _stop(self, candidate_errors: DataFrame, error: Exception) -> None:
        """Abort the run and log one fatal error, naming a table only if it is the sole candidate."""
        self.stopped, self.cause = True, error
        failure = candidate_errors.selectExpr(
            "if(min(table_name) = max(table_name), min(table_name), NULL) AS table_name",
            f"coalesce(min(step_number), {SETUP_STEP}) AS step_number",
            "if(count(*) = 1, min(error_scope), 'Table') AS error_scope",
        )
        self._journal.fail(failure.withColumns(_described(error)), _format_error(error))


def _format_error(error: Exception) -> str:
    return str(error).strip() or repr(error)


def _described(error: Exception) -> dict[str, Column]:
    return {
        "error_number": lit(error_number(error)).cast("int"),
        "error_message": lit(_format_error(error)),
        "is_fatal": lit(True),
    }


def _attribute_fatal_error(
    tables: Measured, steps: Sequence[int], error: Exception
) -> DataFrame:
    """Return a fatal error row for each table and step that may have caused the error."""
    table_steps = tables.frame.select(
        "table_name", explode(lit(list(steps))).alias("step_number")
    )
    return table_steps.withColumns(_described(error) | {"error_scope": lit("Table")})


def _summarize_steps(
    validated: _ValidatedPlan, steps: Sequence[int], is_fatal: bool = False
) -> Measured:
    """Return each step's status. Withheld rows fail a step, so its watermark does not advance."""
    failed_status = "Failed" if is_fatal else "FailedNonFatal"
    step_counts = validated.delta.per_step(
        validated.plan.frame, "count_if(withheld) AS withheld"
    )
    step_results = step_counts.filter(col("step").isin(*steps)).selectExpr(
        "table_name",
        "step AS step_number",
        "row_count - withheld AS row_count",
        f"if(withheld = 0, 'Completed', '{failed_status}') AS ending",
        "nullif(withheld, 0) || ' rows were withheld, and wait for a later run.' AS reason",
    )
    return checkpoint_with_metrics(step_results, withheld="count(reason)")
