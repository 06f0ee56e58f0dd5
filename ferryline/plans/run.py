"""Prepare a new run, or resume an interrupted run from its logged progress."""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ferryline.errors import NoEnabledTenantsError
from ferryline.frames import Measured, checkpoint_with_metrics
from ferryline.functions.guids import new_guid
from ferryline.functions.times import utc_now
from ferryline.operators.configs import select_active_configs
from ferryline.operators.filters import union_all, apply_optional_filters
from ferryline.operators.routing import materialize_with_bounds, get_single_tenant
from ferryline.operators.windows import DELTA, FULL
from ferryline.plans.delta import Inputs, read_target_blobs, select_run_tables
from ferryline.plans.request import ExtractRequest
from ferryline.schemas import FAILURE_BATCH, TABLE_STEP_KEY
from ferryline.sources.warehouse import Snapshot


@dataclass(frozen=True)
class PreparedRun:
    """The resolved settings and inputs needed to execute a run.

    Attributes:
        header: The run's row in the ``runs`` table.
        request: The run settings, with the run ID and start time resolved.
        inputs: A snapshot of the warehouse tables at the start of the run.
        tables: The table configs in scope, with their extraction windows.
        logged: Progress per table and step, including the ``unlogged`` count of rows that were
            written but not logged. None unless the run is resumed.
    """

    header: dict
    request: ExtractRequest
    inputs: Inputs
    tables: Measured
    logged: DataFrame | None = None

    @property
    def finished_steps(self) -> DataFrame | None:
        """The ``table_name`` and ``step`` of each completed step, or None for a new run."""
        if self.logged is None:
            return None
        return self.logged.filter("completed").selectExpr(
            "table_name", "int(step_number) AS step"
        )


def prepare_run(snapshot: Snapshot, request: ExtractRequest) -> PreparedRun:
    """Resolve a request into a new or resumed run without modifying the warehouse."""
    run_id = (request.run_id or new_guid()).upper()
    header = (
        apply_optional_filters(snapshot.read("runs"), run_id=run_id).first()
        if request.run_id
        else None
    )
    if header is None:
        run = _prepare_new_run(snapshot, replace(request, run_id=run_id))
    else:
        run = _prepare_resumed_run(
            snapshot, replace(request, run_id=run_id), header.asDict()
        )
    if run.request.tenant is None and not run.tables.rows:
        if select_active_configs(run.inputs.config).isEmpty():
            raise NoEnabledTenantsError(
                "no tenant with its extract flag on has an active table"
            )
    if (tenant := get_single_tenant(run.tables)) != run.request.tenant:
        return replace(
            run, inputs=run.inputs._replace(target=read_target_blobs(snapshot, tenant))
        )
    return run


def _prepare_new_run(snapshot: Snapshot, request: ExtractRequest) -> PreparedRun:
    request = replace(request, started_at=request.started_at or utc_now())
    header = {
        "run_id": request.run_id,
        "run_type": request.run_type,
        "requested_by": snapshot.spark.sparkContext.sparkUser(),
        "run_started_at": request.started_at,
        "status": "InProgress",
        "settings": request.to_json(),
    }
    inputs = Inputs.of(snapshot, request.tenant)
    return PreparedRun(
        header,
        request,
        inputs,
        materialize_with_bounds(select_run_tables(inputs.config, request)),
    )


def _prepare_resumed_run(
    snapshot: Snapshot, request: ExtractRequest, header: dict
) -> PreparedRun:
    """Restore a run's logged type, start time, settings and windows so no changes are skipped.

    Runs from an adopted log have no stored settings and fall back to those of the request.
    """
    request = replace(
        request.resuming(header["settings"] or '{"unit": null}'),
        run_type=FULL if header["run_type"] == FULL else DELTA,
        started_at=header["run_started_at"],
    )
    inputs = Inputs.of(snapshot, request.tenant)
    steps_df = apply_optional_filters(snapshot.read("run_steps"), run_id=request.run_id)
    written_df = apply_optional_filters(inputs.target, run_id=request.run_id)
    progress = checkpoint_with_metrics(
        union_all(
            [
                steps_df,
                written_df.selectExpr(
                    "table_name", "step AS step_number", "true AS stored"
                ),
            ]
        )
        .groupBy(TABLE_STEP_KEY)
        .agg(
            expr("bool_or(status = 'Completed') AS completed"),
            expr(
                f"max(if(batch_number = {FAILURE_BATCH}, 0, batch_number)) AS last_batch"
            ),
            expr("max(total_rows_processed) AS rows_before"),
            expr(
                "greatest(count(stored) - zeroifnull(max(total_rows_processed)), 0) AS unlogged"
            ),
            expr("min(window_start) AS window_start"),
            expr("max(window_end) AS window_end"),
        )
    )
    windows_df = progress.frame.groupBy("table_name").agg(
        expr("min(window_start) AS window_start"), expr("max(window_end) AS window_end")
    )
    tables_df = select_run_tables(
        inputs.config.join(windows_df, "table_name", "left"), request
    )
    return PreparedRun(
        header, request, inputs, materialize_with_bounds(tables_df), progress.side
    )
