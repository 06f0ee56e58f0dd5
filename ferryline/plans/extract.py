"""The extract job: copy tenants' changed blobs and folders, log the run, and advance watermarks.

A single Spark plan copies all tables for all tenants. A run commits three warehouse versions: the
run header; then the rows and the parent queue; then the logs, watermarks and final status. It is
safe to interrupt at any point, since a rerun or resume skips rows already in the target.
"""

import logging
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame

from ferryline.errors import ExtractFailed
from ferryline.functions.times import utc_now
from ferryline.operators.filters import apply_optional_filters
from ferryline.plans.consumer import merge_pending
from ferryline.plans.copier import Copier
from ferryline.plans.delta import STORE_TABLES, Delta, Inputs
from ferryline.plans.journal import RunJournal
from ferryline.plans.request import ExtractRequest
from ferryline.plans.run import prepare_run
from ferryline.sources.warehouse import Warehouse

ALL_TABLES = "AllTables"
SINGLE_TABLE = "SingleTable"
SCHEDULED_BATCH_SIZE = 500

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class RunResult:
    """A run's result: the target rows written (``stored``) and the action for each (``moved``)."""

    run_id: str
    status: str
    stored: DataFrame
    moved: DataFrame


def run_extract(
    warehouse: Warehouse, request: ExtractRequest = ExtractRequest()
) -> RunResult:
    """Run or resume an extract. Raises ``ExtractFailed`` after logging a fatal error."""
    merge_pending(warehouse)
    initial_snapshot = warehouse.snapshot(recheck=STORE_TABLES)
    run = prepare_run(initial_snapshot, request)
    journal = RunJournal(warehouse, run, request.started_at or utc_now())
    copier = Copier(warehouse, run, journal)
    copier.copy_all()
    run_id = run.request.run_id
    status = journal.close()
    if journal.fatal_messages and (copier.stopped or not run.request.keep_going):
        raise ExtractFailed(run_id, "; ".join(journal.fatal_messages)) from copier.cause
    catalog_tables = run.inputs.named
    snapshot_diff = warehouse.snapshot().newer_than(initial_snapshot)
    written = (
        catalog_tables.target()
        if catalog_tables
        else snapshot_diff.read("target_blobs")
    )
    return RunResult(
        run_id, status, apply_optional_filters(written, run_id=run_id), copier.moved
    )


def preview_extract(
    warehouse: Warehouse, request: ExtractRequest = ExtractRequest()
) -> DataFrame:
    """Return each step's window, row count and bytes for a new run, without writing any table."""
    inputs = Inputs.of(warehouse.snapshot(recheck=STORE_TABLES), request.tenant)
    return Delta(inputs, request).preview()


def run_scheduled(
    warehouse: Warehouse,
    mode: str = ALL_TABLES,
    table: str | None = None,
    tenant: str | None = None,
    batch_size: int | None = SCHEDULED_BATCH_SIZE,
    dry_run: bool = False,
    **options: Any,
) -> str | None:
    """Scheduler entry point: run an incremental extract of one or all tables. Returns the run id.

    A dry run only logs what would be copied and returns None. ``options`` are passed to
    ``ExtractRequest``.
    """
    if mode not in (ALL_TABLES, SINGLE_TABLE):
        raise ValueError(f"mode must be {ALL_TABLES} or {SINGLE_TABLE}, not {mode!r}")
    if mode == SINGLE_TABLE and not table:
        raise ValueError(f"mode {SINGLE_TABLE} needs a table name")
    table_filter = table if mode == SINGLE_TABLE else None
    request = ExtractRequest(
        tenant=tenant, table=table_filter, batch_size=batch_size, **options
    )
    if not dry_run:
        return run_extract(warehouse, request).run_id
    for step in (
        preview_extract(warehouse, request)
        .orderBy("table_name", "step")
        .toLocalIterator()
    ):
        logger.info("%s step %d, after %s through %s: %d rows, %d bytes", *step)
    return None
