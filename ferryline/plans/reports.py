"""Registry of read-only warehouse reports."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from ferryline.functions.times import utc_now
from ferryline.operators import (
    audits,
    configs,
    hierarchy,
    lineage,
    parent_queue,
    run_logs,
    sizing,
    units,
    versions,
    watermarks,
)
from ferryline.operators.error_rules import ErrorClassifier
from ferryline.operators.filters import apply_optional_filters
from ferryline.operators.metadata import union_custom_metadata_tables
from ferryline.operators.windows import next_windows
from ferryline.plans.delta import get_catalog_tables
from ferryline.schemas import NAMED_TABLES
from ferryline.sources.warehouse import Warehouse

_CONFIG = "table_config"
_UNITS = "tenant_units"
_RULES = "error_rules"
_BLOBS = "source_blobs"
_METADATA = "blob_metadata"
_TARGET, _STAGED = "target_blobs", "staged_blobs"
_RUNS = "runs"
_STEPS = "run_steps"
_ERRORS = "run_errors"
_QUEUE = "parent_queue"


def _next_windows(config: DataFrame, metadata: DataFrame) -> DataFrame:
    return next_windows(configs.select_active_configs(config), metadata, utc_now())


def _name_conflicts(target: DataFrame, staged: DataFrame) -> DataFrame:
    return versions.find_name_conflicts(versions.get_names_after_merge(target, staged))


# Maps each report name to its operator and input tables.
REPORTS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "recent-runs": (run_logs.newest_runs, [_RUNS]),
    "run-summary": (run_logs.summarize_runs, [_RUNS, _STEPS, _ERRORS]),
    "run-progress": (run_logs.progress_lines, [_STEPS]),
    "run-outcomes": (run_logs.run_outcomes, [_RUNS, _ERRORS, _RULES]),
    "pending-steps": (run_logs.unfinished_steps, [_RUNS, _STEPS]),
    "step-totals": (run_logs.check_step_totals, [_STEPS]),
    "window-gaps": (run_logs.covered_stretches, [_STEPS]),
    "gap-changes": (audits.changes_in_gaps, [_STEPS, _CONFIG, _UNITS, _METADATA]),
    "overlapping-runs": (run_logs.concurrent_writers, [_STEPS]),
    "run-lineage": (lineage.trace_versions, [_TARGET, _STEPS, _RUNS]),
    "parent-queue": (parent_queue.queue_report, [_QUEUE, _BLOBS]),
    "errors": (ErrorClassifier.classify, [_RULES, _ERRORS]),
    "rule-coverage": (ErrorClassifier.coverage, [_RULES, _ERRORS]),
    "unmatched-errors": (ErrorClassifier.unmatched_patterns, [_RULES, _ERRORS]),
    "watermarks": (watermarks.list_watermarks, [_CONFIG, _RUNS]),
    "next-windows": (_next_windows, [_CONFIG, _METADATA]),
    "config-checks": (configs.validate_configs, [_CONFIG, _UNITS, _BLOBS, _METADATA]),
    "database-roles": (configs.database_roles, [_CONFIG]),
    "unrouted-units": (units.unlisted_units, [_METADATA, _UNITS]),
    "tenant-overlap": (units.tenant_overlap, [_METADATA, _UNITS]),
    "coverage": (audits.file_coverage, [_BLOBS, _METADATA, _CONFIG, _UNITS]),
    "foreign-rows": (
        audits.foreign_rows,
        [_TARGET, _CONFIG, _UNITS, _METADATA, _BLOBS],
    ),
    "drift": (audits.compare_with_source, [_TARGET, _BLOBS]),
    "blob-problems": (audits.inspect_blobs, [_BLOBS]),
    "folder-paths": (hierarchy.readable_paths, [_BLOBS]),
    "folder-totals": (hierarchy.folder_totals, [_BLOBS]),
    "orphans": (hierarchy.orphans, [_STAGED, _TARGET]),
    "name-conflicts": (_name_conflicts, [_TARGET, _STAGED]),
    "load-order": (hierarchy.load_order, [_STAGED]),
    "load-waves": (hierarchy.load_waves, [_STAGED, _TARGET]),
    "reconcile": (versions.reconcile, [_TARGET, _STAGED]),
    "version-history": (versions.version_history, [_STAGED]),
    "weekly-changes": (sizing.weekly_changes, [_METADATA, _UNITS]),
    "capture-lag": (sizing.capture_lag, [_METADATA]),
    "file-sizes": (sizing.payload_sizes, [_BLOBS]),
    "hot-folders": (sizing.hot_folders, [_BLOBS]),
    "batch-costs": (sizing.batch_costs, [_STEPS]),
}


def build_report(
    warehouse: Warehouse, name: str, run_id: str | None = None
) -> DataFrame:
    """Build a report from ``REPORTS``, optionally filtering logs and staged rows by ``run_id``."""
    snapshot, (operator, tables) = warehouse.snapshot(), REPORTS[name]
    if NAMED_TABLES & set(tables) and (catalog_tables := get_catalog_tables(snapshot)):
        dfs = {table: snapshot.read(table) for table in set(tables) - NAMED_TABLES}
        dfs[_CONFIG], dfs[_METADATA] = catalog_tables.config_and_metadata()
        readers = {_BLOBS: catalog_tables.blobs, _TARGET: catalog_tables.target}
        dfs |= {table: read() for table, read in readers.items() if table in tables}
    else:
        dfs = {table: snapshot.read(table) for table in tables}
        if _CONFIG in tables and _METADATA in tables:
            shared_dfs = dfs[_CONFIG], dfs[_METADATA]
            dfs[_CONFIG], dfs[_METADATA] = union_custom_metadata_tables(
                *shared_dfs, snapshot.own_metadata()
            )

    def prepare_input(table: str) -> DataFrame | ErrorClassifier:
        df = dfs[table]
        if table in (_RUNS, _STEPS, _ERRORS, _QUEUE, _STAGED):
            return apply_optional_filters(df, run_id=run_id)
        return ErrorClassifier(df) if table == _RULES else df

    return operator(*map(prepare_input, tables))
