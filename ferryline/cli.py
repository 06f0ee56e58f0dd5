"""Deliver changed files from a shared store to its tenants, and manage the pipeline."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from ferryline.errors import DamagedExport, ExtractFailed, FerrylineError
from ferryline.functions.times import utc_now
from ferryline.operators.chunks import MAX_VALUE_BYTES
from ferryline.operators.constraints import UNIQUE_NAME, PARENT_FOREIGN_KEY
from ferryline.operators.selection import Steps, all_ancestors
from ferryline.operators.windows import DELTA, FULL
from ferryline.plans import (
    consumer,
    delivery,
    intake,
    maintenance,
    migration,
    parents,
    setup,
)
from ferryline.plans.extract import preview_extract, run_extract
from ferryline.plans.failures import SETUP_CHECKS
from ferryline.plans.reports import REPORTS, build_report
from ferryline.plans.request import ExtractRequest
from ferryline.schemas import SCHEMAS
from ferryline.session import build_session
from ferryline.sources.exports import DEFAULT_STRIPES, format_export_name
from ferryline.sources.submissions import read_configs, read_unit_lists
from ferryline.sources.tables import stream_table
from ferryline.sources.warehouse import Warehouse
from ferryline.streaming.consumer import (
    follow_deltas,
    follow_tombstones,
    follow_versions,
)
from ferryline.streaming.extract import follow_changes
from ferryline.streaming.monitoring import follow_errors, follow_progress

Args = argparse.Namespace
Argument = tuple[str, dict[str, Any]]
Command = Callable[[SparkSession, Args], object]

MAX_DISPLAY_ROWS = 200
CONSTRAINTS = {"parent-present": PARENT_FOREIGN_KEY, "name-free": UNIQUE_NAME}
MERGE_STRATEGIES = {
    "newer": consumer.merge_newer,
    "missing": consumer.merge_missing,
    "overwrite": consumer.merge_overwriting,
}
STREAMS = {
    "deltas": (follow_deltas, "staged_blobs"),
    "versions": (follow_versions, "staged_blobs"),
    "tombstones": (follow_tombstones, "deletion_log"),
    "errors": (follow_errors, "run_errors"),
    "progress": (follow_progress, "run_steps"),
}

logger = logging.getLogger(__name__)
_commands: list[tuple[Command, Sequence[Argument]]] = []


def _argument(name: str, help_text: str, **options: Any) -> Argument:
    return name, {"help": help_text, **options}


def _flag(name: str, help_text: str) -> Argument:
    return _argument(name, help_text, action="store_true")


def _command(*arguments: Argument) -> Callable[[Command], Command]:
    def register(function: Command) -> Command:
        _commands.append((function, arguments))
        return function

    return register


_WAREHOUSE = _argument("warehouse", "the warehouse's folder")
_TENANT = _argument("tenant", "the tenant's database name")
_ONE_TENANT = _argument("--tenant", "only this tenant")
_ONE_TABLE = _argument("--table", "only this table")
_EXPORTS = _argument("exports", "the folder of exports")
_EXPORT_NAME = _argument("name", "the export's name, such as 20250701_0600_FULL")
_STRIPES = _argument(
    "--stripes", "stripes per tenant", type=int, default=DEFAULT_STRIPES
)
_TEMPLATE = _argument(
    "--template", "the tenant whose configs are copied", required=True
)
_APPLY = _flag("--apply", "make the change instead of only showing it")
_INBOX = _argument(
    "inbox", "the folder in which new files arrive, under <table>.parquet/"
)
_TRIGGER_ARGS = (
    _argument("--interval", 'keep running, looking this often, such as "5 minutes"'),
    _argument(
        "--files-per-batch", "work off a backlog in portions of this size", type=int
    ),
)
_BUCKETS = _argument(
    "--buckets", "how many id buckets; by default by the size", type=int
)
_PREFIX = _argument(
    "--prefix", "what the names of the catalog's databases start with", default=""
)
_DIRECTORY = _argument("directory", "the top of the tree")
_MAX_VALUE_BYTES = _argument(
    "--max-value-bytes",
    "store larger files in chunks",
    type=int,
    default=MAX_VALUE_BYTES,
)
_FULL = _flag("--full", "ignore the watermarks")
_SELECTION_ARGS = (
    _ONE_TABLE,
    _argument("--unit", "only this business unit's changes"),
    _argument(
        "--started-at", "count windows from this time", type=datetime.fromisoformat
    ),
    _argument(
        "--barred", "a blob to leave out; repeatable", action="append", default=[]
    ),
    _flag("--all-ancestors", "back-fill every folder above a change"),
    _flag("--refresh", "replace held blobs by newer versions"),
)
_RUN_ARGS = (
    *_SELECTION_ARGS,
    _argument("--batch-size", "rows per logged batch", type=int),
    _argument("--run-id", "run under this id, resuming it if it is logged"),
    _flag("--by-source", "publish after each source table"),
    _flag(
        "--keep-going", "copy the sound tables even if a broken config fails the run"
    ),
    _argument(
        "--skip-check",
        "don't check this of configs",
        choices=SETUP_CHECKS,
        action="append",
    ),
    _argument(
        "--require",
        "refuse batches that break this",
        choices=CONSTRAINTS,
        action="append",
    ),
)


def _request(args: Args) -> ExtractRequest:
    """Build an ``ExtractRequest`` from CLI arguments. Most map to its fields by name."""
    options = vars(args)
    return ExtractRequest(
        run_type=FULL if options.get("full") else DELTA,
        steps=Steps(parents=all_ancestors) if args.all_ancestors else Steps(),
        constraints=[CONSTRAINTS[name] for name in options.get("require") or []],
        checks=[
            check
            for check in SETUP_CHECKS
            if check not in (options.get("skip_check") or [])
        ],
        **{
            f.name: options[f.name] for f in fields(ExtractRequest) if f.name in options
        },
    )


@_command(
    _WAREHOUSE,
    _argument("--adopt", "a folder of <table>.parquet to start from"),
    _BUCKETS,
)
def init(spark: SparkSession, args: Args) -> None:
    """Create a warehouse."""
    Warehouse.create(spark, args.warehouse, args.adopt, buckets=args.buckets)


@_command(_WAREHOUSE, _argument("path", "a new folder for the store"), _BUCKETS)
def bucket_store(spark: SparkSession, args: Args) -> None:
    """Copy the store into id buckets so that a load of any size runs as a single job."""
    migration.bucket_store(Warehouse(spark, args.warehouse), args.path, args.buckets)


@_command(
    _WAREHOUSE,
    _argument("location", "a folder for the new tables"),
    _PREFIX,
    _ONE_TENANT,
    _BUCKETS,
)
def move_to_catalog(spark: SparkSession, args: Args) -> str:
    """Create the catalog tables named in the configs and switch the warehouse to them."""
    warehouse = Warehouse(spark, args.warehouse)
    options = (args.prefix, args.tenant, args.buckets)
    return "\n".join(migration.move_to_catalog(warehouse, args.location, *options))


@_command(_WAREHOUSE, _PREFIX)
def use_catalog(spark: SparkSession, args: Args) -> None:
    """Switch the warehouse to existing catalog tables."""
    migration.use_catalog(Warehouse(spark, args.warehouse), args.prefix)


@_command(
    _WAREHOUSE,
    _ONE_TENANT,
    _FULL,
    *_RUN_ARGS,
    _flag("--dry-run", "only show what would move"),
)
def extract(spark: SparkSession, args: Args) -> DataFrame | str:
    """Copy changed blobs and their folders into the tenants' tables."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.dry_run:
        return preview_extract(warehouse, _request(args))
    result = run_extract(warehouse, _request(args))
    if result.status == "Failed":
        raise ExtractFailed(
            result.run_id, "the sound tables were copied, but not all are sound"
        )
    return f"{result.run_id} {result.status}"


@_command(_WAREHOUSE, _EXPORTS, _ONE_TENANT, _STRIPES)
def export(spark: SparkSession, args: Args) -> DataFrame:
    """Write and verify a striped export."""
    warehouse = Warehouse(spark, args.warehouse)
    name = format_export_name(utc_now())
    return delivery.export_targets(
        warehouse, args.exports, name, args.tenant, args.stripes
    )


@_command(_WAREHOUSE, _argument("directory", "a new or empty folder"), _ONE_TENANT)
def export_directory(spark: SparkSession, args: Args) -> DataFrame:
    """Export the tenants' tables as a directory tree."""
    return delivery.export_directory(
        Warehouse(spark, args.warehouse), args.directory, args.tenant
    )


@_command(_WAREHOUSE, _TENANT)
def clear(spark: SparkSession, args: Args) -> None:
    """Truncate a tenant's tables."""
    delivery.clear_target(Warehouse(spark, args.warehouse), args.tenant)


@_command(_WAREHOUSE, _TENANT, _EXPORTS, _STRIPES, _FULL, *_RUN_ARGS)
def ship(spark: SparkSession, args: Args) -> str:
    """Run an extract for a tenant, then export and truncate its tables."""
    warehouse = Warehouse(spark, args.warehouse)
    return delivery.ship(warehouse, _request(args), args.exports, args.stripes)


@_command(
    _WAREHOUSE,
    _TENANT,
    _EXPORTS,
    _argument("since", "the start of the missed period", type=datetime.fromisoformat),
    *_RUN_ARGS,
)
def replay(spark: SparkSession, args: Args) -> str:
    """Rerun the extract and export for a missed period."""
    warehouse = Warehouse(spark, args.warehouse)
    return delivery.replay(warehouse, _request(args), args.since, args.exports).run_id


@_command(_EXPORTS, _EXPORT_NAME)
def verify(spark: SparkSession, args: Args) -> DataFrame:
    """Verify every stripe of a delivered export."""
    summary = delivery.summarize_restorability(
        delivery.verify_export(spark, args.exports, args.name)
    )
    if not summary.filter("NOT restorable").isEmpty():
        raise DamagedExport(f"{args.name} cannot be restored")
    return summary


@_command(
    _WAREHOUSE, _EXPORTS, _EXPORT_NAME, _flag("--stage-only", "restore without merging")
)
def receive(spark: SparkSession, args: Args) -> DataFrame:
    """Verify an export, restore it into staging, and merge it."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.stage_only:
        return (
            delivery.restore_export(warehouse, args.exports, args.name)
            .groupBy("tenant")
            .count()
        )
    return (
        delivery.receive(warehouse, args.exports, args.name).groupBy("action").count()
    )


@_command(
    _WAREHOUSE,
    _argument(
        "--mode", "which staged rows win", choices=MERGE_STRATEGIES, default="newer"
    ),
)
def merge(spark: SparkSession, args: Args) -> DataFrame:
    """Merge all staged rows into the target."""
    warehouse = Warehouse(spark, args.warehouse)
    staged = warehouse.snapshot().located("staged_blobs")
    return MERGE_STRATEGIES[args.mode](warehouse, staged).groupBy("action").count()


@_command(_WAREHOUSE)
def fold(spark: SparkSession, args: Args) -> None:
    """Merge pending changes from a stopped stream into the target."""
    consumer.merge_pending(Warehouse(spark, args.warehouse))


@_command(
    _WAREHOUSE, _argument("before", "a time of receipt", type=datetime.fromisoformat)
)
def clear_staging(spark: SparkSession, args: Args) -> DataFrame:
    """Drop staged deliveries that are already merged and were received before a given time."""
    return consumer.clear_staging(Warehouse(spark, args.warehouse), args.before)


@_command(_WAREHOUSE)
def detect_deletions(spark: SparkSession, args: Args) -> DataFrame:
    """Log a tombstone for each target blob that no longer exists in the store."""
    return consumer.log_deletions(Warehouse(spark, args.warehouse))


@_command(_WAREHOUSE)
def apply_deletions(spark: SparkSession, args: Args) -> str:
    """Remove deleted blobs from tables that have deletes enabled."""
    return f"{consumer.apply_tombstones(Warehouse(spark, args.warehouse))} rows removed"


@_command(_WAREHOUSE)
def drain_queue(spark: SparkSession, args: Args) -> DataFrame:
    """Load the parent folders left in the queue by interrupted runs."""
    return parents.drain_queue(Warehouse(spark, args.warehouse))


@_command(
    _WAREHOUSE,
    _TENANT,
    _argument("units", "its unit list, as CSV"),
    _TEMPLATE,
    *_RUN_ARGS,
)
def onboard(spark: SparkSession, args: Args) -> str:
    """Set up a new tenant and run its initial full load."""
    warehouse = Warehouse(spark, args.warehouse)
    units = read_unit_lists(spark, args.units)
    return setup.onboard_tenant(warehouse, _request(args), args.template, units).run_id


@_command(
    _WAREHOUSE,
    _argument("name", "the name by which configs know it"),
    _argument("path", "the Parquet table, which needs a column business_unit"),
)
def attach_metadata(spark: SparkSession, args: Args) -> None:
    """Register a metadata table with a custom schema for use in configs."""
    setup.attach_metadata(Warehouse(spark, args.warehouse), args.name, args.path)


@_command(
    _WAREHOUSE,
    _argument("source_table", "the new source table"),
    _argument("metadata_table", "the table that records its changes"),
    _argument("--id-column", "the column with a blob's id", default="record_id"),
    _argument(
        "--time-column", "the column with a change's time", default="modified_on"
    ),
    *_RUN_ARGS,
)
def onboard_table(spark: SparkSession, args: Args) -> str:
    """Add a table for all enabled tenants and run its initial full load."""
    warehouse = Warehouse(spark, args.warehouse)
    return setup.onboard_table(
        warehouse, _request(args), args.id_column, args.time_column
    ).run_id


@_command(_WAREHOUSE, _argument("units", "unit lists, as CSV"))
def import_units(spark: SparkSession, args: Args) -> DataFrame:
    """Replace tenants' business unit lists."""
    return setup.import_units(
        Warehouse(spark, args.warehouse), read_unit_lists(spark, args.units)
    )


@_command(_WAREHOUSE, _argument("configs", "table configs, as CSV"))
def import_configs(spark: SparkSession, args: Args) -> DataFrame:
    """Upsert table configs."""
    warehouse = Warehouse(spark, args.warehouse)
    configs = read_configs(spark, args.configs)
    return setup.import_configs(warehouse, configs).select("table_name", "action")


@_command(_WAREHOUSE, _argument("tenants", "the tenants to seed", nargs="+"), _TEMPLATE)
def seed_configs(spark: SparkSession, args: Args) -> DataFrame:
    """Copy a template tenant's table configs to other tenants."""
    configs = setup.seed_configs(
        Warehouse(spark, args.warehouse), args.template, args.tenants
    )
    return configs.select("table_name", "action")


@_command(_WAREHOUSE)
def seed_rules(spark: SparkSession, args: Args) -> DataFrame:
    """Add or restore the standard error rules."""
    return setup.seed_rules(Warehouse(spark, args.warehouse))


@_command(
    _WAREHOUSE,
    _TENANT,
    _argument("state", "the flag's new state", choices=["on", "off"]),
)
def switch_tenant(spark: SparkSession, args: Args) -> None:
    """Enable or disable scheduled runs for a tenant."""
    setup.switch_tenant(
        Warehouse(spark, args.warehouse), args.tenant, args.state == "on"
    )


@_command(
    _WAREHOUSE,
    _argument("blobs", "the blobs' ids", nargs="+"),
    _flag("--lift", "take them off the list instead"),
)
def bar(spark: SparkSession, args: Args) -> None:
    """Exclude blobs from all future extracts."""
    setup.set_blob_exclusions(
        Warehouse(spark, args.warehouse), args.blobs, barred=not args.lift
    )


@_command(
    _WAREHOUSE,
    _argument("to", "the new watermark", type=datetime.fromisoformat),
    _ONE_TENANT,
    _ONE_TABLE,
    _APPLY,
)
def reset_watermarks(spark: SparkSession, args: Args) -> DataFrame:
    """Set watermarks to a given time."""
    warehouse = Warehouse(spark, args.warehouse)
    result = maintenance.reset_watermarks(
        warehouse, args.to, args.tenant, args.table, args.apply
    )
    return result.filter("was_reset").select(
        "table_name", "previous_high_water", "last_high_water"
    )


@_command(_WAREHOUSE)
def catch_up_watermarks(spark: SparkSession, args: Args) -> DataFrame:
    """Advance the watermarks that lag behind the progress log."""
    configs = maintenance.catch_up_watermarks(Warehouse(spark, args.warehouse))
    return configs.filter("advanced").select(
        "table_name", "last_high_water", "last_run_id"
    )


@_command(_WAREHOUSE, _argument("database", "the database to remove"), _APPLY)
def purge(spark: SparkSession, args: Args) -> DataFrame:
    """Remove a database's configs and all control rows that depend on them."""
    warehouse = Warehouse(spark, args.warehouse)
    if args.apply:
        return maintenance.purge_database(warehouse, args.database)
    return maintenance.preview_purge(warehouse, args.database).configs


@_command(
    _WAREHOUSE,
    _argument("new", "the restored database"),
    _argument(
        "restore_point", "the time that it was restored to", type=datetime.fromisoformat
    ),
    _argument("old", "the databases that it replaces", nargs="+"),
)
def cut_over(spark: SparkSession, args: Args) -> DataFrame:
    """Point all configs at a restored copy of the store."""
    warehouse = Warehouse(spark, args.warehouse)
    configs = maintenance.cut_over(warehouse, args.old, args.new, args.restore_point)
    return configs.select(
        "table_name", "was_moved", "log_rows_purged", "tenant_extract"
    )


@_command(
    _WAREHOUSE,
    _DIRECTORY,
    _argument("source_table", "the source table that the tree becomes"),
    _MAX_VALUE_BYTES,
)
def ingest(spark: SparkSession, args: Args) -> str:
    """Ingest a directory tree as a source table."""
    warehouse = Warehouse(spark, args.warehouse)
    options = (args.source_table, args.max_value_bytes)
    return (
        f"{intake.ingest_directory(warehouse, args.directory, *options).count()} blobs"
    )


@_command(
    _WAREHOUSE,
    _DIRECTORY,
    _TENANT,
    _argument("table", "the name of its table"),
    _MAX_VALUE_BYTES,
)
def load(spark: SparkSession, args: Args) -> str:
    """Load a directory tree as a tenant table, ready for export."""
    warehouse = Warehouse(spark, args.warehouse)
    options = (args.table, args.max_value_bytes)
    blobs = intake.load_directory(warehouse, args.directory, args.tenant, *options)
    return f"{blobs.count()} blobs"


@_command(_WAREHOUSE)
def check_metadata(spark: SparkSession, args: Args) -> DataFrame:
    """Validate the metadata and quarantine rows that extracts would skip."""
    warehouse = Warehouse(spark, args.warehouse)
    intake.quarantine_metadata(warehouse)
    return warehouse.read("quarantined_metadata").groupBy("verdict").count()


@_command(_WAREHOUSE, _argument("name", "the table", choices=SCHEMAS))
def compact(spark: SparkSession, args: Args) -> None:
    """Compact a table into evenly sized files."""
    maintenance.compact(Warehouse(spark, args.warehouse), args.name)


@_command(_WAREHOUSE, _argument("buckets", "the new number of id buckets", type=int))
def set_buckets(spark: SparkSession, args: Args) -> None:
    """Rewrite the target with a different number of id buckets."""
    maintenance.set_buckets(Warehouse(spark, args.warehouse), args.buckets)


@_command(_WAREHOUSE)
def unused_files(spark: SparkSession, args: Args) -> DataFrame:
    """List files that are no longer referenced by any table."""
    return maintenance.unused_files(Warehouse(spark, args.warehouse))


@_command(_WAREHOUSE, _INBOX, *_TRIGGER_ARGS, _ONE_TENANT, _FULL, *_SELECTION_ARGS)
def stream_extract(spark: SparkSession, args: Args) -> None:
    """Run a streaming extract on incoming metadata changes."""
    warehouse = Warehouse(spark, args.warehouse)
    changes = stream_table(spark, args.inbox, "blob_metadata", args.files_per_batch)
    follow_changes(warehouse, changes, _request(args), args.interval).awaitTermination()


@_command(
    _WAREHOUSE,
    _argument("stream", "what to follow", choices=STREAMS),
    _INBOX,
    *_TRIGGER_ARGS,
)
def follow(spark: SparkSession, args: Args) -> None:
    """Update a table from a stream of deltas, tombstones or log rows."""
    start_query, table = STREAMS[args.stream]
    stream = stream_table(spark, args.inbox, table, args.files_per_batch)
    start_query(
        Warehouse(spark, args.warehouse), stream, args.interval
    ).awaitTermination()


@_command(
    _WAREHOUSE,
    _argument("name", "the report", choices=REPORTS),
    _argument("--run-id", "only this run"),
)
def report(spark: SparkSession, args: Args) -> DataFrame:
    """Show a report on runs, settings, or blobs."""
    return build_report(Warehouse(spark, args.warehouse), args.name, args.run_id)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ferryline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    output = _argument(
        "--output", "write all result rows as Parquet here instead of showing some"
    )
    for function, arguments in _commands:
        command = subparsers.add_parser(
            function.__name__.replace("_", "-"), help=function.__doc__
        )
        command.set_defaults(function=function)
        for name, options in (*arguments, output):
            command.add_argument(name, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ferryline").setLevel(logging.INFO)
    try:
        result = args.function(build_session(), args)
    except (FerrylineError, FileExistsError, ValueError) as error:
        logger.error("%s: %s", type(error).__name__, error)
        return 1
    if isinstance(result, DataFrame) and args.output:
        result.write.parquet(args.output)
    elif isinstance(result, DataFrame):
        result.show(MAX_DISPLAY_ROWS, truncate=False)
    elif result:
        print(result)
    return 0
