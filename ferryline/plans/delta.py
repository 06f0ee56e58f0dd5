"""Plan and write the rows that an extract request needs to copy."""

from collections.abc import Sequence
from functools import cached_property
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from ferryline.frames import Measured, checkpoint_with_metrics
from ferryline.functions.content import size_bytes
from ferryline.functions.times import moment, utc_now
from ferryline.operators.configs import select_active_configs
from ferryline.operators.contents import ADDRESS, addressed, fetch, union_address_ranges
from ferryline.operators.filters import drop_excluded_blobs
from ferryline.operators.metadata import references_table, union_custom_metadata_tables
from ferryline.operators.routing import (
    in_name_bounds,
    materialize_with_bounds,
    get_changes_in_window,
)
from ferryline.operators.selection import (
    find_eligible_blobs,
    deduplicate_by_lowest_step,
    skip_finished_steps,
    plan_upserts,
    with_tenant_and_source,
)
from ferryline.operators.windows import with_windows
from ferryline.plans.request import ExtractRequest
from ferryline.plans.rewrites import replace_keys
from ferryline.schemas import BLOB_KEY, BLOB_KEY_ID_FIRST, COPY_STEPS
from ferryline.session import run_concurrently
from ferryline.sources.catalog import Catalog
from ferryline.sources.layout import Written
from ferryline.sources.named_tables import NamedTables
from ferryline.sources.tables import read_tables
from ferryline.sources.warehouse import STORED_IN, Draft, Snapshot

INPUT_TABLES = (
    "table_config",
    "tenant_units",
    "blob_metadata",
    "source_blobs",
    "target_blobs",
)
# Tables that the warehouse reads in place while external writers add files to them.
STORE_TABLES = ("blob_metadata", "source_blobs")


def get_catalog_tables(
    snapshot: Snapshot, tenant: str | None = None
) -> NamedTables | None:
    """Return the configured catalog tables, or None if the warehouse does not use a catalog."""
    if snapshot.pointer.catalog is None:
        return None
    catalog = Catalog(snapshot.spark, snapshot.pointer.catalog)
    return NamedTables(catalog, snapshot.read("table_config"), tenant)


def read_target_blobs(snapshot: Snapshot, tenant: str | None = None) -> DataFrame:
    """Read the target from the catalog or warehouse. ``tenant`` prunes other tenants' partitions."""
    catalog_tables = get_catalog_tables(snapshot, tenant)
    return (
        catalog_tables.target()
        if catalog_tables
        else snapshot.read("target_blobs", tenant)
    )


def apply_exclusions(blobs: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Filter out the blobs listed in the warehouse's ``barred_blobs`` table."""
    if not snapshot.paths("barred_blobs"):
        return blobs
    return blobs.join(snapshot.read("barred_blobs"), "stream_id", "left_anti")


class Inputs(NamedTuple):
    """An extract's input tables. ``named`` holds the underlying catalog tables, if any."""

    config: DataFrame
    units: DataFrame
    metadata: DataFrame
    blobs: DataFrame
    target: DataFrame
    named: NamedTables | None = None

    @classmethod
    def of(cls, snapshot: Snapshot, tenant: str | None = None) -> "Inputs":
        """Read the inputs from a snapshot, adding custom metadata and dropping excluded blobs.

        Passing ``tenant`` prunes the other tenants' partitions from the target.
        """
        if catalog_tables := get_catalog_tables(snapshot, tenant):
            config, metadata = catalog_tables.config_and_metadata()
            units = snapshot.read("tenant_units")
            blobs = catalog_tables.blobs()
            target = catalog_tables.target()
        else:
            snapshot.check(*INPUT_TABLES)
            config, units, metadata = map(snapshot.read, INPUT_TABLES[:3])
            config, metadata = union_custom_metadata_tables(
                config, metadata, snapshot.own_metadata()
            )
            blobs = snapshot.located("source_blobs").drop(STORED_IN)
            target = snapshot.read("target_blobs", tenant)
        return cls(
            config,
            units,
            metadata,
            apply_exclusions(blobs, snapshot),
            target,
            catalog_tables,
        )

    @classmethod
    def in_folder(cls, spark: SparkSession, folder: str) -> "Inputs":
        """Read the input tables from a folder and validate their columns."""
        return cls(*read_tables(spark, folder, *INPUT_TABLES))


def select_run_tables(config: DataFrame, request: ExtractRequest) -> DataFrame:
    """Return the active table configs that match a request, with their extract windows."""
    selected = select_active_configs(config, request.tenant, request.table)
    for setting in ("source_table", "metadata_table"):
        if (name := getattr(request, setting)) is not None:
            selected = selected.filter(references_table(setting, name))
    return with_windows(
        selected, request.run_type, request.started_at or utc_now(), request.lookback
    )


class Delta:
    """The rows that a request copies for ``tables``, a result of ``materialize_with_bounds``."""

    def __init__(
        self, inputs: Inputs, request: ExtractRequest, tables: Measured | None = None
    ):
        if inputs.named and request.refresh:
            raise ValueError(
                "catalog tables are only appended to, so they can't be refreshed"
            )
        self.inputs, self.request = inputs, request
        self.tables = tables or materialize_with_bounds(
            select_run_tables(inputs.config, request)
        )

    @cached_property
    def blobs(self) -> DataFrame:
        """The non-excluded blobs and their addresses, with filters pushed down to the Parquet scan."""
        blobs = drop_excluded_blobs(addressed(self.inputs.blobs), self.request.barred)
        return blobs.filter(in_name_bounds(self.tables, "source_table"))

    def changes(self) -> DataFrame:
        """Return the changes within each table's extract window."""
        metadata = self.inputs.metadata
        if self.request.point_in_time:
            metadata = metadata.filter(
                col("captured_at") <= moment(self.request.started_at or utc_now())
            )
        return get_changes_in_window(
            metadata, self.tables, self.inputs.units, self.request.unit
        )

    def eligible(self) -> DataFrame:
        """Return each table's changed blobs, whether or not they are already in the target."""
        return find_eligible_blobs(self.changes(), self.blobs)

    def selected(self, finished_steps: DataFrame | None = None) -> DataFrame:
        """Return the key, address and step of each selected row, skipping ``finished_steps``."""
        candidates = self.request.steps.candidates(self.eligible(), self.blobs)
        return deduplicate_by_lowest_step(
            candidates
            if finished_steps is None
            else skip_finished_steps(candidates, finished_steps)
        )

    def needed(self, selected: DataFrame, target: DataFrame) -> DataFrame:
        """Return the selected rows to insert or update, with their action, tenant and source table."""
        target = target.filter(in_name_bounds(self.tables, "table_name"))
        tables = self.tables.side
        tables_to_refresh = tables if self.request.refresh else None
        return with_tenant_and_source(
            plan_upserts(selected, target, tables_to_refresh), tables
        )

    def plan(self, finished_steps: DataFrame | None = None) -> DataFrame:
        """Return the key, address, step and action of rows to copy, skipping ``finished_steps``."""
        return self.needed(self.selected(finished_steps), self.inputs.target)

    def per_step(self, rows: DataFrame, *agg_exprs: str) -> DataFrame:
        """Compute ``row_count`` and the SQL ``agg_exprs`` for every step of every table."""
        step_totals = rows.groupBy("table_name", "step").agg(
            expr("count(*) AS row_count"), *map(expr, agg_exprs)
        )
        steps = self.tables.frame.selectExpr(
            "table_name",
            f"explode(array{COPY_STEPS}) AS step",
            "window_start",
            "window_end",
        )
        return steps.join(step_totals, ["table_name", "step"], "left").fillna(0)

    def preview(self) -> DataFrame:
        """Return each step's window and the row and byte counts it would copy, as a dry run."""
        plan = checkpoint_with_metrics(
            self.plan().select(*BLOB_KEY, "source_table", ADDRESS, "step")
        )
        sizes = self.blobs.select("stream_id", "source_table", ADDRESS, size_bytes())
        return self.per_step(
            union_address_ranges(fetch(sizes, plan)), "sum(size_bytes) AS total_bytes"
        )

    def store(
        self, draft: Draft, plan: Measured, order: Sequence[str] = ("step",)
    ) -> None:
        """Copy the planned rows into the target, tagged with the request's run id.

        Rows are counted during the write. Raises ``WriteValidationError`` unless the counts match
        the plan for every table and step, so the logs reflect what was actually written.
        """
        catalog_tables = self.inputs.named
        if catalog_tables and catalog_tables.was_appended_to:
            # Appends to a catalog table are not rolled back when an attempt fails on another table.
            plan = checkpoint_with_metrics(
                plan.frame.join(
                    catalog_tables.target().select(BLOB_KEY_ID_FIRST),
                    BLOB_KEY_ID_FIRST,
                    "left_anti",
                )
            )
        written, expected = run_concurrently(
            draft.base.spark,
            lambda: self._write(draft, plan, order),
            lambda: Written.expected(plan.frame),
        )
        written.require(expected)

    def _write(self, draft: Draft, plan: Measured, order: Sequence[str]) -> Written:
        now = moment(self.request.started_at or utc_now())
        audit_columns = {
            "run_id": lit(self.request.run_id),
            "updated_at": when(col("action") == "update", now),
        }
        rows = [df.withColumns(audit_columns) for df in fetch(self.blobs, plan)]
        if self.inputs.named:
            return self.inputs.named.append(rows, order)
        if self.request.refresh:
            updated_keys = plan.few(*BLOB_KEY_ID_FIRST, where="action = 'update'")
            return replace_keys(draft, "target_blobs", updated_keys, rows)
        return draft.append("target_blobs", rows, order)
