"""Route metadata rows to their tenants and tables without shuffling the metadata."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, upper

from ferryline.frames import Measured, checkpoint_with_metrics
from ferryline.functions.times import moment
from ferryline.operators.filters import filter_to_window, apply_optional_filters

ID_COLUMNS = ("record_id", "template_id")
TIME_COLUMNS = ("modified_on", "created_on")

# Config columns that identify a change feed: its metadata table, id column and time column.
FEED_KEY = ["metadata_table", "metadata_id_column", "metadata_modified_on_col"]


def _configured_column(setting: str, allowed_cols: Sequence[str]) -> Column:
    branches = " ".join(f"WHEN '{column}' THEN {column}" for column in allowed_cols)
    return expr(f"CASE {setting} {branches} END")


def changed_blob_id() -> Column:
    """Return a metadata row's uppercased blob id from the configured id column."""
    return upper(_configured_column("metadata_id_column", ID_COLUMNS))


def change_time() -> Column:
    """Return a metadata row's change timestamp from the configured time column."""
    return _configured_column("metadata_modified_on_col", TIME_COLUMNS)


def has_known_columns() -> Column:
    """Check whether a config's id and time columns are both supported."""
    return expr(
        f"metadata_id_column IN {ID_COLUMNS} AND metadata_modified_on_col IN {TIME_COLUMNS}"
    )


def normalize_tenant_units(
    tenant_units: DataFrame, business_unit: str | None = None
) -> DataFrame:
    """Uppercase each tenant's unit ids, keeping duplicates, and optionally filter to one unit."""
    normalized = tenant_units.selectExpr(
        "tenant", "upper(business_unit) AS business_unit"
    ).dropna()
    return apply_optional_filters(
        normalized, business_unit=business_unit and business_unit.upper()
    )


def scope_to_tenants(
    metadata: DataFrame, tenant_units: DataFrame, business_unit: str | None = None
) -> DataFrame:
    """Join each metadata row to every ``tenant`` mapped to its business unit."""
    normalized = metadata.withColumn("business_unit", upper("business_unit"))
    return normalized.join(
        normalize_tenant_units(tenant_units, business_unit).distinct(), "business_unit"
    )


def with_change_columns(metadata_with_config: DataFrame) -> DataFrame:
    """Add ``stream_id`` and ``changed_at`` to metadata rows already joined to a config."""
    changes = metadata_with_config.filter(has_known_columns()).withColumns(
        {"stream_id": changed_blob_id(), "changed_at": change_time()}
    )
    return changes.filter(
        _configured_column("metadata_id_column", ID_COLUMNS).isNotNull()
    )


def route_changes(
    metadata: DataFrame,
    configs: DataFrame,
    tenant_units: DataFrame,
    business_unit: str | None = None,
) -> DataFrame:
    """Match changes to configs by tenant and metadata table, without filtering by time."""
    tenant_metadata = scope_to_tenants(metadata, tenant_units, business_unit)
    tenant_configs = configs.withColumnRenamed("target_database", "tenant")
    return with_change_columns(
        tenant_metadata.join(tenant_configs, ["tenant", "metadata_table"])
    )


def materialize_with_bounds(configs: DataFrame) -> Measured:
    """Checkpoint configs that have windows, collecting the min and max of their names and times.

    Used as literal predicates, these bounds let scans skip files and row groups no config needs.
    """
    bounds = {
        f"{agg}_{column}": f"{agg}({column})"
        for column in (
            "table_name",
            "source_table",
            "metadata_table",
            "target_database",
        )
        for agg in ("min", "max")
    }
    for column in TIME_COLUMNS:
        uses_column = f"metadata_modified_on_col = '{column}'"
        bounds[f"min_{column}"] = f"min(if({uses_column}, window_start, NULL))"
        bounds[f"max_{column}"] = f"max(if({uses_column}, window_end, NULL))"
    return checkpoint_with_metrics(configs, **bounds)


def in_name_bounds(configs: Measured, column: str) -> Column:
    """Check whether a name column is within the min/max bounds collected for the configs."""
    return col(column).between(
        *(lit(configs.totals[f"{agg}_{column}"]) for agg in ("min", "max"))
    )


def get_single_tenant(configs: Measured) -> str | None:
    """Return the tenant shared by all configs, or None if they differ."""
    tenant = configs.totals["min_target_database"]
    return tenant if tenant == configs.totals["max_target_database"] else None


def in_window_bounds(configs: Measured) -> Column:
    """Check whether a metadata row is within the configs' overall window and table name bounds."""
    in_time_range = lit(False)
    for column in TIME_COLUMNS:
        start = configs.totals[f"min_{column}"]
        end = configs.totals[f"max_{column}"]
        if start and end:
            in_time_range |= (col(column) > moment(start)) & (
                col(column) <= moment(end)
            )
    return in_time_range & in_name_bounds(configs, "metadata_table")


def get_changes_in_window(
    metadata: DataFrame,
    configs: Measured,
    tenant_units: DataFrame,
    business_unit: str | None = None,
) -> DataFrame:
    """Return the changes within each config's window, using a single metadata scan."""
    changes = route_changes(
        metadata.filter(in_window_bounds(configs)),
        configs.side,
        tenant_units,
        business_unit,
    )
    return filter_to_window(changes).select(
        "table_name", "source_table", "stream_id", "business_unit", "changed_at"
    )
