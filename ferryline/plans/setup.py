"""Manage business unit lists, table configs and error rules, and onboard tenants and tables."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from ferryline.errors import SchemaMismatch
from ferryline.frames import checkpoint, create_local_dataframe
from ferryline.functions.times import moment, utc_now
from ferryline.operators.configs import (
    merge_configs,
    register,
    build_source_configs,
    build_tenant_configs,
)
from ferryline.operators.error_rules import merge_rules
from ferryline.operators.filters import apply_optional_filters
from ferryline.operators.merges import insert_missing
from ferryline.operators.units import validate_unit_lines, deduplicate_unit_lines
from ferryline.operators.windows import FULL
from ferryline.plans.extract import RunResult, run_extract
from ferryline.plans.request import ExtractRequest
from ferryline.schemas import CONFIG_SETTING_COLUMNS, INT, SCHEMAS, build_schema
from ferryline.sources import files
from ferryline.sources.warehouse import Draft, Warehouse


@dataclass(frozen=True)
class ErrorRule:
    """A rule that classifies errors matching all of its conditions. None matches any value."""

    is_fatal: bool
    error_scope: str
    error_number: int | None = None
    message_pattern: str | None = None
    applies_to_step: int | None = None
    applies_to_table: str | None = None
    notes: str | None = "standard"


# Schema errors, corrupt pages and bad deployments are fatal; deadlocks and full disks are not.
STANDARD_RULES = (
    ErrorRule(True, "Table", error_number=207, message_pattern="unknown column%"),
    ErrorRule(False, "Batch", error_number=1205),
    ErrorRule(True, "Table", error_number=824),
    ErrorRule(
        True,
        "Table",
        error_number=50000,
        message_pattern="No template%",
        applies_to_step=3,
    ),
    ErrorRule(False, "Batch", message_pattern="%disk quota%"),
)


def seed_rules(
    warehouse: Warehouse, rules: Sequence[ErrorRule] = STANDARD_RULES
) -> DataFrame:
    """Upsert error rules and return all rules with their merge action."""
    schema = StructType([*SCHEMAS["error_rules"], *build_schema(position=INT)])
    rows = (
        asdict(rule) | {"position": position} for position, rule in enumerate(rules)
    )
    with warehouse.update() as draft:
        incoming_df = create_local_dataframe(warehouse.spark, rows, schema)
        merged_df = checkpoint(merge_rules(draft.base.read("error_rules"), incoming_df))
        draft.replace("error_rules", merged_df)
    return merged_df


def seed_configs(
    warehouse: Warehouse,
    template_tenant: str,
    tenants: Sequence[str],
    now: datetime | None = None,
) -> DataFrame:
    """Copy the template tenant's configs to ``tenants`` and fill all missing watermarks and flags.

    Returns all configs with their merge action.
    """
    with warehouse.update() as draft:
        config_df = draft.base.read("table_config")
        seeded_df = merge_configs(
            config_df,
            build_tenant_configs(config_df, template_tenant, tenants),
            now or utc_now(),
        )
        merged_df = checkpoint(register(seeded_df, draft.base.read("tenants")))
        draft.replace("table_config", merged_df)
    return merged_df


def import_configs(
    warehouse: Warehouse, incoming_df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Upsert configs by unique table name and return all configs with their merge action."""
    if (
        incoming_df.dropna().select("table_name").distinct().count()
        < incoming_df.count()
    ):
        raise ValueError(
            "every config needs all its settings and a table name of its own"
        )
    with warehouse.update() as draft:
        config_df = draft.base.read("table_config")
        merged_df = merge_configs(
            config_df, incoming_df, now or utc_now(), CONFIG_SETTING_COLUMNS
        )
        merged_df = checkpoint(
            register(merged_df, draft.base.read("tenants"), incoming_df)
        )
        draft.replace("table_config", merged_df)
    return merged_df


def switch_tenant(warehouse: Warehouse, tenant: str, enabled: bool) -> None:
    """Set a tenant's extract flag, which controls whether scheduled runs include it."""
    with warehouse.update() as draft:
        config_df, tenants_df = map(draft.base.read, ("table_config", "tenants"))
        if all(
            apply_optional_filters(df, target_database=tenant).isEmpty()
            for df in (config_df, tenants_df)
        ):
            raise ValueError(f"unknown tenant {tenant!r}")
        extract_flag = when(col("target_database") == tenant, enabled).otherwise(
            col("tenant_extract")
        )
        draft.replace(
            "table_config", config_df.withColumn("tenant_extract", extract_flag)
        )
        draft.replace("tenants", tenants_df.withColumn("tenant_extract", extract_flag))


def set_blob_exclusions(
    warehouse: Warehouse, stream_ids: Sequence[str], barred: bool = True
) -> None:
    """Exclude blobs from all copy jobs, or remove their exclusion if ``barred`` is False."""
    rows = (
        {"stream_id": stream_id}
        for stream_id in {raw_id.upper() for raw_id in stream_ids}
    )
    ids_df = create_local_dataframe(warehouse.spark, rows, SCHEMAS["barred_blobs"])
    with warehouse.update() as draft:
        retained_df = draft.base.read("barred_blobs").join(
            ids_df, "stream_id", "left_anti"
        )
        draft.replace(
            "barred_blobs", retained_df.union(ids_df) if barred else retained_df
        )


def import_units(warehouse: Warehouse, units_df: DataFrame) -> DataFrame:
    """Replace tenants' unit lists with the valid rows and store rejected rows with the reason.

    Tenants absent from the input are unchanged. Returns every input row with its validation result.
    """
    validated_df = checkpoint(validate_unit_lines(units_df))
    with warehouse.update() as draft:
        _replace_lists(
            draft,
            "tenant_units",
            validated_df,
            validated_df.filter("verdict = 'accepted'"),
        )
        _replace_lists(
            draft,
            "rejected_units",
            validated_df,
            validated_df.filter("verdict <> 'accepted'"),
        )
    return validated_df


def _replace_lists(
    draft: Draft, name: str, incoming_df: DataFrame, replacement_df: DataFrame
) -> None:
    retained_df = draft.base.read(name).join(
        incoming_df.select("tenant"), "tenant", "left_anti"
    )
    draft.replace(
        name, retained_df.unionByName(replacement_df, allowMissingColumns=True)
    )


def onboard_tenant(
    warehouse: Warehouse,
    request: ExtractRequest,
    template_tenant: str,
    units_df: DataFrame,
) -> RunResult:
    """Set up the requested tenant's tables, units and template configs, then run a full load.

    Existing configs are preserved, so an interrupted onboarding can be retried.
    """
    tenant = request.tenant
    if tenant is None:
        raise ValueError("onboarding needs a tenant")
    with warehouse.update() as draft:
        # Tenant tables are subsets of target_blobs keyed by table name, so each starts empty.
        draft.pointer.tables.setdefault("target_blobs", [])
        tenant_units_df = apply_optional_filters(units_df, tenant=tenant)
        _replace_lists(
            draft,
            "tenant_units",
            tenant_units_df,
            deduplicate_unit_lines(tenant_units_df),
        )
        _add_configs(
            draft,
            build_tenant_configs(
                draft.base.read("table_config"), template_tenant, [tenant]
            ),
            request,
        )
    return run_extract(warehouse, replace(request, run_type=FULL))


def attach_metadata(warehouse: Warehouse, name: str, path: str) -> None:
    """Register a Parquet metadata table with custom ID and timestamp columns for use in configs."""
    if "business_unit" not in warehouse.spark.read.parquet(files.literal(path)).columns:
        raise SchemaMismatch(f"{name} at {path}: business_unit is missing")
    with warehouse.update() as draft:
        draft.attach_metadata(name, path)


def onboard_table(
    warehouse: Warehouse, request: ExtractRequest, id_column: str, time_column: str
) -> RunResult:
    """Add the requested source and metadata tables for all enabled tenants, then run a full load.

    Existing configs are preserved, so an interrupted onboarding can be retried.
    """
    if request.source_table is None or request.metadata_table is None:
        raise ValueError(
            "onboarding a table needs its name and that of its metadata table"
        )
    metadata_spec = [request.metadata_table, id_column, time_column]
    with warehouse.update() as draft:
        _add_configs(
            draft,
            build_source_configs(
                draft.base.read("table_config"), request.source_table, metadata_spec
            ),
            request,
        )
    return run_extract(warehouse, replace(request, run_type=FULL))


def _add_configs(draft: Draft, incoming_df: DataFrame, request: ExtractRequest) -> None:
    """Insert configs for new table names, with extraction enabled and null watermarks."""
    config_df, tenants_df = map(draft.base.read, ("table_config", "tenants"))
    incoming_df = checkpoint(incoming_df).withColumns(
        {
            "created_at": moment(request.started_at or utc_now()),
            "tenant_extract": lit(True),
            "is_initial_load_done": lit(False),
        }
    )
    draft.replace(
        "table_config", insert_missing(config_df, incoming_df, ["table_name"])
    )
    if draft.base.paths("tenants"):
        draft.replace(
            "tenants", tenants_df.join(incoming_df, "target_database", "left_anti")
        )
