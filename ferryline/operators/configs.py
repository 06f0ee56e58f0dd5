"""Select, validate and seed config table rows, and find the configs that reference a database."""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_and,
    coalesce,
    col,
    explode,
    expr,
    lit,
    when,
)

from ferryline.functions.text import name_part, qualify_table_name
from ferryline.functions.times import moment
from ferryline.operators.filters import union_all, apply_optional_filters
from ferryline.operators.merges import upsert
from ferryline.operators.ordering import deduplicate_by_rank
from ferryline.operators.routing import (
    FEED_KEY,
    normalize_tenant_units,
    has_known_columns,
)
from ferryline.operators.watermarks import HAS_WATERMARK
from ferryline.operators.windows import DEFAULT_BUFFER_MINUTES

ROLES = ("source", "target", "metadata")
TARGET_NAME_COLUMNS = ("target_database", "target_schema", "target_table")
TARGET_SCHEMA = "dbo"

# Columns that seeding overwrites on an existing config.
RESEED_COLUMNS = (
    "target_database",
    "source_table",
    "metadata_table",
    "safety_buffer_minutes",
    "include_updates",
    "include_deletes",
    "is_active",
)


def select_active_configs(
    config: DataFrame, tenant: str | None = None, table_name: str | None = None
) -> DataFrame:
    """Return the active configs for all enabled tenants, or for ``tenant`` even if disabled."""
    active_configs = config.filter(
        "is_active AND tenant_extract" if tenant is None else "is_active"
    )
    return apply_optional_filters(
        active_configs, target_database=tenant, table_name=table_name
    )


def has_target_name() -> Column:
    """Check that a config's target database, schema and table form a three-part name."""
    return qualify_table_name(*TARGET_NAME_COLUMNS).rlike(r"\A[^.]+\.[^.]+\.[^.]+\z")


def with_qualified_names(config: DataFrame) -> DataFrame:
    """Replace ``source_table`` and ``metadata_table`` with fully qualified three-part names."""
    return config.withColumns(
        {
            f"{role}_table": qualify_table_name(
                f"{role}_database", f"{role}_schema", f"{role}_table"
            )
            for role in ("source", "metadata")
        }
    )


def with_existence_flags(
    config: DataFrame, units: DataFrame, blobs: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Add ``has_source``, ``has_metadata``, ``has_units`` and ``has_target``.

    Flags already supplied by a catalog are preserved. Otherwise, the first three indicate whether
    matching rows exist, and ``has_target`` defaults to true.
    """
    for join_key, key_values, flag_column in [
        ("source_table", blobs.select("source_table"), "has_source"),
        ("metadata_table", metadata.select("metadata_table"), "has_metadata"),
        (
            "target_database",
            normalize_tenant_units(units).select("tenant"),
            "has_units",
        ),
    ]:
        if flag_column not in config.columns:
            existing_keys = (
                key_values.toDF(join_key).distinct().withColumn(flag_column, lit(True))
            )
            config = config.join(existing_keys, join_key, "left").fillna(
                {flag_column: False}
            )
    if "has_target" in config.columns:
        return config
    return config.withColumn("has_target", lit(True))


def validate_configs(
    config: DataFrame, units: DataFrame, blobs: DataFrame, metadata: DataFrame
) -> DataFrame:
    """Report whether each config's name is valid and its columns, tables and unit list exist."""
    checked_configs = with_existence_flags(config, units, blobs, metadata).withColumns(
        {
            "name_ok": has_target_name()
            & (col("table_name") == qualify_table_name(*TARGET_NAME_COLUMNS)),
            "columns_ok": has_known_columns(),
        }
    )
    check_columns = ["name_ok", "columns_ok", "has_source", "has_metadata", "has_units"]
    return checked_configs.select(
        "table_name",
        name_part("table_name", 3).alias("name_database"),
        name_part("table_name", 2).alias("name_schema"),
        name_part("table_name", 1).alias("name_table"),
        *check_columns,
        expr(" AND ".join([*check_columns, "has_target"])).alias("is_valid"),
    )


def database_roles(config: DataFrame) -> DataFrame:
    """Count the configs that reference each database, per role and overall."""
    databases = array_distinct(array([f"{role}_database" for role in ROLES]))
    is_enabled = "target_database = database_name AND is_active AND tenant_extract"
    return (
        config.withColumn("database_name", explode(databases))
        .groupBy("database_name")
        .agg(
            expr("count(*) AS tables_affected"),
            *(
                expr(f"count_if({role}_database = database_name) AS as_{role}")
                for role in ROLES
            ),
            expr(f"count_if({is_enabled}) > 0 AS is_enabled_tenant"),
        )
    )


def find_configs_using_database(config: DataFrame, database: str) -> DataFrame:
    """Return the configs that reference ``database``, with an ``as_<role>`` flag for each role."""
    role_flags = {f"as_{role}": col(f"{role}_database") == database for role in ROLES}
    return config.withColumns(role_flags).filter(" OR ".join(role_flags))


def with_row_counts(tables: DataFrame, logs: Mapping[str, DataFrame]) -> DataFrame:
    """Add a column for each entry in ``logs`` with its row count per ``table_name``."""
    tagged_logs = union_all(
        df.select("table_name", lit(index).alias("log"))
        for index, df in enumerate(logs.values())
    )
    counts = tagged_logs.groupBy("table_name").agg(
        *(expr(f"count_if(log = {index}) AS {name}") for index, name in enumerate(logs))
    )
    return tables.join(counts, "table_name", "left").fillna(0, list(logs))


def compute_purge_impact(
    config: DataFrame,
    steps: DataFrame,
    queue: DataFrame,
    tombstones: DataFrame,
    database: str,
) -> DataFrame:
    """Return the configs that purging ``database`` would remove, with dependent row counts."""
    logs = {"step_rows": steps, "queue_rows": queue, "deletion_rows": tombstones}
    return with_row_counts(
        find_configs_using_database(config, database), logs
    ).selectExpr(
        "table_name",
        *(f"as_{role}" for role in ROLES),
        "is_active",
        *logs,
        f"{HAS_WATERMARK} AS has_watermark",
    )


def build_tenant_configs(
    config: DataFrame, template_tenant: str, tenants: Sequence[str]
) -> DataFrame:
    """Build a standard config per tenant for each source table of ``template_tenant``."""
    templates = deduplicate_by_rank(
        apply_optional_filters(config, target_database=template_tenant),
        ["source_table"],
        col("table_name"),
    )
    tenant_names = lit(sorted(set(tenants))).cast("array<string>")
    return _build_standard_configs(
        templates.withColumn("target_database", explode(tenant_names))
    )


def build_source_configs(
    config: DataFrame, source_table: str, feed: Sequence[str]
) -> DataFrame:
    """Build a ``source_table`` config for each enabled tenant, reusing its existing databases."""
    templates = deduplicate_by_rank(
        select_active_configs(config), ["target_database"], col("table_name")
    )
    overrides = zip(["source_table", *FEED_KEY], map(lit, [source_table, *feed]))
    return _build_standard_configs(templates.withColumns(dict(overrides)))


def _build_standard_configs(models: DataFrame) -> DataFrame:
    return models.select(
        "source_database",
        "source_schema",
        "source_table",
        "target_database",
        lit(TARGET_SCHEMA).alias("target_schema"),
        col("source_table").alias("target_table"),
        "metadata_database",
        "metadata_schema",
        *FEED_KEY,
        lit(DEFAULT_BUFFER_MINUTES).alias("safety_buffer_minutes"),
        lit(True).alias("include_updates"),
        lit(False).alias("include_deletes"),
        "is_active",
    ).withColumn("table_name", qualify_table_name(*TARGET_NAME_COLUMNS))


def merge_configs(
    config: DataFrame,
    incoming: DataFrame,
    now: datetime,
    update_columns: Sequence[str] = RESEED_COLUMNS,
) -> DataFrame:
    """Upsert configs, keeping the creation times, flags and watermarks of existing ones."""
    timestamped = incoming.withColumn("created_at", moment(now))
    return upsert(
        config, timestamped, ["table_name"], update_columns, {"updated_at": moment(now)}
    )


def get_tenant_flags(config: DataFrame, tenants: DataFrame) -> DataFrame:
    """Combine each tenant's non-null ``tenant_extract`` flags from ``config`` and ``tenants``.

    False takes precedence over true.
    """
    flags = tenants.union(config.select(tenants.columns)).dropna()
    return flags.groupBy("target_database").agg(
        bool_and("tenant_extract").alias("tenant_extract")
    )


def register(
    config: DataFrame, tenants: DataFrame, tenant_filter: DataFrame | None = None
) -> DataFrame:
    """Initialize missing watermark state and extract flags.

    ``is_initial_load_done`` defaults to false, and ``tenant_extract`` to true unless the tenant is
    disabled. ``tenant_filter`` limits the update to the tenants in its ``target_database`` column.
    """
    selected_tenants = (config if tenant_filter is None else tenant_filter).selectExpr(
        "target_database", "true AS is_chosen"
    )
    flags = get_tenant_flags(config, tenants).toDF("target_database", "flag")
    defaults = {
        "tenant_extract": expr("flag IS NOT FALSE"),
        "is_initial_load_done": lit(False),
    }
    return (
        config.join(
            selected_tenants.distinct().join(flags, "target_database", "left"),
            "target_database",
            "left",
        )
        .withColumns(
            {
                name: coalesce(name, when(col("is_chosen"), default))
                for name, default in defaults.items()
            }
        )
        .select(config.columns)
    )
