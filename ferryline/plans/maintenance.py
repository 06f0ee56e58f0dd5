"""Maintenance jobs: watermark repair, database purge and cutover, and table compaction."""

import logging
from collections.abc import Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, isnotnull, lit, when

from ferryline.frames import checkpoint, checkpoint_with_metrics
from ferryline.functions.times import utc_now
from ferryline.operators import watermarks
from ferryline.operators.chunks import get_chunked_contents
from ferryline.operators.configs import (
    merge_configs,
    compute_purge_impact,
    register,
    find_configs_using_database,
    get_tenant_flags,
    with_row_counts,
)
from ferryline.operators.filters import given, union_all, apply_optional_filters
from ferryline.schemas import CONFIG_SETTING_COLUMNS, SCHEMAS
from ferryline.session import map_concurrently
from ferryline.sources import files
from ferryline.sources.layout import (
    BUCKET,
    PARTITIONS,
    mark_bucketed,
    derive_partition_values,
)
from ferryline.sources.tables import list_files
from ferryline.sources.warehouse import Draft, Warehouse

# Control tables whose rows belong to a config. Run headers and errors are retained as history.
DEPENDENT_LOGS = ("run_steps", "parent_queue", "deletion_log")

logger = logging.getLogger(__name__)


def reset_watermarks(
    warehouse: Warehouse,
    reset_to: datetime,
    tenant: str | None = None,
    table: str | None = None,
    apply: bool = False,
) -> DataFrame:
    """Reset the selected watermarks and return all watermarks. Dry run unless ``apply`` is set."""
    with warehouse.update() as draft:
        reset_df = watermarks.reset_existing_watermarks(
            draft.base.read("table_config"), reset_to, tenant, table
        )
        checkpointed = checkpoint_with_metrics(
            reset_df, chosen="count(if(was_reset, 1, NULL))"
        )
        config = checkpointed.frame
        reset_count = checkpointed.totals["chosen"]
        if apply and reset_count:
            draft.replace("table_config", config)
    logger.info(
        "%d watermarks %s reset to %s",
        reset_count,
        "were" if apply else "would be",
        reset_to,
    )
    return config.filter(watermarks.HAS_WATERMARK)


def catch_up_watermarks(warehouse: Warehouse) -> DataFrame:
    """Advance the watermarks that lag behind the progress log and return all configs."""
    with warehouse.update() as draft:
        config, steps = map(draft.base.read, ("table_config", "run_steps"))
        updated_config = checkpoint(
            watermarks.advance_watermarks(
                config, watermarks.find_unrecorded_completions(config, steps)
            )
        )
        draft.replace("table_config", updated_config)
    return updated_config


class PurgePreview(NamedTuple):
    """The configs a purge would remove, and the rows it would delete per control table."""

    configs: DataFrame
    totals: dict[str, int]


def preview_purge(warehouse: Warehouse, database: str) -> PurgePreview:
    """Report what ``purge_database`` would delete, without changing anything."""
    snapshot = warehouse.snapshot()
    config, *logs = map(snapshot.read, ("table_config", *DEPENDENT_LOGS))
    impact = checkpoint_with_metrics(
        compute_purge_impact(config, *logs, database),
        run_steps="sum(step_rows)",
        parent_queue="sum(queue_rows)",
        deletion_log="sum(deletion_rows)",
        table_config="count(*)",
        watermarks="sum(int(has_watermark))",
    )
    flags = apply_optional_filters(
        get_tenant_flags(config, snapshot.read("tenants")), target_database=database
    )
    totals = {name: count or 0 for name, count in impact.totals.items()} | {
        "tenants": flags.count()
    }
    logger.info("purging %s would delete %s", database, totals)
    return PurgePreview(impact.frame, totals)


def purge_database(warehouse: Warehouse, database: str) -> DataFrame:
    """Delete the configs that reference a database, and their dependent rows, in a single update.

    Other tenants' flags are saved to ``tenants`` so they persist even if their last config is
    deleted. Returns the deleted and remaining row counts for each affected control table.
    """
    with warehouse.update() as draft:
        return _purge(draft, database)


def _purge(draft: Draft, database: str) -> DataFrame:
    """Rewrite each affected control table without the purged rows and return deletion counts."""
    config = draft.base.read("table_config")
    purged_names = checkpoint_with_metrics(
        find_configs_using_database(config, database).select("table_name")
    )
    flags = checkpoint(get_tenant_flags(config, draft.base.read("tenants")))
    is_purged_tenant = given(target_database=database)
    tables = {"table_config": config} | {
        log: draft.base.read(log) for log in DEPENDENT_LOGS
    }
    affected_df = purged_names.side.withColumn("affected", lit(True))
    deletion_counts = [
        _count_deleted_rows(
            name, df.join(affected_df, "table_name", "left"), isnotnull("affected")
        )
        for name, df in (
            tables | {"watermarks": config.filter(watermarks.HAS_WATERMARK)}
        ).items()
    ]
    report = checkpoint_with_metrics(
        union_all(
            [*deletion_counts, _count_deleted_rows("tenants", flags, is_purged_tenant)]
        ).filter("rows_deleted > 0"),
        losers="collect_list(control_table)",
    )
    retained_dfs = {
        name: df.join(purged_names.side, "table_name", "left_anti")
        for name, df in tables.items()
        if name in report.totals["losers"]
    }
    if report.rows:
        retained_dfs["tenants"] = flags.filter(~is_purged_tenant)
    map_concurrently(
        draft.base.spark,
        lambda name: draft.replace(name, retained_dfs[name]),
        retained_dfs,
    )
    return report.frame


def cut_over(
    warehouse: Warehouse,
    old_databases: Sequence[str],
    new_database: str,
    restore_point: datetime,
    now: datetime | None = None,
) -> DataFrame:
    """Migrate all configs from the old databases to a point-in-time restore.

    The old databases are purged, and their configs are reseeded with the restore point as their
    watermark. Paused tenants stay paused. Returns every config with ``was_moved``,
    ``log_rows_purged`` and ``configs_kept`` (how many of its tenant's configs were not purged).

    Each purge stages its configs in ``moving_configs``, so an interrupted cutover can be rerun.
    """
    old_names = list(old_databases)
    remapped_columns = {
        column: when(col(column).isin(old_names), new_database).otherwise(col(column))
        for column in ("source_database", "metadata_database")
    }
    for database in old_names:
        with warehouse.update() as draft:
            configs_to_move = find_configs_using_database(
                draft.base.read("table_config"), database
            ).withColumns(remapped_columns)
            logs = union_all(
                draft.base.read(log).select("table_name") for log in DEPENDENT_LOGS
            )
            draft.append(
                "moving_configs",
                with_row_counts(configs_to_move, {"log_rows_purged": logs}),
            )
            _purge(draft, database)

    with warehouse.update() as draft:
        retained_df, flags, moved_df = map(
            draft.base.read, ("table_config", "tenants", "moving_configs")
        )
        seeded_df = merge_configs(
            retained_df, moved_df.select(CONFIG_SETTING_COLUMNS), now or utc_now()
        )
        seeded_df = register(seeded_df, flags, moved_df).withColumn(
            "was_moved", expr("action = 'insert'")
        )
        seeded_df = checkpoint(
            watermarks.override_watermarks(seeded_df, col("was_moved"), restore_point)
        )
        flags = checkpoint(get_tenant_flags(seeded_df, flags))
        draft.replace("table_config", seeded_df)
        draft.replace("tenants", flags)
        draft.replace("moving_configs")
    retained_counts = retained_df.groupBy("target_database").agg(
        F.count("*").alias("configs_kept")
    )
    return (
        seeded_df.drop("tenant_extract", "action")
        .join(flags, "target_database", "left")
        .join(retained_counts, "target_database", "left")
        .join(moved_df.select("table_name", "log_rows_purged"), "table_name", "left")
        .fillna(0, ["configs_kept", "log_rows_purged"])
    )


def _count_deleted_rows(table: str, df: DataFrame, is_deleted: Column) -> DataFrame:
    return df.select(
        lit(table).alias("control_table"),
        count_if(is_deleted).alias("rows_deleted"),
        count_if(~is_deleted).alias("rows_left"),
    )


def compact(warehouse: Warehouse, table: str) -> None:
    """Compact the small files left by frequent appends into evenly sized files.

    For ``blob_chunks``, also drop chunks that no blob references any more.
    """
    with warehouse.update() as draft:
        _compact(draft, table)


def set_buckets(warehouse: Warehouse, buckets: int) -> None:
    """Rewrite the id-bucketed tables with a new bucket count, e.g. after they have grown."""
    if buckets < 1:
        raise ValueError("a warehouse needs at least one bucket")
    with warehouse.update() as draft:
        draft.pointer.buckets = buckets
        for table in (
            table for table, columns in PARTITIONS.items() if BUCKET in columns
        ):
            _compact(draft, table)


def _compact(draft: Draft, table: str) -> None:
    df = draft.base.read(table)
    if table == "blob_chunks":
        blob_tables = (
            name for name, schema in SCHEMAS.items() if "chunks" in schema.names
        )
        blobs = union_all(
            draft.base.read(name).select("chunks") for name in blob_tables
        )
        df = df.join(get_chunked_contents(blobs).side, "content_id", "left_semi")
    partition_values = derive_partition_values(table, draft.pointer.buckets, df.columns)
    rebalanced_df = df.withColumns(partition_values).hint(
        "rebalance", *partition_values
    )
    draft.replace(table, mark_bucketed(rebalanced_df, table, draft.pointer.buckets))


def unused_files(warehouse: Warehouse) -> DataFrame:
    """Return the ``file_path`` and ``file_size`` of orphan files that no table references.

    The files are not deleted. They are safe to delete once no job is running on the warehouse.
    """
    spark = warehouse.spark
    snapshot = warehouse.snapshot()
    folders = {name: f"{warehouse.root}/{name}" for name in SCHEMAS}
    folders = {
        name: folder for name, folder in folders.items() if files.exists(spark, folder)
    }
    active_paths = [path for name in folders for path in snapshot.locations(name)]
    all_files = list_files(spark, list(folders.values()))
    orphan_files = all_files.join(list_files(spark, active_paths), "file", "left_anti")
    return orphan_files.select("file_path", "file_size")
