"""Migrate the store to an id-bucketed copy or to catalog tables."""

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from ferryline.frames import create_local_dataframe
from ferryline.functions.guids import new_guid
from ferryline.operators.configs import select_active_configs, with_qualified_names
from ferryline.operators.contents import BLOB_WRITE_OPTIONS
from ferryline.plans.consumer import merge_pending
from ferryline.schemas import INT, TEXT, build_schema
from ferryline.session import run_concurrently
from ferryline.sources import files
from ferryline.sources.catalog import Catalog
from ferryline.sources.layout import compute_bucket_count
from ferryline.sources.tables import write_bucketed
from ferryline.sources.warehouse import Snapshot, Warehouse

# A join reads each bucket in a single task, so limit buckets to the size of a scan partition.
BYTES_PER_STORE_BUCKET = 128 << 20
# Spark rejects tables with over 100,000 buckets by default, so huge stores get larger buckets.
MAX_STORE_BUCKETS = 1 << 16


def bucket_store(warehouse: Warehouse, path: str, buckets: int | None = None) -> None:
    """Switch to a copy of the store at ``path``, partitioned by source table and bucketed by id.

    An extract then runs a constant number of jobs regardless of blob count. Later writers must
    use ``bucketBy`` with the same bucket count, which by default is derived from the store size.
    """
    with warehouse.update() as draft:
        blobs = draft.base.read("source_blobs")
        write_bucketed(
            blobs, path, buckets or _store_buckets(draft.base), "source_table"
        )
        draft.pointer.tables["source_blobs"] = [
            files.qualify_path(warehouse.spark, path)
        ]


def use_catalog(warehouse: Warehouse, prefix: str = "") -> None:
    """Switch to resolving every config's source, metadata and target tables through the catalog.

    Extracts, exports and reports support catalog tables. Jobs that delete target rows are
    rejected; use the catalog's own ``DELETE`` and ``MERGE`` instead.
    """
    with warehouse.update() as draft:
        draft.pointer.catalog = prefix


def move_to_catalog(
    warehouse: Warehouse,
    location: str,
    prefix: str = "",
    tenant: str | None = None,
    buckets: int | None = None,
) -> list[str]:
    """Create catalog tables for the enabled configs, or one tenant's configs, and switch to them.

    A source with the same name as a target resolves to that target; other sources are bucketed by
    id. Targets, sources and metadata are each written under ``location`` by one job, and a table
    is registered only after its data is written. Existing tables are skipped, so this is
    idempotent. Returns the names of the new tables.
    """
    merge_pending(warehouse)
    spark, snapshot = warehouse.spark, warehouse.snapshot()
    snapshot = replace(snapshot, pointer=replace(snapshot.pointer, catalog=None))
    catalog = Catalog(spark, prefix)
    folder = f"{files.qualify_path(spark, location)}/{new_guid()}"
    active_configs = select_active_configs(
        snapshot.read("table_config"), tenant
    ).selectExpr("*", "source_table AS source", "metadata_table AS metadata")
    configs = with_qualified_names(active_configs).collect()
    custom_metadata = snapshot.own_metadata()
    targets = {row.table_name: row.table_name for row in configs}
    sources = {
        row.source_table: row.source
        for row in configs
        if row.source_table not in targets
    }
    metadata = {row.metadata_table: row.metadata for row in configs}
    targets, sources, metadata = (
        {
            name: value
            for name, value in values_by_table.items()
            if not catalog.has(name)
        }
        for values_by_table in (targets, sources, metadata)
    )

    def split_table(
        table: str,
        column: str,
        values_by_table: Mapping[str, str],
        num_buckets: int | None = None,
    ) -> None:
        df = snapshot.read(table).drop("tenant")
        _split_into_tables(
            catalog, df, column, values_by_table, f"{folder}/{table}", num_buckets
        )

    shared_metadata = {
        name: value for name, value in metadata.items() if value not in custom_metadata
    }
    run_concurrently(
        spark,
        lambda: split_table("target_blobs", "table_name", targets),
        lambda: split_table(
            "source_blobs", "source_table", sources, buckets or _store_buckets(snapshot)
        ),
        lambda: split_table("blob_metadata", "metadata_table", shared_metadata),
    )
    for index, name in enumerate(sorted(metadata.keys() - shared_metadata.keys())):
        df, path = custom_metadata[metadata[name]], f"{folder}/attached/{index}"
        df.write.parquet(path)
        catalog.declare(name, df.schema, path)
    use_catalog(warehouse, prefix)
    return sorted({*targets, *sources, *metadata})


def _split_into_tables(
    catalog: Catalog,
    df: DataFrame,
    column: str,
    values_by_table: Mapping[str, str],
    folder: str,
    buckets: int | None,
) -> None:
    """Create each table in ``values_by_table`` from the rows where ``column`` equals its value."""
    if not values_by_table:
        return
    partition_lookup = (
        {column: value, "table": index}
        for index, value in enumerate(values_by_table.values())
    )
    partition_lookup = create_local_dataframe(
        catalog.spark, partition_lookup, build_schema(**{column: TEXT}, table=INT)
    )
    # The lookup has one row per new table, so it is small enough to broadcast.
    output_df = df.join(broadcast(partition_lookup), column).drop(column)
    if buckets:
        write_bucketed(output_df, folder, buckets, "table")
    else:
        output_df.write.partitionBy("table").options(**BLOB_WRITE_OPTIONS).parquet(
            folder
        )
    schema = output_df.drop("table").schema
    for index, name in enumerate(values_by_table):
        catalog.declare(name, schema, f"{folder}/table={index}", buckets)


def _store_buckets(snapshot: Snapshot) -> int:
    total_bytes = sum(
        files.size(snapshot.spark, path) for path in snapshot.locations("source_blobs")
    )
    buckets = min(
        compute_bucket_count(total_bytes, BYTES_PER_STORE_BUCKET), MAX_STORE_BUCKETS
    )
    return max(buckets, snapshot.pointer.buckets)
