"""Tests for running jobs against the catalog tables referenced by table configs."""

import uuid
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter

from ferryline import ExtractRequest, run_extract
from ferryline.errors import ExtractFailed, FerrylineError, SchemaMismatch
from ferryline.operators.contents import JOIN_BUCKETS, get_column_metadata
from ferryline.plans import delivery
from ferryline.plans.migration import move_to_catalog, use_catalog
from ferryline.plans.reports import build_report
from ferryline.schemas import FILE_COLUMNS
from ferryline.sources import files
from ferryline.sources.catalog import Catalog, read_catalog_table
from ferryline.sources.tables import stream_table
from ferryline.streaming.extract import follow_changes
from tests.support import (
    RUN_START,
    TABLE,
    WATERMARK,
    WINDOW_END,
    blob,
    change,
    config,
    executed_nodes,
    frame,
    held,
    make_warehouse,
    index_rows_by_key,
    find_nodes_with_file_stream,
    make_error_rule,
    settings,
    make_unit_rows,
    values,
    write_rows,
)

SOUTH = "south.dbo.scans"
RELAYED = "west.dbo.Relayed Scans"
REQUEST = ExtractRequest(started_at=RUN_START)
UNITS = make_unit_rows(north=["U1"], south=["U1"], west=["U1"])
BLOBS = [blob("DIR", "/1/"), blob("FILE", "/1/1/"), blob("QUIET")]


@pytest.fixture
def catalog(spark):
    return Catalog(spark, f"test_{uuid.uuid4().hex}_")


@pytest.fixture
def moved(spark, tmp_path, catalog):
    """Return a factory that creates a warehouse and migrates it to the catalog."""

    def make_migrated_warehouse(**tables):
        defaults = {
            "table_config": [config(), config(SOUTH)],
            "tenant_units": UNITS,
            "source_blobs": BLOBS,
            "blob_metadata": [change("FILE"), change("OLD")],
            "target_blobs": [held("OLD")],
        }
        warehouse = make_warehouse(spark, tmp_path, **defaults | tables)
        move_to_catalog(
            warehouse, str(tmp_path / "the site's tables"), catalog.prefix, buckets=4
        )
        return warehouse

    return make_migrated_warehouse


def read_file_streams(catalog, table_name):
    return values(catalog.spark.table(catalog.identifier(table_name)), "file_stream")


def watermarks(warehouse):
    return index_rows_by_key(
        warehouse.read("table_config"), "table_name", "last_high_water"
    )


def test_distinct_names_map_to_distinct_identifiers(spark):
    names = [
        "a.b.c",
        "A.b.c",
        "a.b.C",
        "a__b.c",
        "a_._b.c",
        "a..c",
        "é.b.c d",
        "a.b." + "c" * 300,
    ]
    identifiers = [Catalog(spark).identifier(name) for name in names]
    assert identifiers[0] == "`a__b`.`c`" and len(
        {name.lower() for name in identifiers}
    ) == len(names)
    spark.conf.set("spark.sql.catalog.lake", "made.up.ForTheTest")
    try:
        assert (
            Catalog(spark, "x_").identifier("lake.dbo.Scans") == "`lake`.`dbo`.`Scans`"
        )
    finally:
        spark.conf.unset("spark.sql.catalog.lake")


def test_source_that_is_also_a_target_is_read_from_pre_run_snapshot(
    moved, catalog, tmp_path
):
    warehouse = moved(table_config=[config(), config(RELAYED, source_database="north")])
    assert (
        read_file_streams(catalog, RELAYED) == []
        and len(read_file_streams(catalog, "store.dbo.scans")) == 3
    )
    first_run = run_extract(warehouse, REQUEST)
    assert (read_file_streams(catalog, TABLE), first_run.stored.count()) == (
        [b"DIR", b"FILE", b"OLD"],
        3,
    )
    assert read_file_streams(catalog, RELAYED) == [b"OLD"]
    row_counts_df = (
        warehouse.read("run_steps").groupBy("table_name").sum("rows_processed")
    )
    assert values(row_counts_df) == [(TABLE, 2), (RELAYED, 1)]
    assert set(watermarks(warehouse).values()) == {WINDOW_END}

    assert move_to_catalog(warehouse, str(tmp_path / "again"), catalog.prefix) == []
    run_extract(warehouse, replace(REQUEST, run_type="Full", source_table="scans"))
    assert (
        read_file_streams(catalog, RELAYED)
        == read_file_streams(catalog, TABLE)
        == [b"DIR", b"FILE", b"OLD"]
    )


def test_resolves_externally_created_tables_regardless_of_partitioning(
    spark, catalog, tmp_path
):
    def create_table(name, df, *partition_cols):
        database = catalog.identifier(name).partition(".")[0]
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        df.write.partitionBy(*partition_cols).saveAsTable(catalog.identifier(name))

    blobs_df = frame(spark, "source_blobs", BLOBS).select(*FILE_COLUMNS, "stream_id")
    changes_df = frame(spark, "blob_metadata", [change("file")])
    changes_df = changes_df.withColumnRenamed("record_id", "ScanRef")
    create_table("store.dbo.scans", blobs_df, "is_hidden")
    create_table("store.dbo.empty", blobs_df.limit(0), "is_hidden")
    create_table("meta.dbo.meta_scans", changes_df, "business_unit")
    overrides_by_table = {
        "north.dbo.a": {},
        "north.dbo.b": {"source_table": "empty"},
        "north.dbo.c": {"source_schema": "other"},
        "north.dbo.d": {"metadata_database": "other"},
        "north.dbo.unmade": {},
    }
    for name in list(overrides_by_table)[:-1]:
        create_table(name, blobs_df.limit(0), "name")
    configs = [
        config(name, metadata_id_column="ScanRef", **overrides)
        for name, overrides in overrides_by_table.items()
    ]
    warehouse = make_warehouse(
        spark, tmp_path, table_config=configs, tenant_units=UNITS
    )
    use_catalog(warehouse, catalog.prefix)

    assert run_extract(warehouse, replace(REQUEST, keep_going=True)).status == "Failed"
    target_df = spark.table(catalog.identifier("north.dbo.a"))
    assert values(target_df, *blobs_df.columns) == values(
        blobs_df.filter("stream_id <> 'QUIET'")
    )
    assert values(warehouse.read("run_errors"), "error_message") == [
        f"Unknown object '{name}'."
        for name in ("north.dbo.unmade", "other.dbo.meta_scans", "store.other.scans")
    ]
    assert list(watermarks(warehouse).values()) == [WINDOW_END] * 2 + [WATERMARK] * 3
    checks = index_rows_by_key(
        build_report(warehouse, "config-checks"), "table_name", "is_valid"
    )
    assert list(checks.values()) == [True] * 2 + [False] * 3

    create_table("north.dbo.unmade", blobs_df.drop("file_stream"), "name")
    with pytest.raises(
        SchemaMismatch, match="north.dbo.unmade: file_stream is missing"
    ):
        run_extract(warehouse, REQUEST)


def test_table_failure_does_not_duplicate_rows_in_other_tables(
    spark, moved, catalog, monkeypatch
):
    def insert_or_fail(writer, identifier):
        if identifier == catalog.identifier(SOUTH):
            spark.sql("SELECT raise_error('made up for the test')").collect()
        original_insert(writer, identifier)

    warehouse = moved(
        error_rules=[make_error_rule(1, False) | {"error_scope": "Table"}]
    )
    original_insert = DataFrameWriter.insertInto
    monkeypatch.setattr(DataFrameWriter, "insertInto", insert_or_fail)
    assert run_extract(warehouse, REQUEST).status == "SucceededWithErrors"
    assert (read_file_streams(catalog, TABLE), read_file_streams(catalog, SOUTH)) == (
        [b"DIR", b"FILE", b"OLD"],
        [],
    )
    assert watermarks(warehouse) == {TABLE: WINDOW_END, SOUTH: WATERMARK}


def test_large_key_set_uses_bucketed_join_for_all_sources(spark, moved, catalog):
    names = [f"B{i}" for i in range(100)]
    warehouse = moved(
        table_config=[config(), config(SOUTH, source_database="annex")],
        source_blobs=map(blob, names),
        blob_metadata=map(change, names),
    )
    low_broadcast_conf = {"spark.sql.autoBroadcastJoinThreshold": "1KB"}
    with settings(spark, low_broadcast_conf), executed_nodes(spark) as nodes:
        run_extract(warehouse, REQUEST)
    assert read_file_streams(catalog, SOUTH) == sorted(name.encode() for name in names)
    assert not find_nodes_with_file_stream(nodes, r"\w*Exchange")


@pytest.mark.parametrize("buckets", [None, 2])
def test_large_bucket_is_split_across_write_tasks_and_joins_all_rows(
    spark, catalog, tmp_path, buckets
):
    names = [f"B{i}" for i in range(800)]
    for part in range(8):
        write_rows(tmp_path / "given", "source_blobs", map(blob, names[part::8]))
    warehouse = make_warehouse(spark, tmp_path, table_config=[config()])
    keys_df = warehouse.read("source_blobs").select("stream_id")
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "1MB",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1KB",
    }
    with settings(spark, small_partition_conf):
        move_to_catalog(
            warehouse, str(tmp_path / "tables"), catalog.prefix, buckets=buckets
        )
    source_df = spark.table(catalog.identifier("store.dbo.scans"))
    assert max(values(source_df.groupBy("_metadata.file_path").count(), "count")) <= 200

    joined_df = source_df.join(
        keys_df.repartition(buckets or 1, "stream_id").hint("merge"), "stream_id"
    )
    assert values(joined_df, "file_stream") == sorted(name.encode() for name in names)


@pytest.mark.parametrize(
    "size, buckets", [(1 << 20, 1), (1 << 30, 8), (100 << 40, 65536)]
)
def test_bucket_count_scales_with_source_size(
    spark, catalog, tmp_path, monkeypatch, size, buckets
):
    warehouse = make_warehouse(
        spark, tmp_path, table_config=[config()], source_blobs=BLOBS
    )
    monkeypatch.setattr(files, "size", lambda _spark, _path: size)
    move_to_catalog(warehouse, str(tmp_path / "tables"), catalog.prefix)
    assert (
        get_column_metadata(
            read_catalog_table(spark, catalog.identifier("store.dbo.scans")),
            JOIN_BUCKETS,
        )
        == buckets
    )
    assert read_file_streams(catalog, "store.dbo.scans") == [b"DIR", b"FILE", b"QUIET"]


def test_other_jobs_use_catalog_tables_or_raise(spark, moved, catalog, tmp_path):
    warehouse = moved(table_config=[config(), config(SOUTH, tenant_extract=False)])
    write_rows(tmp_path, "blob_metadata", [change("QUIET")])
    changes_df = stream_table(spark, tmp_path, "blob_metadata")
    follow_changes(warehouse, changes_df, REQUEST).awaitTermination()
    assert read_file_streams(catalog, TABLE) == [b"OLD", b"QUIET"]
    manifest_df = delivery.export_targets(
        warehouse, str(tmp_path / "out"), "weekly", stripes=1
    )
    assert values(manifest_df, "tenant", "row_count") == [("north", 2)]
    with pytest.raises(FerrylineError, match="moved to catalog tables"):
        delivery.clear_target(warehouse, "north")
    with pytest.raises(ExtractFailed, match=f"Unknown object '{SOUTH}'"):
        run_extract(warehouse, replace(REQUEST, tenant="south"))
    assert move_to_catalog(
        warehouse, str(tmp_path / "more"), catalog.prefix, "south"
    ) == [SOUTH]
