"""Target write cost scales with the size of the change, and source reads use partition pruning."""

import re
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from ferryline import ExtractRequest, run_extract
from ferryline.errors import ExtractFailed, SchemaMismatch
from ferryline.operators import contents
from ferryline.plans import consumer, delivery, maintenance
from ferryline.plans.delta import Delta, Inputs
from ferryline.plans.migration import bucket_store
from ferryline.queries import audits, parent_queue
from ferryline.sources import layout
from ferryline.sources.tables import read_table, stream_table, write_bucketed
from ferryline.streaming.extract import follow_changes
from tests.support import (
    RUN_START,
    TABLE,
    assert_matches_sql,
    blob,
    change,
    config,
    counted_jobs,
    executed_nodes,
    frame,
    held,
    hour,
    make_warehouse,
    index_rows_by_key,
    find_nodes_with_file_stream,
    parquet_files,
    physical_plan,
    make_queue_entry,
    rows_in,
    settings,
    make_staged_row,
    make_tombstone,
    make_unit_rows,
    unreadable,
    values,
    write_rows,
)

TABLES = (TABLE, "north.dbo.mail", "south.dbo.scans")
IDS = [f"B{number}" for number in range(200)]
REQUEST = ExtractRequest(started_at=RUN_START)
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "1KB"}


@pytest.fixture
def partitioned(spark, tmp_path):
    """Create a warehouse with three tables that share the same IDs, each in four buckets."""
    tables = {"table_config": [config()], "deletion_log": [make_tombstone("B7", 9)]}
    warehouse = make_warehouse(spark, tmp_path, buckets=4, **tables)
    rows = [
        held(name, table=table, modified_on=hour(1)) for table in TABLES for name in IDS
    ]
    with warehouse.update() as txn:
        txn.append("target_blobs", frame(spark, "target_blobs", rows).coalesce(1))
    return warehouse


def make_delivery_job(merge_fn, stream_id):
    def job(warehouse):
        row = make_staged_row(stream_id, 1, modified_on=hour(2), file_stream=b"new")
        merge_fn(warehouse, frame(warehouse.spark, "staged_blobs", [row]))

    return job


@pytest.mark.parametrize(
    "job, content",
    [
        pytest.param(
            make_delivery_job(consumer.merge_newer, "B7"), [b"new"], id="latest wins"
        ),
        pytest.param(
            make_delivery_job(consumer.merge_overwriting, "B7"), [b"new"], id="upsert"
        ),
        pytest.param(consumer.apply_tombstones, [], id="deletion"),
    ],
)
def test_single_row_change_reads_and_rewrites_one_partition(
    partitioned, tmp_path, job, content
):
    target_dir = tmp_path / "warehouse/target_blobs"
    predicate = f"table_name = '{TABLE}' AND name = 'b7'"
    files_before = parquet_files(target_dir)
    before_df = partitioned.read("target_blobs")
    (partition_path,) = values(
        partitioned.snapshot().located("target_blobs").filter(predicate), "stored_in"
    )
    partition_files = parquet_files(target_dir / partition_path)
    assert len(files_before) == 12 and 30 < rows_in(partition_files) < 70

    with unreadable(files_before - partition_files):
        job(partitioned)
    new_files = parquet_files(target_dir) - files_before
    after_df = partitioned.read("target_blobs")
    assert len({file.parent for file in new_files}) == 1
    assert rows_in(new_files) == rows_in(partition_files) - 1 + len(content)
    assert values(after_df.filter(predicate), "file_stream") == content
    assert values(after_df.filter(f"NOT ({predicate})")) == values(
        before_df.filter(f"NOT ({predicate})")
    )


def test_insert_and_tenant_clear_do_not_rewrite_existing_rows(partitioned, tmp_path):
    files_before = parquet_files(target_dir := tmp_path / "warehouse/target_blobs")
    make_delivery_job(consumer.merge_newer, "NEW")(partitioned)
    delivery.clear_target(partitioned, "south")
    assert rows_in(parquet_files(target_dir) - files_before) == 1
    assert values(partitioned.read("target_blobs").groupBy("tenant").count()) == [
        ("north", 401)
    ]


def test_rows_are_found_after_rebucketing(partitioned):
    maintenance.set_buckets(partitioned, 3)
    assert len(partitioned.read("target_blobs").inputFiles()) == 9
    assert consumer.apply_tombstones(partitioned) == 1
    assert partitioned.read("target_blobs").count() == 599


@pytest.mark.parametrize(
    "size, buckets", [(0, 1), (32 << 30, 1), (65 << 30, 4), (100 << 40, 4096)]
)
def test_bucket_count_scales_with_source_size(size, buckets):
    assert layout.compute_bucket_count(size) == buckets


def test_write_to_many_buckets_repartitions_unless_already_bucketed(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(layout, "MAX_BUCKETS_PER_TASK", 2)
    warehouse = make_warehouse(spark, tmp_path, buckets=4)
    with warehouse.update() as txn:
        txn.append(
            "target_blobs", frame(spark, "target_blobs", map(held, IDS)).repartition(5)
        )
    assert len(warehouse.read("target_blobs").inputFiles()) == 4
    with executed_nodes(spark) as nodes, warehouse.update() as txn:
        txn.replace("target_blobs", txn.base.located("target_blobs"))
    assert not find_nodes_with_file_stream(nodes, "Exchange")


def test_partitioned_source_matches_unpartitioned_source(
    spark, sample_tables, tmp_path
):
    data_dir = tmp_path / "odd [name] 100%"
    for name, *partition_cols in [
        ("source_blobs", "source_table"),
        ("blob_metadata", "metadata_table"),
    ]:
        df = read_table(spark, str(sample_tables), name)
        df.write.partitionBy(partition_cols).parquet(str(data_dir / f"{name}.parquet"))
    configs_df = read_table(spark, str(sample_tables), "table_config")
    configs_df.write.partitionBy("is_active").parquet(
        str(data_dir / "table_config.parquet")
    )
    assert_matches_sql(
        audits.blob_scan(spark, str(data_dir)), sample_tables, audits.BLOB_SCAN_SQL
    )
    changes_df = audits.metadata_scan(spark, str(data_dir))
    assert_matches_sql(changes_df, sample_tables, audits.METADATA_SCAN_SQL)


@pytest.fixture
def by_table(spark, tmp_path):
    """Create a warehouse with source blobs and metadata partitioned by table and day."""
    blobs = [blob("SCAN"), blob("LETTER", source_table="007")]
    changes = [change("SCAN"), change("LETTER", metadata_table="meta_mail")]
    for name, rows, partition_col in [
        ("source_blobs", blobs, "source_table"),
        ("blob_metadata", changes, "metadata_table"),
    ]:
        dated_df = frame(spark, name, rows).withColumn("day", lit("2024-01-15"))
        dated_df.write.partitionBy(partition_col, "day").parquet(
            str(tmp_path / f"given/{name}.parquet")
        )
    configs = [
        config(),
        config(TABLES[1], source_table="007", metadata_table="meta_mail"),
        config(TABLES[2], source_table="absent", tenant_extract=False),
    ]
    units = make_unit_rows(north=["U1"], south=["U1"])
    return make_warehouse(spark, tmp_path, table_config=configs, tenant_units=units)


def test_extract_prunes_source_partitions(spark, by_table, tmp_path):
    delta = Delta(Inputs.of(by_table.snapshot()), replace(REQUEST, table=TABLE))
    other_files = [
        path
        for path in parquet_files(tmp_path)
        if re.search("=007|=meta_mail", str(path))
    ]
    with unreadable(other_files), settings(
        spark, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        assert re.search(
            r"PartitionFilters: [^]]*metadata_table", physical_plan(delta.changes())
        )
        assert re.search(
            r"PartitionFilters: [^]]*source_table", physical_plan(delta.eligible())
        )
        assert values(delta.plan(), "stream_id") == ["SCAN"]
    stored_df = run_extract(by_table, REQUEST).stored
    assert index_rows_by_key(stored_df, "table_name", "file_stream") == {
        TABLE: b"SCAN",
        TABLES[1]: b"LETTER",
    }
    with pytest.raises(ExtractFailed, match="Unknown object 'absent'"):
        run_extract(by_table, replace(REQUEST, tenant="south"))


def test_partitioned_metadata_can_be_streamed(spark, by_table, tmp_path):
    changes_df = stream_table(spark, tmp_path / "given", "blob_metadata")
    follow_changes(by_table, changes_df, REQUEST).awaitTermination()
    assert values(by_table.read("target_blobs"), "file_stream") == [b"LETTER", b"SCAN"]


def test_file_outside_partitions_raises_schema_mismatch(spark, by_table, tmp_path):
    write_rows(tmp_path / "given", "source_blobs", [blob("STRAY")])
    with pytest.raises(SchemaMismatch, match="in no partition by source_table, day"):
        run_extract(by_table, REQUEST)


def test_bucketed_source_load_job_count_is_independent_of_key_count(
    spark, tmp_path, monkeypatch
):
    def load_and_verify(num_blobs):
        names = [f"B{number}" for number in range(num_blobs)]
        base_dir = tmp_path / str(num_blobs)
        warehouse = make_warehouse(
            spark,
            base_dir,
            buckets=4,
            table_config=[config(), config(TABLES[2])],
            tenant_units=make_unit_rows(north=["U1"], south=["U1"]),
            source_blobs=map(blob, names),
            blob_metadata=map(change, names[1:]),
        )
        bucket_store(warehouse, str(base_dir / "it's bucketed"), buckets=8)
        with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), executed_nodes(
            spark
        ) as nodes:
            stored_df = run_extract(warehouse, replace(REQUEST, run_type="Full")).stored
        assert values(stored_df, "file_stream") == sorted(
            2 * [name.encode() for name in names[1:]]
        )
        assert len(find_nodes_with_file_stream(nodes, "Scan parquet")) == 1
        assert not find_nodes_with_file_stream(nodes, r"\w*Exchange")
        assert len(stored_df.inputFiles()) == 2 * 8

    def store_and_count_jobs(*args):
        with counted_jobs(spark) as jobs:
            original_store(*args)
        jobs_per_load.append(len(jobs))

    original_store, jobs_per_load = Delta.store, []
    monkeypatch.setattr(Delta, "store", store_and_count_jobs)
    monkeypatch.setattr(contents, "MIN_PORTION_BYTES", 1)
    monkeypatch.setattr(layout, "MAX_BUCKETS_PER_TASK", 1)
    load_and_verify(300)
    load_and_verify(3000)
    assert 0 < jobs_per_load[0] == jobs_per_load[1]


@pytest.mark.parametrize("memory", [1 << 20, 1], ids=["hashed", "sorted"])
def test_fetch_by_keys_scans_bucketed_source_once(spark, tmp_path, monkeypatch, memory):
    monkeypatch.setattr(contents, "MAX_BROADCAST_BYTES", memory)
    blobs_df = frame(spark, "source_blobs", map(blob, IDS))
    write_bucketed(blobs_df, str(tmp_path / "source_blobs.parquet"), 3, "source_table")
    write_rows(
        tmp_path,
        "parent_queue",
        (make_queue_entry("R", name) for name in [*IDS[9:], "GONE"]),
    )
    with settings(spark, LOW_BROADCAST_THRESHOLD_CONF), executed_nodes(spark) as nodes:
        fetched_rows = parent_queue.fetch_by_keys(spark, str(tmp_path)).collect()
    assert sorted(row.stream_id for row in fetched_rows) == sorted(IDS[9:])
    (scan,) = find_nodes_with_file_stream(nodes, "Scan parquet")
    assert "Bucketed: true" in scan
    assert not [node for node in nodes if "Exchange" in node and "content_md5" in node]
