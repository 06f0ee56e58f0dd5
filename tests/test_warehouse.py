"""Tests that warehouse commits are atomic and rewrite only the affected directories."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from ferryline.errors import FerrylineError, WriteValidationError
from ferryline.frames import checkpoint_with_metrics
from ferryline.operators.contents import addressed, fetch, union_address_ranges
from ferryline.plans import rewrites
from ferryline.plans.maintenance import compact, unused_files
from ferryline.plans.rewrites import replace_keys, replace_where
from ferryline.schemas import BLOB_KEY, SCHEMAS
from ferryline.sources.warehouse import Warehouse
from tests.support import (
    frame,
    header,
    held,
    make_warehouse,
    index_rows_by_key,
    values,
    write_rows,
)


@pytest.fixture
def folder(tmp_path):
    """Return a directory path containing glob and URI special characters."""
    return tmp_path / "odd [name] 100%"


@pytest.fixture
def warehouse(spark, folder):
    for stream_ids in ("AB", "CD", "EF"):
        write_rows(folder / "given", "target_blobs", map(held, stream_ids))
    return make_warehouse(spark, folder, runs=[header("R1")])


def keys(spark, *ids):
    return checkpoint_with_metrics(
        frame(spark, "target_blobs", map(held, ids)).select(BLOB_KEY)
    )


def folders(warehouse):
    return index_rows_by_key(
        warehouse.snapshot().located("target_blobs"), "stream_id", "stored_in"
    )


def test_unwritten_table_is_empty_with_expected_schema(warehouse):
    assert warehouse.read("run_steps").schema == SCHEMAS["run_steps"]
    assert warehouse.read("run_steps").isEmpty()


def test_creating_existing_or_opening_missing_warehouse_raises(
    spark, warehouse, tmp_path
):
    with pytest.raises(FileExistsError):
        Warehouse.create(spark, warehouse.root)
    with pytest.raises(FerrylineError, match="no warehouse"):
        Warehouse(spark, str(tmp_path))


def test_replace_keys_rewrites_only_affected_directories(
    spark, warehouse, folder, either_size
):
    original_files = {
        path: path.read_bytes() for path in (folder / "given").rglob("part-*")
    }
    original_df = warehouse.read("target_blobs")
    appended_rows = [*map(held, "GH"), held("S", table="south.dbo.x")]
    with warehouse.update() as txn:
        txn.append("target_blobs", frame(spark, "target_blobs", appended_rows))
    dirs_before = folders(warehouse)
    with warehouse.update() as txn:
        replacement_df = frame(spark, "target_blobs", [held("I")])
        replace_keys(txn, "target_blobs", keys(spark, "G", "Z"), replacement_df)
    dirs_after = folders(warehouse)
    assert {key for key in dirs_after if dirs_after[key] != dirs_before.get(key)} == {
        "H",
        "I",
    }
    with warehouse.update() as txn:
        replace_keys(txn, "target_blobs", keys(spark, "A", "D"))

    reopened = Warehouse(spark, warehouse.root)
    assert values(reopened.read("target_blobs"), "stream_id") == list("BCEFHIS")
    assert {key for key, _ in folders(reopened).items() & dirs_after.items()} == {
        "H",
        "I",
        "S",
    }
    assert values(reopened.snapshot().read("target_blobs", "south"), "stream_id") == [
        "S"
    ]
    assert values(original_df, "stream_id") == list("ABCDEF")
    assert {path: path.read_bytes() for path in original_files} == original_files


def test_replace_where_keeps_rows_when_predicate_is_null(spark, tmp_path):
    rows = [held("A", name=None), held("B"), held("C")]
    warehouse = make_warehouse(spark, tmp_path, target_blobs=rows)
    with warehouse.update() as txn:
        replace_where(txn, "target_blobs", col("name") == "b")
    assert values(warehouse.read("target_blobs"), "stream_id") == ["A", "C"]


def test_fetch_prunes_unneeded_files(warehouse, folder, either_size):
    blobs_df = addressed(warehouse.read("target_blobs"))
    addresses = checkpoint_with_metrics(
        blobs_df.filter("stream_id = 'D'").select("address")
    )
    for i in (0, 2):
        # Corrupt the other files so that any attempt to read them fails.
        (folder / f"given/target_blobs.parquet/part-00{i}.parquet").write_bytes(
            b"not Parquet"
        )
    assert values(union_address_ranges(fetch(blobs_df, addresses)), "file_stream") == [
        b"D"
    ]


def test_failed_write_aborts_transaction(spark, warehouse):
    failing_df = warehouse.read("runs").withColumn(
        "status", raise_error("made up for the test")
    )
    with pytest.raises(
        Exception, match="made up for the test"
    ), warehouse.update() as txn:
        replace_keys(txn, "target_blobs", keys(spark, "A"))
        txn.append("runs", failing_df)
    assert warehouse.snapshot().version == 0
    assert warehouse.read("target_blobs").count() == 6


def test_rewrite_with_row_count_mismatch_is_not_committed(
    spark, warehouse, monkeypatch
):
    original_without = rewrites.without
    monkeypatch.setattr(
        rewrites,
        "without",
        lambda *args: [df.limit(4) for df in original_without(*args)],
    )
    with pytest.raises(
        WriteValidationError, match="4 rows instead of 5"
    ), warehouse.update() as txn:
        replace_keys(txn, "target_blobs", keys(spark, "A"))
    assert warehouse.read("target_blobs").count() == 6


def test_concurrent_write_conflict_rejects_later_commit(spark, warehouse):
    def append_run(txn, run_id):
        txn.append("runs", frame(spark, "runs", [header(run_id)]))

    with pytest.raises(FileExistsError), warehouse.update() as stale_txn:
        append_run(stale_txn, "LOSER")
        with Warehouse(spark, warehouse.root).update() as concurrent_txn:
            append_run(concurrent_txn, "R2")
    assert values(warehouse.read("runs"), "run_id") == ["R1", "R2"]


def test_large_payloads_flush_row_groups_before_100_rows(spark, tmp_path):
    rows = [held(f"B{i}", file_stream=os.urandom(300_000)) for i in range(30)]
    warehouse = make_warehouse(spark, tmp_path, target_blobs=rows)
    spark.conf.set("parquet.block.size", str(1 << 20))
    try:
        with warehouse.update() as txn:
            txn.replace("target_blobs", txn.base.read("target_blobs").coalesce(1))
    finally:
        spark.conf.unset("parquet.block.size")
    (file,) = (tmp_path / "warehouse").rglob("part-*.parquet")
    assert pq.ParquetFile(file).num_row_groups >= 4


def test_compaction_preserves_rows_and_leaves_old_files_unreferenced(spark, warehouse):
    for stream_id in "GH":
        with warehouse.update() as txn:
            txn.append("target_blobs", frame(spark, "target_blobs", [held(stream_id)]))
    rows_before = values(warehouse.read("target_blobs"))
    assert unused_files(warehouse).isEmpty()
    compact(warehouse, "target_blobs")
    assert values(warehouse.read("target_blobs")) == rows_before
    assert len(warehouse.read("target_blobs").inputFiles()) == 1
    assert unused_files(warehouse).count() == 2
