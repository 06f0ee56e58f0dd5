"""Tests that streaming results are consistent across batching, arrival order and restarts."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ferryline import ExtractRequest
from ferryline.errors import SchemaMismatch
from ferryline.plans.consumer import read_current_blobs, merge_pending, merge_newer
from ferryline.plans.source_keys import read_source_keys, refresh_source_keys
from ferryline.sources.tables import stream_table
from ferryline.sources.warehouse import Warehouse
from ferryline.streaming.consumer import (
    follow_deltas,
    follow_tombstones,
    follow_versions,
)
from ferryline.streaming.extract import follow_changes
from ferryline.streaming.monitoring import follow_errors, follow_progress
from tests.support import (
    INSIDE,
    RUN_START,
    TABLE,
    WINDOW_START,
    blob,
    change,
    config,
    error,
    frame,
    held,
    hour,
    make_log_row,
    make_warehouse,
    index_rows_by_key,
    parquet_files,
    rows_in,
    make_error_rule,
    make_staged_row,
    make_tombstone,
    make_unit_rows,
    unreadable,
    values,
    write_rows,
)


@pytest.fixture
def feed(spark, tmp_path, monkeypatch):
    """Return a helper that streams three micro-batches with a simulated failure.

    The second batch fails after the warehouse commit but before Spark's checkpoint commit.
    """

    def run_batches(
        start_query, warehouse, table, first_batch, second_batch, third_batch
    ):
        def run_stream():
            start_query(
                warehouse, stream_table(spark, tmp_path / "inbox", table, 1)
            ).awaitTermination()

        def publish_then_fail(*args):
            original_publish(*args)
            raise RuntimeError("stopped for the test")

        write_rows(tmp_path / "inbox", table, first_batch)
        run_stream()
        write_rows(tmp_path / "inbox", table, second_batch)
        original_publish = Warehouse._publish
        with monkeypatch.context() as patch:
            patch.setattr(Warehouse, "_publish", publish_then_fail)
            with pytest.raises(StreamingQueryException, match="stopped for the test"):
                run_stream()
        old_mtime = INSIDE.timestamp()
        os.utime(
            write_rows(tmp_path / "inbox", table, third_batch), (old_mtime, old_mtime)
        )
        run_stream()

    return run_batches


def test_change_stream_loads_each_blob_and_folder_exactly_once(spark, tmp_path, feed):
    paths = {
        "DIR": "/1/",
        "A": "/1/1/",
        "B": "/1/2/",
        "BAR": "/2/",
        "C": "/2/1/",
        "OLD": "/3/",
    }
    warehouse = make_warehouse(
        spark,
        tmp_path,
        table_config=[config()],
        tenant_units=make_unit_rows(north=["U1"]),
        source_blobs=[
            *(blob(stream_id, path) for stream_id, path in paths.items()),
            blob("HELD"),
        ],
        target_blobs=[held("HELD")],
    )
    request = ExtractRequest(started_at=RUN_START, barred=["BAR"])
    feed(
        lambda *args: follow_changes(*args, request),
        warehouse,
        "blob_metadata",
        [change("A", at=hour(99_999)), change("HELD")],
        [change("B"), change("a"), change("OLD", at=WINDOW_START)],
        [change("C", at=hour(-100)), change("DIR")],
    )
    payloads = values(warehouse.read("target_blobs"), "file_stream")
    assert payloads == [b"A", b"B", b"C", b"DIR", b"HELD"]


def version(stream_id, run_number, hour_offset):
    return make_staged_row(
        stream_id,
        run_number,
        modified_on=hour(hour_offset),
        file_stream=bytes([run_number]),
    )


DELTAS = [
    [
        version("A", 5, 2),
        version("A", 5, 2),
        version("B", 5, None),
        version("HELD", 5, 1),
    ],
    [version("A", 3, 2), version("B", 3, None), version("C", 3, -9000)],
    [version("A", 4, 2), version("A", 9, 1), version("B", 9, 0), version("C", 9, None)],
]


def test_version_stream_removes_duplicates(spark, tmp_path, feed):
    warehouse = make_warehouse(spark, tmp_path)
    feed(follow_versions, warehouse, "staged_blobs", *DELTAS)
    assert values(
        warehouse.read("blob_versions"), "stream_id", "modified_on", "file_stream"
    ) == [
        ("A", hour(1), b"\x09"),
        ("A", hour(2), b"\x05"),
        ("B", None, b"\x05"),
        ("B", hour(0), b"\x09"),
        ("C", None, b"\x09"),
        ("C", hour(-9000), b"\x03"),
        ("HELD", hour(1), b"\x05"),
    ]


def test_delta_stream_keeps_latest_version_with_out_of_order_input(
    spark, tmp_path, feed
):
    warehouse = make_warehouse(
        spark, tmp_path, target_blobs=[held("HELD", modified_on=hour(1))]
    )
    feed(follow_deltas, warehouse, "staged_blobs", *DELTAS)
    payloads = index_rows_by_key(
        warehouse.read("target_blobs"), "stream_id", "file_stream"
    )
    assert payloads == {"A": b"\x03", "B": b"\x09", "C": b"\x03", "HELD": b"HELD"}


def test_deletion_ledger_tracks_deleted_rows_across_batches(spark, tmp_path, feed):
    no_deletes_table = "north.dbo.archive"
    warehouse = make_warehouse(
        spark,
        tmp_path,
        table_config=[config(), config(no_deletes_table, include_deletes=False)],
        target_blobs=[
            *(held(key, modified_on=hour(5)) for key in "ABC"),
            held("D", table=no_deletes_table),
        ],
    )
    feed(
        follow_tombstones,
        warehouse,
        "deletion_log",
        [
            make_tombstone("A", 5),
            make_tombstone("B", 4),
            make_tombstone("D", 9, no_deletes_table),
        ],
        [make_tombstone("B", 6), make_tombstone("X", 1)],
        [make_tombstone("A", 1), make_tombstone("C", 4)],
    )
    assert values(warehouse.read("deletion_ledger").drop("table_name")) == [
        ("A", hour(5), 2, "deleted"),
        ("B", hour(6), 2, "deleted"),
        ("C", hour(4), 1, "outdated"),
        ("X", hour(1), 1, "unknown"),
    ]
    assert values(warehouse.read("target_blobs"), "stream_id") == ["C", "D"]


def test_late_errors_are_aggregated_by_event_date(spark, tmp_path, feed):
    rules = [make_error_rule(1, False, message_pattern="mild")]
    warehouse = make_warehouse(spark, tmp_path, error_rules=rules)
    feed(
        follow_errors,
        warehouse,
        "run_errors",
        [error(1, "grave", occurred_at=hour(5)), error(2, "mild", table_name=None)],
        [error(3, "mild", occurred_at=hour(2400)), error(4, "mild", table_name=None)],
        [error(5, "grave", occurred_at=hour(2)), error(6, "MILD")],
    )
    assert values(warehouse.read("daily_errors")) == [
        (INSIDE.date(), None, 2, 0, None),
        (INSIDE.date(), TABLE, 3, 2, hour(2)),
        (hour(2400).date(), TABLE, 1, 0, None),
    ]


def test_table_progress_is_updated_from_step_log(spark, tmp_path, feed):
    warehouse = make_warehouse(spark, tmp_path)
    feed(
        follow_progress,
        warehouse,
        "run_steps",
        [
            make_log_row("A", 3, 0, "Completed"),
            make_log_row("B", 1, 1, "Error", rows_processed=9),
        ],
        [
            make_log_row("A", 1, 1, "InProgress", rows_processed=7),
            make_log_row("B", 1, 999999, "Failed"),
        ],
        [
            make_log_row(run_id, step, 0, "Completed")
            for run_id in "AC"
            for step in (1, 2)
        ],
    )
    columns = ("run_id", "table_state", "rows_moved", "skipped_batches")
    assert values(warehouse.read("table_progress"), *columns) == [
        ("A", "Completed", 7, 0),
        ("B", "Failed", 0, 1),
        ("C", "InProgress", 0, 0),
    ]


def test_processing_time_trigger_picks_up_new_files(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    input_dir = tmp_path / "inbox"
    write_rows(input_dir, "staged_blobs", [version("FIRST", 1, 1)])
    query = follow_versions(
        warehouse, stream_table(spark, input_dir, "staged_blobs"), "1 second"
    )
    try:
        query.processAllAvailable()
        new_file = write_rows(
            tmp_path / "outside", "staged_blobs", [version("SECOND", 2, 1)]
        )
        os.link(new_file, input_dir / "staged_blobs.parquet" / "second.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert values(warehouse.read("blob_versions"), "stream_id") == ["FIRST", "SECOND"]


def test_running_stream_fails_on_file_missing_payload_column(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    input_dir = tmp_path / "inbox"
    write_rows(input_dir, "staged_blobs", [version("FIRST", 1, 1)])
    query = follow_deltas(
        warehouse, stream_table(spark, input_dir, "staged_blobs"), "1 second"
    )
    try:
        query.processAllAvailable()
        new_file = write_rows(
            tmp_path / "outside", "staged_blobs", [version("SECOND", 2, 1)]
        )
        pq.write_table(pq.read_table(new_file).drop_columns("file_stream"), new_file)
        os.link(new_file, input_dir / "staged_blobs.parquet" / "second.parquet")
        with pytest.raises(
            StreamingQueryException, match="SchemaMismatch.*file_stream is missing"
        ):
            query.processAllAvailable()
    finally:
        query.stop()
    assert values(read_current_blobs(warehouse), "stream_id") == ["FIRST"]
    merge_pending(warehouse)
    assert values(warehouse.read("target_blobs"), "stream_id") == ["FIRST"]


def test_stream_starts_on_empty_input_directory(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path)
    (tmp_path / "staged_blobs.parquet").mkdir()
    follow_deltas(
        warehouse, stream_table(spark, tmp_path, "staged_blobs")
    ).awaitTermination()
    assert warehouse.snapshot().version == 0


def write_and_process_file(query, input_dir, table, rows):
    """Atomically add a file to a running query's input directory and wait until it is processed."""
    file = write_rows(input_dir.parent / "outside", table, rows)
    os.link(file, input_dir / f"{table}.parquet" / f"late-{file.name}")
    query.processAllAvailable()


def test_late_versions_are_deduplicated_without_reading_previous_output(
    spark, tmp_path
):
    warehouse = make_warehouse(spark, tmp_path)
    input_dir = tmp_path / "inbox"
    write_rows(
        input_dir, "staged_blobs", [version("A", 9, 99_999), version("B", 9, None)]
    )
    follow_versions(
        warehouse, stream_table(spark, input_dir, "staged_blobs")
    ).awaitTermination()
    late_rows = [
        version("A", 1, 99_999),
        version("B", 1, None),
        *[version("A", 1, -99_999)] * 500,
    ]
    write_rows(input_dir, "staged_blobs", late_rows)
    with unreadable(parquet_files(tmp_path / "warehouse/blob_versions")):
        follow_versions(
            warehouse, stream_table(spark, input_dir, "staged_blobs")
        ).awaitTermination()
    output_rows = values(warehouse.read("blob_versions"), "stream_id", "run_id")
    assert output_rows == [("A", "R001"), ("A", "R009"), ("B", "R009")]


def test_delta_stream_writes_only_newer_versions_and_defers_target_merge(
    spark, tmp_path
):
    target_rows = [held(stream_id, modified_on=hour(5)) for stream_id in "ABC"]
    warehouse = make_warehouse(spark, tmp_path, target_blobs=target_rows)
    input_dir = tmp_path / "inbox"
    write_rows(
        input_dir,
        "staged_blobs",
        [version("A", 1, 6), version("B", 1, 5), version("N", 1, 0)],
    )
    query = follow_deltas(
        warehouse, stream_table(spark, input_dir, "staged_blobs"), "1 second", 3
    )
    try:
        with unreadable(parquet_files(tmp_path / "given")):
            query.processAllAvailable()
            write_and_process_file(
                query,
                input_dir,
                "staged_blobs",
                [version("A", 1, 6), version("N", 2, 1)],
            )
        assert not (tmp_path / "warehouse/target_blobs").exists()
        assert rows_in(parquet_files(tmp_path / "warehouse/pending_blobs")) == 3
        expected = {"A": b"\x01", "B": b"B", "C": b"C", "N": b"\x02"}
        assert (
            index_rows_by_key(read_current_blobs(warehouse), "stream_id", "file_stream")
            == expected
        )
        write_and_process_file(query, input_dir, "staged_blobs", [version("C", 3, 4)])
    finally:
        query.stop()
    assert (
        index_rows_by_key(warehouse.read("target_blobs"), "stream_id", "file_stream")
        == expected
    )
    assert warehouse.read("pending_blobs").isEmpty()


def test_newer_version_merged_between_stream_runs_is_not_overwritten(spark, tmp_path):
    def process_batch(*rows):
        write_rows(tmp_path, "staged_blobs", rows)
        follow_deltas(warehouse, stream_table(spark, tmp_path, "staged_blobs"))

    warehouse = make_warehouse(spark, tmp_path)
    process_batch(version("A", 1, 1))
    merge_newer(
        warehouse, frame(spark, "staged_blobs", [version(key, 2, 9) for key in "AB"])
    )
    process_batch(version("A", 3, 5), version("B", 3, 10))
    payloads = index_rows_by_key(
        warehouse.read("target_blobs"), "stream_id", "file_stream"
    )
    assert payloads == {"A": b"\x02", "B": b"\x03"}


def test_deletes_are_visible_immediately_and_merged_later(spark, tmp_path):
    tables = {"table_config": [config()], "target_blobs": map(held, "AB")}
    warehouse = make_warehouse(spark, tmp_path, **tables)
    input_dir = tmp_path / "inbox"
    write_rows(input_dir, "deletion_log", [make_tombstone("A", 1)])
    query = follow_tombstones(
        warehouse, stream_table(spark, input_dir, "deletion_log"), "1 second"
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    assert not (tmp_path / "warehouse/target_blobs").exists()
    assert values(read_current_blobs(warehouse), "stream_id") == ["B"]
    merge_newer(warehouse, frame(spark, "staged_blobs", [version("C", 1, 1)]))
    assert values(warehouse.read("target_blobs"), "stream_id") == ["B", "C"]


def test_change_stream_does_not_reread_unneeded_source_files(spark, tmp_path):
    def process_batch(*record_ids):
        write_rows(tmp_path, "blob_metadata", map(change, record_ids))
        changes_df = stream_table(spark, tmp_path, "blob_metadata")
        reopened = Warehouse(spark, warehouse.root)
        follow_changes(
            reopened, changes_df, ExtractRequest(started_at=RUN_START)
        ).awaitTermination()

    source_dir = tmp_path / "given"
    old_file = write_rows(
        source_dir, "source_blobs", [blob("DIR", "/1/"), blob("A", "/1/1/")]
    )
    write_rows(source_dir, "source_blobs", [blob("OTHER_DIR", "/2/")])
    config_tables = {
        "table_config": [config()],
        "tenant_units": make_unit_rows(north=["U1"]),
    }
    warehouse = make_warehouse(spark, tmp_path, **config_tables)
    process_batch("A")
    write_rows(source_dir, "source_blobs", [blob("B", "/1/2/"), blob("C", "/2/1/")])
    with unreadable([old_file]):
        process_batch("A", "B", "C")
    payloads = values(warehouse.read("target_blobs"), "file_stream")
    assert payloads == [b"A", b"B", b"C", b"DIR", b"OTHER_DIR"]
    assert rows_in(parquet_files(tmp_path / "warehouse/source_keys")) == 5


def test_refresh_source_keys_reindexes_rewritten_files_and_validates_schema(
    spark, tmp_path
):
    first_file = write_rows(tmp_path / "given", "source_blobs", map(blob, "AB"))
    warehouse = make_warehouse(spark, tmp_path, source_blobs=[blob("C")])
    refresh_source_keys(warehouse)
    pq.write_table(pq.read_table(first_file).slice(1), first_file)
    for _ in range(2):
        refresh_source_keys(warehouse)
    snapshot = warehouse.snapshot()
    actual = values(read_source_keys(snapshot), "stream_id", "address.row")
    assert (actual, snapshot.version) == ([("B", 0), ("C", 0)], 2)
    pq.write_table(pq.read_table(first_file).drop_columns("file_stream"), first_file)
    with pytest.raises(SchemaMismatch, match="file_stream is missing"):
        refresh_source_keys(warehouse)
