"""Tests for reading tables, submitted files and directory trees."""

from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyarrow.fs import LocalFileSystem
from pyspark.sql.functions import expr

from ferryline.errors import SchemaMismatch
from ferryline.plans.intake import ingest_directory, quarantine_metadata
from ferryline.queries.audits import blob_scan
from ferryline.sources import directory
from ferryline.sources.submissions import read_unit_lists
from ferryline.sources.tables import read_table, stream_table
from tests.support import (
    RUN_START,
    blob,
    change,
    frame,
    make_guid,
    header,
    hour,
    make_warehouse,
    index_rows_by_key,
    settings,
    values,
    write_rows,
)


@pytest.mark.parametrize("read", [read_table, stream_table])
def test_schema_mismatch_reports_missing_and_mistyped_columns(spark, tmp_path, read):
    row = blob("A", "/1/2/", file_stream="text")
    pq.write_table(pa.Table.from_pylist([row]), tmp_path / "source_blobs.parquet")
    with pytest.raises(
        SchemaMismatch, match="is string, not binary; last_access_time is missing"
    ):
        read(spark, str(tmp_path), "source_blobs")


def test_detects_missing_column_in_later_part_file(spark, tmp_path):
    data_dir = tmp_path / "odd [name] 100%"
    *_, last_file = (
        write_rows(data_dir, "source_blobs", [blob(stream_id)]) for stream_id in "ABC"
    )
    assert blob_scan(spark, str(data_dir)).count() == 3
    pq.write_table(pq.read_table(last_file).drop_columns("file_stream"), last_file)
    with pytest.raises(
        SchemaMismatch, match="part-002.parquet: file_stream is missing"
    ):
        blob_scan(spark, str(data_dir))


def test_large_folder_is_listed_in_batches(tmp_path, monkeypatch):
    monkeypatch.setattr(directory, "ENTRIES_PER_BATCH", 4)
    for name in "0123456789":
        (tmp_path / name).touch()
    batches = list(directory.list_folder(LocalFileSystem(), str(tmp_path)))
    assert list(map(len, batches)) == [4, 4, 2]
    assert sorted(entry.base_name for batch in batches for entry in batch) == list(
        "0123456789"
    )


def test_timezone_aware_timestamps_are_read_as_utc(spark, tmp_path):
    timestamp = expr("timestamp_seconds(60)")
    tz_aware_df = frame(spark, "runs", [header("R")]).withColumn(
        "run_started_at", timestamp
    )
    tz_aware_df.write.parquet(str(tmp_path / "runs.parquet"))
    with settings(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        start_times = values(read_table(spark, str(tmp_path), "runs"), "run_started_at")
    assert start_times == [datetime(1970, 1, 1, 0, 1)]


def test_read_unit_lists_preserves_quoted_fields_and_requires_header(spark, tmp_path):
    csv_record = 'north,1,U1,"Desk ""A"",\nannex \\ 2",\n'
    csv_header = "tenant,line_no,business_unit,unit_name,organisation\n"
    (tmp_path / "good.csv").write_text(csv_header + csv_record)
    (tmp_path / "headless.csv").write_text(csv_record * 2)
    units_df = read_unit_lists(spark, tmp_path / "good.csv")
    assert values(units_df) == [("north", 1, "U1", 'Desk "A",\nannex \\ 2', None)]
    with pytest.raises(Exception, match="headless.csv"):
        read_unit_lists(spark, tmp_path / "headless.csv").collect()


def test_ingest_directory_loads_all_entries_with_stable_ids(spark, tmp_path):
    root = tmp_path / "share #1 100%"
    payloads = {
        "top.gz": b"not really compressed",
        "a/_underscore": b"\x00\xff",
        "a/.dot": b"x" * 20_000_000,
        "a/k=v/empty": b"",
        "a/k=v/記録 [1] 50%?.txt": b"odd name",
    }
    folders = ["a", "a/k=v", "a/k=v/nothing here"]
    (root / folders[-1]).mkdir(parents=True)
    for path, payload in payloads.items():
        (root / path).write_bytes(payload)
    warehouse = make_warehouse(spark, tmp_path, source_blobs=[blob("OTHER")])

    blobs_df = ingest_directory(warehouse, str(root), "share")
    assert index_rows_by_key(
        blobs_df, "path_locator", "file_stream", "name", "parent_path_locator"
    ) == {
        f"/{path}/": (payload, name, f"/{parent}/" if parent else None)
        for path, payload in (payloads | dict.fromkeys(folders)).items()
        for parent, _, name in [path.rpartition("/")]
    }
    assert values(blobs_df.filter("is_directory"), "path_locator") == [
        f"/{path}/" for path in folders
    ]
    paths_by_id = index_rows_by_key(blobs_df, "stream_id", "path_locator")
    reingested_df = ingest_directory(warehouse, str(root), "share")
    assert index_rows_by_key(reingested_df, "stream_id", "path_locator") == paths_by_id
    assert warehouse.read("source_blobs").count() == len(paths_by_id) + 1
    assert ingest_directory(warehouse, str(root / folders[-1]), "void").isEmpty()


def test_quarantine_preserves_raw_invalid_rows_and_normalises_valid_rows(
    spark, tmp_path
):
    record_id = make_guid("record").lower()
    unit_id = make_guid("unit").lower()
    # The malformed IDs are intentional.
    invalid_rows = {
        "bad_id": change(f"{{{record_id}}}", None),
        "no_unit": change(record_id, None),
        "bad_unit": change(record_id, f"{unit_id}\n"),
        "no_time": change(record_id, unit_id, None),
        "too_old": change(record_id, unit_id, RUN_START.replace(year=1999, hour=8)),
        "future": change(record_id, unit_id, hour(9999)),
    }
    valid_row = change(record_id, unit_id, RUN_START, template_id="junk")
    warehouse = make_warehouse(
        spark, tmp_path, blob_metadata=[valid_row, *invalid_rows.values()]
    )
    quarantine_metadata(warehouse, RUN_START)
    clean_rows = values(
        warehouse.read("clean_metadata"), "record_id", "business_unit", "template_id"
    )
    assert clean_rows == [(record_id.upper(), unit_id.upper(), None)]
    quarantined_df = warehouse.read("quarantined_metadata")
    assert index_rows_by_key(
        quarantined_df, "verdict", "record_id", "business_unit"
    ) == {
        reason: (row["record_id"], row["business_unit"])
        for reason, row in invalid_rows.items()
    }
