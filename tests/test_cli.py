"""End-to-end CLI tests, from warehouse initialization to consumer delivery."""

import csv

import pytest

from ferryline import cli
from ferryline.plans.reports import REPORTS, build_report
from ferryline.schemas import CONFIG_SETTING_COLUMNS
from ferryline.sources.warehouse import Warehouse
from tests.support import (
    RUN_START,
    TABLE,
    blob,
    change,
    config,
    make_guid,
    make_warehouse,
    make_staged_row,
    make_unit_rows,
    values,
    write_rows,
)

UNIT = make_guid("unit")


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Return a helper that runs a CLI command, checks its exit status and returns its stdout."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args, status=0):
        assert cli.main([str(arg) for arg in args]) == status
        return capsys.readouterr().out.strip()

    return run_command


def write_csv(path, columns, rows):
    with path.open("w", newline="") as file:
        writer = csv.DictWriter(file, columns, extrasaction="ignore")
        writer.writeheader()
        writer.writerows(rows)
    return path


@pytest.fixture
def units(tmp_path):
    rows = make_unit_rows(north=[UNIT], east=[UNIT])
    return write_csv(tmp_path / "units.csv", list(rows[0]), rows)


@pytest.fixture
def site(run, units, tmp_path):
    write_rows(
        tmp_path / "store",
        "source_blobs",
        [blob("FOLDER", "/1/"), blob("FILE", "/1/1/")],
    )
    write_rows(tmp_path / "store", "blob_metadata", [change("FILE", UNIT)])
    warehouse_dir = tmp_path / "site"
    run("init", warehouse_dir, "--adopt", tmp_path / "store")
    run(
        "import-configs",
        warehouse_dir,
        write_csv(tmp_path / "configs.csv", CONFIG_SETTING_COLUMNS, [config()]),
    )
    run("import-units", warehouse_dir, units)
    return warehouse_dir


def test_end_to_end_delivery_to_consumer(spark, run, site, tmp_path):
    export_dir = tmp_path / "exports"
    consumer_dir = tmp_path / "consumer"
    start_time_args = ("--started-at", RUN_START)
    run(
        "extract", site, "--dry-run", *start_time_args, "--output", tmp_path / "preview"
    )
    assert values(spark.read.parquet(str(tmp_path / "preview")), "row_count") == [
        0,
        1,
        1,
    ]

    export_name = run(
        "ship", site, "north", export_dir, "--full", "--all-ancestors", *start_time_args
    )
    assert "Succeeded" in run("report", site, "recent-runs")
    assert "tenant_folder=north" in run("unused-files", site)
    assert "true" in run("verify", export_dir, export_name)
    run("verify", export_dir, "another_name", status=1)
    run("init", consumer_dir)
    run("receive", consumer_dir, export_dir, export_name, "--stage-only")
    assert "insert" in run("merge", consumer_dir)
    run("clear-staging", consumer_dir, "9999-01-01")
    assert "skip" not in run("merge", consumer_dir)
    write_rows(tmp_path / "inbox", "staged_blobs", [make_staged_row("STREAMED", 1)])
    run("follow", consumer_dir, "deltas", tmp_path / "inbox")
    received_df = Warehouse(spark, consumer_dir).read("target_blobs")
    assert values(received_df, "file_stream") == [b"FILE", b"FOLDER", b"STREAMED"]


def test_maintenance_commands(spark, run, site, units, tmp_path):
    run("init", site, status=1)
    run("seed-rules", site)
    run("bar", site, "folder", "another")
    run(
        "stream-extract",
        site,
        tmp_path / "store",
        "--started-at",
        RUN_START,
        "--barred",
        "third",
    )
    run("bar", site, "Folder", "--lift")
    run("switch-tenant", site, "north", "off")
    run("extract", site, status=1)
    run(
        "onboard", site, "east", units, "--template", "north", "--started-at", RUN_START
    )
    run("compact", site, "target_blobs")
    target_rows = values(
        Warehouse(spark, site).read("target_blobs"), "tenant", "stream_id"
    )
    assert target_rows == [("east", "FILE"), ("east", "FOLDER"), ("north", "FILE")]

    assert TABLE in run("reset-watermarks", site, "2024-01-01", "--tenant", "north")
    assert "2024-01-01" not in run("report", site, "watermarks")
    assert "south.dbo.scans" in run(
        "seed-configs", site, "south", "--template", "north"
    )
    assert TABLE in run("purge", site, "north")
    run("purge", site, "north", "--apply")
    assert TABLE not in run("report", site, "config-checks")
    assert "east_" in run("export", site, tmp_path / "exports", "--tenant", "east")
    run("clear", site, "east")
    assert "bad_id" in run("check-metadata", site)
    for command in (
        "drain-queue",
        "catch-up-watermarks",
        "detect-deletions",
        "apply-deletions",
    ):
        run(command, site)


def test_replay_and_ingest(spark, run, site, tmp_path):
    export_dir = tmp_path / "exports"
    consumer_dir = tmp_path / "consumer"
    run("replay", site, "north", export_dir, "2024-01-01", "--started-at", RUN_START)
    run("init", consumer_dir)
    assert "|insert|2 " in run(
        "receive", consumer_dir, export_dir, "20240120_1200_FULL"
    )
    # Deliberately corrupt an exported file.
    next(export_dir.rglob("part-*.parquet")).write_bytes(b"not Parquet")
    run("verify", export_dir, "20240120_1200_FULL", status=1)
    assert (
        run("extract", site, "--run-id", "again", "--require", "name-free")
        == "AGAIN Succeeded"
    )
    assert run("ingest", consumer_dir, tmp_path / "store", "copies") == "4 blobs"


def test_table_onboarding_directory_export_and_cutover(run, site, tmp_path):
    run(
        "attach-metadata",
        site,
        "uploads",
        tmp_path / "store/source_blobs.parquet",
        status=1,
    )
    run("attach-metadata", site, "uploads", tmp_path / "store/blob_metadata.parquet")
    run(
        "onboard-table",
        site,
        "misspelt",
        "uploads",
        "--time-column",
        "captured_at",
        status=1,
    )
    run("extract", site, "--keep-going", "--started-at", RUN_START, status=1)
    assert "|folder " in run(
        "export-directory", site, tmp_path / "share", "--tenant", "north"
    )
    assert TABLE in run("cut-over", site, "restored", "2024-01-01", "store", "meta")
    assert "|restored " in run("report", site, "watermarks")


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_an_empty_warehouse(spark, tmp_path, name):
    assert build_report(make_warehouse(spark, tmp_path), name, "R").collect() == []


def test_chunked_load_and_rebucketing_preserve_content(run, tmp_path):
    (tmp_path / "films").mkdir()
    (tmp_path / "films/long").write_bytes(b"0123456789")
    run("init", tmp_path / "site", "--buckets", 2)
    load_args = (
        "load",
        tmp_path / "site",
        tmp_path / "films",
        "north",
        TABLE,
        "--max-value-bytes",
    )
    run(*load_args, 0, status=1)
    assert run(*load_args, 3) == "1 blobs"
    run("fold", tmp_path / "site")
    run("set-buckets", tmp_path / "site", 4)
    run("export-directory", tmp_path / "site", tmp_path / "share")
    assert [file.read_bytes() for file in tmp_path.glob("share/*/long")] == [
        b"0123456789"
    ]


def test_bucket_store_then_migrate_to_catalog(spark, run, site, tmp_path):
    run("bucket-store", site, tmp_path / "bucketed", "--buckets", 2)
    output = run(
        "move-to-catalog", site, tmp_path / "tables", "--prefix", "command_line_"
    )
    assert output.split() == ["meta.dbo.meta_scans", TABLE, "store.dbo.scans"]
    run("extract", site, "--started-at", RUN_START.isoformat())
    assert values(spark.table("command_line_north__dbo.scans"), "stream_id") == [
        "FILE",
        "FOLDER",
    ]
