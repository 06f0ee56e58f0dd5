"""Tests for export, verification and consumer delivery. All data corruption is intentional."""

import shutil
from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from ferryline import ExtractRequest, run_extract
from ferryline.errors import DamagedExport
from ferryline.plans import delivery
from ferryline.queries.deliveries import striped_export
from ferryline.schemas import FILE_COLUMNS, SCHEMAS
from ferryline.sources import exports
from tests.support import (
    RUN_START,
    TABLE,
    WATERMARK,
    WINDOW_END,
    blob,
    change,
    config,
    frame,
    held,
    hour,
    make_warehouse,
    index_rows_by_key,
    run_sql,
    make_staged_row,
    make_unit_rows,
    values,
    write_rows,
)

EXPORT_NAME = "20240120_1200_FULL"
EDGE_CASE_TENANTS = ["North", "a/b=c *?", "007", ""]
COMPARED_COLUMNS = ["tenant", "table_name", "stream_id", "modified_on", *FILE_COLUMNS]
TARGET_ROWS = [
    *(held(f"B{i}", file_stream=bytes(range(i))) for i in range(60)),
    held(
        "NOTHING",
        file_stream=None,
        name=None,
        modified_on=datetime(1900, 1, 1, 0, 0, 0, 1),
    ),
    held("UNICODE", name=' 記録 📎 "a",\n\\', file_stream=b"\x00\xff" * 600_000),
    *(held(f"T{i}", tenant=tenant) for i, tenant in enumerate(EDGE_CASE_TENANTS)),
]


@pytest.fixture(scope="module")
def exported(spark, tmp_path_factory):
    """Export all tenants and return the export root and manifest keyed by (tenant, stripe)."""
    root = tmp_path_factory.mktemp("sent") / "weekly exports"
    manifest_df = exports.write_export(
        frame(spark, "target_blobs", TARGET_ROWS).coalesce(1), root, EXPORT_NAME
    )
    return root, {
        (entry.tenant, entry.stripe): entry for entry in manifest_df.collect()
    }


def get_partition_dir(root, manifest_entry):
    return Path(root, manifest_entry.folder, f"part={manifest_entry.stripe}")


def read_exported_rows(spark, root):
    return exports.read_export(
        exports.check_stripes(spark, root, EXPORT_NAME), root, EXPORT_NAME
    ).blobs


@pytest.fixture
def consumer(spark, tmp_path):
    return make_warehouse(spark, tmp_path / "consumer")


def test_restore_is_lossless_and_replaces_only_its_own_rows(spark, exported, tmp_path):
    root, manifest = exported
    assert (
        len(manifest)
        == 4 * (1 + len(EDGE_CASE_TENANTS))
        == 4 * len(list(root.glob("*/*/tenant*")))
    )
    consumer = make_warehouse(
        spark, tmp_path, staged_blobs=[make_staged_row("EARLIER", 1)]
    )
    expected = values(frame(spark, "target_blobs", TARGET_ROWS), *COMPARED_COLUMNS)
    for _ in range(2):
        assert (
            values(
                delivery.restore_export(consumer, str(root), EXPORT_NAME),
                *COMPARED_COLUMNS,
            )
            == expected
        )
        assert consumer.read("staged_blobs").count() == len(TARGET_ROWS) + 1


def rewrite_rows(folder, transform):
    (file,) = Path(folder).glob("*.parquet")
    table = pq.ParquetFile(file).read()
    pq.write_table(
        pa.Table.from_pylist(transform(table.to_pylist()), table.schema), file
    )


def test_verification_identifies_corrupt_and_missing_stripes(
    spark, exported, consumer, tmp_path
):
    (root, manifest), copy_dir = exported, tmp_path / "copy"
    empty_stripe = next(
        entry
        for entry in manifest.values()
        if entry.tenant == "007" and not entry.row_count
    )
    nonempty_stripe = next(
        entry
        for entry in manifest.values()
        if entry.tenant == "North" and entry.row_count
    )
    omitted_dirs = {
        get_partition_dir(root, entry) for entry in (empty_stripe, nonempty_stripe)
    }

    def get_ignored_names(folder, names):
        return [
            name
            for name in names
            if name.endswith(".crc") or Path(folder, name) in omitted_dirs
        ]

    shutil.copytree(root, copy_dir, ignore=get_ignored_names)
    north_stripes = [manifest["north", stripe] for stripe in (1, 2, 3)]
    rewrite_rows(
        get_partition_dir(copy_dir, north_stripes[0]),
        lambda rows: [rows[0] | {"is_hidden": True}, *rows[1:]],
    )
    rewrite_rows(
        get_partition_dir(copy_dir, north_stripes[1]), lambda rows: [rows[0], *rows]
    )
    (truncated_file,) = get_partition_dir(copy_dir, north_stripes[2]).glob("*.parquet")
    truncated_file.write_bytes(truncated_file.read_bytes()[:200])
    rewrite_rows(
        get_partition_dir(copy_dir, manifest["north", 4]), lambda rows: rows[::-1]
    )

    verification_df = delivery.verify_export(spark, str(copy_dir), EXPORT_NAME)
    assert index_rows_by_key(
        verification_df.filter("state <> 'intact'"), "stripe_name", "state"
    ) == {
        **{entry.stripe_name: "corrupt" for entry in north_stripes},
        **{entry.stripe_name: "missing" for entry in (empty_stripe, nonempty_stripe)},
    }
    restorable_df = delivery.summarize_restorability(verification_df).filter(
        "restorable"
    )
    assert values(restorable_df, "tenant") == ["", "a/b=c *?"]
    with pytest.raises(
        DamagedExport, match=f"{empty_stripe.stripe_name} is missing .5 stripes"
    ):
        delivery.restore_export(consumer, str(copy_dir), EXPORT_NAME)
    with pytest.raises(DamagedExport, match="no manifest"):
        delivery.restore_export(consumer, str(copy_dir), "another_name")
    assert consumer.snapshot().version == 0


def test_verification_fails_when_tenant_manifest_is_missing(spark, exported, tmp_path):
    def ignore_north_manifest(folder, _):
        return ["part=manifest"] if folder.endswith("tenant_folder=north") else []

    shutil.copytree(exported[0], tmp_path / "copy", ignore=ignore_north_manifest)
    with pytest.raises(DamagedExport, match="no manifest .*tenant_folder=north$"):
        delivery.verify_export(spark, str(tmp_path / "copy"), EXPORT_NAME)


def test_same_name_export_supersedes_previous_only_after_verification(
    spark, tmp_path, monkeypatch
):
    def export_rows(*rows, stripes):
        blobs_df = frame(spark, "target_blobs", rows)
        manifest_df = exports.write_export(blobs_df, tmp_path, EXPORT_NAME, stripes)
        return manifest_df.filter("tenant = 'north'").first()

    first = export_rows(
        held("OLD"), held("NEW"), held("SOUTH", table="south.dbo.scans"), stripes=3
    )
    second = export_rows(held("NEW"), stripes=1)
    assert (first.supersedes, second.supersedes) == (None, first.folder)
    exported_files = list((tmp_path / second.folder).rglob("*.parquet"))
    assert pq.read_table(exported_files, partitioning=None)[
        "stream_id"
    ].to_pylist() == ["NEW"]

    # Simulate disk corruption of a single name.
    original_read_stripes = exports.read_stripes
    with monkeypatch.context() as patch, pytest.raises(DamagedExport):
        patch.setattr(
            exports,
            "read_stripes",
            lambda *args: original_read_stripes(*args).replace("spoilt", "x"),
        )
        export_rows(held("SPOILT"), stripes=1)
    assert values(read_exported_rows(spark, tmp_path), "stream_id") == ["NEW", "SOUTH"]


def test_export_validates_arguments_and_accepts_tenant_with_no_rows(
    spark, consumer, tmp_path
):
    warehouse = make_warehouse(spark, tmp_path, table_config=[config()])
    root = str(tmp_path / "out")
    for path, tenant, stripes in [
        (root, "nobody", 4),
        (" ", "north", 4),
        (root, "north", 0),
    ]:
        with pytest.raises(ValueError):
            delivery.export_targets(warehouse, path, EXPORT_NAME, tenant, stripes)
    assert values(
        delivery.export_targets(warehouse, root, EXPORT_NAME, "north", 2), "row_count"
    ) == [0, 0]
    assert delivery.restore_export(consumer, root, EXPORT_NAME).isEmpty()


def test_single_byte_change_affects_only_one_checksum(spark, tmp_path):
    rows = [held("EMPTY", file_stream=b""), held("NULL", file_stream=None, name=None)]
    manifests = []
    for content in (b"abc", b"abd"):
        folder = tmp_path / content.decode()
        write_rows(folder, "target_blobs", [*rows, held("FILE", file_stream=content)])
        manifests.append(values(striped_export(spark, str(folder))))
    first, second = manifests
    assert [entry[:-1] for entry in first] == [entry[:-1] for entry in second]
    assert [entry[3:5] for entry in first] == [(3, 3)] * 4
    assert len(set(first) - set(second)) == 1


def test_manifest_totals_match_sample_tables(spark, sample_tables):
    manifest_df = striped_export(spark, str(sample_tables))
    select_clause = (
        "SELECT tenant, count(*), sum(octet_length(coalesce(file_stream, '')))"
    )
    _, expected = run_sql(
        sample_tables, f"{select_clause} FROM target_blobs GROUP BY ALL ORDER BY ALL"
    )
    assert (
        values(manifest_df.groupBy("tenant").sum("row_count", "total_bytes"))
        == expected
    )
    assert values(
        manifest_df, "tenant", "tenant_rows", "tenant_bytes", "stripe_name"
    ) == [
        (*row, f"{row[0]}_20250701_0600_FULL_0{stripe}")
        for row in expected
        for stripe in "1234"
    ]


def test_clear_target_preserves_null_named_rows_and_other_tenants(spark, tmp_path):
    rows = [held("A"), held("BLANK", name=""), held("NAMELESS", "/1/2/", name=None)]
    rows.append(held("S", table="south.dbo.x"))
    warehouse = make_warehouse(spark, tmp_path, target_blobs=rows)
    delivery.clear_target(warehouse, "north")
    assert values(warehouse.read("target_blobs"), "stream_id") == ["NAMELESS", "S"]
    delivery.clear_target(warehouse, "south")
    cleared_df = warehouse.read("target_blobs").filter("table_name = 'south.dbo.x'")
    assert (cleared_df.count(), cleared_df.schema) == (0, SCHEMAS["target_blobs"])
    with pytest.raises(ValueError):
        delivery.clear_target(warehouse, None)


@pytest.fixture
def producer(spark, tmp_path):
    return make_warehouse(
        spark,
        tmp_path,
        table_config=[config(), config("south.dbo.scans")],
        tenant_units=make_unit_rows(north=["U1"], south=["U1"]),
        source_blobs=[blob("FOLDER", "/1/"), blob("FILE", "/1/1/"), blob("OLD")],
        blob_metadata=[change("FILE"), change("OLD", at=datetime(2024, 1, 2))],
    )


def test_update_propagates_to_consumer_in_next_delivery(
    spark, producer, consumer, tmp_path
):
    root = str(tmp_path / "out")
    request = ExtractRequest(tenant="north", started_at=RUN_START)
    full_request = replace(request, run_type="Full")
    delivery.receive(consumer, root, delivery.ship(producer, full_request, root))
    assert producer.read("target_blobs").isEmpty()
    with pytest.raises(FileExistsError, match=EXPORT_NAME):
        delivery.ship(producer, request, root)

    updated_blob = blob("FILE", "/1/1/", file_stream=b"edited")
    with producer.update() as txn:
        txn.replace(
            "source_blobs",
            frame(spark, "source_blobs", [blob("FOLDER", "/1/"), updated_blob]),
        )
        txn.append(
            "blob_metadata",
            frame(spark, "blob_metadata", [change("FILE", at=hour(200))]),
        )
    next_request = replace(request, started_at=RUN_START + timedelta(days=7))
    actions_df = delivery.receive(
        consumer, root, delivery.ship(producer, next_request, root)
    )

    assert index_rows_by_key(actions_df, "stream_id", "action") == {
        "FILE": "update",
        "FOLDER": "skip",
    }
    assert values(consumer.read("target_blobs"), "file_stream") == [
        b"FOLDER",
        b"OLD",
        b"edited",
    ]


def test_ship_does_not_read_other_tenants_files(spark, producer, tmp_path):
    run_extract(producer, ExtractRequest(started_at=RUN_START))
    (other_tenant_file,) = tmp_path.rglob("tenant_folder=south/*/*/*.parquet")
    other_tenant_file.write_bytes(b"not Parquet")
    request = ExtractRequest("Full", "north", started_at=RUN_START, refresh=True)
    delivery.ship(producer, request, str(tmp_path / "out"))
    delivery.clear_target(producer, "north")
    assert values(read_exported_rows(spark, tmp_path / "out"), "stream_id") == [
        "FILE",
        "FOLDER",
        "OLD",
    ]


def test_directory_export_writes_all_blobs_under_export_root(
    spark, tmp_path, either_size
):
    invalid_names = [
        None,
        "",
        ".",
        "..",
        "../out",
        "a\0b",
        "é" * 128,
        "Été",
        "éTÉ",
        "top",
    ]
    nested_dirs = ["d" * 255] * 20
    rows = [
        held("TOP", "/1/", name="_top", is_directory=True),
        held("TWIN", "/1/", name="twin", is_directory=True),
        held("INSIDE", "/1/1/", name=".Été", file_stream=None),
        held("ORPHAN", "/9/1/"),
        held("UNDER_FILE", "/1/1/1/", name="under.gz"),
        *(held(f"R{i}", name=name) for i, name in enumerate(invalid_names)),
        *(
            held(f"D{n}", "/2" * (n + 1) + "/", name=name, is_directory=True)
            for n, name in enumerate(nested_dirs)
        ),
    ]
    warehouse = make_warehouse(spark, tmp_path, target_blobs=rows)
    root = tmp_path / "share"
    exported_df = delivery.export_directory(warehouse, str(root))
    assert index_rows_by_key(
        exported_df, "stream_id", "relative_path", "renamed", "size_bytes"
    ) == {
        "TOP": ("_top", False, None),
        "TWIN": ("twin", False, None),
        "INSIDE": ("_top/.Été", False, 0),
        "ORPHAN": ("orphan", False, 6),
        "UNDER_FILE": ("under.gz", False, 10),
        **{f"R{i}": (f"R{i}", True, 2) for i in range(len(invalid_names))},
        **{
            f"D{n}": ("/".join(nested_dirs[: n + 1]), False, None)
            for n in range(len(nested_dirs))
        },
    }
    (table_dir,) = root.iterdir()
    assert (table_dir / "R4").read_bytes() == b"R4" and (table_dir / "twin").is_dir()
    assert len(list(table_dir.iterdir())) == 15
    with pytest.raises(FileExistsError):
        delivery.export_directory(warehouse, str(root))


def test_target_is_not_cleared_when_export_fails(producer, tmp_path):
    with pytest.raises(ValueError):
        delivery.ship(
            producer, ExtractRequest(tenant="north", started_at=RUN_START), tmp_path, 0
        )
    assert values(producer.read("target_blobs"), "stream_id") == ["FILE", "FOLDER"]


def test_ship_requires_tenant(producer, tmp_path):
    with pytest.raises(ValueError, match="needs a tenant"):
        delivery.ship(producer, ExtractRequest(), str(tmp_path))
    assert producer.snapshot().version == 0


def test_replay_backfills_missed_period_for_one_tenant(spark, producer, tmp_path):
    root = str(tmp_path / "out")
    request = ExtractRequest(tenant="north", started_at=RUN_START)
    delivery.replay(producer, request, datetime(2024, 1, 1), root)
    exported_df = read_exported_rows(spark, root)
    assert index_rows_by_key(exported_df, "stream_id", "table_name") == dict(
        FILE=TABLE, FOLDER=TABLE, OLD=TABLE
    )
    watermarks = index_rows_by_key(
        producer.read("table_config"), "target_database", "last_high_water"
    )
    assert watermarks == {"north": WINDOW_END, "south": WATERMARK}
