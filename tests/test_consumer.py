"""Tests for consumer merges, deletions and related validation."""

import pytest

from ferryline.errors import MergeValidationError
from ferryline.functions.paths import depth
from ferryline.operators import versions
from ferryline.plans import consumer
from ferryline.queries import merges
from tests.support import (
    INSIDE,
    RUN_START,
    TABLE,
    WATERMARK,
    blob,
    config,
    frame,
    held,
    hour,
    make_warehouse,
    index_rows_by_key,
    make_staged_row,
    make_tombstone,
    values,
    write_rows,
)

EXISTING_VERSIONS = {
    "NEWER": 10,
    "EQUAL": 10,
    "OLDER": 10,
    "UNDATED": 10,
    "DATED": None,
    "ALONE": 10,
}
TARGET_ROWS = [
    held(name, modified_on=hour(offset), file_stream=b"held")
    for name, offset in EXISTING_VERSIONS.items()
]
STAGED = [
    make_staged_row(name, run, modified_on=hour(offset), file_stream=content)
    for name, run, offset, content in [
        ("NEW", 1, None, b"1"),
        ("NEWER", 1, 11, b"1"),
        ("NEWER", 2, 12, None),
        ("NEWER", 2, 12, None),
        ("NEWER", 3, 12, b"3"),
        ("EQUAL", 1, 10, b"1"),
        ("OLDER", 2, 9, b"2"),
        ("UNDATED", 2, None, b"2"),
        ("DATED", 3, 1, b""),
        ("NEW", 3, None, b"3"),
    ]
]


@pytest.fixture
def warehouse(spark, tmp_path):
    return make_warehouse(
        spark, tmp_path, target_blobs=TARGET_ROWS, staged_blobs=STAGED
    )


def get_changed_contents(warehouse):
    contents = index_rows_by_key(
        warehouse.read("target_blobs"), "stream_id", "file_stream"
    )
    assert set(contents) == {"NEW", *EXISTING_VERSIONS}
    return {name: content for name, content in contents.items() if content != b"held"}


def test_merge_updates_only_strictly_newer_versions(warehouse, either_size):
    actions_df = consumer.merge_newer(warehouse, warehouse.read("staged_blobs"))
    assert index_rows_by_key(actions_df, "stream_id", "action") == {
        "NEW": "insert",
        **dict.fromkeys(["NEWER", "DATED"], "update"),
        **dict.fromkeys(["EQUAL", "OLDER", "UNDATED"], "skip"),
    }
    assert get_changed_contents(warehouse) == {"NEW": b"1", "NEWER": None, "DATED": b""}
    totals_df = warehouse.read("merge_log").selectExpr(
        "sum(inserted)", "sum(updated)", "sum(skipped)"
    )
    assert values(totals_df) == [(1, 2, 3)]

    files_before = sorted(warehouse.read("target_blobs").inputFiles())
    rerun_actions_df = consumer.merge_newer(warehouse, warehouse.read("staged_blobs"))
    assert set(values(rerun_actions_df, "action")) == {"skip"}
    assert sorted(warehouse.read("target_blobs").inputFiles()) == files_before


def test_merge_deduplicates_identical_rows_across_files(spark, tmp_path, either_size):
    write_rows(tmp_path / "given", "staged_blobs", STAGED)
    warehouse = make_warehouse(
        spark, tmp_path, target_blobs=TARGET_ROWS, staged_blobs=STAGED
    )
    consumer.merge_newer(warehouse, warehouse.read("staged_blobs"))
    assert get_changed_contents(warehouse) == {"NEW": b"1", "NEWER": None, "DATED": b""}


def test_merge_results_exclude_actions_from_previous_merges(spark, warehouse, tmp_path):
    consumer.merge_newer(warehouse, warehouse.read("staged_blobs"))
    merged_dir = tmp_path / "merged"
    warehouse.read("target_blobs").write.parquet(
        str(merged_dir / "target_blobs.parquet")
    )
    write_rows(merged_dir, "staged_blobs", STAGED[:1])
    unchanged = dict.fromkeys(EXISTING_VERSIONS, ("keep", None))

    latest_df = merges.merge_latest_wins(spark, str(merged_dir))
    assert index_rows_by_key(
        latest_df, "stream_id", "action", "run_id"
    ) == unchanged | {"NEW": ("skip", None)}
    upserted = index_rows_by_key(
        merges.merge_upsert(spark, str(merged_dir)), "stream_id", "action", "updated_at"
    )
    assert upserted == unchanged | {"NEW": ("update", merges.NOW)}
    insert_only_df = merges.merge_insert_missing(spark, str(merged_dir))
    assert set(values(insert_only_df, "was_inserted", "run_id")) == {(False, None)}


def test_files_are_partitioned_by_tenant_and_sorted_by_depth(spark, tmp_path):
    rows = [
        make_staged_row(
            f"B{9 - path_depth}",
            1,
            "/" + "1/" * path_depth,
            table=f"{tenant}.dbo.scans",
        )
        for path_depth in range(9, 0, -1)
        for tenant in ("north", "south")
    ]
    warehouse = make_warehouse(spark, tmp_path, staged_blobs=rows)
    consumer.merge_newer(warehouse, warehouse.read("staged_blobs"))
    row_positions_df = warehouse.read("target_blobs").select(
        "_metadata.row_index", depth()
    )
    assert values(row_positions_df) == sorted(2 * list(enumerate(range(1, 10))))


def test_merge_is_not_committed_on_row_count_mismatch(warehouse, monkeypatch):
    original_fetch = consumer.fetch
    monkeypatch.setattr(
        consumer, "fetch", lambda *args: [df.limit(2) for df in original_fetch(*args)]
    )
    with pytest.raises(MergeValidationError, match="6 rows instead of 7"):
        consumer.merge_newer(warehouse, warehouse.read("staged_blobs"))
    assert values(warehouse.read("target_blobs"), "file_stream") == [b"held"] * 6
    assert warehouse.read("merge_log").isEmpty()


def test_insert_only_merge_is_idempotent(warehouse):
    for _ in range(2):
        consumer.merge_missing(warehouse, warehouse.read("staged_blobs"))
        assert get_changed_contents(warehouse) == {"NEW": b"1"}


def test_upsert_uses_last_received_row_and_preserves_creation_time(spark, warehouse):
    staged_df = frame(
        spark, "staged_blobs", (row | {"creation_time": INSIDE} for row in STAGED)
    )
    consumer.merge_overwriting(warehouse, staged_df, RUN_START)
    assert get_changed_contents(warehouse) == {
        row["stream_id"]: row["file_stream"] for row in STAGED
    }
    timestamps = index_rows_by_key(
        warehouse.read("target_blobs"), "stream_id", "creation_time", "updated_at"
    )
    assert [timestamps[name] for name in ("NEW", "OLDER", "ALONE")] == [
        (INSIDE, None),
        (WATERMARK, RUN_START),
        (WATERMARK, None),
    ]


def test_delivery_audit_matches_sequential_merges(warehouse):
    consumer.write_delivery_audit(warehouse)
    for run_id in ("R001", "R002", "R003"):
        consumer.merge_newer(
            warehouse, warehouse.read("staged_blobs").filter(f"run_id = '{run_id}'")
        )
    columns = ("run_id", "inserted", "updated", "skipped")
    expected = [("R001", 1, 1, 1), ("R002", 0, 1, 2), ("R003", 0, 1, 2)]
    assert values(warehouse.read("delivery_audit"), *columns) == expected
    assert values(warehouse.read("merge_log"), *columns) == expected


def test_reconciliation_before_and_after_merge(warehouse):
    def get_reconciliation_counts():
        tables = map(warehouse.read, ("target_blobs", "staged_blobs"))
        return values(
            versions.reconcile(*tables, 16), "missing", "stale", "sampled", "mismatched"
        )

    assert get_reconciliation_counts() == [(1, 2, 1, 1)]
    consumer.merge_newer(warehouse, warehouse.read("staged_blobs"))
    assert get_reconciliation_counts() == [(0, 0, 4, 1)]


def test_clear_staging_retains_recent_or_unmerged_deliveries(warehouse, either_size):
    consumer.merge_newer(
        warehouse, warehouse.read("staged_blobs").filter("run_id = 'R001'")
    )
    deliveries_df = consumer.clear_staging(warehouse, received_before=hour(999))
    assert values(
        deliveries_df, "run_id", "staged_rows", "unmerged_rows", "dropped"
    ) == [
        ("R001", 3, 0, True),
        ("R002", 3, 1, False),
        ("R003", 3, 2, False),
    ]
    consumer.merge_newer(warehouse, warehouse.read("staged_blobs"))
    consumer.clear_staging(warehouse, received_before=hour(103))
    assert values(warehouse.read("staged_blobs"), "run_id") == ["R003"] * 3


def test_version_history_handles_blob_with_many_versions(spark, as_if_huge):
    rows = [
        make_staged_row("BUSY", run, modified_on=hour(run // 2 or None))
        for run in range(200)
    ]
    rows[5]["file_stream"] = None
    history_df = versions.version_history(frame(spark, "staged_blobs", rows + rows[:9]))
    assert values(history_df.drop("table_name", "stream_id")) == [
        (
            n + 1,
            hour(n or None),
            hour(n + 1 if n < 99 else None),
            f"R{2 * n:03d}",
            2,
            n == 2,
        )
        for n in range(100)
    ]


def test_name_conflicts_ignore_case_and_nulls_but_not_accents_or_spaces(
    spark, either_size
):
    names = ["Été", "éTÉ", "Ete", "Été ", None, None]
    rows = [held(f"R{i}", name=name) for i, name in enumerate(names)]
    rows.append(held("NESTED", "/1/1/", name="été"))
    rows.append(held("OTHER", table="south.dbo.scans", name="été"))
    conflicts_df = versions.find_name_conflicts(
        frame(spark, "target_blobs", rows).drop("file_stream")
    )
    assert values(conflicts_df, "stream_id", "group_size") == [("R0", 2), ("R1", 2)]


def test_tombstones_delete_versions_at_or_before_deletion_time(
    spark, tmp_path, either_size
):
    no_deletes_table = "north.dbo.archive"
    deletion_hours = {"NEWER": 11, "EQUAL": 10, "OLDER": 9, "DATED": -99, "UNKNOWN": 11}
    warehouse = make_warehouse(
        spark,
        tmp_path,
        table_config=[
            config(is_active=False),
            config(no_deletes_table, include_deletes=False),
        ],
        target_blobs=[*TARGET_ROWS, held("SAFE", table=no_deletes_table)],
        deletion_log=[
            *(make_tombstone(name, offset) for name, offset in deletion_hours.items()),
            make_tombstone("NEWER", 2),
            make_tombstone("SAFE", 11, no_deletes_table),
        ],
    )
    assert [consumer.apply_tombstones(warehouse) for _ in range(2)] == [3, 0]
    remaining_ids = values(warehouse.read("target_blobs"), "stream_id")
    assert remaining_ids == ["ALONE", "OLDER", "SAFE", "UNDATED"]


def test_source_deletions_are_logged_once(spark, tmp_path):
    misconfigured_table = "north.dbo.misnamed"
    target_versions = {
        "THERE": 1,
        "GONE": 1,
        "LOGGED": 1,
        "BACK_AND_GONE": 3,
        "FROM_THE_FUTURE": 999,
    }
    warehouse = make_warehouse(
        spark,
        tmp_path,
        table_config=[config(), config(misconfigured_table, source_table="typo")],
        source_blobs=[blob("THERE"), blob("GONE", source_table="other")],
        target_blobs=[
            *(
                held(name, modified_on=hour(offset))
                for name, offset in target_versions.items()
            ),
            held("UNCHECKED", table=misconfigured_table),
        ],
        deletion_log=[make_tombstone("LOGGED", 1), make_tombstone("BACK_AND_GONE", 2)],
    )
    deletions_df = consumer.log_deletions(warehouse, hour(50))
    assert values(deletions_df, "table_name", "blob_id") == [
        (TABLE, name) for name in ("BACK_AND_GONE", "FROM_THE_FUTURE", "GONE")
    ]
    consumer.log_deletions(warehouse, hour(50))
    assert warehouse.read("deletion_log").count() == 5
