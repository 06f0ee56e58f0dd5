"""Tests for watermark repair and database purges."""

import pytest

from ferryline.operators.watermarks import list_watermarks
from ferryline.plans import maintenance, setup
from ferryline.schemas import WATERMARK_COLUMNS
from ferryline.sources.warehouse import Warehouse
from tests.support import (
    RUN_START,
    TABLE,
    WATERMARK,
    config,
    error,
    header,
    held,
    hour,
    make_log_row,
    make_warehouse,
    index_rows_by_key,
    make_queue_entry,
    make_tombstone,
    values,
)

UNMARKED = "north.dbo.mail"
SOUTH = "south.dbo.scans"
FED_BY_NORTH = "south.dbo.mail"
TABLE_NAMES = (TABLE, SOUTH, FED_BY_NORTH, "no.such.config")


@pytest.fixture
def warehouse(spark, tmp_path):
    return make_warehouse(
        spark,
        tmp_path,
        table_config=[
            config(metadata_database="north", last_run_id="R"),
            config(UNMARKED, last_high_water=None, is_initial_load_done=None),
            config(SOUTH),
            config(FED_BY_NORTH, source_database="north"),
        ],
        run_steps=[
            make_log_row("R", 1, 0, "Completed", table_name=name)
            for name in TABLE_NAMES
        ],
        parent_queue=[
            make_queue_entry("R", "A", table=name) for name in TABLE_NAMES[1:]
        ],
        deletion_log=[make_tombstone("A", 1, SOUTH)],
        runs=[header("R")],
        run_errors=[error(1, "made up for the test")],
        target_blobs=[held("A")],
    )


def test_watermark_reset_is_a_dry_run_unless_applied(warehouse):
    preview_df = maintenance.reset_watermarks(warehouse, hour(1), tenant="north")
    previous_watermarks = index_rows_by_key(
        preview_df.filter("was_reset"), "table_name", "previous_high_water"
    )
    assert previous_watermarks == {TABLE: WATERMARK}
    assert warehouse.snapshot().version == 0

    maintenance.reset_watermarks(warehouse, hour(1), tenant="north", apply=True)
    maintenance.reset_watermarks(warehouse, hour(2), table=SOUTH, apply=True)
    assert index_rows_by_key(
        warehouse.read("table_config"), "table_name", *WATERMARK_COLUMNS[:2]
    ) == {
        TABLE: (hour(1), None),
        UNMARKED: (None, None),
        SOUTH: (hour(2), None),
        FED_BY_NORTH: (WATERMARK, None),
    }


def test_list_watermarks_filters_by_tenant_or_table(warehouse):
    tables = warehouse.read("table_config"), warehouse.read("runs")
    columns = ("list_position", "table_name", "last_run_status")
    assert values(list_watermarks(*tables, tenant="north"), *columns) == [
        (1, TABLE, "InProgress")
    ]
    assert values(list_watermarks(*tables, table=SOUTH), *columns) == [(1, SOUTH, None)]


def test_watermark_catch_up_uses_latest_fully_completed_run(spark, tmp_path):
    def make_step_rows(run_id, steps, table, end_hour, completed_at):
        timestamps = {"window_end": hour(end_hour), "batch_completed_at": completed_at}
        return [
            make_log_row(run_id, step, 0, "Completed", table_name=table, **timestamps)
            for step in steps
        ]

    warehouse = make_warehouse(
        spark,
        tmp_path,
        table_config=[config(), config(SOUTH, last_run_completed_at=RUN_START)],
        run_steps=[
            *make_step_rows("EARLY", (1, 2, 3), TABLE, 50, hour(60)),
            *make_step_rows("LAST", (1, 2, 3), TABLE, -500, hour(61)),
            *make_step_rows("PARTIAL", (1, 3), TABLE, 70, hour(80)),
            *make_step_rows("RECORDED", (1, 2, 3), SOUTH, 70, RUN_START),
        ],
    )
    advanced_df = maintenance.catch_up_watermarks(warehouse).filter("advanced")
    assert values(advanced_df, *WATERMARK_COLUMNS) == [
        (hour(-500), "LAST", hour(61), True)
    ]
    assert maintenance.catch_up_watermarks(warehouse).filter("advanced").isEmpty()


def test_purge_matches_preview_and_commits_one_version(warehouse):
    preview = maintenance.preview_purge(warehouse, "north")
    assert values(preview.configs, "table_name") == [UNMARKED, TABLE, FED_BY_NORTH]
    assert warehouse.snapshot().version == 0

    report_df = maintenance.purge_database(warehouse, "north")
    deleted_counts = index_rows_by_key(report_df, "control_table", "rows_deleted")
    assert deleted_counts | {"deletion_log": 0} == preview.totals
    assert warehouse.snapshot().version == 1
    assert values(warehouse.read("table_config"), "table_name") == [SOUTH]
    for log_table in ("run_steps", "parent_queue"):
        assert values(warehouse.read(log_table), "table_name") == [
            "no.such.config",
            SOUTH,
        ]
    for unchanged_table in ("deletion_log", "runs", "run_errors", "target_blobs"):
        assert warehouse.read(unchanged_table).count() == 1


def test_purging_an_unknown_database_does_nothing(warehouse):
    assert maintenance.purge_database(warehouse, "North").isEmpty()
    assert warehouse.snapshot().version == 0


def test_tenant_stays_paused_after_all_its_configs_are_purged(spark, tmp_path):
    paused_config = config(FED_BY_NORTH, source_database="annex", tenant_extract=False)
    warehouse = make_warehouse(spark, tmp_path, table_config=[config(), paused_config])
    assert "tenants" not in values(
        maintenance.purge_database(warehouse, "annex"), "control_table"
    )
    assert values(warehouse.read("tenants")) == [("north", True), ("south", False)]
    seeded_df = setup.seed_configs(warehouse, "north", ["south"])
    assert index_rows_by_key(seeded_df, "table_name", "tenant_extract") == {
        TABLE: True,
        SOUTH: False,
    }

    setup.switch_tenant(warehouse, "south", True)
    maintenance.purge_database(warehouse, "store")
    assert values(maintenance.purge_database(warehouse, "north")) == [("tenants", 1, 1)]
    assert values(warehouse.read("tenants")) == [("south", True)]


def test_cutover_moves_configs_and_keeps_flags(spark, tmp_path):
    other_databases = {"source_database": "other", "metadata_database": "other"}
    warehouse = make_warehouse(
        spark,
        tmp_path,
        table_config=[
            config(last_run_id="R", metadata_database="other"),
            config(UNMARKED, **other_databases),
            config(SOUTH, tenant_extract=False),
            config("west.dbo.scans", tenant_extract=None, is_initial_load_done=None),
            config("east.dbo.scans", tenant_extract=None, **other_databases),
        ],
        parent_queue=[
            make_queue_entry("R", "A", table=name) for name in (TABLE, UNMARKED)
        ],
        deletion_log=[make_tombstone("A", 1)],
    )
    report_df = maintenance.cut_over(warehouse, ["store", "meta"], "restored", hour(1))
    assert index_rows_by_key(
        report_df, "table_name", "was_moved", "log_rows_purged", "configs_kept"
    ) == {
        TABLE: (True, 2, 1),
        UNMARKED: (False, 0, 1),
        SOUTH: (True, 0, 0),
        "west.dbo.scans": (True, 0, 0),
        "east.dbo.scans": (False, 0, 1),
    }
    columns = (
        "source_database",
        "metadata_database",
        "tenant_extract",
        *WATERMARK_COLUMNS,
    )
    assert index_rows_by_key(
        warehouse.read("table_config"), "table_name", *columns
    ) == {
        TABLE: ("restored", "other", True, hour(1), None, None, True),
        UNMARKED: ("other", "other", True, WATERMARK, None, None, True),
        SOUTH: ("restored", "restored", False, hour(1), None, None, True),
        "west.dbo.scans": ("restored", "restored", True, hour(1), None, None, True),
        "east.dbo.scans": ("other", "other", None, WATERMARK, None, None, True),
    }
    assert values(warehouse.read("parent_queue"), "table_name") == [UNMARKED]


def test_cutover_resumed_after_each_purge_matches_uninterrupted_run(
    spark, tmp_path, monkeypatch
):
    def publish_then_interrupt(*args):
        original_publish(*args)
        raise KeyboardInterrupt

    def run_cutover(warehouse):
        report_df = maintenance.cut_over(
            warehouse, ["store", "annex"], "restored", hour(1), RUN_START
        )
        return [
            values(df)
            for df in (report_df, *map(warehouse.read, ("table_config", "tenants")))
        ]

    tables = {
        "table_config": [
            config(),
            config(SOUTH, source_database="annex", tenant_extract=False),
        ],
        "parent_queue": [
            make_queue_entry("R", "A", table=name) for name in (TABLE, SOUTH)
        ],
    }
    uninterrupted, interrupted = (
        make_warehouse(spark, tmp_path / subdir, **tables)
        for subdir in ("one", "other")
    )
    original_publish = Warehouse._publish
    for remaining_configs in ([SOUTH], []):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(Warehouse, "_publish", publish_then_interrupt)
            run_cutover(interrupted)
        assert (
            values(interrupted.read("table_config"), "table_name") == remaining_configs
        )
    assert run_cutover(interrupted) == run_cutover(uninterrupted)
    assert interrupted.read("moving_configs").isEmpty()
