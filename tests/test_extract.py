"""Tests for the extract job, using a hand-built tree with one blob per case."""

import logging
from dataclasses import replace
from datetime import datetime, timedelta, timezone

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, expr, raise_error, when

from ferryline import ExtractRequest, Warehouse, run_extract, run_scheduled
from ferryline.errors import ExtractFailed, NoEnabledTenantsError, SchemaMismatch
from ferryline.operators.constraints import UNIQUE_NAME, PARENT_FOREIGN_KEY, Constraint
from ferryline.operators.error_rules import ErrorClassifier
from ferryline.operators.run_logs import run_outcomes
from ferryline.operators.selection import Steps, all_ancestors, eligible_children
from ferryline.operators.windows import Lookback, with_windows
from ferryline.plans import copier, setup
from ferryline.plans.delta import Delta, Inputs
from ferryline.plans.failures import with_setup_faults
from ferryline.plans.journal import RunJournal
from ferryline.plans.maintenance import catch_up_watermarks
from ferryline.plans.parents import drain_queue, enqueue_parents
from ferryline.queries.extracts import (
    extract_batch_error_recovery,
    extract_single_table,
)
from ferryline.schemas import BATCH_KEY, BLOB_KEY, FILE_COLUMNS
from ferryline.sources import layout
from tests.support import (
    INSIDE,
    RUN_START,
    TABLE,
    WATERMARK,
    WINDOW_END,
    WINDOW_START,
    blob,
    change,
    config,
    frame,
    header,
    held,
    hour,
    make_log_row,
    make_warehouse,
    index_rows_by_key,
    make_queue_entry,
    make_error_rule,
    make_unit_rows,
    values,
    write_rows,
)

# (blob ID, path, business unit, modification time, step expected to copy the blob)
TREE = [
    ("ROOT", "/1/", "U1", INSIDE, 1),
    ("AT_START", "/2/", "U1", WINDOW_START, None),
    ("AT_END", "/3/", "U1", WINDOW_END, 1),
    ("FOREIGN", "/4/", "U9", INSIDE, None),
    ("NO_METADATA", "/5/", None, None, None),
    ("NO_TIME", "/6/", "U1", None, None),
    ("HELD_ROOT", "/7/", "U1", INSIDE, None),
    ("SHARED_FOLDER", "/8/", None, None, 2),
    ("SECOND_UNIT", "/8/1/", "U2", INSIDE, 3),
    ("LOWER_CASE_UNIT", "/8/2/", "u1", INSIDE, 3),
    ("ROOT_AND_PARENT", "/9/", "U1", INSIDE, 1),
    ("UNDER_ROOT", "/9/1/", "U1", INSIDE, 3),
    ("GRANDPARENT", "/10/", None, None, None),
    ("DEEP_PARENT", "/10/1/", None, None, 2),
    ("DEEP_FILE", "/10/1/1/", "U1", INSIDE, 3),
    ("FOREIGN_PARENT", "/11/", "U9", INSIDE, 2),
    ("PARENT_AND_CHILD", "/11/1/", "U1", INSIDE, 2),
    ("UNDER_CHILD", "/11/1/1/", "U1", INSIDE, 3),
    ("BARRED", "/12/", "U1", INSIDE, None),
    ("UNDER_BARRED", "/12/1/", "U1", INSIDE, 3),
    ("HELD_FOLDER", "/13/", None, None, None),
    ("UNDER_HELD", "/13/1/", "U1", INSIDE, 3),
    ("ABOVE_HELD", "/14/", None, None, 2),
    ("HELD_FILE", "/14/1/", "U1", INSIDE, None),
    ("SAVED_TWICE", "/15/", "U1", INSIDE, 1),
]
EXPECTED_STEPS = {name: step for name, *_, step in TREE if step}
HELD = {name: None for name, *_ in TREE if name.startswith("HELD")}
REQUEST = ExtractRequest(started_at=RUN_START, barred=["barred"], batch_size=3)
NORTH_TABLES = [f"north.dbo.{letter}" for letter in "abcd"]


@pytest.fixture
def site(spark, tmp_path):
    """Return a factory that builds a warehouse from TREE, with optional table overrides."""

    def build_warehouse(**overrides):
        changes = [
            change(name, unit, modified_on)
            for name, _, unit, modified_on, _ in TREE
            if unit
        ]
        defaults = {
            "table_config": [config()],
            "tenant_units": make_unit_rows(north=["U1", "u2", "U2", None]),
            "source_blobs": [blob(name, path) for name, path, *_ in TREE],
            "blob_metadata": [
                *changes,
                change("saved_twice", at=hour(5)),
                change("NO_BLOB"),
            ],
            "target_blobs": [
                held(name, path) for name, path, *_ in TREE if name in HELD
            ],
        }
        return make_warehouse(spark, tmp_path, **defaults | overrides)

    return build_warehouse


def read_target_steps(warehouse):
    return index_rows_by_key(warehouse.read("target_blobs"), "stream_id", "step")


def watermarks(warehouse):
    return index_rows_by_key(
        warehouse.read("table_config"), "table_name", "last_high_water"
    )


def read_step_log(warehouse, step):
    log_df = warehouse.read("run_steps").filter(f"step_number = {step}")
    return values(
        log_df, "batch_number", "status", "rows_processed", "total_rows_processed"
    )


def read_failures(warehouse):
    failures_df = warehouse.read("run_steps").filter("batch_number = 999999")
    return values(failures_df, "table_name", "step_number", "status")


@pytest.mark.parametrize(
    "run_type, high_water, buffer, start, end",
    [
        ("Delta", WATERMARK, 240, WINDOW_START, WINDOW_END),
        ("Delta", WATERMARK, 0, WATERMARK, RUN_START),
        ("Delta", None, None, datetime(2023, 1, 20, 8), WINDOW_END),
        ("Full", WATERMARK, 240, datetime(1999, 1, 20, 8), WINDOW_END),
    ],
)
def test_window_bounds(spark, run_type, high_water, buffer, start, end):
    row = config(last_high_water=high_water, safety_buffer_minutes=buffer)
    windows_df = with_windows(frame(spark, "table_config", [row]), run_type, RUN_START)
    assert values(windows_df, "window_start", "window_end") == [(start, end)]


def test_run_copies_blobs_logs_steps_and_advances_watermark(site, either_size):
    warehouse = site()
    result = run_extract(warehouse, REQUEST)

    assert read_target_steps(warehouse) == EXPECTED_STEPS | HELD
    source_df = warehouse.read("source_blobs").filter(
        col("stream_id").isin([*EXPECTED_STEPS])
    )
    assert values(result.stored, *FILE_COLUMNS) == values(source_df, *FILE_COLUMNS)
    modified_times = index_rows_by_key(result.stored, "stream_id", "modified_on")
    assert modified_times["SAVED_TWICE"] == hour(5)
    assert modified_times["PARENT_AND_CHILD"] == INSIDE
    assert modified_times["FOREIGN_PARENT"] is None

    batch_sizes = [
        [count for _, _, count, _ in read_step_log(warehouse, step)[1:]]
        for step in (1, 2, 3)
    ]
    assert batch_sizes == [[3, 1, 0], [3, 2], [3, 3, 1, 0]]
    assert read_step_log(warehouse, 3)[0] == (0, "Completed", 0, 7)
    queue = index_rows_by_key(
        warehouse.read("parent_queue"), "stream_id", "business_unit", "processed"
    )
    assert queue == {
        name: ("U1", True) for name, step in EXPECTED_STEPS.items() if step == 2
    }
    assert values(warehouse.read("runs"), "run_id", "status") == [
        (result.run_id, "Succeeded")
    ]
    watermark_rows = values(
        warehouse.read("table_config"), "last_high_water", "last_run_id"
    )
    assert watermark_rows == [(WINDOW_END, result.run_id)]


def test_rows_are_stored_in_step_order(site):
    steps = [row.step for row in run_extract(site(), REQUEST).stored.collect()]
    assert steps == sorted(EXPECTED_STEPS.values())


def test_small_extract_from_many_source_files_writes_one_file(site, tmp_path):
    for name, path, *_ in TREE:
        write_rows(tmp_path / "given", "source_blobs", [blob(name, path)])
    stored_df = run_extract(site(source_blobs=[]), REQUEST).stored
    assert (
        index_rows_by_key(stored_df, "stream_id", "step"),
        len(stored_df.inputFiles()),
    ) == (EXPECTED_STEPS, 1)


def test_full_run_after_delta_adds_only_older_changes(site):
    warehouse = site()
    run_extract(warehouse, REQUEST)
    full_run = run_extract(warehouse, replace(REQUEST, run_type="Full"))
    assert values(full_run.stored, "stream_id") == ["AT_START"]


def test_shared_unit_is_copied_to_each_enabled_tenant_that_lists_it(site):
    configs = [
        config(),
        config("south.dbo.scans"),
        config("west.dbo.scans", tenant_extract=False),
    ]
    warehouse = site(
        table_config=[
            *configs,
            config("east.dbo.scans"),
            config("south.dbo.old", is_active=False),
        ],
        tenant_units=make_unit_rows(
            north=["U2"], south=["U2"], west=["U2"], east=["U7"]
        ),
    )
    result = run_extract(warehouse, REQUEST)
    assert values(result.stored.filter("step = 3"), "tenant") == ["north", "south"]
    skipped_tables = [
        name
        for name, watermark in watermarks(warehouse).items()
        if watermark == WATERMARK
    ]
    assert (skipped_tables, result.status) == (
        ["south.dbo.old", "west.dbo.scans"],
        "Succeeded",
    )

    tenant_run = run_extract(warehouse, replace(REQUEST, tenant="west"))
    assert values(tenant_run.stored, "tenant", "step") == [("west", 2), ("west", 3)]


def test_id_and_timestamp_columns_are_configurable(site):
    template_config = config(
        metadata_id_column="template_id", metadata_modified_on_col="created_on"
    )
    changes = [
        change("ROOT", template_id="at_end", created_on=INSIDE, modified_on=None),
        change("ROOT", template_id="FOREIGN", created_on=WINDOW_START),
        change("ROOT", created_on=INSIDE),
    ]
    inputs = Inputs.of(
        site(table_config=[template_config], blob_metadata=changes).snapshot()
    )
    assert values(Delta(inputs, REQUEST).plan(), "stream_id") == ["AT_END"]


def test_window_overlap_captures_late_arrivals_within_safety_buffer(site):
    arrival_time = RUN_START + timedelta(hours=1)
    changes = [
        change("ROOT", at=WINDOW_END - timedelta(hours=1)),
        change("AT_END", at=WINDOW_END - timedelta(hours=1), captured_at=arrival_time),
        change(
            "AT_START", at=WINDOW_END - timedelta(hours=4), captured_at=arrival_time
        ),
    ]
    warehouse = site(blob_metadata=changes)
    request = replace(REQUEST, point_in_time=True)
    first_run = run_extract(warehouse, request)
    second_run = run_extract(
        warehouse, replace(request, started_at=RUN_START + timedelta(days=7))
    )
    assert [values(run.stored, "stream_id") for run in (first_run, second_run)] == [
        ["ROOT"],
        ["AT_END"],
    ]


def test_single_unit_run_never_advances_watermark(site):
    warehouse = site()
    result = run_extract(warehouse, replace(REQUEST, unit="u2"))
    assert values(result.stored, "stream_id") == ["SECOND_UNIT", "SHARED_FOLDER"]
    catch_up_watermarks(warehouse)
    run_extract(warehouse, replace(REQUEST, run_id=result.run_id))
    assert watermarks(warehouse) == {TABLE: WATERMARK}


def test_refresh_updates_only_stale_rows_in_tables_with_updates_enabled(
    site, either_size
):
    insert_only_table = "north.dbo.frozen"
    modified_times = {
        "ROOT": hour(-1),
        "AT_END": WINDOW_END,
        "UNDER_ROOT": None,
        "SHARED_FOLDER": None,
    }
    warehouse = site(
        table_config=[config(), config(insert_only_table, include_updates=False)],
        target_blobs=[
            held(name, table=table, modified_on=modified_on, file_stream=b"old")
            for name, modified_on in modified_times.items()
            for table in (TABLE, insert_only_table)
        ],
    )
    result = run_extract(warehouse, replace(REQUEST, refresh=True))
    updated = values(
        result.stored.filter("updated_at IS NOT NULL"), "table_name", "file_stream"
    )
    assert updated == [(TABLE, b"ROOT"), (TABLE, b"UNDER_ROOT")]
    keys = values(warehouse.read("target_blobs"), "table_name", "stream_id")
    assert len(keys) == len(set(keys))
    rerun = run_extract(warehouse, replace(REQUEST, refresh=True, run_type="Full"))
    assert set(values(rerun.stored, "stream_id")) == {"AT_START"}


def test_all_ancestors_stops_at_excluded_folder(site):
    request = replace(REQUEST, steps=Steps(parents=all_ancestors))
    plan_df = Delta(Inputs.of(site().snapshot()), request).plan()
    assert index_rows_by_key(plan_df, "stream_id", "step") == EXPECTED_STEPS | {
        "GRANDPARENT": 2
    }
    distances = index_rows_by_key(plan_df, "stream_id", "distance")
    assert [distances[name] for name in ("GRANDPARENT", "PARENT_AND_CHILD")] == [2, 0]


def test_folder_dropped_by_custom_selector_keeps_modified_time_as_parent(site):
    selectors = Steps(
        children=lambda eligible_df, _: eligible_df.filter("false").select(BLOB_KEY)
    )
    plan_df = Delta(
        Inputs.of(site().snapshot()), replace(REQUEST, steps=selectors)
    ).plan()
    assert index_rows_by_key(plan_df, "stream_id", "step") == {
        n: step for n, step in EXPECTED_STEPS.items() if step < 3
    }
    assert (
        index_rows_by_key(plan_df, "stream_id", "modified_on")["PARENT_AND_CHILD"]
        == INSIDE
    )


def test_invalid_requests_and_dry_runs_write_nothing(site, caplog):
    warehouse = site(table_config=[config(tenant_extract=None)])
    for kwargs in ({"mode": "Some"}, {"mode": "SingleTable"}, {"run_type": "DryRun"}):
        with pytest.raises(ValueError):
            run_scheduled(warehouse, **kwargs)
    with pytest.raises(NoEnabledTenantsError):
        run_scheduled(warehouse)
    with caplog.at_level(logging.INFO, "ferryline"):
        assert (
            run_scheduled(warehouse, tenant="north", dry_run=True, started_at=RUN_START)
            is None
        )
    assert (
        f"{TABLE} step 3, after {WINDOW_START} through {WINDOW_END}: 7 rows"
        in caplog.text
    )
    assert warehouse.snapshot().version == 0


def test_run_for_unknown_table_succeeds_as_noop(site):
    warehouse = site()
    run_id = run_scheduled(
        warehouse, "SingleTable", "north.dbo.none", started_at=RUN_START
    )
    assert values(warehouse.read("runs"), "run_id", "status") == [(run_id, "Succeeded")]
    assert (read_target_steps(warehouse), watermarks(warehouse)) == (
        HELD,
        {TABLE: WATERMARK},
    )


def test_resume_after_crash_between_write_and_watermark_update_is_idempotent(
    site, monkeypatch
):
    def simulate_crash(_):
        raise KeyboardInterrupt

    warehouse = site()
    request = replace(REQUEST, run_id="R")
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(RunJournal, "close", simulate_crash)
        run_extract(warehouse, request)
    assert values(warehouse.read("runs"), "status") == ["InProgress"]
    assert watermarks(warehouse) == {TABLE: WATERMARK}

    run_extract(warehouse, replace(request, started_at=RUN_START + timedelta(days=2)))
    assert read_target_steps(warehouse) == EXPECTED_STEPS | HELD
    assert watermarks(warehouse) == {TABLE: WINDOW_END}
    assert values(warehouse.read("runs"), "run_id", "status") == [("R", "Succeeded")]
    assert sum(values(warehouse.read("run_steps"), "rows_processed")) == len(
        EXPECTED_STEPS
    )


def test_resume_with_only_run_id_matches_uninterrupted_run(
    spark, site, tmp_path, monkeypatch
):
    def simulate_crash(*_):
        raise KeyboardInterrupt

    options = {
        "refresh": True,
        "steps": Steps(parents=all_ancestors),
        "lookback": Lookback(7),
    }
    request = replace(
        REQUEST, run_id="R", point_in_time=True, constraints=[UNIQUE_NAME], **options
    )
    warehouse = site(table_config=[config(last_high_water=None)])
    baseline_warehouse = Warehouse.create(
        spark, str(tmp_path / "unbroken"), str(tmp_path / "given")
    )
    expected_df = run_extract(baseline_warehouse, request).stored
    assert values(expected_df.dropna(subset="updated_at"), "stream_id") == [
        "HELD_FILE",
        "HELD_ROOT",
    ]

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Delta, "store", simulate_crash)
        run_extract(warehouse, request)
    for conflicting_options in (
        {"barred": ["ROOT"]},
        {"unit": "U1"},
        {"run_type": "Full"},
    ):
        with pytest.raises(ValueError, match="run R has"):
            run_extract(warehouse, ExtractRequest(run_id="R", **conflicting_options))
    assert values(run_extract(warehouse, ExtractRequest(run_id="R")).stored) == values(
        expected_df
    )


def test_run_by_source_preserves_completed_sources_after_crash(site):
    interruptions = [KeyboardInterrupt]

    def die_on_mail(eligible_df, blobs_df):
        if interruptions and not blobs_df.filter("source_table = 'mail'").isEmpty():
            raise interruptions.pop()
        return eligible_children(eligible_df, blobs_df)

    warehouse = site(
        table_config=[
            config(NORTH_TABLES[0]),
            config(NORTH_TABLES[1], source_table="mail"),
            config(NORTH_TABLES[2]),
        ],
        source_blobs=[blob("ROOT"), blob("AT_END", source_table="mail")],
    )
    request = replace(
        REQUEST, run_id="R", by_source=True, steps=Steps(children=die_on_mail)
    )
    with pytest.raises(KeyboardInterrupt):
        run_extract(warehouse, request)
    assert list(watermarks(warehouse).values()) == [WINDOW_END, WATERMARK, WINDOW_END]

    with pytest.raises(ValueError, match="die_on_mail, which has to be passed again"):
        run_extract(warehouse, ExtractRequest(run_id="R"))
    resumed_run = run_extract(warehouse, request)
    assert values(resumed_run.stored, *BLOB_KEY) == [(NORTH_TABLES[1], "AT_END")]
    assert read_step_log(warehouse, 1)[:3] == [(0, "Completed", 0, 1)] * 3
    assert set(watermarks(warehouse).values()) == {WINDOW_END}


def test_resume_reuses_window_skips_completed_steps_and_continues_log(site):
    logged_window = {"window_start": hour(-1), "window_end": hour(1)}
    warehouse = site(
        runs=[header("R"), header("OTHER")],
        run_steps=[
            make_log_row("R", 1, 0, "Completed", **logged_window),
            make_log_row(
                "R",
                2,
                1,
                "InProgress",
                rows_processed=3,
                total_rows_processed=3,
                **logged_window,
            ),
        ],
        parent_queue=[make_queue_entry("R", "SHARED_FOLDER")],
    )
    result = run_extract(warehouse, replace(REQUEST, run_id="r"))

    expected = {name: step for name, step in EXPECTED_STEPS.items() if step > 1} | {
        "ROOT_AND_PARENT": 2
    }
    assert index_rows_by_key(result.stored, "stream_id", "step") == expected
    assert read_step_log(warehouse, 1) == [(0, "Completed", 0, 0)]
    assert [(batch, total) for batch, *_, total in read_step_log(warehouse, 2)] == [
        (0, 9),
        (1, 3),
        (2, 6),
        (3, 9),
    ]
    assert all(
        index_rows_by_key(
            warehouse.read("parent_queue"), "stream_id", "processed"
        ).values()
    )
    assert watermarks(warehouse) == {TABLE: hour(1)}
    statuses = index_rows_by_key(warehouse.read("runs"), "run_id", "status")
    assert statuses == {"R": "Succeeded", "OTHER": "InProgress"}

    tables = ("target_blobs", "run_steps", "parent_queue", "table_config")
    rows_before = [values(warehouse.read(name)) for name in tables]
    run_extract(warehouse, replace(REQUEST, run_id="R"))
    assert [values(warehouse.read(name)) for name in tables] == rows_before


def test_fatal_error_skips_later_tables_and_resume_completes_them(site, spark):
    configs = [config(name) for name in NORTH_TABLES]
    invalid_configs = [row | {"metadata_id_column": "gone"} for row in configs]
    warehouse = site(
        table_config=[invalid_configs[0], configs[1], invalid_configs[2], configs[3]],
        error_rules=[make_error_rule(1, False, applies_to_table=NORTH_TABLES[0])],
    )
    with pytest.raises(ExtractFailed, match="Unknown column") as exc_info:
        run_extract(warehouse, REQUEST)

    assert read_failures(warehouse) == [
        (NORTH_TABLES[0], 1, "FailedNonFatal"),
        (NORTH_TABLES[2], 1, "Failed"),
    ]
    errors = values(
        warehouse.read("run_errors"), "error_id", "error_number", "error_scope"
    )
    assert errors == [(1, 207, "Row"), (2, 207, "Batch")]
    assert list(watermarks(warehouse).values()) == [
        WATERMARK,
        WINDOW_END,
        WATERMARK,
        WATERMARK,
    ]
    copied_df = warehouse.read("target_blobs").filter("step IS NOT NULL")
    assert set(values(copied_df, "table_name")) == {NORTH_TABLES[1]}
    run_rows = values(warehouse.read("runs"), "status", "error_message")
    assert run_rows == [("Failed", "Unknown column")]

    with warehouse.update() as draft:
        draft.replace(
            "table_config",
            frame(spark, "table_config", [invalid_configs[0], *configs[1:]]),
        )
    resumed_run = run_extract(warehouse, replace(REQUEST, run_id=exc_info.value.run_id))
    assert resumed_run.status == "SucceededWithErrors"
    assert set(values(resumed_run.stored, "table_name")) == set(NORTH_TABLES[2:])
    keys = values(warehouse.read("run_steps"), *BATCH_KEY)
    assert len(keys) == len(set(keys))
    assert values(warehouse.read("run_errors"), "error_id") == [1, 2, 3]


def test_table_names_and_unit_list_are_validated_before_copying(site):
    warehouse = site(
        table_config=[config("south..scans"), config("south.dbo.scans")],
        error_rules=[make_error_rule(1, False, error_number=50000, applies_to_step=0)],
    )
    assert (
        run_extract(warehouse, replace(REQUEST, tenant="south")).status
        == "SucceededWithErrors"
    )
    assert values(warehouse.read("run_errors"), "error_message") == [
        "No three-part target for 'south..scans'.",
        "Unit list missing in south for 'south.dbo.scans'.",
    ]
    assert set(watermarks(warehouse).values()) == {WATERMARK}


@pytest.mark.parametrize(
    "fault, number, keep_going",
    [
        ({"source_table": "scans_old"}, 208, False),
        ({"metadata_table": "meta_old"}, 208, True),
        ({"target_database": "unlisted"}, 50000, False),
    ],
)
def test_config_with_unknown_object_fails_without_advancing_watermark(
    site, fault, number, keep_going
):
    warehouse = site(
        table_config=[
            config(NORTH_TABLES[0]),
            config(NORTH_TABLES[1], **fault),
            config(NORTH_TABLES[2]),
        ]
    )
    if keep_going:
        assert (
            run_extract(warehouse, replace(REQUEST, keep_going=True)).status == "Failed"
        )
    else:
        with pytest.raises(ExtractFailed, match=next(iter(fault.values()))):
            run_extract(warehouse, REQUEST)
    runs_df = warehouse.read("runs")
    errors_df = warehouse.read("run_errors")
    assert values(errors_df, "table_name", "error_number") == [
        (NORTH_TABLES[1], number)
    ]
    assert [(table, status) for table, _, status in read_failures(warehouse)] == [
        (NORTH_TABLES[1], "Failed")
    ]
    last_table_watermark = WINDOW_END if keep_going else WATERMARK
    assert list(watermarks(warehouse).values()) == [
        WINDOW_END,
        WATERMARK,
        last_table_watermark,
    ]
    outcomes_df = run_outcomes(
        runs_df, errors_df, ErrorClassifier(warehouse.read("error_rules"))
    )
    assert values(runs_df, "status") == values(outcomes_df, "outcome") == ["Failed"]


def test_source_existence_check_scans_only_tables_without_changes(site, monkeypatch):
    calls = []

    def spy_setup_faults(tables_df, units_df, blobs_df, metadata_df, checks):
        calls.append((values(blobs_df), metadata_df.inputFiles()))
        return with_setup_faults(tables_df, units_df, blobs_df, metadata_df, checks)

    monkeypatch.setattr(copier, "with_setup_faults", spy_setup_faults)
    unchanged = config(NORTH_TABLES[1], source_table="mail")
    missing = config(NORTH_TABLES[2], source_table="typo")
    warehouse = site(
        table_config=[config(NORTH_TABLES[0]), unchanged, missing],
        source_blobs=[
            blob("ROOT"),
            blob("AT_END"),
            blob("UNCHANGED", source_table="mail"),
        ],
    )
    run_extract(warehouse, replace(REQUEST, keep_going=True))
    # "scans" appears once because it comes from its config rather than from its two blobs.
    assert calls == [(["mail", "scans"], [])]
    assert values(warehouse.read("run_errors"), "error_message") == [
        "Unknown object 'typo'."
    ]
    assert list(watermarks(warehouse).values()) == [WINDOW_END, WINDOW_END, WATERMARK]


def test_failed_plan_is_reported_and_not_recomputed(site):
    raised_errors = []

    def failing_selector(*_):
        raised_errors.append(RuntimeError("a failure made up for the test"))
        raise raised_errors[-1]

    warehouse = site()
    with pytest.raises(ExtractFailed) as exc_info:
        run_extract(warehouse, replace(REQUEST, steps=Steps(children=failing_selector)))
    assert raised_errors == [exc_info.value.__cause__]
    assert watermarks(warehouse) == {TABLE: WATERMARK}


def test_new_source_file_missing_content_column_raises_schema_mismatch(site, tmp_path):
    warehouse = site()
    file_path = write_rows(tmp_path / "given", "source_blobs", [blob("NO_BLOB")])
    pq.write_table(pq.read_table(file_path).drop_columns("file_stream"), file_path)
    with pytest.raises(
        SchemaMismatch, match="part-001.parquet: file_stream is missing"
    ):
        run_extract(warehouse, REQUEST)
    assert warehouse.snapshot().version == 0


def test_corrupt_source_file_fails_run(site, tmp_path):
    warehouse = site()
    # Corrupt bytes near the start of the file so the Parquet footer stays readable.
    file_path = tmp_path / "given/source_blobs.parquet/part-000.parquet"
    content = file_path.read_bytes()
    file_path.write_bytes(content[:4] + bytes(800) + content[804:])
    with pytest.raises(ExtractFailed):
        run_extract(warehouse, REQUEST)
    assert values(warehouse.read("run_errors"), "table_name", "error_number") == [
        (TABLE, 824)
    ]
    assert values(warehouse.read("runs"), "status") == ["Failed"]
    assert watermarks(warehouse) == {TABLE: WATERMARK}


def test_attached_metadata_tables_use_their_own_column_names(site, tmp_path):
    def make_metadata_config(name, metadata_table, id_column, time_column):
        column_mapping = {
            "metadata_id_column": id_column,
            "metadata_modified_on_col": time_column,
        }
        return config(name, metadata_table=metadata_table, **column_mapping)

    attached_tables = {
        "uploads": {
            "Upload.Ref": ["root", "at_end"],
            "Saved At": [INSIDE, WINDOW_START],
        },
        "letters": {
            "id": ["AT_END", None],
            "sent": [INSIDE.replace(tzinfo=timezone.utc)] * 2,
        },
    }
    warehouse = site(
        table_config=[
            make_metadata_config(NORTH_TABLES[0], "uploads", "Upload.Ref", "Saved At"),
            make_metadata_config(NORTH_TABLES[1], "letters", "id", "sent"),
            config(NORTH_TABLES[2]),
            make_metadata_config(
                NORTH_TABLES[3], "letters", "record_id", "modified_on"
            ),
        ]
    )
    for name, columns in attached_tables.items():
        pq.write_table(
            pa.table(columns | {"business_unit": ["u1"] * 2}), tmp_path / name
        )
        setup.attach_metadata(warehouse, name, str(tmp_path / name))
    stored_df = run_extract(warehouse, replace(REQUEST, keep_going=True)).stored

    from_attached_df = stored_df.filter(col("table_name") != NORTH_TABLES[2])
    assert values(from_attached_df, *BLOB_KEY, "modified_on") == [
        (NORTH_TABLES[0], "ROOT", INSIDE),
        (NORTH_TABLES[1], "AT_END", INSIDE),
    ]
    assert values(warehouse.read("run_errors"), "table_name", "error_number") == [
        (NORTH_TABLES[3], 207)
    ]
    assert (
        values(warehouse.read("table_config"), "table_name", "metadata_id_column")[0][1]
        == "Upload.Ref"
    )
    assert list(watermarks(warehouse).values()) == [WINDOW_END] * 3 + [WATERMARK]


def test_single_table_report_has_null_step_for_rows_from_earlier_runs(
    spark, site, tmp_path
):
    site(target_blobs=[held("ROOT", run_id="EARLIER", step=1)])
    steps = index_rows_by_key(
        extract_single_table(spark, str(tmp_path / "given"), TABLE), "stream_id", "step"
    )
    assert (steps["ROOT"], steps["AT_END"]) == (None, 1)


@pytest.mark.parametrize("scope, batches", [("Table", [0]), ("Batch", [1, 2])])
def test_write_failure_is_attributed_to_step_and_classified_by_error_number(
    site, monkeypatch, scope, batches
):
    def conform_with_disk_full_error(df, name):
        """The message is made up for the test."""
        if name == "target_blobs":
            should_succeed = expr(f"table_name <> '{NORTH_TABLES[0]}' OR step <> 2")
            error_expr = raise_error("No space left on device")
            df = df.withColumn(
                "name", when(should_succeed, col("name")).otherwise(error_expr)
            )
        return original_conform(df, name)

    original_conform = layout.conform
    rules = [
        make_error_rule(1, False, error_number=1105, applies_to_step=2)
        | {"error_scope": scope}
    ]
    warehouse = site(
        table_config=[config(name) for name in NORTH_TABLES[:2]], error_rules=rules
    )
    with monkeypatch.context() as patch:
        patch.setattr(layout, "conform", conform_with_disk_full_error)
        first_run = run_extract(warehouse, REQUEST)
    assert (first_run.status, read_failures(warehouse)) == (
        "SucceededWithErrors",
        [(NORTH_TABLES[0], 2, "FailedNonFatal")],
    )
    errors = values(warehouse.read("run_errors"), *BATCH_KEY[2:], "error_number")
    assert errors == [(2, batch, 1105) for batch in batches]
    assert list(watermarks(warehouse).values()) == [WATERMARK, WINDOW_END]

    retried_df = run_extract(warehouse, REQUEST).stored
    assert set(values(retried_df, "table_name", "step")) == {
        (NORTH_TABLES[0], 2),
        (NORTH_TABLES[0], 3),
    }
    recovered_df, baseline_df = (
        warehouse.read("target_blobs").filter(col("table_name") == table)
        for table in NORTH_TABLES[:2]
    )
    assert index_rows_by_key(recovered_df, "stream_id", "step") == index_rows_by_key(
        baseline_df, "stream_id", "step"
    )


@pytest.mark.parametrize(
    "spoil, complaint",
    [
        (
            lambda df: df.filter("stream_id <> 'ROOT'"),
            "16 rows were due, but 15 were written",
        ),
        (
            lambda df: df.replace("ROOT", "AT_END"),
            "16 rows were due, but 16 others were",
        ),
    ],
    ids=["lost", "swapped"],
)
def test_write_mismatch_fails_run_without_advancing_watermark(
    site, monkeypatch, spoil, complaint
):
    def lossy_conform(df, name):
        return original_conform(spoil(df) if name == "target_blobs" else df, name)

    warehouse = site(error_rules=[make_error_rule(1, False)])
    original_conform = layout.conform
    with monkeypatch.context() as patch, pytest.raises(ExtractFailed, match=complaint):
        patch.setattr(layout, "conform", lossy_conform)
        run_extract(warehouse, REQUEST)
    assert (read_target_steps(warehouse), watermarks(warehouse)) == (
        HELD,
        {TABLE: WATERMARK},
    )
    assert values(warehouse.read("run_steps"), "status", "total_rows_processed") == [
        ("Failed", 0)
    ]
    assert values(warehouse.read("runs"), "status") == ["Failed"]


def inject_write_failures(patch, messages_by_id):
    """Make the write of some blobs fail, each with a message that is made up for the test."""

    def failing_conform(df, name):
        for blob_id, message in (
            messages_by_id.items() if name == "target_blobs" else ()
        ):
            error_expr = when(col("stream_id") == blob_id, raise_error(message))
            df = df.withColumn("name", error_expr.otherwise(col("name")))
        return original_conform(df, name)

    original_conform = layout.conform
    patch.setattr(layout, "conform", failing_conform)


SKIP_BAD_BLOCKS = make_error_rule(1, False, message_pattern="%bad block%") | {
    "error_scope": "Batch"
}


def test_write_failure_skips_only_affected_batch(site, monkeypatch):
    warehouse = site(error_rules=[SKIP_BAD_BLOCKS])
    with monkeypatch.context() as patch:
        inject_write_failures(patch, {"UNDER_BARRED": "bad block"})
        first_run = run_extract(warehouse, replace(REQUEST, batch_size=2))
    assert values(warehouse.read("run_errors"), *BATCH_KEY[2:], "error_scope") == [
        (3, 2, "Batch")
    ]
    assert set(EXPECTED_STEPS) - set(read_target_steps(warehouse)) == {
        "SECOND_UNIT",
        "UNDER_BARRED",
    }
    assert read_step_log(warehouse, 3) == [
        (1, "InProgress", 2, 2),
        (2, "Error", 0, 2),
        (3, "InProgress", 2, 4),
        (4, "InProgress", 1, 5),
        (999999, "FailedNonFatal", 0, 5),
    ]
    assert (first_run.status, watermarks(warehouse)) == (
        "SucceededWithErrors",
        {TABLE: WATERMARK},
    )

    retried_df = run_extract(warehouse, ExtractRequest(run_id=first_run.run_id)).stored
    assert values(retried_df, "stream_id") == ["SECOND_UNIT", "UNDER_BARRED"]
    assert values(warehouse.read("target_blobs"), "stream_id") == sorted(
        EXPECTED_STEPS | HELD
    )
    assert watermarks(warehouse) == {TABLE: WINDOW_END}
    assert read_step_log(warehouse, 3)[0] == (0, "Completed", 0, 7)


def test_step_is_deferred_after_max_failed_batches(site, monkeypatch):
    warehouse = site(error_rules=[SKIP_BAD_BLOCKS])
    inject_write_failures(monkeypatch, {"UNDER_BARRED": "bad block"})
    result = run_extract(
        warehouse, replace(REQUEST, batch_size=2, max_failed_batches=1)
    )
    assert values(result.stored.filter("step = 3"), "stream_id") == [
        "DEEP_FILE",
        "LOWER_CASE_UNIT",
    ]
    assert read_step_log(warehouse, 3)[-1] == (999999, "FailedNonFatal", 0, 2)
    assert watermarks(warehouse) == {TABLE: WATERMARK}


def test_fatal_error_in_later_batch_aborts_run(site, monkeypatch):
    def failing_store(delta, draft, plan):
        """The messages are made up for the test."""
        for blob_id, message in [
            ("UNDER_BARRED", "bad block"),
            ("UNDER_CHILD", "no rule fits"),
        ]:
            plan.frame.select(
                assert_true(col("stream_id") != blob_id, message)
            ).collect()
        original_store(delta, draft, plan)

    warehouse = site(error_rules=[SKIP_BAD_BLOCKS])
    original_store = Delta.store
    monkeypatch.setattr(Delta, "store", failing_store)
    with pytest.raises(ExtractFailed, match="no rule fits"):
        run_extract(warehouse, replace(REQUEST, batch_size=2))
    assert values(warehouse.read("run_errors"), "batch_number") == [2, 3]
    assert read_step_log(warehouse, 3)[-1] == (999999, "Failed", 0, 2)
    assert values(warehouse.read("runs"), "status") == ["Failed"]
    assert watermarks(warehouse) == {TABLE: WATERMARK}


def make_failing_steps(table):
    """Steps whose Spark job fails, with a message made up for the test, on one table's rows."""

    def select_children(eligible_df, blobs_df):
        assertion = assert_true(col("table_name") != table, "Read timed out")
        return eligible_children(eligible_df, blobs_df).filter(assertion.isNull())

    return Steps(children=select_children)


def test_non_fatal_job_failure_is_attributed_to_its_table(site):
    warehouse = site(
        table_config=[config(name) for name in NORTH_TABLES],
        error_rules=[make_error_rule(1, False, message_pattern="%timed out%")],
    )
    result = run_extract(
        warehouse, replace(REQUEST, steps=make_failing_steps(NORTH_TABLES[1]))
    )
    assert (result.status, read_failures(warehouse)) == (
        "SucceededWithErrors",
        [(NORTH_TABLES[1], 0, "FailedNonFatal")],
    )
    assert list(watermarks(warehouse).values()) == [
        WINDOW_END,
        WATERMARK,
        WINDOW_END,
        WINDOW_END,
    ]
    assert set(values(result.stored, "table_name")) == set(NORTH_TABLES) - {
        NORTH_TABLES[1]
    }


def test_job_failure_without_matching_error_rule_fails_run(site):
    warehouse = site(table_config=[config(name) for name in NORTH_TABLES])
    with pytest.raises(ExtractFailed, match="Read timed out") as exc_info:
        run_extract(
            warehouse, replace(REQUEST, steps=make_failing_steps(NORTH_TABLES[1]))
        )
    assert exc_info.value.__cause__ is not None
    assert values(warehouse.read("runs"), "status") == ["Failed"]
    assert warehouse.read("run_errors").count() == 1
    assert (read_target_steps(warehouse), set(watermarks(warehouse).values())) == (
        HELD,
        {WATERMARK},
    )


def test_rejected_batches_are_skipped_and_retried_on_resume(spark, site, either_size):
    warehouse = site(error_rules=[make_error_rule(1, False, error_number=547)])
    first_run = run_extract(
        warehouse, replace(REQUEST, batch_size=2, constraints=[PARENT_FOREIGN_KEY])
    )

    errors = values(
        warehouse.read("run_errors"), "error_id", *BATCH_KEY[2:], "source_key"
    )
    assert errors == [(1, 2, 1, "DEEP_PARENT"), (2, 3, 2, "UNDER_BARRED")]
    rejected_ids = {"ABOVE_HELD", "DEEP_PARENT", "SECOND_UNIT", "UNDER_BARRED"}
    assert set(EXPECTED_STEPS) - set(read_target_steps(warehouse)) == rejected_ids | {
        "DEEP_FILE"
    }
    assert read_step_log(warehouse, 3) == [
        (1, "InProgress", 1, 1),
        (2, "Error", 0, 1),
        (3, "InProgress", 2, 3),
        (4, "InProgress", 1, 4),
        (999999, "FailedNonFatal", 0, 4),
    ]
    pending_df = warehouse.read("parent_queue").filter("NOT processed")
    assert values(pending_df, "stream_id") == ["ABOVE_HELD", "DEEP_PARENT"]
    catch_up_watermarks(warehouse)
    assert (first_run.status, watermarks(warehouse)) == (
        "SucceededWithErrors",
        {TABLE: WATERMARK},
    )

    missing_parents = {"GRANDPARENT": "/10/", "BARRED": "/12/"}
    with warehouse.update() as draft:
        draft.append(
            "target_blobs",
            frame(
                spark,
                "target_blobs",
                map(held, missing_parents, missing_parents.values()),
            ),
        )
    run_extract(warehouse, ExtractRequest(run_id=first_run.run_id))
    assert read_target_steps(warehouse) == EXPECTED_STEPS | HELD | dict.fromkeys(
        missing_parents
    )
    assert watermarks(warehouse) == {TABLE: WINDOW_END}
    assert read_step_log(warehouse, 3)[0] == (0, "Completed", 0, 7)


def test_recovery_query_stores_every_row_by_the_second_attempt(spark, site, tmp_path):
    rows = [
        blob("ROOT"),
        blob("ORPHAN", "/99/1/", name=None),
        blob("BESIDE", "/ROOT/1/"),
    ]
    changes = [change(row["stream_id"]) for row in rows]
    site(
        source_blobs=rows,
        blob_metadata=changes * 2,
        error_rules=[make_error_rule(1, False)],
    )
    result_df = extract_batch_error_recovery(spark, str(tmp_path / "given"))
    attempts = index_rows_by_key(result_df, "stream_id", "attempt", "error_number")
    assert attempts == {"ROOT": (1, None), "BESIDE": (2, None), "ORPHAN": (2, 547)}


def test_fatal_constraint_violation_skips_current_and_later_tables(site):
    warehouse = site(
        table_config=[config(name) for name in NORTH_TABLES[:3]],
        target_blobs=[held("SQUATTER", table=NORTH_TABLES[1], name="Root")],
    )
    with pytest.raises(ExtractFailed, match="Name of 'ROOT' is already stored"):
        run_extract(warehouse, replace(REQUEST, constraints=[UNIQUE_NAME]))
    assert read_failures(warehouse) == [(NORTH_TABLES[1], 1, "Failed")]
    assert list(watermarks(warehouse).values()) == [WINDOW_END, WATERMARK, WATERMARK]
    copied_df = warehouse.read("target_blobs").filter("step IS NOT NULL")
    assert set(values(copied_df, "table_name")) == {NORTH_TABLES[0]}


def test_satisfied_constraint_does_not_affect_output(site):
    name_not_null = Constraint(
        515, "'%s' of '%s' has no name.", lambda df, _: df.filter("name IS NULL")
    )
    warehouse = site()
    assert (
        run_extract(warehouse, replace(REQUEST, constraints=[name_not_null])).status
        == "Succeeded"
    )
    assert read_target_steps(warehouse) == EXPECTED_STEPS | HELD


def test_enqueue_and_drain_are_idempotent(site, either_size):
    stale_entries = [
        make_queue_entry("OLD", name)
        for name in ("SHARED_FOLDER", "HELD_FOLDER", "DELETED")
    ]
    warehouse = site(
        parent_queue=[
            *stale_entries,
            make_queue_entry("R", "ABOVE_HELD", processed=True),
        ]
    )

    enqueued = index_rows_by_key(
        enqueue_parents(warehouse, "R", REQUEST), "stream_id", "eligible_children"
    )
    assert enqueued == dict(
        SHARED_FOLDER=2, DEEP_PARENT=1, FOREIGN_PARENT=1, PARENT_AND_CHILD=1
    )
    assert enqueue_parents(warehouse, "R", REQUEST).isEmpty()

    outcomes = index_rows_by_key(drain_queue(warehouse), "stream_id", "outcome")
    assert outcomes == dict.fromkeys(enqueued, "loaded") | {
        "HELD_FOLDER": "held",
        "DELETED": "absent",
    }
    assert values(warehouse.read("parent_queue"), "processed") == [True] * 8
    assert drain_queue(warehouse).isEmpty()
    assert read_target_steps(warehouse) == dict.fromkeys(enqueued, 2) | HELD
