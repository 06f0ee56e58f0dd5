"""Test audits of the source store and tenant target tables, using rows built for each case."""

from ferryline.operators import audits
from ferryline.operators.configs import validate_configs
from ferryline.operators.units import tenant_overlap, unlisted_units
from tests.support import (
    INSIDE,
    TABLE,
    blob,
    change,
    config,
    frame,
    held,
    hour,
    make_log_row,
    index_rows_by_key,
    make_staged_row,
    make_unit_rows,
    values,
)


def tables(spark, **rows_by_table):
    return [
        frame(spark, table_name, rows) for table_name, rows in rows_by_table.items()
    ]


def test_inspect_blobs_reports_first_problem_per_blob(spark, either_size):
    rows = [
        blob("FOLDER", "/1/", is_directory=True, file_stream=None),
        blob("SOUND", "/1/1/"),
        blob("absent_parent", "/1/2/", source_table="mail", name=None),
        blob("no_name", name=None, file_stream=None),
        blob("no_content", file_stream=None),
        blob("empty_file", file_stream=b""),
    ]
    audit_df = audits.inspect_blobs(frame(spark, "source_blobs", rows))
    for stream_id, problem in values(audit_df, "stream_id", "problem"):
        assert problem == (stream_id if stream_id.islower() else None)


def test_compare_with_source_reports_first_drift_type_per_row(spark):
    overrides = {
        "none": {"last_access_time": INSIDE},
        "content": {"file_stream": b"", "name": "other"},
        "location": {"name": None, "is_hidden": True},
        "attributes": {"last_write_time": INSIDE},
    }
    drift_df = audits.compare_with_source(
        *tables(
            spark,
            target_blobs=[
                held("gone"),
                *(held(name, file_stream=None) | overrides[name] for name in overrides),
            ],
            source_blobs=[blob(name, file_stream=None) for name in overrides],
        )
    )
    assert index_rows_by_key(drift_df, "stream_id", "drift") == {
        name: name for name in ["gone", *overrides]
    }


def test_coverage_counts_each_file_once(spark):
    coverage_df = audits.file_coverage(
        *tables(
            spark,
            source_blobs=[
                *map(blob, ["A", "BB", "CCC"]),
                blob("DDDD", source_table="mail"),
            ],
            blob_metadata=[
                change("a", "u1", None),
                change("A", "U9"),
                change("BB", "U2"),
            ],
            table_config=[
                config(metadata_modified_on_col="typo"),
                config("south.dbo.scans"),
            ],
            tenant_units=make_unit_rows(north=["U1"], unconfigured=["U2"]),
        )
    )
    assert index_rows_by_key(coverage_df, "coverage", "file_count", "total_bytes") == {
        "routed": (1, 1),
        "no_tenant": (1, 2),
        "no_metadata": (1, 3),
        "no_config": (1, 4),
    }


def test_foreign_rows_excludes_owned_blobs_and_their_direct_parents(spark, either_size):
    paths = {
        "GRANDPARENT": "/1/",
        "PARENT": "/1/1/",
        "OWNED": "/1/1/1/",
        "FOREIGN": "/2/",
    }
    foreign_df = audits.foreign_rows(
        *tables(
            spark,
            target_blobs=[
                *map(held, [*paths, "GONE"]),
                held("FOREIGN", table="no.such.config"),
            ],
            table_config=[config(is_active=False)],
            tenant_units=make_unit_rows(north=["U1"]),
            blob_metadata=[change("owned", at=None), change("FOREIGN", "U9")],
            source_blobs=[blob(name, path) for name, path in paths.items()],
        )
    )
    assert index_rows_by_key(foreign_df, "stream_id", "table_name") == {
        "GRANDPARENT": TABLE,
        "FOREIGN": TABLE,
    }


def test_reports_undelivered_changes_up_to_watermark(spark):
    change_hours = {
        "TOO_EARLY": 0,
        "NEVER": 9,
        "STALE": 5,
        "STAGED": 5,
        "HELD": 5,
        "NOT_DUE": 10,
    }
    *input_dfs, target_df, staged_df = tables(
        spark,
        table_config=[config(last_high_water=hour(9))],
        tenant_units=make_unit_rows(north=["U1"]),
        blob_metadata=[
            change(name, at=hour(offset)) for name, offset in change_hours.items()
        ],
        source_blobs=map(blob, change_hours),
        target_blobs=[
            held("HELD", modified_on=hour(6)),
            held("STALE", modified_on=hour(4)),
        ],
        staged_blobs=[
            make_staged_row("STAGED", 1, modified_on=hour(5)),
            make_staged_row("STALE", 1),
        ],
    )
    undelivered_df = audits.find_undelivered_changes(
        *input_dfs, [target_df, staged_df], since=hour(0)
    )
    assert index_rows_by_key(undelivered_df, "stream_id", "shipped_on") == {
        "NEVER": None,
        "STALE": hour(4),
    }


def test_gap_excludes_start_and_includes_end(spark, either_size):
    steps = [
        make_log_row(
            f"R{start}",
            3,
            0,
            "Completed",
            window_start=hour(start),
            window_end=hour(end),
        )
        for start, end in [(0, 10), (20, 30), (31, 40), (50, 60)]
    ]
    changes = [change("BUSY", at=hour(offset)) for offset in [*range(26), 15, 15]]
    gaps_df = audits.changes_in_gaps(
        *tables(
            spark,
            run_steps=steps,
            table_config=[config()],
            tenant_units=make_unit_rows(north=["U1"]),
            blob_metadata=[
                *changes,
                change("A", at=hour(11)),
                change("B", at=hour(50)),
            ],
        )
    )
    assert values(gaps_df.drop("table_name")) == [
        (hour(10), hour(20), 13, 2),
        (hour(30), hour(31), 0, 0),
        (hour(40), hour(50), 1, 1),
    ]


def test_reports_tenant_overlap_and_unlisted_units(spark):
    units_by_record = {
        "SHARED": ["U1", "U1"],
        "MOVED": ["U2", "u3"],
        "BOTH": ["U1", "U3"],
        "X": ["", None],
    }
    metadata_df, units_df = tables(
        spark,
        blob_metadata=[
            change(record_id, unit)
            for record_id in units_by_record
            for unit in units_by_record[record_id]
        ],
        tenant_units=make_unit_rows(a=["U1", "u1", "U2", None], b=["U1"], c=["U3"]),
    )
    assert values(tenant_overlap(metadata_df, units_df)) == [
        ("a", "b", 2, 2, 0),
        ("a", "c", 2, 0, 2),
        ("b", "c", 1, 0, 1),
    ]
    assert values(unlisted_units(metadata_df, units_df), "business_unit") == [None, ""]


def test_each_invalid_config_fails_only_the_expected_check(spark):
    overrides_by_check = {
        "name_ok": {"target_table": "other"},
        "columns_ok": {"metadata_id_column": "Record_Id"},
        "has_source": {"source_table": "typo"},
        "has_metadata": {"metadata_table": "typo"},
    }
    invalid_configs = [
        config(f"north.dbo.{check}", **overrides)
        for check, overrides in overrides_by_check.items()
    ]
    validation_df = validate_configs(
        *tables(
            spark,
            table_config=[*invalid_configs, config("south.dbo.has_units"), config()],
            tenant_units=make_unit_rows(north=["U1"], south=[None]),
            source_blobs=[blob("A")],
            blob_metadata=[change("A")],
        )
    )
    for row in validation_df.collect():
        failed_checks = {name for name, value in row.asDict().items() if value is False}
        assert failed_checks == (
            set() if row.table_name == TABLE else {row.name_table, "is_valid"}
        )
