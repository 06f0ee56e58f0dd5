"""Tests that sizing estimates match exact results within their documented error bounds."""

import random
from datetime import timedelta

import pytest
from pyspark.sql.functions import explode, lit, sequence

from ferryline.operators import sizing
from ferryline.queries.sizing import (
    approx_capture_lag,
    approx_delta_size,
    approx_payload_sizes,
)
from tests.support import (
    INSIDE,
    blob,
    change,
    frame,
    hour,
    make_log_row,
    run_sql,
    make_unit_rows,
    values,
    write_rows,
)


def assert_quantiles(estimates, sorted_values):
    tolerance = len(sorted_values) / 1000 + 1
    for estimate, percentile in zip(estimates, sizing.PERCENTILES, strict=True):
        ranks = [
            rank for rank, value in enumerate(sorted_values, 1) if value == estimate
        ]
        assert any(
            abs(rank - percentile * len(sorted_values) / 100) <= tolerance
            for rank in ranks
        )


def test_payload_sizes_include_empty_payloads_and_exclude_nulls(spark, tmp_path):
    payloads = [None, b"", b"", *(b"x" * size for size in range(1, 99))]
    write_rows(
        tmp_path,
        "source_blobs",
        [blob("B", file_stream=payload) for payload in payloads],
    )
    assert values(approx_payload_sizes(spark, tmp_path)) == [
        ("scans", 100, 4851, 98, 48, 88, 97)
    ]


def test_capture_lag_is_floored_to_seconds(spark, tmp_path):
    lags = [-0.5, -0.5, 14400.999999, 14401]
    rows = [change("B", captured_at=INSIDE + timedelta(seconds=lag)) for lag in lags]
    write_rows(tmp_path, "blob_metadata", [*rows, change("B", at=None)])
    assert values(approx_capture_lag(spark, tmp_path)) == [
        ("meta_scans", 4, 1, -1, 14401, 14401)
    ]


def test_delta_size_weeks_start_on_monday_and_ids_are_case_insensitive(spark, tmp_path):
    rows = [change("a"), change("A", "u1", hour(167.9)), change("A", at=hour(-0.1))]
    rows += [
        change("A", metadata_table="other"),
        change("A", None),
        change("A", at=None),
    ]
    write_rows(tmp_path, "blob_metadata", rows)
    write_rows(tmp_path, "tenant_units", make_unit_rows(north=["U1", "u1", None]))
    assert values(approx_delta_size(spark, tmp_path)) == [
        ("north", hour(-168).date(), 1, 1),
        ("north", INSIDE.date(), 3, 2),
    ]


def test_approx_distinct_count_is_within_tolerance_at_high_cardinality(spark):
    record_ids = explode(sequence(lit(1), lit(300_000)))
    metadata_df = frame(spark, "blob_metadata", [change("B")]).withColumn(
        "record_id", record_ids
    )
    units_df = frame(spark, "tenant_units", make_unit_rows(north=["U1"]))
    (estimate,) = values(sizing.weekly_changes(metadata_df, units_df), "approx_records")
    assert estimate == pytest.approx(300_000, rel=0.03)


def test_estimates_are_within_tolerance_on_sample_tables(spark, sample_tables):
    def compute_exact(query):
        return sorted(run_sql(sample_tables, f"{query} GROUP BY ALL")[1])

    exact_sizes = compute_exact(
        """SELECT source_table, list_sort(list(octet_length(file_stream)))
           FROM source_blobs WHERE file_stream IS NOT NULL"""
    )
    actual = values(approx_payload_sizes(spark, str(sample_tables)))
    for row, (table, sorted_values) in zip(actual, exact_sizes, strict=True):
        assert row[:4] == (
            table,
            len(sorted_values),
            sum(sorted_values),
            sorted_values[-1],
        )
        assert_quantiles(row[4:], sorted_values)

    exact_lags = compute_exact(
        """SELECT metadata_table, list_sort(list(floor(epoch(captured_at - modified_on))))
           FROM blob_metadata WHERE modified_on IS NOT NULL"""
    )
    actual = values(approx_capture_lag(spark, str(sample_tables)))
    for row, (table, sorted_values) in zip(actual, exact_lags, strict=True):
        assert row[:3] == (
            table,
            len(sorted_values),
            sum(lag > 14400 for lag in sorted_values),
        )
        assert_quantiles(row[3:], sorted_values)

    exact_weekly_counts = compute_exact(
        """SELECT tenant, date_trunc('week', modified_on)::DATE, count(*),
                  count(DISTINCT (metadata_table, upper(record_id)))
           FROM blob_metadata
           JOIN (SELECT DISTINCT tenant, upper(business_unit) AS unit FROM tenant_units)
             ON unit = upper(business_unit)
           WHERE modified_on IS NOT NULL"""
    )
    actual = values(approx_delta_size(spark, str(sample_tables)))
    for row, expected in zip(actual, exact_weekly_counts, strict=True):
        assert row == (*expected[:3], pytest.approx(expected[3], rel=0.03, abs=1))


def test_hot_folders_detects_heavy_hitters(spark):
    folder_expr = """CASE WHEN id % 100 = 0 THEN 'just' WHEN id % 101 = 0 THEN 'nearly'
                     WHEN id % 3 = 0 THEN NULL ELSE string(id % 5000) END"""
    blobs_df = spark.range(0, 20_000, numPartitions=7).selectExpr(
        "'scans' AS source_table", f"{folder_expr} AS parent_path_locator"
    )
    assert values(sizing.hot_folders(blobs_df)) == [("scans", "just", 200)]
    assert sizing.hot_folders(blobs_df.limit(0)).isEmpty()


def test_buffer_tradeoff_matches_brute_force_simulation(spark):
    rng = random.Random(2)
    epsilon = timedelta(microseconds=1)
    week = timedelta(days=7)
    run_starts = [INSIDE + i * week for i in range(4)]

    def sample_boundary_timestamp():
        hours = rng.choice([0, 1, 2, 24, 48, 100])
        return (
            rng.choice(run_starts)
            - timedelta(hours=hours)
            + rng.choice([-1, 0, 1]) * epsilon
        )

    times = [
        (sample_boundary_timestamp(), sample_boundary_timestamp()) for _ in range(600)
    ]
    rows = [
        change(f"B{n}", at=modified, captured_at=captured)
        for n, (modified, captured) in enumerate(times)
    ]
    rows += [
        change(f"b{n}", at=modified, captured_at=hour(9999))
        for n, (modified, _) in enumerate(times)
    ]
    expected = []
    for minutes in (0, 60, 1440):
        buffer = timedelta(minutes=minutes)
        read_counts = [
            sum(
                captured <= start
                and start - week - 2 * buffer < modified <= start - buffer
                for start in run_starts
            )
            for modified, captured in times
            if run_starts[0] < modified <= run_starts[3]
        ]
        expected.append(
            (
                "meta_scans",
                minutes,
                len(read_counts),
                read_counts.count(0),
                read_counts.count(2),
            )
        )
    metadata_df = frame(spark, "blob_metadata", rows)
    period = (run_starts[0], run_starts[3])
    assert (
        values(
            sizing.compute_buffer_tradeoff(
                metadata_df, period, INSIDE, 4, [0, 60, 1440]
            )
        )
        == expected
    )


def test_batch_costs_fits_linear_data_and_returns_null_for_constant_batch_size(spark):
    def make_batch_row(step, size):
        times = {
            "batch_started_at": INSIDE,
            "batch_completed_at": hour((2 + size / 8) / 3600),
        }
        return make_log_row(
            "R", step, size + 1, "InProgress", rows_processed=size, **times
        )

    steps = [
        *(make_batch_row(1, size) for size in range(0, 5000, 50)),
        make_batch_row(2, 7),
        make_batch_row(2, 7),
    ]
    linear_fit, degenerate_fit = values(
        sizing.batch_costs(frame(spark, "run_steps", steps))
    )
    assert linear_fit == pytest.approx((1, 100, 2, 0.125, 0), abs=1e-9)
    assert degenerate_fit == (2, 2, None, None, None)
