"""Check run log reports against brute-force results on random rows with many tied timestamps."""

import random

from ferryline.operators import run_logs
from ferryline.operators.error_rules import ErrorClassifier
from ferryline.operators.parent_queue import queue_report
from tests.support import (
    blob,
    error,
    frame,
    header,
    hour,
    make_log_row,
    index_rows_by_key,
    make_queue_entry,
    make_error_rule,
    values,
)


def generate_random_intervals(count, start_upper_bound):
    """Return random (start, end) intervals in whole hours, including empty and inverted ones."""
    rng = random.Random(3)
    starts = [rng.randrange(start_upper_bound) for _ in range(count)]
    return [(start, start + rng.choice([-1, 0, 1, 1, 2, 3, 12])) for start in starts]


def test_covered_windows_merge_into_contiguous_intervals(spark, either_size):
    intervals = generate_random_intervals(120, 300)
    rows = [
        make_log_row(
            f"R{number}",
            3,
            0,
            "Completed",
            window_start=hour(start),
            window_end=hour(end),
        )
        for number, (start, end) in enumerate([*intervals, (None, 999)])
    ]
    rows.append(make_log_row("UNFINISHED", 2, 0, "Completed", window_end=hour(999)))
    covered_hours = {time for start, end in intervals for time in range(start, end)}
    starts = sorted(time for time in covered_hours if time - 1 not in covered_hours)
    ends = sorted(time + 1 for time in covered_hours if time + 1 not in covered_hours)
    expected = [
        (
            hour(start),
            hour(end),
            sum(start <= a < b <= end for a, b in intervals),
            hour(previous_end),
        )
        for start, end, previous_end in zip(starts, ends, [None, *ends])
    ]
    coverage_df = run_logs.covered_stretches(frame(spark, "run_steps", rows))
    assert values(coverage_df.drop("table_name")) == expected


def test_concurrent_writer_counts_match_pairwise_comparison(spark, either_size):
    intervals = {
        f"R{number}": interval
        for number, interval in enumerate(generate_random_intervals(150, 90))
    }
    rows = [
        make_log_row(
            run_id,
            1,
            1,
            "Error",
            batch_started_at=hour(start),
            batch_completed_at=hour(end),
        )
        for run_id, (start, end) in intervals.items()
    ]
    expected_counts = {
        run_id: sum(
            start <= run_start < end
            for other_id, (start, end) in intervals.items()
            if other_id != run_id
        )
        for run_id, (run_start, _) in intervals.items()
    }
    writers_df = run_logs.concurrent_writers(frame(spark, "run_steps", rows))
    assert index_rows_by_key(writers_df, "run_id", "open_runs") == {
        run_id: n for run_id, n in expected_counts.items() if n
    }


def test_failure_rows_use_max_total_from_earlier_batches(spark, either_size):
    rng = random.Random(9)
    totals = {batch: rng.randrange(1000) for batch in rng.sample(range(1, 120), 80)}
    steps = [
        make_log_row("R", 3, n, "InProgress", total_rows_processed=total)
        for n, total in totals.items()
    ]
    errors = [
        error(500 - n, "mild", step_number=3, batch_number=n // 2) for n in range(200)
    ]
    errors += [
        error(1, "mild", step_number=3, batch_number=50, error_scope="Table"),
        error(2, "grave", step_number=3, batch_number=110),
        error(3, "grave"),
        error(4, "grave", table_name=None),
    ]
    classifier = ErrorClassifier(
        frame(spark, "error_rules", [make_error_rule(1, False, message_pattern="mild")])
    )
    failures_df = run_logs.build_failure_rows(
        frame(spark, "run_errors", errors), classifier, frame(spark, "run_steps", steps)
    )

    def get_max_total_before(batch):
        return max(
            (total for number, total in totals.items() if number < batch), default=0
        )

    assert values(failures_df.drop("run_id", "table_name", "error_message")) == [
        (0, 999999, "Failed", 0, 3),
        *(
            (3, batch, "Error", get_max_total_before(batch), 499 - 2 * batch)
            for batch in range(100)
        ),
        (3, 999999, "FailedNonFatal", get_max_total_before(50), 1),
    ]


def test_outcome_lists_distinct_fatal_messages_ordered_by_id(spark):
    messages = {9: "a", 5: "b", 7: "mild", 8: "b", 6: "B"}
    errors = [
        *(error(n, text) for n, text in messages.items()),
        error(1, "mild", run_id="MILD"),
    ]
    outcomes_df = run_logs.run_outcomes(
        frame(spark, "runs", map(header, ["R", "MILD", "QUIET"])),
        frame(spark, "run_errors", [*errors, error(2, "a", run_id="UNKNOWN")]),
        ErrorClassifier(
            frame(
                spark,
                "error_rules",
                [make_error_rule(1, False, message_pattern="mild")],
            )
        ),
    )
    assert values(outcomes_df) == [
        ("MILD", "SucceededWithErrors", 0, None),
        ("QUIET", "Succeeded", 0, None),
        ("R", "Failed", 4, "b; B; a"),
    ]


def test_reports_include_steps_without_log_rows(spark):
    rows = [
        make_log_row("A", 0, 999999, "Failed"),
        make_log_row("B", 1, 1, "InProgress", rows_processed=4, total_rows_processed=4),
        make_log_row("B", 1, 0, "Completed", total_rows_processed=9),
        make_log_row("B", 2, 0, "completed", total_rows_processed=2),
    ]
    steps_df = frame(spark, "run_steps", rows)
    runs_df = frame(spark, "runs", [header("B")])
    assert values(run_logs.unfinished_steps(runs_df, steps_df).drop("table_name")) == [
        *(("A", step, None, False, 0) for step in (1, 2, 3)),
        ("B", 2, "InProgress", True, 2),
        ("B", 3, "InProgress", False, 0),
    ]
    totals = values(
        run_logs.check_step_totals(steps_df), "rows_moved", "logged_total", "agrees"
    )
    assert totals == [(0, None, None)] * 5 + [(4, 9, False)]


def test_reports_filter_by_run_id(spark):
    steps_df = frame(
        spark,
        "run_steps",
        [make_log_row(run_id, 1, n, "Error") for run_id in "AB" for n in (7, 0)],
    )
    progress_df = run_logs.progress_lines(steps_df, "B")
    assert values(progress_df, "run_id", "line_number", "batch_number") == [
        ("B", 1, 0),
        ("B", 2, 7),
    ]
    queue_df = frame(
        spark,
        "parent_queue",
        [make_queue_entry(run_id, folder) for run_id in "AB" for folder in "YX"],
    )
    report_df = queue_report(queue_df, frame(spark, "source_blobs", [blob("Y")]), "A")
    assert values(report_df, "run_id", "line_number", "name") == [
        ("A", 1, None),
        ("A", 2, "y"),
    ]
