"""Tests for error rule matching and precedence. All error messages are synthetic."""

import pytest

from ferryline.operators.error_rules import ErrorClassifier
from ferryline.plans.setup import STANDARD_RULES, seed_rules
from tests.support import (
    error,
    frame,
    make_warehouse,
    index_rows_by_key,
    make_error_rule,
    values,
)


def make_rule_set(spark, *rules):
    return ErrorClassifier(frame(spark, "error_rules", rules))


def test_table_condition_takes_precedence_over_other_conditions(spark):
    classifier = make_rule_set(
        spark,
        make_error_rule(5, True, applies_to_step=2),
        make_error_rule(1, True, error_number=207, message_pattern="bad column%"),
        make_error_rule(2, False, applies_to_step=2),
        make_error_rule(3, False, applies_to_table="t1"),
        make_error_rule(
            4, True, applies_to_step=2, error_number=207, message_pattern="bad column%"
        ),
        make_error_rule(6, False, applies_to_step=0, error_number=9),
    )
    cases = [
        ("t2", 1, 207, "Bad column x", (1, True, "Row")),
        ("t2", 2, 207, "bad column x", (4, True, "Row")),
        ("t2", 2, 999, "other", (2, False, "Row")),
        ("t1", 2, 207, "bad column x", (3, False, "Row")),
        ("t2", 3, 207, "other", (None, True, "Batch")),
        (None, None, 9, "other", (6, False, "Row")),
        (None, None, None, "bad column x", (None, True, "Table")),
    ]
    rows = [
        error(
            error_id,
            message,
            table_name=table,
            step_number=step,
            error_number=error_number,
        )
        for error_id, (table, step, error_number, message, _) in enumerate(cases)
    ]
    errors_df = frame(spark, "run_errors", rows)
    classifications = index_rows_by_key(
        classifier.classify(errors_df), "error_id", "rule_id", "is_fatal", "error_scope"
    )
    assert list(classifications.values()) == [case[-1] for case in cases]
    coverage = index_rows_by_key(
        classifier.coverage(errors_df), "rule_id", "matched", "won"
    )
    assert coverage == {
        1: (3, 1),
        2: (3, 1),
        3: (1, 1),
        4: (2, 1),
        5: (3, 0),
        6: (1, 1),
    }


@pytest.mark.parametrize(
    "pattern, matching, other",
    [
        ("%\\spool\\%.tmp%", "Open Q:\\SPOOL\\7.tmp now", "Open Q:spool%.tmp"),
        ("a.b (c) [d-f]", "A.B (C) [D-F]", "axb c e"),
        ("one%two_", "one\nand\r\ntwo\n", "one two"),
        ("é_\\", "É📎\\", "e📎\\"),
        ("it's '%'", "IT'S 'x'", "its x"),
        ("", "", " "),
    ],
)
def test_patterns_treat_only_percent_and_underscore_as_wildcards(
    spark, pattern, matching, other
):
    errors_df = frame(spark, "run_errors", [error(1, matching), error(2, other)])
    classifier = make_rule_set(
        spark, make_error_rule(1, False, message_pattern=pattern)
    )
    assert values(classifier.matches(errors_df), "error_id") == [1]


def test_all_errors_are_fatal_and_unmatched_without_rules(spark):
    messages = ["Page 12 of 'a1' isn't read", "Page 7 of '\n' isn't read"]
    errors_df = frame(
        spark, "run_errors", [error(n, message) for n, message in enumerate(messages)]
    )
    assert values(make_rule_set(spark).classify(errors_df), "is_fatal") == [True, True]
    assert make_rule_set(spark).coverage(errors_df).isEmpty()
    patterns = values(
        make_rule_set(spark).unmatched_patterns(errors_df),
        "candidate_pattern",
        "error_count",
    )
    assert patterns == [("Page % of % isn't read", 2)]


def test_classifier_handles_hundreds_of_rules(spark):
    classifier = make_rule_set(
        spark,
        *(make_error_rule(n, False, message_pattern=f"%code {n}_") for n in range(400)),
    )
    errors_df = frame(spark, "run_errors", [error(1, "Got code 399.")])
    assert values(classifier.classify(errors_df), "rule_id") == [399]


def test_seed_rules_matches_blank_conditions_and_is_idempotent(spark, tmp_path):
    existing_rules = [
        make_error_rule(
            7, False, error_number=824, message_pattern="", applies_to_step=-1
        ),
        make_error_rule(2, True, error_number=1205),
        make_error_rule(3, True, error_number=1205),
        make_error_rule(4, False, error_number=207, message_pattern="Unknown column%"),
    ]
    warehouse = make_warehouse(spark, tmp_path, error_rules=existing_rules)
    assert index_rows_by_key(
        seed_rules(warehouse), "rule_id", "action", "error_number", "is_fatal"
    ) == {
        2: ("update", 1205, False),
        3: ("update", 1205, False),
        4: ("keep", 207, False),
        7: ("update", 824, True),
        8: ("insert", 207, True),
        9: ("insert", 50000, True),
        10: ("insert", None, False),
    }
    rules_before = values(warehouse.read("error_rules"))
    assert "insert" not in values(seed_rules(warehouse), "action")
    assert values(warehouse.read("error_rules")) == rules_before


def test_seed_rules_starts_ids_at_one_in_empty_warehouse(spark, tmp_path):
    seeded_df = seed_rules(make_warehouse(spark, tmp_path))
    assert values(seeded_df, "rule_id") == list(range(1, len(STANDARD_RULES) + 1))
