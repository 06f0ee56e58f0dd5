"""Edge-case tests for column expressions."""

from datetime import datetime, timezone

import pytest
from pyspark.sql.functions import explode, lit

from ferryline.functions.content import row_hash
from ferryline.functions.guids import normalize_guid, deterministic_guid, is_guid
from ferryline.functions.paths import depth, ancestor_paths
from ferryline.functions.text import sanitize_folder_name, name_part, quote_name
from ferryline.functions.times import moment, seconds_between, shift_timestamp
from tests.support import make_guid, settings


def evaluate_expression(spark, expression, *inputs):
    """Evaluate an expression for each input value, supplied in the ``text`` column."""
    df = spark.range(1).select(explode(lit(list(inputs))).alias("text"))
    return [value for (value,) in df.select(expression).collect()]


def test_guid_validation_requires_exact_format(spark):
    guid = make_guid("any")
    inputs = [
        guid.lower(),
        f"{guid}\n",
        f" {guid}",
        f"{{{guid}}}",
        guid[:-1],
        "ﬀ" + guid[2:],
        None,
    ]
    assert (
        evaluate_expression(spark, normalize_guid("text"), *inputs)
        == [guid] + [None] * 6
    )
    assert evaluate_expression(spark, is_guid(deterministic_guid("text")), "", "a") == [
        True,
        True,
    ]


def test_name_parts_are_indexed_from_the_right(spark):
    names = ["a.b.c", "x.a.b.c", "a..c", "c [old]"]
    assert evaluate_expression(spark, name_part("text", 3), *names) == [
        "a",
        "a",
        "a",
        None,
    ]
    assert evaluate_expression(spark, name_part("text", 2), *names) == [
        "b",
        "b",
        None,
        None,
    ]
    assert evaluate_expression(spark, quote_name("text"), "c [old]", None) == [
        "[c [old]]]",
        None,
    ]


def test_sanitized_tenant_folder_names_do_not_collide(spark):
    folders = evaluate_expression(
        spark,
        sanitize_folder_name("text"),
        "a_b",
        "A_b",
        "a/b",
        "a b",
        "",
        "..",
        "x" * 300,
    )
    assert folders[0] == "a_b"
    assert len({folder.lower() for folder in folders}) == len(folders)
    assert all(
        0 < len(folder) < 100 and not set(folder) & set("/. ") for folder in folders
    )


def test_path_depth_and_ancestors(spark):
    assert evaluate_expression(spark, depth("text"), "/", "/800/", "/é/1.5/") == [
        0,
        1,
        2,
    ]
    assert evaluate_expression(spark, ancestor_paths("text"), "/8/1/") == [
        ["/8/1/", "/8/", "/"]
    ]


def test_timestamp_arithmetic_ignores_session_timezone_dst(spark):
    after_dst_gap = moment(datetime(2024, 3, 10, 4))
    leap_day = moment(datetime(2024, 2, 29, 4))
    in_dst_gap = shift_timestamp(after_dst_gap, "MINUTE", -90)
    expressions = [
        in_dst_gap,
        seconds_between(in_dst_gap, after_dst_gap),
        shift_timestamp(leap_day, "YEAR", -25),
    ]
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        result = spark.range(1).select(expressions).first()
    assert tuple(result) == (
        datetime(2024, 3, 10, 2, 30),
        5400,
        datetime(1999, 2, 28, 4),
    )
    with pytest.raises(ValueError):
        moment(datetime.now(timezone.utc))


def test_row_hash_distinguishes_null_positions(spark):
    df = spark.sql("VALUES ('a', NULL), (NULL, 'a'), ('a', ''), ('', 'a') AS t(x, y)")
    assert df.select(row_hash(["x", "y"])).distinct().count() == 4
