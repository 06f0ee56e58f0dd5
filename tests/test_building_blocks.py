"""Test that the custom joins and running aggregates exactly match their built-in equivalents."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, row_number, spark_partition_id, zeroifnull

from ferryline import frames
from ferryline.frames import (
    get_broadcast_threshold,
    create_local_dataframe,
    checkpoint_with_metrics,
)
from ferryline.operators import contents, joins
from ferryline.operators.batches import (
    assign_batches,
    continue_batch_numbering,
    build_progress_rows,
)
from ferryline.operators.merges import insert_missing, upsert
from ferryline.operators.ordering import (
    with_running_aggregates,
    first_n_per_group,
    max_before,
    min_after,
    with_row_numbers,
    sum_before,
)
from ferryline.schemas import INT, TEXT, build_schema
from tests.support import physical_plan, settings, values


@pytest.fixture
def skewed(spark):
    """Build a DataFrame with about half its rows on one hot key and some null keys and values."""
    rng = random.Random(7)
    keys = ["hot"] * 9 + [None, None] + list("abcdefg")
    rows = [
        {
            "key": rng.choice(keys),
            "id": row_id,
            "value": rng.choice([None, *range(-9, 9)]),
        }
        for row_id in rng.sample(range(1000), 300)
    ]
    return create_local_dataframe(
        spark, rows, build_schema(key=TEXT, id=INT, value=INT)
    )


def labels(spark, *keys):
    rows = [{"key": key, "label": f"label of {key}"} for key in keys]
    return create_local_dataframe(spark, rows, build_schema(key=TEXT, label=TEXT))


@pytest.mark.parametrize("group", [["key"], []])
def test_running_aggregates_match_window_functions(skewed, either_size, group):
    aggregates = {
        "sum": sum_before("value"),
        "max": max_before("value"),
        "min": min_after("value"),
    }
    window = Window.partitionBy(*group).orderBy("id")
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum("value").over(preceding_window)),
        F.max("value").over(preceding_window),
        F.min("value").over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert values(
        with_running_aggregates(skewed, group, ["id"], **aggregates)
    ) == values(expected_df)


def test_row_numbering_distributes_single_group_across_partitions(spark, as_if_huge):
    df = spark.range(4000).withColumn("group", lit("only"))
    numbered_df = with_row_numbers(df, ["group"], ["id"], "position")
    assert numbered_df.filter("position <> id + 1").isEmpty()
    partition_stats_df = numbered_df.groupBy(spark_partition_id()).agg(
        F.count("*"), F.max("position")
    )
    assert max(count for _, count, _ in partition_stats_df.collect()) < 2000


@pytest.mark.parametrize("trimmed_up_to", ["1000", "2"])
def test_first_n_per_group_matches_row_number_filter(spark, skewed, trimmed_up_to):
    position = row_number().over(Window.partitionBy("key").orderBy("id"))
    expected = values(skewed.withColumn("position", position).filter("position <= 5"))
    with settings(
        spark, {"spark.sql.optimizer.windowGroupLimitThreshold": trimmed_up_to}
    ):
        assert (
            values(first_n_per_group(skewed, ["key"], ["id"], 5, "position"))
            == expected
        )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_skew_safe_join_matches_builtin_join(
    spark, skewed, either_size, monkeypatch, how
):
    monkeypatch.setattr(joins, "MAX_SALTED_KEYS", 3)
    lookup_df = labels(spark, "hot", "a", "b", "c", "d", "unused", None)
    expected = values(skewed.join(lookup_df, "key", how))
    assert values(joins.skew_safe_join(skewed, lookup_df, ["key"], how)) == expected


def test_skew_safe_join_distributes_hot_and_null_keys(spark, skewed, as_if_huge):
    joined_df = joins.skew_safe_join(skewed, labels(spark, "hot"), ["key"])
    key_partitions_df = joined_df.select("key", spark_partition_id()).distinct()
    partition_counts = dict(values(key_partitions_df.groupBy("key").count()))
    assert min(partition_counts["hot"], partition_counts[None]) > 4


def test_null_safe_joins_match_null_keys(skewed, either_size):
    subset_df = skewed.filter("id % 3 = 0")
    assert values(
        joins.null_safe_semi_join(
            skewed, checkpoint_with_metrics(subset_df.select("key", "id"))
        )
    ) == values(subset_df)
    assert values(
        joins.null_safe_anti_join(skewed, subset_df, ["key", "id"])
    ) == values(skewed.subtract(subset_df))


@pytest.mark.parametrize("limit, portions", [("10MB", 1), ("200", 3), ("-1", 4)])
def test_fetches_and_excludes_rows_by_address_in_chunks(
    spark, skewed, monkeypatch, limit, portions
):
    monkeypatch.setattr(contents, "MIN_PORTION_BYTES", 900)
    addressed_df = contents.addressed(skewed.union(skewed).repartition(2))
    first_addresses_df = (
        addressed_df.filter("id % 3 = 0")
        .groupBy("id")
        .agg(F.min("address").alias("address"))
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        addresses = checkpoint_with_metrics(first_addresses_df.select("address"))
        fetched_dfs = contents.fetch(addressed_df, addresses)
        remaining_dfs = contents.without(addressed_df, addresses)
        assert len(fetched_dfs) == len(remaining_dfs) == portions
        for plan in map(physical_plan, [*fetched_dfs, *remaining_dfs]):
            assert (
                ("hashpartitioning" in plan)
                == ("Broadcast" not in plan)
                == (limit == "-1")
            )
        expected_fetched_df = skewed.filter("id % 3 = 0")
        assert values(
            contents.union_address_ranges(fetched_dfs).drop("address")
        ) == values(expected_fetched_df)
        expected_remaining_df = skewed.union(skewed).exceptAll(expected_fetched_df)
        assert values(
            contents.union_address_ranges(remaining_dfs).drop("address")
        ) == values(expected_remaining_df)


def test_size_estimate_includes_nested_values(spark):
    df = spark.range(10).selectExpr(
        "array_repeat('abcdefgh', 100) AS list", "(id, 'x') AS pair"
    )
    checkpoint = checkpoint_with_metrics(df, last="max(pair.id)")
    assert (checkpoint.rows, checkpoint.totals) == (10, {"last": 9})
    assert checkpoint.size_bytes > 10 * 100 * 16


def test_keys_are_broadcast_only_within_threshold(spark):
    df = spark.range(10**9)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "2KB"}):
        assert get_broadcast_threshold(spark) == 2048 * frames.COMPRESSION_RATIO
        keys_at_threshold = checkpoint_with_metrics(
            spark.range(get_broadcast_threshold(spark) // 8)
        )
        assert keys_at_threshold.size_bytes == get_broadcast_threshold(spark)
        assert "hashpartitioning" not in physical_plan(
            joins.null_safe_semi_join(df, keys_at_threshold)
        )
        keys_over_threshold = checkpoint_with_metrics(
            spark.range(keys_at_threshold.rows + 1)
        )
        assert "SortMergeJoin" in physical_plan(
            joins.null_safe_semi_join(df, keys_over_threshold)
        )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "4g"}):
        assert get_broadcast_threshold(spark) == frames.MAX_BROADCAST_BYTES


def test_upsert_writes_nulls_and_matches_null_keys(spark):
    current_df = labels(spark, "kept", "blanked", None).withColumn("since", lit(1))
    incoming_df = labels(spark, "blanked", "new", None).withColumn(
        "label", lit(None).cast("string")
    )
    assert values(
        upsert(current_df, incoming_df, ["key"], on_update={"since": lit(2)})
    ) == [
        (None, None, 2, "update"),
        ("blanked", None, 2, "update"),
        ("kept", "label of kept", 1, "keep"),
        ("new", None, None, "insert"),
    ]
    merged_df = insert_missing(current_df, incoming_df, ["key"])
    assert values(merged_df) == [*values(current_df), ("new", None, None)]


@pytest.mark.parametrize("size", [None, 0, -1])
def test_invalid_batch_size_defaults_to_5000(spark, size):
    df = spark.range(5001).selectExpr(
        "format_string('%05d', id) AS stream_id", "1 AS step"
    )
    batches_df = (
        assign_batches(df, ["step"], size).groupBy("batch_number").max("batch_position")
    )
    assert values(batches_df) == [(1, 5000), (2, 1)]


def test_batch_numbering_skips_failure_sentinel(spark):
    totals_df = spark.sql(
        "SELECT 't' AS table_name, 2 AS step_number, 2000001L AS row_count"
    )
    batches_df = continue_batch_numbering(
        build_progress_rows(totals_df, 2), None
    ).filter("status = 'InProgress'")
    stats_df = batches_df.selectExpr(
        "count(DISTINCT batch_number)",
        "sum(rows_processed)",
        "count_if(batch_number = 999999)",
    )
    assert values(stats_df) == [(1_000_001, 2_000_001, 0)]
