"""Tests for the physical plan properties that let jobs scale to very large tables."""

import re

import pytest

from ferryline.operators import contents
from ferryline.queries import (
    audits,
    deliveries,
    error_rules,
    extracts,
    merges,
    parent_queue,
    run_logs,
    streams,
)
from ferryline.queries import settings as setting_queries
from ferryline.queries.scenario import preview_scheduled_delta
from tests.support import (
    assert_matches_sql,
    executed_nodes,
    find_nodes_with_file_stream,
    physical_plan,
    settings,
)


@pytest.fixture(autouse=True)
def whole_plan_text(spark):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        yield


def scans(plan, table):
    return re.findall(rf"FileScan.*/{table}\.parquet.*", plan)


def test_all_tenants_share_one_pruned_metadata_scan(spark, sample_tables):
    delta = preview_scheduled_delta(spark, str(sample_tables))
    (metadata_scan,) = scans(physical_plan(delta.changes()), "blob_metadata")
    (blob_scan,) = scans(physical_plan(delta.eligible()), "source_blobs")
    pushed_filters = metadata_scan.partition("PushedFilters")[2]
    assert re.search(
        r"GreaterThan\(modified_on.*LessThanOrEqual\(modified_on", pushed_filters
    )
    assert "captured_at" not in metadata_scan
    assert "file_stream" not in blob_scan


def test_contents_are_read_once_and_not_shuffled_for_a_small_delta(
    spark, sample_tables
):
    with executed_nodes(spark) as nodes:
        extracts.extract_delta(spark, str(sample_tables))
    assert len(find_nodes_with_file_stream(nodes, "Scan parquet")) == 1
    assert not find_nodes_with_file_stream(nodes, r"\w*(Exchange|Aggregate)")


@pytest.mark.parametrize(
    "query, statement, threshold",
    [
        pytest.param(
            extracts.extract_full, extracts.EXTRACT_FULL_SQL, "10KB", id="extract"
        ),
        pytest.param(
            merges.merge_latest_wins, merges.MERGE_LATEST_WINS_SQL, "10KB", id="merge"
        ),
        pytest.param(
            merges.merge_latest_wins, merges.MERGE_LATEST_WINS_SQL, "150", id="masks"
        ),
        pytest.param(
            streams.stream_dedupe, streams.STREAM_DEDUPE_SQL, "4KB", id="stream"
        ),
    ],
)
def test_contents_are_not_shuffled_when_keys_exceed_broadcast_threshold(
    spark, sample_tables, monkeypatch, query, statement, threshold
):
    monkeypatch.setattr(contents, "MIN_PORTION_BYTES", 1)
    with (
        settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}),
        executed_nodes(spark) as nodes,
    ):
        result_df = query(spark, str(sample_tables))
    assert len(find_nodes_with_file_stream(nodes, "Scan")) > 1
    assert not find_nodes_with_file_stream(nodes, r"\w*(Exchange|Aggregate)")
    assert_matches_sql(result_df, sample_tables, statement)


def test_export_reads_contents_twice(spark, sample_tables):
    with executed_nodes(spark) as nodes:
        deliveries.striped_export(spark, str(sample_tables)).collect()
    assert len(find_nodes_with_file_stream(nodes, "Scan parquet")) == 2
    assert not find_nodes_with_file_stream(nodes, "Exchange")


@pytest.mark.parametrize(
    "query",
    [
        setting_queries.seed_tenant_config,
        setting_queries.watermark_reset,
        setting_queries.watermark_report,
    ],
)
def test_settings_are_not_rebuilt_from_collected_rows(spark, sample_tables, query):
    with executed_nodes(spark) as nodes:
        query(spark, str(sample_tables)).collect()
    assert not [
        node for node in nodes if node.startswith(("LocalTableScan", "CollectLimit"))
    ]


def test_error_classification_uses_no_join_shuffle_or_python_udf(spark, sample_tables):
    plan = physical_plan(error_rules.error_classify(spark, str(sample_tables)))
    assert not re.search("Join|Exchange|Python", plan)


def test_drift_joins_digests_instead_of_contents(spark, sample_tables, as_if_huge):
    plan_lines = physical_plan(
        audits.target_drift(spark, str(sample_tables))
    ).splitlines()
    content_lines = [line for line in plan_lines if "file_stream" in line]
    assert len(content_lines) == 4
    assert all(
        "FileScan" in line or "sha2(file_stream" in line for line in content_lines
    )


def test_top_n_limit_is_applied_before_shuffle(spark, sample_tables):
    batch_plan = physical_plan(parent_queue.next_batch(spark, str(sample_tables)))
    assert re.search("WindowGroupLimit.*Partial", batch_plan)
    assert "TakeOrderedAndProject" in physical_plan(
        run_logs.recent_runs(spark, str(sample_tables))
    )
