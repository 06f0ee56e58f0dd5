"""Merges and deletes above the broadcast threshold produce the same rows without extra jobs."""

import pytest
from pyspark.sql.functions import expr

from ferryline.frames import checkpoint_with_metrics
from ferryline.operators import contents
from ferryline.plans import consumer
from tests.support import (
    config,
    executed_nodes,
    held,
    hour,
    make_warehouse,
    index_rows_by_key,
    find_nodes_with_file_stream,
    physical_plan,
    settings,
    make_staged_row,
    make_tombstone,
    values,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
BLOB_NAMES = [f"B{number:04d}" for number in range(3000)]


@pytest.fixture(autouse=True)
def smallest_portions(monkeypatch):
    monkeypatch.setattr(contents, "MIN_PORTION_BYTES", 300)


@pytest.fixture(scope="module")
def table(spark):
    """Simulate two 500-row files, so each ends partway through a bitmask's row range."""
    return contents.addressed(spark.range(1000, numPartitions=2))


@pytest.mark.parametrize("limit, portions", [("300", 1), ("50", 3), ("-1", 3)])
def test_bitmasks_select_and_exclude_only_matching_rows(spark, table, limit, portions):
    predicate = "address.row % 64 IN (0, 31, 32, 63) OR address.row = 499 OR id % 7 = 0"
    with settings(spark, {BROADCAST_THRESHOLD_KEY: limit}):
        masks = contents.compress_addresses(
            table, checkpoint_with_metrics(table.filter(predicate))
        )
        selected_dfs = contents.fetch(table, masks)
        remaining_dfs = contents.without(table, masks)
        assert (masks.rows, len(selected_dfs), len(remaining_dfs)) == (
            16,
            portions,
            portions,
        )
        for plan in map(physical_plan, [*selected_dfs, *remaining_dfs]):
            assert (
                ("hashpartitioning" in plan)
                == ("BroadcastHash" not in plan)
                == (limit == "-1")
            )
        assert values(contents.union_address_ranges(selected_dfs)) == values(
            table.filter(predicate)
        )
        assert values(contents.union_address_ranges(remaining_dfs)) == values(
            table.filter(f"NOT ({predicate})")
        )


def test_bitmasks_preserve_row_labels_including_nulls(spark, table):
    labelled_df = table.filter("id % 5 <> 0").withColumn(
        "label", expr("nullif(id % 3, 0)")
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "200"}):
        masks = contents.compress_addresses(table, checkpoint_with_metrics(labelled_df))
        assert masks.rows == 3 * 16
        assert values(
            contents.union_address_ranges(contents.fetch(table, masks))
        ) == values(labelled_df)


def test_empty_bitmask_set_selects_and_excludes_no_rows(spark, table):
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "50"}):
        masks = contents.compress_addresses(
            table, checkpoint_with_metrics(table).narrowed("*", where="id < 0")
        )
        assert contents.union_address_ranges(contents.fetch(table, masks)).isEmpty()
        assert (
            contents.union_address_ranges(contents.without(table, masks)).count()
            == 1000
        )


@pytest.mark.parametrize("every", [10, 1])
def test_merge_writes_once_regardless_of_key_count(spark, tmp_path, every):
    changed_ids = set(BLOB_NAMES[::every])
    existing_ids = set(BLOB_NAMES[100:])
    warehouse = make_warehouse(
        spark,
        tmp_path,
        target_blobs=[held(name, modified_on=hour(1)) for name in existing_ids],
        staged_blobs=[
            make_staged_row(name, 1, modified_on=hour(2), file_stream=b"new")
            for name in changed_ids
        ],
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "1KB"}), executed_nodes(
        spark
    ) as nodes:
        consumer.merge_newer(warehouse, warehouse.read("staged_blobs"), now=hour(3))
    assert len(warehouse.snapshot().paths("target_blobs")) == 1
    assert not find_nodes_with_file_stream(nodes, r"\w*Exchange")
    expected = {name: (name.encode(), None) for name in existing_ids}
    expected |= {
        name: (b"new", hour(3) if name in existing_ids else None)
        for name in changed_ids
    }
    merged_df = warehouse.read("target_blobs")
    assert (
        index_rows_by_key(merged_df, "stream_id", "file_stream", "updated_at")
        == expected
    )


def test_bulk_delete_writes_once(spark, tmp_path):
    retained_ids = BLOB_NAMES[::10]
    warehouse = make_warehouse(
        spark,
        tmp_path,
        table_config=[config(include_deletes=True)],
        target_blobs=[held(name, modified_on=hour(1)) for name in BLOB_NAMES],
        deletion_log=[
            make_tombstone(name, 9) for name in set(BLOB_NAMES) - set(retained_ids)
        ],
    )
    with settings(spark, {BROADCAST_THRESHOLD_KEY: "1KB"}):
        assert consumer.apply_tombstones(warehouse) == len(BLOB_NAMES) - len(
            retained_ids
        )
    assert len(warehouse.snapshot().paths("target_blobs")) == 1
    assert values(warehouse.read("target_blobs"), "stream_id") == retained_ids
