"""Test hierarchy operators against plain Python traversals of a random forest with missing data."""

import random
from collections import Counter

import pytest

from ferryline.operators import hierarchy
from tests.support import blob, frame, held, index_rows_by_key, make_staged_row, values


def generate_random_paths(rng, count):
    """Generate random paths with some missing ancestors and one complete 40-level branch."""
    paths = ["/" + "1/" * depth for depth in range(1, 41)]
    for segment in range(2, count):
        paths.append(f"{rng.choice(['/', *paths[:3], *paths[38:]])}{segment}/")
    return paths[:40] + [path for path in paths[40:] if rng.random() > 0.1]


def add_edge_cases(rng, row):
    """Randomly null the name, content and parent. A null parent makes even a deep path a root."""
    for column in ("name", "file_stream", "parent_path_locator"):
        if rng.random() < 0.08:
            row[column] = None
    return row | {"is_directory": rng.random() < 0.7}


@pytest.fixture
def forest():
    rng = random.Random(11)
    return [
        add_edge_cases(rng, blob(f"{table}{i}", path, source_table=table))
        for table in "XY"
        for i, path in enumerate(generate_random_paths(rng, 120))
    ]


def get_ancestor_chains(forest):
    """Yield one list per blob, containing the blob followed by its ancestors."""
    rows_by_key = {(row["source_table"], row["path_locator"]): row for row in forest}
    for row in forest:
        chain = [row]
        while parent := rows_by_key.get(
            (row["source_table"], chain[-1]["parent_path_locator"])
        ):
            chain.append(parent)
        yield chain


def test_readable_paths(spark, forest, either_size):
    expected = [
        (
            chain[0]["stream_id"],
            "/".join(row["name"] or "" for row in reversed(chain)),
            len(chain),
            chain[-1]["stream_id"],
            chain[-1]["parent_path_locator"] is None,
        )
        for chain in get_ancestor_chains(forest)
    ]
    result_df = hierarchy.readable_paths(frame(spark, "source_blobs", forest))
    assert values(result_df) == sorted(expected)


def test_folder_totals(spark, forest, either_size):
    descendants_by_id = {row["stream_id"]: [] for row in forest}
    for row, *ancestors in get_ancestor_chains(forest):
        for distance, ancestor in enumerate(ancestors, 1):
            descendants_by_id[ancestor["stream_id"]].append((row, distance))
    expected = [
        (
            folder["stream_id"],
            folder["source_table"],
            sum(not row["is_directory"] for row, _ in descendants),
            sum(row["is_directory"] for row, _ in descendants),
            sum(len(row["file_stream"] or b"") for row, _ in descendants),
            max((distance for _, distance in descendants), default=0),
        )
        for folder, descendants in zip(forest, descendants_by_id.values())
        if folder["is_directory"]
    ]
    assert values(
        hierarchy.folder_totals(frame(spark, "source_blobs", forest))
    ) == sorted(expected)


def test_folder_totals_traverses_connected_chain_to_any_depth(spark):
    chain = [
        blob(f"L{level}", "/" + "1/" * level, is_directory=True)
        for level in range(1, 201)
    ]
    totals_df = hierarchy.folder_totals(frame(spark, "source_blobs", chain))
    assert values(totals_df, "folder_count", "levels_below") == [
        (n, n) for n in range(200)
    ]


def test_blob_at_root_path_can_be_a_parent(spark):
    rows = [blob("TOP", "/", name=None), blob("A", "/1/", parent_path_locator="/")]
    paths_df = hierarchy.readable_paths(
        frame(spark, "source_blobs", [*rows, blob("B", "/1/2/")])
    )
    assert index_rows_by_key(paths_df, "stream_id", "full_path", "top_id")["B"] == (
        "/a/b",
        "TOP",
    )


@pytest.fixture
def deliveries():
    """Build two deliveries with overlapping blobs and duplicate paths, plus a sparse target."""
    rng = random.Random(5)
    paths = generate_random_paths(rng, 80)
    staged_rows = [
        add_edge_cases(rng, make_staged_row(f"B{i}", run_number, path))
        for run_number in (1, 2)
        for i, path in enumerate(paths + rng.sample(paths, 15))
        if rng.random() > 0.08
    ]
    target_rows = [held(f"H{i}", path) for i, path in enumerate(rng.sample(paths, 6))]
    other_table_rows = [
        held(f"E{i}", path, "south.dbo.scans") for i, path in enumerate(paths)
    ]
    return (
        staged_rows,
        {row["path_locator"] for row in target_rows},
        target_rows + other_table_rows,
    )


def test_load_waves(spark, deliveries, either_size):
    staged_rows, target_paths, target_rows = deliveries
    waves = {}
    for run_id in ("R001", "R002"):
        pending = [row for row in staged_rows if row["run_id"] == run_id]
        loaded_paths, wave = {None, *target_paths}, 1
        while ready := [
            row for row in pending if row["parent_path_locator"] in loaded_paths
        ]:
            waves |= {(run_id, row["stream_id"]): wave for row in ready}
            loaded_paths |= {row["path_locator"] for row in ready}
            pending, wave = [row for row in pending if row not in ready], wave + 1
        waves |= {(run_id, row["stream_id"]): None for row in pending}
    assert None in waves.values() and max(filter(None, waves.values())) > 5

    result_df = hierarchy.load_waves(
        frame(spark, "staged_blobs", staged_rows + staged_rows[:30]),
        frame(spark, "target_blobs", target_rows),
    )
    expected = sorted((*key, wave, wave is None) for key, wave in waves.items())
    assert values(result_df, "run_id", "stream_id", "wave", "blocked") == expected


def test_orphans(spark, deliveries, either_size):
    staged_rows, target_paths, target_rows = deliveries
    staged_keys = {(row["run_id"], row["path_locator"]) for row in staged_rows}
    missing_parents = {
        (row["run_id"], row["stream_id"]): parent_key
        for row in staged_rows
        if row["parent_path_locator"] not in {None, *target_paths}
        and (parent_key := (row["run_id"], row["parent_path_locator"]))
        not in staged_keys
    }
    sibling_counts = Counter(missing_parents.values())
    result_df = hierarchy.orphans(
        frame(spark, "staged_blobs", staged_rows + staged_rows),
        frame(spark, "target_blobs", target_rows),
    )
    expected = sorted(
        (*key, sibling_counts[parent_key])
        for key, parent_key in missing_parents.items()
    )
    assert values(result_df, "run_id", "stream_id", "siblings") == expected != []


def test_load_order_puts_parents_first_regardless_of_step(spark):
    rows = [
        make_staged_row("A", 1, "/1/2/3/", step=2),
        make_staged_row("B", 1, "/1/2/"),
        make_staged_row("C", 1, step=1),
    ]
    order_df = hierarchy.load_order(frame(spark, "staged_blobs", rows * 2))
    assert index_rows_by_key(order_df, "stream_id", "load_position") == {
        "C": 1,
        "B": 2,
        "A": 3,
    }
