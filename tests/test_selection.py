"""Check the combined extract plan against a sequential three-step reference on random data."""

import random

import pytest

from ferryline import ExtractRequest
from ferryline.operators.selection import Steps, all_ancestors
from ferryline.plans.delta import Delta, Inputs
from tests.support import (
    RUN_START,
    WINDOW_END,
    WINDOW_START,
    blob,
    change,
    config,
    held,
    hour,
    make_warehouse,
    make_unit_rows,
    values,
)

UNITS = {"north": ["U1", "u2", "U2"], "south": ["U2", "U3", None]}
CONFIGS = [
    config(f"{tenant}.dbo.{name}", source_table=name)
    for tenant in UNITS
    for name in "XY"
]


@pytest.fixture
def store():
    """Generate two source trees from the same paths, each with different missing nodes.

    The changes are skewed: a single record accounts for most of them.
    """
    rng, paths = random.Random(4), ["/"]
    for segment in range(90):
        paths.append(f"{rng.choice(paths[:3] + paths)}{segment}/")
    blobs = [
        blob(f"{source}{number}", path, source_table=source)
        for source in "XY"
        for number, path in enumerate(paths[1:])
        if rng.random() > 0.1
    ]
    ids = [row["stream_id"] for row in blobs]
    timestamps = [None, WINDOW_START, WINDOW_END, *map(hour, range(-300, 300, 50))]
    changes = [
        change(
            record_id,
            rng.choice(["U1", "u1", "U2", "U3", "U9", None]),
            rng.choice(timestamps),
        )
        for record_id in [*rng.choices(ids, k=250), *[ids[-1].lower()] * 300, "NO_BLOB"]
    ]
    target_rows = [
        held(stream_id, table=row["table_name"])
        for row in CONFIGS
        for stream_id in rng.sample(ids, 30)
    ]
    return blobs, changes, target_rows, rng.sample(ids[:30], 3)


def compute_expected_selection(
    table_config, blobs, changes, target_rows, excluded_ids, ancestor_levels
):
    blobs = [
        row for row in blobs if row["source_table"] == table_config["source_table"]
    ]
    blobs_by_path = {
        row["path_locator"]: row
        for row in blobs
        if row["stream_id"] not in excluded_ids
    }
    latest_modified = {}
    for row in changes:
        unit = row["business_unit"]
        modified_on = row["modified_on"]
        record_id = row["record_id"].upper()
        if unit and unit.upper() in UNITS[table_config["target_database"]]:
            if modified_on and WINDOW_START < modified_on <= WINDOW_END:
                latest_modified[record_id] = max(
                    modified_on, latest_modified.get(record_id, modified_on)
                )
    eligible = [
        row for row in blobs_by_path.values() if row["stream_id"] in latest_modified
    ]
    ancestors, frontier = [], eligible
    for _ in range(ancestor_levels):
        frontier = [
            blobs_by_path[parent_path]
            for row in frontier
            if (parent_path := row["parent_path_locator"]) in blobs_by_path
        ]
        ancestors += frontier
    roots = [row for row in eligible if row["parent_path_locator"] is None]

    existing_ids = {
        row["stream_id"]
        for row in target_rows
        if row["table_name"] == table_config["table_name"]
    }
    for step, rows in enumerate([roots, ancestors, eligible], 1):
        for stream_id in {row["stream_id"] for row in rows} - existing_ids:
            existing_ids.add(stream_id)
            yield table_config["table_name"], stream_id, step, latest_modified.get(
                stream_id
            )


@pytest.mark.parametrize(
    "steps, levels", [(Steps(), 1), (Steps(parents=all_ancestors), 99)]
)
def test_plan_matches_sequential_reference(
    spark, tmp_path, store, either_size, steps, levels
):
    blobs, changes, target_rows, excluded_ids = store
    warehouse = make_warehouse(
        spark,
        tmp_path,
        table_config=CONFIGS,
        tenant_units=make_unit_rows(**UNITS),
        source_blobs=blobs,
        blob_metadata=changes,
        target_blobs=target_rows,
    )
    request = ExtractRequest(started_at=RUN_START, barred=excluded_ids, steps=steps)
    plan_df = Delta(Inputs.of(warehouse.snapshot()), request).plan()
    expected = sorted(
        row
        for table_config in CONFIGS
        for row in compute_expected_selection(table_config, *store, levels)
    )
    assert {step for _, _, step, _ in expected} == {1, 2, 3}
    assert values(plan_df, "table_name", "stream_id", "step", "modified_on") == expected
