"""Tests for business unit imports, table configs and onboarding."""

import pytest

from ferryline import ExtractRequest
from ferryline.plans import setup
from ferryline.schemas import CONFIG_SETTING_COLUMNS
from tests.support import (
    RUN_START,
    WATERMARK,
    WINDOW_END,
    blob,
    change,
    config,
    frame,
    make_guid,
    hour,
    make_warehouse,
    index_rows_by_key,
    make_unit_rows,
    values,
)

UNREGISTERED = {
    "tenant_extract": None,
    "last_high_water": None,
    "is_initial_load_done": None,
}


def test_import_units_replaces_only_submitted_tenants(spark, tmp_path):
    guid1, guid2 = make_guid(1), make_guid(2)
    rows = make_unit_rows(
        north=[guid1, guid1.lower(), guid1, f"{guid2}\n", None, guid2], south=[guid1]
    )
    rows[0]["organisation"] = "x" * 51
    rows[1]["unit_name"] = "📎" * 101
    warehouse = make_warehouse(
        spark, tmp_path, tenant_units=make_unit_rows(north=["OLD"], west=["W"])
    )

    validated_df = setup.import_units(warehouse, frame(spark, "tenant_units", rows))
    assert validated_df.count() == len(rows)
    assert index_rows_by_key(
        warehouse.read("rejected_units"), "line_no", "verdict"
    ) == {
        1: "too_long",
        3: "repeated",
        4: "bad_guid",
        5: "missing_value",
    }
    stored_df = warehouse.read("tenant_units")
    assert values(stored_df, "tenant", "line_no", "business_unit") == [
        ("north", 2, guid1),
        ("north", 6, guid2),
        ("south", 1, guid1),
        ("west", 1, "W"),
    ]
    assert "📎" * 100 in values(stored_df, "unit_name")


def test_import_units_handles_large_input(spark, tmp_path):
    units_df = spark.range(300_000).selectExpr(
        "'tenant' || id % 3 AS tenant",
        "int(id) AS line_no",
        "format_string('00000000-0000-0000-0000-%012d', id % 299997) AS business_unit",
        "'Front desk' AS unit_name",
        "'Town hall' AS organisation",
    )
    warehouse = make_warehouse(spark, tmp_path)
    setup.import_units(warehouse, units_df)
    assert warehouse.read("tenant_units").count() == 299_997
    assert values(warehouse.read("rejected_units"), "verdict") == ["repeated"] * 3


def test_seed_configs_preserves_flags_and_watermarks_and_fills_defaults(
    spark, tmp_path
):
    configs = [
        config(metadata_id_column="template_id"),
        config("north.dbo.scans_copy", metadata_table="ignored"),
        config("north.dbo.mail", source_table="mail", is_active=False),
        config("south.dbo.scans", tenant_extract=False, safety_buffer_minutes=5),
        config("west.dbo.scans", **UNREGISTERED),
    ]
    warehouse = make_warehouse(spark, tmp_path, table_config=configs)
    seeded_df = setup.seed_configs(warehouse, "north", ["south", "east"], RUN_START)

    columns = (
        "action",
        "tenant_extract",
        "last_high_water",
        "is_initial_load_done",
        "updated_at",
    )
    assert index_rows_by_key(
        seeded_df.filter("target_database <> 'north'"), "table_name", *columns
    ) == {
        "east.dbo.mail": ("insert", True, None, False, None),
        "east.dbo.scans": ("insert", True, None, False, None),
        "south.dbo.mail": ("insert", False, None, False, None),
        "south.dbo.scans": ("update", False, WATERMARK, True, RUN_START),
        "west.dbo.scans": ("keep", True, None, False, None),
    }
    expected_config = config(
        "east.dbo.scans", metadata_id_column="template_id", include_deletes=False
    )
    stored_settings = values(warehouse.read("table_config"), *CONFIG_SETTING_COLUMNS)
    assert (
        tuple(expected_config[setting] for setting in CONFIG_SETTING_COLUMNS)
        in stored_settings
    )
    setup.seed_configs(warehouse, "north", ["south", "east"])
    assert (
        values(warehouse.read("table_config"), *CONFIG_SETTING_COLUMNS)
        == stored_settings
    )


def test_import_configs_upserts_settings_and_preserves_watermarks(spark, tmp_path):
    def make_config_df(*rows):
        return frame(spark, "table_config", rows).select(CONFIG_SETTING_COLUMNS)

    warehouse = make_warehouse(
        spark, tmp_path, table_config=[config(metadata_id_column="typo")]
    )
    for invalid_df in (
        make_config_df(config(), config()),
        make_config_df(config(source_table=None)),
    ):
        with pytest.raises(ValueError):
            setup.import_configs(warehouse, invalid_df)
    setup.import_configs(warehouse, make_config_df(config(), config("south.dbo.scans")))
    setup.switch_tenant(warehouse, "north", False)
    columns = (
        "target_database",
        "metadata_id_column",
        "last_high_water",
        "tenant_extract",
    )
    assert values(warehouse.read("table_config"), *columns) == [
        ("north", "record_id", WATERMARK, False),
        ("south", "record_id", None, True),
    ]
    with pytest.raises(ValueError, match="unknown tenant"):
        setup.switch_tenant(warehouse, "nobody", True)


def test_onboard_tenant_is_idempotent_and_leaves_other_tenants_unchanged(
    spark, tmp_path
):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        table_config=[config(), config("west.dbo.scans", **UNREGISTERED)],
        tenant_units=make_unit_rows(north=["U1"]),
        source_blobs=[blob("FOLDER", "/1/"), blob("FILE", "/1/1/")],
        blob_metadata=[change("FILE", at=hour(-100_000))],
    )
    units_df = frame(
        spark, "tenant_units", make_unit_rows(east=["u1", "U1", None], north=["U7"])
    )
    request = ExtractRequest(tenant="east", started_at=RUN_START)
    for _ in range(2):
        setup.onboard_tenant(warehouse, request, "north", units_df)
        loaded = values(warehouse.read("target_blobs"), "tenant", "step")
        assert loaded == [("east", 2), ("east", 3)]
        units = values(warehouse.read("tenant_units"), "tenant", "business_unit")
        assert units == [("east", "U1"), ("north", "U1")]
        assert index_rows_by_key(
            warehouse.read("table_config"), "target_database", *UNREGISTERED
        ) == {
            "east": (True, WINDOW_END, True),
            "north": (True, WATERMARK, True),
            "west": (None, None, None),
        }


def test_onboard_table_is_idempotent_and_loads_only_enabled_tenants(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        table_config=[config(), config("west.dbo.scans", tenant_extract=False)],
        tenant_units=make_unit_rows(north=["U1"], west=["U1"]),
        source_blobs=[blob("SCAN"), blob("LETTER", source_table="mail")],
        blob_metadata=[
            change("SCAN"),
            change("X", metadata_table="meta_mail", template_id="letter"),
        ],
    )
    request = ExtractRequest(
        source_table="mail", metadata_table="meta_mail", started_at=RUN_START
    )
    for _ in range(2):
        setup.onboard_table(warehouse, request, "template_id", "modified_on")
        loaded = values(warehouse.read("target_blobs"), "table_name", "stream_id")
        assert loaded == [("north.dbo.mail", "LETTER")]
        assert index_rows_by_key(
            warehouse.read("table_config"), "table_name", *UNREGISTERED
        ) == {
            "north.dbo.mail": (True, WINDOW_END, True),
            "north.dbo.scans": (True, WATERMARK, True),
            "west.dbo.scans": (False, WATERMARK, True),
        }
