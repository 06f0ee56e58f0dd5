"""The sample run scenario and sandbox warehouse helpers shared by the queries."""

from collections.abc import Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import SparkSession

from ferryline.plans.delta import INPUT_TABLES, Delta, Inputs
from ferryline.plans.failures import COLUMNS, NAME, SETUP_CHECKS, TABLES
from ferryline.plans.request import ExtractRequest
from ferryline.session import make_work_path
from ferryline.sources.warehouse import Warehouse

NOW = datetime(2025, 7, 1, 4)
EXPORTED_AT = datetime(2025, 7, 1, 6)
NEW_YEAR = datetime(2025, 1, 1)

EXCLUDED_FOLDER_ID = "E3DEA08B-6A6D-4173-85DC-8B1776D12CA2"
STOPPED_RUN_ID = "3B82C0F6-EEAE-4AA4-8045-C65C92D21B12"
SHARED_UNIT = "C0D0BA95-DBDF-4166-88EB-0FB58EB3F7AB"
MAIN_TENANT = "ambrel_store"
MAIN_TABLE = "ambrel_store.dbo.case_scans"

# The scheduled run treats a tenant without a business unit list as having no data yet.
RUN_OPTIONS = {
    "started_at": NOW,
    "barred": (EXCLUDED_FOLDER_ID,),
    "keep_going": True,
    "checks": (NAME, TABLES, COLUMNS),
}
RUN_TABLES = (
    *INPUT_TABLES,
    "runs",
    "run_steps",
    "parent_queue",
    "run_errors",
    "error_rules",
)


def request(**settings: Any) -> ExtractRequest:
    """Build the scheduled Delta request with overrides. An explicit tenant requires a unit list."""
    check_overrides = {"checks": SETUP_CHECKS} if "tenant" in settings else {}
    return ExtractRequest(**RUN_OPTIONS | check_overrides | settings)


def create_sandbox(
    spark: SparkSession, data_dir: str, tables: Sequence[str] = RUN_TABLES
) -> Warehouse:
    """Create a sandbox warehouse seeded with the given tables from `data_dir`."""
    return Warehouse.create(spark, make_work_path(spark, "warehouse"), data_dir, tables)


def preview_scheduled_delta(
    spark: SparkSession, data_dir: str, **settings: Any
) -> Delta:
    """Return a read-only preview of the delta that the scheduled run would extract."""
    return Delta(Inputs.in_folder(spark, data_dir), request(**settings))
