"""Test data builders and helpers for inspecting results. All IDs and names are synthetic."""

import hashlib
import os
import re
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from ferryline.frames import create_local_dataframe
from ferryline.schemas import FILE_FLAGS, SCHEMAS
from ferryline.sources.warehouse import Warehouse

RUN_START = datetime(2024, 1, 20, 12)
WATERMARK = datetime(2024, 1, 10)
WINDOW_START = datetime(2024, 1, 9, 20)
WINDOW_END = datetime(2024, 1, 20, 8)
INSIDE = datetime(2024, 1, 15)
TABLE = "north.dbo.scans"


def hour(number: float | None) -> datetime | None:
    return None if number is None else INSIDE + timedelta(hours=number)


def make_guid(label: object) -> str:
    return str(uuid.UUID(hashlib.md5(str(label).encode()).hexdigest())).upper()


def blob(stream_id: str, path: str | None = None, **values) -> dict:
    """Build a source blob row, deriving the parent locator from its path."""
    path = path or f"/{stream_id}/"
    parent_path = path[: path.rstrip("/").rfind("/") + 1]
    return {
        "stream_id": stream_id,
        "source_table": "scans",
        "file_stream": stream_id.encode(),
        "name": stream_id.lower(),
        "path_locator": path,
        "parent_path_locator": parent_path if len(parent_path) > 1 else None,
        "creation_time": WATERMARK,
        "last_write_time": WATERMARK,
        **dict.fromkeys(FILE_FLAGS, False),
        **values,
    }


def held(stream_id: str, path: str | None = None, table: str = TABLE, **values) -> dict:
    """Build a target blob row."""
    return blob(stream_id, path, table_name=table, tenant=table.split(".")[0]) | values


def make_staged_row(
    stream_id: str, run_number: int, path: str | None = None, **values
) -> dict:
    """Build a staged blob row. Higher run numbers get a later ``received_at``."""
    delivery_fields = {
        "run_id": f"R{run_number:03d}",
        "received_at": hour(100 + run_number),
        "step": 3,
    }
    return held(stream_id, path, **delivery_fields | values)


def change(
    record_id: str, unit: str | None = "U1", at: datetime | None = INSIDE, **values
) -> dict:
    """Build a blob metadata row."""
    return {
        "record_id": record_id,
        "metadata_table": "meta_scans",
        "business_unit": unit,
        "modified_on": at,
        "captured_at": at or INSIDE,
        **values,
    }


def config(table_name: str = TABLE, **values) -> dict:
    """Build an enabled config with Delta window ``WINDOW_START`` to ``WINDOW_END`` at ``RUN_START``."""
    tenant, schema, table = table_name.split(".")
    return {
        "table_name": table_name,
        "source_database": "store",
        "source_schema": "dbo",
        "source_table": "scans",
        "target_database": tenant,
        "target_schema": schema,
        "target_table": table,
        "metadata_database": "meta",
        "metadata_schema": "dbo",
        "metadata_table": "meta_scans",
        "metadata_id_column": "record_id",
        "metadata_modified_on_col": "modified_on",
        "safety_buffer_minutes": 240,
        "include_updates": True,
        "include_deletes": True,
        "is_active": True,
        "created_at": WATERMARK,
        "tenant_extract": True,
        "last_high_water": WATERMARK,
        "is_initial_load_done": True,
        **values,
    }


def make_unit_rows(**units_by_tenant: Iterable[str | None]) -> list[dict]:
    """Build one row for each business unit listed for each tenant."""
    name_fields = {"unit_name": "Front desk", "organisation": "Town hall"}
    return [
        {"tenant": tenant, "line_no": line_no, "business_unit": unit, **name_fields}
        for tenant, units in units_by_tenant.items()
        for line_no, unit in enumerate(units, 1)
    ]


def make_log_row(run_id: str, step: int, batch: int, status: str, **values) -> dict:
    """Build a progress log row."""
    return {
        "run_id": run_id,
        "table_name": TABLE,
        "step_number": step,
        "batch_number": batch,
        "rows_processed": 0,
        "total_rows_processed": 0,
        "window_start": WINDOW_START,
        "window_end": WINDOW_END,
        "batch_started_at": RUN_START,
        "batch_completed_at": RUN_START,
        "status": status,
        **values,
    }


def header(run_id: str, **values) -> dict:
    defaults = {
        "run_type": "Delta",
        "run_started_at": RUN_START,
        "status": "InProgress",
    }
    return {"run_id": run_id, **defaults, **values}


def error(error_id: int, message: str, **values) -> dict:
    defaults = {
        "run_id": "R",
        "table_name": TABLE,
        "error_scope": "Batch",
        "occurred_at": INSIDE,
    }
    return {"error_id": error_id, "error_message": message, **defaults, **values}


def make_error_rule(rule_id: int, is_fatal: bool, **conditions) -> dict:
    return {
        "rule_id": rule_id,
        "is_fatal": is_fatal,
        "error_scope": "Row",
        **conditions,
    }


def make_tombstone(blob_id: str, at: float, table: str = TABLE) -> dict:
    return {
        "table_name": table,
        "blob_id": blob_id,
        "deleted_on": hour(at),
        "created_at": INSIDE,
    }


def make_queue_entry(
    run_id: str, stream_id: str, processed: bool = False, table: str = TABLE
) -> dict:
    entry = {"run_id": run_id, "table_name": table, "stream_id": stream_id}
    return entry | {"processed": processed, "created_at": INSIDE}


def frame(spark: SparkSession, table_name: str, rows: Iterable[dict]) -> DataFrame:
    return create_local_dataframe(spark, rows, SCHEMAS[table_name])


def write_rows(folder: Path, table_name: str, rows: Iterable[dict]) -> Path:
    """Append rows to a table under ``folder`` as a new Parquet part file."""
    table_dir = folder / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_file = table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet"
    pq.write_table(
        pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name])),
        part_file,
    )
    return part_file


def make_warehouse(
    spark: SparkSession,
    folder: Path,
    buckets: int | None = None,
    **tables: Iterable[dict],
) -> Warehouse:
    for table_name, rows in tables.items():
        write_rows(folder / "given", table_name, rows)
    warehouse_dir = str(folder / "warehouse")
    input_dir = str(folder / "given")
    return Warehouse.create(spark, warehouse_dir, input_dir, buckets=buckets)


def parquet_files(folder: Path) -> set[Path]:
    return {file for file in folder.rglob("*.parquet") if file.is_file()}


def rows_in(files: Iterable[Path]) -> int:
    return sum(pq.read_metadata(file).num_rows for file in files)


@contextmanager
def unreadable(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the files while preserving their size and modification time."""
    originals = {file: (file.read_bytes(), file.stat().st_mtime_ns) for file in files}
    assert originals

    def rewrite_files(transform: Callable[[bytes], bytes]) -> None:
        for file, (content, mtime_ns) in originals.items():
            file.write_bytes(transform(content))
            os.utime(file, ns=(mtime_ns, mtime_ns))

    rewrite_files(lambda content: bytes(len(content)))
    try:
        yield
    finally:
        rewrite_files(bytes)


@contextmanager
def counted_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Capture the IDs of Spark jobs this thread triggers. The list is populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    job_ids = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield job_ids
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids += sc.statusTracker().getJobIdsForGroup(job_group)


def values(rows: DataFrame, *columns: str) -> list:
    """Collect rows as tuples, or scalars for a single column, sorted with nulls first."""
    tuples = [
        tuple(row) for row in (rows.select(*columns) if columns else rows).collect()
    ]
    tuples.sort(key=lambda row: [(value is not None, value) for value in row])
    return [row[0] if len(row) == 1 else row for row in tuples]


def index_rows_by_key(rows: DataFrame, key: str, *columns: str) -> dict:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    collected = values(rows, key, *columns)
    assert len({row[0] for row in collected}) == len(collected), f"{key} is repeated"
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in collected}


@contextmanager
def executed_nodes(spark: SparkSession) -> Iterator[list[str]]:
    """Capture descriptions of executed physical plan nodes. The list is populated on exit."""

    def get_recent_executions() -> dict:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        status_store = spark._jsparkSession.sharedState().statusStore()
        recent = status_store.executionsList(
            max(status_store.executionsCount() - 200, 0), 200
        )
        return {
            entry.executionId(): entry
            for entry in map(recent.apply, range(recent.size()))
        }

    nodes = []
    last_execution_id = max(get_recent_executions(), default=-1)
    with settings(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        yield nodes
    for execution_id, execution in get_recent_executions().items():
        if execution_id > last_execution_id:
            plan = re.sub(r"#\d+", "", execution.physicalPlanDescription())
            node_descriptions = re.split(r"\n\(\d+\) ", plan)[1:]
            # Deduplicate nodes, which are listed for both the initial and the final plan.
            nodes += {
                tuple(node.splitlines()[:2]): node for node in node_descriptions
            }.values()


def find_nodes_with_file_stream(
    nodes: Iterable[str], operator_pattern: str
) -> list[str]:
    return [
        node
        for node in nodes
        if re.match(operator_pattern, node) and "file_stream" in node
    ]


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark: SparkSession, changed: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def run_sql(data_dir: Path, statement: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB statement on the tables in ``data_dir`` and return its columns and rows."""
    with duckdb.connect() as connection:
        for table_name in SCHEMAS:
            path = data_dir / f"{table_name}.parquet"
            if path.exists():
                source = path / "*.parquet" if path.is_dir() else path
                connection.read_parquet(str(source)).create_view(table_name)
        result = connection.sql(statement)
        return result.columns, result.fetchall()


def assert_matches_sql(rows: DataFrame, data_dir: Path, statement: str) -> None:
    """Assert that columns and rows match DuckDB's, comparing floats to nine significant digits."""

    def to_multiset(records: Iterable[tuple]) -> Counter:
        return Counter(
            tuple(
                f"{value:.9g}" if isinstance(value, float) else value for value in row
            )
            for row in records
        )

    columns, expected = run_sql(data_dir, statement)
    assert rows.columns == columns
    assert to_multiset(rows.collect()) == to_multiset(expected)
