"""Check that every query with a reference SQL statement returns the same rows as that SQL."""

import importlib
import pkgutil
from concurrent.futures import ThreadPoolExecutor

import pytest

import ferryline.queries
from ferryline import run_extract
from ferryline.queries import extracts
from ferryline.queries.scenario import request, create_sandbox
from ferryline.schemas import TABLE_BATCH_KEY
from tests.support import assert_matches_sql, values

QUERY_MODULES = [
    importlib.import_module(module.name)
    for module in pkgutil.iter_modules(ferryline.queries.__path__, "ferryline.queries.")
]
QUERIES_WITH_SQL = {
    name: (getattr(module, name), statement)
    for module in QUERY_MODULES
    for attr_name, statement in vars(module).items()
    if attr_name.endswith("_SQL") and not attr_name.startswith("_")
    for name in [attr_name.removesuffix("_SQL").lower()]
}


@pytest.fixture(scope="module")
def results(request, spark, sample_tables):
    """Run the selected queries in a thread pool, since a single query leaves most cores idle."""
    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and "results" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        name: pool.submit(QUERIES_WITH_SQL[name][0], spark, str(sample_tables))
        for name in selected_names
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(results, sample_tables, name):
    assert_matches_sql(results[name].result(), sample_tables, QUERIES_WITH_SQL[name][1])


def test_batch_error_recovery_matches_scheduled_extract(spark, sample_tables):
    result_df = extracts.extract_batch_error_recovery(spark, str(sample_tables))
    columns = ["table_name", "stream_id", "step", "content_md5"]
    expected_sql = (
        f"SELECT {', '.join(columns)} FROM ({extracts.EXTRACT_ALL_TENANTS_SQL})"
    )
    assert_matches_sql(result_df.select(columns), sample_tables, expected_sql)
    attempt_outcomes = set(values(result_df, "attempt", "error_number"))
    assert attempt_outcomes == {(1, None), (2, None), (2, 547)}


def test_scheduled_run_logs_every_step_and_advances_every_watermark(
    spark, sample_tables
):
    warehouse = create_sandbox(spark, str(sample_tables))
    run_id = run_extract(warehouse, request(batch_size=extracts.SMALL_BATCH)).run_id
    steps_df = warehouse.read("run_steps").filter(f"run_id = '{run_id}'")
    actual_df = steps_df.select(
        *TABLE_BATCH_KEY, "status", "rows_processed", "total_rows_processed"
    )
    assert_matches_sql(actual_df, sample_tables, extracts.BATCH_RUNNING_TOTAL_SQL)
    enabled_configs_df = warehouse.read("table_config").filter(
        "is_active AND tenant_extract"
    )
    assert set(values(enabled_configs_df, "last_run_id")) == {run_id}
