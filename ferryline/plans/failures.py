"""Pre-copy validation checks and error code mapping for table copy failures."""

import re
from collections.abc import Collection
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    format_string,
    lit,
    struct,
    when,
)

from ferryline.operators.configs import has_target_name, with_existence_flags
from ferryline.operators.routing import has_known_columns
from ferryline.schemas import ROOTS_STEP, SETUP_STEP

# Config validations that can run before a table is copied.
SETUP_CHECKS = NAME, UNITS, TABLES, COLUMNS = ("name", "units", "tables", "columns")

# Error codes that the error rules match on.
UNKNOWN_COLUMN = 207
UNKNOWN_OBJECT = 208
RAISED = 50000
TIMED_OUT = -2
BAD_VALUE = 245
NO_MEMORY = 701
WRITE_FAILED = 823
DAMAGED_FILE = 824
NO_SPACE = 1105

# Spark message patterns per code. Spark wraps root causes in other errors, so match those first.
_ERROR_PATTERNS = {
    NO_MEMORY: "OutOfMemoryError",
    NO_SPACE: "No space left on device|Disk quota exceeded|QuotaExceededException",
    TIMED_OUT: "TimeoutException",
    UNKNOWN_COLUMN: "UNRESOLVED_COLUMN",
    UNKNOWN_OBJECT: "PATH_NOT_FOUND|FILE_NOT_EXIST",
    BAD_VALUE: "CAST_INVALID_INPUT|PARQUET_COLUMN_DATA_TYPE_MISMATCH",
    RAISED: "USER_RAISED_EXCEPTION",
    DAMAGED_FILE: "FAILED_READ_FILE|ChecksumException",
    WRITE_FAILED: "TASK_WRITE_FAILED|IOException",
}


def find_existing_tables(
    tables: DataFrame,
    changed_tables: Collection[str],
    blobs: DataFrame,
    metadata: DataFrame,
) -> list[DataFrame]:
    """Return the configs' source and metadata table names that exist, without deduplicating.

    Configs in ``changed_tables`` have changed blobs, so both of their tables are known to exist.
    The remaining names, at most two per config, are pushed down as scan filters. If none remain,
    the scans are skipped.
    """
    dfs_by_column = {"source_table": blobs, "metadata_table": metadata}
    has_changes = col("table_name").isin(list(changed_tables))
    unverified_exprs = [
        array_except(collect_set(column), collect_set(when(has_changes, col(column))))
        for column in dfs_by_column
    ]
    unverified_names = tables.coalesce(1).select(unverified_exprs).first()
    verified_df = tables.filter(has_changes)
    return [
        verified_df.select(column).union(
            df.select(column).filter(col(column).isin(names))
        )
        for (column, df), names in zip(dfs_by_column.items(), unverified_names)
    ]


def with_setup_faults(
    tables: DataFrame,
    units: DataFrame,
    blobs: DataFrame,
    metadata: DataFrame,
    checks: Collection[str],
) -> DataFrame:
    """Add each config's first error as ``step_number``, ``error_number`` and ``error_message``.

    Without these checks, a misconfigured table would appear to have no changes, and its watermark
    would advance past changes that were never copied.
    """
    invalid_name_error = _build_error_struct(
        SETUP_STEP, RAISED, "No three-part target for '%s'.", "table_name"
    )
    message = "Unit list missing in %s for '%s'."
    missing_units_error = _build_error_struct(
        SETUP_STEP, RAISED, message, "target_database", "table_name"
    )
    missing_table_error = partial(
        _build_error_struct, ROOTS_STEP, UNKNOWN_OBJECT, "Unknown object '%s'."
    )
    validations = [
        (NAME, has_target_name(), invalid_name_error),
        (UNITS, col("has_units"), missing_units_error),
        (TABLES, col("has_source"), missing_table_error("source_table")),
        (TABLES, col("has_metadata"), missing_table_error("metadata_table")),
        (TABLES, col("has_target"), missing_table_error("table_name")),
        (
            COLUMNS,
            has_known_columns(),
            _build_error_struct(ROOTS_STEP, UNKNOWN_COLUMN, "Unknown column"),
        ),
    ]
    first_error = coalesce(
        *(
            when(~is_valid & lit(check in checks), error)
            for check, is_valid, error in validations
        )
    )
    flagged_df = with_existence_flags(tables, units, blobs, metadata)
    return flagged_df.withColumn("fault", first_error).select(
        *tables.columns, "fault.*"
    )


def _build_error_struct(step: int, number: int, message: str, *columns: str) -> Column:
    return struct(
        lit(step).alias("step_number"),
        lit(number).alias("error_number"),
        format_string(message, *columns).alias("error_message"),
    )


def is_job_failure(error: Exception) -> bool:
    """Return whether the error rules apply to an exception. Any other exception is a bug."""
    return isinstance(error, (PySparkException, Py4JJavaError))


def error_number(error: Exception) -> int | None:
    """Return the error code matching an exception's message, or None if it is unrecognised."""
    return next(
        (
            code
            for code, pattern in _ERROR_PATTERNS.items()
            if re.search(pattern, str(error))
        ),
        None,
    )
