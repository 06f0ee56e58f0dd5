"""Batch and streaming readers for Parquet tables with declared schemas.

A table is a single file, a folder of files, or a folder of partitions like ``source_table=scans``,
which Spark can prune. It can also be bucketed by ``stream_id`` (see ``write_bucketed``).

Spark reads a column missing from a file as null, which is indistinguishable from a blob without
content. Every file's schema is therefore validated first.
"""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, unix_micros
from pyspark.sql.pandas.types import from_arrow_type

from ferryline.errors import SchemaMismatch
from ferryline.operators.contents import (
    ADDRESS,
    BLOB_WRITE_OPTIONS,
    addressed,
    file_number,
    get_column_metadata,
)
from ferryline.operators.filters import union_all
from ferryline.schemas import OPTIONAL_COLUMNS, SCHEMAS, TENANT_TABLES
from ferryline.session import distribute_package
from ferryline.sources import files
from ferryline.sources.catalog import register_table, read_catalog_table

Batches = Iterator[pa.RecordBatch]

# Parquet files carry no bucketing metadata, so a sidecar file stores the bucket count.
BUCKETS_FILE = "_stream_id_buckets"

_ARRIVAL_PATH_KEY = "arrives_at"


def get_table_path(folder: str, name: str) -> str:
    """Return a table's path under ``folder``. The path may be a file or a folder of files."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def infer_partition_columns(spark: SparkSession, path: str) -> list[str]:
    """Infer partition columns from the first partition folder at each level."""
    children = (
        files.glob(spark, f"{files.literal(path)}/*=*")
        if files.is_folder(spark, path)
        else []
    )
    if not (children and files.is_folder(spark, children[0])):
        return []
    return [
        children[0].rpartition("/")[2].partition("=")[0],
        *infer_partition_columns(spark, children[0]),
    ]


def list_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List files recursively with their path, numeric id (``file``), size and modification time."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    return reader.load(list(map(files.literal, paths))).select(
        "_metadata.file_path",
        file_number(col("_metadata.file_path")).alias("file"),
        "_metadata.file_size",
        unix_micros("_metadata.file_modification_time").alias("file_time"),
    )


def check_schemas(spark: SparkSession, paths: Mapping[str, str]) -> None:
    """Raise if any of the tables' files has a missing or mistyped column. Runs at most one job."""
    folders = {
        name: path for name, path in paths.items() if files.is_folder(spark, path)
    }
    for name, path in paths.items():
        if name not in folders and (
            error := _find_single_file_error(spark, name, path)
        ):
            raise SchemaMismatch(error)
    listings = [
        tag_table_files(
            name, list_files(spark, [path]), infer_partition_columns(spark, path)
        )
        for name, path in folders.items()
    ]
    if listings:
        check_file_schemas(union_all(listings))


def tag_table_files(
    name: str, files_df: DataFrame, partition_columns: Sequence[str]
) -> DataFrame:
    """Tag each ``file_path`` with its table's ``name`` and partition columns (``partitions``)."""
    partitions_expr = (
        lit(list(partition_columns)).cast("array<string>").alias("partitions")
    )
    return files_df.select(lit(name).alias("name"), "file_path", partitions_expr)


def check_file_schemas(files_df: DataFrame) -> None:
    """Validate the schemas of files from ``tag_table_files``, reading footers on the executors."""

    def report_errors(batches: Batches) -> Batches:
        return (
            pa.record_batch({"fault": [error]})
            for error in _find_file_schema_errors(batches)
        )

    distribute_package(spark := files_df.sparkSession)
    coalesced_df = files_df.coalesce(spark.sparkContext.defaultParallelism)
    if (
        error := coalesced_df.mapInArrow(report_errors, "fault string")
        .selectExpr("min(fault)")
        .first()[0]
    ):
        raise SchemaMismatch(error)


def scan_table(spark: SparkSession, name: str, path: str) -> DataFrame:
    """Read the table at ``path``, assuming its files match the declared schema."""
    schema = SCHEMAS[name]
    partition_columns = infer_partition_columns(spark, path)
    if files.is_folder(spark, path) and files.exists(spark, f"{path}/{BUCKETS_FILE}"):
        # Spark only uses bucketing for tables registered in the catalog.
        table = _make_table_identifier(spark, path)
        buckets = files.read_text(spark, f"{path}/{BUCKETS_FILE}")
        register_table(spark, table, schema, path, partition_columns, int(buckets))
        return read_catalog_table(spark, table).select(schema.names)
    reader = spark.read.schema(schema).option(
        "recursiveFileLookup", not partition_columns
    )
    return reader.parquet(files.literal(path)).select(schema.names)


def write_bucketed(
    rows: DataFrame, path: str, buckets: int, partition_column: str
) -> None:
    """Write blobs to a new folder, partitioned by one column and bucketed by ``stream_id``.

    Blob contents are shuffled once here so later joins on the id avoid a shuffle. Adaptive query
    execution splits a skewed bucket across tasks, each of which writes its own files.
    """
    spark = rows.sparkSession
    if files.exists(spark, path):
        raise FileExistsError(f"{path} exists already")
    writer = rows.hint("rebalance", buckets, "stream_id").write.format("parquet")
    writer = (
        writer.partitionBy(partition_column)
        .bucketBy(buckets, "stream_id")
        .sortBy("stream_id")
    )
    table = _make_table_identifier(spark, path)
    writer.options(
        path=files.qualify_path(spark, path), **BLOB_WRITE_OPTIONS
    ).saveAsTable(table)
    # The table is external, so dropping it removes the catalog entry but keeps the files.
    spark.sql(f"DROP TABLE {table}")
    files.write_text_atomic(spark, f"{path}/{BUCKETS_FILE}", str(buckets))


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from ``folder`` after validating its schema."""
    return read_tables(spark, folder, name)[0]


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Validate and read tables from ``folder``, in the order given."""
    check_schemas(spark, {name: get_table_path(folder, name) for name in names})
    return [scan_table(spark, name, get_table_path(folder, name)) for name in names]


def stream_table(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table from ``folder`` as a stream that picks up new files.

    A file with a mismatched schema fails its micro-batch. Partition columns are only discovered if
    partitions exist when the stream starts. Blob rows include their address.
    """

    def validate_files(batches: Batches) -> Batches:
        for error in _find_file_schema_errors(batches):
            raise SchemaMismatch(error)
        return iter(())

    path = get_table_path(folder, name)
    check_schemas(spark, {name: path})
    # By default Spark ignores files a week older than the newest, which could skip late copies.
    reader = spark.readStream.schema(SCHEMAS[name]).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if partition_columns := infer_partition_columns(spark, path):
        stream_df = reader.option("basePath", path).parquet(files.literal(path))
    else:
        # The file stream source only accepts a single file through a glob pattern.
        pattern = get_table_path(files.literal(folder), f"{{{name}}}")
        stream_df = reader.option("recursiveFileLookup", "true").parquet(pattern)
    rows = stream_df.select(SCHEMAS[name].names)
    if name in TENANT_TABLES:
        rows = addressed(rows).withMetadata(ADDRESS, {_ARRIVAL_PATH_KEY: [name, path]})
    if not files.is_folder(spark, path):
        return rows
    # The validation branch emits no rows and sees only paths, so no content passes through Python.
    files_df = stream_df.where("_metadata.row_index = 0").select("_metadata.file_path")
    return (
        tag_table_files(name, files_df, partition_columns)
        .mapInArrow(validate_files, rows.schema)
        .union(rows)
    )


def read_stream_snapshot(stream_df: DataFrame) -> DataFrame:
    """Batch-read the current source files of a blob ``stream_table``, for lookups by address."""
    if not (source := get_column_metadata(stream_df, _ARRIVAL_PATH_KEY)):
        raise ValueError("the stream has to be a table of blobs from stream_table")
    return addressed(scan_table(stream_df.sparkSession, *source))


def conform(rows: DataFrame, name: str, *further: str) -> DataFrame:
    """Select and cast columns to match the declared schema, followed by any ``further`` columns."""
    missing_columns = OPTIONAL_COLUMNS.get(name, set()) - set(rows.columns)
    return rows.selectExpr(
        *(
            f"CAST({'NULL' if field.name in missing_columns else field.name}"
            f" AS {field.dataType.simpleString()}) AS {field.name}"
            for field in SCHEMAS[name]
        ),
        *further,
    )


def find_schema_error(
    name: str,
    location: str,
    dtypes: Iterable[tuple[str, str]],
    derived_columns: Iterable[str] = (),
) -> str | None:
    """Describe missing or mistyped columns, or return None. ``derived_columns`` may be absent."""
    # Timestamps stored with a time zone are read as UTC.
    actual_types = {
        column: "timestamp_ntz" if dtype == "timestamp" else dtype
        for column, dtype in dtypes
    }
    errors = []
    optional_columns = {*OPTIONAL_COLUMNS.get(name, ()), *derived_columns}
    for field in SCHEMAS[name]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types and field.name not in optional_columns:
            errors.append(f"{field.name} is missing")
        elif actual_types.get(field.name, expected_type) != expected_type:
            errors.append(
                f"{field.name} is {actual_types[field.name]}, not {expected_type}"
            )
    return f"{name} at {location}: {'; '.join(errors)}" if errors else None


def _make_table_identifier(spark: SparkSession, path: str) -> str:
    return (
        f"ferryline_{hashlib.md5(files.qualify_path(spark, path).encode()).hexdigest()}"
    )


def _find_single_file_error(spark: SparkSession, name: str, path: str) -> str | None:
    try:
        return _find_file_schema_error(name, files.qualify_path(spark, path), [])
    except (OSError, pa.ArrowException):
        # Fall back to Spark, which costs a job but supports more file systems and reports the cause.
        return find_schema_error(
            name, path, spark.read.parquet(files.literal(path)).dtypes
        )


def _find_file_schema_errors(batches: Batches) -> Iterator[str]:
    """Yield an error message for each listed file that doesn't match its table's schema."""
    for row in (row for batch in batches for row in batch.to_pylist()):
        if error := _find_file_schema_error(
            row["name"], files.from_uri(row["file_path"]), row["partitions"]
        ):
            yield error


def _find_file_schema_error(
    name: str, path: str, partition_columns: Sequence[str]
) -> str | None:
    # Spark would silently skip a file outside the partition folders.
    if not re.search(
        "".join(f"/{re.escape(column)}=[^/]*" for column in partition_columns)
        + r"/[^/]*\Z",
        path,
    ):
        return f"{name} at {path}: the file is in no partition by {', '.join(partition_columns)}"
    filesystem, fs_path = files.resolve_arrow_path(path)
    schema = pq.read_schema(fs_path, filesystem=filesystem)
    return find_schema_error(
        name,
        path,
        ((f.name, _get_type_name(f.type)) for f in schema),
        partition_columns,
    )


def _get_type_name(arrow_type: pa.DataType) -> str:
    try:
        return from_arrow_type(arrow_type).simpleString()
    except TypeError:
        return str(arrow_type)
