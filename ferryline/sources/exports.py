"""Write, verify and read per-tenant blob exports, stored as compressed stripes with a manifest.

    <root>/export=<name>/attempt=<number>/tenant_folder=<tenant>/part=manifest/*.json
    <root>/export=<name>/attempt=<number>/tenant_folder=<tenant>/part=<stripe>/*.parquet

A stripe is a folder written by many tasks, so exports never shuffle blobs and have no size limit.
The deliverable is a tenant's folder from one attempt, which contains each row exactly once.
Re-exporting under the same name creates a new attempt. It supersedes the previous one only after it
is verified and its manifest is written, so a failed attempt never corrupts a valid export.

Chunks of large files are also stored as stripe rows, keyed by content ID and ``chunk_offset``, so a
single file is distributed across all stripes and covered by their checksums.

A manifest has one entry per stripe. Each entry records the ``folder`` to deliver and the folder it
``supersedes``, both relative to the root.
"""

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    expr,
    format_string,
    isnotnull,
    lit,
    octet_length,
    raise_error,
    regexp_extract,
    struct,
    when,
)
from pyspark.sql.types import StructType

from ferryline.errors import DamagedExport
from ferryline.frames import checkpoint, create_local_dataframe, checkpoint_with_metrics
from ferryline.functions.content import row_hash, unordered_checksum
from ferryline.functions.text import sanitize_folder_name
from ferryline.operators.contents import BLOB_WRITE_OPTIONS
from ferryline.operators.filters import union_all
from ferryline.schemas import INT, LONG, SCHEMAS, TEXT, build_schema
from ferryline.sources import files
from ferryline.sources.tables import conform

DEFAULT_STRIPES = 4
INTACT = "intact"
MISSING = "missing"
CORRUPT = "corrupt"
MANIFEST = "manifest"
EXPORT_PARTITION_COLUMNS = ["attempt", "tenant_folder", "part"]

_COLUMNS = SCHEMAS["target_blobs"].names
_PARTITION_SCHEMA = build_schema(attempt=INT, tenant_folder=TEXT, part=TEXT)
_HASH_COLUMNS = [*_COLUMNS, "chunk_offset"]
_STRIPE_SCHEMA = StructType(
    [
        *SCHEMAS["target_blobs"],
        *build_schema(chunk_offset=LONG, row_hash=LONG),
        *_PARTITION_SCHEMA,
    ]
)
_MANIFEST_SCHEMA = build_schema(
    tenant=TEXT,
    stripe=INT,
    stripe_name=TEXT,
    row_count=LONG,
    total_bytes=LONG,
    checksum=TEXT,
    folder=TEXT,
    supersedes=TEXT,
)
_STATS_COLUMNS = ["row_count", "total_bytes", "checksum"]


class ExportData(NamedTuple):
    """An export's target rows and per-tenant chunks of large files."""

    blobs: DataFrame
    chunks: DataFrame


def format_export_name(exported_at: datetime) -> str:
    """Format a timestamp as an export name, such as ``20250701_0600_FULL``."""
    return f"{exported_at:%Y%m%d_%H%M}_FULL"


def get_export_folder(root: str, name: str) -> str:
    """Return the folder containing all of an export's attempts."""
    return f"{root}/export={name}"


def write_export(
    blobs: DataFrame,
    root: str,
    name: str,
    stripes: int = DEFAULT_STRIPES,
    tenant: str | None = None,
    compress: bool = True,
    chunks: DataFrame | None = None,
) -> DataFrame:
    """Export target rows, verify the stripes, and return the manifest.

    If ``tenant`` is given, it gets an export even when it has no rows. Blob contents are read
    twice: each row is written with its hash, then read back and verified against that hash. If
    there are large files, ``chunks`` must contain their chunks for each tenant.
    """
    if not str(root).strip():
        raise ValueError("an export needs a path")
    if stripes < 1:
        raise ValueError(f"an export needs at least one stripe, not {stripes}")
    spark = blobs.sparkSession
    previous_attempt_paths = files.glob(
        spark, f"{files.literal(get_export_folder(root, name))}/attempt=*"
    )
    attempt = (
        max(
            (int(path.rpartition("=")[2]) for path in previous_attempt_paths), default=0
        )
        + 1
    )
    folder = f"{get_export_folder(root, name)}/attempt={attempt}"

    stripe = expr(
        f"int(pmod(xxhash64(table_name, stream_id, chunk_offset), {stripes}) + 1)"
    )
    rows = _add_chunk_rows(conform(blobs, "target_blobs"), chunks).withColumn(
        "stripe", stripe
    )
    expected_counts = checkpoint_with_metrics(
        _add_partition_columns(_count_expected_rows(rows, stripes, tenant), attempt)
    )
    # Write a null placeholder row to each empty stripe so it has a file whose loss is detectable.
    placeholders = expected_counts.frame.filter("due_rows = 0").select(
        "tenant", "stripe"
    )
    hashed_df = _add_partition_columns(
        union_all([rows.withColumn("row_hash", row_hash(_HASH_COLUMNS)), placeholders]),
        attempt,
    )
    writer = hashed_df.drop("stripe", "attempt").write.partitionBy(
        "tenant_folder", "part"
    )
    writer.options(
        compression="zstd" if compress else "none", **BLOB_WRITE_OPTIONS
    ).parquet(folder)

    entries = expected_counts.frame.join(
        _compute_stripe_stats(read_stripes(spark, root, name, [attempt])),
        EXPORT_PARTITION_COLUMNS,
        "left",
    )
    entries = entries.withColumns(
        {
            "stripe_name": format_string("%s_%s_%02d", "tenant", lit(name), "stripe"),
            "folder": concat(
                lit(f"export={name}/attempt={attempt}/tenant_folder="), "tenant_folder"
            ),
            "state": expr(
                f"if(row_count = due_rows AND altered = 0, '{INTACT}', '{CORRUPT}')"
            ),
        }
    )
    if previous_attempt_paths:
        superseded_df = _read_current_manifest(spark, root, name).selectExpr(
            "tenant_folder", "folder AS supersedes"
        )
        entries = entries.join(superseded_df.distinct(), "tenant_folder", "left")
    else:
        entries = entries.withColumn("supersedes", lit(None).cast("string"))
    manifest = _require_intact_stripes(
        entries.select(
            *_MANIFEST_SCHEMA.names, *EXPORT_PARTITION_COLUMNS, "state"
        ).repartition("tenant_folder")
    )
    output_df = manifest.select(
        *_MANIFEST_SCHEMA.names, "tenant_folder", lit(MANIFEST).alias("part")
    )
    output_df.write.mode("append").partitionBy("tenant_folder", "part").json(folder)
    return manifest


def is_exported(spark: SparkSession, root: str, name: str, tenant: str) -> bool:
    """Return whether the tenant has a completed export with the given name."""
    if not files.exists(spark, get_export_folder(root, name)):
        return False
    return (
        not _read_current_manifest(spark, root, name)
        .filter(col("tenant") == tenant)
        .isEmpty()
    )


def read_manifest(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read the manifest entries from each tenant's latest completed attempt of an export."""
    if not files.exists(spark, get_export_folder(root, name)):
        raise DamagedExport(f"no manifest for {name} in {root}")
    manifest = checkpoint_with_metrics(_read_current_manifest(spark, root, name))
    existing_parts = _list_existing_parts(spark, root, name)
    uncommitted_part = existing_parts.join(
        manifest.side, "tenant_folder", "left_anti"
    ).first()
    if uncommitted_part or not manifest.rows:
        location = (
            f"tenant_folder={uncommitted_part.tenant_folder}"
            if uncommitted_part
            else root
        )
        raise DamagedExport(f"no manifest for {name} in {location}")
    return manifest.frame


def check_stripes(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Verify stripe files and return the manifest with a ``state``: intact, missing or corrupt."""
    manifest = read_manifest(spark, root, name)
    # Skip unreadable files so their missing rows flag the stripe instead of aborting the check.
    stripes_df = read_stripes(
        spark, root, name, _collect_attempts(manifest), ignoreCorruptFiles=True
    )
    actual_stats = _compute_stripe_stats(stripes_df).select(
        *EXPORT_PARTITION_COLUMNS, struct(_STATS_COLUMNS).alias("found")
    )
    existing_parts = _list_existing_parts(spark, root, name).withColumn(
        "present", lit(True)
    )
    state = when(col("found") == struct(_STATS_COLUMNS), INTACT).when(
        col("present"), CORRUPT
    )
    joined_df = manifest.join(actual_stats, EXPORT_PARTITION_COLUMNS, "left").join(
        existing_parts, EXPORT_PARTITION_COLUMNS, "left"
    )
    return checkpoint(
        joined_df.select(*manifest.columns, state.otherwise(MISSING).alias("state"))
    )


def read_export(checked_manifest: DataFrame, root: str, name: str) -> ExportData:
    """Read an export using the result of ``check_stripes``. Raise if any stripe is not intact."""
    attempts = _collect_attempts(_require_intact_stripes(checked_manifest))
    rows = read_stripes(checked_manifest.sparkSession, root, name, attempts).filter(
        "stream_id IS NOT NULL"
    )
    rows = rows.join(
        checkpoint_with_metrics(checked_manifest.select(EXPORT_PARTITION_COLUMNS)).side,
        EXPORT_PARTITION_COLUMNS,
        "left_semi",
    )
    chunk_columns = ("tenant", "stream_id AS content_id", "chunk_offset", "file_stream")
    return ExportData(
        rows.filter("chunk_offset IS NULL").select(_COLUMNS),
        rows.filter("chunk_offset IS NOT NULL").selectExpr(*chunk_columns),
    )


def read_stripes(
    spark: SparkSession, root: str, name: str, attempts: list[int], **options: bool
) -> DataFrame:
    """Read all stripe rows for the given attempts."""
    folder = get_export_folder(root, name)
    reader = spark.read.schema(_STRIPE_SCHEMA).options(basePath=folder, **options)
    df = reader.parquet(
        *(files.literal(f"{folder}/attempt={attempt}") for attempt in attempts)
    )
    return df.filter(col("part") != MANIFEST)


def _add_chunk_rows(blobs: DataFrame, chunks: DataFrame | None) -> DataFrame:
    if chunks is not None:
        return union_all([blobs, chunks.withColumnRenamed("content_id", "stream_id")])
    missing_chunks_error = raise_error(
        expr("'The chunks of ' || stream_id || ' are not there to export'")
    )
    validated_chunks = when(isnotnull("chunks"), missing_chunks_error).otherwise(
        col("chunks")
    )
    return blobs.withColumns(
        {"chunks": validated_chunks, "chunk_offset": lit(None).cast("long")}
    )


def _count_expected_rows(
    rows: DataFrame, stripes: int, tenant: str | None
) -> DataFrame:
    """Compute the expected row count per tenant and stripe, reading only key columns."""
    counts_df = rows.selectExpr("tenant", "stripe", "1 AS rows")
    if tenant is not None:
        zero_count_row = {"tenant": tenant, "stripe": 1, "rows": 0}
        counts_df = counts_df.union(
            create_local_dataframe(
                rows.sparkSession, [zero_count_row], counts_df.schema
            )
        )
    return (
        counts_df.groupBy("tenant", "stripe")
        .agg(F.sum("rows").alias("rows"))
        .groupBy("tenant")
        .agg(expr("map_from_entries(collect_list((stripe, rows))) AS by_stripe"))
        .selectExpr("*", f"explode(sequence(1, {stripes})) AS stripe")
        .selectExpr("tenant", "stripe", "zeroifnull(by_stripe[stripe]) AS due_rows")
    )


def _add_partition_columns(rows: DataFrame, attempt: int) -> DataFrame:
    partition_values = [
        lit(attempt),
        sanitize_folder_name("tenant"),
        col("stripe").cast("string"),
    ]
    return rows.withColumns(dict(zip(EXPORT_PARTITION_COLUMNS, partition_values)))


def _compute_stripe_stats(stripes_df: DataFrame) -> DataFrame:
    """Compute each stripe's row count, total bytes, checksum and number of hash mismatches."""
    hashed_df = stripes_df.select(
        *EXPORT_PARTITION_COLUMNS,
        "row_hash",
        octet_length("file_stream").alias("size_bytes"),
        when(isnotnull("stream_id"), row_hash(_HASH_COLUMNS)).alias("hash"),
    )
    return hashed_df.groupBy(EXPORT_PARTITION_COLUMNS).agg(
        expr("count(hash) AS row_count"),
        expr("zeroifnull(sum(size_bytes)) AS total_bytes"),
        unordered_checksum("hash").alias("checksum"),
        expr("count_if(NOT hash <=> row_hash) AS altered"),
    )


def _read_current_manifest(spark: SparkSession, root: str, name: str) -> DataFrame:
    reader = spark.read.schema(
        StructType([*_MANIFEST_SCHEMA, *_PARTITION_SCHEMA])
    ).option("mode", "FAILFAST")
    entries = reader.json(files.literal(get_export_folder(root, name))).filter(
        col("part") == MANIFEST
    )
    latest_attempt = F.max("attempt").over(Window.partitionBy("tenant_folder"))
    latest_entries = (
        entries.withColumn("newest", latest_attempt)
        .filter("attempt = newest")
        .drop("newest")
    )
    return latest_entries.withColumn("part", col("stripe").cast("string"))


def _list_existing_parts(spark: SparkSession, root: str, name: str) -> DataFrame:
    """List the partition values of every stripe and manifest that has a file, readable or not."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files_df = reader.load(files.literal(get_export_folder(root, name)))
    pattern = r"/attempt=(\d+)/tenant_folder=([^/]*)/part=([^/]*)/[^/]*$"
    partition_values = (
        regexp_extract("path", pattern, group)
        .try_cast(field.dataType)
        .alias(field.name)
        for group, field in enumerate(_PARTITION_SCHEMA, 1)
    )
    return (
        files_df.filter(col("path").rlike(pattern)).select(*partition_values).distinct()
    )


def _collect_attempts(manifest: DataFrame) -> list[int]:
    return manifest.agg(collect_set("attempt")).first()[0]


def _require_intact_stripes(manifest: DataFrame) -> DataFrame:
    """Return the checkpointed manifest, or raise an error naming the first non-intact stripe."""
    error_expr = f"if(state = '{INTACT}', NULL, stripe_name || ' is ' || state)"
    checkpointed = checkpoint_with_metrics(
        manifest, first=f"min({error_expr})", faults=f"count({error_expr})"
    )
    if checkpointed.totals["faults"]:
        raise DamagedExport(
            "{first} ({faults} stripes are not intact)".format(**checkpointed.totals)
        )
    return checkpointed.frame
