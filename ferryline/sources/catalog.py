"""Register and read catalog tables, and resolve ``database.schema.table`` names from configs."""

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ferryline.operators.contents import FILE_BUCKETS, JOIN_BUCKETS
from ferryline.sources import files

_SAFE_NAME_PATTERN = re.compile(r"[a-z0-9]+(_[a-z0-9]+)*")


@dataclass(frozen=True)
class Catalog:
    """Resolves three-part table names to Spark identifiers.

    If the session has a catalog named after the database, the name resolves within that catalog.
    Spark's built-in catalog has one fewer level, so there ``vault.dbo.scans`` maps to table
    ``scans`` in database ``vault__dbo``. ``prefix`` is prepended to that database name to avoid
    collisions between sites.
    """

    spark: SparkSession
    prefix: str = ""

    def identifier(self, name: str) -> str:
        """Return the table's quoted Spark identifier."""
        return ".".join(self._parts(name))

    def has(self, name: str) -> bool:
        """Return whether the table exists, even if it is empty."""
        return self.spark.catalog.tableExists(self.identifier(name))

    def declare(
        self, name: str, schema: StructType, path: str, buckets: int | None = None
    ) -> None:
        """Register a folder as an external table, creating its database if needed."""
        database = ".".join(self._parts(name)[:-1])
        # Dropping a database deletes its location, so keep table data outside it.
        database_location = _quote_literal(
            f"{path.rpartition('/')[0]}/_{_sanitize_name(name.split('.')[:-1])}"
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {database} LOCATION {database_location}"
        )
        files.make_folder(self.spark, path)
        register_table(self.spark, self.identifier(name), schema, path, buckets=buckets)

    def _parts(self, name: str) -> list[str]:
        *namespace, table = parts = name.split(".")
        if len(parts) != 3 or not self.spark.conf.get(
            f"spark.sql.catalog.{parts[0]}", None
        ):
            parts = [self.prefix + _sanitize_name(namespace), _sanitize_name([table])]
        return ["`" + part.replace("`", "``") + "`" for part in parts]


def register_table(
    spark: SparkSession,
    identifier: str,
    schema: StructType,
    path: str,
    partition_columns: Sequence[str] = (),
    buckets: int | None = None,
) -> None:
    """Create an external Parquet table if absent, optionally bucketed by ``stream_id``."""
    clauses = [
        "USING parquet",
        f"LOCATION {_quote_literal(files.qualify_path(spark, path))}",
    ]
    clauses += [f"PARTITIONED BY ({', '.join(partition_columns)})"] * bool(
        partition_columns
    )
    clauses += [f"CLUSTERED BY (stream_id) INTO {buckets} BUCKETS"] * bool(buckets)
    columns_ddl = schema.toNullable().toDDL()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {identifier} ({columns_ddl}) {' '.join(clauses)}"
    )
    if partition_columns:
        spark.catalog.recoverPartitions(identifier)


def read_catalog_table(spark: SparkSession, identifier: str) -> DataFrame:
    """Refresh and read a table, recording any Spark bucketing by ID in the column metadata."""
    spark.catalog.refreshTable(identifier)
    df = spark.table(identifier)
    description_df = spark.sql(f"DESCRIBE EXTENDED {identifier}")
    table_info = {key: value for key, value, _ in description_df.collect()}
    if (
        table_info.get("Bucket Columns") != "[`stream_id`]"
        or table_info.get("Provider") == "hive"
    ):
        return df
    bucket_metadata = dict.fromkeys(
        [FILE_BUCKETS, JOIN_BUCKETS], int(table_info["Num Buckets"])
    )
    return df.withMetadata("stream_id", bucket_metadata)


def _sanitize_name(parts: Sequence[str]) -> str:
    """Join parts into a valid name for the case-insensitive catalog, adding a hash if altered."""
    joined_name = "__".join(parts)
    if 0 < len(joined_name) <= 80 and all(map(_SAFE_NAME_PATTERN.fullmatch, parts)):
        return joined_name
    digest = hashlib.md5(".".join(parts).encode()).hexdigest()
    return f"{re.sub('[^a-z0-9]', '_', joined_name.lower())[:48]}___{digest}"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
