"""Ingest files and metadata into the shared store, or load files directly into a tenant table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ferryline.functions.times import utc_now
from ferryline.operators.chunks import MAX_VALUE_BYTES, with_chunk_checksums, summaries
from ferryline.operators.filters import given
from ferryline.operators.metadata import check_metadata, normalize_guids
from ferryline.plans.consumer import merge_pending
from ferryline.plans.rewrites import replace_where
from ferryline.sources.directory import Directory
from ferryline.sources.warehouse import Draft, Warehouse


def ingest_directory(
    warehouse: Warehouse,
    root: str,
    source_table: str,
    max_value_bytes: int = MAX_VALUE_BYTES,
) -> DataFrame:
    """Overwrite a source table with the contents of a directory tree and return the stored rows.

    Files larger than ``max_value_bytes`` are split into chunks of at most that size.
    """
    table_filter = given(source_table=source_table)
    with warehouse.update() as draft:
        blobs = _ingest_tree(draft, root, source_table, max_value_bytes)
        replace_where(draft, "source_blobs", table_filter, blobs)
    return warehouse.read("source_blobs").filter(table_filter)


def load_directory(
    warehouse: Warehouse,
    root: str,
    tenant: str,
    table_name: str,
    max_value_bytes: int = MAX_VALUE_BYTES,
) -> DataFrame:
    """Like ``ingest_directory``, but load files without metadata directly into a tenant table.

    The files are included in the tenant's next export, versioned by their last write time.
    """
    merge_pending(warehouse)
    table_filter = given(table_name=table_name)
    owner_columns = {"tenant": lit(tenant), "table_name": lit(table_name)}
    with warehouse.update() as draft:
        blobs = _ingest_tree(draft, root, table_name, max_value_bytes)
        target_df = blobs.withColumns(
            owner_columns | {"modified_on": col("last_write_time")}
        )
        replace_where(draft, "target_blobs", table_filter, target_df)
    return warehouse.read("target_blobs").filter(table_filter)


def _ingest_tree(
    draft: Draft, root: str, source_table: str, max_value_bytes: int
) -> DataFrame:
    """Write the chunks of a directory tree's large files and return all of its blobs."""
    directory = Directory(draft.base.spark, root, max_value_bytes)
    if directory.has_large_files:
        draft.append("blob_chunks", with_chunk_checksums(directory.chunks()))
    new_chunks = draft.result.newer_than(draft.base).read("blob_chunks")
    return directory.blobs(source_table, summaries(new_chunks))


def quarantine_metadata(warehouse: Warehouse, now: datetime | None = None) -> None:
    """Normalise and store valid metadata; quarantine invalid rows unchanged with their verdict."""
    with warehouse.update() as draft:
        checked_df = check_metadata(draft.base.read("blob_metadata"), now or utc_now())
        draft.replace(
            "clean_metadata", normalize_guids(checked_df.filter("verdict = 'ok'"))
        )
        draft.replace("quarantined_metadata", checked_df.filter("verdict <> 'ok'"))
