"""Incrementally maintain an index of the source blobs, with every column except their content."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from ferryline.frames import checkpoint_with_metrics
from ferryline.operators.contents import ADDRESS, in_files
from ferryline.plans.rewrites import replace_keys
from ferryline.schemas import SCHEMAS
from ferryline.sources.tables import (
    check_file_schemas,
    tag_table_files,
    list_files,
    infer_partition_columns,
)
from ferryline.sources.warehouse import Snapshot, Warehouse

_STORE = "source_blobs"
_FILE = SCHEMAS["source_files"].names


def refresh_source_keys(warehouse: Warehouse) -> None:
    """Incrementally refresh ``source_keys``, tracking processed files in ``source_files``.

    All source files are listed, but only those that are new or whose size or modification time
    changed are read and schema-validated. Keys from deleted files are removed.
    """
    with warehouse.update() as draft:
        spark = warehouse.spark
        locations = draft.base.locations(_STORE)
        known_files_df = draft.base.read("source_files").withColumn(
            "was_known", lit(True)
        )
        current_files_df = list_files(spark, locations)
        changed_files = checkpoint_with_metrics(
            current_files_df.join(known_files_df, _FILE, "full").filter(
                "was_known IS NULL OR file_path IS NULL"
            ),
            new="collect_list(if(was_known, NULL, file))",
        )
        if not changed_files.rows:
            return
        for adopted_path in set(locations) & set(draft.base.paths(_STORE)):
            new_files_df = list_files(spark, [adopted_path]).join(
                changed_files.side, _FILE, "left_semi"
            )
            check_file_schemas(
                tag_table_files(
                    _STORE, new_files_df, infer_partition_columns(spark, adopted_path)
                )
            )
        blobs_df = (
            skip_store_validation(draft.base)
            .located(_STORE)
            .filter(in_files(changed_files.totals["new"]))
        )
        keys_df = blobs_df.withColumns(
            {"file": col(ADDRESS).file, "source_address": col(ADDRESS)}
        )
        stale_files = checkpoint_with_metrics(
            changed_files.frame.filter("was_known").select("file")
        )
        replace_keys(draft, "source_keys", stale_files, keys_df)
        draft.replace("source_files", current_files_df.hint("rebalance"))


def read_source_keys(snapshot: Snapshot) -> DataFrame:
    """Return source blobs with their row addresses but no content, as of the last refresh."""
    return (
        snapshot.read("source_keys")
        .drop("file")
        .withColumnRenamed("source_address", ADDRESS)
    )


def skip_store_validation(snapshot: Snapshot) -> Snapshot:
    """Return a copy of the snapshot that skips schema validation for ``source_blobs``.

    Use it only to read files that a refresh has already validated.
    """
    return replace(snapshot, checked={*snapshot.checked, *snapshot.paths(_STORE)})
