"""Streaming updates to a consumer's tables from deltas and tombstones.

The state store holds only keys; contents are fetched by address afterwards. Ids are uniformly
distributed, so even a small batch can touch most target partitions. Changes are therefore
appended to *pending* tables and merged into the target every few batches.
``plans.consumer.read_current_blobs`` reflects pending changes immediately.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, expr, isnull, struct, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ferryline.errors import WriteValidationError
from ferryline.frames import checkpoint, checkpoint_with_metrics
from ferryline.operators.contents import ADDRESS, fetch
from ferryline.operators.deletions import (
    is_tombstoned,
    get_latest_tombstones,
    filter_delete_enabled,
)
from ferryline.operators.filters import union_all
from ferryline.operators.versions import (
    ARRIVAL_ORDER,
    VERSION_ARRIVAL_KEY,
    version_rank,
)
from ferryline.plans.consumer import merge_pending
from ferryline.plans.rewrites import replace_keys
from ferryline.schemas import BLOB_KEY_ID_FIRST, VERSION_KEY_ID_FIRST, SCHEMAS
from ferryline.sources import files
from ferryline.sources.tables import read_stream_snapshot
from ferryline.sources.warehouse import Draft, Warehouse
from ferryline.streaming.sink import follow, get_checkpoint_folder

COMPACTION_INTERVAL_BATCHES = 20


def follow_versions(
    warehouse: Warehouse, deltas: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Deduplicate blob versions and append each one to ``blob_versions`` exactly once.

    Every version stays in the state store indefinitely, so no batch reads earlier output. Among
    duplicates within a batch, the earliest received is kept.
    """
    new_versions = _select_new_top_ranked(
        _prepare_candidates(deltas),
        VERSION_KEY_ID_FIRST,
        struct("offered_at", *ARRIVAL_ORDER),
    )
    return follow(
        new_versions,
        warehouse,
        "versions",
        _make_batch_appender(deltas, "blob_versions"),
        interval,
    )


def follow_deltas(
    warehouse: Warehouse,
    deltas: DataFrame,
    interval: str | None = None,
    fold_every: int = COMPACTION_INTERVAL_BATCHES,
) -> StreamingQuery:
    """Upsert the latest version of each blob into the target, regardless of arrival order.

    The state store tracks each blob's latest version and is initialised from the target, so a
    batch writes only the new latest versions and never reads the target. A deleted blob is
    restored only by a newer version.

    Pending versions are merged into the target every ``fold_every`` batches. Without an
    ``interval``, this blocks until the query terminates and then runs a final merge.
    """
    candidates = union_all(
        [_prepare_candidates(deltas), _stream_initial_versions(warehouse)]
    )
    latest_versions = _select_new_top_ranked(
        candidates, BLOB_KEY_ID_FIRST, version_rank()
    )
    append_batch = _make_batch_appender(deltas, "pending_blobs")
    return _start_stream_with_compaction(
        latest_versions, warehouse, "deltas", append_batch, interval, fold_every
    )


def follow_tombstones(
    warehouse: Warehouse,
    tombstones: DataFrame,
    interval: str | None = None,
    fold_every: int = COMPACTION_INTERVAL_BATCHES,
) -> StreamingQuery:
    """Apply tombstones to delete-enabled tables and maintain ``deletion_ledger``.

    The ledger records each blob's latest tombstone and its effect: deleted, outdated or unknown. A
    batch reads only the partitions of its blobs. Deletions are merged as in ``follow_deltas``.
    """
    ledger_key = ["blob_id", "table_name"]
    effect = (
        when(expr("held IS NULL AND earlier_effect = 'deleted'"), "deleted")
        .when(isnull("held"), "unknown")
        .when(is_tombstoned(), "deleted")
        .otherwise("outdated")
    )

    def apply_tombstones(draft: Draft, batch_df: DataFrame) -> None:
        entries = checkpoint(batch_df).withColumn("blob_id", col("stream_id"))
        target = draft.base.read("target_blobs", near=entries)
        ledger = draft.base.read("deletion_ledger", near=entries)
        existing_blobs = target.selectExpr(
            *BLOB_KEY_ID_FIRST, "modified_on", "true AS held"
        )
        previous_effects = ledger.selectExpr(*ledger_key, "effect AS earlier_effect")
        joined = entries.join(existing_blobs, BLOB_KEY_ID_FIRST, "left").join(
            previous_effects, ledger_key, "left"
        )
        ledger_updates = checkpoint_with_metrics(joined.withColumn("effect", effect))
        draft.append(
            "pending_deletions",
            ledger_updates.packed().filter("held AND effect = 'deleted'"),
        )
        replace_keys(
            draft,
            "deletion_ledger",
            ledger_updates.narrowed(*ledger_key),
            ledger_updates.packed(),
        )

    latest_tombstones = get_latest_tombstones(
        filter_delete_enabled(tombstones, warehouse.read("table_config"))
    )
    return _start_stream_with_compaction(
        latest_tombstones,
        warehouse,
        "tombstones",
        apply_tombstones,
        interval,
        fold_every,
    )


def _prepare_candidates(deltas: DataFrame) -> DataFrame:
    """Select keys and addresses and add the micro-batch timestamp, which is stable on replay."""
    return deltas.select(
        *VERSION_ARRIVAL_KEY, current_timestamp().alias("offered_at"), ADDRESS
    )


def _select_new_top_ranked(
    candidates: DataFrame, key: Sequence[str], rank: Column
) -> DataFrame:
    """Emit the address of each key's minimum-rank row so far, only in the batch it arrives in.

    Unlike ``dropDuplicates``, an aggregate reduces hot keys before the shuffle and picks the
    same row when a task is retried.
    """
    best = F.min(struct(rank.alias("rank"), "offered_at", ADDRESS)).alias("best")
    is_new = col("best.offered_at") == current_timestamp()
    return candidates.groupBy(*key).agg(best).filter(is_new).select(f"best.{ADDRESS}")


def _make_batch_appender(
    deltas: DataFrame, table: str
) -> Callable[[Draft, DataFrame], None]:
    """Return a batch handler that fetches delta rows by address and appends them to ``table``."""

    def append_batch(draft: Draft, batch_df: DataFrame) -> None:
        addresses = checkpoint_with_metrics(batch_df.select(ADDRESS))
        rows_written = (
            addresses.rows
            and draft.append(
                table, fetch(read_stream_snapshot(deltas), addresses)
            ).added
        )
        if rows_written != addresses.rows:
            raise WriteValidationError(
                f"{addresses.rows} rows were due, but {rows_written} were written"
            )

    return append_batch


def _stream_initial_versions(warehouse: Warehouse) -> DataFrame:
    """Stream the versions that were in the target when the deltas query first started."""
    spark = warehouse.spark
    checkpoint_dir = get_checkpoint_folder(warehouse, "deltas")
    if not files.exists(spark, f"{checkpoint_dir}/offsets"):
        merge_pending(warehouse)
        warehouse.read("target_blobs").select(VERSION_ARRIVAL_KEY).write.parquet(
            f"{checkpoint_dir}-held", "append"
        )
    schema = StructType(
        [SCHEMAS["target_blobs"][column] for column in VERSION_ARRIVAL_KEY]
    )
    return spark.readStream.schema(schema).parquet(
        files.literal(f"{checkpoint_dir}-held")
    )


def _start_stream_with_compaction(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[Draft, DataFrame], None],
    interval: str | None,
    fold_every: int,
) -> StreamingQuery:
    if fold_every < 1:
        raise ValueError("fold_every must be at least 1")

    def compact_if_due(batch_id: int) -> None:
        if (batch_id + 1) % fold_every == 0:
            merge_pending(warehouse)

    merge_pending(warehouse)
    query = follow(stream, warehouse, name, write_batch, interval, after=compact_if_due)
    if interval is None:
        query.awaitTermination()
        merge_pending(warehouse)
    return query
