"""Idempotent ``foreachBatch`` sink that writes a stream to a warehouse."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ferryline.sources.warehouse import Draft, Warehouse


def get_checkpoint_folder(warehouse: Warehouse, name: str) -> str:
    """Return the checkpoint location for a stream's offsets and state."""
    return f"{warehouse.root}/streams/{name}"


def follow(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    write_batch: Callable[[Draft, DataFrame], object],
    interval: str | None,
    before: Callable[[int], object] = lambda batch_id: None,
    after: Callable[[int], object] = lambda batch_id: None,
) -> StreamingQuery:
    """Start or resume query ``name``, passing each batch's new or updated rows to ``write_batch``.

    The batch id is committed with its rows, so a batch replayed after a restart is not written
    twice. The ``before`` and ``after`` hooks receive the batch id and must be idempotent. With an
    ``interval`` such as ``"5 minutes"`` the query keeps running. Without one it processes all
    available data and stops.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = warehouse.spark.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        before(batch_id)
        with warehouse.update() as draft:
            if draft.pointer.batches.get(query_key := f"{name} {query_id}") == batch_id:
                # Already committed, but the batch must still be consumed to update the state store.
                batch_df.write.format("noop").mode("append").save()
            else:
                write_batch(draft, batch_df)
            if draft.pointer != draft.base.pointer:
                draft.pointer.batches[query_key] = batch_id
        after(batch_id)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", get_checkpoint_folder(warehouse, name))
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )
