"""End-to-end tests for chunked large files, from source directory to consumer export.

All data corruption in these tests is intentional.
"""

import hashlib
import random
import tracemalloc

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from ferryline import ExtractRequest
from ferryline.errors import ChunkIntegrityError
from ferryline.plans import delivery, intake, maintenance
from ferryline.plans.reports import build_report
from ferryline.sources import directory, exports, share
from tests.support import (
    RUN_START,
    TABLE,
    change,
    config,
    frame,
    make_warehouse,
    index_rows_by_key,
    parquet_files,
    make_unit_rows,
    values,
)

LIMIT, NAME = 1000, "weekly"
FILES = {
    "empty": b"",
    "at the limit": b"a" * LIMIT,
    "just over": b"b" * (LIMIT + 1),
    "equal chunks": bytes(3 * LIMIT),
    "inner/large": random.Random(0).randbytes(100 * LIMIT + 7),
}


@pytest.fixture(scope="module")
def tree(tmp_path_factory):
    root = tmp_path_factory.mktemp("tree")
    (root / "inner").mkdir()
    for path, content in FILES.items():
        (root / path).write_bytes(content)
    return str(root)


@pytest.fixture(scope="module")
def loaded(spark, tree, tmp_path_factory):
    warehouse = make_warehouse(spark, tmp_path_factory.mktemp("loaded"))
    intake.load_directory(warehouse, tree, "north", TABLE, LIMIT)
    return warehouse


def test_extract_export_and_merge_preserve_file_content(
    spark, tree, tmp_path, monkeypatch, either_size
):
    monkeypatch.setattr(directory, "BYTES_PER_TASK", 9 * LIMIT + 1)
    config_tables = {
        "table_config": [config()],
        "tenant_units": make_unit_rows(north=["U1"]),
    }
    producer = make_warehouse(spark, tmp_path / "producer", **config_tables)
    consumer = make_warehouse(spark, tmp_path / "consumer")
    outbox = str(tmp_path / "outbox")
    stream_ids = values(
        intake.ingest_directory(producer, tree, "scans", LIMIT), "stream_id"
    )
    with producer.update() as txn:
        txn.append(
            "blob_metadata", frame(spark, "blob_metadata", map(change, stream_ids))
        )
    delivery_name = delivery.ship(
        producer, ExtractRequest(tenant="north", started_at=RUN_START), outbox
    )
    delivery.receive(consumer, outbox, delivery_name)
    exported_df = delivery.export_directory(consumer, str(tmp_path / "share")).filter(
        "NOT is_directory"
    )

    assert index_rows_by_key(
        exported_df, "relative_path", "size_bytes", "content_md5"
    ) == {
        path: (len(content), hashlib.md5(content).hexdigest())
        for path, content in FILES.items()
    }
    (export_root,) = (tmp_path / "share").iterdir()
    assert {path: (export_root / path).read_bytes() for path in FILES} == FILES
    arrow_tables = [pq.ParquetFile(file).read() for file in parquet_files(tmp_path)]
    content_columns = [
        table["file_stream"]
        for table in arrow_tables
        if "file_stream" in table.schema.names
    ]
    assert (
        max(pc.max(pc.binary_length(column)).as_py() or 0 for column in content_columns)
        == LIMIT
    )
    problems = index_rows_by_key(
        build_report(producer, "blob-problems"), "name", "size_bytes", "problem"
    )
    assert problems["large"] == (len(FILES["inner/large"]), None)


def test_chunks_are_deduplicated_and_removed_when_unreferenced(spark, loaded, tmp_path):
    blobs_df, chunks_df = map(loaded.read, ("target_blobs", "blob_chunks"))
    producer, consumer = (
        make_warehouse(spark, tmp_path / role) for role in ("producer", "consumer")
    )
    with producer.update() as txn:
        txn.append(
            "target_blobs",
            [blobs_df, blobs_df.replace({"north": "south", TABLE: "south.dbo.x"})],
        )
        txn.append("blob_chunks", chunks_df)
    manifest_df = delivery.export_targets(producer, str(tmp_path / "outbox"), NAME)
    assert min(values(manifest_df, "total_bytes")) > 10 * LIMIT
    assert sum(values(manifest_df, "total_bytes")) == 2 * sum(map(len, FILES.values()))
    for _ in range(2):
        delivery.restore_export(consumer, str(tmp_path / "outbox"), NAME)
    assert values(consumer.read("blob_chunks")) == values(chunks_df)

    for tenant, expected_count in [("north", chunks_df.count()), ("south", 0)]:
        delivery.clear_target(producer, tenant)
        maintenance.compact(producer, "blob_chunks")
        assert producer.read("blob_chunks").count() == expected_count


CHUNK_CORRUPTIONS = {
    "lost": lambda df: df.filter("chunk_offset <> 5000"),
    "repeated": lambda df: df.union(df.filter("chunk_offset = 5000")),
    "swapped": lambda df: df.replace({5000: 6000, 6000: 5000}, subset="chunk_offset"),
}


@pytest.mark.parametrize("damage", CHUNK_CORRUPTIONS)
def test_restore_rejects_export_with_valid_stripes_but_corrupt_chunks(
    spark, loaded, tmp_path, damage
):
    chunks_df = loaded.read("blob_chunks").drop("size_bytes", "chunk_hash")
    corrupt_df = CHUNK_CORRUPTIONS[damage](chunks_df).withColumn("tenant", lit("north"))
    exports.write_export(
        loaded.read("target_blobs"), str(tmp_path), NAME, chunks=corrupt_df
    )
    consumer = make_warehouse(spark, tmp_path)
    with pytest.raises(ChunkIntegrityError, match="1 large files"):
        delivery.restore_export(consumer, str(tmp_path), NAME)
    assert consumer.snapshot().version == 0


@pytest.mark.parametrize(
    "damage, complaint",
    [
        (CHUNK_CORRUPTIONS["lost"], "is not whole"),
        (CHUNK_CORRUPTIONS["swapped"], "is not as it was stored"),
        (lambda df: df.limit(0), "are not there to export"),
    ],
    ids=["lost", "swapped", "none"],
)
def test_corrupt_file_is_not_exported(spark, loaded, tmp_path, damage, complaint):
    warehouse = make_warehouse(spark, tmp_path)
    with warehouse.update() as txn:
        txn.append("target_blobs", loaded.read("target_blobs"))
        txn.append("blob_chunks", damage(loaded.read("blob_chunks")))
    with pytest.raises(Exception, match=complaint):
        delivery.export_targets(warehouse, str(tmp_path / "outbox"), NAME)
    assert not list(tmp_path.rglob("part=manifest"))


def test_chunked_read_and_write_use_bounded_memory(tmp_path):
    size = 200 << 20
    with open(tmp_path / "sparse", "wb") as file:
        file.truncate(size)
    entry = {
        "top_folder": "t",
        "relative_path": "copy",
        "is_directory": False,
        "size": size,
    }
    chunks = directory._read_byte_range(
        entry | {"start": 0}, lambda: pa.OSFile(str(tmp_path / "sparse")), size, 1 << 18
    )
    batches = (pa.RecordBatch.from_pylist([chunk]) for chunk in chunks)
    tracemalloc.start()
    try:
        (result_batch,) = share._write_batches(
            batches, f"file:{tmp_path}", pa.schema({"size_bytes": pa.int64()})
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert result_batch.to_pylist() == [{"size_bytes": size}] and peak_bytes < size / 10
