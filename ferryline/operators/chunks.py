"""Chunked storage in ``blob_chunks`` for content too large for a single column value.

A chunked blob has a null ``file_stream``. Its ``chunks`` struct holds the content ID, the content
size, and a checksum of all chunks and their offsets. Extracts and merges move only the blob's row,
so content is stored once per warehouse, regardless of how many tables contain the blob.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, octet_length, raise_error, struct, when

from ferryline.errors import ChunkIntegrityError
from ferryline.frames import Measured, checkpoint_with_metrics
from ferryline.functions.content import unordered_checksum

# Files larger than this are stored in chunks, unless a job overrides the limit.
MAX_VALUE_BYTES = 32 << 20
# Spark reads Parquet 4,096 rows at a time, into a buffer that grows by doubling and can't spill.
# This chunk size keeps that memory use within 100 MB per task.
CHUNK_BYTES = 8 << 10

_CHUNK_HASH_SQL = "xxhash64(chunk_offset, file_stream)"


def with_chunk_checksums(chunks: DataFrame) -> DataFrame:
    """Add ``size_bytes`` and ``chunk_hash`` so that validation can skip reading chunk payloads."""
    size = octet_length("file_stream").cast("long")
    return chunks.withColumns({"size_bytes": size, "chunk_hash": expr(_CHUNK_HASH_SQL)})


def summaries(chunks: DataFrame) -> DataFrame:
    """Aggregate chunks by ``content_id`` into the ``chunks`` struct stored on a blob."""
    summary = struct(
        "content_id",
        F.sum("size_bytes").alias("size_bytes"),
        unordered_checksum("chunk_hash").alias("checksum"),
    )
    return chunks.groupBy("content_id").agg(summary.alias("chunks"))


def get_chunked_contents(blobs: DataFrame, *columns: str) -> Measured:
    """Return the distinct ``content_id``, ``chunks`` and ``columns`` of chunked blobs."""
    chunked_blobs = blobs.filter("chunks IS NOT NULL").select(
        "chunks.content_id", "chunks", *columns
    )
    return checkpoint_with_metrics(chunked_blobs.distinct())


def validate_chunks(contents: Measured, chunks: DataFrame) -> None:
    """Raise ``ChunkIntegrityError`` if ``contents`` has missing, duplicate or altered chunks."""
    invalid_contents = contents.frame.join(
        summaries(chunks), ["content_id", "chunks"], "left_anti"
    )
    invalid_count, first_id = invalid_contents.selectExpr(
        "count(DISTINCT content_id)", "min(content_id)"
    ).first()
    if invalid_count:
        raise ChunkIntegrityError(
            f"content {first_id} is not whole ({invalid_count} large files are not)"
        )


def read_verified_chunks(contents: Measured, chunks: DataFrame) -> DataFrame:
    """Validate ``contents`` and join it to its chunks. Reading a corrupt chunk raises an error."""
    validate_chunks(contents, chunks)
    corruption_error = raise_error(
        expr("'A chunk of ' || content_id || ' is not as it was stored'")
    )
    verified_content = when(
        expr(f"chunk_hash = {_CHUNK_HASH_SQL}"), col("file_stream")
    ).otherwise(corruption_error)
    matched_chunks = chunks.join(contents.side.drop("chunks"), "content_id")
    return matched_chunks.withColumn("file_stream", verified_content).drop(
        "size_bytes", "chunk_hash"
    )
