"""Size and hash expressions that keep blob content out of joins and aggregations."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr, md5


def size_bytes() -> Column:
    """Return the content length in bytes, or null if there is no content."""
    return expr("coalesce(octet_length(file_stream), chunks.size_bytes)").alias(
        "size_bytes"
    )


def content_md5() -> Column:
    """Return the MD5 hash shown in reports, or null if the content is missing or chunked."""
    return md5("file_stream").alias("content_md5")


def content_digest() -> Column:
    """Return a collision-resistant digest for comparing content; empty if there is no content."""
    return expr("coalesce(sha2(file_stream, 256), chunks.checksum, '')").alias(
        "content_digest"
    )


def row_hash(columns: Sequence[str]) -> Column:
    """Return a 64-bit row hash that is sensitive to which columns are null."""
    return expr(f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in columns)})")


def unordered_checksum(column: str) -> Column:
    """Sum row hashes, including duplicates, into an order-independent 16-digit hex checksum."""
    sum_sql = f"pmod(zeroifnull(sum(CAST({column} AS DECIMAL(38, 0)))), {2**64})"
    return expr(f"lpad(lower(conv(string({sum_sql}), 10, 16)), 16, '0')")
