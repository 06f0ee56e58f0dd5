"""Shared ARC and WARC utilities: gzip member I/O, HTTP header parsing, and digests."""

import base64
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif, regexp_extract, rtrim, substr

from ferryline.sources import files

# Records are streamed in chunks of this size. HTTP headers must fit in the first chunk.
CHUNK_BYTES = 1 << 20
MANIFEST_SCHEMA = "path string, records long, size_bytes long"

_GZIP_MAGIC, _GZIP_WINDOW = b"\x1f\x8b", 31
_READ_BYTES = 1 << 14
_HEADER_END_PATTERN = re.compile(rb"\r?\n\r?\n")


class Position(NamedTuple):
    """A seekable file ``offset`` and the number of uncompressed bytes to ``skip`` after it."""

    offset: int
    skip: int


class ArchiveReader:
    """Streaming reader for uncompressed or multi-member gzip files."""

    def __init__(self, path: str):
        filesystem, fs_path = files.resolve_arrow_path(path)
        self._path = path
        self._file = io.BufferedReader(filesystem.open_input_file(fs_path), CHUNK_BYTES)
        self._is_zipped = self._file.read(len(_GZIP_MAGIC)) == _GZIP_MAGIC
        self._start_at(0)

    def close(self) -> None:
        """Close the underlying file."""
        self._file.close()

    @property
    def position(self) -> Position:
        """The position of the next unread byte."""
        self._fill()
        consumed = self._passed + self._at
        if self._is_zipped:
            return Position(self._member, consumed)
        return Position(self._member + consumed, 0)

    def go_to(self, position: Position) -> None:
        """Seek to a position. Seeking forward within a member does not restart decompression."""
        current = self.position
        if current.offset != position.offset or current.skip > position.skip:
            self._start_at(position.offset)
        for _ in self.pieces(position.skip - self.position.skip):
            continue

    def line(self) -> bytes:
        """Read the next line, including its line feed. Return empty bytes at EOF."""
        parts = []
        while self._fill():
            end = self._buffer.find(b"\n", self._at) + 1
            parts.append(self._take((end or len(self._buffer)) - self._at))
            if end:
                break
        return b"".join(parts)

    def pieces(self, length: int) -> Iterator[bytes]:
        """Yield up to ``length`` bytes in chunks. Only the last chunk may be partial."""
        while length and self._fill():
            parts, remaining = [], min(length, CHUNK_BYTES)
            length -= remaining
            while remaining and self._fill():
                parts.append(self._take(remaining))
                remaining -= len(parts[-1])
            yield b"".join(parts)

    def _start_at(self, offset: int) -> None:
        self._file.seek(offset)
        self._member, self._passed, self._at = offset, 0, 0
        self._buffer = self._deflated = b""
        self._inflater = zlib.decompressobj(_GZIP_WINDOW)

    def _take(self, max_bytes: int) -> bytes:
        chunk = self._buffer[self._at : self._at + max_bytes]
        self._at += len(chunk)
        return chunk

    def _fill(self) -> bool:
        """Refill the buffer if it is exhausted. Return False at EOF."""
        while self._at == len(self._buffer):
            self._passed += self._at
            self._buffer, self._at = b"", 0
            raw = self._deflated or self._file.read(_READ_BYTES)
            if not raw:
                return False
            self._buffer = self._inflate(raw) if self._is_zipped else raw
        return True

    def _inflate(self, compressed: bytes) -> bytes:
        if self._inflater.eof:
            self._member, self._passed = self._file.tell() - len(compressed), 0
            self._inflater = zlib.decompressobj(_GZIP_WINDOW)
        try:
            decompressed = self._inflater.decompress(compressed)
        except zlib.error as error:
            raise ValueError(
                f"{self._path} is damaged after byte {self._member}"
            ) from error
        self._deflated = self._inflater.unused_data
        return decompressed


class ArchiveWriter:
    """Write one gzip member per record to a temporary file, then rename it on completion.

    A retried task writes to the same final path and overwrites the earlier attempt's output.
    """

    def __init__(self, path: str, level: int):
        self._system, self._path = files.resolve_arrow_path(path)
        folder, _, self.name = self._path.rpartition("/")
        self._unfinished = f"{folder}/.{uuid.uuid4().hex}"
        self._level = level
        self._system.create_dir(folder)
        self._file = self._system.open_output_stream(
            self._unfinished, None, CHUNK_BYTES
        )
        self.path = path
        self.records = 0
        self.size_bytes = 0

    def add(self, chunks: Iterable[bytes]) -> None:
        """Write one record."""
        compressor = zlib.compressobj(self._level, wbits=_GZIP_WINDOW)
        for chunk in chunks:
            self.size_bytes += self._file.write(compressor.compress(chunk))
        self.size_bytes += self._file.write(compressor.flush())
        self.records += 1

    def finish(self) -> tuple[list[str], list[int], list[int]]:
        """Close and rename the file, and return its manifest row in columnar form."""
        self._file.close()
        self._system.move(self._unfinished, self._path)
        return [self.path], [self.records], [self.size_bytes]


def list_archives(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Recursively list the ``path`` and relative ``name`` of files matching a glob pattern.

    Files are distributed across tasks by size.
    """
    root = files.qualify_path(spark, folder)
    if not files.exists(spark, root):
        raise FileNotFoundError(f"there is no folder {folder}")
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", "true")
    files_df = reader.load(files.literal(root), pathGlobFilter=pattern)
    return files_df.select("path", substr("path", lit(len(root) + 2)).alias("name"))


def extract_http_headers(block: bytes) -> bytes:
    """Return a block's leading HTTP status line, headers and blank line, or empty bytes if none."""
    header_end = (
        _HEADER_END_PATTERN.search(block) if block.startswith(b"HTTP/") else None
    )
    return block[: header_end.end()] if header_end else b""


def header_field(headers: Column | str, name: str) -> Column:
    """Extract the first value of an HTTP or WARC header (case-insensitive), or null if missing."""
    pattern = rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)"
    return nullif(rtrim(regexp_extract(headers, pattern, 1)), lit(""))


def base32_digest(hasher: Any) -> str:
    """Return a ``hashlib`` object's digest in Base32, as used in WARC files."""
    return base64.b32encode(hasher.digest()).decode()


def to_columnar_batches(
    rows: Iterable[tuple], batch_bytes: int = 4 * CHUNK_BYTES
) -> Iterator[list[list]]:
    """Group rows into columnar batches of roughly ``batch_bytes`` bytes."""
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += sum(len(value) for value in row if isinstance(value, (str, bytes)))
        if size >= batch_bytes:
            yield list(map(list, zip(*batch)))
            batch, size = [], 0
    if batch:
        yield list(map(list, zip(*batch)))
