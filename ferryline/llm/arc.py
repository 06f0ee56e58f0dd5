"""Index and write versions 1 and 2 of ARC, the web archive format that preceded WARC.

A record consists of a header line and a content block whose length the header declares. Each file
starts with a ``filedesc:`` record whose block gives the version, which determines the fields of
subsequent headers.
"""

import hashlib
import re
from collections.abc import Iterator
from contextlib import closing
from functools import partial
from itertools import chain, count

from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    lit,
    nullif,
    replace,
    when,
)

from ferryline.llm.archive_files import (
    MANIFEST_SCHEMA,
    ArchiveReader,
    ArchiveWriter,
    Position,
    base32_digest,
    extract_http_headers,
    to_columnar_batches,
)
from ferryline.llm.blocks import iter_rows
from ferryline.llm.tasks import Batches, OutputColumns, map_batches, materialize
from ferryline.sources import files

# Record types: a fetched resource, the filedesc record, or bytes with no valid header line.
CAPTURE = "capture"
DESCRIPTION = "description"
STRAY = "stray"

# Header fields for each ARC version, as listed in the filedesc record.
FIELD_NAMES = {
    1: "URL IP-address Archive-date Content-type Archive-length",
    2: "URL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename"
    " Archive-length",
}

# Crawlers left spaces in URLs and content types, so anchor on the date and the end of the line.
_HEADER_PREFIX_PATTERN = r"(?P<url>[A-Za-z][\w+.-]*:.*?) (?P<address>\S+) (?P<date>\d{8,18}) (?P<media_type>.*?)"
_HEADER_PATTERNS = {
    1: re.compile(rf"{_HEADER_PREFIX_PATTERN} ?(?<= )(?P<length>\d{{1,18}})", re.ASCII),
    2: re.compile(
        rf"{_HEADER_PREFIX_PATTERN} (?:\d+|-) (?P<checksum>\S+) .+? \d+ \S+ (?P<length>\d{{1,18}})",
        re.ASCII,
    ),
}
_FILEDESC_PREFIX = "filedesc:"
_NO_ADDRESS = "0.0.0.0"
_NO_DATE = "19700101000000"
_NO_TYPE = "no-type"

_RECORD_SCHEMA = """path string, name string, number long, kind string, version int, url string,
    address string, date string, media_type string, checksum string, declared_bytes long,
    offset long, skip long, head binary, payload_bytes long, block_sha1 string, head_sha1 string,
    payload_sha1 string, payload_sha256 binary"""


def index_arc(archives: DataFrame) -> DataFrame:
    """Index the files from ``list_archives``, returning one row per record without its payload.

    Each row has the file's ``path`` and ``name``, the record's ``number`` within the file, its
    ``kind``, its header fields, and the ``offset`` and ``skip`` that locate its block. The block
    consists of HTTP headers (``head``, possibly empty) followed by ``payload_bytes`` of payload;
    the total is less than ``declared_bytes`` if the file is truncated. Unparseable lines where a
    header is expected become a ``stray`` record, so no bytes are lost. Files that don't declare
    version 1 or 2 raise an error.
    """

    def index_partition(batches: Batches) -> Iterator[OutputColumns]:
        for path, name in iter_rows(batches):
            with closing(ArchiveReader(path)) as reader:
                records = enumerate(_parse_records(reader, path))
                yield from to_columnar_batches(
                    (path, name, i, *record) for i, record in records
                )

    return map_batches(archives.select("path", "name"), index_partition, _RECORD_SCHEMA)


def _parse_records(reader: ArchiveReader, path: str) -> Iterator[tuple]:
    version = None
    unparsed_start = None
    unparsed_bytes = 0
    while True:
        position, line = reader.position, reader.line()
        text = line.decode(errors="surrogateescape").rstrip("\r\n")
        if text.startswith(_FILEDESC_PREFIX):
            version = _peek_version(reader)
        if text and version not in _HEADER_PATTERNS:
            raise ValueError(f"{path} is not an ARC file of version 1 or 2")
        header = _HEADER_PATTERNS[version].fullmatch(text) if text else None
        if line and not header:
            if text or unparsed_bytes:
                unparsed_start = unparsed_start if unparsed_bytes else position
                unparsed_bytes += len(line)
            continue
        if unparsed_bytes:
            yield STRAY, version, *[None] * 5, *_scan_block_at(
                path, unparsed_start, unparsed_bytes
            )
            unparsed_bytes = 0
        if not header:
            return
        kind = DESCRIPTION if text.startswith(_FILEDESC_PREFIX) else CAPTURE
        fields = header.groupdict()
        values = map(fields.get, ("url", "address", "date", "media_type", "checksum"))
        yield kind, version, *map(_escape_invalid_utf8, values), *_scan_block(
            reader, int(fields["length"])
        )


def _peek_version(reader: ArchiveReader) -> int | None:
    """Read the version number at the start of a filedesc block without advancing the reader."""
    block_start = reader.position
    version = reader.line().partition(b" ")[0]
    reader.go_to(block_start)
    return int(version) if version.isdigit() else None


def _escape_invalid_utf8(field: str | None) -> str | None:
    """Percent-encode any bytes in a field that are not valid UTF-8."""
    if field is None or field.isascii():
        return field
    return re.sub(
        "[\udc80-\udcff]", lambda match: f"%{ord(match[0]) & 0xFF:02X}", field
    )


def _scan_block_at(path: str, position: Position, length: int) -> tuple:
    with closing(ArchiveReader(path)) as reader:
        reader.go_to(position)
        return _scan_block(reader, length)


def _scan_block(reader: ArchiveReader, length: int) -> tuple:
    position = reader.position
    chunks = reader.pieces(length)
    first_chunk = next(chunks, b"")
    http_headers = extract_http_headers(first_chunk)
    payload_bytes = 0
    digests = block_sha1, payload_sha1, payload_sha256 = (
        hashlib.sha1(http_headers),
        hashlib.sha1(),
        hashlib.sha256(),
    )
    head_sha1 = base32_digest(block_sha1)
    for chunk in chain([first_chunk[len(http_headers) :]], chunks):
        payload_bytes += len(chunk)
        for digest in digests:
            digest.update(chunk)
    return (
        length,
        *position,
        http_headers,
        payload_bytes,
        base32_digest(block_sha1),
        head_sha1,
        base32_digest(payload_sha1),
        payload_sha256.digest(),
    )


def write_arc(
    captures: DataFrame,
    folder: str,
    version: Column | int = 1,
    file_bytes: int = 100_000_000,
    level: int = 1,
) -> DataFrame:
    """Write captures to an empty folder for tools that only support ARC. Returns a file manifest.

    Each capture has a ``url``, an ``address``, a 14-digit ``date``, a ``media_type``, and a
    ``block`` holding the fetched bytes. Null fields get the format's placeholder values, and a null
    block is written as empty. Whitespace in fields is percent-encoded, and URLs without a scheme
    are prefixed with ``unknown:``. Rows are not deduplicated. ``version`` may vary by row, and a
    file is rolled over once it reaches ``file_bytes``. Other columns are ignored.
    """
    folder = prepare_output_folder(captures, folder)

    def encode_field(name: str, default: str) -> Column:
        value = coalesce(nullif(col(name), lit("")), lit(default))
        for char in " \t\n\x0b\x0c\r":
            value = replace(value, lit(char), lit(f"%{ord(char):02X}"))
        return value

    has_scheme = col("url").rlike(rf"\A(?!{_FILEDESC_PREFIX})[A-Za-z][\w+.-]*:")
    header_prefix = concat_ws(
        " ",
        concat(when(has_scheme, "").otherwise("unknown:"), encode_field("url", "")),
        encode_field("address", _NO_ADDRESS),
        when(col("date").rlike(r"\A[0-9]{14}\z"), col("date")).otherwise(_NO_DATE),
        encode_field("media_type", _NO_TYPE),
    )
    records = captures.select(
        lit(version).cast("int"),
        header_prefix.cast("binary"),
        coalesce("block", lit(b"")),
    )
    write = partial(_write, folder=folder, file_bytes=file_bytes, level=level)
    return materialize(
        map_batches(records.toDF("version", "start", "block"), write, MANIFEST_SCHEMA)
    )


def prepare_output_folder(df: DataFrame, folder: str) -> str:
    """Check that the output folder is empty, create it if needed, and return its absolute path."""
    spark = df.sparkSession
    if files.glob(spark, f"{files.literal(folder)}/*"):
        raise FileExistsError(f"{folder} is not empty")
    filesystem, fs_path = files.resolve_arrow_path(
        path := files.qualify_path(spark, folder)
    )
    filesystem.create_dir(fs_path)
    return path


def _write(
    batches: Batches, folder: str, file_bytes: int, level: int
) -> Iterator[OutputColumns]:
    partition_id = TaskContext.get().partitionId()
    file_counter = count()
    writers: dict[int, ArchiveWriter] = {}
    for version, header_prefix, block in iter_rows(batches):
        if version not in writers:
            if version not in FIELD_NAMES:
                raise ValueError(f"ARC has no version {version}")
            writer = ArchiveWriter(
                f"{folder}/{partition_id:06d}-{next(file_counter):04d}.arc.gz", level
            )
            filedesc_header = (
                f"{_FILEDESC_PREFIX}//{writer.name} {_NO_ADDRESS} {_NO_DATE} text/plain"
            )
            filedesc_block = f"{version} 0 Ferryline\n{FIELD_NAMES[version]}\n"
            _add(writer, version, filedesc_header.encode(), filedesc_block.encode())
            writers[version] = writer
        _add(writers[version], version, header_prefix, block)
        if writers[version].size_bytes >= file_bytes:
            yield writers.pop(version).finish()
    for writer in writers.values():
        yield writer.finish()


def _add(
    writer: ArchiveWriter, version: int, header_prefix: bytes, block: bytes
) -> None:
    header_suffix = f" {len(block)}\n"
    if version == 2:
        status_match = re.match(rb"HTTP/\S+ (\d+)", block)
        checksum = hashlib.md5(block).hexdigest()
        status_code = status_match[1].decode() if status_match else "200"
        header_suffix = f" {status_code} {checksum} - {writer.size_bytes} {writer.name}{header_suffix}"
    writer.add([b"".join([header_prefix, header_suffix.encode(), block, b"\n"])])
