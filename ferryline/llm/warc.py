"""Convert ARC files to WARC 1.1 (ISO 28500) with payload deduplication, and read WARC files.

The ARC files are read twice to avoid shuffling payloads. The first pass indexes and hashes their
records. Spark then assigns each a WARC id, date and type, finds duplicates, and builds the headers.
The second pass copies the content blocks under those headers, one chunk of a file per task.
"""

import hashlib
import re
import uuid
from collections.abc import Iterator
from contextlib import closing
from datetime import datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    expr,
    format_string,
    isnotnull,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    rpad,
    rtrim,
    sha1,
    struct,
    upper,
    when,
)

from ferryline.functions.times import utc_now
from ferryline.llm.arc import CAPTURE, DESCRIPTION, prepare_output_folder, index_arc
from ferryline.llm.archive_files import (
    MANIFEST_SCHEMA,
    ArchiveReader,
    ArchiveWriter,
    Position,
    list_archives,
    base32_digest,
    header_field,
    extract_http_headers,
    to_columnar_batches,
)
from ferryline.llm.blocks import iter_rows
from ferryline.llm.tasks import (
    Batches,
    OutputColumns,
    map_batches,
    materialize,
    get_shuffle_partitions,
)
from ferryline.operators.joins import skew_safe_join

RESPONSE = "response"
REVISIT = "revisit"
RESOURCE = "resource"
METADATA = "metadata"

# Values defined by the WARC specification.
VERSION_LINE = "WARC/1.1\r\n"
IDENTICAL_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"

_DEFAULT_TIMESTAMP = "1970-01-01T00:00:00"
_END_OF_RECORD = b"\r\n\r\n"
_CONTENT_LENGTH_RE = re.compile(rb"(?i)\nContent-Length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE_RE = re.compile(rb"(?i)\nContent-Type:[ \t]*application/http")


def convert_arc(
    spark: SparkSession,
    source: str,
    folder: str,
    min_revisit_bytes: int | None = 0,
    precedence: Column | None = None,
    file_bytes: int = 1 << 30,
    level: int = 1,
    now: datetime | None = None,
) -> DataFrame:
    """Convert the ``.arc`` and ``.arc.gz`` files under ``source`` to WARC in an empty ``folder``.

    Captures with HTTP headers become ``response`` records, and other captures ``resource`` records.
    File descriptions and unparsed bytes become ``metadata``. Blocks are copied byte for byte, and
    incomplete ones are marked as truncated. Short dates are zero-padded and invalid dates default
    to the Unix epoch. Record ids are derived deterministically from the file name and record.

    Complete responses with identical payloads of at least ``min_revisit_bytes`` are deduplicated:
    one is the original, and the rest become ``revisit`` records with only their HTTP headers. Pass
    None to disable this. The original is the first when sorted by ``precedence`` (an expression
    over ``index_arc``'s columns), then by date, file and record number.

    One WARC file is written per ``file_bytes`` of each ARC file, at gzip ``level``. Returns a
    manifest of ``path``, ``records`` and ``size_bytes``, which is empty if there are no ARC files.
    """
    records = index_arc(list_archives(spark, source, "*.{arc,arc.gz}"))
    folder = prepare_output_folder(records, folder)
    ranked_df = records.withColumn(
        "precedence", lit(0) if precedence is None else precedence
    )
    warc_df = _with_originals(
        materialize(_with_warc_fields(ranked_df)), min_revisit_bytes
    )
    chunk_id = format_string("%05d", expr(f"offset DIV {file_bytes}"))
    copy_plan_df = warc_df.select(
        concat("name", lit("-"), chunk_id, lit(".warc.gz")).alias("file"),
        "path",
        "number",
        "offset",
        "skip",
        _block_bytes().alias("length"),
        _header().cast("binary").alias("header"),
    )
    partitioned_df = copy_plan_df.repartition(get_shuffle_partitions(spark), "file")
    write = partial(_write, folder=folder, level=level, now=now or utc_now())
    return materialize(
        map_batches(
            partitioned_df.sortWithinPartitions("file", "number"),
            write,
            MANIFEST_SCHEMA,
        )
    )


def _with_warc_fields(records: DataFrame) -> DataFrame:
    """Derive WARC header fields for ARC records, dropping HTTP headers and ARC-only columns."""
    hex_digest = sha1(concat_ws("\n", "name", "number", "url", "date", "block_sha1"))
    # SHA-1-based UUIDs are version 5.
    uuid_rewrite = r"(.{8})(.{4}).(.{3}).(.{3})(.{12}).*", "<urn:uuid:$1-$2-5$3-8$4-$5>"
    timestamp_rewrite = r"(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6"
    timestamp = regexp_replace(rpad("date", 14, "0"), *timestamp_rewrite)
    is_valid_date = isnotnull(timestamp.try_cast("timestamp_ntz"))
    is_response = expr(f"kind = '{CAPTURE}' AND length(head) > 0")
    return records.withColumns(
        {
            "record_id": regexp_replace(hex_digest, *uuid_rewrite),
            "record_type": when(is_response, RESPONSE)
            .when(col("kind") == CAPTURE, RESOURCE)
            .otherwise(METADATA),
            "date": concat(
                when(is_valid_date, timestamp).otherwise(_DEFAULT_TIMESTAMP), lit("Z")
            ),
            "url": expr(r"replace(replace(url, ' ', '%20'), '\r', '%0D')"),
            "address": expr("if(address IN ('-', '0.0.0.0'), NULL, address)"),
            "media_type": when(is_response, HTTP_RESPONSE)
            .when(col("kind") == DESCRIPTION, "text/plain")
            .when(col("media_type").rlike(r"\A[!-~]+/[ -~]+\z"), col("media_type"))
            .otherwise("application/octet-stream"),
            "head_bytes": F.length("head").cast("long"),
            "truncated": expr("length(head) + payload_bytes < declared_bytes"),
        }
    ).drop("head", "kind", "version", "checksum", "declared_bytes")


def _with_originals(records: DataFrame, min_bytes: int | None) -> DataFrame:
    """Add ``original``: the record that a duplicate refers to, or null for non-duplicates.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    size_predicate = "false" if min_bytes is None else f"payload_bytes >= {min_bytes}"
    is_candidate = expr(
        f"record_type = '{RESPONSE}' AND NOT truncated AND {size_predicate}"
    )
    keyed_df = records.withColumn(
        "payload_sha256", when(is_candidate, col("payload_sha256"))
    )
    original = expr(
        "min_by((record_id, url, date), (precedence, date, name, number)) AS original"
    )
    groups = keyed_df.dropna(subset="payload_sha256").groupBy("payload_sha256")
    originals_df = (
        groups.agg(original, expr("count(*) AS copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    return skew_safe_join(
        keyed_df.drop("precedence"), originals_df, ["payload_sha256"]
    ).withColumn(
        "original", expr("if(original.record_id <> record_id, original, NULL)")
    )


def _block_bytes() -> Column:
    return expr("head_bytes + if(original IS NULL, payload_bytes, 0)")


def _header() -> Column:
    fields = {
        "WARC-Type": f"if(original IS NULL, record_type, '{REVISIT}')",
        "WARC-Record-ID": "record_id",
        "WARC-Date": "date",
        "WARC-Target-URI": "url",
        "WARC-IP-Address": "address",
        "WARC-Profile": f"if(original IS NULL, NULL, '{IDENTICAL_PAYLOAD}')",
        "WARC-Refers-To": "original.record_id",
        "WARC-Refers-To-Target-URI": "original.url",
        "WARC-Refers-To-Date": "original.date",
        "WARC-Truncated": "if(truncated, 'unspecified', NULL)",
        "WARC-Block-Digest": "'sha1:' || if(original IS NULL, block_sha1, head_sha1)",
        "WARC-Payload-Digest": f"if(record_type = '{METADATA}', NULL, 'sha1:' || payload_sha1)",
        "Content-Type": "media_type",
    }
    values = {name: expr(sql) for name, sql in fields.items()} | {
        "Content-Length": _block_bytes()
    }
    lines = (
        concat(lit(f"{name}: "), value, lit("\r\n")) for name, value in values.items()
    )
    return concat_ws("", lit(VERSION_LINE), *lines, lit("\r\n"))


def _write(
    batches: Batches, folder: str, level: int, now: datetime
) -> Iterator[OutputColumns]:
    for (file, source), records in groupby(iter_rows(batches), itemgetter(0, 1)):
        writer = ArchiveWriter(f"{folder}/{file}", level)
        writer.add([_build_warcinfo_record(file, now)])
        with closing(ArchiveReader(source)) as reader:
            for *_, offset, skip, length, header in records:
                reader.go_to(Position(offset, skip))
                writer.add(chain([header], reader.pieces(length), [_END_OF_RECORD]))
        yield writer.finish()


def _build_warcinfo_record(file: str, now: datetime) -> bytes:
    """Build the ``warcinfo`` record written at the start of each file."""
    block = "software: Ferryline\r\nformat: WARC File Format 1.1\r\ndescription: Converted ARC\r\n"
    fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{file} {now}').urn}>",
        "WARC-Date": f"{now:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Filename": file.rpartition("/")[2],
        "Content-Type": "application/warc-fields",
        "Content-Length": len(block),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return f"{VERSION_LINE}{lines}\r\n{block}".encode() + _END_OF_RECORD


def read_warc(spark: SparkSession, folder: str, payloads: bool = True) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under ``folder``, returning one row per record.

    Each row has the file ``name``, the raw ``header``, and the parsed ``record_type``,
    ``record_id``, ``date``, ``target_uri``, ``refers_to``, ``truncated`` and unprefixed SHA-1
    ``payload_digest``. The block is split into HTTP headers (``head``, possibly empty) and a
    ``payload`` of size ``payload_bytes``, which is empty for revisits. A record is ``intact`` if
    its block matches the declared length and SHA-1 digests. With ``payloads=False``, ``payload``
    is null and payloads are not held in memory.
    """

    def read_partition(batches: Batches) -> Iterator[OutputColumns]:
        for path, name in iter_rows(batches):
            with closing(ArchiveReader(path)) as reader:
                yield from to_columnar_batches(
                    (name, *record) for record in _parse_records(reader, path, payloads)
                )

    def get_field(name: str) -> Column:
        return header_field("header", f"WARC-{name}")

    def extract_sha1(name: str) -> Column:
        digest = regexp_extract(upper(get_field(name)), r"\ASHA1:([A-Z2-7]{32})\z", 1)
        return nullif(digest, lit(""))

    schema = """name string, header string, head binary, payload binary, payload_bytes long,
        is_whole boolean, block_sha1 string, payload_sha1 string"""
    fields = {
        "record_type": get_field("Type"),
        "record_id": get_field("Record-ID"),
        "date": rtrim(get_field("Date"), lit("Z")).try_cast("timestamp_ntz"),
        "target_uri": get_field("Target-URI"),
        "refers_to": get_field("Refers-To"),
        "truncated": isnotnull(get_field("Truncated")),
        "payload_digest": extract_sha1("Payload-Digest"),
        "block_digest": extract_sha1("Block-Digest"),
    }
    is_intact = f"""is_whole AND (block_digest = block_sha1) IS NOT FALSE
        AND (record_type = '{REVISIT}' OR payload_digest = payload_sha1) IS NOT FALSE"""
    return (
        map_batches(
            list_archives(spark, folder, "*.{warc,warc.gz}"), read_partition, schema
        )
        .withColumns(fields)
        .withColumn("intact", expr(is_intact))
        .drop("is_whole", "block_sha1", "payload_sha1", "block_digest")
    )


def _parse_records(reader: ArchiveReader, path: str, payloads: bool) -> Iterator[tuple]:
    while line := reader.line():
        if not line.strip():
            continue
        lines = [line]
        while lines[-1].strip():
            lines.append(reader.line())
        header = b"".join(lines)
        if not (
            header.startswith(b"WARC/")
            and (length_match := _CONTENT_LENGTH_RE.search(header))
        ):
            raise ValueError(
                f"{path} has no WARC header before byte {reader.position.offset}"
            )
        chunks = reader.pieces(length := int(length_match[1]))
        first_chunk = next(chunks, b"")
        http_headers = (
            extract_http_headers(first_chunk)
            if _HTTP_CONTENT_TYPE_RE.search(header)
            else b""
        )
        block_hash = hashlib.sha1(http_headers)
        payload_hash = hashlib.sha1()
        payload_chunks = []
        size = 0
        for chunk in chain([first_chunk[len(http_headers) :]], chunks):
            size += len(chunk)
            block_hash.update(chunk)
            payload_hash.update(chunk)
            payload_chunks += [chunk] * payloads
        payload = b"".join(payload_chunks) if payloads else None
        is_complete = len(http_headers) + size == length
        header_text = header.decode(errors="replace")
        yield header_text, http_headers, payload, size, is_complete, base32_digest(
            block_hash
        ), base32_digest(payload_hash)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct of ``columns`` from the ``refers_to`` record, or null if absent.

    Exclude payloads from ``columns``, and materialize ``records`` first, as it is read repeatedly.
    """
    referenced_ids = records.selectExpr("refers_to AS record_id").dropna().distinct()
    originals_df = (
        records.join(referenced_ids, "record_id", "left_semi")
        .groupBy(col("record_id").alias("refers_to"))
        .agg(F.min(struct(*columns)).alias("original"))
    )
    return skew_safe_join(records, originals_df, ["refers_to"])
