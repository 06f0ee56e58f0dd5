"""Test ARC to WARC conversion. All crawls are synthetic and any corruption is intentional."""

import base64
import gzip
import hashlib
import random
import uuid
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from ferryline.llm.arc import FIELD_NAMES, index_arc, write_arc
from ferryline.llm.archive_files import list_archives, header_field
from ferryline.llm.warc import convert_arc, read_warc, resolve_revisits
from tests.llm.corpus import table, add_conflicting_columns
from tests.support import index_rows_by_key, values

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: test\r\n\r\n"
# This payload mimics record headers, so only its declared length identifies the record boundary.
DECOY = b"x\n\nhttp://decoy.example/ 192.0.2.9 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n"
CAPTURES_SCHEMA = (
    "url string, address string, date string, media_type string, block binary"
)


def record(
    version, url, block, date="19961104142103", media_type="text/html", length=None
):
    v2_fields = b" 200 fac069150613fe55 - 209 old.arc" if version == 2 else b""
    common_fields = b"%s 192.0.2.1 %s %s" % (url, date.encode(), media_type.encode())
    return b"%s%s %d\n%s\n" % (
        common_fields,
        v2_fields,
        len(block) if length is None else length,
        block,
    )


def description(version):
    block = f"{version} 0 Test\n{FIELD_NAMES.get(version)}\n".encode()
    return record(version, b"filedesc://old.arc", block, media_type="text/plain")


def sha1(content):
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def read_reference_records(folder):
    """Parse strictly per the WARC spec and return (fields, block) for non-``warcinfo`` records."""
    records = []
    for file in sorted(folder.rglob("*.warc.gz")):
        remaining = gzip.decompress(file.read_bytes())
        record_types = []
        while remaining:
            header, remaining = remaining.split(b"\r\n\r\n", 1)
            version, *lines = header.decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines)
            length = int(fields["Content-Length"])
            assert (version, remaining[length:][:4]) == ("WARC/1.1", b"\r\n\r\n")
            assert uuid.UUID(fields["WARC-Record-ID"][1:-1]).version == 5
            record_types.append(fields["WARC-Type"])
            if record_types[-1] != "warcinfo":
                assert fields["WARC-Block-Digest"] == f"sha1:{sha1(remaining[:length])}"
                records.append((fields, remaining[:length]))
            remaining = remaining[length + 4 :]
        assert record_types[0] == "warcinfo"
    return records


@pytest.fixture
def convert(spark, tmp_path):
    """Provide a function that converts {name: content} ARC files and returns the WARC directory."""

    def run_conversion(archives, **options):
        arc_dir = tmp_path / f"crawl [{len(list(tmp_path.iterdir()))}] 100%"
        arc_dir.mkdir()
        for name, content in archives.items():
            (arc_dir / name).parent.mkdir(exist_ok=True)
            (arc_dir / name).write_bytes(content)
        warc_dir = arc_dir.with_suffix(".converted")
        manifest_df = convert_arc(spark, str(arc_dir), str(warc_dir), **options)
        assert values(manifest_df, "size_bytes") == sorted(
            file.stat().st_size for file in warc_dir.rglob("*") if file.is_file()
        )
        return warc_dir

    return run_conversion


@pytest.mark.parametrize("version", [1, 2])
def test_all_compression_layouts_produce_same_records(convert, version):
    large_payload = random.Random(0).randbytes(2_500_000)
    arc_records = [
        description(version),
        record(version, b"http://a.example/", HTTP_HEADER + DECOY),
        record(
            version,
            b"http://a.example/a b \xe9",
            HTTP_HEADER,
            "199611041421",
            "text/html; charset=x",
        ),
        record(
            version,
            b"ftp://a.example/large",
            large_payload,
            "19961399000000",
            "no-type",
        ),
        record(
            version,
            b"dns:a.example",
            b"a.example. IN A 192.0.2.1",
            media_type="text/dns",
        ),
        record(version, b"http://bare.example/", b"HTTP/1.0 404 No\n\ngone"),
    ]
    warc_dir = convert(
        {
            "plain.arc": b"".join(arc_records),
            "members.arc.gz": b"".join(map(gzip.compress, arc_records)),
            "inner/whole.arc.gz": gzip.compress(b"".join(arc_records)),
            "notes.txt": b"not an archive",
        },
        min_revisit_bytes=None,
        file_bytes=1_000_000,
    )
    warc_records = read_reference_records(warc_dir)
    http_type = "application/http;msgtype=response"
    date_prefix = "1996-11-04T14:21"
    field_names = ("WARC-Type", "WARC-Target-URI", "WARC-Date", "Content-Type")
    assert [tuple(map(fields.get, field_names)) for fields, _ in warc_records] == 3 * [
        ("metadata", "filedesc://old.arc", f"{date_prefix}:03Z", "text/plain"),
        ("response", "http://a.example/", f"{date_prefix}:03Z", http_type),
        ("response", "http://a.example/a%20b%20%E9", f"{date_prefix}:00Z", http_type),
        (
            "resource",
            "ftp://a.example/large",
            "1970-01-01T00:00:00Z",
            "application/octet-stream",
        ),
        ("resource", "dns:a.example", f"{date_prefix}:03Z", "text/dns"),
        ("response", "http://bare.example/", f"{date_prefix}:03Z", http_type),
    ]
    assert [block for _, block in warc_records] == 3 * [
        rec.split(b"\n", 1)[1][:-1] for rec in arc_records
    ]
    digests = [warc_records[i][0]["WARC-Payload-Digest"] for i in (1, 2, 3, 5)]
    assert digests == [
        f"sha1:{sha1(payload)}" for payload in (DECOY, b"", large_payload, b"gone")
    ]
    assert len({fields["WARC-Record-ID"] for fields, _ in warc_records}) == len(
        warc_records
    )
    assert len(list(warc_dir.rglob("*.warc.gz"))) == 5


def test_duplicates_become_revisits_of_earliest_capture_across_files(
    spark, convert, either_size
):
    def build_arc(version, *years):
        duplicates = (
            record(version, b"http://h/%d" % year, HTTP_HEADER + b"same", f"{year}0101")
            for year in years
        )
        small_record = record(
            version, b"http://small/%d" % version, HTTP_HEADER + b"abc"
        )
        return b"".join([description(version), *duplicates, small_record])

    archives = {
        "a.arc": build_arc(1, *range(2001, 2030)),
        "b.arc": build_arc(2, 2030, 1999),
    }
    warc_dir = convert(archives, min_revisit_bytes=4)
    warc_records = read_reference_records(warc_dir)
    (original,) = (
        fields for fields, block in warc_records if block == HTTP_HEADER + b"same"
    )
    revisits = [
        (fields, block)
        for fields, block in warc_records
        if fields["WARC-Type"] == "revisit"
    ]
    field_names = ("WARC-Refers-To", "WARC-Refers-To-Date", "WARC-Payload-Digest")
    assert [
        (*map(fields.get, field_names), block) for fields, block in revisits
    ] == 30 * [
        (
            original["WARC-Record-ID"],
            "1999-01-01T00:00:00Z",
            f"sha1:{sha1(b'same')}",
            HTTP_HEADER,
        )
    ]
    assert warc_records == read_reference_records(
        convert(archives, min_revisit_bytes=4)
    )

    records_df = read_warc(spark, str(warc_dir), payloads=False).filter(
        "record_type <> 'warcinfo'"
    )
    assert set(values(records_df, "intact", "payload")) == {(True, None)}
    resolved_df = resolve_revisits(records_df, "target_uri", "date").filter(
        "record_type = 'revisit'"
    )
    assert values(resolved_df, "original.*") == 30 * [
        ("http://h/1999", datetime(1999, 1, 1))
    ]


def test_preserves_all_bytes_with_incorrect_lengths_and_mixed_versions(convert):
    arc_records = [
        description(1),
        record(
            1,
            b"http://short/",
            HTTP_HEADER + b"kept\nleft over",
            length=len(HTTP_HEADER) + 4,
        ),
        description(2),
        record(2, b"http://whole/", HTTP_HEADER + b"cut"),
        record(2, b"http://cut/", HTTP_HEADER + b"cut", length=999)[:-1],
    ]
    warc_records = read_reference_records(
        convert({"joined.arc": b"".join(arc_records)})
    )
    assert [
        (fields["WARC-Type"], "WARC-Truncated" in fields, block[-11:])
        for fields, block in warc_records
    ] == [
        ("metadata", False, b"ive-length\n"),
        ("response", False, b"est\r\n\r\nkept"),
        ("metadata", False, b"left over\n"),
        ("metadata", False, b"ive-length\n"),
        ("response", False, b"test\r\n\r\ncut"),
        ("response", True, b"test\r\n\r\ncut"),
    ]


@pytest.mark.parametrize(
    "content, complaint",
    [
        (b"<html>", "not an ARC file"),
        (description(3), "not an ARC file"),
        (gzip.compress(description(1))[:-8] + bytes(8), "is damaged after byte 0"),
    ],
    ids=["other format", "other version", "checksum"],
)
def test_unreadable_file_error_includes_file_name(convert, content, complaint):
    with pytest.raises(Exception, match=f"bad.arc.gz.*{complaint}"):
        convert({"bad.arc.gz": content})


def test_edge_case_captures_round_trip_through_arc_and_warc(spark, tmp_path):
    urls = [
        None,
        "",
        "no scheme",
        "filedesc://x",
        "http://記録/\n\r\t a",
        "http://" + "u" * 100_000,
    ]
    payloads = [b"", DECOY, b"\x00\xff", b"y" * 3_000_000, b"", DECOY]
    rows = [
        (
            url,
            None,
            "soon",
            "text/html; a=b",
            b"HTTP/1.1 200 OK\r\nn: %d\r\n\r\n%s" % (n, payload),
        )
        for n, (url, payload) in enumerate(zip(urls, payloads))
    ]
    captures_df = table(
        spark, CAPTURES_SCHEMA, [*rows, rows[2], (None,) * 5], partitions=2
    )
    arc_dir = str(tmp_path / "arc")
    warc_dir = str(tmp_path / "warc")
    version = when(F.length("url") > 9, 2).otherwise(1)
    manifest_df = write_arc(
        add_conflicting_columns(captures_df, "version", "start"),
        arc_dir,
        version,
        file_bytes=350,
    )
    assert manifest_df.count() > 4
    assert set(values(index_arc(list_archives(spark, arc_dir, "*")), "version")) == {
        1,
        2,
    }
    capture_index = header_field(col("head").cast("string"), "N").cast("int")
    convert_arc(spark, arc_dir, warc_dir, precedence=-capture_index)

    records_df = read_warc(spark, warc_dir).filter(
        "record_type NOT IN ('warcinfo', 'metadata')"
    )
    assert values(
        records_df.select(
            capture_index, "record_type", "payload", "payload_digest", "intact"
        )
    ) == [
        (None, "resource", b"", sha1(b""), True),
        (0, "revisit", b"", sha1(b""), True),
        (1, "revisit", b"", sha1(DECOY), True),
        (2, "response", payloads[2], sha1(payloads[2]), True),
        (2, "revisit", b"", sha1(payloads[2]), True),
        *((n, "response", payloads[n], sha1(payloads[n]), True) for n in (3, 4, 5)),
    ]
    assert "http://記録/%0A%0D%09%20a" in values(records_df, "target_uri")
    with pytest.raises(FileExistsError):
        convert_arc(spark, arc_dir, warc_dir)


def test_empty_input_writes_no_files(spark, tmp_path):
    arc_dir = str(tmp_path / "arc")
    warc_dir = str(tmp_path / "warc")
    assert write_arc(table(spark, CAPTURES_SCHEMA, []), arc_dir).isEmpty()
    assert convert_arc(spark, arc_dir, warc_dir).isEmpty()
    assert read_warc(spark, warc_dir).isEmpty()


def test_modified_and_truncated_records_fail_integrity_check(spark, convert, tmp_path):
    pages = (
        record(1, b"http://" + name, HTTP_HEADER + name)
        for name in (b"sound", b"altered", b"last")
    )
    (warc_file,) = convert({"a.arc": b"".join([description(1), *pages])}).iterdir()
    (tmp_path / "copy").mkdir()
    content = gzip.decompress(warc_file.read_bytes()).replace(
        b"\naltered", b"\nALTERED"
    )
    (tmp_path / "copy/a.warc").write_bytes(content[:-6])
    responses_df = read_warc(spark, str(tmp_path / "copy")).filter(
        "record_type = 'response'"
    )
    assert index_rows_by_key(responses_df, "payload", "intact") == {
        b"sound": True,
        b"ALTERED": False,
        b"la": False,
    }
