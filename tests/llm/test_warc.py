"""Tests for ARC to WARC conversion and reading. All archives are synthetic, and some are deliberately corrupt."""

import base64
import gzip
import hashlib
import random
import uuid
import zlib

from pyspark.sql import functions as F

from linkscope.llm.arc import read_arc
from linkscope.llm.archive_files import MAX_HEADER_BYTES
from linkscope.llm.warc import (
    REVISIT_PROFILE,
    convert_archives,
    list_payload_digests,
    read_warc,
    with_originals,
)
from tests.llm.support import with_clashing_columns
from tests.support import rows

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nServer: \xff\r\n\r\n"
SHARED_PAYLOAD = bytes(range(256)) * 4


def arc_record(version, url, block, date="19961104142103", kind="text/html"):
    v2_fields = " 200 - - 0 test.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {kind}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def arc_file(version, *records):
    file_header = arc_record(
        version,
        "filedesc://test.arc",
        b"%d 0 Test\nURL ...\n" % version,
        kind="text/plain",
    )
    return [
        file_header,
        *(
            record if isinstance(record, bytes) else arc_record(version, *record)
            for record in records
        ),
    ]


def convert_and_read(spark, directory, files):
    """Convert ARC files and return the corruption report and each WARC record's header fields and block.

    The output is parsed independently of the library's reader.
    """
    (directory / "arc").mkdir()
    for name, records in files.items():
        (directory / "arc" / name).write_bytes(b"".join(records))
    corrupt_df = convert_archives(
        spark, str(directory / "arc"), str(directory / "warc")
    )
    records = []
    for path in (directory / "warc").glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            data = decompressor.decompress(remaining)
            remaining = decompressor.unused_data
            if data:
                header, block = data.split(b"\r\n\r\n", 1)
                version, *lines = header.decode().split("\r\n")
                fields = dict(line.split(": ", 1) for line in lines)
                assert (
                    version == "WARC/1.1"
                    and block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
                )
                assert fields["WARC-Block-Digest"] == digest(block[:-4])
                records.append((fields, block[:-4]))
    return corrupt_df, records


def digest(data):
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def test_converts_arc_v1_and_v2_to_standard_warc_records(spark, tmp_path, either_plan):
    header_like_payload = b"\nhttp://inner.example/ 192.0.2.9 19961104142103 text/html 5\nWARC/1.1\r\n\r\n"
    v1_records = arc_file(
        1,
        ("http://a.example/a b/é", HTTP_HEADER + header_like_payload, "199611041421"),
        ("http://a.example/late", HTTP_HEADER + SHARED_PAYLOAD, "19990101000000"),
        ("ftp://a.example/empty", b"", "19961104142103", "no-type"),
    )
    v2_records = arc_file(
        2,
        ("http://b.example/early", HTTP_HEADER + SHARED_PAYLOAD),
        ("dns:b.example", b"b.example. IN A 192.0.2.1"),
    )
    corrupt_df, records = convert_and_read(
        spark,
        tmp_path,
        {"old.arc": v1_records, "new.arc.gz": map(gzip.compress, v2_records)},
    )
    by_url = {
        fields.get("WARC-Target-URI"): fields | {"block": block}
        for fields, block in records
    }
    assert rows(corrupt_df) == []
    assert {
        url: (record["WARC-Type"], record["WARC-Date"][:4])
        for url, record in by_url.items()
    } == {
        None: ("warcinfo", "1996"),
        "http://a.example/a%20b/%C3%A9": ("response", "1996"),
        "http://a.example/late": ("revisit", "1999"),
        "ftp://a.example/empty": ("resource", "1996"),
        "http://b.example/early": ("response", "1996"),
        "dns:b.example": ("response", "1996"),
    }
    page = by_url["http://a.example/a%20b/%C3%A9"]
    revisit = by_url["http://a.example/late"]
    assert (page["block"], page["WARC-Date"]) == (
        HTTP_HEADER + header_like_payload,
        "1996-11-04T14:21:00Z",
    )
    assert (revisit["block"], revisit["WARC-Profile"]) == (HTTP_HEADER, REVISIT_PROFILE)
    assert revisit["WARC-Payload-Digest"] == digest(SHARED_PAYLOAD)
    assert (
        revisit["WARC-Refers-To"] == by_url["http://b.example/early"]["WARC-Record-ID"]
    )
    assert (
        len({uuid.UUID(fields["WARC-Record-ID"][1:-1]) for fields, _ in records}) == 7
    )

    resolved_df = with_originals(read_warc(spark, str(tmp_path / "warc"))).filter(
        "startswith(url, 'http')"
    )
    assert [
        payload for _, payload in rows(resolved_df.select("url", "original.payload"))
    ] == [header_like_payload, SHARED_PAYLOAD, SHARED_PAYLOAD]
    fields = (
        read_arc(spark, str(tmp_path / "arc"))
        .select("version", "status", "location")
        .distinct()
    )
    assert rows(fields) == [("1", None, None), ("2", "200", None)]


def test_deduplicates_payloads_of_identical_records_unless_small(
    spark, tmp_path, large_data_plans
):
    large, small = (
        ("http://a.example/", HTTP_HEADER + b"x" * size) for size in (1000, 999)
    )
    huge = ("http://a.example/huge", HTTP_HEADER + b"y" * 2**24)
    _, records = convert_and_read(
        spark,
        tmp_path,
        {"a.arc": arc_file(1, *[large] * 90, *[small] * 3, huge, small)},
    )
    sizes = sorted(
        len(block) - len(HTTP_HEADER)
        for fields, block in records
        if fields["WARC-Type"] != "warcinfo"
    )
    assert sizes == [0] * 89 + [999] * 4 + [1000, 2**24]


def test_reports_corruption_and_continues_reading(spark, tmp_path):
    valid_record = ("http://a.example/", HTTP_HEADER)
    uncompressed = arc_file(
        1,
        b"noise\nmore noise\n",
        valid_record,
        ("http://a.example/when", HTTP_HEADER, "19961341000000"),
        valid_record,
    )
    uncompressed.append(
        b"http://a.example/cut 192.0.2.1 19961104142103 text/html 99999999999999\nabc"
    )
    compressed = [
        *map(gzip.compress, arc_file(2, valid_record)),
        gzip.compress(arc_record(2, "http://b.example/", SHARED_PAYLOAD))[:-40],
    ]
    corrupt_df, records = convert_and_read(
        spark, tmp_path, {"a.arc": uncompressed, "b.arc.gz": compressed}
    )
    assert sorted(row.damage for row in corrupt_df.collect()) == [
        "broken compression",
        "cut short",
        "impossible date",
        "unreadable header",
    ]
    assert sum(fields["WARC-Type"] == "response" for fields, _ in records) == 3


def test_reports_wrong_length_and_preserves_adjacent_records(spark, tmp_path):
    def make_wrong_length_record(delta):
        return arc_record(1, "http://a.example/wrong", b"one two").replace(
            b" 7\n", b" %d\n" % (7 + delta)
        )

    valid_records = [
        arc_record(1, f"http://a.example/{index}", HTTP_HEADER) for index in range(5)
    ]
    page = arc_record(1, "filedesc://is-a-page", HTTP_HEADER + b"2 0")
    arc_records = arc_file(
        1,
        page,
        make_wrong_length_record(6),
        valid_records[0],
        make_wrong_length_record(-3),
        valid_records[1],
        make_wrong_length_record(200),
        *valid_records[2:],
    )
    corrupt_df, records = convert_and_read(
        spark, tmp_path, {"a.arc.gz": map(gzip.compress, arc_records)}
    )
    offsets = [len(b"".join(arc_records[:position])) for position in (2, 4, 6)]
    assert rows(corrupt_df.drop("file")) == [
        (offset, "wrong length") for offset in offsets
    ]
    response_urls = sorted(
        fields["WARC-Target-URI"]
        for fields, _ in records
        if fields["WARC-Type"] == "response"
    )
    assert response_urls == [
        "filedesc://is-a-page",
        *(f"http://a.example/{index}" for index in range(5)),
    ]


def test_random_payloads_round_trip_and_highest_precedence_duplicate_is_original(
    spark, tmp_path
):
    rng = random.Random(0)
    payloads = rng.choices(
        [rng.randbytes(size) for size in (0, 1, 999, 1000, 1001, 5000)], k=40
    )
    arc_records = arc_file(
        2,
        *(
            (f"http://a.example/{url_index:02}", HTTP_HEADER + payload)
            for url_index, payload in enumerate(payloads)
        ),
    )
    (tmp_path / "a.arc").write_bytes(b"".join(arc_records))
    url_index = F.expr("try_cast(right(url, 2) AS INT)")
    convert_archives(
        spark, f"{tmp_path}/a.arc", f"{tmp_path}/warc", precedence=url_index
    )
    original_by_payload = {
        payload: index for index, payload in enumerate(payloads) if len(payload) >= 1000
    }
    records_df = with_clashing_columns(read_warc(spark, f"{tmp_path}/warc"))
    assert rows(list_payload_digests(records_df, url_index)) == [
        (index, len(payload), hashlib.sha1(payload).hexdigest())
        + (
            ("response", None)
            if original_by_payload.get(payload, index) == index
            else ("revisit", original_by_payload[payload])
        )
        for index, payload in enumerate(payloads)
    ]
    assert with_originals(records_df).filter("row = original.row").count() == 41


def warc_record(kind, record_id, block=b"", more=""):
    fields = f"WARC-Type: {kind}\r\nWARC-Record-ID: {record_id}\r\n{more}Content-Length: {len(block)}"
    return f"WARC/1.0\r\n{fields}\r\n\r\n".encode() + block + b"\r\n\r\n"


def test_resolves_only_revisits_and_duplicate_files_cause_no_join_fanout(
    spark, tmp_path, either_plan
):
    records = [
        warc_record("response", "<a>", b"page"),
        warc_record("revisit", "<b>", more="WARC-Refers-To: <a>\r\n"),
        warc_record("metadata", "<c>", b"about the page", "WARC-Refers-To: <a>\r\n"),
        warc_record("revisit", "<d>", more="WARC-Refers-To: <elsewhere>\r\n"),
        warc_record("revisit", "<e>"),
    ]
    for name in ("first.warc", "copy.warc"):
        (tmp_path / name).write_bytes(b"".join(records))
    resolved_df = with_originals(read_warc(spark, str(tmp_path))).select(
        "record_id", "original.payload"
    )
    expected_payloads = {
        "<a>": b"page",
        "<b>": b"page",
        "<c>": b"about the page",
        "<d>": None,
        "<e>": None,
    }
    assert rows(resolved_df) == [
        row for row in expected_payloads.items() for _ in range(2)
    ]


def test_unfolds_header_fields_and_reports_oversized_header(spark, tmp_path):
    oversized_header = (
        b"WARC/1.0\r\nContent-Length: 0\r\n" + b"x" * MAX_HEADER_BYTES + b"x\r\n"
    )
    folded_record = warc_record(
        "resource", "<a>", b"page", "WARC-Target-URI:\r\n\t http://a.example/\r\n"
    )
    (tmp_path / "a.warc").write_bytes(oversized_header + folded_record)
    records_df = read_warc(spark, str(tmp_path)).select("offset", "url", "damage")
    assert rows(records_df) == [
        (0, None, "unreadable header"),
        (len(oversized_header), "http://a.example/", None),
    ]


def test_empty_archive(spark, tmp_path):
    corrupt_df, records = convert_and_read(spark, tmp_path, {"empty.arc": []})
    assert (
        rows(corrupt_df)
        == records
        == rows(read_warc(spark, str(tmp_path / "warc")))
        == []
    )
