"""Convert legacy ARC archives to WARC 1.1, and read WARC files.

ARC has no identifiers, record types or digests, so the converter derives them: a UUID from the file
and offset, a record type from the URL and content, an ISO 8601 date, and SHA-1 block and payload
digests. Response payloads are deduplicated: one copy is stored and the rest become revisit records.

Missing header fields are omitted, and empty or very large payloads are preserved. Duplicate records
remain separate records, and ties for the original are broken by record id. Empty input yields an
empty archive. The input is read from files, so column name collisions cannot occur.
"""

import re
from collections.abc import Iterator, Mapping
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.arc import FILE_SCHEME, read_arc
from linkscope.llm.archive_files import (
    MAX_HEADER_BYTES,
    Record,
    read_nonblank_line,
    read_records,
    read_content_block,
    write_records,
)
from linkscope.llm.documents import let
from linkscope.operators.joins import lookup_join, salted_join
from linkscope.storage.scratch import save, store

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_CRLF = "\r\n"
_CONTENT_LENGTH = re.compile(
    r"^content-length:[ \t]*(\d{1,18})\s*$", re.IGNORECASE | re.MULTILINE
)


def convert_archives(
    spark: SparkSession,
    arc_path: str,
    warc_path: str,
    min_dedup_bytes: int = 1000,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert the ARC records under ``arc_path`` to ``.warc.gz`` files in the new directory ``warc_path``.

    HTTP responses with identical payloads of at least ``min_dedup_bytes`` are deduplicated, and the one
    with the highest ``precedence`` keeps the payload. ``precedence`` is an expression over the columns
    of :func:`read_arc` and defaults to preferring the earliest capture. Returns the ``file``, ``offset``
    and ``damage`` of records that could not be converted.
    """
    earliest_first = -F.unix_seconds(F.col("date").try_cast("timestamp"))
    is_dedup_candidate = F.expr(
        f"damage IS NULL AND length(http_head) > 0 AND length(payload) >= {min_dedup_bytes}"
    )
    records_df = read_arc(spark, arc_path).withColumn(
        "record_id", _record_id("file", "offset")
    )
    # Deduplicate on SHA-256 because SHA-1 collisions can be crafted. Ineligible records get a unique key.
    records_df = records_df.withColumn(
        "content",
        F.when(is_dedup_candidate, F.sha2("payload", 256)).otherwise(
            F.col("record_id")
        ),
    )
    capture = F.struct(
        (earliest_first if precedence is None else precedence).alias("rank"),
        "record_id",
        "url",
        "date",
    )
    index_df = save(
        records_df.select(
            "file", "offset", "damage", "content", capture.alias("capture")
        )
    )
    duplicate_payloads = store(
        index_df.groupBy("content")
        .agg(F.expr("max(capture) AS original"), F.expr("count(*) AS count"))
        .filter("count > 1"),
        bytes="coalesce(sum(length(content) + length(to_json(original))), 0)",
    )
    joined_df = lookup_join(
        records_df.filter("damage IS NULL"),
        duplicate_payloads.frame.drop("count"),
        ["content"],
        "left",
        table_rows=duplicate_payloads.rows,
        table_bytes=duplicate_payloads.totals["bytes"],
        key_counts=duplicate_payloads.frame,
    )
    write_records(_serialize_records(joined_df), warc_path, ".warc.gz")
    return index_df.filter("damage IS NOT NULL").select("file", "offset", "damage")


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """Read the WARC files under ``path`` as one row per record, with ``file``, ``offset`` and the full ``header``.

    Common header fields are extracted into columns, and the content block is split into ``http_head``
    and ``payload``. Corrupt records produce a row with the reason in ``damage``.
    """
    fields = {
        "record_type": "WARC-Type",
        "record_id": "WARC-Record-ID",
        "date": "WARC-Date",
        "url": "WARC-Target-URI",
        "refers_to": "WARC-Refers-To",
        "payload_digest": "WARC-Payload-Digest",
    }
    records_df = read_records(spark, path, _iter_records)
    return records_df.withColumns(
        {name: header_field(F.col("header"), field) for name, field in fields.items()}
    )


def header_field(header: Column, name: str) -> Column:
    """Extract a field's value from a WARC or HTTP header, or null if it is missing or empty."""
    return F.nullif(
        F.regexp_extract(
            header.cast("string"), rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1
        ),
        F.lit(""),
    )


def with_originals(records_df: DataFrame) -> DataFrame:
    """Add an ``original`` struct column: the referenced record for a revisit, otherwise the record itself.

    ``records_df`` must have ``record_id``, ``record_type`` and ``refers_to``. The row count is preserved.
    ``original`` is null if the referenced record is missing. If its id is duplicated, the row whose JSON
    sorts first is used. An existing ``original`` column is replaced.
    """
    materialized_df = save(
        records_df.drop("original").select(F.struct("*").alias("row"))
    )
    non_revisits_df = materialized_df.filter("NOT row.record_type <=> 'revisit'")
    originals_df = non_revisits_df.groupBy(F.expr("row.record_id AS holder")).agg(
        F.expr("min_by(row, to_json(row)) AS original")
    )
    revisits_df = materialized_df.filter("row.record_type = 'revisit'").selectExpr(
        "row.refers_to AS holder", "row"
    )
    resolved_df = salted_join(revisits_df, originals_df, ["holder"], "left").select(
        "row.*", "original"
    )
    return non_revisits_df.selectExpr("row.*", "row AS original").union(resolved_df)


def list_payload_digests(records_df: DataFrame, capture_name: Column) -> DataFrame:
    """Return the size and hex SHA-1 of the full payload for each capture in the output of :func:`read_warc`.

    ``capture_name`` identifies each capture. A revisit reports its original's payload, with the original's
    name in ``refers_to``.
    """
    captures_df = records_df.filter("NOT record_type <=> 'warcinfo'").select(
        capture_name.alias("name"),
        "record_id",
        "record_type",
        "refers_to",
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
    )
    refers_to_expr = "if(record_type = 'revisit', original.name, NULL) AS refers_to"
    return with_originals(captures_df).selectExpr(
        "name",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        refers_to_expr,
    )


def _record_id(*columns: str) -> Column:
    """Build a name-based UUID so that reconverting the same files produces the same record ids."""
    return F.regexp_replace(
        F.sha1(F.concat_ws(" ", *columns)),
        "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*",
        "<urn:uuid:$1-$2-5$3-8$4-$5>",
    )


def _sha1_base32(data: Column) -> Column:
    """Return the SHA-1 of ``data`` in Base32, the web archive convention. Ten hex digits map to eight Base32 digits."""

    def hex_to_base32hex(hex_digest: Column) -> Column:
        return F.concat(
            *(
                F.lpad(F.conv(F.substring(hex_digest, start, 10), 16, 32), 8, "0")
                for start in range(1, 41, 10)
            )
        )

    base32_digest = F.translate(
        let(F.sha1(data), hex_to_base32hex),
        "0123456789ABCDEFGHIJKLMNOPQRSTUV",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    )
    return F.concat(F.lit("sha1:"), base32_digest)


def _serialize_records(records_df: DataFrame) -> DataFrame:
    """Serialize each ARC record to a binary WARC ``record``, using the ``original`` column to identify revisits."""
    is_http = F.length("http_head") > 0
    is_file_header = F.col("url").startswith(FILE_SCHEME) & ~is_http
    is_revisit = F.col("original.record_id") != F.col("record_id")
    block = F.when(is_revisit, F.col("http_head")).otherwise(
        F.concat("http_head", "payload")
    )
    header = _format_header(
        {
            "WARC-Type": F.when(is_file_header, "warcinfo")
            .when(is_revisit, "revisit")
            .when(is_http | F.col("url").startswith("dns:"), "response")
            .otherwise("resource"),
            "WARC-Record-ID": F.col("record_id"),
            "WARC-Date": F.col("date"),
            "WARC-Target-URI": F.when(~is_file_header, F.col("url")),
            "WARC-IP-Address": F.when(
                ~is_file_header, F.nullif("ip", F.lit("0.0.0.0"))
            ),
            "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
            "WARC-Refers-To": F.when(is_revisit, F.col("original.record_id")),
            "WARC-Refers-To-Target-URI": F.when(is_revisit, F.col("original.url")),
            "WARC-Refers-To-Date": F.when(is_revisit, F.col("original.date")),
            "WARC-Payload-Digest": F.when(
                ~is_file_header, _sha1_base32(F.col("payload"))
            ),
            "WARC-Block-Digest": _sha1_base32(F.col("block")),
            "Content-Type": F.when(is_http, "application/http; msgtype=response")
            .when(F.col("content_type").contains("/"), F.col("content_type"))
            .otherwise("application/octet-stream"),
            "Content-Length": F.length("block"),
        }
    )
    record = F.concat(header.cast("binary"), "block", F.lit(2 * _CRLF).cast("binary"))
    return records_df.withColumn("block", block).select(record.alias("record"))


def _format_header(fields: Mapping[str, Column]) -> Column:
    lines = (
        F.concat(F.lit(f"{name}: "), value.cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws(_CRLF, F.lit("WARC/1.1"), *lines, F.lit(_CRLF))


def _iter_records(stream: BinaryIO) -> Iterator[Record]:
    in_corrupt_region = False
    while True:
        offset, line = read_nonblank_line(stream)
        if not line:
            return
        header = _read_header(line, stream) if line.startswith(b"WARC/") else ""
        length_match = _CONTENT_LENGTH.search(header)
        if length_match:
            record = Record(
                offset, header.partition("\n")[0].removeprefix("WARC/"), header
            )
            yield read_content_block(
                record,
                stream,
                int(length_match[1]),
                may_be_http="application/http" in header,
            )
        elif not in_corrupt_region:
            yield Record(offset, damage="unreadable header")
        in_corrupt_region = not length_match


def _read_header(version_line: bytes, stream: BinaryIO) -> str:
    """Read a header and unfold its continuation lines. Return an empty string if it reaches ``MAX_HEADER_BYTES``."""
    header = bytearray(version_line)
    while len(header) < MAX_HEADER_BYTES:
        line = stream.readline(MAX_HEADER_BYTES).rstrip(b"\r\n")
        if not line:
            return header.decode(errors="replace")
        header += b" " + line.lstrip() if line[:1] in b" \t" else b"\n" + line
    return ""
