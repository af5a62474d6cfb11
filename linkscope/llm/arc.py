"""Read the legacy ARC format, versions 1 and 2.

Each record starts with a header line of space-separated fields, the last of which is the content length
in bytes. The set of fields depends on the version, which is declared in the file's first record.
"""

import re
import string
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote_from_bytes

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.archive_files import (
    Record,
    PushbackStream,
    read_nonblank_line,
    read_records,
    read_content_block,
)
from linkscope.operators.rows import with_columns_once

FILE_SCHEME = "filedesc://"

# Header fields that follow the URL, by version.
FIELDS = {
    "1": ("ip", "date", "content_type", "length"),
    "2": (
        "ip",
        "date",
        "content_type",
        "status",
        "checksum",
        "location",
        "arc_offset",
        "arc_name",
        "length",
    ),
}

_PRINTABLE_CHARS = f" {string.punctuation}"


def read_arc(spark: SparkSession, path: str) -> DataFrame:
    """Read the ARC files under ``path`` into one row per record, with its ``file``, ``offset`` and ``version``.

    The header provides ``url``, ``ip``, the ISO 8601 ``date`` and ``content_type``, plus ``status``,
    ``checksum`` and ``location`` in version 2; a dash becomes null. The content block is split into ``http_head``
    and ``payload``. Corrupt data produces a row with the error in ``damage``, and parsing resumes at the next
    header line. If a block is not followed by a newline, its declared length is considered wrong and the
    header search restarts at the beginning of that block, so that no later record is lost.
    """
    fields = F.coalesce(
        *(
            F.when(F.col("version") == version, _fields(names))
            for version, names in FIELDS.items()
        )
    )
    records = with_columns_once(
        read_records(spark, path, _parse_arc_records), fields=fields
    )
    # Pad the timestamp, since early crawlers omitted the seconds.
    date_digits = F.rpad(F.col("fields")["date"], 14, "0")
    date = F.regexp_replace(
        date_digits, "(....)(..)(..)(..)(..)(..)", "$1-$2-$3T$4:$5:$6Z"
    )
    return records.select(
        "file",
        "offset",
        "version",
        F.replace(F.col("fields")["url"], F.lit(" "), F.lit("%20")).alias("url"),
        date.alias("date"),
        *(
            F.nullif(F.col("fields")[name], F.lit("-")).alias(name)
            for name in ("ip", "content_type", "status", "checksum", "location")
        ),
        "http_head",
        "payload",
        F.coalesce(
            "damage", F.when(date.try_cast("timestamp").isNull(), "impossible date")
        ).alias("damage"),
    )


def _fields(names: tuple[str, ...]) -> Column:
    """Parse the header into a map of fields, indexing from the right because old URLs may contain spaces."""
    parts = F.split("header", " ")
    url = F.array_join(F.slice(parts, 1, F.size(parts) - len(names)), " ")
    return F.map_from_arrays(
        F.lit(["url", *names]),
        F.array_prepend(F.slice(parts, -len(names), len(names)), url),
    )


def _parse_arc_records(stream: BinaryIO) -> Iterator[Record]:
    header_patterns = {
        version: re.compile(
            rb".+ \S+ \d{12,17}(?: \S*){%d} (\d{1,18})" % (len(names) - 3)
        )
        for version, names in FIELDS.items()
    }
    stream, versions, is_resyncing = PushbackStream(stream), list(FIELDS), False
    while True:
        offset, line = read_nonblank_line(stream)
        if not line:
            return
        is_file_header = line.startswith(FILE_SCHEME.encode())
        candidates = (
            (v, header_patterns[v].fullmatch(line))
            for v in (FIELDS if is_file_header else versions)
        )
        version, match = next(
            (candidate for candidate in candidates if candidate[1]), (None, None)
        )
        if not match:
            if not is_resyncing:
                yield Record(offset, damage="unreadable header")
            is_resyncing = True
            continue
        record = read_content_block(
            Record(offset, version, quote_from_bytes(line, _PRINTABLE_CHARS)),
            stream,
            int(match[1]),
        )
        next_byte = stream.read(1)
        if is_resyncing := bool(record.damage) or next_byte not in (b"\n", b"\r", b""):
            stream.put_back(record.http_head + record.payload + next_byte)
            record = record._replace(
                http_head=b"", payload=b"", damage=record.damage or "wrong length"
            )
        elif is_file_header and not record.http_head:
            declared_version = record.payload[:1].decode("latin-1")
            versions = (
                [declared_version] if declared_version in FIELDS else list(FIELDS)
            )
        yield record
