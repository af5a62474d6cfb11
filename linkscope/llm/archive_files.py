"""Read and write web archive files: length-prefixed records, each compressed as a separate gzip member.

Spark opens and commits the files, so any storage it supports works and task retries leave no partial
output. A task loads one file into memory as stored, which must be under 2 GB, and decompresses it
one record at a time.
"""

import gzip
import io
import re
import zlib
from collections.abc import Callable, Iterable, Iterator
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from linkscope.storage.files import resolve

# A header that is not terminated within this many bytes is treated as corrupt.
MAX_HEADER_BYTES = 2**24

_BATCH_BYTES = 2**22
_HTTP_HEAD = re.compile(rb"HTTP/\d.*?\n\r?\n", re.DOTALL)
_SCHEMA = "file STRING, offset BIGINT, version STRING, header STRING, http_head BINARY, payload BINARY, damage STRING"
_ARROW_TYPES = (
    pa.string(),
    pa.int64(),
    pa.string(),
    pa.string(),
    pa.binary(),
    pa.binary(),
    pa.string(),
)


class Record(NamedTuple):
    """A record at ``offset`` in the decompressed file. If it is corrupt, ``damage`` describes the error."""

    offset: int
    version: str | None = None
    header: str | None = None
    http_head: bytes = b""
    payload: bytes = b""
    damage: str | None = None


class PushbackStream:
    """A stream with a pushback buffer. Seeking backwards would decompress the file again from the start."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        self._again = io.BytesIO()
        self._held = 0

    def put_back(self, data: bytes) -> None:
        """Push back the most recently read bytes so that they are read again."""
        data += self._again.read()
        self._again, self._held = io.BytesIO(data), len(data)

    def read(self, size: int) -> bytes:
        """Read up to ``size`` bytes. The result is empty only at EOF."""
        return self._again.read(size) or self._stream.read(size)

    def readline(self, size: int) -> bytes:
        """Read the next line, up to ``size`` bytes."""
        line = self._again.readline(size)
        return (
            line
            if line.endswith(b"\n")
            else line + self._stream.readline(size - len(line))
        )

    def tell(self) -> int:
        """Return the offset of the next byte to be read."""
        return self._stream.tell() - self._held + self._again.tell()


def read_nonblank_line(stream: BinaryIO) -> tuple[int, bytes]:
    """Return the offset and content of the next non-blank line. The content is empty at EOF."""
    while True:
        offset = stream.tell()
        line = stream.readline(MAX_HEADER_BYTES)
        if not line.isspace():
            return offset, line.rstrip(b"\r\n")


def read_content_block(
    record: Record, stream: BinaryIO, length: int, may_be_http: bool = True
) -> Record:
    """Return ``record`` with the next ``length`` bytes, split into the HTTP response headers and the payload."""
    # Read in chunks instead of preallocating, since a corrupt length may be huge.
    chunks, remaining = [], length
    while remaining and (chunk := stream.read(min(remaining, _BATCH_BYTES))):
        chunks.append(chunk)
        remaining -= len(chunk)
    block = b"".join(chunks)
    head_match = _HTTP_HEAD.match(block) if may_be_http else None
    head_end = head_match.end() if head_match else 0
    return record._replace(
        http_head=block[:head_end],
        payload=block[head_end:],
        damage="cut short" if remaining else None,
    )


def read_records(
    spark: SparkSession, path: str, parser: Callable[[BinaryIO], Iterator[Record]]
) -> DataFrame:
    """Read the records of each ``file`` under ``path`` using ``parser``. Files may be gzipped or uncompressed."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    )

    def to_record_batch(rows: list[tuple]) -> pa.RecordBatch:
        columns = [
            pa.array(values, arrow_type)
            for values, arrow_type in zip(zip(*rows), _ARROW_TYPES)
        ]
        return pa.record_batch(columns, names=["file", *Record._fields])

    def parse_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, batch_bytes = [], 0
        for batch in batches:
            for file_path, content in zip(batch["path"].to_pylist(), batch["content"]):
                for record in _parse_records(content.as_buffer(), parser):
                    rows.append((file_path, *record))
                    batch_bytes += (
                        len(file_path)
                        + len(record.header or "")
                        + len(record.http_head)
                        + len(record.payload)
                    )
                    if batch_bytes > _BATCH_BYTES:
                        yield to_record_batch(rows)
                        rows, batch_bytes = [], 0
        if rows:
            yield to_record_batch(rows)

    return files.select("path", "content").mapInArrow(parse_partition, _SCHEMA)


def write_records(
    records: DataFrame, path: str, suffix: str, level: int = 3, file_header: bytes = b""
) -> None:
    """Write the binary column ``record`` to a new directory at ``path``, one file per partition.

    Each file starts with the ``file_header`` record, if given. ``level`` is the gzip compression level.
    """

    def compress_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        header_records = [file_header] if file_header else []
        for batch in batches:
            members = [
                _compress_gzip_member(record, level)
                for record in (
                    *header_records,
                    *(value.as_buffer() for value in batch["record"]),
                )
            ]
            yield pa.record_batch({"member": pa.array(members, pa.binary())})
            header_records = []

    members = records.select("record").mapInArrow(compress_partition, "member BINARY")
    members.selectExpr("string(member)").write.text(
        path, compression="none", lineSep="\0"
    )
    fs, output_dir = resolve(records.sparkSession, path)
    for status in fs.listStatus(output_dir):
        file_path = status.getPath().toString()
        _, target_path = resolve(
            records.sparkSession, file_path.removesuffix(".txt") + suffix
        )
        if file_path.endswith(".txt") and not fs.rename(status.getPath(), target_path):
            raise OSError(f"could not rename {file_path}")


def _compress_gzip_member(record: bytes | pa.Buffer, level: int) -> bytes:
    """Return a gzip member without its trailing zero byte, which Spark's text writer restores as the line separator.

    That byte is the most significant byte of the record's size. If it is nonzero, an empty member is appended first.
    """
    member = zlib.compress(record, level, wbits=31)
    return (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]


def _parse_records(
    content: pa.Buffer, parser: Callable[[BinaryIO], Iterator[Record]]
) -> Iterator[Record]:
    stream = io.BufferedReader(pa.BufferReader(content))
    if stream.peek(2)[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    try:
        yield from parser(stream)
    except (EOFError, gzip.BadGzipFile, zlib.error):
        yield Record(stream.tell(), damage="broken compression")
