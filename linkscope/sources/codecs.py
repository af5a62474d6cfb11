"""Decoders for the four compression codecs that Spark uses for event logs.

Each decoder yields decompressed blocks in order. Truncated input raises ``EOFError``, so callers can still use
the preceding complete blocks. Any other corruption that the format can detect raises a different error.
"""

import struct
from collections.abc import Callable, Iterator
from io import BufferedReader, BytesIO

import pyarrow as pa
import xxhash
import zstandard

# Magic bytes at the start of a block or stream in each format.
LZ4_MAGIC = b"LZ4Block"
LZF_MAGIC = b"ZV"
SNAPPY_MAGIC = b"\x82SNAPPY\x00"

# LZ4 block methods (uncompressed and compressed), followed by the checksum seed and bit mask.
LZ4_STORED, LZ4_PACKED = 0x10, 0x20
_LZ4_SEED = 0x9747B28C
_LZ4_CHECKED_BITS = 0x0FFFFFFF

# Maximum block size accepted by the Java Snappy reader.
_SNAPPY_MAX_BLOCK_BYTES = 2**29

_ZSTD_CHUNK_BYTES = 2**14


def decompress_blocks(data: bytes, codec: str) -> Iterator[bytes]:
    """Yield the decompressed blocks of ``data``. Corruption other than truncation raises ``ValueError``."""
    try:
        yield from DECODERS[codec](BufferedReader(BytesIO(data)))
    except (OSError, IndexError, zstandard.ZstdError) as error:
        raise ValueError(f"damaged {codec} block: {error}") from error


def lz4_checksum(block: bytes) -> int:
    """Compute the content checksum stored in an LZ4 block header."""
    return xxhash.xxh32_intdigest(block, _LZ4_SEED) & _LZ4_CHECKED_BITS


def _decode_lz4(stream: BufferedReader) -> Iterator[bytes]:
    """Decode an LZ4 stream. It must end with an empty block, so truncation is detected even at a block boundary."""
    uncompressed_size = None
    while uncompressed_size != 0 or stream.peek():
        _expect_magic(stream, LZ4_MAGIC)
        token, compressed_size, uncompressed_size, checksum = _read_struct(
            stream, "<BIII"
        )
        method = token & 0xF0
        max_size = 1024 << (token & 0x0F)
        _require(
            method in (LZ4_STORED, LZ4_PACKED)
            and compressed_size <= uncompressed_size <= max_size,
            "bad lz4 header",
        )
        block = _read_exact(stream, compressed_size)
        if method == LZ4_PACKED:
            block = pa.decompress(block, uncompressed_size, "lz4_raw", asbytes=True)
        _require(
            len(block) == uncompressed_size
            and checksum == (lz4_checksum(block) if uncompressed_size else 0),
            "bad lz4 checksum",
        )
        yield block


def _decode_lzf(stream: BufferedReader) -> Iterator[bytes]:
    while stream.peek():
        _expect_magic(stream, LZF_MAGIC)
        is_compressed, compressed_size = _read_struct(stream, ">BH")
        _require(is_compressed <= 1, "bad lzf header")
        (uncompressed_size,) = (
            _read_struct(stream, ">H") if is_compressed else (compressed_size,)
        )
        block = (
            _decode_lzf_block(_read_exact(stream, compressed_size))
            if is_compressed
            else _read_exact(stream, compressed_size)
        )
        _require(len(block) == uncompressed_size, "bad lzf length")
        yield block


def _decode_lzf_block(compressed: bytes) -> bytes:
    """Decompress one LZF block.

    Each control byte starts a literal run of up to 32 bytes or a back-reference that may overlap its own output.
    The loop runs once for every few bytes of a log, so it avoids function calls.
    """
    block = bytearray()
    out_pos = 0
    in_pos = 0
    compressed_size = len(compressed)
    while in_pos < compressed_size:
        control = compressed[in_pos]
        if control < 32:
            start, in_pos = in_pos + 1, in_pos + control + 2
            block += compressed[start:in_pos]
            out_pos += control + 1
            continue
        if control < 224:
            length, in_pos = (control >> 5) + 2, in_pos + 2
        else:
            length = compressed[in_pos + 1] + 9
            in_pos = in_pos + 3
        distance = (control & 31) * 256 + compressed[in_pos - 1] + 1
        start = out_pos - distance
        if start < 0:
            raise ValueError("bad lzf offset")
        if length <= distance:
            block += block[start : start + length]
        else:
            block += (block[start:] * (length // distance + 1))[:length]
        out_pos += length
    return bytes(block)


def _decode_snappy(stream: BufferedReader) -> Iterator[bytes]:
    while not stream.tell() or stream.peek():
        if not stream.tell() or stream.peek()[0] == SNAPPY_MAGIC[0]:
            _expect_magic(stream, SNAPPY_MAGIC)
            _read_struct(stream, ">II")
            continue
        (compressed_size,) = _read_struct(stream, ">I")
        compressed = stream.read(min(compressed_size, _SNAPPY_MAX_BLOCK_BYTES))
        uncompressed_size = _decode_varint(compressed) if compressed_size else 0
        # Checking Snappy's maximum compressed size distinguishes most corrupt lengths from truncation.
        _require(
            0 < compressed_size <= 32 + uncompressed_size + uncompressed_size // 6
            and uncompressed_size <= _SNAPPY_MAX_BLOCK_BYTES,
            "bad snappy length",
        )
        yield pa.decompress(
            compressed + _read_exact(stream, compressed_size - len(compressed)),
            uncompressed_size,
            "snappy",
            asbytes=True,
        )


def _decode_zstd(stream: BufferedReader) -> Iterator[bytes]:
    """Decode concatenated Zstandard frames. A log has many because Spark ends a frame on every flush."""
    decompressor = zstandard.ZstdDecompressor()
    frame_decoder = None
    unused_data = b""
    while data := unused_data or stream.read(_ZSTD_CHUNK_BYTES):
        frame_decoder = frame_decoder or decompressor.decompressobj()
        yield frame_decoder.decompress(data)
        frame_decoder, unused_data = (
            (None, frame_decoder.unused_data)
            if frame_decoder.eof
            else (frame_decoder, b"")
        )
    if frame_decoder:
        raise EOFError


DECODERS: dict[str, Callable[[BufferedReader], Iterator[bytes]]] = {
    "lz4": _decode_lz4,
    "lzf": _decode_lzf,
    "snappy": _decode_snappy,
    "zstd": _decode_zstd,
}


def _read_exact(stream: BufferedReader, size: int) -> bytes:
    if len(data := stream.read(size)) < size:
        raise EOFError
    return data


def _read_struct(stream: BufferedReader, fmt: str) -> tuple:
    return struct.unpack(fmt, _read_exact(stream, struct.calcsize(fmt)))


def _expect_magic(stream: BufferedReader, magic: bytes) -> None:
    _require(
        magic.startswith(stream.read(len(magic))),
        f"no {magic!r} where one should begin",
    )


def _decode_varint(data: bytes) -> int:
    value = 0
    for i, byte in enumerate(data[:5]):
        value |= (byte & 0x7F) << 7 * i
        if byte < 0x80:
            return value
    _require(len(data) < 5, "bad snappy length")
    raise EOFError


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)
