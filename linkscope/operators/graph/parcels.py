"""Pack rows of ids into compressed blocks, which shuffle in a fraction of the bytes and time of individual rows."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa

from linkscope.operators.batches import find_group_boundaries
from linkscope.operators.graph.pair_arrays import argsort_by_keys


def hash_partition(
    columns: Sequence[np.ndarray], keys: Sequence[np.ndarray], num_buckets: int
) -> Iterator[tuple[int, bytes]]:
    """Hash-partition ``columns`` by ``keys``, returning the id and encoded block of each non-empty bucket."""
    hashes = np.zeros(len(columns[0]), np.uint64)
    for key in keys:
        hashes = (hashes ^ key.view(np.uint64)) * 0x9E3779B97F4A7C15
        hashes = (hashes ^ hashes >> 32) * 0xBF58476D1CE4E5B9
    bucket_ids = ((hashes >> 32) * num_buckets >> 32).view(np.int64)
    order = argsort_by_keys(bucket_ids, columns[0])
    bucket_ids, table = bucket_ids[order], np.stack(
        [column[order] for column in columns]
    )
    return (
        (int(bucket_ids[start]), encode_block(table[:, start:end]))
        for start, end in pairwise(find_group_boundaries(bucket_ids))
    )


def encode_block(table: np.ndarray) -> bytes:
    """Compress 64-bit columns into a block, after delta-encoding the first and splitting each into byte planes."""
    table = table.astype("<i8", order="C")
    table[0, 1:] -= table[0, :-1]
    byte_planes = (
        table.view(np.uint8).reshape(*table.shape, 8).transpose(0, 2, 1).copy()
    )
    return table.shape[1].to_bytes(4) + pa.compress(byte_planes, "zstd", asbytes=True)


def decode_blocks(blocks: Iterable[bytes], num_columns: int) -> np.ndarray:
    """Decode ``blocks`` and concatenate them in order into an array of shape ``(num_columns, total rows)``."""
    tables = [np.empty((num_columns, 0), np.int64)]
    for block in blocks:
        num_rows = int.from_bytes(block[:4])
        byte_planes = np.frombuffer(
            pa.decompress(block[4:], 8 * num_columns * num_rows, "zstd"), np.uint8
        )
        table = (
            byte_planes.reshape(num_columns, 8, num_rows)
            .transpose(0, 2, 1)
            .copy()
            .view("<i8")
            .reshape(num_columns, num_rows)
        )
        np.cumsum(table[0], out=table[0])
        tables.append(table)
    return np.concatenate(tables, axis=1)


def rebatch(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Coalesce batches to about ``target_rows`` rows each, to avoid producing small blocks."""
    buffer, buffered_rows = [], 0
    for batch in batches:
        buffer.append(batch)
        if (buffered_rows := buffered_rows + len(batch)) >= target_rows:
            yield pa.concat_batches(buffer)
            buffer, buffered_rows = [], 0
    if buffered_rows:
        yield pa.concat_batches(buffer)
