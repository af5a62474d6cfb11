"""Store language model weights in a sharded Spark table and shuffle tokens to their shards.

Shards have a fixed size, so their number grows with the corpus. A token's shard is determined by the preceding
words and holds all the weights its softmaxes need. Each shard is therefore trained by a single task, in parallel
with the others, and neither weights nor gradients ever pass through the driver.

The shard key is the last context word, so n-gram weights are trained on all occurrences, while skip feature
weights only see occurrences in the same shard. To limit skew, a hot word is salted with the preceding word
across as many shards as it needs, and a hot word pair is salted with the word before that.

Training and scoring on the same corpus shuffles it only once: the task that trains a shard also scores its tokens.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import groupby, pairwise, starmap
from tempfile import SpooledTemporaryFile

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.llm.batches import mix64, get_utf8_buffers, slice_by_size
from linkscope.llm.maxent import (
    WIDTH,
    Feature,
    Trainer,
    HierarchicalSoftmax,
    Unigrams,
    argsort_high_bits,
    build_context_windows,
)
from linkscope.operators.batches import columns_to_numpy, find_group_boundaries

# Gains are quantized to integer multiples of this unit, so their sum does not depend on arrival order.
GAIN_UNIT = 2.0**-24

_PACKET_SCHEMA = "task INT, is_tokens BOOLEAN, packed BINARY"
_TOKENS_PER_SLICE = 2**19
_TOKENS_PER_CHUNK = 2 * _TOKENS_PER_SLICE
_HALF_BITS = np.uint64(32)

# Tokens hashed per batch, sized so that the hashes fit in the CPU cache.
_HASH_BATCH_SIZE = 2**15

# A context is salted across shards once its token count exceeds this fraction of a shard's rows.
_SKEW_THRESHOLD = 1 / 16

# Scoring tasks per reducer task. This bounds the number of partial sums emitted for each text.
_SCORERS_PER_REDUCER = 4

# A task spills its packets to local disk once they exceed this many bytes.
_HELD_BYTES = 2**24

# Sentinel step for texts that are scored but excluded from training.
_NO_STEP = -1


@dataclass(frozen=True)
class ShardLayout:
    """Weight table layout: ``shards`` shards of ``rows`` rows each, for the given ``features`` and vocabulary."""

    unigrams: Unigrams
    features: tuple[Feature, ...]
    rows: int
    shards: int

    @property
    def reach(self) -> int:
        """Number of preceding words needed to compute a token's features and shard."""
        return max(3, *map(max, self.features))

    def shards_of(self, tokens: np.ndarray) -> np.ndarray:
        """Return the shard ID of each context window. The start of a text is treated as the most frequent word."""
        batches = np.array_split(
            tokens[1:4], tokens.shape[1] // _HASH_BATCH_SIZE + 1, axis=1
        )
        return np.concatenate(
            [_assign_buckets(self.shards, self._keys(*batch)) for batch in batches]
        ).view(np.int64)

    def waves(self, count: int) -> list[range]:
        """Split the shards into at most ``count`` ranges. Processing one at a time reduces disk usage."""
        wave_size = math.ceil(self.shards / count)
        return [
            range(start, min(start + wave_size, self.shards))
            for start in range(0, self.shards, wave_size)
        ]

    def _keys(
        self, last: np.ndarray, second: np.ndarray, third: np.ndarray
    ) -> np.ndarray:
        """Return each context's shard key: its last word, salted with the earlier words if it is a hot key."""
        keys = last.astype(np.uint64)
        bucket_mass = self.rows * _SKEW_THRESHOLD
        if not (num_hot_words := self.unigrams.count_above(bucket_mass)):
            return keys
        hot_indices = np.flatnonzero(last < num_hot_words)
        word_buckets = self.unigrams.masses(last.take(hot_indices)) / bucket_mass
        second = second.take(hot_indices)
        # A pair is rarer than either of its words, so it can only be hot if both words are.
        pair_keys = second.astype(np.uint64)
        both_hot = np.flatnonzero(second < num_hot_words)
        pair_buckets = (
            word_buckets[both_hot]
            * self.unigrams.masses(second[both_hot])
            / self.unigrams.mass
        )
        pair_keys[both_hot] += (
            _assign_buckets(
                pair_buckets, third[hot_indices[both_hot]].astype(np.uint64)
            )
            << _HALF_BITS
        )
        keys[hot_indices] += _assign_buckets(word_buckets, pair_keys) << _HALF_BITS
        return keys


def train_shards(
    texts: DataFrame,
    layout: ShardLayout,
    shards: range,
    learning_rate: float,
    damping: float,
) -> DataFrame:
    """Train ``shards`` on texts with token ``ranks`` and a training ``step``, and return the compressed ``weights``.

    Windows are deduplicated and counted before the shuffle. A shard with far more tokens than rows trains in chunks.
    """

    def route_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _windows_with_columns(batches, layout.reach, "step"):
            indices, tasks = _select_shard_tokens(layout.shards_of(tokens), shards)
            distinct_indices, counted_tokens = _deduplicate_columns(
                _columns(tokens, indices)
            )
            yield _encode_token_packets(counted_tokens, tasks.take(distinct_indices))

    def train_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for task, packets in _group_by_task(batches):
            model = _init_model(layout)
            _train_on_chunks(
                Trainer(model, learning_rate, damping),
                _decode_token_chunks(
                    (packed for _, packed in packets), layout.reach + 3
                ),
            )
            packed = pa.compress(model.weights, "zstd", asbytes=True)
            yield pa.record_batch(
                {"shard": pa.array([shards[task]], pa.int32()), "weights": [packed]}
            )

    packets_df = texts.select("step", "ranks").mapInArrow(route_tokens, _PACKET_SCHEMA)
    return _delivered(packets_df, len(shards)).mapInArrow(
        train_partition, "shard INT, weights BINARY"
    )


def train_and_score_shards(
    texts: DataFrame,
    layout: ShardLayout,
    shards: range,
    learning_rate: float,
    damping: float,
) -> DataFrame:
    """Return weight rows as in :func:`train_shards`, plus gain rows with a null ``shard`` for :func:`measured_gains`.

    All texts are scored, but those with a null ``step`` are excluded from training. A shard with more than one
    chunk of tokens takes two passes: one to train and one to score.
    """
    # Each window has three extra rows: one for its step and two for its serial.
    num_reducers = _num_reducers(len(shards))
    num_rows = layout.reach + 4
    schema = pa.schema(
        {
            "shard": pa.int32(),
            "weights": pa.binary(),
            "task": pa.int32(),
            "packed": pa.binary(),
        }
    )

    def route_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _windows_with_columns(batches, layout.reach, "step", "serial"):
            indices, tasks = _select_shard_tokens(layout.shards_of(tokens), shards)
            yield _encode_token_packets(tokens, tasks, indices)

    def process_shard(
        shard: int, parcels: Callable[[], Iterator[bytes]]
    ) -> Iterator[list[dict]]:
        model = _init_model(layout)
        if sum(map(_packet_token_count, parcels())) < _TOKENS_PER_CHUNK:
            (tokens,) = _decode_token_chunks(parcels(), num_rows)
            if (tokens[-3] == _NO_STEP).all():
                return
            scored_chunks = [
                (
                    tokens,
                    _train_and_compute_gains(
                        Trainer(model, learning_rate, damping), tokens[:-2]
                    ),
                )
            ]
        else:
            decoded = (_decode_packet(packet, num_rows) for packet in parcels())
            train_batches = (
                tokens[:-2].compress(tokens[-3] != _NO_STEP, axis=1)
                for tokens in decoded
            )
            counted_batches = (
                _deduplicate_columns(batch)[1] for batch in train_batches if batch.size
            )
            if not _train_on_chunks(
                Trainer(model, learning_rate, damping),
                _concat_into_chunks(counted_batches),
            ):
                return
            scored_chunks = (
                (tokens, model.gains(tokens[:-3]))
                for tokens in _decode_token_chunks(parcels(), num_rows)
            )
        yield [
            {
                "shard": shard,
                "weights": pa.compress(model.weights, "zstd", asbytes=True),
            }
        ]
        for tokens, gains in scored_chunks:
            yield _encode_gain_packets(
                _combine_int32(tokens[-2:]), gains, num_reducers
            ).to_pylist()

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for task, packets in _group_by_task(batches):
            with _spool_packets(packed for _, packed in packets) as read_packets:
                for rows in process_shard(shards[task], read_packets):
                    yield pa.RecordBatch.from_pylist(rows, schema)

    packets_df = texts.selectExpr(
        f"coalesce(step, {_NO_STEP}) AS step", "serial", "ranks"
    ).mapInArrow(route_tokens, _PACKET_SCHEMA)
    return _delivered(packets_df, len(shards)).mapInArrow(
        process_partition, "shard INT, weights BINARY, task INT, packed BINARY"
    )


def measured_gains(measured: DataFrame, shards: range) -> DataFrame:
    """Aggregate stored :func:`train_and_score_shards` output into the rows of :func:`compute_context_gains`."""
    packets_df = measured.filter("shard IS NULL").selectExpr(
        "task", "true AS is_tokens", "packed"
    )
    return _sum_gains(packets_df, _num_reducers(len(shards)))


def compute_context_gains(
    texts: DataFrame,
    weights: DataFrame,
    layout: ShardLayout,
    shards: range,
    num_lanes: int,
) -> DataFrame:
    """Score texts against ``shards`` and return a few partial sums of ``gain`` for each text ``serial``.

    Each shard's tokens are split across ``num_lanes`` tasks. A text has a gain in every shard it touches, so
    there can be as many gains as tokens. Like the tokens, they are shuffled in packets.
    """
    num_reducers = _num_reducers(len(shards) * num_lanes)

    def route_tokens(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for tokens in _windows_with_columns(batches, layout.reach, "serial"):
            indices, shard_offsets = _select_shard_tokens(
                layout.shards_of(tokens), shards
            )
            tokens = _columns(tokens, indices)
            yield _encode_token_packets(
                tokens,
                (
                    shard_offsets * num_lanes + _combine_int32(tokens[-2:]) % num_lanes
                    if num_lanes > 1
                    else shard_offsets
                ),
            )

    def score_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, packets in _group_by_task(batches):
            is_tokens, packed = next(packets)
            if is_tokens:
                continue
            shard_weights = np.frombuffer(
                pa.decompress(packed, layout.rows * WIDTH, "zstd"), np.int8
            ).reshape(-1, WIDTH)
            model = HierarchicalSoftmax(layout.unigrams, shard_weights, layout.features)
            for tokens in _decode_token_chunks(
                (packed for _, packed in packets), layout.reach + 3
            ):
                yield _encode_gain_packets(
                    _combine_int32(tokens[-2:]), model.gains(tokens[:-2]), num_reducers
                )

    weight_packets_df = (
        weights.filter(F.col("shard").between(shards.start, shards.stop - 1))
        .withColumn("lane", F.expr(f"explode(sequence(0, {num_lanes - 1}))"))
        .selectExpr(
            f"(shard - {shards.start}) * {num_lanes} + lane", "false", "weights"
        )
    )
    packets_df = (
        texts.select("serial", "ranks")
        .mapInArrow(route_tokens, _PACKET_SCHEMA)
        .union(weight_packets_df)
    )
    return _sum_gains(
        _delivered(packets_df, len(shards) * num_lanes).mapInArrow(
            score_partition, _PACKET_SCHEMA
        ),
        num_reducers,
    )


def unpack_ranks(packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token ranks of the packed texts and the token count of each text."""
    data, offsets = get_utf8_buffers(packed.cast(pa.binary()).view(pa.string()))
    return data.view("<i4"), np.diff(offsets) // 4


def _init_model(layout: ShardLayout) -> HierarchicalSoftmax:
    return HierarchicalSoftmax(
        layout.unigrams, np.zeros((layout.rows, WIDTH), np.int8), layout.features
    )


def _train_on_chunks(trainer: Trainer, chunks: Iterable[np.ndarray]) -> int:
    """Train on windows with extra rows for step and occurrence count, and return the number of windows."""
    total = 0
    for tokens in chunks:
        total += tokens.shape[1]
        for indices in _group_by_step(tokens[-2]):
            step_tokens = _columns(tokens, indices)
            trainer.step(step_tokens[:-2], step_tokens[-1])
    return total


def _train_and_compute_gains(trainer: Trainer, tokens: np.ndarray) -> np.ndarray:
    """Train on windows with an extra step row, and return each window's gain under the final weights.

    Tree paths are computed once per distinct window in a step and reused for training and scoring.
    """
    model = trainer.softmaxes
    gains = np.empty(tokens.shape[1])
    step_paths = []
    for indices in _group_by_step(tokens[-1]):
        order, bounds, distinct = _group_equal_columns(_columns(tokens, indices))
        rank_order = np.argsort(distinct[0])
        counts = np.diff(bounds)
        choices = model.choices(_columns(distinct[:-1], rank_order))
        if distinct[-1, 0] != _NO_STEP:
            trainer.follow(choices := list(choices), counts[rank_order])
        step_paths.append((indices[order], counts, rank_order, choices))
    for indices, counts, rank_order, choices in step_paths:
        distinct_gains = np.empty(len(counts))
        distinct_gains[rank_order] = model.gains_of(choices, len(counts))
        gains[indices] = distinct_gains.repeat(counts)
    return gains


def _group_by_step(steps: np.ndarray) -> list[np.ndarray]:
    """Return the token indices for each step, in ascending step order."""
    order = _stable_argsort(steps - _NO_STEP)
    return np.split(order, find_group_boundaries(steps.take(order, mode="wrap"))[1:-1])


def _stable_argsort(values: np.ndarray) -> np.ndarray:
    # Downcast because NumPy uses radix sort for narrow integer types.
    return np.argsort(
        values.astype(np.min_scalar_type(values.max(initial=0))), kind="stable"
    )


def _num_reducers(num_scorers: int) -> int:
    return math.ceil(num_scorers / _SCORERS_PER_REDUCER)


def _encode_gain_packets(
    serials: np.ndarray, gains: np.ndarray, num_reducers: int
) -> pa.RecordBatch:
    """Sum ``gains`` over each run of equal ``serials`` and encode the sums as packets for the reducers."""
    starts = find_group_boundaries(serials)[:-1]
    quantized_gains = np.rint(gains / GAIN_UNIT).astype(np.int64)
    partial_sums = np.vstack(
        [
            _split_int32(serials[starts]),
            _split_int32(np.add.reduceat(quantized_gains, starts)),
        ]
    )
    return _encode_token_packets(
        partial_sums, _assign_buckets(num_reducers, serials[starts].view(np.uint64))
    )


def _sum_gains(packets_df: DataFrame, num_reducers: int) -> DataFrame:
    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, packets in _group_by_task(batches):
            for partial_sums in _decode_token_chunks(
                (packed for _, packed in packets), 4
            ):
                order = np.argsort(serials := _combine_int32(partial_sums[:2]))
                starts = find_group_boundaries(serials[order])[:-1]
                gains = np.add.reduceat(_combine_int32(partial_sums[2:])[order], starts)
                yield pa.record_batch({"serial": serials[order[starts]], "gain": gains})

    return _delivered(packets_df, num_reducers).mapInArrow(
        sum_partition, "serial BIGINT, gain BIGINT"
    )


def _windows_with_columns(
    batches: Iterable[pa.RecordBatch], context_size: int, *columns: str
) -> Iterator[np.ndarray]:
    """Yield context windows for each slice of texts, with one extra row per 32 bits of the texts' ``columns``."""
    for batch in batches:
        for batch_slice in slice_by_size(
            batch, pa.array(unpack_ranks(batch["ranks"])[1]), _TOKENS_PER_SLICE
        ):
            ranks, counts = unpack_ranks(batch_slice["ranks"])
            extra_rows = (
                _split_int32(values).repeat(counts, axis=1)
                for values in columns_to_numpy(batch_slice, *columns)
            )
            yield np.concatenate(
                [build_context_windows(ranks, counts, context_size), *extra_rows]
            )


def _columns(tokens: np.ndarray, indices: np.ndarray) -> np.ndarray:
    # Indices are always in range, and "wrap" is NumPy's cheapest bounds-handling mode.
    return tokens.take(indices, axis=1, mode="wrap")


def _split_int32(values: np.ndarray) -> np.ndarray:
    """Split integers into one row per 32 bits, least significant first."""
    return values.view("<i4").reshape(len(values), -1).T


def _combine_int32(halves: np.ndarray) -> np.ndarray:
    return halves[1].astype(np.int64) << 32 | halves[0].view(np.uint32)


def _assign_buckets(parts: np.ndarray | int, keys: np.ndarray) -> np.ndarray:
    """Hash each key to a bucket in ``[0, ceil(parts))``, where ``parts`` may vary by key."""
    return (mix64(keys) >> _HALF_BITS) * np.ceil(parts).astype(np.uint64) >> _HALF_BITS


def _select_shard_tokens(
    shard_ids: np.ndarray, shards: range
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the tokens assigned to ``shards`` and their shard offsets within that range."""
    indices = np.flatnonzero((shard_ids >= shards.start) & (shard_ids < shards.stop))
    return indices, shard_ids[indices] - shards.start


def _group_equal_columns(
    tokens: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a sort order that groups equal columns, the group boundaries, and one column per group."""
    hashes = np.zeros(tokens.shape[1], np.uint64)
    for row, factor in zip(
        tokens, mix64(np.arange(1, len(tokens) + 1, dtype=np.uint64))
    ):
        hashes += row.astype(np.uint64) * factor
    order = argsort_high_bits(hashes)
    bounds = find_group_boundaries(*(tokens := _columns(tokens, order)))
    return order, bounds, _columns(tokens, bounds[:-1])


def _deduplicate_columns(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of each distinct column, and those columns with an extra row of occurrence counts."""
    order, bounds, distinct = _group_equal_columns(tokens)
    return order[bounds[:-1]], np.vstack([distinct, np.diff(bounds).astype(np.int32)])


def _encode_token_packets(
    tokens: np.ndarray, tasks: np.ndarray, indices: np.ndarray | None = None
) -> pa.RecordBatch:
    """Compress the tokens, or only those at ``indices``, into one packet per task.

    Most ranks are small, so their bytes are grouped by significance to improve compression.
    """
    order = _stable_argsort(tasks)
    sorted_indices = order if indices is None else indices[order]
    bounds = find_group_boundaries(tasks[order])
    planes = np.empty((4, len(tokens), len(order)), np.uint8)
    # Reorder one row at a time so that it stays in the CPU cache.
    for row, row_planes in zip(tokens, planes.swapaxes(0, 1)):
        values = row.take(sorted_indices, mode="wrap")
        for plane in row_planes:
            plane[:] = values
            values >>= 8

    def encode_packet(start: int, end: int) -> bytes:
        return (end - start).to_bytes(4) + pa.compress(
            planes[..., start:end].ravel(), "zstd", asbytes=True
        )

    payloads = pa.array(starmap(encode_packet, pairwise(bounds.tolist())), pa.binary())
    columns = [
        tasks[order[bounds[:-1]]].astype(np.int32),
        np.ones(len(payloads), bool),
        payloads,
    ]
    return pa.record_batch(columns, ["task", "is_tokens", "packed"])


def _packet_token_count(parcel: bytes) -> int:
    return int.from_bytes(parcel[:4])


def _decode_packet(parcel: bytes, rows: int) -> np.ndarray:
    count = _packet_token_count(parcel)
    planes = np.frombuffer(
        pa.decompress(parcel[4:], 4 * rows * count, "zstd"), np.uint8
    ).reshape(4, -1)
    values = planes[-1].astype(np.uint32)
    for plane in planes[-2::-1]:
        values <<= 8
        values |= plane
    return values.view(np.int32).reshape(rows, count)


def _decode_token_chunks(parcels: Iterable[bytes], rows: int) -> Iterator[np.ndarray]:
    """Decode packets into token chunks of bounded size."""
    return _concat_into_chunks(_decode_packet(packet, rows) for packet in parcels)


def _concat_into_chunks(pieces: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
    buffer, total = [], 0
    for piece in pieces:
        buffer.append(piece)
        if (total := total + piece.shape[1]) >= _TOKENS_PER_CHUNK:
            yield np.concatenate(buffer, axis=1)
            buffer, total = [], 0
    if buffer:
        yield np.concatenate(buffer, axis=1)


@contextmanager
def _spool_packets(parcels: Iterable[bytes]) -> Iterator[Callable[[], Iterator[bytes]]]:
    """Spool packets and yield a function that replays them, allowing sequential passes in bounded memory."""
    with SpooledTemporaryFile(_HELD_BYTES) as file:
        for packed in parcels:
            file.write(len(packed).to_bytes(4) + packed)

        def read_packets() -> Iterator[bytes]:
            file.seek(0)
            while size := int.from_bytes(file.read(4)):
                yield file.read(size)

        yield read_packets


def _delivered(parcels: DataFrame, tasks: int) -> DataFrame:
    return parcels.repartitionById(tasks, "task").sortWithinPartitions(
        "task", "is_tokens", F.xxhash64("packed")
    )


def _group_by_task(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, Iterator[tuple[bool, bytes]]]]:
    rows = (
        [value.as_py() for value in row]
        for batch in batches
        for row in zip(*batch.columns)
    )
    return (
        (task, (row[1:] for row in task_rows))
        for task, task_rows in groupby(rows, lambda row: row[0])
    )
