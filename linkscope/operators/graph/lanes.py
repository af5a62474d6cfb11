"""Run a propagation iteration on large graphs with two compact shuffles: by node, then by each pair's ``src``.

Each graph is hash-partitioned into a number of buckets (the ``lane`` column) that depends on its size, and a
task processes one bucket at a time. Hubs are also split across buckets, with the hub's minimum neighbor
attached to each row. Each step is counted and timed in the task that runs it. These metrics (the ``reading``
column) are emitted alongside the pairs, so task retries are not double-counted.

Scattering rows over many buckets produces small blocks (the ``parcel`` column), which compress poorly. Both
shuffles therefore hash a node to the same bucket: its own pair stays there, and is shuffled together with the
rest of that bucket in the next iteration.
"""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from linkscope.limits import TASK_ROWS
from linkscope.operators.batches import columns_to_numpy, iter_groups
from linkscope.operators.graph.neighbors import explode_neighbors
from linkscope.operators.graph.pair_arrays import (
    MAX_NODE_ID,
    StepMetrics,
    Pairs,
    symmetrize_pairs,
    dedup_pair_arrays,
    propagate_pairs,
)
from linkscope.operators.graph.parcels import hash_partition, rebatch, decode_blocks
from linkscope.operators.joins import find_hot_keys, lookup_join
from linkscope.storage.scratch import Stored, store

_READING_SCHEMA = "reading STRUCT<ahead: INT, command: STRING, accum: BIGINT, length: BIGINT, nanos: BIGINT>"
_READING_TYPE = pa.struct(
    {
        "ahead": pa.int32(),
        "command": pa.string(),
        "accum": pa.int64(),
        "length": pa.int64(),
        "nanos": pa.int64(),
    }
)
_BLOCK_SCHEMA = f"lanes BIGINT, lane BIGINT, parcel BINARY, {_READING_SCHEMA}"
RESULT_SCHEMA = f"src BIGINT, dst BIGINT, new_copies BIGINT, {_READING_SCHEMA}"

_BUCKETS_PER_TASK = 16

# Buffer the output of about this many buckets before shuffling, to produce fewer, larger blocks.
_BUCKETS_PER_SHUFFLE_GROUP = 4

Batches = Iterable[pa.RecordBatch]


def iterate_in_buckets(
    pairs: Stored, by: Sequence[str], reducer: str, merge: bool
) -> DataFrame:
    """Run one iteration on distinct ``pairs`` with ``copies``. Each output row holds either a pair or a ``reading``.

    If ``merge`` is set, duplicates are combined map-side before the shuffle.
    """
    spark, by = pairs.frame.sparkSession, list(by)
    rows_per_task = TASK_ROWS.of(spark)
    pairs_df, hub_ids = _with_hub_min_neighbors(pairs, by)
    # Only a hub can produce more copies of one pair than a task should handle, so hubs force a map-side combine.
    merge = merge or len(hub_ids) > 0

    def bucket_by_node(batches: Batches) -> Batches:
        for graph_batch in (
            group
            for batch in rebatch(batches, 2 * rows_per_task)
            for group in _split_by_graph(batch, by)
        ):
            columns = columns_to_numpy(graph_batch, "src", "dst", "copies")
            hub_minima = np.concatenate(
                columns_to_numpy(graph_batch, "src_floor", "dst_floor")
            )
            nodes, neighbors, copies = symmetrize_pairs(
                metrics := StepMetrics(), *columns
            )
            if len(hub_ids):
                # A hub with no smaller neighbor emits nothing, so one row is enough to count it in the metrics.
                keep_indices = np.flatnonzero(
                    (hub_minima == MAX_NODE_ID)
                    | (hub_minima < nodes)
                    | (hub_minima == neighbors)
                )
                nodes, neighbors, copies, hub_minima = (
                    column[keep_indices]
                    for column in (nodes, neighbors, copies, hub_minima)
                )
            keys = [np.where(hub_minima == MAX_NODE_ID, nodes, neighbors)]
            yield _build_block_rows(
                graph_batch.select([*by, "lanes"]),
                (nodes, neighbors, copies, hub_minima),
                keys,
                metrics.readings,
            )

    def flush_buffer(
        bucket_rows: pa.RecordBatch, buffer: list[tuple[Pairs, StepMetrics]]
    ) -> pa.RecordBatch:
        src, dst, new_copies = map(
            np.concatenate, zip(*(emitted for emitted, _ in buffer))
        )
        metric_records = [
            record for _, metrics in buffer for record in metrics.readings
        ]
        buffer.clear()
        keys = [np.where(np.isin(src, hub_ids), dst, src)]
        return _build_block_rows(
            bucket_rows.select([*by, "lanes"]),
            (src, dst, new_copies),
            keys,
            metric_records,
        )

    def propagate_buckets(batches: Batches) -> Batches:
        for _, buckets in groupby(
            _iter_buckets(batches, by, width=4),
            lambda bucket: [bucket[0][key][0] for key in by],
        ):
            buffer = []
            for (
                bucket_rows,
                metric_rows,
                (nodes, neighbors, copies, hub_minima),
            ) in buckets:
                yield metric_rows
                if len(nodes):
                    columns = (
                        nodes,
                        neighbors,
                        copies,
                        np.minimum(hub_minima, neighbors),
                    )
                    buffer.append(
                        (
                            propagate_pairs(
                                metrics := StepMetrics(),
                                *columns,
                                reducer=reducer,
                                merge=merge,
                            ),
                            metrics,
                        )
                    )
                if (
                    sum(len(emitted[0]) for emitted, _ in buffer)
                    >= _BUCKETS_PER_SHUFFLE_GROUP * rows_per_task
                ):
                    yield flush_buffer(bucket_rows, buffer)
            if buffer:
                yield flush_buffer(bucket_rows, buffer)

    def dedup_buckets(batches: Batches) -> Batches:
        for bucket_rows, metric_rows, emitted in _iter_buckets(batches, by, width=3):
            distinct_pairs = dedup_pair_arrays(metrics := StepMetrics(), *emitted)
            upstream_metrics = [
                tuple(record.values()) for record in metric_rows["reading"].to_pylist()
            ]
            yield from build_result_rows(
                bucket_rows.select(by),
                distinct_pairs,
                upstream_metrics + metrics.readings,
            )

    def shuffle_blocks(blocks: DataFrame) -> DataFrame:
        num_partitions = max(
            spark.sparkContext.defaultParallelism,
            2 * pairs.rows // (_BUCKETS_PER_TASK * rows_per_task),
        )
        partition_id = F.pmod(
            F.hash(*by, "lanes") + F.col("lane"), num_partitions
        ).cast("int")
        return blocks.repartitionById(
            num_partitions, partition_id
        ).sortWithinPartitions(*by, "lane")

    block_schema, result_schema = (
        StructType(
            [*(pairs_df.schema[name] for name in by), *StructType.fromDDL(ddl)]
        ).toNullable()
        for ddl in (_BLOCK_SCHEMA, RESULT_SCHEMA)
    )
    node_blocks = _with_bucket_counts(pairs_df, pairs, by).mapInArrow(
        bucket_by_node, block_schema
    )
    pair_blocks = shuffle_blocks(node_blocks).mapInArrow(
        propagate_buckets, block_schema
    )
    return shuffle_blocks(pair_blocks).mapInArrow(dedup_buckets, result_schema)


def build_result_rows(
    graph_keys: pa.RecordBatch, pairs: Pairs, metric_records: list[tuple]
) -> Batches:
    """Yield ``RESULT_SCHEMA`` batches for ``pairs`` and ``metric_records``, prefixed with the graph's key columns."""
    pair_columns = "src", "dst", "new_copies"
    yield _prepend_key_columns(
        graph_keys,
        **dict(zip(pair_columns, pairs)),
        reading=pa.nulls(len(pairs[0]), _READING_TYPE),
    )
    null_pairs = dict.fromkeys(pair_columns, pa.nulls(len(metric_records), pa.int64()))
    yield _prepend_key_columns(
        graph_keys, **null_pairs, reading=pa.array(metric_records, _READING_TYPE)
    )


def _with_hub_min_neighbors(
    pairs: Stored, by: list[str]
) -> tuple[DataFrame, np.ndarray]:
    """Return the pairs with ``src_floor`` and ``dst_floor`` added, along with the hub ids.

    These columns hold the endpoint's minimum neighbor if it is a hub, and ``MAX_NODE_ID`` otherwise.
    """
    pairs_df = pairs.frame.select(*by, "src", "dst", "copies")
    neighbors = explode_neighbors(pairs.frame, by)
    keys = [*by, "node"]
    if (
        2 * pairs.rows <= TASK_ROWS.of(pairs_df.sparkSession)
        or not (hubs := find_hot_keys(neighbors, keys, None)).rows
    ):
        return pairs_df.selectExpr(
            "*", f"{MAX_NODE_ID}L AS src_floor", f"{MAX_NODE_ID}L AS dst_floor"
        ), np.empty(0, np.int64)
    hub_neighbors = neighbors.join(F.broadcast(hubs.frame), keys, "left_semi")
    hub_minima = store(
        hub_neighbors.groupBy(*keys).agg(F.expr("min(neighbor) AS floor"))
    )
    for endpoint in ("src", "dst"):
        pairs_df = pairs_df.join(
            F.broadcast(hub_minima.frame.withColumnRenamed("node", endpoint)),
            [*by, endpoint],
            "left",
        )
        pairs_df = pairs_df.withColumn(
            f"{endpoint}_floor", F.expr(f"coalesce(floor, {MAX_NODE_ID}L)")
        ).drop("floor")
    return pairs_df, hubs.frame.select("node").toArrow()["node"].to_numpy()


def _with_bucket_counts(df: DataFrame, pairs: Stored, by: list[str]) -> DataFrame:
    """Add a ``lanes`` column with the bucket count of each row's graph."""
    rows_per_task = TASK_ROWS.of(df.sparkSession)
    if not by:
        return df.selectExpr("*", f"{1 + 2 * pairs.rows // rows_per_task}L AS lanes")
    graph_sizes = store(pairs.frame.groupBy(*by).count())
    bucket_counts = graph_sizes.frame.selectExpr(
        *by, f"1 + 2 * count div {rows_per_task} AS lanes"
    )
    return lookup_join(
        df, bucket_counts, by, table_rows=graph_sizes.rows, key_counts=graph_sizes.frame
    )


def _split_by_graph(batch: pa.RecordBatch, by: list[str]) -> Batches:
    return (
        iter_groups(batch.sort_by([(name, "ascending") for name in by]), *by)
        if by
        else [batch]
    )


def _build_block_rows(
    graph_keys: pa.RecordBatch,
    columns: Pairs,
    keys: Sequence[np.ndarray],
    metric_records: list,
) -> pa.RecordBatch:
    """Hash-partition ``columns`` by ``keys`` into one block row per bucket. Metrics go to an arbitrary bucket."""
    num_buckets = graph_keys["lanes"][0].as_py()
    block_rows = [
        (bucket, block, None)
        for bucket, block in hash_partition(columns, keys, num_buckets)
    ]
    buckets, blocks, metric_values = zip(
        *block_rows,
        *((len(columns[0]) % num_buckets, None, record) for record in metric_records),
    )
    return _prepend_key_columns(
        graph_keys,
        lane=list(buckets),
        parcel=pa.array(blocks, pa.binary()),
        reading=pa.array(metric_values, _READING_TYPE),
    )


def _iter_buckets(
    batches: Batches, by: list[str], width: int
) -> Iterator[tuple[pa.RecordBatch, pa.RecordBatch, np.ndarray]]:
    """Yield each bucket's rows, its metric rows, and the columns decoded from its blocks."""
    keys = [*by, "lane"]
    chunks = (chunk for batch in batches for chunk in iter_groups(batch, *keys))
    for _, bucket_chunks in groupby(
        chunks, lambda chunk: [chunk[key][0] for key in keys]
    ):
        bucket_rows = pa.concat_batches(list(bucket_chunks))
        rows_with_metrics = bucket_rows.filter(bucket_rows["reading"].is_valid())
        null_blocks = pa.nulls(len(rows_with_metrics), pa.binary())
        metric_rows = _prepend_key_columns(
            bucket_rows.select([*by, "lanes", "lane"]),
            parcel=null_blocks,
            reading=rows_with_metrics["reading"],
        )
        yield bucket_rows, metric_rows, decode_blocks(
            bucket_rows["parcel"].drop_null().to_pylist(), width
        )


def _prepend_key_columns(
    key_batch: pa.RecordBatch, **columns: Sequence
) -> pa.RecordBatch:
    """Build a batch from ``columns``, prefixing every row with the first row of ``key_batch``."""
    num_rows = len(columns["reading"])
    return pa.record_batch(
        {
            name: pa.repeat(key_batch[name][0], num_rows)
            for name in key_batch.schema.names
        }
        | columns
    )
