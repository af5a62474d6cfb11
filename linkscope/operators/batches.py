"""Process a task's Arrow batches by row or by groups of consecutive equal keys. Keys must be non-null."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from linkscope.operators.parallel import task_count


def find_group_boundaries(*keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows with equal ``keys``, followed by the final end offset."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    return np.flatnonzero(is_boundary)


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    """Convert the named columns to NumPy arrays."""
    return [batch[name].to_numpy(zero_copy_only=False) for name in names]


def iter_groups(batch: pa.RecordBatch, *keys: str) -> Iterator[pa.RecordBatch]:
    """Iterate over slices of ``batch``, one per run of rows with equal values in the ``keys`` columns."""
    return (
        batch[start:end]
        for start, end in pairwise(
            find_group_boundaries(*columns_to_numpy(batch, *keys))
        )
    )


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no group is split across batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = find_group_boundaries(*columns_to_numpy(batch, *keys))[-2]
        if last_group_start or (
            buffered and buffered[0].select(keys)[:1] != batch.select(keys)[:1]
        ):
            yield pa.concat_batches([*buffered, batch[:last_group_start]])
            buffered = []
        buffered.append(batch[last_group_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    work: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    order: Sequence[str] = (),
) -> DataFrame:
    """Apply ``work`` to batches of complete groups. Each group must be bounded in size.

    Unlike ``applyInArrow``, this avoids a Python round trip for every small group.
    """

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in align_batches_to_groups(batches, *keys):
            yield from work(batch)

    partitioned_df = rows.repartition(task_count(rows.sparkSession), *keys)
    return partitioned_df.sortWithinPartitions(*keys, *order).mapInArrow(
        process_partition, schema
    )


def make_arrow_udf(func: Callable, return_type: str) -> Callable[..., Column]:
    """Wrap the row-wise function ``func`` as an Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            list(map(func, *(column.to_pylist() for column in columns))), arrow_type
        )

    return F.arrow_udf(apply, return_type)
