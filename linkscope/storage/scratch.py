"""Intermediate tables in the cluster's shared checkpoint directory.

Materializing a table there truncates its lineage and lets it survive executor loss. Each
process uses its own subdirectory, which is deleted when Spark shuts down.
"""

import tempfile
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, field
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from linkscope.storage.files import resolve

_OBSERVATION_TIMEOUT_SECONDS = 30
_SCRATCH_OPTIONS = {
    "parquet.writer.version": "v2",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}
_PROCESS_FOLDER = f"linkscope-{uuid4().hex}"
_created_folders: set[str] = set()
_scope_folder: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@dataclass(frozen=True)
class Stored:
    """A materialized table, with the row count and aggregate metrics collected during the write."""

    frame: DataFrame
    rows: int
    totals: dict[str, Any]
    _scratch_folder: str | None = field(default=None, repr=False)

    def subset(self, frame: DataFrame) -> "Stored":
        """Wrap a subset of this table's rows. Its counts are upper bounds, and it does not own the files."""
        return Stored(frame, self.rows, self.totals)

    def discard(self) -> None:
        """Delete a scratch table's files. No-op for a table written to a caller-supplied path."""
        if self._scratch_folder:
            _delete_scratch_folder(self.frame.sparkSession, self._scratch_folder)


def scratch_path(spark: SparkSession, label: str = "table") -> str:
    """Return a unique scratch path that is accessible to all executors."""
    return f"{_scope_folder.get() or _process_folder(spark)}/{label}-{uuid4().hex[:16]}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that this thread created inside the context."""
    folder = scratch_path(spark, "scope")
    token = _scope_folder.set(folder)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        _delete_scratch_folder(spark, folder)


def store(
    frame: DataFrame,
    path: str | None = None,
    partition_by: Sequence[str] = (),
    **totals: str,
) -> Stored:
    """Write ``frame`` as Parquet, to scratch space unless ``path`` is given, and read it back.

    ``totals`` are SQL aggregates to compute in the same pass. They are observed in the write
    tasks, whose results Spark counts once regardless of retries. If the listener event with
    the metrics is dropped, they are recomputed from the written table.
    """
    observation = Observation()
    metric_exprs = [
        F.expr(f"{sql} AS {name}")
        for name, sql in {"rows": "count(*)", **totals}.items()
    ]
    written_df, target_path = _write(
        frame.observe(observation, *metric_exprs), path, partition_by
    )
    metrics = (
        dict(observation.get)
        if _has_arrived(observation)
        else written_df.agg(*metric_exprs).first().asDict()
    )
    return Stored(
        written_df, metrics.pop("rows"), metrics, None if path else target_path
    )


def save(frame: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``frame`` like :func:`store`, but return only the DataFrame."""
    return _write(frame, path)[0]


def save_bucketed(
    frame: DataFrame, join_keys: Sequence[str], num_buckets: int
) -> DataFrame:
    """Materialize ``frame`` like :func:`save`, bucketed by ``join_keys`` so repeated joins do not shuffle it.

    Spark supports bucketing only for catalog tables. The catalog entry is dropped once the files are opened.
    """
    spark = frame.sparkSession
    table_name = f"linkscope_{uuid4().hex}"
    writer = (
        frame.repartition(num_buckets, *join_keys)
        .write.bucketBy(num_buckets, *join_keys)
        .sortBy(*join_keys)
    )
    writer.saveAsTable(
        table_name, "parquet", path=scratch_path(spark), **_scratch_options(frame)
    )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


def _has_arrived(observation: Observation) -> bool:
    deadline = time.monotonic() + _OBSERVATION_TIMEOUT_SECONDS
    future = observation._jo.future()
    while not future.isCompleted() and time.monotonic() < deadline:
        time.sleep(0.002)
    return future.isCompleted()


def _write(
    frame: DataFrame, path: str | None, partition_by: Sequence[str] = ()
) -> tuple[DataFrame, str]:
    spark, schema = frame.sparkSession, frame.schema
    writer = frame.write.partitionBy(*partition_by)
    if not path:
        writer = writer.options(**_scratch_options(frame))
    target_path = path or scratch_path(spark)
    writer.parquet(target_path)
    return spark.read.schema(schema).parquet(target_path), target_path


def _scratch_options(frame: DataFrame) -> dict[str, str]:
    # IDs have high cardinality, so delta encoding is twice as fast as attempting dictionary encoding.
    id_columns = [
        column.name for column in frame.schema if isinstance(column.dataType, LongType)
    ]
    return {
        f"parquet.enable.dictionary#{name}": "false" for name in id_columns
    } | _SCRATCH_OPTIONS


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="linkscope-"))
    return sc.getCheckpointDir()


def _process_folder(spark: SparkSession) -> str:
    folder = f"{_shared_folder(spark).rstrip('/')}/{_PROCESS_FOLDER}"
    if folder not in _created_folders:
        fs, hadoop_path = resolve(spark, folder)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)
        _created_folders.add(folder)
    return folder


def _delete_scratch_folder(spark: SparkSession, scratch_folder: str) -> None:
    """Recursively delete a directory returned by :func:`scratch_path` in this process."""
    fs, hadoop_path = resolve(spark, scratch_folder)
    fs.delete(hadoop_path, True)
