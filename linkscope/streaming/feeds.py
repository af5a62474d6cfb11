"""Stream Parquet files from a directory and process each micro-batch with a callback."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from linkscope.session import temporary_settings
from linkscope.sources.tables import SCHEMAS
from linkscope.storage.keyed_table import KeyedTable
from linkscope.storage.scratch import scratch_scope

_POLL_SECONDS = 1

# State is unbounded without a watermark, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Spark rejects chained aggregations because a watermark could drop rows between them. These jobs set no watermark.
_CORRECTNESS_CHECK_KEY = "spark.sql.streaming.statefulOperator.checkCorrectness.enabled"


@dataclass(frozen=True)
class Feed:
    """A streaming source that reads Parquet files as they arrive under ``path``.

    With a trigger ``interval`` such as ``"1 minute"``, a job runs until it is stopped. Without one,
    the job processes the available files and returns; the next run resumes from the checkpoint.

    ``state_partitions`` is the number of state stores and defaults to the cluster's core count.
    Every store writes files in every micro-batch, so it should not inherit a shuffle partition count
    tuned for large batch jobs. Spark keeps the initial value for the lifetime of the checkpoint.
    """

    path: str
    files_per_batch: int | None = None
    interval: str | None = None
    state_partitions: int | None = None

    def read(self, spark: SparkSession, table_name: str) -> DataFrame:
        """Read the feed as a streaming DataFrame with the declared schema of ``table_name``."""
        reader = spark.readStream.schema(SCHEMAS[table_name]).option(
            "recursiveFileLookup", True
        )
        # The default maxFileAge would skip files more than a week older than the latest file.
        reader = reader.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.path)

    def run(
        self, spark: SparkSession, checkpoint_path: str, **writers: DataStreamWriter
    ) -> None:
        """Run the named ``writers`` concurrently, each with its own checkpoint.

        If one query fails, the others are stopped and its exception is propagated.
        """
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        active_queries = []
        try:
            # A streaming query snapshots the session configuration when it starts.
            with temporary_settings(spark, self._state_settings(spark)):
                for name, writer in writers.items():
                    checkpointed_writer = writer.option(
                        "checkpointLocation", f"{checkpoint_path}/{name}"
                    )
                    active_queries.append(
                        checkpointed_writer.trigger(**trigger).start()
                    )
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_SECONDS)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def _state_settings(self, spark: SparkSession) -> dict[str, object]:
        defaults = {
            key: value
            for key, value in _STATE_DEFAULTS.items()
            if spark.conf.get(key, None) is None
        }
        num_partitions = self.state_partitions or spark.sparkContext.defaultParallelism
        return defaults | {
            "spark.sql.shuffle.partitions": num_partitions,
            _CORRECTNESS_CHECK_KEY: False,
        }


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate rows across all micro-batches.

    Spark's built-in deduplication shuffles all duplicates of a row to one task, whereas an aggregation
    combines them map-side. A row is new if its earliest and latest batch timestamps are equal.
    """
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy(*stream_df.columns)
        .agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def foreach_batch(
    stream_df: DataFrame, handler: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``handler`` with each micro-batch's new or updated rows and its batch ID.

    The last batch may be replayed after a restart, so ``handler`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with scratch_scope(batch_df.sparkSession):
            handler(batch_df, batch_id)

    return stream_df.writeStream.outputMode("update").foreachBatch(process_batch)


def upsert_stream(stream_df: DataFrame, table: KeyedTable) -> DataStreamWriter:
    """Return a writer that upserts the updated rows of a streaming aggregation into ``table``."""
    return foreach_batch(stream_df, lambda updates_df, _: table.upsert(updates_df))
