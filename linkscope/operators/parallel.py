"""Increase parallelism for workloads whose size the planner underestimates."""

from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

# Additional write tasks beyond this would only produce more files.
_WRITERS_PER_CORE = 4

_QUEUED_PER_THREAD = 4


def task_count(spark: SparkSession) -> int:
    """Return the target number of tasks. Spark never coalesces an explicit partition count."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


def repartition_to_cores(scan: DataFrame) -> DataFrame:
    """Repartition a plain file ``scan`` evenly if it has fewer than half as many partitions as cores."""
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return scan.repartition(cores) if 2 * scan.rdd.getNumPartitions() < cores else scan


def repartition_for_write(
    df: DataFrame, partition_col: str, *range_cols: str
) -> DataFrame:
    """Repartition ``df`` for a write partitioned by ``partition_col``.

    A small output partition gets a single file, while a large one is split across tasks by ``range_cols``.
    """
    spark = df.sparkSession
    num_tasks = min(
        task_count(spark), _WRITERS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    return df.repartitionByRange(num_tasks, partition_col, *range_cols)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> list[Result]:
    """Apply ``func`` to each item in a thread pool so that their Spark jobs run concurrently."""
    return list(imap_concurrently(spark, func, items, threads))


def imap_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = 8,
) -> Iterator[Result]:
    """Like :func:`map_concurrently`, but yield lazily, keeping a bounded number of items and results in memory."""
    with ThreadPoolExecutor(threads) as pool:
        pending: deque[Future] = deque()
        try:
            for item in items:
                # Wrapping once per item gives every call its own copy of the job properties.
                pending.append(
                    pool.submit(inheritable_thread_target(spark)(func), item)
                )
                if len(pending) > _QUEUED_PER_THREAD * threads:
                    yield pending.popleft().result()
            yield from (future.result() for future in pending)
        finally:
            pool.shutdown(cancel_futures=True)
