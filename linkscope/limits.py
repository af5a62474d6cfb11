"""Size thresholds at which operators switch execution plans. They never affect labels or counts."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Limit(NamedTuple):
    """A size threshold that can be overridden through the Spark config ``key``."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the value configured for this session, or the default if unset."""
        return int(spark.conf.get(self.key, str(self.default)))


# A narrow table with more rows than this is shuffled instead of broadcast.
BROADCAST_ROWS = Limit("spark.linkscope.broadcastRows", 1_000_000)

# A table whose string and array columns exceed this many bytes is shuffled instead of broadcast.
BROADCAST_BYTES = Limit("spark.linkscope.broadcastBytes", 32 * 2**20)

# A join key or node with more rows than this is treated as skewed and split across multiple tasks.
TASK_ROWS = Limit("spark.linkscope.taskRows", 500_000)

# An adjacency list longer than this is sorted in pages.
LIST_LENGTH = Limit("spark.linkscope.listLength", 10_000)

# A version of an upserted table with more rows than this is also stored in buckets of about this size.
BUCKET_ROWS = Limit("spark.linkscope.bucketRows", 100_000)
