"""Assign rows to named shards using Maglev consistent hashing.

Each shard's name determines a permutation of the slots in a prime-sized lookup table. Shards take
their next free slot in round-robin order (Eisenbud et al., 2016). Slot counts differ by at most one,
and adding or removing a shard reassigns few other slots. The table size is a parameter and does not
grow with the data, so the table is broadcast and assignment needs no shuffle.

Assignment depends only on the key, and ties for a slot are broken by shard name. Duplicate rows
go to the same shard, null is a valid key, and empty input yields empty output.
Texts are never truncated. Existing ``slot`` and ``shard`` columns are replaced, which allows
resharding; all other columns are preserved.
"""

import hashlib
import math
from collections.abc import Iterator, Sequence
from itertools import count, cycle, islice

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**20


def make_shard_names(num_shards: int) -> list[str]:
    """Generate ``num_shards`` shard names. Existing names stay the same as the count grows."""
    return [f"shard-{shard_index:05d}" for shard_index in range(num_shards)]


def document_key() -> Column:
    """Return the shard key: ``doc_id``, so duplicate texts spread evenly, or ``text`` if the id is null."""
    return F.coalesce(F.col("doc_id").cast("string"), "text")


def build_lookup_table(
    spark: SparkSession, shards: Sequence[str], size: int = TABLE_SIZE
) -> DataFrame:
    """Build the table mapping each ``slot`` to a ``shard``. The order of ``shards`` does not matter."""
    shard_names = sorted(set(shards))
    if not (
        2 <= size <= MAX_TABLE_SIZE
        and all(size % factor for factor in range(2, math.isqrt(size) + 1))
    ):
        raise ValueError(
            f"the table size must be a prime of at most {MAX_TABLE_SIZE}, not {size}"
        )
    if not 1 <= len(shard_names) <= size:
        raise ValueError(
            f"a table of {size} slots cannot serve {len(shard_names)} shards"
        )

    slot_owners: list[int | None] = [None] * size
    for shard_index, permutation in islice(
        cycle(enumerate(_slot_permutation(name, size) for name in shard_names)), size
    ):
        slot_owners[next(slot for slot in permutation if slot_owners[slot] is None)] = (
            shard_index
        )
    owners_col = F.split(F.lit(",".join(map(str, slot_owners))), ",").cast("array<int>")
    slots_df = spark.range(1, numPartitions=1).select(
        F.posexplode(owners_col).alias("slot", "owner")
    )
    return slots_df.select(
        F.col("slot").cast("long"), F.get(F.lit(shard_names), "owner").alias("shard")
    )


def assign_shards(
    df: DataFrame,
    shards: Sequence[str],
    key: Column | None = None,
    size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns. ``key`` defaults to :func:`document_key`.

    To keep shard imbalance below 1%, set ``size`` to at least 100 times the number of shards.
    """
    slot = F.pmod(F.xxhash64(document_key() if key is None else key), F.lit(size))
    hashed_df = df.withColumn("slot", slot).drop("shard")
    lookup_df = F.broadcast(build_lookup_table(df.sparkSession, shards, size))
    return hashed_df.join(lookup_df, hashed_df["slot"] == lookup_df["slot"]).drop(
        lookup_df["slot"]
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of :func:`assign_shards` as Parquet, partitioned by shard.

    The rebalance hint produces one file per small shard and splits large shards across tasks.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)


def _slot_permutation(shard_name: str, size: int) -> Iterator[int]:
    """Iterate over slots in a shard's preference order. With a prime ``size``, any step visits every slot."""
    digest = hashlib.sha256(shard_name.encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    step = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return (slot % size for slot in count(offset, step))
