"""A hash-bucketed copy of a table that supports key lookups without a full scan.

The bucket count grows with the table, so bucket size stays roughly constant. A hot key that exceeds the
target bucket size gets a dedicated bucket, so lookups of other keys do not have to read its rows.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.operators.joins import lookup_join, sized
from linkscope.operators.rows import create_local_df
from linkscope.storage.files import read_text, write_text
from linkscope.storage.scratch import Stored, store


def write_index(
    table: Stored,
    columns: Sequence[str],
    bucket_rows: int,
    path: str,
    is_unique: bool = False,
) -> None:
    """Write ``table`` partitioned by hash bucket of ``columns``. Hot keys are salted across multiple write tasks.

    Set ``is_unique`` when ``columns`` form a unique key, which has one row per value, to skip hot key detection.
    """
    num_buckets = table.rows // bucket_rows + 1
    hashed_df = table.frame.withColumn("hash", F.xxhash64(*columns))
    hot_keys = store(
        (hashed_df.limit(0) if is_unique else hashed_df)
        .groupBy("hash")
        .count()
        .filter(f"count > {bucket_rows}")
    )
    salt_counts_df = hot_keys.frame.selectExpr(
        "hash", f"count div {bucket_rows} AS pieces"
    )
    joined_df = lookup_join(
        hashed_df,
        salt_counts_df,
        ["hash"],
        "left",
        table_rows=hot_keys.rows,
        key_counts=hot_keys.frame,
    )
    shared_bucket, dedicated_bucket = _candidate_buckets(F.col("hash"), num_buckets)
    stored_index = store(
        joined_df.withColumn(
            "bucket",
            F.when(F.col("pieces").isNull(), shared_bucket).otherwise(dedicated_bucket),
        )
        .repartition("bucket", F.pmod(F.hash(*table.frame.columns), "pieces"))
        .drop("hash", "pieces"),
        path,
        partition_by=["bucket"],
        filled="collect_set(bucket)",
    )
    hot_keys.discard()
    write_text(
        hashed_df.sparkSession,
        f"{path}/_buckets.json",
        json.dumps({"count": num_buckets, **stored_index.totals}),
    )


def find_bucket_folders(keys_df: DataFrame, path: str) -> list[str] | None:
    """Return the bucket directories to scan for ``keys_df``, or None if more than half of them are needed."""
    spark = keys_df.sparkSession
    metadata = json.loads(read_text(spark, f"{path}/_buckets.json"))
    nonempty_buckets_df = create_local_df(
        spark, [(bucket,) for bucket in metadata["filled"]], "bucket BIGINT"
    )
    candidates = F.array(
        *_candidate_buckets(F.xxhash64(*keys_df.columns), metadata["count"])
    )
    matched_df = keys_df.select(F.explode(candidates).alias("bucket")).join(
        sized(nonempty_buckets_df, len(metadata["filled"])), "bucket"
    )
    folders = [
        f"{path}/bucket={bucket}" for (bucket,) in matched_df.distinct().collect()
    ]
    return folders if 2 * len(folders) <= len(metadata["filled"]) else None


def _candidate_buckets(key_hash: Column, num_buckets: int) -> tuple[Column, Column]:
    """Return a key's shared bucket ID and the negative, dedicated bucket ID used if it is a hot key."""
    return F.pmod(key_hash, num_buckets), -1 - F.shiftrightunsigned(key_hash, 1)
