"""Skew-tolerant joins between a large DataFrame and a per-key lookup table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.limits import BROADCAST_BYTES, BROADCAST_ROWS, TASK_ROWS
from linkscope.storage.scratch import Stored, store

# Caps the broadcast list of salted keys. Any key beyond the cap accounts for less than
# 1 / _MAX_SALTED_KEYS of the rows and is joined without salting.
_MAX_SALTED_KEYS = 100_000

# Expected number of rows in the hot-key detection sample for a key exactly at the per-task row limit.
_SAMPLES_PER_TASK = 500


def null_safe_join(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a table of unknown size, treating null join keys as equal.

    Null-safe keys also make Spark shuffle both sides right before the join, even when ``table``
    is an aggregate on the same keys. Adaptive query execution needs that plan shape to split a
    skewed partition across tasks.
    """
    aliases = {key: f"_{key}" for key in on}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return rows.join(table.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def size_aware_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    row_bytes: str = "0",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join like :func:`null_safe_join`, for low-cardinality keys whose skew the planner cannot handle reliably.

    ``table`` is materialized and measured, then passed to :func:`lookup_join`. ``row_bytes`` is a SQL
    expression for the size of the strings and arrays in one of its rows.
    """
    join_key = F.struct(*on).alias("_key")
    key_bytes = "octet_length(string(_key))"
    stored = store(
        table.select(join_key, "*").drop(*on),
        bytes=f"coalesce(sum({key_bytes} + coalesce({row_bytes}, 0L)), 0)",
    )
    return lookup_join(
        rows.select(join_key, "*"),
        stored.frame,
        ["_key"],
        how,
        table_rows=stored.rows,
        table_bytes=stored.totals["bytes"],
        key_counts=None if key_counts is None else key_counts.select(join_key, "count"),
    ).drop("_key")


def is_broadcastable(spark: SparkSession, rows: int, variable_bytes: int = 0) -> bool:
    """Return whether a table's row count and its string and array bytes are within the broadcast limits."""
    return rows <= BROADCAST_ROWS.of(spark) and variable_bytes <= BROADCAST_BYTES.of(
        spark
    )


def sized(table: DataFrame, rows: int, variable_bytes: int = 0) -> DataFrame:
    """Add a join strategy hint to ``table`` based on its measured size.

    A small table is broadcast. A large one uses a shuffle hash join, or a sort-merge join if even its
    partitions are too large to hash. Without a hint, the planner would rely on the compressed size.
    """
    spark = table.sparkSession
    if is_broadcastable(spark, rows, variable_bytes):
        return table.hint("broadcast")
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    can_hash_join = is_broadcastable(
        spark, rows // num_partitions, variable_bytes // num_partitions
    )
    return table.hint("shuffle_hash" if can_hash_join else "merge")


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    *,
    table_rows: int,
    table_bytes: int = 0,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a table with at most ``table_rows`` rows and ``table_bytes`` of string and array data.

    A small table is broadcast, and a large one uses :func:`salted_join`. ``how`` must be an inner
    join or any type of left join.
    """
    table = sized(table, table_rows, table_bytes)
    if is_broadcastable(rows.sparkSession, table_rows, table_bytes):
        return rows.join(table, list(on), how)
    return salted_join(rows, table, on, how, key_counts)


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to a per-key table, salting hot keys to spread their rows across tasks.

    ``key_counts`` holds the ``on`` columns and each key's approximate ``count`` in ``rows``; if omitted,
    counts are estimated from a sample. ``how`` must be an inner join or any type of left join.
    """
    on = list(on)
    hot_keys = find_hot_keys(rows, on, key_counts)
    if not hot_keys.rows:
        return rows.join(table, on, how)

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts = df.join(F.broadcast(hot_keys.frame), on, "left")
        return with_salt_counts.withColumn("salt", F.expr(salt_sql)).drop("salts")

    # The salt is stable across task retries, but differs for duplicate rows in different partitions.
    hashable_cols = [name for name, dtype in rows.dtypes if "map<" not in dtype]
    row_hash = f"hash({', '.join(hashable_cols)}, spark_partition_id())"
    has_null_key = " OR ".join(f"{key} IS NULL" for key in on)
    salted_rows = add_salt(
        rows, f"if({has_null_key}, {row_hash}, coalesce(pmod({row_hash}, salts), 0))"
    )
    replicated_table = add_salt(table, "explode(sequence(0, coalesce(salts, 1) - 1))")
    return salted_rows.join(replicated_table, [*on, "salt"], how).drop("salt")


def find_hot_keys(
    rows: DataFrame, on: Sequence[str], key_counts: DataFrame | None
) -> Stored:
    """Return the keys that exceed the per-task row limit, with the number of ``salts`` each needs."""
    max_task_rows = TASK_ROWS.of(rows.sparkSession)
    if key_counts is None:
        fraction = min(1.0, _SAMPLES_PER_TASK / max_task_rows)
        key_counts = (
            rows.select(*on)
            .sample(fraction)
            .groupBy(*on)
            .agg((F.count("*") / fraction).alias("count"))
        )
    return store(
        key_counts.filter(f"count > {max_task_rows}")
        .orderBy(F.desc("count"))
        .limit(_MAX_SALTED_KEYS)
        .selectExpr(*on, f"int(ceil(count / {max_task_rows})) AS salts")
    )
