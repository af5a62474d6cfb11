"""Order-dependent calculations within groups of any size.

A window over a whole group processes that group in a single task. These operators split each group
into consecutive slices, run the window per slice, and carry one summary row from slice to slice.
Grouping and ordering columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.storage.scratch import save

# When rows are ordered by a counter, each slice covers 2^SLICE_BITS consecutive counter values.
SLICE_BITS = 12


def _over_clause(by: Sequence[str], order: Sequence[str], frame: str = "") -> str:
    partition_clause = f"PARTITION BY {', '.join(by)} " if by else ""
    return f"OVER ({partition_clause}ORDER BY {', '.join(order)} {frame})"


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: str = "position"
) -> DataFrame:
    """Return the row with the lowest ``order`` value for each key, dropping the ``order`` column.

    Tied rows must be exact duplicates. Columns are aggregated separately, so Spark can prune unused ones.
    """
    value_cols = [name for name in df.columns if name not in (*keys, order)]
    return df.groupBy(*keys).agg(
        *(F.expr(f"min_by({name}, {order}) AS {name}") for name in value_cols)
    )


def with_previous(
    df: DataFrame, by: Sequence[str], order: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Add ``previous_<column>`` from the preceding row in the group, or null for the first row.

    Rows that tie on ``order`` must be identical. They are deduplicated, and ``repeats`` sums to the number
    removed. ``order`` must start with an integer counter, which bounds the distinct rows per slice. Each
    slice can therefore be collected as a set, so one shuffle both deduplicates and co-locates adjacent rows.
    """
    keys = [*by, "slice"]
    fields = [*order, *(name for name in df.columns if name not in (*by, *order))]
    slices = (
        df.groupBy(*by, F.shiftright(order[0], SLICE_BITS).alias("slice"))
        .agg(
            F.sort_array(F.collect_set(F.struct(*fields))).alias("members"),
            F.expr("count(*) AS logged"),
        )
        .filter(" AND ".join(f"{key} IS NOT NULL" for key in keys))
    )
    boundary_rows = (
        slices.selectExpr(*keys, "element_at(members, -1) AS closing")
        .selectExpr(*keys, f"lag(closing) {_over_clause(by, ['slice'])} AS carried")
        .filter("carried IS NOT NULL")
    )
    previous_sql = "coalesce(get(members, nth - 1), carried) AS previous"
    paired_sql = (
        f"transform(members, (member, nth) -> struct(member, nth, {previous_sql}))"
    )
    return (
        slices.join(boundary_rows, keys, "left")
        .selectExpr(*by, "logged - size(members) AS surplus", f"{paired_sql} AS paired")
        .selectExpr(*by, "surplus", "inline_outer(paired)")
        .selectExpr(
            *(name if name in by else f"member.{name}" for name in df.columns),
            "if(nth = 0, surplus, 0) AS repeats",
            *(f"previous.{name} AS previous_{name}" for name in columns),
        )
    )


def with_range_slices(
    df: DataFrame, by: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Range-partition ``df`` and add the partition id as ``slice``, which is non-decreasing in ``order``.

    Range boundaries are sampled, so the result is materialized to keep them stable.
    """
    partitioned = df.repartitionByRange(*by, *order)
    return save(partitioned.withColumn("slice", F.spark_partition_id()))


def with_running_totals(
    sliced: DataFrame, by: Sequence[str], order: Sequence[str], **exprs: str
) -> DataFrame:
    """Add a per-group running total, including the current row, for each SQL expression in ``exprs``.

    ``sliced`` must have a ``slice`` column that is non-decreasing in ``order``.
    """
    keys = [*by, "slice"]
    preceding_window = _over_clause(
        by, ["slice"], "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    slice_offsets = (
        sliced.groupBy(*keys)
        .agg(*(F.expr(f"sum({sql}) AS {name}") for name, sql in exprs.items()))
        .selectExpr(
            *keys,
            *(f"sum({name}) {preceding_window} AS carried_{name}" for name in exprs),
        )
        .dropna(how="all", subset=[f"carried_{name}" for name in exprs])
    )
    running_window = _over_clause(keys, order, "ROWS UNBOUNDED PRECEDING")
    local_totals = sliced.selectExpr(
        "*", *(f"sum({sql}) {running_window} AS {name}" for name, sql in exprs.items())
    )
    return local_totals.join(slice_offsets, keys, "left").selectExpr(
        *(name for name in sliced.columns if name != "slice"),
        *(f"{name} + coalesce(carried_{name}, 0) AS {name}" for name in exprs),
    )


def with_preceding_max(
    sliced: DataFrame,
    by: Sequence[str],
    order: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the maximum ``value_col`` over the group's preceding rows, or null for the first row."""
    keys = [*by, "slice"]
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    prior_slices_max = (
        sliced.groupBy(*keys)
        .agg(F.max(value_col).alias(value_col))
        .selectExpr(
            *keys, f"max({value_col}) {_over_clause(by, ['slice'], frame)} AS carried"
        )
    )
    local_max = sliced.selectExpr(
        "*", f"max({value_col}) {_over_clause(keys, order, frame)} AS {output_col}"
    )
    return (
        local_max.join(prior_slices_max, keys)
        .withColumn(output_col, F.greatest(output_col, "carried"))
        .drop("slice", "carried")
    )


def with_row_numbers(
    df: DataFrame, by: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group as ``output_col``."""
    return with_running_totals(
        with_range_slices(df, by, order), by, order, **{output_col: "1"}
    )
