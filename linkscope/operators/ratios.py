"""Compare aggregated measurements across settings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linkscope.functions.regression import fitted_value, fit_line
from linkscope.operators.joins import null_safe_join
from linkscope.operators.parallel import task_count

_TILE_SIDE = 512


def with_ratio(
    df: DataFrame,
    by: Sequence[str],
    variant_col: str,
    baseline: str,
    value: str = "seconds",
    name: str = "ratio",
) -> DataFrame:
    """Add the ratio of ``value`` to the group's ``baseline`` value, or null if that is missing or zero.

    Each group has one row for each of a few named variants, which keeps window partitions small.
    """
    baseline_value = F.max(F.when(F.col(variant_col) == baseline, F.col(value))).over(
        Window.partitionBy(*by)
    )
    return df.withColumn(name, F.try_divide(value, baseline_value))


def compute_pairwise_ratios(
    totals: DataFrame, by: Sequence[str], setting_col: str
) -> DataFrame:
    """Compute the ``ratio`` of ``seconds`` for each ordered pair of distinct settings in a group.

    ``totals`` has one row per group and setting, so the output scales with the number of settings
    rather than the log size. The self-join is partitioned into square tiles of bounded size, because
    the planner would otherwise assign all of a group's pairs to one task based on the small input.
    """
    other_col = f"other_{setting_col}"
    num_partitions = task_count(totals.sparkSession)
    tile_counts = totals.groupBy(*by).agg(
        F.expr(f"ceil(count(*) / {_TILE_SIDE}) AS tiles")
    )
    replicated = null_safe_join(totals, tile_counts, by).selectExpr(
        "*",
        f"pmod(xxhash64({setting_col}), tiles) AS own",
        "explode(sequence(0, tiles - 1)) AS across",
    )

    def partition_by_tile(tile_row: str, tile_column: str, *exprs: str) -> DataFrame:
        tile_key = f"struct({', '.join(by)}, {tile_row} AS row, {tile_column} AS column) AS tile"
        return replicated.selectExpr(tile_key, *exprs).repartition(
            num_partitions, "tile"
        )

    return (
        partition_by_tile("own", "across", *by, setting_col, "seconds")
        .join(
            partition_by_tile(
                "across",
                "own",
                f"{setting_col} AS {other_col}",
                "seconds AS other_seconds",
            ),
            "tile",
        )
        .filter(f"{setting_col} != {other_col}")
        .selectExpr(
            *by,
            setting_col,
            other_col,
            "seconds",
            "other_seconds",
            "try_divide(seconds, other_seconds) AS ratio",
        )
    )


def with_linear_fit(df: DataFrame, by: Sequence[str], y: str, x: str) -> DataFrame:
    """Fit a linear regression per group and add its ``slope``, ``intercept``, ``r2`` and ``fitted`` value."""
    fits = df.groupBy(*by).agg(*fit_line(y, x))
    return null_safe_join(df, fits, by).withColumn("fitted", fitted_value(x))
