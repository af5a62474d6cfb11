"""Match points to the intervals that contain them using an equi-join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.operators.joins import null_safe_join, size_aware_join
from linkscope.storage.scratch import save


def with_lowest_covering(
    points: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    point_col: str,
    value_col: str,
) -> DataFrame:
    """Add the minimum ``value_col`` over the intervals in each point's group that contain the point.

    ``points`` must be distinct. Intervals are half-open integer ranges ``[start, stop)`` and may
    overlap. A range join would compare every point in a group with every interval. Instead, each
    interval is decomposed into blocks whose length is a power of two, at most two per length, and
    each point is joined to the single block of each length that contains it.
    """
    blocks = save(
        intervals.filter("start < stop")
        .selectExpr(
            "*",
            "explode(sequence(0, least(63, int(log2(stop + 1BD - start)) + 1))) AS level",
        )
        .selectExpr(
            "*", "-shiftright(-start, level) AS low", "shiftright(stop, level) AS high"
        )
        .filter("low < high")
        .selectExpr(
            "*", "stack(2, low, low & 1, high - 1, high & 1) AS (block, unpaired)"
        )
        .filter("unpaired = 1")
        .groupBy(*by, "level", "block")
        .agg(F.min(value_col).alias(value_col))
    )
    levels = blocks.groupBy(*by).agg(F.expr("collect_set(level) AS levels"))
    probes = (
        size_aware_join(points, levels, by, "left", row_bytes="4 * size(levels)")
        .selectExpr(*points.columns, "explode_outer(levels) AS level")
        .selectExpr("*", f"shiftright({point_col}, level) AS block")
    )
    joined = null_safe_join(probes, blocks, [*by, "level", "block"], "left")
    return joined.groupBy(*points.columns).agg(F.min(value_col).alias(value_col))
