"""Helpers for generating rows and building DataFrames."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from linkscope.operators.parallel import task_count

_SPAN_LENGTHS = (2**32, 2**16)


def explode_range(rows: DataFrame, end_expr: str, output_col: str) -> DataFrame:
    """Repeat each row with ``output_col`` ranging from 1 to the SQL expression ``end_expr``, inclusive.

    Long ranges are split into spans and repartitioned before being exploded, so one input row can
    expand to more rows than a single task could produce.
    """
    num_partitions = task_count(rows.sparkSession)
    input_cols = rows.columns
    spans = rows.selectExpr("*", "1L AS span_start", f"bigint({end_expr}) AS span_end")
    spans = spans.where("span_end >= 1")
    for length in _SPAN_LENGTHS:
        spans = (
            spans.withColumn(
                "span_start",
                F.expr(f"explode(sequence(span_start, span_end, {length}L))"),
            )
            .withColumn(
                "span_end", F.expr(f"least(span_end, span_start + {length - 1})")
            )
            .repartition(num_partitions, *input_cols, "span_start")
        )
    return spans.selectExpr(
        *input_cols, f"explode(sequence(span_start, span_end)) AS {output_col}"
    )


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of recomputing them."""
    values = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(values)))


def create_local_df(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from Python rows, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
