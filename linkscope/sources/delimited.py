"""Read and write delimited text tables with a lossless round trip.

Line breaks, quotes, separators, leading and trailing whitespace, arrays and microsecond precision are
all preserved. Null is written as an empty cell, and the empty string as a pair of quotes.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructField, StructType

_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    # The default is NUL, which would cause a NUL character before a quote to be dropped.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxx",
    "timeZone": "UTC",
}

# Multiline CSV files are not splittable, so large files limit read parallelism.
_ROWS_PER_FILE = 1_000_000


def _is_nested(field: StructField) -> bool:
    return isinstance(field.dataType, ArrayType | MapType | StructType)


def _quoted_column(field: StructField) -> Column:
    return F.col("`{}`".format(field.name.replace("`", "``")))


def write_delimited(
    df: DataFrame, path: str, separator: str = ",", partition_by: Sequence[str] = ()
) -> None:
    """Write ``df`` with a header in every file. Nested values are serialized as JSON."""
    columns = [
        (
            F.to_json(_quoted_column(field)).alias(field.name)
            if _is_nested(field)
            else _quoted_column(field)
        )
        for field in df.schema
    ]
    (
        df.select(*columns)
        .write.options(**_CSV_OPTIONS, maxRecordsPerFile=_ROWS_PER_FILE)
        .partitionBy(*partition_by)
        .csv(path, sep=separator)
    )


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: str | StructType,
    separator: str = ",",
    *,
    empty_as_null: bool = False,
) -> DataFrame:
    """Read a table written by :func:`write_delimited`, failing if a header or cell does not match the schema.

    With ``empty_as_null``, empty strings are read as null, matching spreadsheet behavior.
    """
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    csv_schema = StructType(
        [
            StructField(field.name, StringType()) if _is_nested(field) else field
            for field in target_schema
        ]
    )
    # Spark reads any cell equal to nullValue as null, so use a unique sentinel to preserve empty strings.
    raw_df = spark.read.options(**_CSV_OPTIONS).csv(
        path,
        csv_schema,
        sep=separator,
        nullValue="" if empty_as_null else uuid4().hex,
        multiLine=True,
        enforceSchema=False,
        mode="FAILFAST",
        recursiveFileLookup=True,
    )
    return raw_df.withColumns(
        {
            field.name: F.from_json(_quoted_column(field), field.dataType)
            for field in target_schema
            if _is_nested(field)
        }
    )
