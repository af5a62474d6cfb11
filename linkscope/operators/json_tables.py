"""Build typed tables from JSON objects that have no declared schema.

Tasks infer each object's schema, and Spark merges the schemas per kind. A field is typed as an object,
list, boolean, bigint or double if all its non-null values have that type, and as a string otherwise.
All-null fields are dropped. Column names follow :mod:`linkscope.functions.names` at every nesting level.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    FractionalType,
    LongType,
    MapType,
    NullType,
    StringType,
    StructField,
    StructType,
)

from linkscope.functions.names import KEY, TooManyColumns, normalize_column_names
from linkscope.operators.rows import create_local_df, with_columns_once

# The parsing session must be case-sensitive and keep the last value of a duplicate key.
CASE_SENSITIVE_CONF = {
    "spark.sql.caseSensitive": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

MAX_KINDS = 200
MAX_FIELDS = 5000

_QUOTED_NAME = "`[^`]*+`"
_TYPE_NAMES = {StructType: "object", MapType: "object", ArrayType: "list"}


def infer_schemas(
    df: DataFrame, max_kinds: int = MAX_KINDS, max_fields: int = MAX_FIELDS
) -> dict[str, StructType]:
    """Infer a merged schema for the ``json`` strings of each ``kind``, preserving original field names.

    Raises ``TooManyColumns`` if there are more than ``max_kinds`` kinds, or if a kind has more than
    ``max_fields`` fields, including nested ones.
    """
    field_count = F.regexp_count(F.regexp_replace("type", _QUOTED_NAME, ""), F.lit(":"))
    schema_rows = (
        df.groupBy("kind")
        .agg(F.schema_of_variant_agg(F.parse_json("json")).alias("type"))
        .select("kind", F.when(field_count <= max_fields, F.col("type")))
        .take(max_kinds + 1)
    )
    if len(schema_rows) > max_kinds:
        raise TooManyColumns(f"there are more than {max_kinds} kinds")
    if oversized_kinds := sorted(
        kind for kind, schema in schema_rows if schema is None
    ):
        raise TooManyColumns(
            f"there are more than {max_fields} fields in {oversized_kinds}"
        )
    ddl_by_kind = {
        kind: re.sub(
            f"({_QUOTED_NAME})|OBJECT<", lambda match: match[1] or "STRUCT<", schema
        )
        for kind, schema in schema_rows
    }
    return {
        kind: _to_storable_type(DataType.fromDDL(ddl))
        for kind, ddl in ddl_by_kind.items()
    }


def parse_json_table(
    df: DataFrame, schema: StructType, keep_cols: Sequence[str] = ()
) -> DataFrame:
    """Parse ``json`` into columns using a ``schema`` from :func:`infer_schemas`, retaining ``keep_cols``."""
    parsed = (
        F.parse_json("json").cast(schema).cast(_sanitize_field_names(schema, keep_cols))
    )
    return with_columns_once(df, typed=parsed).select(*keep_cols, "typed.*")


def describe_fields(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile the table of each ``kind``: the type, non-null count and range of every populated ``path``.

    A path is a JSON Pointer, with ``~*`` as an array index wildcard. Only integers have a range.
    """
    paths = []
    stats_dfs = [
        create_local_df(
            spark, [], "place INT, filled INT, smallest BIGINT, largest BIGINT"
        )
    ]
    for kind, table in tables.items():
        stat_exprs = []
        for path, type_name, values_sql in _iter_field_paths(table.schema):
            integers_sql = (
                values_sql if type_name == "bigint" else "array(bigint(NULL))"
            )
            non_null_count = f"size(array_compact({values_sql}))"
            stat_exprs.append(
                f"struct({len(paths)}, {non_null_count}, array_min({integers_sql}), array_max({integers_sql}))"
            )
            paths.append((len(paths), kind, path, type_name))
        stats_dfs.append(table.selectExpr(f"inline(array({', '.join(stat_exprs)}))"))
    totals = (
        reduce(DataFrame.union, stats_dfs)
        .groupBy("place")
        .agg(
            F.expr("sum(filled) AS filled"),
            F.expr("min(smallest) AS smallest"),
            F.expr("max(largest) AS largest"),
        )
    )
    paths_df = create_local_df(
        spark, paths, "place INT, kind STRING, path STRING, value_type STRING"
    )
    return (
        F.broadcast(paths_df).join(totals.filter("filled > 0"), "place").drop("place")
    )


def _to_storable_type(data_type: DataType) -> DataType:
    if isinstance(data_type, StructType):
        fields = [
            StructField(field.name, _to_storable_type(field.dataType))
            for field in data_type
            if field.dataType != NullType()
        ]
        # Parquet does not support empty structs.
        return StructType(fields) if fields else MapType(StringType(), StringType())
    if isinstance(data_type, ArrayType):
        return ArrayType(_to_storable_type(data_type.elementType))
    if isinstance(data_type, FractionalType):
        return DoubleType()
    return data_type if isinstance(data_type, LongType | BooleanType) else StringType()


def _sanitize_field_names(
    data_type: DataType, reserved_names: Sequence[str] = ()
) -> DataType:
    if isinstance(data_type, ArrayType):
        return ArrayType(_sanitize_field_names(data_type.elementType))
    if not isinstance(data_type, StructType):
        return data_type
    name_map = normalize_column_names(data_type.names, reserved_names)
    return StructType(
        [
            StructField(
                name_map[field.name],
                _sanitize_field_names(field.dataType),
                metadata={KEY: field.name},
            )
            for field in data_type
        ]
    )


def _iter_field_paths(
    data_type: DataType, path: str = "", values_sql: str = ""
) -> Iterator[tuple[str, str, str]]:
    """Yield each path, its type name, and a SQL expression for the array of a row's values at that path."""
    if path:
        yield path, _TYPE_NAMES.get(
            type(data_type)
        ) or data_type.simpleString(), values_sql
    if isinstance(data_type, ArrayType):
        yield from _iter_field_paths(
            data_type.elementType, f"{path}/~*", f"flatten(array_compact({values_sql}))"
        )
    elif isinstance(data_type, StructType):
        for field in (field for field in data_type if KEY in field.metadata):
            segment = field.metadata[KEY].replace("~", "~0").replace("/", "~1")
            field_sql = (
                f"{values_sql}.`{field.name}`" if path else f"array(`{field.name}`)"
            )
            yield from _iter_field_paths(field.dataType, f"{path}/{segment}", field_sql)
