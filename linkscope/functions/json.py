"""Strict parsing of JSON lines."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_strict_json_object(line: Column, field: str) -> Column:
    """Parse a line into a single-element array holding a struct with the VARIANT ``field``.

    The array is empty unless the line is exactly one JSON object.

    ``from_json`` alone accepts trailing text and returns the leading fields of a truncated line. Here the
    line is parsed as the first of two array elements, so it must end cleanly for the second, a sentinel,
    to be reached. The sentinel holds the line's hash, which the line itself cannot forge. Other fields are
    left for a second pass, because Spark keeps parsing after a syntax error inside a typed field.

    Exploding the result also prevents the optimizer from re-parsing the line for every filter.
    """
    line_hash = F.xxhash64(line)
    parsed = F.from_json(
        F.concat(
            F.lit("["), line, F.lit(',{"_seal":'), line_hash.cast("string"), F.lit("}]")
        ),
        f"ARRAY<STRUCT<`{field}`: VARIANT, _seal: BIGINT>>",
        _STRICT_JSON_OPTIONS,
    )
    validated = F.filter(
        F.array(parsed),
        lambda pair: F.get(pair, 0).isNotNull()
        & (F.get(pair, 1)["_seal"] == line_hash),
    )
    return F.transform(validated, lambda pair: pair[0])


def json_string_sql(value: str) -> str:
    """Build SQL that returns the text of the VARIANT ``value`` if it is a JSON string, otherwise null."""
    return f"if(schema_of_variant({value}) = 'STRING', string({value}), NULL)"


def json_integers_sql(values: str) -> str:
    """Build SQL that casts an array of VARIANTs to 64-bit integers, with null for elements of other types."""
    return f"transform({values}, item -> if(schema_of_variant(item) = 'BIGINT', bigint(item), NULL))"
