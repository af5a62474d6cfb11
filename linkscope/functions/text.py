"""Strict parsing of numbers, names and delimited cells. Malformed input yields null."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

SIGNED_INTEGER = "[+-]?[0-9]+"
COUNT = "[0-9]{1,18}"
DECIMAL = r"[0-9]+(\.[0-9]+)?"


def parse_number(
    text: Column, type_name: str = "bigint", pattern: str = SIGNED_INTEGER
) -> Column:
    """Parse ``text`` as a number, returning null unless it fully matches ``pattern`` and fits the type.

    A plain cast would also accept surrounding whitespace and other number formats.
    """
    return F.when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(type_name))


def base_name(path: Column | str) -> Column:
    """Return the text after the last slash, or the whole path if it has none."""
    return F.substring_index(path, "/", -1)


def parse_density_from_name(path: Column | str) -> Column:
    """The edges per node that a graph's name ends in: 7 for ``graph_8M_7.txt``."""
    return F.regexp_extract(path, r"_([0-9]{1,9})(?:\.[^_]*)?\z", 1).try_cast("int")


def percent_decode(text: Column) -> Column:
    """Decode the ``%XX`` escapes in a path, treating plus signs as literals."""
    decoded = F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))
    return F.coalesce(F.when(text.contains("%"), decoded), text)


def split_cells(line: Column, separator: str) -> Column:
    """Split a delimited line into cells, unquoted but not trimmed.

    Unlike ``from_csv``, this preserves the cell count and returns null for a line that is truncated
    inside a quoted cell.
    """
    sep = re.escape(separator)
    cell_pattern = f'"[^"]*+(?:""[^"]*+)*+"|(?!")[^{sep}]*+'
    terminated_line = F.concat(line, F.lit(separator))

    def unquote(text: Column) -> Column:
        inner = F.replace(
            text.substr(F.lit(2), F.length(text) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(text.startswith('"'), inner).otherwise(text)

    return F.when(~line.contains('"'), F.split(line, sep)).when(
        terminated_line.rlike(rf"\A(?:(?:{cell_pattern}){sep})*+\z"),
        F.transform(
            F.regexp_extract_all(terminated_line, F.lit(f"({cell_pattern}){sep}"), 1),
            unquote,
        ),
    )
