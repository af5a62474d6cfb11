"""Parse and write run logs in CSV format."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.functions.text import parse_number, split_cells
from linkscope.functions.time import parse_instant
from linkscope.operators.joins import lookup_join
from linkscope.operators.ordering import SLICE_BITS, first_per_key, with_running_totals
from linkscope.operators.rows import with_columns_once
from linkscope.sources.delimited import write_delimited
from linkscope.storage.scratch import Stored

# The six steps of an iteration, in order. A run begins with a row for the command ``start``.
STEPS = ("it_map", "it_groupby", "it_reduce", "ded_map", "ded_groupby", "ded_reduce")

COLUMN_TYPES = {
    "filename": "string",
    "algo_type": "string",
    "edge_per_node": "int",
    "nb_cores": "int",
    "loop_counter": "int",
    "command": "string",
    "end_of_command": "timestamp",
    "accum": "bigint",
    "length": "bigint",
}

# A log record is a step if it has both a filename and a command.
IS_STEP = "filename IS NOT NULL AND command IS NOT NULL"

_COMMON_COLUMNS = ("loop_counter", "command", "end_of_command", "accum")

# Known header layouts. Each defines a schema together with COLUMN_TYPES; len_list is an alias for length.
LAYOUTS = {
    "variant": ("filename", "algo_type", *_COMMON_COLUMNS, "length"),
    "variant_len_list": ("filename", "algo_type", *_COMMON_COLUMNS, "len_list"),
    "variant_uncounted": ("filename", "algo_type", *_COMMON_COLUMNS),
    "density": ("filename", "edge_per_node", *_COMMON_COLUMNS),
    "cores": ("filename", "nb_cores", *_COMMON_COLUMNS, "length"),
}


def step_order() -> Column:
    """Return the position of ``command`` within an iteration (1 to 6), or 0 if it is not in ``STEPS``."""
    return F.expr(f"int(array_position(array{STEPS}, command))")


def write_run_log(
    log_df: DataFrame,
    path: str,
    layout: str = "variant",
    runs: Sequence[str] = ("filename",),
) -> None:
    """Write ``log_df`` in one of ``LAYOUTS``, sorted by the ``runs`` key columns, iteration and step."""
    sorted_df = log_df.orderBy(*runs, "loop_counter", step_order())
    select_exprs = [
        "length AS len_list" if name == "len_list" else name for name in LAYOUTS[layout]
    ]
    write_delimited(sorted_df.selectExpr(*select_exprs), path)


def parse_run_log_headers(lines_df: DataFrame) -> DataFrame:
    """Return each file's ``header`` line, ``layout`` (null if unrecognized) and column indexes."""
    layout_matches = [
        F.when(F.col("names") == F.lit(list(columns)), name)
        for name, columns in LAYOUTS.items()
    ]
    return (
        first_per_key(lines_df.filter("position.split = 0"), ["file_name"])
        .withColumn("names", split_cells(F.col("line"), ","))
        .withColumn("layout", F.coalesce(*layout_matches))
        .withColumn(
            "names", F.expr("transform(names, n -> if(n = 'len_list', 'length', n))")
        )
        .selectExpr(
            "file_name",
            "line AS header",
            "layout",
            "size(names) AS width",
            *(
                f"int(array_position(names, '{name}')) - 1 AS {name}_at"
                for name in COLUMN_TYPES
            ),
        )
    )


def parse_run_log_lines(lines_df: DataFrame, headers: Stored) -> DataFrame:
    """Parse each line into typed columns using its file's header, dropping header lines.

    A line is flagged ``good`` if it has the header's field count, an iteration and a timestamp. Malformed lines
    keep their raw text in ``bad_line``. ``headers.totals`` must include ``bytes``, the total size of the file names.
    """
    hashed_headers_df = headers.frame.withColumn(
        "header", F.expr("unhex(md5(header))")
    ).drop("layout")
    name_bytes = headers.totals["bytes"] or 0
    joined_df = lookup_join(
        lines_df,
        hashed_headers_df,
        ["file_name"],
        table_rows=headers.rows,
        table_bytes=name_bytes,
    )
    raw_fields_df = with_columns_once(
        joined_df, cells=split_cells(F.col("line"), ",")
    ).selectExpr(
        "file_name",
        "position",
        "line",
        "header",
        "size(cells) = width AS complete",
        *(f"nullif(get(cells, {name}_at), '') AS {name}_text" for name in COLUMN_TYPES),
    )
    return (
        with_columns_once(
            raw_fields_df, **{name: _parse_column(name) for name in COLUMN_TYPES}
        )
        .selectExpr(
            "*",
            "(complete AND loop_counter IS NOT NULL AND end_of_command IS NOT NULL) IS TRUE AS good",
        )
        .filter("good OR unhex(md5(line)) != header")
        .selectExpr(
            "file_name",
            "position",
            *COLUMN_TYPES,
            "good",
            "if(good, NULL, line) AS bad_line",
        )
    )


def split_into_runs(parsed_df: DataFrame) -> DataFrame:
    """Number the valid records in each ``log_file`` and set ``run_no`` to the running count of ``start`` rows."""
    sliced_df = parsed_df.filter("good").selectExpr(
        "*", "struct(position.part, position.split) AS slice"
    )
    numbered_df = with_running_totals(
        sliced_df,
        ["file_name"],
        ["position.row"],
        record_no="1",
        run_no="int(command <=> 'start')",
    )
    return numbered_df.selectExpr(
        "file_name AS log_file", "record_no", "run_no", *COLUMN_TYPES
    )


def as_run_steps(records_df: DataFrame, study: str | None = None) -> DataFrame:
    """Filter the output of :func:`split_into_runs` to steps and number them from 0 within each run.

    ``study`` defaults to the prefix of the log file name before its first digit.
    IDs are deterministic 64-bit hashes, so they are stable across imports.
    """
    study_name = (
        F.regexp_extract("log_file", r"\A[^0-9]*", 0) if study is None else F.lit(study)
    )
    sliced_df = records_df.filter(IS_STEP).withColumns(
        {"slice": F.shiftright("record_no", SLICE_BITS), "study": study_name}
    )
    return with_running_totals(
        sliced_df, ["log_file", "run_no"], ["record_no"], nth="1"
    ).selectExpr(
        "log_file",
        "run_no",
        "study",
        "xxhash64(log_file, run_no) AS run_id",
        "int(nth - 1) AS step_no",
        "xxhash64(study) AS study_id",
        *COLUMN_TYPES,
    )


def _parse_column(name: str) -> Column:
    text = F.col(f"{name}_text")
    type_name = COLUMN_TYPES[name]
    if name == "command":
        return F.translate(text, "-", "_")
    if type_name == "string":
        return text
    return (
        parse_instant(text)
        if type_name == "timestamp"
        else parse_number(text, type_name)
    )
