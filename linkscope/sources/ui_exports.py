"""Read job and stage tables copied from the Spark UI and exported from a spreadsheet.

The files are semicolon-delimited. They often have a byte-order mark, padded header names and
progress values that were auto-converted to dates, so only IDs and durations are parsed as numbers.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.text import COUNT, DECIMAL, parse_number, split_cells
from linkscope.operators.ordering import first_per_key
from linkscope.operators.rows import with_columns_once
from linkscope.sources.lines import Paths, quarantine, read_lines
from linkscope.storage.scratch import save

_HEADER_PADDING = " \N{BYTE ORDER MARK}"


class Sheet(NamedTuple):
    """The layout of an exported sheet: its first header name, leading ID columns and remaining columns."""

    first_title: str
    ids: tuple[str, ...]
    columns: tuple[str, ...]


JOBS_SHEET = Sheet(
    "Job ID",
    ("job_id",),
    (
        "description",
        "submitted",
        "seconds",
        "stage_progress",
        "task_progress",
        "version",
    ),
)

STAGES_SHEET = Sheet(
    "Stage ID",
    ("stage_id", "job_id"),
    (
        "pool_name",
        "description",
        "submitted",
        "seconds",
        "task_progress",
        "input_size",
        "output_size",
        "shuffle_read",
        "shuffle_write",
        "version",
    ),
)


def read_ui_sheet(
    spark: SparkSession,
    paths: Paths,
    sheet: Sheet,
    *,
    quarantine_path: str | None = None,
) -> DataFrame:
    """Read exports with the given ``sheet`` layout, deriving ``app_id`` from each file name.

    A valid record has the expected field count and starts with its IDs. Records are deduplicated by application
    and first ID, keeping the first occurrence. Malformed lines are written to ``quarantine_path``, if set.
    """
    column_names = (*sheet.ids, *sheet.columns)

    def parse_column(name: str) -> Column:
        value = F.expr(f"nullif(get(cells, {column_names.index(name)}), '')")
        if name in sheet.ids:
            value = parse_number(value, "bigint", COUNT)
        elif name == "seconds":
            value = parse_number(value, "double", DECIMAL)
        return value.alias(name)

    has_ids = " AND ".join(f"{name} IS NOT NULL" for name in sheet.ids)
    is_header = f"complete AND btrim(get(cells, 0), '{_HEADER_PADDING}') = '{sheet.first_title}'"
    parsed_df = (
        with_columns_once(
            read_lines(spark, paths), cells=split_cells(F.col("line"), ";")
        )
        .select(
            "*",
            F.expr(f"size(cells) <=> {len(column_names)} AS complete"),
            *map(parse_column, column_names),
        )
        .filter(f"NOT ({is_header})")
        .selectExpr(
            r"regexp_replace(file_name, r'\.csv\z', '') AS app_id",
            "position",
            *column_names,
            f"if(complete AND {has_ids}, NULL, line) AS line",
        )
    )
    if quarantine_path:
        parsed_df = save(parsed_df)
        quarantine(
            parsed_df.filter("line IS NOT NULL").select("app_id", "line"),
            quarantine_path,
        )
    return first_per_key(
        parsed_df.filter("line IS NULL").drop("line"), ["app_id", sheet.ids[0]]
    )
