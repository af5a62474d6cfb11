import csv
import io
import random
from datetime import UTC, datetime

from pyspark.sql import functions as F

from linkscope.functions.text import split_cells
from linkscope.jobs.run_log_import import (
    build_run_steps,
    import_run_logs,
    import_run_steps,
)
from linkscope.jobs.run_studies import study_core_counts, study_log_files
from linkscope.operators.rows import create_local_df
from linkscope.operators.runs.profiles import compute_run_totals
from linkscope.sources.run_logs import COLUMN_TYPES, LAYOUTS, write_run_log
from tests.support import after_noon, read_json_records, rows, table, write_files

HEADER = "filename,algo_type,loop_counter,command,end_of_command,accum,len_list"

# Synthetic malformed lines.
MALFORMED_LINES = [
    "",
    "g,min,1,it",
    "g,min,1,it_map,2024-03-05 12:00:00,0,0,extra",
    "g,min,?,it_map,2024-03-05 12:00:00,0,0",
    "g,min, 1,it_map,2024-03-05 12:00:00,0,0",
    "g,min,1,it_map,2024-02-30 12:00:00,0,0",
    "g,min,1,it_map,2024-03-05 12:00,0,0",
    "g,min,1,it_map,2024-03-05 12:00:00.1234567,0,0",
    '"g,min,1,it_map,2024-03-05 12:00:00,0,0',
]


def test_split_cells_round_trips_csv_writer_output(spark):
    rng = random.Random(0)
    records = [
        ["".join(rng.choices('a ,"\\é', k=rng.randint(0, 4))) for _ in range(1 + n % 4)]
        for n in range(500)
    ]
    records.append(['"' * 50_000, "x," * 50_000])
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerows(records)
    lines_df = create_local_df(
        spark, list(enumerate(buffer.getvalue().splitlines())), "n INT, line STRING"
    )
    assert rows(lines_df.select("n", split_cells(F.col("line"), ","))) == list(
        enumerate(records)
    )


def test_import_parses_lines_and_assigns_record_and_run_numbers(spark, tmp_path):
    valid_lines = [
        "g,min,3,ded-reduce,2024-03-05 12:00:00,x,",
        '"a, ""b""", min ,0,start,2024-03-05T13:00:01.150+0100,0,0',
        "g,,1,,2024-03-05 12:00:02.000001,5,99999999999",
    ]
    contents = {
        "a.csv": [
            HEADER,
            valid_lines[0],
            *MALFORMED_LINES,
            valid_lines[1],
            HEADER,
            valid_lines[2],
            valid_lines[1],
        ]
    }
    imported_df = import_run_logs(
        spark, write_files(tmp_path / "in", contents), f"{tmp_path}/table"
    )
    assert rows(imported_df.drop("log_file", "edge_per_node", "nb_cores")) == [
        (1, 0, "g", "min", 3, "ded_reduce", after_noon(0), None, None),
        (2, 1, 'a, "b"', " min ", 0, "start", after_noon(1.15), 0, 0),
        (3, 1, "g", None, 1, None, after_noon(2.000001), 5, 99_999_999_999),
        (4, 2, 'a, "b"', " min ", 0, "start", after_noon(1.15), 0, 0),
    ]
    [version_dir] = (tmp_path / "table").glob("v*")
    assert read_json_records(version_dir / "quarantine") == [
        {"log_file": "a.csv", "line": line} for line in MALFORMED_LINES
    ]


def test_numbering_is_contiguous_across_file_splits(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 2_000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    lines = [
        f"g,min,{n % 7},{'ded_reduce' if n % 7 else 'start'},2024-03-05 12:00:00,{n},0"
        for n in range(400)
    ]
    imported_df = import_run_logs(
        spark,
        write_files(tmp_path / "in", {"a.csv": [HEADER, *lines]}),
        f"{tmp_path}/t",
    )
    assert rows(imported_df.select("accum", "record_no", "run_no")) == [
        (n, n + 1, n // 7 + 1) for n in range(400)
    ]


def test_reimporting_file_replaces_its_rows(spark, tmp_path):
    start = "g,min,0,start,2024-03-05 12:00:00,0,0"
    end = "g,min,1,ded_reduce,2024-03-05 12:00:04,0,0"
    initial_files = {
        name: [HEADER, start, end]
        for name in ("kept.csv", "shortened.csv", "emptied.csv")
    }
    updated_files = {"shortened.csv": [HEADER, start], "emptied.csv": []}
    import_run_logs(
        spark, write_files(tmp_path / "logs", initial_files), f"{tmp_path}/table"
    )
    log_dir = write_files(tmp_path / "logs", updated_files)
    imported_df = import_run_logs(
        spark, [f"{log_dir}/{name}" for name in updated_files], f"{tmp_path}/table"
    )
    assert rows(imported_df.select("log_file", "record_no")) == [
        ("kept.csv", 1),
        ("kept.csv", 2),
        ("shortened.csv", 1),
    ]

    steps_df = build_run_steps(spark, f"{tmp_path}/table", f"{tmp_path}/steps")
    assert rows(compute_run_totals(steps_df, ["algo_type"])) == [("min", 2, 4.0, 2.0)]


def test_all_layouts_round_trip(spark, tmp_path):
    timestamp = datetime(1969, 12, 31, 23, 59, 59, 999_999, tzinfo=UTC)
    values = ("a, b.txt", "zip", 7, 4, 2, "it_map", timestamp, 5, 6)
    steps_df = table(spark, "run_steps", [dict(zip(COLUMN_TYPES, values, strict=True))])
    for layout in LAYOUTS:
        write_run_log(steps_df, f"{tmp_path}/in/{layout}", layout)

    imported_df = import_run_logs(spark, f"{tmp_path}/in", f"{tmp_path}/table")

    for layout, _, _, *actual in rows(imported_df):
        columns = ["length" if name == "len_list" else name for name in LAYOUTS[layout]]
        assert actual == [
            value if name in columns else None
            for name, value in zip(COLUMN_TYPES, values)
        ]
    files_df = spark.read.parquet(f"{tmp_path}/table/*/files")
    assert rows(files_df.select("file_name", "layout")) == [
        (layout, layout) for layout in sorted(LAYOUTS)
    ]
    assert imported_df.count() == len(LAYOUTS)


def make_cores_log(cores, seconds, graph="g"):
    return [
        ",".join(LAYOUTS["cores"]),
        f"in/{graph},{cores},0,start,2024-03-05 12:00:00,0,0",
        f"in/{graph},{cores},1,ded_reduce,2024-03-05 12:00:{seconds:02},0,0",
    ]


def test_import_by_directory_then_file_path_does_not_duplicate_rows(spark, tmp_path):
    log_dir = write_files(
        tmp_path / "my logs",
        {"a/run.csv": make_cores_log(2, 40), "b/run.csv": make_cores_log(8, 10)},
    )
    import_run_logs(spark, log_dir, f"{tmp_path}/table")
    imported_df = import_run_logs(spark, f"{log_dir}/a/run.csv", f"{tmp_path}/table")
    assert rows(imported_df.groupBy("log_file", "nb_cores").count()) == [
        ("a/run.csv", 2, 2),
        ("b/run.csv", 8, 2),
    ]


def test_files_with_same_basename_import_incrementally_into_named_study(
    spark, tmp_path
):
    log_dir = write_files(
        tmp_path / "logs",
        {"a/run.csv": make_cores_log(2, 40), "b/run.csv": make_cores_log(8, 10)},
    )
    for subdir in ("a", "b", "a"):
        import_run_steps(
            spark, f"{log_dir}/{subdir}/run.csv", f"{tmp_path}/table", study="cores"
        )
    study_df = study_core_counts(spark, f"{tmp_path}/table", f"{tmp_path}/study")
    assert rows(study_df.select("nb_cores", "runs", "speedup")) == [
        (2, 1, 1),
        (8, 1, 4),
    ]


def test_groups_logs_into_studies_by_filename_prefix(spark, tmp_path):
    header, start, end = make_cores_log(2, 30)
    logs = {
        "cores_1.csv": [
            header,
            start,
            ",2,1,it_map,2024-03-05 12:00:01,0,0",
            end,
            start,
        ],
        "cores_2.csv": make_cores_log(2, 50)
        + make_cores_log(8, 10)
        + make_cores_log(2, 10, "small"),
        "other.csv": make_cores_log(4, 0),
    }
    sizes = [
        {"graph_name": "g", "nodes": 40, "edges": 100},
        {"graph_name": "small", "nodes": 25},
    ]
    table(spark, "graph_sizes", sizes).write.parquet(f"{tmp_path}/sizes")
    assert rows(
        study_log_files(
            spark,
            write_files(tmp_path / "in", logs),
            f"{tmp_path}/sizes",
            f"{tmp_path}/out",
        )
    ) == [
        ("cores_", None, None, 2, "g", 2, 2, 40, 2, -40, None, None, 1),
        ("cores_", None, None, 2, "small", 1, 1, 10, 2, -40, None, None, 1),
        ("cores_", None, None, 8, "g", 1, 1, 10, None, None, None, None, 4),
        ("other.csv", None, None, 4, "g", 1, 1, 0, None, None, None, None, None),
    ]
    [excluded_dir] = (tmp_path / "out/steps").glob("v*/set_aside")
    assert [
        (row["log_file"], row["command"]) for row in read_json_records(excluded_dir)
    ] == [("cores_1.csv", "it_map")]
