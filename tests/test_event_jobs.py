import gzip
import random

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException

from linkscope.jobs.event_logs import (
    count_events,
    export_event_logs,
    import_plain_export,
    list_applications,
    load_event_lines,
    total_export_metrics,
)
from linkscope.jobs.variant_studies import compare_variants
from linkscope.sources.event_logs import read_event_log
from linkscope.sources.execution_tables import (
    read_execution_tables,
    write_execution_tables,
)
from tests.event_lines import (
    TWO_INPUT_LOG,
    event,
    job_end,
    job_start,
    line_records,
    millis,
)
from tests.support import (
    after_noon,
    read_json_records,
    read_part_lines,
    rows,
    table,
    write_files,
)


def test_export_is_partitioned_by_input_and_replaced_on_rerun(spark, tmp_path):
    rolling_log = {
        "eventlog_v2_app-2/events_1_app-2": [job_start(0)],
        "eventlog_v2_app-2/events_2_app-2": [job_end(0)],
    }
    logs = write_files(
        tmp_path / "logs", {"app-1.inprogress": TWO_INPUT_LOG * 2, **rolling_log}
    )
    output = f"{tmp_path}/out"

    counts = export_event_logs(
        spark, logs, output, comment="_try", properties=["team", "Team"]
    )

    assert rows(counts) == [
        ("app-1", "", 1, 1, 0, 1, 0),
        ("app-1", "a.txt", 2, 6, 2, 2, 2),
        ("app-1", "b.txt", 1, 1, 1, 1, 1),
        ("app-2", "", 1, 0, 0, 0, 0),
    ]
    [version_dir] = (tmp_path / "out").glob("v*")
    partition_dirs = sorted(path.name for path in version_dir.glob("jobs/input=*"))
    assert partition_dirs == ["input=_try", "input=a.txt_try", "input=b.txt_try"]
    assert read_part_lines(version_dir / "tasks/input=b.txt_try")[0].startswith(
        "app_id;task_id;stage_id;"
    )
    assert {
        record["line"] for record in read_json_records(version_dir / "quarantine")
    } == {"log rolled over", TWO_INPUT_LOG[-1]}
    [job] = rows(read_execution_tables(spark, output)["jobs"].filter("job_id = 1"))
    assert job[-4:] == ("first\nrun", "a.txt", "a;b", "")
    comparison = compare_variants(spark, output, f"{tmp_path}/comparison")
    assert [row[:6] for row in rows(comparison)] == [
        ("app-1", "", "sorted", 1, 1, 0),
        ("app-1", "a.txt", "sorted", 2, 6, 2),
        ("app-1", "b.txt", "sorted", 1, 1, 1),
        ("app-2", "", "sorted", 1, 0, 0),
    ]

    rerun = export_event_logs(
        spark, f"{logs}/eventlog_v2_app-2", output, default_filename="dbfs:/any"
    )
    assert rows(rerun) == [("app-2", "dbfs:/any", 1, 0, 0, 0, 0)]


def test_exports_input_names_exceeding_directory_name_limit(spark, tmp_path):
    names = ["x" * 240, "x" * 300 + "1", "x" * 300 + "2", "[]" * 60, "连" * 100]
    jobs = table(
        spark,
        "log_jobs",
        [{"app_id": 1, "job_id": 0, "filename": name} for name in names],
    )
    write_execution_tables(spark, {"jobs": jobs}, str(tmp_path), by_input=True)
    assert len(list(tmp_path.glob("*/jobs/input=*"))) == len(names)
    assert rows(
        read_execution_tables(spark, str(tmp_path))["jobs"].select("filename")
    ) == sorted(zip(names))


def test_reading_missing_export_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_execution_tables(spark, str(tmp_path))


def test_exported_values_round_trip(spark, tmp_path):
    # Synthetic strings covering as many CSV parsing edge cases as possible.
    texts = ["a\nb", "a\r\nb", "\r", "\n", ' "x";y ', '"', '""', "\\", '\\"', "c:\\d\\"]
    texts += ["#", " ", "\t", "é连🙂", "null", "\0"]
    rng = random.Random(0)
    texts += ["".join(rng.choices(texts, k=rng.randint(2, 5))) for _ in range(2_000)]
    id_lists = [[], None, [3, None, -1]]
    records = [
        {
            "app_id": 1,
            "stage_id": n,
            "details": text,
            "parent_ids": id_lists[n % 3],
            "submission_time": after_noon(n * 1e-6),
        }
        for n, text in enumerate([*texts, "", None])
    ]
    write_execution_tables(
        spark, {"stages": table(spark, "log_stages", records)}, str(tmp_path)
    )
    stages = read_execution_tables(spark, str(tmp_path))["stages"]
    assert rows(
        stages.select("stage_id", "details", "parent_ids", "submission_time")
    ) == [
        (
            record["stage_id"],
            record["details"],
            record["parent_ids"],
            record["submission_time"],
        )
        for record in records
    ]


def test_counts_events_by_type(spark, tmp_path):
    log = [job_start(0), job_start(0), "", '{"Event": 1}']
    counts = count_events(
        spark, write_files(tmp_path / "logs", {"7": log}), f"{tmp_path}/out"
    )
    assert rows(counts) == [("7", "SparkListenerJobStart", 2), ("7", None, 2)]
    assert [
        record["line"] for record in read_json_records(tmp_path / "out/quarantine")
    ] == log[2:]


def test_incremental_load_upserts_jobs_idempotently(spark, tmp_path):
    first_batch = [
        job_start(0),
        job_end(0),
        job_start(1),
        job_end(2, second=7),
        job_start(5),
    ]
    second_batch = [
        job_end(0, second=9),
        job_end(1),
        job_start(2),
        job_start(3),
        job_end(4),
    ]
    table(spark, "event_log_lines", line_records(first_batch)).write.parquet(
        f"{tmp_path}/1"
    )
    table(spark, "event_log_lines", line_records(second_batch, first=6)).write.parquet(
        f"{tmp_path}/2"
    )
    load_event_lines(spark, f"{tmp_path}/1", f"{tmp_path}/jobs", 1)

    expected = [
        (1, 0, after_noon(0), after_noon(1), "JobSucceeded", True, "unchanged"),
        (1, 1, after_noon(0), after_noon(1), "JobSucceeded", True, "updated"),
        (1, 2, after_noon(0), after_noon(7), "JobSucceeded", True, "inserted"),
        (1, 3, after_noon(0), None, None, False, "inserted"),
        (1, 5, after_noon(0), None, None, False, "unchanged"),
    ]
    for _ in range(2):
        assert (
            rows(load_event_lines(spark, f"{tmp_path}/2", f"{tmp_path}/jobs", 2))
            == expected
        )
    full_reload = load_event_lines(spark, f"{tmp_path}/[12]", f"{tmp_path}/jobs", 3)
    assert rows(full_reload) == [(*row[:-1], "unchanged") for row in expected]


def test_each_directory_is_one_application_regardless_of_file_names(spark, tmp_path):
    def executor_added(executor_id, cores):
        return event(
            "ExecutorAdded",
            {"Executor ID": executor_id, "Executor Info": {"Total Cores": cores}},
        )

    app_start = event("ApplicationStart", {"App Name": "a", "Timestamp": millis(0)})
    startup_events = [event("LogStart", {"Spark Version": "4.1"}), app_start]
    logs = {
        "7/b-2.json": [
            *startup_events,
            job_start(0),
            executor_added("1", 4),
            executor_added("2", "many"),
        ],
        "7/b-10.json": [
            job_end(0, second=3),
            executor_added("1", 99),
            executor_added(None, 99),
        ],
        "7/a": [
            job_end(0, second=8),
            event("ApplicationEnd", {"Timestamp": millis(9)}),
        ],
        "8/eventlog.json": [job_start(0), job_end(0)],
        "9/eventlog.json": [],
        "march/spark-events-1.json": [job_start(0)],
        "march/app-2": [job_end(0)],
    }
    log_dir = write_files(tmp_path / "logs", logs)
    null_fields = [None] * 5
    assert rows(list_applications(spark, log_dir, f"{tmp_path}/out")) == [
        ("7", "4.1", "a", after_noon(0), after_noon(9), 9, 2, 4, 1, 3),
        ("8", *null_fields, 0, 0, 1, 1),
        ("9", *null_fields, 0, 0, 0, 0),
        ("march", *null_fields, 0, 0, 1, 1),
    ]
    assert (
        rows(read_event_log(spark, f"{log_dir}/march", "folders").select("app_id"))
        == [("march",)] * 2
    )
    per_file_apps = (
        read_event_log(spark, log_dir, "files").select("app_id").filter("app_id > 'm'")
    )
    assert rows(per_file_apps) == [("march/app-2",), ("march/spark-events-1.json",)]
    assert (
        rows(read_event_log(spark, f"{log_dir}/8/eventlog.json").select("app_id"))
        == [("8",)] * 2
    )


def test_gzip_and_zstd_logs_are_decoded(spark, tmp_path):
    line = job_start(0)
    (tmp_path / "app-1.gz").write_bytes(gzip.compress(line.encode()))
    (tmp_path / "app-2.zstd").write_bytes(
        pa.compress(line.encode(), "zstd", asbytes=True)
    )
    assert rows(read_event_log(spark, str(tmp_path)).drop("position")) == [
        ("app-1", line),
        ("app-2", line),
    ]


@pytest.mark.parametrize(
    "suffix", ["lz4", "lzf", "snappy", "lz4.inprogress", "gz.inprogress", "json"]
)
def test_undecodable_log_raises(spark, tmp_path, suffix):
    # Synthetic log whose file extension deliberately does not match its compression codec.
    (tmp_path / f"app-1.{suffix}").write_bytes(
        pa.compress(job_start(0).encode(), "zstd", asbytes=True)
    )
    with pytest.raises((ValueError, PySparkException), match="cannot decode"):
        list_applications(spark, str(tmp_path), f"{tmp_path}/_out")


def test_third_party_export_is_parsed_by_header_and_supports_comparison(
    spark, tmp_path
):
    start_time = "2024-03-05 12:00:00"
    end_time = "2024-03-05 12:00:02.500"
    # Synthetic export.
    files = {
        "7/g.txt/log_jobs.csv": [
            "Job ID;a.property;Submission Time;Stage IDs;Completion Time;Job Result",
            f"""0;"two;\n""lines""\";{start_time};[1, 2];{end_time};{{'Result': 'JobSucceeded'}}""",
            f"""6;;{start_time};[];{end_time};"{{'Result': 'JobFailed', 'Exception': {{'Message': ""it's lost""}}}}\"""",
        ],
        "7/g.txt/log_stages.csv": [
            "Stage ID;Job ID;Stage Attempt ID;Details",
            '1;0;0;"at a\nat b"',
            "1;0;1;",
        ],
        "7/g.txt/log_tasks.csv": [
            "Task ID;Stage ID;Launch Time;Finish Time;Failed",
            f"3;1.0;{start_time};{end_time};True",
            "4;1;;;False",
        ],
        "7/g.txt/log_rdds.csv": [
            "RDD ID;Stage ID;Storage Level",
            "0;1;{'Use Disk': False, 'Use Memory': True}",
            "1;1;",
        ],
        "7/g.txt/log_accumulables.csv": [
            "ID;Update;Task ID",
            "1;5;3",
            "2;x;3",
            "1;5;99",
        ],
        "8/any/log_jobs.csv": [
            "Filename;Completion Time;Job ID;Submission Time",
            f"h.txt;{end_time};0;{start_time}",
        ],
    }
    export_dir = write_files(tmp_path / "export", files)
    assert rows(import_plain_export(spark, export_dir, f"{tmp_path}/typed")) == [
        (
            "7",
            0,
            "g.txt",
            after_noon(0),
            2.5,
            [1, 2],
            "JobSucceeded",
            2,
            2,
            1,
            2.5,
            2,
            2,
            1,
        ),
        ("7", 6, "g.txt", after_noon(0), 2.5, [], "JobFailed", 0, 0, 0, 0, 0, 0, 0),
        ("8", 0, "h.txt", after_noon(0), 2.5, None, None, 0, 0, 0, 0, 0, 0, 0),
    ]
    assert rows(
        read_execution_tables(spark, f"{tmp_path}/typed")["jobs"].select(
            "error_message"
        )
    )[0] == ("it's lost",)
    for i, source in enumerate((export_dir, f"{tmp_path}/typed")):
        assert [
            row[:6]
            for row in rows(
                compare_variants(spark, source, f"{tmp_path}/comparison-{i}")
            )
        ] == [
            ("7", "g.txt", "min", 1, 0, 0),
            ("7", "g.txt", "sorted", 1, 2, 2),
            ("8", "h.txt", "sorted", 1, 0, 0),
        ]


def test_aggregates_metrics_from_arbitrarily_named_export_directories(spark, tmp_path):
    # Synthetic exports.
    updates = [
        "1;3;bytes;5",
        "1;4;;-7",
        "1;5;Bytes;+1",
        "2;3;;x",
        f"3;3;big;{2**63 - 1}",
        "3;4;big;1",
        "1;99;lost;1",
    ]
    files = {
        "g 1.txt-a/log_stages.csv": ["Stage ID;Job ID", "1;0", "1;0", "2;0", "2;1"],
        "g 1.txt-a/log_tasks.csv": ["Task ID;Stage ID", "3;1", "4;1", "5;2"],
        "g 1.txt-a/log_accumulables.csv": [
            "Accumulable ID;Task ID;Name;Update",
            *updates,
        ],
        "b/log_stages.csv": ["Job ID;Stage ID", "8;2"],
        "b/log_tasks.csv": ["Task ID;Stage ID", "3;2"],
        "b/log_accumulables.csv": ["Task ID;Update;ID", "3;2;1"],
    }
    export_dir = write_files(tmp_path / "export", files)
    assert rows(total_export_metrics(spark, export_dir, f"{tmp_path}/all")) == [
        ("b", 8, 1, None, 1, 2),
        ("g 1.txt-a", 0, 1, "Bytes", 3, -2),
        ("g 1.txt-a", 0, 2, None, 1, None),
        ("g 1.txt-a", 0, 3, "big", 2, None),
        ("g 1.txt-a", 1, 1, "Bytes", 1, None),
    ]
    assert rows(total_export_metrics(spark, f"{export_dir}/b", f"{tmp_path}/one")) == [
        ("b", 8, 1, None, 1, 2)
    ]
    assert rows(
        spark.read.parquet(f"{tmp_path}/one/accumulables").select("task_id", "stage_id")
    ) == [(3, 2)]

    write_files(export_dir, {"b/log_accumulables.csv": ["Task ID;Update", "3;2"]})
    with pytest.raises(
        ValueError, match="b/log_accumulables.csv lacks the column 'Accumulable ID'"
    ):
        total_export_metrics(spark, export_dir, f"{tmp_path}/none")
