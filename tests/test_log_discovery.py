import json
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from linkscope.functions.names import KEY, TooManyColumns, normalize_column_names
from linkscope.jobs.log_discovery import tabulate_event_kinds, tabulate_job_properties
from linkscope.plans.events import event_kind_tables
from tests.event_lines import job_end, job_start
from tests.support import sort_rows, read_json_records, rows, write_files

# Synthetic test events.
UNDECLARED_EVENTS = [
    '{"Event": "New", "n": 1, "N": 2.0, "app_id": true, "a/b~": {"`": "7", "": {}}, "void": null, "big": 1}',
    '{"Event": "New", "n": "x", "n": -9223372036854775808, "N": 3, "big": 9223372036854775808, "lists": [[], null]}',
    '{"Event": "New", "mixed": {"deep": 1}, "grid": [[{"x": 1, "y": null}, null], [{"x": 5}]], "o": {"p": null}}',
    '{"Event": "New", "mixed": "text", "grid": [], "OBJECT<": 1e2, "case": {"k": 1}}',
    '{"Event": "New", "mixed": 4, "case": {"K": 2}}',
    '{"Event": "new"}',
    '{"Event": ""}',
    '{"Event": 5}',
    '{"Event": "Cut", "n": ',
]


def expected_fields(lines):
    def infer_type(value):
        type_names = {
            dict: "object",
            list: "list",
            bool: "boolean",
            str: "string",
            float: "double",
        }
        return type_names.get(type(value)) or (
            "bigint" if -(2**63) <= value < 2**63 else "double"
        )

    def profile_fields(path, values):
        values = [value for value in values if value is not None]
        types = set(map(infer_type, values))
        dtype = (
            min(types)
            if len(types) == 1
            else "double" if types == {"bigint", "double"} else "string"
        )
        if path and values:
            yield path, dtype, len(values), *(
                (min(values), max(values)) if dtype == "bigint" else (None, None)
            )
        if dtype == "list":
            yield from profile_fields(
                f"{path}/~*", [item for value in values for item in value]
            )
        for key in set().union(*values) if dtype == "object" else ():
            escaped_key = key.replace("~", "~0").replace("/", "~1")
            yield from profile_fields(
                f"{path}/{escaped_key}", [value.get(key) for value in values]
            )

    events_by_kind = defaultdict(list)
    for line in lines:
        try:
            event = json.loads(line)
        except ValueError:
            continue
        if isinstance(event, dict) and isinstance(event.get("Event"), str):
            events_by_kind[event["Event"]].append(event)
    return sort_rows(
        (kind, *row)
        for kind, events in events_by_kind.items()
        for row in profile_fields("", events)
    )


def test_infers_schemas_for_undeclared_event_kinds(spark, tmp_path):
    logs = write_files(tmp_path / "logs", {"7/log": UNDECLARED_EVENTS})
    assert rows(
        tabulate_event_kinds(spark, logs, f"{tmp_path}/out")
    ) == expected_fields(UNDECLARED_EVENTS)
    table = spark.read.parquet(f"{tmp_path}/out/tables/new")
    assert all(column.null_count < 5 for column in table.toArrow().columns)
    assert rows(table.select("app_id", "mixed").dropna()) == [
        ("7", "4"),
        ("7", "text"),
        ("7", '{"deep":1}'),
    ]
    assert sorted(
        record["line"] for record in read_json_records(tmp_path / "out/quarantine")
    ) == sorted(UNDECLARED_EVENTS[-2:])
    assert spark.conf.get("spark.sql.caseSensitive") == "false"


def test_filters_event_kinds_and_raises_when_limits_are_exceeded(spark, tmp_path):
    logs = write_files(tmp_path / "logs", {"7/log": UNDECLARED_EVENTS})
    assert rows(
        tabulate_event_kinds(spark, logs, f"{tmp_path}/a", kinds=["new"])
    ) == expected_fields(UNDECLARED_EVENTS[5:6])
    assert (
        rows(tabulate_event_kinds(spark, logs, f"{tmp_path}/b", kinds=["absent"])) == []
    )
    for limit in ({"max_kinds": 2}, {"max_fields": 9}):
        with pytest.raises(TooManyColumns):
            tabulate_event_kinds(spark, logs, f"{tmp_path}/c", **limit)


def test_inferred_fields_match_reference_for_sample_logs(spark, data_dir):
    log_lines = (
        pq.read_table(f"{data_dir}/event_log_lines.parquet")
        .to_pandas()
        .drop_duplicates()
    )
    assert rows(event_kind_tables(spark, data_dir)) == expected_fields(log_lines.line)


def test_pivots_properties_to_columns_and_redacts_credentials(spark, tmp_path):
    # These are dummy credentials.
    props = {
        "a.b": "x",
        "A.b": "",
        "job_id": "9",
        "db.PassWord": "hunter2",
        "to\N{KELVIN SIGN}en": "shown",
    }
    starts = [
        job_start(0, properties=props),
        job_start(1, properties={"a.b": "w", "api.token": None}),
        job_start(2),
    ]
    lines = [
        *starts,
        *map(job_end, range(3)),
        job_start(3, properties={"unfinished": "1"}),
    ]
    logs = write_files(tmp_path / "logs", {"1/log": lines})
    assert rows(
        tabulate_job_properties(spark, logs, f"{tmp_path}/out", max_keys=6)
    ) == [
        ("A.b", False, 3, 1, 1, ""),
        ("a.b", False, 3, 2, 2, "w"),
        ("api.token", True, 3, 0, 0, None),
        ("db.PassWord", True, 3, 1, 1, "***"),
        ("job_id", False, 3, 1, 1, "9"),
        ("to\N{KELVIN SIGN}en", False, 3, 1, 1, "shown"),
    ]
    table = spark.read.parquet(f"{tmp_path}/out/jobs")
    job = table.where("job_id = 0").first()
    written_props = {
        field.metadata[KEY]: job[field.name] for field in table.schema if field.metadata
    }
    assert written_props == props | {"db.PassWord": "***", "api.token": None}
    assert (job.duration, job.job_result) == (1, "JobSucceeded")
    with pytest.raises(TooManyColumns, match="more than 5"):
        tabulate_job_properties(spark, logs, f"{tmp_path}/narrow", max_keys=5)


def test_jobs_without_properties_return_no_rows(spark, tmp_path):
    logs = write_files(tmp_path / "logs", {"1/log": [job_start(0), job_end(0)]})
    assert rows(tabulate_job_properties(spark, logs, f"{tmp_path}/out")) == []


def test_normalized_column_names_are_unique():
    names = normalize_column_names(
        ["Job ID", "jobId", "job_id_2", "", "é"], taken=["job_id"]
    )
    assert list(names) == ["", "Job ID", "jobId", "job_id_2", "é"]
    assert list(names.values()) == [
        "unnamed",
        "job_id_2",
        "job_id_3",
        "job_id_2_2",
        "unnamed_2",
    ]
