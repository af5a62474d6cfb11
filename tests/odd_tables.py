"""Generate small random tables of synthetic test data.

Values are sampled from a small set of edge cases, so that nulls, ties, zeros, negative durations and
duplicate rows are common.
"""

import random
from itertools import product

import pyarrow as pa
import pyarrow.parquet as pq

from linkscope.sources.run_logs import LAYOUTS, STEPS
from linkscope.sources.tables import SCHEMAS, table_path
from tests import event_lines
from tests.support import HIGHEST_ID, LOWEST_ID, after_noon

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "ARRAY<BIGINT>": pa.list_(pa.int64()),
}

_NODE_IDS = [None, LOWEST_ID, HIGHEST_ID, *range(-10, 30)]
_TIMESTAMPS = [after_noon(seconds) for seconds in (-600, 0, 0, 0.5, 1, 2, 2, 64)]
_TEXTS = [None, "", " a ", 'b;"c"', "d\r\ne", "f\\", "é"]
_FILE_NAMES = ["", "a b.txt", "A b.txt", "_x/y=%20", "007"]
_APP_IDS = [LOWEST_ID, 0, 7]


def write_edge_case_tables(directory, seed=0):
    """Write every table to ``directory`` as Parquet and return the directory path."""
    rng = random.Random(seed)
    for name, rows in _edge_case_rows(rng).items():
        columns = [column.split() for column in SCHEMAS[name].split(",")]
        rng.shuffle(rows)
        schema = pa.schema(
            [(column, _ARROW_TYPES[type_name]) for column, type_name in columns]
        )
        pq.write_table(
            pa.table(list(zip(*rows)), schema=schema), table_path(directory, name)
        )
    return str(directory)


def _edge_case_rows(rng):
    def sample_rows(count, *choices):
        return [tuple(map(rng.choice, choices)) for _ in range(count)]

    def sample_keyed_rows(keys, *choices, copies=(0, 1, 1, 2)):
        rows = [(*key, *map(rng.choice, choices)) for key in product(*keys)]
        return [row for row in rows for _ in range(rng.choice(copies))]

    flags = [False, False, True]
    id_lists = [None, [], [0], [2, 1, None], [3, 9]]
    at_most_once = (0, 1, 1)
    edge_lines = [
        f"{src}{separator}{dst}"
        for src, separator, dst in sample_rows(
            40, _NODE_IDS, ["\t", "\t", " "], _NODE_IDS
        )
    ]
    edge_lines += [
        "",
        "1 2 # c",
        *(f"# Number of nodes is {n}" for n in ("0", "04", "33", "x")),
    ]
    return {
        "graph_edges": sample_rows(24, _NODE_IDS, _NODE_IDS) * 2 + [(3, 3), (99, 99)],
        "edge_arrivals": sample_keyed_rows(
            [range(20)],
            _NODE_IDS,
            range(40),
            [after_noon(-43_200), after_noon(-43_200.5), after_noon(0)],
            _TIMESTAMPS,
        ),
        "edge_file_lines": sample_keyed_rows(
            [_FILE_NAMES, range(1, 25)], edge_lines, copies=at_most_once
        )
        + [("no edges", 4, "")],
        "graph_requests": sample_keyed_rows(
            [range(-3, 9)], [None, "0B", "90B", "001K"], [None, 0, 2, 3], copies=[1]
        ),
        "graph_sizes": [
            ("g_3.txt", 10, 30),
            ("g_07", 20, 140),
            ("g", None, 30),
            ("", 5, None),
        ],
        "run_steps": [
            row
            for step_no, expected_command in zip(
                [-5_000, 0, 1, 2, 4_095, 4_096, 9_000], ["start", *STEPS]
            )
            for row in sample_keyed_rows(
                [range(-20, 120), [step_no]],
                [1, 2],
                ["in/g_3.txt", "g_3.txt", "g_07", "g", "in/", ""],
                [None, "", "sorted", "sorted", "min", "min", "zip", "distinct"],
                [None, 3, 7, 11, 2**31 - 1],
                [None, -1, 2],
                [0, 1, 1, 2],
                [expected_command] * 6 + ["start", "it_map", ""],
                _TIMESTAMPS,
                [None, 0, 0, 4],
                [None, 0, 1_000_000, 3_000_000],
            )
        ],
        "run_log_lines": _run_log_lines(rng),
        "event_log_lines": sample_keyed_rows(
            [_APP_IDS, range(1, 150)], _event_lines(sample_rows)
        ),
        "log_jobs": sample_keyed_rows(
            [_APP_IDS, range(-2, 24)],
            _TIMESTAMPS,
            _TIMESTAMPS,
            id_lists,
            _TEXTS,
            _TEXTS,
            [None, "", "", "a", "a "],
        ),
        "log_stages": sample_keyed_rows(
            [_APP_IDS, range(5), [-2, 0, 5, 6, 12, 30], range(2)],
            *(
                _TEXTS,
                [None, 1],
                id_lists,
                _TEXTS,
                [None, *_TIMESTAMPS],
                [None, *_TIMESTAMPS],
                _TEXTS,
            ),
        ),
        "log_tasks": sample_keyed_rows(
            [_APP_IDS, range(50)],
            range(6),
            [0],
            _TIMESTAMPS,
            _TIMESTAMPS,
            _TEXTS,
            _TEXTS,
            _TEXTS,
            flags,
            flags,
            flags,
        ),
        "ui_export_lines": sample_keyed_rows(
            [_APP_IDS, ["jobs", "stages", "Jobs"], range(1, 60)],
            _ui_lines(sample_rows),
            copies=at_most_once,
        ),
        "lineitem": sample_rows(
            60,
            range(12),
            [None, *range(40)],
            [None, float("nan"), 45.9, 46, 46, float("inf")],
        ),
    }


def _event_lines(sample_rows):
    ids = [None, *range(6)]
    names = [None, "map", "dbfs:/a", "dbfs:/x/b", "dbfs:/c/", "DBFS"]
    properties = [None, {"k": "", "K": "1"}, {"a.b": "2"}]
    rdds = [
        event_lines.rdd(*fields)
        for fields in sample_rows(
            30, [None, *range(12)], names, [[], [0, 1], [3, 11], [7]]
        )
    ]
    metrics = sample_rows(
        20, [None, 1, 2], [None, "a", "A"], [None, 1, "-2", "x", HIGHEST_ID]
    )
    lines = [
        event_lines.job_start(*f)
        for f in sample_rows(
            20, ids, [[], [1, 1], [5, 0], [2, 3, 9]], range(3), properties
        )
    ]
    lines += [
        event_lines.job_end(*fields)
        for fields in sample_rows(8, ids, range(3), [None, "lost"])
    ]
    lines += [
        event_lines.task_end(*fields)
        for fields in sample_rows(20, ids, ids, metrics, metrics)
    ]
    lines += [
        event_lines.stage_completed(*fields, attempt=attempt)
        for *fields, attempt in sample_rows(30, ids, rdds, rdds, ids[:3])
    ]
    return [
        *lines,
        "",
        "[]",
        "{}",
        lines[0][:-1],
        event_lines.event("ApplicationEnd", {}),
    ]


def _run_log_lines(rng):
    numbers = ["0", "1", "+2", "-3", "4", "", "2147483648"]
    choices_by_column = {
        "filename": ["g", '"a, ""b"""', ""],
        "algo_type": ["min", " min", '""'],
        "command": ["start", "start ", "it-map", ""],
        "end_of_command": [
            "2024-03-31T02:30:00.5-0130",
            "1970-01-01 00:00:00",
            "2024-13-01 00:00:00",
        ],
    }
    rows = []
    for name, header in zip(_FILE_NAMES, LAYOUTS.values(), strict=True):
        lines = [header] + [
            [rng.choice(choices_by_column.get(column, numbers)) for column in header]
            for _ in range(30)
        ]
        rows += [
            (name, 3 * index + 2, ",".join(line)) for index, line in enumerate(lines)
        ]
    return rows


def _ui_lines(sample_rows):
    ids = ["", "-1", "007", '"3"', *map(str, range(20))]
    durations = ["", "0", "1.5", "2", "3.", "4 s"]
    texts = ["", '""', " a ", '"b;""c"""']
    jobs = [
        "{};{};;{};;;".format(*fields)
        for fields in sample_rows(30, ids, texts, durations)
    ]
    stages = [
        "{};{};;{};;{};;;;;;".format(*fields)
        for fields in sample_rows(30, ids, ids, texts, durations)
    ]
    return [*jobs, *stages, ""]
