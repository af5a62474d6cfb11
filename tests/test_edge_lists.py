import gzip

import pytest

from linkscope.jobs.components import (
    export_edge_list,
    export_largest_component,
    label_edge_csv,
    label_edge_lists,
)
from linkscope.operators.graph.audit import audit_edge_files, get_declared_nodes
from linkscope.operators.rows import create_local_df
from linkscope.sources.edge_lists import (
    MalformedEdgeLineError,
    read_edge_csv,
    read_edge_list,
)
from linkscope.sources.lines import read_lines
from tests.support import (
    HIGHEST_ID,
    LOWEST_ID,
    edge_table,
    read_json_records,
    read_part_lines,
    rows,
    write_files,
)

COMMENT, BAD = "comment", "bad"

# Synthetic valid and malformed lines, mapped to the expected (text reader, CSV reader) results.
LINE_CASES = {
    "1\t2": ((1, 2), (1, 2)),
    "# header": (COMMENT, None),
    "3 4": ((3, 4), None),
    "  5 \t\v 6 ": ((5, 6), None),
    "7\t8\t9": ((7, 8), (7, 8)),
    "10\t11 # note": (COMMENT, None),
    "12\t13\t# note": (COMMENT, (12, 13)),
    "14\t\t15": ((14, 15), None),
    "16\t17 ": ((16, 17), None),
    "+5\t-005": ((5, -5), (5, -5)),
    '"18"\t"19"': (BAD, (18, 19)),
    '20\t"21': (BAD, None),
    '22\t23\t"' + "long text\t" * 30_000: ((22, 23), (22, 23)),
    f"{LOWEST_ID}\t{HIGHEST_ID}": ((LOWEST_ID, HIGHEST_ID), (LOWEST_ID, HIGHEST_ID)),
    f"{HIGHEST_ID + 1}\t1": (BAD, None),
    "5.0\t6": (BAD, None),
    "1\t2x": (BAD, None),
    "٣\t4": (BAD, None),
    "1\N{NO-BREAK SPACE}2": (BAD, None),
    "1,2": (BAD, None),
    "12": (BAD, None),
    "": (BAD, None),
}


@pytest.fixture
def folder(tmp_path):
    return write_files(tmp_path / "in", {"dirty.txt": LINE_CASES})


def test_text_reader_parses_edges_and_quarantines_malformed_lines(
    spark, folder, tmp_path
):
    edges = read_edge_list(spark, folder, quarantine_path=f"{tmp_path}/bad")
    assert rows(edges) == sorted(
        ("dirty.txt", *edge)
        for edge, _ in LINE_CASES.values()
        if edge not in (COMMENT, BAD)
    )
    assert read_json_records(tmp_path / "bad") == [
        {"file_name": "dirty.txt", "line": line}
        for line, (edge, _) in LINE_CASES.items()
        if edge == BAD
    ]


def test_strict_mode_raises_with_file_name_on_malformed_line(spark, folder, tmp_path):
    with pytest.raises(MalformedEdgeLineError, match="dirty.txt"):
        read_edge_list(spark, folder, strict=True)
    clean_dir = write_files(tmp_path / "clean", {"a.txt": ["# fine", "1 2"]})
    assert rows(read_edge_list(spark, clean_dir, strict=True)) == [("a.txt", 1, 2)]


def test_csv_reader_drops_malformed_rows(spark, folder):
    assert rows(read_edge_csv(spark, folder)) == sorted(
        ("dirty.txt", *edge) for _, edge in LINE_CASES.values() if edge
    )
    assert rows(read_edge_csv(spark, folder, separator=",")) == [("dirty.txt", 1, 2)]


def test_file_names_are_relative_to_input_directory(spark, tmp_path):
    names = ["a b+c%20é.txt", "x=1.txt", "one/g.txt", "two/g.txt", "part-time.txt"]
    write_files(
        tmp_path,
        {name: [name] for name in names} | {"parts/part-00000-a.txt": ["parts"]},
    )
    assert rows(read_lines(spark, str(tmp_path)).drop("position")) == sorted(
        (n, n) for n in [*names, "parts"]
    )
    for paths, expected in [
        (f"{tmp_path}/one/g.txt", ["g.txt"]),
        (f"{tmp_path}/parts", ["parts"]),
        (f"{tmp_path}/*/g.txt", ["one/g.txt", "two/g.txt"]),
        ([f"{tmp_path}/one/g.txt", f"{tmp_path}/two"], ["one/g.txt", "two/g.txt"]),
    ]:
        assert [
            name for name, *_ in rows(read_lines(spark, paths).select("file_name"))
        ] == expected


def test_special_names_round_trip_as_partition_values(spark, tmp_path):
    records = [(name, name) for name in ["", "007", "_hidden", "a/b: c=d%41+*[1]{2}é"]]
    create_local_df(spark, records, "name STRING, line STRING").write.partitionBy(
        "name"
    ).text(f"{tmp_path}/out")
    assert rows(read_lines(spark, f"{tmp_path}/out").drop("position")) == records


def test_positions_order_lines_across_splits_and_numbered_parts(
    spark, tmp_path, configure
):
    configure(
        {"spark.sql.files.maxPartitionBytes": 200, "spark.sql.files.openCostInBytes": 0}
    )
    lines = [f"line {i}" if i % 7 else "" for i in range(300)]
    write_files(
        tmp_path, {"log/events_2_app": lines[:100], "log/events_10_app": lines[100:200]}
    )
    (tmp_path / "log/events_11_app.gz").write_bytes(
        gzip.compress("\r\n".join(lines[200:]).encode())
    )
    assert [
        row.line
        for row in read_lines(spark, str(tmp_path)).orderBy("position").collect()
    ] == lines


def test_files_are_audited_against_their_first_header(spark, tmp_path):
    headers = [
        "# Number of nodes is 3 ",
        "# Number of nodes is 2",
        "# Number of nodes is 9",
    ]
    contents = {
        "a.txt": [
            *headers,
            "# Expected number of edges is 4",
            "1 2",
            "2 1",
            "2 2",
            "0 1",
            "1 3",
            "",
        ],
        "b.txt": ["5 6"],
        "c.txt": ["# Number of nodes is 1"],
    }
    lines = read_lines(spark, write_files(tmp_path, contents))
    assert rows(audit_edge_files(lines)) == [
        ("a.txt", 4, 5, 1, 1, 1, 2, 4, 2),
        ("b.txt", 0, 1, 0, 0, 0, None, None, None),
        ("c.txt", 1, 0, 0, 0, 0, 1, None, 0),
    ]
    assert rows(get_declared_nodes(lines)) == [("a.txt", 1), ("a.txt", 2), ("c.txt", 1)]


@pytest.mark.parametrize("job", [label_edge_lists, label_edge_csv])
def test_labels_are_partitioned_by_file_name(spark, tmp_path, job):
    contents = {
        "a copy.txt": ["# graph", "3\t2", "2\t1", "9\t9"],
        "007": ["3\t4"],
        "none.txt": ["words"],
    }
    labels = job(spark, write_files(tmp_path / "in", contents), f"{tmp_path}/out")
    assert rows(labels) == [("007", 4, 3), ("a copy.txt", 2, 1), ("a copy.txt", 3, 1)]
    partition_dirs = sorted(
        path.name for path in (tmp_path / "out/labels").glob("file_name=*")
    )
    assert partition_dirs == ["file_name=007", "file_name=a copy.txt"]


def test_exported_edge_list_starts_with_header(spark, tmp_path):
    edges = [(2, 1), (2, 1), (3, 3), (2, -7), (None, 4)]
    edge_table(spark, edges).repartition(3).write.parquet(f"{tmp_path}/edges")
    export_edge_list(spark, f"{tmp_path}/edges", f"{tmp_path}/all")
    export_largest_component(spark, f"{tmp_path}/edges", f"{tmp_path}/largest")

    graph_lines = read_part_lines(tmp_path / "all")
    component_lines = read_part_lines(tmp_path / "largest")
    assert graph_lines[2:4] == [
        "# Number of nodes is 4",
        "# Expected number of edges is 4",
    ]
    assert sorted(graph_lines[4:]) == ["2\t-7", "2\t1", "2\t1", "3\t3"]
    assert component_lines[2:4] == [
        "# Number of nodes is 3",
        "# Expected number of edges is 2",
    ]
    assert sorted(component_lines[4:]) == ["-7\t2", "1\t2"]
