import csv

import pytest

from linkscope.cli import JOBS, build_parser, main
from tests.support import read_part_lines, rows, table, write_files


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_job_has_help(job, capsys):
    with pytest.raises(SystemExit, match="0"):
        build_parser().parse_args([job.__name__.replace("_", "-"), "--help"])
    assert "positional arguments" in capsys.readouterr().out


def test_generates_and_labels_graph(spark, tmp_path):
    main(["generate-graph", "2K", f"{tmp_path}/graphs", "11", "--seed", "3"], spark)
    main(
        [
            "label-edge-lists",
            f"{tmp_path}/graphs",
            f"{tmp_path}/out",
            "--strict",
            "--include-roots",
        ],
        spark,
    )
    labels = rows(
        spark.read.parquet(f"{tmp_path}/out/labels").select("node", "component")
    )
    assert len(labels) > 30
    assert labels == [(node, 1) for node in range(1, len(labels) + 1)]


def test_imports_edge_list_and_logs_run_by_core_count(spark, tmp_path):
    input_dir = write_files(tmp_path / "in", {"g.txt": ["# one edge", "1 2"]})
    main(["import-edge-lists", input_dir, f"{tmp_path}/graph"], spark)
    main(
        ["log-graph-run", f"{tmp_path}/graph/edges", f"{tmp_path}/run", "--by-cores"],
        spark,
    )
    log_rows = [
        (row["nb_cores"], row["length"])
        for row in csv.DictReader(read_part_lines(tmp_path / "run/run_log"))
    ]
    cores = str(spark.sparkContext.defaultParallelism)
    assert log_rows == [(cores, "0"), (cores, "1")]


def test_stream_components_accepts_source_path_and_files_per_batch(spark, tmp_path):
    arrivals = [{"src": 1, "dst": 2}, {"src": 2, "dst": 3}]
    table(spark, "edge_arrivals", arrivals).write.option(
        "maxRecordsPerFile", 1
    ).parquet(f"{tmp_path}/feed")
    main(
        [
            "stream-components",
            f"{tmp_path}/feed",
            f"{tmp_path}/out",
            "--files-per-batch",
            "1",
        ],
        spark,
    )
    assert len(list((tmp_path / "out/table").glob("v*"))) == 2
