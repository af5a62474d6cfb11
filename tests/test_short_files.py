"""Tests for whole-file reads of small files when the file count is high. All data, valid or corrupt, is synthetic."""

import gzip

import pytest

from linkscope.operators.events.applications import HISTORY_KINDS
from linkscope.operators.events.parsing import prefilter_lines
from linkscope.sources.event_logs import read_event_log
from linkscope.sources.lines import read_lines
from tests.support import rows, write_files

EDGE_CASE_FILES = {
    "empty.txt": b"",
    "blank.txt": b"\n\n",
    "mark.txt": b"\xef\xbb\xbf",
    "marked.csv": b"\xef\xbb\xbfa\n\xef\xbb\xbfb\n",
    "returns.log": b"a\r\nb\rc\r\r\n\r\nlast\r",
    "damaged.json": b"\xff\xfe\n\xc3\n\xc3\xa9\x00\n",
    "é 1%+": "é\n\n😀".encode(),
    "packed 1%.gz": gzip.compress(b"a\nb\n"),
    "parts/part-00001-a.txt": b"first\n",
    "parts/part-00002-a.txt": b"long" * 2**19 + b"\nmiddle\n",
    "parts/part-00010-a.txt": b"last\n",
}


def write_many_files(spark, directory):
    file_ids = range(40 * spark.sparkContext.defaultParallelism)
    write_files(
        directory, {f"many/log-{file_id}.json": [str(file_id)] for file_id in file_ids}
    )
    return file_ids


def test_reads_small_logs_in_order_without_text_scan(spark, tmp_path, capsys):
    file_ids = write_many_files(spark, tmp_path)
    lines_df = read_event_log(spark, str(tmp_path))
    lines_df.explain()
    assert "FileScan text" not in capsys.readouterr().out
    assert [
        (row.app_id, row.line) for row in lines_df.orderBy("position").collect()
    ] == [("many", str(file_id)) for file_id in file_ids]


@pytest.mark.parametrize("more", [{}, {"[a]*.gz": gzip.compress(b"c\n")}])
def test_read_lines_output_is_independent_of_file_count(spark, tmp_path, more):
    def read_line_hashes():
        lines_df = read_lines(spark, str(tmp_path)).filter(
            "NOT startswith(file_name, 'many/')"
        )
        hashes_df = lines_df.selectExpr("file_name", "position.*", "md5(line)")
        return [
            (name, part, line_hash) for name, part, *_, line_hash in rows(hashes_df)
        ]

    (tmp_path / "parts").mkdir()
    for name, content in (EDGE_CASE_FILES | more).items():
        (tmp_path / name).write_bytes(content)
    baseline = read_line_hashes()
    write_many_files(spark, tmp_path)
    assert len(baseline) == 20 + len(more) and read_line_hashes() == baseline


def test_whole_file_read_raises_on_undecodable_log(spark, tmp_path):
    write_many_files(spark, tmp_path)
    (tmp_path / "many/eventlog.json").write_bytes(gzip.compress(b"{}\n"))
    with pytest.raises(Exception, match="cannot decode the event log"):
        read_event_log(spark, str(tmp_path)).collect()


def test_prefilter_matches_all_event_names_in_one_pass(spark, tmp_path, capsys):
    event_names = [kind.name for kind in HISTORY_KINDS]
    expected = [*(f'"{name}"' for name in event_names), r"\u0053park"]
    log_dir = write_files(
        tmp_path, {"log": [*expected, "SparkListenerTaskEnd", "JobEnd", "a.b", "axb"]}
    )
    lines_df = spark.read.text(log_dir).toDF("line")
    filtered_df = prefilter_lines(lines_df, *event_names)
    filtered_df.explain()
    assert "Contains(value,Spark" not in capsys.readouterr().out
    assert [line for line, in rows(filtered_df)] == sorted(expected)
    assert [line for line, in rows(prefilter_lines(lines_df, "a.b", "TaskEnd"))] == [
        "SparkListenerTaskEnd",
        expected[-1],
        "a.b",
    ]


def test_extracts_file_name_before_exploding_lines(spark, tmp_path, capsys):
    file_ids = write_many_files(spark, tmp_path)
    lines_df = read_lines(spark, str(tmp_path))
    lines_df.explain()
    per_line_plan, _, per_file_plan = capsys.readouterr().out.partition("Generate")
    assert "regexp_extract" in per_file_plan and "regexp_extract" not in per_line_plan
    assert rows(lines_df.drop("position")) == sorted(
        (f"many/log-{file_id}.json", str(file_id)) for file_id in file_ids
    )
