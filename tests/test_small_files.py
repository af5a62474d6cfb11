"""Tests that many small files are packed into a small number of read tasks."""

import pytest
from pyspark.sql import functions as F

from linkscope.session import clone_session
from linkscope.sources.csv_records import read_records
from linkscope.sources.lines import read_lines, scan_whole_files
from tests.support import rows, write_files


@pytest.fixture
def numbers(spark, tmp_path):
    file_ids = range(100 * spark.sparkContext.defaultParallelism)
    write_files(tmp_path, {f"{file_id}.csv": [str(file_id)] for file_id in file_ids})
    return [(file_id,) for file_id in file_ids]


def test_read_records_packs_small_files_into_few_partitions(spark, tmp_path, numbers):
    records_df = read_records(spark, str(tmp_path))
    assert rows(records_df.selectExpr("int(cells[0])")) == numbers
    assert len(records_df.inputFiles()) <= 2 * spark.sparkContext.defaultParallelism


def test_read_lines_packs_small_files_into_few_partitions(spark, tmp_path, numbers):
    lines_df = read_lines(spark, str(tmp_path))
    assert (
        rows(lines_df.filter("file_name = line || '.csv'").selectExpr("int(line)"))
        == numbers
    )
    assert lines_df.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism


def test_whole_file_scan_puts_large_files_in_separate_partitions(
    spark, tmp_path, numbers
):
    for name in "abc":
        (tmp_path / f"{name}.lz4").write_bytes(bytes(9 * 2**20))
    session = clone_session(spark, {"spark.sql.files.minPartitionNum": 1})
    large_files_df = scan_whole_files(session, str(tmp_path), F.lit(True)).filter(
        "length(content) > 1000"
    )
    assert large_files_df.select(F.spark_partition_id()).distinct().count() == 3
