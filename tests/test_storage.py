from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PySparkException

from linkscope.limits import BUCKET_ROWS
from linkscope.operators.rows import create_local_df
from linkscope.storage import files, keyed_table, scratch
from linkscope.storage.keyed_table import KeyedTable
from linkscope.storage.scratch import save, scratch_path, scratch_scope, store
from tests.support import rows

SCHEMA = "key STRING, value INT"


def get_input_paths(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    path = scratch_path(spark)
    assert path.startswith(
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(cluster_session)


def test_store_computes_totals_and_discard_preserves_explicit_path(spark, tmp_path):
    temporary = store(spark.range(5), total="sum(id)")
    persistent = store(spark.range(0), f"{tmp_path}/kept")
    assert (temporary.rows, temporary.totals, persistent.rows) == (5, {"total": 10}, 0)
    temporary.discard()
    persistent.discard()
    assert not any(path.exists() for path in get_input_paths(temporary.frame))
    assert rows(persistent.frame) == [] and (tmp_path / "kept").exists()


def test_task_retry_does_not_double_count_rows(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 100})

    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 5 and TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("a loss made up for the test")
            yield batch

    stored = store(
        spark.range(4_000, numPartitions=4).mapInArrow(
            fail_on_first_attempt, "id BIGINT"
        )
    )
    assert (
        stored.rows == stored.frame.count() == stored.frame.distinct().count() == 4_000
    )


def test_scratch_scope_deletes_only_its_own_scratch_tables(spark, tmp_path):
    before_df = save(spark.range(1))
    with scratch_scope(spark):
        scoped_df = save(spark.range(1))
        output_df = save(spark.range(1), f"{tmp_path}/out")
    after_df = save(spark.range(1))
    assert [
        get_input_paths(df)[0].exists()
        for df in (before_df, scoped_df, output_df, after_df)
    ] == [True, False, True, True]


def test_save_does_not_overwrite_existing_output(spark, tmp_path):
    save(spark.range(1), f"{tmp_path}/out")
    with pytest.raises(AnalysisException, match="already exists"):
        save(spark.range(2), f"{tmp_path}/out")


def test_read_returns_latest_row_per_key_before_and_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    assert not table.exists() and rows(table.read()) == []
    expected = {}
    for updates in [
        {"a": 1, "b": 1, None: 1},
        {"a": None},
        {None: 3, "c": 3},
        {"b": 4},
    ]:
        table.upsert(create_local_df(spark, list(updates.items()), SCHEMA))
        expected |= updates
        assert sorted(rows(table.read()), key=str) == sorted(expected.items(), key=str)
    assert table.history().count() == 5
    assert rows(
        table.read(only=create_local_df(spark, [("b",), ("z",)], "key STRING"))
    ) == [("b", 4)]


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(create_local_df(spark, [("0", 1)], SCHEMA))
    failing_df = spark.range(8).selectExpr(
        "string(id) AS key", "if(id < 7, 2, raise_error('lost')) AS value"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(failing_df)
    assert rows(table.read()) == [("0", 1)]
    table.upsert(create_local_df(spark, [("0", 3)], SCHEMA))
    assert rows(table.read()) == [("0", 3)]


def test_totals_are_recomputed_when_metrics_event_is_lost(spark, monkeypatch):
    monkeypatch.setattr(scratch, "_has_arrived", lambda _: False)
    stored = store(spark.range(5), total="sum(id)")
    assert (stored.rows, stored.totals) == (5, {"total": 10})


def test_lookup_accesses_few_paths_and_rows_after_many_upserts(
    spark, tmp_path, configure, monkeypatch
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])

    configure({BUCKET_ROWS.key: 900, "spark.sql.shuffle.partitions": 1})
    open_table().upsert(
        spark.range(50_000, numPartitions=1).selectExpr(
            "string(id) AS key", "-1 AS value"
        )
    )
    for batch_id in range(70):
        open_table().upsert(
            create_local_df(spark, [(str(batch_id % 50), batch_id)], SCHEMA)
        )
    assert rows(open_table().read().filter("value >= 0").select("value")) == [
        (batch_id,) for batch_id in range(20, 70)
    ]

    accessed_paths = []
    original_resolve = files.resolve
    monkeypatch.setattr(
        files,
        "resolve",
        lambda session, path: accessed_paths.append(path)
        or original_resolve(session, path),
    )
    history_df = open_table().history(
        near=create_local_df(spark, [("777",)], "key STRING")
    )
    assert len(accessed_paths) <= 16
    assert ("777", -1) in history_df.collect()
    scan = history_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 0 < scan.metrics().apply("numOutputRows").value() <= 1_100


def test_index_lookup_reflects_updates_and_deletes_after_partial_compaction(
    spark, tmp_path, configure, monkeypatch
):
    monkeypatch.setattr(keyed_table, "COMPACT_AFTER", 2)
    configure({BUCKET_ROWS.key: 10})
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], indexes=[["value"]])
    table.upsert(
        spark.range(90).selectExpr("string(id) AS key", "least(id div 3, 20) AS value")
    )
    table.upsert(
        create_local_df(
            spark, [("3", 1, True), ("4", 2, False)], f"{SCHEMA}, deleted BOOLEAN"
        )
    )
    table.upsert(create_local_df(spark, [("89", 1)], SCHEMA))
    assert len(list(tmp_path.glob("v*/_by_value"))) == 1
    assert rows(table.read(only=spark.range(1, 2).toDF("value"))) == [
        ("5", 1),
        ("89", 1),
    ]
    assert table.read(only=spark.range(20, 22).toDF("value")).count() == 29
    assert table.read().count() == 89
