from linkscope.limits import BUCKET_ROWS
from linkscope.operators.rows import create_local_df
from linkscope.storage.keyed_table import KeyedTable
from tests.support import sort_rows, rows


def test_read_applies_small_delta_with_broadcast_anti_join(
    spark, tmp_path, configure, capsys
):
    configure({BUCKET_ROWS.key: 10})
    table = KeyedTable(spark, str(tmp_path), "key BIGINT, value BIGINT", ["key"])
    table.upsert(spark.range(30).selectExpr("nullif(id, 0) AS key", "id AS value"))
    changes = [(None, -1, False), (1, -2, False), (2, None, True), (30, 30, False)]
    table.upsert(
        create_local_df(spark, changes, "key BIGINT, value BIGINT, deleted BOOLEAN")
    )
    assert rows(table.read()) == sort_rows(
        [(None, -1), (1, -2), *((key, key) for key in range(3, 31))]
    )
    table.read().explain()
    assert any(
        "BroadcastHashJoin" in line and "LeftAnti" in line
        for line in capsys.readouterr().out.splitlines()
    )
