import hashlib
import re
from collections import Counter

import pytest

from linkscope.llm.sharding import (
    assign_shards,
    build_lookup_table,
    make_shard_names,
    write_shards,
)
from tests.llm.support import (
    make_documents_df,
    get_physical_plan,
    with_clashing_columns,
)
from tests.support import rows


def test_lookup_table_is_balanced_and_independent_of_shard_order(spark):
    lookup_rows = rows(build_lookup_table(spark, make_shard_names(7), 1009))
    assert [slot for slot, _ in lookup_rows] == list(range(1009))
    assert set(Counter(shard for _, shard in lookup_rows).values()) == {144, 145}
    assert lookup_rows == rows(
        build_lookup_table(spark, make_shard_names(7)[::-1], 1009)
    )


def test_lookup_table_matches_round_robin_over_full_permutations(spark):
    names = make_shard_names(5)
    preferences = {}
    shard_by_slot = {}
    for name in names:
        offset, skip = (
            int.from_bytes(hashlib.sha256(name.encode()).digest()[start : start + 8])
            for start in (0, 8)
        )
        preferences[name] = [(offset + i * (skip % 100 + 1)) % 101 for i in range(101)]
    for name in (names * 21)[:101]:
        shard_by_slot[
            next(slot for slot in preferences[name] if slot not in shard_by_slot)
        ] = name
    assert rows(build_lookup_table(spark, names, 101)) == sorted(shard_by_slot.items())


def test_adding_a_shard_moves_few_slots_between_existing_shards(spark):
    before, after = (
        dict(rows(build_lookup_table(spark, make_shard_names(n_shards))))
        for n_shards in (20, 21)
    )
    moved_between_existing = sum(
        after[slot] not in (before[slot], "shard-00020") for slot in before
    )
    assert moved_between_existing < 0.01 * len(before)


def test_duplicate_texts_are_distributed_evenly_without_shuffle(spark):
    sharded_df = assign_shards(
        spark.range(20_000).selectExpr("id AS doc_id", "'copy' AS text"),
        make_shard_names(4),
    )
    assert not re.search(
        "Python|Arrow|RDD|hashpartitioning", get_physical_plan(sharded_df)
    )
    assert all(
        4700 < count < 5300 for _, count in rows(sharded_df.groupBy("shard").count())
    )


def test_edge_case_rows_can_be_sharded_resharded_and_written(spark, tmp_path):
    records = [
        (None, None),
        (None, "a"),
        (1, ""),
        (2, "x" * 500_000),
        (3, "twice"),
        (3, "twice"),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, records))
    sharded_df = assign_shards(
        assign_shards(docs_df, ["old"], size=2), ["a", "b", "c"], size=101
    )
    assert sharded_df.columns == [*docs_df.columns, "slot", "shard"]
    assert rows(sharded_df.drop("slot", "shard")) == rows(docs_df)
    assert len(set(rows(sharded_df.filter("doc_id = 3").select("shard")))) == 1
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert rows(spark.read.parquet(str(tmp_path / "shards"))) == rows(sharded_df)


def test_empty_input(spark):
    assert rows(assign_shards(make_documents_df(spark, []), ["a"], size=2)) == []


@pytest.mark.parametrize(
    "shards, size", [(["a"], 100), ([], 7), (["a", "b", "c"], 2), (["a"], 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_arguments(spark, shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(spark, shards, size)
