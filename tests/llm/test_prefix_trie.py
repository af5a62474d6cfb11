"""Test the prefix trie against a reference built from fully materialized prefixes. All turns are synthetic."""

import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkscope.llm.fingerprints import EMPTY_FINGERPRINT, FingerprintConfig
from linkscope.llm.prefix_trie import BRANCHES_SCHEMA, FingerprintCollision, prefix_trie
from linkscope.operators.rows import create_local_df
from tests.llm.conversations import (
    EDGE_CASE_TURNS,
    random_turns,
    sha256,
    reference_trie,
    turn_table,
)
from tests.llm.support import with_clashing_columns
from tests.support import rows


def collect_trie_nodes(spark, records, branches=(), **kwargs):
    turns_df = with_clashing_columns(turn_table(spark, records))
    return rows(
        prefix_trie(
            turns_df, create_local_df(spark, branches, BRANCHES_SCHEMA), **kwargs
        ).nodes.drop("turn_ref")
    )


@given(*3 * [st.binary(min_size=32, max_size=32)])
def test_fingerprints_form_a_monoid(a, b, c):
    product = FingerprintConfig().product
    assert product(product(a, b), c) == product(a, product(b, c))
    assert product(EMPTY_FINGERPRINT, a) == product(a, EMPTY_FINGERPRINT)


def test_branches_and_edge_case_rows_match_reference_trie(spark):
    rng = random.Random(1)
    records = (
        random_turns(1, range(60), 5, texts=("one word", "two more words"))
        + EDGE_CASE_TURNS
    )
    branches = [
        (conv_id, rng.choice([0, 1, 2, 777]), rng.randrange(7))
        for conv_id in range(0, 66, 2)
    ]
    branches += [(-7, None, 2), (900, -7, 1), (901, 777, 3)]
    assert collect_trie_nodes(spark, records, branches) == reference_trie(
        records, branches
    )


def test_paging_handles_long_conversations_long_prefixes_and_many_duplicates(
    spark, large_data_plans
):
    records = [
        (conv_id, turn, "user", f"turn {turn % 3}")
        for conv_id in (1, 2, 3)
        for turn in range(12 + 4 * conv_id)
    ]
    records += [
        (conv_id, 0, "user", "turn 0")
        for conv_id in range(-30, 60)
        if conv_id not in (1, 2, 3)
    ]
    branches = [
        (2, 3, 18),
        (4, 1, 17),
        (3, 5, 2),
        *((conv_id, 1, 2) for conv_id in range(10, 60)),
    ]
    assert collect_trie_nodes(
        spark, records, branches, hashing=FingerprintConfig(page=4)
    ) == reference_trie(records, branches)


def test_nodes_join_to_turns_on_turn_ref(spark):
    records = [
        (1, 0, "user", "a b"),
        (1, 1, "assistant", "c"),
        (2, 0, "user", "a b"),
        (3, 0, "use", "ra b"),
    ]
    trie = prefix_trie(turn_table(spark, records))
    joined_df = trie.nodes.join(trie.turns, "turn_ref").select(
        "conv_id", "depth", "text", "saved_tokens", "ends_sha256"
    )
    assert rows(joined_df) == [
        (1, 1, "a b", 2, sha256("2")),
        (1, 2, "c", 0, sha256("1")),
        (3, 1, "ra b", 0, sha256("3")),
    ]


def test_fingerprint_collision_raises_instead_of_merging_prefixes(spark):
    with pytest.raises(FingerprintCollision):
        collect_trie_nodes(
            spark,
            [(conv_id, 0, "user", str(conv_id)) for conv_id in range(9)],
            hashing=FingerprintConfig(prime=2),
        )


def test_empty_input_returns_no_nodes(spark):
    assert collect_trie_nodes(spark, []) == []
