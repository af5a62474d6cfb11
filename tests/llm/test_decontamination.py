import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkscope.llm.decontamination import MatchConfig, drop_leaks, find_leaks
from linkscope.llm.edit_distance import best_match
from linkscope.llm.tables import SCHEMAS
from linkscope.operators.rows import create_local_df
from tests.llm.support import make_documents_df, random_sentence, with_clashing_columns
from tests.support import rows


def make_benchmark_df(spark, items):
    return with_clashing_columns(create_local_df(spark, items, SCHEMAS["benchmark"]))


def reference_match(pattern, text):
    """Return the minimum substring edit distance and its earliest end position, using dynamic programming."""
    column = list(range(len(pattern) + 1))
    best = len(pattern), 0
    for end, token in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_token in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_token != token),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        best = min(best, (column[-1], end))
    return best


@settings(deadline=None, database=None)
@given(st.text("abc", min_size=1, max_size=150), st.text("abc", max_size=200))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert best_match(pattern, text) == reference_match(pattern, text)


@pytest.mark.parametrize("block_words", [120, 10_000])
def test_finds_all_matches_within_max_edit_distance(spark, block_words):
    rng = random.Random(0)
    items = [rng.choices("abc", k=1 + i % 18) for i in range(29)]
    texts = [rng.choices("abc", k=rng.randint(0, 60)) for _ in range(80)]
    expected = [
        (doc_id, item_id, len(item), *match)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        if (match := reference_match(item, text))[0] <= len(item) // 5
    ]
    docs, benchmark = (
        list(enumerate(map(" ".join, word_lists))) for word_lists in (texts, items)
    )
    assert len(expected) > 100
    leaks_df = find_leaks(
        make_documents_df(spark, docs),
        make_benchmark_df(spark, benchmark),
        MatchConfig(block_words=block_words),
    )
    assert rows(leaks_df) == expected


def test_handles_edge_case_documents_and_benchmark_items(spark, either_plan):
    question = "Où est l'été? Here, it is not."
    items = [
        (1, question),
        (1, question),
        (None, question),
        (2, None),
        (3, ""),
        (4, "it is"),
        (5, "天地玄黄宇宙洪荒"),
    ]
    contaminated = [
        (10, "OÙ EST L’ÉTÉ\nhere it — is not"),
        (None, question),
        (11, f"{random_sentence(0, 80_000)} {question}"),
    ]
    contaminated += [(12, "说天地玄黄宇宙洪荒。")] * 2
    clean = [
        (10, "the same id, and is it clean"),
        (None, None),
        (13, ""),
        (14, random_sentence(1)),
        (14, random_sentence(1)),
    ]
    docs_df = with_clashing_columns(make_documents_df(spark, contaminated + clean))
    benchmark_df = make_benchmark_df(spark, items)
    assert set(rows(find_leaks(docs_df, benchmark_df))) == {(12, 5, 8, 0, 9)} | {
        (doc_id, item_id, num_words, 0, end - trailing_words)
        for doc_id, end in ((10, 8), (None, 8), (11, 80_008))
        for item_id, num_words, trailing_words in ((1, 8, 0), (None, 8, 0), (4, 2, 1))
    }
    assert rows(drop_leaks(docs_df, benchmark_df)) == rows(
        with_clashing_columns(make_documents_df(spark, clean))
    )


def test_handles_empty_documents_or_benchmark(spark):
    assert (
        rows(
            find_leaks(
                make_documents_df(spark, []),
                make_benchmark_df(spark, [(1, random_sentence(0))]),
            )
        )
        == []
    )
    assert rows(
        drop_leaks(
            make_documents_df(spark, [(1, random_sentence(0))]),
            make_benchmark_df(spark, []),
        ).select("doc_id")
    ) == [(1,)]
