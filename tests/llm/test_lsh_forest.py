"""Test the LSH forest against a brute-force pairwise comparison. All texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from linkscope.llm import lsh_forest
from linkscope.llm.lsh_forest import (
    find_duplicate_clusters,
    keep_cluster_representatives,
)
from linkscope.llm.minhash import LSHForestConfig, leaf_pairs
from linkscope.storage.scratch import store
from tests.llm.support import (
    make_documents_df,
    random_sentence,
    with_clashing_columns,
    split_words,
)
from tests.support import sort_rows, rows, reference_labels


def reference_classes(records, forest):
    shingle_sets = {}
    for doc_id, text in records:
        words = split_words(text, lower=True)
        starts = range(max(len(words) - forest.words + 1, bool(words)))
        shingle_sets[doc_id] = {
            tuple(words[start : start + forest.words]) for start in starts
        }
    edges = [
        (a, b)
        for a, b in combinations(shingle_sets, 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= forest.percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    labels = reference_labels(edges + [(doc_id, doc_id) for doc_id in shingle_sets])
    return sort_rows(
        (doc_id, len(shingle_sets[doc_id]), labels[doc_id], labels[doc_id] == doc_id)
        for doc_id, _ in records
    )


def make_near_duplicate(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}x{position}"
    return " ".join(words)


def make_near_duplicate_corpus():
    """Build near-threshold variants linked only via their original, a chain of edits, and texts sharing a passage."""
    texts = [
        make_near_duplicate(random_sentence("star", 100), 3 + seed % 5, seed)
        for seed in range(150)
    ] + [random_sentence("star", 100)]
    texts.append(random_sentence("chain", 80))
    for seed in range(60):
        texts.append(make_near_duplicate(texts[-1], 3 + seed % 3, seed))
    texts += [
        f"{random_sentence('passage', 60)} {random_sentence(seed, 1 + seed % 20)}"
        for seed in range(100)
    ]
    random.Random(0).shuffle(texts)
    return list(enumerate(texts))


def test_duplicate_clusters_match_brute_force(spark):
    forest = LSHForestConfig(words=2)
    assert rows(
        find_duplicate_clusters(
            make_documents_df(spark, make_near_duplicate_corpus()), forest
        )
    ) == reference_classes(make_near_duplicate_corpus(), forest)


def test_small_leaves_pages_and_batches_match_brute_force(
    spark, large_data_plans, configure
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": 50})
    forest = LSHForestConfig(
        words=3, percent=70, extra_depth=2, leaf_sets=2, page_sets=9
    )
    assert rows(
        find_duplicate_clusters(
            make_documents_df(spark, make_near_duplicate_corpus()), forest
        )
    ) == reference_classes(make_near_duplicate_corpus(), forest)


def test_verifies_few_candidate_pairs_per_document_in_large_cluster(spark, monkeypatch):
    candidate_counts = []
    original_confirmed = lsh_forest._confirmed

    def confirmed_spy(pairs, *args):
        candidate_counts.append(pairs.rows)
        return original_confirmed(pairs, *args)

    monkeypatch.setattr(lsh_forest, "_confirmed", confirmed_spy)
    records = [
        (seed, make_near_duplicate(random_sentence(0, 250), 4, seed))
        for seed in range(3000)
    ]
    clusters_df = find_duplicate_clusters(
        make_documents_df(spark, records), LSHForestConfig(words=2)
    )
    assert rows(clusters_df.groupBy("component_id").count()) == [(0, 3000)]
    assert sum(candidate_counts) < 4 * len(records)


def test_handles_edge_case_rows(spark):
    long_text = random_sentence("long", 60_000)
    records = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, "One"),
        (5, "oNE\t"),
        (5, "oNE\t"),
        (6, "É"),
        (7, "é"),
    ]
    records += [
        (8, long_text),
        (9, make_near_duplicate(long_text, 500, 0)),
        (10, "a b c d e"),
        (11, "a b c d e f"),
        (12, "a b c d"),
    ]
    forest = LSHForestConfig(words=2)
    docs = with_clashing_columns(
        make_documents_df(spark, [*records, (None, "one"), (None, "alone")])
    )
    assert rows(find_duplicate_clusters(docs, forest)) == [
        *reference_classes(records, forest),
        (None, 1, 4, False),
        (None, 1, None, True),
    ]
    deduplicated_df = keep_cluster_representatives(docs, forest)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df.select("doc_id")) == [
        (doc_id,) for doc_id in (1, 2, 3, 4, 6, 7, 8, 10, 12, None)
    ]


def test_empty_input_returns_no_rows(spark):
    assert rows(find_duplicate_clusters(make_documents_df(spark, []))) == []


@given(
    st.lists(st.tuples(*4 * [st.integers(0, 1)]), min_size=1, max_size=30),
    st.integers(2, 5),
)
def test_leaves_use_shortest_prefix_within_size_limit(paths, max_leaf_size):
    paths.sort()

    def find_leaf(path):
        prefixes = (path[:depth] for depth in range(1, 5))
        return next(
            (
                prefix
                for prefix in prefixes
                if sum(other[: len(prefix)] == prefix for other in paths)
                <= max_leaf_size
            ),
            None,
        )

    expected = {
        (a, b)
        for a, b in combinations(range(len(paths)), 2)
        if (find_leaf(paths[a]) and find_leaf(paths[a]) == find_leaf(paths[b]))
        or (b == a + 1 and paths[a][0] == paths[b][0])
    }
    path_matrix = np.array(paths)
    assert (
        set(zip(*leaf_pairs(path_matrix[:, 0], path_matrix[:, 1:], max_leaf_size)))
        == expected
    )


def test_region_depth_is_maximum_allowed_by_threshold():
    assert (
        LSHForestConfig().region_depth,
        LSHForestConfig(trees=64).region_depth,
        LSHForestConfig(percent=50).region_depth,
    ) == (5, 8, 1)
    with pytest.raises(ValueError, match="cannot find"):
        LSHForestConfig(percent=10)


def test_tile_output_is_not_quadratic_in_cluster_size(spark, monkeypatch):
    output_row_counts = []
    original_map_groups = lsh_forest.map_groups

    def map_groups_spy(*args, **kwargs):
        result = store(original_map_groups(*args, **kwargs))
        output_row_counts.append(result.rows)
        return result.frame

    monkeypatch.setattr(lsh_forest, "map_groups", map_groups_spy)
    # Similarity between the two clusters is just below the threshold, so sketches alone cannot separate them.
    originals = [
        f"{random_sentence('shared', 178)} {random_sentence(side, 22)}"
        for side in ("left", "right")
    ]
    records = [(seed, f"{originals[seed % 2]} own{seed}") for seed in range(600)]
    forest = LSHForestConfig(words=2)
    assert rows(
        find_duplicate_clusters(make_documents_df(spark, records), forest)
    ) == reference_classes(records, forest)
    assert 0 < sum(output_row_counts) < forest.trees * len(records)
