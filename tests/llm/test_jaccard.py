import random
from itertools import combinations

import numpy as np
import pytest

from linkscope.llm import point_join
from linkscope.llm.count_tree import CountTree, is_similar
from linkscope.llm.jaccard import (
    drop_near_duplicates,
    similarity_components,
    similarity_groups,
)
from linkscope.llm.point_join import SimilarityConfig
from tests.llm.support import (
    make_documents_df,
    random_sentence,
    with_clashing_columns,
    split_words,
)
from tests.support import sort_rows, rows, reference_labels


def reference_groups(records, shingle_size=5, threshold_percent=80):
    """Compute the expected similarity groups with a brute-force pairwise Jaccard comparison."""
    tokenized_texts = [split_words(text, lower=True) for _, text in records]
    shingle_sets = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
        for words in tokenized_texts
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a]
        and 100 * len(shingle_sets[a] & shingle_sets[b])
        >= threshold_percent * len(shingle_sets[a] | shingle_sets[b])
    ]
    labels = reference_labels(edges + [(row, row) for row in range(len(shingle_sets))])
    ids_by_label = {label: [] for label in labels.values()}
    for row, (doc_id, _) in enumerate(records):
        ids_by_label[labels[row]] += [] if doc_id is None else [doc_id]
    degrees = np.bincount(
        np.array(edges, int).ravel(), minlength=len(shingle_sets)
    ).tolist()
    return sort_rows(
        (
            doc_id,
            len(shingle_sets[row]),
            min(ids_by_label[labels[row]], default=None),
            degrees[row],
        )
        for row, (doc_id, _) in enumerate(records)
    )


def make_edge_case_corpus():
    """Build records with near-duplicate clusters, templates, sliding windows, exact duplicates and edge cases."""
    rng, texts = random.Random(0), []
    for cluster, cluster_size in enumerate((70, 12, 5, 2, 2)):
        for member in range(cluster_size):
            words = random_sentence(cluster, 90).split()
            for _ in range(rng.randint(0, 3)):
                position = rng.randrange(len(words))
                words[position : position + rng.randint(0, 2)] = rng.choice(
                    [[], ["the"], [f"own{member}"]]
                )
            texts.append(" ".join(words))
    texts += [f"{random_sentence(10, 50)} order {i}" for i in range(50)]
    texts += [
        f"{random_sentence(11, 44)} {random_sentence(100 + i, 7)}" for i in range(20)
    ]
    texts += [random_sentence(12, 44)] + [
        f"{random_sentence(12, 44)} {random_sentence(200 + i, 7)}" for i in range(6)
    ] * 2
    texts += [
        " ".join(random_sentence(13, 200).split()[start : start + 49])
        for start in range(0, 100, 5)
    ]
    texts += [random_sentence(14)] * 60 + [
        random_sentence(14).upper().replace(" ", "\t\n"),
        random_sentence(15),
    ]
    texts += [
        None,
        None,
        "",
        " ",
        "one",
        "ONE",
        "one two",
        "two one",
        "É",
        "é",
        "a a a a a",
        "a a a a a a a",
    ]
    ids = rng.sample(range(-100, 1000), len(texts))
    edge_cases = [
        (None, random_sentence(14)),
        (None, random_sentence(16)),
        (None, random_sentence(16)),
        (None, None),
    ]
    edge_cases += [(ids[0], random_sentence(17)), (ids[1], texts[1])]
    return [*zip(ids, texts), *edge_cases]


def make_near_duplicate(seed, num_edits, original=random_sentence(0, 250)):
    """Return ``original`` with ``num_edits`` random words replaced by a token unique to ``seed``."""
    words = original.split()
    edit_positions = random.Random(seed).sample(range(len(words)), num_edits)
    return " ".join(
        f"own{seed}" if i in edit_positions else word for i, word in enumerate(words)
    )


def test_groups_and_degrees_match_brute_force(spark):
    long_text = random_sentence(20, 40_000)
    records = [
        *make_edge_case_corpus(),
        (2000, long_text),
        (2001, f"{long_text} more"),
        (2002, long_text[: len(long_text) // 2]),
    ]
    assert rows(
        similarity_groups(with_clashing_columns(make_documents_df(spark, records)))
    ) == reference_groups(records)


def test_small_pages_and_custom_threshold_match_brute_force(spark, large_data_plans):
    records = make_edge_case_corpus()
    config = SimilarityConfig(
        words=3, percent=70, groups=4, page_points=8, page_shingles=1024
    )
    assert rows(
        similarity_groups(make_documents_df(spark, records), config)
    ) == reference_groups(records, 3, 70)


@pytest.mark.parametrize(
    "edits", [2, 4], ids=["all linked to each other", "all linked to the original"]
)
def test_skips_pairwise_comparisons_within_near_duplicate_cluster(
    spark, monkeypatch, edits
):
    records = [(i, make_near_duplicate(i, edits)) for i in range(300)] + [
        (300, random_sentence(0, 250)),
        (301, make_near_duplicate(301, 6)),
    ]
    page_pair_dfs = []
    original_page_pairs = point_join._page_pairs
    monkeypatch.setattr(
        point_join,
        "_page_pairs",
        lambda *args: page_pair_dfs.append(original_page_pairs(*args))
        or page_pair_dfs[-1],
    )
    docs = make_documents_df(spark, records)
    config = SimilarityConfig(page_points=4)
    expected = reference_groups(records)
    if edits == 2:
        assert rows(similarity_groups(docs, config)) == expected
    else:
        assert rows(drop_near_duplicates(docs, config).select("doc_id")) == sorted(
            {row[2:3] for row in expected}
        )
    # Of about 75 pages in a block, only the one with the heavily edited outlier is compared with the others.
    assert set(rows(page_pair_dfs[0].select("low"))) == {(0,)}


def test_hub_based_components_match_brute_force(spark):
    variants = [
        make_near_duplicate(i, 3 + i % 3, random_sentence(30, 250)) for i in range(150)
    ]
    records = [*make_edge_case_corpus(), *enumerate(variants, 3000)]
    components_df = similarity_components(
        with_clashing_columns(make_documents_df(spark, records)),
        SimilarityConfig(page_points=8),
    )
    assert rows(components_df) == [row[:3] for row in reference_groups(records)]


def test_page_pair_count_scales_linearly_for_loosely_similar_cluster(
    spark, monkeypatch
):
    page_pair_counts = []
    original_linked = point_join._linked

    def linked_spy(points, pages, page_pairs, similarity):
        page_pair_counts[-1] += page_pairs.count()
        return original_linked(points, pages, page_pairs, similarity)

    monkeypatch.setattr(point_join, "_linked", linked_spy)
    for size in (2000, 4000):
        page_pair_counts.append(0)
        cluster_df = make_documents_df(
            spark, [(i, make_near_duplicate(i, 4)) for i in range(size)]
        )
        assert similarity_components(cluster_df).count() == size
    assert page_pair_counts[1] <= 2.2 * page_pair_counts[0]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    representatives = [
        (1, random_sentence(0)),
        (4, random_sentence(1)),
        (None, random_sentence(2)),
        (5, None),
        (6, ""),
        (6, ""),
        (2, random_sentence(3)),
    ]
    duplicates = [
        (1, random_sentence(0)),
        (2, f"{random_sentence(0)} more"),
        (None, random_sentence(1)),
        (None, random_sentence(2)),
    ]
    deduplicated_df = drop_near_duplicates(
        with_clashing_columns(make_documents_df(spark, representatives + duplicates))
    )
    expected_df = with_clashing_columns(make_documents_df(spark, representatives))
    assert (deduplicated_df.dtypes, rows(deduplicated_df)) == (
        expected_df.dtypes,
        rows(expected_df),
    )


def test_empty_input_returns_no_rows(spark):
    assert rows(similarity_groups(make_documents_df(spark, []))) == []


@pytest.mark.parametrize("points", [1, 8, 9, 300])
def test_count_tree_search_matches_brute_force_bound_check(points):
    rng = np.random.default_rng(points)
    counts = rng.integers(0, 12, (points, 4))
    sizes = counts.sum(axis=1) + rng.integers(0, 3, points)
    candidate_mask = is_similar(
        np.minimum(counts[:, None], counts).sum(axis=2), sizes[:, None] + sizes, 80
    )
    assert sorted(zip(*CountTree(counts, sizes).search(counts, sizes, 80))) == sorted(
        zip(*np.nonzero(candidate_mask))
    )
