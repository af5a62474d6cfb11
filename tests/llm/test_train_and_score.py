"""Check that combined training and scoring shuffles tokens to the shards only once. All texts are synthetic."""

from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F

from linkscope.llm import model_shards
from linkscope.llm.language_model import (
    TrainingConfig,
    score_documents,
    train_and_score,
    train_language_model,
)
from linkscope.llm.maxent import (
    FEATURES,
    WIDTH,
    HierarchicalSoftmax,
    Unigrams,
    build_context_windows,
)
from tests.llm.support import make_documents_df, random_sentence
from tests.support import rows


def test_shuffles_tokens_once_and_matches_separate_training_and_scoring(spark):
    records = [
        (seed, f"{random_sentence(seed % 7, 300)} {random_sentence(seed, 60)}")
        for seed in range(20)
    ]
    docs_df = make_documents_df(
        spark, [*records, records[1], (None, "no id"), (22, None), (23, "")]
    )
    train_filter = F.col("doc_id") % 3 != 0
    config = TrainingConfig(hash_bits=10, head_words=50, steps=3)
    with patch.object(
        model_shards, "_delivered", wraps=model_shards._delivered
    ) as shuffle_spy:
        model, scores_df = train_and_score(docs_df, train_filter, config)
    # Each of the two waves shuffles twice: once to send tokens to the shards and once to return score gains.
    assert model.layout.shards > 2 and shuffle_spy.call_count == 4
    expected_model = train_language_model(docs_df.filter(train_filter), config)
    assert rows(model.weights) == rows(expected_model.weights)
    assert rows(scores_df) == rows(score_documents(docs_df, expected_model))


@pytest.mark.parametrize("learn_from", ["doc_id < 2", "doc_id = 1"])
def test_shard_larger_than_one_token_batch_is_fully_scored(spark, learn_from):
    docs_df = make_documents_df(
        spark,
        [
            (0, "la " * 1_200_000),
            (1, "la di da " * 40),
            (2, "la " * 600_000 + "di unseen"),
        ],
    )
    model, scores_df = train_and_score(
        docs_df, F.expr(learn_from), TrainingConfig(steps=2)
    )
    expected_model = train_language_model(
        docs_df.filter(learn_from), TrainingConfig(steps=2)
    )
    assert rows(model.weights) == rows(expected_model.weights)
    assert rows(scores_df) == rows(score_documents(docs_df, expected_model))


def test_shards_without_training_data_have_no_weights(spark):
    model, scores_df = train_and_score(
        make_documents_df(spark, [(1, "any text")]), F.lit(False)
    )
    assert rows(model.weights) == [] and rows(scores_df) == [(1, 3, 0, 0.0, 0.0)]


@pytest.mark.parametrize("held_bytes", [10, 1000])
def test_spooled_packets_can_be_reread_from_memory_or_disk(held_bytes):
    packets = [b"first", b"second" * 9, b"third"]
    with patch.object(
        model_shards, "_HELD_BYTES", held_bytes
    ), model_shards._spool_packets(iter(packets)) as read_packets:
        assert list(read_packets()) == list(read_packets()) == packets


def test_observed_counts_include_every_token_occurrence_in_large_input():
    rng, n_tokens = np.random.default_rng(0), 600_000
    tokens = build_context_windows(
        rng.integers(0, 15, n_tokens), np.array([n_tokens]), 3
    )
    occurrences = rng.integers(0, 4, n_tokens)
    softmax = HierarchicalSoftmax(
        Unigrams(np.array([100]), np.array([15])),
        np.zeros((2**12, WIDTH), np.int8),
        FEATURES,
    )
    observed, expected = np.zeros((2, 2**12, WIDTH), np.float32)
    softmax.add_gradient(tokens, occurrences, observed, expected)
    assert (
        observed.sum(axis=0)
        == len(FEATURES) * np.bincount(tokens[0], occurrences, WIDTH)
    ).all()
