"""Test that the per-token cost of training and scoring stays low. All tokens are synthetic."""

from unittest.mock import patch

import numpy as np
import pytest

from linkscope.llm.maxent import (
    FEATURES,
    WEIGHT_UNIT,
    WIDTH,
    Trainer,
    HierarchicalSoftmax,
    Unigrams,
    build_context_windows,
)
from linkscope.llm.model_shards import ShardLayout


def make_untrained_model():
    return HierarchicalSoftmax(
        Unigrams(np.array([100]), np.array([15])),
        np.zeros((2**12, WIDTH), np.int8),
        FEATURES,
    )


def random_tokens(vocab_size, num_tokens):
    return build_context_windows(
        np.random.default_rng(0).integers(0, vocab_size, num_tokens),
        np.array([num_tokens]),
        3,
    )


def compute_gradient(softmax, *batches):
    gradient_terms = np.zeros((2, *softmax.weights.shape), np.float32)
    for tokens in batches:
        softmax.add_gradient(tokens, np.ones(tokens.shape[1]), *gradient_terms)
    return gradient_terms


def test_full_batch_gradient_uses_few_blocks_and_matches_mini_batches():
    softmax = make_untrained_model()
    tokens = random_tokens(15, 30_000)
    with patch.object(softmax, "_factors", wraps=softmax._factors) as factors_spy:
        full_batch_gradient = compute_gradient(softmax, tokens)
    assert factors_spy.call_count <= 4
    np.testing.assert_allclose(
        full_batch_gradient,
        compute_gradient(softmax, *np.split(tokens, 100, axis=1)),
        rtol=1e-5,
    )


def test_shard_assignment_looks_up_counts_only_for_frequent_context_words():
    unigrams = Unigrams(np.array([200_000, 40]), np.array([1, 999]))
    tokens = random_tokens(1000, 100_000)
    with patch.object(unigrams, "masses", wraps=unigrams.masses) as masses_spy:
        shards = ShardLayout(unigrams, FEATURES, 2**16, 10).shards_of(tokens)
    assert sum(len(call.args[0]) for call in masses_spy.call_args_list) < 1000
    assert len(set(shards[tokens[1] == 7])) == 1 < len(set(shards[tokens[1] == 0]))


@pytest.mark.parametrize("rate", [0.7, 2.0, 15.0, 100.0])
def test_weight_update_is_rounded_and_clipped_without_overflow(rate):
    softmax = make_untrained_model()
    tokens = random_tokens(3, 5000)
    softmax.weights[:] = np.random.default_rng(1).integers(
        -64, 65, softmax.weights.shape
    )
    observed, expected = compute_gradient(softmax, tokens)
    update = (
        (observed - expected) / (2.5 + (observed + expected)) * (rate / 2 / WEIGHT_UNIT)
    )
    expected_weights = (softmax.weights + np.rint(update)).clip(-64, 64)
    Trainer(softmax, rate, 5.0).step(tokens, np.ones(5000))
    assert (softmax.weights == expected_weights).all()
