import math
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linkscope.llm.batches import hash_words
from linkscope.llm.language_model import (
    TrainingConfig,
    read_model,
    score_documents,
    train_language_model,
    write_model,
)
from linkscope.llm.maxent import (
    FEATURES,
    WEIGHT_UNIT,
    WIDTH,
    HierarchicalSoftmax,
    Unigrams,
    argsort_high_bits,
    build_context_windows,
)
from linkscope.llm.model_shards import ShardLayout
from tests.llm.support import (
    make_documents_df,
    random_sentence,
    with_clashing_columns,
    split_words,
)
from tests.support import sort_rows, rows

SMALL_TRAINING_CONFIG = TrainingConfig(hash_bits=12, steps=2)


def random_model(vocab_size):
    rng = np.random.default_rng(0)
    counts = np.sort(rng.integers(1, 50, vocab_size))[::-1]
    unigrams = Unigrams(
        *(values[::-1] for values in np.unique(counts, return_counts=True))
    )
    return (
        HierarchicalSoftmax(
            unigrams, rng.integers(-7, 8, (64, WIDTH), np.int8), FEATURES
        ),
        np.append(counts, 0) + 1.0,
    )


def make_lagged_repeat_text(seed):
    """Generate text in which every second word is determined by the word three positions earlier."""
    rng = random.Random(seed)
    choices = [rng.randrange(20) for _ in range(150)]
    return " ".join(
        f"ask{current} echo{previous}"
        for previous, current in zip(choices, choices[1:])
    )


def make_frequent_word_texts(num_words, frequency):
    """Generate texts that fill ``num_words`` vocabulary ranks with words occurring ``frequency`` times each."""
    return [" ".join(f"common{i}" for i in range(num_words))] * frequency


def score_texts(spark, model, texts):
    return [
        row[4]
        for row in rows(
            score_documents(make_documents_df(spark, list(enumerate(texts))), model)
        )
    ]


@pytest.mark.parametrize("words", [0, 5, 15, 16, 240, 250, 3000, 300_000])
def test_next_word_probabilities_sum_to_one(words):
    softmax, masses = random_model(words)
    sequences = np.array([(0, words // 2, words, rank) for rank in range(words + 1)])
    gains = softmax.gains(
        build_context_windows(sequences.ravel(), np.full(len(sequences), 4), 3)
    )[3::4]
    assert 10**gains @ masses / masses.sum() == pytest.approx(1, abs=1e-5)


def test_gradient_matches_finite_differences():
    softmax, _ = random_model(300)
    tokens = build_context_windows(
        np.random.default_rng(1).integers(0, 301, 50), np.array([20, 1, 29]), 3
    )
    sample_weights = np.arange(50) % 3
    (observed, expected), weights = (
        np.zeros((2, 64, WIDTH), np.float32),
        softmax.weights,
    )
    softmax.add_gradient(tokens, sample_weights, observed, expected)
    perturbation = np.random.default_rng(2).integers(-1, 2, weights.shape, np.int8)

    def log_likelihood(step):
        return (
            HierarchicalSoftmax(
                softmax.unigrams, weights + step * perturbation, FEATURES
            ).gains(tokens)
            @ sample_weights
            * math.log(10)
        )

    numerical_derivative = (
        8 * (log_likelihood(1) - log_likelihood(-1))
        - log_likelihood(2)
        + log_likelihood(-2)
    ) / (12 * WEIGHT_UNIT)
    assert numerical_derivative == pytest.approx(
        ((observed - expected) * perturbation).sum(), 1e-3
    )


def test_learns_skip_gram_features_regardless_of_partitioning(spark):
    train_df = make_documents_df(
        spark, [(seed, make_lagged_repeat_text(seed)) for seed in range(300)]
    ).repartition(5)
    held_out_df = make_documents_df(
        spark,
        [
            (0, make_lagged_repeat_text(1000)),
            (1, " ".join(sorted(make_lagged_repeat_text(1000).split()))),
        ],
    )
    original, reordered = rows(
        score_documents(
            held_out_df, train_language_model(train_df, SMALL_TRAINING_CONFIG)
        )
    )
    assert original[3] == pytest.approx(reordered[3])
    assert original[4] > original[3] + 0.4 * original[1] and reordered[4] < reordered[3]
    train_df = train_df.repartition(1)
    assert rows(
        score_documents(
            held_out_df, train_language_model(train_df, SMALL_TRAINING_CONFIG)
        )
    )[0] == pytest.approx(original, 1e-4)


def test_learns_rare_context_word_order_with_broadcast_or_join(spark):
    texts = [
        *make_frequent_word_texts(9000, 31),
        *["ann bob yes", "bob ann no"] * 30,
        *["yes", "no"] * 30,
    ]
    docs = make_documents_df(spark, list(enumerate(texts)))
    scores = []
    for head_words in (2, 10_000):
        model = train_language_model(
            docs, TrainingConfig(head_words=head_words, steps=2)
        )
        scores.append(
            score_texts(
                spark, model, ["ann bob yes", "ann bob no", "bob ann no", "bob ann yes"]
            )
        )
    join_scores, broadcast_scores = scores
    assert (
        join_scores[0] > join_scores[1] + 0.5 and join_scores[2] > join_scores[3] + 0.5
    )
    assert join_scores == pytest.approx(broadcast_scores)


def test_context_disambiguates_rare_words_of_equal_frequency(spark):
    pairs = [(given, family) for given in range(12) for family in range(12)]
    texts = [
        *make_frequent_word_texts(3000, 31),
        *[f"given{i} family{i}" for i in range(12)] * 30,
    ]
    model = train_language_model(
        make_documents_df(spark, list(enumerate(texts))),
        TrainingConfig(head_words=300, steps=2),
    )
    scores = np.reshape(
        score_texts(
            spark, model, [f"given{given} family{family}" for given, family in pairs]
        ),
        (12, 12),
    )
    mismatch_scores = np.where(np.eye(12, dtype=bool), -np.inf, scores)
    assert (scores.diagonal() > mismatch_scores.max(axis=1) + 0.5).all()


def test_word_ranks_are_unique_and_weight_table_grows_with_corpus(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    config = TrainingConfig(hash_bits=13, steps=1)
    small_model, large_model = (
        train_language_model(
            make_documents_df(spark, [(0, random_sentence(0, num_words))]), config
        )
        for num_words in (10, 20_000)
    )
    assert [
        (model.layout.rows, model.weights.count())
        for model in (small_model, large_model)
    ] == [(2**12, 1), (2**13, 3)]
    ranked_words = sorted(
        large_model.vocabulary.counts.collect(),
        key=lambda row: (-row["count"], row["word"]),
    )
    assert [row["rank"] for row in ranked_words] == list(range(len(ranked_words)))


def test_word_with_one_third_of_tokens_does_not_skew_shards():
    ranks = np.random.default_rng(0).integers(-5000, 10_000, 600_000).clip(0)
    unigrams = Unigrams(np.array([200_000, 40]), np.array([1, 9999]))
    tokens = build_context_windows(ranks, np.full(2000, 300), 3)
    layout = ShardLayout(unigrams, FEATURES, 2**16, 10)
    assert np.bincount(layout.shards_of(tokens)).max() < 1.7 * 60_000
    assert (
        layout.shards_of(tokens)
        == layout.shards_of(np.vstack([ranks[::-1], tokens[1:]]))
    ).all()


def test_scores_match_token_by_token_reference(spark):
    texts = [
        f"{make_lagged_repeat_text(seed)} {random_sentence(seed)}" for seed in range(10)
    ]
    model = train_language_model(
        make_documents_df(spark, list(enumerate(texts))),
        TrainingConfig(hash_bits=10, head_words=50),
    )
    layout = model.layout
    ranks = dict(rows(model.vocabulary.counts.select("word", "rank")))
    weights_by_shard = {
        shard: np.frombuffer(
            pa.decompress(compressed, WIDTH * 2**10, "zstd"), np.int8
        ).reshape(-1, WIDTH)
        for shard, compressed in rows(model.weights)
    }

    def reference_score(text):
        score, context = 0, [-1] * 3
        for word in [*hash_words(pa.array([text]))[0].view(np.int64), 0]:
            window = np.array([[ranks.get(word, len(ranks)), *context]]).T
            softmax = HierarchicalSoftmax(
                layout.unigrams, weights_by_shard[layout.shards_of(window)[0]], FEATURES
            )
            prior = layout.unigrams.masses(window[0])[0] / layout.unigrams.mass
            score = score + math.log10(prior) + softmax.gains(window)[0]
            context = window[:3, 0]
        return score

    eval_texts = [
        texts[0],
        make_lagged_repeat_text(99),
        f"{random_sentence(3)} {random_sentence(99)}",
        "",
    ]
    replicated_df = make_documents_df(spark, list(enumerate(eval_texts))).selectExpr(
        "*", "explode(sequence(1, 3000))"
    )
    actual = rows(
        score_documents(replicated_df, model).select("doc_id", "score").distinct()
    )
    assert len(weights_by_shard) == 4 and [
        score for _, score in actual
    ] == pytest.approx(list(map(reference_score, eval_texts)), 1e-5)


def test_read_model_rejects_incompatible_format(spark, tmp_path):
    (tmp_path / "model.json").write_text('{"features": [[[1], 8192]], "head_words": 2}')
    with pytest.raises(ValueError, match="another format"):
        read_model(spark, str(tmp_path))


def test_base_scores_are_exact_for_head_tail_and_unknown_words(spark, large_data_plans):
    train_records = [
        (1, "The the THE cat\tÉ é"),
        (None, None),
        (2, ""),
        (3, "cat dog"),
        (3, "cat dog"),
        (4, random_sentence(0, 50_000)),
    ]
    eval_records = [*train_records, (5, "unheard " * 200 + "of dog")]
    counts = Counter(
        token
        for _, text in train_records
        for token in [*split_words(text, lower=True), None]
    )
    config = TrainingConfig(hash_bits=12, head_words=2, steps=2)
    model = train_language_model(
        with_clashing_columns(make_documents_df(spark, train_records)), config
    )
    actual = rows(
        score_documents(
            with_clashing_columns(make_documents_df(spark, eval_records)), model
        )
    )
    mass = counts.total() + len(counts) + 1
    for row, (doc_id, text) in zip(actual, sort_rows(eval_records), strict=True):
        token_counts = [
            counts[token] for token in [*split_words(text, lower=True), None]
        ]
        base_score = sum(math.log10((count + 1) / mass) for count in token_counts)
        assert row[:4] == (
            doc_id,
            len(token_counts),
            sum(map(bool, token_counts)),
            pytest.approx(base_score),
        )
        assert -math.inf < row[4] < 0


def test_model_write_read_round_trip_preserves_scores(spark, tmp_path):
    docs = make_documents_df(
        spark,
        [
            (seed, f"{make_lagged_repeat_text(seed)} {random_sentence(seed)}")
            for seed in range(10)
        ],
    )
    model = train_language_model(
        docs, TrainingConfig(hash_bits=10, head_words=300, steps=1)
    )
    write_model(model, str(tmp_path))
    assert rows(score_documents(docs, read_model(spark, str(tmp_path)))) == rows(
        score_documents(docs, model)
    )


def test_training_and_scoring_handle_empty_input(spark):
    model = train_language_model(make_documents_df(spark, []), SMALL_TRAINING_CONFIG)
    assert rows(
        score_documents(make_documents_df(spark, [(1, "any text")]), model)
    ) == [(1, 3, 0, 0.0, 0.0)]
    assert rows(score_documents(make_documents_df(spark, []), model)) == []


def test_context_windows_respect_text_boundaries_with_empty_texts():
    windows = build_context_windows(np.arange(1, 6), np.array([0, 1, 0, 4, 0]), 3)
    assert windows.tolist() == [
        [1, 2, 3, 4, 5],
        [-1, -1, 2, 3, 4],
        [-1, -1, -1, 2, 3],
        [-1, -1, -1, -1, 2],
    ]


@pytest.mark.parametrize("count", [0, 1, 4096])
def test_argsort_high_bits_matches_stable_argsort(count):
    keys = np.random.default_rng(0).integers(0, 50, count).astype(
        np.uint64
    ) << np.uint64(58)
    assert argsort_high_bits(keys).tolist() == np.argsort(keys, kind="stable").tolist()
