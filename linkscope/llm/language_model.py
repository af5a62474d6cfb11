"""Train a maximum-entropy language model on a corpus, and score documents with it.

Texts are tokenized into ASCII-lowercased words, compared by 64-bit hashes, followed by one end token.
Every distinct token gets an exact count and a unique rank, in a table that grows with the corpus. A rank
identifies a word just as its hash does, in half the bytes. The most frequent words are broadcast and
the rest are joined, so frequent words never become hot join keys. The weights (see
:mod:`linkscope.llm.maxent`) are also a table, with one row per training token. They are trained in a
single pass over the training texts, using gradient steps on the executors (:mod:`linkscope.llm.model_shards`).

Null or empty text yields only the end token. Duplicate rows each count in training and get identical
scores, null ids pass through, and frequency ties are broken by word hash. Texts are never truncated.
A model trained on empty input has an empty vocabulary and scores every text 0, and empty input
produces empty output. Other columns are ignored regardless of their names.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import batched

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.batches import (
    to_list_array,
    group_sums,
    map_texts,
    group_offsets,
    slice_by_size,
    slice_text_batches,
    hash_words,
)
from linkscope.llm.documents import text_or_empty
from linkscope.llm.maxent import FEATURES, Feature, Unigrams
from linkscope.llm.model_shards import (
    GAIN_UNIT,
    ShardLayout,
    compute_context_gains,
    train_and_score_shards,
    train_shards,
    measured_gains,
    unpack_ranks,
)
from linkscope.operators.joins import salted_join
from linkscope.session import temporary_settings
from linkscope.storage.files import read_text, write_text
from linkscope.storage.scratch import Stored, save, store

_END_TOKEN = np.uint64(0)

_TOKENS_PER_SLICE = 2**18
_MIN_HASH_BITS = 12

# Pre-aggregate word counts over this many text slices so Spark has fewer partial counts to merge.
_SLICES_PER_AGGREGATION = 16

# Scoring needs more waves than training because its shuffles also include the weights and gains.
_TRAINING_WAVES, _SCORING_WAVES = 2, 3

# Without this, token shuffle files stay on disk until garbage collection runs.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

# Saved weights are only valid with the hashing scheme used to train them.
_FORMAT_VERSION = 3


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings: each shard has at most ``2 ** hash_bits`` weight rows, and ``head_words`` words are broadcast.

    The shard count is chosen to provide one row per training token. A task uses 208 bytes per
    row of the shard it trains. ``head_words`` does not affect scores.

    Training runs ``steps`` gradient steps on disjoint mini-batches. Each weight update is ``rate`` times the
    gradient, divided by the accumulated curvature plus ``damping``, which keeps weights for rare contexts near zero.
    Learning rates up to 2 are stable on any corpus.
    """

    features: tuple[Feature, ...] = FEATURES
    hash_bits: int = 19
    head_words: int = 2**18
    steps: int = 8
    rate: float = 2.0
    damping: float = 5.0


@dataclass(frozen=True)
class Vocabulary:
    """The ``count`` and ``rank`` of every training ``word``, with the total token count in ``tokens``.

    ``head`` holds the most frequent words, sorted by rank.
    """

    counts: DataFrame
    tokens: int
    unigrams: Unigrams
    head: Broadcast


@dataclass(frozen=True)
class LanguageModel:
    """A trained model whose ``weights`` table has one row per shard."""

    vocabulary: Vocabulary
    layout: ShardLayout
    weights: DataFrame


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Build the vocabulary and train the weights on all of ``docs``."""
    with temporary_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        vocabulary, layout, texts = _prepare_training_data(docs, F.lit(True), config)
        model = LanguageModel(vocabulary, layout, _train_weights(texts, layout, config))
        texts.discard()
        return model


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each document's ``doc_id``, ``n_tokens``, in-vocabulary count ``n_known`` and two log10 probabilities.

    ``score`` comes from the model, and ``base_score`` from a unigram baseline with add-one smoothing.
    """
    with temporary_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        texts = _encode_texts(docs.select("doc_id", text_or_empty()), model.vocabulary)
        return _compute_scores(texts, _compute_gains(texts, model))


def train_and_score(
    docs: DataFrame, learn_from: Column, config: TrainingConfig = TrainingConfig()
) -> tuple[LanguageModel, DataFrame]:
    """Train on the documents matching ``learn_from``, and return the model with its scores for all documents.

    Texts are encoded only once. They are also shuffled to the shards only once, unless the training set is so
    small that scoring needs more tasks than there are shards.
    """
    with temporary_settings(docs.sparkSession, _SHUFFLE_CLEANUP_CONF):
        vocabulary, layout, texts = _prepare_training_data(docs, learn_from, config)
        if _tasks_per_shard(texts, layout) > 1:
            model = LanguageModel(
                vocabulary, layout, _train_weights(texts, layout, config)
            )
            return model, _compute_scores(texts, _compute_gains(texts, model))
        waves = layout.waves(_TRAINING_WAVES)
        rate = config.rate
        damping = config.damping
        results = [
            save(train_and_score_shards(texts.frame, layout, wave, rate, damping))
            for wave in waves
        ]
        weights = (
            reduce(DataFrame.union, results)
            .where("shard IS NOT NULL")
            .select("shard", "weights")
        )
        return LanguageModel(vocabulary, layout, weights), _compute_scores(
            texts, map(measured_gains, results, waves)
        )


def write_model(model: LanguageModel, path: str) -> None:
    """Save a model to the new directory ``path`` for scoring other corpora later."""
    model.vocabulary.counts.write.parquet(f"{path}/counts")
    model.weights.write.parquet(f"{path}/weights")
    metadata = {
        "format": _FORMAT_VERSION,
        "head_words": len(model.vocabulary.head.value),
    }
    metadata |= {
        name: getattr(model.layout, name) for name in ("features", "rows", "shards")
    }
    write_text(model.weights.sparkSession, f"{path}/model.json", json.dumps(metadata))


def read_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model saved by :func:`write_model`."""
    metadata = json.loads(read_text(spark, f"{path}/model.json"))
    if metadata.get("format") != _FORMAT_VERSION:
        raise ValueError(f"{path} holds a model of another format; train it again")
    vocabulary = _build_vocabulary(
        spark.read.parquet(f"{path}/counts"), metadata["head_words"]
    )
    layout = ShardLayout(
        vocabulary.unigrams,
        tuple(map(tuple, metadata["features"])),
        metadata["rows"],
        metadata["shards"],
    )
    return LanguageModel(vocabulary, layout, spark.read.parquet(f"{path}/weights"))


def _prepare_training_data(
    docs: DataFrame, learn_from: Column, config: TrainingConfig
) -> tuple[Vocabulary, ShardLayout, Stored]:
    """Build the vocabulary and shard layout, and encode all documents with :func:`_encode_texts`."""
    counts = _count_words(docs.where(learn_from).select(text_or_empty()))
    vocabulary = _build_vocabulary(_rank_words(counts), config.head_words)
    step = F.when(
        learn_from,
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(config.steps)).cast("int"),
    )
    texts = _encode_texts(
        docs.select("doc_id", step.alias("step"), text_or_empty()), vocabulary
    )
    n_rows = 2 ** min(
        max(vocabulary.tokens.bit_length(), _MIN_HASH_BITS), config.hash_bits
    )
    return (
        vocabulary,
        ShardLayout(
            vocabulary.unigrams,
            config.features,
            n_rows,
            vocabulary.tokens // n_rows + 1,
        ),
        texts,
    )


def _train_weights(
    texts: Stored, layout: ShardLayout, config: TrainingConfig
) -> DataFrame:
    training_texts = texts.frame.where("step IS NOT NULL")
    waves = layout.waves(_TRAINING_WAVES)
    weights_by_wave = [
        save(train_shards(training_texts, layout, wave, config.rate, config.damping))
        for wave in waves
    ]
    return reduce(DataFrame.union, weights_by_wave)


def _tasks_per_shard(texts: Stored, layout: ShardLayout) -> int:
    return (
        texts.totals["tokens"]
        // (2 * max(layout.rows, _TOKENS_PER_SLICE) * layout.shards)
        + 1
    )


def _compute_gains(texts: Stored, model: LanguageModel) -> list[DataFrame]:
    layout = model.layout
    tasks_per_shard = _tasks_per_shard(texts, model.layout)
    return [
        compute_context_gains(texts.frame, model.weights, layout, wave, tasks_per_shard)
        for wave in layout.waves(_SCORING_WAVES)
    ]


def _compute_scores(texts: Stored, gains_by_wave: Iterable[DataFrame]) -> DataFrame:
    gains = (
        reduce(DataFrame.union, map(save, gains_by_wave))
        .groupBy("serial")
        .agg(F.expr("sum(gain) AS gain"))
    )
    score = F.col("base_score") + F.zeroifnull("gain") * GAIN_UNIT
    base_scores = save(
        texts.frame.select("serial", "doc_id", "n_tokens", "n_known", "base_score")
    )
    texts.discard()
    return (
        base_scores.join(gains.hint("merge"), "serial", "left")
        .withColumn("score", score)
        .drop("serial", "gain")
    )


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words, counts = hash_words(texts)
    return np.insert(words, np.cumsum(counts), _END_TOKEN).view(np.int64), counts + 1


def _count_words(texts: DataFrame) -> DataFrame:
    def count_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for hashes in batched(
            (_hash_tokens(batch["text"])[0] for batch in slice_text_batches(batches)),
            _SLICES_PER_AGGREGATION,
        ):
            words, counts = np.unique(np.concatenate(hashes), return_counts=True)
            yield pa.record_batch({"word": words, "count": counts})

    return (
        texts.mapInArrow(count_partition, "word BIGINT, count BIGINT")
        .groupBy("word")
        .agg(F.expr("sum(count) AS count"))
    )


def _rank_words(counts: DataFrame) -> DataFrame:
    """Add each word's global ``rank``: its index in its sorted partition plus the sizes of all preceding partitions."""
    stored_counts = store(counts)
    ordered = stored_counts.frame.orderBy(F.desc("count"), "word")
    numbered = save(
        ordered.selectExpr(
            "*",
            "spark_partition_id() AS part",
            "monotonically_increasing_id() AS serial",
        )
    )
    stored_counts.discard()
    partition_stats = sorted(
        numbered.groupBy("part").agg(F.min("serial"), F.count("*")).collect()
    )
    offsets = np.zeros(partition_stats[-1][0] + 1 if partition_stats else 1, np.int64)
    total_words = 0
    for partition_id, min_serial, n_words in partition_stats:
        offsets[partition_id], total_words = (
            total_words - min_serial,
            total_words + n_words,
        )
    if total_words > np.iinfo(np.int32).max:
        raise ValueError(f"{total_words} distinct words are too many for 32-bit ranks")
    return numbered.select(
        "word",
        "count",
        (F.col("serial") + F.lit(offsets)[F.col("part")]).cast("int").alias("rank"),
    )


def _build_vocabulary(counts: DataFrame, head_words: int) -> Vocabulary:
    # The histogram is safe to collect: a corpus of n tokens has fewer than sqrt(2n) distinct counts.
    histogram = (
        counts.groupBy("count")
        .agg(F.expr("count(*) AS words"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    frequencies = histogram["count"].to_numpy()
    n_words = histogram["words"].to_numpy()
    head = (
        counts.where(F.col("rank") < head_words)
        .toArrow()
        .sort_by("rank")["word"]
        .to_numpy()
    )
    sc = counts.sparkSession.sparkContext
    return Vocabulary(
        counts,
        int(frequencies @ n_words),
        Unigrams(frequencies, n_words),
        sc.broadcast(head),
    )


def _encode_texts(docs: DataFrame, vocabulary: Vocabulary) -> Stored:
    """Replace ``text`` with a ``serial`` row id, packed token ``ranks``, token counts and the unigram score."""
    head_encoded = _with_head_ranks(docs, vocabulary)
    unigrams = vocabulary.unigrams
    texts = _with_tail_ranks(head_encoded.frame, vocabulary)
    passthrough_cols = texts.drop("ranks", "tail").columns
    schema = texts.selectExpr(
        *passthrough_cols, "ranks", "0L AS n_known", "0D AS base_score"
    ).schema

    def finalize_encoding(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, ranks, counts in _token_slices(batches, unigrams.unknown):
            n_known = group_sums(ranks != unigrams.unknown, counts).astype(np.int64)
            base_scores = group_sums(
                np.log10(unigrams.masses(ranks) / unigrams.mass), counts
            )
            yield pa.record_batch(
                [
                    *batch.select(passthrough_cols).columns,
                    _pack_ranks(ranks, counts),
                    n_known,
                    base_scores,
                ],
                schema.names,
            )

    encoded = store(
        texts.mapInArrow(finalize_encoding, schema), tokens="coalesce(sum(n_tokens), 0)"
    )
    head_encoded.discard()
    return encoded


def _pack_ranks(ranks: np.ndarray, counts: np.ndarray) -> pa.Array:
    buffers = (4 * group_offsets(counts)).astype(np.int32), ranks.astype("<i4")
    return pa.Array.from_buffers(
        pa.binary(), len(counts), [None, *map(pa.py_buffer, buffers)]
    )


def _with_head_ranks(docs: DataFrame, vocabulary: Vocabulary) -> Stored:
    """Replace ``text`` with a ``serial`` row id, ``n_tokens``, packed token ``ranks`` and a list of ``rare`` words.

    Rare words are those missing from the broadcast vocabulary. They get the unknown-word rank as a placeholder.
    """
    head = vocabulary.head
    unknown_rank = vocabulary.unigrams.unknown

    def make_encoder() -> Callable[[pa.Array], list]:
        index = pd.Index(head.value)

        def encode(texts: pa.Array) -> list:
            words, counts = _hash_tokens(texts)
            ranks = index.get_indexer(words)
            offsets = group_offsets(counts)
            is_rare = ranks < 0
            packed = _pack_ranks(np.where(is_rare, unknown_rank, ranks), counts)
            return [
                counts,
                packed,
                to_list_array(words[is_rare], np.diff(group_offsets(is_rare)[offsets])),
            ]

        return encode

    encoded = map_texts(
        docs, make_encoder, "n_tokens BIGINT, ranks BINARY, rare ARRAY<BIGINT>"
    )
    return store(encoded.withColumn("serial", F.monotonically_increasing_id()))


def _with_tail_ranks(texts: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Replace ``rare`` with ``tail``: each in-vocabulary word's index in ``rare`` and its rank, in 32 bits each."""
    rare_words = texts.selectExpr("serial", "posexplode(rare) AS (place, word)")
    tail_ranks = (
        salted_join(
            rare_words, vocabulary.counts.select("word", "rank").hint("merge"), ["word"]
        )
        .selectExpr("serial", "shiftleft(bigint(place), 32) + rank AS found")
        # A text's words are spread across all join partitions, so map-side aggregation would not help.
        .repartition("serial")
        .groupBy("serial")
        .agg(F.collect_list("found").alias("tail"))
    )
    return texts.drop("rare").join(tail_ranks.hint("merge"), "serial", "left")


def _token_slices(
    batches: Iterable[pa.RecordBatch], unknown_rank: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield slices of :func:`_with_tail_ranks` output, each with its merged head and tail ranks and token counts."""
    for batch in batches:
        for chunk in slice_by_size(batch, batch["n_tokens"], _TOKENS_PER_SLICE):
            ranks = unpack_ranks(chunk["ranks"])[0].copy()
            counts = chunk["n_tokens"].to_numpy()
            tail = chunk["tail"].flatten().to_numpy()
            rare_positions = np.flatnonzero(ranks == unknown_rank)
            row_offsets = np.searchsorted(rare_positions, group_offsets(counts)[:-1])
            tail_indices = np.repeat(
                row_offsets, chunk["tail"].value_lengths().fill_null(0).to_numpy()
            ) + (tail >> 32)
            ranks[rare_positions[tail_indices]] = tail & 0xFFFFFFFF
            yield chunk, ranks, counts
