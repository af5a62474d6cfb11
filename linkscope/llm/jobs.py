"""Jobs that run the corpus operators on Parquet tables and write to a new output directory.

Corpus cleaning jobs write ``documents`` with the input schema, so they can be chained.
"""

import json

from pyspark.sql import SparkSession

from linkscope.llm import (
    chat,
    decontamination,
    jaccard,
    language_model,
    line_dedup,
    packing,
    quality,
    sharding,
    warc,
)
from linkscope.llm.lsh_forest import keep_cluster_representatives
from linkscope.llm.minhash import LSHForestConfig
from linkscope.llm.phrases import PHRASES, Phrases
from linkscope.llm.point_join import SimilarityConfig
from linkscope.llm.prefix_trie import prefix_trie
from linkscope.llm.repair import repair_conversations
from linkscope.llm.secret_scan import REDACTION_MARKER, find_secrets, redact_secrets
from linkscope.storage.files import read_text
from linkscope.storage.scratch import save


def filter_quality(
    spark: SparkSession,
    documents: str,
    output: str,
    min_words: int = quality.QualityRules.min_words,
    max_removed_percent: int = quality.QualityRules.max_removed_percent,
    phrases: str | None = None,
) -> None:
    """Remove menus, notices and noise line by line, and drop documents that exceed the removal threshold.

    ``phrases`` is a JSON file that adds or overrides the ``labels`` and ``notices`` lists for each
    language it contains. Writes the retained ``documents``.
    """
    overrides = json.loads(read_text(spark, phrases)) if phrases else {}
    phrase_tables = PHRASES | {
        language: Phrases(**lists) for language, lists in overrides.items()
    }
    rules = quality.QualityRules(
        min_words=min_words,
        max_removed_percent=max_removed_percent,
        phrases=phrase_tables,
    )
    quality.clean_documents(spark.read.parquet(documents), rules).write.parquet(
        f"{output}/documents"
    )


def dedup_lines(
    spark: SparkSession,
    documents: str,
    output: str,
    min_sites: int = line_dedup.BoilerplateConfig.min_sites,
    site: str = line_dedup.BoilerplateConfig.site,
    keep_first: bool = False,
) -> None:
    """Remove boilerplate lines that appear on many sites.

    ``site`` names the column that identifies the site. Writes the ``documents`` that still contain text.
    """
    config = line_dedup.BoilerplateConfig(min_sites, site, keep_first=keep_first)
    line_dedup.remove_boilerplate(spark.read.parquet(documents), config).write.parquet(
        f"{output}/documents"
    )


def dedup_documents(
    spark: SparkSession,
    documents: str,
    output: str,
    words: int = SimilarityConfig.words,
    percent: int = SimilarityConfig.percent,
) -> None:
    """Keep one document per cluster of exact and near duplicates.

    ``percent`` is the Jaccard threshold and ``words`` is the shingle size. Writes the deduplicated ``documents``.
    """
    deduplicated = jaccard.drop_near_duplicates(
        spark.read.parquet(documents), SimilarityConfig(words, percent)
    )
    deduplicated.write.parquet(f"{output}/documents")


def dedup_by_minhash(
    spark: SparkSession,
    documents: str,
    output: str,
    words: int = LSHForestConfig.words,
    percent: int = LSHForestConfig.percent,
    trees: int = LSHForestConfig.trees,
) -> None:
    """Keep one document per cluster of exact and near duplicates, using an LSH forest.

    More ``trees`` mean fewer false candidates, which helps on larger corpora. Writes the deduplicated ``documents``.
    """
    deduplicated = keep_cluster_representatives(
        spark.read.parquet(documents), LSHForestConfig(words, percent, trees)
    )
    deduplicated.write.parquet(f"{output}/documents")


def decontaminate(
    spark: SparkSession,
    documents: str,
    benchmark: str,
    output: str,
    error_percent: int = decontamination.MatchConfig.error_percent,
) -> None:
    """Drop documents that contain an exact or approximate match of a benchmark item.

    ``benchmark`` is a table of ``item_id`` and ``text``. Writes the retained ``documents``.
    """
    docs = spark.read.parquet(documents)
    items = spark.read.parquet(benchmark)
    clean_docs = decontamination.drop_leaks(
        docs, items, decontamination.MatchConfig(error_percent)
    )
    clean_docs.write.parquet(f"{output}/documents")


def scrub_secrets(
    spark: SparkSession, documents: str, output: str, marker: str = REDACTION_MARKER
) -> None:
    """Replace passwords, keys and tokens with a redaction marker.

    Writes all ``documents``, and ``findings`` with each secret's type and position but not its value.
    """
    docs = spark.read.parquet(documents)
    redact_secrets(docs, marker=marker).write.parquet(f"{output}/documents")
    find_secrets(docs).selectExpr("doc_id", "inline(spans)").write.parquet(
        f"{output}/findings"
    )


def train_model(
    spark: SparkSession,
    documents: str,
    output: str,
    hash_bits: int = language_model.TrainingConfig.hash_bits,
    steps: int = language_model.TrainingConfig.steps,
) -> None:
    """Train a language model on a trusted corpus for scoring other texts.

    Writes the ``model``. Its weight table grows with the corpus, in shards of ``2 ** hash_bits`` rows.
    """
    config = language_model.TrainingConfig(hash_bits=hash_bits, steps=steps)
    model = language_model.train_language_model(spark.read.parquet(documents), config)
    language_model.write_model(model, f"{output}/model")


def score_corpus(spark: SparkSession, documents: str, model: str, output: str) -> None:
    """Score every document with a trained language model.

    Writes ``scores``. Lower ``perplexity`` means a text is more similar to the training corpus.
    """
    scores = language_model.score_documents(
        spark.read.parquet(documents), language_model.read_model(spark, model)
    )
    scores.selectExpr("*", "power(10, -score / n_tokens) AS perplexity").write.parquet(
        f"{output}/scores"
    )


def pack_sequences(
    spark: SparkSession,
    documents: str,
    output: str,
    capacity: int = packing.PackingConfig.capacity,
    end_id: int = packing.PackingConfig.end_id,
    tokenizer: str | None = None,
) -> None:
    """Tokenize documents and bin-pack them into training sequences.

    ``tokenizer`` is a file path, defaulting to the byte-level vocabulary in ``TOKENIZER_DIR``. Writes ``sequences``.
    """
    config = packing.PackingConfig(capacity, end_id)
    pieces = packing.tokenize_into_pieces(
        spark.read.parquet(documents), config, tokenizer
    )
    packing.assemble_sequences(packing.pack_pieces(pieces, config)).write.parquet(
        f"{output}/sequences"
    )


def shard_table(
    spark: SparkSession, table: str, output: str, shards: int, key: str | None = None
) -> None:
    """Distribute rows evenly across shards, such that few are reassigned when the shard count changes.

    ``key`` names the shard key column for non-document tables. Writes one directory per shard under ``shards``.
    """
    df = spark.read.parquet(table)
    sharded = sharding.assign_shards(
        df, sharding.make_shard_names(shards), df[key] if key else None
    )
    sharding.write_shards(sharded, f"{output}/shards")


def format_chats(spark: SparkSession, turns: str, output: str) -> None:
    """Format a table of turns as ChatML, marking assistant messages for the training loss.

    Writes all ``conversations``. Out-of-order turns are listed in ``misplaced``.
    """
    chat.format_conversations(spark.read.parquet(turns)).write.parquet(
        f"{output}/conversations"
    )


def repair_chats(spark: SparkSession, turns: str, output: str) -> None:
    """Remove blank and duplicate turns, and fix the role order of each conversation.

    Writes the repaired ``turns``, and a ``report`` of each conversation's errors and edits.
    """
    repairs = repair_conversations(spark.read.parquet(turns))
    repairs = repairs._replace(parts=save(repairs.parts))
    repairs.turns().write.parquet(f"{output}/turns")
    repairs.report().write.parquet(f"{output}/report")


def build_prefix_trie(
    spark: SparkSession, turns: str, output: str, branches: str | None = None
) -> None:
    """Merge shared conversation prefixes into a trie.

    ``branches`` is a table of ``conv_id``, ``base_id`` and ``head``, for conversations that start with a
    prefix of another. Writes the ``nodes`` and the distinct ``turns`` they reference.
    """
    trie = prefix_trie(
        spark.read.parquet(turns), spark.read.parquet(branches) if branches else None
    )
    trie.nodes.write.parquet(f"{output}/nodes")
    trie.turns.write.parquet(f"{output}/turns")


def convert_arc(spark: SparkSession, archives: str, output: str) -> None:
    """Convert a directory of legacy ARC files to WARC.

    Writes the files to ``warc``, and a ``damage`` table listing corrupt data that could not be converted.
    """
    warc.convert_archives(spark, archives, f"{output}/warc").write.parquet(
        f"{output}/damage"
    )


JOBS = (
    filter_quality,
    dedup_lines,
    dedup_documents,
    dedup_by_minhash,
    decontaminate,
    scrub_secrets,
    train_model,
    score_corpus,
    pack_sequences,
    shard_table,
    format_chats,
    repair_chats,
    build_prefix_trie,
    convert_arc,
)
