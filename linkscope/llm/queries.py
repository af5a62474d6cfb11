"""Predefined queries over a directory of corpus tables. Each takes ``(spark, data_dir)``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.llm.decontamination import find_leaks
from linkscope.llm.jaccard import similarity_components
from linkscope.llm.language_model import train_and_score
from linkscope.llm.line_dedup import strip_boilerplate
from linkscope.llm.lsh_forest import find_duplicate_clusters
from linkscope.llm.minhash import LSHForestConfig
from linkscope.llm.packing import pack_pieces, tokenize_into_pieces
from linkscope.llm.quality import assess_quality
from linkscope.llm.secret_rules import BASE_RULES
from linkscope.llm.secret_scan import find_secrets
from linkscope.llm.sharding import assign_shards, make_shard_names
from linkscope.llm.tables import load_table

SHARDS = 64


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with its lookup table slot and the shard assigned to that slot."""
    return assign_shards(
        load_table(spark, data_dir, "documents"), make_shard_names(SHARDS)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using a Jaccard threshold of 0.8 over five-word shingles."""
    return similarity_components(load_table(spark, data_dir, "documents"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the benchmark items in each document, allowing edits to up to 20% of an item's words."""
    return find_leaks(
        load_table(spark, data_dir, "documents"),
        load_table(spark, data_dir, "benchmark"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed 1,024-token sequences and a checksum of its token ids."""
    pieces = tokenize_into_pieces(load_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a model trained with one seventh of the documents held out."""
    docs = load_table(spark, data_dir, "documents")
    held_out = F.expr("crc32(string(doc_id)) % 7 <=> 2")
    model, scores = train_and_score(docs, learn_from=~held_out)
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.vocabulary.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secrets as ``kind:start:end``, with counts and a digest of those detected by format alone."""
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_secrets(load_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def texts_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text after removing lines that appear in ten or more sources."""
    return strip_boilerplate(load_table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's length, symbol and repetition metrics, and whether it passes the quality rules."""
    return assess_quality(load_table(spark, data_dir, "documents"))


def minhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using MinHash and a Jaccard threshold of 0.8 over two-word shingles."""
    return find_duplicate_clusters(
        load_table(spark, data_dir, "documents"), LSHForestConfig(words=2)
    )
