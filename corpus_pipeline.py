"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and
processes the full output of the previous stage. All stages but the last preserve their input columns.
In every stage, texts are never truncated, empty input yields empty output, and extra columns do not affect
the result, whatever their names. Each stage documents how it handles nulls, empty texts, ties and duplicates.

    spark-submit corpus_pipeline.py TABLES OUTPUT [--state FOLDER]
"""

import argparse
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession

from linkscope.llm.decontamination import drop_leaks
from linkscope.llm.jaccard import drop_near_duplicates
from linkscope.llm.line_dedup import BoilerplateConfig, remove_boilerplate
from linkscope.llm.packing import assemble_sequences, pack_pieces, tokenize_into_pieces
from linkscope.llm.quality import clean_documents
from linkscope.llm.tables import load_table
from linkscope.session import build_session
from linkscope.storage.files import qualify_path
from linkscope.storage.scratch import scratch_path, scratch_scope, store
from linkscope.storage.versions import Versions


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove low-quality lines, and drop documents that are short, repetitive or lose too much content.

    Null and empty texts count as too short. Rows are evaluated independently, so duplicate rows and null
    ids are allowed. A document exactly at a threshold is kept.
    """
    return clean_documents(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources, and drop documents that contain only boilerplate.

    The first document containing such a line keeps it, so widely copied text is not removed entirely.
    Rows tied for the smallest id all keep it, null ids sort last, and null sources count as one source.
    Null and empty texts pass through unchanged.
    """
    return remove_boilerplate(docs, BoilerplateConfig(keep_first=True))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each group of exact and near duplicates.

    Null ids sort last, ties are broken by a hash of the text, and identical rows are reduced to one.
    Texts that are null or have no words never count as duplicates and are all kept.
    """
    return drop_near_duplicates(docs)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Matching uses only the text, even when ids are null or duplicated. Null and empty texts are kept.
    The maximum edit distance for a match is inclusive.
    """
    return drop_leaks(docs, load_table(spark, sf_dir, "benchmark"))


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token ids and its position in a sequence.

    A null or empty text yields only the end token. Duplicate rows are each packed, null ids are allowed,
    and ties between pieces of equal length are broken by a hash of the id.
    """
    return pack_pieces(tokenize_into_pieces(docs))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_duplicates", near_duplicates),
    ("decontamination", decontamination),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output to shared storage."""
    return run_resumably(spark, sf_dir, scratch_path(spark, "stages"))


def run_resumably(spark: SparkSession, sf_dir: str, state_path: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output and row count under ``state_path``.

    An interrupted run resumes after its last completed stage, so the input tables must not change in between.
    Raises ``ValueError`` if a checkpoint was written for a different input directory or stage.
    """
    checkpoints = Versions(spark, state_path)
    docs = load_table(spark, sf_dir, "documents")
    for (name, stage), stage_dir in zip_longest(
        STAGES, checkpoints.committed()[: len(STAGES)]
    ):
        origin = {"tables": qualify_path(spark, sf_dir), "stage": name}
        if stage_dir is None:
            stage_dir = checkpoints.new_folder()
            with scratch_scope(spark):
                checkpoints.commit(
                    stage_dir,
                    origin=origin,
                    rows=store(stage(spark, docs, sf_dir), stage_dir).rows,
                )
        elif checkpoints.facts(stage_dir).get("origin") != origin:
            raise ValueError(f"{stage_dir} is not the result of {name} on {sf_dir}")
        docs = spark.read.parquet(stage_dir)
    return docs


def main() -> None:
    """Write the sequences of a corpus as Parquet."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "tables", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the sequences")
    parser.add_argument(
        "--state",
        help="a folder that keeps each stage's result, to carry on from after a stop",
    )
    args, spark = parser.parse_args(), build_session()
    packed = (
        run_resumably(spark, args.tables, args.state)
        if args.state
        else run(spark, args.tables)
    )
    assemble_sequences(packed).write.parquet(args.output)


if __name__ == "__main__":
    main()
