"""Check the corpus queries against their reference SQL."""

import zlib

from linkscope.llm import queries, queries_sql
from tests.comparison import assert_same_table
from tests.llm.support import run_sql


def test_near_duplicate_groups(spark, data_dir):
    expected = run_sql(queries_sql.NEAR_DUPLICATE_GROUPS, data_dir)
    assert_same_table(
        queries.near_duplicate_groups(spark, data_dir).toArrow(), expected
    )


def test_minhash_classes(spark, data_dir):
    expected = run_sql(queries_sql.MINHASH_CLASSES, data_dir)
    assert_same_table(queries.minhash_classes(spark, data_dir).toArrow(), expected)


def test_texts_without_boilerplate(spark, data_dir):
    expected = run_sql(queries_sql.TEXTS_WITHOUT_BOILERPLATE, data_dir)
    assert_same_table(
        queries.texts_without_boilerplate(spark, data_dir).toArrow(), expected
    )


def test_text_metrics(spark, data_dir):
    expected = run_sql(queries_sql.TEXT_MEASURES, data_dir)
    assert_same_table(
        queries.quality_verdicts(spark, data_dir)
        .select(expected.column_names)
        .toArrow(),
        expected,
    )


def test_unigram_scores_match_sql_and_model_beats_baseline_on_held_out_texts(
    spark, data_dir
):
    scores = queries.language_model_scores(spark, data_dir).toArrow()
    held_out_ids = [
        doc_id
        for doc_id in scores["doc_id"].to_pylist()
        if zlib.crc32(str(doc_id).encode()) % 7 == 2
    ]
    expected = run_sql(queries_sql.UNIGRAM_SCORES, data_dir, held_out_ids=held_out_ids)
    assert_same_table(scores.drop_columns("score"), expected)
    held_out_scores = scores.filter(scores["held_out"]).to_pandas()
    assert held_out_scores.score.sum() > held_out_scores.base_score.sum()
