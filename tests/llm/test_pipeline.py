from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from linkscope.llm.tables import SCHEMAS
from linkscope.llm.tokens import default_tokenizer_path
from linkscope.operators.rows import create_local_df
from linkscope.storage.files import read_text
from linkscope.storage.scratch import save
from linkscope.storage.versions import Versions
from tests.llm.support import make_documents_df, random_sentence, with_clashing_columns
from tests.support import rows

QUESTION = random_sentence("question", 25)


def write_corpus(spark, corpus_dir, records):
    make_documents_df(spark, records).write.parquet(
        str(corpus_dir / "documents.parquet")
    )
    create_local_df(spark, [(0, QUESTION)], SCHEMAS["benchmark"]).write.parquet(
        str(corpus_dir / "benchmark.parquet")
    )
    return str(corpus_dir)


def test_each_stage_removes_its_target_cases_and_preserves_clean_documents(
    spark, tmp_path
):
    clean_texts = {i: random_sentence(i) for i in range(12)} | {
        12: random_sentence(12, 30_000),
        None: random_sentence(13),
    }
    records = [
        (i, f"{clean_texts[i]}\nA made-up footer.", f"site {i}") for i in range(12)
    ]
    records += [(12, clean_texts[12]), (None, clean_texts[None], None), records[1]]
    records += [(20, None), (21, ""), (22, random_sentence(22).replace(" ", " | "))]
    records += [(30, clean_texts[3].upper()), (31, f"{clean_texts[4]} Edited.")]
    records += [(40, f"{random_sentence(40)} {QUESTION.replace(' ', ' extra ', 2)}")]
    corpus_dir = write_corpus(spark, tmp_path, records)

    input_df = docs = with_clashing_columns(make_documents_df(spark, records))
    remaining_ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = save(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_df.dtypes
        remaining_ids_by_stage[name] = [
            doc_id
            for (doc_id,) in rows(
                docs.filter("doc_id = 1 OR doc_id >= 20").select("doc_id")
            )
        ]
    assert remaining_ids_by_stage == {
        "quality_rules": [1, 1, 30, 31, 40],
        "line_dedup": [1, 1, 30, 31, 40],
        "near_duplicates": [1, 40],
        "decontamination": [1],
    }

    token_bytes_by_doc = dict.fromkeys(clean_texts, b"")
    for doc_id, _, piece in rows(
        corpus_pipeline.packing(spark, docs, corpus_dir).select(
            "doc_id", "piece", "ids"
        )
    ):
        token_bytes_by_doc[doc_id] += piece
    tokenizer = Tokenizer.from_str(read_text(spark, default_tokenizer_path()))
    decoded_texts = {
        doc_id: tokenizer.decode(np.frombuffer(token_bytes, "<u4")[:-1].tolist())
        for doc_id, token_bytes in token_bytes_by_doc.items()
    }
    assert decoded_texts == clean_texts | {0: records[0][1]}


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(spark, tmp_path, [(1, "a"), (2, "b"), (3, "c")])
    state_dir = str(tmp_path / "state")

    def run_with_filters(first_filter, second_filter):
        stages = [
            ("first", lambda _, docs, __: docs.filter(first_filter)),
            ("second", lambda _, docs, __: docs.filter(second_filter)),
        ]
        monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
        return corpus_pipeline.run_resumably(spark, corpus_dir, state_dir)

    failing_filter = "assert_true(doc_id < 0, 'stopped') IS NULL"
    with pytest.raises(Exception, match="stopped"):
        run_with_filters("doc_id > 1", failing_filter)
    assert rows(run_with_filters(failing_filter, "doc_id < 3").select("doc_id")) == [
        (2,)
    ]
    versions = Versions(spark, state_dir)
    assert [versions.facts(version)["rows"] for version in versions.committed()] == [
        2,
        1,
    ]

    other_corpus_dir = write_corpus(spark, tmp_path / "other", [])
    with pytest.raises(ValueError, match="not the result of first"):
        corpus_pipeline.run_resumably(spark, other_corpus_dir, state_dir)


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert rows(corpus_pipeline.run(spark, write_corpus(spark, tmp_path, []))) == []


@pytest.mark.parametrize(
    ("name", "kept"),
    [
        ("quality_rules", [4, 4, None]),
        ("line_dedup", [1, 2, 3, 4, 4, None]),
        ("near_duplicates", [1, 2, 3, 4]),
        ("decontamination", [1, 2, 3, 4, 4, None]),
        ("packing", [1, 2, 3, 4, 4, None]),
    ],
)
def test_stage_handles_unfiltered_edge_case_rows(spark, tmp_path, name, kept):
    records = [
        (1, None, None),
        (2, ""),
        (3, " \n "),
        (4, random_sentence(4)),
        (4, random_sentence(4)),
        (None, random_sentence(4)),
    ]
    docs = with_clashing_columns(make_documents_df(spark, records))
    result_df = dict(corpus_pipeline.STAGES)[name](
        spark, docs, write_corpus(spark, tmp_path, records)
    )
    assert Counter(doc_id for (doc_id,) in rows(result_df.select("doc_id"))) == Counter(
        kept
    )
