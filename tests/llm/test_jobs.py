"""CLI tests for the corpus jobs. All texts, turns and credentials are synthetic."""

import pytest

from linkscope.cli import build_parser, main
from linkscope.llm.jobs import JOBS
from linkscope.llm.tables import SCHEMAS
from linkscope.llm.warc import read_warc
from linkscope.operators.rows import create_local_df
from tests.llm.support import make_documents_df, random_sentence
from tests.support import rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a CLI command, expanding ``@`` to the test's temporary directory."""
    parser = build_parser(JOBS)
    return lambda command: main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()], spark, parser
    )


@pytest.fixture
def written(spark, tmp_path):
    """Return a function that selects SQL expressions from a Parquet table under ``tmp_path`` and collects the rows."""
    return lambda name, *exprs: rows(
        spark.read.parquet(f"{tmp_path}/{name}").selectExpr(*exprs)
    )


def test_cleaning_jobs_can_be_chained(spark, tmp_path, run, written):
    records = [
        (i, f"{random_sentence(i)}\nA shared footer.", f"site {i}") for i in (1, 2)
    ]
    records += [
        (3, "Too short."),
        (4, random_sentence(1)),
        (5, f"{random_sentence(5)} {random_sentence('item')}"),
        (6, f"token=12345678 {random_sentence(6)}"),
    ]
    records += [(7, f"{random_sentence(7)}\nA shared footer.")]
    make_documents_df(spark, records).write.parquet(f"{tmp_path}/raw")
    create_local_df(
        spark, [(0, random_sentence("item"))], SCHEMAS["benchmark"]
    ).write.parquet(f"{tmp_path}/items")
    run("filter-quality @raw @a")
    run("dedup-lines @a/documents @b --min-sites 3")
    run("dedup-documents @b/documents @c")
    run("decontaminate @c/documents @items @d")
    run("scrub-secrets @d/documents @e --marker #")
    expected = [
        (1, random_sentence(1)),
        (2, random_sentence(2)),
        (6, f"# {random_sentence(6)}"),
        (7, random_sentence(7)),
    ]
    assert written("e/documents", "doc_id", "text") == expected
    assert written("e/findings", "*") == [(6, "assign", 0, 14)]


def test_saved_model_has_lower_perplexity_on_in_domain_text(
    spark, tmp_path, run, written
):
    make_documents_df(spark, [(i, random_sentence(0)) for i in range(9)]).write.parquet(
        f"{tmp_path}/trusted"
    )
    make_documents_df(
        spark, [(0, random_sentence(0)), (1, random_sentence(1))]
    ).write.parquet(f"{tmp_path}/crawl")
    run("train-model @trusted @a --hash-bits 10 --steps 2")
    run("score-corpus @crawl @a/model @b")
    (_, in_domain_perplexity), (_, out_of_domain_perplexity) = written(
        "b/scores", "doc_id", "perplexity"
    )
    assert 1 < in_domain_perplexity < out_of_domain_perplexity


def test_packed_sequences_are_sharded_by_sequence_id(spark, tmp_path, run, written):
    make_documents_df(spark, [(i, "the") for i in range(60)]).write.parquet(
        f"{tmp_path}/docs"
    )
    run("pack-sequences @docs @a --capacity 4")
    run("shard-table @a/sequences @b 3 --key sequence_id")
    assert written(
        "b/shards", "count(*)", "count(DISTINCT shard)", "sum(size(doc_ids))"
    ) == [(30, 3, 60)]


def test_formats_chats_and_converts_arc_to_warc(spark, tmp_path, run, written):
    create_local_df(
        spark, [(1, 0, "assistant", "Hi")], SCHEMAS["conversations"]
    ).write.parquet(f"{tmp_path}/turns")
    run("format-chats @turns @a")
    assert written("a/conversations", "text", "misplaced[0]") == [
        ("<|im_start|>assistant\nHi<|im_end|>\n", 0)
    ]

    (tmp_path / "old.arc").write_bytes(
        b"ftp://a.example/ 192.0.2.1 19961104142103 text/plain 2\nHi\nnoise\n"
    )
    run("convert-arc @old.arc @b")
    assert rows(read_warc(spark, f"{tmp_path}/b/warc").select("url", "payload")) == [
        ("ftp://a.example/", b"Hi")
    ]
    assert written("b/damage", "damage") == [("unreadable header",)]


def test_minhash_dedup_keeps_lowest_doc_id(spark, tmp_path, run, written):
    make_documents_df(
        spark,
        [
            (3, random_sentence(0)),
            (2, f"{random_sentence(0)} More."),
            (1, random_sentence(1)),
        ],
    ).write.parquet(f"{tmp_path}/docs")
    run("dedup-by-minhash @docs @a --words 3")
    assert written("a/documents", "doc_id") == [(1,), (2,)]


def test_repaired_chats_share_prefix_trie_nodes(spark, tmp_path, run, written):
    turns = [
        (1, 0, "user", "Hi."),
        (1, 1, "user", "Yes?"),
        (2, 0, "user", "Hi."),
        (2, 1, "assistant", " "),
    ]
    create_local_df(spark, turns, SCHEMAS["conversations"]).write.parquet(
        f"{tmp_path}/turns"
    )
    run("repair-chats @turns @a")
    assert written("a/report", "conv_id", "audit") == [(1, "KR"), (2, "KDI")]
    run("build-prefix-trie @a/turns @b")
    assert written("b/nodes", "depth", "conv_id", "n_convs") == [
        (0, 1, 2),
        (1, 1, 2),
        (2, 1, 1),
        (2, 2, 1),
    ]
    assert written("b/turns", "role", "text") == [
        ("assistant", ""),
        ("assistant", "Yes?"),
        ("user", "Hi."),
    ]
