import random
import re
from collections import Counter

from linkscope.llm.phrases import Phrases
from linkscope.llm.quality import QualityRules, assess_quality, clean_documents
from linkscope.llm.tables import load_table
from tests.llm.support import (
    make_documents_df,
    get_physical_plan,
    random_sentence,
    with_clashing_columns,
    split_words,
)
from tests.support import sort_rows, rows

METRIC_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols, failed = len(re.findall("[#*$%&|<>]", text or "")), len(
        words
    ) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_metrics_match_reference_on_edge_case_texts(spark):
    rng = random.Random(0)
    texts = [
        "".join(
            rng.choices(["a ", "b ", "\n", "#😀\t", "\v\r"], [9, 3, 2, 1, 1], k=size)
        )
        for size in range(70)
    ]
    texts += [
        None,
        "",
        " \n ",
        "a " * 8,
        "a " * 9,
        "x" * 300_000,
        f"{random_sentence(1, 60_000)}\n{random_sentence(1, 20)}",
    ]
    records = [*enumerate(texts), (None, random_sentence(2)), (5, texts[5])]
    metrics_df = assess_quality(
        with_clashing_columns(make_documents_df(spark, records))
    ).select(*METRIC_COLUMNS)
    assert rows(metrics_df) == sort_rows(
        reference_metrics(*record) for record in records
    )


def test_each_rule_removes_only_matching_lines(spark):
    # Synthetic boilerplate around synthetic prose.
    failing = [
        "Home | News | Sport",
        "» Back to top",
        "This site uses cookies.",
        "no end here",
        "WIN!! NOW!! $$$",
    ]
    passing = [
        random_sentence(1, 99),
        "",
        f"{random_sentence(2)} [3]",
        f"Our privacy policy is {random_sentence(3)}",
        "他说：好。",
        'She said "no."',
    ]
    docs_df = make_documents_df(
        spark, [(1, "\n".join(failing[:3] + passing + failing[3:]))]
    )
    quality_df = assess_quality(docs_df).select(
        "kept", "n_navigation_lines", "n_boilerplate_lines", "n_punctuation_lines"
    )
    assert rows(quality_df) == [(True, 2, 1, 2)]
    assert rows(clean_documents(docs_df)) == rows(
        make_documents_df(spark, [(1, "\n".join(passing))])
    )


def test_cleans_mixed_prose_and_boilerplate_in_four_languages(spark):
    # Synthetic boilerplate and prose.
    boilerplate = [
        "Alle Rechte vorbehalten.",
        "Este sitio utiliza cookies.",
        "TOUS DROITS RÉSERVÉS.",
        "« Zurück!",
    ]
    boilerplate += [
        "Copyright © 2024 Acme Inc.",
        "© Acme.",
        "Share: Facebook Twitter Email",
        "Teilen: Reddit, E-Mail.",
    ]
    boilerplate += ["See https://a.example/x, www.b.example.", "Tags: red green"]
    content = [
        "Copyright law changed in 1976.",
        "They left Facebook and Twitter.",
        "Read https://a.example/ now.",
        "",
    ]
    content += [
        "It goes as follows:",
        *(random_sentence(seed, 15) for seed in range(9)),
    ]
    rng = random.Random(0)
    pages = [rng.sample(boilerplate + content, rng.randint(1, 9)) for _ in range(150)]
    expected = []
    for doc_id, lines in enumerate(pages):
        text = "\n".join(lines)
        removed_chars = sum(len(line) for line in lines if line in boilerplate)
        if not reference_metrics(doc_id, text)[-1] and 100 * removed_chars <= 30 * len(
            text
        ):
            expected.append(
                (doc_id, "\n".join(line for line in lines if line in content))
            )
    cleaned_df = clean_documents(
        make_documents_df(spark, list(enumerate(map("\n".join, pages))))
    )
    assert (
        30 < len(expected) < 120
        and rows(cleaned_df.select("doc_id", "text")) == expected
    )


def test_custom_phrases_replace_defaults(spark):
    docs_df = make_documents_df(
        spark,
        [
            (
                1,
                f"{random_sentence(1)}\nAll rights reserved.\nAlle rechten voorbehouden (B.V.).",
            )
        ],
    )
    rules = QualityRules(phrases={"nl": Phrases(notices=("voorbehouden (b.v.)",))})
    assert rows(clean_documents(docs_df, rules).select("text")) == [
        (f"{random_sentence(1)}\nAll rights reserved.",)
    ]


def test_document_is_kept_at_removal_threshold_and_rejected_above_it(spark):
    body = random_sentence(1, 200)[:698] + "."
    docs_df = make_documents_df(
        spark,
        [
            (removed_chars, f"{body}\n{'x' * removed_chars}")
            for removed_chars in (300, 301)
        ]
        + [(0, None), (1, "Too short.")],
    )
    assert rows(assess_quality(docs_df).select("doc_id", "kept")) == [
        (0, False),
        (1, False),
        (300, True),
        (301, False),
    ]


def test_preserves_clean_rows_and_extra_columns(spark):
    docs_df = with_clashing_columns(
        make_documents_df(
            spark,
            [
                (None, random_sentence(1), None),
                (2, random_sentence(2)),
                (2, random_sentence(2)),
            ],
        )
    )
    cleaned_df = clean_documents(docs_df)
    assert (cleaned_df.dtypes, rows(cleaned_df)) == (docs_df.dtypes, rows(docs_df))


def test_empty_input(spark):
    assert (
        rows(assess_quality(make_documents_df(spark, [])))
        == rows(clean_documents(make_documents_df(spark, [])))
        == []
    )


def test_rules_match_labels_without_python_udfs_or_shuffle(spark, data_dir):
    quality_df = assess_quality(load_table(spark, data_dir, "documents"))
    assert not re.search("Python|Arrow|Exchange", get_physical_plan(quality_df))
    labelled_df = quality_df.filter("n_words >= 20").join(
        spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(int(kept = (quality = 1)))").first()[0] > 0.95
