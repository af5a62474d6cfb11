import random

from linkscope.llm.line_dedup import (
    BoilerplateConfig,
    remove_boilerplate,
    strip_boilerplate,
)
from tests.llm.support import make_documents_df, with_clashing_columns
from tests.support import sort_rows, rows


def test_threshold_counts_distinct_sites_not_occurrences(spark, either_plan):
    records = [(i, f"menu\nown {i}\n\n footer\r", "hot") for i in range(100)]
    records += [
        (100, "footer\nmenu\n", "other"),
        (None, "footer\nfooter", None),
        (101, None, "other"),
        (102, "", None),
    ]
    records += [records[0], (1, "same id\nfooter", "hot")]
    expected = [(i, 4, 1, f"menu\nown {i}\n") for i in [0, *range(100)]]
    expected += [
        (100, 3, 1, "menu\n"),
        (None, 2, 2, ""),
        (101, 1, 0, ""),
        (102, 1, 0, ""),
        (1, 2, 1, "same id"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, records))
    assert rows(strip_boilerplate(docs, BoilerplateConfig(min_sites=3))) == sort_rows(
        expected
    )


def test_line_removal_matches_exact_site_counts_on_random_pages(spark):
    rng = random.Random(0)
    pages = [
        (
            [f"line {int(rng.expovariate(0.02))}" for _ in range(6)],
            str(rng.randrange(30)),
        )
        for _ in range(300)
    ]

    def is_rare(line):
        return len({site for lines, site in pages if line in lines}) < 10

    docs = make_documents_df(
        spark,
        [
            (doc_id, "\n".join(lines), site)
            for doc_id, (lines, site) in enumerate(pages)
        ],
    )
    expected = ["\n".join(filter(is_rare, lines)) for lines, _ in pages]
    assert rows(strip_boilerplate(docs).select("doc_id", "text")) == list(
        enumerate(expected)
    )


def test_site_counts_are_exact_near_threshold(spark):
    site_counts = [20, *range(290, 311), 900]
    texts = [
        "\n".join(f"on {n}" for n in site_counts if (site + 7 * n) % 900 < n)
        for site in range(900)
    ]
    records = [(site, text, str(site)) for site, text in enumerate(texts)]
    stripped_df = strip_boilerplate(
        make_documents_df(spark, records),
        BoilerplateConfig(min_sites=300, sketch_bits=7),
    )
    remaining_lines = {
        line
        for (text,) in rows(stripped_df.select("text"))
        for line in text.splitlines()
    }
    assert remaining_lines == {f"on {n}" for n in site_counts if n < 300}


def test_keep_first_retains_line_in_first_document_and_drops_emptied_documents(spark):
    records = [
        (3, "story\nmore", "a"),
        *[(1, "story", "b")] * 2,
        (2, "story\n ", "c"),
        (None, "story", "d"),
    ]
    docs = with_clashing_columns(make_documents_df(spark, [*records, (4, None)]))
    expected_df = with_clashing_columns(
        make_documents_df(spark, [(3, "more", "a"), *records[1:3], (4, None)])
    )
    cleaned_df = remove_boilerplate(
        docs, BoilerplateConfig(min_sites=3, keep_first=True)
    )
    assert (cleaned_df.dtypes, rows(cleaned_df)) == (
        expected_df.dtypes,
        rows(expected_df),
    )


def test_removes_all_boilerplate_from_very_long_document(spark):
    unique_lines = [f"line {i}" for i in range(50_000)]
    docs = make_documents_df(
        spark, [(1, "\nad\n".join(unique_lines) + "\nad", "a"), (2, "ad", "b")]
    )
    assert rows(
        remove_boilerplate(docs, BoilerplateConfig(min_sites=2)).select("text")
    ) == [("\n".join(unique_lines),)]


def test_empty_input_returns_no_rows(spark):
    assert rows(strip_boilerplate(make_documents_df(spark, []))) == []
