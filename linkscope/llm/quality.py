"""Line-level quality filtering using only Spark SQL expressions, with no shuffle.

Each line is checked independently and failing lines are removed. A document is rejected if too much of
its text is removed, or if it is too short or too repetitive.

Rows are evaluated independently, so duplicate rows and null ids pass through and empty input produces
empty output. Null text is treated as empty and rejected as too short. Texts of any length are processed
in full, in O(n log n) time. A document exactly at a threshold is kept. Extra columns are ignored,
regardless of their names.
"""

import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.llm.documents import WORD_PATTERN, key_documents, let, replace_text
from linkscope.llm.phrases import PHRASES, SHARE_TARGETS, Phrases
from linkscope.operators.rows import with_columns_once

RULE_NAMES = ("navigation", "boilerplate", "punctuation")

_SYMBOL = "[#*$%&|<>]"
_REPEAT_WINDOW = 8

# Sentence terminators in Latin, Chinese, Japanese, Arabic and Devanagari scripts. A colon counts only at line end.
_SENTENCE_END = r"""[.!?…;]["'”’»)\]]*(?:\s|$)|[。！？؟।]|:\s*+$"""
_REPEATED_SYMBOL = r"([#*$%&!?])\1+"
_MENU_SEPARATOR = r"\s[|>›·•](?=\s|$)"
_FILLER = r"[\s\p{P}\p{S}]"
_LINK = r"(?:https?://|www\.)\S++"
_COPYRIGHT = r"^\s*+©|(?:©|\(c\)|copyright)\s*+(?:19|20)\d\d\b"

# Optional short caption before a list of links or share buttons.
_CAPTION = ".{0,20}?"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and per-language ``phrases`` for the quality rules.

    A line fails ``navigation`` if it is a menu label or a list of links or share buttons, or has at least
    one separator per ``chars_per_mark`` characters. It fails ``boilerplate`` if it contains a copyright mark
    or a boilerplate phrase and has at most ``notice_chars`` characters; longer lines are assumed to be prose
    about the topic. It fails ``punctuation`` if it has no sentence terminator, or at least one run like ``!!``
    or ``###`` per ``chars_per_mark`` characters. Phrases from all languages apply to every text, since a
    page's template is often in a different language from its content.
    """

    chars_per_mark: int = 30
    notice_chars: int = 200
    max_removed_percent: int = 30
    min_words: int = 20
    max_repeat_percent: int = 30
    phrases: Mapping[str, Phrases] = field(default_factory=PHRASES.copy)


def assess_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return one row per document with its quality metrics and a ``kept`` flag.

    Metrics are computed on the original text: ``n_words``, ``word_chars`` (characters in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``
    (words covered by a repeated 8-gram). ``base_failed`` flags short or repetitive texts.
    ``removed_chars`` and ``n_<rule>_lines`` report what the line rules remove; each line is
    attributed to the first rule it fails.
    """
    return _apply_quality_rules(docs, rules).select(
        "key.doc_id",
        "words.n_words",
        "words.word_chars",
        F.regexp_count("text", F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        "lines.n_dup_lines",
        "words.n_repeat_words",
        "base_failed",
        "kept",
        "lines.removed_chars",
        *(f"lines.n_{rule}_lines" for rule in RULE_NAMES),
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the passing documents with their failing lines removed, preserving the input columns."""
    return replace_text(
        _apply_quality_rules(docs, rules).filter("kept").select("*", "lines.cleaned"),
        "cleaned",
    )


def _apply_quality_rules(docs: DataFrame, rules: QualityRules) -> DataFrame:
    lines = F.transform(
        F.split("text", "\n"),
        lambda line: F.struct(
            line.alias("line"), _first_failed_rule(line, rules).alias("rule")
        ),
    )
    metrics = with_columns_once(
        key_documents(docs),
        words=let(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0), _word_metrics),
        lines=let(lines, _line_metrics),
    )
    too_short = F.col("words.n_words") < rules.min_words
    repetitive = 100 * F.col("words.n_repeat_words") > rules.max_repeat_percent * F.col(
        "words.n_words"
    )
    too_much_removed = 100 * F.col(
        "lines.removed_chars"
    ) > rules.max_removed_percent * F.length("text").cast("long")
    return metrics.withColumns(
        {
            "base_failed": too_short | repetitive,
            "kept": ~(too_short | repetitive | too_much_removed),
        }
    )


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the name of the first rule the line fails, or null if it passes. Blank lines always pass."""

    def is_dense(pattern: str) -> Column:
        return F.regexp_count(line, F.lit(pattern)).cast(
            "long"
        ) * rules.chars_per_mark >= F.length(line)

    def matches_whole_line(pattern: str) -> Column:
        return line.rlike(f"(?iu)\\A{_FILLER}*+(?:{pattern}){_FILLER}*+$")

    labels = _build_phrase_pattern(
        label for phrases in rules.phrases.values() for label in phrases.labels
    )
    notices = _build_phrase_pattern(
        notice for phrases in rules.phrases.values() for notice in phrases.notices
    )
    link_list = f"{_CAPTION}(?:(?:{_LINK}|{_build_phrase_pattern(SHARE_TARGETS)}){_FILLER}*+){{2,}}+"
    is_label = matches_whole_line(f"{labels}|{link_list}")
    is_notice = (F.length(line) <= rules.notice_chars) & line.rlike(
        f"(?iu){_COPYRIGHT}|(?<!\\pL){notices}"
    )
    return (
        F.when(~line.rlike(WORD_PATTERN), F.lit(None))
        .when(is_label | is_dense(_MENU_SEPARATOR), "navigation")
        .when(is_notice, "boilerplate")
        .when(~line.rlike(_SENTENCE_END) | is_dense(_REPEATED_SYMBOL), "punctuation")
    )


def _build_phrase_pattern(phrases: Iterable[str]) -> str:
    """Build a regex that matches any of the phrases, or never matches if there are none."""
    return f"(?:{'|'.join(map(re.escape, phrases)) or '(?!)'})"


def _line_metrics(lines: Column) -> Column:
    def count_failures(rule: str) -> Column:
        return (
            F.size(F.filter(lines, lambda entry: entry.rule == rule))
            .cast("long")
            .alias(f"n_{rule}_lines")
        )

    non_blank = F.filter(lines.line, lambda line: line.rlike(WORD_PATTERN))
    removed = F.filter(lines, lambda entry: entry.rule.isNotNull()).line
    return F.struct(
        let(non_blank, lambda arr: F.size(arr) - F.size(F.array_distinct(arr)))
        .cast("long")
        .alias("n_dup_lines"),
        F.length(F.concat_ws("", removed)).cast("long").alias("removed_chars"),
        F.concat_ws(
            "\n", F.filter(lines, lambda entry: entry.rule.isNull()).line
        ).alias("cleaned"),
        *map(count_failures, RULE_NAMES),
    )


def _word_metrics(words: Column) -> Column:
    n_repeat_words = F.when(
        F.size(words) > _REPEAT_WINDOW,
        let(_hash_windows(words), _count_words_in_repeats),
    ).otherwise(0)
    return F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.concat_ws("", words)).cast("long").alias("word_chars"),
        n_repeat_words.cast("long").alias("n_repeat_words"),
    )


def _hash_windows(words: Column) -> Column:
    """Compute a 64-bit hash of each sliding window by combining the hashes of its two halves."""

    def double_width(hashes: Column, width: int) -> Column:
        return let(
            hashes,
            lambda arr: F.zip_with(
                arr, F.slice(arr, width + 1, F.size(arr)), _hash_pair
            ),
        )

    hashes, width = F.transform(words, lambda word: F.xxhash64(word)), 1
    while width < _REPEAT_WINDOW:
        hashes, width = double_width(hashes, width), 2 * width
    return F.slice(hashes, 1, F.size(words) - _REPEAT_WINDOW + 1)


def _hash_pair(left: Column, right: Column) -> Column:
    return F.xxhash64(left, right)


def _count_words_in_repeats(windows: Column) -> Column:
    """Count the words covered by repeated windows. The sort is skipped when all windows are distinct."""

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return window.hash.isin(
                F.get(sorted_windows, index - 1).hash,
                F.get(sorted_windows, index + 1).hash,
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        lengths = F.transform(
            starts,
            lambda start, index: F.least(
                F.get(starts, index + 1) - start, F.lit(_REPEAT_WINDOW)
            ),
        )
        return F.aggregate(lengths, F.lit(0), lambda acc, words: acc + words)

    indexed = F.transform(
        windows,
        lambda window, start: F.struct(window.alias("hash"), start.alias("start")),
    )
    all_distinct = F.size(F.array_distinct(windows)) == F.size(windows)
    return F.when(all_distinct, 0).otherwise(
        let(let(F.sort_array(indexed), find_repeat_starts), count_covered_words)
    )
