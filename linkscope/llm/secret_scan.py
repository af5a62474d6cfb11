"""Detect and redact credentials in documents without a shuffle.

An Aho-Corasick automaton finds all keywords in a single pass, regardless of the number of rules.
A rule's regex is evaluated only at offsets where one of its keywords starts, and each match must
then pass the rule's validator, such as a checksum check.

Rows are scanned independently, so duplicate rows and null ids pass through, and empty input yields
empty output. Null text is treated as empty and has no spans. Texts are never truncated. Other columns
do not affect the scan, regardless of their names.
"""

import re
import string
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from itertools import chain

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.llm.batches import map_texts
from linkscope.llm.documents import key_documents, text_or_empty, replace_text
from linkscope.llm.secret_rules import RULES, SecretRule
from linkscope.operators.rows import with_columns_once

REDACTION_MARKER = "[REDACTED]"

_SPANS_TYPE = pa.list_(
    pa.struct([("start", pa.int64()), ("rule", pa.int32()), ("end", pa.int64())])
)


def find_secrets(docs: DataFrame, rules: Sequence[SecretRule] = RULES) -> DataFrame:
    """Return one row per document with its ``doc_id`` and secret ``spans`` (``kind``, ``start``, ``end``).

    Each span covers a full match as a half-open range of code points. Matches of the same rule are
    leftmost and non-overlapping; matches of different rules may overlap. Spans are sorted by start
    offset, with ties broken by the order of ``rules``.
    """

    def build_batch_scanner() -> Callable[[pa.Array], list[pa.Array]]:
        scan = _build_scanner(rules)
        return lambda texts: [
            pa.array([list(scan(text)) for text in texts.to_pylist()], _SPANS_TYPE)
        ]

    spans_df = map_texts(
        docs.select("doc_id", text_or_empty()),
        build_batch_scanner,
        "spans ARRAY<STRUCT<start: BIGINT, rule: INT, end: BIGINT>>",
    )
    kinds = F.lit([rule.kind for rule in rules])

    def label_span(span: Column) -> Column:
        return F.struct(
            kinds[span.rule].alias("kind"),
            span.start.alias("start"),
            span.end.alias("end"),
        )

    return spans_df.select(
        "doc_id", F.transform(F.sort_array("spans"), label_span).alias("spans")
    )


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = RULES, marker: str = REDACTION_MARKER
) -> DataFrame:
    """Replace each span detected by :func:`find_secrets` with ``marker``, preserving the input columns.

    Overlapping spans are merged into one marker. Documents without spans are unchanged, including null text.
    """

    @F.arrow_udf("string")
    def redact_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scan = _build_scanner(rules)
        for batch in batches:
            texts = (text.as_py() for text in batch)
            yield pa.array(
                [_redact_spans(text, sorted(scan(text)), marker) for text in texts],
                pa.string(),
            )

    return replace_text(
        with_columns_once(
            key_documents(docs), redacted=F.coalesce(redact_batches("text"), "text")
        ),
        "redacted",
    )


def _redact_spans(
    text: str, spans: Sequence[tuple[int, int, int]], marker: str
) -> str | None:
    """Replace sorted ``spans`` with ``marker``. Return None for clean text to avoid sending it back to the JVM."""
    segments, redacted_end = [], 0
    for start, _, end in spans:
        if start >= redacted_end:
            segments.append(text[redacted_end:start])
        redacted_end = max(redacted_end, end)
    return marker.join([*segments, text[redacted_end:]]) if spans else None


def _build_scanner(
    rules: Sequence[SecretRule],
) -> Callable[[str], Iterator[tuple[int, int, int]]]:
    """Build a function that yields ``(start, rule_index, end)`` for each secret in a text."""
    patterns = [re.compile(rule.pattern, re.ASCII) for rule in rules]
    prefilters = [
        _build_prefilter(rules, alphabet)
        for alphabet in {rule.alphabet for rule in rules}
    ]

    def scan(text: str) -> Iterator[tuple[int, int, int]]:
        # Encode one byte per code point so that offsets match the original text.
        ascii_bytes = text.encode("ascii", "replace")
        last_match_ends = [0] * len(rules)
        for start, rule_index in chain.from_iterable(
            prefilter(ascii_bytes) for prefilter in prefilters
        ):
            if start >= last_match_ends[rule_index] and (
                match := patterns[rule_index].match(text, start)
            ):
                last_match_ends[rule_index] = match.end()
                if rules[rule_index].accepts(match):
                    yield start, rule_index, match.end()

    return scan


def _build_prefilter(
    rules: Sequence[SecretRule], alphabet: str
) -> Callable[[bytes], Iterator[tuple[int, int]]]:
    """Build a function that yields ``(start, rule_index)`` for keyword hits of the rules using ``alphabet``."""
    if alphabet:
        translation_table = bytes.maketrans(
            alphabet.encode(), alphabet[0].encode() * len(alphabet)
        )
    else:
        translation_table = bytes.maketrans(
            string.ascii_uppercase.encode(), string.ascii_lowercase.encode()
        )
    rule_indices_by_keyword = defaultdict(list)
    for rule_index, rule in enumerate(rules):
        for keyword in rule.keywords if rule.alphabet == alphabet else ():
            rule_indices_by_keyword[
                keyword.encode().translate(translation_table).decode()
            ].append(rule_index)
    automaton = ahocorasick.Automaton()
    for keyword, rule_indices in rule_indices_by_keyword.items():
        automaton.add_word(keyword, (len(keyword), rule_indices))
    automaton.make_automaton()

    def find_keywords(text: bytes) -> Iterator[tuple[int, int]]:
        for end_index, (length, rule_indices) in automaton.iter(
            text.translate(translation_table).decode()
        ):
            yield from (
                (end_index + 1 - length, rule_index) for rule_index in rule_indices
            )

    return find_keywords
