"""Remove boilerplate lines that appear on many distinct sites.

A line repeated within one site may be content; a line shared by many sites is not. Distinct sites per
line are estimated with a HyperLogLog sketch. Sketches are merged map-side, so even a line that appears
on every page shuffles only one small row per task. Exact counts are computed only for lines whose
estimate is too close to the threshold to be reliable.

Lines are split on ``\\n``, trimmed and compared by a 64-bit hash. Blank lines are always kept. Null text
is treated as empty, and all null sites count as one site. Duplicate rows do not increase the site count
and get identical results. Texts are never truncated, empty input produces empty output, and other
columns are ignored regardless of their names.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.llm.documents import (
    WHITE_SPACE,
    WORD_PATTERN,
    key_documents,
    let,
    with_join_hint,
    replace_text,
)
from linkscope.operators.joins import lookup_join
from linkscope.operators.rows import with_columns_once
from linkscope.storage.scratch import Stored, store

# An estimate is trusted if it is more than this many standard errors away from the threshold.
_SKETCH_MARGIN_STD_ERRORS = 6


@dataclass(frozen=True)
class BoilerplateConfig:
    """Settings for detecting boilerplate: lines that occur with at least ``min_sites`` values of the ``site`` column.

    Each sketch has ``2 ** sketch_bits`` registers. With ``keep_first``, the document with the smallest
    id keeps the line, preserving one copy of text duplicated across many sites. All rows tied for that
    id keep it, and null ids sort last.
    """

    min_sites: int = 10
    site: str = "source"
    sketch_bits: int = 10
    keep_first: bool = False

    @property
    def doubt(self) -> int:
        """Error margin around the threshold within which an estimate may misclassify a line."""
        return math.ceil(
            self.min_sites
            * _SKETCH_MARGIN_STD_ERRORS
            * 1.04
            / math.sqrt(2**self.sketch_bits)
        )


def strip_boilerplate(
    docs: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_lines``, ``n_removed`` and the cleaned ``text``."""
    return _with_cleaned_text(docs, config).select(
        "key.doc_id",
        F.size(F.split("text", "\n")).cast("long").alias("n_lines"),
        F.coalesce(F.array_size("places"), F.lit(0)).cast("long").alias("n_removed"),
        F.col("cleaned").alias("text"),
    )


def remove_boilerplate(
    docs: DataFrame, config: BoilerplateConfig = BoilerplateConfig()
) -> DataFrame:
    """Remove boilerplate lines, preserving the input schema. Documents containing only boilerplate are dropped."""
    retained = _with_cleaned_text(docs, config).filter(
        F.col("places").isNull() | F.col("cleaned").rlike(WORD_PATTERN)
    )
    return replace_text(retained, "cleaned")


def _with_cleaned_text(docs: DataFrame, config: BoilerplateConfig) -> DataFrame:
    """Return the keyed documents with their boilerplate line indices (``places``) and ``cleaned`` text."""
    keyed_docs = key_documents(docs)
    lines = store(_hash_lines(keyed_docs, config.site))
    occurrences = _find_occurrences(
        lines.frame, _find_boilerplate_lines(lines.frame, config)
    )
    if config.keep_first:
        occurrences = occurrences.filter("NOT key.doc_id <=> first_doc")
    removals = store(
        occurrences.groupBy("key").agg(F.expr("collect_set(place) AS places")),
        bytes="coalesce(4 * sum(size(places)), 0)",
    )
    lines.discard()

    def drop_marked_lines(doc_lines: Column) -> Column:
        retained_indices = F.array_except(
            F.sequence(F.lit(0), F.size(doc_lines) - 1), "places"
        )
        return F.concat_ws("\n", F.transform(retained_indices, lambda i: doc_lines[i]))

    cleaned = F.when(F.col("places").isNull(), F.col("text")).otherwise(
        let(F.split("text", "\n"), drop_marked_lines)
    )
    marked = keyed_docs.join(
        with_join_hint(removals.frame, removals.rows, removals.totals["bytes"]),
        "key",
        "left",
    )
    return with_columns_once(marked, cleaned=cleaned)


def _hash_lines(keyed_docs: DataFrame, site_col: str) -> DataFrame:
    trimmed_line = F.btrim("content", F.lit(WHITE_SPACE))
    return (
        keyed_docs.select(
            "key", "text", F.xxhash64(F.col("row")[site_col]).alias("site")
        )
        .select(
            "key", "site", F.posexplode(F.split("text", "\n")).alias("place", "content")
        )
        .filter(trimmed_line != "")
        .select("key", "site", "place", F.xxhash64(trimmed_line).alias("line"))
    )


def _find_boilerplate_lines(lines: DataFrame, config: BoilerplateConfig) -> Stored:
    """Return each boilerplate ``line`` with its occurrence ``count`` and smallest document id (``first_doc``)."""
    candidates = store(
        lines.groupBy("line")
        .agg(
            F.hll_sketch_estimate(F.hll_sketch_agg("site", config.sketch_bits)).alias(
                "estimate"
            ),
            F.expr("count(*) AS count"),
            F.expr("min(key.doc_id) AS first_doc"),
        )
        .filter(
            f"estimate >= {config.min_sites - config.doubt} AND count >= {config.min_sites}"
        )
    )
    above_margin = F.col("estimate") > config.min_sites + config.doubt
    exact_counts = (
        _find_occurrences(
            lines.select("line", "site"),
            candidates.subset(candidates.frame.filter(~above_margin)),
        )
        .groupBy("line")
        .agg(F.expr("count(DISTINCT site) AS sites"))
    )
    return store(
        candidates.frame.join(exact_counts, "line", "left").filter(
            above_margin | (F.col("sites") >= config.min_sites)
        )
    )


def _find_occurrences(lines: DataFrame, target_lines: Stored) -> DataFrame:
    lookup = target_lines.frame.select("line", "first_doc")
    return lookup_join(
        lines,
        lookup,
        ["line"],
        table_rows=target_lines.rows,
        key_counts=target_lines.frame,
    )
