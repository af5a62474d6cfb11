"""Helpers for keying document tables and applying operator results back to the original rows.

A document table has an integer ``doc_id``, a ``text`` column, and any number of other columns. A word
is a run of characters other than ASCII whitespace.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.operators.joins import sized
from linkscope.storage.scratch import store

WHITE_SPACE = " \t\n\v\f\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Estimated size of one document key in a broadcast join's hash table.
_KEY_BYTES = 96


def text_or_empty(col_name: str = "text") -> Column:
    """Return the column ``col_name`` with nulls replaced by empty strings."""
    return F.coalesce(col_name, F.lit("")).alias(col_name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda in ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def key_documents(docs_df: DataFrame) -> DataFrame:
    """Return each document's join ``key``, non-null ``text`` and original ``row`` as a struct.

    The key combines ``doc_id`` with a hash of the text, so it is safe to join on even with null or
    duplicate ids, and only duplicate documents share a key. Nesting the caller's columns in ``row``
    prevents name collisions with an operator's columns.
    """
    key = F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )
    return docs_df.select(key.alias("key"), text_or_empty(), F.struct("*").alias("row"))


def replace_text(keyed_df: DataFrame, text_col: str) -> DataFrame:
    """Restore the original columns from :func:`key_documents` output, taking the text from ``text_col``.

    If there is an ``n_chars`` column, it is recomputed for rows whose text changed.
    """
    updated_row = F.col("row").withField("text", F.col(text_col))
    row_schema = keyed_df.schema["row"].dataType
    if "n_chars" in row_schema.names:
        updated_row = updated_row.withField(
            "n_chars", F.length(text_col).cast(row_schema["n_chars"].dataType)
        )
    row = F.when(F.col(text_col) == F.col("text"), F.col("row")).otherwise(updated_row)
    return keyed_df.select(F.inline(F.array(row)))


def with_join_hint(df: DataFrame, n_rows: int, extra_bytes: int = 0) -> DataFrame:
    """Add a join hint based on the estimated size of ``n_rows`` document keys plus ``extra_bytes``."""
    return sized(df, n_rows, n_rows * _KEY_BYTES + extra_bytes)


def exclude_documents(docs_df: DataFrame, excluded_df: DataFrame) -> DataFrame:
    """Drop documents whose ``key`` is in ``excluded_df``. Small key sets are broadcast to avoid shuffling texts."""
    keys = store(excluded_df.select("key").distinct())
    return (
        key_documents(docs_df)
        .join(with_join_hint(keys.frame, keys.rows), "key", "left_anti")
        .select("row.*")
    )
