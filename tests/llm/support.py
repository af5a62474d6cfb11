"""Builders for small test corpora. All texts are synthetic."""

import random
import re
import string

import duckdb
import pyarrow as pa
from pyspark.sql import functions as F

from linkscope.llm.tables import SCHEMAS
from linkscope.operators.rows import create_local_df
from linkscope.sources.tables import table_path

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Names that collide with the operators' internal columns, plus one that needs quoting.
CLASHING_NAMES = (
    "key",
    "row",
    "words",
    "lines",
    "line",
    "count",
    "size",
    "salt",
    "places",
    "cleaned",
    "kept",
    "digest",
    "node",
    "item",
    "spans",
    "length",
    "piece",
    "step",
    "serial",
    "part",
    "bytes",
    "segments",
    "owner",
    "a.b `c`",
    "conv",
    "entry",
    "turns",
    "depth",
    "region",
    "signature",
    "audit",
)


def random_sentence(seed, num_words=60):
    """Generate a sentence of random words. Different seeds produce no shared word sequences."""
    rng = random.Random(seed)
    return (
        " ".join(
            "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))
            for _ in range(num_words)
        )
        + "."
    )


def split_words(text, lower=False):
    return re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_LOWER) if lower else text or ""
    )


def make_documents_df(spark, records):
    """Build a documents DataFrame from ``(id, text[, source])`` tuples."""
    rows = [
        (id_, text, "en", source[0] if source else "site", text and len(text))
        for id_, text, *source in records
    ]
    return create_local_df(
        spark, [(*row[:4], row[4] or None) for row in rows], SCHEMAS["documents"]
    )


def with_clashing_columns(df):
    extra_columns = [F.lit(f"own {name}").alias(name) for name in CLASHING_NAMES]
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("a"), F.lit(1)).alias("tags")
    )


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def run_sql(sql, data_dir, **extra_tables):
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS FROM read_parquet('{table_path(data_dir, name)}')"
            )
        for name, values in extra_tables.items():
            conn.execute(f"CREATE VIEW {name} AS SELECT unnest({values})")
        return pa.table(conn.sql(sql))
