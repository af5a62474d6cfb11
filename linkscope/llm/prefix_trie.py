"""Build a prefix trie over conversation turns and count the words saved by prefix sharing.

A conversation may branch from a base conversation and inherit its leading turns. Branched conversations
are never materialized. Running fingerprint products (see :mod:`linkscope.llm.fingerprints`) are computed
once per base head and once per conversation suffix, and a prefix's fingerprint is the product of the two.
Prefixes with the same depth and fingerprint form one node if they also share a parent and turn reference,
which proves them equal by induction. If this check fails, fingerprints are recomputed with a new salt.

Subtree totals are computed without iterating over levels. Each node is counted only by its smallest
member, each conversation computes a running total in descending depth order, and each node sums those
totals over its members.

See :mod:`linkscope.llm.turns` for the handling of nulls, ties, duplicate rows and extra columns. Empty
texts have no words, texts are never truncated, and empty input produces no nodes, not even a root.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.llm.documents import WORD_PATTERN, text_or_empty
from linkscope.llm.fingerprints import (
    EMPTY_FINGERPRINT,
    FingerprintConfig,
    extend_fingerprint,
    with_running_products,
)
from linkscope.llm.turns import (
    conversation_key,
    hash_concatenated_parts,
    paginate_turns,
    turn_digest,
)
from linkscope.operators.joins import lookup_join
from linkscope.operators.ordering import (
    SLICE_BITS,
    with_row_numbers,
    with_running_totals,
)
from linkscope.operators.rows import explode_range, create_local_df
from linkscope.storage.scratch import Stored, save, store

BRANCHES_SCHEMA = "conv_id BIGINT, base_id BIGINT, head BIGINT"

_NODE_KEY = ["depth", "node"]
_MAX_HASH_ATTEMPTS = 4

# Estimated size of one fingerprint in a broadcast join table.
_FINGERPRINT_BYTES = 80


class FingerprintCollision(RuntimeError):
    """Raised when distinct turns or prefixes hash to the same value."""


class Trie(NamedTuple):
    """The ``nodes`` of a trie, and the ``turn_ref``, ``role`` and ``text`` of all distinct ``turns``.

    A node's members are the conversations that start with its prefix. ``nodes`` has these columns:

    - ``conv_id`` (of the smallest member) and ``depth``: the node's key
    - ``parent_conv_id``: the ``conv_id`` of the parent node
    - ``n_convs`` and ``n_children``: the number of members and of child nodes
    - ``n_leaves``: the number of leaves in the subtree
    - ``saved_tokens``: the words in the subtree, counted once for each member after the first
    - ``ends_sha256``: the hash of the ascending, comma-joined ids of the members that end at the node
    - ``turn_ref``: the reference to the last turn of the prefix, or null for the root
    """

    nodes: DataFrame
    turns: DataFrame


def prefix_trie(
    turns: DataFrame,
    branches: DataFrame | None = None,
    hashing: FingerprintConfig = FingerprintConfig(),
) -> Trie:
    """Build the trie of all conversations in ``turns`` or ``branches``.

    Each row of ``branches`` replaces the first ``head`` turns of ``conv_id`` with up to ``head`` original
    turns of ``base_id``. A null base contributes no turns, and a null or negative head is treated as 0.
    If a conversation has multiple rows, the smallest is used.
    """
    if branches is None:
        branches = create_local_df(turns.sparkSession, [], BRANCHES_SCHEMA)
    distinct_turns = _deduplicate_turns(turns)
    references = _build_turn_references(turns, hashing.page)
    layouts = _build_branch_layouts(references.frame, branches)
    for attempt in range(_MAX_HASH_ATTEMPTS):
        prefixes = save(_fingerprint_prefixes(references, layouts, hashing, attempt))
        nodes = store(
            _aggregate_nodes(prefixes),
            mixed="count_if(NOT is_pure)",
            shared="count_if(count > 1)",
            ends="max(ends)",
        )
        if not nodes.totals["mixed"]:
            return Trie(_enrich_nodes(nodes, prefixes, hashing.page), distinct_turns)
    raise FingerprintCollision(
        f"different prefixes had equal fingerprints in {_MAX_HASH_ATTEMPTS} draws; use a larger prime"
    )


def _deduplicate_turns(turns: DataFrame) -> DataFrame:
    """Materialize the distinct turns and check that their ``turn_ref`` values are unique."""
    distinct_turns = turns.select(text_or_empty("role"), text_or_empty()).distinct()
    stored = store(
        distinct_turns.select(
            turn_digest(F.col("role"), F.col("text")).alias("turn_ref"), "*"
        )
    )
    if stored.frame.select("turn_ref").distinct().count() < stored.rows:
        raise FingerprintCollision("different turns have the same reference")
    return stored.frame


def _build_turn_references(turns: DataFrame, page_size: int) -> Stored:
    """Return one row per turn with its ``conv``, 1-based position ``place``, ``turn_ref`` and count of ``words``."""
    exploded = paginate_turns(turns, page_size).frame.selectExpr(
        "conv", "part", "posexplode(turns) AS (nth, turn)"
    )
    return store(
        exploded.select(
            "conv",
            F.expr(f"part * {page_size} + nth + 1 AS place"),
            turn_digest(F.col("turn.role"), F.col("turn.text")).alias("turn_ref"),
            F.regexp_count("turn.text", F.lit(WORD_PATTERN))
            .cast("long")
            .alias("words"),
        ),
        longest="coalesce(max(place), 0)",
    )


def _build_branch_layouts(references: DataFrame, branches: DataFrame) -> Stored:
    """Compute each conversation's ``length`` and turns inherited from its base (``borrowed``) or by branches (``lent``)."""
    turn_counts = store(references.groupBy("conv").count())
    base = F.when(F.col("base_id").isNotNull(), conversation_key("base_id")).alias(
        "base"
    )
    head = F.greatest(F.col("head").cast("long"), F.lit(0)).alias("head")
    unique_branches = branches.groupBy(conversation_key().alias("conv")).agg(
        F.min(F.struct(base, head)).alias("branch")
    )
    convs = (
        turn_counts.frame.join(unique_branches, "conv", "full")
        .select("conv", "count", "branch.*")
        .fillna(0, ["count", "head"])
    )
    base_counts = turn_counts.frame.toDF("base", "available")
    layouts = save(
        lookup_join(
            convs, base_counts, ["base"], "left", table_rows=turn_counts.rows
        ).selectExpr(*convs.columns, "least(head, coalesce(available, 0)) AS borrowed")
    )
    head_lengths = (
        layouts.filter("borrowed > 0")
        .groupBy(F.expr("base AS conv"))
        .agg(F.expr("max(borrowed) AS lent"))
    )
    return store(
        layouts.join(head_lengths, "conv", "left").selectExpr(
            "*", "borrowed + greatest(count - head, 0) AS length"
        ),
        most_borrowed="coalesce(max(borrowed), 0)",
    )


def _fingerprint_prefixes(
    references: Stored, layouts: Stored, hashing: FingerprintConfig, salt: int
) -> DataFrame:
    """Return one row per prefix of each ``conv``, with its ``node`` and ``parent`` fingerprints."""
    factors = (
        lookup_join(
            references.frame,
            layouts.frame,
            ["conv"],
            table_rows=layouts.rows,
            key_counts=layouts.frame,
        )
        .withColumn("factor", F.expr(f"unhex(sha2(turn_ref || binary('{salt}'), 256))"))
        .selectExpr(
            "*",
            "stack(2, true, if(place <= lent, place, 0), false, place - head) AS (in_head, step)",
        )
        .filter("step > 0")
        .select(
            "conv",
            "in_head",
            "step",
            "factor",
            "turn_ref",
            "words",
            "borrowed",
            "length",
        )
    )
    products = with_running_products(
        factors, ["conv", "in_head"], references.totals["longest"], hashing
    )

    branches = layouts.frame.filter("borrowed > 0").select(
        "conv", "base", "borrowed", "length"
    )
    if layouts.totals["most_borrowed"] > hashing.page:
        head_steps = explode_range(branches, "borrowed", "step")
    else:
        head_steps = branches.selectExpr("*", "explode(sequence(1L, borrowed)) AS step")
    base_heads = store(
        products.filter("in_head")
        .drop("in_head", "borrowed", "length")
        .withColumnRenamed("conv", "base")
    )
    heads = save(
        _lookup_fingerprints(
            head_steps, base_heads.frame, ["base", "step"], "inner", 2 * base_heads.rows
        )
    )

    suffix_starts = heads.filter("step = borrowed").selectExpr(
        "conv", "product AS start"
    )
    suffixes = _lookup_fingerprints(
        products.filter("NOT in_head"),
        suffix_starts,
        ["conv"],
        "left",
        layouts.rows,
        layouts.frame,
    )
    roots = layouts.frame.select(
        "conv",
        "length",
        F.expr("0L AS step"),
        F.lit(EMPTY_FINGERPRINT).alias("product"),
    )
    return (
        suffixes.withColumns(
            {"step": F.expr("borrowed + step"), **extend_fingerprint("start", hashing)}
        )
        .unionByName(heads, allowMissingColumns=True)
        .unionByName(roots, allowMissingColumns=True)
        .selectExpr(
            "conv",
            "step AS depth",
            "product AS node",
            "before AS parent",
            "turn_ref",
            "coalesce(words, 0) AS words",
            "step = length AS is_end",
        )
    )


def _aggregate_nodes(prefixes: DataFrame) -> DataFrame:
    """Group prefixes into nodes with a member ``count``, terminal member count (``ends``) and minimum id (``owner``)."""
    return prefixes.groupBy(*_NODE_KEY).agg(
        F.expr("min(conv.conv_id) AS owner"),
        F.expr("count(*) AS count"),
        F.expr("count_if(is_end) AS ends"),
        F.expr("min(parent) AS parent"),
        F.expr("min(turn_ref) AS turn_ref"),
        F.expr(
            "min(parent) <=> max(parent) AND min(turn_ref) <=> max(turn_ref) AS is_pure"
        ),
    )


def _enrich_nodes(nodes: Stored, prefixes: DataFrame, page_size: int) -> DataFrame:
    """Build the nodes table of :class:`Trie`. Most nodes have one member, so only shared nodes are looked up."""
    shared = nodes.frame.filter("count > 1").select(
        *_NODE_KEY, "owner", "count", "ends"
    )
    n_shared = nodes.totals["shared"]
    members = _lookup_fingerprints(
        prefixes, shared, _NODE_KEY, "left", n_shared, shared
    ).selectExpr(
        "conv",
        *_NODE_KEY,
        "count IS NULL OR owner <=> conv.conv_id AS owns",
        "coalesce(count = ends, is_end) AS is_leaf",
        "coalesce(count - 1, 0) * words AS repeated",
        f"is_end AND coalesce(ends, 1) <= {page_size} AS among_few",
        f"is_end AND ends > {page_size} AS among_many",
        f"-shiftright(depth, {SLICE_BITS}) AS slice",
    )
    running_totals = with_running_totals(
        members,
        ["conv"],
        ["depth DESC"],
        leaves="int(owns AND is_leaf)",
        saved="if(owns, repeated, 0)",
    )
    children = nodes.frame.filter("depth > 0").selectExpr(
        "depth - 1 AS depth", "parent AS node", "true AS is_child"
    )
    subtrees = (
        running_totals.unionByName(children, allowMissingColumns=True)
        .groupBy(*_NODE_KEY)
        .agg(
            F.expr("count(is_child) AS n_children"),
            F.expr("sum(leaves) AS n_leaves"),
            F.expr("sum(saved) AS saved_tokens"),
            F.sha2(
                _concat_sorted_ids(F.expr("if(among_few, conv.conv_id, NULL)")), 256
            ).alias("ends_sha256"),
        )
    )
    if (nodes.totals["ends"] or 0) > page_size:
        subtrees = subtrees.join(
            _long_list_digests(members.filter("among_many"), page_size),
            _NODE_KEY,
            "left",
        )
        subtrees = subtrees.withColumn(
            "ends_sha256", F.coalesce("sha256", "ends_sha256")
        ).drop("sha256")
    parents = shared.selectExpr(
        "depth + 1 AS depth", "node AS parent", "owner AS parent_owner", "count"
    )
    with_parents = _lookup_fingerprints(
        nodes.frame,
        parents.drop("count"),
        ["depth", "parent"],
        "left",
        n_shared,
        parents,
    )
    return with_parents.join(subtrees, _NODE_KEY).selectExpr(
        "owner AS conv_id",
        "depth",
        "if(depth = 0, NULL, coalesce(parent_owner, owner)) AS parent_conv_id",
        "count AS n_convs",
        *subtrees.drop(*_NODE_KEY).columns,
        "turn_ref",
    )


def _long_list_digests(terminal_members: DataFrame, page_size: int) -> DataFrame:
    """Compute the ``sha256`` of the ids at nodes where many conversations end, sorting the ids in pages."""
    ids = terminal_members.select(
        F.struct(*_NODE_KEY).alias("at"), "conv.conv_id"
    ).dropna()
    numbered = with_row_numbers(ids, ["at"], ["conv_id"], "nth")
    pages = numbered.groupBy("at", F.expr(f"nth div {page_size} AS part")).agg(
        _concat_sorted_ids(F.col("conv_id")).alias("piece")
    )
    return hash_concatenated_parts(pages, "at", ",").select("at.*", "sha256")


def _concat_sorted_ids(ids: Column) -> Column:
    return F.array_join(F.sort_array(F.collect_list(ids)).cast("array<string>"), ",")


def _lookup_fingerprints(
    df: DataFrame,
    lookup_df: DataFrame,
    on: list[str],
    how: str,
    n_fingerprints: int,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, estimating the lookup table's size from ``n_fingerprints``."""
    size_bytes = n_fingerprints * _FINGERPRINT_BYTES
    return lookup_join(
        df,
        lookup_df,
        on,
        how,
        table_rows=n_fingerprints,
        table_bytes=size_bytes,
        key_counts=key_counts,
    )
