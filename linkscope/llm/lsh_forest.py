"""Near-duplicate document clustering using an LSH forest over MinHash signatures.

1. Deduplicate documents with identical shingle sets.
2. In each tree, sort the sets by a slice of their signatures (Bawa, Condie and Ganesan, "LSH forest",
   2005). A *region* is an LSH bucket of sets that share a signature prefix. A sparse region is a single
   leaf, while a dense one is split on longer prefixes until its leaves are small.
3. Compare each set with its most similar longest-prefix neighbor and, in dense regions, with the
   region's hub (its most central set). This takes a few candidate pairs per set at any region size.
4. Exhaustively search regions that still span multiple components, comparing only cross-component pairs
   in bounded-size tiles, so leaf depth does not affect recall. A first pass filters candidates by their
   sketches and a second compares their full sets. Tiles emit only edges that merge components.

Every edge is verified against the full sets, with shingles compared by 64-bit hash. The false negative
rate is below 1 in 100,000 for pairs at the threshold, and far lower for more similar pairs.

Null text is treated as empty, and text without words matches nothing. Duplicate rows get identical
results. Rows that share an id are distinguished by text, with the smaller hash breaking ties for cluster
representative. Null ids sort last, so a cluster's id is null only if all its ids are null. Text is never
truncated, empty input gives empty output, and other columns are ignored regardless of their names.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.llm.documents import key_documents, with_join_hint, exclude_documents
from linkscope.llm.minhash import (
    LSHForestConfig,
    crossing_links,
    crossing_sets,
    prefix_neighbors,
    with_sketches,
)
from linkscope.llm.shingles import with_shingles
from linkscope.operators.batches import map_groups
from linkscope.operators.graph.components import connected_components
from linkscope.operators.graph.neighbors import distinct_nodes
from linkscope.operators.joins import lookup_join, salted_join, sized
from linkscope.operators.parallel import task_count
from linkscope.storage.scratch import Stored, save, store

# Minimum fraction of trees in which a set must be assigned the same hub to be compared with it.
_HUB_SHARE = 0.1

# Estimated size of one digest and key in a broadcast join table.
_REPRESENTATIVE_BYTES = 128

# A full shingle set takes one extra page slot per this many shingles.
_SHINGLES_PER_SLOT = 4096


def find_duplicate_clusters(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles``, ``component_id`` and ``kept``.

    ``component_id`` is the smallest id in the connected component, and ``kept`` marks the document with that id.
    """
    return _cluster_documents(docs, forest).selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "key.doc_id <=> leader.doc_id AS kept",
    )


def keep_cluster_representatives(
    docs: DataFrame, forest: LSHForestConfig = LSHForestConfig()
) -> DataFrame:
    """Return each cluster's representative document unchanged, including any rows with the same id and text."""
    return exclude_documents(
        docs, _cluster_documents(docs, forest).filter("key != leader")
    )


def _cluster_documents(docs: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Return each document's ``key``, shingle set ``size`` and cluster representative's key (``leader``)."""
    texts = key_documents(docs).select("key", "text")
    sketches = save(with_sketches(texts, forest))
    sets = store(
        sketches.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(struct(key.doc_id IS NULL AS unnamed, key)) AS first"),
            *(F.first(name).alias(name) for name in ("regions", "signature", "parity")),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    members = _find_shared_regions(sets.frame)
    candidates = store(
        _find_nearest_neighbors(members, sets.frame, forest)
        .union(_find_hub_pairs(members, forest))
        .distinct()
    )
    labels = store(
        connected_components(_confirmed(candidates, sets.frame, texts, forest).frame)
    )
    labels = _merge_linked_components(members, labels, sets.frame, texts, forest)
    representatives = _select_representatives(sets.frame, labels)
    documents = sketches.select("key", "size", "digest")
    digest_counts = sketches.groupBy("digest").count()
    table_bytes = representatives.rows * _REPRESENTATIVE_BYTES
    clustered = lookup_join(
        documents,
        representatives.frame,
        ["digest"],
        "left",
        table_rows=representatives.rows,
        table_bytes=table_bytes,
        key_counts=digest_counts,
    )
    return clustered.selectExpr("key", "size", "coalesce(leader, key) AS leader")


def _find_shared_regions(sets: DataFrame) -> DataFrame:
    """Return ``node``, ``tree``, ``region`` and the region's set ``count`` for regions with multiple sets."""
    members = sets.selectExpr("node", "posexplode(regions) AS (tree, region)")
    shared = store(members.groupBy("region").count().filter("count > 1"))
    return save(
        lookup_join(
            members,
            shared.frame,
            ["region"],
            table_rows=shared.rows,
            key_counts=shared.frame,
        )
    )


def _find_nearest_neighbors(
    members: DataFrame, sets: DataFrame, forest: LSHForestConfig
) -> DataFrame:
    """Pair each set ``src`` with the lower-id prefix neighbor ``dst`` that has the most similar signature."""

    def find_neighbors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            yield from prefix_neighbors(batch, forest)

    # Below the region depth, a tree reuses the next trees' hashes. Range partitioning can split a region across tasks.
    levels = min(forest.extra_depth, forest.hashes)
    label_expr = f"substring(signature || signature, (tree + 1) * {forest.region_depth} + 1, {levels}) AS label"
    sort_cols = ["region", "label", "node"]
    return (
        members.join(sets.hint("merge"), "node")
        .selectExpr("region", label_expr, "node", "size", "signature")
        .repartitionByRange(task_count(sets.sparkSession), *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(find_neighbors, "src BIGINT, dst BIGINT, agreement INT")
        .groupBy("src")
        .agg(F.expr("max_by(dst, agreement) AS dst"))
    )


def _find_hub_pairs(members: DataFrame, forest: LSHForestConfig) -> DataFrame:
    """Pair sets in dense regions with the region's hub, the member whose dense regions are largest in total."""
    dense_members = members.filter(f"count > {forest.leaf_sets}")
    hubs = store(
        dense_members.selectExpr("*", "sum(count) OVER (PARTITION BY node) AS company")
        .groupBy("region", "count")
        .agg(F.expr("max(struct(company, node)).node AS dst"))
    )
    return (
        lookup_join(
            dense_members.drop("count"),
            hubs.frame,
            ["region"],
            table_rows=hubs.rows,
            key_counts=hubs.frame,
        )
        .groupBy(F.expr("node AS src"), "dst")
        .count()
        .filter(f"src != dst AND count >= {_HUB_SHARE * forest.trees}")
        .drop("count")
    )


def _merge_linked_components(
    members: DataFrame,
    labels: Stored,
    sets: DataFrame,
    texts: DataFrame,
    forest: LSHForestConfig,
) -> Stored:
    """Return ``labels`` after merging all components that have matching sets in a shared region."""
    sketches = sets.select("node", "size", "signature", "parity")
    candidate_nodes = _search_tiles(
        members.withColumn("places", F.lit(1)),
        labels,
        sketches,
        forest,
        crossing_sets,
        "node BIGINT",
    )
    candidates = store(
        sets.join(candidate_nodes.distinct(), "node").select(
            "first.key", *sketches.columns
        )
    )
    if not candidates.rows:
        return labels
    shingle_sets = _with_shingle_sets(candidates, texts, forest)
    slots = candidates.frame.selectExpr(
        "node", f"1 + size div {_SHINGLES_PER_SLOT} AS places"
    )
    members = members.join(sized(slots, candidates.rows), "node")
    full_sets = candidates.frame.drop("key").join(
        shingle_sets.frame.toDF("node", "shingles").hint("merge"), "node"
    )
    edges = store(
        _search_tiles(
            members, labels, full_sets, forest, crossing_links, "src BIGINT, dst BIGINT"
        ).distinct()
    )
    shingle_sets.discard()
    return (
        store(connected_components(edges.frame.union(labels.frame)))
        if edges.rows
        else labels
    )


def _search_tiles(
    members: DataFrame,
    labels: Stored,
    sets: DataFrame,
    forest: LSHForestConfig,
    search_fn: Callable,
    schema: str,
) -> DataFrame:
    """Apply ``search_fn`` to tiles (pairs of pages) that cover every cross-component pair in each region.

    ``places`` is the number of page slots a set takes. The largest (``major``) component of a large region gets
    dedicated pages, which are never compared with each other.
    """
    labeled = members.join(sized(labels.frame, labels.rows), "node", "left").selectExpr(
        "region", "node", "places", "coalesce(component, node) AS component"
    )
    page_size = forest.page_sets
    regions = store(
        labeled.groupBy("region", "component")
        .agg(F.expr("sum(places) AS count"))
        .groupBy("region")
        .agg(
            *map(
                F.expr,
                (
                    "sum(count) AS count",
                    "max(count) AS most",
                    "max_by(component, count) AS major",
                ),
            )
        )
        .filter("most < count")
        .selectExpr(
            "region",
            "count",
            "major",
            f"int(ceil((count - most) / {page_size})) AS minor_pages",
            f"if(count > {page_size}, int(ceil(most / {page_size})), 0) AS major_pages",
        )
    )
    tiles = (
        lookup_join(
            labeled,
            regions.frame,
            ["region"],
            table_rows=regions.rows,
            key_counts=regions.frame,
        )
        .join(sets.hint("merge"), "node")
        .selectExpr("*", "component = major AND major_pages > 0 AS is_major")
        .selectExpr(
            "*",
            "if(is_major, minor_pages + pmod(hash(node), major_pages), pmod(hash(node), minor_pages)) AS page",
            "explode(sequence(0, minor_pages + if(is_major, 0, major_pages) - 1)) AS other",
        )
        .withColumns(
            {"low": F.least("page", "other"), "high": F.greatest("page", "other")}
        )
        .select("region", "low", "high", "page", "component", *sets.columns)
    )
    return map_groups(
        tiles,
        ["region", "low", "high"],
        partial(search_fn, forest=forest),
        schema,
        order=["page"],
    )


def _with_shingle_sets(
    nodes: Stored, texts: DataFrame, forest: LSHForestConfig
) -> Stored:
    """Look up each node's text by ``key`` and compute its full shingle set."""
    keys = with_join_hint(nodes.frame.select("key", "node"), nodes.rows)
    return store(
        with_shingles(
            texts.join(keys, "key").select("node", "text").dropDuplicates(["node"]),
            forest.words,
        )
    )


def _confirmed(
    pairs: Stored, sets: DataFrame, texts: DataFrame, forest: LSHForestConfig
) -> Stored:
    """Return the ``pairs`` whose full sets meet the Jaccard threshold. Only candidate texts are re-shingled."""
    candidates = store(
        sets.join(distinct_nodes(pairs.frame), "node").select("first.key", "node")
    )
    shingle_sets = _with_shingle_sets(candidates, texts, forest)
    dst_sets, src_sets = (
        shingle_sets.frame.toDF(*names).hint("merge")
        for names in (("dst", "theirs"), ("src", "ours"))
    )
    overlap_expr = "size(array_intersect(ours, theirs))"
    percent = forest.percent
    edges = store(
        salted_join(pairs.frame, dst_sets, ["dst"])
        .transform(
            salted_join,
            src_sets,
            ["src"],
            key_counts=pairs.frame.groupBy("src").count(),
        )
        .filter(
            f"{100 + percent}L * {overlap_expr} >= {percent}L * (size(ours) + size(theirs))"
        )
        .select("src", "dst")
    )
    shingle_sets.discard()
    return edges


def _select_representatives(sets: DataFrame, labels: Stored) -> Stored:
    """Return the cluster representative (``leader``) for each ``digest`` with exact or near duplicates."""
    duplicates = (
        sets.join(sized(labels.frame, labels.rows), "node", "left")
        .filter("copies > 1 OR component IS NOT NULL")
        .selectExpr("digest", "first", "coalesce(component, node) AS component")
    )
    clusters = store(
        duplicates.groupBy("component").agg(
            F.expr("min(first).key AS leader"), F.expr("count(*) AS count")
        )
    )
    clustered = lookup_join(
        duplicates,
        clusters.frame,
        ["component"],
        table_rows=clusters.rows,
        key_counts=clusters.frame,
    )
    return store(clustered.select("digest", "leader"))
