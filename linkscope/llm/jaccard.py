"""Exact Jaccard similarity self-join of documents over word shingles, using count vectors indexed in R-trees.

1. Deduplicate documents that have identical shingle sets.
2. Prune sets with too many unique shingles, since those cannot contribute to any overlap. Reduce the
   remaining sets to their shared shingles and represent each as a point: a vector of counts per hash
   bucket. Sets with the same size and shared shingles, such as templated pages, become one weighted point.
3. :mod:`linkscope.llm.point_join` indexes the points in R-trees, prunes by the sum of element-wise
   minima, and verifies the remaining candidate pairs.
4. The join returns a spanning forest and link counts instead of pairs, and graph contraction finds
   the connected components.

No step introduces false negatives; shingles are compared by 64-bit hashes.

Null text is treated as empty, and a text without words has no links. Duplicate rows are treated as
separate documents linked to each other. Rows that share an id are distinguished by text. Null ids sort
last, so a component has a null id only if all of its ids are null. Texts are never truncated, empty
input produces empty output, and other columns are ignored regardless of their names.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.llm.count_tree import is_similar
from linkscope.llm.documents import key_documents, with_join_hint, exclude_documents
from linkscope.llm.point_join import SimilarityConfig, link_points
from linkscope.llm.shingles import with_shingles
from linkscope.operators.graph.components import connected_components
from linkscope.operators.joins import lookup_join, salted_join
from linkscope.storage.scratch import Stored, save, store

# The first pass samples this multiple of the minimum fraction of shingles needed to prune a set.
_PROBE_MARGIN = 1.5


def similarity_components(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one row per document with ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the document's connected component, including its own.
    """
    return _cluster_documents(docs, config, count_links=False).selectExpr(
        "key.doc_id", "size AS n_shingles", "leader.doc_id AS component_id"
    )


def similarity_groups(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return :func:`similarity_components` plus ``n_links``, the number of other rows each row links to directly.

    Counting links requires visiting every pair in a cluster of loosely similar pages; finding components does not.
    """
    return _cluster_documents(docs, config, count_links=True).selectExpr(
        "key.doc_id",
        "size AS n_shingles",
        "leader.doc_id AS component_id",
        "links AS n_links",
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the document with the smallest id in each cluster, unchanged.

    Ties are broken by the smallest text hash, then by the sort order of the rows serialized as JSON.
    """
    duplicates = store(
        _cluster_documents(docs, config, count_links=False)
        .filter("links > 0")
        .groupBy("key", F.expr("key = leader AS leads"))
        .count()
        .filter("count > 1 OR NOT leads"),
        repeated="count_if(leads)",
    )
    unique_docs = exclude_documents(docs, duplicates.frame)
    if not duplicates.totals["repeated"]:
        return unique_docs
    tied_keys = with_join_hint(
        duplicates.frame.filter("leads"), duplicates.totals["repeated"]
    )
    tied_docs = key_documents(docs).join(tied_keys, "key", "left_semi")
    return unique_docs.union(
        tied_docs.groupBy("key")
        .agg(F.expr("min_by(row, to_json(row)) AS row"))
        .select("row.*")
    )


def _cluster_documents(
    docs: DataFrame, config: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return each document's ``key``, shingle set ``size``, ``links`` and cluster representative key (``leader``)."""
    texts = key_documents(docs).select("key", "text")
    doc_digests, sets = _deduplicate_sets(texts, config)
    points = _build_points(texts, sets, config)
    links = link_points(points.filter("node = point"), config, count_links)
    lookup = _with_representatives(sets.frame, points, links, config)
    joined = lookup_join(
        doc_digests,
        lookup.frame,
        ["digest"],
        "left",
        table_rows=lookup.rows,
        key_counts=lookup.frame,
    )
    return joined.selectExpr(
        "key", "size", "coalesce(links, 0) AS links", "coalesce(leader, key) AS leader"
    )


def _deduplicate_sets(
    texts: DataFrame, config: SimilarityConfig
) -> tuple[DataFrame, Stored]:
    """Return each document's 128-bit shingle set ``digest``, and the sets that have duplicates or ``may_link``.

    Shingles unique to one set are counted over a fixed sample of the hash range. The count is a
    lower bound, so it prunes only sets that a full count would also prune.
    """
    sample_fraction = min(1.0, _PROBE_MARGIN * (100 - config.percent) / 100)
    scanned = store(
        with_shingles(texts, config.words).selectExpr(
            "key",
            "bigint(size(shingles)) AS size",
            # Hash the key into the digest of empty sets so they are not treated as duplicates.
            """struct(xxhash64(shingles) AS tag,
                      xxhash64(if(size(shingles) = 0, key, NULL), 1, shingles) AS rest) AS digest""",
            f"filter(shingles, shingle -> (shingle & 1023) < {round(1024 * sample_fraction)}) AS probes",
        )
    )
    doc_digests = save(scanned.frame.drop("probes"))
    unique_shingle_counts = (
        scanned.frame.selectExpr("digest.tag", "explode(probes) AS shingle")
        .groupBy("shingle")
        .agg(F.expr("min(tag) AS tag"), F.expr("max(tag) AS other_tag"))
        .filter("tag = other_tag")
        .groupBy("tag")
        .agg(F.expr("count(*) AS private"))
    )
    sets = store(
        doc_digests.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.expr("count(*) AS copies"),
            F.expr("min(struct(key.doc_id IS NULL AS unnamed, key)) AS first"),
        )
        .withColumn("tag", F.col("digest.tag"))
        .join(unique_shingle_counts, "tag", "left")
        .withColumn(
            "may_link", F.expr("size - coalesce(private, 0)") >= config.least_overlap
        )
        .filter("may_link OR copies > 1")
        .selectExpr(
            "monotonically_increasing_id() AS node",
            "digest",
            "size",
            "copies",
            "first",
            "may_link",
        )
    )
    scanned.discard()
    return doc_digests, sets


def _build_points(
    texts: DataFrame, sets: Stored, config: SimilarityConfig
) -> DataFrame:
    """Return the sets with enough shared shingles to link, each with its representative ``point``.

    A point is identified by a set's ``node`` and has the columns required by :func:`link_points`.
    """
    candidates = sets.frame.filter("may_link").select("first.key", "node")
    node_texts = (
        texts.join(with_join_hint(candidates, sets.rows), "key")
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    shingled = store(with_shingles(node_texts, config.words))
    postings = shingled.frame.selectExpr("node", "explode(shingles) AS shingle")
    shared_shingles = store(postings.groupBy("shingle").count().filter("count > 1"))
    bucket_expr = f"pmod(shingle, {config.groups})"
    vectors = save(
        salted_join(
            postings,
            shared_shingles.frame.hint("merge"),
            ["shingle"],
            key_counts=shared_shingles.frame,
        )
        .repartition("node")
        .groupBy("node")
        .agg(
            F.expr(
                "sort_array(collect_list(struct(count, shingle))).shingle AS shared"
            ),
            F.array(
                *(
                    F.expr(f"int(count_if({bucket_expr} = {i}))")
                    for i in range(config.groups)
                )
            ).alias("counts"),
            F.expr("count(*) AS n_shared"),
            F.expr("sum(count) AS sharers"),
        )
        .join(sets.frame.select("node", "size", "copies"), "node")
        .filter(F.col("n_shared") >= config.least_overlap)
        .withColumn("typicality", F.expr("sharers / size"))
        .withColumn(
            "shape",
            F.expr(
                "struct(size, xxhash64(shared) AS tag, xxhash64(1, shared) AS rest)"
            ),
        )
    )
    shingled.discard()
    shared_shingles.discard()
    points = store(
        vectors.groupBy("shape").agg(
            F.expr("min(node) AS point"),
            F.expr("sum(copies) AS weight"),
            F.expr("count(*) AS count"),
        )
    )
    return lookup_join(
        vectors,
        points.frame.drop("count"),
        ["shape"],
        table_rows=points.rows,
        key_counts=points.frame,
    )


def _with_representatives(
    sets: DataFrame, points: DataFrame, links: DataFrame, config: SimilarityConfig
) -> Stored:
    """Return the document ``count``, ``links`` and representative (``leader``) for each linked set's ``digest``."""
    similar_within_point = is_similar(
        F.col("n_shared"), 2 * F.col("size"), config.percent
    )
    n_neighbors = F.coalesce("outside", F.lit(0)) + F.when(
        similar_within_point, F.expr("weight - copies")
    ).otherwise(0)
    linked = save(
        points.join(
            links.groupBy("point").agg(F.expr("sum(links) AS outside")), "point", "left"
        )
        .select("node", "point", n_neighbors.alias("partners"))
        .filter("partners > 0")
    )
    labels = connected_components(
        links.select("point", "root").union(linked.drop("partners")).toDF("src", "dst")
    )
    labelled = save(
        sets.join(linked, "node", "left")
        .join(labels, "node", "left")
        .selectExpr(
            "digest",
            "copies",
            "first",
            "coalesce(component, node) AS component",
            "copies - 1 + coalesce(partners, 0) AS links",
        )
        .filter("links > 0")
    )
    clusters = store(
        labelled.groupBy("component").agg(
            F.expr("min(first).key AS leader"), F.expr("count(*) AS count")
        )
    )
    representatives = clusters.frame.drop("count")
    joined = lookup_join(
        labelled,
        representatives,
        ["component"],
        table_rows=clusters.rows,
        key_counts=clusters.frame,
    )
    return store(joined.selectExpr("digest", "copies AS count", "links", "leader"))
