"""Set similarity join using distributed R-trees over count vectors.

Points are blocked by their rarest shingles, so every similar pair shares a block. Each block is an
R-tree. Its upper level is a table of size-limited pages, whose bounding boxes Spark joins on the
sum-of-minima bound. Tasks search the lower levels of the candidate page pairs and verify the resulting
candidate point pairs (see :mod:`linkscope.llm.count_tree`).

No upper bound can prune an oversized block of near duplicates, so these blocks (``crowds``) are clustered
first to skip intra-cluster comparisons. Only points outside a cluster require a scan of its pages.

* For connectivity, every page of an oversized block is compared with the page of its most typical points,
  its hubs. New hubs are chosen from the unlinked points. Clusters are the connected components of these links.
* For link counts, each cluster must be a clique. Jaccard distance obeys the triangle inequality, so the
  points within half the distance threshold of the block's center form one.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkscope.llm.count_tree import LINKS_SCHEMA, is_similar, link_pages
from linkscope.operators.graph.components import connected_components
from linkscope.operators.joins import lookup_join, salted_join, sized
from linkscope.operators.ordering import with_running_totals, with_range_slices
from linkscope.operators.parallel import task_count
from linkscope.storage.scratch import Stored, save, store

# Sort columns for packing a block's points into pages.
_COORDINATES = ("n_shared", "size", "counts", "point")

# Only pick new hubs while oversized blocks shrink to this fraction or less, so total time stays linear.
_SHRINK_FACTOR = 7 / 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two documents link if their sets of ``words``-word shingles have at least ``percent`` Jaccard similarity.

    The other fields only affect performance. Count vectors have ``groups`` dimensions. A tree page
    holds up to ``page_points`` points and may exceed ``page_shingles`` shingles by at most one point.
    """

    words: int = 5
    percent: int = 80
    groups: int = 32
    page_points: int = 256
    page_shingles: int = 2**18

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "a shingle needs a word, and the percentage must be from 1 to 100"
            )

    @property
    def least_overlap(self) -> Column:
        """Minimum number of shingles a set of the given ``size`` must share with any set it links to."""
        return F.expr(f"(size * {self.percent} + 99) div 100")


def link_points(
    points: DataFrame, similarity: SimilarityConfig, count_links: bool
) -> DataFrame:
    """Return rows with a ``point``, a ``root`` it is connected to, and a partial sum of neighbor weights as ``links``.

    Each input point has a ``weight``, a set ``size``, the ``n_shared`` shingles that also occur in other sets
    (``shared``, rarest first), their ``counts`` per group, and a ``typicality`` that increases with their
    frequency. The output has the same connectivity as the full similarity graph. With ``count_links``, a
    point's ``links`` sum to the total weight of its neighbors; otherwise they only indicate whether it has any.
    """
    members = save(
        _assign_blocks(points, similarity).join(
            points.select(*_COORDINATES, "typicality"), "point"
        )
    )
    oversized_blocks = _find_oversized_blocks(members, similarity)
    if not oversized_blocks.rows:
        return _search_page_pairs(
            points, members.selectExpr("*", "bigint(NULL) AS cluster"), similarity
        )
    clustered = (_find_cliques if count_links else _find_hub_components)(
        points, members, oversized_blocks, similarity
    )
    inter_cluster_links = _search_page_pairs(
        points, members.join(clustered.drop("links"), "point", "left"), similarity
    )
    return inter_cluster_links.union(clustered)


def _find_oversized_blocks(members: DataFrame, similarity: SimilarityConfig) -> Stored:
    """Return blocks that exceed ``page_points``, with their point ``count`` and most typical point as ``cluster``."""
    return store(
        members.groupBy("block")
        .agg(
            F.expr("count(*) AS count"), F.expr("max_by(point, typicality) AS cluster")
        )
        .filter(f"count > {similarity.page_points}"),
        members="coalesce(sum(count), 0)",
    )


def _find_cliques(
    points: DataFrame, members: DataFrame, crowds: Stored, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``point`` in a clique, with its ``cluster`` and the other members' total weight as ``links``."""
    clustered = save(
        _assign_to_centers(points, members, crowds, (similarity.percent + 101) // 2)
    )
    totals = save(
        clustered.groupBy("cluster").agg(
            F.expr("sum(weight) AS total"), F.expr("count(*) AS count")
        )
    )
    with_totals = lookup_join(
        clustered, totals, ["cluster"], table_rows=crowds.rows, key_counts=totals
    )
    return with_totals.selectExpr("point", "cluster", "total - weight AS links")


def _find_hub_components(
    points: DataFrame, members: DataFrame, crowds: Stored, similarity: SimilarityConfig
) -> DataFrame:
    """Return each ``point`` linked to a hub, with its connected component as ``cluster`` and ``links`` set to 1."""
    remaining = members.select("block", "point", "n_shared", "typicality")
    link_dfs = []
    while True:
        oversized_members = lookup_join(
            remaining,
            crowds.frame,
            ["block"],
            "left_semi",
            table_rows=crowds.rows,
            key_counts=crowds.frame,
        )
        pages = _assign_pages(
            oversized_members.withColumn("rarity", -F.col("typicality")),
            ["rarity", "point"],
            similarity,
        )
        hub_page_pairs = pages.selectExpr(
            "block", "0L AS low", "page AS high"
        ).distinct()
        unrestricted_pages = pages.selectExpr(
            "*", "CAST(array() AS ARRAY<BIGINT>) AS earlier", "bigint(NULL) AS cluster"
        )
        link_dfs.append(_linked(points, unrestricted_pages, hub_page_pairs, similarity))
        remaining = pages.select(*remaining.columns).join(
            link_dfs[-1], "point", "left_anti"
        )
        previous_count = crowds.totals["members"]
        crowds = _find_oversized_blocks(remaining, similarity)
        if not 0 < crowds.totals["members"] <= _SHRINK_FACTOR * previous_count:
            break
    components = connected_components(
        reduce(DataFrame.union, link_dfs).selectExpr("point AS src", "root AS dst")
    )
    return save(
        components.selectExpr("node AS point", "component AS cluster", "1L AS links")
    )


def _assign_blocks(points: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return one row per ``point`` and ``block``, with the list of the point's ``earlier`` blocks.

    Uses prefix filtering: similar sets must share one of their rarest shingles. A shingle's ``block`` is the
    lowest point ID with it in its prefix, so near duplicates share a few blocks instead of one per shingle.
    """
    prefix = F.slice(
        "shared", 1, (F.col("n_shared") - similarity.least_overlap + 1).cast("int")
    )
    postings = points.select("point", F.explode(prefix).alias("shingle"))
    shingle_blocks = save(
        postings.groupBy("shingle")
        .agg(F.expr("min(point) AS block"), F.expr("count(*) AS count"))
        .filter("count > 1")
    )
    return (
        salted_join(
            postings,
            shingle_blocks.drop("count").hint("merge"),
            ["shingle"],
            key_counts=shingle_blocks,
        )
        .groupBy("point")
        .agg(F.expr("sort_array(collect_set(block)) AS blocks"))
        .selectExpr("*", "posexplode(blocks) AS (nth, block)")
        .selectExpr("point", "block", "slice(blocks, 1, nth) AS earlier")
    )


def _assign_to_centers(
    points: DataFrame, members: DataFrame, crowds: Stored, percent: int
) -> DataFrame:
    """Return each ``point`` at least ``percent`` similar to the center (``cluster``) of one of its oversized blocks."""
    candidates = lookup_join(
        members,
        crowds.frame,
        ["block"],
        table_rows=crowds.rows,
        key_counts=crowds.frame,
    )
    shingle_sets = points.select("point", "size", "weight", "shared")
    cluster_sizes = crowds.frame.groupBy("cluster").agg(F.expr("sum(count) AS count"))
    centers = shingle_sets.selectExpr(
        "point AS cluster", "struct(size, shared) AS center"
    )
    centers = centers.join(sized(cluster_sizes, crowds.rows), "cluster", "left_semi")
    candidate_sets = shingle_sets.join(
        sized(
            candidates.select("point", "cluster").distinct(), crowds.totals["members"]
        ),
        "point",
    )
    overlap = F.expr("bigint(size(array_intersect(shared, center.shared)))")
    return (
        salted_join(candidate_sets, centers, ["cluster"], key_counts=cluster_sizes)
        .filter(is_similar(overlap, F.expr("size + center.size"), percent))
        .groupBy("point", "weight")
        .agg(F.expr("min(cluster) AS cluster"))
    )


def _search_page_pairs(
    points: DataFrame, members: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Assign block members to pages and run :func:`link_pages` on the candidate page pairs."""
    pages = _assign_pages(
        members.withColumn("clustering", F.struct("cluster")),
        ["clustering", *_COORDINATES],
        similarity,
    )
    return _linked(points, pages, _page_pairs(pages, similarity), similarity)


def _assign_pages(
    members: DataFrame, order: list[str], similarity: SimilarityConfig
) -> DataFrame:
    """Assign each member a zero-based ``page`` within its block, filling pages in the given sort ``order``."""
    size_expr = (
        f"greatest(n_shared, {similarity.page_shingles // similarity.page_points})"
    )
    with_totals = with_running_totals(
        with_range_slices(members, ["block"], order), ["block"], order, filled=size_expr
    )
    return save(
        with_totals.withColumn(
            "page", F.expr(f"(filled - {size_expr}) div {similarity.page_shingles}")
        )
    )


def _linked(
    points: DataFrame,
    pages: DataFrame,
    page_pairs: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Run :func:`link_pages` on each given pair of pages (``low``, ``high``) within a block."""
    pair_keys = ["block", "low", "high"]
    num_partitions = task_count(points.sparkSession)
    return save(
        page_pairs.selectExpr("*", "explode(array_distinct(array(low, high))) AS page")
        .join(
            pages.select("block", "page", "point", "earlier", "cluster"),
            ["block", "page"],
        )
        .join(points.select("point", "size", "weight", "counts", "shared"), "point")
        .withColumn("indexed", F.expr("page = low"))
        .repartition(num_partitions, *pair_keys)
        .groupBy(*pair_keys)
        .applyInArrow(lambda table: link_pages(table, similarity.percent), LINKS_SCHEMA)
    )


def _page_pairs(pages: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return each block's candidate page pairs (``low``, ``high``), whose bounding boxes pass the similarity bound.

    Pages filled by a single cluster are consecutive and are only paired with pages outside that range.
    """
    upper_corner = F.array(
        *(F.max(F.col("counts")[group]) for group in range(similarity.groups))
    )
    bounding_boxes = pages.groupBy("block", "page").agg(
        F.struct(
            upper_corner.alias("corner"),
            F.expr("max(n_shared) AS n_shared"),
            F.expr("min(size) AS size"),
        ).alias("box"),
        F.expr(
            "if(count(cluster) = count(*) AND min(cluster) = max(cluster), min(cluster), NULL) AS cluster"
        ),
    )
    last_page_expr = "if(cluster IS NULL, page, min(page) OVER (PARTITION BY block, coalesce(cluster, ~page)) - 1) AS last"
    sum_minima_expr = "aggregate(zip_with(box.corner, other.corner, (a, b) -> least(a, b)), 0L, (total, each) -> total + each)"
    overlap_bound = F.expr(f"least({sum_minima_expr}, box.n_shared, other.n_shared)")
    return (
        bounding_boxes.selectExpr("block", "page AS high", "box", last_page_expr)
        .filter("last >= 0")
        .repartition(task_count(pages.sparkSession), "block", "high")
        .selectExpr("*", "explode(sequence(0L, last)) AS low")
        .join(
            bounding_boxes.selectExpr("block", "page AS low", "box AS other"),
            ["block", "low"],
        )
        .filter(
            is_similar(
                overlap_bound, F.expr("box.size + other.size"), similarity.percent
            )
        )
        .select("block", "low", "high")
    )
