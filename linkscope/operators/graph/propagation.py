"""Compute connected components by iteratively propagating each node's minimum neighbor.

Each iteration applies a reducer and deduplicates the pairs. The run converges at the first iteration with
no new pairs, whose pairs link every other node in a component to that component's smallest node (Kardes,
Agrawal, Wang and Sun, "CCF: Fast and scalable connected component computation in MapReduce", 2014).

Intermediate pairs can grow to many times the edge count. Use this method to analyze or log a run, and
use contraction when only the labels are needed.
"""

import logging
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.limits import TASK_ROWS
from linkscope.operators.graph import reducers
from linkscope.operators.graph.convergence import MAX_ITERATIONS, NotConvergedError
from linkscope.operators.graph.lanes import iterate_in_buckets
from linkscope.operators.graph.neighbors import (
    dedup_pairs,
    distinct_nodes,
    find_min_neighbors,
    canonicalize_edges,
)
from linkscope.operators.joins import is_broadcastable
from linkscope.operators.rows import explode_range
from linkscope.storage.scratch import Stored, store

logger = logging.getLogger(__name__)

REDUCERS = ("min", "sorted", "zip")
DEDUP_STRATEGIES = ("distinct", "group")

# Bucketed execution handles one graph at a time, which is inefficient if more graphs than this fit in a task.
_MAX_GRAPHS_PER_TASK = 250


@dataclass(frozen=True)
class Iteration:
    """The distinct ``pairs`` after iteration ``number``.

    Iteration 0 holds the edges with their ``copies``; later iterations hold each pair's ``new_copies``.
    ``most_emitters`` is an upper bound on the number of emitting nodes in any iteration of the run.
    """

    number: int
    pairs: Stored
    most_emitters: int
    ended_at: datetime = field(default_factory=lambda: datetime.now(UTC))

    @property
    def new_pairs(self) -> int:
        """The number of new pairs emitted by this iteration, including duplicates."""
        return self.pairs.totals["new_pairs"] if self.number else 0

    @property
    def counted_pairs(self) -> DataFrame:
        """The pairs with their ``copies`` count, which is always 1 after iteration 0."""
        return (
            self.pairs.frame.withColumn("copies", F.expr("1L"))
            if self.number
            else self.pairs.frame
        )

    @property
    def converged(self) -> bool:
        """Whether this is the last iteration."""
        return self.number > 0 and self.new_pairs == 0


@dataclass(frozen=True)
class Propagation:
    """An execution strategy for the graphs keyed by the ``by`` columns. All strategies produce the same pairs.

    The ``distinct`` deduplication strategy combines duplicates before the shuffle, while ``group``
    shuffles every copy.
    """

    reducer: str = "min"
    dedup: str = "distinct"
    by: Sequence[str] = ()
    max_iterations: int = MAX_ITERATIONS

    def __post_init__(self) -> None:
        if self.reducer not in REDUCERS or self.dedup not in DEDUP_STRATEGIES:
            raise ValueError(
                f"reducer must be one of {REDUCERS}, and dedup one of {DEDUP_STRATEGIES}"
            )

    def iterate(self, edges: DataFrame) -> Iterator[Iteration]:
        """Yield every iteration from 0 to convergence. Each is discarded once the next one is stored."""
        current = self.start(edges)
        yield current
        while not current.converged:
            previous, current = current, self.advance(current)
            previous.pairs.discard()
            yield current

    def start(self, edges: DataFrame, path: str | None = None) -> Iteration:
        """Store iteration 0, under ``path`` or in scratch space."""
        edge_counts = dedup_pairs(canonicalize_edges(edges, self.by), self.by)
        aggregates = {
            "most_copies": "coalesce(max(copies), 0)",
            "larger_ends": f"approx_count_distinct(xxhash64({', '.join([*self.by, 'dst'])}))",
        }
        pairs = store(edge_counts, path, **aggregates, **self._graph_count())
        # The edge count bounds the emitters: a component's smallest node never emits, and every other node needs an edge.
        spark = edges.sparkSession
        max_emitters = pairs.rows
        # Counting nodes shuffles both endpoints of every edge, so only do it if they might fit in a broadcast.
        if not is_broadcastable(spark, max_emitters) and is_broadcastable(
            spark, pairs.totals["larger_ends"] // 2
        ):
            max_emitters = min(
                max_emitters, distinct_nodes(pairs.frame, self.by).count()
            )
        return Iteration(0, pairs, max_emitters)

    def advance(self, previous: Iteration, path: str | None = None) -> Iteration:
        """Run and store the iteration after ``previous``."""
        if self.needs_lanes(previous):
            return self.close(
                previous,
                self.in_lanes(previous).filter("src IS NOT NULL").drop("reading"),
                path,
            )
        return self.close(
            previous, self.merge_copies(previous, self.emit(previous)), path
        )

    def needs_lanes(self, previous: Iteration) -> bool:
        """Return whether the next iteration should use bucketed execution.

        It is used when the minima are too large to broadcast, so joining them would shuffle every neighbor row.
        """
        spark = previous.pairs.frame.sparkSession
        num_graphs = previous.pairs.totals.get("graphs", 1)
        has_large_graphs = previous.pairs.rows >= num_graphs * (
            TASK_ROWS.of(spark) // _MAX_GRAPHS_PER_TASK
        )
        return (
            self.reducer == "min"
            and has_large_graphs
            and not is_broadcastable(spark, previous.most_emitters)
        )

    def in_lanes(self, previous: Iteration) -> DataFrame:
        """Run the iteration after ``previous`` in buckets, returning its distinct pairs and per-step metric rows."""
        pairs = previous.pairs.subset(previous.counted_pairs)
        return iterate_in_buckets(
            pairs, self.by, self.reducer, merge=self.dedup == "distinct"
        )

    def emit(self, previous: Iteration) -> DataFrame:
        """Apply the reducer to emit pairs. This is the first phase of an iteration."""
        neighbors = reducers.explode_neighbors_with_counts(
            previous.counted_pairs, self.by
        )
        if self.reducer != "min":
            return reducers.emit_from_lists(
                neighbors, self.by, self.reducer, 2 * previous.pairs.rows
            )
        emitters = reducers.emitting_nodes(previous.pairs.frame, self.by)
        return reducers.emit_by_join(
            neighbors, self.by, emitters, previous.most_emitters
        )

    def hub_rows(self, previous: Iteration) -> int:
        """Count the next iteration's hub neighbor rows, which fall back from a list reducer to the join."""
        neighbors = reducers.explode_neighbors_with_counts(
            previous.counted_pairs, self.by
        )
        if self.reducer == "min" or 2 * previous.pairs.rows <= TASK_ROWS.of(
            neighbors.sparkSession
        ):
            return 0
        return reducers.hubs(neighbors, self.by).agg(F.sum("count")).first()[0] or 0

    def merge_copies(
        self,
        previous: Iteration,
        emitted: DataFrame,
        pair: Sequence[str] = ("src", "dst"),
    ) -> DataFrame:
        """Deduplicate on the ``pair`` columns, summing ``new_copies``. This is the second phase of an iteration."""
        keys = [*self.by, *pair]
        if self.dedup == "group":
            emitted = _repartition_by_pair(
                emitted, keys, most_copies=2 * previous.pairs.rows
            )
        return emitted.groupBy(*keys).agg(F.expr("sum(new_copies) AS new_copies"))

    def close(
        self, previous: Iteration, distinct: DataFrame, path: str | None = None
    ) -> Iteration:
        """Store the ``distinct`` pairs as the iteration after ``previous``."""
        if previous.number >= self.max_iterations:
            raise NotConvergedError(self.max_iterations)
        pairs = store(
            distinct,
            path,
            new_pairs="coalesce(sum(new_copies), 0)",
            **self._graph_count(),
        )
        iteration = Iteration(
            previous.number + 1, pairs, min(previous.most_emitters, pairs.rows)
        )
        logger.info(
            "iteration %d: %d new pairs, %d pairs left",
            iteration.number,
            iteration.new_pairs,
            pairs.rows,
        )
        return iteration

    def _graph_count(self) -> dict[str, str]:
        return (
            {"graphs": f"approx_count_distinct(xxhash64({', '.join(self.by)}))"}
            if self.by
            else {}
        )


def count_new_pairs(pairs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Check convergence by counting the next iteration's emitting nodes and new pairs, without running it."""
    return (
        find_min_neighbors(pairs, by)
        .groupBy(*by)
        .agg(
            F.expr("count_if(emits) AS emitting_nodes"),
            F.expr("coalesce(sum(if(emits, degree - 1, 0)), 0) AS new_pairs"),
        )
        .selectExpr("*", "new_pairs = 0 AS converged")
    )


def propagate(
    pairs: DataFrame, by: Sequence[str] = (), reducer: str = "min"
) -> DataFrame:
    """Return one row per emitted pair. ``is_new`` is 0 for a node's own (node, minimum neighbor) pair, else 1."""
    method = Propagation(reducer, by=by)
    edges = method.start(pairs)
    emitted = method.emit(edges).selectExpr(
        *by, "src", "dst", "least(new_copies, 1L) AS is_new", "copies"
    )
    rows_per_task = TASK_ROWS.of(pairs.sparkSession)
    exploded = emitted.filter(f"copies <= {rows_per_task}").selectExpr(
        "*", "explode(sequence(1L, copies)) AS copy"
    )
    if edges.pairs.totals["most_copies"] > rows_per_task:
        exploded = exploded.union(
            explode_range(emitted.filter(f"copies > {rows_per_task}"), "copies", "copy")
        )
    return exploded.drop("copies", "copy")


def labels_from_pairs(
    edges: DataFrame, pairs: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Label the nodes of ``edges`` using their run's final ``pairs``. A node with no pair of its own is a root.

    The pairs cover every node with a neighbor other than itself, so only the self-loops in ``edges`` are shuffled.
    """
    self_loops = edges.filter("src = dst").selectExpr(*by, "src", "dst")
    candidate_labels = pairs.selectExpr(
        *by, "explode(array(src, dst)) AS node", "dst"
    ).union(self_loops)
    return candidate_labels.groupBy(*by, "node").agg(F.expr("min(dst) AS component"))


def _repartition_by_pair(
    emitted: DataFrame, pair: Sequence[str], most_copies: int
) -> DataFrame:
    """Repartition by ``pair``, salting the key if a hub's pair could have too many copies for one task."""
    num_salts = 1 + most_copies // TASK_ROWS.of(emitted.sparkSession)
    if num_salts == 1:
        return emitted.repartition(*pair)
    return emitted.selectExpr(
        "*", f"spark_partition_id() % {num_salts} AS salt"
    ).repartition(*pair, "salt")
