"""Run connected components with checkpoints, so that a stopped or failed run can be resumed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.operators.graph.convergence import MAX_ITERATIONS, NotConvergedError
from linkscope.operators.graph.propagation import (
    Iteration,
    Propagation,
    labels_from_pairs,
)
from linkscope.operators.graph.traces import TRACE_SCHEMA, build_log_row
from linkscope.operators.rows import create_local_df
from linkscope.sources.run_logs import write_run_log
from linkscope.sources.tables import read_table
from linkscope.storage.scratch import Stored, save
from linkscope.storage.versions import Versions

_PAIR_SCHEMA = "src BIGINT, dst BIGINT, copies BIGINT"


class ResumableRun:
    """A propagation run that checkpoints its full state under ``state_path``, one version per iteration."""

    def __init__(
        self, spark: SparkSession, state_path: str, method: Propagation = Propagation()
    ):
        self._spark = spark
        self._method = method
        self._versions = Versions(spark, state_path)
        self._iterations = [
            self._load(version_dir) for version_dir in self._versions.committed()
        ]

    def proceed(
        self, edges_path: str | None = None, *, until: int | None = None
    ) -> None:
        """Run the remaining iterations, stopping at convergence or after iteration ``until``.

        The edges are read only if no checkpoint exists yet.
        """
        if not self._iterations:
            if edges_path is None:
                raise ValueError(
                    f"nothing is saved under {self._versions.path}: name the edges"
                )
            version_dir = self._versions.new_folder()
            edges = read_table(self._spark, edges_path, "graph_edges")
            self._commit(
                self._method.start(edges, version_dir), version_dir, source=edges_path
            )
        while not (last := self._iterations[-1]).converged and (
            until is None or last.number < until
        ):
            version_dir = self._versions.new_folder()
            self._commit(self._method.advance(last, version_dir), version_dir)

    def provisional_labels(self) -> DataFrame:
        """Return the minimum id paired with each node in the latest checkpoint."""
        pairs = self._iterations[-1].pairs.frame
        return pairs.groupBy(F.expr("src AS node")).agg(
            F.expr("min(dst) AS saved_label")
        )

    def labels(self) -> DataFrame:
        """Return the final label of every node. The run must have converged."""
        first = self._iterations[0]
        last = self._iterations[-1]
        if not last.converged:
            raise NotConvergedError(last.number)
        return labels_from_pairs(first.pairs.frame, last.pairs.frame)

    def log(self) -> DataFrame:
        """Return the run log, with one row per checkpointed iteration."""
        source = self._versions.facts(self._versions.committed()[0])["source"]
        log = create_local_df(
            self._spark,
            [build_log_row(iteration) for iteration in self._iterations],
            TRACE_SCHEMA,
        )
        return log.withColumns(
            {"filename": F.lit(source), "algo_type": F.lit(self._method.reducer)}
        )

    def _commit(self, iteration: Iteration, version_dir: str, **metadata: str) -> None:
        self._versions.commit(
            version_dir,
            number=iteration.number,
            rows=iteration.pairs.rows,
            totals=iteration.pairs.totals,
            most_emitters=iteration.most_emitters,
            ended_at=iteration.ended_at.isoformat(),
            **metadata,
        )
        self._iterations.append(iteration)

    def _load(self, version_dir: str) -> Iteration:
        metadata = self._versions.facts(version_dir)
        pairs = self._spark.read.schema(_PAIR_SCHEMA).parquet(version_dir)
        return Iteration(
            metadata["number"],
            Stored(pairs, metadata["rows"], metadata["totals"]),
            metadata["most_emitters"],
            datetime.fromisoformat(metadata["ended_at"]),
        )


def label_graph_resumably(
    spark: SparkSession,
    state_path: str,
    output_path: str,
    *,
    edges_path: str | None = None,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Start or resume a connected components run, then write ``labels`` and ``run_log``."""
    run = ResumableRun(spark, state_path, Propagation(max_iterations=max_iterations))
    run.proceed(edges_path)
    labels = save(run.labels(), f"{output_path}/labels")
    write_run_log(run.log(), f"{output_path}/run_log")
    return labels
