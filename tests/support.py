"""Test data builders and brute-force reference implementations of the graph algorithms."""

import json
import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta
from pathlib import Path

from pyspark.sql.types import StructType

from linkscope.operators.rows import create_local_df
from linkscope.sources.run_logs import STEPS
from linkscope.sources.tables import SCHEMAS

LOWEST_ID, HIGHEST_ID = -(2**63), 2**63 - 1
NOON = datetime(2024, 3, 5, 12, tzinfo=UTC)


def after_noon(seconds):
    """Return the timestamp ``seconds`` after ``NOON``."""
    return NOON + timedelta(seconds=seconds)


def rows(df):
    """Collect a DataFrame as a sorted list of tuples, with nulls last."""
    return sort_rows(tuple(row.values()) for row in df.toArrow().to_pylist())


def sort_rows(tuples):
    return sorted(tuples, key=lambda row: [(value is None, value) for value in row])


def table(spark, name, records):
    """Create a DataFrame with the schema of table ``name``. Columns missing from a record are null."""
    columns = StructType.fromDDL(SCHEMAS[name]).names
    return create_local_df(
        spark,
        [[record.get(column) for column in columns] for record in records],
        SCHEMAS[name],
    )


def edge_table(spark, edges):
    return create_local_df(spark, edges, SCHEMAS["graph_edges"])


def write_files(directory, lines_by_file):
    """Write each file's lines under ``directory`` and return the directory path."""
    for name, lines in lines_by_file.items():
        path = Path(directory, name)
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes("".join(f"{line}\n" for line in lines).encode())
    return str(directory)


def read_part_lines(directory):
    """Read the lines of all Spark part files under ``directory``, in path order."""
    part_files = sorted(Path(directory).rglob("part-*"))
    return [
        line
        for part_file in part_files
        for line in part_file.read_text(encoding="utf-8").splitlines()
    ]


def read_json_records(directory):
    return [json.loads(line) for line in read_part_lines(directory)]


def make_edge_case_graph(seed=0):
    """Build a graph with a hub, an ascending path, random edges, duplicates, nulls, self-loops and extreme IDs."""
    rng = random.Random(seed)
    hub_edges = [(500, leaf) for leaf in range(440, 560)]
    path_edges = [(node, node + 1) for node in range(1000, 1012)]
    random_edges = [(rng.randint(-60, 60), rng.randint(-60, 60)) for _ in range(70)]
    duplicate_edges = [(7000, 7001)] * 50 + [(7001, 7000)] * 3
    corner_cases = [
        (None, 1),
        (9000, None),
        (None, None),
        (8000, 8000),
        (LOWEST_ID, HIGHEST_ID),
        (HIGHEST_ID, 450),
    ]
    return hub_edges + path_edges + random_edges + duplicate_edges + corner_cases


def drop_null_edges(edges):
    return [edge for edge in edges if None not in edge]


def reference_labels(edges):
    """Label each node with the smallest ID in its connected component, using DFS from nodes in ascending order."""
    neighbors = neighbor_lists(edges)
    labels = {}
    for root in sorted(neighbors):
        stack = [root]
        while stack:
            node = stack.pop()
            if node not in labels:
                labels[node] = root
                stack += neighbors[node]
    return labels


def neighbor_lists(edges):
    adjacency = defaultdict(list)
    for src, dst in drop_null_edges(edges):
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    return {node: sorted(neighbors) for node, neighbors in adjacency.items()}


def reference_propagation(pairs):
    """Return ``(src, dst, is_new)`` for each pair emitted by one propagation step."""
    emitted = []
    for node, (min_neighbor, *other_neighbors) in neighbor_lists(pairs).items():
        if min_neighbor < node:
            emitted += [(node, min_neighbor, 0)] + [
                (neighbor, min_neighbor, 1) for neighbor in other_neighbors
            ]
    return emitted


def reference_trace(pairs):
    """Return ``(new pair count, distinct pair count)`` for each iteration until convergence."""
    trace = []
    while not trace or trace[-1][0]:
        emitted = reference_propagation(pairs)
        pairs = {(src, dst) for src, dst, _ in emitted}
        trace.append((sum(is_new for *_, is_new in emitted), len(pairs)))
    return trace


def reference_step_log(pairs):
    """``(iteration, command, accum, length)`` of every step."""
    yield 0, "start", 0, 0
    for iteration, (n_new, n_distinct) in enumerate(reference_trace(pairs), 1):
        emitted = reference_propagation(pairs)
        lengths = [
            2 * len(pairs),
            len(neighbor_lists(pairs)),
            len(emitted),
            len(emitted),
            n_distinct,
            n_distinct,
        ]
        yield from (
            (iteration, *step)
            for step in zip(STEPS, [0, 0, n_new, n_new, n_new, n_new], lengths)
        )
        pairs = {(src, dst) for src, dst, _ in emitted}
