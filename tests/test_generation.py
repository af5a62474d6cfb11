import csv
import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linkscope.functions.sizing import graph_dimensions
from linkscope.jobs import generation
from linkscope.jobs.generation import generate_graph, generate_graphs, sweep_densities
from linkscope.jobs.run_log_import import import_run_steps
from linkscope.jobs.run_studies import study_densities
from linkscope.operators.graph.generation import (
    generate_random_graph,
    resolve_request_sizes,
)
from linkscope.operators.rows import explode_range, create_local_df
from linkscope.sources.tables import SCHEMAS
from tests.support import (
    read_json_records,
    read_part_lines,
    rows,
    reference_labels,
    reference_trace,
)


def create_graph_requests(spark, *request_params):
    records = [
        (request_id, *params) for request_id, params in enumerate(request_params, 1)
    ]
    return create_local_df(spark, records, SCHEMAS["graph_requests"])


def read_written_edges(graph_dir):
    return [
        tuple(map(int, line.split("\t")))
        for line in read_part_lines(graph_dir)
        if "#" not in line
    ]


def expected_dimensions(size, density):
    nodes = Fraction(2)
    for _ in range(100):
        ids = range(1, math.floor(nodes) + 1)
        edges = size / (2 + 2 * Fraction(sum(len(str(node)) for node in ids), len(ids)))
        actual_density = edges / nodes
        nodes = edges / density
        if nodes < 2:
            return None
        if 9 * density < 10 * actual_density < 11 * density:
            return math.floor(nodes), math.floor(edges)
    raise AssertionError("the sizing does not settle")


@settings(deadline=None, database=None, max_examples=300)
@given(st.integers(0, 40_000), st.integers(1, 40))
def test_graph_dimensions_match_brute_force_digit_count(size, density):
    assert graph_dimensions(size, density) == expected_dimensions(size, density)


def test_requests_are_sized_or_rejected_with_a_reason(spark):
    resolved_df = resolve_request_sizes(
        create_graph_requests(
            spark,
            ("10M", 5),
            ("8589934591G", 3),
            (None, 3),
            ("4K", None),
            ("4k", 3),
            ("1.5K", 3),
            (" 4K", 3),
            ("4K\n", 3),
            ("8589934592G", 3),
            ("99999999999999999999B", 3),
            ("4K", 0),
            ("14B", 7),
        )
    )
    malformed = (None, None, "size is not digits followed by B, K, M or G")
    assert [row[3:] for row in rows(resolved_df)] == [
        (166_950, 834_754, None),
        (*graph_dimensions(2**63 - 2**30, 3), None),
        *[(None, None, "missing value")] * 2,
        *[malformed] * 4,
        *[(None, None, "size does not fit 64 bits")] * 2,
        (None, None, "fewer than one edge per node"),
        (None, None, "size is too small for two nodes"),
    ]


def test_random_edges_are_uniform_over_ordered_pairs_of_distinct_nodes(spark):
    pair_counts = rows(
        generate_random_graph(spark, nodes=5, edges=40_000)
        .groupBy("src", "dst")
        .count()
    )
    assert [row[:2] for row in pair_counts] == [
        (a, b) for a in range(1, 6) for b in range(1, 6) if a != b
    ]
    assert all(abs(count - 2_000) < 5 * math.sqrt(2_000) for *_, count in pair_counts)


def test_random_edges_depend_on_seed_not_partitioning(spark):
    baseline = rows(generate_random_graph(spark, 1_000, 100, seed=1))
    assert baseline == rows(generate_random_graph(spark, 1_000, 777, seed=1))[:100]
    assert baseline != rows(generate_random_graph(spark, 1_000, 100, seed=2))


def test_single_node_graph_has_no_edges(spark):
    assert rows(generate_random_graph(spark, nodes=1, edges=10)) == []


def test_large_ranges_are_fully_exploded_across_multiple_partitions(spark):
    limits = create_local_df(
        spark,
        [("long", 700_001), ("one", 1), ("zero", 0), ("null", None)],
        "name STRING, n BIGINT",
    )
    numbers = explode_range(limits, "n", "i").selectExpr(
        "*", "spark_partition_id() AS task"
    )
    numbers.createOrReplaceTempView("numbers")
    summary_sql = "SELECT name, count(*), count(DISTINCT i), min(i), max(i), count(DISTINCT task) > 1 FROM numbers"
    assert rows(spark.sql(f"{summary_sql} GROUP BY name")) == [
        ("long", 700_001, 700_001, 1, 700_001, True),
        ("one", 1, 1, 1, 1, False),
    ]


def test_generated_files_contain_returned_edges_and_single_header(spark, tmp_path):
    create_graph_requests(spark, ("2M", 7), ("300B", 2), ("12X", 1)).write.parquet(
        f"{tmp_path}/requests"
    )
    edges = generate_graphs(spark, f"{tmp_path}/requests", f"{tmp_path}/out")

    for request_id, size_text, size, density in [
        (1, "2M", 2**21, 7),
        (2, "300B", 300, 2),
    ]:
        num_nodes, num_edges = graph_dimensions(size, density)
        graph_dir = tmp_path / f"out/graphs/request_id={request_id}"
        returned_edges = rows(
            edges.filter(f"request_id = {request_id}").select("src", "dst")
        )
        assert sorted(read_written_edges(graph_dir)) == returned_edges
        assert len(returned_edges) == num_edges
        assert all(
            src != dst and 1 <= min(src, dst) and max(src, dst) <= num_nodes
            for src, dst in returned_edges
        )
        [header_part] = [
            part for part in graph_dir.glob("part-*") if "#" in part.read_text()
        ]
        launch_line, *header = header_part.read_text().splitlines()[:4]
        assert launch_line.startswith("# Launched at ")
        assert header == [
            f"# User input was: requested size = {size_text}, nb_edges_per_node = {density}",
            f"# Number of nodes is {num_nodes}",
            f"# Expected number of edges is {num_edges}",
        ]
    assert [
        record["request_id"]
        for record in read_json_records(tmp_path / "out/quarantine")
    ] == [3]


def test_generate_graph_raises_when_size_is_too_small(spark, tmp_path):
    with pytest.raises(ValueError, match="too small"):
        generate_graph(spark, "5B", f"{tmp_path}/graph", 3)


def test_density_sweep_results_match_written_graphs(spark, tmp_path):
    create_graph_requests(spark, ("400B", 1), ("1K", 5), ("1K", -1)).write.parquet(
        f"{tmp_path}/requests"
    )
    summary = sweep_densities(spark, f"{tmp_path}/requests", f"{tmp_path}/out")

    log = list(csv.DictReader(read_part_lines(tmp_path / "out/run_log")))
    assert import_run_steps(
        spark, f"{tmp_path}/out/run_log", f"{tmp_path}/steps"
    ).count() == len(log)
    study = study_densities(spark, f"{tmp_path}/steps", f"{tmp_path}/study")
    assert rows(
        study.selectExpr("mean_degree", "seconds > 0 AND slope IS NOT NULL")
    ) == [(2, True), (10, True)]
    expected_summary, expected_labels = [], []
    for request_id, size, density in [(1, 400, 1), (2, 1024, 5)]:
        edges = read_written_edges(tmp_path / f"out/graphs/request_id={request_id}")
        labels = reference_labels(edges)
        sizes = Counter(labels.values())
        expected_summary.append(
            (
                request_id,
                2 * density,
                *graph_dimensions(size, density),
                len(labels),
                len(sizes),
                max(sizes.values()),
            )
        )
        expected_labels += [(request_id, *label) for label in labels.items()]
        logged_counts = [
            int(row["accum"]) for row in log if row["edge_per_node"] == str(density)
        ]
        assert logged_counts == [
            0,
            *(new_pairs for new_pairs, _ in reference_trace(edges)),
        ]
    assert rows(summary) == expected_summary
    assert rows(spark.read.parquet(f"{tmp_path}/out/labels")) == sorted(expected_labels)


def test_density_sweep_derives_request_id_once_per_line(
    spark, tmp_path, monkeypatch, capsys
):
    meter_graphs = generation.meter_graphs

    def explain_and_meter(edges, graphs, **options):
        edges.join(graphs, "request_id").explain()
        return meter_graphs(edges, graphs, **options)

    monkeypatch.setattr(generation, "meter_graphs", explain_and_meter)
    spark.sql(
        "SELECT 1L AS request_id, '1K' AS size_text, 2 AS edges_per_node"
    ).write.parquet(f"{tmp_path}/requests")
    assert (
        generation.sweep_densities(
            spark, f"{tmp_path}/requests", f"{tmp_path}/out"
        ).count()
        == 1
    )
    filters = [
        line for line in capsys.readouterr().out.splitlines() if "- Filter " in line
    ]
    assert filters and not any("file_path" in line for line in filters)
