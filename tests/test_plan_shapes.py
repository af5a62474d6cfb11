"""Physical plan tests for column pruning, predicate pushdown and shuffle counts."""

import re

import pytest

from linkscope.plans import events, executions, graph, runs
from linkscope.sources.lines import read_lines
from tests.support import write_files


@pytest.fixture
def plan_of(spark, data_dir, capsys):
    def explain(query):
        query(spark, data_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


def test_symmetrize_edges_scans_once_without_shuffle(plan_of):
    operators = extract_operators(plan_of(graph.symmetrize_edges))
    assert operators.count("Scan") == 1
    assert "Exchange" not in operators


@pytest.mark.parametrize("query", [graph.min_neighbor, graph.dedup_pairs])
def test_graph_aggregates_use_partial_aggregation_before_single_shuffle(plan_of, query):
    operators = extract_operators(plan_of(query))
    assert operators.count("Exchange") == 1
    assert operators[operators.index("Exchange") - 1] == "HashAggregate"


def test_event_jobs_uses_single_filtered_scan_without_join(plan_of):
    plan = plan_of(events.event_jobs)
    assert extract_operators(plan).count("Scan") == 1
    assert "StringContains(line,SparkListenerJobStart)" in plan
    assert not any(
        "Join" in name or "Python" in name for name in extract_operators(plan)
    )


def test_step_durations_scans_and_shuffles_once_with_column_pruning(
    spark, data_dir, capsys
):
    durations = runs.step_durations(spark, data_dir)
    durations.collect()
    durations.explain()
    plan = capsys.readouterr().out.partition("== Initial Plan ==")[0]
    assert (
        plan.count("FileScan")
        == len(re.findall(r"- Exchange hashpartitioning\(run_id#\w+, \w+#\w+,", plan))
        == 1
    )
    assert "filename" not in plan


def test_propagation_step_uses_single_join(plan_of):
    operators = extract_operators(plan_of(graph.propagate_min))
    assert (
        operators.count("Scan"),
        operators.count("Exchange"),
        sum("Join" in op for op in operators),
    ) == (2, 1, 1)


def test_labelled_jobs_and_stages_are_not_recomputed(plan_of):
    operators = extract_operators(plan_of(executions.label_variants))
    assert operators.count("Scan") <= 4 and operators.count("Exchange") <= 3


def test_file_names_are_derived_without_a_join(spark, tmp_path, capsys):
    read_lines(spark, write_files(tmp_path, {"a.txt": ["1 2"]})).explain("formatted")
    assert set(extract_operators(capsys.readouterr().out)) == {"Scan", "Project"}


@pytest.mark.parametrize(
    "query", [events.attribute_inputs, executions.label_variants, runs.pairwise_ratios]
)
def test_range_and_ratio_queries_use_equi_joins(plan_of, query):
    assert not {"CartesianProduct", "BroadcastNestedLoopJoin"} & set(
        extract_operators(plan_of(query))
    )
