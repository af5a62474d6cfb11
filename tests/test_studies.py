"""Test run profiles and studies against hand-computed results for a few small runs."""

import pytest

from linkscope.jobs import run_studies
from linkscope.operators.rows import create_local_df
from linkscope.operators.runs import models, profiles
from linkscope.sources.tables import SCHEMAS
from tests.support import after_noon, rows, table


def run(*iterations, **run_config):
    """Build a run's step records from per-iteration (it_map, ded_reduce) durations in seconds.

    The pair count after ded_reduce decreases by one each iteration.
    """
    steps = [{"loop_counter": 0, "command": "start", "end_of_command": after_noon(0)}]
    elapsed_seconds = 0
    for iteration, durations in enumerate(iterations, 1):
        for command, duration in zip(("it_map", "ded_reduce"), durations):
            elapsed_seconds += duration
            pair_count = 99 if command == "it_map" else len(iterations) + 5 - iteration
            steps.append(
                {
                    "loop_counter": iteration,
                    "command": command,
                    "end_of_command": after_noon(elapsed_seconds),
                    "length": pair_count,
                }
            )
    defaults = {"study_id": 1, "filename": "g", "accum": 0}
    return [
        defaults | run_config | row | {"step_no": step_no}
        for step_no, row in enumerate(steps)
    ]


def create_duplicated_run_steps(spark, *runs):
    return table(
        spark,
        "run_steps",
        2
        * [
            row | {"run_id": run_id}
            for run_id, steps in enumerate(runs)
            for row in steps
        ],
    )


@pytest.fixture
def study(spark, tmp_path):
    """Provide a runner that executes a study and returns its result rows and a reader for its output tables."""

    def run_study(job, *runs):
        create_duplicated_run_steps(spark, *runs).write.parquet(f"{tmp_path}/log")
        result_df = job(spark, f"{tmp_path}/log", f"{tmp_path}/out")
        return collect_without_identifiers(
            result_df
        ), lambda table_name: collect_without_identifiers(
            spark.read.parquet(f"{tmp_path}/out/{table_name}")
        )

    return run_study


def collect_without_identifiers(df):
    return rows(df.drop("study_id", "filename"))


def test_iterations_and_steps_are_profiled_per_configuration(spark):
    steps_df = create_duplicated_run_steps(
        spark,
        run((1, 2), (3, 4), algo_type="min"),
        run((2, 6), algo_type="min"),
        run((5, 0)),
    )
    assert collect_without_identifiers(
        profiles.profile_iterations(steps_df).drop("edge_per_node", "nb_cores")
    ) == [
        ("min", 1, 2, 11, 5.5, 6),
        ("min", 2, 1, 7, 7, 5),
        (None, 1, 1, 5, 5, 5),
    ]
    assert collect_without_identifiers(profiles.step_profile(steps_df)) == [
        ("min", "ded_reduce", 6, 3, 12, 4),
        ("min", "it_map", 1, 3, 6, 2),
        (None, "ded_reduce", 6, 1, 0, 0),
        (None, "it_map", 1, 1, 5, 5),
    ]


def test_density_pivot_sums_per_iteration_means(spark):
    runs = [
        run((1, 2), (3, 4), edge_per_node=3),
        run((2, 6), edge_per_node=3),
        run((7, 0), edge_per_node=7),
    ]
    totals_df = profiles.compute_seconds_by_density(
        create_duplicated_run_steps(
            spark, *runs, run((9, 9), edge_per_node=5), run((9, 9))
        )
    )
    assert collect_without_identifiers(
        profiles.pivot_densities(totals_df, (3, 7, 11))
    ) == [("ded_reduce", 8, 0, None), ("it_map", 4.5, 7, None)]


def test_reducer_study_skips_missing_and_zero_baselines(study):
    runs = [
        run((2, 0), algo_type="sorted"),
        run((6, 0), algo_type="sorted"),
        run((1, 2), (3, 4), algo_type="min"),
    ]
    result, read_output = study(run_studies.study_reducers, *runs, run((9, 9)))
    assert (
        result
        == read_output("iterations")
        == [("min", 1, 3, 0.25, 10), ("min", 2, 7, None, 10), ("sorted", 1, 4, 1, 4)]
    )
    assert read_output("totals") == [("min", 10), ("sorted", 4)]
    assert read_output("steps") == [
        ("min", 1, "ded_reduce", 1, 2, None),
        ("min", 1, "it_map", 1, 1, 0.25),
        ("min", 2, "ded_reduce", 1, 4, None),
        ("min", 2, "it_map", 1, 3, None),
        ("sorted", 1, "ded_reduce", 2, 0, None),
        ("sorted", 1, "it_map", 2, 4, 1),
    ]


def test_dedup_study_requires_two_densities_for_linear_fit(study):
    result, read_output = study(
        run_studies.study_dedup_methods,
        run((1, 1), (1, 0), algo_type="distinct", filename="g_2.txt"),
        run((3, 1), algo_type="distinct", filename="h_2.txt"),
        run((5, 5), algo_type="distinct", filename="g_4.txt"),
        run((2, 4), (0, 0), algo_type="min", filename="g_2.txt"),
        run((9, 9), algo_type="min"),
        run((9, 9), filename="g_2.txt"),
    )
    assert result == [
        ("distinct", 2, 1, 3, 0.5, 4, 3, -2),
        ("distinct", 2, 2, 1, None, 4, 3, -2),
        ("distinct", 4, 1, 10, None, 10, 3, -2),
        ("min", 2, 1, 6, 1, 6, None, None),
        ("min", 2, 2, 0, None, 6, None, None),
    ]
    assert read_output("iterations") == [row[:5] for row in result]
    assert read_output("totals") == [
        ("distinct", 2, 4, 3, -2, 1, 4),
        ("distinct", 4, 10, 3, -2, 1, 10),
        ("min", 2, 6, None, None, None, None),
    ]


def test_core_study_computes_speedup_relative_to_lowest_core_count(study):
    runs = [run((10, 10), (5, 5), nb_cores=2), run((20, 20), nb_cores=2)]
    runs += [run((4, 6), nb_cores=8), run((0, 0), nb_cores=16)]
    result, read_output = study(run_studies.study_core_counts, *runs, run((9, 9)))
    assert result == [
        (2, 1, 2, 30, 40, 1),
        (2, 2, 1, 10, 40, 1),
        (8, 1, 1, 10, 10, 4),
        (16, 1, 1, 0, 0, None),
    ]
    assert read_output("iterations") == [row[:4] for row in result]
    assert read_output("totals") == [(2, 40, 1), (8, 10, 4), (16, 0, None)]


def test_slowdowns_are_relative_to_linear_fit_and_graph_params_include_sizes(spark):
    sizes_df = create_local_df(
        spark,
        [("a_3.txt", 5, 10), ("b", None, 30), ("c", 7, None)],
        SCHEMAS["graph_sizes"],
    )
    steps_df = create_duplicated_run_steps(
        spark,
        run((1, 0), algo_type="min", filename="in/a_3.txt"),
        run((3, 0), algo_type="min", filename="in/a_3.txt"),
        run((6, 0), algo_type="min", filename="b"),
        run((4, 0), filename="b"),
        run((9, 0), algo_type="min", filename="c"),
        run((9, 0), algo_type="min", filename="B"),
    )
    expected = [
        (0, "min", 10, 1, 2, 0.5),
        (1, "min", 10, 3, 2, 1.5),
        (2, "min", 30, 6, 6, 1),
    ]
    expected.append((3, None, 30, 4, None, None))
    assert rows(models.compute_run_slowdowns(steps_df, sizes_df)) == [
        pytest.approx(row) for row in expected
    ]
    assert rows(profiles.get_graph_params(steps_df, sizes_df)) == [
        ("B", 1, "B", None, None, None, None),
        ("b", 2, "b", None, None, None, 30),
        ("c", 1, "c", None, None, 7, None),
        ("in/a_3.txt", 2, "a_3.txt", 3, 6, 5, 10),
    ]
