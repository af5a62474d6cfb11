import random

import pytest

from linkscope.functions.text import parse_density_from_name
from linkscope.jobs import run_studies
from linkscope.operators.rows import create_local_df
from linkscope.operators.runs import audit, durations, models, profiles
from linkscope.sources.tables import SCHEMAS
from tests.support import NOON, after_noon, rows, table


def run(run_id, *steps, **overrides):
    """Build the log rows of a run from ``(command, second)`` or ``(command, second, length)`` tuples."""
    defaults = {"run_id": run_id, "study_id": 1, "filename": "in/g.txt", "accum": 0}
    return [
        defaults
        | {
            "step_no": 3_000 * index,
            "loop_counter": int(command != "start"),
            "command": command,
        }
        | {
            "end_of_command": after_noon(second),
            "length": length[0] if length else None,
        }
        | overrides
        for index, (command, second, *length) in enumerate(steps)
    ]


def make_finished_run(run_id, seconds, **overrides):
    return run(run_id, ("start", 0), ("ded_reduce", seconds), **overrides)


def create_run_steps(spark, *runs):
    return table(spark, "run_steps", [row for run_rows in runs for row in run_rows])


def create_graph_sizes(spark, *graphs):
    return create_local_df(spark, graphs, SCHEMAS["graph_sizes"])


def test_step_durations_are_computed_per_run_and_can_be_negative(spark):
    first_run = run(1, ("start", 0), ("it_map", 1.000001), ("it_groupby", 0.5))
    steps_df = create_run_steps(
        spark, first_run, first_run, run(2, ("it_map", 100), ("ded_reduce", 100))
    )
    assert [row[-1] for row in rows(durations.compute_step_durations(steps_df))] == [
        0,
        1.000001,
        -0.500001,
        0,
        0,
    ]


def test_run_totals_do_not_overflow_with_many_clock_resets(spark):
    epoch_seconds = NOON.timestamp()
    steps_df = create_run_steps(
        spark,
        *(run(n, ("start", -epoch_seconds), ("ded_reduce", 0)) for n in range(6_000)),
    )
    assert rows(profiles.compute_run_totals(steps_df, ["study_id"])) == [
        (1, 6_000, 6_000 * epoch_seconds, epoch_seconds)
    ]


def test_parses_density_from_filename_suffix(spark):
    expected = {
        "graph_8M_7.txt": 7,
        "g_011": 11,
        "g_3.a.b": 3,
        "team_2.d/g.txt": 2,
        "g_3.a_b": None,
    }
    expected |= {
        "graph_8M.txt": None,
        "7.txt": None,
        "g_1234567890": None,
        "g_": None,
        "g_٣": None,
        "g_3\n": None,
    }
    df = create_local_df(spark, [(name,) for name in expected], "name STRING")
    assert dict(rows(df.select("name", parse_density_from_name("name")))) == expected


def test_audit_flags_each_data_quality_issue(spark):
    valid_run = [
        row | {"step_no": index}
        for index, row in enumerate(make_finished_run(1, 5, algo_type="min"))
    ]
    invalid_run = run(
        2,
        ("it_map", 0),
        ("ded_reduce", -NOON.timestamp(), 8),
        ("ded_reduce", 1, 3),
        accum=None,
    )
    invalid_run[0]["algo_type"], invalid_run[1]["algo_type"] = "min", "min "
    assert rows(
        audit.audit_runs(
            create_run_steps(spark, valid_run, invalid_run, invalid_run[:2])
        )
    ) == [
        (1, 2, 0, 0, True, True, 1, None, 0, False, False),
        (2, 3, 2, 5_998, False, False, 1, 8, 1, True, True),
    ]


def test_trace_agreement_counts_each_run_once_and_breaks_ties_by_smaller_count(spark):
    counts_by_run = {4: [9, 5, 5], 3: [None, 5], 2: [9], 1: [5], 7: [6]}
    steps_df = create_run_steps(
        spark,
        *(
            run(run_id, *(("ded_reduce", 0, n) for n in counts))
            for run_id, counts in counts_by_run.items()
        ),
    )
    assert rows(audit.compute_trace_agreement(steps_df)) == [
        ("g.txt", 1, 5, 3, 5, 3, 2)
    ]


def test_shuffle_cardinality_uses_first_map_step_as_input(spark):
    steps_df = create_run_steps(
        spark,
        run(
            1,
            ("it_groupby", 0, 4),
            ("it_map", 1, 8),
            ("it_map", 2, 9),
            ("ded_groupby", 5, 3),
        ),
    )
    assert [row[3:] for row in rows(profiles.shuffle_cardinality(steps_df))] == [
        ("it", None, 8, 4),
        ("ded", 3, None, 3),
    ]


def test_grouping_costs_recovers_coefficients_unless_collinear(spark):
    def make_grouping_run(run_id, phase, rows_in, rows_out):
        seconds = 1 + 2 * rows_in / 1e6 + 3 * rows_out / 1e6
        return run(
            run_id,
            (f"{phase}_map", 0, rows_in),
            (f"{phase}_groupby", seconds, rows_out),
        )

    sizes = [1_000_003, 2_700_001, 4_100_077, 9_000_011]
    steps_df = create_run_steps(
        spark,
        *(
            make_grouping_run(n, "it", size, size * size % 999_983)
            for n, size in enumerate(sizes)
        ),
        *(
            make_grouping_run(10 + n, "ded", 3 * size + 7, size)
            for n, size in enumerate(sizes)
        ),
    )
    collinear, fitted = rows(models.grouping_costs(steps_df))
    assert collinear == ("ded", 4, None, None, None)
    assert fitted == pytest.approx(("it", 4, 1, 2, 3))


def test_scaling_regression_requires_two_sizes_and_fits_constant_exactly(
    spark, tmp_path
):
    times = {
        ("flat", "a"): 2,
        ("flat", "b"): 2,
        ("rising", "a"): 3,
        ("rising", "b"): 5,
        ("rising", "unlisted"): 1,
    }
    runs = [
        make_finished_run(n, s, algo_type=algo, filename=f"in/{name}")
        for n, ((algo, name), s) in enumerate(times.items())
    ]
    create_run_steps(spark, *runs).write.parquet(f"{tmp_path}/log")
    create_graph_sizes(spark, ("a", 10, None), ("b", 20, 7)).write.parquet(
        f"{tmp_path}/sizes"
    )

    fits_df = run_studies.study_scaling(
        spark, f"{tmp_path}/log", f"{tmp_path}/sizes", f"{tmp_path}/out"
    )

    assert [row[1:] for row in rows(fits_df)] == [
        ("flat", "edges", 1, None, None, None),
        ("flat", "nodes", 2, 0, 2, 1),
        ("rising", "edges", 1, None, None, None),
        pytest.approx(("rising", "nodes", 2, 0.2, 1, 1)),
    ]
    points_df = spark.read.parquet(f"{tmp_path}/out/points").filter("measure = 'nodes'")
    assert [fitted for (fitted,) in rows(points_df.select("fitted"))] == pytest.approx(
        [2, 2, 3, 5]
    )


def test_density_study_averages_replicates_and_writes_ratios(spark, tmp_path):
    runs = [
        make_finished_run(n, s, edge_per_node=density)
        for n, (density, s) in enumerate([(3, 5), (3, 7), (7, 2), (None, 9)])
    ]
    create_run_steps(spark, *runs).write.parquet(f"{tmp_path}/log")
    totals_df = run_studies.study_densities(spark, f"{tmp_path}/log", f"{tmp_path}/out")
    assert rows(totals_df) == [(1, 6, 6, -0.5, 9, 6), (1, 14, 2, -0.5, 9, 2)]
    assert rows(spark.read.parquet(f"{tmp_path}/out/ratios")) == [
        (1, "ded_reduce", 3, 7, 6, 2, 3),
        (1, "ded_reduce", 7, 3, 2, 6, 1 / 3),
    ]


@pytest.fixture
def timed_runs():
    rng = random.Random(0)
    runs = []
    for run_id in range(400):
        size = rng.randint(1, 30)
        algo = rng.choice(["a", "b", None])
        cores = rng.choice([None, 2, 8])
        seconds = (
            20
            * size**1.2
            * {"a": 1, "b": 3, None: 0.5}[algo]
            / (cores or 1) ** 0.5
            * rng.uniform(0.9, 1.1)
        )
        runs.append(
            make_finished_run(
                run_id, seconds, filename=f"g{size}", algo_type=algo, nb_cores=cores
            )
        )
    return [
        *runs,
        make_finished_run(
            400, 50, filename="g1", algo_type="never trained on", nb_cores=0
        ),
    ]


@pytest.fixture
def graph_sizes(spark):
    return create_graph_sizes(
        spark, *((f"g{size}", 1_000 * size, 5_000 * size) for size in range(1, 31))
    )


def test_model_outperforms_median_baseline_on_holdout_runs(
    spark, tmp_path, timed_runs, graph_sizes
):
    create_run_steps(spark, *timed_runs).write.parquet(f"{tmp_path}/log")
    graph_sizes.write.parquet(f"{tmp_path}/sizes")
    predictions_df = run_studies.model_run_times(
        spark, f"{tmp_path}/log", f"{tmp_path}/sizes", f"{tmp_path}/out"
    )
    assert all(0 < predicted < 1e6 for *_, predicted in rows(predictions_df))
    [(holdout_count, model_error, baseline_error)] = rows(
        spark.read.parquet(f"{tmp_path}/out/evaluation")
    )
    assert holdout_count == 81
    assert model_error < 0.2 * baseline_error


def test_holdout_run_times_do_not_leak_into_predictions(spark, timed_runs, graph_sizes):
    before = rows(
        models.predict_run_times(create_run_steps(spark, *timed_runs), graph_sizes)
    )
    for run_rows in timed_runs[::5]:
        run_rows[-1]["end_of_command"] = after_noon(99_999)
    after = rows(
        models.predict_run_times(create_run_steps(spark, *timed_runs), graph_sizes)
    )
    assert [row[-1] for row in after] == pytest.approx([row[-1] for row in before])


@pytest.mark.parametrize(
    ("run_ids", "predicted"), [([5], None), ([5, 6], pytest.approx(8))]
)
def test_predictions_with_zero_or_one_training_run(
    spark, graph_sizes, run_ids, predicted
):
    steps_df = create_run_steps(
        spark,
        *(make_finished_run(run_id, 8, filename="g1") for run_id in run_ids),
        make_finished_run(7, 1, filename="g1"),
    )
    assert rows(models.predict_run_times(steps_df, graph_sizes)) == [
        (n, n == 5, 8, predicted) for n in run_ids
    ]
