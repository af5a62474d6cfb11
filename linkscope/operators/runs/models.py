"""Regression models of run time, trained on run logs."""

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkscope.functions.regression import fit_plane
from linkscope.functions.time import MICROS_PER_SECOND
from linkscope.operators.ratios import with_linear_fit
from linkscope.operators.runs.durations import get_finished_runs, compute_step_deltas
from linkscope.operators.runs.profiles import IS_GROUPING, PHASE
from linkscope.storage.scratch import save, store

# Runs whose id is a multiple of this value form the holdout set.
HOLD_OUT_EVERY = 5

# Feature hashing bounds the model size regardless of how many implementations appear in the logs.
_NUM_HASH_FEATURES = 512
_RIDGE_PENALTY = 1e-4

# Keeps predictions positive and finite when extrapolating far beyond the training data.
_LOG_SECONDS_LIMIT = 30


def compute_run_slowdowns(steps: DataFrame, graph_sizes: DataFrame) -> DataFrame:
    """Compute each finished run's ``slowdown`` against its implementation's linear fit of seconds on edges."""
    runs = get_finished_runs(steps, graph_sizes).filter("edges IS NOT NULL")
    runs = save(runs.select("run_id", "algo_type", "edges", "seconds"))
    return with_linear_fit(runs, ["algo_type"], "seconds", "edges").selectExpr(
        *runs.columns, "fitted", "if(fitted > 0, seconds / fitted, NULL) AS slowdown"
    )


def predict_run_times(steps: DataFrame, graph_sizes: DataFrame) -> DataFrame:
    """Compute ``predicted_seconds`` for finished runs, excluding ``held_out`` runs from training.

    Graph size, implementation, cores and step logging affect run time multiplicatively, so the model
    is a linear regression in log space. Predictions are null if the training set is empty.
    """
    runs = store(
        get_finished_runs(steps, graph_sizes)
        .filter("seconds > 1 AND nodes > 0 AND edges > 0")
        .selectExpr(
            "run_id",
            f"run_id % {HOLD_OUT_EVERY} = 0 AS held_out",
            "seconds",
            "ln(seconds) AS label",
            "ln(nodes) AS log_nodes",
            "ln(edges) AS log_edges",
            "coalesce(ln(nb_cores), 0) AS log_cores",
            "logs_steps",
            "coalesce(algo_type, '') AS implementation",
            "coalesce(string(nb_cores), '') AS cores",
        ),
        training="count_if(NOT held_out)",
    )
    output_cols = ["run_id", "held_out", "seconds"]
    if not runs.totals["training"]:
        return runs.frame.selectExpr(*output_cols, "double(NULL) AS predicted_seconds")

    hasher = FeatureHasher(
        inputCols=["implementation", "cores"],
        outputCol="categories",
        numFeatures=_NUM_HASH_FEATURES,
    )
    assembler = VectorAssembler(
        inputCols=["log_nodes", "log_edges", "log_cores", "logs_steps", "categories"],
        outputCol="features",
    )
    features = assembler.transform(hasher.transform(runs.frame))
    model = LinearRegression(solver="normal", regParam=_RIDGE_PENALTY).fit(
        features.filter("NOT held_out")
    )
    clipped = (
        f"greatest(least(prediction, {_LOG_SECONDS_LIMIT}), -{_LOG_SECONDS_LIMIT})"
    )
    return model.transform(features).selectExpr(
        *output_cols, f"exp({clipped}) AS predicted_seconds"
    )


def compute_holdout_errors(predictions: DataFrame) -> DataFrame:
    """Compute the holdout mean absolute error of the model and of a training-median baseline."""
    training = predictions.filter("NOT held_out")
    median = training.agg(F.percentile_approx("seconds", 0.5, 100_000)).first()[0]
    return predictions.filter("held_out").agg(
        F.expr("count(*) AS held_out_runs"),
        F.expr("avg(abs(predicted_seconds - seconds)) AS model_error"),
        F.avg(F.abs(F.col("seconds") - median)).alias("baseline_error"),
    )


def grouping_costs(steps: DataFrame) -> DataFrame:
    """Estimate each phase's grouping cost in seconds per million input and output rows, by least squares.

    Only grouping steps that directly follow the map step of the same iteration are used as samples.
    """
    lag_cols = ["command", "loop_counter", "length"]
    samples = (
        compute_step_deltas(steps, *lag_cols, previous=lag_cols)
        .filter(f"{IS_GROUPING} AND previous_command = concat({PHASE}, '_map')")
        .filter("previous_loop_counter = loop_counter")
        .selectExpr(
            f"{PHASE} AS phase",
            f"micros / {MICROS_PER_SECOND}d AS seconds",
            "previous_length / 1e6 AS millions_in",
            "length / 1e6 AS millions_out",
        )
        .dropna()
    )
    intercept, input_coef, output_coef = fit_plane(
        "seconds", "millions_in", "millions_out"
    )
    return samples.groupBy("phase").agg(
        F.expr("count(*) AS samples"),
        intercept.alias("intercept"),
        input_coef.alias("per_million_in"),
        output_coef.alias("per_million_out"),
    )
