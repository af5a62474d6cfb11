"""Monitor the progress of connected components runs from their step logs."""

from pyspark.sql import DataFrame, SparkSession

from linkscope.functions.time import MICROS_PER_SECOND
from linkscope.operators.runs.durations import build_run_summaries
from linkscope.storage.keyed_table import KeyedTable
from linkscope.streaming.feeds import Feed, deduplicate_stream, upsert_stream

STATUS_TABLE_SCHEMA = (
    "run_id BIGINT, steps BIGINT, loop_counter INT, command STRING, accum BIGINT, length BIGINT, "
    "elapsed_seconds DOUBLE, converged BOOLEAN"
)


def stream_run_progress(spark: SparkSession, feed: Feed, output_path: str) -> DataFrame:
    """Maintain a ``table`` with each run's latest step. An earlier step that arrives late never overwrites it."""
    table = KeyedTable(spark, f"{output_path}/table", STATUS_TABLE_SCHEMA, ["run_id"])
    step_columns = ["loop_counter", "command", "accum", "length"]
    steps_df = feed.read(spark, "run_steps").select(
        "run_id", "step_no", "end_of_command", *step_columns
    )
    status_df = build_run_summaries(
        deduplicate_stream(steps_df), "count(*) AS steps"
    ).selectExpr(
        "run_id",
        "steps",
        *step_columns,
        f"micros / {MICROS_PER_SECOND}d AS elapsed_seconds",
        "converged",
    )
    feed.run(spark, f"{output_path}/checkpoint", status=upsert_stream(status_df, table))
    return table.read()
