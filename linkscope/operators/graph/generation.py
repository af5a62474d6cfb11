"""Generate uniform random graphs. Edges are hashed from their number, so output is independent of partitioning."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linkscope.functions.sizing import graph_dimensions
from linkscope.operators.rows import explode_range

# Size suffixes in ascending order. Each is 1024 times the previous one.
SIZE_UNITS = "BKMG"

_EDGES_PER_TASK = 5_000_000


def generate_random_graph(
    spark: SparkSession, nodes: int, edges: int, seed: int = 0
) -> DataFrame:
    """Return ``edge_no``, ``src`` and ``dst`` for independently sampled edges between distinct ids in 1..``nodes``.

    The result is empty if there are fewer than two nodes.
    """
    edge_count = edges if nodes >= 2 else 0
    num_partitions = max(
        spark.sparkContext.defaultParallelism, edge_count // _EDGES_PER_TASK
    )
    edge_ids = spark.range(1, edge_count + 1, numPartitions=num_partitions)
    edge_rows = edge_ids.selectExpr("id AS edge_no", f"{nodes}L AS nodes")
    return _sample_endpoints(edge_rows, f"{seed}L, edge_no").drop("nodes")


def resolve_request_sizes(requests: DataFrame) -> DataFrame:
    """Add the ``nodes`` and ``edges`` counts for each request, or a rejection ``reason``.

    Each request specifies the size of the graph's edge list as ``size_text`` (such as ``24K``)
    and the number of ``edges_per_node``.
    """
    pattern = rf"\A([0-9]+)[{SIZE_UNITS}]\z"
    unit_bytes = F.expr(
        f"shiftleft(1L, 10 * (instr('{SIZE_UNITS}', right(size_text, 1)) - 1))"
    )
    size_bytes = F.try_multiply(
        F.regexp_extract("size_text", pattern, 1).try_cast("bigint"), unit_bytes
    )
    dimensions_udf = F.udf(
        graph_dimensions, "nodes BIGINT, edges BIGINT", useArrow=True
    )
    reason = (
        F.when(F.expr("size_text IS NULL OR edges_per_node IS NULL"), "missing value")
        .when(
            ~F.col("size_text").rlike(pattern),
            "size is not digits followed by B, K, M or G",
        )
        .when(size_bytes.isNull(), "size does not fit 64 bits")
        .when(F.expr("edges_per_node < 1"), "fewer than one edge per node")
        .when(F.expr("fit.nodes IS NULL"), "size is too small for two nodes")
    )
    sized_requests = requests.withColumn(
        "fit", dimensions_udf(size_bytes, "edges_per_node")
    )
    return sized_requests.select(*requests.columns, "fit.*", reason.alias("reason"))


def generate_requested_graphs(valid_requests: DataFrame, seed: int = 0) -> DataFrame:
    """Explode sized requests into one row per ``edge_no``, with its ``src`` and ``dst``."""
    return _sample_endpoints(
        explode_range(valid_requests, "edges", "edge_no"),
        f"{seed}L, request_id, edge_no",
    )


def _sample_endpoints(edge_rows: DataFrame, hash_args: str) -> DataFrame:
    """Sample ``src`` from all ``nodes``, and ``dst`` at a nonzero modular offset from it to avoid self-loops."""
    with_src = edge_rows.selectExpr(
        "*", f"1 + pmod(xxhash64({hash_args}, 'src'), nodes) AS src"
    )
    offset = f"pmod(xxhash64({hash_args}, 'dst'), nodes - 1)"
    return with_src.selectExpr("*", f"1 + (src + {offset}) % nodes AS dst")
