"""Estimate the node and edge counts of a random graph from a target edge-list size."""

import sys
from fractions import Fraction

from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Sizing converges once the graph's density is within this relative tolerance of the target.
DENSITY_TOLERANCE = Fraction(1, 10)


def graph_dimensions(
    size_bytes: int | None, edges_per_node: int | None
) -> tuple[int, int] | None:
    """Return node and edge counts that approximate the target density and edge-list size.

    Line length depends on the number of digits in the ids, which depends on the node count, so the
    estimate is refined iteratively. Fractions keep the result exact for any 64-bit size. Returns None
    if the size is too small for two nodes.
    """
    if size_bytes is None or edges_per_node is None or edges_per_node < 1:
        return None
    node_estimate = Fraction(2)
    while True:
        node_count = int(node_estimate)
        total_digits = sum(
            node_count - 10**exponent + 1 for exponent in range(len(str(node_count)))
        )
        edge_estimate = Fraction(
            size_bytes * node_count, 2 * (node_count + total_digits)
        )
        previous_estimate = node_estimate
        node_estimate = edge_estimate / edges_per_node
        if node_estimate < 2:
            return None
        if abs(node_estimate / previous_estimate - 1) < DENSITY_TOLERANCE:
            return int(node_estimate), int(edge_estimate)
