"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of iterations grows with
the logarithm of a component's size, not with its diameter, and the edge list never grows.
"""

from pyspark.sql import DataFrame

from cardsieve.functions import exprs
from cardsieve.operators.relational import attach
from cardsieve.storage import scratch


def _min_neighbours(edges: DataFrame, node_col: str) -> DataFrame:
    return edges.groupBy(*exprs(f"high AS {node_col}")).agg(
        *exprs("min(low) AS lowest")
    )


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest node in its component. Root nodes have no row of their own.

    Args:
        edges: node pairs ``high`` and ``low``, where ``low <= high``.
    """
    edges = scratch.materialize(edges.where("high <> low").distinct())
    while True:
        # Large-star: replace each edge's smaller endpoint with that node's minimum neighbour.
        large_star = attach(edges, _min_neighbours(edges, "low"), "low")
        large_star = large_star.groupBy(
            "high", *exprs("coalesce(lowest, low) AS low")
        ).agg(*exprs("bool_or(lowest IS NOT NULL) AS has_moved"))
        large_star = scratch.materialize(large_star)
        # Small-star: connect each node and all its smaller neighbours to the smallest of them.
        small_star = attach(
            large_star, _min_neighbours(large_star, "high"), "high"
        ).selectExpr(
            "if(low = lowest, high, low) AS high",
            "lowest AS low",
            "has_moved OR low <> lowest AS has_moved",
        )
        edges, metrics = scratch.materialize_with_metrics(
            small_star, "count_if(has_moved) AS moved"
        )
        if not metrics["moved"]:
            return edges.selectExpr("high AS node", "low AS root")
