"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame

from barloom.functions.columns import to_named_columns
from barloom.llm.workspace import Workspace


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(*to_named_columns(lowest="min(component)"))


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    min_by_component = lowest.withColumnRenamed("node", "component")
    return edges.join(min_by_component, "component", "left").selectExpr(
        "node", "coalesce(lowest, component) AS component"
    )


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(lowest, "node")
    return joined.selectExpr(
        "if(component = lowest, node, component) AS node", "lowest AS component"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, component, false) AS (id, points_down)"
    )
    node_status = endpoints.groupBy("id").agg(
        *to_named_columns(unsettled="bool_or(points_down) AND count(*) > 1")
    )
    return not node_status.where("unsettled").count()


def connected_components(workspace: Workspace, links: DataFrame) -> DataFrame:
    """Map each ``node`` to the smallest id in its component, given edges between integer columns ``a`` and ``b``.

    That id labels the ``component`` and has no row of its own. The number of iterations is logarithmic in
    the length of the longest chain. Neighbours are only aggregated to their minimum, never collected into lists.
    """
    edges = links.where("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS component"
    )
    edges = workspace.store(edges)
    while not _is_star_forest(edges):
        for step in (_large_star, _small_star):
            min_neighbours = workspace.store(_min_neighbours(edges))
            previous_edges = edges
            edges = workspace.store(step(edges, min_neighbours))
            workspace.discard(previous_edges, min_neighbours)
    return edges
