"""Connected components of a document graph, using alternating large-star and small-star steps.

Both steps (Kiveris et al., 2014) preserve connectivity and never increase the edge count. After a
logarithmic number of iterations, every component converges to a star rooted at its minimum id.
"""

from pyspark.sql import DataFrame

from riskloom.operators.frames import summarize
from riskloom.operators.joins import join_skewed_aggregate
from riskloom.sources.scratch import Workspace


def _explode_endpoints(edges: DataFrame) -> DataFrame:
    """Return one row per edge endpoint (``node``), paired with the edge's smaller endpoint (``low``)."""
    return edges.union(edges.select("low", "low")).toDF("node", "low")


def _is_star_forest(edges: DataFrame) -> bool:
    nodes = summarize(
        _explode_endpoints(edges), ["node"], degree="count(*)", least="min(low)"
    )
    return nodes.filter("least < node AND degree > 1").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = summarize(
        _explode_endpoints(edges), ["node"], least="min(low)"
    ).toDF("low", "least")
    return (
        join_skewed_aggregate(edges, min_neighbours, "low")
        .selectExpr("high", "least AS low")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = summarize(edges, ["high"], least="min(low)")
    return (
        join_skewed_aggregate(edges, min_neighbours, "high")
        .selectExpr("IF(low = least, high, low) AS high", "least AS low")
        .distinct()
    )


def connected_components(edges: DataFrame, scratch: Workspace) -> DataFrame:
    """Return ``doc_id`` and ``component_id`` (the component's minimum id) for each non-isolated node.

    ``edges`` has the columns ``doc_id`` and ``other_id``. The result is valid only while the workspace is open.
    """
    edges = edges.selectExpr(
        "greatest(doc_id, other_id) AS high", "least(doc_id, other_id) AS low"
    )
    edges = scratch.store(edges.filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = scratch.store(_small_star(_large_star(edges)))
    return _explode_endpoints(edges).distinct().toDF("doc_id", "component_id")
