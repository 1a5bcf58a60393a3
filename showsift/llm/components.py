"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from showsift.llm.frames import with_group_aggregates
from showsift.sources.scratch import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given (``doc_id``, ``other_id``) edges, map each ``doc_id`` to its ``component_id``, the smallest reachable id.

    The document with the smallest id in each component is omitted. The number of iterations is logarithmic
    in the component size, and there is no limit on node degree.
    """
    edges = pairs.selectExpr(
        "greatest(doc_id, other_id) AS node", "least(doc_id, other_id) AS parent"
    )
    while True:
        edges = materialize(edges.filter("node != parent").distinct())
        if _is_star_forest(edges):
            return edges.toDF("doc_id", "component_id")
        edges = _small_star(_large_star(edges))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a parent has exactly one edge."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    has_extra_edges = F.bool_or("has_parent") & (F.count("*") > 1)
    return (
        not endpoints.groupBy("node")
        .agg(has_extra_edges.alias("tangled"))
        .filter("tangled")
        .count()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    symmetric_edges = edges.selectExpr(
        "stack(2, node, parent, parent, node) AS (centre, node)"
    )
    neighbours = with_group_aggregates(
        symmetric_edges, "centre", {"smallest": F.min("node")}, spread_by="node"
    )
    return neighbours.filter("node > centre").selectExpr(
        "node", "least(centre, smallest) AS parent"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    neighbours = with_group_aggregates(
        edges, "node", {"smallest": F.min("parent")}, spread_by="parent"
    )
    return neighbours.selectExpr(
        "if(parent = smallest, node, parent) AS node", "smallest AS parent"
    )
