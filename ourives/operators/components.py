"""Connected components, by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame

from ourives.operators.frames import summarize
from ourives.operators.joins import join_parent
from ourives.storage.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Group nodes that are connected by shared links, directly or transitively.

    `links` has an integer `node` and a non-null `link`. The result maps each `node` to its `root`,
    the smallest node in its component. Roots, including isolated nodes, are omitted.

    Nodes that share a link are connected to the smallest of them rather than pairwise, and no step
    increases the edge count. A path of n nodes converges in about log n steps.
    """
    links = materialize(links)
    min_nodes = summarize(links, ["link"], "min(node) AS low", "max(node) AS high")
    min_nodes = materialize(min_nodes.where("low < high").drop("high"))
    star_edges = join_parent(
        links, min_nodes, ["link"], "inner", spread_by="node"
    ).where("node > low")
    edges = materialize(star_edges.selectExpr("node AS high", "low").distinct())

    steps = cycle([_small_star, _large_star])
    while not _is_star_forest(edges):
        edges = materialize(next(steps)(edges).distinct())
    return edges.selectExpr("high AS node", "low AS root")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = summarize(edges, ["high"], "min(low) AS least")
    joined = join_parent(edges, min_neighbours, ["high"], "inner", spread_by="low")
    return joined.selectExpr("IF(low = least, high, low) AS high", "least AS low")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = summarize(edges, ["high"], "min(low) AS least").withColumnRenamed(
        "high", "low"
    )
    joined = join_parent(edges, min_neighbours, ["low"], "left", spread_by="high")
    return joined.selectExpr("high", "coalesce(least, low) AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has no other neighbours."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = summarize(
        endpoints, ["node"], "bool_or(is_high) AND count(*) > 1 AS unsettled"
    )
    return nodes.where("unsettled").isEmpty()
