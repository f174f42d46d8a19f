"""Connected components by alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). It
converges in about log n iterations even on a long chain, and the number of edges never grows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count

from orderlens.frames import skew_safe_join
from orderlens.session import materialize, materialized


def connected_members(memberships: DataFrame, group: str, member: str) -> DataFrame:
    """Find the connected components of members linked, directly or transitively, by shared groups.

    Returns ``node`` and ``root``, the smallest member of its component, for every member that is
    connected to another one. Each group is modelled as a star around its smallest member rather than a clique.
    """
    edges = _star_edges(memberships.selectExpr(f"{group} AS hub", f"{member} AS node"))
    return connected_components(materialize(edges))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node of its component, for every node that has an edge.

    ``edges`` must hold the larger endpoint of each edge as ``node`` and the smaller as ``root``. It is scanned
    several times, so it should be materialized.
    """
    while not _is_forest_of_stars(edges):
        with materialized(_large_star(edges), edges.sparkSession) as large_star_edges:
            edges = materialize(_small_star(large_star_edges))
    return edges.unionByName(edges.selectExpr("root AS node", "root").distinct())


def _star_edges(memberships: DataFrame) -> DataFrame:
    group_bounds = memberships.groupBy("hub").agg(
        F.min("node").alias("root"), F.max("node").alias("largest")
    )
    linked = skew_safe_join(memberships, group_bounds.filter("root != largest"), "hub")
    return linked.filter("node != root").select("node", "root").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Rewire each edge from its smaller endpoint to that endpoint's smallest neighbour. Preserves ``root < node``."""
    min_neighbours = (
        edges.groupBy("node")
        .agg(F.min("root").alias("smallest"))
        .withColumnRenamed("node", "root")
    )
    return skew_safe_join(edges, min_neighbours, "root", "left").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("node").agg(F.min("root").alias("smallest"))
    rewired = skew_safe_join(edges, min_neighbours, "node").selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    )
    return rewired.distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check for convergence: no node has multiple roots, and no root has a root of its own."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, points_up)"
    )
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("degree"), bool_or("points_up").alias("has_root")
    )
    return degrees.filter("has_root AND degree > 1").isEmpty()
