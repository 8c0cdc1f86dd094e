"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crewgauge.llm.corpus import salted_lookup_join
from crewgauge.operators.lineage import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the smallest node in its component.

    Root nodes have no output row. The number of iterations is logarithmic in component size, and each step
    ends with a reliable checkpoint. Neighbours are only aggregated and joined, never collected into lists,
    and joins on high-degree nodes are salted.
    """
    edges = materialize(_orient_edges(pairs.toDF("one", "other"))).frame
    steps = cycle((_large_star, _small_star))
    while not _is_star_forest(edges):
        edges = materialize(_orient_edges(next(steps)(edges))).frame
    return edges


def _orient_edges(pairs: DataFrame) -> DataFrame:
    edges = pairs.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS root"
    )
    return edges.filter("node != root").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("root")).toDF("root", "smallest")
    return salted_lookup_join(edges, min_neighbours, ["root"], "left").selectExpr(
        "node AS one", "nvl(smallest, root) AS other"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = salted_lookup_join(
        edges, edges.groupBy("node").agg(F.min("root").alias("smallest")), ["node"]
    )
    return joined.selectExpr(
        "IF(root = smallest, node, root) AS one", "smallest AS other"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root appears in exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        endpoints.groupBy("node")
        .agg(F.expr("any(points) AND count(*) > 1").alias("loose"))
        .filter("loose")
        .count()
        == 0
    )
