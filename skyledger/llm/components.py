"""Distributed connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.steps import stored, stored_and_measured
from skyledger.operators.joins import lookup


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges`` has two columns and is treated as undirected. The number of iterations grows with the logarithm of the
    largest component's size, and a node's neighbours are only aggregated, never collected into a list.
    """
    edges = _orient_edges(edges)
    while True:
        edges = stored(edges, "edges")
        symmetric_edges = edges.select("node", F.col("root").alias("other")).union(
            edges.select("root", "node")
        )
        nodes = symmetric_edges.groupBy("node").agg(
            F.min("other").alias("least"), F.count("*").alias("degree")
        )
        min_neighbours, metrics = stored_and_measured(
            nodes.filter("least < node"), "nodes", degree=F.max("degree")
        )
        # Converged once every component is a star, where all nodes except the centre have degree 1.
        if (metrics["degree"] or 0) <= 1:
            return edges
        edges = _small_star(stored(_large_star(edges, min_neighbours), "edges"))


def _orient_edges(edges: DataFrame) -> DataFrame:
    larger = F.greatest(*edges.columns)
    smaller = F.least(*edges.columns)
    return (
        edges.select(larger.alias("node"), smaller.alias("root"))
        .filter("node > root")
        .distinct()
    )


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = lookup(
        edges,
        min_neighbours.select(F.col("node").alias("root"), "least"),
        ["root"],
        "left",
    )
    return joined.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined = lookup(
        edges,
        edges.groupBy("node").agg(F.min("root").alias("least")),
        ["node"],
        "inner",
    )
    return _orient_edges(
        joined.select(F.explode(F.array("node", "root")).alias("member"), "least")
    )
