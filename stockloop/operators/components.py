"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows logarithmically with path length. Each step is an aggregation and a
join, so a node's adjacency list is never collected in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockloop.operators.joins import join_aggregate
from stockloop.session import checkpoint, materialize_to_parquet


def find_connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum node in its connected component.

    ``links`` holds undirected edges between ``a`` and ``b``. Roots have no row of their own.
    """
    edges = links.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = edges.filter(F.col("node") != F.col("root"))
    while not _is_star_forest(edges):
        edges = materialize_to_parquet(_small_star(checkpoint(_large_star(edges))))
    return edges


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_aggregate(edges, min_neighbours, ["root"], "left")
    return joined.select("node", F.coalesce("lowest", "root").alias("root")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined = join_aggregate(edges, _min_neighbours(edges), ["node"])
    return joined.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node is either a leaf with one root or a root with only incoming edges."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.sum("points").alias("roots"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("roots") > 0) & (F.col("edges") > 1)).isEmpty()
