"""Compute connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, not with its diameter.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sunledger.operators.joins import join_summary
from sunledger.scratch import materialise, scratch_scope


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(node, other)``, map each ``node`` to its component's minimum as ``root``.

    Nodes that are their own root are omitted.
    """
    with scratch_scope(edges.sparkSession) as keep:
        current_edges = _canonicalise_edges(edges, "node", "other")
        while not _is_star_forest(current_edges):
            current_edges = _small_star(_large_star(current_edges))
        return keep(current_edges)


def _canonicalise_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    """Return distinct edges, each directed from its higher ``node`` to its lower ``root``."""
    directed_edges = edges.select(
        F.greatest(src, dst).alias("node"), F.least(src, dst).alias("root")
    )
    return materialise(directed_edges.filter(F.col("node") != F.col("root")).distinct())


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an outgoing edge has degree 1."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("side", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.min("side").alias("side"), F.count("*").alias("n_links")
    )
    return degrees.filter((F.col("side") == 0) & (F.col("n_links") > 1)).isEmpty()


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's higher neighbours to its lowest neighbour."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined = join_summary(edges, min_neighbours, ["root"], "left")
    return _canonicalise_edges(
        joined.withColumn("lowest", F.coalesce("lowest", "root")), "node", "lowest"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the lowest of them."""
    joined = join_summary(edges, _min_neighbours(edges), ["node"])
    members = joined.select(
        F.explode(F.array("node", "root")).alias("member"), "lowest"
    )
    return _canonicalise_edges(members, "member", "lowest")
