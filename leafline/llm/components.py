"""Connected components of a distributed edge list, by alternating star contraction.

Every round replaces the edges of a node by edges to its smallest neighbour,
first for larger neighbours, then for smaller ones, until each component is a
star around its smallest node. The work per round is an aggregate and a join,
so a node with very many edges is an ordinary skewed join, and the number of
rounds grows with the logarithm of a component's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leafline.session import checkpoint_root


def _both_ways(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _large_star(edges: DataFrame) -> DataFrame:
    links = _both_ways(edges)
    smallest = links.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    return links.where("b > a").join(smallest, "a").select(F.col("least").alias("a"), "b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("b").agg(F.min("a").alias("least"))
    links = edges.join(smallest, "b").select("least", "a", "b")
    pairs = F.array(F.struct(F.col("least").alias("a"), F.col("b")), F.struct(F.col("least").alias("a"), F.col("a").alias("b")))
    return links.select(F.explode(pairs).alias("pair")).select("pair.*").where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``edges`` (columns ``a`` and ``b``, both long).

    Loops, repeated edges and both directions of an edge are allowed; edges
    with a null end are ignored. No edges give no rows.
    """
    checkpoint_root(edges.sparkSession)
    stars = edges.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    state = None
    while True:
        stars = _small_star(_large_star(stars)).checkpoint()
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return stars.select(F.col("b").alias("node"), F.col("a").alias("component")).union(
        stars.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    )
