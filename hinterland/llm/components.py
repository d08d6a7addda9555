"""Connected components of an edge table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hinterland.session import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Each node's larger neighbours are tied to the least node around it."""
    both = edges.select("a", "b").union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours are tied to the least of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.union(least).distinct()


def component_roots(edges: DataFrame) -> DataFrame:
    """(``node``, ``root``) for every node of the edges (``a``, ``b``) but the roots themselves.

    The root is the least node of the component. Ends of edges are longs and
    differ. The edges are written out in each round, until a round changes
    nothing; the number of rounds grows with the logarithm of the longest path.
    """
    edges = materialize(
        edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges"
    )
    state = None
    while True:
        summary = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if summary == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = summary
        edges = materialize(_small_star(_large_star(edges)), "edges")
