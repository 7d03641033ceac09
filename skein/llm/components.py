"""Connected components of an undirected graph given as an edge table.

Each step replaces every vertex's edges by edges to the smallest vertex it
sees, first among its larger neighbours, then among its smaller ones, until
only stars around the smallest vertex of each component are left.  The number
of steps grows with the logarithm of a component's size, no step holds a
vertex's neighbours together, and each ends in a reliable checkpoint, so a lost
executor costs one step at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skein.session import cut_lineage


def _to_smallest(edges: DataFrame, only_larger: bool) -> DataFrame:
    """Edges ``(u, v)`` from each ``u``: move every ``v`` (or only those above
    ``u``) to the smallest of ``u`` and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    moved = edges.where("v > u") if only_larger else edges
    pairs = moved.join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    if not only_larger:
        pairs = pairs.union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))
    return pairs.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every vertex of ``edges`` (columns ``a`` and
    ``b``, any order, repeats and self-links allowed): the smallest vertex that
    can be reached from it.  Edges with a null end are ignored."""
    stars = cut_lineage(edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                        .distinct())
    before = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
        both = stars.union(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = cut_lineage(_to_smallest(_to_smallest(both, only_larger=True), only_larger=False))
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        stars.select("v", "v").distinct())
