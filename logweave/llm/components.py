"""Connected components of a graph given as edges, by repeated contraction towards the smallest node."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from logweave.session import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link each node's neighbours ``b`` to the smallest of the node and its neighbours ``a``."""
    lowest = links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))
    return links.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); root is the smallest node it can reach.

    Each turn links, for every node, its larger neighbours and then itself
    and its smaller neighbours to the smallest node known nearby. That keeps
    the components, never adds edges, and ends with every node linked to its
    root after a number of turns that grows with the logarithm of the size.
    Minima are combined before each shuffle, so a node with very many
    neighbours is no special case. Null nodes and loops are ignored.
    """
    state = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    before = None
    while True:
        mark = state.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if mark == before or not mark[0]:
            break
        before = mark
        both = state.union(state.select(F.col("b"), F.col("a")))
        large = _to_smallest(both).where("a > b").distinct()
        own = large.select("a", F.col("a").alias("b"))
        small = _to_smallest(large.union(own)).where("a > b").distinct()
        state = stored(small, "links")
    return state.groupBy("a").agg(F.min("b").alias("root")).select(F.col("a").alias("node"), "root").union(
        state.select("b", F.col("b").alias("root")).distinct()
    )
