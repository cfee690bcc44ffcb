"""Connected components of a link table, by alternating large-star and small-star steps.

Each step replaces links by links to the smallest known neighbour (Kiveris et al., 2014).
Minima are aggregated before they are joined back, so a node with very many links never has
them gathered in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from tickforge.llm.worktables import stored


def _towards_minimum(links: DataFrame) -> DataFrame:
    """``node, other`` links with the smallest id around ``node`` (itself included)."""
    least = links.groupBy("node").agg(F.min("other").alias("least")) \
        .select(F.col("node").alias("of"), F.least("node", "least").alias("least"))
    return links.join(least, links.node == F.col("of")).select("node", "other", "least")


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node in ``links`` (columns ``a, b``); a component is named
    by its smallest node. Links may repeat and may join a node to itself."""
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a <> b").distinct(), "links")
    state = None
    while True:
        both = links.select(F.col("a").alias("node"), F.col("b").alias("other")) \
            .union(links.select(F.col("b").alias("node"), F.col("a").alias("other")))
        large = _towards_minimum(both).where("other > node").select(F.col("other").alias("node"),
                                                                    F.col("least").alias("other"))
        near = _towards_minimum(large.where("node <> other").distinct())
        small = near.select(F.col("other").alias("a"), F.col("least").alias("b")) \
            .union(near.select(F.col("node").alias("a"), F.col("least").alias("b")))
        links = stored(small.where("a <> b").distinct(), "links")
        # Stars are final: every node linked once, to a node that has no smaller one itself.
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .union(links.select("b", "b").distinct())
