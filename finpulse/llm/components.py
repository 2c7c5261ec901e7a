"""Connected components of a graph held as a table of links.

Each round gives every node a pseudo-random order number and points it to the
first of itself and its neighbours; the links are then redrawn between the
nodes pointed to. This keeps nodes together that were connected, and the number
of nodes left falls by a constant factor in each round, for long chains as for
stars. Neighbours are only ever aggregated, never gathered in a list.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finpulse.llm.common import join_groups, stored


def component_roots(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (long columns a and b; no nulls).
    Nodes have the same root exactly when they are connected."""
    links = stored(links.where("a <> b").select("a", "b"), "links")
    roots = None
    turn = 0
    while not links.isEmpty():
        turn += 1
        order = lambda c: F.struct(F.xxhash64(F.col(c), F.lit(turn)).alias("order"), F.col(c).alias("to"))
        ends = links.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        first = ends.groupBy("a").agg(F.min(order("b")).alias("b"))
        pointed = stored(first.select(F.col("a").alias("node"), F.least(order("a"), "b")["to"].alias("root")), "pointed")
        if roots is None:
            roots = pointed
        else:
            moved = pointed.select(F.col("node").alias("root"), F.col("root").alias("next"))
            roots = stored(join_groups(roots, moved, ["root"]).select("node", F.coalesce("next", "root").alias("root")), "roots")
        for end in ("a", "b"):
            links = join_groups(links, pointed.withColumnRenamed("node", end), [end], "inner").drop(end).withColumnRenamed("root", end)
        links = stored(links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")) if roots is None else roots
