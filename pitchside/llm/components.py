"""Connected components of an edge table by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pitchside.sources.storage import materialize, run_folder


CROWDED_NODES = 1000


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def _with_smallest(edges: DataFrame, n_edges: int) -> DataFrame:
    """``edges`` with ``m``, the smallest ``b`` of each ``a``.

    Nodes with over a thousandth of the edges are at most a thousand, so their
    smallest neighbours are broadcast; no task gets all edges of such a node.
    """
    smallest = edges.groupBy("a").agg(F.min("b").alias("m"), F.count(F.lit(1)).alias("n"))
    crowded = F.col("n") * CROWDED_NODES > n_edges
    hot = F.broadcast(smallest.where(crowded).select("a", F.col("m").alias("hot_m")))
    marked = edges.join(hot, "a", "left")
    others = marked.where("hot_m is null").select("a", "b").join(smallest.where(~crowded).select("a", "m"), "a")
    return others.union(marked.where("hot_m is not null"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for nodes with an edge.

    ``edges`` has columns ``a`` and ``b`` of one orderable type; direction,
    repeats and loops don't matter. Each round hangs every node under the
    smallest neighbour it knows, so the graph shrinks to stars in a number of
    rounds that grows with the logarithm of its size. Rounds are written to the
    shared checkpoint folder; only two numbers per round reach the driver.
    """
    folder = run_folder(edges.sparkSession, "components")
    down = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    down = materialize(down, f"{folder}/0")
    before, turn = _digest(down), 0
    while before[0]:
        both = down.union(down.select("b", "a")).toDF("a", "b")
        large = _with_smallest(both, 2 * before[0]).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        small = _with_smallest(large, before[0]).select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        turn += 1
        down = materialize(small.distinct(), f"{folder}/{turn}")
        after = _digest(down)
        if after == before:
            break
        before = after
    return down.select(F.col("a").alias("node"), F.col("b").alias("root")).union(down.select("b", "b")).distinct()
