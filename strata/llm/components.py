"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``, never NULL).

    ``component`` is the lowest node that links lead to.  Each round moves
    every node to the first of itself and its neighbours, and joins the links
    that remain between the places reached, until none does.  First is what a
    hash puts first, and every round hashes anew: whatever shape the graph
    has, a round is expected to leave at most three quarters of its nodes.  A
    node with very many neighbours costs one minimum, computed on both sides
    of the shuffle.
    """
    links = stored(links.where("a != b").distinct(), "links")
    moves = []
    while True:
        ranked = lambda node: F.struct(F.xxhash64(F.lit(len(moves)), node).alias("rank"), F.col(node).alias("to"))
        ends = links.union(links.select("b", "a"))
        first = ends.groupBy(F.col("a").alias("node")).agg(F.min(ranked("b")).alias("first"))
        moves.append(stored(first.select("node", F.least("first", ranked("node")).getField("to").alias("to")), "moves"))
        from_a = moves[-1].select(F.col("node").alias("a"), F.col("to").alias("to_a"))
        from_b = moves[-1].select(F.col("node").alias("b"), F.col("to").alias("to_b"))
        moved = links.join(from_a, "a").join(from_b, "b").where("to_a != to_b")
        links = stored(moved.select(F.col("to_a").alias("a"), F.col("to_b").alias("b")).distinct(), "links")
        if links.isEmpty():
            break
    places = moves[0].withColumnRenamed("to", "place")
    for move in moves[1:]:
        move = move.withColumnRenamed("node", "place")
        places = places.join(move, "place", "left").select("node", F.coalesce("to", "place").alias("place"))
    lowest = places.groupBy("place").agg(F.min("node").alias("component"))
    return places.join(lowest, "place").select("node", "component")
