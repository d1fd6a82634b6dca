"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.common import materialize


def connected_components(links: DataFrame, folder: str) -> DataFrame:
    """``(node, component)`` for every node of ``links`` (columns a, b): the least node that links lead to.

    In each round, every node joins the neighbour that comes first in an order
    drawn anew for the round, and links between joined nodes vanish.  Two nodes
    that choose each other join under the lesser one; longer cycles cannot
    arise, as all choose by one order.  A group around one node takes two
    rounds whatever its size, and a chain loses a fraction of its nodes in
    each.  Each round's tables are written under ``folder``; a lost executor
    repeats only its own tasks.  Links of a node to itself or to null are
    ignored.
    """
    def tidy(pairs: DataFrame) -> DataFrame:
        return pairs.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()

    left = materialize(tidy(links), f"{folder}/links-0")
    found, turn = None, 0
    while not left.isEmpty():
        turn += 1

        def rank(node: str, turn: int = turn) -> Column:
            return F.xxhash64(F.col(node), F.lit(turn))

        both = left.select(F.col("a").alias("node"), F.col("b").alias("other")).union(
            left.select(F.col("b").alias("node"), F.col("a").alias("other")))
        choice = both.groupBy("node").agg(F.min_by("other", rank("other")).alias("other"))
        back = choice.select(F.col("node").alias("other"), F.col("other").alias("back"))
        mutual = (F.col("back") == F.col("node")) & (F.col("node") < F.col("other"))
        joined = materialize(choice.join(back, "other").select("node", F.when(mutual, F.col("node")).otherwise(F.col("other")).alias("root")),
                             f"{folder}/joined-{turn}")
        new = joined.select(F.col("node").alias("a"), F.col("root").alias("ra"))
        newer = joined.select(F.col("node").alias("b"), F.col("root").alias("rb"))
        left = materialize(tidy(left.join(new, "a").join(newer, "b").select(F.col("ra").alias("a"), F.col("rb").alias("b"))),
                           f"{folder}/links-{turn}")
        if found is None:
            found = joined
        else:
            step = joined.select(F.col("node").alias("root"), F.col("root").alias("next"))
            found = found.join(step, "root", "left").select("node", F.coalesce("next", "root").alias("root"))
    if found is None:
        return left.select(F.col("a").alias("node"), F.col("b").alias("component"))
    found = materialize(found, f"{folder}/roots")
    least = found.groupBy("root").agg(F.min("node").alias("component"))
    return found.join(least, "root").select("node", "component")
