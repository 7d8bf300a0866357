"""Connected components of a link table, by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.llm.common import settle


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)`` but the least of each component,
    which names it.

    Each round hangs the neighbours of a node on the least of them: first those above the
    node, then the node and those below it. Rounds needed grow with the logarithm of the
    longest chain, and the number of links never grows. Each round is checkpointed.
    """
    stars = settle(links.where("a <> b").select(F.greatest("a", "b").alias("high"),
                                                F.least("a", "b").alias("low")).distinct())
    mark = None
    while True:
        both = stars.union(stars.select("low", "high")).toDF("node", "near")
        least = both.groupBy("node").agg(F.min("near").alias("_near"))
        above = (both.where("near > node").join(least, "node")
                 .select(F.col("near").alias("high"), F.least("node", "_near").alias("low")).distinct())
        lowest = above.groupBy("high").agg(F.min("low").alias("_low"))
        below = above.join(lowest, "high")
        stars = settle(below.select("high", F.col("_low").alias("low"))
                       .union(below.where("low > _low").select("low", "_low"))
                       .distinct())
        found = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if found == mark:
            break
        mark = found
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))
