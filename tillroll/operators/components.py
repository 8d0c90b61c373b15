"""Connected components of a graph whose nodes may have any number of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import stored

#: The links of one node are spread over up to this many groups, so that a hot node is shared by as many tasks.
SLOTS = 64


def _beside_least(links: DataFrame) -> DataFrame:
    """Each link ``(a, b)`` beside ``least``, the smallest ``b`` linked to its ``a``."""
    spread = links.withColumn("slot", F.pmod(F.xxhash64("b"), F.lit(SLOTS)))
    least = spread.groupBy("a", "slot").agg(F.min("b").alias("least"))
    return spread.join(least.withColumn("least", F.min("least").over(Window.partitionBy("a"))), ["a", "slot"])


def components(edges: DataFrame) -> DataFrame:
    """Connected components of a graph given as edges ``(a, b)`` of longs.

    Returns ``node`` and ``component``, its smallest node, for every node on
    an edge to another one. Each turn points the neighbours of a node at the
    smallest of them, first the larger ones, then the smaller ones, so that
    every component ends as one star after about log(n) turns.
    """
    links = edges.where("a <> b").selectExpr("greatest(a, b) AS a", "least(a, b) AS b").distinct()
    seen = None
    while True:
        both = _beside_least(links.union(links.select("b", "a")))
        large = both.where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        ends = F.explode(F.array("a", "b")).alias("a")
        links = stored(_beside_least(large).select(ends, F.col("least").alias("b")).where("a <> b").distinct())
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_003)).first()
        if state == seen:
            break
        seen = state
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
