"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwise.llm.tables import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach, as (id, component).

    ``links`` has ids ``a`` and ``b``. Every round links the neighbours of each id to the
    smallest among them, first those above the id, then those below, so that a component turns
    into a star within a few rounds (their number grows with the logarithm of its size).
    """
    edges = saved(links.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        above = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = above.groupBy("a").agg(F.min("b").alias("m"))
        below = above.join(least, "a")
        below = below.select(F.col("b").alias("a"), F.col("m").alias("b")).union(below.select("a", F.col("m").alias("b")))
        after = saved(below.filter("a != b").distinct(), "links")
        # a star: nobody that others point to points on, and nobody points to two
        centres = after.select(F.col("b").alias("a")).distinct()
        if after.join(centres, "a", "left_semi").isEmpty() and after.groupBy("a").count().filter("count > 1").isEmpty():
            break
        edges = after
    return after.select(F.col("a").alias("id"), F.col("b").alias("component")).union(centres.select("a", F.col("a").alias("component")))
