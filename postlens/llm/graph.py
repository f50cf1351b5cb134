"""Connected components of a graph held as a DataFrame of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postlens.llm.common import saved


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to, for the nodes of ``edges(a, b)``.

    Every round first links the larger neighbours of a node to its smallest one, then the
    smaller ones likewise, until each component is a star around its smallest node. The
    number of rounds grows with the logarithm of the longest path; each is a few
    aggregations and joins by node, and its edges are written to the shared folder. Nodes
    without a link to another one are not returned.
    """
    high, low = F.greatest("a", "b").alias("node"), F.least("a", "b").alias("next")
    stars = saved(edges.where("a != b").select(high, low).distinct(), "edges")
    mark = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("node", "next").cast("decimal(38,0)"))).first()
        if state == mark or not state[0]:
            return stars.withColumnRenamed("next", "component").union(stars.select("next", "next").distinct())
        mark = state
        both = stars.union(stars.select("next", "node"))
        least = both.groupBy("node").agg(F.min("next").alias("least")).withColumn("least", F.least("node", "least"))
        large = both.join(least, "node").where("next > node").select(F.col("next").alias("node"), F.col("least").alias("next"))
        least = large.groupBy("node").agg(F.min("next").alias("least"))
        small = large.join(least, "node").select(F.explode(F.array(
            F.struct("node", F.col("least").alias("next")),
            F.struct(F.col("next").alias("node"), F.col("least").alias("next")),
        )).alias("edge")).select("edge.*")
        stars = saved(small.where("node != next").distinct(), "edges")
