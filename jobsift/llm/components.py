"""Connected components of a table of links, without gathering them anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsift.session import reuse


def components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Smallest node reachable from each linked node: columns ``node`` and ``component``.

    In each round every node takes the smallest label among its neighbours, and then
    the label of that label, so labels travel twice as far each time. Rounds grow with
    the logarithm of the longest path.
    """
    both = links.select(F.col(left).alias("node"), F.col(right).alias("to")).unionByName(links.select(F.col(right).alias("node"), F.col(left).alias("to")))
    both = reuse(both.distinct())
    labels = reuse(both.groupBy("node").agg(F.min("to").alias("_to")).select("node", F.least("node", "_to").alias("component")))
    while True:
        reached = both.join(labels.withColumnRenamed("node", "to"), "to").groupBy("node").agg(F.min("component").alias("_near"))
        nearer = reuse(labels.join(reached, "node").select("node", F.least("component", "_near").alias("component"), F.col("component").alias("_old")))
        jump = nearer.select(F.col("node").alias("component"), F.col("component").alias("_further"))
        labels = reuse(nearer.join(jump, "component").select("node", F.col("_further").alias("component"), (F.col("_further") != F.col("_old")).alias("_moved")))
        if labels.filter("_moved").isEmpty():
            return labels.drop("_moved")
        labels = labels.drop("_moved")
