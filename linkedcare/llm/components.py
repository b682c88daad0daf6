"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linkedcare.llm.texts import saved


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every end of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: link each node's larger neighbours to its smallest one,
    then link its smaller neighbours to the smallest. Both keep components whole and turn them into
    stars within a number of rounds that grows with the logarithm of their size. The links left are
    written after each round, so that no round depends on the work of earlier ones.
    """
    links = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .where("a <> b").distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(low, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                 .unionByName(low.withColumnRenamed("low", "b")).distinct())
        after = saved(small, "links")
        if after.count() == links.count() and after.exceptAll(links).isEmpty():
            break
        links = after
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
