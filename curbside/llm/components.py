"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbside.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """(``id``, ``component``): the smallest id reachable from each linked id.

    ``links`` has the columns ``a`` and ``b``. Every round hangs each node's
    neighbours below the smallest of them, first the larger ones, then the
    smaller ones, until the links are stars. A hot node costs only
    aggregates and joins on its links, never a task that holds them all.
    """
    links = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
        wide = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        wide = stored(wide.where("a <> b"), "links")
        lowest = wide.groupBy("a").agg(F.min("b").alias("low"))
        below = wide.join(lowest, "a").where("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        closer = stored(lowest.select("a", F.col("low").alias("b")).unionByName(below).distinct(), "links")
        if closer.exceptAll(links).isEmpty() and links.exceptAll(closer).isEmpty():
            return closer.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(
                closer.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct()
            )
        links = closer
