"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plotspark.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` for every node of ``links`` (columns ``a``, ``b``); a component's nodes share one root.

    In each round every node joins the neighbour (or itself) that comes first
    in an order drawn anew by hashing, and the links between the joined nodes
    go on to the next round.  That leaves a fraction of the nodes each time, so
    the number of rounds grows with the logarithm of their number, even for
    long chains.  Each round's tables are stored in the shared folder.
    """
    labels = None
    turn = 0
    while True:
        both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = [F.struct(F.xxhash64(end, F.lit(turn)).alias("order"), F.col(end).alias("node")) for end in ("a", "b")]
        first = both.groupBy("a").agg(F.min(F.least(*order))["node"].alias("into"))
        joined = stored(first.withColumnRenamed("a", "node"), "component-step")
        if labels is None:
            labels = joined.withColumnRenamed("into", "root")
        else:
            labels = stored(labels.join(joined.withColumnRenamed("node", "root"), "root", "left")
                            .select("node", F.coalesce("into", "root").alias("root")), "component-labels")
        ends = links
        for end in ("a", "b"):
            ends = ends.join(joined.withColumnRenamed("node", end), end).drop(end).withColumnRenamed("into", end)
        links = stored(ends.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .where("a <> b").distinct(), "component-links")
        if links.isEmpty():
            return labels
        turn += 1
