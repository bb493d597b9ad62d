"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.llm.corpus import pinned


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b); root is the smallest node reachable.

    Links are hooked to ever smaller neighbours in alternating star steps
    until every node hangs on its root.  Each step is kept in the shared
    checkpoint folder, and only its checksum reaches the driver.
    """
    larger = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    nodes = pinned(links.select(F.explode(F.array("a", "b")).alias("node")).distinct())
    edges = pinned(links.where("a != b").select(*larger).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        hooked = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        low = hooked.groupBy("a").agg(F.min("b").alias("low"))
        stars = hooked.join(low, "a").select(F.explode(F.array(F.struct("a", "low"), F.struct(F.col("b").alias("a"), "low"))).alias("e"))
        edges = pinned(stars.select("e.a", F.col("e.low").alias("b")).where("a != b").distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return nodes.join(edges.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select("node", F.coalesce("root", "node").alias("root"))
