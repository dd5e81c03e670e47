"""Connected components of a large graph by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerflow.llm.tables import written


def star(links: DataFrame) -> DataFrame:
    """Point every neighbour ``v`` of each ``u`` at the smallest node around ``u``."""
    smallest = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(smallest, "u")


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and its ``component`` (the smallest node it reaches) for every node of an edge.

    ``edges`` has two columns of one orderable type without nulls. Each round first links larger
    neighbours and then smaller ones to the local minimum, until nothing changes; the number
    of rounds grows with the logarithm of the graph. Rounds are written to the shared folder.
    """
    a, b = edges.columns
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    links, before = written(links, "components"), None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                links.select("v", "v").distinct())
        before = state
        both = links.union(links.select("v", "u"))
        large = star(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        small = star(large)
        links = written(small.select(F.col("v").alias("u"), F.col("m").alias("v"))
                        .union(small.select("u", "m")).where("u > v").distinct(), "components")
