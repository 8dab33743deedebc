"""Connected components of a link table, without collecting links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadlytics.sources.sinks import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node of ``links`` (columns ``a``, ``b``), named by its smallest node.

    Alternates two steps until nothing changes: each node ties its larger
    neighbours to its smallest neighbour, then each node ties its smaller
    neighbours to the smallest of them. Both end in stars around the smallest
    node. Each round aggregates before it joins, so a node with very many
    links is a skewed join at most, which adaptive execution splits.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
                   "components")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = stored(both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(edges.join(least, "a").select("a", F.col("m").alias("b")))
                       .where("a <> b").distinct(), "components")
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                       .union(least).where("a <> b").distinct(), "components")
        found = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if found == state:
            break
        state = found
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
