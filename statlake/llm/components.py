"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from statlake.llm.storage import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of `edges` (longs a, b) with the smallest node it can reach.

    Returns node, component for the nodes that have an edge to another node. Alternates two steps
    until only stars are left: each node hands its larger neighbours to its smallest neighbour,
    then its smaller ones. That takes about log(longest path) rounds, and only minima are
    aggregated, so a node with very many neighbours costs one partial row per task. Each round is
    written to the shared work folder.
    """
    links = stored(
        edges.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).where("high > low").distinct(),
        "links",
    )
    while not _only_stars(links):
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        # In `both`, a row says that "high" has the neighbour "low", whichever is larger.
        centre = both.groupBy("high").agg(F.min("low").alias("least"))
        large = (
            both.join(centre, "high")
            .where("low > high")
            .select(F.col("low").alias("high"), F.least("high", "least").alias("low"))
            .distinct()
        )
        centre = large.groupBy("high").agg(F.min("low").alias("least"))
        small = (
            large.join(centre, "high")
            .where("low > least")
            .select(F.col("low").alias("high"), F.col("least").alias("low"))
            .unionByName(centre.select("high", F.col("least").alias("low")))
            .distinct()
        )
        links = stored(small, "links")
    return links.select(F.col("high").alias("node"), F.col("low").alias("component"))


def _only_stars(links: DataFrame) -> bool:
    """Whether each node points to one centre and no centre points on."""
    ends = links.select(F.col("high").alias("node"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
        links.select(F.col("low").alias("node"), F.lit(0).alias("out"), F.lit(1).alias("into"))
    )
    broken = ends.groupBy("node").agg(F.sum("out").alias("out"), F.max("into").alias("into"))
    return broken.where("out > 1 OR (out = 1 AND into = 1)").isEmpty()
