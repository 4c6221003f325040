"""Connected components of a graph whose edges are a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventpipe.llm.scratch import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (``a``, ``b``) with the least node it is linked to, directly or not.

    Returns ``node`` and ``component``; the least node of a component is not
    listed.  Alternates two rewirings until nothing moves: every node hands its
    greater neighbours to its least one, then its smaller neighbours.  Each pass
    is a grouped minimum (combined before the shuffle) and a join, and chains
    halve in length, so a few passes suffice.  Self-links and repeated links do
    no harm; an empty table gives an empty one.
    """
    links = edges.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
    links = stored(links.distinct(), "links")
    state = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("component").alias("node"), F.col("node").alias("component")))
        least = both.groupBy("node").agg(F.least(F.min("component"), F.col("node")).alias("least"))
        links = (
            both.where("component > node").join(least, "node").select(F.col("component").alias("node"), F.col("least").alias("component")).distinct()
        )
        least = links.groupBy("node").agg(F.min("component").alias("least"))
        moved = links.join(least, "node").where("component != least").select(F.col("component").alias("node"), "least")
        links = stored(moved.union(least).distinct().select("node", F.col("least").alias("component")), "links")
        before, state = state, _fingerprint(links)
        if state == before:
            return links


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first())
