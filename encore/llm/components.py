"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of the links (a, b), the smallest node that it can reach, as (node, root).

    Alternates two steps until nothing changes: link the larger neighbours of each node
    to its smallest one, then link its smaller neighbours and itself to the smallest.
    The number of links never grows, and long chains halve with each turn. Self-links
    and repeated links change nothing; nodes without a link are not listed.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")).distinct()
    edges, before = stored(edges, "components"), None
    while (now := _summary(edges)) != before:
        both = edges.union(edges.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("low")).select("node", F.least("node", "low").alias("low"))
        larger = both.where("root > node").join(least, "node").select(F.col("root").alias("node"), F.col("low").alias("root"))
        low = larger.groupBy("node").agg(F.min("root").alias("low"))
        smaller = larger.join(low, "node").where("root != low").select(F.col("root").alias("node"), F.col("low").alias("root"))
        edges, before = stored(smaller.union(low).distinct(), "components"), now
    return edges


def _summary(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
