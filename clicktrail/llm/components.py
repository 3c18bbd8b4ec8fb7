"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clicktrail.llm.tables import stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges(a, b)`` to the smallest node it can reach.

    Returns ``node, root`` for nodes that are not their own root. Alternates
    two steps until nothing changes: each node hands its larger neighbours
    to its smallest one, then its smaller neighbours. Every step is a grouped
    minimum and a join, so a node with very many edges is counted before the
    shuffle and split by the skew join. The number of rounds grows with the
    logarithm of the component size.
    """
    links = stored(
        edges.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(),
        "components",
    )
    before = None
    while True:
        now = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if now == before or not now[0]:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
        before = now
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").where("v <> low").select(F.col("v").alias("u"), F.col("low").alias("v"))
        links = stored(small.union(lowest).distinct(), "components")
