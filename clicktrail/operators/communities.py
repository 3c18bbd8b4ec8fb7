"""Communities of a weighted graph, found by modularity.

Modularity compares the weight inside communities with what random edges
between nodes of the same degrees would give. Every node repeatedly joins the
neighbouring community that raises it most; then communities become the nodes
of a smaller graph, and the same starts again until nothing merges.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Times that every other node may move before communities are merged.
ROUNDS = 4


def _moved(edges: DataFrame, nodes: DataFrame, twice_total: float, turn: int) -> DataFrame:
    """Nodes after half of them, chosen by hash, took their best community.

    If all moved at once, neighbours would keep changing places.
    """
    others = nodes.select(F.col("node").alias("other"), "label")
    linked = edges.where("node <> other").join(others, "other").groupBy("node", "label").agg(F.sum("weight").alias("weight"))
    choices = linked.unionByName(nodes.select("node", "label", F.lit(0.0).alias("weight")))
    choices = choices.groupBy("node", "label").agg(F.sum("weight").alias("weight"))
    sizes = nodes.groupBy("label").agg(F.sum("degree").alias("size"))
    own = nodes.select("node", F.col("label").alias("own"), "degree")
    rated = choices.join(sizes, "label").join(own, "node")
    stays = F.col("label") == F.col("own")
    rest = F.col("size") - F.when(stays, F.col("degree")).otherwise(0)
    gain = F.round(F.col("weight") - F.col("degree") * rest / twice_total, 9)
    best = rated.groupBy("node", "own", "degree").agg(F.max_by("label", F.struct(gain, stays, "label")).alias("best"))
    moves = F.pmod(F.xxhash64("node", F.lit(turn)), F.lit(2)) == 0
    return best.select("node", F.when(moves, F.col("best")).otherwise(F.col("own")).alias("label"), "degree")


def communities(edges: DataFrame, stage: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """The community of every node, named after one of its nodes.

    edges: ``node``, ``other`` and ``weight``, each pair once, in either order.
    Returns ``node`` and ``community``. ``stage`` stores the state between
    steps. Equal input gives equal communities.
    """
    back = edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "weight")
    both = edges.select("node", "other", "weight").unionByName(back)
    graph = stage(both.groupBy("node", "other").agg(F.sum("weight").cast("double").alias("weight")), "edges")
    total = graph.agg(F.sum("weight")).first()[0]
    found = graph.select("node", F.col("node").alias("community")).distinct()
    if not total:
        return found
    while True:
        nodes = graph.groupBy("node").agg(F.sum("weight").alias("degree")).withColumn("label", F.col("node"))
        for turn in range(ROUNDS):
            nodes = stage(_moved(graph, nodes, total, turn), "labels")
        before, after = nodes.agg(F.count("node"), F.count_distinct("label")).first()
        if after == before:
            return found
        label = nodes.select(F.col("node").alias("community"), "label")
        found = stage(found.join(label, "community").select("node", F.col("label").alias("community")), "communities")
        ends = [nodes.select(F.col("node").alias(end), F.col("label").alias(f"{end}_label")) for end in ("node", "other")]
        merged = graph.join(ends[0], "node").join(ends[1], "other")
        merged = merged.groupBy(F.col("node_label").alias("node"), F.col("other_label").alias("other"))
        graph = stage(merged.agg(F.sum("weight").alias("weight")), "edges")
