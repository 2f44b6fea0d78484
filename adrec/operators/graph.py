"""Iterative graph operators with lineage cut each round in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adrec.session import cut_lineage


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """(node, component) where component is the smallest node id reachable from the node.

    Min-label propagation: every round each node takes the smallest label among itself and its
    neighbours (one join and a map-side combined min); stops when no label changes.
    """
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = cut_lineage(und.where("src <> dst").distinct())
    labels = cut_lineage(nodes.select(F.col("node")).distinct().withColumn("component", F.col("node")))
    while True:
        incoming = und.join(labels.select(F.col("node").alias("src"), "component"), "src").groupBy(
            F.col("dst").alias("node")).agg(F.min("component").alias("_m"))
        nxt = labels.join(incoming, "node", "left").select(
            "node", F.least(F.col("component"), F.coalesce("_m", F.col("component"))).alias("component"),
            (F.coalesce(F.col("_m") < F.col("component"), F.lit(False))).alias("_changed"))
        nxt = cut_lineage(nxt)
        changed = nxt.where("_changed").limit(1).count()
        labels = nxt.drop("_changed")
        if changed == 0:
            return labels


def pointer_roots(pointers: DataFrame) -> DataFrame:
    """(node, root) by pointer jumping: each round a node's pointer jumps to its pointer's pointer.

    Pointers must not form a cycle; a root points to itself.
    """
    cur = cut_lineage(pointers.select("node", "ptr"))
    while True:
        nxt = cur.join(cur.select(F.col("node").alias("ptr"), F.col("ptr").alias("_pp")), "ptr", "left").select(
            "node", F.coalesce("_pp", "ptr").alias("ptr"), (F.coalesce(F.col("_pp") != F.col("ptr"), F.lit(False))).alias("_c"))
        nxt = cut_lineage(nxt)
        changed = nxt.where("_c").limit(1).count()
        cur = nxt.drop("_c")
        if changed == 0:
            return cur.select("node", F.col("ptr").alias("root"))
