"""Communities of a two-sided graph by modularity.

Users and items move in turn. While one side moves, the labels that it looks at stay in place, so two labels can't
swap for ever. A sweep only counts if it raises modularity; else smaller shares of its moves, drawn by hash,
are tried. Communities then merge: of two that are each other's best partner, the larger one also takes in the others
that prefer it. Each of them counts those that joined before it, so every merge raises modularity.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from adrec.session import uniform01, written

LEAST_GAIN = 1e-3
"""Sweeps go on while they raise modularity by more than this."""


def modularity(edges: DataFrame, labels: DataFrame) -> float:
    """Modularity of ``labels`` (node, label, degree) over the distinct ``edges`` (user, item)."""
    m = edges.count()
    inside = _labelled(edges, labels).where("a = b").count()
    spread = labels.groupBy("label").agg(F.sum("degree").cast("double").alias("k")).agg(F.sum(F.col("k") * F.col("k"))).first()[0]
    return inside / m - spread / (4.0 * m * m)


def _labelled(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """(a, b): the labels at both ends of each edge."""
    return edges.join(labels.select(F.col("node").alias("user"), F.col("label").alias("a")), "user").join(
        labels.select(F.col("node").alias("item"), F.col("label").alias("b")), "item").select("a", "b")


def _best_labels(edges: DataFrame, labels: DataFrame, side: str, other: str, m: int) -> DataFrame:
    """(node, best): for each node of one side the label, its own included, that gives the highest modularity."""
    near = edges.join(labels.select(F.col("node").alias(other), "label"), other).groupBy(
        F.col(side).alias("node"), "label").agg(F.count("*").alias("links"))
    own = labels.where(F.col("side") == side).select("node", "label", F.lit(0).cast("long").alias("links"))
    totals = labels.groupBy("label").agg(F.sum("degree").alias("total"))
    options = near.unionByName(own).groupBy("node", "label").agg(F.sum("links").alias("links")).join(totals, "label").join(
        labels.select("node", F.col("label").alias("now"), "degree"), "node")
    stays = F.col("label") == F.col("now")
    rest = F.col("total") - F.when(stays, F.col("degree")).otherwise(0)
    gain = F.col("links") / m - F.col("degree") * rest / (2.0 * m * m)
    return options.groupBy("node").agg(F.max_by("label", F.struct(gain, stays, F.xxhash64("label"))).alias("best"))


def _merges(links: DataFrame, totals: DataFrame, m: int) -> DataFrame:
    """(label, into): communities that join the partner that is best for them, where this raises modularity.

    ``links`` (a, b, links) are the edges between two communities a < b, ``totals`` (label, total) their degrees. Of two communities that
    prefer each other, the larger one takes in all that prefer it, best first, for as long as each still gains with those before it inside.
    """
    gain = F.col("links") / m - F.col("ta") * F.col("tb") / (2.0 * m * m)
    pairs = links.join(totals.toDF("a", "ta"), "a").join(totals.toDF("b", "tb"), "b").select(
        F.struct(gain.alias("gain"), "a", "b", "ta", "tb", "links").alias("pair")).where(F.col("pair.gain") > 0)
    choice = written(pairs.select("pair", F.explode(F.array("pair.a", "pair.b")).alias("label")).groupBy("label").agg(F.max("pair").alias("pair")))
    centres = choice.groupBy("pair").agg(F.count("*").alias("n")).where("n = 2").select(
        F.when(F.col("pair.ta") >= F.col("pair.tb"), F.col("pair.a")).otherwise(F.col("pair.b")).alias("into"))
    first = F.col("label") == F.col("pair.a")
    joining = choice.select(
        "label", "pair.gain", "pair.links", F.when(first, F.col("pair.b")).otherwise(F.col("pair.a")).alias("into"),
        F.when(first, F.col("pair.ta")).otherwise(F.col("pair.tb")).alias("own"),
        F.when(first, F.col("pair.tb")).otherwise(F.col("pair.ta")).alias("other")).join(centres, "into")
    inside = F.sum("own").over(Window.partitionBy("into").orderBy(F.col("gain").desc(), "label").rowsBetween(Window.unboundedPreceding, -1))
    return joining.withColumn("inside", F.coalesce(inside, F.lit(0))).where(
        F.col("links") / m - F.col("own") * (F.col("other") + F.col("inside")) / (2.0 * m * m) > 0).select("label", "into")


def _between(pairs: DataFrame) -> DataFrame:
    """(a, b, links) with a < b: the sum of ``links`` between each two different communities of ``pairs``."""
    return written(pairs.where("a <> b").groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).agg(F.sum("links").alias("links")))


def bipartite_communities(edges: DataFrame) -> DataFrame:
    """(node, side, degree, label) for ``edges`` (user, item), whose ids must differ between the two sides.

    ``label`` is the smallest node of the community.
    """
    edges = written(edges.select("user", "item").distinct())
    m = edges.count()
    ends = [edges.groupBy(F.col(side).alias("node")).agg(F.count("*").alias("degree")).withColumn("side", F.lit(side)) for side in ("user", "item")]
    labels = written(ends[0].unionByName(ends[1]).select("node", "side", "degree", F.col("node").alias("label")))
    if m == 0:
        return labels
    reached = modularity(edges, labels)
    side, other, idle, sweep = "user", "item", 0, 0
    while idle < 2:
        best = written(_best_labels(edges, labels, side, other, m))
        idle, sweep = idle + 1, sweep + 1
        for share in (1.0, 0.5, 0.25, 0.125):
            moves = F.col("best").isNotNull() & (uniform01(F.col("node"), seed=sweep) < share)
            tried = written(labels.join(best, "node", "left").select(
                "node", "side", "degree", F.when(moves, F.col("best")).otherwise(F.col("label")).alias("label")))
            now = modularity(edges, tried)
            if now > reached + LEAST_GAIN:
                labels, reached, idle = tried, now, 0
                break
        side, other = other, side
    links = _between(_labelled(edges, labels).withColumn("links", F.lit(1).cast("long")))
    while not (merges := written(_merges(links, labels.groupBy("label").agg(F.sum("degree").alias("total")), m))).isEmpty():
        labels = written(labels.join(merges, "label", "left").select(
            "node", "side", "degree", F.coalesce("into", "label").alias("label")))
        links = _between(links.join(merges.toDF("a", "into_a"), "a", "left").join(merges.toDF("b", "into_b"), "b", "left").select(
            F.coalesce("into_a", "a").alias("a"), F.coalesce("into_b", "b").alias("b"), "links"))
    names = labels.groupBy("label").agg(F.min("node").alias("name"))
    return labels.join(names, "label").select("node", "side", "degree", F.col("name").alias("label"))
