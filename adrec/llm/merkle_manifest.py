"""Merkle manifest of a document table, and proofs that each document of a copy is unchanged.

Every document is a leaf. The leaves of a language, in order of doc_id, form a tree in which eight consecutive
nodes have one parent; the roots of the languages form a last tree of the same kind. A block of 512 aligned nodes
is one row that keeps each of its levels as one string of hex digests: parents are hashes of fixed-width
substrings, and the substrings on both sides of a node are its siblings. Block roots are the nodes of the next
blocks, so no row ever holds more than 512 nodes, however large a language is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from adrec.session import cut_lineage, written

FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
"""What a document's digest covers, in this order."""

_HEX = 64  # characters of a digest
_FAN = 8  # children of a node
_HEIGHT = 3  # levels above a full block's nodes
_BLOCK = _FAN ** _HEIGHT
_PARTITION_BITS = 33  # monotonically_increasing_id = partition << 33 | row of the partition


def record_digest(values: Sequence[Column]) -> Column:
    """Hex SHA-256 of the values, each written as its length in bytes, a colon and its text; null is ``-``."""
    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def _placed(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with ``at``, their position from 0 within ``tree`` by ``order``, and ``total``, the tree's rows.

    The rows are sorted over all tasks, and a tree's share of each task is counted, so a tree of any size is
    spread. ``rows`` should be a stored table, as sorting reads it twice.
    """
    ranked = cut_lineage(rows.orderBy("tree", *order).withColumn("mark", F.monotonically_increasing_id()))
    ranked = ranked.withColumn("part", F.shiftright("mark", _PARTITION_BITS))
    whole = Window.partitionBy("tree")
    before = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = ranked.groupBy("tree", "part").agg(F.count("*").alias("n"), F.min("mark").alias("start")).select(
        "tree", "part", "start", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("earlier"), F.sum("n").over(whole).alias("total"))
    return ranked.join(runs, ["tree", "part"]).withColumn("at", F.col("earlier") + F.col("mark") - F.col("start")).drop(
        "mark", "part", "start", "earlier")


def _parents(level: Column) -> Column:
    """The digests above a level: one for every eight, the last for what is left."""
    width = _FAN * _HEX
    starts = F.sequence(F.lit(1), F.length(level), F.lit(width))
    return F.array_join(F.transform(starts, lambda i: F.sha2(F.substring(level, i, F.lit(width)), 256)), "")


def _blocks(nodes: DataFrame) -> DataFrame:
    """(tree, block, total, items, levels): the nodes of each block with all levels up to the block's root."""
    members = nodes.groupBy("tree", F.floor(F.col("at") / _BLOCK).alias("block"), "total").agg(
        F.sort_array(F.collect_list(F.struct("at", "digest", "item"))).alias("m"))
    # a tree of one block ends where one node is left; in a larger tree each block has its full height
    height = sum((F.col("total") > _FAN ** i).cast("int") for i in range(_HEIGHT))
    lowest = F.array(F.array_join("m.digest", ""))
    levels = F.aggregate(F.sequence(F.lit(0), height), lowest, lambda found, i: F.when(i == 0, found).otherwise(
        F.concat(found, F.array(_parents(F.element_at(found, -1))))))
    return cut_lineage(members.select("tree", "block", "total", F.col("m.item").alias("items"), levels.alias("levels")))


def _climb(nodes: DataFrame) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of every stage from ``nodes`` (tree, at, total, digest, item) up, and (tree, digest) of the roots."""
    most = nodes.agg(F.max("total")).first()[0] or 0
    stages = [_blocks(nodes)]
    while most > _BLOCK:
        most = -(-most // _BLOCK)
        stages.append(_blocks(stages[-1].select(
            "tree", F.col("block").alias("at"), F.ceil(F.col("total") / _BLOCK).alias("total"),
            F.element_at("levels", -1).alias("digest"), F.lit(None).cast("string").alias("item"))))
    return stages, stages[-1].select("tree", F.element_at("levels", -1).alias("digest"))


def _siblings(levels: Column, at: Column) -> Column:
    """For each level below the block's root, the digests left and right of the node that ``at`` is or lies under."""
    def flanks(level: Column, height: Column) -> Column:
        node = F.call_function("shiftright", at, (height * 3).cast("int"))
        place = node % _FAN
        return F.struct(
            F.substring(level, (node - place) * _HEX + 1, place * _HEX).alias("left"),
            F.substring(level, (node + 1) * _HEX + 1, (_FAN - 1 - place) * _HEX).alias("right"))

    return F.transform(F.slice(levels, 1, F.size(levels) - 1), flanks)


def _descend(stages: list[DataFrame], roots: DataFrame) -> DataFrame:
    """The lowest nodes (item, digest) with their sibling ``path`` up to the end of their tree's own path.

    ``roots`` has a row per tree with the path above it; its other columns go to all nodes of the tree.
    """
    others = [c for c in roots.columns if c not in ("tree", "path")]
    above = roots.withColumn("block", F.lit(0).cast("long"))
    for blocks in reversed(stages):
        places = F.sequence(F.lit(0), F.size("items") - 1)
        found = F.transform(places, lambda i: F.struct(
            (F.col("block") * _BLOCK + i).alias("at"), F.get("items", i).alias("item"),
            F.substring(F.get("levels", F.lit(0)), i * _HEX + 1, F.lit(_HEX)).alias("digest"),
            F.concat(_siblings(F.col("levels"), i), F.col("path")).alias("path")))
        nodes = blocks.join(above, ["tree", "block"]).select("tree", *others, F.inline(found))
        above = nodes.select("tree", F.col("at").alias("block"), "path", *others)
    return nodes


def proofs(records: DataFrame, key: str, tree: str) -> DataFrame:
    """(key, leaf, found, subroot, root, path): every record's place in the manifest.

    ``records`` holds ``leaf``, a record's digest, and ``found``, its digest in the copy to be checked. Trees are
    ordered by the value of ``tree`` as text, null first, and a tree's records by ``key``, null first and equal
    ones by digest. ``path`` lists the siblings left and right of the way up, from the record to the root.
    """
    # an empty text stands for null; all others get a first letter
    named = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    rows = written(records.select(named.alias("tree"), F.col(key).alias("key"), F.col("leaf").alias("digest"), "found"))
    nodes = _placed(rows, ["key", "digest", "found"]).select("tree", "at", "total", "digest", F.struct("key", "found").alias("item"))
    stages, subroots = _climb(nodes)
    tops = _placed(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
    top_stages, root = _climb(tops.withColumnRenamed("name", "item"))
    no_path = F.array().cast("array<struct<left:string,right:string>>")
    of_trees = _descend(top_stages, root.select("tree", F.col("digest").alias("root"), no_path.alias("path")))
    placed = _descend(stages, of_trees.select(F.col("item").alias("tree"), F.col("digest").alias("subroot"), "root", "path"))
    return placed.select(F.col("item.key").alias(key), F.col("digest").alias("leaf"), "item.found", "subroot", "root", "path")


def folded(leaf: Column, path: Column) -> Column:
    """The root that ``leaf`` leads to along ``path``."""
    return F.aggregate(path, leaf, lambda below, x: F.sha2(F.concat(x["left"], below, x["right"]), 256))


def verify_copy(docs: DataFrame, copied_text: Column) -> DataFrame:
    """Check a copy of ``docs`` in which ``copied_text`` stands for the text.

    (doc_id, leaf, subroot, root, proof_sha256, folded_root, verified) for every row: its digest, the roots of its
    language and of the whole table, the hash of all its siblings, the root that its copy leads to, and whether
    that is the right one. Null fields are part of the digest and differ from empty ones. Rows that share a
    doc_id are leaves of their own, ordered by digest; a null doc_id comes first. An empty table gives no rows.
    """
    copy = [copied_text if f == "text" else F.col(f) for f in FIELDS]
    records = docs.select("doc_id", "lang", record_digest([F.col(f) for f in FIELDS]).alias("leaf"), record_digest(copy).alias("found"))
    siblings = F.array_join(F.transform("path", lambda x: F.concat(x["left"], x["right"])), "")
    return proofs(records, "doc_id", "lang").select(
        "doc_id", "leaf", "subroot", "root", F.sha2(siblings, 256).alias("proof_sha256"),
        folded(F.col("found"), F.col("path")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))
