"""Near-duplicate documents by DartMinHash signatures of weighted word shingles.

A document is the set of its runs of five words, each weighted by how often it occurs. For every shingle,
darts are thrown into the plane of weight and rank; their places follow from the shingle's hash alone. The plane is
cut into regions of one expected dart each, and a document owns the darts below its weights. The
owned dart of lowest rank in each of the signature's coordinates is the signature's value there. Two documents
agree in a coordinate with a probability equal to their weighted Jaccard similarity.

Equal texts are one class from the start. Classes that share a band's bucket are compared exactly: all
pairs in small buckets, and in larger ones each member with the bucket's centre, the member that shares most
buckets with others. While a large bucket holds several components, further members, drawn by hash, are
compared with those of the other components, until a round finds no link. So a group of thousands of near
copies costs a few comparisons per member, not all pairs. Texts of large buckets that hold several components even
then are joined on their rarest shingles, which every similar pair must share, so that no link is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adrec.llm import words
from adrec.operators.graph import connected_components
from adrec.session import broadcast_if_small, cut_lineage

SHINGLE = 5
SIMILARITY = 0.8
BANDS, ROWS = 20, 5
"""A pair at 0.8 shares a band with a probability of 0.9996."""
PAIRWISE = 16
"""In buckets of up to so many texts all pairs are compared."""
SIZE_STEP = 1.03
"""Ratio of neighbouring size classes of texts; closer classes need fewer shingles per pair of classes."""
SALT_ROWS = 512
"""A shingle that more texts share than this is joined in several parts."""
BROADCAST_IDS = 4_000_000
"""Ids of documents to compare are broadcast up to this count (32 MB); more are joined by shuffle."""


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first, hashes, weights): the distinct shingles of each text in rising order, text i having [first[i], first[i + 1]).

    A text with fewer words than a shingle, but not none, is one shingle.
    """
    start, found = words.split_words(texts, words.PLAIN_LOWER)
    size = np.diff(start)
    count = np.where(size > 0, np.maximum(size - SHINGLE + 1, 1), 0)
    doc = np.repeat(np.arange(len(size)), count)
    at = np.arange(len(doc)) - np.repeat(np.cumsum(count) - count, count) + start[doc]
    hashes = words.SpanHasher(words.hash_words(found)).spans(at, np.minimum(size[doc], SHINGLE))
    order = np.lexsort((hashes, doc))
    doc, hashes = doc[order], hashes[order]
    new = np.ones(len(doc), bool)
    new[1:] = (doc[1:] != doc[:-1]) | (hashes[1:] != hashes[:-1])
    weights = np.diff(np.append(np.flatnonzero(new), len(doc)))
    return np.searchsorted(doc[new], np.arange(len(size) + 1)), hashes[new], weights


def _unit(x: np.ndarray) -> np.ndarray:
    return (words.mix(x) >> np.uint64(11)).astype(np.float64) * 2.0 ** -53


#: Cumulative Poisson probabilities (mean 1) of 0 to 9 darts in a region.
_POISSON = np.cumsum(np.exp(-1.0) / np.cumprod(np.r_[1.0, np.arange(1, 10)]))


def dart_signatures(first: np.ndarray, hashes: np.ndarray, weights: np.ndarray, size: int) -> np.ndarray:
    """Signatures (texts x ``size``, 64-bit) of weighted sets; rows of empty sets are zero.

    The weight axis is cut at whole weights, the rank axis at whole ranks: regions (shingle, weight w,
    rank r) hold one dart on average, with a weight in [w, w + 1) and a rank in [r, r + 1) / scale. A set of
    total weight W needs ranks up to about size * ln(size) / W; ranks are raised until every coordinate has a dart.
    """
    texts = len(first) - 1
    low = np.full(texts * size, np.inf)
    value = np.zeros(texts * size, np.uint64)
    doc = np.repeat(np.arange(texts), np.diff(first))
    total = np.bincount(doc, weights, texts)
    # a unit of weight is one cell of the plane; a shingle that occurs three times owns three
    cell = np.repeat(np.arange(len(hashes)), weights)
    layer = np.arange(len(cell)) - np.repeat(np.cumsum(weights) - weights, weights)
    cell_doc, cell_hash = doc[cell], words.mix(hashes[cell] + np.uint64(0x9E3779B97F4A7C15) * layer.astype(np.uint64))
    reach = np.zeros(texts)
    goal = np.where(total > 0, size * (np.log(size) + 2) / np.maximum(total, 1), 0)
    while True:
        # regions of rank [reach, goal): small texts need many per cell, long texts a part of one
        begin, end = np.floor(reach)[cell_doc].astype(np.int64), np.ceil(goal)[cell_doc].astype(np.int64)
        for a in range(0, len(cell), 1 << 17):
            part = slice(a, a + (1 << 17))
            count = end[part] - begin[part]
            which = np.repeat(np.arange(a, a + len(count)), count)
            rank = np.arange(len(which)) - np.repeat(np.cumsum(count) - count, count) + np.repeat(begin[part], count)
            region = words.mix(cell_hash[which] ^ (rank.astype(np.uint64) * np.uint64(0xC2B2AE3D27D4EB4F)))
            darts = np.searchsorted(_POISSON, _unit(region))
            owner = np.repeat(np.arange(len(which)), darts)
            number = np.arange(len(owner)) - np.repeat(np.cumsum(darts) - darts, darts)
            dart = words.mix(region[owner] + (number + 1).astype(np.uint64))
            height = rank[owner] + _unit(dart)
            target = cell_doc[which[owner]]
            inside = (height >= reach[target]) & (height < goal[target])
            dart, height, target = dart[inside], height[inside], target[inside]
            slot = target * size + (words.mix(dart ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(size)).astype(np.int64)
            order = np.lexsort((height, slot))
            slot, height, dart = slot[order], height[order], dart[order]
            best = np.ones(len(slot), bool)
            best[1:] = slot[1:] != slot[:-1]
            slot, height, dart = slot[best], height[best], dart[best]
            better = height < low[slot]
            low[slot[better]], value[slot[better]] = height[better], dart[better]
        missing = np.isinf(low.reshape(texts, size)).any(1) & (total > 0)
        if not missing.any():
            return value.reshape(texts, size)
        reach, goal = goal, np.where(missing, 2 * goal, goal)


def signatures(docs: DataFrame, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """(doc_id, content, buckets) of each row: a 128-bit hash of the text and one bucket per band of its
    signature; texts without words have no buckets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.text_slices(batches, max_bytes=4 << 20):
            texts = batch.column("text")
            first, hashes, weights = shingles(texts)
            full = np.diff(first) > 0
            signature = dart_signatures(first, hashes, weights, bands * rows)[full].reshape(-1, bands, rows)
            bucket = np.broadcast_to(np.arange(1, bands + 1, dtype=np.uint64), signature.shape[:2])
            for k in range(rows):
                bucket = words.mix(bucket * np.uint64(0x9E3779B97F4A7C15) + signature[:, :, k])
            ends = np.append(0, np.cumsum(full * bands)).astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"),
                "content": pa.array([xxhash.xxh3_128_digest(t or b"") for t in texts.cast(pa.binary()).to_pylist()], pa.binary()),
                "buckets": pa.ListArray.from_arrays(pa.array(ends), pa.array(bucket.ravel().view(np.int64)))})
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, content binary, buckets array<long>")


def _similar(a: pa.Array, b: pa.Array) -> np.ndarray:
    """Weighted Jaccard similarity of the texts of two columns, row by row."""
    n = len(a)
    first, hashes, weights = shingles(pa.concat_arrays([a, b]))
    doc = np.repeat(np.arange(2 * n), np.diff(first)) % max(1, n)
    order = np.lexsort((hashes, doc))
    doc, hashes, weights = doc[order], hashes[order], weights[order]
    same = (doc[1:] == doc[:-1]) & (hashes[1:] == hashes[:-1])
    both = np.bincount(doc[1:][same], np.minimum(weights[1:], weights[:-1])[same], n)
    return both / np.maximum(np.bincount(doc, weights, n) - both, 1)


def verified(pairs: DataFrame, docs: DataFrame, similarity: float) -> DataFrame:
    """Those (a, b) of ``pairs`` of doc_ids whose texts have at least the weighted Jaccard ``similarity``."""
    wanted = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    texts = docs.select("doc_id", "text").join(broadcast_if_small(wanted, BROADCAST_IDS), "doc_id", "left_semi")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.text_slices(batches, "text_a", max_bytes=2 << 20):
            keep = pa.array(_similar(batch.column("text_a"), batch.column("text_b")) >= similarity - 1e-12)
            yield batch.select(["a", "b"]).filter(keep)
    joined = pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a").join(
        texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b").select("a", "b", "text_a", "text_b")
    kind = pairs.schema["a"].dataType.simpleString()
    return joined.mapInArrow(run, f"a {kind}, b {kind}").distinct()


def _distinct_pairs(rows: DataFrame) -> DataFrame:
    """(a, b), a < b, of the different ones among ``class`` and ``other``."""
    return rows.where("class <> other").select(F.least("class", "other").alias("a"), F.greatest("class", "other").alias("b")).distinct()


def _size_class(size: Column) -> Column:
    return F.floor(F.log(size) / float(np.log(SIZE_STEP)) + 1e-9)


def _rare_shingles(docs: DataFrame, placed: DataFrame, similarity: float) -> DataFrame:
    """(class, component, token, own, other): the shingles by which a text of size class ``own`` meets those of class ``other``.

    A shingle that occurs three times is three tokens. Two texts of a and b tokens and at least ``similarity`` have
    s / (1 + s) * (a + b) in common. So, in any order that holds for all texts, they share one of the first tokens of
    each, as many as its size exceeds that overlap, and one more. Rare tokens come first, as few texts share them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.text_slices(batches, max_bytes=1 << 20):
            first, hashes, weights = shingles(batch.column("text"))
            doc = np.repeat(np.arange(batch.num_rows), np.diff(first))
            cell = np.repeat(np.arange(len(hashes)), weights)
            layer = np.arange(len(cell)) - np.repeat(np.cumsum(weights) - weights, weights)
            token = words.mix(hashes[cell] + np.uint64(0x9E3779B97F4A7C15) * layer.astype(np.uint64))
            size = np.bincount(doc, weights, batch.num_rows).astype(np.int64)
            rows = batch.select(["class", "component", "version"]).take(pa.array(doc[cell]))
            yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(size[doc[cell]]), pa.array(token.view(np.int64))],
                                             ["class", "component", "version", "size", "token"])
    kind = placed.schema["class"].dataType.simpleString()
    # rows that share a doc_id may differ in text
    texts = docs.select(F.col("doc_id").alias("class"), "text").join(placed, "class").withColumn(
        "version", F.xxhash64("text")).dropDuplicates(["class", "version"])
    tokens = cut_lineage(texts.select("class", "component", "version", "text").mapInArrow(
        run, f"class {kind}, component {kind}, version long, size long, token long"))
    order = Window.partitionBy("class", "version").orderBy("n", "token")
    ranked = tokens.join(tokens.groupBy("token").agg(F.count("*").alias("n")), "token").withColumn("at", F.row_number().over(order))
    size = F.col("size")
    other = F.explode(F.sequence(_size_class(F.ceil(size * similarity - 1e-6)), _size_class(F.floor(size / similarity + 1e-6))))
    least = F.ceil(F.pow(F.lit(SIZE_STEP), "other") * (1 - 1e-9))
    overlap = F.ceil((size + least) * (similarity / (1 + similarity)) - 1e-6)
    return ranked.where((F.col("n") > 1) & (F.col("at") <= size * (1 - similarity) + 2)).withColumn("other", other).where(
        F.col("at") <= size - overlap + 1).select("class", "component", "token", _size_class(size).alias("own"), "other")


def _across_components(docs: DataFrame, placed: DataFrame, similarity: float) -> DataFrame:
    """(a, b), a < b: all pairs of ``placed`` (class, component) in different components that can have ``similarity``."""
    rare = cut_lineage(_rare_shingles(docs, placed, similarity))
    meeting = ["token", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high")]
    held = rare.groupBy(*meeting, "component").agg(F.count("*").alias("n")).groupBy("token", "low", "high").agg(
        F.sum("n").alias("n"), F.max(F.struct("n", "component")).alias("most"), F.count("*").alias("components")).where("components > 1")
    live = cut_lineage(rare.select("class", "component", "own", "other", *meeting).join(held, ["token", "low", "high"]).select(
        "class", "component", "token", "own", "other", F.col("most.component").alias("most"), F.ceil(F.col("n") / SALT_ROWS).alias("parts")))
    # of two components one is not the largest; the members of the largest never meet each other
    some = live.where("component <> most").select(
        F.col("class"), F.col("component").alias("of"), "token", F.col("own").alias("other"), F.col("other").alias("own"),
        F.pmod(F.xxhash64("class"), "parts").alias("part"))
    every = live.select(F.col("class").alias("match"), "component", "token", "own", "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part"))
    met = some.join(every, ["token", "own", "other", "part"]).where("component <> of")
    return _distinct_pairs(met.select("class", F.col("match").alias("other")))


def near_duplicates(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """(doc_id, class, component, kept): ``class`` names rows of equal text, ``component`` those joined by links
    of at least ``similarity``; both by their smallest doc_id, whose row is ``kept``.

    Case and white space don't matter for similarity. Null and empty texts are equal to each other. Rows
    without a doc_id belong to the class of their text, or to none; rows that share a doc_id are in one
    component. Further columns are left out.
    """
    signed = cut_lineage(signatures(docs))
    named = signed.groupBy("content").agg(F.min(F.struct("doc_id", "buckets")).alias("x"))  # null ids come first
    named = named.join(signed.groupBy("content").agg(F.min("doc_id").alias("class")), "content")
    classes = signed.select("doc_id", "content").join(named.select("content", "class"), "content")
    buckets = named.where("class IS NOT NULL").select("class", F.explode("x.buckets").alias("bucket"))
    # buckets of one text lead to no pair
    shared = buckets.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = buckets.join(shared, "bucket")
    weight = members.groupBy("class").agg(F.sum("n").alias("weight"))
    members = cut_lineage(members.join(weight, "class"))
    centres = members.groupBy("bucket").agg(F.min(F.struct(-F.col("weight"), "class")).alias("c")).select("bucket", F.col("c.class").alias("other"))
    few = members.where(F.col("n") <= PAIRWISE)
    pairs = _distinct_pairs(members.join(centres, "bucket")).unionByName(
        _distinct_pairs(few.join(few.select("bucket", F.col("class").alias("other")), "bucket"))).distinct()
    tried = cut_lineage(pairs)
    links = cut_lineage(verified(tried, docs, similarity))
    nodes = members.select(F.col("class").alias("node")).distinct()
    turn = 0
    while True:
        component = connected_components(nodes, links.toDF("src", "dst"))
        placed = members.where(F.col("n") > PAIRWISE).join(component.withColumnRenamed("node", "class"), "class")
        # another member of each bucket that still holds several components meets those of the other components
        turn += 1
        drawn = placed.groupBy("bucket").agg(
            F.min("component").alias("one"), F.max("component").alias("two"),
            F.min(F.struct(F.xxhash64("class", F.lit(turn)), F.col("class").alias("other"), F.col("component").alias("of"))).alias("c")).where(
            "one < two").select("bucket", "c.other", "c.of")
        fresh = cut_lineage(_distinct_pairs(placed.join(drawn, "bucket").where("component <> of")).join(tried, ["a", "b"], "left_anti"))
        found = cut_lineage(verified(fresh, docs, similarity))
        if found.isEmpty():
            break
        links, tried = cut_lineage(links.unionByName(found)), cut_lineage(tried.unionByName(fresh))
    mixed = cut_lineage(placed.join(drawn.select("bucket"), "bucket", "left_semi").select("class", "component").distinct())
    if not mixed.isEmpty():
        fresh = cut_lineage(_across_components(docs, mixed, similarity).join(tried, ["a", "b"], "left_anti"))
        found = cut_lineage(verified(fresh, docs, similarity))
        if not found.isEmpty():
            component = connected_components(nodes, links.unionByName(found).toDF("src", "dst"))
    return classes.join(component.withColumnRenamed("node", "class"), "class", "left").select(
        "doc_id", "class", F.coalesce("component", "class").alias("component"),
        F.coalesce(F.col("doc_id") == F.coalesce("component", "class"), F.lit(False)).alias("kept"))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(words.documents(spark, folder))
