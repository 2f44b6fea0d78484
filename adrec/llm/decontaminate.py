"""Benchmark decontamination with column expressions only.

Every run of ten consecutive words of a benchmark item is a window; an item of fewer words is one
window of its own length. A window of ten words holds six runs of five, one of which starts at a word
whose position in the document is a multiple of six. So the documents' runs of five words at every
sixth word are looked up in a hash table of the windows' own runs, and each hit is verified word by word:
every occurrence is found, and found once. The table is broadcast if its measured size allows. If not, the
documents' runs are shuffled, each with the few words around it that a window could cover, so that the
shuffle stays in proportion to the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrec.llm.native_words import alnum_words, bound, gram_hashes
from adrec.llm.words import documents
from adrec.sources.tables import read_table

WINDOW = 10
BROADCAST_BYTES = 256 << 20
"""The benchmark's runs are broadcast up to this size, words and item ids included; more are joined by shuffle."""


def benchmark_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """(width, window_words, item_ids): the distinct windows of all items and the items holding them.

    Items without words, null ones included, have no window.
    """
    worded = items.select("item_id", alnum_words(F.col("text")).alias("w")).where(F.size("w") > 0)
    runs = worded.select("item_id", F.explode(bound(F.col("w"), lambda w: F.transform(
        F.sequence(F.lit(1), F.greatest(F.lit(1), F.size(w) - (window - 1))),
        lambda i: F.slice(w, i, window)))).alias("window_words"))
    return runs.groupBy("window_words").agg(F.collect_set("item_id").alias("item_ids")).select(
        F.size("window_words").alias("width"), "window_words", "item_ids")


def _lookup(windows: DataFrame, width: int, gram: int) -> DataFrame:
    """(hash, offset, window_words, item_ids): each window of ``width`` words under all its runs of ``gram``."""
    return windows.where(F.col("width") == width).select(
        "window_words", "item_ids", F.posexplode(gram_hashes(F.col("window_words"), gram)).alias("offset", "hash"))


def _lookup_bytes(windows: DataFrame) -> DataFrame:
    """(width, bytes): about the memory that ``_lookup`` of each width takes."""
    runs = F.col("width") - F.floor((F.col("width") + 1) / 2) + 1
    text = F.aggregate("window_words", F.lit(0).cast("long"), lambda n, w: n + 16 + F.octet_length(w))
    return windows.groupBy("width").agg(F.sum(runs * (text + 16 * F.size("item_ids") + 64)).alias("bytes"))


def found_windows(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per distinct (doc_id, text_hash): n_rows of it, n_words, the sorted spans (first, width) of
    every window found, words counted from 1, and the item_ids found; null ids and no spans where none is.
    """
    windows = benchmark_windows(items, window)
    sizes = {r["width"]: r["bytes"] for r in _lookup_bytes(windows).collect()}  # a row for each width up to ``window``
    small = sum(sizes.values()) <= BROADCAST_BYTES
    worded = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), alnum_words(F.col("text")).alias("w"))
    found = None
    for width in sorted(sizes, reverse=True) or [window]:
        gram = (width + 1) // 2
        step = width - gram + 1
        targets = _lookup(windows, width, gram)
        if small:
            targets = F.broadcast(targets)
        # element 0 stands for the document itself and stays without a hit; its hash is spread like the others
        head = F.array(F.xxhash64("doc_id", "text_hash"))
        runs = worded.withColumn("r", F.concat(head, gram_hashes(F.col("w"), gram, step))).select(
            "doc_id", "text_hash", "w", F.size("w").alias("n_words"), F.posexplode("r").alias("at", "hash"))
        before = F.lit(0)  # words of the document before those in w
        if not small:
            before = F.greatest(F.lit(0), (F.col("at") - 2) * step + 1)
            runs = runs.withColumn("w", F.when(F.col("at") > 0, F.slice("w", before + 1, width + step - 1)))
        first = (F.col("at") - 1) * step + 1 - F.col("offset")
        text = F.when((first >= 1) & (F.col("at") > 0), F.slice("w", F.greatest(first - before, F.lit(1)), width))
        hits = runs.join(targets, "hash", "left").select(
            "doc_id", "text_hash", (F.col("at") == 0).alias("is_row"), F.when(F.col("at") == 0, F.col("n_words")).alias("n_words"),
            F.when(text == F.col("window_words"), F.struct(first.alias("first"), F.lit(width).alias("width"))).alias("span"),
            "item_ids").where("is_row OR span IS NOT NULL")
        hits = hits.withColumn("item_ids", F.when(F.col("span").isNotNull(), F.col("item_ids")))
        found = hits if found is None else found.unionByName(hits.where("NOT is_row"))
    return found.groupBy("doc_id", "text_hash").agg(
        F.count_if("is_row").alias("n_rows"), F.max("n_words").cast("long").alias("n_words"),
        F.array_sort(F.collect_set("span")).alias("spans"),
        F.array_distinct(F.flatten(F.collect_set("item_ids"))).alias("item_ids"))


def _covered(spans):
    """Number of words inside any of the sorted spans."""
    start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("last"))
    return F.aggregate(spans, start, lambda a, s: F.struct(
        (a["n"] + F.greatest(F.lit(0), s["first"] + s["width"] - 1 - F.greatest(a["last"], s["first"] - 1))).alias("n"),
        F.greatest(a["last"], s["first"] + s["width"] - 1).alias("last")), lambda a: a["n"])


def contamination_report(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: n_words, n_hit (words inside a window's occurrence), n_items and
    items_sha256 of the benchmark items found, and contaminated (n_hit > 0).

    Null and empty texts have no words. Repeated rows each get their result; rows that share a doc_id
    are judged apart; other columns are ignored.
    """
    found = found_windows(docs, items, window)
    n_hit = _covered(F.col("spans")).cast("long")
    report = found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", F.array_sort(F.col("item_ids").cast("array<string>"))), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"), F.explode(F.sequence(F.lit(1), F.col("n_rows"))).alias("_copy"))
    return report.drop("_copy")


def drop_contaminated(docs: DataFrame, items: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents in which no benchmark window occurs, with all their columns.

    Null and empty texts hold no window and stay, as do repeated rows.
    """
    bad = found_windows(docs, items, window).where(F.size("spans") > 0).select(
        F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    return docs.join(bad, docs["doc_id"].eqNullSafe(bad["_id"]) & (F.xxhash64(docs["text"]) == bad["_hash"]), "left_anti")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document by the benchmark's items."""
    return contamination_report(documents(spark, folder), read_table(spark, folder, "benchmark"))
