"""Removal of long word runs that an earlier document already holds.

Documents are paths through a De Bruijn graph in which runs of 16 words are nodes. A window of 50
words is filed under the node with the smallest hash among its 35, so equal windows meet at the same
node wherever they stand. Neighbouring windows under one node form a stretch. Spark joins find the
nodes that several documents share. If all documents pass a node with the same stretch, the path does not
branch there and its windows are settled together. At a branching node, each distinct stretch is
read once more at its source's coordinates, and its windows are compared one by one.

Texts are hashed once, into a table of stretches. Where texts themselves have to meet other rows, they are
shuffled in compressed form.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrec.llm import words
from adrec.session import written

WINDOW = 50
SALTS = 16
"""Tasks over which the stretches that share one window are spread."""


def _window_nodes(hashes: words.SpanHasher, window: int) -> np.ndarray:
    """For each window the smallest hash of the runs of about a third of its length in it."""
    length = max(2, window // 3)
    low = hashes.windows(length)
    span, reach = window - length + 1, 1
    while 2 * reach <= span:
        low = np.minimum(low[:-reach], low[reach:])
        reach *= 2
    return np.minimum(low[:len(low) - (span - reach)], low[span - reach:])


def _stretches(window: int):
    """Task function: (doc_id, text_hash, node, stretch, first, n) for each run of windows under one node."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.text_slices(batches):
            first, found = words.split_words(batch.column("text"), words.PLAIN)
            if len(found) < window:
                continue
            hashes = words.SpanHasher(words.hash_words(found))
            node = _window_nodes(hashes, window)
            doc = np.repeat(np.arange(len(first) - 1), np.diff(first))[:len(node)]
            inside = np.arange(len(node)) + window <= first[doc + 1]
            new = np.ones(len(node), bool)
            new[1:] = (node[1:] != node[:-1]) | (doc[1:] != doc[:-1])
            start = np.flatnonzero(new & inside)
            # a stretch ends before the next start or before the first window that leaves its text
            end = np.minimum(np.append(np.flatnonzero(new), len(node))[np.searchsorted(np.flatnonzero(new), start) + 1],
                             first[doc[start] + 1] - window + 1)
            rows = pa.array(doc[start])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(rows), "text_hash": batch.column("text_hash").take(rows),
                "node": pa.array(node[start].view(np.int64)),
                "stretch": pa.array(hashes.spans(start, end - start + window - 1).view(np.int64)),
                "first": pa.array((start - first[doc[start]]).astype(np.int32)), "n": pa.array((end - start).astype(np.int32))})
    return run


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress the column ``text`` into ``packed``; null stays null."""
    pack = zstandard.ZstdCompressor(level=1).compress
    for batch in words.text_slices(batches):
        texts = batch.column("text").cast(pa.binary()).to_pylist()
        columns = {n: batch.column(n) for n in batch.schema.names if n != "text"}
        yield pa.RecordBatch.from_pydict(columns | {"packed": pa.array([None if t is None else pack(t) for t in texts], pa.binary())})


def _unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The batches with ``text`` in place of ``packed``, in slices of bounded size."""
    unpack = zstandard.ZstdDecompressor().decompress
    for batch in words.text_slices(batches, "packed", words.SLICE_BYTES // 4):
        texts = [None if t is None else unpack(t) for t in batch.column("packed").to_pylist()]
        columns = {n: batch.column(n) for n in batch.schema.names if n != "packed"}
        yield from words.text_slices([pa.RecordBatch.from_pydict(columns | {"text": pa.array(texts, pa.binary()).cast(pa.string())})])


def _windows_at(window: int):
    """Task function: the hash of each window of the stretches that a text is the source of."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _unpacked(batches):
            first, found = words.split_words(batch.column("text"), words.PLAIN)
            hashes = words.SpanHasher(words.hash_words(found))
            wanted = batch.column("wanted")
            flat = wanted.flatten()
            doc = np.repeat(np.arange(len(wanted)), pc.list_value_length(wanted).to_numpy())
            n = flat.field("n").to_numpy()
            which = np.repeat(np.arange(len(n)), n)
            at = np.arange(len(which)) - np.repeat(np.cumsum(n) - n, n)
            start = (first[doc] + flat.field("first").to_numpy())[which] + at
            for a in range(0, len(which), 1 << 18):
                part = slice(a, a + (1 << 18))
                yield pa.RecordBatch.from_pydict({
                    "node": flat.field("node").take(pa.array(which[part])), "stretch": flat.field("stretch").take(pa.array(which[part])),
                    "source": batch.column("doc_id").take(pa.array(doc[which[part]])), "at": pa.array(at[part].astype(np.int32)),
                    "window": pa.array(hashes.spans(start[part], window).view(np.int64))})
    return run


def repeated_spans(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, text_hash, first, n): windows ``first`` to ``first + n - 1`` of a document, each of which also
    starts in a document with a smaller doc_id. Words count from 0."""
    texts = words.keyed(docs.where(F.col("doc_id").isNotNull()))
    kind = docs.schema["doc_id"].dataType.simpleString()
    stretches = written(texts.mapInArrow(
        _stretches(window), f"doc_id {kind}, text_hash long, node long, stretch long, first int, n int"))
    shared = stretches.groupBy("node").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
        (F.min("stretch") != F.max("stretch")).alias("branches")).where("low < high").select("node", "low", "branches")
    known = written(stretches.join(shared, "node"))
    straight = known.where("NOT branches AND doc_id > low").select("doc_id", "text_hash", "first", "n")
    branching = known.where("branches")
    sources = branching.groupBy("node", "stretch").agg(F.min(F.struct("doc_id", "text_hash", "first", "n")).alias("s"))
    wanted = sources.groupBy("s.doc_id", "s.text_hash").agg(
        F.collect_list(F.struct("node", "stretch", "s.first", "s.n")).alias("wanted"))
    # rows equal in id and text are one source
    packed = texts.mapInArrow(_packed, f"doc_id {kind}, text_hash long, packed binary")
    source_texts = packed.join(wanted, ["doc_id", "text_hash"]).select("doc_id", "packed", "wanted")
    windows = written(source_texts.mapInArrow(
        _windows_at(window), f"node long, stretch long, source {kind}, at int, window long"))
    # a passage of very many documents is one window of as many stretches: its lowest source goes to each salt in use
    salted = windows.withColumn("salt", F.pmod(F.xxhash64("stretch"), F.lit(SALTS)).cast("int"))
    lowest = salted.groupBy("node", "window").agg(
        F.min("source").alias("low"), F.bit_or(F.expr("shiftleft(1, salt)")).alias("used")).select(
        "node", "window", "low", F.explode(F.expr(f"filter(sequence(0, {SALTS - 1}), s -> getbit(used, s) = 1)")).alias("salt"))
    per_stretch = salted.join(lowest, ["node", "window", "salt"]).groupBy("node", "stretch").agg(
        F.collect_set(F.struct("at", "low")).alias("lows"))
    branched = branching.join(per_stretch, ["node", "stretch"]).select(
        "doc_id", "text_hash", "first", F.explode(F.filter("lows", lambda x: x["low"] < F.col("doc_id"))).alias("x")).select(
        "doc_id", "text_hash", (F.col("first") + F.col("x.at")).alias("first"), F.lit(1).alias("n"))
    return straight.unionByName(branched)


def _without(window: int):
    """Task function: drop the words that each row's spans cover, and pass on the column ``others``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _unpacked(batches):
            first, found = words.split_words(batch.column("text"), words.PLAIN)
            spans = batch.column("spans")
            flat = spans.flatten()
            doc = np.repeat(np.arange(len(spans)), pc.fill_null(pc.list_value_length(spans), 0).to_numpy(zero_copy_only=False))
            change = np.zeros(len(found) + 1, np.int64)
            if len(doc):
                start = first[doc] + flat.field("first").to_numpy()
                np.add.at(change, start, 1)
                np.add.at(change, start + flat.field("n").to_numpy() + window - 1, -1)
            keep = np.cumsum(change[:-1]) == 0
            before = np.concatenate([[0], np.cumsum(keep)])[first]
            kept = pc.binary_join(pa.ListArray.from_arrays(pa.array(before.astype(np.int32)), found.filter(pa.array(keep))), " ")
            yield pa.RecordBatch.from_pydict({
                "others": batch.column("others"), "n_words": pa.array(np.diff(first).astype(np.int64)),
                "n_removed": pa.array((np.diff(first) - np.diff(before)).astype(np.int64)), "text": batch.column("text"), "kept": kept})
    return run


def _removed(docs: DataFrame, others: list[str], window: int) -> DataFrame:
    """(others, n_words, n_removed, text, kept) of every row; ``others`` holds the named columns of ``docs``."""
    spans = repeated_spans(docs, window).groupBy("doc_id", "text_hash").agg(
        F.collect_set(F.struct("first", "n")).alias("spans"))
    rows = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text", F.struct(*others).alias("others"))
    schema = T.StructType([f for f in rows.schema if f.name != "text"]).add("packed", "binary")
    joined = rows.mapInArrow(_packed, schema).join(spans, ["doc_id", "text_hash"], "left")
    schema = T.StructType([joined.schema["others"]]).add("n_words", "long").add("n_removed", "long").add("text", "string").add("kept", "string")
    return joined.select("packed", "others", "spans").mapInArrow(_without(window), schema)


def remove_repeated(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc_id, n_words, n_removed, kept): each document without the words of repeated windows.

    Kept words are joined by one blank. Null and blank texts have no words. A null doc_id is neither smaller nor
    larger than another: such rows keep all words and cost no other row any. Rows that share a doc_id don't
    count as repeats of each other. Further columns are left out.
    """
    return _removed(docs, ["doc_id"], window).select("others.doc_id", "n_words", "n_removed", "kept")


def without_repeats(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """``docs`` with all its columns, repeated words cut from ``text``; rows that lose every word are left out.

    A text without repeats stays as it is, white space included.
    """
    rest = _removed(docs, [c for c in docs.columns if c != "text"], window).where("n_removed = 0 OR n_removed < n_words")
    return rest.select(*(F.when(F.col("n_removed") > 0, F.col("kept")).otherwise(F.col("text")).alias("text")
                         if c == "text" else F.col("others")[c].alias(c) for c in docs.columns))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without runs of 50 words that an earlier one holds."""
    return remove_repeated(words.documents(spark, folder)).select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))
