"""Licence phrases and notices in documents, found by diagonal voting.

All rolling two-word hashes of the documents are joined to the positions of the same word pairs in the
templates. A hit votes for a diagonal: its position in the document less that in the template. A phrase whose
pairs all vote for one diagonal stands there word for word. For longer notices the votes of
neighbouring diagonals are merged, so that a few missing or added words don't hide them. Such a span is then
verified: only word pairs that follow each other there as they do in the notice count, and each of them once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adrec.llm import words

#: Phrases that name a licence, with the label each stands for.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
#: Opening words of common licence notices.
NOTICES = {
    "licensed under the apache license version 2 0": "apache-2.0",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files": "mit-notice",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general public"
    " license as published by the free software foundation": "gpl-notice",
    "redistribution and use in source and binary forms with or without modification are permitted provided that the"
    " following conditions are met": "bsd-notice",
    "this work is licensed under a creative commons attribution 4 0 international license": "cc-by-notice",
}
SLACK = 3
"""Words by which neighbouring votes for a notice may be shifted."""
LEAST_SHARE = 0.7
"""Share of a notice's word pairs that must stand in a span, in the notice's order."""

_WORDS = words.byte_table([b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123)], lower=True)


def _pair_hashes(found: pa.Array) -> np.ndarray:
    return words.SpanHasher(words.hash_words(found)).windows(2).view(np.int64)


def templates(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """(pair, template, label, exact, pairs, slot): each template's word pairs; the table is as small as the templates."""
    rows = []
    for k, (text, label) in enumerate([*phrases.items(), *notices.items()]):
        pairs = _pair_hashes(pa.array(text.split())).tolist()
        rows += [(pair, k, label, k < len(phrases), len(pairs), slot) for slot, pair in enumerate(pairs)]
    return spark.createDataFrame(rows, "pair long, template int, label string, exact boolean, pairs int, slot int")


def _rolling(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(doc_id, text_hash, n_words, pairs): element 0 of ``pairs`` stands for the text itself."""
    for batch in words.text_slices(batches):
        first, found = words.split_words(batch.column("text"), _WORDS)
        size = np.diff(first)
        length = np.maximum(size, 1)
        ends = np.concatenate([[0], np.cumsum(length)])
        out = np.empty(ends[-1], np.int64)
        inner = np.ones(len(out), bool)
        inner[ends[:-1]] = False
        hashes = np.append(_pair_hashes(found), 0)
        starts = np.arange(len(out)) - np.repeat(ends[:-1], length) + np.repeat(first[:-1], length) - 1
        out[inner] = hashes[starts[inner]]
        out[ends[:-1]] = batch.column("text_hash").to_numpy()
        yield pa.RecordBatch.from_pydict({
            "doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"), "n_words": pa.array(size.astype(np.int64)),
            "pairs": pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(out))})


def pairs_in_order(hits: list[tuple[int, int]]) -> int:
    """Length of the longest run of (position in the text, position in the template) that rises in both and never
    shifts by more than ``SLACK`` words from its first pair."""
    runs = {}  # by position in the template: the first shift and the length of the run that ends there
    for at, slot in sorted(hits):
        shift = at - slot
        n, start = max(((n, d) for s, (d, n) in runs.items() if s < slot and abs(d - shift) <= SLACK), default=(0, shift))
        runs[slot] = start, n + 1
    return max((n for _, n in runs.values()), default=0)


@F.pandas_udf(T.IntegerType())
def _verified(hits: pd.Series) -> pd.Series:
    return pd.Series([0 if h is None else pairs_in_order([(x["at"], x["slot"]) for x in h]) for h in hits], dtype="int32")


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """One row per document: n_words, n_base (places where a phrase stands), first_word and last_word (the
    smallest and largest start of these, words from 0), base_labels, labels (with those of notices) and
    score (the largest share of a template found; 1 for a whole phrase).

    Words are runs of ASCII letters (A-Z lower-cased), digits and non-ASCII characters. Null and empty texts have
    none. Repeated rows each get their result; further columns are left out.
    """
    kind = docs.schema["doc_id"].dataType.simpleString()
    pairs = words.keyed(docs).mapInArrow(_rolling, f"doc_id {kind}, text_hash long, n_words long, pairs array<long>")
    at = pairs.select("doc_id", "text_hash", "n_words", F.posexplode("pairs").alias("at", "pair"))
    hits = at.join(F.broadcast(templates(docs.sparkSession, phrases, notices)), "pair", "left").where(
        "at = 0 OR template IS NOT NULL").withColumn("template", F.when(F.col("at") > 0, F.col("template")))
    votes = hits.groupBy("doc_id", "text_hash", "n_words", "template", F.when(F.col("template").isNotNull(), F.col("at") - 1 - F.col("slot")).alias("diagonal")).agg(
        F.first("label").alias("label"), F.first("exact").alias("exact"), F.first("pairs").alias("pairs"),
        F.count("*").alias("rows"), F.count_distinct("slot").alias("votes"),  # repeated rows vote once
        F.collect_set(F.when(~F.col("exact"), F.struct("at", "slot"))).alias("hits"))
    along = Window.partitionBy("doc_id", "text_hash", "template").orderBy("diagonal")
    apart = F.col("exact") | F.col("template").isNull() | (F.col("diagonal") - F.lag("diagonal", 1, -1 << 30).over(along) > SLACK)
    merged = votes.withColumn("apart", apart.cast("int")).withColumn("place", F.sum("apart").over(along)).groupBy(
        "doc_id", "text_hash", "n_words", "template", "place").agg(
        F.first("label").alias("label"), F.first("exact").alias("exact"), F.min("diagonal").alias("diagonal"),
        F.max("rows").alias("rows"), F.sum("votes").alias("votes"), F.first("pairs").alias("pairs"), F.flatten(F.collect_list("hits")).alias("hits"))
    # each diagonal votes at most once for a pair, but two diagonals may vote for the same one
    enough = ~F.col("exact") & (F.col("votes") >= LEAST_SHARE * F.col("pairs"))
    merged = merged.withColumn("found", _verified(F.when(enough, F.col("hits")))).withColumn(
        "share", F.when(F.col("exact"), F.col("votes")).otherwise(F.col("found")) / F.col("pairs"))
    base = F.col("exact") & (F.col("share") >= 1) & F.col("template").isNotNull()
    notice = ~F.col("exact") & (F.col("share") >= LEAST_SHARE) & F.col("template").isNotNull()
    found = merged.groupBy("doc_id", "text_hash", "n_words").agg(
        F.max(F.when(F.col("template").isNull(), F.col("rows"))).alias("rows"), F.count_if(base).alias("n_base"),
        F.min(F.when(base, F.col("diagonal"))).cast("long").alias("first_word"),
        F.max(F.when(base, F.col("diagonal"))).cast("long").alias("last_word"),
        F.concat_ws(",", F.array_sort(F.collect_set(F.when(base, F.col("label"))))).alias("base_labels"),
        F.concat_ws(",", F.array_sort(F.collect_set(F.when(base | notice, F.col("label"))))).alias("labels"),
        F.coalesce(F.max(F.when(base | notice, F.col("share"))), F.lit(0.0)).alias("score"))
    return found.withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows")))).drop("copy", "rows", "text_hash")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licence phrases and notices of every document."""
    return scan_licenses(words.documents(spark, folder))
