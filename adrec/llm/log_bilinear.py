"""Language-model scores of whole texts by a log-bilinear neural model.

The model predicts a token from the one before it: the score of a pair is the product of a context vector
and a target vector plus the target's bias. Frequent words are tokens of their own; all others fall into
classes by their last letters, within which a word has its share of the class's count, and unseen words the
share that words seen once have. Pair counts over all training texts are the model's only input, a table
bounded by the square of the number of tokens. It is trained in numpy by noise-contrastive estimation; one matrix
product then gives the normalised log-probabilities of all token pairs, which tasks look up.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrec.llm import words
from adrec.session import cut_lineage

SHORTLIST = 1023
"""Words that are tokens of their own; token 0 is the end of a text and the context of its first word."""
CLASSES = 128
WIDTH = 32
NOISE = 20
HEAD_WORDS = 1 << 20
"""Words whose counts every task holds (16 bytes each); the counts of rarer words are joined."""


@dataclass
class Model:
    """Sorted hashes and counts of the head's words, tokens of the shortlist, and base-10 log-probabilities."""

    head: np.ndarray
    counts: np.ndarray
    short: np.ndarray
    short_token: np.ndarray
    table: np.ndarray
    class_seen: np.ndarray
    class_new: np.ndarray


def _tokens(texts: pa.Array, short: np.ndarray, short_token: np.ndarray):
    """(ends, hashes, tokens): words and the end of each text in order; ``ends`` has the place of each end. An end's hash is 0."""
    first, found = words.split_words(texts, words.PLAIN_LOWER)
    coded = found.dictionary_encode()
    names = coded.dictionary
    hashes = words.hash_words(names)
    endings = words.hash_words(pc.utf8_slice_codeunits(names, -2)) if len(names) else hashes
    token = (SHORTLIST + 1 + (endings % np.uint64(CLASSES))).astype(np.int32)
    if len(short) and len(names):
        at = np.minimum(np.searchsorted(short, hashes), len(short) - 1)
        token = np.where(short[at] == hashes, short_token[at], token)
    ends = first[1:] + np.arange(len(texts))
    is_word = np.ones(len(found) + len(texts), bool)
    is_word[ends] = False
    all_hashes, all_tokens = np.zeros(len(is_word), np.uint64), np.zeros(len(is_word), np.int32)
    all_hashes[is_word], all_tokens[is_word] = hashes[coded.indices.to_numpy()], token[coded.indices.to_numpy()]
    return ends, all_hashes, all_tokens


def word_counts(docs: DataFrame) -> DataFrame:
    """(hash, class, n): how often each word, by its hash, occurs in all texts; hash 0 counts the ends."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nothing = np.zeros(0, np.uint64)
        for batch in words.text_slices(batches, max_bytes=16 << 20):
            _, hashes, tokens = _tokens(batch.column("text"), nothing, nothing)
            distinct, where, n = np.unique(hashes, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_pydict({"hash": pa.array(distinct.view(np.int64)), "class": pa.array(tokens[where]), "n": pa.array(n)})
    return docs.select("text").mapInArrow(run, "hash long, class int, n long").groupBy("hash").agg(
        F.min("class").alias("class"), F.sum("n").alias("n"))


def pair_counts(docs: DataFrame, short: np.ndarray, short_token: np.ndarray) -> np.ndarray:
    """How often each token follows each other one in all texts, as a matrix."""
    size = SHORTLIST + 1 + CLASSES

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.text_slices(batches, max_bytes=16 << 20):
            _, _, tokens = _tokens(batch.column("text"), short, short_token)
            pair, n = np.unique(np.append(0, tokens[:-1]) * size + tokens, return_counts=True)
            yield pa.RecordBatch.from_pydict({"pair": pa.array(pair.astype(np.int64)), "n": pa.array(n)})
    cells = docs.select("text").mapInArrow(run, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(size * size)
    counts[cells["pair"].to_numpy()] = cells["n"].to_numpy()
    return counts.reshape(size, size)


def train(pairs: np.ndarray, width: int = WIDTH, noise: int = NOISE, rounds: int = 400, seed: int = 1) -> np.ndarray:
    """Natural log-probabilities (context x target) of a log-bilinear model fitted to pair counts.

    Each pair is told apart from ``noise`` draws of the targets' overall distribution. The expectation over the
    draws is exact, since all targets are multiplied at once.
    """
    size = len(pairs)
    total = max(pairs.sum(), 1.0)
    share = (pairs.sum(0) + 0.5) / (total + 0.5 * size)
    data = pairs / total
    false = noise * np.outer(data.sum(1), share)
    rng = np.random.default_rng(seed)
    weights = [rng.normal(0, 0.1, (size, width)), rng.normal(0, 0.1, (size, width)), np.log(share)]
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    offset = np.log(noise * share)
    for step in range(1, rounds + 1):
        context, target, bias = weights
        real = 1 / (1 + np.exp(-(context @ target.T + bias - offset).clip(-30, 30)))
        slope = data * (1 - real) - false * real
        slopes = [slope @ target, slope.T @ context, slope.sum(0)]
        rate = 0.05 * (1 - step / (rounds + 1))
        for k, g in enumerate(slopes):
            m, v = moments[k]
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            weights[k] = weights[k] + rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-7)
    scores = weights[0] @ weights[1].T + weights[2]
    top = scores.max(1, keepdims=True)
    return scores - top - np.log(np.exp(scores - top).sum(1, keepdims=True))


def fit(docs: DataFrame) -> tuple[Model, DataFrame, int, int]:
    """(model, counts, N, V) from all texts of ``docs``: N tokens of V kinds."""
    counts = cut_lineage(word_counts(docs))
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    head = counts.orderBy(F.col("n").desc(), "hash").limit(HEAD_WORDS).toArrow()
    hashes, n = head["hash"].to_numpy().view(np.uint64), head["n"].to_numpy()
    best = np.lexsort((hashes, -n))
    best = best[hashes[best] != 0][:SHORTLIST]
    best = best[np.argsort(hashes[best])]
    short, short_token = hashes[best], np.arange(1, len(best) + 1, dtype=np.int32)
    table = train(pair_counts(docs, short, short_token)) / np.log(10)
    in_class = counts.where(~F.col("hash").isin(0, *short.view(np.int64).tolist())).groupBy("class").agg(
        F.sum("n").alias("n"), F.count_if(F.col("n") == 1).alias("once")).toArrow()
    size, once = np.zeros(CLASSES), np.zeros(CLASSES)
    size[in_class["class"].to_numpy() - SHORTLIST - 1] = in_class["n"].to_numpy()
    once[in_class["class"].to_numpy() - SHORTLIST - 1] = in_class["once"].to_numpy()
    new = (once + 0.5) / (size + 1)
    order = np.argsort(hashes)
    model = Model(hashes[order], n[order], short, short_token, table.astype(np.float32),
                  np.log10((1 - new) / np.maximum(size, 1)), np.log10(new))
    return model, counts, int(total["n"]), int(total["v"])


def score(docs: DataFrame, model: Model, counts: DataFrame, total: int, kinds: int) -> DataFrame:
    """(doc_id, text_hash, rows, n_tokens, n_known, base_score, score) of each distinct row.

    ``score`` is the model's base-10 log-probability of the whole text, ``base_score`` that of smoothed word counts.
    Null and empty texts are scored as an end alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in words.text_slices(batches):
            ends, hashes, tokens = _tokens(batch.column("text"), m.short, m.short_token)
            at = np.minimum(np.searchsorted(m.head, hashes), max(0, len(m.head) - 1))
            known = m.head[at] == hashes if len(m.head) else np.zeros(len(hashes), bool)
            n = np.where(known, m.counts[at] if len(m.head) else 0, 0)
            value = m.table[np.append(0, tokens[:-1]), tokens].astype(np.float64)
            rare = tokens > SHORTLIST
            own = known & rare
            value[own] += np.log10(n[own]) + m.class_seen[tokens[own] - SHORTLIST - 1]
            first = np.append(0, ends[:-1] + 1)
            tail = np.flatnonzero(~known)
            places = np.searchsorted(tail, np.append(first, len(hashes)))
            rest = pa.StructArray.from_arrays([pa.array(hashes[tail].view(np.int64)), pa.array(tokens[tail] - SHORTLIST - 1)], ["hash", "class"])
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "text_hash": batch.column("text_hash"),
                "n_tokens": pa.array((ends - first + 1).astype(np.int64)), "n_head": pa.array(np.add.reduceat(known, first, dtype=np.int64)),
                "base": pa.array(np.add.reduceat(np.where(known, np.log10(n + 0.5), 0), first)),
                "value": pa.array(np.add.reduceat(value, first)),
                "rest": pa.ListArray.from_arrays(pa.array(places.astype(np.int32)), rest)})

    kind = docs.schema["doc_id"].dataType.simpleString()
    parts = words.keyed(docs).mapInArrow(run, f"doc_id {kind}, text_hash long, n_tokens long, n_head long, base double, value double,"
                                              " rest array<struct<hash: long, class: int>>")
    # words outside the head, and element 0 for the text itself
    itself = F.array(F.struct(F.col("text_hash").alias("hash"), F.lit(-1).alias("class")))
    flat = parts.select("doc_id", "text_hash", "n_tokens", "n_head", "base", "value", F.explode(F.concat(itself, "rest")).alias("x")).select(
        "doc_id", "text_hash", F.col("x.hash").alias("hash"), F.col("x.class").alias("class"),
        *(F.when(F.col("x.class") < 0, F.col(c)).alias(c) for c in ("n_tokens", "n_head", "base", "value")))
    joined = flat.join(counts.select("hash", "n"), "hash", "left").withColumn("n", F.when(F.col("class") >= 0, F.coalesce("n", F.lit(0))))
    seen, new = (F.array(*(F.lit(float(v)) for v in part))[F.greatest("class", F.lit(0))] for part in (model.class_seen, model.class_new))
    rare = F.when(F.col("n") > 0, F.log10(F.greatest("n", F.lit(1))) + seen).when(F.col("n") == 0, new)
    rows = F.count_if(F.col("class") < 0)
    scale = float(np.log10(total + 0.5 * (kinds + 1)))
    tokens = (F.sum("n_tokens") / rows).cast("long")
    return joined.groupBy("doc_id", "text_hash").agg(
        rows.alias("rows"), tokens.alias("n_tokens"),
        ((F.sum("n_head") + F.count_if(F.col("n") > 0)) / rows).cast("long").alias("n_known"),
        ((F.sum("base") + F.coalesce(F.sum(F.log10(F.col("n") + 0.5)), F.lit(0.0))) / rows - tokens * F.lit(scale)).alias("base_score"),
        ((F.sum("value") + F.coalesce(F.sum(rare), F.lit(0.0))) / rows).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of every document; every fifth one, by a checksum of its id, is held out from learning."""
    docs = words.documents(spark, folder).select("doc_id", "text")
    held_out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(5)) == 1, F.lit(False))
    model, counts, total, kinds = fit(docs.where(~held_out))
    return score(docs, model, counts, total, kinds).withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(total).cast("long").alias("train_tokens"), "base_score", "score")
