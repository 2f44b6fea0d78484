"""Toxicity scores by weak supervision.

Voters are words and word stems that stand out in toxic documents, and a few text patterns. A generative
label model estimates by expectation maximisation how much oftener each voter speaks up in toxic than in
clean documents; a silent voter abstains. Voters that tend to speak together are found from the
correlation of what the classes leave unexplained, and each counts for its own share only. The posterior
labels then train a logistic classifier over the same voters, which scores every document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructType

from adrec.llm import words
from adrec.sources.tables import read_table

FIT_ROWS = 40_000
"""Labelled documents, chosen by a hash of their id, from which the models learn at most."""
LEXICON_WORDS = 512
"""Words and stems that vote at most: those with the surest excess in toxic documents."""
STEMS = (4, 5, 6)
"""Lengths of the word beginnings that count as stems; languages that inflect spell one insult many ways."""
PER_SOURCE = 8
"""Words kept, with their stems, of those that occur in exactly the same documents: the words of a text that was
copied often stand out together and would crowd out the others."""
LEAST_DOCUMENTS = 5
LEAST_Z = 4.0
PATTERNS = (r"!{2,}", r"\b[A-Z]{4,}\b", r"[#$%&*@]{3,}", r"https?://")
GIVEN_LABEL_RIGHT = 0.995
"""How far a given label is trusted against the voters."""
PREDICT_AT = 0.7

_WORDS = words.byte_table([b for b in range(128) if not (48 <= b < 58 or 65 <= b < 91 or 97 <= b < 123)], lower=True)


def fit_rows(docs: DataFrame, labels: DataFrame, may_learn, limit: int = FIT_ROWS) -> DataFrame:
    """(text, toxic, row) of at most ``limit`` labelled documents for which ``may_learn`` holds.

    Repeated labels of a document count by their mean; null ones don't count.
    """
    chosen = labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & may_learn).groupBy("doc_id").agg(
        F.avg("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "text", (F.col("toxic") >= 0.5).alias("toxic"), F.xxhash64("doc_id").alias("row"))


def _terms(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """(doc, term, names): the distinct words and stems (``stem*``) of each text, as numbers into ``names``."""
    first, found = words.split_words(batch.column("text"), _WORDS)
    coded = found.dictionary_encode()
    n = max(1, len(coded.dictionary))
    doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
    pairs = np.unique(doc * n + coded.indices.to_numpy())
    doc, word = pairs // n, pairs % n
    length = pc.utf8_length(coded.dictionary)
    kinds = [coded.dictionary]
    for k in STEMS:
        stems = pc.binary_join_element_wise(pc.utf8_slice_codeunits(coded.dictionary, 0, k), "*", "")
        kinds.append(pc.if_else(pc.greater_equal(length, k), stems, ""))
    names = pa.concat_arrays(kinds).dictionary_encode()
    m = max(1, len(names.dictionary))
    term = names.indices.to_numpy().reshape(len(kinds), -1)[:, word]
    pairs = np.unique((doc * m + term).ravel())
    return pairs // m, pairs % m, names.dictionary


def choose_lexicon(rows: DataFrame) -> list[str]:
    """The words and stems whose share of toxic documents exceeds that of clean ones most surely."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.text_slices(batches):
            doc, word, names = _terms(batch)
            toxic = batch.column("toxic").to_numpy(zero_copy_only=False)[doc]
            # equal sums of document hashes mean equal sets of documents; 40 bits leave room for the sum
            source = np.zeros(len(names), np.int64)
            np.add.at(source, word, batch.column("row").to_numpy()[doc] >> 24)
            yield pa.RecordBatch.from_pydict({
                "word": names, "source": pa.array(source), "bad": pa.array(np.bincount(word[toxic], minlength=len(names)).astype(np.int64)),
                "good": pa.array(np.bincount(word[~toxic], minlength=len(names)).astype(np.int64))})

    # difference of the two shares in standard errors of their pooled share
    total = rows.agg(F.count_if("toxic").alias("bad"), F.count_if(~F.col("toxic")).alias("good")).first()
    both = max(1, total["bad"] + total["good"])
    pooled = (F.col("bad") + F.col("good")) / both
    z = (F.col("bad") / max(1, total["bad"]) - F.col("good") / max(1, total["good"])) / F.sqrt(
        pooled * (1 - pooled + 1 / both) * (1 / max(1, total["bad"]) + 1 / max(1, total["good"])))
    counts = rows.mapInArrow(count, "word string, source long, bad long, good long").groupBy("word").agg(
        F.sum("source").alias("source"), F.sum("bad").alias("bad"), F.sum("good").alias("good")).where(F.col("bad") + F.col("good") >= LEAST_DOCUMENTS)
    sure = counts.withColumn("z", z).where((F.col("z") >= LEAST_Z) & (F.col("word") != ""))
    # a word and its stems begin alike and take one place
    alike = Window.partitionBy("source", "bad", "good").orderBy(F.substring("word", 1, min(STEMS)))
    best = sure.withColumn("place", F.dense_rank().over(alike)).where(F.col("place") <= PER_SOURCE).orderBy(F.col("z").desc(), "word").limit(LEXICON_WORDS)
    return [r["word"] for r in best.select("word").collect()]


def votes(batch: pa.RecordBatch, lexicon: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """(doc, voter) pairs: the voters that speak up for each text; patterns follow the lexicon's words."""
    doc, word, names = _terms(batch)
    voter = pc.fill_null(pc.index_in(names, pa.array(lexicon, pa.string())), -1).to_numpy()[word]
    texts = pc.fill_null(batch.column("text"), "")
    found = [np.flatnonzero(pc.match_substring_regex(texts, p).to_numpy(zero_copy_only=False)) for p in PATTERNS]
    return (np.concatenate([doc[voter >= 0], *found]),
            np.concatenate([voter[voter >= 0], *(np.full(len(x), len(lexicon) + k) for k, x in enumerate(found))]).astype(np.int64))


def _blocks(fired: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """The 0/1 matrix in blocks of rows as floats, so that no large float matrix is ever held."""
    for a in range(0, len(fired), 4096):
        rows = slice(a, a + 4096)
        yield rows, fired[rows].astype(np.float32)


def _per_row(fired: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.concatenate([block @ weights for _, block in _blocks(fired)])


def _per_voter(fired: np.ndarray, values: np.ndarray) -> np.ndarray:
    return sum(values[rows] @ block for rows, block in _blocks(fired))


def _agreement(fired: np.ndarray, posterior: np.ndarray, rate: np.ndarray) -> np.ndarray:
    """Correlation of every two voters in what the classes, with their voters' rates, leave unexplained."""
    total = np.zeros((fired.shape[1], fired.shape[1]))
    for rows, block in _blocks(fired):
        block -= np.column_stack([1 - posterior[rows], posterior[rows]]).astype(np.float32) @ rate.astype(np.float32)
        total += block.T @ block
    scale = np.sqrt(np.diag(total)) + 1e-9
    return total / scale / scale[:, None]


def label_model(fired: np.ndarray, given: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Posterior probability that each row is toxic, from its voters (0/1 matrix) and its given label."""
    trust = np.log(GIVEN_LABEL_RIGHT / (1 - GIVEN_LABEL_RIGHT))
    posterior = np.where(given > 0, GIVEN_LABEL_RIGHT, 1 - GIVEN_LABEL_RIGHT)
    votes_cast = fired.sum(0, dtype=np.float64)
    for step in range(rounds):
        size = np.array([(1 - posterior).sum(), posterior.sum()])
        toxic = _per_voter(fired, posterior)
        rate = (np.vstack([votes_cast - toxic, toxic]).clip(0) + 0.5) / (size[:, None] + 1)
        if step % 10 == 0:
            # a block of k voters that always agree counts once
            together = _agreement(fired, posterior, rate)
            share = 1 / np.where(np.abs(together) > 0.3, together ** 2, 0).sum(0).clip(1)
        log_odds = np.log(size[1] / size[0]) + _per_row(fired, np.log(rate[1] / rate[0]) * share) + np.where(given > 0, trust, -trust)
        new = 1 / (1 + np.exp(-log_odds.clip(-30, 30)))
        if np.abs(new - posterior).max() < 1e-4:
            return new
        posterior = new
    return posterior


def train_linear(fired: np.ndarray, target: np.ndarray, rounds: int = 12, ridge: float = 0.3) -> tuple[np.ndarray, float]:
    """(weights, bias) of a logistic classifier on soft labels, by Newton steps with a ridge penalty."""
    x = np.column_stack([fired, np.ones(len(fired), fired.dtype)])
    penalty = np.append(np.full(fired.shape[1], ridge), 1e-3)
    weights = np.zeros(x.shape[1])
    for _ in range(rounds):
        guess = 1 / (1 + np.exp(-_per_row(x, weights).clip(-30, 30)))
        slope = _per_voter(x, target - guess) - penalty * weights
        bend = np.diag(penalty)
        for rows, block in _blocks(x):
            bend = bend + block.T @ (block * (guess[rows] * (1 - guess[rows])).astype(np.float32)[:, None])
        step = np.linalg.solve(bend, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-3:
            break
    return weights[:-1], float(weights[-1])


def fit(rows: DataFrame) -> tuple[list[str], np.ndarray, float]:
    """(lexicon, weights, bias) learnt from (text, toxic, row) rows, row being a hash of the id; without rows of both classes a constant score."""
    lexicon = choose_lexicon(rows)
    width = len(lexicon) + len(PATTERNS)

    def matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in words.text_slices(batches):
            doc, voter = votes(batch, lexicon)
            fired = np.zeros((batch.num_rows, width), bool)
            fired[doc, voter] = True
            yield pa.RecordBatch.from_pydict({
                "toxic": batch.column("toxic"), "fired": pa.array([r.tobytes() for r in np.packbits(fired, axis=1)], pa.binary())})

    sample = rows.mapInArrow(matrix, "toxic boolean, fired binary").toArrow()
    given = sample["toxic"].to_numpy().astype(np.float64)
    if not len(given) or given.min() == given.max():
        share = (given.sum() + 0.5) / (len(given) + 1)
        return lexicon, np.zeros(width), float(np.log(share / (1 - share)))
    packed = np.frombuffer(b"".join(sample["fired"].to_pylist()), np.uint8).reshape(len(given), -1)
    fired = np.unpackbits(packed, axis=1)[:, :width]
    return lexicon, *train_linear(fired, label_model(fired, given))


def score(docs: DataFrame, model: tuple[list[str], np.ndarray, float]) -> DataFrame:
    """All columns of ``docs`` and ``score``, the probability (0 to 1) that the whole text is toxic.

    A column of that name is replaced. Null and empty texts are scored as texts in which no voter speaks up. Repeated rows stay.
    """
    docs = docs.drop("score")
    names = docs.columns
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, weights, bias = shared.value
        for batch in words.text_slices(batches):
            doc, voter = votes(batch, lexicon)
            total = np.bincount(doc, weights[voter], batch.num_rows) + bias
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(1 / (1 + np.exp(-total.clip(-500, 500))))], [*names, "score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields]).add("score", DoubleType()))


def _fold():
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(3))


def corpus_model(spark: SparkSession, folder: str) -> tuple[list[str], np.ndarray, float]:
    """Model learnt from the labels of documents outside the held-out third."""
    return fit(fit_rows(words.documents(spark, folder), read_table(spark, folder, "labels"), _fold() != 1))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; every third one, by a checksum of its id, is held out from learning."""
    scored = score(words.documents(spark, folder).select("doc_id", "text"), corpus_model(spark, folder))
    return scored.select("doc_id", F.coalesce(_fold() == 1, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= PREDICT_AT).cast("int").alias("predicted"))
