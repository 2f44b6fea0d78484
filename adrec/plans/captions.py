"""Text generation metrics: corpus BLEU-1..4, ROUGE-L and CIDEr-D of candidates against references.

A candidate may have several references. N-gram counting, clipping and document frequencies are long-form
explode/group/join steps; only the longest common subsequence of ROUGE-L runs in Python, as an
Arrow-batched pandas UDF over token arrays.
"""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from adrec.session import written
from adrec.sources.tables import read_table

MAX_N = 4
# Smoothing terms of corpus BLEU precisions: (matches + TINY) / (total + SMALL).
TINY, SMALL = 1e-15, 1e-9
ROUGE_BETA = 1.2
CIDER_SIGMA = 6.0


def tokens(col) -> Column:
    """Lower-case word tokens (letters and digits of any script)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.filter(F.split(F.lower(c), r"[^\p{L}\p{N}]+"), lambda t: t != "")


def caption_pairs(captions: DataFrame) -> DataFrame:
    """(pair_id, cand, refs): the tokens of each candidate and of its references; without any it is left out."""
    return captions.where(F.size("reference_texts") > 0).select(
        F.col("caption_id").alias("pair_id"), tokens(F.coalesce("candidate", F.lit(""))).alias("cand"),
        F.transform("reference_texts", lambda t: tokens(F.coalesce(t, F.lit("")))).alias("refs"))


def ngram_counts(df: DataFrame, col: str, keys: tuple[str, ...] = ("pair_id",)) -> DataFrame:
    """(keys, n, gram, cnt) for n = 1..4 of token array ``col``."""
    grams = F.flatten(F.transform(
        F.sequence(F.lit(1), F.lit(MAX_N)),
        lambda n: F.transform(
            F.sequence(F.lit(1), F.greatest(F.size(col) - n + 1, F.lit(1))),
            lambda i: F.struct(n.alias("n"), F.array_join(F.slice(col, i, n), " ").alias("gram")))))
    # a text shorter than n still yields one start; it is dropped here
    g = df.select(*keys, F.size(col).alias("len"), F.explode(grams).alias("g")).where(
        F.col("g.n") <= F.col("len"))
    return g.groupBy(*keys, "g.n", "g.gram").agg(F.count("*").alias("cnt"))


def bleu(pairs: DataFrame, cand_grams: DataFrame, ref_grams: DataFrame) -> DataFrame:
    """Corpus BLEU-1..4. An n-gram counts as often as the reference that has it most; the brevity penalty
    compares each candidate with the reference closest in length, the shorter of two."""
    r = ref_grams.groupBy("pair_id", "n", "gram").agg(F.max("cnt").alias("rc"))
    clipped = cand_grams.join(r, ["pair_id", "n", "gram"], "left").groupBy("n").agg(
        F.sum(F.least("cnt", F.coalesce("rc", F.lit(0)))).alias("match"), F.sum("cnt").alias("total"))
    prec = {row.n: (row.match + TINY) / (row.total + SMALL) for row in clipped.collect()}
    closest = F.array_min(F.transform("refs", lambda ref: F.struct(F.abs(F.size(ref) - F.size("cand")).alias("away"), F.size(ref).alias("len"))))
    lengths = pairs.agg(F.sum(F.size("cand")).alias("c"), F.sum(closest["len"]).alias("r")).first()
    c, rl = float(lengths.c or 0), float(lengths.r or 0)
    bp = 1.0 if c > rl else math.exp(1 - rl / max(c, SMALL))
    out = []
    logs = 0.0
    for n in range(1, MAX_N + 1):
        logs += math.log(prec.get(n, TINY / SMALL))
        out.append((f"bleu_{n}", bp * math.exp(logs / n)))
    return pairs.sparkSession.createDataFrame(out, "metric string, value double")


def _lcs_length(a: list, b: list) -> int:
    """Length of the longest common subsequence by the bit-parallel method (one big-int per row)."""
    if not a or not b:
        return 0
    masks: dict = {}
    for i, t in enumerate(a):
        masks[t] = masks.get(t, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for t in b:
        u = v & masks.get(t, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def rouge_l_batch(cand: pd.Series, refs: pd.Series) -> pd.Series:
    """ROUGE-L F (beta 1.2) of each candidate: its best precision and best recall over the references."""
    out = []
    for c, rs in zip(cand, refs):
        c, rs = list(c), [list(r) for r in rs]
        shared = [_lcs_length(c, r) for r in rs]
        if not any(shared):
            out.append(0.0)
            continue
        p, rec = max(shared) / len(c), max(n / len(r) for n, r in zip(shared, rs) if r)
        out.append(((1 + ROUGE_BETA ** 2) * p * rec) / (rec + ROUGE_BETA ** 2 * p))
    return pd.Series(out, dtype="float64")


def cider_d(pairs: DataFrame, cand_grams: DataFrame, ref_grams: DataFrame) -> DataFrame:
    """Per pair CIDEr-D: tf-idf n-gram vectors (document frequency over the pairs' references), candidate
    weights clipped at the reference's, cosine per n, Gaussian length penalty, mean over n and references, x10."""
    docs = pairs.count()
    log_docs = math.log(max(docs, 1))
    df_ = ref_grams.select("pair_id", "n", "gram").distinct().groupBy("n", "gram").agg(F.count("*").alias("df"))

    def weight(df):
        return F.col("cnt") * (F.lit(log_docs) - F.log(F.greatest(df.cast("double"), F.lit(1.0))))

    rv = ref_grams.join(df_, ["n", "gram"]).select("pair_id", "ref", "n", "gram", weight(F.col("df")).alias("wr"))
    cv = cand_grams.join(df_, ["n", "gram"], "left").select("pair_id", "n", "gram", weight(F.coalesce("df", F.lit(0))).alias("wc"))
    norm_c = cv.groupBy("pair_id", "n").agg(F.sqrt(F.sum(F.col("wc") ** 2)).alias("nc"))
    norm_r = rv.groupBy("pair_id", "ref", "n").agg(F.sqrt(F.sum(F.col("wr") ** 2)).alias("nr"))
    dot = cv.join(rv, ["pair_id", "n", "gram"]).groupBy("pair_id", "ref", "n").agg(F.sum(F.least("wc", "wr") * F.col("wr")).alias("dot"))
    sums = norm_r.join(norm_c, ["pair_id", "n"]).join(dot, ["pair_id", "ref", "n"]).where("nc > 0 AND nr > 0").groupBy("pair_id", "ref").agg(
        F.sum(F.col("dot") / (F.col("nc") * F.col("nr"))).alias("s"))
    lens = pairs.select("pair_id", F.size("cand").alias("len"), F.posexplode("refs").alias("ref", "words"))
    delta = (F.col("len") - F.size("words")).cast("double")
    return lens.withColumn("delta", delta).join(sums, ["pair_id", "ref"], "left").groupBy("pair_id").agg(
        F.avg(F.coalesce("s", F.lit(0.0)) / MAX_N * F.exp(-(F.col("delta") ** 2) / (2 * CIDER_SIGMA ** 2)) * 10).alias("cider"))


def caption_metrics(pairs: DataFrame) -> DataFrame:
    """(metric, value): corpus BLEU-1..4, mean ROUGE-L F and mean CIDEr-D over all pairs.

    N-grams take far more room than their texts. They are stored as tables, whose size is known, so that a join
    doesn't broadcast them for being taken as small as the texts.
    """
    pairs = written(pairs)
    cand_grams = written(ngram_counts(pairs, "cand"))
    ref_grams = written(ngram_counts(pairs.select("pair_id", F.posexplode("refs").alias("ref", "words")), "words", ("pair_id", "ref")))
    b = bleu(pairs, cand_grams, ref_grams)
    rouge_l_f = pandas_udf(rouge_l_batch, "double")
    rouge = pairs.agg(F.avg(rouge_l_f("cand", "refs")).alias("value")).select(F.lit("rouge_l").alias("metric"), "value")
    cider = cider_d(pairs, cand_grams, ref_grams).agg(F.avg("cider").alias("value")).select(
        F.lit("cider_d").alias("metric"), "value")
    return b.unionByName(rouge).unionByName(cider)


def caption_text_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """BLEU, ROUGE-L and CIDEr-D of the generated captions against their reference texts."""
    return caption_metrics(caption_pairs(read_table(spark, folder, "captions")))
