import random
import zlib

from pyspark.sql import functions as F

from adrec.llm import toxicity

# made-up insults; a toxic text holds one or two of them
INSULTS = ["blorfhead", "blorfheads", "zinkwit", "zinkwits", "grumpling", "snarkoid"]


def texts(n, seed):
    rng = random.Random(seed)
    out = []
    for i in range(n):
        toxic = i % 4 == 0
        words = [f"w{rng.randrange(300)}" for _ in range(rng.randint(5, 60))]
        for _ in range(rng.randint(1, 2) if toxic else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        out.append((seed * 10_000 + i, " ".join(words), int(toxic)))
    return out


def test_held_out_texts_are_told_apart(spark):
    known, new = texts(1200, 1), texts(400, 2)
    docs = spark.createDataFrame([r[:2] for r in known], "doc_id long, text string")
    labels = spark.createDataFrame([(i, t) for i, _, t in known] + [(None, 1), (5, None)], "doc_id long, toxic int")
    model = toxicity.fit(toxicity.fit_rows(docs, labels, F.lit(True)))
    odd = [(1, None), (2, ""), (None, "w1"), (3, "zinkwit " * 100_000), (3, "zinkwit " * 100_000)]
    rows = [(i, t, "x", 9) for i, t, _ in new] + [(*r, None, 9) for r in odd]
    scored = toxicity.score(spark.createDataFrame(rows, "doc_id long, text string, toxic string, score int"), model)
    assert scored.columns == ["doc_id", "text", "toxic", "score"]
    found = scored.collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    truth = {i: t for i, _, t in new}
    right = [(r.score >= toxicity.PREDICT_AT) == bool(truth[r.doc_id]) for r in found if r.doc_id in truth]
    assert sum(right) >= 0.97 * len(right)
    assert all(r.score >= toxicity.PREDICT_AT for r in found if r.doc_id == 3)
    assert all(r.score < 0.5 for r in found if r.doc_id in (1, 2, None))


def test_without_labels_all_score_alike(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    model = toxicity.fit(toxicity.fit_rows(docs, spark.createDataFrame([], "doc_id long, toxic int"), F.lit(True)))
    assert len({r.score for r in toxicity.score(docs, model).collect()}) == 1
    assert toxicity.score(docs.limit(0), model).count() == 0


def test_insults_that_share_one_document_all_vote(spark):
    # made-up insults; the first text by hash holds all of them
    insults = [f"{a}{b}blorf" for a in ("zink", "grum", "snar") for b in "aeiou"]
    rows = [(" ".join(insults), True, -(1 << 62))] + [(f"w{k} {insult}", True, (i * 20 + k) << 30) for i, insult in enumerate(insults) for k in range(20)]
    rows += [(f"w{i % 20} w{i % 7}", False, (1 << 50) + (i << 30)) for i in range(900)]
    lexicon = toxicity.choose_lexicon(spark.createDataFrame(rows, "text string, toxic boolean, row long"))
    assert set(insults) <= set(lexicon)


def test_every_third_document_is_held_out(spark, folder):
    found = toxicity.document_toxicity(spark, folder).select("doc_id", "held_out", "score", "predicted").collect()
    assert len(found) == toxicity.words.documents(spark, folder).count()
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in found)
    assert all(r.predicted == (r.score >= toxicity.PREDICT_AT) for r in found)
