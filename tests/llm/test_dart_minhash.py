import random
from collections import Counter

import numpy as np
import pyarrow as pa
from brute import by_id, plain_words

from adrec.llm import dart_minhash


def shingles(text):
    w = plain_words((text or "").lower())
    return Counter(tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))) if w else Counter()


def similarity(a, b):
    return sum((a & b).values()) / max(1, sum((a | b).values()))


def components(rows):
    """(doc_id, component) from comparing all pairs."""
    sets = {i: shingles(text) for i, text in rows if i is not None}
    of = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            if i < j and similarity(sets[i], sets[j]) >= 0.8:
                old, new = max(of[i], of[j]), min(of[i], of[j])
                of = {k: new if c == old else c for k, c in of.items()}
    return of


def changed(rng, words, places):
    words = list(words)
    for p in places:
        words[p] = f"new{rng.randrange(10 ** 9)}"
    return " ".join(words)


def test_components_equal_comparing_all_pairs(spark):
    rng = random.Random(5)
    rows = []
    for group in range(12):
        base = [f"w{rng.randrange(10 ** 6)}" for _ in range(120)]
        # one large group whose members differ pair by pair, and small ones
        for _ in range(50 if group == 0 else rng.randint(1, 4)):
            rows.append((len(rows), changed(rng, base, rng.sample(range(120), rng.randint(0, 1)))))
        rows.append((len(rows), changed(rng, base, range(0, 120, 6))))
    want = components(rows)
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, bucket string")
    found = dart_minhash.near_duplicates(docs).collect()
    assert {r.doc_id: r.component for r in found} == want and len(found) == len(rows)
    assert all(r.kept == (r.doc_id == r.component) for r in found)


def test_pairs_in_a_large_family_of_less_similar_texts(spark):
    """Any two texts are at 0.79, just too far apart; 40 pairs begin their own part alike and are at 0.81."""
    rng = random.Random(11)
    shared = [f"w{i}" for i in range(204)]
    own = [[f"o{i}x{k}" for k in range(27)] for i in range(300)]
    for i in range(0, 80, 2):
        own[i + 1][:3] = own[i][:3]
    ids = rng.sample(range(1000), len(own))
    docs = spark.createDataFrame([(i, " ".join(shared + o)) for i, o in zip(ids, own)], "doc_id long, text string")
    want = {i: i for i in ids} | {i: min(a, b) for a, b in zip(ids[0:80:2], ids[1:80:2]) for i in (a, b)}
    assert similarity(shingles(" ".join(shared + own[0])), shingles(" ".join(shared + own[1]))) >= 0.8
    assert similarity(shingles(" ".join(shared + own[0])), shingles(" ".join(shared + own[2]))) < 0.8
    assert {r.doc_id: r.component for r in dart_minhash.near_duplicates(docs).collect()} == want


def test_odd_rows(spark):
    text = " ".join(f"w{i}" for i in range(60))
    rows = [(3, text), (1, text.upper()), (1, text.upper()), (None, text), (None, "alone"), (4, None), (5, ""), (6, " \n"), (7, "a b"), (8, "A  b")]
    found = dart_minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert by_id((r.doc_id, r.component, r.kept) for r in found) == by_id([
        (3, 1, False), (1, 1, True), (1, 1, True), (None, 1, False), (None, None, False), (4, 4, True), (5, 4, False), (6, 6, True),
        (7, 7, True), (8, 7, False)])
    assert dart_minhash.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_signatures_agree_as_often_as_texts_are_similar():
    rng = random.Random(2)
    words = [f"w{i}" for i in range(200)]
    texts = [" ".join(words), changed(rng, words, [40, 90, 150]), " ".join(words[:100] * 2)]
    signature = dart_minhash.dart_signatures(*dart_minhash.shingles(pa.array(texts)), 4000)
    sets = [shingles(t) for t in texts]
    for a, b in ((0, 1), (0, 2), (1, 2)):
        assert abs(np.mean(signature[a] == signature[b]) - similarity(sets[a], sets[b])) < 0.04
