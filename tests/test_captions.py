"""Caption metrics against brute-force Python on small built texts."""

import math
import random
from collections import Counter

import pytest

from adrec.plans import captions as C

# Made-up texts for the test, including an empty reply and a reply shorter than four words.
PAIRS = [
    ("the cat sat on the mat", ["the cat is on the mat", "there is a cat on the mat the mat"]),
    ("a b c d e f g", ["a b c x e f"]),
    ("hello", ["hello there my friend", "", "friend"]),
    ("", ["nothing matches"]),
    ("the the the the", ["the cat", "the the", "a dog and the cat"]),
]


def _toks(s):
    return s.split()


def _grams(t, n):
    return Counter(" ".join(t[i:i + n]) for i in range(len(t) - n + 1))


def _lcs_dp(a, b):
    d = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i in range(1, len(a) + 1):
        for j in range(1, len(b) + 1):
            d[i][j] = d[i - 1][j - 1] + 1 if a[i - 1] == b[j - 1] else max(d[i - 1][j], d[i][j - 1])
    return d[-1][-1]


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(5)
    for _ in range(300):
        a = [rng.choice("abcd") for _ in range(rng.randint(0, 70))]
        b = [rng.choice("abcd") for _ in range(rng.randint(0, 70))]
        assert C._lcs_length(a, b) == _lcs_dp(a, b)


def _brute(pairs):
    toks = [(_toks(c), [_toks(r) for r in rs]) for c, rs in pairs]
    out = {}
    logs = 0.0
    clen = sum(len(c) for c, _ in toks)
    rlen = sum(min((abs(len(r) - len(c)), len(r)) for r in rs)[1] for c, rs in toks)
    bp = 1.0 if clen > rlen else math.exp(1 - rlen / clen)
    for n in range(1, 5):
        m = sum(min(v, max(_grams(r, n)[g] for r in rs)) for c, rs in toks for g, v in _grams(c, n).items())
        t = sum(max(len(c) - n + 1, 0) for c, _ in toks)
        logs += math.log((m + 1e-15) / (t + 1e-9))
        out[f"bleu_{n}"] = bp * math.exp(logs / n)
    rouge = []
    for c, rs in toks:
        p = max(_lcs_dp(c, r) / len(c) if c else 0 for r in rs)
        rc = max(_lcs_dp(c, r) / len(r) if r else 0 for r in rs)
        rouge.append((1 + 1.2 ** 2) * p * rc / (rc + 1.2 ** 2 * p) if p else 0.0)
    out["rouge_l"] = sum(rouge) / len(rouge)
    docs = len(toks)
    dfs = [Counter(g for _, rs in toks for g in {g for r in rs for g in _grams(r, n)}) for n in range(1, 5)]

    def vec(t, n):
        return {g: v * (math.log(docs) - math.log(max(dfs[n - 1].get(g, 0), 1))) for g, v in _grams(t, n).items()}

    cider = []
    for c, rs in toks:
        each = []
        for r in rs:
            s = 0.0
            for n in range(1, 5):
                vc, vr = vec(c, n), vec(r, n)
                nc = math.sqrt(sum(x * x for x in vc.values()))
                nr = math.sqrt(sum(x * x for x in vr.values()))
                if nc > 0 and nr > 0:
                    s += sum(min(vc[g], vr[g]) * vr[g] for g in vc if g in vr) / (nc * nr)
            each.append(s / 4 * math.exp(-((len(c) - len(r)) ** 2) / (2 * 36.0)) * 10)
        cider.append(sum(each) / len(each))
    out["cider_d"] = sum(cider) / len(cider)
    return out


def test_caption_metrics_match_brute_force(spark):
    rows = [(i, c.upper(), rs) for i, (c, rs) in enumerate(PAIRS)] + [(99, "no reference", [])]
    captions = spark.createDataFrame(rows, "caption_id long, candidate string, reference_texts array<string>")
    got = {r.metric: r.value for r in C.caption_metrics(C.caption_pairs(captions)).collect()}
    want = _brute(PAIRS)
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-12), k


def test_many_ngrams_are_not_broadcast(spark, tmp_path, monkeypatch):
    """The texts are below the limit of a broadcast, their n-grams far above it."""
    rng = random.Random(2)
    text = lambda: " ".join(rng.choice("abcdefghijklmnopqrst") for _ in range(30))
    rows = [(i, text(), [text(), text()]) for i in range(1500)]
    spark.createDataFrame(rows, "caption_id long, candidate string, reference_texts array<string>").coalesce(1).write.parquet(str(tmp_path / "captions.parquet"))
    plans = []
    cider_d = C.cider_d

    def kept(*tables):
        plans.append(cider_d(*tables))
        return plans[-1]
    monkeypatch.setattr(C, "cider_d", kept)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "200000")
    try:
        C.caption_text_metrics(spark, str(tmp_path))
        plan = plans[0]._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "SortMergeJoin" in plan and "BroadcastExchange" not in plan
