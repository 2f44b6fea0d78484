"""Blend, text rows and multi-label metrics against brute-force Python on small built rows."""

import random
import statistics

import pytest
from pyspark.sql import types as T

from adrec.plans import predictions as P

PRED = [  # (id, class, score), with a tie and an id without any true class
    (1, 0, 0.9), (1, 1, 0.5), (1, 2, 0.5), (2, 1, 0.8), (2, 0, 0.1), (3, 2, 0.7), (3, 0, 0.6),
    (4, 1, 0.3),
]
TRUTH = [(1, 1), (1, 2), (2, 1), (3, 0), (3, 0)]


def _brute(pred, truth, k=20):
    t = {}
    for i, c in truth:
        t.setdefault(i, set()).add(c)
    by_id = {}
    for i, c, s in pred:
        if i in t:
            by_id.setdefault(i, []).append((s, c))
    tops = {i: sorted(v, key=lambda x: (-x[0], x[1]))[:k] for i, v in by_id.items()}
    ids = len(t)
    hit1 = sum(1 for i, v in tops.items() if v[0][1] in t[i]) / ids
    perr = sum(sum(1 for _, c in v[:len(t[i])] if c in t[i]) / len(t[i]) for i, v in tops.items()) / ids
    pooled = sorted(((s, i, c) for i, v in tops.items() for s, c in v), key=lambda x: (-x[0], x[1], x[2]))
    hits, acc = 0, 0.0
    for pos, (s, i, c) in enumerate(pooled, 1):
        if c in t[i]:
            hits += 1
            acc += hits / pos
    gap = acc / sum(len(v) for v in t.values())
    aps = {}
    for cls in {c for v in t.values() for c in v}:
        rows = sorted(((s, i) for i, c, s in pred if c == cls and i in t), key=lambda x: (-x[0], x[1]))
        hits, acc = 0, 0.0
        for pos, (s, i) in enumerate(rows, 1):
            if cls in t[i]:
                hits += 1
                acc += hits / pos
        aps[cls] = acc / sum(1 for v in t.values() if cls in v)
    return hit1, perr, gap, aps


def test_multilabel_metrics_match_brute_force(spark):
    other = [(i, c, 1 - s) for i, c, s in PRED]
    pred = spark.createDataFrame([(m, *r) for m, rows in (("a", PRED), ("b", other)) for r in rows], "model string, id int, class int, score double")
    truth = spark.createDataFrame(TRUTH, "id int, class int")
    got = {(r.model, r.metric, r["class"]): r.value for r in P.multilabel_metrics(pred, truth).collect()}
    for model, rows in (("a", PRED), ("b", other)):
        hit1, perr, gap, aps = _brute(rows, TRUTH)
        assert got[(model, "hit_at_one", None)] == pytest.approx(hit1)
        assert got[(model, "perr", None)] == pytest.approx(perr)
        assert got[(model, "gap", None)] == pytest.approx(gap)
        for c, ap in aps.items():
            assert got[(model, "average_precision", c)] == pytest.approx(ap)
        assert got[(model, "map", None)] == pytest.approx(sum(aps.values()) / len(aps))


def _brute_curve(scores, true, precision=0.5):
    """(aupr, auc, recall) of a class from the score of every id and the ids that have it."""
    points, area, best = [(0.0, 1.0)], 0.0, 0.0
    for cut in sorted(set(scores.values()), reverse=True):
        said = {i for i, s in scores.items() if s >= cut}
        points.append((len(said & true) / len(true), len(said & true) / len(said)))
        best = max(best, points[-1][0]) if points[-1][1] >= precision else best
    for (r0, p0), (r1, p1) in zip(points, points[1:]):
        area += (r1 - r0) * (p0 + p1) / 2
    others = set(scores) - true
    wins = sum((scores[i] > scores[j]) + (scores[i] == scores[j]) / 2 for i in true for j in others)
    return area, wins / len(true) / len(others) if others else None, best


def test_class_curves_match_brute_force(spark):
    rng = random.Random(4)
    scores = {(m, i, c): rng.choice([0.0, 0.1, 0.5, 0.5001, 0.9]) for m in "ab" for i in range(40) for c in range(5) if rng.random() < 0.6}
    truth = [(i, c) for i in range(35) for c in range(6) if rng.random() < 0.3 or c == 0]
    rows = [(*k, s) for k, s in scores.items() if k[0] == "a" or k[1] < 9]
    got = {(r.model, r.scope, r.class_index): tuple(r)[3:] for r in P.class_curves(
        spark.createDataFrame(rows, "model string, id int, class int, score double"), spark.createDataFrame(truth, "id int, class int")).collect()}
    count = 0
    for model in "ab":
        ids = {i for m, i, *_ in rows if m == model} & {i for i, _ in truth}
        curves = []
        for c in {c for i, c in truth if i in ids}:
            want = _brute_curve({i: scores.get((model, i, c), 0.0) for i in ids}, {i for i in ids if (i, c) in truth})
            assert got[model, "class", c] == pytest.approx(want)
            curves.append(want)
        for scope, of in (("mean", statistics.fmean), ("median", statistics.median), ("variance", statistics.pvariance)):
            assert got[model, scope, -1] == pytest.approx(tuple(of([v for v in column if v is not None]) for column in zip(*curves)))
        assert got[model, "class", 0][1] is None
        count += len(curves) + 3
    assert count == len(got)


def test_queries_read_the_video_tables(spark, folder):
    videos = spark.read.parquet(f"{folder}/video_scores.parquet").where("size(scores) = size(class_indexes) AND size(scores) > 0")
    lines = P.video_predictions_to_rows(spark, folder).collect()
    assert len(lines) == videos.select("video_id").distinct().count()
    assert all(1 <= len(r.line.partition(",")[2].split()) // 2 <= 20 for r in lines)
    models = {r.model for r in P.multilabel_prediction_metrics(spark, folder).collect()}
    assert models == {r.model for r in videos.select("model").distinct().collect()}


def test_blend_is_weighted_mean_with_missing_as_zero(spark):
    rows = [("a", 1, 0, 0.8), ("a", 1, 1, 0.2), ("b", 1, 0, 0.4), ("b", 1, 2, 1.0), ("c", 1, 0, 5.0)]
    df = spark.createDataFrame(rows, "model string, id int, class int, score double")
    got = {(r.id, r["class"]): r.score for r in P.blend(df, {"a": 3.0, "b": 1.0}, k=2).collect()}
    assert got == pytest.approx({(1, 0): (3 * 0.8 + 0.4) / 4, (1, 2): 1.0 / 4})


def test_prediction_rows_format_and_length_check(spark):
    schema = T.StructType([T.StructField("id", T.LongType()),
                           T.StructField("class_indexes", T.ArrayType(T.IntegerType())),
                           T.StructField("predictions", T.ArrayType(T.DoubleType()))])
    ok = spark.createDataFrame([(7, [3, 1], [0.5, 0.25]), (8, [], [])], schema)
    lines = sorted(r.line for r in P.predictions_to_rows(ok, places=2).collect())
    assert lines == ["7,3 0.50 1 0.25", "8,"]
    bad = spark.createDataFrame([(9, [1, 2], [0.5])], schema)
    with pytest.raises(Exception):
        P.predictions_to_rows(bad).collect()


def test_f1_report_matches_brute_force(spark):
    # every model's cells as above, moved around the threshold; model b scores fewer ids
    scores = [("a", *r) for r in PRED] + [("b", i, c, 1 - s) for i, c, s in PRED if i < 3] + [("a", 1, c, 0.6) for c in (5, 6)]
    got = {(r.model, r.rule, r.scope, r.class_index): r for r in P.f1_report(
        spark.createDataFrame(scores, "model string, id int, class int, score double"), spark.createDataFrame(TRUTH, "id int, class int")).collect()}
    seen = 0
    for model in "ab":
        ids = {i for m, i, _, _ in scores if m == model} & {i for i, _ in TRUTH}
        true = {t for t in TRUTH if t[0] in ids}
        for rule, most in (("threshold", 99), ("top3", 3)):
            said = set()
            for i in ids:
                best = sorted((-s, c) for m, j, c, s in scores if (m, j) == (model, i))[:most]
                said |= {(i, c) for s, c in best if -s >= 0.5}
            parts = []
            for c in {c for _, c in said | true}:
                n, p, a = len({x for x in said & true if x[1] == c}), len({x for x in said if x[1] == c}), len({x for x in true if x[1] == c})
                r = got[model, rule, "class", c]
                assert (r.hits, r.predicted, r.actual) == (n, p, a)
                parts += [(n / p if p else 0, n / a)] if a else []
                seen += 1
            micro, macro = got[model, rule, "micro", -1], got[model, rule, "macro", -1]
            assert (micro.hits, micro.predicted, micro.actual) == (len(said & true), len(said), len(true))
            assert micro.f1 == pytest.approx(2 * len(said & true) / (len(said) + len(true)))
            assert (macro.precision, macro.recall) == pytest.approx(tuple(sum(x) / len(parts) for x in zip(*parts)))
            seen += 2
    assert seen == len(got)
