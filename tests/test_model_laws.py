"""Vector, click-model and log-report jobs against plain Python over the same tables."""

import math
from collections import Counter

import numpy as np
import pytest

from adrec.plans import ctr, evaluation, reports, samples
from adrec.sources.tables import read_table


@pytest.fixture(scope="module")
def embedded(spark, folder):
    rows = sorted(spark.read.parquet(f"{folder}/embeddings.parquet").where("embedding IS NOT NULL").collect(), key=lambda r: r.vec_id)
    x = np.array([r.embedding for r in rows], dtype=float)
    return [r.vec_id for r in rows], [r.label for r in rows], x, x / np.linalg.norm(x, axis=1, keepdims=True)


def neighbours(embedded, k):
    ids, _, _, unit = embedded
    s = np.round(unit @ unit.T, 12)
    np.fill_diagonal(s, -np.inf)
    return s, [sorted(range(len(ids)), key=lambda j: (-s[i, j], ids[j]))[:k] for i in range(len(ids))]


def test_histogram_auc_is_close_to_the_exact_one(spark, folder):
    assert evaluation.auc_histogram(spark, folder).first().auc == pytest.approx(evaluation.auc_exact(spark, folder).first().auc, abs=1e-4)


@pytest.mark.parametrize("model", [ctr.ctr_logistic_model, ctr.ctr_factorization_model])
def test_click_models_keep_their_bounds(spark, folder, model):
    scored = model(spark, folder).cache()
    labelled = ctr.labelled_features(read_table(spark, folder, "impressions"), read_table(spark, folder, "conversions"))
    assert scored.count() == labelled.where(labelled.log_hour >= "2026030600").count() and scored.where("p < 0 OR p > 1").count() == 0
    report = ctr.model_report(scored).first()
    baseline = ctr.auc_exact(ctr.unit_rate_baseline(labelled)).first().auc
    assert report.auc >= baseline - 0.01 and 0.8 <= report.calibration <= 1.25


def test_rows_are_labelled_once_for_training_and_scoring(spark, tmp_path):
    made = spark.sparkContext.accumulator(0)

    def count(batches):
        for b in batches:
            made.add(len(b))
            yield b

    rows = [(f"r{i}", f"c{i % 3}", "2026030600" if i % 4 == 0 else "2026030500", i % 5 == 0, *(f"{c}{i % 7}" for c in ctr.FEATURES)) for i in range(80)]
    table = spark.createDataFrame(rows, ["request_id", "campaign_id", "log_hour", "click_label", *ctr.FEATURES])
    scored = ctr.fit_and_score(table.mapInPandas(count, table.schema), ctr.logistic_pipeline(bits=8), str(tmp_path / "model"))
    assert scored.count() == 20 and made.value == 80


def test_missing_words_are_counted_at_every_stage(spark, folder):
    stages = {"raw": spark.read.parquet(f"{folder}/impressions.parquet").collect(), "joined": samples.hourly_impression_samples(spark, folder).collect()}
    got = {(r.stage, r.column_name, r.sentinel): (r["count"], r.rows) for r in samples.sentinel_stage_report(spark, folder).collect()}
    assert {k[0] for k in got} == {"raw", "deduped", "joined"}
    for (stage, column, word), count in got.items():
        if stage in stages:
            assert count == (sum(r[column] == word for r in stages[stage]), len(stages[stage]))
    keys = {(r.request_id, r.campaign_id) for r in stages["raw"]}
    assert got["deduped", "ad_type", "0"][1] == len(keys) and len({k[1] for k in got if k[0] == "raw"}) == 20


# made-up log rows for the reports below
IMPRESSIONS = [("r1", "c1", "u1", "explore_a", "2.0", "x"), ("r1", "c1", "u1", "explore_a", "2.0", "x"), ("r2", "c1", "u1", "ranker", "1.0", "x"),
               ("r3", "c2", "u1", "fallback", "bad", "x"), ("r4", "c2", "u2", "ranker", "4.0", "y")]
EVENTS = [("r1", "c1", "Click", "[1,usd,cpc,2]"), ("r2", "c1", "install", "[]"), ("r3", "c2", "click", "[3,usd,cpc,2]"), ("r9", "c2", "click", "[]")]


@pytest.fixture(scope="module")
def logs(spark, folder):
    imps = read_table(spark, folder, "impressions")
    rows = [{c: "0" for c in imps.columns} | {"request_id": r, "campaign_id": c, "unit_id": u, "strategy": s, "price": p, "log_hour": "2026030101",
                                              "ext_stats": f'{{"crt":[{{"type":50002,"id":"{k}"}}]}}'} for r, c, u, s, p, k in IMPRESSIONS]
    events = [(r, c, e, None, "2026030101", b) for r, c, e, b in EVENTS]
    return spark.createDataFrame(rows, imps.schema), spark.createDataFrame(events, read_table(spark, folder, "conversions").schema)


def test_recall_and_hits_by_kind_of_strategy(logs):
    got = {(r.level, r.unit_id, r.campaign_id): tuple(r)[3:] for r in reports.recall_hit_counts(*logs).collect()}
    assert got == {("unit", "u1", None): (2, 2, 1, 0), ("unit", "u2", None): (0, 0, 1, 0), ("unit_campaign", "u1", "c1"): (1, 1, 1, 0),
                   ("unit_campaign", "u1", "c2"): (1, 1, 0, 0), ("unit_campaign", "u2", "c2"): (0, 0, 1, 0)}


def test_revenue_of_creative_groups(logs):
    got = {r.group_id: tuple(r)[1:] for r in reports.creative_group_coverage(*logs, min_impressions=1).collect()}
    assert got == {"x": (2, 3, 1, 3.0, 2 / 3, 3 / 7), "y": (1, 1, 0, 4.0, 2 / 3, 3 / 7)}


def test_best_bid_earns_most_under_the_fitted_curve(spark, folder):
    for r in reports.bid_profit_optimum(spark, folder).collect():
        def profit(bid):
            return (r.cpm - bid) / (1 + math.exp(-((r.a or 0) * bid + (r.b or 0))))
        assert r.best_profit == pytest.approx(profit(r.best_bid)) and r.best_profit >= max(profit(r.cpm * g / 200) for g in range(1, 201)) - 1e-12
    assert Counter(r.model for r in reports.bid_profit_optimum(spark, folder).collect())
