"""Evaluation jobs over the scored candidate table (user, item, score, label)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adrec.operators import metrics as M
from adrec.sources.tables import read_table


def _scored(spark, folder):
    return read_table(spark, folder, "scored_items")


def topk_ranking_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.topk_metrics(_scored(spark, folder))


def single_target_rank_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return M.rank_metrics(M.single_target_ranks(_scored(spark, folder)))


def gauc(spark: SparkSession, folder: str) -> DataFrame:
    return M.gauc(_scored(spark, folder))


def auc_exact(spark: SparkSession, folder: str) -> DataFrame:
    return M.auc_exact(_scored(spark, folder))


def auc_histogram(spark: SparkSession, folder: str) -> DataFrame:
    from pyspark.sql import functions as F

    # parts stand for hour-sized slices of a log: histograms are built per part and summed
    return M.auc_binned(_scored(spark, folder), part=F.pmod(F.xxhash64("user_id"), F.lit(24)))


def calibration_logloss(spark: SparkSession, folder: str) -> DataFrame:
    return M.calibration_logloss(_scored(spark, folder))


def rectified_calibration(spark: SparkSession, folder: str) -> DataFrame:
    return M.rectified_calibration(_scored(spark, folder))


def threshold_classification_report(spark: SparkSession, folder: str) -> DataFrame:
    return M.threshold_report(_scored(spark, folder))


def best_threshold_accuracy_f1(spark: SparkSession, folder: str) -> DataFrame:
    return M.best_threshold(_scored(spark, folder))


def rating_error(spark: SparkSession, folder: str) -> DataFrame:
    return M.rating_error(_scored(spark, folder))


_RANKED = """
SELECT user_id, label, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) AS r,
  sum(label) OVER (PARTITION BY user_id) AS m
FROM scored_items
"""

TOPK_METRICS_SQL = f"""
WITH r AS ({_RANKED}),
c AS (SELECT *, sum(label) OVER (PARTITION BY user_id ORDER BY r ROWS UNBOUNDED PRECEDING) AS ch FROM r WHERE m > 0),
k AS (SELECT unnest([5, 10, 20]) AS k),
u AS (
  SELECT k.k, c.user_id, max(c.m) AS m,
    sum(CASE WHEN c.r <= k.k THEN c.label ELSE 0 END) AS hits,
    min(CASE WHEN c.r <= k.k AND c.label = 1 THEN c.r END) AS first_r,
    sum(CASE WHEN c.r <= k.k AND c.label = 1 THEN c.ch / c.r ELSE 0 END) AS ap,
    sum(CASE WHEN c.r <= k.k AND c.label = 1 THEN 1 / log2(c.r + 1) ELSE 0 END) AS dcg
  FROM c, k GROUP BY 1, 2)
SELECT CAST(k AS INT) AS k, avg(CASE WHEN hits > 0 THEN 1.0 ELSE 0.0 END) AS hit,
  avg(coalesce(1.0 / first_r, 0)) AS mrr, avg(ap / least(m, k)) AS map, avg(hits / m) AS recall,
  avg(dcg / (SELECT sum(1 / log2(i + 1)) FROM range(1, CAST(least(m, k) AS BIGINT) + 1) t(i))) AS ndcg,
  avg(hits / k) AS precision, count(*) AS users
FROM u GROUP BY k
"""

SINGLE_TARGET_SQL = """
WITH one AS (SELECT user_id FROM scored_items GROUP BY 1 HAVING sum(label) = 1),
r AS (SELECT user_id, label, row_number() OVER (PARTITION BY user_id ORDER BY score DESC, item_id) - 1 AS r
      FROM scored_items WHERE user_id IN (SELECT user_id FROM one)),
p AS (SELECT user_id, r FROM r WHERE label = 1),
k AS (SELECT unnest([5, 10]) AS k)
SELECT CAST(k AS INT) AS k, avg(CASE WHEN r < k THEN 1.0 ELSE 0.0 END) AS hit,
  avg(CASE WHEN r < k THEN 1 / log2(r + 2) ELSE 0 END) AS ndcg, avg(1 / (r + 1)) AS mrr, count(*) AS users
FROM p, k GROUP BY k
"""

GAUC_SQL = """
WITH r AS (SELECT user_id, label, rank() OVER (PARTITION BY user_id ORDER BY score)
             + (count(*) OVER (PARTITION BY user_id, score) - 1) / 2.0 AS ar FROM scored_items),
u AS (SELECT user_id, sum(label) AS m, sum(1 - label) AS n, sum(CASE WHEN label = 1 THEN ar ELSE 0 END) AS s FROM r GROUP BY 1)
SELECT sum(m * (s - m * (m + 1) / 2) / (m * n)) / sum(m) AS gauc, count(*) AS users FROM u WHERE m > 0 AND n > 0
"""

AUC_EXACT_SQL = """
WITH r AS (SELECT label, rank() OVER (ORDER BY score) + (count(*) OVER (PARTITION BY score) - 1) / 2.0 AS ar FROM scored_items),
t AS (SELECT sum(label) AS p, sum(1 - label) AS n, sum(CASE WHEN label = 1 THEN ar ELSE 0 END) AS s FROM r)
SELECT CASE WHEN p > 0 AND n > 0 THEN (s - p * (p + 1) / 2) / (p * n) END AS auc, CAST(p AS BIGINT) AS positives,
  CAST(n AS BIGINT) AS negatives FROM t
"""

CALIBRATION_SQL = """
SELECT CASE WHEN sum(label) > 0 THEN sum(score) / sum(label) END AS pcoc,
  avg(-(label * ln(least(greatest(score, 1e-15), 1 - 1e-15)) + (1 - label) * ln(1 - least(greatest(score, 1e-15), 1 - 1e-15)))) AS logloss,
  count(*) AS rows FROM scored_items
"""

RECTIFIED_SQL = """
WITH q AS (SELECT score / (score + (1 - score) / 0.1) AS q, label FROM scored_items)
SELECT sqrt(avg((q - label) ^ 2)) AS rmse, CASE WHEN sum(label) > 0 THEN sum(q) / sum(label) END AS pcoc FROM q
"""

THRESHOLD_SQL = """
WITH c AS (
  SELECT t AS threshold, count(*) FILTER (WHERE score > t AND label = 1) AS tp, count(*) FILTER (WHERE score > t AND label = 0) AS fp,
    count(*) FILTER (WHERE score <= t AND label = 1) AS fn, count(*) FILTER (WHERE score <= t AND label = 0) AS tn
  FROM scored_items, (SELECT CAST(unnest([0.3, 0.5, 0.7]) AS DOUBLE) AS t) GROUP BY t)
SELECT threshold, tp, fp, fn, tn, (tp + tn) / (tp + fp + fn + tn) AS accuracy,
  CASE WHEN tp + fp = 0 THEN 'nan'::DOUBLE ELSE tp / (tp + fp) END AS precision,
  CASE WHEN tp + fn = 0 THEN 'nan'::DOUBLE ELSE tp / (tp + fn) END AS recall,
  CASE WHEN tp + fp = 0 OR tp + fn = 0 THEN 'nan'::DOUBLE WHEN tp = 0 THEN 'nan'::DOUBLE ELSE 2 * tp / (2 * tp + fp + fn) END AS f1
FROM c
"""

BEST_THRESHOLD_SQL = """
WITH h AS (SELECT score AS s, sum(label) AS pos, sum(1 - label) AS neg FROM scored_items GROUP BY 1),
c AS (SELECT s, sum(pos) OVER w AS tp, sum(neg) OVER w AS fp, lead(s) OVER (ORDER BY s DESC) AS s_next,
        row_number() OVER (ORDER BY s DESC) AS i
      FROM h WINDOW w AS (ORDER BY s DESC ROWS UNBOUNDED PRECEDING)),
t AS (SELECT sum(pos) AS p, sum(neg) AS n FROM h),
x AS (SELECT i, (tp + (n - fp)) / (p + n) AS acc,
        CASE WHEN tp / (tp + fp) + tp / p > 0 THEN 2 * (tp / (tp + fp)) * (tp / p) / (tp / (tp + fp) + tp / p) ELSE 0 END AS f1,
        (s + s_next) / 2 AS thr FROM c, t WHERE s_next IS NOT NULL)
SELECT (SELECT acc FROM x ORDER BY acc DESC, i LIMIT 1) AS best_accuracy,
  (SELECT thr FROM x ORDER BY acc DESC, i LIMIT 1) AS accuracy_threshold,
  (SELECT f1 FROM x ORDER BY f1 DESC, i LIMIT 1) AS best_f1,
  (SELECT thr FROM x ORDER BY f1 DESC, i LIMIT 1) AS f1_threshold
"""

RATING_ERROR_SQL = "SELECT sqrt(avg((score - label) ^ 2)) AS rmse, avg(abs(score - label)) AS mae FROM scored_items"
