"""Class-score predictions: blending models, flattening to text rows, and multi-label metrics.

Predictions are kept in long form ``(id, class, score)`` so every step is a grouping or a join:
a video (or user) with very many classes is spread over tasks like any other key. Orders over
the whole prediction set (global average precision, per-class precision curves) use the
distributed running sums of ``adrec.operators.ordered`` rather than a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adrec.operators.ordered import running_sums
from adrec.session import cut_lineage
from adrec.sources.tables import read_table

TOP_CLASSES = 20


def video_scores(spark: SparkSession, folder: str) -> DataFrame:
    """(model, id, class, score) of all models' video classes. Lines whose scores and classes differ in number are
    left out; of several scores of a class the highest counts."""
    lines = read_table(spark, folder, "video_scores").where(F.size("class_indexes") == F.size("scores"))
    cells = lines.select("model", F.col("video_id").alias("id"), F.explode(F.arrays_zip("class_indexes", "scores")).alias("x"))
    return cells.groupBy("model", "id", F.col("x.class_indexes").alias("class")).agg(F.max("x.scores").alias("score"))


def video_classes(spark: SparkSession, folder: str) -> DataFrame:
    """(id, class): the true classes of every video that has one."""
    return read_table(spark, folder, "video_labels").select(F.col("video_id").alias("id"), F.explode("classes").alias("class")).distinct()


def top_classes(pred: DataFrame, k: int = TOP_CLASSES, ids: tuple[str, ...] = ("id",)) -> DataFrame:
    """The ``k`` best classes per id (score desc, class asc). ``row_number() <= k`` lets Spark
    keep a partial top-k per task before the shuffle."""
    w = Window.partitionBy(*ids).orderBy(F.desc("score"), F.asc("class"))
    return pred.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def blend(predictions: DataFrame, weights: dict[str, float], k: int = TOP_CLASSES) -> DataFrame:
    """Weighted mean of the models' scores per (id, class), top ``k`` classes per id.

    A class a model did not score counts as zero for that model; the sum is divided by the total
    weight of all models, so blended scores stay on the models' scale.
    """
    w = F.lit(0.0)
    for model, weight in weights.items():
        w = F.when(F.col("model") == model, F.lit(float(weight))).otherwise(w)
    total = float(sum(weights.values()))
    summed = predictions.where(F.col("model").isin(*weights)).groupBy("id", "class").agg(
        (F.sum(w * F.col("score")) / total).alias("score"))
    return top_classes(summed, k)


def prediction_blend(spark: SparkSession, folder: str, weights: dict[str, float] | None = None) -> DataFrame:
    """The 20 best classes of every video by the weighted mean of the models' scores; all models weigh the same unless
    ``weights`` says otherwise."""
    scores = video_scores(spark, folder)
    if weights is None:
        weights = {r["model"]: 1.0 for r in scores.select("model").distinct().collect()}
    return blend(scores, weights).select(F.col("id").alias("video_id"), "rank", F.col("class").alias("class_index"), "score")


def prediction_lists(pred: DataFrame, k: int = TOP_CLASSES) -> DataFrame:
    """(id, class_indexes, predictions): the top ``k`` classes per id, best first."""
    top = top_classes(pred, k)
    lists = top.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("rank", "class", "score"))).alias("l"))
    return lists.select("id", F.col("l.class").alias("class_indexes"), F.col("l.score").alias("predictions"))


def predictions_to_rows(lists: DataFrame, places: int = 6) -> DataFrame:
    """One text row per id: ``id,"c p c p ..."`` from parallel class and score lists.

    Lists of different lengths are an error in the input and fail the job.
    """
    checked = lists.withColumn(
        "_ok", F.when(F.size("class_indexes") == F.size("predictions"), F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("class and score lists differ in length for id "),
                                   F.col("id").cast("string")))))
    pairs = F.transform(
        F.arrays_zip("class_indexes", "predictions"),
        lambda p: F.concat_ws(" ", p["class_indexes"].cast("string"),
                              F.format_number(p["predictions"], places).cast("string")))
    body = F.regexp_replace(F.concat_ws(" ", pairs), ",", "")
    return checked.where("_ok").select(
        "id", F.concat(F.col("id").cast("string"), F.lit(","), body).alias("line"))


def video_predictions_to_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One text row per video with its 20 best classes by the blend of all models."""
    blended = prediction_blend(spark, folder).select(F.col("video_id").alias("id"), F.col("class_index").alias("class"), "score")
    return predictions_to_rows(prediction_lists(blended)).withColumnRenamed("id", "video_id")


# ---------------------------------------------------------------- multi-label metrics


def _ranked_precision(rows: DataFrame, group: list[str]) -> DataFrame:
    """Add per-``group`` position ``pos`` and running hits ``hits`` in score order (desc).

    A single global running sum over (group, score desc) is shifted by each group's start, which
    is the minimum of (running value - own value) over the group.
    """
    order = [*[F.col(g).asc() for g in group], F.desc("score"), F.asc("id"), F.asc("class")]
    r = running_sums(rows.withColumn("one", F.lit(1.0)), order, ["rel", "one"])
    if group:
        starts = r.groupBy(*group).agg(F.min(F.col("cum_rel") - F.col("rel")).alias("_r0"),
                                       F.min(F.col("cum_one") - F.col("one")).alias("_p0"))
        r = r.join(starts, group)
        return r.select(*rows.columns, (F.col("cum_rel") - F.col("_r0")).alias("hits"),
                        (F.col("cum_one") - F.col("_p0")).alias("pos"))
    return r.select(*rows.columns, F.col("cum_rel").alias("hits"), F.col("cum_one").alias("pos"))


def judged_examples(pred: DataFrame, truth: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(scores, truth) of the ids that a model scored and that have a true class.

    ``scores`` is (model, id, class, score, rel) with rel 1 for a true class, else 0; ``truth`` is (model, id, class).
    """
    truth = truth.select("id", "class").distinct()
    scores = pred.join(truth.select("id").distinct(), "id", "left_semi")
    of_model = scores.select("model", "id").distinct().join(truth, "id").select("model", "id", "class")
    marked = scores.join(of_model.withColumn("rel", F.lit(1.0)), ["model", "id", "class"], "left")
    return cut_lineage(marked.withColumn("rel", F.coalesce("rel", F.lit(0.0)))), cut_lineage(of_model)


def multilabel_metrics(pred: DataFrame, truth: DataFrame, k: int = TOP_CLASSES) -> DataFrame:
    """(model, metric, class, value) for class scores ``pred(model, id, class, score)`` against ``truth(id, class)``.

    * ``hit_at_one``: share of ids whose best class is a true class.
    * ``perr``: precision of each id's top m classes, m its number of true classes, averaged.
    * ``gap``: average precision of all ids' top-``k`` predictions pooled and ranked together,
      over the total number of true labels.
    * ``average_precision`` per class over that class's ranked scores, and their mean ``map``.
    A model is judged on the ids that it scored and that have a true class.
    """
    scores, truth = judged_examples(pred, truth)
    m = truth.groupBy("model", "id").agg(F.count("*").alias("m"))
    best = top_classes(scores, k, ("model", "id"))
    per_id = best.join(m, ["model", "id"]).groupBy("model", "id").agg(
        F.max(F.when(F.col("rank") == 1, F.col("rel"))).alias("hit_at_one"),
        (F.sum(F.when(F.col("rank") <= F.col("m"), F.col("rel")).otherwise(0.0)) / F.first("m")).alias("perr"))
    head = per_id.groupBy("model").agg(F.avg("hit_at_one").alias("hit_at_one"), F.avg("perr").alias("perr"))
    precisions = F.sum(F.col("rel") * F.col("hits") / F.col("pos"))
    pooled = _ranked_precision(best.select("model", "id", "class", "score", "rel"), ["model"]).groupBy("model").agg(precisions.alias("s"))
    gap = pooled.join(truth.groupBy("model").agg(F.count("*").alias("n")), "model").select("model", (F.col("s") / F.col("n")).alias("gap"))
    ap = _ranked_precision(scores, ["model", "class"]).groupBy("model", "class").agg(precisions.alias("s")).join(
        truth.groupBy("model", "class").agg(F.count("*").alias("n")), ["model", "class"], "right").select(
        "model", F.col("class").cast("int").alias("class"), (F.coalesce("s", F.lit(0.0)) / F.col("n")).alias("value"))
    ap = cut_lineage(ap)
    whole = head.join(gap, "model").join(ap.groupBy("model").agg(F.avg("value").alias("map")), "model")
    return whole.unpivot("model", ["hit_at_one", "perr", "gap", "map"], "metric", "value").select(
        "model", "metric", F.lit(None).cast("int").alias("class"), "value").unionByName(
        ap.select("model", F.lit("average_precision").alias("metric"), "class", "value"))


def class_curves(pred: DataFrame, truth: DataFrame, precision: float = 0.5) -> DataFrame:
    """(model, scope, class_index, aupr, auc, recall_at_fdr): how well scores separate the ids that have a class.

    Each class that is true for some id is judged on all of the model's ids; one that isn't scored counts as 0
    there. ``aupr`` joins the cuts by straight lines from recall 0 at precision 1, ``auc`` counts ties half and is
    null if every id has the class, ``recall_at_fdr`` is the highest recall of a cut with at least ``precision``.
    Scope ``class`` has these rows; ``mean``, ``median`` and ``variance`` sum each model's up, with class_index -1. Ids with equal
    scores are one row of the running sums, and these are spread over tasks, so a class may have any number of ids.
    """
    scores, truth = judged_examples(pred, truth)
    size = truth.groupBy("model").agg(F.countDistinct("id").alias("ids"))
    total = truth.groupBy("model", "class").agg(F.count("*").cast("double").alias("p")).join(size, "model").select(
        "model", "class", "p", (F.col("ids") - F.col("p")).alias("n"))
    scored = scores.groupBy("model", "class", "score").agg(F.sum("rel").alias("pos"), F.sum(1 - F.col("rel")).alias("neg")).join(
        total.select("model", "class"), ["model", "class"])
    listed = scored.groupBy("model", "class").agg(F.sum("pos").alias("sp"), F.sum("neg").alias("sn"))
    rest = total.join(listed, ["model", "class"], "left").select("model", "class", F.lit(0.0).alias("score"), *(
        (F.col(a) - F.coalesce(b, F.lit(0.0))).alias(c) for a, b, c in (("p", "sp", "pos"), ("n", "sn", "neg"))))
    cuts = scored.unionByName(rest).groupBy("model", "class", "score").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).where("pos + neg > 0")
    run = running_sums(cuts, [F.col("model"), F.col("class"), F.desc("score")], ["pos", "neg"])
    start = run.groupBy("model", "class").agg(*(F.min(F.col(f"cum_{c}") - F.col(c)).alias(f"{c}_0") for c in ("pos", "neg")))
    run = run.join(start, ["model", "class"]).join(total, ["model", "class"])
    hits, false = (F.col(f"cum_{c}") - F.col(f"{c}_0") for c in ("pos", "neg"))
    hits_before, before = hits - F.col("pos"), hits + false - F.col("pos") - F.col("neg")
    held, held_before = hits / (hits + false), F.when(before > 0, hits_before / before).otherwise(1.0)
    area = F.sum(F.col("pos") * (F.col("n") - false + F.col("neg") / 2))
    per_class = cut_lineage(run.groupBy("model", "class", "p", "n").agg(
        F.sum(F.col("pos") / F.col("p") * (held + held_before) / 2).alias("aupr"), area.alias("a"),
        F.coalesce(F.max(F.when(held >= precision, hits / F.col("p"))), F.lit(0.0)).alias("recall_at_fdr")).select(
        "model", F.lit("class").alias("scope"), F.col("class").cast("int").alias("class_index"), "aupr",
        F.when(F.col("n") > 0, F.col("a") / (F.col("p") * F.col("n"))).alias("auc"), "recall_at_fdr"))
    rows = per_class
    for scope, of in (("mean", F.avg), ("median", F.median), ("variance", F.var_pop)):
        rows = rows.unionByName(per_class.groupBy("model").agg(*(of(c).alias(c) for c in ("aupr", "auc", "recall_at_fdr"))).select(
            "model", F.lit(scope).alias("scope"), F.lit(-1).alias("class_index"), "aupr", "auc", "recall_at_fdr"))
    return rows


def f1_report(scores: DataFrame, truth: DataFrame, threshold: float = 0.5, best: int = 3) -> DataFrame:
    """Precision, recall and F1 of class scores ``scores(model, id, class, score)`` against ``truth(id, class)``.

    Rule ``threshold`` predicts classes scored at least ``threshold``, rule ``top3`` only those among the ``best``
    best of them. Scope ``class`` has a row per class that is true or predicted; ``micro`` sums the counts
    and ``macro`` takes the mean over true classes. A model is judged on the ids that it scored and that have a true class.
    """
    truth = truth.select("id", "class").distinct()
    judged = scores.join(truth.select("id").distinct(), "id", "left_semi")
    order = Window.partitionBy("model", "id").orderBy(F.desc("score"), "class")
    predicted = judged.withColumn("place", F.row_number().over(order)).where(F.col("score") >= threshold).select(
        "model", "id", "class", (F.col("place") <= best).alias("top"))
    actual = judged.select("model", "id").distinct().join(truth, "id").withColumn("true", F.lit(True))
    both = predicted.withColumn("over", F.lit(True)).join(actual, ["model", "id", "class"], "full")
    rules = F.explode(F.array(*(F.struct(F.lit(rule).alias("rule"), F.coalesce(c, F.lit(False)).alias("yes"))
                                for rule, c in (("threshold", "over"), ("top3", "top"))))).alias("r")
    cells = both.select("model", "class", F.coalesce("true", F.lit(False)).alias("true"), rules).where("true OR r.yes")

    def ratio(a, b):
        return F.when(b > 0, a / b).otherwise(0.0)
    hits, said, real, p, r = (F.col(c) for c in ("hits", "predicted", "actual", "precision", "recall"))
    per_class = cells.groupBy("model", F.col("r.rule").alias("rule"), F.col("class").alias("class_index")).agg(
        F.count_if(F.col("true") & F.col("r.yes")).alias("hits"), F.count_if("r.yes").alias("predicted"), F.count_if("true").alias("actual"))
    per_class = per_class.withColumn("precision", ratio(hits, said)).withColumn("recall", ratio(hits, real))
    total = per_class.groupBy("model", "rule").agg(
        *(F.sum(c).alias(c) for c in ("hits", "predicted", "actual")),
        *(F.coalesce(F.avg(F.when(real > 0, F.col(c))), F.lit(0.0)).alias(c) for c in ("precision", "recall")))
    micro = total.withColumn("precision", ratio(hits, said)).withColumn("recall", ratio(hits, real))
    columns = ["model", "rule", "scope", "class_index", "hits", "predicted", "actual", "precision", "recall"]
    rows = per_class.withColumn("scope", F.lit("class")).select(columns)
    for scope, part in (("micro", micro), ("macro", total)):
        rows = rows.unionByName(part.withColumn("scope", F.lit(scope)).withColumn("class_index", F.lit(-1)).select(columns))
    return rows.withColumn("f1", ratio(2 * p * r, p + r))


def multilabel_f1_report(spark: SparkSession, folder: str) -> DataFrame:
    """F1 report of all models' video classes."""
    return f1_report(video_scores(spark, folder), video_classes(spark, folder))


def multilabel_prediction_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Hit at one, precision at equal recall, GAP and average precision of every model's video classes."""
    return multilabel_metrics(video_scores(spark, folder), video_classes(spark, folder))


def multilabel_class_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Precision-recall area, ROC area and recall at a false discovery rate of every model's video classes."""
    return class_curves(video_scores(spark, folder), video_classes(spark, folder))
