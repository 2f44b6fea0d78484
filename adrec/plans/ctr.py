"""Click models on labelled impressions: logistic regression and a factorization machine.

Training rows are the fresh labelled impressions joined back to their impression line for the
serving features. Categorical fields are hashed into one sparse vector (``FeatureHasher``), so no
dictionary has to be built or broadcast and the feature space does not grow with the data.
Both models are Spark ML estimators: training is distributed over the executors, the fitted
pipeline is saved, and scoring is a plain ``transform``.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import FMClassifier, LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrec.functions import adlog
from adrec.operators.dedupe import keep_first
from adrec.operators.metrics import auc_exact
from adrec.plans.samples import conversion_events, fresh_impression_keys, label_join
from adrec.session import checkpoint_folder, written
from adrec.sources.tables import read_table

FEATURES = ["ad_type", "platform", "country_code", "device_brand", "network_type", "unit_id", "time_bucket"]

# First log hour of the held-out test period.
TEST_FROM_HOUR = "2026030600"


def labelled_features(impressions: DataFrame, conversions: DataFrame) -> DataFrame:
    """One row per fresh (request, campaign): click and install labels plus serving features.

    The features come from the impression line of the same request, campaign and first hour
    (the smallest device id when that hour holds several lines).
    """
    labels = label_join(fresh_impression_keys(impressions), conversion_events(conversions))
    lines = impressions.select(
        "request_id", "campaign_id", "log_hour", "dev_id", "ad_type",
        adlog.clean_platform("platform").alias("platform"), "country_code", "device_brand", "network_type",
        "unit_id", adlog.bucketize_time_diff("time_diff").cast("string").alias("time_bucket"),
    )
    lines = keep_first(lines, ["request_id", "campaign_id", "log_hour"], [F.col("dev_id").asc_nulls_last()])
    return labels.join(lines.drop("dev_id"), ["request_id", "campaign_id", "log_hour"])


def _hasher(bits: int) -> FeatureHasher:
    return FeatureHasher(inputCols=FEATURES, outputCol="features", numFeatures=1 << bits,
                         categoricalCols=FEATURES)


def logistic_pipeline(bits: int = 18, reg: float = 1e-4) -> Pipeline:
    lr = LogisticRegression(featuresCol="features", labelCol="click_label", regParam=reg, maxIter=50)
    return Pipeline(stages=[_hasher(bits), lr])


def factorization_pipeline(bits: int = 16, factors: int = 8, iters: int = 60) -> Pipeline:
    fm = FMClassifier(featuresCol="features", labelCol="click_label", factorSize=factors, maxIter=iters,
                      stepSize=0.05, regParam=1e-3, miniBatchFraction=1.0, seed=11)
    return Pipeline(stages=[_hasher(bits), fm])


def fit_and_score(rows: DataFrame, pipeline: Pipeline, model_path: str,
                  test_from: str = TEST_FROM_HOUR) -> DataFrame:
    """Fit on hours before ``test_from``, save the model, score the later hours.

    The rows are stored first: labelling them is most of the work, and training and scoring both read them.
    """
    rows = written(rows.withColumn("click_label", F.col("click_label").cast("double")))
    train = rows.where(F.col("log_hour") < test_from)
    test = rows.where(F.col("log_hour") >= test_from)
    model = pipeline.fit(train)
    model.write().overwrite().save(model_path)
    scored = PipelineModel.load(model_path).transform(test)
    return scored.select(
        "request_id", "campaign_id", F.col("click_label").cast("int").alias("click_label"),
        vector_to_array("probability")[1].alias("p"),
    )


def unit_rate_baseline(rows: DataFrame, test_from: str = TEST_FROM_HOUR) -> DataFrame:
    """Test rows scored by their unit's training click rate (overall rate for unseen units)."""
    train = rows.where(F.col("log_hour") < test_from)
    test = rows.where(F.col("log_hour") >= test_from)
    overall = train.agg(F.avg("click_label")).first()[0]
    rates = train.groupBy("unit_id").agg(F.avg("click_label").alias("_rate"))
    return test.join(rates, "unit_id", "left").select(
        F.coalesce("_rate", F.lit(overall)).alias("score"), F.col("click_label").alias("label"))


def model_report(scored: DataFrame) -> DataFrame:
    """Test AUC and calibration (sum p / sum labels) of a scored frame."""
    calibration = scored.agg(F.sum("p") / F.sum("click_label")).first()[0]
    auc = auc_exact(scored.select(F.col("p").alias("score"), F.col("click_label").alias("label")))
    return auc.withColumn("calibration", F.lit(calibration))


def _model_path(spark: SparkSession, name: str) -> str:
    import uuid

    return f"{checkpoint_folder(spark).rstrip('/')}/models/{name}/{uuid.uuid4().hex}"


def ctr_logistic_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out impressions scored by a hashed-feature logistic regression click model."""
    rows = labelled_features(read_table(spark, folder, "impressions"), read_table(spark, folder, "conversions"))
    return fit_and_score(rows, logistic_pipeline(), _model_path(spark, "ctr_logistic"))


def ctr_factorization_model(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out impressions scored by a factorization-machine click model on the same features."""
    rows = labelled_features(read_table(spark, folder, "impressions"), read_table(spark, folder, "conversions"))
    return fit_and_score(rows, factorization_pipeline(), _model_path(spark, "ctr_factorization"))
