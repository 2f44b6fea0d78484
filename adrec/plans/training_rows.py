"""Training rows for click and sequence models, as tables and as text files in random order."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrec.operators.ids import dense_ids
from adrec.operators.sampling import Pool, sample_unseen
from adrec.plans.dataset import histories, interaction_dataset_prep, placed_in_time
from adrec.plans.reports import CROSS_SCHEMAS, crossed_features
from adrec.plans.samples import impression_label_join, record_done_hour, sample_rows
from adrec.session import cut_lineage, written
from adrec.sources.tables import read_table

# ---------------------------------------------------------------- click model

VIDEO_AD_TYPES = ["interstitial_video", "rewarded_video"]
SINGLE_FEATURES = ["unit_id", "app_id", "ad_type", "platform", "country_code", "device_brand", "device_model"]


def click_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``click_training_lines`` with the samples' log_hour."""
    samples = sample_rows(read_table(spark, folder, "impressions"), read_table(spark, folder, "campaigns")).where(
        F.col("ad_type").isin(VIDEO_AD_TYPES))
    labels = impression_label_join(spark, folder).select(
        "request_id", F.col("campaign_id").try_cast("long").alias("campaign_id"), "click_label", "install_label").groupBy(
        "request_id", "campaign_id").agg(F.max("click_label").alias("click_label"), F.max("install_label").alias("install_label"))

    def single(name: str) -> Column:
        return F.concat(F.lit(f"{name}="), F.col(name))  # null for a missing value

    named = F.concat(F.array_compact(F.array(*map(single, SINGLE_FEATURES))), F.transform(crossed_features(CROSS_SCHEMAS), lambda x: x["feature"]))
    # blanks and colons separate features and their weights
    features = F.array_sort(F.array_distinct(F.transform(named, lambda f: F.concat(F.translate(f, " :", "\x03\x04"), F.lit(":1")))))
    rows = samples.join(labels, ["request_id", "campaign_id"]).select(
        "request_id", "campaign_id", "log_hour", "click_label", "install_label", features.alias("features"))
    return rows.withColumn("line", F.concat_ws(" ", F.col("click_label").cast("string"), F.col("install_label").cast("string"), "request_id", "features"))


def click_training_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled video-ad samples with their single and crossed features, and the text line of each."""
    return click_rows(spark, folder).drop("log_hour")


def write_shuffled(lines: DataFrame, path: str, files: int, seed: int) -> None:
    """Write the text column ``line`` in random order, both across the ``files`` and within each.

    Place and file of a line are hashes of the line and ``seed``: the same lines and seed give the same files,
    however the lines were spread over tasks before.
    """
    place = F.xxhash64(F.lit(seed), "line")
    ordered = lines.select("line", place.alias("place")).repartitionById(files, F.pmod(F.xxhash64(F.lit(seed + 1), "line"), F.lit(files)).cast("int"))
    ordered.sortWithinPartitions("place", "line").select("line").write.mode("overwrite").text(path)


def write_new_hours(rows: DataFrame, path: str, files: int = 8, seed: int = 1) -> str | None:
    """Write the lines of ``rows`` (log_hour, line) that are newer than the last finished hour; returns the newest hour.

    The lines of a run go to a folder named after its newest hour, which is then recorded as finished. A run that
    failed before that writes the same folder again. Without new hours nothing is written.
    """
    spark = rows.sparkSession
    try:
        last = spark.read.schema("log_hour string").parquet(f"{path}/finished").agg(F.max("log_hour")).first()[0] or ""
    except AnalysisException:  # the first run finds no table of finished hours
        last = ""
    new = cut_lineage(rows.where(F.col("log_hour") > last))
    newest = new.agg(F.max("log_hour")).first()[0]
    if newest is not None:
        write_shuffled(new, f"{path}/lines/{newest}", files, seed)
        record_done_hour(spark, f"{path}/finished", newest)
    return newest


# ---------------------------------------------------------------- sequence models


def history_training_rows(spark: SparkSession, folder: str, max_len: int = 50, negatives: int = 3, seed: int = 23) -> DataFrame:
    """Next-item rows of every user, with ``negatives`` unseen items per training position; the last position is for test.

    Draw 0 is the item that followed the history, label 1. The others are drawn uniformly from all items that the user
    never had. Histories are newest first.
    """
    placed = written(placed_in_time(spark, folder))
    wanted = placed.where("pos BETWEEN 2 AND group_rows - 1").select("user_id", "pos", F.explode(F.sequence(F.lit(1), F.lit(negatives))).alias("draw"))
    drawn = sample_unseen(wanted, ["user_id", "pos", "draw"], "user_id", placed.select("user_id", F.col("item_id").alias("item")),
                          Pool(placed.select("item_id").distinct(), "item_id"), seed)
    # draws join the short rows, before these get their histories
    unseen = drawn.groupBy("user_id", "pos").agg(F.collect_list(F.struct("draw", F.col("neg_item").alias("item_id"))).alias("unseen"))
    rows = histories(placed.join(unseen, ["user_id", "pos"], "left"), max_len, ["group_rows", "unseen"]).where("pos >= 2")
    followed = F.array(F.struct(F.lit(0).alias("draw"), "item_id"))
    return rows.select("user_id", "pos", "group_rows", F.reverse("history").alias("history"), F.explode(
        F.when(F.col("unseen").isNull(), followed).otherwise(F.concat(followed, "unseen"))).alias("d")).select(
        "user_id", F.col("pos").cast("int").alias("position"), "d.draw", "d.item_id", (F.col("d.draw") == 0).cast("int").alias("label"),
        F.when(F.col("pos") == F.col("group_rows"), "test").otherwise("train").alias("split"), "history",
        (F.col("pos") - 1).cast("int").alias("history_length"))


# ---------------------------------------------------------------- item attributes


def attribute_lists(items: DataFrame, min_count: int = 0) -> tuple[DataFrame, DataFrame]:
    """(lists, dictionary) of ``items`` (item_idx, item_id, genres).

    ``lists`` is (item_idx, item_id, attributes, attribute_ids). ``dictionary`` is (attribute, id, count): attributes
    are numbered from 1 as they first appear in the order of item_idx; 0 is left for padding. Null and empty attributes,
    and those that occur fewer than ``min_count`` times, are left out.
    """
    items = cut_lineage(items)
    each = items.select("item_idx", F.posexplode("genres").alias("at", "attribute")).where("attribute <> ''")
    counted = each.groupBy("attribute").agg(F.count("*").alias("count"), F.min(F.struct("item_idx", "at")).alias("first")).where(F.col("count") >= min_count)
    dictionary = cut_lineage(dense_ids(counted, [F.col("first")]).select("attribute", "id", "count"))
    lists = each.join(dictionary, "attribute").groupBy("item_idx").agg(F.sort_array(F.collect_list(F.struct("at", "attribute", "id"))).alias("l"))
    return items.join(lists, "item_idx", "left").select(
        "item_idx", "item_id", F.coalesce("l.attribute", F.array().cast("array<string>")).alias("attributes"),
        F.coalesce("l.id", F.array().cast("array<bigint>")).alias("attribute_ids")), dictionary


def item_attribute_lists(spark: SparkSession, folder: str, min_count: int = 0) -> DataFrame:
    """The numbered genres of every item in the prepared data set."""
    items = interaction_dataset_prep(spark, folder).select("item_idx", "item_id").distinct()
    return attribute_lists(items.join(read_table(spark, folder, "item_profiles").select("item_id", "genres"), "item_id"), min_count)[0]


def write_attribute_dictionary(dictionary: DataFrame, path: str) -> None:
    """Write the attributes with their numbers and counts; an earlier dictionary there is replaced."""
    dictionary.write.mode("overwrite").parquet(path)
