"""Structured Streaming versions of the hourly impression jobs.

Log lines may arrive in any order and days late, and every one of them counts. So the jobs keep no
operator state that a watermark would have to drop. Each micro-batch adds its facts to a table by day,
and the days that it touches are computed anew from all their facts. A batch that runs again after a
failure replaces what it wrote before. The ``*_stream`` functions build and start the queries; the query
functions of ``(spark, folder)`` run one over all rows that have arrived and read its output.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrec.functions import adlog
from adrec.plans.devices import DEVICE_FEATURES, finish_device_sets, known_device, raw_device_sets
from adrec.plans.samples import conversion_events, fresh_impression_keys, label_join
from adrec.streaming.runner import (
    read_parts, recomputing_sink, run_available, run_folder, source_path, stream_table, versioned_sink,
)

# Window of conversions that label an impression of log hour H: [H, H + 6 h).
LABEL_HORIZON_HOURS = 6

UNREADABLE = "none"
"""The day of rows whose log hour or request time can't be read."""


def _log_day():
    day = F.substring("log_hour", 1, 8)
    return F.when(day.rlike("^[0-9]{8}$"), day).otherwise(UNREADABLE)


# ---------------------------------------------------------------- late-row filter


def late_reason(max_age_seconds: int = 86400):
    """``bad_time`` when the request id has no readable time, ``late`` when the request is more
    than ``max_age_seconds`` older than its log hour's start, NULL when the row is kept."""
    req = adlog.request_seconds("request_id")
    start = adlog.hour_start_seconds("log_hour")
    return (
        F.when(req.isNull() | start.isNull(), F.lit("bad_time"))
        .when(req < start - max_age_seconds, F.lit("late"))
    )


def late_filter_sink(kept_path: str, quarantine_path: str):
    """``foreachBatch`` writer splitting a batch into kept rows and quarantined rows with a reason.

    Both outputs are partitioned by ``batch_id`` and overwritten per batch, so a replayed batch
    never duplicates rows.
    """
    kept_sink = versioned_sink(kept_path)
    dropped_sink = versioned_sink(quarantine_path)

    def write(batch: DataFrame, batch_id: int) -> None:
        tagged = batch.withColumn("reason", late_reason()).persist()
        try:
            kept_sink(tagged.where("reason IS NULL").drop("reason"), batch_id)
            dropped_sink(tagged.where("reason IS NOT NULL"), batch_id)
        finally:
            tagged.unpersist()

    return write


def late_row_filter_stream(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> None:
    rows = stream_table(spark, source, "impressions", files_per_batch)
    writer = rows.writeStream.foreachBatch(late_filter_sink(f"{out}/kept", f"{out}/quarantine"))
    run_available(writer, f"{out}/_checkpoint")


def stream_late_row_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Impression rows kept by the late-row filter; dropped rows are in ``quarantine`` beside them."""
    out = run_folder(spark, "late_row_filter")
    late_row_filter_stream(spark, source_path(folder, "impressions"), out)
    return spark.read.parquet(f"{out}/kept").select("request_id", "log_hour", "unit_id", "campaign_id")


# ---------------------------------------------------------------- dedupe


def dedupe_stream(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> None:
    """One row per (log_hour, request_id, campaign_id) in ``out/rows``, by day of the log hour.

    Of rows with equal keys the smallest one is kept, so the order of arrival doesn't matter.
    """
    keys = ["log_hour", "request_id", "campaign_id"]
    rows = stream_table(spark, source, "impressions", files_per_batch)
    rest = [c for c in rows.columns if c not in keys]

    def smallest(rows: DataFrame) -> DataFrame:
        return rows.groupBy("day", *keys).agg(F.min(F.struct(*rest)).alias("r")).select("day", *keys, "r.*")

    sink = recomputing_sink(f"{out}/facts", f"{out}/rows", smallest, lambda facts, days: smallest(facts.where(F.col("day").isin(days))))
    run_available(rows.withColumn("day", _log_day()).writeStream.foreachBatch(sink), f"{out}/_checkpoint")


def stream_impression_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    """One row per impression and log hour after every row has arrived."""
    out = run_folder(spark, "impression_dedupe")
    dedupe_stream(spark, source_path(folder, "impressions"), out)
    return read_parts(spark, f"{out}/rows", "log_hour string, request_id string, campaign_id string, unit_id string, ad_type string")


# ---------------------------------------------------------------- hourly counts


def hourly_counts_stream(spark: SparkSession, source: str, out: str, files_per_batch: int | None = None) -> None:
    """Impressions and distinct requests per log hour and unit in ``out/counts``, by day of the log hour."""
    keys = ["day", "log_hour", "unit_id"]

    def per_request(batch: DataFrame) -> DataFrame:
        return batch.groupBy(*keys, "request_id").agg(F.count("*").alias("n"))

    def counts(facts: DataFrame, days: list[str]) -> DataFrame:
        once = facts.where(F.col("day").isin(days)).groupBy(*keys, "request_id").agg(F.sum("n").alias("n"))
        return once.groupBy(*keys).agg(F.sum("n").alias("rows"), F.count("request_id").alias("requests"))

    rows = stream_table(spark, source, "impressions", files_per_batch).select(_log_day().alias("day"), "log_hour", "unit_id", "request_id")
    sink = recomputing_sink(f"{out}/facts", f"{out}/counts", per_request, counts)
    run_available(rows.writeStream.foreachBatch(sink), f"{out}/_checkpoint")


def stream_hourly_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Impressions and requests per log hour and unit after every row has arrived."""
    out = run_folder(spark, "hourly_counts")
    hourly_counts_stream(spark, source_path(folder, "impressions"), out)
    return read_parts(spark, f"{out}/counts", "log_hour string, unit_id string, rows long, requests long")


# ---------------------------------------------------------------- label join


def label_join_stream(spark: SparkSession, impressions_source: str, conversions_source: str, out: str,
                      files_per_batch: int | None = None) -> None:
    """Labelled impressions in ``out/labels``, by the day of their request.

    An impression and its conversions carry the same request id, which begins with the time of the request.
    So all facts that decide a label lie in one day, whenever and in whichever log they arrive.
    """
    imps = stream_table(spark, impressions_source, "impressions", files_per_batch)
    convs = stream_table(spark, conversions_source, "conversions", files_per_batch)
    lines = imps.select("request_id", "campaign_id", "log_hour", F.lit("impression").alias("event_type")).unionByName(
        convs.select("request_id", "campaign_id", "log_hour", F.lower("event_type").alias("event_type")))
    day = F.substring(adlog.seconds_to_hour(adlog.request_seconds("request_id")), 1, 8)
    lines = lines.where(F.col("event_type").isin("impression", "click", "install")).withColumn("day", F.coalesce(day, F.lit(UNREADABLE)))

    def labels(facts: DataFrame, days: list[str]) -> DataFrame:
        facts = facts.where(F.col("day").isin(days))
        keys = fresh_impression_keys(facts.where("event_type = 'impression'"))
        labelled = label_join(keys, conversion_events(facts), LABEL_HORIZON_HOURS)
        return labelled.withColumn("day", day)

    sink = recomputing_sink(f"{out}/facts", f"{out}/labels", lambda batch: batch.distinct(), labels)
    run_available(lines.writeStream.foreachBatch(sink), f"{out}/_checkpoint")


def labelled_samples(spark: SparkSession, labels: str, newest_hour: str | None = None) -> DataFrame:
    """The labelled sample table: one row per (request, campaign) at its first impression hour.

    With ``newest_hour``, the last log hour of which all conversions have arrived, impressions whose six hours
    aren't over by then are left out.
    """
    rows = read_parts(spark, labels, "request_id string, campaign_id string, log_hour string, click_label int, install_label int")
    if newest_hour is None:
        return rows
    return rows.where(F.col("log_hour") <= adlog.shift_hour(newest_hour, 1 - LABEL_HORIZON_HOURS))


def stream_label_join(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled impressions after every impression and conversion row has arrived."""
    out = run_folder(spark, "label_join")
    label_join_stream(spark, source_path(folder, "impressions"), source_path(folder, "conversions"), out)
    return labelled_samples(spark, f"{out}/labels")


# ---------------------------------------------------------------- rolling device sets


def rolling_device_stream(spark: SparkSession, source: str, out: str, days: int = 7, files_per_batch: int | None = None) -> None:
    """Raw device sets of the ``days`` days up to each end day in ``out/sets``, by end day.

    A batch's facts are each device's sets of one day. A row that arrives late changes the end days from its own
    day on, as long as their windows hold it.
    """
    outs = [name for _, name, _ in DEVICE_FEATURES]

    def shifted(of: set[str], steps: range) -> set[str]:
        dates = [datetime.strptime(d, "%Y%m%d") for d in of]
        return {(d + timedelta(days=i)).strftime("%Y%m%d") for d in dates for i in steps}

    def merged(facts: DataFrame, touched: list[str]) -> DataFrame:
        changed = shifted(set(touched), range(days))
        needed = facts.where(F.col("day").isin(shifted(changed, range(1 - days, 1))))
        date = F.to_date("day", "yyyyMMdd")
        end_days = F.transform(F.sequence(date, F.date_add(date, days - 1)), lambda d: F.date_format(d, "yyyyMMdd"))
        held = needed.withColumn("end_day", F.explode(F.filter(end_days, lambda d: d.isin(changed))))
        return held.groupBy(F.col("end_day").alias("day"), "dev_id").agg(
            *(F.array_distinct(F.flatten(F.collect_set(c))).alias(c) for c in outs))

    rows = stream_table(spark, source, "impressions", files_per_batch)
    rows = rows.where(known_device() & F.col("log_hour").rlike("^[0-9]{10}$")).withColumn("day", _log_day())
    sink = recomputing_sink(f"{out}/facts", f"{out}/sets", lambda batch: raw_device_sets(batch, ["day", "dev_id"]), merged)
    run_available(rows.writeStream.foreachBatch(sink), f"{out}/_checkpoint")


def daily_device_sets(spark: SparkSession, sets: str, first_day: str, last_day: str) -> DataFrame:
    """Current device sets per end day (``yyyyMMdd``, UTC+8) in a range, cleaned and capped."""
    columns = "".join(f", {out} array<string>" for _, out, _ in DEVICE_FEATURES)
    raw = read_parts(spark, sets, f"day string, dev_id string{columns}").withColumnRenamed("day", "end_day")
    return finish_device_sets(raw.where(F.col("end_day").between(first_day, last_day)), ["end_day", "dev_id"])


def stream_rolling_device_features(spark: SparkSession, folder: str, first_day: str = "20260301",
                                   last_day: str = "20260307") -> DataFrame:
    """Seven-day device sets of every end day in a range after every row has arrived."""
    out = run_folder(spark, "rolling_device_features")
    rolling_device_stream(spark, source_path(folder, "impressions"), out)
    return daily_device_sets(spark, f"{out}/sets", first_day, last_day)


# Reference SQL for the whole-stream results.

LATE_FILTER_SQL = """
SELECT request_id, log_hour, unit_id, campaign_id FROM impressions
WHERE regexp_full_match(substr(request_id, 1, 8), '[0-9a-fA-F]{8}')
  AND CAST('0x' || substr(request_id, 1, 8) AS BIGINT)
      >= epoch(try_strptime(log_hour || ' +0800', '%Y%m%d%H %z')) - 86400
"""

DEDUPE_KEYS_SQL = "SELECT DISTINCT log_hour, request_id, campaign_id FROM impressions"
