"""Hourly training-sample jobs over the impression log.

The sample job validates raw impression lines, keeps one row per (request, campaign), cleans the
device fields, reads the creative id and third party out of ``ext_stats`` and enriches each row
from the current campaign list. Derived jobs (labels, buckets, crosses, reports) build on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrec.functions import adlog
from adrec.operators.dedupe import keep_first
from adrec.plans.campaigns import latest_versions
from adrec.session import broadcast_if_small
from adrec.sources.tables import read_table

SAMPLE_COLUMNS = [
    "request_id", "campaign_id", "request_time", "log_hour", "unit_id", "app_id", "ad_type",
    "platform", "country_code", "device_brand", "device_model", "creative_id", "third_party",
    "advertiser_id", "package_name", "dev_id",
]

# Campaign dictionaries above this many rows are joined by shuffle instead of broadcast.
CAMPAIGN_BROADCAST_ROWS = 2_000_000


def invalid_reason(df: DataFrame) -> Column:
    """First failed validity rule of an impression line, NULL when the line is valid."""
    return (
        F.when(~adlog.is_hex24("request_id"), F.lit("bad_request_id"))
        .when(~adlog.is_digits("campaign_id"), F.lit("bad_campaign_id"))
        .when(F.col("ad_type").isin("0", "appwall"), F.lit("bad_ad_type"))
        .when(
            ~F.coalesce(adlog.clean_platform("platform").isin("android", "ios"), F.lit(False)),
            F.lit("bad_platform"),
        )
    )


def quarantine(impressions: DataFrame) -> DataFrame:
    """Invalid impression lines with the reason they were rejected."""
    return impressions.withColumn("reason", invalid_reason(impressions)).where("reason IS NOT NULL")


def dedupe_impressions(impressions: DataFrame, per_hour: bool = False) -> DataFrame:
    """One row per (request_id, campaign_id): earliest log_hour, then smallest dev_id.

    With ``per_hour`` the key also holds log_hour, which gives exactly the rows separate hourly
    runs would keep.
    """
    keys = ["request_id", "campaign_id"] + (["log_hour"] if per_hour else [])
    return keep_first(impressions, keys, [F.col("log_hour").asc_nulls_last(), F.col("dev_id").asc_nulls_last()])


def clean_samples(valid: DataFrame, current_campaigns: DataFrame) -> DataFrame:
    """Clean deduplicated valid lines and enrich them from the current campaign versions.

    The result keeps ``dmp_tags`` next to the sample columns for jobs that cross features.
    """
    parsed = adlog.ext_stats("ext_stats")
    cleaned = valid.select(
        "request_id",
        F.col("campaign_id").cast("long").alias("campaign_id"),
        F.timestamp_seconds(adlog.request_seconds("request_id")).alias("request_time"),
        "log_hour", "unit_id", "app_id", "ad_type",
        adlog.clean_platform("platform").alias("platform"),
        "country_code",
        adlog.normalize_brand("device_brand", "device_model").alias("device_brand"),
        F.lower("device_model").alias("device_model"),
        adlog.crt_id(parsed, "50002").alias("creative_id"),
        F.coalesce(parsed["tp"], F.lit("s2s")).alias("third_party"),
        "dev_id", "dmp_tags",
    )
    dim = current_campaigns.select("campaign_id", "advertiser_id", "package_name")
    dim = broadcast_if_small(dim, CAMPAIGN_BROADCAST_ROWS)
    return cleaned.join(dim, "campaign_id", "left").select(*SAMPLE_COLUMNS, "dmp_tags")


def sample_rows(impressions: DataFrame, campaigns: DataFrame, per_hour: bool = False) -> DataFrame:
    """Valid, deduplicated, cleaned sample rows (with ``dmp_tags``)."""
    valid = impressions.where(invalid_reason(impressions).isNull())
    deduped = dedupe_impressions(valid.withColumn("campaign_id", F.col("campaign_id").cast("long")), per_hour)
    return clean_samples(deduped, latest_versions(campaigns))


def hourly_impression_samples(spark: SparkSession, folder: str) -> DataFrame:
    """Clean training-sample rows, one per request and campaign."""
    t = read_table(spark, folder, "impressions")
    return sample_rows(t, read_table(spark, folder, "campaigns")).select(*SAMPLE_COLUMNS)


def write_samples(samples: DataFrame, path: str) -> None:
    """Write samples partitioned by log_hour; rerunning an hour replaces only that hour's folder."""
    (
        samples.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("log_hour")
        .parquet(path)
    )


def write_quarantine(impressions: DataFrame, path: str) -> None:
    """Write invalid lines with their ``reason`` by log_hour; rerunning an hour leaves the other hours' lines alone."""
    write_samples(quarantine(impressions), path)


# ---------------------------------------------------------------- labels


def fresh_impression_keys(impressions: DataFrame, max_age_seconds: int = 86400) -> DataFrame:
    """(request_id, campaign_id, earliest log_hour) of impressions whose request is at most a day
    older than the hour they were logged in."""
    fresh = impressions.where(
        adlog.is_hex24("request_id")
        & (adlog.request_seconds("request_id") >= adlog.hour_start_seconds("log_hour") - max_age_seconds)
    )
    return fresh.groupBy("request_id", "campaign_id").agg(F.min("log_hour").alias("log_hour"))


def conversion_events(conversions: DataFrame) -> DataFrame:
    """Distinct (request, campaign, event, conversion hour start) of click and install rows."""
    ev = F.lower("event_type")
    return (
        conversions.where(ev.isin("click", "install"))
        .select("request_id", "campaign_id", ev.alias("event"),
                adlog.hour_start_seconds("log_hour").alias("conv_hour"))
        .where("conv_hour IS NOT NULL")
        .distinct()
    )


def label_join(keys: DataFrame, events: DataFrame, horizon_hours: int = 6) -> DataFrame:
    """Left join each sample key to conversions logged in [H, H + horizon) of its hour H."""
    k = keys.withColumn("_h", adlog.hour_start_seconds("log_hour"))
    e = events.alias("e")
    cond = (
        (k["request_id"] == e["request_id"])
        & (k["campaign_id"] == e["campaign_id"])
        & (e["conv_hour"] >= k["_h"])
        & (e["conv_hour"] < k["_h"] + horizon_hours * 3600)
    )
    joined = k.join(e, cond, "left")
    return joined.groupBy(k["request_id"], k["campaign_id"], k["log_hour"]).agg(
        F.max(F.when(F.col("e.event") == "click", 1).otherwise(0)).cast("int").alias("click_label"),
        F.max(F.when(F.col("e.event") == "install", 1).otherwise(0)).cast("int").alias("install_label"),
    )


def impression_label_join(spark: SparkSession, folder: str) -> DataFrame:
    """Fresh impressions labelled with clicks and installs arriving within six hours."""
    keys = fresh_impression_keys(read_table(spark, folder, "impressions"))
    return label_join(keys, conversion_events(read_table(spark, folder, "conversions")))


def cpc_labels(conversions: DataFrame) -> DataFrame:
    """Clicks billed per click (fourth bid field ``2``), one row per request, campaign and hour."""
    q = conversions.where(
        (F.lower("event_type") == "click") & (adlog.bracket_field("bid_info", 4) == "2")
    )
    return q.groupBy("request_id", "campaign_id", "log_hour").agg(
        F.max(adlog.bracket_field("bid_info", 1).try_cast("double")).alias("bid")
    )


def cpc_click_labels(spark: SparkSession, folder: str) -> DataFrame:
    return cpc_labels(read_table(spark, folder, "conversions"))


def write_by_hour(df: DataFrame, path: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("log_hour").parquet(path)


# ---------------------------------------------------------------- feature post-processing


def postprocess(impressions: DataFrame, max_tags: int = 9) -> DataFrame:
    """Rows with integer-or-null-word time_diff and package_size, replaced by their buckets."""

    def ok(c):
        return adlog.is_integer_text(c) | F.col(c).isin("none", "null")

    tags = adlog.split_tags("dmp_tags")
    return impressions.where(ok("time_diff") & ok("package_size")).select(
        "request_id", "campaign_id", "log_hour",
        adlog.bucketize_time_diff("time_diff").alias("time_bucket"),
        adlog.bucketize_size("package_size").alias("size_bucket"),
        F.least(F.coalesce(F.size(tags), F.lit(0)), F.lit(max_tags)).cast("int").alias("tag_count"),
    )


def sample_feature_postprocess(spark: SparkSession, folder: str) -> DataFrame:
    return postprocess(read_table(spark, folder, "impressions"))


# ---------------------------------------------------------------- backfill and outputs per value


def hour_calendar(spark: SparkSession, start_hour: str, end_hour: str) -> DataFrame:
    """One row per hour string from ``start_hour`` to ``end_hour`` inclusive (UTC+8)."""
    return spark.range(1).select(F.explode(adlog.hours_between(start_hour, end_hour)).alias("log_hour"))


def backfill_samples(impressions: DataFrame, campaigns: DataFrame, start_hour: str, end_hour: str) -> DataFrame:
    """Sample rows of every hour in the range, deduplicated within each hour only.

    The hour is a column, so all hours run as one job instead of a loop of hourly jobs.
    """
    in_range = impressions.where(F.col("log_hour").between(start_hour, end_hour))
    return sample_rows(in_range, campaigns, per_hour=True).select(*SAMPLE_COLUMNS)


def backfill_counts(samples: DataFrame, calendar: DataFrame) -> DataFrame:
    counts = samples.groupBy("log_hour").agg(F.count("*").alias("rows"))
    return calendar.join(counts, "log_hour", "left").select(
        "log_hour", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def hour_range_backfill(spark: SparkSession, folder: str, start_hour: str = "2026030100",
                        end_hour: str = "2026030723") -> DataFrame:
    """Sample rows per hour for a range of hours, as separate hourly runs would produce them."""
    t = read_table(spark, folder, "impressions")
    samples = backfill_samples(t, read_table(spark, folder, "campaigns"), start_hour, end_hour)
    return backfill_counts(samples, hour_calendar(spark, start_hour, end_hour))


def run_backfill(spark: SparkSession, folder: str, output: str, done_path: str, start_hour: str,
                 end_hour: str, force: bool = False) -> DataFrame:
    """Write each pending hour's samples and record the finished hours.

    Hours already listed in ``done_path`` are skipped unless ``force``. All pending hours are
    written in one pass (dynamic partition overwrite replaces only their folders).
    """
    calendar = hour_calendar(spark, start_hour, end_hour)
    if not force:
        try:
            done = spark.read.parquet(done_path).select("log_hour")
            calendar = calendar.join(done, "log_hour", "left_anti")
        except Exception as exc:  # first run: no marker table yet
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
    t = read_table(spark, folder, "impressions").join(F.broadcast(calendar), "log_hour", "left_semi")
    samples = sample_rows(t, read_table(spark, folder, "campaigns"), per_hour=True).select(*SAMPLE_COLUMNS)
    write_samples(samples, output)
    calendar.withColumn("finished_at", F.current_timestamp()).write.mode("append").parquet(done_path)
    return calendar


def samples_by_ad_type(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per ad type of the sample output."""
    return hourly_impression_samples(spark, folder).groupBy("ad_type").agg(F.count("*").alias("rows"))


def write_by_ad_type(samples: DataFrame, path: str) -> None:
    """One output folder per ad type value, in a single pass over the samples."""
    samples.write.mode("overwrite").partitionBy("ad_type").parquet(path)


# ---------------------------------------------------------------- reports


def sentinel_counts(stage: str, df: DataFrame, columns: list[str]) -> DataFrame:
    """Counts of each missing-value word per column, from one aggregation pass."""
    aggs = [F.count("*").alias("rows")]
    for c in columns:
        for i, s in enumerate(adlog.SENTINELS):
            aggs.append(F.count_if(F.col(c) == F.lit(s)).alias(f"{c}__{i}"))
    wide = df.agg(*aggs)
    pairs = ", ".join(
        f"'{c}', '{s}', `{c}__{i}`" for c in columns for i, s in enumerate(adlog.SENTINELS)
    )
    n = len(columns) * len(adlog.SENTINELS)
    return wide.selectExpr(
        f"'{stage}' AS stage",
        f"stack({n}, {pairs}) AS (column_name, sentinel, count)",
        "rows",
    )


def sentinel_stage_report(spark: SparkSession, folder: str) -> DataFrame:
    """Missing-value words per column at the raw, deduplicated and joined stages of the sample job."""
    imp = read_table(spark, folder, "impressions")
    raw_cols = [f.name for f in imp.schema.fields if f.dataType.simpleString() == "string"]
    samples = hourly_impression_samples(spark, folder)
    joined_cols = [f.name for f in samples.schema.fields
                   if f.dataType.simpleString() == "string" and f.name in raw_cols]
    return (
        sentinel_counts("raw", imp, raw_cols)
        .unionByName(sentinel_counts("deduped", dedupe_impressions(imp), raw_cols))
        .unionByName(sentinel_counts("joined", samples, joined_cols))
    )


HISTOGRAM_COLUMNS = ["ad_type", "platform", "country_code", "network_type", "strategy", "sdk_version"]


def value_histogram(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows per (column, exact value), and the share of all rows; one scan, map-side combined."""
    total = df.select(F.count("*")).scalar()
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    return (
        df.select(pairs.alias("p"))
        .groupBy("p.column_name", "p.value")
        .agg(F.count("*").alias("count"))
        .withColumn("share", F.col("count") / total)
    )


def column_value_histogram(spark: SparkSession, folder: str) -> DataFrame:
    return value_histogram(read_table(spark, folder, "impressions"), HISTOGRAM_COLUMNS)


def hourly_unit_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Impression rows and distinct requests per log hour and unit."""
    imp = read_table(spark, folder, "impressions")
    return imp.groupBy("log_hour", "unit_id").agg(
        F.count("*").alias("rows"), F.count_distinct("request_id").alias("requests")
    )


def latest_hour_as_of(df: DataFrame, as_of: str, max_back: int) -> DataFrame:
    """Newest ``log_hour`` in (as_of - max_back h, as_of] with its row count; empty if none."""
    as_of_s = adlog.hour_start_seconds(F.lit(as_of))
    h = adlog.hour_start_seconds("log_hour")
    lower = adlog.seconds_to_hour(as_of_s - max_back * 3600)
    window = df.where(
        (F.col("log_hour") > lower) & (F.col("log_hour") <= as_of)  # prunes hour partitions
        & (h > as_of_s - max_back * 3600) & (h <= as_of_s)
    )
    return window.groupBy("log_hour").agg(F.count("*").alias("rows")).orderBy(F.col("log_hour").desc()).limit(1)


def latest_log_hour_as_of(spark: SparkSession, folder: str, as_of: str = "2026030512", max_back: int = 20) -> DataFrame:
    return latest_hour_as_of(read_table(spark, folder, "conversions"), as_of, max_back)


def pending_hours(upstream: DataFrame, last_done: str, now_seconds: int, lag_hours: int) -> DataFrame:
    """Hours after ``last_done`` old enough to run whose upstream hour is complete.

    An hour is complete when the upstream log already holds a later hour.
    """
    latest = upstream.select(F.max("log_hour")).scalar()
    h = adlog.hour_start_seconds("log_hour")
    hours = upstream.select("log_hour").where(
        (F.col("log_hour") > last_done) & h.isNotNull() & (h + lag_hours * 3600 <= now_seconds)
    ).distinct()
    return hours.where(F.col("log_hour") < latest).select("log_hour", F.lit(True).alias("ready")).orderBy("log_hour")


def pending_hours_resume(spark: SparkSession, folder: str, last_done: str = "2026030323",
                         now_seconds: int = 1772899200, lag_hours: int = 7) -> DataFrame:
    return pending_hours(read_table(spark, folder, "impressions"), last_done, now_seconds, lag_hours)


def record_done_hour(spark: SparkSession, path: str, hour: str) -> None:
    """Append ``hour`` to the table of finished hours."""
    spark.createDataFrame([(hour,)], "log_hour string").withColumn(
        "finished_at", F.current_timestamp()
    ).write.mode("append").parquet(path)


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

SAMPLE_ROWS_SQL = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id
      ORDER BY updated_at DESC, status DESC, package_name ASC NULLS LAST) AS rn
    FROM campaigns) WHERE rn = 1),
valid AS (
  SELECT * REPLACE (CAST(campaign_id AS BIGINT) AS campaign_id) FROM impressions
  WHERE regexp_full_match(request_id, '[0-9a-fA-F]{24}')
    AND regexp_full_match(campaign_id, '[0-9]+')
    AND ad_type NOT IN ('0', 'appwall')
    AND lower(trim(platform)) IN ('android', 'ios')),
dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id, campaign_id
      ORDER BY log_hour, dev_id, unit_id, app_id, ad_type, platform, country_code, device_brand,
               device_model, os_version, network_type, sdk_version, strategy, time_diff,
               package_size, dmp_tags, ext_stats, price) AS rn2
    FROM valid) WHERE rn2 = 1)
SELECT d.request_id, d.campaign_id,
  to_timestamp(CAST('0x' || substr(d.request_id, 1, 8) AS BIGINT)) AS request_time,
  d.log_hour, d.unit_id, d.app_id, d.ad_type, lower(trim(d.platform)) AS platform, d.country_code,
  CASE WHEN d.device_brand IN ('0', 'none') THEN
    CASE WHEN contains(lower(d.device_model), 'mi') THEN 'xiaomi'
         WHEN contains(lower(d.device_model), 'sm') THEN 'samsung'
         WHEN contains(lower(d.device_model), 'vivo') THEN 'vivo'
         WHEN contains(lower(d.device_model), 'cph') THEN 'oppo'
         ELSE d.device_brand END
    ELSE lower(d.device_brand) END AS device_brand,
  lower(d.device_model) AS device_model,
  coalesce(CASE WHEN json_valid(d.ext_stats) THEN list_filter(CAST(json_extract(d.ext_stats, '$.crt') AS JSON[]),
           lambda x: x->>'type' = '50002')[-1]->>'id' END, 'null') AS creative_id,
  coalesce(CASE WHEN json_valid(d.ext_stats) THEN d.ext_stats->>'tp' END, 's2s') AS third_party,
  c.advertiser_id, c.package_name, d.dev_id, d.dmp_tags
FROM dedup d LEFT JOIN cur c ON d.campaign_id = c.campaign_id
"""

HOURLY_SAMPLES_SQL = f"SELECT * EXCLUDE (dmp_tags) FROM ({SAMPLE_ROWS_SQL})"

HOUR_START_SQL = "epoch(strptime({c} || ' +0800', '%Y%m%d%H %z'))"


def _hour_sql(c: str) -> str:
    return f"epoch(try_strptime({c} || ' +0800', '%Y%m%d%H %z'))"


IMPRESSION_LABEL_JOIN_SQL = f"""
WITH fresh AS (
  SELECT request_id, campaign_id, min(log_hour) AS log_hour FROM impressions
  WHERE regexp_full_match(request_id, '[0-9a-fA-F]{{24}}')
    AND CAST('0x' || substr(request_id, 1, 8) AS BIGINT) >= {_hour_sql('log_hour')} - 86400
  GROUP BY 1, 2),
ev AS (
  SELECT DISTINCT request_id, campaign_id, lower(event_type) AS event, {_hour_sql('log_hour')} AS h
  FROM conversions WHERE lower(event_type) IN ('click', 'install'))
SELECT f.request_id, f.campaign_id, f.log_hour,
  CAST(coalesce(max(CASE WHEN e.event = 'click' THEN 1 ELSE 0 END), 0) AS INT) AS click_label,
  CAST(coalesce(max(CASE WHEN e.event = 'install' THEN 1 ELSE 0 END), 0) AS INT) AS install_label
FROM fresh f LEFT JOIN ev e ON f.request_id = e.request_id AND f.campaign_id = e.campaign_id
  AND e.h >= {_hour_sql('f.log_hour')} AND e.h < {_hour_sql('f.log_hour')} + 6 * 3600
GROUP BY 1, 2, 3
"""

CPC_CLICK_LABELS_SQL = """
SELECT request_id, campaign_id, log_hour,
  max(TRY_CAST(trim(string_split(regexp_replace(regexp_replace(bid_info, '^\\s*\\[', ''), '\\]\\s*$', ''), ',')[1]) AS DOUBLE)) AS bid
FROM conversions
WHERE lower(event_type) = 'click'
  AND trim(string_split(regexp_replace(regexp_replace(bid_info, '^\\s*\\[', ''), '\\]\\s*$', ''), ',')[4]) = '2'
GROUP BY 1, 2, 3
"""

POSTPROCESS_SQL = """
SELECT request_id, campaign_id, log_hour,
  CAST(CASE WHEN TRY_CAST(time_diff AS BIGINT) IS NULL THEN -1
       WHEN CAST(time_diff AS BIGINT) < 0 THEN -1 WHEN CAST(time_diff AS BIGINT) < 120 THEN 1
       WHEN CAST(time_diff AS BIGINT) < 180 THEN 2 WHEN CAST(time_diff AS BIGINT) < 240 THEN 3
       WHEN CAST(time_diff AS BIGINT) < 300 THEN 4 WHEN CAST(time_diff AS BIGINT) < 420 THEN 5
       WHEN CAST(time_diff AS BIGINT) < 660 THEN 6 WHEN CAST(time_diff AS BIGINT) < 3600 THEN 7
       WHEN CAST(time_diff AS BIGINT) < 18000 THEN 8 ELSE 9 END AS INT) AS time_bucket,
  CAST(CASE WHEN TRY_CAST(package_size AS BIGINT) IS NULL OR CAST(package_size AS BIGINT) <= 0 THEN -1
       ELSE least(CAST(package_size AS BIGINT) // 50 + 1, 11) END AS INT) AS size_bucket,
  CAST(least(len(list_filter(string_split(dmp_tags, chr(1)), lambda x: x <> '')), 9) AS INT) AS tag_count
FROM impressions
WHERE (regexp_full_match(time_diff, '-?[0-9]+') OR time_diff IN ('none', 'null'))
  AND (regexp_full_match(package_size, '-?[0-9]+') OR package_size IN ('none', 'null'))
"""

BACKFILL_SQL = f"""
WITH hours AS (
  SELECT strftime(to_timestamp(s) AT TIME ZONE 'Asia/Shanghai', '%Y%m%d%H') AS log_hour
  FROM range({_hour_sql("'2026030100'")}::BIGINT, {_hour_sql("'2026030723'")}::BIGINT + 1, 3600) t(s)),
cur AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY updated_at DESC) rn
  FROM campaigns) WHERE rn = 1),
keys AS (
  SELECT DISTINCT log_hour, request_id, CAST(campaign_id AS BIGINT) AS campaign_id FROM impressions
  WHERE regexp_full_match(request_id, '[0-9a-fA-F]{{24}}') AND regexp_full_match(campaign_id, '[0-9]+')
    AND ad_type NOT IN ('0', 'appwall') AND lower(trim(platform)) IN ('android', 'ios')
    AND log_hour BETWEEN '2026030100' AND '2026030723')
SELECT h.log_hour, CAST(count(k.request_id) AS BIGINT) AS rows
FROM hours h LEFT JOIN keys k ON h.log_hour = k.log_hour GROUP BY 1
"""

SAMPLES_BY_AD_TYPE_SQL = f"SELECT ad_type, count(*) AS rows FROM ({HOURLY_SAMPLES_SQL}) GROUP BY 1"

COLUMN_HISTOGRAM_SQL = """
WITH u AS (
  UNPIVOT (SELECT ad_type, platform, country_code, network_type, strategy, sdk_version FROM impressions)
  ON ad_type, platform, country_code, network_type, strategy, sdk_version INTO NAME column_name VALUE value)
SELECT column_name, value, count(*) AS count, count(*) / (SELECT count(*) FROM impressions) AS share
FROM u GROUP BY 1, 2
"""

HOURLY_UNIT_COUNTS_SQL = """
SELECT log_hour, unit_id, count(*) AS rows, count(DISTINCT request_id) AS requests
FROM impressions GROUP BY 1, 2
"""

LATEST_HOUR_SQL = f"""
SELECT log_hour, count(*) AS rows FROM conversions
WHERE {_hour_sql('log_hour')} > {_hour_sql("'2026030512'")} - 20 * 3600
  AND {_hour_sql('log_hour')} <= {_hour_sql("'2026030512'")}
GROUP BY 1 ORDER BY 1 DESC LIMIT 1
"""

PENDING_HOURS_SQL = f"""
SELECT DISTINCT log_hour, true AS ready FROM impressions
WHERE log_hour > '2026030323' AND {_hour_sql('log_hour')} + 7 * 3600 <= 1772899200
  AND log_hour < (SELECT max(log_hour) FROM impressions)
"""
