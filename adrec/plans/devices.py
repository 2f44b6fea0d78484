"""Device jobs: seven-day feature sets, sparse index vectors and install training samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrec.functions import adlog
from adrec.operators.ordered import global_positions
from adrec.session import uniform01
from adrec.sources.tables import read_table

# Device features, their output column and the largest set a kept device may have.
DEVICE_FEATURES = [
    ("app_id", "app_ids", 10),
    ("unit_id", "unit_ids", 10),
    ("country_code", "country_codes", 1),
    ("device_brand", "device_brands", 1),
    ("network_type", "network_types", 5),
    ("ad_type", "ad_types", 5),
    ("dmp_tags", "dmp_tags", 10),
]

# Values that stand for "unknown" in a device feature set.
PLACEHOLDERS = ["0", "0x0", "none", "null", ""]


def known_device(col="dev_id") -> Column:
    """False for the all-zero device id (unknown device)."""
    c = F.col(col)
    return c.isNotNull() & ~c.rlike("^[0-]+$")


def _feature_values(name: str) -> Column:
    if name == "dmp_tags":
        return F.transform(F.split(F.col("dmp_tags"), "\x01"), lambda x: F.trim(x))
    v = F.trim(F.col(name))
    return F.lower(v) if name == "device_brand" else v


def _clean_set(values: Column) -> Column:
    real = F.filter(values, lambda x: ~x.isin(*PLACEHOLDERS))
    return F.when(F.size(real) > 0, F.array_sort(real)).otherwise(F.array(F.lit("none")))


def raw_device_sets(rows: DataFrame, group: list[str]) -> DataFrame:
    """Per ``group``: the distinct values of every device feature, before cleaning and caps.

    ``collect_set`` is combined map-side, so a very hot device only ships small partial sets.
    The same aggregation runs as a streaming state update.
    """
    aggs = []
    for name, out, _ in DEVICE_FEATURES:
        if name == "dmp_tags":
            aggs.append(F.array_distinct(F.flatten(F.collect_set(_feature_values(name)))).alias(out))
        else:
            aggs.append(F.collect_set(_feature_values(name)).alias(out))
    return rows.groupBy(*group).agg(*aggs)


def finish_device_sets(sets: DataFrame, group: list[str]) -> DataFrame:
    """Remove placeholders, sort, and drop devices whose sets exceed their caps."""
    sets = sets.select(*group, *[_clean_set(F.col(out)).alias(out) for _, out, _ in DEVICE_FEATURES])
    fits = F.lit(True)
    for _, out, cap in DEVICE_FEATURES:
        fits = fits & (F.size(out) <= cap)
    return sets.where(fits)


def device_sets(rows: DataFrame, group: list[str]) -> DataFrame:
    """Per ``group`` (device, or end day and device): cleaned, capped feature sets."""
    return finish_device_sets(raw_device_sets(rows, group), group)


def window_rows(impressions: DataFrame, end_hour: str, days: int = 7) -> DataFrame:
    start = adlog.shift_hour(end_hour, -(days * 24 - 1))
    return impressions.where(known_device() & F.col("log_hour").between(start, end_hour))


def device_feature_sets(spark: SparkSession, folder: str, end_hour: str = "2026030723") -> DataFrame:
    """Seven-day feature sets per known device, up to ``end_hour`` inclusive."""
    rows = window_rows(read_table(spark, folder, "impressions"), end_hour)
    return device_sets(rows, ["dev_id"])


def rolling_device_sets(impressions: DataFrame, first_day: str, last_day: str, days: int = 7) -> DataFrame:
    """Device sets for every end day (``yyyyMMdd``, UTC+8) in a range, over its trailing ``days``.

    Each row is copied to the (at most ``days``) end days whose window holds its log hour, so all
    days are computed in one aggregation instead of one job per day.
    """
    day = F.to_date(F.substring("log_hour", 1, 8), "yyyyMMdd")
    first = F.to_date(F.lit(first_day), "yyyyMMdd")
    last = F.to_date(F.lit(last_day), "yyyyMMdd")
    rows = impressions.where(known_device() & F.col("log_hour").rlike("^[0-9]{10}$")).withColumn(
        "end_date", F.explode(F.sequence(day, F.date_add(day, days - 1)))
    )
    rows = rows.where(F.col("end_date").between(first, last)).withColumn(
        "end_day", F.date_format("end_date", "yyyyMMdd"))
    return device_sets(rows, ["end_day", "dev_id"])


def write_daily_sets(sets: DataFrame, path: str) -> None:
    """One output folder per end day; rerunning a day replaces only that day."""
    sets.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("end_day").parquet(path)


# ---------------------------------------------------------------- sparse vectors


def feature_dictionary(sets: DataFrame) -> DataFrame:
    """(feature, value, index): one contiguous index block per feature, in the fixed feature order.

    Inside a block values are ordered by number of devices desc, then value. Blocks follow each other, so an index is
    the value's place in one order over all features; it is found by a sort over all tasks.
    """
    order = {out: i for i, (_, out, _) in enumerate(DEVICE_FEATURES)}
    pairs = sets.select(
        "dev_id",
        F.explode(F.array(*[
            F.struct(F.lit(order[out]).alias("f_pos"), F.lit(name).alias("feature"), F.col(out).alias("vals"))
            for name, out, _ in DEVICE_FEATURES
        ])).alias("f"),
    ).select("dev_id", "f.f_pos", "f.feature", F.explode("f.vals").alias("value")).where("value <> 'none'")
    counts = pairs.groupBy("f_pos", "feature", "value").agg(F.count_distinct("dev_id").alias("devices"))
    placed = global_positions(counts, [F.col("f_pos"), F.desc("devices"), F.col("value")], "index")
    return placed.select("feature", "value", (F.col("index") + 1).cast("long").alias("index"))


def sparse_vectors(sets: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Per device the ascending indexes of all its values (empty when none is indexed)."""
    pairs = sets.select(
        "dev_id",
        F.explode(F.array(*[F.struct(F.lit(name).alias("feature"), F.col(out).alias("vals"))
                            for name, out, _ in DEVICE_FEATURES])).alias("f"),
    ).select("dev_id", "f.feature", F.explode("f.vals").alias("value"))
    idx = pairs.join(dictionary, ["feature", "value"]).groupBy("dev_id").agg(
        F.array_sort(F.collect_list("index")).alias("indexes"))
    return sets.select("dev_id").join(idx, "dev_id", "left").select(
        "dev_id", F.coalesce("indexes", F.array().cast("array<bigint>")).alias("indexes"))


def device_sparse_vectors(spark: SparkSession, folder: str, end_hour: str = "2026030723") -> DataFrame:
    sets = device_feature_sets(spark, folder, end_hour)
    return sparse_vectors(sets, feature_dictionary(sets))


def sparse_text(vectors: DataFrame) -> DataFrame:
    """``dev idx:1 idx:1 ...`` text lines."""
    body = F.concat_ws(" ", F.transform("indexes", lambda i: F.concat(i.cast("string"), F.lit(":1"))))
    return vectors.select(F.concat_ws(" ", F.col("dev_id"), body).alias("value"))


def write_sparse_vectors(vectors: DataFrame, dictionary: DataFrame, path: str) -> None:
    dictionary.write.mode("overwrite").parquet(f"{path}/dictionary")
    sparse_text(vectors).write.mode("overwrite").text(f"{path}/vectors")


# ---------------------------------------------------------------- install samples


def install_samples(impressions: DataFrame, conversions: DataFrame, ratio: float = 10.0, seed: int = 7) -> DataFrame:
    """Every installing device (label 1) plus other devices sampled at ``ratio`` per positive.

    Each negative is kept independently with probability min(1, ratio * P / R), decided by a hash
    of the device id and seed, so reruns keep the same devices.
    """
    devices = impressions.where(known_device()).select("dev_id").distinct()
    installs = conversions.where(F.lower("event_type") == "install").select(
        "request_id", "campaign_id").distinct()
    pos = (
        impressions.where(known_device()).select("dev_id", "request_id", "campaign_id")
        .join(installs, ["request_id", "campaign_id"], "left_semi").select("dev_id").distinct()
    )
    rest = devices.join(pos, "dev_id", "left_anti")
    p = pos.select(F.count("*")).scalar()
    r = rest.select(F.count("*")).scalar()
    frac = F.least(F.lit(1.0), F.lit(ratio) * p / F.greatest(r, F.lit(1)))
    neg = rest.where(uniform01(F.col("dev_id"), seed=seed) < frac)
    return pos.withColumn("label", F.lit(1)).unionByName(neg.withColumn("label", F.lit(0)))


def install_training_samples(spark: SparkSession, folder: str) -> DataFrame:
    return install_samples(read_table(spark, folder, "impressions"), read_table(spark, folder, "conversions"))


DEVICE_SETS_SQL = r"""
WITH r AS (
  SELECT dev_id, trim(app_id) a, trim(unit_id) u, trim(country_code) c, lower(trim(device_brand)) b,
         trim(network_type) n, trim(ad_type) t, list_transform(string_split(dmp_tags, chr(1)), lambda x: trim(x)) g
  FROM impressions
  WHERE NOT regexp_full_match(dev_id, '[0-]+') AND log_hour BETWEEN '2026030100' AND '2026030723'),
s AS (
  SELECT dev_id, list_distinct(list(a)) a, list_distinct(list(u)) u, list_distinct(list(c)) c,
    list_distinct(list(b)) b, list_distinct(list(n)) n, list_distinct(list(t)) t, list_distinct(flatten(list(g))) g
  FROM r GROUP BY dev_id),
k AS (
  SELECT dev_id,
    list_transform([a, u, c, b, n, t, g], lambda xs: CASE
      WHEN len(list_filter(xs, lambda x: x NOT IN ('0', '0x0', 'none', 'null', ''))) > 0
      THEN list_sort(list_filter(xs, lambda x: x NOT IN ('0', '0x0', 'none', 'null', '')))
      ELSE ['none'] END) AS v
  FROM s)
SELECT dev_id, v[1] AS app_ids, v[2] AS unit_ids, v[3] AS country_codes, v[4] AS device_brands,
  v[5] AS network_types, v[6] AS ad_types, v[7] AS dmp_tags
FROM k
WHERE len(v[1]) <= 10 AND len(v[2]) <= 10 AND len(v[3]) <= 1 AND len(v[4]) <= 1 AND len(v[5]) <= 5
  AND len(v[6]) <= 5 AND len(v[7]) <= 10
"""

DEVICE_VECTORS_SQL = f"""
WITH s AS ({DEVICE_SETS_SQL}),
p AS (
  SELECT dev_id, 1 AS f, 'app_id' AS feature, unnest(app_ids) AS value FROM s
  UNION ALL SELECT dev_id, 2, 'unit_id', unnest(unit_ids) FROM s
  UNION ALL SELECT dev_id, 3, 'country_code', unnest(country_codes) FROM s
  UNION ALL SELECT dev_id, 4, 'device_brand', unnest(device_brands) FROM s
  UNION ALL SELECT dev_id, 5, 'network_type', unnest(network_types) FROM s
  UNION ALL SELECT dev_id, 6, 'ad_type', unnest(ad_types) FROM s
  UNION ALL SELECT dev_id, 7, 'dmp_tags', unnest(dmp_tags) FROM s),
d AS (
  SELECT f, feature, value, row_number() OVER (ORDER BY f, count(DISTINCT dev_id) DESC, value) AS idx
  FROM p WHERE value <> 'none' GROUP BY f, feature, value)
SELECT s.dev_id, coalesce(list_sort(list(d.idx) FILTER (WHERE d.idx IS NOT NULL)), []) AS indexes
FROM s LEFT JOIN p ON s.dev_id = p.dev_id
  LEFT JOIN d ON p.feature = d.feature AND p.value = d.value
GROUP BY s.dev_id
"""
