"""Ad reports: performance roll-ups, recall/hit counts, tag coverage and co-occurrence, feature
crosses and hashed encodings of sample rows, creative group coverage and bid choice."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrec.functions import adlog
from adrec.plans.campaigns import latest_versions
from adrec.plans.samples import dedupe_impressions, invalid_reason, sample_rows
from adrec.session import broadcast_if_small
from adrec.sources.tables import read_table


def conversion_flags(conversions: DataFrame) -> DataFrame:
    """Per (request, campaign): whether any click / install conversion exists (any time)."""
    ev = F.lower(F.trim("event_type"))
    return conversions.groupBy("request_id", "campaign_id").agg(
        F.max((ev == "click").cast("int")).alias("clicked"),
        F.max((ev == "install").cast("int")).alias("installed"),
    )


def performance_rollup(impressions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Impressions, clicks, installs and revenue per unit, campaign and country."""
    imp = dedupe_impressions(impressions).where(F.col("campaign_id") != "none")
    j = imp.join(conversion_flags(conversions), ["request_id", "campaign_id"], "left")
    return j.groupBy("unit_id", "campaign_id", F.upper(F.trim("country_code")).alias("country_code")).agg(
        F.count("*").alias("impressions"),
        F.count_if(F.col("clicked") == 1).alias("clicks"),
        F.count_if(F.col("installed") == 1).alias("installs"),
        F.sum(F.coalesce(F.col("price").try_cast("double"), F.lit(0.0))).alias("revenue"),
    )


def unit_campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    return performance_rollup(read_table(spark, folder, "impressions"), read_table(spark, folder, "conversions"))


def recall_hit_counts(impressions: DataFrame, conversions: DataFrame) -> DataFrame:
    """Recalled (shown) and hit (clicked) counts per unit and per unit and campaign.

    Strategy names starting with ``explore`` or ``fallback`` count as manual recall, the ranker
    strategies as automatic. One conditional aggregation per grouping level (rollup) instead of
    one scan per count.
    """
    imp = dedupe_impressions(impressions)
    j = imp.join(conversion_flags(conversions), ["request_id", "campaign_id"], "left")
    manual = F.col("strategy").startswith("explore") | F.col("strategy").startswith("fallback")
    hit = F.coalesce(F.col("clicked"), F.lit(0)) == 1
    out = j.rollup("unit_id", "campaign_id").agg(
        F.count_if(manual).alias("manual_recalled"),
        F.count_if(manual & hit).alias("manual_hits"),
        F.count_if(~manual).alias("auto_recalled"),
        F.count_if(~manual & hit).alias("auto_hits"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 1, F.lit("unit")).otherwise(F.lit("unit_campaign"))
    return out.where("_g IN (0, 1)").select(level.alias("level"), "unit_id", "campaign_id", "manual_recalled",
                                             "manual_hits", "auto_recalled", "auto_hits")


def unit_recall_hit_counts(spark: SparkSession, folder: str) -> DataFrame:
    return recall_hit_counts(read_table(spark, folder, "impressions"), read_table(spark, folder, "conversions"))


# ---------------------------------------------------------------- tags


def package_impressions(impressions: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Impressions with a numeric campaign id joined to the campaign's current (trimmed) package."""
    cur = latest_versions(campaigns).select("campaign_id", F.trim("package_name").alias("package_name")).where(
        "package_name IS NOT NULL")
    cur = broadcast_if_small(cur, 2_000_000)
    imp = impressions.where(adlog.is_digits("campaign_id")).withColumn("campaign_id", F.col("campaign_id").cast("long"))
    return imp.join(cur, "campaign_id")


def tag_coverage(joined: DataFrame) -> DataFrame:
    """Packages and impression rows per audience tag, with shares of all joined packages and rows."""
    all_pk = joined.select(F.count_distinct("package_name")).scalar()
    all_rows = joined.select(F.count("*")).scalar()
    tagged = joined.select("package_name", F.explode(F.array_distinct(adlog.split_tags("dmp_tags"))).alias("tag"))
    return tagged.groupBy("tag").agg(
        F.count_distinct("package_name").alias("packages"), F.count("*").alias("impressions")
    ).select("tag", "packages", (F.col("packages") / all_pk).alias("package_share"), "impressions",
             (F.col("impressions") / all_rows).alias("impression_share"))


def package_tag_coverage(spark: SparkSession, folder: str) -> DataFrame:
    j = package_impressions(read_table(spark, folder, "impressions"), read_table(spark, folder, "campaigns"))
    return tag_coverage(j)


def tag_cooccurrence(impressions: DataFrame, threshold: float = 0.4, reweight: float = 0.25) -> DataFrame:
    """Conditional co-occurrence p(j | i) of tags per impression row, thresholded and re-weighted.

    Pairs are built inside each row (its own few tags), then counted with map-side combine.
    weight(i, j) = reweight * kept(i, j) / kept entries of column j, plus 1 on the diagonal.
    """
    tags = impressions.select(F.array_distinct(adlog.split_tags("dmp_tags")).alias("t"))
    counts = tags.select(F.explode("t").alias("tag_i")).groupBy("tag_i").agg(F.count("*").alias("n_i"))
    pairs = tags.select(F.explode(F.flatten(F.transform(
        "t", lambda a: F.transform(F.filter("t", lambda b: b != a), lambda b: F.struct(a.alias("tag_i"), b.alias("tag_j"))))
    )).alias("p")).select("p.tag_i", "p.tag_j")
    co = pairs.groupBy("tag_i", "tag_j").agg(F.count("*").alias("co"))
    p = co.join(counts, "tag_i").withColumn("p", F.col("co") / F.col("n_i")).where(F.col("p") >= threshold)
    colsum = p.groupBy("tag_j").agg(F.count("*").alias("kept_in_col"))
    off = p.join(colsum, "tag_j").select("tag_i", "tag_j", "p", (F.lit(reweight) / F.col("kept_in_col")).alias("weight"))
    diag = counts.select("tag_i", F.col("tag_i").alias("tag_j"), F.lit(1.0).alias("p"), F.lit(1.0).alias("weight"))
    return off.unionByName(diag)


def tag_cooccurrence_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    return tag_cooccurrence(read_table(spark, folder, "impressions"))


# ---------------------------------------------------------------- crosses and hashing

CROSS_SCHEMAS = ["ad_type#country_code", "unit_id#app_id#ad_type", "platform#dmp_tags"]


def crossed_features(schemas: list[str]) -> Column:
    """Array of (schema, feature): the crossed ``name=value`` features of a sample row, the cartesian product of each
    schema's field values. Built with nested ``transform``/``flatten`` inside the row, so no shuffle is needed."""
    def values(name):
        if name == "dmp_tags":
            return F.array_distinct(adlog.split_tags("dmp_tags"))
        return F.array(F.col(name).cast("string"))

    def prefixed(name):
        return lambda v: F.concat(F.lit(name + "="), v)

    def extend(vals, name):
        return lambda a: F.transform(vals, lambda v: F.concat(a, F.lit("#" + name + "="), v))

    def tagged(schema):
        return lambda f: F.struct(F.lit(schema).alias("schema"), f.alias("feature"))

    out = []
    for schema in schemas:
        names = schema.split("#")
        acc = F.transform(values(names[0]), prefixed(names[0]))
        for n in names[1:]:
            acc = F.flatten(F.transform(acc, extend(values(n), n)))
        out.append(F.transform(F.array_distinct(acc), tagged(schema)))
    return F.flatten(F.array(*out))


def feature_cross(samples: DataFrame, schemas: list[str]) -> DataFrame:
    """One row per sample, schema and crossed feature."""
    return samples.select("request_id", "campaign_id", F.explode(crossed_features(schemas)).alias("x")).select(
        "request_id", "campaign_id", "x.schema", "x.feature")


def sample_feature_crosses(spark: SparkSession, folder: str) -> DataFrame:
    rows = sample_rows(read_table(spark, folder, "impressions"), read_table(spark, folder, "campaigns"))
    return feature_cross(rows, CROSS_SCHEMAS)


HASHED_FEATURES = ["ad_type", "platform", "country_code", "device_brand", "network_type", "unit_id", "app_id"]


def hash_bucket(col, n: int, mask_zero: bool = True):
    """Bucket in [0, n); with ``mask_zero`` missing words map to 0 and values to [1, n)."""
    c = F.col(col) if isinstance(col, str) else col
    h = F.pmod(F.xxhash64(c), F.lit(n - 1 if mask_zero else n))
    if not mask_zero:
        return h.cast("int")
    missing = c.isNull() | F.lower(F.trim(c)).isin(*adlog.SENTINELS)
    return F.when(missing, 0).otherwise(h + 1).cast("int")


def hashed_encoding(samples: DataFrame, features: list[str], buckets: int = 1 << 20) -> DataFrame:
    return samples.select("request_id", "campaign_id",
                          *[hash_bucket(f, buckets).alias(f"{f}_bucket") for f in features])


def hashed_feature_encoding(spark: SparkSession, folder: str) -> DataFrame:
    """Hash buckets of the categorical fields of valid, deduplicated impression lines (0 = missing)."""
    imps = read_table(spark, folder, "impressions")
    rows = dedupe_impressions(imps.where(invalid_reason(imps).isNull()))
    return hashed_encoding(rows.withColumn("platform", adlog.clean_platform("platform")), HASHED_FEATURES)


# ---------------------------------------------------------------- creative groups and bids


def creative_group_coverage(impressions: DataFrame, conversions: DataFrame, min_impressions: int = 10) -> DataFrame:
    """Per creative group (impressions of one creative id within a campaign): members, impressions,
    installs and revenue, plus squeeze rate (groups / members) and revenue share of multi-member groups.

    Members are the distinct (campaign, creative) pairs with at least ``min_impressions``
    impressions; a group is the creative id shared across campaigns.
    """
    parsed = adlog.ext_stats("ext_stats")
    imp = dedupe_impressions(impressions).select(
        "request_id", "campaign_id", adlog.crt_id(parsed, "50002").alias("creative_id"),
        F.coalesce(F.col("price").try_cast("double"), F.lit(0.0)).alias("revenue"))
    imp = imp.where("creative_id <> 'null'").join(conversion_flags(conversions), ["request_id", "campaign_id"], "left")
    members = imp.groupBy("creative_id", "campaign_id").agg(
        F.count("*").alias("impressions"), F.count_if(F.col("installed") == 1).alias("installs"),
        F.sum("revenue").alias("revenue")).where(F.col("impressions") >= min_impressions)
    groups = members.groupBy("creative_id").agg(
        F.count("*").alias("members"), F.sum("impressions").alias("impressions"),
        F.sum("installs").alias("installs"), F.sum("revenue").alias("revenue"))
    n_groups = groups.select(F.count("*")).scalar()
    n_members = groups.select(F.sum("members")).scalar()
    total_rev = groups.select(F.sum("revenue")).scalar()
    multi_rev = groups.where("members > 1").select(F.coalesce(F.sum("revenue"), F.lit(0.0))).scalar()
    return groups.select(
        F.col("creative_id").alias("group_id"), "members", "impressions", "installs", "revenue",
        (n_groups / n_members).alias("squeeze_rate"),
        (multi_rev / total_rev).alias("multi_member_revenue_share"))


def creative_group_revenue_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return creative_group_coverage(read_table(spark, folder, "impressions"), read_table(spark, folder, "conversions"))


def bid_profit(conversions: DataFrame, grid_steps: int = 200) -> DataFrame:
    """Per billing model: fit a logistic win-rate curve sigma(a * bid + b) and pick the profit-optimal bid.

    A bid is the first ``bid_info`` field of a request and campaign, and wins if an install follows. The log
    holds no bids without a click or install, so the curve says how likely a paid click is to win an install. It
    is fitted from the share of wins per bid decile (logit least squares); the value of a win (cpm) is the
    mean bid. profit(bid) = (cpm - bid) * sigma(a * bid + b) over a grid of bids.
    """
    bid = adlog.bracket_field("bid_info", 1).try_cast("double")
    model = adlog.bracket_field("bid_info", 3)
    win = (F.lower("event_type") == "install").cast("double")
    rows = conversions.select("request_id", "campaign_id", bid.alias("bid"), F.lower(model).alias("model"), win.alias("won")).where(
        "bid > 0").groupBy("request_id", "campaign_id", "model").agg(F.max("bid").alias("bid"), F.max("won").alias("won"))
    cuts = rows.groupBy("model").agg(F.percentile_approx("bid", [k / 10 for k in range(1, 10)]).alias("cuts"))
    dec = rows.join(cuts, "model").withColumn("bin", F.size(F.filter("cuts", lambda c: c < F.col("bid"))))
    per_bin = dec.groupBy("model", "bin").agg(F.avg("bid").alias("x"), F.avg("won").alias("rate"))
    per_bin = per_bin.withColumn("y", F.log(F.least(F.greatest("rate", F.lit(1e-3)), F.lit(1 - 1e-3)) /
                                           (1 - F.least(F.greatest("rate", F.lit(1e-3)), F.lit(1 - 1e-3)))))
    fit = per_bin.groupBy("model").agg(
        F.regr_slope("y", "x").alias("a"), F.regr_intercept("y", "x").alias("b"),
        F.max("x").alias("max_bid"))
    cpm = rows.groupBy("model").agg(F.avg("bid").alias("cpm"))
    grid = fit.join(cpm, "model").withColumn(
        "g", F.explode(F.sequence(F.lit(1), F.lit(grid_steps)))).withColumn(
        "bid", F.col("g") * F.col("cpm") / grid_steps)
    grid = grid.withColumn("win_rate", 1 / (1 + F.exp(-(F.coalesce("a", F.lit(0.0)) * F.col("bid") + F.coalesce("b", F.lit(0.0))))))
    grid = grid.withColumn("profit", (F.col("cpm") - F.col("bid")) * F.col("win_rate"))
    return grid.groupBy("model").agg(
        F.first("a").alias("a"), F.first("b").alias("b"), F.first("cpm").alias("cpm"),
        F.max_by("bid", F.struct("profit", F.negative("bid"))).alias("best_bid"),
        F.max("profit").alias("best_profit"))


def bid_profit_optimum(spark: SparkSession, folder: str) -> DataFrame:
    return bid_profit(read_table(spark, folder, "conversions"))


PERFORMANCE_SQL = """
WITH d AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id, campaign_id ORDER BY log_hour, dev_id,
      unit_id, app_id, ad_type, platform, country_code, device_brand, device_model, os_version, network_type,
      sdk_version, strategy, time_diff, package_size, dmp_tags, ext_stats, price) rn FROM impressions)
  WHERE rn = 1 AND campaign_id <> 'none'),
c AS (SELECT request_id, campaign_id, max((lower(trim(event_type)) = 'click')::INT) clicked,
        max((lower(trim(event_type)) = 'install')::INT) installed FROM conversions GROUP BY 1, 2)
SELECT d.unit_id, d.campaign_id, upper(trim(d.country_code)) AS country_code, count(*) AS impressions,
  count(*) FILTER (WHERE c.clicked = 1) AS clicks, count(*) FILTER (WHERE c.installed = 1) AS installs,
  sum(coalesce(TRY_CAST(d.price AS DOUBLE), 0)) AS revenue
FROM d LEFT JOIN c ON d.request_id = c.request_id AND d.campaign_id = c.campaign_id GROUP BY 1, 2, 3
"""

TAG_COVERAGE_SQL = """
WITH cur AS (SELECT campaign_id, trim(package_name) AS package_name FROM (
    SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY updated_at DESC, status DESC,
      package_name NULLS LAST) rn FROM campaigns) WHERE rn = 1 AND package_name IS NOT NULL),
j AS (SELECT i.dmp_tags, c.package_name FROM impressions i JOIN cur c
      ON regexp_full_match(i.campaign_id, '[0-9]+') AND CAST(i.campaign_id AS BIGINT) = c.campaign_id),
t AS (SELECT package_name, unnest(list_distinct(list_filter(string_split(dmp_tags, chr(1)), lambda x: x <> ''))) AS tag FROM j)
SELECT tag, count(DISTINCT package_name) AS packages,
  count(DISTINCT package_name) / (SELECT count(DISTINCT package_name) FROM j) AS package_share,
  count(*) AS impressions, count(*) / (SELECT count(*) FROM j) AS impression_share
FROM t GROUP BY 1
"""

TAG_COOCCURRENCE_SQL = """
WITH r AS (SELECT row_number() OVER () AS rid, list_distinct(list_filter(string_split(dmp_tags, chr(1)), lambda x: x <> '')) t FROM impressions),
e AS (SELECT rid, unnest(t) AS tag FROM r),
n AS (SELECT tag, count(*) AS n FROM e GROUP BY 1),
co AS (SELECT a.tag AS tag_i, b.tag AS tag_j, count(*) AS co FROM e a JOIN e b ON a.rid = b.rid AND a.tag <> b.tag GROUP BY 1, 2),
p AS (SELECT tag_i, tag_j, co / n.n AS p FROM co JOIN n ON co.tag_i = n.tag WHERE co / n.n >= 0.4),
cs AS (SELECT tag_j, count(*) AS k FROM p GROUP BY 1)
SELECT tag_i, p.tag_j, p, 0.25 / k AS weight FROM p JOIN cs ON p.tag_j = cs.tag_j
UNION ALL SELECT tag, tag, 1.0, 1.0 FROM n
"""
