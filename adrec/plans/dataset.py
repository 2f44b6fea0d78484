"""Recommendation data set preparation: filtering, k-core, dense ids, features, splits and sequences.

Interactions are (user_id, item_id, rating, timestamp); user and item feature tables are keyed by
their id. Every step is a DataFrame -> DataFrame function; the jobs compose them in a fixed order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrec.operators.dedupe import keep_first
from adrec.operators.ids import dense_ids, first_appearance_ids
from adrec.operators.joins import PARTNER_ROWS
from adrec.operators.ordered import group_positions
from adrec.session import broadcast_if_small, cut_lineage, uniform01, written
from adrec.sources.tables import read_table

INTER = ["user_id", "item_id", "rating", "timestamp"]


def _tables(spark, folder, *names):
    return [read_table(spark, folder, n) for n in names]


# ---------------------------------------------------------------- filters


def drop_null_ids(inter: DataFrame) -> DataFrame:
    return inter.where(F.col("user_id").isNotNull() & F.col("item_id").isNotNull())


def drop_null_ids_query(spark: SparkSession, folder: str) -> DataFrame:
    return drop_null_ids(read_table(spark, folder, "interactions"))


def dedupe_interactions(inter: DataFrame, keep: str = "first") -> DataFrame:
    """One row per (user, item): earliest (or latest) timestamp, ties larger rating (nulls last)."""
    ts = F.col("timestamp").asc() if keep == "first" else F.col("timestamp").desc()
    return keep_first(drop_null_ids(inter), ["user_id", "item_id"], [ts, F.col("rating").desc_nulls_last()])


def dedupe_interactions_query(spark: SparkSession, folder: str, keep: str = "first") -> DataFrame:
    return dedupe_interactions(read_table(spark, folder, "interactions"), keep)


def filter_by_value(spark: SparkSession, folder: str) -> DataFrame:
    """Rows inside the value bounds of each table, tagged with the table they came from."""
    inter, users, items = _tables(spark, folder, "interactions", "user_profiles", "item_profiles")
    i = inter.where(F.col("rating") >= 3).select(
        F.lit("interactions").alias("table_name"), "user_id", "item_id", F.col("rating").alias("value"))
    u = users.where(F.col("age").between(18, 60)).select(
        F.lit("user_profiles").alias("table_name"), "user_id", F.lit(None).cast("string").alias("item_id"),
        F.col("age").alias("value"))
    it = items.where(F.col("price") <= 100).select(
        F.lit("item_profiles").alias("table_name"), F.lit(None).cast("string").alias("user_id"), "item_id",
        F.col("price").alias("value"))
    return i.unionByName(u).unionByName(it)


def filter_inter_by_features(inter: DataFrame, users: DataFrame, items: DataFrame) -> DataFrame:
    """Interactions whose user and item both exist in the feature tables (semi joins)."""
    return inter.join(users.select("user_id"), "user_id", "left_semi").join(
        items.select("item_id"), "item_id", "left_semi").select(*INTER)


def filter_inter_by_features_query(spark: SparkSession, folder: str) -> DataFrame:
    return filter_inter_by_features(*_tables(spark, folder, "interactions", "user_profiles", "item_profiles"))


def kcore(inter: DataFrame, min_user: int | None = 10, max_user: int | None = None,
          min_item: int | None = 10, max_item: int | None = None) -> DataFrame:
    """Remove users and items whose row counts fall outside the bounds until nothing changes.

    Each round counts rows per user and per item (map-side combined) and writes the rows inside both bounds
    into the shared checkpoint folder. The users and items to remove are soon few, and are then sent to the rows
    rather than the rows to them. With only minimums this converges to the unique largest such subset.
    """
    def ok(c, lo, hi):
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col(c) >= lo)
        if hi is not None:
            cond = cond & (F.col(c) <= hi)
        return cond

    cur = written(drop_null_ids(inter))
    while True:
        outside = [(key, written(cur.groupBy(key).agg(F.count("*").alias("_n")).where(~ok("_n", lo, hi)).select(key)))
                   for key, lo, hi in (("user_id", min_user, max_user), ("item_id", min_item, max_item))]
        if all(keys.isEmpty() for _, keys in outside):
            return cur
        kept = cur
        for key, keys in outside:
            kept = kept.join(broadcast_if_small(keys, PARTNER_ROWS), key, "left_anti")
        cur = written(kept.select(*cur.columns))


def kcore_filter(spark: SparkSession, folder: str, min_user=10, max_user=None, min_item=10, max_item=None) -> DataFrame:
    return kcore(read_table(spark, folder, "interactions"), min_user, max_user, min_item, max_item)


# ---------------------------------------------------------------- ids


ID_ORDER = ["timestamp", "user_id", "item_id"]


def remap_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Dense user ids (one space over all tables) and item ids (another), by first appearance."""
    inter, users, items, scored = _tables(spark, folder, "interactions", "user_profiles", "item_profiles", "scored_items")

    def kind_ids(kind, col, profile):
        prof = profile.select(F.col(col).alias("token"))
        sc = scored.select(F.col(col).alias("token"))
        base = first_appearance_ids(inter, col, ID_ORDER, prof)
        # tokens only in scored lists come after profile-only tokens
        only = sc.where("token IS NOT NULL").distinct().join(base.select("token"), "token", "left_anti")
        maxid = base.select(F.coalesce(F.max("id"), F.lit(0))).scalar()
        extra = dense_ids(only, [F.col("token")], start=0).select("token", (F.col("id") + maxid + 1).alias("id"))
        return base.unionByName(extra).select(F.lit(kind).alias("kind"), "token", "id")

    return kind_ids("user", "user_id", users).unionByName(kind_ids("item", "item_id", items))


def lookup_ids(df: DataFrame, col: str, mapping: DataFrame, out: str) -> DataFrame:
    """Replace token column ``col`` by its id; a non-null token without an id raises an error."""
    m = mapping.select(F.col("token").alias(col), F.col("id").alias(out))
    j = df.join(m, col, "left")
    return j.withColumn(out, F.when(F.col(col).isNotNull() & F.col(out).isNull(),
                                    F.raise_error(F.concat(F.lit("unmapped token: "), F.col(col))).cast("long"))
                        .otherwise(F.col(out)))


def interaction_dataset_prep(spark: SparkSession, folder: str, core: int = 5) -> DataFrame:
    """Null ids -> dedupe -> rating 3..5 -> known users/items -> k-core -> dense ids by first appearance."""
    inter, users, items = _tables(spark, folder, "interactions", "user_profiles", "item_profiles")
    d = dedupe_interactions(inter, "first")
    d = d.where(F.col("rating").between(3, 5))
    d = filter_inter_by_features(d, users, items)
    d = kcore(d, core, None, core, None)
    uid = first_appearance_ids(d, "user_id", ID_ORDER)
    iid = first_appearance_ids(d, "item_id", ID_ORDER)
    d = lookup_ids(d, "user_id", uid, "user_idx")
    d = lookup_ids(d, "item_id", iid, "item_idx")
    return d.select("user_id", "item_id", "user_idx", "item_idx", "rating", "timestamp")


def write_dataset(ds: DataFrame, path: str) -> None:
    """Write the filtered data set and its user and item id maps."""
    ds.write.mode("overwrite").parquet(f"{path}/interactions")
    ds.select(F.col("user_id").alias("token"), F.col("user_idx").alias("id")).distinct().write.mode(
        "overwrite").parquet(f"{path}/user_ids")
    ds.select(F.col("item_id").alias("token"), F.col("item_idx").alias("id")).distinct().write.mode(
        "overwrite").parquet(f"{path}/item_ids")


# ---------------------------------------------------------------- features


def fill_missing_features(spark: SparkSession, folder: str) -> DataFrame:
    """Per user and item: numeric field with column-mean fill, token with [PAD], list with []."""
    users, items = _tables(spark, folder, "user_profiles", "item_profiles")

    def fill(df, kind, idc, num, tok, lst):
        mean = df.select(F.avg(num)).scalar()
        t = F.col(tok)
        return df.select(
            F.lit(kind).alias("kind"), F.col(idc).alias("id"),
            F.coalesce(F.col(num), mean).alias("num_value"),
            F.when(t.isNull() | (t == ""), F.lit("[PAD]")).otherwise(t).alias("token_value"),
            F.coalesce(F.col(lst), F.array().cast("array<string>")).alias("list_value"))

    return fill(users, "user", "user_id", "age", "gender", "profile").unionByName(
        fill(items, "item", "item_id", "price", "release_year", "genres"))


def label_by_threshold(spark: SparkSession, folder: str, threshold: float = 4.0) -> DataFrame:
    inter = read_table(spark, folder, "interactions")
    return inter.where(F.col("rating").isNotNull()).select(
        "user_id", "item_id", "timestamp", (F.col("rating") >= threshold).cast("int").alias("label"))


def min_max_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Each numeric field scaled to [0, 1] by its table-wide min and max (constant -> 1.0)."""
    inter, items = _tables(spark, folder, "interactions", "item_profiles")

    def scale(df, table, idc, field):
        lo = df.select(F.min(field)).scalar()
        hi = df.select(F.max(field)).scalar()
        x = F.col(field)
        scaled = F.when(x.isNull(), F.lit(None).cast("double")).when(hi == lo, F.lit(1.0)).otherwise(
            (x - lo) / (hi - lo))
        return df.select(F.lit(table).alias("table_name"), F.col(idc).alias("row_id"), F.lit(field).alias("field"),
                         scaled.alias("scaled"))

    return scale(inter, "interactions", "user_id", "rating").unionByName(scale(items, "item_profiles", "item_id", "price"))


def dataset_statistics(spark: SparkSession, folder: str) -> DataFrame:
    inter = drop_null_ids(read_table(spark, folder, "interactions"))
    per_user = inter.groupBy("user_id").agg(F.count("*").alias("n"))
    lens = per_user.select(F.min("n").alias("min_user_len"), F.max("n").alias("max_user_len"))
    base = inter.agg(F.count_distinct("user_id").alias("users"), F.count_distinct("item_id").alias("items"),
                     F.count("*").alias("interactions"))
    mn = lens.select("min_user_len").scalar()
    mx = lens.select("max_user_len").scalar()
    return base.select(
        "users", "items", "interactions",
        (F.col("interactions") / F.col("users")).alias("avg_per_user"),
        (F.col("interactions") / F.col("items")).alias("avg_per_item"),
        F.lit(mn).cast("long").alias("min_user_len"), F.lit(mx).cast("long").alias("max_user_len"),
        (1 - F.col("interactions") / (F.col("users") * F.col("items"))).alias("sparsity"))


# ---------------------------------------------------------------- matrices and graphs


def interaction_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Long-form user x item matrix with the latest rating (1.0 when null) and dense ids."""
    ids = remap_ids(spark, folder)
    inter = drop_null_ids(read_table(spark, folder, "interactions"))
    latest = keep_first(inter, ["user_id", "item_id"], [F.col("timestamp").desc(), F.col("rating").desc_nulls_last()])
    u = ids.where("kind = 'user'").select(F.col("token").alias("user_id"), F.col("id").alias("user_idx"))
    i = ids.where("kind = 'item'").select(F.col("token").alias("item_id"), F.col("id").alias("item_idx"))
    return latest.join(u, "user_id").join(i, "item_id").select(
        "user_idx", "item_idx", F.coalesce("rating", F.lit(1.0)).alias("value"))


def normalized_adjacency(spark: SparkSession, folder: str) -> DataFrame:
    """Both directions of each distinct user-item edge, weighted 1 / sqrt(deg(u) deg(i))."""
    edges = drop_null_ids(read_table(spark, folder, "interactions")).select("user_id", "item_id").distinct()
    du = edges.groupBy("user_id").agg(F.count("*").alias("du"))
    di = edges.groupBy("item_id").agg(F.count("*").alias("di"))
    w = edges.join(du, "user_id").join(di, "item_id").withColumn(
        "weight", 1 / F.sqrt((F.col("du") + 1e-7) * (F.col("di") + 1e-7)))
    return w.select(F.lit("user").alias("src_kind"), F.col("user_id").alias("src"), F.col("item_id").alias("dst"),
                    "weight").unionByName(
        w.select(F.lit("item").alias("src_kind"), F.col("item_id").alias("src"), F.col("user_id").alias("dst"),
                 "weight"))


def kg_entity_relabel(spark: SparkSession, folder: str) -> DataFrame:
    """Knowledge-graph triples with linked entities replaced by their item ids."""
    kg, links, inter = _tables(spark, folder, "kg_triples", "item_links", "interactions")
    ents = kg.select(F.col("head_id").alias("entity_id")).unionByName(kg.select(F.col("tail_id").alias("entity_id")))
    kept = links.join(inter.select("item_id"), "item_id", "left_semi").join(ents, "entity_id", "left_semi")
    emap = kept.groupBy("entity_id").agg(F.min("item_id").alias("item_id"))
    t = kg.select("head_id", "relation_id", "tail_id").distinct()
    h = emap.select(F.col("entity_id").alias("head_id"), F.col("item_id").alias("h_item"))
    tl = emap.select(F.col("entity_id").alias("tail_id"), F.col("item_id").alias("t_item"))
    j = t.join(h, "head_id", "left").join(tl, "tail_id", "left")
    return j.select(F.coalesce("h_item", "head_id").alias("head"), "relation_id",
                    F.coalesce("t_item", "tail_id").alias("tail"),
                    F.col("h_item").isNotNull().alias("head_is_item"),
                    F.col("t_item").isNotNull().alias("tail_is_item")).distinct()


# ---------------------------------------------------------------- sequences


def seq_order():
    return [F.col("timestamp").asc(), F.col("item_id").asc()]


def user_item_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Each user's items and times in time order (ties by item id)."""
    inter = drop_null_ids(read_table(spark, folder, "interactions"))
    s = inter.groupBy("user_id").agg(F.array_sort(F.collect_list(F.struct("timestamp", "item_id"))).alias("s"))
    return s.select("user_id", F.transform("s", lambda x: x["item_id"]).alias("items"),
                    F.transform("s", lambda x: x["timestamp"]).alias("times"), F.size("s").alias("length"))


def histories(placed: DataFrame, max_len: int, others: Sequence[str] = ()) -> DataFrame:
    """(user_id, pos, item_id, history): the up to ``max_len`` items before each row of ``placed`` (user_id, pos, item_id), oldest first.

    Columns of ``placed`` named by ``others`` follow.

    Positions count from 1. A user's rows are kept in blocks of ``max_len``. A row's history lies in its own block and
    the one before, so each block meets one other block, and no task holds a whole heavy user's items.
    """
    blocks = cut_lineage(placed.groupBy("user_id", F.floor((F.col("pos") - 1) / max_len).alias("blk")).agg(
        F.sort_array(F.collect_list(F.struct("pos", "item_id", *others))).alias("rows")))
    earlier = blocks.select("user_id", (F.col("blk") + 1).alias("blk"), F.col("rows.item_id").alias("before"))
    before = F.coalesce("before", F.array().cast("array<string>"))
    both = blocks.join(earlier, ["user_id", "blk"], "left").select(
        "user_id", "rows", F.size(before).alias("offset"), F.concat(before, "rows.item_id").alias("items"))
    known = F.col("offset") + F.col("i")
    return both.select("user_id", "items", "offset", F.posexplode("rows").alias("i", "row")).select(
        "user_id", "row.pos", "row.item_id",
        F.slice("items", F.greatest(F.lit(1), known - max_len + 1), F.least(known, F.lit(max_len))).alias("history"),
        *(F.col(f"row.{c}") for c in others))


def placed_in_time(spark: SparkSession, folder: str) -> DataFrame:
    """(user_id, item_id, pos, group_rows): every interaction with its place, from 1, among the user's rows in time order."""
    inter = drop_null_ids(read_table(spark, folder, "interactions")).select("user_id", "item_id", "timestamp")
    return group_positions(inter, ["user_id"], seq_order(), "pos").select("user_id", "item_id", "pos", "group_rows")


def sequence_augment(spark: SparkSession, folder: str, max_len: int = 50) -> DataFrame:
    """Next-item rows: for each position p >= 2, the previous up to ``max_len`` items and the target."""
    rows = histories(placed_in_time(spark, folder), max_len).where("pos >= 2")
    return rows.select("user_id", F.col("pos").cast("int").alias("position"), F.col("item_id").alias("target"), "history",
                       F.size("history").alias("history_length"))


def short_long_history(spark: SparkSession, folder: str, short: int = 5) -> DataFrame:
    seq = user_item_sequences(spark, folder)
    rev = F.reverse("items")
    return seq.select("user_id", F.slice(rev, 1, short).alias("short_items"),
                      F.least(F.col("length"), F.lit(short)).alias("short_length"),
                      F.when(F.col("length") > short, F.slice(rev, short + 1, 1 << 30))
                      .otherwise(F.array().cast("array<string>")).alias("long_items"),
                      F.greatest(F.col("length") - short, F.lit(0)).alias("long_length"))


def session_transition_graph(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct consecutive item transitions inside user-day sessions, normalised both ways."""
    from pyspark.sql import Window

    inter = drop_null_ids(read_table(spark, folder, "interactions"))
    s = inter.withColumn("day", F.to_date(F.timestamp_seconds(F.col("timestamp").cast("long"))))
    w = Window.partitionBy("user_id", "day").orderBy("timestamp", "item_id")
    e = s.select("user_id", "day", F.col("item_id").alias("src_item"), F.lead("item_id").over(w).alias("dst_item"))
    e = e.where("dst_item IS NOT NULL AND src_item <> dst_item").distinct()
    c = e.groupBy("src_item", "dst_item").agg(F.count("*").alias("count"))
    out_t = c.groupBy("src_item").agg(F.sum("count").alias("_o"))
    in_t = c.groupBy("dst_item").agg(F.sum("count").alias("_i"))
    return c.join(out_t, "src_item").join(in_t, "dst_item").select(
        "src_item", "dst_item", "count", (F.col("count") / F.col("_o")).alias("out_weight"),
        (F.col("count") / F.col("_i")).alias("in_weight"))


# ---------------------------------------------------------------- splits


def split_order():
    return [F.col("timestamp").asc(), F.col("item_id").asc(), F.col("rating").asc_nulls_first()]


def _positioned(spark, folder):
    inter = drop_null_ids(read_table(spark, folder, "interactions"))
    return group_positions(inter, ["user_id"], split_order(), "pos")


def with_ratio_split(inter: DataFrame) -> DataFrame:
    """8:1:1 per user in time order; parts too small to round to one row get one while train can spare it."""
    p = group_positions(inter, ["user_id"], split_order(), "pos")
    n = F.col("group_rows")
    tenth = F.floor(n / 10)
    small = (tenth == 0) & (n > 0)
    valid = F.when(small & (n > 1), 1).otherwise(tenth)
    test = F.when(small & (n - valid > 1), 1).otherwise(tenth)
    train = n - valid - test
    split = F.when(F.col("pos") <= train, "train").when(F.col("pos") <= train + valid, "valid").otherwise("test")
    return p.select("user_id", "item_id", "timestamp", split.alias("split"))


def split_by_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """All interactions with both ids, split 8:1:1 per user in time order."""
    return with_ratio_split(drop_null_ids(read_table(spark, folder, "interactions")))


def leave_one_out_split(spark: SparkSession, folder: str) -> DataFrame:
    p = _positioned(spark, folder)
    n, pos = F.col("group_rows"), F.col("pos")
    split = (F.when(n == 1, "train").when(pos == n, "test").when((pos == n - 1) & (n >= 3), "valid")
             .otherwise("train"))
    return p.select("user_id", "item_id", "timestamp", split.alias("split"))


def split_by_value(spark: SparkSession, folder: str, c1: float = 1759276800, c2: float = 1764547200) -> DataFrame:
    inter = drop_null_ids(read_table(spark, folder, "interactions"))
    t = F.col("timestamp")
    return inter.select("user_id", "item_id", "timestamp",
                        F.when(t < c1, "train").when(t < c2, "valid").otherwise("test").alias("split"))


def random_three_way_split(spark: SparkSession, folder: str, seed: int = 42) -> DataFrame:
    """80/10/10 by a hash of the row and seed (reproducible, independent of partitioning)."""
    inter = drop_null_ids(read_table(spark, folder, "interactions"))
    u = uniform01(F.col("user_id"), F.col("item_id"), F.col("timestamp"), F.col("rating"), seed=seed)
    return inter.select("user_id", "item_id", "timestamp",
                        F.when(u < 0.8, "train").when(u < 0.9, "valid").otherwise("test").alias("split"))


# ---------------------------------------------------------------- reference SQL (DuckDB dialect)

DROP_NULL_IDS_SQL = "SELECT * FROM interactions WHERE user_id IS NOT NULL AND item_id IS NOT NULL"

DEDUPE_FIRST_SQL = """
SELECT user_id, item_id, rating, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, item_id ORDER BY timestamp, rating DESC NULLS LAST) rn
  FROM interactions WHERE user_id IS NOT NULL AND item_id IS NOT NULL) WHERE rn = 1
"""

FILTER_BY_VALUE_SQL = """
SELECT 'interactions' AS table_name, user_id, item_id, rating AS value FROM interactions WHERE rating >= 3
UNION ALL SELECT 'user_profiles', user_id, NULL, age FROM user_profiles WHERE age BETWEEN 18 AND 60
UNION ALL SELECT 'item_profiles', NULL, item_id, price FROM item_profiles WHERE price <= 100
"""

FILTER_BY_FEATURES_SQL = """
SELECT * FROM interactions WHERE user_id IN (SELECT user_id FROM user_profiles)
  AND item_id IN (SELECT item_id FROM item_profiles)
"""

FILL_MISSING_SQL = """
SELECT 'user' AS kind, user_id AS id, coalesce(age, (SELECT avg(age) FROM user_profiles)) AS num_value,
  CASE WHEN gender IS NULL OR gender = '' THEN '[PAD]' ELSE gender END AS token_value,
  coalesce(profile, []) AS list_value FROM user_profiles
UNION ALL
SELECT 'item', item_id, coalesce(price, (SELECT avg(price) FROM item_profiles)),
  CASE WHEN release_year IS NULL OR release_year = '' THEN '[PAD]' ELSE release_year END,
  coalesce(genres, []) FROM item_profiles
"""

LABEL_BY_THRESHOLD_SQL = """
SELECT user_id, item_id, timestamp, CAST(rating >= 4.0 AS INT) AS label FROM interactions WHERE rating IS NOT NULL
"""

MIN_MAX_SQL = """
SELECT 'interactions' AS table_name, user_id AS row_id, 'rating' AS field,
  CASE WHEN rating IS NULL THEN NULL WHEN mx = mn THEN 1.0 ELSE (rating - mn) / (mx - mn) END AS scaled
FROM interactions, (SELECT min(rating) mn, max(rating) mx FROM interactions)
UNION ALL
SELECT 'item_profiles', item_id, 'price',
  CASE WHEN price IS NULL THEN NULL WHEN mx = mn THEN 1.0 ELSE (price - mn) / (mx - mn) END
FROM item_profiles, (SELECT min(price) mn, max(price) mx FROM item_profiles)
"""

DATASET_STATS_SQL = """
WITH i AS (SELECT * FROM interactions WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
u AS (SELECT user_id, count(*) n FROM i GROUP BY 1)
SELECT count(DISTINCT user_id) AS users, count(DISTINCT item_id) AS items, count(*) AS interactions,
  count(*) / count(DISTINCT user_id) AS avg_per_user, count(*) / count(DISTINCT item_id) AS avg_per_item,
  (SELECT min(n) FROM u) AS min_user_len, (SELECT max(n) FROM u) AS max_user_len,
  1 - count(*) / (count(DISTINCT user_id) * count(DISTINCT item_id)) AS sparsity
FROM i
"""

REMAP_IDS_SQL = """
WITH kinds AS (
  SELECT 'user' AS kind, user_id AS token, 0 AS src, min((timestamp, user_id, item_id)) AS f FROM interactions
    WHERE user_id IS NOT NULL GROUP BY user_id
  UNION ALL SELECT 'user', user_id, 1, NULL FROM user_profiles
    WHERE user_id NOT IN (SELECT user_id FROM interactions WHERE user_id IS NOT NULL)
  UNION ALL SELECT DISTINCT 'user', user_id, 2, NULL FROM scored_items
    WHERE user_id NOT IN (SELECT user_id FROM interactions WHERE user_id IS NOT NULL)
      AND user_id NOT IN (SELECT user_id FROM user_profiles)
  UNION ALL SELECT 'item', item_id, 0, min((timestamp, user_id, item_id)) FROM interactions
    WHERE item_id IS NOT NULL GROUP BY item_id
  UNION ALL SELECT 'item', item_id, 1, NULL FROM item_profiles
    WHERE item_id NOT IN (SELECT item_id FROM interactions WHERE item_id IS NOT NULL)
  UNION ALL SELECT DISTINCT 'item', item_id, 2, NULL FROM scored_items
    WHERE item_id NOT IN (SELECT item_id FROM interactions WHERE item_id IS NOT NULL)
      AND item_id NOT IN (SELECT item_id FROM item_profiles))
SELECT kind, token, row_number() OVER (PARTITION BY kind ORDER BY src, f NULLS LAST, token) AS id FROM kinds
"""

NORMALIZED_ADJACENCY_SQL = """
WITH e AS (SELECT DISTINCT user_id, item_id FROM interactions WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
w AS (SELECT user_id, item_id, 1 / sqrt((count(*) OVER (PARTITION BY user_id) + 1e-7)
        * (count(*) OVER (PARTITION BY item_id) + 1e-7)) AS weight FROM e)
SELECT 'user' AS src_kind, user_id AS src, item_id AS dst, weight FROM w
UNION ALL SELECT 'item', item_id, user_id, weight FROM w
"""

KG_RELABEL_SQL = """
WITH ents AS (SELECT head_id AS e FROM kg_triples UNION SELECT tail_id FROM kg_triples),
m AS (SELECT entity_id, min(item_id) AS item_id FROM item_links
      WHERE item_id IN (SELECT item_id FROM interactions) AND entity_id IN (SELECT e FROM ents) GROUP BY 1),
t AS (SELECT DISTINCT head_id, relation_id, tail_id FROM kg_triples)
SELECT DISTINCT coalesce(h.item_id, t.head_id) AS head, t.relation_id, coalesce(tl.item_id, t.tail_id) AS tail,
  h.item_id IS NOT NULL AS head_is_item, tl.item_id IS NOT NULL AS tail_is_item
FROM t LEFT JOIN m h ON t.head_id = h.entity_id LEFT JOIN m tl ON t.tail_id = tl.entity_id
"""

USER_SEQUENCES_SQL = """
SELECT user_id, list(item_id ORDER BY timestamp, item_id) AS items, list(timestamp ORDER BY timestamp, item_id) AS times,
  CAST(count(*) AS INT) AS length
FROM interactions WHERE user_id IS NOT NULL AND item_id IS NOT NULL GROUP BY 1
"""

SEQUENCE_AUGMENT_SQL = """
WITH p AS (SELECT user_id, item_id, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, item_id) AS pos
           FROM interactions WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
s AS (SELECT user_id, list(item_id ORDER BY pos) AS items FROM p GROUP BY 1)
SELECT p.user_id, CAST(p.pos AS INT) AS position, p.item_id AS target,
  s.items[greatest(1, p.pos - 50):p.pos - 1] AS history, CAST(p.pos - greatest(1, p.pos - 50) AS INT) AS history_length
FROM p JOIN s ON p.user_id = s.user_id WHERE p.pos >= 2
"""

SHORT_LONG_SQL = f"""
WITH s AS ({USER_SEQUENCES_SQL})
SELECT user_id, list_reverse(items)[1:5] AS short_items, CAST(least(length, 5) AS INT) AS short_length,
  list_reverse(items)[6:] AS long_items, CAST(greatest(length - 5, 0) AS INT) AS long_length FROM s
"""

SESSION_GRAPH_SQL = """
WITH s AS (SELECT user_id, CAST(to_timestamp(CAST(timestamp AS BIGINT)) AT TIME ZONE 'UTC' AS DATE) AS day,
             item_id AS a, lead(item_id) OVER (PARTITION BY user_id, CAST(to_timestamp(CAST(timestamp AS BIGINT)) AT TIME ZONE 'UTC' AS DATE)
                                            ORDER BY timestamp, item_id) AS b
           FROM interactions WHERE user_id IS NOT NULL AND item_id IS NOT NULL),
e AS (SELECT DISTINCT user_id, day, a, b FROM s WHERE b IS NOT NULL AND a <> b),
c AS (SELECT a AS src_item, b AS dst_item, count(*) AS count FROM e GROUP BY 1, 2)
SELECT src_item, dst_item, count, count / sum(count) OVER (PARTITION BY src_item) AS out_weight,
  count / sum(count) OVER (PARTITION BY dst_item) AS in_weight FROM c
"""

_POS_SQL = """
SELECT user_id, item_id, timestamp, row_number() OVER (PARTITION BY user_id ORDER BY timestamp, item_id, rating NULLS FIRST) AS pos,
  count(*) OVER (PARTITION BY user_id) AS n
FROM interactions WHERE user_id IS NOT NULL AND item_id IS NOT NULL
"""

SPLIT_RATIO_SQL = f"""
WITH p AS ({_POS_SQL}),
c AS (SELECT *, n // 10 AS tenth FROM p),
v AS (SELECT *, CASE WHEN tenth = 0 AND n > 1 THEN 1 ELSE tenth END AS nv FROM c),
t AS (SELECT *, CASE WHEN tenth = 0 AND n - nv > 1 THEN 1 ELSE tenth END AS nt FROM v)
SELECT user_id, item_id, timestamp,
  CASE WHEN pos <= n - nv - nt THEN 'train' WHEN pos <= n - nt THEN 'valid' ELSE 'test' END AS split FROM t
"""

LEAVE_ONE_OUT_SQL = f"""
SELECT user_id, item_id, timestamp,
  CASE WHEN n = 1 THEN 'train' WHEN pos = n THEN 'test' WHEN pos = n - 1 AND n >= 3 THEN 'valid' ELSE 'train' END AS split
FROM ({_POS_SQL})
"""

SPLIT_VALUE_SQL = """
SELECT user_id, item_id, timestamp, CASE WHEN timestamp < 1759276800 THEN 'train'
  WHEN timestamp < 1764547200 THEN 'valid' ELSE 'test' END AS split
FROM interactions WHERE user_id IS NOT NULL AND item_id IS NOT NULL
"""
