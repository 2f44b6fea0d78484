"""Join operators Spark does not plan natively."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def band_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str, right_time: str,
              width: int, how: str = "inner", bucket_seconds: int = 60) -> DataFrame:
    """Rows with equal ``keys`` whose times differ by at most ``width`` seconds.

    A time bucket is added to the equi-join key so a hot key (for example an unknown device id)
    only pairs rows of the same minute: the left side keeps its own bucket, the right side is
    copied into each bucket its band touches (one or two), so every matching pair meets exactly
    once and no per-key cartesian product is built. ``how`` is ``inner``, ``left``, ``left_semi``
    or ``left_anti``; the band is checked in the join condition so outer and anti forms stay right.
    """
    if width >= bucket_seconds:
        raise ValueError("bucket_seconds must exceed the band width")
    lb = left.withColumn("_band_bucket", F.floor(F.col(left_time) / bucket_seconds))
    rt = F.col(right_time)
    rb = right.withColumn(
        "_band_bucket",
        F.explode(F.sequence(F.floor((rt - width) / bucket_seconds), F.floor((rt + width) / bucket_seconds))),
    )
    l, r = lb.alias("_l"), rb.alias("_r")
    cond = [F.col(f"_l.{k}") == F.col(f"_r.{k}") for k in [*keys, "_band_bucket"]]
    cond.append(F.abs(F.col(f"_l.{left_time}") - F.col(f"_r.{right_time}")) <= width)
    joined = l.join(r, cond, how)
    if how in ("left_semi", "left_anti"):
        return joined.drop("_band_bucket")
    return joined


def full_join_sides(left_keys: DataFrame, right_keys: DataFrame, key: str) -> DataFrame:
    """Full outer join of two distinct key sets with the side each key is on.

    ``side`` is ``left_only``, ``right_only`` or ``both``; presence flags decide, never values.
    """
    l = left_keys.select(key).distinct().withColumn("_in_l", F.lit(True))
    r = right_keys.select(key).distinct().withColumn("_in_r", F.lit(True))
    j = l.join(r, key, "full")
    side = (
        F.when(F.col("_in_l").isNotNull() & F.col("_in_r").isNotNull(), F.lit("both"))
        .when(F.col("_in_l").isNotNull(), F.lit("left_only"))
        .otherwise(F.lit("right_only"))
    )
    return j.select(key, side.alias("side"))


HOT_SHARE = 0.001
"""A key is hot if at least this share of all rows has it; so there are at most a thousand hot keys."""
HOT_ROWS = 10_000
"""A key with fewer rows is never hot."""
PARTNER_ROWS = 1_000_000
"""Partners of hot keys up to this number are broadcast."""
SALTS = 64


def hot_keys(rows: DataFrame, keys: Sequence[str], share: float = HOT_SHARE, least: int = HOT_ROWS) -> DataFrame:
    """The values of ``keys`` that at least ``share`` of all rows, and ``least`` rows, have."""
    counted = rows.groupBy(*keys).agg(F.count("*").alias("_n"))
    total = counted.agg(F.sum("_n")).first()[0] or 0
    return counted.where(F.col("_n") >= max(least, share * total)).select(*keys)


def hot_cold_join(rows: DataFrame, partners: DataFrame, keys: Sequence[str], hot: DataFrame, how: str = "inner",
                  most: int = PARTNER_ROWS) -> DataFrame:
    """``rows`` joined with ``partners`` on ``keys`` without a task that gets all rows of a frequent key.

    Rows with one of the ``hot`` keys (see ``hot_keys``) stay where they are and meet their partners by broadcast.
    If these are more than ``most``, both sides are shuffled with a salt instead. All other rows are joined by
    a plain shuffle. ``how`` is ``inner`` or ``left``. ``rows`` is read twice and should be a stored table.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"unknown kind of join: {how}")
    keys, hot = list(keys), F.broadcast(hot.select(*keys))
    frequent, wanted = rows.join(hot, keys, "left_semi"), partners.join(hot, keys, "left_semi")
    if wanted.limit(most + 1).count() <= most:
        joined = frequent.join(F.broadcast(wanted), keys, how)
    else:
        salted = frequent.withColumn("_salt", F.pmod(F.xxhash64(*rows.columns), F.lit(SALTS)))
        copies = wanted.withColumn("_salt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALTS - 1).cast("long"))))
        joined = salted.join(copies, [*keys, "_salt"], how).drop("_salt")
    return joined.unionByName(rows.join(hot, keys, "left_anti").join(partners, keys, how))


def left_joins(rows: DataFrame, tables: Sequence[tuple[DataFrame, Sequence[str]]], defaults: dict[str, object]) -> DataFrame:
    """``rows`` joined with each (table, keys) in turn; where a table has no match, its columns get their ``defaults``."""
    for table, keys in tables:
        rows = rows.join(table, list(keys), "left")
    return rows.withColumns({c: F.coalesce(F.col(c), F.lit(value)) for c, value in defaults.items()})
