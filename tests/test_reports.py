"""Feature crosses, hashed encodings and the ranker comparison on small built rows and sf0.001."""

import itertools
import os

from conftest import DATA_DIR

from adrec.plans import reports

SMALL = os.path.join(DATA_DIR, "sf0.001")


def test_feature_cross_is_cartesian_product(spark):
    # Made-up sample rows; the second has a repeated tag and an empty tag.
    rows = [("r1", 1, "banner", "US", "ios", "a\x01b"), ("r2", 2, "video", "DE", "android", "c\x01c\x01")]
    df = spark.createDataFrame(rows, "request_id string, campaign_id long, ad_type string, country_code string, "
                                     "platform string, dmp_tags string")
    got = sorted(tuple(r) for r in reports.feature_cross(df, ["ad_type#country_code", "platform#dmp_tags"]).collect())
    want = []
    for rid, cid, ad, cc, pf, tags in rows:
        want.append((rid, cid, "ad_type#country_code", f"ad_type={ad}#country_code={cc}"))
        distinct_tags = sorted({t for t in tags.split("\x01") if t})
        for p, t in itertools.product([pf], distinct_tags):
            want.append((rid, cid, "platform#dmp_tags", f"platform={p}#dmp_tags={t}"))
    assert got == sorted(want)


def test_hash_bucket_keeps_zero_for_missing(spark):
    df = spark.createDataFrame([("x",), ("null",), (None,), ("",), ("0",), ("y",)], "v string")
    got = [r.b for r in df.select(reports.hash_bucket("v", 16).alias("b")).collect()]
    assert got[1:5] == [0, 0, 0, 0]
    assert all(1 <= b < 16 for b in (got[0], got[5]))


def test_hashed_feature_encoding_has_every_feature(spark):
    df = reports.hashed_feature_encoding(spark, SMALL)
    assert [c for c in df.columns if c.endswith("_bucket")] == [f"{f}_bucket" for f in reports.HASHED_FEATURES]
    assert df.count() > 0
