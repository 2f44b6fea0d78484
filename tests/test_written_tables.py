"""Every write step gives back what it was given, and a second run replaces the first."""

import os

from adrec.plans import devices, samples


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def texts(path):
    return sorted(line for at, _, names in os.walk(path) for n in names if n.startswith("part-") for line in open(os.path.join(at, n)).read().splitlines())


def test_a_day_is_replaced_alone(spark, tmp_path):
    columns = "end_day string, dev_id string, app_ids array<string>"
    devices.write_daily_sets(spark.createDataFrame([("20260301", "a", ["x"]), ("20260302", "b", ["x"])], columns), f"{tmp_path}/s")
    devices.write_daily_sets(spark.createDataFrame([("20260302", "c", ["y"])], columns), f"{tmp_path}/s")
    assert rows_of(spark.read.schema(columns).parquet(f"{tmp_path}/s").select("end_day", "dev_id")) == [("20260301", "a"), ("20260302", "c")]


def test_sparse_vectors_as_text(spark, tmp_path):
    vectors = spark.createDataFrame([("a", [1, 7]), ("b", [])], "dev_id string, indexes array<long>")
    dictionary = spark.createDataFrame([("app_id", "x", 1)], "feature string, value string, index long")
    for _ in range(2):
        devices.write_sparse_vectors(vectors, dictionary, str(tmp_path))
    assert [t.split() for t in texts(f"{tmp_path}/vectors")] == [["a", "1:1", "7:1"], ["b"]]
    assert rows_of(spark.read.parquet(f"{tmp_path}/dictionary")) == [("app_id", "x", 1)]


def test_samples_by_type_and_by_hour(spark, tmp_path):
    columns = "ad_type string, log_hour string, n int"
    rows = spark.createDataFrame([("video", "2026030101", 1), ("banner", "2026030101", 2), ("video", "2026030102", 3)], columns)
    for _ in range(2):
        samples.write_by_ad_type(rows, f"{tmp_path}/types")
    assert sorted(n for n in os.listdir(f"{tmp_path}/types") if "=" in n) == ["ad_type=banner", "ad_type=video"]
    assert rows_of(spark.read.schema(columns).parquet(f"{tmp_path}/types").select("n")) == [(1,), (2,), (3,)]
    samples.write_by_hour(rows, f"{tmp_path}/hours")
    samples.write_by_hour(rows.where("n = 1"), f"{tmp_path}/hours")  # replaces the first hour only
    assert rows_of(spark.read.schema(columns).parquet(f"{tmp_path}/hours").select("n")) == [(1,), (3,)]


def test_a_missing_tag_list_counts_as_empty(spark, folder):
    one = spark.read.parquet(f"{folder}/impressions.parquet").where("time_diff = 'null' AND package_size = 'none'").limit(1)
    rows = samples.postprocess(one.selectExpr("* EXCEPT (dmp_tags)", "CAST(NULL AS STRING) AS dmp_tags")).collect()
    assert len(rows) == 1 and rows[0].tag_count == 0
