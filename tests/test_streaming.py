"""Streaming jobs: whole-stream results equal the batch jobs, and restarts add no duplicates."""

import os
import tempfile

from conftest import DATA_DIR, assert_same
from pyspark.sql import functions as F

from adrec.plans import devices, samples
from adrec.sources.tables import read_table
from adrec.streaming import jobs

SMALL = os.path.join(DATA_DIR, "sf0.001")


def _split_into(spark, df, folder, parts=2):
    """Write ``df`` as ``parts`` separate parquet drops (by hour), like hourly files landing."""
    hours = sorted(r[0] for r in df.select("log_hour").distinct().collect())
    cut = hours[len(hours) // 2]
    pieces = [df.where(F.col("log_hour") < cut), df.where(F.col("log_hour") >= cut)]
    paths = []
    for i, piece in enumerate(pieces[:parts]):
        staged = os.path.join(folder, f"_stage{i}")
        piece.coalesce(1).write.parquet(staged)
        paths.append(staged)
    return paths


def _land(staged, target):
    """Move a staged drop's data files into the watched folder."""
    os.makedirs(target, exist_ok=True)
    for name in os.listdir(staged):
        if name.endswith(".parquet"):
            os.rename(os.path.join(staged, name), os.path.join(target, os.path.basename(staged).lstrip("_") + "-" + name))


def _same(a, b):
    a = a.select(*b.columns)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0
    assert b.exceptAll(a).count() == 0


def test_dedupe_restart_has_no_duplicates(spark):
    work = tempfile.mkdtemp(prefix="adrec-test-")
    imps = read_table(spark, SMALL, "impressions")
    drops = _split_into(spark, imps, work)
    source, out = os.path.join(work, "in"), os.path.join(work, "out")
    _land(drops[0], source)
    jobs.dedupe_stream(spark, source, out)
    _land(drops[1], source)
    jobs.dedupe_stream(spark, source, out)
    jobs.dedupe_stream(spark, source, out)
    got = spark.read.parquet(f"{out}/rows")
    keys = ["log_hour", "request_id", "campaign_id"]
    assert got.count() == got.select(*keys).distinct().count()
    _same(got.select(*keys), imps.select(*keys).distinct())


def test_label_join_restart_equals_batch(spark):
    work = tempfile.mkdtemp(prefix="adrec-test-")
    imps = read_table(spark, SMALL, "impressions")
    convs = read_table(spark, SMALL, "conversions")
    imp_drops = _split_into(spark, imps, os.path.join(work, "i"))
    conv_drops = _split_into(spark, convs, os.path.join(work, "c"))
    isrc, csrc, out = os.path.join(work, "imps"), os.path.join(work, "convs"), os.path.join(work, "out")
    _land(imp_drops[0], isrc)
    _land(conv_drops[0], csrc)
    jobs.label_join_stream(spark, isrc, csrc, out)
    _land(imp_drops[1], isrc)
    _land(conv_drops[1], csrc)
    jobs.label_join_stream(spark, isrc, csrc, out)
    jobs.label_join_stream(spark, isrc, csrc, out)
    got = jobs.labelled_samples(spark, f"{out}/labels")
    want = samples.label_join(samples.fresh_impression_keys(imps), samples.conversion_events(convs))
    _same(got, want)


def test_late_filter_quarantines_with_reason(spark):
    work = tempfile.mkdtemp(prefix="adrec-test-")
    cols = [f.name for f in read_table(spark, SMALL, "impressions").schema.fields]
    # Made-up rows for the test: hour 2026030110 (UTC+8) starts at unix 1772330400.
    start = 1772330400
    rows = {
        "kept": f"{start - 3600:08x}" + "0" * 16,
        "late": f"{start - 86401:08x}" + "0" * 16,
        "edge": f"{start - 86400:08x}" + "0" * 16,
        "bad": "zz" + "0" * 22,
        "short": "1234",
    }
    data = [{c: None for c in cols} | {"request_id": rid, "log_hour": "2026030110", "unit_id": name,
                                       "campaign_id": "1"} for name, rid in rows.items()]
    data.append(dict(data[0]))
    df = spark.createDataFrame(data, read_table(spark, SMALL, "impressions").schema)
    source, out = os.path.join(work, "in"), os.path.join(work, "out")
    df.coalesce(1).write.parquet(source)
    jobs.late_row_filter_stream(spark, source, out)
    kept = sorted(r.unit_id for r in spark.read.parquet(f"{out}/kept").collect())
    dropped = {r.unit_id: r.reason for r in spark.read.parquet(f"{out}/quarantine").collect()}
    assert kept == ["edge", "kept", "kept"]
    assert dropped == {"late": "late", "bad": "bad_time", "short": "bad_time"}


def test_rolling_device_stream_equals_batch(spark):
    got = jobs.stream_rolling_device_features(spark, SMALL)
    want = devices.rolling_device_sets(read_table(spark, SMALL, "impressions"), "20260301", "20260307")
    _same(got, want)


def test_late_filter_whole_stream_matches_sql(spark, folder, duck):
    assert_same(jobs.stream_late_row_filter(spark, folder), duck, jobs.LATE_FILTER_SQL)


def _in_reverse(spark, name, folder):
    """A copy of the table as four files, newest hours first, so that a stream of one file a batch reads them backwards."""
    rows = read_table(spark, SMALL, name)
    hours = sorted(r[0] for r in rows.select("log_hour").distinct().collect())
    for i in range(4):
        part = hours[len(hours) * (3 - i) // 4:len(hours) * (4 - i) // 4]
        staged = os.path.join(folder, f"_{name}{i}")
        rows.where(F.col("log_hour").isin(part)).coalesce(1).write.parquet(staged)
        _land(staged, os.path.join(folder, name))
        for file in os.listdir(os.path.join(folder, name)):
            if file.startswith(f"{name}{i}-"):  # the stream takes files by age
                os.utime(os.path.join(folder, name, file), (1700000000 + i, 1700000000 + i))
    return os.path.join(folder, name)


def test_streams_equal_batch_jobs_when_the_newest_file_comes_first(spark, tmp_path):
    imps, convs = _in_reverse(spark, "impressions", str(tmp_path)), _in_reverse(spark, "conversions", str(tmp_path))
    whole = read_table(spark, SMALL, "impressions")
    out = str(tmp_path)
    jobs.label_join_stream(spark, imps, convs, f"{out}/joined", files_per_batch=1)
    _same(jobs.labelled_samples(spark, f"{out}/joined/labels"), samples.impression_label_join(spark, SMALL))
    jobs.dedupe_stream(spark, imps, f"{out}/deduped", files_per_batch=1)
    keys = ["log_hour", "request_id", "campaign_id"]
    _same(spark.read.parquet(f"{out}/deduped/rows").select(*keys), whole.select(*keys).distinct())
    jobs.rolling_device_stream(spark, imps, f"{out}/rolling", files_per_batch=1)
    _same(jobs.daily_device_sets(spark, f"{out}/rolling/sets", "20260301", "20260307"), devices.rolling_device_sets(whole, "20260301", "20260307"))
    jobs.hourly_counts_stream(spark, imps, f"{out}/counted", files_per_batch=1)
    _same(spark.read.parquet(f"{out}/counted/counts").drop("day"), samples.hourly_unit_counts(spark, SMALL))
    assert len(os.listdir(f"{out}/counted/_checkpoint/commits")) >= 8  # four batches, each with its checksum


def test_open_impressions_can_be_left_out(spark, tmp_path):
    rows = [("a", "1", "2026030110", 0, 0, "20260301"), ("b", "1", "2026030111", 1, 0, "20260301")]
    spark.createDataFrame(rows, "request_id string, campaign_id string, log_hour string, click_label int, install_label int, day string").write.partitionBy(
        "day").parquet(f"{tmp_path}/labels")
    closed = jobs.labelled_samples(spark, f"{tmp_path}/labels", newest_hour="2026030115")
    assert [r.request_id for r in closed.collect()] == ["a"]
    assert jobs.labelled_samples(spark, f"{tmp_path}/nothing").count() == 0
