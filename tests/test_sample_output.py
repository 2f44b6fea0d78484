"""Writing of samples, finished hours and quarantined lines."""

import os

import pytest
from pyspark.sql import functions as F

from conftest import DATA_DIR, rows_of

from adrec.plans import samples
from adrec.sources.tables import read_table

SMALL = os.path.join(DATA_DIR, "sf0.001")
FIRST, SECOND = "2026030100", "2026030101"


@pytest.fixture
def impressions(spark):
    return read_table(spark, SMALL, "impressions").where(F.col("log_hour").isin(FIRST, SECOND))


def test_rerun_replaces_only_its_hour(spark, tmp_path):
    path = str(tmp_path / "samples")
    rows = spark.createDataFrame([(FIRST, 1), (SECOND, 2)], "log_hour string, n int")
    samples.write_samples(rows, path)
    samples.write_samples(spark.createDataFrame([(SECOND, 3), (SECOND, 4)], rows.schema), path)
    assert rows_of(spark.read.schema(rows.schema).parquet(path).select("log_hour", "n")) == [(FIRST, 1), (SECOND, 3), (SECOND, 4)]


def test_backfill_skips_finished_hours_unless_forced(spark, tmp_path):
    out, done = str(tmp_path / "samples"), str(tmp_path / "done")

    def hours(end, **kwargs):
        return [r[0] for r in rows_of(samples.run_backfill(spark, SMALL, out, done, FIRST, end, **kwargs).select("log_hour"))]

    assert hours(FIRST) == [FIRST]
    assert hours(SECOND) == [SECOND]
    want = samples.backfill_samples(read_table(spark, SMALL, "impressions"), read_table(spark, SMALL, "campaigns"), FIRST, SECOND)
    read = spark.read.schema(want.schema).parquet(out)
    assert rows_of(read.select(want.columns)) == rows_of(want) != []
    assert hours(SECOND, force=True) == [FIRST, SECOND]
    again = spark.read.schema(want.schema).parquet(out)
    assert rows_of(again.select(want.columns)) == rows_of(want)


def test_recorded_hour_counts_as_finished(spark, tmp_path):
    done = str(tmp_path / "done")
    samples.record_done_hour(spark, done, FIRST)
    left = samples.run_backfill(spark, SMALL, str(tmp_path / "samples"), done, FIRST, SECOND)
    assert [r["log_hour"] for r in left.collect()] == [SECOND]


def test_quarantine_keeps_other_hours(spark, impressions, tmp_path):
    path = str(tmp_path / "bad")
    # request ids made up to be invalid
    bad = impressions.withColumn("request_id", F.lit("not-an-id"))
    for hour in (FIRST, SECOND):
        samples.write_quarantine(bad.where(F.col("log_hour") == hour), path)
    read = spark.read.schema("log_hour string, request_id string, reason string").parquet(path)
    assert read.count() == impressions.count()
    assert read.where("reason IS NULL").isEmpty()
    assert {r[0] for r in read.select("log_hour").distinct().collect()} == {FIRST, SECOND}
