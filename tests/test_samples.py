from conftest import assert_same

from adrec.plans import samples


def test_hourly_samples_match_sql(spark, folder, duck):
    df = samples.hourly_impression_samples(spark, folder)
    assert_same(df, duck, samples.HOURLY_SAMPLES_SQL)
