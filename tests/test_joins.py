"""The join for skewed keys against a plain join."""

import pytest

from adrec.operators.joins import hot_cold_join, hot_keys


@pytest.mark.parametrize("most", [0, 1000])
@pytest.mark.parametrize("how", ["inner", "left"])
def test_equals_plain_join_on_skewed_rows(spark, how, most):
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(["hot"] * 300 + ["warm"] * 40 + ["cold", "alone", None] * 3)], "k string, i long")
    partners = spark.createDataFrame([("hot", 1), ("hot", 2), ("warm", 3), ("cold", 4), ("cold", 4), ("other", 5), (None, 6)], "k string, v long")
    hot = hot_keys(rows, ["k"], share=0.1, least=20)
    assert sorted(r.k for r in hot.collect()) == ["hot", "warm"]
    got = hot_cold_join(rows, partners, ["k"], hot, how, most)
    assert sorted(got.collect(), key=repr) == sorted(rows.join(partners, "k", how).collect(), key=repr)


def test_no_hot_key(spark):
    rows = spark.createDataFrame([(1, 2), (1, 3)], "k long, i long")
    assert hot_cold_join(rows, rows.withColumnRenamed("i", "v"), ["k"], hot_keys(rows, ["k"])).count() == 4
