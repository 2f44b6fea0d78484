"""Loops that run until nothing changes: long chains of components, k-core and modularity communities."""

import pytest
from pyspark.sql import functions as F

from adrec.operators import communities
from adrec.operators.communities import bipartite_communities, modularity
from adrec.operators.graph import connected_components, pointer_roots
from adrec.plans.dataset import kcore


@pytest.fixture
def one_task(spark):
    """Many short rounds: one shuffle partition keeps each of them quick."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", before)


def test_components_of_a_long_chain(spark, one_task):
    n = 104
    nodes = spark.range(n + 1).select(F.col("id").alias("node")).coalesce(1)
    edges = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst")).coalesce(1)
    found = dict(map(tuple, connected_components(nodes, edges).collect()))
    assert found == {i: 0 if i < n else n for i in range(n + 1)}


def test_roots_of_a_long_chain(spark):
    pointers = spark.range(300).select(F.col("id").alias("node"), F.greatest(F.col("id") - 1, F.lit(0)).alias("ptr"))
    assert {r.root for r in pointer_roots(pointers).collect()} == {0}


def test_kcore_peels_a_long_chain(spark, one_task):
    # user i has items i and i + 1: each round only takes the two ends
    chain = [(f"u{i}", f"i{i + d}", 5.0, 1.0) for i in range(104) for d in (0, 1)]
    block = [(f"a{u}", f"b{i}", 5.0, 1.0) for u in range(2) for i in range(2)]
    rows = spark.createDataFrame(chain + block + [(None, "b0", 1.0, 1.0)], "user_id string, item_id string, rating double, timestamp double")
    assert sorted(map(tuple, kcore(rows.coalesce(1), 2, None, 2, None).collect())) == sorted(block)


def test_planted_communities_are_found(spark):
    rows = [(f"u{g}{u}", f"i{g}{i}") for g in "ab" for u in range(6) for i in range(6) if (u + i) % 5] + [("ua0", "ib0")]
    edges = spark.createDataFrame(rows, "user string, item string")
    found = bipartite_communities(edges)
    assert {(r.node[1], r.label) for r in found.collect()} == {("a", "ia0"), ("b", "ib0")}
    assert modularity(edges, found) > 0.4
    assert bipartite_communities(edges.limit(0)).count() == 0


def test_many_communities_join_a_large_one_together(spark, monkeypatch):
    """Without moves of single nodes, 40 users of one item are 40 communities that all prefer the item's."""
    rounds, merges = [], communities._merges
    monkeypatch.setattr(communities, "LEAST_GAIN", 1.0)
    monkeypatch.setattr(communities, "_merges", lambda *a: rounds.append(1) or merges(*a))
    edges = spark.createDataFrame([(f"u{g}{u:02}", f"i{g}") for g in "ab" for u in range(40)], "user string, item string")
    assert {(r.node[1], r.label) for r in bipartite_communities(edges).collect()} == {("a", "ia"), ("b", "ib")}
    assert len(rounds) < 5
