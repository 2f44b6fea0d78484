"""Data-set jobs over the ad logs and the joined graph, on small built rows and the tables."""

import math
import os

from adrec.plans import knowledge_graph as K
from adrec.plans.samples import hourly_impression_samples


def rows_of(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_graph_numbers_items_and_entities(spark, tmp_path):
    inter = spark.createDataFrame([("u1", "i1", 1, 1), ("u2", "i2", 2, 2), ("u1", "i3", 1, 3), ("u1", "i4", 1, 4)], "user_id string, item_id string, user_idx long, item_idx long")
    triples = [("e1", "r2", "e2"), ("e1", "r2", "e2"), ("e2", "r1", "e2"), ("i4", "r1", "e9"), ("e3", "r2", "e2")]
    links = [("i2", "e1"), ("i1", "e1"), ("i3", "nowhere"), ("other", "e2")]
    edges, nodes, relations = K.joined_graph(inter, spark.createDataFrame(triples, "head_id string, relation_id string, tail_id string"),
                                             spark.createDataFrame(links, "item_id string, entity_id string"))
    assert rows_of(nodes) == sorted([("user", "u1", 1), ("user", "u2", 2), ("item", "i3", 4), ("item", "i4", 5), ("item", "i1", 6), ("item", "i2", 7),
                                     ("entity", "e2", 8), ("entity", "e3", 9), ("entity", "e9", 10)], key=repr)
    assert rows_of(relations) == sorted([("r1", 1), ("r2", 2), (K.INTERACTION, 3)], key=repr)
    own = [(1, 6, "u1", "i1"), (2, 7, "u2", "i2"), (1, 4, "u1", "i3"), (1, 5, "u1", "i4")]
    want = [(a, 3, b, s, K.INTERACTION, d) for a, b, s, d in own] + [(b, 3, a, d, K.INTERACTION, s) for a, b, s, d in own]
    want += [(6, 2, 8, "i1", "r2", "e2"), (8, 1, 8, "e2", "r1", "e2"), (5, 1, 10, "i4", "r1", "e9"), (9, 2, 8, "e3", "r2", "e2")]
    assert rows_of(edges) == sorted(want, key=repr)
    K.write_graph(edges, nodes, relations, str(tmp_path))
    assert spark.read.parquet(f"{tmp_path}/nodes").count() == 9


def test_graph_of_the_tables(spark, folder):
    got = K.collaborative_knowledge_graph(spark, folder)
    assert got.count() == got.select("src_idx", "relation_idx", "dst_idx").distinct().count() > 0
