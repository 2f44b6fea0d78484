import math

import numpy as np
import pytest
from brute import by_id

from adrec.llm import vector_dedup


def brute(rows, least):
    """(vec_id, n_links, component_id, kept) from comparing all pairs."""
    def usable(label, v):
        return label is not None and bool(v) and all(x is not None and math.isfinite(x) for x in v) and any(v)
    good = [(i, label, np.array(v, float)) for i, label, v in rows if usable(label, v)]
    links, of = {r[0]: 0 for r in rows}, {r[0]: r[0] for r in rows}
    for k, (i, label, v) in enumerate(good):
        for j, other, w in good[:k]:
            if label == other and len(v) == len(w) and v @ w / np.linalg.norm(v) / np.linalg.norm(w) >= least:
                links[i], links[j] = links[i] + 1, links[j] + 1
                old, new = max(of[i], of[j]), min(of[i], of[j])
                of = {n: new if c == old else c for n, c in of.items()}
    return by_id((i, links[i], of[i], of[i] == i) for i in links)


def vectors(n, seed):
    rng = np.random.default_rng(seed)
    centres = rng.normal(size=(n // 5, 24))
    points = centres[rng.integers(0, len(centres), n)] * rng.uniform(0.5, 2, (n, 1)) + rng.normal(0, 0.12, (n, 24))
    return [(i, int(i % 3 == 0), p.tolist()) for i, p in enumerate(points)]


@pytest.mark.parametrize("shard", [30, 4096])
def test_equals_comparing_all_pairs(spark, monkeypatch, shard):
    monkeypatch.setattr(vector_dedup, "SHARD_ROWS", shard)
    rows = vectors(700, shard)
    size = len(rows)
    # odd rows: equal and scaled vectors, other lengths, and vectors or labels that can't be compared
    rows += [(size, rows[4][1], rows[4][2]), (size + 1, rows[4][1], [2 * x for x in rows[4][2]]), (size + 2, 1, [1.0, 2.0]),
             (size + 3, 1, None), (size + 4, 1, []), (size + 5, 1, [0.0] * 24), (size + 6, None, rows[4][2]),
             (size + 7, 1, [math.nan] * 24), (size + 8, 1, [math.inf] * 24), (size + 9, 1, [None, *rows[0][2][1:]])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, label int, embedding array<double>, members int")
    assert by_id(vector_dedup.link_vectors(table).collect()) == brute(rows, vector_dedup.COSINE)


def test_graph_search_finds_the_nearest():
    points = np.array([v for _, _, v in vectors(3000, 1)], np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = vector_dedup.SmallWorld(points)
    graph = vector_dedup.load_graph(vector_dedup.save_graph(graph), points)
    query, found = map(np.concatenate, zip(*vector_dedup.links_within(graph, points, 0.93, itself=True)))
    true = points @ points.T >= 0.93
    assert true[query, found].all()
    assert len(set(zip(query.tolist(), found.tolist()))) >= 0.97 * true.sum()


def test_audit_leaves_out_the_vectors_themselves():
    points = np.random.default_rng(3).normal(size=(2000, 32)).astype(np.float32)
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    graph = vector_dedup.SmallWorld(points)
    # without edges a search finds nothing but its start
    graph.layers = [(size, np.full_like(edges, -1)) for size, edges in graph.layers]
    assert vector_dedup.audited_beam(graph, points, itself=True) == len(points)


def test_groups_join_over_long_paths():
    rng = np.random.default_rng(5)
    path = rng.permutation(500)
    group = vector_dedup.join_groups(np.arange(600), path[:-1], path[1:])
    everyone = np.arange(600)
    assert (group[everyone[:500]] == 0).all() and (group[500:] == everyone[500:]).all()


def test_alike_vectors_return_a_row_each(spark):
    rng = np.random.default_rng(7)
    rows = [(i, 1, (np.ones(16) + rng.normal(0, 0.01, 16)).tolist(), 1) for i in range(300)]
    found = vector_dedup.shard_links(spark.createDataFrame(rows, "id long, label int, embedding array<double>, members long")).collect()
    assert sorted(found) == [(i, 299, 0) for i in range(300)]


def test_empty_table(spark):
    assert vector_dedup.link_vectors(spark.createDataFrame([], "vec_id long, label int, embedding array<float>")).count() == 0
