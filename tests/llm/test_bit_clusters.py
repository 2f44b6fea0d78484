import hashlib
import random

import numpy as np
import pytest
from brute import by_id

from adrec.llm import bit_clusters


def brute(rows, k, rounds):
    """Plain k-means with Python's whole numbers."""
    kept = [(i, [int(np.floor(256 * float(x))) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and np.isfinite(x) for x in v)]
    first = sorted(kept, key=lambda r: (hashlib.sha256(f"2:{'null' if r[0] is None else r[0]}".encode()).hexdigest(), r[1]))
    centroids = [list(v) for _, v in first[:k]]

    def nearest(v):
        return min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids))

    for _ in range(rounds):
        members = {}
        for _, v in kept:
            members.setdefault(nearest(v)[1], []).append(v)
        for n, vs in members.items():
            centroids[n] = [sum(column) // len(vs) for column in zip(*vs)]
    return by_id((i, nearest(v)[1], nearest(v)[0]) for i, v in kept), centroids


def vectors(size, seed):
    rng = random.Random(seed)
    centres = [[rng.gauss(0, size) for _ in range(64)] for _ in range(5)]
    return [[float(np.float32(x + rng.gauss(0, size / 3))) for x in rng.choice(centres)] for _ in range(120)]


@pytest.mark.parametrize("size", [0.002, 0.2, 3000.0])
def test_equals_plain_kmeans(spark, size):
    rows = list(enumerate(vectors(size, 7)))
    rows += [(3, rows[3][1]), (None, rows[4][1]), (500, None), (501, [0.0] * 63), (502, [0.0] * 63 + [None]),
             (503, [0.0] * 63 + [float("nan")]), (504, [0.0] * 63 + [float("inf")]), (505, []), (506, [0.0] * 64)]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, cluster int")
    assigned, centroids = bit_clusters.cluster(table, k=7, rounds=4)
    want, want_centroids = brute(rows, 7, 4)
    assert by_id(assigned.collect()) == want
    assert centroids.tolist() == want_centroids


def test_planes_hold_the_numbers():
    numbers = np.random.default_rng(1).integers(0, 1 << 28, (9, 64))
    planes = bit_clusters.to_planes(numbers, 28)
    assert (bit_clusters.from_planes(planes) == numbers).all()
    assert (bit_clusters.dot_products(planes, planes[:4]) == numbers @ numbers[:4].T).all()


def test_sums_and_digest(spark, tmp_path):
    rows = list(enumerate(vectors(0.1, 9)))
    spark.createDataFrame(rows, "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    got = bit_clusters.embedding_clusters(spark, str(tmp_path)).collect()
    want, centroids = brute(rows, 40, 5)
    assert by_id((r["vec_id"], r["cluster"], r["distance"]) for r in got) == want
    for r in got:
        assert r["cluster_inertia"] == sum(d for _, c, d in want if c == r["cluster"])
        assert r["inertia"] == sum(d for *_, d in want)
        assert r["centroid_sha256"] == hashlib.sha256(",".join(map(str, centroids[r["cluster"]])).encode()).hexdigest()


def test_no_usable_vector(spark, tmp_path):
    spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>").write.parquet(f"{tmp_path}/embeddings.parquet")
    assert bit_clusters.embedding_clusters(spark, str(tmp_path)).collect() == []
