"""k-means on vectors of 64 whole numbers, kept as bit planes.

The numbers are shifted so that none is negative. Bit b of all 64 components is then one 64-bit word, the
vector's plane b. The dot product of two vectors is the sum over pairs of planes a and b of 2^(a+b) times the
number of ones in ``plane_a AND plane_b``, so all distances are exact whole numbers. Each round reads the planes
once: a task adds up its own vectors per cluster, and only these sums are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adrec.session import written
from adrec.sources.tables import read_table

COMPONENTS = 64
SCALE = 256
CLUSTERS = 40
ROUNDS = 5
LARGEST = float(1 << 19)
"""Components of this size or more are out of range: squared distances would not fit 64 bits."""

_ROWS = 4096  # vectors whose distances are held at once


def in_range(vector: Column) -> Column:
    """Whether the vector has 64 components, all of them finite numbers below the largest size."""
    return F.coalesce((F.size(vector) == COMPONENTS) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST)), F.lit(False))


def to_planes(numbers: np.ndarray, n_planes: int) -> np.ndarray:
    """Rows of 64 numbers from 0 as rows of ``n_planes`` words; bit j of word b is bit b of component j."""
    planes = np.empty((len(numbers), n_planes), np.uint64)
    for b in range(n_planes):
        bits = ((numbers >> b) & 1).astype(np.uint8)
        planes[:, b] = np.packbits(bits, axis=1, bitorder="little").view("<u8")[:, 0]
    return planes


def from_planes(planes: np.ndarray) -> np.ndarray:
    """The numbers that ``to_planes`` packed."""
    numbers = np.zeros((len(planes), COMPONENTS), np.int64)
    for b in range(planes.shape[1]):
        word = np.ascontiguousarray(planes[:, b]).astype("<u8").view(np.uint8).reshape(-1, 8)
        numbers += np.unpackbits(word, axis=1, bitorder="little").astype(np.int64) << b
    return numbers


def dot_products(planes: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Exact dot product of each row of ``planes`` with each row of ``others``."""
    total = np.zeros((len(planes), len(others)), np.int64)
    for a in range(planes.shape[1]):
        for b in range(others.shape[1]):
            total += np.bitwise_count(planes[:, a, None] & others[None, :, b]).astype(np.int64) << (a + b)
    return total


def _squares(planes: np.ndarray) -> np.ndarray:
    total = np.zeros(len(planes), np.int64)
    for a in range(planes.shape[1]):
        for b in range(planes.shape[1]):
            total += np.bitwise_count(planes[:, a] & planes[:, b]).astype(np.int64) << (a + b)
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(number, squared distance) of each row's nearest centroid; the smaller number wins a tie."""
    distance = _squares(planes)[:, None] + _squares(centroids)[None, :] - 2 * dot_products(planes, centroids)
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(planes)), best]


def _slices(batches: Iterator[pa.RecordBatch], n_planes: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS):
            part = batch.slice(start, _ROWS)
            yield part, np.frombuffer(b"".join(part.column("planes").to_pylist()), "<u8").reshape(-1, n_planes)


def _pack(low: int, n_planes: int):
    """Task function: vectors as planes, one binary value of eight bytes a plane."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = batch.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, COMPONENTS)
                planes = to_planes(np.floor(x * SCALE).astype(np.int64) - low, n_planes).astype("<u8")
                yield pa.RecordBatch.from_pydict({"vec_id": batch.column("vec_id"), "planes": pa.array([p.tobytes() for p in planes], pa.binary())})
    return run


def _sums(centroids: np.ndarray):
    """Task function: (cluster, component, n, total) over the task's own vectors."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(len(centroids), np.int64)
        total = np.zeros((len(centroids), COMPONENTS), np.int64)
        for _, planes in _slices(batches, centroids.shape[1]):
            cluster, _ = nearest(planes, centroids)
            n += np.bincount(cluster, minlength=len(centroids))
            order = np.argsort(cluster, kind="stable")
            present, first = np.unique(cluster[order], return_index=True)
            total[present] += np.add.reduceat(from_planes(planes)[order], first, axis=0)
        used = np.flatnonzero(n)
        yield pa.RecordBatch.from_pydict({
            "cluster": pa.array(np.repeat(used, COMPONENTS).astype(np.int32)),
            "component": pa.array(np.tile(np.arange(COMPONENTS, dtype=np.int32), len(used))),
            "n": pa.array(np.repeat(n[used], COMPONENTS)), "total": pa.array(total[used].reshape(-1))})
    return run


def _assign(centroids: np.ndarray):
    """Task function: (vec_id, cluster, distance)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, planes in _slices(batches, centroids.shape[1]):
            cluster, distance = nearest(planes, centroids)
            yield pa.RecordBatch.from_pydict({
                "vec_id": part.column("vec_id"), "cluster": pa.array(cluster.astype(np.int32)), "distance": pa.array(distance)})
    return run


def cluster(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """((vec_id, cluster, distance), centroids) after ``rounds`` rounds from ``k`` vectors chosen by their hash.

    A component x counts as floor(256 x). Vectors that are null, don't have 64 components or hold one that is
    null, not finite or out of range are left out. The ``k`` vectors with the smallest SHA-256 of ``2:`` and their
    vec_id are the first centroids; equal ids are told apart by their components, and a null id is written
    ``null``. With fewer than ``k`` vectors there are as many centroids. A centroid without vectors stays as it is.
    """
    kind = vectors.schema["vec_id"].dataType.simpleString()
    usable = vectors.select("vec_id", F.col("embedding").alias("vector")).where(in_range(F.col("vector")))
    ends = usable.agg(F.min(F.array_min("vector").cast("double")), F.max(F.array_max("vector").cast("double"))).first()
    low, high = (int(np.floor(x * SCALE)) if x is not None else 0 for x in ends)
    n_planes = max(1, (high - low).bit_length())
    planes = written(usable.mapInArrow(_pack(low, n_planes), f"vec_id {kind}, planes binary"))

    name = F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("vec_id").cast("string"), F.lit("null"))), 256)
    first = usable.select(name.alias("name"), "vector").orderBy("name", "vector").limit(k).collect()
    numbers = np.floor(np.array([r["vector"] for r in first], np.float64).reshape(-1, COMPONENTS) * SCALE).astype(np.int64)
    for _ in range(rounds if first else 0):
        sums = planes.mapInArrow(_sums(to_planes(numbers - low, n_planes)), "cluster int, component int, n long, total long")
        # as many rows as the centroids have components
        for r in sums.groupBy("cluster", "component").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect():
            numbers[r["cluster"], r["component"]] = r["total"] // r["n"] + low
    assigned = planes.mapInArrow(_assign(to_planes(numbers - low, n_planes)), f"vec_id {kind}, cluster int, distance long")
    return assigned, numbers


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster and squared distance of every vector, with the sums of distances and a digest of its centroid.

    A sum that doesn't fit 64 bits is null.
    """
    assigned, numbers = cluster(read_table(spark, folder, "embeddings"))
    assigned = written(assigned)
    parts = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(20,0)")).alias("part"))
    whole = sum(r["part"] for r in parts.collect())  # one row a cluster
    texts = spark.createDataFrame([(i, ",".join(map(str, row))) for i, row in enumerate(numbers.tolist())], "cluster int, numbers string")
    clusters = parts.join(texts, "cluster").select(
        "cluster", F.col("part").try_cast("long").alias("cluster_inertia"), F.sha2("numbers", 256).alias("centroid_sha256"))
    return assigned.join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(whole if whole < 1 << 63 else None).cast("long").alias("inertia"), "centroid_sha256")
