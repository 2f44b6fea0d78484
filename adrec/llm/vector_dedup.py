"""Near-duplicate vectors by hierarchical navigable small-world graphs.

Vectors of one label are dealt into shards. The graph of each shard is built once and stored; tasks then query it
with the vectors of that shard or of another, so that every two shards of a label meet once. A query's beam is
widened while all it holds is within reach, and for all queries until an audit against brute force finds the
wanted recall. Links are verified by cosine in double precision. A task returns each vector's number of
links and the group that they join it to, and the groups of all tasks are joined to components.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adrec.operators.graph import connected_components
from adrec.session import cut_lineage, written
from adrec.sources.tables import read_table

COSINE = 0.93
SHARD_ROWS = 4096
DEGREE = 16
BEAM = 32
WIDEST = 256
"""Queries for which a beam of this width is too narrow are compared with the whole shard."""
AUDIT_QUERIES = 64
AUDIT_NEAREST = 10
RECALL = 0.95


def _pick(vectors: np.ndarray, of: np.ndarray, found: np.ndarray, keep: int) -> np.ndarray:
    """Neighbours of each vector from its candidates (-1: none): nearest first, and none that is nearer to one
    already picked than to the vector itself, so that edges lead in all directions."""
    near = np.einsum("qcd,qd->qc", vectors[found], vectors[of])
    near[(found < 0) | (found == of[:, None])] = -np.inf
    order = np.argsort(-near, axis=1, kind="stable")
    found, near = np.take_along_axis(found, order, 1), np.take_along_axis(near, order, 1)
    repeated = np.zeros(found.shape, bool)
    repeated[:, 1:] = found[:, 1:] == found[:, :-1]
    among = np.einsum("qcd,qed->qce", vectors[found], vectors[found])
    picked = np.zeros(found.shape, bool)
    for c in range(found.shape[1]):
        blocked = (picked[:, :c] & (among[:, c, :c] > near[:, c, None])).any(1)
        picked[:, c] = np.isfinite(near[:, c]) & ~repeated[:, c] & ~blocked & (picked.sum(1) < keep)
    # free places go to the nearest of those passed over
    rank = np.where(picked, 0, np.where(np.isfinite(near) & ~repeated, 1, 2))
    order = np.argsort(rank, axis=1, kind="stable")[:, :keep]
    out = np.where(np.take_along_axis(rank, order, 1) < 2, np.take_along_axis(found, order, 1), -1)
    return np.pad(out, ((0, 0), (0, keep - out.shape[1])), constant_values=-1)


def beam_search(vectors: np.ndarray, edges: np.ndarray, queries: np.ndarray, start: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """(found, near): the ``beam`` best vectors that each query reaches in the graph from its ``start``, -1 where fewer."""
    n, q = len(vectors), np.arange(len(queries))[:, None]
    seen = np.zeros((len(queries), n + 1), bool)
    seen[q, start] = True
    seen[:, n] = True
    near = np.where(start < 0, -np.inf, np.einsum("qcd,qd->qc", vectors[start], queries))
    found, done = start, start < 0
    while not done.all():
        # the four best that haven't been expanded
        best = np.argsort(np.where(done, np.inf, -near), axis=1, kind="stable")[:, :4]
        fresh = ~np.take_along_axis(done, best, 1)
        np.put_along_axis(done, best, True, 1)
        more = np.where(fresh[:, :, None], edges[np.take_along_axis(found, best, 1)], -1).reshape(len(queries), -1)
        more = np.sort(np.where(more < 0, n, more), axis=1)
        new = ~seen[q, more]
        new[:, 1:] &= more[:, 1:] != more[:, :-1]
        seen[q, more] = True
        more = np.where(new, more, -1)
        close = np.where(new, np.einsum("qcd,qd->qc", vectors[more], queries), -np.inf)
        found, near, done = np.hstack([found, more]), np.hstack([near, close]), np.hstack([done, ~new])
        if found.shape[1] > beam:
            best = np.argpartition(-near, beam - 1, axis=1)[:, :beam]
            found, near, done = (np.take_along_axis(x, best, 1) for x in (found, near, done))
    return found, near


class SmallWorld:
    """Graph of the rows of ``vectors`` (of length 1), built layer by layer from the top."""

    def __init__(self, vectors: np.ndarray, degree: int = DEGREE):
        self.vectors = vectors
        draws = np.random.default_rng(len(vectors)).random(len(vectors))
        level = np.floor(-np.log(np.maximum(draws, 1e-12)) / np.log(degree)).astype(int)
        self.order = np.argsort(-level, kind="stable")
        self.placed = vectors[self.order]
        self.layers: list[tuple[int, np.ndarray]] = []
        for layer in range(int(level.max(initial=0)), -1, -1):
            size = int((level >= layer).sum())
            self.layers.append((size, self._layer(size, 2 * degree if layer == 0 else degree)))

    def _layer(self, size: int, keep: int) -> np.ndarray:
        edges = np.full((size, keep), -1)
        done = min(size, 2 * keep)
        everyone = np.tile(np.arange(done), (done, 1))
        edges[:done] = _pick(self.placed, np.arange(done), everyone, keep)
        while done < size:
            batch = np.arange(done, min(size, 2 * done, done + 512))
            found, _ = beam_search(self.placed[:done], edges[:done], self.placed[batch], self._start(self.placed[batch], done), BEAM)
            # vectors of one batch find each other by their products
            own = self.placed[batch] @ self.placed[batch].T
            best = np.argsort(-own, axis=1)[:, :keep // 2]
            edges[batch] = _pick(self.placed, batch, np.hstack([found, batch[best]]), keep)
            source, target = np.repeat(batch, keep), edges[batch].ravel()
            order = np.argsort(target, kind="stable")
            source, target = source[order][target[order] >= 0], target[order][target[order] >= 0]
            hit, first = np.unique(target, return_index=True)
            place = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
            for part in range(0, int(place.max(initial=-1)) + 1, keep):
                now = (place >= part) & (place < part + keep)
                back = np.full((len(hit), keep), -1)
                back[np.searchsorted(hit, target[now]), place[now] - part] = source[now]
                rows = np.flatnonzero((back >= 0).any(1))
                for a in range(0, len(rows), 512):
                    r = rows[a:a + 512]
                    edges[hit[r]] = _pick(self.placed, hit[r], np.hstack([edges[hit[r]], back[r]]), keep)
            done = int(batch[-1]) + 1
        return edges

    def _start(self, queries: np.ndarray, limit: int) -> np.ndarray:
        """Where to enter the next layer: down the layers that are complete, with a narrow beam."""
        start = np.zeros((len(queries), 1), int)
        for size, edges in self.layers:
            if size <= limit:
                start = beam_search(self.placed[:size], edges, queries, start, 4)[0]
        return start

    def search(self, queries: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
        start = self._start(queries, len(self.placed) - 1) if len(self.layers) > 1 else np.zeros((len(queries), 1), int)
        found, near = beam_search(self.placed, self.layers[-1][1], queries, start, beam)
        return np.where(found < 0, -1, self.order[found]), near


def save_graph(graph: SmallWorld) -> bytes:
    """The edges of ``graph`` without its vectors."""
    file = io.BytesIO()
    np.savez(file, graph.order.astype(np.int32), *(edges.astype(np.int32) for _, edges in graph.layers))
    return file.getvalue()


def load_graph(data: bytes, vectors: np.ndarray) -> SmallWorld:
    """The graph that ``save_graph`` stored, over the vectors from which it was built."""
    with np.load(io.BytesIO(data)) as arrays:
        order, *layers = (arrays[name] for name in arrays.files)
    graph = SmallWorld.__new__(SmallWorld)
    graph.vectors, graph.order, graph.placed = vectors, order, vectors[order]
    graph.layers = [(len(edges), edges) for edges in layers]
    return graph


def audited_beam(graph: SmallWorld, queries: np.ndarray, itself: bool, recall: float = RECALL) -> int:
    """The beam that finds the wanted share of the ten nearest vectors of a draw of ``queries``, at any cosine.

    ``itself`` says that the queries are the graph's own vectors; none then counts as its own neighbour.
    """
    audit = np.random.default_rng(len(queries)).permutation(len(queries))[:AUDIT_QUERIES]
    products = queries[audit] @ graph.vectors.T
    if itself:
        products[np.arange(len(audit)), audit] = -np.inf
    size = len(graph.vectors)
    nearest = min(AUDIT_NEAREST, size - itself)
    beam = min(BEAM, size)
    if nearest < 1 or beam == size:
        return size
    least = np.partition(products, size - nearest, axis=1)[:, size - nearest] - 1e-6
    while beam < size:
        found, near = graph.search(queries[audit], beam)
        hits = (found >= 0) & (near >= least[:, None])
        if itself:
            hits &= found != audit[:, None]
        if np.minimum(hits.sum(1), nearest).sum() >= recall * nearest * len(audit):
            return beam
        beam = 2 * beam if beam < WIDEST else size
    return size


def links_within(graph: SmallWorld, queries: np.ndarray, least: float, itself: bool = False) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(query, vector) pairs with a product of at least ``least``, in parts, by graph search with widened beams."""
    size = len(graph.vectors)
    todo, width = np.arange(len(queries)), audited_beam(graph, queries, itself)
    while len(todo):
        full = []
        for a in range(0, len(todo), 256):
            part = todo[a:a + 256]
            if width >= size:
                row, found = np.nonzero(queries[part] @ graph.vectors.T >= least)
            else:
                found, near = graph.search(queries[part], width)
                within = (near >= least) & (found >= 0)
                more = within.sum(1) >= width  # all in reach: there may be others
                full.append(part[more])
                row, column = np.nonzero(within & ~more[:, None])
                found = found[row, column]
            yield part[row], found
        todo = np.concatenate(full) if full else todo[:0]
        width = 4 * width if width < WIDEST else size


def _unit(column: pd.Series) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in column])
    rows = rows / np.abs(rows).max(1, keepdims=True)  # so that squares stay in range
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def join_groups(group: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``group``, the smallest member of each node's group, after the links (a, b) have joined some."""
    while (group[a] != group[b]).any():
        low = np.minimum(group[a], group[b])
        np.minimum.at(group, group[a], low)
        np.minimum.at(group, group[b], low)
        while (group != group[group]).any():
            group = group[group]
    return group


def shard_graphs(vectors: DataFrame) -> DataFrame:
    """(label, width, shard, shards, ids, members, unit, graph): the rows (id, label, embedding, members) of one label and
    vector length, dealt into shards, with each shard's graph."""
    sized = vectors.withColumn("width", F.size("embedding"))
    shards = sized.groupBy("label", "width").agg(F.ceil(F.count("*") / SHARD_ROWS).cast("int").alias("shards"))
    dealt = sized.join(shards, ["label", "width"]).withColumn("shard", F.pmod(F.xxhash64("id"), F.col("shards")).cast("int"))
    label, kind = (vectors.schema[c].dataType.simpleString() for c in ("label", "id"))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("id")
        unit = _unit(rows["embedding"])
        one = rows.iloc[:1][["label", "width", "shard", "shards"]]
        return one.assign(ids=[rows["id"].to_numpy()], members=[rows["members"].to_numpy()], unit=[unit.tobytes()],
                          graph=[save_graph(SmallWorld(unit.astype(np.float32)))])
    return dealt.groupBy("label", "width", "shard").applyInPandas(
        build, f"label {label}, width int, shard int, shards int, ids array<{kind}>, members array<long>, unit binary, graph binary")


def shard_links(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """(id, links, hub) for each row of ``vectors`` (id, label, embedding, members) and each pair of shards in which it has links.

    ``links`` counts the members of the rows that it links to in that pair, and ``hub`` is the smallest id that its
    links there lead to. So a group in which all rows are alike returns a row each, not one for every two of them.
    """
    built = written(shard_graphs(vectors))
    each = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    graph = built.select("label", "width", F.col("shard").alias("i"), each.alias("j"), "ids", "members", "unit", "graph").where("i <= j")
    query = built.select("label", "width", each.alias("i"), F.col("shard").alias("j"), "ids", "members", "unit").where("i <= j")
    query = query.select(*(F.col(c).alias(c) for c in query.columns))  # columns of its own, to pair the table with itself
    kind = vectors.schema["id"].dataType.simpleString()

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        if left.empty or right.empty:
            return pd.DataFrame({"id": [], "links": [], "hub": []})
        one, other = left.iloc[0], right.iloc[0]
        itself = one["i"] == one["j"]
        x, y = (np.frombuffer(r["unit"], np.float64).reshape(-1, r["width"]) for r in (one, other))
        linked = np.zeros((len(y), len(x)), bool)
        for row, column in links_within(load_graph(one["graph"], x.astype(np.float32)), y.astype(np.float32), least - 1e-5, itself):
            for a in range(0, len(row), 65536):
                r, c = row[a:a + 65536], column[a:a + 65536]
                linked[r, c] = np.einsum("nd,nd->n", y[r], x[c]) >= least
        if itself:
            linked |= linked.T
            np.fill_diagonal(linked, False)
        ids = one["ids"] if itself else np.concatenate([one["ids"], other["ids"]])
        order = np.argsort(ids, kind="stable")
        rank = np.empty(len(ids), np.int64)
        rank[order] = np.arange(len(ids))
        links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
        at = 0 if itself else len(x)
        for a in range(0, len(y), 256):
            block = linked[a:a + 256]
            links[at + a:at + a + len(block)] += block.astype(np.int64) @ one["members"]
            if not itself:
                links[:len(x)] += other["members"][a:a + 256] @ block.astype(np.int64)
            row, column = np.nonzero(block)
            group = join_groups(group, rank[at + a + row], rank[column])
        some = np.flatnonzero(links)
        return pd.DataFrame({"id": ids[some], "links": links[some], "hub": ids[order[group[rank[some]]]]})
    keys = ["label", "width", "i", "j"]
    return graph.groupBy(*keys).cogroup(query.groupBy(*keys)).applyInPandas(run, f"id {kind}, links long, hub {kind}")


def link_vectors(vectors: DataFrame, least: float = COSINE) -> DataFrame:
    """One row per row of ``vectors`` (vec_id, label, embedding): n_links, component_id and kept.

    Rows link when their labels are equal and their cosine is at least ``least``. Equal vectors of a label are
    searched once and count as links of each other. A row without a label, or whose vector is null, empty, zero or
    holds a null or non-finite component, has no links. Further columns are left out.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    usable = F.col("label").isNotNull() & F.col("vec_id").isNotNull() & ~F.coalesce(bad, F.lit(True)) & F.exists("embedding", lambda x: x != 0)
    rows = vectors.select("vec_id", "label", "embedding").withColumn("usable", F.coalesce(usable, F.lit(False)))
    content = F.when(F.col("usable"), F.sha2(F.concat_ws(",", F.transform("embedding", lambda x: (x + 0.0).cast("string"))), 256))
    rows = cut_lineage(rows.withColumn("content", content))
    classes = rows.where("usable").groupBy("label", "content").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("members"), F.first("embedding").alias("embedding"))
    classes = cut_lineage(classes)
    links = cut_lineage(shard_links(classes.select("id", "label", "embedding", "members"), least))
    beyond = links.groupBy("id").agg(F.sum("links").alias("beyond"))
    component = connected_components(links.select(F.col("id").alias("node")).distinct(), links.select(F.col("id").alias("src"), F.col("hub").alias("dst")))
    known = classes.join(beyond, "id", "left").join(component.withColumnRenamed("node", "id"), "id", "left").select(
        "label", "content", (F.col("members") - 1 + F.coalesce("beyond", F.lit(0))).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    return rows.join(known, ["label", "content"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("vec_id") == F.coalesce("component_id", "vec_id"), F.lit(True)).alias("kept"))


def embedding_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Links and components of all embeddings."""
    return link_vectors(read_table(spark, folder, "embeddings"))
