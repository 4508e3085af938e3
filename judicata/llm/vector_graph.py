"""Near-duplicate vectors found with navigable small-world graphs.

Vectors that may be compared share a group.  Each group is split into shards
that fit in memory, each shard gets a hierarchical graph of near neighbours,
and every vector of the group is looked up in every shard.  A search keeps a
beam of the best nodes seen.  The beam is widened until audits on the shard's
own vectors pass.  A query whose whole beam is similar enough lies in a dense
cluster; its search goes on over all similar nodes that the graph connects.
Links are verified by exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from judicata.llm.vectors import search_blocks, usable
from judicata.operators.graph import components
from judicata.session import stored
from judicata.sources.tables import read_table

SHARD_ROWS = 50_000
DEGREE = 16       # neighbours per node; twice as many in the lowest layer
TOP_NODES = 256   # the highest layer is compared directly
AT_ONCE = 128     # searches that advance together


def _diverse(x: np.ndarray, nodes: np.ndarray, near: np.ndarray, m: int) -> np.ndarray:
    """Choose m neighbours from candidates sorted by similarity (-1: none).

    A candidate is preferred when it is closer to the query than to any
    neighbour already chosen, so that links lead in different directions.
    """
    vectors = x[nodes]
    among = vectors @ vectors.transpose(0, 2, 1)
    chosen = np.zeros(nodes.shape, bool)
    for j in range(nodes.shape[1]):
        rival = np.where(chosen, among[:, j], -np.inf).max(axis=1)
        chosen[:, j] = (nodes[:, j] >= 0) & (near[:, j] > rival) & (chosen.sum(axis=1) < m)
    rank = np.where(chosen, 0, 1) + np.where(nodes >= 0, 0, 2)
    order = np.argsort(rank, axis=1, kind="stable")[:, :m]
    return np.take_along_axis(nodes, order, axis=1)


class Graph:
    """A layered neighbour graph over unit vectors; each layer holds the first so many nodes of the one below."""

    def __init__(self, x: np.ndarray, beam: int = 48):
        self.x = x
        self.sizes = [len(x)]
        while self.sizes[-1] > TOP_NODES:
            self.sizes.append(max(self.sizes[-1] // DEGREE, 1))
        self.layers: dict[int, np.ndarray] = {}
        self.both_ways: list[np.ndarray] = []
        for level in range(len(self.sizes) - 2, -1, -1):
            self._build(level, beam)

    def _build(self, level: int, beam: int) -> None:
        m, n = DEGREE * (1 if level else 2), self.sizes[level]
        links = self.layers[level] = np.full((n, m), -1, np.int32)
        done = 0
        while done < n:
            new = np.arange(done, min(n, done + min(max(done, TOP_NODES), 512)))
            own = self.x[new] @ self.x[new].T
            np.fill_diagonal(own, -np.inf)
            k = min(m, len(new) - 1)
            at = np.argpartition(-own, k - 1, axis=1)[:, :k] if k else np.zeros((len(new), 0), np.int64)
            nodes, near = new[at], np.take_along_axis(own, at, axis=1)
            if done:
                # Nodes of the layer above are added first; until then, start from the top layer only.
                start = level if done >= self.sizes[level + 1] else len(self.sizes)
                found = [self._beam(links, q, self._entries(q, start), beam)
                         for q in np.split(self.x[new], range(AT_ONCE, len(new), AT_ONCE))]
                nodes = np.concatenate([nodes, np.concatenate([f[0] for f in found])], axis=1)
                near = np.concatenate([near, np.concatenate([f[1] for f in found])], axis=1)
            order = np.argsort(-near, axis=1)
            chosen = _diverse(self.x, np.take_along_axis(nodes, order, axis=1), np.take_along_axis(near, order, axis=1), m)
            links[new, :chosen.shape[1]] = chosen
            self._link_back(links, new, chosen, m)
            done = new[-1] + 1

    def _link_back(self, links: np.ndarray, new: np.ndarray, chosen: np.ndarray, m: int) -> None:
        source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
        source, target = source[target >= 0], target[target >= 0]
        near = np.einsum("ij,ij->i", self.x[source], self.x[target])
        order = np.lexsort((-near, target))
        source, target = source[order], target[order]
        first = np.flatnonzero(np.append(True, target[1:] != target[:-1])) if len(target) else np.zeros(0, int)
        rank = np.arange(len(target)) - np.repeat(first, np.diff(np.append(first, len(target))))
        kept_ = rank < m
        nodes = target[first]
        incoming = np.full((len(nodes), m), -1)
        incoming[np.searchsorted(nodes, target[kept_]), rank[kept_]] = source[kept_]
        for a in range(0, len(nodes), 1024):
            at = nodes[a:a + 1024]
            both = np.concatenate([links[at], incoming[a:a + 1024]], axis=1)
            again = (both[:, m:, None] == both[:, None, :m]).any(axis=2)
            both[:, m:][again] = -1
            close = np.where(both >= 0, np.einsum("ijk,ik->ij", self.x[both], self.x[at]), -np.inf)
            order = np.argsort(-close, axis=1)
            links[at] = _diverse(self.x, np.take_along_axis(both, order, axis=1), np.take_along_axis(close, order, axis=1), m)

    def _entries(self, q: np.ndarray, level: int) -> np.ndarray:
        """Good starting nodes of a layer, from the layers above."""
        top = self.sizes[-1]
        k = min(4, top)
        at = np.argpartition(-(q @ self.x[:top].T), k - 1, axis=1)[:, :k]
        for above in range(len(self.sizes) - 2, level, -1):
            at = self._beam(self.layers[above], q, at, 8)[0][:, :4]
        return at

    def _beam(self, links: np.ndarray, q: np.ndarray, entry: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """(nodes, similarities) of the best nodes reached, most similar first; -1 where fewer were."""
        b, step = len(q), 4
        seen = np.zeros((b, len(links)), np.int16)
        nodes, near = np.full((b, width), -1), np.full((b, width), -np.inf, np.float32)
        opened = np.ones((b, width), bool)
        rows, fresh = np.arange(b), entry
        while True:
            # Drop nodes seen before, and repeats among the new ones.
            mark = np.arange(1, fresh.shape[1] + 1, dtype=np.int16)
            ok = (fresh >= 0) & (seen[rows[:, None], fresh] == 0)
            i, j = np.nonzero(ok)
            seen[rows[i], fresh[i, j]] = mark[j]
            ok[i, j] = seen[rows[i], fresh[i, j]] == mark[j]
            close = np.where(ok, np.einsum("ijk,ik->ij", self.x[fresh], q[rows]), -np.inf)
            all_near = np.concatenate([near[rows], close], axis=1)
            best = np.argpartition(-all_near, width - 1, axis=1)[:, :width]
            near[rows] = np.take_along_axis(all_near, best, axis=1)
            nodes[rows] = np.take_along_axis(np.concatenate([nodes[rows], np.where(ok, fresh, -1)], axis=1), best, axis=1)
            opened[rows] = np.take_along_axis(np.concatenate([opened[rows], ~ok], axis=1), best, axis=1)
            rows = rows[~opened[rows].all(axis=1)]
            if not len(rows):
                break
            waiting = np.where(opened[rows], -np.inf, near[rows])
            k = min(step, width)
            pick = np.argpartition(-waiting, k - 1, axis=1)[:, :k]
            real = np.take_along_axis(waiting, pick, axis=1) > -np.inf
            fresh = np.where(real[:, :, None], links[np.take_along_axis(nodes[rows], pick, axis=1)], -1).reshape(len(rows), -1)
            opened[rows[:, None], pick] = True
        order = np.argsort(-near, axis=1)
        return np.take_along_axis(nodes, order, axis=1), np.take_along_axis(near, order, axis=1)

    def search(self, q: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.sizes) == 1:  # a small shard is its own top layer
            near = q @ self.x.T
            order = np.argsort(-near, axis=1)
            return order, np.take_along_axis(near, order, axis=1)
        return self._beam(self.layers[0], q, self._entries(q, 0), min(width, len(self.x)))

    def spread(self, q: np.ndarray, start: np.ndarray, threshold: float) -> np.ndarray:
        """All nodes at or above the threshold that links in either direction connect with ``start``."""
        if not self.both_ways:
            links = self.layers[0]
            a, b = np.repeat(np.arange(len(links)), links.shape[1]), links.ravel()
            a, b = np.concatenate([a[b >= 0], b[b >= 0]]), np.concatenate([b[b >= 0], a[b >= 0]])
            order = np.argsort(a, kind="stable")
            self.both_ways = [np.searchsorted(a[order], np.arange(len(links) + 1)), b[order]]
        edge, neighbour = self.both_ways
        seen = np.zeros(len(self.x), bool)
        seen[start] = True
        found = [start]
        while len(found[-1]):
            first, size = edge[found[-1]], edge[found[-1] + 1] - edge[found[-1]]
            end = np.cumsum(size)
            near = neighbour[np.repeat(first - end + size, size) + np.arange(end[-1])]
            new = np.zeros(len(self.x), bool)
            new[near] = True
            new = np.flatnonzero(new & ~seen)
            seen[new] = True
            found.append(new[self.x[new] @ q >= threshold])
        return np.concatenate(found)


def _join(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give nodes linked by (a, b) the smallest label among them."""
    while len(a):
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        while (label[label] != label).any():
            label[:] = label[label]
        open_ = label[a] != label[b]
        a, b = a[open_], b[open_]


class _Shard:
    def __init__(self, ids: np.ndarray, vectors: np.ndarray, threshold: float, recall: float):
        self.length = np.sqrt((vectors * vectors).sum(axis=1))
        order = np.random.default_rng(11).permutation(len(ids))
        self.ids, self.vectors, self.length = ids[order], vectors[order], self.length[order]
        self.node = dict(zip(self.ids.tolist(), range(len(ids))))
        self.label = np.arange(len(ids))
        self.threshold = threshold
        self.graph = Graph((self.vectors / self.length[:, None]).astype(np.float32))
        self.width = self._audited(recall)

    def _audited(self, recall: float, trials: int = 256) -> int:
        """Widen the beam until trial vectors find that share of their links, themselves included."""
        x, width = self.graph.x, 32
        q = x[np.linspace(0, len(x) - 1, min(trials, len(x))).astype(int)]
        true = (q @ x.T >= self.threshold).sum(axis=1)
        while width < len(x):
            found = np.concatenate([(self.graph.search(q[a:a + AT_ONCE], width)[1] >= self.threshold).sum(axis=1)
                                    for a in range(0, len(q), AT_ONCE)])
            if np.minimum(found, width // 2).sum() >= recall * np.minimum(true, width // 2).sum():
                break
            width *= 2
        return width

    def links(self, ids: np.ndarray, vectors: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """(query's number, node) of all pairs at or above the threshold, some queries at a time."""
        length = np.sqrt((vectors * vectors).sum(axis=1))
        q = (vectors / length[:, None]).astype(np.float32)
        own = np.array([self.node.get(i, -1) for i in ids.tolist()])
        near_enough = self.threshold - 1e-5

        def exact(i: np.ndarray, j: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            cosine = (vectors[i] * self.vectors[j]).sum(axis=1) / (length[i] * self.length[j])
            ok = (cosine >= self.threshold) & (own[i] != j)
            return i[ok], j[ok]

        for a in range(0, len(ids), AT_ONCE):
            rows = np.arange(a, min(len(ids), a + AT_ONCE))
            nodes, near = self.graph.search(q[rows], self.width)
            hit = near >= near_enough
            lost = (own[rows] >= 0) & ~((nodes == own[rows, None]) & hit).any(axis=1)
            wide = (lost | (hit.sum(axis=1) > self.width // 2)) & (nodes.shape[1] < len(self.ids))
            i, j = np.nonzero(hit & ~wide[:, None])
            yield exact(rows[i], nodes[i, j])
            for k in np.flatnonzero(wide):
                start = nodes[k][hit[k]]
                if lost[k]:
                    start = np.append(start, own[rows[k]])
                j = self.graph.spread(q[rows[k]], start, near_enough)
                yield exact(np.full(len(j), rows[k]), j)


def _linker(threshold: float, recall: float):
    columns = ["id", "n_links", "link"]

    def search(shard: _Shard, ids: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
        count, first = np.zeros(len(ids), np.int64), np.full(len(ids), -1)
        for i, j in shard.links(ids, vectors):
            if len(i):
                count += np.bincount(i, minlength=len(ids))
                first[i[::-1]] = j[::-1]
                _join(shard.label, first[i], j)  # all nodes linked to one query are connected through it
        yield pa.RecordBatch.from_arrays(
            [pa.array(ids), pa.array(count), pa.array(np.where(first >= 0, shard.ids[first], 0), mask=first < 0)], columns)

    def finish(shard: _Shard) -> Iterator[pa.RecordBatch]:
        moved = np.flatnonzero(shard.label != np.arange(len(shard.label)))
        yield pa.RecordBatch.from_arrays(
            [pa.array(shard.ids[moved]), pa.array(np.zeros(len(moved), np.int64)),
             pa.array(shard.ids[shard.label[moved]])], columns)

    return lambda ids, vectors: _Shard(ids, vectors, threshold, recall), search, finish


def near_duplicates(vectors: DataFrame, threshold: float = 0.98, recall: float = 0.99, id_col: str = "vec_id",
                    vector_col: str = "embedding", group_col: str = "label") -> DataFrame:
    """(id, n_links, component_id, kept) for every row.

    Two vectors of one group link when their cosine, in double precision, is
    at least ``threshold``.  component_id is the smallest id reachable by
    links, and kept marks it.  A null group, and a vector that is null, zero
    or holds null or non-finite components, links with nothing.  Vectors of different lengths are never
    compared.  An empty table gives no rows.
    """
    rows = usable(vectors, id_col, vector_col, F.col(group_col).alias("group")).where(F.col("group").isNotNull())
    group = F.struct(F.col("group").cast("string").alias("group"), F.size("vector").alias("length"))
    rows = rows.select("id", "vector", F.xxhash64(group).alias("group"))
    shards = rows.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / SHARD_ROWS).cast("int").alias("shards"))
    rows = rows.join(shards, "group")
    shard = F.pmod(F.xxhash64("id"), F.col("shards"))
    own = rows.select(F.xxhash64("group", shard.cast("int")).alias("block"), F.lit(False).alias("query"), "id", "vector")
    asked = rows.select("group", "id", "vector", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)).alias("shard")).select(
        F.xxhash64("group", F.col("shard")).alias("block"), F.lit(True).alias("query"), "id", "vector")
    found = stored(search_blocks(own.unionByName(asked), *_linker(threshold, recall),
                                 "id long, n_links long, link long"), "links")
    ids = vectors.select(F.col(id_col).alias("node"))
    edges = found.where("link is not null").select(F.col("id").alias("a"), F.col("link").alias("b"))
    groups = components(edges.select(F.explode(F.array("a", "b")).alias("node")), edges)
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    return (ids.join(counts, ids["node"] == counts["id"], "left").select("node", "n_links")
            .join(groups, "node", "left")
            .select(F.col("node").alias(id_col), F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "node").alias("component_id"),
                    (F.coalesce("component", "node") == F.col("node")).alias("kept")))


def duplicate_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of embeddings with the same label and a cosine of 0.98 or more."""
    return near_duplicates(read_table(spark, sf_dir, "embeddings"))
