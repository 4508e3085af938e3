"""Nearest neighbours by cosine through a hierarchical k-means tree.

The tree is learned on a sample and every vector is filed under one leaf.  A
query walks the tree best bin first: a priority queue always opens the most
similar node seen so far, wherever it hangs.  How many leaves to visit is
calibrated: some queries are answered exactly, and visits are widened until
the leaves hold the required share of their true neighbours.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from judicata.llm.vectors import matrix, search_blocks, usable
from judicata.sources.tables import read_table

BLOCK_ROWS = 20_000  # vectors of a leaf searched together; larger leaves are split
FOUND = "query_id long, vec_id long, score double"


class Tree(NamedTuple):
    centres: np.ndarray         # one unit vector per node
    children: list[list[int]]   # empty for a leaf


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-300)


def grow(sample: np.ndarray, leaves: int, branches: int = 8, rounds: int = 8, seed: int = 7) -> Tree:
    """Split the sample by k-means until there are about ``leaves`` leaves."""
    rng = np.random.default_rng(seed)
    x = _unit(sample)
    tree = Tree([_unit(x.mean(axis=0, keepdims=True))[0]], [[]])
    open_ = [(-len(x), 0, np.arange(len(x)))]  # the fullest leaf is split next
    n_leaves = 1
    while n_leaves < leaves and open_:
        _, node, rows = heapq.heappop(open_)
        k = min(branches, leaves - n_leaves + 1, len(rows))
        if k < 2:
            continue
        centre = x[rng.choice(rows, k, replace=False)]
        for _ in range(rounds):
            of = (x[rows] @ centre.T).argmax(axis=1)
            centre = np.stack([x[rows[of == j]].mean(axis=0) if (of == j).any() else centre[j] for j in range(k)])
            centre = _unit(centre)
        of = (x[rows] @ centre.T).argmax(axis=1)
        if len(np.unique(of)) < 2:
            continue  # copies of one vector
        for j in np.unique(of):
            tree.children[node].append(len(tree.centres))
            heapq.heappush(open_, (-int((of == j).sum()), len(tree.centres), rows[of == j]))
            tree.centres.append(centre[j])
            tree.children.append([])
        n_leaves += len(np.unique(of)) - 1
    return Tree(np.stack(tree.centres), tree.children)


def file_under(tree: Tree, x: np.ndarray) -> np.ndarray:
    """The leaf of each vector: the most similar child at every step."""
    at = np.zeros(len(x), np.int64)
    x = _unit(x)
    pending = {0: np.arange(len(x))}
    while pending:
        node, rows = pending.popitem()
        child = np.array(tree.children[node])
        if not len(child):
            at[rows] = node
            continue
        of = (x[rows] @ tree.centres[child].T).argmax(axis=1)
        pending.update({int(child[j]): rows[of == j] for j in np.unique(of)})
    return at


def best_bins(tree: Tree, query: np.ndarray, visits: int, size: dict[int, int] | None = None, least: int = 0) -> list[int]:
    """The first ``visits`` leaves in best-bin-first order, and more until they hold ``least`` vectors by ``size``."""
    similarity = (tree.centres @ query).tolist()
    queue, found, held = [(0.0, 0)], [], 0
    while queue and (len(found) < visits or held < least):
        _, node = heapq.heappop(queue)
        if not tree.children[node]:
            found.append(node)
            held += size.get(node, 0) if size else 0
        for child in tree.children[node]:
            heapq.heappush(queue, (-similarity[child], child))
    return found


def top(ids: np.ndarray, x: np.ndarray, length: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
        k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(query's number, ids, cosines) of the k nearest rows of x, smaller ids first on ties."""
    norm = np.sqrt((queries * queries).sum(axis=1))
    near = (queries @ x.T) / length / norm[:, None]
    near[query_ids[:, None] == ids] = -np.inf
    floor = np.partition(near, -k, axis=1)[:, -k] - 1e-9 if near.shape[1] > k else np.full(len(near), -2.0)
    for i, row in enumerate(near):
        at = np.flatnonzero(row >= max(floor[i], -2.0))
        score = (x[at] * queries[i]).sum(axis=1) / (length[at] * norm[i])  # the same sum for equal vectors
        order = np.lexsort((ids[at], -score))[:k]
        yield i, ids[at][order], score[order]


def _nearest(k: int):
    def prepare(ids: np.ndarray, x: np.ndarray):
        return ids, x, np.sqrt((x * x).sum(axis=1))

    def search(state, query_ids: np.ndarray, queries: np.ndarray) -> Iterator[pa.RecordBatch]:
        for a in range(0, len(query_ids), 256):
            found = list(top(*state, query_ids[a:a + 256], queries[a:a + 256], k))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(query_ids[a:a + 256], [len(f[1]) for f in found])),
                 pa.array(np.concatenate([f[1] for f in found])), pa.array(np.concatenate([f[2] for f in found]))],
                ["query_id", "vec_id", "score"])
    return prepare, search, lambda state: iter(())


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.97, leaf_rows: int = 1000,
                       sample: int = 20_000, trials: int = 200, id_col: str = "vec_id",
                       vector_col: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k rows most similar to each row for which ``is_query`` holds.

    score is the cosine in double precision; ties go to the smaller id, and a
    row is no neighbour of itself.  The tree is learned on about ``sample`` vectors
    and calibrated with about ``trials`` exactly answered queries.  Vectors that are null, zero or hold null
    or non-finite components take no part.  Vectors are compared with those of their own
    length, and each length has a tree of its own.  A query with fewer than k candidates gets all of them.
    """
    rows = usable(vectors, id_col, vector_col, is_query.alias("is_query"))
    length = F.size("vector")
    large = (rows.groupBy(length.alias("length")).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("queries"))
             .where(F.col("n") >= 2 * leaf_rows).collect())
    # The tree of any other length would be a single leaf, so each is one block.
    small = rows.where(~length.isin([r["length"] for r in large])).withColumn("block", length.cast("long"))
    blocks = small.withColumn("query", F.lit(False)).unionByName(small.where("is_query").withColumn("query", F.lit(True)))
    found = search_blocks(blocks, *_nearest(k), FOUND)
    for r in large:
        if r["queries"]:
            found = found.unionByName(_through_tree(rows.where(length == r["length"]), r, k, recall, leaf_rows, sample, trials))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def _through_tree(rows: DataFrame, common: Row, k: int, recall: float, leaf_rows: int, sample: int,
                  trials: int) -> DataFrame:
    """Each query's nearest rows in every block it visits, for vectors of one length (``common``: length, n, queries)."""
    spark = rows.sparkSession
    parts = 1 << 20
    draw = F.pmod(F.xxhash64("id"), F.lit(parts))

    def some(df: DataFrame, wanted: int, n: int) -> pa.Table:
        return df.where(draw < int(parts * min(1.0, wanted / max(n, 1))) + 1).select("id", "vector").toArrow()

    picked = matrix(some(rows, sample, common["n"]).column("vector").combine_chunks())
    leaves = max(1, min(common["n"] // leaf_rows, len(picked) // 20))
    tree = grow(picked, leaves) if len(picked) else Tree(np.zeros((1, common["length"])), [[]])
    shared = spark.sparkContext.broadcast(tree)

    def filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                leaf = pa.array(file_under(shared.value, matrix(batch.column(1))))
                yield pa.RecordBatch.from_arrays([leaf, *batch.columns], ["leaf", "id", "vector"])

    stored = rows.select("id", "vector").mapInArrow(filed, "leaf long, id long, vector array<double>")
    queries = rows.where("is_query").select("id", "vector")
    visits = _calibrated(stored, some(queries, trials, common["queries"]), tree, k, recall)

    # A leaf with many vectors is searched in several blocks, each by all queries that visit the leaf.
    size = {r["leaf"]: r["count"] for r in stored.groupBy("leaf").count().collect()}
    split = {leaf: -(-n // BLOCK_ROWS) for leaf, n in size.items()}

    def visiting(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                # The query itself is among the k + 1.
                bins = [[leaf << 20 | b for leaf in best_bins(shared.value, q, visits, size, k + 1)
                         for b in range(split.get(leaf, 0))]
                        for q in matrix(batch.column(1))]
                row = pa.array(np.repeat(np.arange(len(bins)), [len(b) for b in bins]))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for x in bins for b in x], pa.int64()), batch.column(0).take(row), batch.column(1).take(row)],
                    ["block", "id", "vector"])

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf, ids = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            block = [a << 20 | i % split[a] for a, i in zip(leaf.tolist(), ids.tolist())]
            yield pa.RecordBatch.from_arrays([pa.array(block, pa.int64()), *batch.columns[1:]], ["block", "id", "vector"])

    schema = "block long, id long, vector array<double>"
    everything = (stored.mapInArrow(blocks, schema).withColumn("query", F.lit(False))
                  .unionByName(queries.mapInArrow(visiting, schema).withColumn("query", F.lit(True))))
    return search_blocks(everything, *_nearest(k), FOUND)


def _calibrated(stored: DataFrame, trials: pa.Table, tree: Tree, k: int, recall: float) -> int:
    """Leaves to visit so that the trial queries find ``recall`` of their true neighbours."""
    if not trials.num_rows:
        return 1
    ids = trials.column("id").to_numpy()
    x = matrix(trials.column("vector").combine_chunks())
    shared = stored.sparkSession.sparkContext.broadcast((ids, x))

    def exact(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, x = shared.value
        for batch in batches:
            if not batch.num_rows:
                continue
            leaf, own = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            rows = matrix(batch.column(2))
            of = dict(zip(own.tolist(), leaf.tolist()))
            for i, near, score in top(own, rows, np.sqrt((rows * rows).sum(axis=1)), ids, x, k):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(near), ids[i])), pa.array(near), pa.array(score),
                     pa.array([of[j] for j in near.tolist()], pa.int64())], ["query_id", "vec_id", "score", "leaf"])

    truth = _ranked(stored.mapInArrow(exact, "query_id long, vec_id long, score double, leaf long"), k).collect()
    order = {i: {leaf: n for n, leaf in enumerate(best_bins(tree, q, len(tree.centres)))} for i, q in zip(ids.tolist(), x)}
    needed = sorted(order[r["query_id"]][r["leaf"]] + 1 for r in truth)
    return needed[min(len(needed) - 1, int(recall * len(needed)))] if needed else 1


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    return nearest_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
