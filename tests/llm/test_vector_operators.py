"""The vector operators against brute force on made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from judicata.llm import vector_graph, vector_tree

SCHEMA = "vec_id long, embedding array<float>, label int, id string, vector int, block int, leaf int"


@pytest.fixture(scope="module")
def rows():
    """Random vectors with copies, close variants, dense clusters, and unusable ones."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(3000, 24))
    x[200:230] = x[200]                                        # copies
    x[300:700] = x[300] + 0.05 * rng.normal(size=(400, 24))    # one dense cluster
    x[1000:1300] = x[1300:1600] * 2 + 0.1 * rng.normal(size=(300, 24))
    out = [(i, v.astype(np.float32).tolist(), i % 2 if i >= 700 else 0) for i, v in enumerate(x)]
    nan, inf = float("nan"), float("inf")
    out += [(3000, None, 0), (3050, [0.0] * 24, 0), (3100, [nan] + [1.0] * 23, 0), (3150, [inf] * 24, 1), (3200, [], 1),
            (3250, [None] + [1.0] * 23, 0), (3300, [1.0, 2.0], 0), (3350, out[200][1], None)]
    return out


@pytest.fixture(scope="module")
def table(spark, rows):
    return spark.createDataFrame([(*r, "x", 1, 2, 3) for r in rows], SCHEMA).repartition(6)


def usable(rows, labelled: bool):
    good = [r for r in rows if r[1] and len(r[1]) == 24 and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])
            and (r[2] is not None or not labelled)]
    x = np.array([r[1] for r in good], np.float64)
    return np.array([r[0] for r in good]), x / np.linalg.norm(x, axis=1)[:, None], [r[2] for r in good]


@pytest.mark.parametrize("shard_rows", [50_000, 700])
def test_near_duplicates(table, rows, shard_rows, monkeypatch):
    monkeypatch.setattr(vector_graph, "SHARD_ROWS", shard_rows)
    ids, x, labels = usable(rows, True)
    link = (x @ x.T >= 0.98) & np.equal.outer(labels, labels)
    np.fill_diagonal(link, False)
    group = ids.copy()
    while (new := np.minimum(group, np.where(link, group, 10**9).min(axis=1))).tolist() != group.tolist():
        group = new
    want = {r[0]: (0, r[0]) for r in rows} | {int(i): (int(n), int(g)) for i, n, g in zip(ids, link.sum(axis=1), group)}
    found = vector_graph.near_duplicates(table).collect()
    got = {r.vec_id: (r.n_links, r.component_id) for r in found}
    assert got.keys() == want.keys() and all(r.kept == (r.vec_id == r.component_id) for r in found)
    assert np.mean([got[i] == want[i] for i in want]) > 0.99
    assert all(got[i][0] <= want[i][0] for i in want)


def test_nearest_neighbours(table, rows):
    ids, x, _ = usable(rows, False)
    near = x @ x.T
    np.fill_diagonal(near, -2)
    at = {int(i): k for k, i in enumerate(ids)}
    found = vector_tree.nearest_neighbours(table, F.col("vec_id") % 50 == 0, leaf_rows=100).collect()
    by_query: dict[int, list] = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        by_query.setdefault(r.query_id, []).append(r)
        assert r.score == pytest.approx(near[at[r.query_id], at[r.vec_id]], abs=1e-12)
    assert sorted(by_query) == [int(i) for i in ids if i % 50 == 0]
    hits = 0
    for q, rs in by_query.items():
        assert [r.rank for r in rs] == [1, 2, 3, 4, 5]
        assert [(-r.score, r.vec_id) for r in rs] == sorted((-r.score, r.vec_id) for r in rs)
        hits += sum(r.score >= np.sort(near[at[q]])[-5] - 1e-12 for r in rs)
    assert hits >= 0.9 * 5 * len(by_query)


def test_isolated_vectors_have_neighbours(spark, monkeypatch):
    rng = np.random.default_rng(4)
    x = np.concatenate([np.repeat(rng.normal(size=(10, 16)), 200, axis=0), rng.normal(size=(40, 16))])
    x += rng.normal(size=x.shape) * 1e-3
    df = spark.createDataFrame([(i, v) for i, v in enumerate(x.tolist())], "vec_id long, embedding array<double>")
    monkeypatch.setattr(vector_tree, "_calibrated", lambda *_: 1)
    found = vector_tree.nearest_neighbours(df, F.col("vec_id") >= 2000, leaf_rows=20).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == {i: 5 for i in range(2000, 2040)}


def test_few_and_no_vectors(table):
    few = table.where("vec_id in (0, 1, 2)")
    assert [r.vec_id for r in vector_tree.nearest_neighbours(few, F.col("vec_id") == 0).orderBy("vec_id").collect()] == [1, 2]
    none = table.where("vec_id < 0")
    assert vector_tree.nearest_neighbours(none, F.col("vec_id") == 0).count() == 0
    assert vector_graph.near_duplicates(none).count() == 0


def test_neighbours_of_every_length(spark):
    """Two lengths with trees of their own and a rare one; all get their nearest neighbours."""
    rng = np.random.default_rng(6)
    rows = [(i, rng.normal(size=(4, 4, 6, 6, 6)[i % 5] if i < 500 else 3)) for i in range(507)]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in rows], "vec_id long, embedding array<double>").repartition(3)
    found = vector_tree.nearest_neighbours(df, F.col("vec_id") % 50 < 2, k=3, recall=1.0, leaf_rows=50).collect()
    near: dict[int, set] = {}
    for r in found:
        near.setdefault(r.query_id, set()).add(r.vec_id)
    hits = 0
    for q, x in rows:
        if q % 50 < 2:
            cosine = {i: x @ y / np.linalg.norm(x) / np.linalg.norm(y) for i, y in rows if len(y) == len(x) and i != q}
            hits += len(near.pop(q) & set(sorted(cosine, key=cosine.get)[-3:]))
    assert not near and hits >= 0.9 * 3 * 22
