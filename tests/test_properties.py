"""Laws, brute-force comparisons and plan shapes.

Graphs, sequences and judgments built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from judicata.operators import fees as FE
from judicata.operators import graph as G
from judicata.operators import lawyers as L
from judicata.operators import metadata as M
from judicata.operators import parties as P
from judicata.operators import sequences as Q
from judicata.plans import counsel_jobs, party_jobs
from judicata.plans.inputs import Inputs
from judicata.sources import readers as RD
from judicata.sources import tables as TB
from tests.compare import spark_rows


# ------------------------------------------------------------- graphs ---

def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {n: find(n) for n in nodes}
    sizes = {}
    for c in comp.values():
        sizes[c] = sizes.get(c, 0) + 1
    return {n: (c, sizes[c]) for n, c in comp.items()}


@pytest.mark.parametrize("seed", [1, 2])
def test_connected_components_match_union_find(spark, seed):
    rnd = random.Random(seed)
    nodes = [f"n{i:03d}" for i in range(120)]
    # a long chain, a hub with many spokes, random sparse links, isolated nodes
    edges = [(nodes[i], nodes[i + 1]) for i in range(0, 30)]
    edges += [(nodes[40], nodes[i]) for i in range(41, 70)]
    edges += [(rnd.choice(nodes[70:110]), rnd.choice(nodes[70:110])) for _ in range(25)]
    edges = [(a, b) for a, b in edges if a != b]
    want = union_find(nodes, edges)
    ndf = spark.createDataFrame([(n,) for n in nodes], "node string")
    edf = spark.createDataFrame(edges, "a string, b string")
    got = {r.node: (r.component, r.component_size) for r in G.connected_components(ndf, edf).collect()}
    assert got == want


def test_pagerank_matches_power_iteration(spark):
    rnd = random.Random(7)
    names = [f"f{i:02d}" for i in range(25)]
    pairs = {}
    for _ in range(60):
        a, b = rnd.sample(names, 2)
        key = (min(a, b), max(a, b))
        pairs[key] = pairs.get(key, 0) + rnd.randint(1, 4)
    nodes = sorted({x for k in pairs for x in k})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (a, b), c in pairs.items():
        w[idx[a], idx[b]] += c
        w[idx[b], idx[a]] += c
    trans = w / w.sum(axis=0, keepdims=True)
    r = np.full(n, 1.0 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * trans @ r
    edf = spark.createDataFrame([(a, b, float(c)) for (a, b), c in pairs.items()], "a string, b string, w double")
    got = {row.node: (row.rank, row.degree) for row in G.pagerank(edf).collect()}
    assert set(got) == set(nodes)
    for name in nodes:
        rank, degree = got[name]
        assert abs(rank - r[idx[name]]) <= 1e-6 * r[idx[name]]
        assert degree == int((w[idx[name]] > 0).sum())


def test_dated_sequence_matches_sorting(spark):
    rnd = random.Random(3)
    day0 = dt.date(2019, 1, 1)
    rows = []
    for g, n in (("hot", 400), ("b", 30), ("c", 1)):
        for i in range(n):
            rows.append((g, f"d{rnd.randrange(10_000):05d}-{i}", day0 + dt.timedelta(days=rnd.randrange(40))))
    df = spark.createDataFrame(rows, "g string, doc string, day date")
    got = {(r.g, r.doc): (r.seq, r.prev_doc, r.gap_days) for r in Q.dated_sequence(df, "g", "doc", "day").collect()}
    want = {}
    for g in {r[0] for r in rows}:
        items = sorted((r for r in rows if r[0] == g), key=lambda r: (r[2], r[1]))
        for i, (_, doc, day) in enumerate(items):
            prev = items[i - 1] if i else None
            want[(g, doc)] = (i + 1, prev[1] if prev else None, (day - prev[2]).days if prev else None)
    assert got == want


# --------------------------------------------------------------- laws ---

def test_counsel_lists_are_consistent(spark, sf001):
    rows = L.lawyer_judge(Inputs(spark, sf001).judgments).where(F.col("lawyer").isNotNull()).collect()
    assert rows
    by_doc = {}
    for r in rows:
        by_doc.setdefault((r.source_file, r.line_no), []).append(r)
    for lawyers in by_doc.values():
        names = {x.lawyer: x for x in lawyers}
        for x in lawyers:
            assert x.lawyer not in {c.lawyer for c in x.co_counsel}
            for o in x.opposing_counsel:
                assert x.lawyer in {c.lawyer for c in names[o.lawyer].opposing_counsel}
            assert len(x.co_counsel) + len(x.opposing_counsel) == len(lawyers) - 1


def test_results_do_not_depend_on_partitioning(spark, sf001):
    inp = Inputs(spark, sf001)
    base = P.case_parties(inp.judgments, inp.taxonomy, inp.surnames, inp.companies)
    shuffled = P.case_parties(inp.judgments.repartition(13), inp.taxonomy, inp.surnames, inp.companies)
    assert spark_rows(base) == spark_rows(shuffled)


def test_junk_text_never_raises(spark, sf001):
    # prose documents of another corpus, treated as judgment bodies
    docs = TB.read_table(spark, sf001, "documents")
    lines = docs.select(F.lit("organ_data/dt=2020-01-06/junk.txt").alias("source_file"),
                        F.col("doc_id").cast("long").alias("line_no"),
                        F.concat(F.col("doc_id").cast("string"), F.lit("|"), F.col("text")).alias("line"))
    inp = Inputs(spark, sf001)
    j = RD.read_judgments(lines)
    P.case_parties(j, inp.taxonomy, inp.surnames, inp.companies).count()
    L.lawyer_judge(j).count()
    FE.court_fees(j).count()


def test_totals_add_up(spark, sf001):
    cc = party_jobs.cause_counts(spark, sf001)
    assert cc.agg(F.sum("n_cases")).first()[0] == Inputs(spark, sf001).current_keys.count()
    pairs = counsel_jobs.opposing_firm_pairs(spark, sf001).collect()
    assert all(p.firm_a <= p.firm_b for p in pairs) and pairs


# -------------------------------------------------------------- plans ---

def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_plans(spark, sf001):
    inp = Inputs(spark, sf001)
    for df in (P.case_parties(inp.judgments, inp.taxonomy, inp.surnames, inp.companies),
               L.lawyer_judge(inp.judgments), FE.court_fees(inp.judgments)):
        text = plan_text(df)
        assert "EvalPython" not in text and "PythonUDF" not in text


def test_metadata_and_fees_do_not_shuffle(spark, sf001):
    meta = M.case_metadata(RD.read_case_metadata(TB.metadata_lines(spark, sf001)))
    assert "Exchange" not in plan_text(meta)
    fees = FE.court_fees(RD.read_judgments(TB.judgment_lines(spark, sf001)))
    assert "Exchange" not in plan_text(fees)


def test_dictionaries_are_broadcast(spark, sf001):
    inp = Inputs(spark, sf001)
    df = P.case_parties(inp.judgments, inp.taxonomy, inp.surnames, inp.companies)
    df.collect()
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in text
