"""Jobs over time and across cases, against brute force.  All lines and names in here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from judicata.functions.dates import chinese_dates
from judicata.operators import appeals as A
from judicata.operators import search as S
from judicata.operators import versions as V
from judicata.operators.graph import trace_links
from judicata.operators.sketches import add_daily_sketches, distinct_by_period
from judicata.operators.spelling import one_edit_pairs
from judicata.plans import counsel_jobs, dispute_jobs, metadata_reports
from judicata.plans.inputs import Inputs
from judicata.sources import readers as RD
from tests.compare import spark_rows
from tests.conftest import lines_df


def test_changes_lead_a_copy_to_the_current_table(spark, odd_dir):
    changes = metadata_reports.metadata_changes_by_batch(spark, odd_dir).toPandas()
    table: dict[str, tuple] = {}
    for _, batch in changes.groupby("crawl_date"):
        lost = batch[batch.change == "lost"]
        assert all(table.pop(r.doc_id) == tuple(r[V.METADATA_VALUES]) for _, r in lost.iterrows())
        table |= {r.doc_id: tuple(r[V.METADATA_VALUES]) for _, r in batch[batch.change == "gained"].iterrows()}
    newest: dict[str, tuple] = {}
    for r in Inputs(spark, odd_dir).dated_metadata.where("crawl_date is not null").collect():
        newest[r.doc_id] = max(newest.get(r.doc_id, ()), (r.crawl_date, r.source_file, r.line_no, tuple(r[c] for c in V.METADATA_VALUES)),
                               key=lambda x: x[:3])
    assert table == {k: v[3] for k, v in newest.items()} and len(table) > 50


def test_a_copy_follows_one_batch(spark):
    values = ", ".join(f"{c} string" for c in V.METADATA_VALUES)
    row = ["t"] * len(V.METADATA_VALUES)
    table = spark.createDataFrame([("a", *row), ("b", *row)], f"doc_id string, {values}")
    new = ["u", *row[1:]]
    changes = spark.createDataFrame([("lost", "a", *row), ("gained", "a", *new), ("gained", "c", *row)],
                                    f"change string, doc_id string, {values}")
    assert {(r.doc_id, r.title) for r in V.follow_changes(table, changes).collect()} == {("a", "u"), ("b", "t"), ("c", "t")}


def test_firm_cases_in_the_days_before(spark, sf001):
    found = counsel_jobs.firm_cases_last_90_days(spark, sf001).collect()
    days = defaultdict(list)
    for r in counsel_jobs.firm_case_gaps(spark, sf001).collect():
        days[r.firm].append((r.judgment_date, r.doc_id))
    want = {(f, d, day): sum(1 <= (day - x).days <= 90 for x, _ in own) for f, own in days.items() for day, d in own}
    assert {(r.firm, r.doc_id, r.judgment_date): r.n_cases_90d for r in found} == want and max(want.values()) > 1
    assert len(found) == len(want)


@pytest.mark.parametrize("seed", range(3))
def test_links_are_traced_to_their_end(spark, seed):
    rng = random.Random(seed)
    after = {f"n{i}": rng.choice([None, f"n{rng.randrange(60)}", f"n{max(i - 1, 0)}", "elsewhere"]) for i in range(60)}
    after |= {f"long{i}": f"long{i + 1}" for i in range(37)}
    after |= {"c1": "c2", "c2": "c3", "c3": "c1", "into": "c1"}
    got = {r.node: (r.root, r.depth, r.in_circle) for r in trace_links(
        spark.createDataFrame(list(after.items()), "node string, next string")).collect()}
    for node in after:
        at, steps = node, 0
        while after.get(at) is not None and steps <= len(after):
            at, steps = after[at], steps + 1
        assert got[node] == ((None, None, True) if steps > len(after) else (at, steps, False))


def test_chinese_dates(spark):
    texts = {"二〇一八年三月二十五日": ["2018-03-25"], "x二〇二〇年十二月十日，二〇一九年十月三十一日。": ["2020-12-10", "2019-10-31"],
             "二〇一九年二月三十日": [], "一二〇一六年十一月二日": ["2016-11-02"], "2019年3月5日": [], "二〇一六年一月十九日书": ["2016-01-19"]}
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", chinese_dates(F.col("t")).alias("d")).collect()
    assert {r.t: [str(d) for d in r.d] for r in rows} == texts


def test_dispute_through_all_instances(spark):
    def case(doc, number, follows, date, name="张三"):
        cited = f"不服（{follows[1:5]}）{follows[6:]}判决" if follows else ""
        return f"{doc}|甲市人民法院。民事判决书。{number}。原告：{name}，男。被告：李四，男。原告{name}与被告李四借款纠纷{cited}一案。审判长王五{date}书记员赵六"

    lines = [case("a", "(2016)甲1民初1号", "", "二〇一六年一月十日"), case("b", "(2016)甲2民终7号", "(2016)甲1民初1号", "二〇一七年一月九日"),
             case("c", "(2017)甲1执3号", "(2016)甲2民终7号", "二〇一九年一月九日"), case("d", "(2017)甲1执4号", "(2017)甲1执3号", "二〇一九年一月八日", "张四"),
             case("e", "(2018)乙1民初1号", "(2018)乙1民终2号", "二〇一八年一月一日"), case("f", "(2018)乙1民终2号", "(2018)乙1民初1号", "二〇一八年二月一日"),
             case("g", "(2019)丙1民终1号", "(2018)丙1民初9号", "二〇一九年二月一日"), "h|没有案号。原告：张三。一案"]
    documents = A.numbered_documents(RD.read_judgments(lines_df(spark, lines)), litigants=True)
    chains = A.appeal_chains(documents)
    assert {(r.case_number, r.first_case, r.depth, r.in_circle) for r in chains.collect()} == {
        ("(2016)甲1民初1号", "(2016)甲1民初1号", 0, False), ("(2016)甲2民终7号", "(2016)甲1民初1号", 1, False),
        ("(2017)甲1执3号", "(2016)甲1民初1号", 2, False), ("(2017)甲1执4号", "(2016)甲1民初1号", 3, False),
        ("(2018)乙1民初1号", None, None, True), ("(2018)乙1民终2号", None, None, True), ("(2019)丙1民终1号", "(2018)丙1民初9号", 1, False)}
    runs = {(r.name, str(r.first_date), str(r.appeal_date), str(r.enforcement_date))
            for r in A.litigants_through_all_instances(documents, chains).collect()}
    assert runs == {("李四", "2016-01-10", "2017-01-09", "2019-01-08"), ("张三", "2016-01-10", "2017-01-09", "2019-01-09")}


def test_runs_equal_brute_force(spark, sf001):
    judgments = RD.read_judgments(Inputs(spark, sf001).appeal_lines)
    first = {r.case_number: r.first_case for r in dispute_jobs.appeal_chains(spark, sf001).collect() if not r.in_circle}
    dates = defaultdict(lambda: defaultdict(set))
    for r in A.numbered_documents(judgments, litigants=True).collect():
        if r.document_date and r.case_number in first:
            stage = "执" if "执" in r.case_number else "初" if "初" in r.case_number else "终" if "终" in r.case_number else ""
            for name in r.names:
                dates[first[r.case_number], name][stage].add(r.document_date)
    want = {}
    for key, own in dates.items():
        runs = [(a, b, c) for a in own["初"] for b in own["终"] for c in own["执"] if 1 <= (b - a).days <= 365 and 1 <= (c - b).days <= 730]
        want |= {key: min(runs)} if runs else {}
    got = {(r.first_case, r.name): (r.first_date, r.appeal_date, r.enforcement_date)
           for r in dispute_jobs.litigants_through_all_instances(spark, sf001).collect()}
    assert got == want and len(want) > 20


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_names_one_character_apart(spark):
    rng = random.Random(2)
    names = sorted({"".join(rng.choices("甲乙ab😀", k=rng.randint(1, 6))) for _ in range(300)})
    got = [tuple(r) for r in one_edit_pairs(spark.createDataFrame([(n,) for n in names], "name string")).collect()]
    assert len(got) == len(set(got)) and set(got) == {(a, b) for a, b in combinations(names, 2) if one_apart(a, b)}


def test_one_edit_pairs_hold_no_table_of_all_keys(spark):
    names = spark.createDataFrame([("甲甲乙",), ("甲乙",), ("甲甲甲乙",)], "name string")
    pairs = one_edit_pairs(names)
    assert {tuple(sorted(r)) for r in pairs.collect()} == {tuple(sorted(p)) for p in (("甲乙", "甲甲乙"), ("甲甲乙", "甲甲甲乙"))}
    assert pairs.count() == 2
    assert "Aggregate" not in pairs._jdf.queryExecution().optimizedPlan().toString()


def test_distinct_counts_of_periods(spark, tmp_path):
    rng = random.Random(6)
    days = [dt.date(2019, m, d) for m in (1, 2, 4, 9) for d in (3, 17)]
    rows = [(day, f"name{int(rng.expovariate(1 / 900))}") for day in days for _ in range(1500)] + [(dt.date(2019, 7, 1), None), (None, "x")]
    path = str(tmp_path / "sketches")
    df = spark.createDataFrame(rows, "day date, name string")
    add_daily_sketches(df.where("day < '2019-04-01' or day is null"), path, "day", "name")
    add_daily_sketches(df.where("day >= '2019-04-01'"), path, "day", "name")
    months = sorted({d.replace(day=1) for d, _ in rows if d})
    got = {(r.first_month, r.last_month): r.n_distinct for r in distinct_by_period(spark, path).collect()}
    assert set(got) == {(a, b) for a in months for b in months if a <= b}
    for (a, b), n in got.items():
        exact = len({name for d, name in rows if d and name and a <= d.replace(day=1) <= b})
        assert abs(n - exact) <= (0.05 * exact if exact >= 20 else 1)


def test_search_equals_a_full_scan(spark, tmp_path, monkeypatch):
    rng = random.Random(9)
    texts = {f"d{i:03}": "".join(rng.choices("借款合同纠纷离婚a", k=rng.choice([0, 1, 2, 15, 60, 200]))) for i in range(150)}
    texts |= {"e1": texts["d007"], "e2": texts["d007"]}
    queries = ["借款合同", "离婚", "离婚离婚", "款", "无关的词", "合同纠纷a"]
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string").repartition(5)
    S.write_index(docs, str(tmp_path / "index"))
    got = defaultdict(list)
    for r in S.search(spark, str(tmp_path / "index"), queries).orderBy("query", "rank").collect():
        got[r.query].append((r.doc_id, r.score))
    pairs = {d: Counter(a + b for a, b in zip(t, t[1:])) for d, t in texts.items()}
    df = Counter(t for own in pairs.values() for t in own)
    mean = sum(map(Counter.total, pairs.values())) / len(texts)
    for q in queries:
        scores = {}
        for d, own in pairs.items():
            hit = {a + b for a, b in zip(q, q[1:])} & set(own)
            if hit:
                r = own.total() / mean
                scores[d] = sum(math.log(1 + (len(texts) - df[t] + 0.5) / (df[t] + 0.5)) * 2.2 * own[t] / (own[t] + 0.3 + 0.9 * r) for t in hit)
        want = sorted(((round(-s, 6), d) for d, s in scores.items()))[:10]
        assert [d for d, _ in got[q]] == [d for _, d in want]
        assert all(abs(s + w) < 2e-6 for (_, s), (w, _) in zip(got[q], want))


def test_index_is_read_a_few_blocks_at_a_time(spark, tmp_path):
    docs = spark.range(0, 10 * S.BLOCK_DOCS, 1, 1).selectExpr("cast(id as string) doc_id", "concat('借款', id) text")
    S.write_index(docs, str(tmp_path / "index"))
    files = [pq.ParquetFile(f).metadata for f in (tmp_path / "index" / "blocks").glob("*.parquet")]
    rows = [m.row_group(i).num_rows for m in files for i in range(m.num_row_groups)]
    assert sum(rows) == 10 and max(rows) <= 4


def test_as_of_keeps_every_line(spark, odd_dir):
    lines = Inputs(spark, odd_dir).judgments
    found = metadata_reports.metadata_as_of_crawl(spark, odd_dir)
    assert spark_rows(found.select("source_file", "line_no")) == spark_rows(lines.select("source_file", "line_no"))
