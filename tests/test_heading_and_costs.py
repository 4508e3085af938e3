"""Costs, payers and heading data of single judgments, and reports built from them."""

from __future__ import annotations

from decimal import Decimal

from judicata.operators import fees as FE
from judicata.operators import headings as H
from judicata.plans import counsel_jobs as C
from judicata.plans import profile
from judicata.plans.inputs import Inputs
from judicata.sources import readers as RD
from tests.conftest import lines_df
from tests.test_properties import union_find


def test_fee_shares(spark):
    # Payer texts made up for the test.
    texts = ["由原告张三负担50元，被告李四承担1.5万元", "担保人王五自行负担20元", "被告均担元", "原告负担", None]
    rows = spark.createDataFrame([("f", i, str(i), t) for i, t in enumerate(texts)],
                                 "source_file string, line_no long, doc_id string, payer_text string")
    got = [tuple(r)[1:] for r in FE.fee_shares(rows).orderBy("line_no", "share_no").collect()]
    assert got == [(0, "0", 0, "原告", "张三", Decimal("50.00")), (0, "0", 1, "被告", "李四", Decimal("15000.00")),
                   (1, "1", 0, None, "担保人王五", Decimal("20.00")), (2, "2", 0, "被告", None, None)]


def test_itemized_costs(spark):
    # Judgments made up for the test.
    lines = ["1|原告张三诉被告李四一案。案件受理费100元，诉讼保全费1,020元，公告费评估费3万元，保全费免，由被告负担。",
             "2|原告张三诉被告李四一案。案件受理费100元，由被告负担。"]
    rows = FE.itemized_costs(RD.read_judgments(lines_df(spark, lines))).orderBy("pos").collect()
    assert [(r.doc_id, r.pos, r["item"], r.amount) for r in rows] == [
        ("1", 0, "诉讼保全费", Decimal("1020.00")), ("1", 1, "公告费", Decimal("30000.00"))]


def test_heading_fills_only_gaps(spark):
    # Judgments made up for the test.
    lines = [f"{i}|某 市人民法院。（2018）某01民终 5号。原告张三诉被告李四一案。" for i in (1, 2, 3)] + ["4|无标题。"]
    known = spark.createDataFrame([("1", "别处人民法院", "(2017)民初1号"), ("2", "", None)],
                                  "doc_id string, court string, case_number string")
    found = H.fill_missing_metadata(RD.read_judgments(lines_df(spark, lines)), known).orderBy("doc_id").collect()
    assert [(r.court, r.case_number, r.court_from_text, r.case_number_from_text) for r in found] == [
        ("别处人民法院", "(2017)民初1号", False, False), ("某市人民法院", "(2018)某01民终5号", True, True),
        ("某市人民法院", "(2018)某01民终5号", True, True), (None, None, False, False)]
    assert found[3].trial_stage is None and found[1].trial_stage == found[2].trial_stage is not None


def test_coverage_counts_every_line(spark, sf0001):
    inp = Inputs(spark, sf0001)
    rows = profile.extraction_coverage_by_batch(spark, sf0001).collect()
    assert sum(r.n_judgments for r in rows) == inp.judgments.count()
    assert sum(r.n_fees for r in rows) == FE.court_fees(inp.judgments).count()
    assert sum(r.n_panel for r in rows) == C.collect_panels(spark, sf0001).count()
    lawyers = C.dedupe_lawyers(spark, sf0001).select("source_file", "line_no").distinct().count()
    assert sum(r.n_lawyers for r in rows) == lawyers


def test_firm_networks_stay_within_a_court(spark, sf0001):
    inp = Inputs(spark, sf0001)
    courts = {r.doc_id: r.court for r in H.fill_missing_metadata(inp.judgments, inp.metadata_upsert).collect()}
    by_doc: dict = {}
    for r in C._firm_rows(inp).collect():
        if courts[r.doc_id] is not None:
            by_doc.setdefault(r.doc_id, set()).add((courts[r.doc_id], r.firm))
    nodes = set().union(*by_doc.values())
    root = union_find(nodes, [(min(m), x) for m in by_doc.values() for x in m])
    got = {(r.court, r.firm): (r.court, r.component)
           for r in C.firm_network_components_by_court(spark, sf0001).collect()}
    assert got == {n: root[n][0] for n in nodes}
