"""Officer and lawyer names, and jobs on input with unusual dates, carriage returns or no links.

All names and lines are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from judicata.functions import names as N
from judicata.operators import officers as O
from judicata.operators import parties as P
from judicata.operators.graph import pagerank
from judicata.plans import metadata_reports as MR
from judicata.sources import readers as RD
from tests.conftest import dict_df, lines_df

SIGNED = {
    "赵刚": "赵刚", "王建国": "王建国", "欧阳子峰": "欧阳子峰", "皇甫涛": "皇甫涛", "赵　刚": "赵刚", "：赵刚": "赵刚",
    "孙丽二〇一九年三月五日": "孙丽", "孙丽二○一九年三月": "孙丽", "孙丽2019年3月5日": "孙丽", "孙丽丽十二月三日": "孙丽丽",
    "李明本件与原本核对无异": "李明", "李明附：法律条文": "李明", "钱芳芳人民": "钱芳芳", "张某某": "", "张": "", "": "",
    "依照民事诉讼法的规定": "", "王二": "王二",
    "买买提·艾力": "买买提·艾力", "买买提·艾力二〇一九年三月五日": "买买提·艾力", "阿依·古丽·热合曼本件与原本核对无异": "阿依·古丽·热合曼",
}
LISTED = {
    "委托代理人李明": "李明", "委托诉讼代理人　王国涛": "王国涛", "欧阳子峰": "欧阳子峰", "王 芳": "王芳", "汉族": None, "男": None,
    "住北京市": None, "北京市海淀区中关村": None, "特别授权": None, "身份证": None, "李某": None, "委托代理人买买提·艾力": "买买提·艾力", "阿卜杜热合曼·艾力": "阿卜杜热合曼·艾力", "1980年3月5日出生": None, "": None,
}


@pytest.mark.parametrize("rule, cases", [(N.signed_name, SIGNED), (N.listed_name, LISTED)])
def test_names(spark, rule, cases):
    rows = dict_df(spark, list(cases)).select("line", rule(F.col("line")).alias("name")).collect()
    assert {r.line: r.name for r in rows} == cases


def test_panel_keeps_compound_surnames(spark):
    raw = lines_df(spark, ["a1|原告张三诉被告李四一案。审判长欧阳子峰审判员赵刚二〇一九年三月五日书记员孙丽"])
    panel = O.collect_panels(RD.read_judgments(raw)).first().panel
    assert [p.name for p in panel] == ["欧阳子峰", "赵刚", "孙丽"]


def test_cause_match_equals_containment_both_ways(spark):
    causes = ["借款", "民间借贷", "民间借贷纠纷", "借贷", "离婚", "贷", "买卖合同"]
    phrases = ["民间借贷纠纷", "民间借贷", "间借", "离婚后财产", "贷款", "婚", "无关", "x", None]
    tax = spark.createDataFrame([(i % 4 + 1, c) for i, c in enumerate(causes)], "level int, cause string")
    rows = dict_df(spark, phrases).withColumnRenamed("line", "phrase")
    found = {(r.phrase, r.cand_cause) for r in P.with_cause_candidates(rows, tax).collect() if r.cand_cause}
    assert found == {(p, c) for p in phrases if p for c in causes if p in c or c in p}
    matched = P.match_cause(rows, tax)
    assert matched.count() == len(phrases)
    assert "NestedLoop" not in matched._jdf.queryExecution().toString()


def test_pagerank_without_edges(spark):
    assert pagerank(spark.createDataFrame([], "a string, b string, w long")).count() == 0


@pytest.fixture
def odd_folder(spark, tmp_path):
    lines = ["d1|民事\r判决书|云泽市人民法院|民事案件|（2019）云01初1号|2019|unknown-date",
             "d2|民事判决书|云泽市人民法院|民事案件|（2019）云01初2号|2019|2019-03-05\r",
             "d3|民事判决书|云泽市人民法院|民事案件|（2019）云01初3号|2019|2019-03-06"]
    lines_df(spark, lines).write.parquet(f"{tmp_path}/metadata_lines.parquet")
    return str(tmp_path)


def test_unreadable_dates_give_no_month(spark, odd_folder):
    rows = MR.monthly_cases_by_court(spark, odd_folder).collect()
    assert sorted((str(r.month), r.n_cases) for r in rows) == [("2019-03-01", 1), ("None", 2)]


def test_written_lines_keep_carriage_returns(spark, odd_folder):
    assert MR.write_delimited(spark, odd_folder).count() == 3
