"""Rule tests: worked cases for each extractor, one per rule branch.

All judgments, names, courts, firms and amounts below are made up for the
tests.
"""

from __future__ import annotations

import re
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from judicata.functions import rules as R
from judicata.operators import documents as D
from judicata.operators import fees as FE
from judicata.operators import lawyers as L
from judicata.operators import metadata as M
from judicata.operators import officers as O
from judicata.operators import parties as P
from judicata.operators import words as W
from judicata.sources import readers as RD
from tests.conftest import dict_df, lines_df

SURNAMES = ["张", "王", "李", "赵", "欧阳", "爱新觉"]
COMPANIES = ["青禾科技有限公司", "远帆交易中心"]
TAXONOMY = ["1|0|民事纠纷|||", "2|1|民事纠纷|合同纠纷||", "3|2|民事纠纷|合同纠纷|借款合同纠纷|",
            "4|3|民事纠纷|合同纠纷|借款合同纠纷|民间借贷纠纷", "5|3|民事纠纷|合同纠纷|借款合同纠纷|金融借款合同纠纷",
            "6|2|民事纠纷|合同纠纷|买卖合同纠纷|", "7|1|民事纠纷|婚姻家庭纠纷|离婚纠纷|"]

D1 = "".join([
    "<p>原告：张三，男，汉族。。</p>",
    "委托代理人李明、周华，北京市正平律师事务所律师。",
    "被告青禾科技有限公司（以下简称青禾公司），住所地青川县。",
    "委托诉讼代理人：吴敏，系四川明理律师事务所成都分所律师。",
    "原告张三与被告青禾科技有限公司民间借贷纠纷一案，本院已审理终结。",
    "案件受理费2,300元，减半收取1150元，由被告负担。",
    "审判长赵刚审判员：钱芳二〇一九年五月六日书记员孙丽",
])


@pytest.fixture(scope="module")
def dicts(spark):
    return (RD.read_cause_taxonomy(dict_df(spark, TAXONOMY)), RD.read_surnames(dict_df(spark, SURNAMES)),
            RD.read_labelled_companies(dict_df(spark, COMPANIES)))


def judgments(spark, lines):
    return RD.read_judgments(lines_df(spark, lines))


# ----------------------------------------------------------- readers ---

def test_read_judgments_rejects(spark):
    lines = lines_df(spark, ["a|body", "no pipe here", "", "b|", "c|  ", "|x", "d|with|pipes"])
    kept = {(r.doc_id, r.body) for r in RD.read_judgments(lines).collect()}
    assert kept == {("a", "body"), ("c", "  "), ("", "x"), ("d", "with|pipes")}
    reasons = sorted((r.line_no, r.reject_reason) for r in RD.judgment_rejects(lines).collect())
    assert reasons == [(2, "no_pipe"), (3, "no_pipe"), (4, "no_body")]


def test_read_case_metadata_fields(spark):
    lines = lines_df(spark, ["a|t|c|民事|n|2019|2019-01-02", "a|t|c|民事|n|2019|", "a|t||||y|d|x|",
                             "a|t|c", "|||||||", ""])
    kept = [tuple(r)[2:] for r in RD.read_case_metadata(lines).collect()]
    assert kept == [("a", "t", "c", "民事", "n", "2019", "2019-01-02"), ("a", "t", "", "", "", "y", "d")]
    assert RD.metadata_rejects(lines).count() == 4


def test_dictionaries(spark):
    tax = RD.read_cause_taxonomy(dict_df(spark, TAXONOMY + TAXONOMY[:2] + ["", "8|1|民事纠纷|离婚纠纷"]))
    got = {(r.level, r.cause) for r in tax.collect()}
    assert len([g for g in got if g[0] == 1]) == 1 and (2, "离婚纠纷") in got and (3, "离婚纠纷") in got
    sn = RD.read_surnames(dict_df(spark, ["张", "张", "  ", "", "姓氏列表", "A", "欧阳"]))
    assert {(r.surname, r.n_chars) for r in sn.collect()} == {("张", 1), ("  ", 2), ("A", 1), ("欧阳", 2)}
    co = RD.read_labelled_companies(dict_df(spark, ["甲公司", "甲公司 ", "甲公司", ""]))
    assert {r.company for r in co.collect()} == {"甲公司", "甲公司 ", ""}


# ---------------------------------------------------------- metadata ---

def test_case_metadata_worked_case(spark):
    meta = ["m1|借款纠纷民事判决书|NULL12青川县人民法院|民事|（2019）川01民初1号|2019|2019-05-06",
            "m2|刑事附带民事判决书|法院|刑事|〔2018〕刑终2号|18|5-6",
            "m3|执行裁定书|青川县人民法院123|执行|(2020)执3号|2020|2020-01-02|extra",
            "m4|国家赔偿决定书|123|其他|(2017)再4号|2017|2017-03-04",
            "m5|民事判决书|青川县人民法院|民事|(2019)民初5号|2019|"]
    rows = M.case_metadata(RD.read_case_metadata(lines_df(spark, meta))).orderBy("line_no").collect()
    got = ["|".join("" if v is None else str(v) for v in list(r)[2:]) for r in rows]
    assert got == [
        "m1|借款纠纷民事判决书|青川县人民法院|(2019)川01民初1号|2019|2019-05-06|一审|民事案件|民事判决书",
        "m2|刑事附带民事判决书||(2018)刑终2号|||二审|刑事案件|刑事附带民事判决书",
        "m3|执行裁定书|青川县人民法院|(2020)执3号|2020|2020-01-02|特殊程序|执行案件|执行裁定书",
        "m4|国家赔偿决定书||(2017)再4号|2017|2017-03-04|再审|执行案件|",
    ]


@pytest.mark.parametrize("case_number,stage", [("再终1号", "二审"), ("再初1号", "一审"), ("特监1", "特殊程序"),
                                               ("督监1", "特殊程序"), ("再1", "再审"), ("", "特殊程序")])
def test_trial_stage(spark, case_number, stage):
    df = spark.createDataFrame([(case_number,)], "c string")
    assert df.select(M.trial_stage(F.col("c"))).first()[0] == stage


@pytest.mark.parametrize("court,clean", [("NULL12青川县人民法院", "青川县人民法院"), ("法院", None), ("123", None),
                                         ("Null青川县法院", "Null青川县法院"), ("青川·县人民法院", "县人民法院"),
                                         (" 青川县法院 ", " 青川县法院 ")])
def test_clean_court(spark, court, clean):
    df = spark.createDataFrame([(court,)], "c string")
    assert df.select(M.clean_court(F.col("c"))).first()[0] == clean


# -------------------------------------------------------------- text ---

def test_sentences_and_preamble(spark):
    docs = D.with_preamble(D.with_sentences(judgments(spark, ["d|。。甲<b>乙</b>&#xa0;。 。丙一案。丁"])))
    r = docs.first()
    assert r.sentences == ["甲乙", " ", "丙一案", "丁"] and r.anchor_no == 2 and r.preamble == ["甲乙", " "]


def test_aside_profiles(spark):
    df = spark.createDataFrame([("a（b)c (d）e\\ f　g?【h】{i}[j]（k",)], "s string")
    r = df.select(D.T.basic_form(F.col("s")), D.T.counsel_form(F.col("s")), D.T.officer_form(F.col("s"))).first()
    assert r[0] == "ac e\\ f　g?【h】{i}[j]（k"
    assert r[1] == "acef　g?【h】{i}[j]（k"
    assert r[2] == "acefg（k"


# ----------------------------------------------------------- parties ---

def test_whole_judgment_parties(spark, dicts):
    out = P.case_parties(judgments(spark, ["d1|" + D1]), *dicts).first()
    assert out.cause == "民间借贷纠纷"
    assert [tuple(p) for p in out.parties] == [("原告", "张三", "个人"), ("被告", "青禾科技有限公司", "有标签企业")]


@pytest.mark.parametrize("sentence,expected", [
    ("上诉人（原审被告）：欧阳文，女", ("上诉人", "欧阳文", "个人")),
    ("被告青川县税务局", ("被告", "青川县税务局", "政府")),
    ("第三人远帆交易中心", ("第三人", "远帆交易中心", "有标签企业")),
    ("原告王小山户", ("原告", "王小山", "个人")),
    ("被告鑫达", ("被告", "鑫达", "非上市民营")),
    ("被告李四（又名李肆", ("被告", "李四", "个人")),
    ("被告张三、李四", None),
    ("本院已通知原告", None),
    ("被告李信", ("被告", "李信", "政府")),
])
def test_party_cases(spark, dicts, sentence, expected):
    body = f"前言。{sentence}。其他。结尾"
    out = P.case_parties(judgments(spark, ["x|" + body]), *dicts).first()
    got = [tuple(p) for p in out.parties]
    assert got == ([expected] if expected else [])


@pytest.mark.parametrize("phrase,cause", [("为民间借贷纠纷", "民间借贷纠纷"), ("离婚", "离婚纠纷"),
                                          ("买卖合同纠纷", "买卖合同纠纷"), ("租赁合同纠纷", "合同纠纷"),
                                          ("其他民事纠纷", "民事纠纷"), ("合同纠纷", "金融借款合同纠纷"),
                                          ("纠纷", "金融借款合同纠纷"), ("盗窃", None)])
def test_match_cause(spark, dicts, phrase, cause):
    df = spark.createDataFrame([(phrase,)], "phrase string")
    assert P.match_cause(df, dicts[0]).first().cause == cause


def test_short_document_has_no_parties(spark, dicts):
    out = P.case_parties(judgments(spark, ["x|原告张三与被告李四借款纠纷一案。结尾"]), *dicts).first()
    assert out.cause is None and out.parties == []


def test_anonymous_anchor_has_no_cause(spark, dicts):
    body = "原告张三。被告李四。原告（姓名或名称）与被告李四民间借贷纠纷一案。结尾"
    assert P.case_parties(judgments(spark, ["x|" + body]), *dicts).first().cause is None


# ---------------------------------------------------------- officers ---

@pytest.mark.parametrize("sentence,expected", [
    ("人民陪审员 孙 丽", [("人民陪审员", "孙丽")]),
    ("书记员孙丽附相关法条", [("书记员", "孙丽")]),
    ("审判员钱芳本件与原本核对无异", [("审判员", "钱芳")]),
    ("由审判员钱芳独任审判", []),
    ("审判长赵刚审判员：钱芳二〇一九年五月六日书记员孙丽", [("审判长", "赵刚"), ("审判员", "钱芳"), ("书记员", "孙丽")]),
    ("代理审判员王五审判员王五", [("代理审判员", "王五"), ("审判员", "王五")]),
])
def test_officers(spark, sentence, expected):
    panel = O.officer_frame(judgments(spark, [f"x|前言。{sentence}"])).first().panel
    assert [tuple(p) for p in panel] == expected


def test_panel_keeps_last_position(spark):
    panel = O.officer_frame(judgments(spark, ["x|审判长赵刚。书记员孙丽。审判长赵刚"])).first().panel
    assert [tuple(p) for p in panel] == [("书记员", "孙丽"), ("审判长", "赵刚")]


# ----------------------------------------------------------- lawyers ---

def test_whole_judgment_lawyers(spark):
    rows = L.lawyer_judge(judgments(spark, ["d1|" + D1])).orderBy("mention_no").collect()
    got = [(r.lawyer, r.firm, [tuple(p) for p in r.co_counsel], [tuple(p) for p in r.opposing_counsel])
           for r in rows]
    assert got == [
        ("周华", "北京正平律师事务所", [("李明", "北京正平律师事务所")], [("吴敏", "四川明理律师事务所")]),
        ("李明", "北京正平律师事务所", [("周华", "北京正平律师事务所")], [("吴敏", "四川明理律师事务所")]),
        ("吴敏", "四川明理律师事务所", [], [("周华", "北京正平律师事务所"), ("李明", "北京正平律师事务所")]),
    ]
    assert [tuple(p) for p in rows[0].panel] == [("审判长", "赵刚"), ("审判员", "钱芳"), ("书记员", "孙丽")]


@pytest.mark.parametrize("sentence,expected", [
    ("委托代理人李明，男，1980年1月2日出生，汉族，住青川县，四川明理律师事务所律师", [("李明", "四川明理律师事务所")]),
    ("委托代理人李明，青川县法律援助中心律师", []),
    ("辩护人李明，四川明理律师事务所律师", []),
    ("委托代理人李明，系四川省明理律师事务律师", [("李明", "四川明理律师事务所")]),
])
def test_counsel_cases(spark, sentence, expected):
    frame = L.lawyer_frame(judgments(spark, [f"x|{sentence}。后文"])).first()
    assert [(x.lawyer, x.firm) for x in frame.lawyers] == expected


def test_panel_only_row(spark):
    rows = L.lawyer_judge(judgments(spark, ["x|原告张三。原告张三与被告李四纠纷一案。审判长赵刚",
                                            "y|原告张三。审判长赵刚"])).collect()
    assert [(r.doc_id, r.lawyer) for r in rows] == [("x", None)]


# -------------------------------------------------------------- fees ---

FEE_CASES = [
    ("案件受理费50元，由被告负担", "50.00", "10000.00", "full", "50.00"),
    ("案件受理费1050元，保全费520元，合计1570元，由被告负担", "1050.00", "50000.00", "total", "1570.00"),
    ("案件受理费3000元，减半收取，由原告承担", "3000.00", "135000.00", "half", "1500.00"),
    ("案件受理费1.2万元，由原告负担2000元，被告负担10000元", "12000.00", "820000.00", "explicit", None),
    ("案件受理费5，800元，由被告负担，于本判决生效后七日内交纳", "5800.00", "300000.00", "full", "5800.00"),
    ("案件受理费15000元，公告费300元，由被告负担", "15000.00", "1133333.33", "none", None),
    ("案件受理费30000元，公告费300元，由王五负担", "30000.00", "2900000.00", "full", "30000.00"),
    ("案件受理费50000元，由被告负责交纳", "50000.00", "5457142.86", "none", None),
    ("案件受理费100000元由被告负担", "100000.00", "13033333.33", "none", None),
    ("案件受理费20万元，由被告负担", "200000.00", "31640000.00", "full", "200000.00"),
    ("案件受理费五十元，由原告负担", "0.00", "10000.00", "full", "0.00"),
]


@pytest.mark.parametrize("sentence,fee,claim,rule,amount", FEE_CASES)
def test_fee_cases(spark, sentence, fee, claim, rule, amount):
    r = FE.court_fee_rows(judgments(spark, [f"x|前言。{sentence}。结尾"])).first()
    assert str(r.acceptance_fee) == fee and str(r.claim_amount) == claim
    assert r.amount_rule == rule and (None if r.implied_amount is None else str(r.implied_amount)) == amount


def test_whole_judgment_fees(spark):
    r = FE.court_fees(judgments(spark, ["d1|" + D1])).first()
    assert (str(r.claim_amount), str(r.acceptance_fee), r.burden_text, r.cost_text, r.payer_text) == (
        "100000.00", "2300.00", "减半收取1150元，由被告负担", "减半收取1150元，", "由被告负担1150.00元")


def test_claim_never_decreases(spark):
    fees = [Decimal(x) / 100 for x in range(0, 30_000_000, 997)]
    df = spark.createDataFrame([(f,) for f in fees], "fee decimal(18,2)")
    claims = [r[0] for r in df.select(FE.claim_amount(F.col("fee"))).collect()]
    assert all(a <= b for a, b in zip(claims, claims[1:]))


def test_huge_fee_is_null(spark):
    r = FE.court_fee_rows(judgments(spark, ["x|前言。案件受理费12345678901234567890元，由被告负担。结尾"])).first()
    assert r.acceptance_fee is None and r.claim_amount is None


# ------------------------------------------------------------- words ---

def test_explode_words(spark):
    lines = lines_df(spark, [" a  b ", "", "   ", "x\ty　z"])
    got = [(r.line_no, r.word_no, r.word) for r in W.explode_words(lines).orderBy("line_no", "word_no").collect()]
    assert got == [(1, 0, ""), (1, 1, "a"), (1, 2, ""), (1, 3, "b"), (2, 0, ""), (4, 0, "x\ty　z")]


def test_carriage_return_endings(spark):
    meta = RD.read_case_metadata(lines_df(spark, ["a|t|c|民事|n||\r", "a|t|c|民事|n||"]))
    assert [r.date for r in meta.collect()] == ["\r"]
    words = W.explode_words(lines_df(spark, ["a \r"])).orderBy("word_no").collect()
    assert [w.word for w in words] == ["a", "\r"]


@given(st.text(alphabet="院长审判理员助法官执行书记人民代陪", max_size=12))
def test_title_stems_tell_whether_a_text_holds_a_title(text):
    assert any(stem in text for stem in R.OFFICER_TITLE_STEMS) == bool(re.search(R.OFFICER_TITLE_RE, text))
