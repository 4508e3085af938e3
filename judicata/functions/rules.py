"""Business vocabularies, patterns and tables of the judgment extractors.

Everything here is plain data.  Patterns are Java regular expressions, since
they run inside Spark's JVM through ``rlike``, ``regexp_replace``,
``regexp_extract`` and ``split``.  End anchors use ``\\z``, the end of the
input: Java's ``$`` also matches before a final line terminator, so text
ending in a carriage return would be cut wrongly.
"""

from __future__ import annotations

# ---------------------------------------------------------------- metadata --

# Crawl noise inside court names: the words NULL, null and VF, every ASCII
# digit, the characters + , - . > ? _ · ‘ 、 【 and the backtick, and the pair
# U+02CE U+0325.  The name is split at each of them.
COURT_NOISE_RE = "NULL|null|VF|[0-9]|[+,\\-.>?_·‘、【`]|\u02ce\u0325"

# Shortest court name that is kept.
MIN_COURT_CHARS = 4

# Case-number brackets and their ASCII replacements, character by character.
CASE_NUMBER_BRACKETS_FROM = "（〔）〕"
CASE_NUMBER_BRACKETS_TO = "(())"

# Trial stage from the case number: first substring test that holds wins.
TRIAL_STAGE_RULES = [
    (("初",), "一审"),
    (("终",), "二审"),
    (("特监", "督监"), "特殊程序"),
    (("再",), "再审"),
]
TRIAL_STAGE_DEFAULT = "特殊程序"

# Case type from type_name, then document type from the title, within the
# case type.  Each branch: (type_name keyword, case_type, [(title keyword,
# doc_type), ...]); the first branch and then the first title test that holds
# win.
CASE_TYPE_BRANCHES = [
    ("刑事", "刑事案件", [
        ("附带", "刑事附带民事判决书"),
        ("判决", "刑事判决书"),
        ("裁定", "刑事裁定书"),
        ("死刑", "执行死刑命令"),
    ]),
    ("行政", "行政案件", [
        ("附带", "行政附带民事判决书"),
        ("赔偿判决", "行政赔偿判决书"),
        ("判决", "行政判决书"),
        ("裁定", "行政裁定书"),
        ("调解", "行政赔偿调解书"),
    ]),
    ("民事", "民事案件", [
        ("判决", "民事判决书"),
        ("裁定", "民事裁定书"),
        ("决定", "民事决定书"),
        ("调解", "民事调解书"),
    ]),
    ("执行", "执行案件", [
        ("裁定", "执行裁定书"),
    ]),
]
# A title holding 赔偿 with no known type_name is an enforcement case without
# a document type.
COMPENSATION_TITLE_WORD = "赔偿"
COMPENSATION_CASE_TYPE = "执行案件"

# Year and date are kept only when longer than these lengths.
MIN_YEAR_CHARS_EXCLUSIVE = 2
MIN_DATE_CHARS_EXCLUSIVE = 5

# ------------------------------------------------------------------- text --

SENTENCE_MARK = "。"
ANCHOR_WORD = "一案"

# Markup: a tag is '<' up to the nearest '>'.
TAG_RE = "<[^>]*>"
NBSP_ENTITY = "&#xa0;"
MIDDOT_ENTITY = "&middot;"
MIDDOT = "·"

# Bracketed asides: '(' or '（' to the nearest ')' or '）'; widths may mix.
ROUND_ASIDE_RE = "[(（][^)）]*[)）]"
# White space inside titles: ASCII, no-break and ideographic.
TITLE_SPACE_RE = "[ \\t\\n\\x0B\\f\\r\\u00A0\\u3000]"

# Counsel profile: the round asides, then ASCII white space and backslashes.
COUNSEL_SPACING_RE = "[ \\t\\n\\x0B\\f\\r\\\\]"
# Officer profile: one left-to-right pass over these alternatives.
OFFICER_NOISE_RE = (
    "[ \\t\\n\\x0B\\f\\r\\\\?？\u3000]"
    "|[(（][^)）]*[)）]"
    "|\\{[^}]*\\}"
    "|[\\[【][^\\]】]*[\\]】]"
)

# ---------------------------------------------------------------- parties --

# Role words, in priority order: at one position the earlier word wins.
ROLE_WORDS = [
    "原审原告", "原审被告", "原告人", "被告人", "原告", "被告", "被上诉人", "上诉人",
    "原审第三人", "第三人", "被申诉人", "申诉人", "再审申请人", "申请再审人", "被申请人",
    "申请人", "申请执行人", "被执行人", "被异议人", "异议人", "起诉人", "申报人",
]
ROLE_RE = "|".join(ROLE_WORDS)

# Characters deleted from a party name: ： ? : ˙ ； and the digits 1-9.
PARTY_NAME_DELETE_RE = "[：?:˙；1-9]"
LONG_COMPANY_NAME_CHARS = 20
COMPANY_BRANCH_WORDS = ("分公司", "支行")
HOUSEHOLD_SUFFIX = "户"

# A party name containing one of these is a list, an agent, or masked.
PARTY_NAME_REJECT_WORDS = ("、", "委托", "诉讼", "代理人", "职工", "Ｘ", "\ufffd\ufffd")
MIN_PARTY_NAME_CHARS = 2
MAX_PARTY_NAME_CHARS = 30

# Party types.
PARTY_TYPE_LABELLED = "有标签企业"
PARTY_TYPE_GOVERNMENT = "政府"
PARTY_TYPE_PERSON = "个人"
PARTY_TYPE_PRIVATE = "非上市民营"
# Name endings of government bodies.
GOVERNMENT_SUFFIXES = [
    "委", "办公室", "局", "会", "办", "政协", "部", "政府", "党校", "部朝阳大街", "信", "中心",
    "委银州区", "厅", "史馆", "科学院", "科院", "事馆", "处",
]
MAX_PERSON_NAME_CHARS = 5

# A cause phrase is void when the anchor holds this placeholder.
ANONYMOUS_PARTY_WORD = "姓名或名称"
MIN_SENTENCES_FOR_PARTIES = 3

# --------------------------------------------------------------- officers --

# Court-officer titles; the optional prefixes make the longest title win.
OFFICER_TITLE_RE = (
    "院长|审判长|(?:代理|助理|人民|代)?审[判理]员|助审员|法官助理|执行员|书记员"
    "|(?:人民|人员|代理)?陪[审判]员?"
)
OFFICER_SKIP_WORDS = ("独任", "批示")
# Characters of which every title holds at least one.
OFFICER_TITLE_CHARS_RE = "[员长理陪]"
# Every title holds one of these, and whatever holds one of them holds a title.
OFFICER_TITLE_STEMS = ("院长", "审判长", "审判员", "审理员", "助审员", "法官助理", "执行员", "书记员", "陪审", "陪判")

# ---------------------------------------------------------------- lawyers --

# A preamble sentence from the first one holding these is on the respondent side.
RESPONDENT_MARK_RE = "被|罪犯"
SIDE_CLAIMANT = "claimant"
SIDE_RESPONDENT = "respondent"

# A retained-counsel sentence, and the mention it carries.
COUNSEL_SENTENCE_RE = "委托诉?讼?(?:代理|辩护)[\\s\\S]*?律师"
COUNSEL_MENTION_RE = "^([\\s\\S]*律师(?:事务所)?)"
COUNSEL_TOKEN_SPLIT_RE = "[,，、;；:：]"

# Firm tokens holding one of these are not law firms.
FIRM_REJECT_WORDS = [
    "援助", "服务", "中心", "法律工作者", "实习", "助理", "执业", "兼职", "职业", "指派", "指定", "某",
    "X", "M", "H", "Ｘ", "×", "x", "m",
]
FIRM_TRAILING_WORD_RE = "(?:执行|律师专职|专职|律师)\\z"
FIRM_DELETE_RE = "[省市]"
FIRM_REPAIR_RE = "(?:律师事务|律师律事务)\\z"
LAW_FIRM_WORD = "律师事务所"
FIRM_BRANCH_SUFFIX = "分所"
FIRM_LEAD_WORD_RE = "^(?:系|均系|为)"
FIRM_LEAD_SPLIT_RE = "系|均系|为"
MIN_FIRM_CHARS_EXCLUSIVE = 5

# ------------------------------------------------------------------- fees --

ACCEPTANCE_FEE_WORD = "受理费"
FEE_SENTENCE_RE = "受理费[\\s\\S]*?[担负]"
DIGIT_GROUP_SEPARATOR_RE = "(?<=[0-9])[,，](?=[0-9])"
FEE_NUMBER_RE = "([0-9]+(?:\\.[0-9]+)?)(万?)"
TEN_THOUSAND = 10000
MIN_BURDEN_CHARS_EXCLUSIVE = 2

# Progressive court-fee schedule, inverted: (band, fee from (exclusive),
# fee to (inclusive), rate, base claim).  Band 1 is flat.
FEE_BANDS = [
    (1, None, "50", None, "10000"),
    (2, "50", "2300", "0.025", "10000"),
    (3, "2300", "4300", "0.020", "100000"),
    (4, "4300", "8800", "0.015", "200000"),
    (5, "8800", "13800", "0.010", "500000"),
    (6, "13800", "22800", "0.009", "1000000"),
    (7, "22800", "46800", "0.008", "2000000"),
    (8, "46800", "81800", "0.007", "5000000"),
    (9, "81800", "141800", "0.006", "10000000"),
    (10, "141800", None, "0.005", "20000000"),
]

# Boilerplate markers of the burden text.
BOILERPLATE_LIST_WORD = "如下"
BOILERPLATE_CASE_WORD = "案件受理"
APPEAL_NOTICE_WORDS = ("如不服", "不服")
SIGNATURE_WORD = "审判"
DEADLINE_WORDS_RE = "判决|生效"
BURDEN_VERB_CHAR = "担"
PAYER_WORD = "由"

# Payer-amount rules.
EXPLICIT_AMOUNT_RE = "担[\\s\\S]*元"
TOTAL_AMOUNT_RE = "费[\\s\\S]*?元[\\s\\S]*?计([\\s\\S]*?)元"
HALF_FEE_WORD = "减半"
SHARE_SUFFIX = "均"
AMOUNT_RULE_EXPLICIT = "explicit"
AMOUNT_RULE_NONE = "none"
AMOUNT_RULE_FULL = "full"
AMOUNT_RULE_TOTAL = "total"
AMOUNT_RULE_HALF = "half"
ROLE_BEFORE_BURDEN_RE = "(?:" + ROLE_RE + ")[\\s\\S]*担"

# Further costs named beside the acceptance fee.
COST_ITEMS = ["保全保险费", "评估费", "反诉受理费", "诉讼保全费", "财产保全费", "保全费", "公告费"]
COST_ITEM_RE = "(" + "|".join(COST_ITEMS) + ")([^元]*)元"

# Verbs for bearing costs; at one position the longest counts, and 担保 (to guarantee) is none.
BEARING_VERBS = ["自行负担", "自行承担", "共同负担", "承担", "负担", "担负", "均担", "担(?!保)"]
FEE_SHARE_RE = "([\\s\\S]*?)(?:" + "|".join(BEARING_VERBS) + ")([^元]*)元"
PAYER_LEAD_RE = "^[由,，、;；\\s\u00a0\u3000]+"

# A judgment's heading names its court and its case number on sentences of their own.
HEADING_SPACE_RE = "[\\s\u00a0\u3000]+"
HEADING_COURT_END = "法院"
# A case number within a sentence: a year in brackets, and the text up to the next 号.
CASE_NUMBER_RE = "[(（〔][0-9]{4}[)）〕][^号]*号"
HEADING_CASE_NUMBER_RE = "^[(（〔][0-9]{4}[)）〕][\\s\\S]*号\\z"

# ---------------------------------------------------------------- appeals --

# A date written in Chinese numerals, such as 二〇一八年三月二十五日.
CHINESE_DATE_RE = ("[〇一二三四五六七八九]{4}年(?:十[一二]?|[一二三四五六七八九])月"
                   "(?:[二三]?十[一二三四五六七八九]?|[一二三四五六七八九])日")
CHINESE_DIGITS = "〇一二三四五六七八九"
ENFORCEMENT_NUMBER_WORD = "执"
MOST_DAYS_TO_APPEAL = 365
MOST_DAYS_TO_ENFORCEMENT = 730
