"""Court fees: the fee sentence, acceptance fee, claim estimate and payer.

All steps are per-document column expressions over the sentence array, so
the whole fee extraction is one narrow stage.  Amounts are decimals.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from judicata.functions import rules as R
from judicata.functions import text as T
from judicata.operators import documents as D

KEY = ["source_file", "line_no"]
MONEY = "decimal(18,2)"


def find_fee_sentence(docs: DataFrame) -> DataFrame:
    """Add ``fee_sentence_no`` and ``fee_sentence`` (thousands separators removed).

    The fee sentence is the first one holding 受理费 followed by 担 or 负.
    """
    pos = T.first_true_index(F.transform(F.col("sentences"), lambda s: s.rlike(R.FEE_SENTENCE_RE)))
    sentence = F.get(F.col("sentences"), pos - 1)
    return (docs.withColumn("fee_sentence_no", F.when(pos > 0, (pos - 1).cast("int")))
            .withColumn("fee_sentence",
                        F.when(pos > 0, F.regexp_replace(sentence, R.DIGIT_GROUP_SEPARATOR_RE, ""))))


def first_amount(text: Column) -> tuple[Column, Column]:
    """(amount, found): the first number of a text, times 10,000 before 万, in cents; NULL if too large."""
    number = F.regexp_extract(text, R.FEE_NUMBER_RE, 1)
    wan = F.regexp_extract(text, R.FEE_NUMBER_RE, 2)
    found = number != ""
    value = number.try_cast("decimal(38,18)")
    scaled = F.when(wan != "", F.try_multiply(value, F.lit(R.TEN_THOUSAND).cast("decimal(5,0)"))) \
        .otherwise(value)
    return F.when(found, F.round(scaled, 2).try_cast(MONEY)), found


def acceptance_fee(fee_sentence: Column) -> tuple[Column, Column]:
    """(acceptance_fee, fee_found) from the first number after 受理费."""
    fee, found = first_amount(T.after_first(fee_sentence, R.ACCEPTANCE_FEE_WORD))
    return (F.when(found, fee).otherwise(F.lit(0).cast(MONEY)), found)


def _dec(v: str) -> Column:
    return F.lit(v).cast("decimal(20,3)")


def claim_amount(fee: Column) -> Column:
    """Invert the progressive fee schedule: base + (fee - from) / rate, rounded."""
    expr = None
    for _band, lo, hi, rate, base in R.FEE_BANDS:
        if rate is None:
            value = _dec(base)
        else:
            value = _dec(base) + (fee - _dec(lo)) / _dec(rate)
        cond = fee <= _dec(hi) if hi is not None else F.lit(True)
        expr = F.when(cond, value) if expr is None else expr.when(cond, value)
    return F.when(fee.isNotNull(), F.round(expr, 2).try_cast(MONEY))


def fee_band(fee: Column) -> Column:
    """Band number 1-10 of the fee schedule."""
    expr = None
    for band, _lo, hi, _rate, _base in R.FEE_BANDS:
        cond = fee <= _dec(hi) if hi is not None else F.lit(True)
        expr = F.when(cond, F.lit(band)) if expr is None else expr.when(cond, F.lit(band))
    return F.when(fee.isNotNull(), expr)


def burden_text(fee_sentence: Column) -> Column:
    """The fee sentence after its first '，', or all of it without one."""
    return F.when(F.contains(fee_sentence, F.lit("，")), T.after_first(fee_sentence, "，")) \
        .otherwise(fee_sentence)


def trim_boilerplate(docs: DataFrame, col: str, out: str) -> DataFrame:
    """Trim asides, appeal notices, signatures and deadlines from ``col``."""
    t = "__trim"
    docs = docs.withColumn(t, T.basic_form(F.col(col)))
    c = F.col(t)
    docs = docs.withColumn(t, F.when(
        F.contains(c, F.lit(R.BOILERPLATE_LIST_WORD)),
        F.concat(F.lit(R.BOILERPLATE_CASE_WORD), T.after_last(c, R.BOILERPLATE_CASE_WORD))
    ).otherwise(c))
    strong, weak = R.APPEAL_NOTICE_WORDS
    docs = docs.withColumn(t, F.when(F.contains(c, F.lit(strong)), T.before_last(c, strong))
                           .when(F.contains(c, F.lit(weak)), T.before_last(c, weak))
                           .otherwise(c))
    docs = docs.withColumn(t, F.when(F.contains(c, F.lit(R.SIGNATURE_WORD)),
                                     T.before_last(c, R.SIGNATURE_WORD)).otherwise(c))
    # Payment deadline: drop the last non-empty clause when it does not say
    # who bears the cost.
    last_clause_re = "^([\\s\\S]*)，([^，]+)，*\\z"
    head = F.regexp_extract(c, last_clause_re, 1)
    last = F.regexp_extract(c, last_clause_re, 2)
    has_cut = c.rlike(last_clause_re)
    docs = docs.withColumn(t, F.when(
        c.rlike(R.DEADLINE_WORDS_RE) & has_cut & ~F.contains(last, F.lit(R.BURDEN_VERB_CHAR)), head
    ).otherwise(c))
    return docs.withColumnRenamed(t, out)


def split_cost_payer(trimmed: Column) -> tuple[Column, Column]:
    """(cost_text, payer_text): before and from the first 由."""
    has = F.contains(trimmed, F.lit(R.PAYER_WORD))
    cost = F.when(has, T.before_first(trimmed, R.PAYER_WORD)).otherwise(F.lit(""))
    payer = F.when(has, F.substring(trimmed, F.instr(trimmed, R.PAYER_WORD), F.lit(1 << 30))) \
        .otherwise(trimmed)
    return cost, payer


def resolve_payer(fee: Column, cost: Column, payer: Column) -> tuple[Column, Column]:
    """(amount_rule, implied_amount): what the payer owes when the text is silent."""
    c = F.when(F.endswith(cost, F.lit(R.SHARE_SUFFIX)), T.lit_replace(cost, R.SHARE_SUFFIX, "")) \
        .otherwise(cost)
    totals = F.regexp_extract_all(c, F.lit(R.TOTAL_AMOUNT_RE), 1)
    total = F.try_element_at(totals, F.lit(-1)).try_cast(MONEY)
    has_total = F.size(totals) > 0
    rule = (F.when(payer.rlike(R.EXPLICIT_AMOUNT_RE), F.lit(R.AMOUNT_RULE_EXPLICIT))
            .when(~F.contains(payer, F.lit(R.BURDEN_VERB_CHAR)), F.lit(R.AMOUNT_RULE_NONE))
            .when(F.length(c) < 2, F.lit(R.AMOUNT_RULE_FULL))
            .when(has_total, F.lit(R.AMOUNT_RULE_TOTAL))
            .when(F.contains(c, F.lit(R.HALF_FEE_WORD)), F.lit(R.AMOUNT_RULE_HALF))
            .when(payer.rlike(R.ROLE_BEFORE_BURDEN_RE), F.lit(R.AMOUNT_RULE_NONE))
            .otherwise(F.lit(R.AMOUNT_RULE_FULL)))
    amount = (F.when(rule == R.AMOUNT_RULE_FULL, fee)
              .when(rule == R.AMOUNT_RULE_TOTAL, total)
              .when(rule == R.AMOUNT_RULE_HALF, F.round(fee / F.lit(2), 2).try_cast(MONEY)))
    return rule, amount.cast(MONEY)


def fee_line_frame(judgments: DataFrame) -> DataFrame:
    """Every fee column for every kept judgment line.

    ``has_fee_sentence`` marks lines with a fee sentence and ``has_fee_row``
    those whose burden text is also longer than 2 characters; the fee
    columns of other lines are not meaningful.
    """
    docs = find_fee_sentence(D.with_sentences(judgments))
    return _fee_columns(docs)


def fee_frame(judgments: DataFrame) -> DataFrame:
    """Every fee column for each kept judgment line that has a fee sentence."""
    docs = T.where_once(find_fee_sentence(D.with_sentences(judgments)), F.col("fee_sentence").isNotNull())
    return _fee_columns(docs)


def _fee_columns(docs: DataFrame) -> DataFrame:
    fee, found = acceptance_fee(F.col("fee_sentence"))
    docs = docs.select(*KEY, "doc_id", "fee_sentence_no", "fee_sentence",
                       fee.alias("acceptance_fee"), found.alias("fee_found"))
    docs = docs.withColumn("claim_amount", claim_amount(F.col("acceptance_fee")))
    docs = docs.withColumn("burden_text", burden_text(F.col("fee_sentence")))
    docs = trim_boilerplate(docs, "burden_text", "trimmed")
    cost, payer = split_cost_payer(F.col("trimmed"))
    docs = docs.withColumn("cost_text", cost).withColumn("payer_base", payer)
    rule, amount = resolve_payer(F.col("acceptance_fee"), F.col("cost_text"), F.col("payer_base"))
    docs = (docs.withColumn("amount_rule", rule).withColumn("implied_amount", amount)
            .withColumn("has_fee_sentence", F.col("fee_sentence").isNotNull())
            .withColumn("has_fee_row", F.coalesce(F.length("burden_text") > R.MIN_BURDEN_CHARS_EXCLUSIVE,
                                                  F.lit(False))))
    return T.fence(docs)


def court_fee_rows(judgments: DataFrame) -> DataFrame:
    """Fee rows whose burden text is longer than 2 characters, all columns."""
    docs = T.where_once(fee_frame(judgments), F.length("burden_text") > R.MIN_BURDEN_CHARS_EXCLUSIVE)
    return with_payer_text(docs)


def with_payer_text(docs: DataFrame) -> DataFrame:
    """Add ``payer_text``: the payer part followed by the implied amount and 元."""
    payer = F.when(F.col("implied_amount").isNotNull(),
                   F.concat(F.col("payer_base"), F.col("implied_amount").cast("string"), F.lit("元"))) \
        .otherwise(F.col("payer_base"))
    return docs.withColumn("payer_text", payer)


COURT_FEE_COLUMNS = ["source_file", "line_no", "doc_id", "claim_amount", "acceptance_fee",
                     "burden_text", "cost_text", "payer_text"]


def court_fees(judgments: DataFrame) -> DataFrame:
    """Court fees per judgment line: claim estimate, fee, burden, cost and payer."""
    return court_fee_rows(judgments).select(*COURT_FEE_COLUMNS)


def itemized_costs(judgments: DataFrame) -> DataFrame:
    """One row per further cost that a fee sentence names, with the amount up to the next 元."""
    found = F.regexp_extract_all("fee_sentence", F.lit(R.COST_ITEM_RE), F.lit(0))
    rows = T.explode_rows(fee_frame(judgments), found, "cost", *KEY, "doc_id", pos="pos")
    amount, _ = first_amount(F.regexp_extract("cost", R.COST_ITEM_RE, 2))
    return rows.select(*KEY, "doc_id", "pos", F.regexp_extract("cost", R.COST_ITEM_RE, 1).alias("item"),
                       amount.alias("amount"))


def fee_shares(fees: DataFrame) -> DataFrame:
    """One row per payer in the ``payer_text`` of court-fee rows: role, name and amount."""
    found = F.regexp_extract_all("payer_text", F.lit(R.FEE_SHARE_RE), F.lit(0))
    rows = T.explode_rows(fees, found, "share", *KEY, "doc_id", pos="share_no")
    amount, _ = first_amount(F.regexp_extract("share", R.FEE_SHARE_RE, 2))
    payer = F.regexp_replace(F.regexp_extract("share", R.FEE_SHARE_RE, 1), R.PAYER_LEAD_RE, "")
    rows = rows.select(*KEY, "doc_id", "share_no", payer.alias("payer"), amount.alias("amount"))
    role = F.regexp_extract("payer", f"^(?:{R.ROLE_RE})", 0)
    return rows.select(*KEY, "doc_id", "share_no", F.nullif(role, F.lit("")).alias("role"),
                       F.nullif(F.substring("payer", F.length(role) + 1, F.length("payer")), F.lit("")).alias("name"),
                       "amount")
