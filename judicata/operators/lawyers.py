"""Lawyers and law firms of the preamble, with sides and counsel lists.

Per document: sides, counsel mentions, firms and lawyer names are array
work on the preamble; co-counsel and opposing counsel are filters of the
document's own lawyer list.  Nothing is shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from judicata.functions import names as N
from judicata.functions import rules as R
from judicata.functions import text as T
from judicata.operators import documents as D
from judicata.operators import officers as O

KEY = ["source_file", "line_no"]
COUNSEL_TYPE = "array<struct<lawyer:string,firm:string>>"


# -------------------------------------------------------------------- L3 --

def firm_step1(f: Column) -> Column:
    """NULL for non-firm tokens; else drop a trailing title and every 省 and 市."""
    cleaned = F.regexp_replace(F.regexp_replace(f, R.FIRM_TRAILING_WORD_RE, ""), R.FIRM_DELETE_RE, "")
    return F.when(~T.contains_any(f, R.FIRM_REJECT_WORDS), cleaned)


def firm_step2(f: Column) -> Column:
    return F.regexp_replace(f, R.FIRM_REPAIR_RE, R.LAW_FIRM_WORD)


def firm_step3(f: Column, first_token: Column) -> Column:
    return F.when(F.contains(f, F.lit(R.LAW_FIRM_WORD)) & ~F.contains(first_token, F.lit("事务")), f)


def firm_step4(f: Column) -> Column:
    return F.when(F.endswith(f, F.lit(R.FIRM_BRANCH_SUFFIX)),
                  F.concat(T.before_first(f, R.LAW_FIRM_WORD), F.lit(R.LAW_FIRM_WORD))).otherwise(f)


def firm_step5(f: Column) -> Column:
    """After a leading 系, 均系 or 为, keep what follows the last such word."""
    tail = F.regexp_extract(f, "^[\\s\\S]*(?:" + R.FIRM_LEAD_SPLIT_RE + ")([\\s\\S]*)\\z", 1)
    return F.when(f.rlike(R.FIRM_LEAD_WORD_RE), tail).otherwise(f)


def firm_step6(f: Column) -> Column:
    return F.when(F.length(f) > R.MIN_FIRM_CHARS_EXCLUSIVE, f)


# -------------------------------------------------------------------- L4 --

def lawyer_tokens(counsel: Column) -> Column:
    """The name tokens of all mentions with a valid firm, in mention order."""
    valid = F.filter(counsel, lambda x: x["firm"].isNotNull())
    tokens = F.flatten(F.transform(valid, lambda x: F.transform(
        F.reverse(F.slice(x["tokens"], 1, F.size(x["tokens"]) - 1)),
        lambda t, j: F.struct(
            x["sentence_no"].alias("sentence_no"),
            (F.size(x["tokens"]) - 2 - j).cast("int").alias("token_no"),
            x["side"].alias("side"), t.alias("token"), N.listed_name(t).alias("lawyer"), x["firm"].alias("firm")))))
    return F.filter(tokens, lambda y: y["lawyer"].isNotNull())


# --------------------------------------------------------------- frames --

def with_counsel(docs: DataFrame) -> DataFrame:
    """Add ``counsel`` (qualifying preamble sentences) and ``lawyers``.

    ``counsel``: array<struct<sentence_no, side, mention, tokens, firm>>;
    ``lawyers``: the deduplicated lawyer list in mention order (sentence
    ascending, token descending) as struct<sentence_no, token_no, side,
    lawyer, firm>.
    """
    cf = F.transform(F.col("preamble"), lambda s: T.counsel_form(s))
    docs = docs.withColumn("__cf", cf)
    first_resp = T.first_true_index(F.transform(F.col("__cf"), lambda s: s.rlike(R.RESPONDENT_MARK_RE)))
    docs = docs.withColumn("__first_resp", first_resp)
    sent = F.transform(F.col("__cf"), lambda s, i: F.struct(
        i.cast("int").alias("sentence_no"),
        F.when((F.col("__first_resp") > 0) & (i + 1 >= F.col("__first_resp")), F.lit(R.SIDE_RESPONDENT))
        .otherwise(F.lit(R.SIDE_CLAIMANT)).alias("side"),
        s.alias("cf")))
    docs = docs.withColumn("__sent", sent)
    sent = F.col("__sent")
    docs = docs.withColumn("sides", F.transform(sent, lambda x: F.struct(
        x["sentence_no"].alias("sentence_no"), x["side"].alias("side"))))
    mentions = F.filter(sent, lambda x: x["cf"].rlike(R.COUNSEL_SENTENCE_RE))
    mentions = F.transform(mentions, lambda x: F.struct(
        x["sentence_no"].alias("sentence_no"), x["side"].alias("side"),
        T.basic_form(F.regexp_extract(x["cf"], R.COUNSEL_MENTION_RE, 1)).alias("mention")))
    mentions = F.transform(mentions, lambda x: F.struct(
        x["sentence_no"].alias("sentence_no"), x["side"].alias("side"), x["mention"].alias("mention"),
        F.split(x["mention"], R.COUNSEL_TOKEN_SPLIT_RE, -1).alias("tokens")))

    def with_firm(x, f):
        return F.struct(x["sentence_no"].alias("sentence_no"), x["side"].alias("side"),
                        x["mention"].alias("mention"), x["tokens"].alias("tokens"), f.alias("firm"))

    mentions = F.transform(mentions, lambda x: with_firm(
        x, F.when(F.size(x["tokens"]) >= 2, firm_step1(F.try_element_at(x["tokens"], F.lit(-1))))))
    mentions = F.transform(mentions, lambda x: with_firm(x, firm_step2(x["firm"])))
    mentions = F.transform(mentions, lambda x: with_firm(x, firm_step3(x["firm"], F.get(x["tokens"], 0))))
    mentions = F.transform(mentions, lambda x: with_firm(x, firm_step4(x["firm"])))
    mentions = F.transform(mentions, lambda x: with_firm(x, firm_step5(x["firm"])))
    mentions = F.transform(mentions, lambda x: with_firm(x, firm_step6(x["firm"])))
    docs = docs.withColumn("counsel", mentions)

    found = F.transform(lawyer_tokens(F.col("counsel")), lambda y: F.struct(
        y["sentence_no"].alias("sentence_no"), y["token_no"].alias("token_no"), y["side"].alias("side"),
        y["lawyer"].alias("lawyer"), y["firm"].alias("firm")))
    docs = docs.withColumn("__found", found)
    # First mention of a name wins, whatever its side or firm.
    deduped = F.filter(F.col("__found"), lambda y, k: ~F.exists(
        F.slice(F.col("__found"), F.lit(1), k), lambda z: z["lawyer"] == y["lawyer"]))
    return docs.withColumn("lawyers", deduped).drop("__cf", "__first_resp", "__found", "__sent")


def with_counsel_lists(docs: DataFrame) -> DataFrame:
    """Add ``counsel_lists``: per lawyer, its co-counsel and opposing counsel."""
    lw = F.col("lawyers")

    def pair(z):
        return F.struct(z["lawyer"].alias("lawyer"), z["firm"].alias("firm"))

    lists = F.transform(lw, lambda y: F.struct(
        y["sentence_no"].alias("sentence_no"), y["token_no"].alias("token_no"),
        y["side"].alias("side"), y["lawyer"].alias("lawyer"), y["firm"].alias("firm"),
        F.transform(F.filter(lw, lambda z: (z["side"] == y["side"]) & (z["lawyer"] != y["lawyer"])), pair)
        .alias("co_counsel"),
        F.transform(F.filter(lw, lambda z: z["side"] != y["side"]), pair).alias("opposing_counsel")))
    return docs.withColumn("counsel_lists", lists)


def lawyer_frame(judgments: DataFrame, with_panel: bool = False) -> DataFrame:
    docs = D.with_preamble(D.with_sentences(judgments))
    if with_panel:
        docs = O.with_officers(docs)
    docs = with_counsel_lists(with_counsel(docs))
    cols = [*KEY, "doc_id", "anchor_no", "sides", "counsel", "lawyers", "counsel_lists"]
    return T.fence(docs.select(*cols, *(["panel"] if with_panel else [])))


def assign_sides(judgments: DataFrame) -> DataFrame:
    frame = lawyer_frame(judgments)
    return (frame.select(*KEY, "doc_id", F.explode_outer("sides").alias("s")).where(F.col("s").isNotNull())
            .select(*KEY, "doc_id", "s.sentence_no", "s.side"))


def extract_counsel_mentions(judgments: DataFrame) -> DataFrame:
    frame = lawyer_frame(judgments)
    return (frame.select(*KEY, "doc_id", F.explode_outer("counsel").alias("c")).where(F.col("c").isNotNull())
            .select(*KEY, "doc_id", "c.sentence_no", "c.side", "c.mention", "c.tokens"))


def normalize_law_firms(judgments: DataFrame) -> DataFrame:
    frame = lawyer_frame(judgments)
    return (frame.select(*KEY, "doc_id", F.explode_outer("counsel").alias("c")).where(F.col("c").isNotNull())
            .where(F.col("c.firm").isNotNull())
            .select(*KEY, "doc_id", "c.sentence_no", "c.side", "c.firm"))


def extract_lawyer_names(judgments: DataFrame) -> DataFrame:
    """Every lawyer name found, before deduplication, in mention order."""
    docs = D.with_preamble(D.with_sentences(judgments))
    docs = T.fence(with_counsel(docs).select(*KEY, "doc_id", "counsel"))
    return (docs.select(*KEY, "doc_id", F.explode_outer(lawyer_tokens(F.col("counsel"))).alias("t")).where(F.col("t").isNotNull())
            .select(*KEY, "doc_id", "t.sentence_no", "t.token_no", "t.side", "t.token", "t.lawyer", "t.firm"))


def dedupe_lawyers(judgments: DataFrame) -> DataFrame:
    frame = lawyer_frame(judgments)
    return (frame.select(*KEY, "doc_id", F.posexplode_outer("lawyers").alias("mention_no", "l")).where(F.col("l").isNotNull())
            .select(*KEY, "doc_id", F.col("mention_no").cast("int"), "l.sentence_no", "l.token_no",
                    "l.side", "l.lawyer", "l.firm"))


def _lawyer_list_rows(judgments: DataFrame, field: str) -> DataFrame:
    frame = lawyer_frame(judgments)
    return (frame.select(*KEY, "doc_id", F.posexplode_outer("counsel_lists").alias("mention_no", "l")).where(F.col("l").isNotNull())
            .select(*KEY, "doc_id", F.col("mention_no").cast("int"), "l.side", "l.lawyer", "l.firm",
                    F.col("l." + field).alias(field)))


def list_co_counsel(judgments: DataFrame) -> DataFrame:
    return _lawyer_list_rows(judgments, "co_counsel")


def list_opposing_counsel(judgments: DataFrame) -> DataFrame:
    return _lawyer_list_rows(judgments, "opposing_counsel")


def lawyer_judge(judgments: DataFrame) -> DataFrame:
    """One row per lawyer per judgment line, with firm, panel and counsel lists.

    A line without lawyers gives one panel-only row (lawyer and firm NULL,
    lists empty) when it has an anchor and a non-empty panel; otherwise none.
    """
    frame = lawyer_frame(judgments, with_panel=True)
    empty = F.array().cast(COUNSEL_TYPE)
    panel_only = F.array(F.struct(
        F.lit(None).cast("int").alias("mention_no"), F.lit(None).cast("string").alias("side"),
        F.lit(None).cast("string").alias("lawyer"), F.lit(None).cast("string").alias("firm"),
        empty.alias("co_counsel"), empty.alias("opposing_counsel")))
    rows = F.transform(F.col("counsel_lists"), lambda y, k: F.struct(
        k.cast("int").alias("mention_no"), y["side"].alias("side"), y["lawyer"].alias("lawyer"),
        y["firm"].alias("firm"), y["co_counsel"].alias("co_counsel"),
        y["opposing_counsel"].alias("opposing_counsel")))
    out_rows = (F.when(F.size("counsel_lists") > 0, rows)
                .when(F.col("anchor_no").isNotNull() & (F.size("panel") > 0), panel_only))
    return (frame.select(*KEY, "doc_id", "panel", F.explode_outer(out_rows).alias("r")).where(F.col("r").isNotNull())
            .select(*KEY, "doc_id", "r.mention_no", "r.side", "r.lawyer", "r.firm", "panel",
                    "r.co_counsel", "r.opposing_counsel"))
