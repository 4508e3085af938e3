"""Disputes that went through several cases: which case follows which, and how litigants fared.

A later judgment names the case that it follows in its anchor sentence, so
case numbers are links from judgment to judgment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from judicata.functions import rules as R
from judicata.functions import text as T
from judicata.functions.dates import chinese_dates
from judicata.operators import documents as D
from judicata.operators import metadata as M
from judicata.operators import parties as P
from judicata.operators import versions as V
from judicata.operators.graph import trace_links
from judicata.operators.headings import heading_number


def numbered_documents(judgments: DataFrame, litigants: bool = False) -> DataFrame:
    """(doc_id, case_number, follows) of each current document whose heading has a case number.

    follows is the first other case number in the anchor sentence.  With
    ``litigants``, also document_date (the last date written in Chinese
    numerals) and names (the parties).
    """
    docs = D.with_preamble(D.with_sentences(judgments))
    anchor = F.get("sentences", F.col("anchor_no"))
    docs = docs.withColumn("case_number", heading_number("preamble")).withColumn(
        "cited", F.transform(F.regexp_extract_all(anchor, F.lit(R.CASE_NUMBER_RE), F.lit(0)), M.normalize_case_number))
    payload = {"case_number": F.col("case_number"),
               "follows": F.get(F.filter("cited", lambda n: n != F.col("case_number")), F.lit(0))}
    if litigants:
        docs = P.with_party_mentions(docs)
        payload["document_date"] = F.try_element_at(chinese_dates(F.col("text")), F.lit(-1))
        payload["names"] = F.array_distinct(F.transform(F.filter("mentions", lambda m: m["keep"]), lambda m: m["name"]))
    found = T.fence(docs.select(*D.KEY, "doc_id", *[c.alias(n) for n, c in payload.items()]))
    return V.current_rows(found, list(payload)).drop(*D.KEY).where("case_number is not null")


def appeal_chains(documents: DataFrame) -> DataFrame:
    """(case_number, follows, first_case, depth, in_circle) from (case_number, follows) of any number of documents."""
    links = followed_cases(documents)
    traced = trace_links(links.select(F.col("case_number").alias("node"), F.col("follows").alias("next")))
    return (links.join(traced, links["case_number"] == traced["node"])
            .select("case_number", "follows", F.col("root").alias("first_case"), F.col("depth").cast("int"), "in_circle"))


def followed_cases(documents: DataFrame) -> DataFrame:
    """One row per case number; where its documents differ, the smallest number followed."""
    return documents.groupBy("case_number").agg(F.min("follows").alias("follows"))


def first_run(first: Column, appeal: Column, enforcement: Column) -> Column:
    """The earliest (first_date, appeal_date, enforcement_date) with an appeal within a year after
    the first instance and an enforcement within two years after that; NULL without one."""
    def later(dates: Column, day: Column, most: int) -> Column:
        return F.filter(dates, lambda d: (d > day) & (d <= F.date_add(day, most)))

    runs = F.flatten(F.transform(first, lambda f: F.transform(
        later(appeal, f, R.MOST_DAYS_TO_APPEAL), lambda a: F.struct(
            f.alias("first_date"), a.alias("appeal_date"),
            F.array_min(later(enforcement, a, R.MOST_DAYS_TO_ENFORCEMENT)).alias("enforcement_date")))))
    return F.array_min(F.filter(runs, lambda r: r["enforcement_date"].isNotNull()))


def litigants_through_all_instances(documents: DataFrame, chains: DataFrame) -> DataFrame:
    """(first_case, name, first_date, appeal_date, enforcement_date) of litigants with a full run.

    A litigant's dates in one dispute are sets, no larger than the calendar,
    however many documents there are.
    """
    stage = F.when(F.contains("case_number", F.lit(R.ENFORCEMENT_NUMBER_WORD)), F.lit("enforcement")).otherwise(
        M.trial_stage(F.col("case_number")))
    rows = (documents.where("document_date is not null")
            .select("case_number", "document_date", stage.alias("stage"), F.explode_outer("names").alias("name"))
            .where("name is not null")
            .join(chains.where("not in_circle").select("case_number", "first_case"), "case_number"))

    def dates(name: str) -> Column:
        return F.array_sort(F.collect_set(F.when(F.col("stage") == name, F.col("document_date")))).alias(name)

    grouped = rows.groupBy("first_case", "name").agg(dates("一审"), dates("二审"), dates("enforcement"))
    return (grouped.select("first_case", "name", first_run(F.col("一审"), F.col("二审"), F.col("enforcement")).alias("run"))
            .where("run is not null").select("first_case", "name", "run.*"))
