"""Court and case number as a judgment's own heading states them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from judicata.functions import rules as R
from judicata.functions import text as T
from judicata.operators import documents as D
from judicata.operators import metadata as M
from judicata.operators import versions as V


def heading_number(preamble: str) -> Column:
    """The case number that stands in a preamble sentence of its own, with uniform brackets."""
    lines = F.transform(preamble, lambda s: F.regexp_replace(s, R.HEADING_SPACE_RE, ""))
    return M.normalize_case_number(F.get(F.filter(lines, lambda s: s.rlike(R.HEADING_CASE_NUMBER_RE)), F.lit(0)))


def heading_metadata(judgments: DataFrame) -> DataFrame:
    """(doc_id, heading_court, heading_number) as the current line's own heading states them."""
    docs = D.with_preamble(D.with_sentences(judgments))
    lines = F.transform("preamble", lambda s: F.regexp_replace(s, R.HEADING_SPACE_RE, ""))
    docs = T.fence(docs.select(*M.KEY, "doc_id", lines.alias("lines")))
    court = F.get(F.filter("lines", lambda s: F.endswith(s, F.lit(R.HEADING_COURT_END))), F.lit(0))
    number = F.get(F.filter("lines", lambda s: s.rlike(R.HEADING_CASE_NUMBER_RE)), F.lit(0))
    found = docs.select(*M.KEY, "doc_id", M.clean_court(court).alias("heading_court"),
                        M.normalize_case_number(number).alias("heading_number"))
    return V.current_rows(found, ["heading_court", "heading_number"])


def fill_missing_metadata(judgments: DataFrame, upsert: DataFrame) -> DataFrame:
    """Court, case number and trial stage of every judgment, from its heading where metadata has none."""
    known = upsert.select("doc_id", F.nullif("court", F.lit("")).alias("known_court"),
                          F.nullif("case_number", F.lit("")).alias("known_number"))
    rows = heading_metadata(judgments).join(known, "doc_id", "left")
    number = F.coalesce("known_number", "heading_number")
    return rows.select("doc_id", F.coalesce("known_court", "heading_court").alias("court"), number.alias("case_number"),
                       F.when(number.isNotNull(), M.trial_stage(number)).alias("trial_stage"),
                       (F.col("known_court").isNull() & F.col("heading_court").isNotNull()).alias("court_from_text"),
                       (F.col("known_number").isNull() & F.col("heading_number").isNotNull())
                       .alias("case_number_from_text"))
