"""Court officers: titles and names of the panel that signed a judgment.

Per document: every sentence in its officer form is searched for titles;
each title is paired with the text up to the next title; names are cleaned
and the panel is assembled in order, all inside the row (no shuffle).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from judicata.functions import names as N
from judicata.functions import rules as R
from judicata.functions import text as T
from judicata.operators import documents as D

KEY = ["source_file", "line_no"]
PANEL_TYPE = "array<struct<title:string,name:string>>"


def officer_occurrences(sentences: Column) -> Column:
    """array<struct<sentence_no, pos, title, raw_name>> over all sentences."""
    # Every title holds one of these characters, and the officer form only
    # deletes characters, so other sentences cannot hold a title.
    numbered = F.transform(sentences, lambda s, i: F.struct(i.cast("int").alias("sentence_no"), s.alias("s")))
    candidates = F.filter(numbered, lambda x: x["s"].rlike(R.OFFICER_TITLE_CHARS_RE))
    per_sentence = F.transform(candidates, lambda x: F.struct(
        x["sentence_no"].alias("sentence_no"), T.officer_form(x["s"]).alias("o")))
    # Few candidates hold a title, and looking for its stem costs far less than cutting the sentence at titles.
    per_sentence = F.filter(per_sentence, lambda x: T.contains_any(x["o"], R.OFFICER_TITLE_STEMS)
                            & ~T.contains_any(x["o"], R.OFFICER_SKIP_WORDS))
    found = F.transform(per_sentence, lambda x: F.struct(
        x["sentence_no"].alias("sentence_no"),
        F.regexp_extract_all(x["o"], F.lit(R.OFFICER_TITLE_RE), 0).alias("titles"),
        F.split(x["o"], R.OFFICER_TITLE_RE, -1).alias("pieces")))
    pairs = F.transform(found, lambda x: F.transform(x["titles"], lambda t, j: F.struct(
        x["sentence_no"].alias("sentence_no"), j.cast("int").alias("pos"), t.alias("title"),
        F.regexp_replace(F.get(x["pieces"], j + 1), "^[:：]", "").alias("raw_name"))))
    return F.flatten(pairs)


def with_officers(docs: DataFrame) -> DataFrame:
    """Add ``officers`` (occurrences with cleaned ``name`` and ``keep``) and ``panel``."""
    occ = officer_occurrences(F.col("sentences"))

    def restruct(x, name, *more):
        return F.struct(x["sentence_no"].alias("sentence_no"), x["pos"].alias("pos"),
                        x["title"].alias("title"), x["raw_name"].alias("raw_name"), name.alias("name"), *more)

    occ = F.transform(occ, lambda x: restruct(x, N.signed_name(x["raw_name"])))
    occ = F.transform(occ, lambda x: restruct(x, x["name"], (x["name"] != "").alias("keep")))
    docs = docs.withColumn("officers", occ)
    kept = F.transform(F.filter(F.col("officers"), lambda x: x["keep"]),
                       lambda x: F.struct(x["title"].alias("title"), x["name"].alias("name")))
    # A repeated (title, name) keeps its last position.
    return docs.withColumn("panel", F.reverse(F.array_distinct(F.reverse(kept))))


def officer_frame(judgments: DataFrame) -> DataFrame:
    docs = with_officers(D.with_sentences(judgments))
    return T.fence(docs.select(*KEY, "doc_id", "anchor_no", "officers", "panel"))


def extract_court_officers(judgments: DataFrame) -> DataFrame:
    """One row per title occurrence with the raw text after it."""
    frame = officer_frame(judgments)
    return (frame.select(*KEY, "doc_id", F.explode_outer("officers").alias("o")).where(F.col("o").isNotNull())
            .select(*KEY, "doc_id", "o.sentence_no", "o.pos", "o.title", "o.raw_name"))


def clean_officer_names(judgments: DataFrame) -> DataFrame:
    """Officer occurrences whose cleaned name has two or three characters."""
    frame = officer_frame(judgments)
    return (frame.select(*KEY, "doc_id", F.explode_outer("officers").alias("o")).where(F.col("o").isNotNull())
            .where(F.length("o.name").between(2, 3))
            .select(*KEY, "doc_id", "o.sentence_no", "o.pos", "o.title", "o.raw_name", "o.name"))


def collect_panels(judgments: DataFrame) -> DataFrame:
    """One ordered panel per judgment line that has at least one officer."""
    frame = officer_frame(judgments)
    return T.where_once(frame.select(*KEY, "doc_id", "panel"), F.size("panel") > 0)
