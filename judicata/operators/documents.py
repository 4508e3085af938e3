"""Judgment text preparation: markup, sentences, asides and the preamble.

A judgment stays one row from scan to result.  Its sentences are an ordered
array column, and every later step (preamble, officers, counsel, fees) cuts
that array down with array functions before anything is exploded, so bodies
are never shuffled and the work per row is bounded by the row's own size.
The ``*_rows`` functions explode the arrays only for the row-level views.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from judicata.functions import rules as R
from judicata.functions import text as T

KEY = ["source_file", "line_no"]


def with_text(judgments: DataFrame) -> DataFrame:
    """Add ``text``: the body without markup."""
    return judgments.withColumn("text", T.strip_markup(F.col("body")))


def strip_markup(judgments: DataFrame) -> DataFrame:
    """(source_file, line_no, doc_id, text) for each kept judgment line."""
    return with_text(judgments).select(*KEY, "doc_id", "text")


def with_sentences(judgments: DataFrame) -> DataFrame:
    """Add ``sentences``: the ordered non-empty sentences of the text.

    Adds ``n_sentences`` and ``anchor_no``, the 0-based number of the first
    sentence holding 一案 (NULL without one), tested on the raw sentence.
    """
    docs = with_text(judgments).withColumn("sentences", T.sentences(F.col("text")))
    anchor_pos = T.first_true_index(
        F.transform(F.col("sentences"), lambda s: F.contains(s, F.lit(R.ANCHOR_WORD))))
    return (docs.withColumn("n_sentences", F.size("sentences"))
            .withColumn("anchor_no", F.when(anchor_pos > 0, anchor_pos - 1).cast("int")))


def with_preamble(docs: DataFrame) -> DataFrame:
    """Add ``preamble``: the sentences before the anchor, or all without one."""
    preamble = F.when(F.col("anchor_no").isNull(), F.col("sentences")).otherwise(
        F.slice(F.col("sentences"), F.lit(1), F.col("anchor_no")))
    return docs.withColumn("preamble", preamble)


def split_sentences(judgments: DataFrame) -> DataFrame:
    """One row per sentence, numbered from 0."""
    docs = with_sentences(judgments)
    return docs.select(*KEY, "doc_id", F.posexplode_outer("sentences").alias("sentence_no", "sentence")).where(F.col("sentence").isNotNull()) \
        .withColumn("sentence_no", F.col("sentence_no").cast("int"))


def strip_asides(judgments: DataFrame) -> DataFrame:
    """Each sentence in its basic, counsel and officer forms."""
    rows = split_sentences(judgments)
    return rows.select(*KEY, "sentence_no",
                       T.basic_form(F.col("sentence")).alias("basic"),
                       T.counsel_form(F.col("sentence")).alias("counsel"),
                       T.officer_form(F.col("sentence")).alias("officer"))


def select_preamble(judgments: DataFrame) -> DataFrame:
    """One row per preamble sentence, with whether the document has an anchor."""
    docs = with_preamble(with_sentences(judgments))
    return docs.select(*KEY, "doc_id", F.col("anchor_no").isNotNull().alias("has_anchor"),
                       F.posexplode_outer("preamble").alias("sentence_no", "sentence")).where(F.col("sentence").isNotNull()) \
        .select(*KEY, "doc_id", F.col("sentence_no").cast("int"), "sentence", "has_anchor")
