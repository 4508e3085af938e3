"""Markup stripping and word splitting on the shared web-page and document tables."""

from __future__ import annotations

import duckdb
from pyspark.sql import functions as F

from judicata.functions import text as T
from judicata.operators import words as W
from judicata.sources import tables as TB
from tests.compare import duck_rows, spark_rows


def test_strip_markup_on_pages(spark, sf001):
    pages = TB.read_table(spark, sf001, "pages")
    got = spark_rows(pages.select("page_id", T.strip_markup(F.col("html")).alias("text")))
    want = duck_rows(duckdb.connect(), f"""
        SELECT page_id, replace(replace(replace(regexp_replace(html, '<[^>]*>', '', 'g'), '&#xa0;', ''),
                                        chr(10), ''), '&middot;', '·') AS text
        FROM read_parquet('{sf001}/pages.parquet')""")
    assert sum(want.values()) > 0 and got == want


def test_word_count_on_documents(spark, sf001):
    docs = TB.read_table(spark, sf001, "documents")
    lines = docs.select(F.lit("documents").alias("source_file"), F.col("doc_id").cast("long").alias("line_no"),
                        F.explode(F.split("text", "\n", -1)).alias("line"))
    got = spark_rows(W.word_count(W.explode_words(lines)))
    want = duck_rows(duckdb.connect(), f"""
        WITH l AS (SELECT unnest(string_split(text, chr(10))) AS line FROM read_parquet('{sf001}/documents.parquet')),
             t AS (SELECT CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []
                               ELSE string_split(rtrim(line, ' '), ' ') END AS toks FROM l)
        SELECT w AS word, count(*) AS n FROM (SELECT unnest(toks) AS w FROM t) GROUP BY w""")
    assert sum(want.values()) > 0 and got == want
