"""Tokenising lines on spaces and counting words."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def explode_words(lines: DataFrame) -> DataFrame:
    """One row per space-separated token of each line.

    Only U+0020 splits.  Leading and inner empty tokens are kept, trailing
    ones dropped: an all-space line gives no token, an empty line one empty
    token.
    """
    line = F.col("line")
    trimmed = F.regexp_replace(line, " +\\z", "")
    tokens = F.when((line != "") & (trimmed == ""), F.array().cast("array<string>")) \
        .otherwise(F.split(trimmed, " ", -1))
    return (lines.select("source_file", "line_no", F.posexplode_outer(tokens).alias("word_no", "word")).where(F.col("word").isNotNull())
            .withColumn("word_no", F.col("word_no").cast("int")))


def word_count(words: DataFrame) -> DataFrame:
    """Occurrences of each distinct word (partial then final aggregation)."""
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))
