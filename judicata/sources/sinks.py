"""Writers of result tables: delimited text, per-source-file folders, Parquet.

Every writer refuses to overwrite: a target that exists is an error.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

METADATA_LINE_COLUMNS = ["doc_id", "title", "court", "case_number", "year", "date",
                         "trial_stage", "case_type", "doc_type"]


def delimited_line(columns: list) -> Column:
    """Columns joined by '|', NULL written as the empty string."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string") if isinstance(c, str) else c, F.lit(""))
                             for c in columns])


def write_lines(lines: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write a one-column frame of text lines as UTF-8 text files."""
    if num_files:
        lines = lines.repartition(num_files)
    lines.write.mode("errorifexists").text(path)


def write_delimited(df: DataFrame, path: str, columns: list, num_files: int | None = None) -> DataFrame:
    """Write ``columns`` of ``df`` as pipe-delimited lines; return the lines."""
    lines = df.select(delimited_line(columns).alias("line"))
    write_lines(lines, path, num_files)
    return lines


def write_table(df: DataFrame, path: str) -> None:
    """Write a result table as Parquet."""
    df.write.mode("errorifexists").parquet(path)


def write_by_source_file(df: DataFrame, path: str, line: Column) -> None:
    """Write ``line`` of each row into one folder per source_file, in one job.

    Rows are clustered by source_file first, so each folder gets one file.
    """
    (df.select("source_file", line.alias("value"))
     .repartition("source_file")
     .write.mode("errorifexists").partitionBy("source_file").text(path))


def write_word_counts(counts: DataFrame, path: str) -> None:
    """Write '(word,n)' text lines."""
    lines = counts.select(F.format_string("(%s,%d)", F.col("word"), F.col("n")).alias("line"))
    write_lines(lines, path)


def lawyer_judge_line(df: DataFrame) -> Column:
    """doc_id|lawyer|firm|title-name,…|lawyer-firm,…|lawyer-firm,… for a lawyer_judge row."""
    def pairs(col, a, b):
        return F.array_join(F.transform(col, lambda x: F.concat_ws("-", x[a], x[b])), ",")

    return F.concat_ws("|", F.col("doc_id"), F.coalesce("lawyer", F.lit("")), F.coalesce("firm", F.lit("")),
                       pairs("panel", "title", "name"), pairs("co_counsel", "lawyer", "firm"),
                       pairs("opposing_counsel", "lawyer", "firm"))


def materialize(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as a Parquet table and return the table read back.

    Later exports (text lines, per-file folders) then read the stored result
    instead of recomputing the extraction.
    """
    write_table(df, path)
    return df.sparkSession.read.parquet(path)
