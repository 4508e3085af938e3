"""Case metadata jobs and the reports built on the current metadata rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from judicata.functions.dates import crawl_date, parse_judgment_date
from judicata.operators import headings as H
from judicata.operators import metadata as M
from judicata.operators import versions as V
from judicata.operators.asof import as_of
from judicata.plans.inputs import Inputs
from judicata.session import fresh_path, output_paths
from judicata.sources import sinks as SK

KEY = ["source_file", "line_no"]


def case_metadata(spark: SparkSession, base_dir: str, text_dir: str | None = None,
                  out_dir: str | None = None) -> DataFrame:
    """Typed case metadata, one row per kept metadata line.

    The rows are also written as pipe-delimited text lines.  ``text_dir``
    names crawled metadata files to read instead of the table; the results go
    to ``out_dir/table`` and ``out_dir/text``.
    """
    table, text = output_paths(spark, "case_metadata", out_dir)
    rows = SK.materialize(Inputs(spark, base_dir, metadata_text=text_dir).case_metadata, table)
    SK.write_delimited(rows, text, SK.METADATA_LINE_COLUMNS)
    return rows


def write_delimited(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the cleaned case metadata as pipe-delimited text to a new folder
    and return the lines as read back from it."""
    path = fresh_path(spark, "case_metadata_text")
    SK.write_delimited(Inputs(spark, base_dir).case_metadata, path, SK.METADATA_LINE_COLUMNS)
    return spark.read.text(path, lineSep="\n").select(F.col("value").alias("line"))


def clean_courts(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = Inputs(spark, base_dir).raw_metadata
    return raw.select(*KEY, F.col("court").alias("court_raw"), M.clean_court(F.col("court")).alias("court"))


def normalize_case_numbers(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = Inputs(spark, base_dir).raw_metadata
    return raw.select(*KEY, M.normalize_case_number(F.col("case_number")).alias("case_number"))


def classify_trial_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = Inputs(spark, base_dir).raw_metadata
    cn = M.normalize_case_number(F.col("case_number"))
    return raw.select(*KEY, cn.alias("case_number"), M.trial_stage(cn).alias("trial_stage"))


def screen_year_date(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = Inputs(spark, base_dir).raw_metadata
    return raw.select(*KEY, M.screen_year(F.col("year")).alias("year"),
                      M.screen_date(F.col("date")).alias("date"))


def classify_case_type(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = Inputs(spark, base_dir).raw_metadata
    return raw.select(*KEY, M.case_type(F.col("type_name"), F.col("title")).alias("case_type"))


def classify_doc_type(spark: SparkSession, base_dir: str) -> DataFrame:
    raw = Inputs(spark, base_dir).raw_metadata
    return raw.select(*KEY, M.doc_type(F.col("type_name"), F.col("title")).alias("doc_type"))


def case_metadata_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed metadata table: one current row per doc_id with its version count.

    Merging batches one by one with ``merge_metadata_batch`` (as the
    streaming upsert does) and merging all rows at once give the same
    table; this batch job does the latter in one aggregation.
    """
    return Inputs(spark, base_dir).metadata_upsert.select(*V.UPSERT_COLUMNS)


def fill_missing_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every judgment's court, case number and trial stage, read from its heading where metadata lacks them."""
    inp = Inputs(spark, base_dir)
    return H.fill_missing_metadata(inp.judgments, inp.metadata_upsert)


def metadata_as_of_crawl(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each judgment line with the metadata that was current on the day it was crawled.

    Later metadata never shows.  A line without a crawl date finds none.
    """
    inp = Inputs(spark, base_dir)
    lines = inp.judgments.select(*KEY, "doc_id", crawl_date(F.col("source_file")).alias("crawl_date"))
    found = as_of(lines, inp.dated_metadata, "doc_id", "crawl_date", KEY, V.METADATA_VALUES)
    return found.select(*KEY, "doc_id", "crawl_date", F.col("fact.source_file").alias("metadata_source_file"),
                        F.col("fact.line_no").alias("metadata_line_no"), *["fact." + c for c in V.METADATA_VALUES])


def metadata_changes_by_batch(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rows that each crawl batch adds to and takes from the current metadata.

    They are written to ``out_dir`` with a folder per batch, so that a copy of
    the table elsewhere can follow (see ``versions.follow_changes``).
    """
    path = out_dir or fresh_path(spark, "metadata_changes")
    changes = V.metadata_changes(Inputs(spark, base_dir).dated_metadata)
    changes.repartition("crawl_date").write.mode("errorifexists").partitionBy("crawl_date").parquet(path)
    return spark.read.schema(changes.schema).parquet(path).select(V.CHANGE_COLUMNS)


def metadata_conflicts(spark: SparkSession, base_dir: str) -> DataFrame:
    return V.metadata_conflicts(Inputs(spark, base_dir).case_metadata)


def cases_by_court_type_stage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases per court, case type and trial stage over current metadata rows."""
    up = Inputs(spark, base_dir).metadata_upsert
    return up.groupBy("court", "case_type", "trial_stage").agg(F.count(F.lit(1)).alias("n_cases"))


def monthly_rows(up: DataFrame) -> DataFrame:
    return up.select("doc_id", "court", F.trunc(parse_judgment_date(F.col("date")), "month").alias("month"))


def monthly_cases_by_court(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases per court and calendar month of the judgment date."""
    up = Inputs(spark, base_dir).metadata_upsert
    return monthly_rows(up).groupBy("court", "month").agg(F.count(F.lit(1)).alias("n_cases"))


def rolling_cases_by_court(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly caseload per court with empty months filled and a three-month total.

    The month calendar of each court is generated from its first to its
    last month (a bounded sequence per court); the moving total is a
    window over consecutive calendar months.
    """
    monthly = monthly_cases_by_court(spark, base_dir).where(
        F.col("court").isNotNull() & F.col("month").isNotNull())
    spans = monthly.groupBy("court").agg(F.min("month").alias("lo"), F.max("month").alias("hi"))
    calendar = spans.select("court", F.explode(
        F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month"))
    filled = calendar.join(monthly, ["court", "month"], "left").select(
        "court", "month", F.coalesce("n_cases", F.lit(0)).cast("long").alias("n_cases"))
    w = Window.partitionBy("court").orderBy("month").rowsBetween(-2, 0)
    return filled.withColumn("n_cases_3m", F.sum("n_cases").over(w).cast("long"))


def trial_stage_mix_by_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """How trial stages split each year's cases of each case type."""
    up = Inputs(spark, base_dir).metadata_upsert
    year = F.when(F.col("year").rlike("^[0-9]{4}\\z"), F.col("year"))
    counts = (up.select(year.alias("year"), "case_type", "trial_stage")
              .groupBy("year", "case_type", "trial_stage").agg(F.count(F.lit(1)).alias("n_cases")))
    w = Window.partitionBy("year", "case_type")
    return counts.withColumn("share", F.col("n_cases") / F.sum("n_cases").over(w))


def case_type_doc_type_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cases by case type and document type with subtotals and a grand total."""
    up = Inputs(spark, base_dir).metadata_upsert
    agg = up.rollup("case_type", "doc_type").agg(F.count(F.lit(1)).alias("n_cases"),
                                                 F.grouping_id().alias("gid"))
    label = (F.when(F.col("gid") == 0, F.lit("both")).when(F.col("gid") == 1, F.lit("case_type"))
             .otherwise(F.lit("total")))
    return agg.select(label.alias("grouping"), "case_type", "doc_type", "n_cases")


def top_courts_by_case_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten busiest courts of each case type."""
    up = Inputs(spark, base_dir).metadata_upsert.where(
        F.col("court").isNotNull() & F.col("case_type").isNotNull())
    counts = up.groupBy("case_type", "court").agg(F.count(F.lit(1)).alias("n_cases"))
    w = Window.partitionBy("case_type").orderBy(F.col("n_cases").desc(), F.col("court"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= 10)
            .select("case_type", "rank", "court", "n_cases"))
