"""Ingest jobs: readers, quarantine, versions, coverage and the word count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from judicata.functions.dates import crawl_date, parse_judgment_date
from judicata.operators import versions as V
from judicata.operators import words as W
from judicata.plans.inputs import Inputs
from judicata.session import fresh_path
from judicata.sources import readers as RD
from judicata.sources import sinks as SK


def read_judgments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judgment lines split into doc_id and body; lines without a body are rejected."""
    return Inputs(spark, base_dir).judgments


def read_case_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metadata lines split into their seven fields; short lines are rejected."""
    return Inputs(spark, base_dir).raw_metadata


def read_cause_taxonomy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (level, cause) names of the cause-of-action taxonomy."""
    return Inputs(spark, base_dir).taxonomy


def read_surnames(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct surnames of one to three characters."""
    return Inputs(spark, base_dir).surnames


def read_labelled_companies(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct labelled-company names, untrimmed."""
    return Inputs(spark, base_dir).companies


def quarantine_rejected_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every rejected judgment or metadata line with its reason, written to a
    quarantine table of its own and returned."""
    inp = Inputs(spark, base_dir)
    rejected = RD.quarantine_rejected_lines(inp.judgment_lines, inp.metadata_lines)
    path = fresh_path(spark, "quarantine")
    SK.write_table(rejected, path)
    return spark.read.parquet(path)


def latest_judgments(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current version of every judgment, written as a table and returned."""
    latest = V.latest_judgments(Inputs(spark, base_dir).judgments)
    path = fresh_path(spark, "latest_judgments")
    SK.write_table(latest, path)
    return spark.read.parquet(path)


def duplicate_judgment_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judgment lines crawled more than once with identical content."""
    return V.duplicate_judgment_lines(Inputs(spark, base_dir).judgments)


def conflicting_doc_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents crawled with two or more different bodies."""
    return V.conflicting_doc_versions(Inputs(spark, base_dir).judgments)


def judgments_without_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current judgments that have no metadata row."""
    inp = Inputs(spark, base_dir)
    return (inp.current_keys.join(inp.metadata_upsert.select("doc_id"), "doc_id", "left_anti")
            .select("doc_id", "source_file", "line_no"))


def metadata_without_judgment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Metadata rows whose judgment was never crawled with a body."""
    inp = Inputs(spark, base_dir)
    return (inp.metadata_upsert.join(inp.current_keys.select("doc_id"), "doc_id", "left_anti")
            .select("doc_id", "court", "date"))


def ingest_lag_by_crawl_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days from judgment date to first crawl, summarised per crawl month."""
    inp = Inputs(spark, base_dir)
    first_seen = (inp.judgments.select("doc_id", crawl_date(F.col("source_file")).alias("d"))
                  .groupBy("doc_id").agg(F.min("d").alias("first_seen")))
    dated = inp.metadata_upsert.select("doc_id", parse_judgment_date(F.col("date")).alias("jd"))
    lag = (first_seen.join(dated, "doc_id")
           .where(F.col("first_seen").isNotNull() & F.col("jd").isNotNull())
           .select(F.trunc("first_seen", "month").alias("crawl_month"),
                   F.datediff("first_seen", "jd").alias("lag_days")))
    return lag.groupBy("crawl_month").agg(
        F.count(F.lit(1)).alias("n_docs"),
        F.min("lag_days").cast("int").alias("min_lag_days"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.avg("lag_days").alias("avg_lag_days"),
        F.count_if(F.col("lag_days") > 365).alias("n_over_365"))


def explode_words(spark: SparkSession, base_dir: str) -> DataFrame:
    """Space-separated word tokens of every raw metadata line."""
    return W.explode_words(Inputs(spark, base_dir).metadata_lines)


def word_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Occurrences of every word over all raw metadata lines, also written
    as '(word,n)' text lines."""
    counts = SK.materialize(W.word_count(W.explode_words(Inputs(spark, base_dir).metadata_lines)),
                            fresh_path(spark, "word_count"))
    SK.write_word_counts(counts, fresh_path(spark, "word_count_text"))
    return counts
