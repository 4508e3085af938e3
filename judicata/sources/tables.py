"""Access to the raw input tables of one data folder.

A data folder holds one Parquet table per input:

* ``judgment_lines`` (source_file, line_no, line): crawled judgment lines;
* ``metadata_lines`` (source_file, line_no, line): supplementary metadata lines;
* ``appeal_lines`` (source_file, line_no, line): judgments of disputes with several cases;
* ``cause_lines``, ``surname_lines``, ``company_lines`` (line): dictionaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

JUDGMENT_LINES = "judgment_lines"
METADATA_LINES = "metadata_lines"
APPEAL_LINES = "appeal_lines"
CAUSE_LINES = "cause_lines"
SURNAME_LINES = "surname_lines"
COMPANY_LINES = "company_lines"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table of a data folder."""
    return spark.read.parquet(table_path(base_dir, name))


def judgment_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, JUDGMENT_LINES)


def metadata_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, METADATA_LINES)


def cause_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, CAUSE_LINES)


def surname_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, SURNAME_LINES)


def company_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, COMPANY_LINES)
