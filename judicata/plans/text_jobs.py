"""Text preparation jobs: markup, sentences, asides and the preamble."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from judicata.operators import documents as D
from judicata.plans.inputs import Inputs


def strip_markup(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.strip_markup(Inputs(spark, base_dir).judgments)


def split_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.split_sentences(Inputs(spark, base_dir).judgments)


def strip_asides(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.strip_asides(Inputs(spark, base_dir).judgments)


def select_preamble(spark: SparkSession, base_dir: str) -> DataFrame:
    return D.select_preamble(Inputs(spark, base_dir).judgments)
