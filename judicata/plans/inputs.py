"""The parsed inputs of one data folder, as lazy DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from judicata.functions.dates import crawl_date
from judicata.operators import metadata as M
from judicata.operators import versions as V
from judicata.sources import readers as RD
from judicata.sources import tables as TB


class Inputs:
    """Lazily built inputs of one folder; every property returns a new plan.

    Judgment or metadata lines can come from a folder of crawled ``.txt``
    files instead of their table, and the dictionaries from a folder holding
    ``cause_lines.txt``, ``surname_lines.txt`` and ``company_lines.txt``.
    """

    def __init__(self, spark: SparkSession, base_dir: str, judgment_text: str | None = None,
                 metadata_text: str | None = None, dictionary_text: str | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.judgment_text = judgment_text
        self.metadata_text = metadata_text
        self.dictionary_text = dictionary_text

    # raw tables
    @property
    def judgment_lines(self) -> DataFrame:
        if self.judgment_text:
            return RD.read_text_lines(self.spark, self.judgment_text)
        return TB.judgment_lines(self.spark, self.base_dir)

    @property
    def metadata_lines(self) -> DataFrame:
        if self.metadata_text:
            return RD.read_text_lines(self.spark, self.metadata_text)
        return TB.metadata_lines(self.spark, self.base_dir)

    @property
    def appeal_lines(self) -> DataFrame:
        return TB.read_table(self.spark, self.base_dir, TB.APPEAL_LINES)

    def _dictionary(self, name: str) -> DataFrame:
        if self.dictionary_text:
            return RD.read_text_lines(self.spark, f"{self.dictionary_text.rstrip('/')}/{name}.txt").select("line")
        return TB.read_table(self.spark, self.base_dir, name)

    # parsed inputs
    @property
    def judgments(self) -> DataFrame:
        return RD.read_judgments(self.judgment_lines)

    @property
    def raw_metadata(self) -> DataFrame:
        return RD.read_case_metadata(self.metadata_lines)

    @property
    def taxonomy(self) -> DataFrame:
        return RD.read_cause_taxonomy(self.cause_lines)

    @property
    def cause_lines(self) -> DataFrame:
        return self._dictionary(TB.CAUSE_LINES)

    @property
    def surnames(self) -> DataFrame:
        return RD.read_surnames(self._dictionary(TB.SURNAME_LINES))

    @property
    def companies(self) -> DataFrame:
        return RD.read_labelled_companies(self._dictionary(TB.COMPANY_LINES))

    # derived inputs
    @property
    def case_metadata(self) -> DataFrame:
        return M.case_metadata(self.raw_metadata)

    @property
    def dated_metadata(self) -> DataFrame:
        """case_metadata with the date of its crawl batch."""
        return self.case_metadata.withColumn("crawl_date", crawl_date(F.col("source_file")))

    @property
    def metadata_upsert(self) -> DataFrame:
        return V.case_metadata_upsert(self.case_metadata)

    @property
    def current_keys(self) -> DataFrame:
        """(doc_id, source_file, line_no) of each document's current line."""
        return V.current_version_keys(self.judgments.select("doc_id", "source_file", "line_no"))
