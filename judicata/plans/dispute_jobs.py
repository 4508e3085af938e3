"""Disputes across several cases, and search over the judgment texts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from judicata.operators import appeals as A
from judicata.operators import documents as D
from judicata.operators import search as S
from judicata.plans.inputs import Inputs
from judicata.session import fresh_path, stored
from judicata.sources import readers as RD


def appeal_chains(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each case with the case it follows and the first case of its dispute."""
    return A.appeal_chains(A.numbered_documents(RD.read_judgments(Inputs(spark, base_dir).appeal_lines)))


def litigants_through_all_instances(spark: SparkSession, base_dir: str) -> DataFrame:
    """Litigants whose dispute ran from first instance through appeal to enforcement, with the dates."""
    judgments = RD.read_judgments(Inputs(spark, base_dir).appeal_lines)
    documents = stored(A.numbered_documents(judgments, litigants=True), "disputes")
    return A.litigants_through_all_instances(documents, A.appeal_chains(documents))


def search_judgments_by_cause(spark: SparkSession, base_dir: str, index_dir: str | None = None) -> DataFrame:
    """The ten most relevant current judgments of each cause of action.

    The index is written to ``index_dir``; ``search.search`` answers further
    queries from it without reading the texts.
    """
    inp = Inputs(spark, base_dir)
    path = index_dir or fresh_path(spark, "judgment_index")
    current = inp.judgments.join(inp.current_keys.drop("doc_id"), D.KEY, "left_semi")
    S.write_index(D.with_text(current).select("doc_id", "text"), path)
    causes = sorted(r.cause for r in inp.taxonomy.select("cause").distinct().collect())  # a fixed list of names
    return S.search(spark, path, causes).withColumnRenamed("query", "cause")
