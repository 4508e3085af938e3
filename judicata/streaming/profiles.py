"""Case profiles that follow the crawl: each batch costs what its own lines cost.

Judgments and metadata land in folders of their own, in any order.  A batch
of judgments is extracted once and leaves one row per document that it names;
a batch of metadata likewise.  The newest line of a document wins, so a batch
that is applied again, or together with others, changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from judicata.operators import versions as V
from judicata.plans.profile import LINE_RESULTS, profile_lines, with_metadata
from judicata.session import stored
from judicata.sources import readers as RD
from judicata.streaming import jobs as S


def _newest_lines(rows: DataFrame) -> DataFrame:
    return V.current_rows(rows, LINE_RESULTS)


def start_profile_refresh(spark: SparkSession, judgment_dir: str, metadata_dir: str, table_dir: str,
                          checkpoint_dir: str, taxonomy: DataFrame, surnames: DataFrame, companies: DataFrame,
                          available_now: bool = True, max_files_per_trigger: int = 1000) -> list[StreamingQuery]:
    """Bring the profiles under ``table_dir`` up to date with the files that landed since the last run.

    Texts are extracted from new judgment lines only.  Metadata that comes
    before its judgment waits in the table.  A stopped job resumes from its
    checkpoint; a batch cut off half-way is written anew.
    """
    # Stored tables have a known size and few partitions; every batch joins them several times.
    dictionaries = [stored(d, "dictionary") for d in (taxonomy, surnames, companies)]

    def extract(batch: DataFrame) -> DataFrame:
        return _newest_lines(profile_lines(RD.read_judgments(batch), *dictionaries))

    judgments = S._foreach(S.raw_line_stream(spark, judgment_dir, max_files_per_trigger),
                           S.keyed_batches(os.path.join(table_dir, "judgments"), extract, _newest_lines),
                           os.path.join(checkpoint_dir, "judgments"), available_now)
    metadata = S.start_metadata_upsert(spark, metadata_dir, os.path.join(table_dir, "metadata"),
                                       os.path.join(checkpoint_dir, "metadata"), available_now, max_files_per_trigger)
    return [judgments, metadata]


def refreshed_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current profiles, with the crawl date of the newest line behind each; fails before the first batches."""
    parts = {"judgments": _newest_lines, "metadata": V.merge_upserts}
    tables = []
    for name, merge in parts.items():
        root = os.path.join(table_dir, name)
        last = S.newest_batch(spark, root)
        if last is None:
            raise FileNotFoundError(f"no batch of {name} has been written to {root} yet")
        tables.append(S.keyed_version(spark, root, merge, last))
    return with_metadata(*tables)
