"""Metadata streams, one file per batch and with restarts, against the batch result."""

from __future__ import annotations

import os

import pytest

from judicata.plans.inputs import Inputs
from judicata.streaming import jobs as S
from tests.compare import spark_rows


@pytest.fixture
def landing(spark, sf0001, tmp_path):
    """Files land in two rounds; ``run`` starts the job anew for each."""
    lines = Inputs(spark, sf0001).metadata_lines
    path = str(tmp_path / "landing")

    def run(start):
        queries = []
        for part in lines.randomSplit([0.5, 0.5], seed=3):
            part.repartition(2).write.mode("append").parquet(path)
            queries.append(start(path))
            S.run_to_end(queries[-1])
        return max(q.lastProgress["batchId"] for q in queries if q.lastProgress)
    return run


def test_live_cases_are_counted_batch_by_batch(spark, sf0001, landing, tmp_path):
    out = str(tmp_path / "out")
    last = landing(lambda path: S.start_live_cases(spark, path, out, str(tmp_path / "ck"), max_files_per_trigger=1))
    assert last >= 3
    want = Inputs(spark, sf0001).metadata_upsert.groupBy("court").count()
    assert spark_rows(S.live_cases(spark, out)) == spark_rows(want)
    per_batch = spark.read.parquet(out).groupBy("batch_id").sum("n_cases").orderBy("batch_id").collect()
    assert [r[1] for r in per_batch] == sorted(r[1] for r in per_batch) and per_batch[0][1] < per_batch[-1][1]


def test_upsert_merges_now_and_then(spark, sf0001, landing, tmp_path, monkeypatch):
    monkeypatch.setattr(S, "COMPACT_EVERY", 2)
    table = str(tmp_path / "table")
    last = landing(lambda path: S.start_metadata_upsert(spark, path, table, str(tmp_path / "ck"),
                                                        max_files_per_trigger=1))
    assert last >= 3 and os.path.isdir(os.path.join(table, "merged-3"))
    want = Inputs(spark, sf0001).metadata_upsert
    assert spark_rows(S.metadata_upsert_version(spark, table, last)) == spark_rows(want)
