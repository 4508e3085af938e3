"""Batch jobs on folders of crawled text files, with a chosen output folder."""

from __future__ import annotations

import os

import pytest

from judicata.plans import counsel_jobs, fee_jobs, metadata_reports, party_jobs
from judicata.plans.inputs import Inputs
from tests.compare import spark_rows


@pytest.mark.parametrize("job, table", [
    (party_jobs.case_parties, "judgment_lines"), (counsel_jobs.lawyer_judge, "judgment_lines"),
    (fee_jobs.court_fees, "judgment_lines"), (metadata_reports.case_metadata, "metadata_lines")])
def test_text_files_give_the_rows_of_the_table(spark, sf0001, tmp_path, job, table):
    files = {}
    for row in getattr(Inputs(spark, sf0001), table).orderBy("source_file", "line_no").collect():
        files.setdefault(row.source_file, []).append(row)
    for name, rows in files.items():
        path = tmp_path / "crawled" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("".join(r.line + "\n" for r in rows), encoding="utf-8", newline="")
    out = str(tmp_path / "out")
    got = job(spark, sf0001, text_dir=str(tmp_path / "crawled"), out_dir=out)
    want = spark_rows(job(spark, sf0001))
    assert sum(want.values()) > 0 and spark_rows(got) == want
    assert spark_rows(spark.read.parquet(os.path.join(out, "table"))) == spark_rows(got)
    assert spark.read.text(os.path.join(out, "text"), lineSep="\n").count() == got.count()
