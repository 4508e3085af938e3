"""Streaming ingest from crawled text files, restarted between arrivals.

The judgment files written here are made up for the test.
"""

from __future__ import annotations

from pyspark.sql import functions as F

from judicata.functions.dates import crawl_date
from judicata.operators import fees as FE
from judicata.sources import readers as RD
from judicata.streaming import jobs as S
from tests.compare import spark_rows

ROUND1 = {
    "organ_data/dt=2019-01-07/part-000.txt": ["d1|前言。案件受理费50元，由被告负担。结尾", "无竖线的页脚", "d2|"],
    "organ_data/dt=2019-01-07/part-001.txt": ["", "d3|原告张三。案件受理费1，050元，由原告负担。结尾"],
}
ROUND2 = {
    "organ_data/dt=2019-01-14/part-000.txt": ["d1|前言。案件受理费3000元，减半收取，由原告承担。结尾", ""],
}


def write_files(root, files):
    for rel, lines in files.items():
        p = root / rel
        p.parent.mkdir(parents=True, exist_ok=True)
        p.write_text("\n".join(lines) + "\n", encoding="utf-8")


def test_text_landing_ingest_and_fees_resume(spark, tmp_path):
    landing = tmp_path / "landing"
    out = tmp_path / "out"
    for files in (ROUND1, ROUND2, {}):
        write_files(landing, files)
        S.run_to_end(S.start_judgment_ingest(spark, str(landing), str(out / "table"), str(out / "quarantine"),
                                             str(out / "ck_ingest"), fmt="text"))
        S.run_to_end(S.start_court_fees(spark, str(landing), str(out / "fees"), str(out / "ck_fees"), fmt="text"))
    lines = RD.read_text_lines(spark, str(landing))
    want = RD.read_judgments(lines).withColumn("crawl_date", crawl_date(F.col("source_file")))
    assert spark_rows(spark.read.parquet(str(out / "table"))) == spark_rows(want)
    assert {(r.source_file[-12:], r.line_no) for r in want.collect()} == {
        ("part-000.txt", 1), ("part-001.txt", 2)}
    assert spark.read.parquet(str(out / "quarantine")).count() == RD.judgment_rejects(lines).count() == 4
    assert spark_rows(spark.read.parquet(str(out / "fees"))) == spark_rows(FE.court_fees(RD.read_judgments(lines)))
