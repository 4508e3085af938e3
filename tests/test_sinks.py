"""Round trips through the writers and the raw text reader, and the upsert merge.

Judgment and metadata lines here are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from judicata.operators import metadata as M
from judicata.operators import versions as V
from judicata.sources import readers as RD
from judicata.sources import sinks as SK
from tests.compare import spark_rows
from tests.conftest import lines_df


def test_read_text_lines_round_trip(spark, tmp_path):
    files = {"organ_data/dt=2019-01-07/a.txt": ["d1|甲。乙", "", "no pipe"],
             "organ_data/dt=2019-01-14/b.txt": ["d2|丙"]}
    for rel, lines in files.items():
        path = tmp_path / rel
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    got = {(r.source_file, r.line_no, r.line) for r in RD.read_text_lines(spark, str(tmp_path)).collect()}
    want = {(rel, i + 1, line) for rel, lines in files.items() for i, line in enumerate(lines)}
    assert got == want


def test_write_delimited_round_trip_and_refuses_overwrite(spark, tmp_path):
    meta = lines_df(spark, ["m1|标题|青川县人民法院|民事|(2019)民初1号|2019|2019-05-06",
                            "m2|标题||刑事|(2019)刑终2号|19|2019-05-07"])
    cm = M.case_metadata(RD.read_case_metadata(meta))
    out = str(tmp_path / "meta")
    lines = SK.write_delimited(cm, out, SK.METADATA_LINE_COLUMNS)
    back = spark.read.text(out).select(F.col("value").alias("line"))
    assert spark_rows(back) == spark_rows(lines)
    assert all(r.line.count("|") == 8 for r in back.collect())
    with pytest.raises(AnalysisException):
        SK.write_delimited(cm, out, SK.METADATA_LINE_COLUMNS)


def test_write_by_source_file_one_folder_per_file(spark, tmp_path):
    rows = spark.createDataFrame([("a/dt=1/x.txt", "1"), ("a/dt=1/x.txt", "2"), ("a/dt=2/y.txt", "3")],
                                 "source_file string, v string")
    out = str(tmp_path / "by_file")
    SK.write_by_source_file(rows, out, F.col("v"))
    folders = sorted(d for d in os.listdir(out) if d.startswith("source_file="))
    assert len(folders) == 2
    back = spark.read.text(out)
    assert {(r.source_file, r.value) for r in back.collect()} == {
        ("a/dt=1/x.txt", "1"), ("a/dt=1/x.txt", "2"), ("a/dt=2/y.txt", "3")}


def _meta_rows(spark, batch, lines):
    df = lines_df(spark, lines, source_file=f"organ_add_data/dt={batch}/part-000.txt")
    return M.case_metadata(RD.read_case_metadata(df))


def test_merge_batches_equals_one_shot_and_is_idempotent(spark):
    b1 = _meta_rows(spark, "2019-01-07", ["a|t|甲县人民法院|民事|(2019)民初1号|2019|2019-01-01",
                                          "b|t|乙县人民法院|刑事|(2019)刑初2号|2019|2019-01-02"])
    b2 = _meta_rows(spark, "2019-02-04", ["a|t|丙县人民法院|民事|(2019)民终1号|2019|2019-01-03",
                                          "c|t|丁县人民法院|行政|(2019)行初3号|2019|2019-01-04"])
    empty = V.case_metadata_upsert(b1.limit(0))
    merged = V.merge_metadata_batch(V.merge_metadata_batch(empty, b1), b2)
    again = V.merge_metadata_batch(merged, b2)
    once = V.case_metadata_upsert(b1.unionByName(b2))
    cols = V.UPSERT_COLUMNS
    assert spark_rows(merged.select(*cols)) == spark_rows(once.select(*cols))
    assert spark_rows(again.select(*cols)) == spark_rows(once.select(*cols))
    a = [r for r in once.collect() if r.doc_id == "a"][0]
    assert a.court == "丙县人民法院" and a.version_count == 2
