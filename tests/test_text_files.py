"""Numbered lines of text files, whatever the path form, line ends and number of pieces.  All files are made up."""

from __future__ import annotations

import os
import random

import pytest

from judicata.plans import party_jobs
from judicata.plans.inputs import Inputs
from judicata.sources import readers as RD
from judicata.sources import tables as TB
from tests.compare import spark_rows
from tests.conftest import lines_df


@pytest.fixture
def folder(tmp_path):
    rng = random.Random(8)
    files = {"a b/50%+x=1.txt": "eins\nzwei\r\ndrei\rvier\n\n\n", "c.txt": "", "d/e.txt": "\n", "d/long.txt": "".join(
        "".join(rng.choices("abc 汉字", k=rng.randint(0, 30))) + rng.choice(["\n", "\r\n", "\r"]) for _ in range(3000)) + "end"}
    for name, text in files.items():
        path = tmp_path / "in put" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text, encoding="utf-8", newline="")
    want = set()
    for name, text in files.items():
        lines = text.replace("\r\n", "\n").replace("\r", "\n").split("\n")
        want |= {(name, i, line) for i, line in enumerate(lines[:-1] if lines[-1] == "" else lines, 1)}
    return tmp_path / "in put", want


def rows(df) -> list[tuple]:
    return [tuple(r) for r in df.select("source_file", "line_no", "line").collect()]


@pytest.mark.parametrize("piece", ["64", "1000", "128m"])
def test_lines_do_not_depend_on_pieces(spark, folder, piece):
    root, want = folder
    old = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
        spark.conf.set("spark.sql.files.openCostInBytes", "16")
        df = RD.read_text_lines(spark, str(root))
        assert piece == "128m" or df.rdd.getNumPartitions() > 3
        got = rows(df)
        assert len(got) == len(want) and set(got) == want
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)


def test_every_path_form_keeps_the_file_name(spark, folder):
    root, want = folder
    for form in (f"file:{root}", f"file://{root}/", os.path.relpath(root), f"{root}/*"):
        assert {r[0] for r in rows(RD.read_text_lines(spark, form))} == {w[0] for w in want}, form
    single = rows(RD.read_text_lines(spark, f"{root}/d/long.txt"))
    assert {("d/" + f, n, line) for f, n, line in single} == {w for w in want if w[0] == "d/long.txt"}


def test_whole_files_give_the_same_lines(spark, folder):
    root, want = folder
    files = spark.read.option("recursiveFileLookup", "true").text(str(root), wholetext=True)
    assert set(rows(RD.split_text_files(files, str(root)))) == want


def test_kept_and_rejected_lines_are_the_input(spark):
    lines = lines_df(spark, ["d1|甲。乙", "d1|甲。乙", "", "no pipe", "d2|", "|x", "d3| "])
    kept, rejected = RD.filter_valid_records(RD.parse_judgment_lines(lines))
    assert spark_rows(kept.unionByName(rejected).select(*lines.columns)) == spark_rows(lines)
    assert kept.count() == 4


def test_dictionaries_from_text_files(spark, sf0001, tmp_path):
    for name in (TB.CAUSE_LINES, TB.SURNAME_LINES, TB.COMPANY_LINES):
        lines = [r.line for r in TB.read_table(spark, sf0001, name).collect()]
        (tmp_path / f"{name}.txt").write_text("".join(x + "\n" for x in lines), encoding="utf-8")
    inp = Inputs(spark, sf0001, dictionary_text=str(tmp_path))
    assert spark_rows(inp.taxonomy) == spark_rows(Inputs(spark, sf0001).taxonomy)
    assert spark_rows(party_jobs.case_parties(spark, sf0001, dictionary_dir=str(tmp_path))) == spark_rows(
        party_jobs.case_parties(spark, sf0001))
