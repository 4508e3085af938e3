"""Masked judgments, causes against titles, and profiles refreshed batch by batch, against plain Python or the batch job."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from judicata.operators import documents as D
from judicata.operators import masking as MK
from judicata.plans import party_jobs, profile
from judicata.plans.inputs import Inputs
from judicata.streaming import jobs as S
from judicata.streaming import profiles as PR
from tests.compare import spark_rows

PERSON = "个人"


def mask(text: str, names: dict[str, str]) -> tuple[str, int]:
    out, n, i = [], 0, 0
    by_length = sorted(names, key=len, reverse=True)
    while i < len(text):
        name = next((x for x in by_length if text.startswith(x, i)), None)
        out.append(names[name] if name else text[i])
        n += name is not None
        i += len(name) if name else 1
    return "".join(out), n


def test_masked_judgments(spark, odd_dir, tmp_path):
    inp = Inputs(spark, odd_dir)
    surnames = {r.surname for r in inp.surnames.collect()}
    want = {}
    texts = {(r.source_file, r.line_no): r.text for r in D.with_text(inp.judgments).collect()}
    for r in party_jobs.current_case_parties(inp).collect():
        people = {p.name for p in r.parties if p.party_type == PERSON}
        names = {p: max((s for s in surnames if p.startswith(s)), key=len) + "某" for p in people}
        want[r.doc_id] = mask(texts[r.source_file, r.line_no], names)
    found = party_jobs.publish_masked_judgments(spark, odd_dir, str(tmp_path / "out")).collect()
    assert {r.doc_id: (r.text, r.n_masked) for r in found} == want and len(found) == len(want)
    assert sum(r.n_masked for r in found) > 100
    lines = spark.read.text(str(tmp_path / "out" / "text"), lineSep="\n")
    assert sorted(r.value for r in lines.collect()) == sorted(f"{d}|{t}" for d, (t, _) in want.items())


def test_masks_of_made_up_names(spark):
    """Names made up for the test: one inside another, a double surname, and characters that patterns give a meaning."""
    parties = "array<struct<role:string,name:string,party_type:string>>"
    lines = spark.createDataFrame(
        [("f", 1, [("原告", n, PERSON) for n in ("张三", "张三丰", "欧阳锋", "李.\\E", "张三")] + [("被告", "王五公司", "公司")]),
         ("f", 2, []), ("f", 3, None)], f"source_file string, line_no long, parties {parties}")
    surnames = spark.createDataFrame([("张",), ("欧",), ("欧阳",), ("李",), ("王",)], "surname string")
    texts = spark.createDataFrame([("f", 1, "a", "张三丰诉张三张三、欧阳锋；李.\\E与李x\\E；王五公司"), ("f", 2, "b", "张三"), ("f", 3, "c", "")],
                                  "source_file string, line_no long, doc_id string, text string")
    found = {r.doc_id: (r.text, r.n_masked) for r in MK.mask_names(texts, MK.name_masks(lines, surnames)).collect()}
    assert found == {"a": ("张某诉张某张某、欧阳某；李某与李x\\E；王五公司", 5), "b": ("张三", 0), "c": ("", 0)}


@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_causes_against_titles(spark, folder, request):
    base = request.getfixturevalue(folder)
    inp = Inputs(spark, base)
    names = [(r.level, r.cause) for r in inp.taxonomy.collect()]
    space = dict.fromkeys(map(ord, " \t\n\x0b\f\r 　"))
    titles = {r.doc_id: (r.title or "").translate(space) for r in inp.metadata_upsert.collect()}
    want = Counter()
    for r in party_jobs.current_causes(inp).collect():
        if r.doc_id in titles:
            inside = [(-level, -len(c), c) for level, c in names if c in titles[r.doc_id]]
            want[min(inside)[2] if inside else None, r.cause] += 1
    found = party_jobs.compare_causes_with_titles(spark, base).collect()
    assert {(r.title_cause, r.cause): r.n_cases for r in found} == want and len(found) == len(want)
    for r in found:
        a, b = r.title_cause, r.cause
        assert r.agree == (a == b if None in (a, b) else a in b or b in a)


def test_refreshed_profiles(spark, sf0001, tmp_path):
    """Metadata first, then judgments in two rounds, one of them landing twice."""
    inp = Inputs(spark, sf0001)
    early = F.crc32(F.col("source_file").cast("binary")) % 2 == 0
    path = {n: str(tmp_path / n) for n in ("judgments", "metadata", "table", "ck")}
    rounds = [(inp.judgment_lines.where(early), inp.metadata_lines.where(~early)),
              (inp.judgment_lines.where(~early), inp.metadata_lines),
              (inp.judgment_lines.where(early), inp.metadata_lines.where(early))]
    for judgments, metadata in rounds:
        judgments.coalesce(1).write.mode("append").parquet(path["judgments"])
        metadata.coalesce(1).write.mode("append").parquet(path["metadata"])
        S.run_to_end(PR.start_profile_refresh(spark, *path.values(), inp.taxonomy, inp.surnames, inp.companies))
    found = PR.refreshed_profiles(spark, path["table"])
    assert spark_rows(found.drop("refreshed_on")) == spark_rows(profile.case_profile(spark, sf0001))
    newest = {}
    for rows in (inp.current_keys, inp.metadata_upsert):
        for r in rows.select("doc_id", "source_file").collect():
            newest[r.doc_id] = max(newest.get(r.doc_id, ""), r.source_file.split("dt=")[-1][:10])
    assert {r.doc_id: str(r.refreshed_on) for r in found.collect()} == {
        r.doc_id: newest[r.doc_id] for r in inp.current_keys.collect()}
