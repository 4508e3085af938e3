"""The wide profile agrees with the separate jobs on each document's current line."""

from __future__ import annotations

from pyspark.sql import functions as F

from judicata.operators import fees as FE
from judicata.operators import lawyers as L
from judicata.operators import versions as V
from judicata.plans import party_jobs, profile
from judicata.plans.inputs import Inputs
from tests.compare import spark_rows


def test_profile_matches_separate_jobs(spark, sf001):
    inp = Inputs(spark, sf001)
    prof = profile.case_profile(spark, sf001)
    assert prof.count() == inp.current_keys.count() == prof.select("doc_id").distinct().count()
    parties = party_jobs.current_case_parties(inp).select("doc_id", "source_file", "line_no", "cause", "parties")
    assert spark_rows(prof.select("doc_id", "source_file", "line_no", "cause", "parties")) == spark_rows(parties)
    fee_cols = ["claim_amount", "acceptance_fee", "burden_text", "cost_text", "payer_text", "amount_rule"]
    fees = FE.court_fee_rows(inp.judgments).select("source_file", "line_no", *fee_cols)
    got = prof.where(F.col("burden_text").isNotNull()).select("source_file", "line_no", *fee_cols)
    want = fees.join(inp.current_keys.select("source_file", "line_no"), ["source_file", "line_no"], "left_semi")
    assert spark_rows(got) == spark_rows(want)
    meta = inp.metadata_upsert.select("doc_id", "court", "case_type", "doc_type")
    got = prof.join(meta.select("doc_id"), "doc_id", "left_semi").select("doc_id", "court", "case_type", "doc_type")
    assert spark_rows(got) == spark_rows(meta.join(prof.select("doc_id"), "doc_id", "left_semi"))
    lawyers = V.current_rows(L.lawyer_frame(inp.judgments).select("source_file", "line_no", "doc_id", "lawyers"),
                             ["lawyers"])
    want = lawyers.select("doc_id", F.transform("lawyers", lambda y: F.struct(
        y["lawyer"].alias("lawyer"), y["firm"].alias("firm"), y["side"].alias("side"))).alias("lawyers"))
    assert spark_rows(prof.select("doc_id", "lawyers")) == spark_rows(want)
