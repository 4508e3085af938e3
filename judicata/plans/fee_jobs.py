"""Court-fee jobs and fee reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from judicata.functions import rules as R
from judicata.operators import fees as FE
from judicata.operators import parties as P
from judicata.operators import versions as V
from judicata.plans.inputs import Inputs
from judicata.session import fresh_path, output_paths
from judicata.sources import sinks as SK

KEY = ["source_file", "line_no"]
TOTAL = "decimal(28,2)"


def find_fee_sentences(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = FE.fee_frame(Inputs(spark, base_dir).judgments)
    return frame.select(*KEY, "doc_id", F.col("fee_sentence_no").alias("sentence_no"), "fee_sentence")


def extract_acceptance_fee(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = FE.fee_frame(Inputs(spark, base_dir).judgments)
    return frame.select(*KEY, "doc_id", "acceptance_fee", "fee_found")


def estimate_claim_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    frame = FE.fee_frame(Inputs(spark, base_dir).judgments)
    return frame.select(*KEY, "doc_id", "acceptance_fee", "claim_amount")


def _burden_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    return FE.court_fee_rows(Inputs(spark, base_dir).judgments)


def extract_burden_text(spark: SparkSession, base_dir: str) -> DataFrame:
    return _burden_rows(spark, base_dir).select(*KEY, "doc_id", "burden_text")


def trim_fee_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    return _burden_rows(spark, base_dir).select(*KEY, "doc_id", "trimmed")


def split_cost_and_payer(spark: SparkSession, base_dir: str) -> DataFrame:
    return _burden_rows(spark, base_dir).select(*KEY, "doc_id", "cost_text",
                                                F.col("payer_base").alias("payer_text"))


def resolve_payer_amount(spark: SparkSession, base_dir: str) -> DataFrame:
    return _burden_rows(spark, base_dir).select(*KEY, "doc_id", "amount_rule", "implied_amount")


def court_fees(spark: SparkSession, base_dir: str, text_dir: str | None = None,
               out_dir: str | None = None) -> DataFrame:
    """Court fees per judgment line, also written as pipe-delimited text.

    ``text_dir`` names crawled judgment files to read instead of the table;
    the results go to ``out_dir/table`` and ``out_dir/text``.
    """
    table, text = output_paths(spark, "court_fees", out_dir)
    fees = SK.materialize(FE.court_fees(Inputs(spark, base_dir, judgment_text=text_dir).judgments), table)
    SK.write_delimited(fees, text, court_fee_line_columns())
    return fees


def court_fee_line_columns() -> list:
    return ["doc_id",
            F.concat(F.lit("标的额-"), F.col("claim_amount").cast("string")),
            F.concat(F.lit("受理费-"), F.col("acceptance_fee").cast("string")),
            "burden_text", "cost_text", "payer_text"]


def write_by_source_file(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write each input file's court-fee rows to a folder of its own, in one
    job, and count the rows found in each folder."""
    fees = SK.materialize(FE.court_fees(Inputs(spark, base_dir).judgments), fresh_path(spark, "court_fees"))
    path = fresh_path(spark, "court_fees_by_file")
    SK.write_by_source_file(fees, path, SK.delimited_line(court_fee_line_columns()))
    written = spark.read.text(path, lineSep="\n")
    return written.groupBy("source_file").agg(F.count(F.lit(1)).alias("n_rows"))


def itemize_court_fees(spark: SparkSession, base_dir: str) -> DataFrame:
    """Preservation, announcement, appraisal and other costs named beside the acceptance fee."""
    return FE.itemized_costs(Inputs(spark, base_dir).judgments)


def fee_shares_by_payer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Who owes how much of the court costs: one row per payer of a judgment line."""
    return FE.fee_shares(FE.court_fees(Inputs(spark, base_dir).judgments))


# ---------------------------------------------------------------- reports --

def current_fees(inp: Inputs) -> DataFrame:
    """Fee rows of the current line of each doc_id (documents whose current
    line has no fee row give none)."""
    payload = ["acceptance_fee", "claim_amount", "amount_rule", "implied_amount", "has_fee_row"]
    lines = FE.fee_line_frame(inp.judgments).select(*KEY, "doc_id", *payload)
    return V.current_rows(lines, payload).where(F.col("has_fee_row"))


def fee_stats_by_court(spark: SparkSession, base_dir: str) -> DataFrame:
    """Acceptance fees and estimated claims per court."""
    inp = Inputs(spark, base_dir)
    rows = (current_fees(inp).select("doc_id", "acceptance_fee", "claim_amount")
            .join(inp.metadata_upsert.select("doc_id", "court"), "doc_id")
            .where(F.col("court").isNotNull() & F.col("acceptance_fee").isNotNull()))
    n = F.count(F.lit(1))
    return rows.groupBy("court").agg(
        n.alias("n_fee_cases"),
        F.sum("acceptance_fee").cast(TOTAL).alias("total_fee"),
        F.sum("claim_amount").cast(TOTAL).alias("total_claim"),
        F.max("acceptance_fee").alias("max_fee"),
        (F.sum("acceptance_fee").cast("double") / n).alias("avg_fee"),
        (F.sum("claim_amount").cast("double") / n).alias("avg_claim"))


def claim_band_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judgments per band of the fee schedule, empty bands included."""
    inp = Inputs(spark, base_dir)
    rows = current_fees(inp).where(F.col("acceptance_fee").isNotNull()).select(
        FE.fee_band(F.col("acceptance_fee")).alias("band"), "claim_amount")
    counts = rows.groupBy("band").agg(F.count(F.lit(1)).alias("n_cases"),
                                      F.sum("claim_amount").alias("total_claim"))
    bands = spark.createDataFrame(
        [(b, lo, hi) for b, lo, hi, _r, _base in R.FEE_BANDS],
        "band int, fee_from string, fee_to string")
    return (F.broadcast(bands).join(counts, "band", "left")
            .select("band", F.col("fee_from").cast("decimal(18,2)").alias("fee_from"),
                    F.col("fee_to").cast("decimal(18,2)").alias("fee_to"),
                    F.coalesce("n_cases", F.lit(0)).cast("long").alias("n_cases"),
                    F.coalesce(F.col("total_claim"), F.lit(0)).cast(TOTAL).alias("total_claim")))


def claim_amount_by_cause(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated amounts in dispute per cause of action."""
    inp = Inputs(spark, base_dir)
    fees = current_fees(inp).where(F.col("claim_amount").isNotNull()).select(*KEY, "claim_amount")
    parties = P.case_parties(inp.judgments, inp.taxonomy, inp.surnames, inp.companies).select(*KEY, "cause")
    rows = fees.join(parties, KEY)
    n = F.count(F.lit(1))
    return rows.groupBy("cause").agg(
        n.alias("n_cases"), F.sum("claim_amount").cast(TOTAL).alias("total_claim"),
        (F.sum("claim_amount").cast("double") / n).alias("avg_claim"),
        F.max("claim_amount").alias("max_claim"))


def payer_rule_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each payer-amount rule applies, per case type."""
    inp = Inputs(spark, base_dir)
    rows = (current_fees(inp).select("doc_id", "amount_rule", "implied_amount")
            .join(inp.metadata_upsert.select("doc_id", "case_type"), "doc_id", "left"))
    return rows.groupBy("case_type", "amount_rule").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.coalesce(F.sum("implied_amount"), F.lit(0)).cast(TOTAL).alias("total_implied"))


def approx_claim_quantiles_by_court(spark: SparkSession, base_dir: str) -> DataFrame:
    """Median, 90th and 99th percentile claim per court from a quantile
    sketch (rank error at most 1/1000 of the count)."""
    inp = Inputs(spark, base_dir)
    rows = (current_fees(inp).where(F.col("claim_amount").isNotNull()).select("doc_id", "claim_amount")
            .join(inp.metadata_upsert.select("doc_id", "court"), "doc_id")
            .where(F.col("court").isNotNull()))
    q = F.percentile_approx("claim_amount", [0.5, 0.9, 0.99], 1000)
    agg = rows.groupBy("court").agg(F.count(F.lit(1)).alias("n_claims"), q.alias("q"))
    return agg.select("court", "n_claims",
                      *[F.get("q", i).cast("decimal(18,2)").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
