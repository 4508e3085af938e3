"""One wide row per judgment: metadata, parties and cause, fees, lawyers, panel.

All extractors run in one pass over each judgment line (one projection),
so the corpus is scanned and split into sentences once.  Each line is then
exploded into its party candidates plus one row with the cause phrase and
the other per-line results; dictionary and taxonomy joins run on those
small rows, one regroup gathers them per line, and the metadata joins on
doc_id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from judicata.functions import rules as R
from judicata.functions import text as T
from judicata.functions.dates import crawl_date
from judicata.operators import documents as D
from judicata.operators import fees as FE
from judicata.operators import lawyers as L
from judicata.operators import officers as O
from judicata.operators import parties as P
from judicata.operators import versions as V
from judicata.plans.inputs import Inputs

KEY = ["source_file", "line_no"]
LINE_RESULTS = ["cause", "cause_level", "parties", "fees", "lawyers", "panel"]


def profile_lines(judgments: DataFrame, taxonomy: DataFrame, surnames: DataFrame, companies: DataFrame) -> DataFrame:
    """One row per judgment line with its cause, parties, fees, lawyers and panel."""
    docs = D.with_preamble(D.with_sentences(judgments))
    docs = P.with_cause_phrase(P.with_party_mentions(docs))
    docs = O.with_officers(docs)
    docs = L.with_counsel(docs)
    docs = FE.find_fee_sentence(docs)
    fee, _found = FE.acceptance_fee(F.col("fee_sentence"))
    docs = docs.withColumn("acceptance_fee", F.when(F.col("fee_sentence").isNotNull(), fee))
    docs = docs.withColumn("burden_text", FE.burden_text(F.col("fee_sentence")))
    docs = docs.withColumn("has_fee", F.length("burden_text") > R.MIN_BURDEN_CHARS_EXCLUSIVE)
    docs = FE.trim_boilerplate(docs, "burden_text", "trimmed")
    cost, payer = FE.split_cost_payer(F.col("trimmed"))
    docs = docs.withColumn("cost_text", cost).withColumn("payer_base", payer)
    rule, amount = FE.resolve_payer(F.col("acceptance_fee"), F.col("cost_text"), F.col("payer_base"))
    payer_text = F.when(amount.isNotNull(), F.concat(F.col("payer_base"), amount.cast("string"), F.lit("元"))) \
        .otherwise(F.col("payer_base"))
    fees = F.when(F.col("has_fee"), F.struct(
        FE.claim_amount(F.col("acceptance_fee")).alias("claim_amount"),
        F.col("acceptance_fee").alias("acceptance_fee"), F.col("burden_text").alias("burden_text"),
        F.col("cost_text").alias("cost_text"), payer_text.alias("payer_text"),
        rule.alias("amount_rule")))
    lawyers = F.transform("lawyers", lambda y: F.struct(
        y["lawyer"].alias("lawyer"), y["firm"].alias("firm"), y["side"].alias("side")))
    docs = T.fence(docs.select(*KEY, "doc_id", "n_sentences", "mentions", "phrase", fees.alias("fees"),
                               lawyers.alias("lawyers_out"), "panel"))
    rows = P.line_entries(docs, extra={"fees": F.col("fees"), "lawyers": F.col("lawyers_out"),
                                       "panel": F.col("panel")})
    typed = P.with_cause_candidates(P.classify_party_rows(rows, surnames, companies), taxonomy)
    return P.gather_lines(typed, extra_cols=("fees", "lawyers", "panel"))


def case_profile_frame(judgments: DataFrame, metadata_upsert: DataFrame,
                       taxonomy: DataFrame, surnames: DataFrame, companies: DataFrame) -> DataFrame:
    lines = V.current_rows(profile_lines(judgments, taxonomy, surnames, companies), LINE_RESULTS)
    return with_metadata(lines, metadata_upsert).drop("refreshed_on")


def with_metadata(lines: DataFrame, metadata_upsert: DataFrame) -> DataFrame:
    """The profile of each document from its current line's results and its current metadata, if any.

    ``refreshed_on`` is the later of the crawl dates of the two.
    """
    meta = metadata_upsert.select("doc_id", *V.METADATA_VALUES, F.col("source_file").alias("metadata_file"))
    return lines.join(meta, "doc_id", "left").select(
        "doc_id", *KEY, *V.METADATA_VALUES, "cause", "cause_level", "parties",
        "fees.claim_amount", "fees.acceptance_fee", "fees.burden_text", "fees.cost_text",
        "fees.payer_text", "fees.amount_rule",
        F.coalesce("lawyers", F.array().cast("array<struct<lawyer:string,firm:string,side:string>>")).alias("lawyers"),
        F.coalesce("panel", F.array().cast(O.PANEL_TYPE)).alias("panel"),
        F.greatest(crawl_date(F.col("source_file")), crawl_date(F.col("metadata_file"))).alias("refreshed_on"))


def case_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per judgment (its current line) with everything extracted."""
    inp = Inputs(spark, base_dir)
    return case_profile_frame(inp.judgments, inp.metadata_upsert, inp.taxonomy, inp.surnames, inp.companies)


def extraction_coverage_by_batch(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per crawl batch, how many judgment lines yield a cause, parties, lawyers, a panel and fees.

    Older versions and repeated lines count too, since this measures extraction.
    """
    inp = Inputs(spark, base_dir)
    lines = profile_lines(inp.judgments, inp.taxonomy, inp.surnames, inp.companies)
    found = {"n_cause": F.col("cause").isNotNull(), "n_fees": F.col("fees").isNotNull(),
             **{f"n_{c}": F.coalesce(F.size(c) > 0, F.lit(False)) for c in ("parties", "lawyers", "panel")}}
    rows = lines.select(crawl_date(F.col("source_file")).alias("crawl_date"), *[c.alias(n) for n, c in found.items()])
    nothing = ~(F.col("n_cause") | F.col("n_parties") | F.col("n_lawyers") | F.col("n_panel") | F.col("n_fees"))
    return rows.groupBy("crawl_date").agg(
        F.count(F.lit(1)).alias("n_judgments"),
        *[F.count_if(n).alias(n) for n in ("n_cause", "n_parties", "n_lawyers", "n_panel", "n_fees")],
        F.count_if(nothing).alias("n_nothing"))
