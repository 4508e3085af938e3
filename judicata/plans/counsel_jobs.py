"""Court officer, lawyer and law-firm jobs and the reports built on them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from judicata.functions import rules as R
from judicata.functions.dates import parse_judgment_date
from judicata.operators import graph as G
from judicata.operators import headings as H
from judicata.operators import lawyers as L
from judicata.operators import officers as O
from judicata.operators import sequences as Q
from judicata.operators import versions as V
from judicata.plans.inputs import Inputs
from judicata.session import output_paths, stored
from judicata.sources import sinks as SK

KEY = ["source_file", "line_no"]


def extract_court_officers(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.extract_court_officers(Inputs(spark, base_dir).judgments)


def clean_officer_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.clean_officer_names(Inputs(spark, base_dir).judgments)


def collect_panels(spark: SparkSession, base_dir: str) -> DataFrame:
    return O.collect_panels(Inputs(spark, base_dir).judgments)


def assign_sides(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.assign_sides(Inputs(spark, base_dir).judgments)


def extract_counsel_mentions(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.extract_counsel_mentions(Inputs(spark, base_dir).judgments)


def normalize_law_firms(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.normalize_law_firms(Inputs(spark, base_dir).judgments)


def extract_lawyer_names(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.extract_lawyer_names(Inputs(spark, base_dir).judgments)


def dedupe_lawyers(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.dedupe_lawyers(Inputs(spark, base_dir).judgments)


def list_co_counsel(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.list_co_counsel(Inputs(spark, base_dir).judgments)


def list_opposing_counsel(spark: SparkSession, base_dir: str) -> DataFrame:
    return L.list_opposing_counsel(Inputs(spark, base_dir).judgments)


def lawyer_judge(spark: SparkSession, base_dir: str, text_dir: str | None = None,
                 out_dir: str | None = None) -> DataFrame:
    """One row per lawyer per judgment line with firm, panel and counsel lists,
    also written as text lines doc_id|lawyer|firm|title-name,…|lawyer-firm,…|lawyer-firm,…

    ``text_dir`` names crawled judgment files to read instead of the table;
    the results go to ``out_dir/table`` and ``out_dir/text``.
    """
    table, text = output_paths(spark, "lawyer_judge", out_dir)
    rows = SK.materialize(L.lawyer_judge(Inputs(spark, base_dir, judgment_text=text_dir).judgments), table)
    SK.write_lines(rows.select(SK.lawyer_judge_line(rows).alias("line")), text)
    return rows


# ------------------------------------------------------------ per document --

def _firm_docs(inp: Inputs) -> DataFrame:
    """Per current line: doc_id and the distinct firms of each side."""
    frame = L.lawyer_frame(inp.judgments)
    valid = F.filter("counsel", lambda x: x["firm"].isNotNull())

    def firms_of(side):
        return F.array_distinct(F.transform(F.filter(valid, lambda x: x["side"] == side), lambda x: x["firm"]))

    small = frame.select(*KEY, "doc_id",
                         F.transform(valid, lambda x: F.struct(x["side"].alias("side"), x["firm"].alias("firm")))
                         .alias("firm_mentions"),
                         firms_of(R.SIDE_CLAIMANT).alias("claimant_firms"),
                         firms_of(R.SIDE_RESPONDENT).alias("respondent_firms"))
    return V.current_rows(small, ["firm_mentions", "claimant_firms", "respondent_firms"])


def _firm_rows(inp: Inputs) -> DataFrame:
    """One row per valid firm mention of a current line: doc_id, side, firm."""
    return _firm_docs(inp).select("doc_id", F.explode_outer("firm_mentions").alias("m")).where(F.col("m").isNotNull()) \
        .select("doc_id", "m.side", "m.firm")


def _lawyer_docs(inp: Inputs, with_panel: bool = False) -> DataFrame:
    frame = L.lawyer_frame(inp.judgments, with_panel=with_panel)
    payload = ["lawyers"] + (["panel"] if with_panel else [])
    return V.current_rows(frame.select(*KEY, "doc_id", *payload), payload)


def _court_of(inp: Inputs) -> DataFrame:
    return inp.metadata_upsert.select("doc_id", "court").where(F.col("court").isNotNull())


def lawyer_caseload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judgments per lawyer and firm, by side."""
    inp = Inputs(spark, base_dir)
    rows = _lawyer_docs(inp).select("doc_id", F.explode_outer("lawyers").alias("l")).where(F.col("l").isNotNull()) \
        .select("doc_id", "l.lawyer", "l.firm", "l.side")
    return rows.groupBy("lawyer", "firm").agg(
        F.count_distinct("doc_id").alias("n_cases"),
        F.count_distinct(F.when(F.col("side") == R.SIDE_CLAIMANT, F.col("doc_id"))).alias("n_claimant_cases"),
        F.count_distinct(F.when(F.col("side") == R.SIDE_RESPONDENT, F.col("doc_id"))).alias("n_respondent_cases"))


def law_firm_caseload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judgments and mentions per normalised law firm, by side."""
    docs = _firm_docs(Inputs(spark, base_dir))
    firm = F.col("firm")
    rows = docs.select("*", F.explode_outer(F.array_distinct(F.transform("firm_mentions", lambda m: m["firm"])))
                       .alias("firm")).where(firm.isNotNull())
    # A document gives one row per firm, so plain sums count documents.
    return rows.groupBy("firm").agg(
        F.count(F.lit(1)).alias("n_cases"),
        F.sum(F.size(F.filter("firm_mentions", lambda m: m["firm"] == firm))).alias("n_mentions"),
        F.count_if(F.array_contains("claimant_firms", firm)).alias("n_claimant_cases"),
        F.count_if(F.array_contains("respondent_firms", firm)).alias("n_respondent_cases"))


def _firm_court_cases(inp: Inputs) -> DataFrame:
    return _firm_rows(inp).select("doc_id", "firm").distinct().join(_court_of(inp), "doc_id")


def law_firm_court_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each firm's share of the represented cases of each court."""
    rows = _firm_court_cases(Inputs(spark, base_dir))
    counts = rows.groupBy("court", "firm").agg(F.count(F.lit(1)).alias("n_cases"))
    represented = rows.groupBy("court").agg(F.count_distinct("doc_id").alias("n_represented"))
    return (counts.join(represented, "court")
            .select("court", "firm", "n_cases", (F.col("n_cases") / F.col("n_represented")).alias("share")))


def top_firms_per_court(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five law firms with the most cases at each court."""
    counts = law_firm_court_share(spark, base_dir)
    w = Window.partitionBy("court").orderBy(F.col("n_cases").desc(), F.col("firm"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= 5)
            .select("court", "rank", "firm", "n_cases"))


def approx_distinct_firms_by_court(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct law firms per court (HyperLogLog++, 1% error)."""
    rows = _firm_court_cases(Inputs(spark, base_dir))
    return rows.groupBy("court").agg(F.approx_count_distinct("firm", 0.01).alias("n_firms_approx"))


def _pairs(a: Column, b: Column, strict: bool) -> Column:
    """Distinct (firm_a, firm_b) structs pairing each firm of ``a`` with each of ``b``,
    within one document."""
    pairs = F.flatten(F.transform(a, lambda x: F.transform(b, lambda y: F.struct(
        F.least(x, y).alias("firm_a"), F.greatest(x, y).alias("firm_b")))))
    if strict:
        pairs = F.filter(pairs, lambda p: p["firm_a"] != p["firm_b"])
    return pairs


def opposing_firm_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often two firms meet on opposite sides of a judgment."""
    docs = _firm_docs(Inputs(spark, base_dir))
    pairs = F.array_distinct(_pairs(F.col("claimant_firms"), F.col("respondent_firms"), strict=False))
    return (docs.select("doc_id", F.explode_outer(pairs).alias("p")).where(F.col("p").isNotNull()).select("doc_id", "p.firm_a", "p.firm_b")
            .groupBy("firm_a", "firm_b").agg(F.count(F.lit(1)).alias("n_cases")))


def co_counsel_firm_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often two different firms act together on one side of a judgment."""
    docs = _firm_docs(Inputs(spark, base_dir))
    c, r = F.col("claimant_firms"), F.col("respondent_firms")
    pairs = F.array_distinct(F.concat(_pairs(c, c, strict=True), _pairs(r, r, strict=True)))
    return (docs.select("doc_id", F.explode_outer(pairs).alias("p")).where(F.col("p").isNotNull()).select("doc_id", "p.firm_a", "p.firm_b")
            .groupBy("firm_a", "firm_b").agg(F.count(F.lit(1)).alias("n_cases")))


def _dated_firm_cases(inp: Inputs) -> DataFrame:
    """(firm, doc_id, judgment_date) of current documents with a readable date."""
    dated = inp.metadata_upsert.select("doc_id", parse_judgment_date(F.col("date")).alias("judgment_date")) \
        .where(F.col("judgment_date").isNotNull())
    return _firm_rows(inp).select("firm", "doc_id").distinct().join(dated, "doc_id")


def firm_case_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each firm's cases in judgment-date order with the days since its previous case."""
    rows = _dated_firm_cases(Inputs(spark, base_dir))
    return Q.dated_sequence(rows, "firm", "doc_id", "judgment_date").select(
        "firm", "doc_id", "judgment_date", "seq", "prev_doc_id", "gap_days")


def firm_cases_last_90_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """At every case of a law firm, how many other cases it had in the 90 days before."""
    rows = stored(_dated_firm_cases(Inputs(spark, base_dir)), "firm_cases")
    before = stored(Q.trailing_counts(rows, "firm", "judgment_date", 90), "firm_days")
    return rows.join(before, ["firm", "judgment_date"]).select(
        "firm", "doc_id", "judgment_date", F.col("n_before").alias("n_cases_90d"))


def firm_network_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected networks of firms that appear together in judgments."""
    rows = _firm_rows(Inputs(spark, base_dir)).select("doc_id", F.col("firm").alias("node")).distinct()
    edges = G.star_edges(rows, "doc_id", "node")
    cc = G.connected_components(rows.select("node"), edges)
    return cc.select(F.col("node").alias("firm"), "component", "component_size")


def firm_network_components_by_court(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected networks of firms within each court; judgments of other courts link nothing."""
    inp = Inputs(spark, base_dir)
    courts = H.fill_missing_metadata(inp.judgments, inp.metadata_upsert).where("court is not null")
    rows = (_firm_rows(inp).join(courts.select("doc_id", "court"), "doc_id")
            .select("doc_id", F.struct("court", "firm").alias("node")).distinct())
    rows = stored(rows, "court_firms")
    cc = G.connected_components(rows.select("node"), G.star_edges(rows, "doc_id", "node"))
    return cc.select("node.court", "node.firm", F.col("component.firm").alias("component"), "component_size")


def firm_opposition_rank(spark: SparkSession, base_dir: str) -> DataFrame:
    """PageRank of firms in the weighted network of opposing firms."""
    pairs = opposing_firm_pairs(spark, base_dir).where(F.col("firm_a") != F.col("firm_b"))
    edges = pairs.select(F.col("firm_a").alias("a"), F.col("firm_b").alias("b"),
                         F.col("n_cases").cast("double").alias("w"))
    pr = G.pagerank(edges)
    return pr.select(F.col("node").alias("firm"), "rank", "degree")


def lawyer_network_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """Connected networks of lawyers linked as co-counsel or opposing counsel.

    A lawyer is identified by name and firm; every lawyer of a judgment is
    linked to every other (same side: co-counsel, other side: opposing).
    """
    inp = Inputs(spark, base_dir)
    rows = _lawyer_docs(inp).select("doc_id", F.explode_outer("lawyers").alias("l")).where(F.col("l").isNotNull()) \
        .select("doc_id", F.concat_ws("@", "l.lawyer", "l.firm").alias("node"), "l.lawyer", "l.firm")
    names = rows.select("node", "lawyer", "firm").distinct()
    members = rows.select("doc_id", "node").distinct()
    cc = G.connected_components(members.select("node"), G.star_edges(members, "doc_id", "node"))
    return cc.join(names, "node").select("lawyer", "firm", "component", "component_size")


def officer_caseload(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judgments per court officer name and title, per court."""
    inp = Inputs(spark, base_dir)
    frame = O.officer_frame(inp.judgments).select(*KEY, "doc_id", "panel")
    rows = V.current_rows(frame, ["panel"]).select("doc_id", F.explode_outer("panel").alias("o")).where(F.col("o").isNotNull()) \
        .select("doc_id", "o.title", "o.name").distinct()
    rows = rows.join(inp.metadata_upsert.select("doc_id", "court"), "doc_id", "left")
    return rows.groupBy("court", "title", "name").agg(F.count_distinct("doc_id").alias("n_cases"))


def officer_co_sitting_pairs(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often two officers (by name) sit on the same panel."""
    inp = Inputs(spark, base_dir)
    frame = O.officer_frame(inp.judgments).select(*KEY, "doc_id", "panel")
    docs = V.current_rows(frame, ["panel"]).select(
        "doc_id", F.array_distinct(F.transform("panel", lambda o: o["name"])).alias("names"))
    n = F.col("names")
    pairs = F.filter(F.flatten(F.transform(n, lambda x: F.transform(n, lambda y: F.struct(
        x.alias("officer_a"), y.alias("officer_b"))))), lambda p: p["officer_a"] < p["officer_b"])
    return (docs.select("doc_id", F.explode_outer(pairs).alias("p")).where(F.col("p").isNotNull()).select("p.officer_a", "p.officer_b")
            .groupBy("officer_a", "officer_b").agg(F.count(F.lit(1)).alias("n_cases")))


def presiding_judge_lawyer_encounters(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each lawyer appears before each presiding judge, per court."""
    inp = Inputs(spark, base_dir)
    docs = _lawyer_docs(inp, with_panel=True).select(
        "doc_id", "lawyers",
        F.array_distinct(F.transform(F.filter("panel", lambda o: o["title"] == "审判长"),
                                     lambda o: o["name"])).alias("judges"))
    rows = (docs.select("doc_id", F.explode_outer("judges").alias("presiding_judge"), "lawyers")
            .where(F.col("presiding_judge").isNotNull())
            .select("doc_id", "presiding_judge", F.explode_outer("lawyers").alias("l")).where(F.col("l").isNotNull())
            .select("doc_id", "presiding_judge", "l.lawyer", "l.firm"))
    rows = rows.join(inp.metadata_upsert.select("doc_id", "court"), "doc_id", "left")
    return rows.groupBy("court", "presiding_judge", "lawyer", "firm").agg(
        F.count_distinct("doc_id").alias("n_cases"))
