"""Party and cause-of-action jobs and the reports built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from judicata.functions import rules as R
from judicata.functions import text as T
from judicata.functions.dates import crawl_date
from judicata.operators import documents as D
from judicata.operators import masking as MK
from judicata.operators import parties as P
from judicata.operators import versions as V
from judicata.operators.sketches import add_daily_sketches, distinct_by_period
from judicata.operators.spelling import one_edit_pairs
from judicata.plans.inputs import Inputs
from judicata.session import fresh_path, output_paths, stored
from judicata.sources import sinks as SK

KEY = ["source_file", "line_no"]


def extract_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = P.mention_rows(P.party_frame(Inputs(spark, base_dir).judgments))
    return rows.select(*KEY, "doc_id", "sentence_no", "role", "segment")


def clean_party_names(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = P.mention_rows(P.party_frame(Inputs(spark, base_dir).judgments))
    return rows.select(*KEY, "doc_id", "sentence_no", "role", "split_name", "pre_name", "name")


def filter_party_names(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = P.mention_rows(P.party_frame(Inputs(spark, base_dir).judgments))
    return rows.where(F.col("keep")).select(*KEY, "doc_id", "sentence_no", "role", "name")


def classify_parties(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    rows = P.mention_rows(P.party_frame(inp.judgments)).where(F.col("keep")) \
        .select(*KEY, "doc_id", "sentence_no", "role", "name")
    return P.classify_party_rows(rows, inp.surnames, inp.companies)


def _phrases(inp: Inputs) -> DataFrame:
    frame = P.party_frame(inp.judgments)
    return T.where_once(frame.select(*KEY, "doc_id", "anchor_no", "phrase"),
                        F.col("anchor_no").isNotNull()).drop("anchor_no")


def extract_cause_phrase(spark: SparkSession, base_dir: str) -> DataFrame:
    return _phrases(Inputs(spark, base_dir))


def match_cause(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    return P.match_cause(_phrases(inp), inp.taxonomy).select(*KEY, "doc_id", "phrase", "cause", "cause_level")


def _case_parties(inp: Inputs) -> DataFrame:
    return P.case_party_rows(inp.judgments, inp.taxonomy, inp.surnames, inp.companies)


def case_parties(spark: SparkSession, base_dir: str, text_dir: str | None = None,
                 out_dir: str | None = None, dictionary_dir: str | None = None) -> DataFrame:
    """Typed parties and cause per judgment line, also written as text lines
    doc_id|cause|role-name-party_type,...

    ``text_dir`` names crawled judgment files to read instead of the table,
    ``dictionary_dir`` a folder of dictionary files; the results go to ``out_dir/table`` and ``out_dir/text``.
    """
    table, text = output_paths(spark, "case_parties", out_dir)
    out = SK.materialize(_case_parties(Inputs(spark, base_dir, judgment_text=text_dir, dictionary_text=dictionary_dir)).drop("cause_level"), table)
    party_text = F.array_join(F.transform("parties", lambda p: F.concat_ws(
        "-", p["role"], p["name"], p["party_type"])), ",")
    SK.write_delimited(out, text, ["doc_id", "cause", party_text])
    return out


# ---------------------------------------------------------------- reports --

def current_case_parties(inp: Inputs) -> DataFrame:
    """case_parties of the current line of each doc_id."""
    return V.current_rows(_case_parties(inp), ["cause", "cause_level", "parties"])


def current_causes(inp: Inputs) -> DataFrame:
    """doc_id, cause and cause_level of the current line of each doc_id; parties are not typed for it."""
    phrase = F.when(F.col("n_sentences") >= R.MIN_SENTENCES_FOR_PARTIES, F.col("phrase")).alias("phrase")
    lines = P.party_frame(inp.judgments).select(*KEY, "doc_id", phrase)
    return P.match_cause(V.current_rows(lines, ["phrase"]).select("doc_id", "phrase"), inp.taxonomy)


def cause_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judgments per matched cause (current lines only)."""
    rows = current_causes(Inputs(spark, base_dir))
    return rows.groupBy("cause").agg(F.count(F.lit(1)).alias("n_cases"))


def cause_ancestors(cause_lines: DataFrame) -> DataFrame:
    """(level, cause, anc_level, ancestor) pairs of the taxonomy, self included."""
    fields = F.split(F.col("line"), "\\|", -1)
    lvl = cause_lines.select(F.slice(fields, 3, 4).alias("names"))
    pairs = lvl.select(F.posexplode("names").alias("p", "cause"), "names") \
        .where(F.col("cause") != "") \
        .select((F.col("p") + 1).alias("level"), "cause",
                F.posexplode_outer(F.slice("names", 1, F.col("p") + 1)).alias("q", "ancestor")).where(F.col("ancestor").isNotNull()) \
        .where(F.col("ancestor") != "")
    return pairs.select(F.col("level").cast("int"), "cause",
                        (F.col("q") + 1).cast("int").alias("anc_level"), "ancestor").distinct()


def cause_level_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case counts rolled up the taxonomy: each name counts its descendants' cases."""
    inp = Inputs(spark, base_dir)
    matched = current_causes(inp).where(F.col("cause").isNotNull()) \
        .select("doc_id", "cause", "cause_level")
    anc = cause_ancestors(inp.cause_lines)
    hits = matched.join(anc, (matched["cause"] == anc["cause"]) & (matched["cause_level"] == anc["level"])) \
        .select("doc_id", F.col("anc_level").alias("level"), F.col("ancestor").alias("cause"))
    counts = hits.groupBy("level", "cause").agg(F.count_distinct("doc_id").alias("n_cases"))
    return (inp.taxonomy.join(counts, ["level", "cause"], "left")
            .select("level", "cause", F.coalesce("n_cases", F.lit(0)).alias("n_cases")))


def _with_court(inp: Inputs, rows: DataFrame) -> DataFrame:
    return rows.join(inp.metadata_upsert.select("doc_id", "court"), "doc_id") \
        .where(F.col("court").isNotNull())


def top_causes_per_court(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five most frequent causes at each court."""
    inp = Inputs(spark, base_dir)
    rows = _with_court(inp, current_causes(inp).select("doc_id", "cause")).where(
        F.col("cause").isNotNull())
    counts = rows.groupBy("court", "cause").agg(F.count(F.lit(1)).alias("n_cases"))
    w = Window.partitionBy("court").orderBy(F.col("n_cases").desc(), F.col("cause"))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= 5)
            .select("court", "rank", "cause", "n_cases"))


def _party_entries(inp: Inputs) -> DataFrame:
    return current_case_parties(inp).select("doc_id", "cause", F.explode_outer("parties").alias("p")).where(F.col("p").isNotNull()) \
        .select("doc_id", "cause", "p.role", "p.name", "p.party_type")


def party_type_counts_by_role(spark: SparkSession, base_dir: str) -> DataFrame:
    rows = _party_entries(Inputs(spark, base_dir))
    return rows.groupBy("role", "party_type").agg(F.count(F.lit(1)).alias("n_mentions"),
                                                  F.count_distinct("doc_id").alias("n_cases"))


def frequent_litigants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Party names found in two or more judgments, with their roles."""
    rows = _party_entries(Inputs(spark, base_dir))
    agg = rows.groupBy("name", "party_type").agg(
        F.count_distinct("doc_id").alias("n_cases"), F.count(F.lit(1)).alias("n_mentions"),
        F.array_sort(F.collect_set("role")).alias("roles"))
    return agg.where(F.col("n_cases") >= 2)


def government_party_share_by_court(spark: SparkSession, base_dir: str) -> DataFrame:
    inp = Inputs(spark, base_dir)
    per_doc = current_case_parties(inp).select(
        "doc_id", F.exists("parties", lambda p: p["party_type"] == R.PARTY_TYPE_GOVERNMENT).alias("gov"))
    rows = _with_court(inp, per_doc)
    return rows.groupBy("court").agg(
        F.count(F.lit(1)).alias("n_cases"), F.count_if("gov").alias("n_government")) \
        .withColumn("share", F.col("n_government") / F.col("n_cases"))


def approx_distinct_litigants_by_cause(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct party names per cause (HyperLogLog++, 1% error)."""
    rows = _party_entries(Inputs(spark, base_dir)).where(F.col("cause").isNotNull())
    return rows.groupBy("cause").agg(F.approx_count_distinct("name", 0.01).alias("n_names_approx"))


def misspelt_organisation_names(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pairs of organisation names one character apart, with the number of judgments of each."""
    rows = _party_entries(Inputs(spark, base_dir)).where(F.col("party_type") != R.PARTY_TYPE_PERSON)
    names = stored(rows.groupBy("name").agg(F.count_distinct("doc_id").alias("n_cases")), "organisations")
    pairs = one_edit_pairs(names.select("name"))
    a = names.select(F.col("name").alias("name_a"), F.col("n_cases").alias("n_cases_a"))
    b = names.select(F.col("name").alias("name_b"), F.col("n_cases").alias("n_cases_b"))
    return pairs.join(a, "name_a").join(b, "name_b").select("name_a", "name_b", "n_cases_a", "n_cases_b")


def distinct_litigants_by_period(spark: SparkSession, base_dir: str, sketch_dir: str | None = None) -> DataFrame:
    """Estimated number of different party names in every period of crawl months.

    The names of each crawl day are kept as a small summary in ``sketch_dir``,
    and every period is answered from the summaries alone.
    """
    path = sketch_dir or fresh_path(spark, "litigant_sketches")
    day = crawl_date(F.col("source_file")).alias("crawl_date")
    names = _case_parties(Inputs(spark, base_dir)).select(day, F.explode_outer("parties.name").alias("name"))
    add_daily_sketches(names, path, "crawl_date", "name")
    return distinct_by_period(spark, path).withColumnRenamed("n_distinct", "n_names_approx")


def compare_causes_with_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """How often each cause found in a text meets each cause named in the metadata title, and whether they agree.

    They agree when one name contains the other, or when there is none on
    either side.  Judgments without metadata are left out.
    """
    inp = Inputs(spark, base_dir)
    titles = P.causes_in_titles(inp.metadata_upsert.select("doc_id", "title"), inp.taxonomy)
    pairs = current_causes(inp).select("doc_id", "cause").join(titles, "doc_id")
    a, b = F.col("title_cause"), F.col("cause")
    agree = F.coalesce(F.contains(a, b) | F.contains(b, a), a.isNull() & b.isNull())
    return (pairs.groupBy("title_cause", "cause").agg(F.count(F.lit(1)).alias("n_cases"))
            .select("title_cause", "cause", "n_cases", agree.alias("agree")))


def publish_masked_judgments(spark: SparkSession, base_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every current judgment's text with the names of its private individuals masked.

    Only the surname stays of a name, wherever the name occurs in the text.
    The texts are also written as lines doc_id|text to ``out_dir/text``.
    """
    inp = Inputs(spark, base_dir)
    table, text = output_paths(spark, "masked_judgments", out_dir)
    masks = MK.name_masks(current_case_parties(inp), inp.surnames)
    out = SK.materialize(MK.mask_names(D.with_text(inp.judgments), masks), table)
    SK.write_delimited(out, text, ["doc_id", "text"])
    return out
