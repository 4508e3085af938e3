"""Reports against SQL and brute force over the extraction tables.

Spark computes the extraction tables once (firm mentions, parties, fees,
current keys, metadata); DuckDB computes each report from them with SQL
written from the report's definition, and the Spark report must match.
Approximate reports are checked against their error bounds, graph reports
against union-find and power iteration.
"""

from __future__ import annotations

import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from judicata.operators import fees as FE
from judicata.operators import lawyers as L
from judicata.operators import officers as O
from judicata.operators import parties as P
from judicata.plans import counsel_jobs as C
from judicata.plans import fee_jobs as FJ
from judicata.plans import party_jobs as PJ
from judicata.plans.inputs import Inputs
from judicata.plans.oracles import _parsed_date
from tests.compare import diff, duck_rows, spark_rows
from tests.test_properties import union_find


@pytest.fixture(scope="module")
def base(spark, sf001):
    inp = Inputs(spark, sf001)
    con = duckdb.connect()

    def put(name, df):
        pdf = df.toPandas()
        con.register(name + "_pdf", pdf)
        con.execute(f"CREATE TABLE {name} AS SELECT * FROM {name}_pdf")

    put("keys", inp.current_keys)
    put("upsert", inp.metadata_upsert.select("doc_id", "court", "case_type", "date"))
    put("firms", L.normalize_law_firms(inp.judgments))
    lines = P.case_party_rows(inp.judgments, inp.taxonomy, inp.surnames, inp.companies)
    put("lines", lines.select("source_file", "line_no", "doc_id", "cause", "cause_level"))
    put("parties", lines.select("source_file", "line_no", "doc_id", "cause", F.explode("parties").alias("p"))
        .select("source_file", "line_no", "doc_id", "cause", "p.role", "p.name", "p.party_type"))
    put("fees", FE.court_fee_rows(inp.judgments).select(
        "source_file", "line_no", "doc_id", F.col("acceptance_fee").cast("string").alias("fee_s"),
        F.col("claim_amount").cast("string").alias("claim_s"), "amount_rule",
        F.col("implied_amount").cast("string").alias("implied_s")))
    put("lawyers", L.dedupe_lawyers(inp.judgments))
    put("officers", O.collect_panels(inp.judgments).select("source_file", "line_no", "doc_id", F.explode("panel").alias("o"))
        .select("source_file", "line_no", "doc_id", "o.title", "o.name"))
    con.execute("CREATE VIEW cur_lawyers AS SELECT l.* FROM lawyers l JOIN keys k USING (source_file, line_no)")
    con.execute("CREATE VIEW cur_officers AS SELECT o.* FROM officers o JOIN keys k USING (source_file, line_no)")
    con.execute("CREATE TABLE taxonomy AS SELECT * FROM read_parquet('%s/cause_lines.parquet')" % sf001)
    con.execute("""CREATE VIEW cur_firms AS SELECT f.* FROM firms f JOIN keys k USING (source_file, line_no)""")
    con.execute("""CREATE VIEW cur_lines AS SELECT l.* FROM lines l JOIN keys k USING (source_file, line_no)""")
    con.execute("""CREATE VIEW cur_parties AS SELECT p.* FROM parties p JOIN keys k USING (source_file, line_no)""")
    con.execute("""CREATE VIEW cur_fees AS SELECT f.source_file, f.line_no, f.doc_id,
                   CAST(fee_s AS DECIMAL(18,2)) AS fee, CAST(claim_s AS DECIMAL(18,2)) AS claim, amount_rule,
                   CAST(implied_s AS DECIMAL(18,2)) AS implied
                   FROM fees f JOIN keys k USING (source_file, line_no)""")
    return con


SQL = {
    "lawyer_caseload": """
        SELECT lawyer, firm, count(DISTINCT doc_id) AS n_cases,
               count(DISTINCT CASE WHEN side = 'claimant' THEN doc_id END) AS n_claimant_cases,
               count(DISTINCT CASE WHEN side = 'respondent' THEN doc_id END) AS n_respondent_cases
        FROM cur_lawyers GROUP BY lawyer, firm""",
    "officer_caseload": """
        SELECT u.court, o.title, o.name, count(DISTINCT o.doc_id) AS n_cases
        FROM cur_officers o LEFT JOIN upsert u USING (doc_id) GROUP BY ALL""",
    "officer_co_sitting_pairs": """
        SELECT a.name AS officer_a, b.name AS officer_b, count(DISTINCT a.doc_id) AS n_cases
        FROM cur_officers a JOIN cur_officers b ON a.doc_id = b.doc_id AND a.name < b.name GROUP BY ALL""",
    "presiding_judge_lawyer_encounters": """
        SELECT u.court, o.name AS presiding_judge, l.lawyer, l.firm, count(DISTINCT o.doc_id) AS n_cases
        FROM cur_officers o JOIN cur_lawyers l USING (doc_id) LEFT JOIN upsert u USING (doc_id)
        WHERE o.title = '审判长' GROUP BY ALL""",
    "law_firm_caseload": """
        SELECT firm, count(DISTINCT doc_id) AS n_cases, count(*) AS n_mentions,
               count(DISTINCT CASE WHEN side = 'claimant' THEN doc_id END) AS n_claimant_cases,
               count(DISTINCT CASE WHEN side = 'respondent' THEN doc_id END) AS n_respondent_cases
        FROM cur_firms GROUP BY firm""",
    "law_firm_court_share": """
        WITH fc AS (SELECT DISTINCT f.doc_id, f.firm, u.court FROM cur_firms f JOIN upsert u USING (doc_id)
                    WHERE u.court IS NOT NULL),
             rep AS (SELECT court, count(DISTINCT doc_id) AS n FROM fc GROUP BY court)
        SELECT court, firm, count(*) AS n_cases, count(*) / any_value(rep.n) AS share
        FROM fc JOIN rep USING (court) GROUP BY court, firm""",
    "opposing_firm_pairs": """
        WITH c AS (SELECT DISTINCT doc_id, firm FROM cur_firms WHERE side = 'claimant'),
             r AS (SELECT DISTINCT doc_id, firm FROM cur_firms WHERE side = 'respondent')
        SELECT least(c.firm, r.firm) AS firm_a, greatest(c.firm, r.firm) AS firm_b,
               count(DISTINCT c.doc_id) AS n_cases
        FROM c JOIN r USING (doc_id) GROUP BY ALL""",
    "co_counsel_firm_pairs": """
        WITH s AS (SELECT DISTINCT doc_id, side, firm FROM cur_firms)
        SELECT a.firm AS firm_a, b.firm AS firm_b, count(DISTINCT a.doc_id) AS n_cases
        FROM s a JOIN s b ON a.doc_id = b.doc_id AND a.side = b.side AND a.firm < b.firm GROUP BY ALL""",
    "firm_case_gaps": f"""
        WITH d AS (SELECT DISTINCT f.firm, f.doc_id, {_parsed_date('u.date')} AS judgment_date
                   FROM cur_firms f JOIN upsert u USING (doc_id)),
             o AS (SELECT *, row_number() OVER (PARTITION BY firm ORDER BY judgment_date, doc_id) AS seq,
                          lag(doc_id) OVER (PARTITION BY firm ORDER BY judgment_date, doc_id) AS prev_doc_id,
                          lag(judgment_date) OVER (PARTITION BY firm ORDER BY judgment_date, doc_id) AS prev_date
                   FROM d WHERE judgment_date IS NOT NULL)
        SELECT firm, doc_id, judgment_date, CAST(seq AS INTEGER) AS seq, prev_doc_id,
               CAST(date_diff('day', prev_date, judgment_date) AS INTEGER) AS gap_days FROM o""",
    "cause_counts": "SELECT cause, count(*) AS n_cases FROM cur_lines GROUP BY cause",
    "top_causes_per_court": """
        SELECT court, CAST(rank AS INTEGER) AS rank, cause, n_cases FROM (
          SELECT court, cause, n_cases, row_number() OVER (PARTITION BY court ORDER BY n_cases DESC, cause) AS rank
          FROM (SELECT u.court, l.cause, count(*) AS n_cases FROM cur_lines l JOIN upsert u USING (doc_id)
                WHERE u.court IS NOT NULL AND l.cause IS NOT NULL GROUP BY ALL))
        WHERE rank <= 5""",
    "party_type_counts_by_role": """
        SELECT role, party_type, count(*) AS n_mentions, count(DISTINCT doc_id) AS n_cases
        FROM cur_parties GROUP BY ALL""",
    "frequent_litigants": """
        SELECT name, party_type, count(DISTINCT doc_id) AS n_cases, count(*) AS n_mentions,
               list_sort(list(DISTINCT role)) AS roles
        FROM cur_parties GROUP BY name, party_type HAVING count(DISTINCT doc_id) >= 2""",
    "government_party_share_by_court": """
        WITH g AS (SELECT l.doc_id, u.court,
                          EXISTS (SELECT 1 FROM cur_parties p WHERE p.source_file = l.source_file
                                  AND p.line_no = l.line_no AND p.party_type = '政府') AS gov
                   FROM cur_lines l JOIN upsert u USING (doc_id) WHERE u.court IS NOT NULL)
        SELECT court, count(*) AS n_cases, count(*) FILTER (WHERE gov) AS n_government,
               count(*) FILTER (WHERE gov) / count(*) AS share FROM g GROUP BY court""",
    "fee_stats_by_court": """
        SELECT u.court, count(*) AS n_fee_cases, CAST(sum(fee) AS DECIMAL(28,2)) AS total_fee,
               CAST(sum(claim) AS DECIMAL(28,2)) AS total_claim, max(fee) AS max_fee,
               CAST(sum(fee) AS DOUBLE) / count(*) AS avg_fee, CAST(sum(claim) AS DOUBLE) / count(*) AS avg_claim
        FROM cur_fees f JOIN upsert u USING (doc_id)
        WHERE u.court IS NOT NULL AND fee IS NOT NULL GROUP BY u.court""",
    "claim_band_counts": """
        WITH b AS (SELECT * FROM (VALUES (1, NULL, 50), (2, 50, 2300), (3, 2300, 4300), (4, 4300, 8800),
                                         (5, 8800, 13800), (6, 13800, 22800), (7, 22800, 46800),
                                         (8, 46800, 81800), (9, 81800, 141800), (10, 141800, NULL))
                   AS t(band, lo, hi))
        SELECT b.band, CAST(b.lo AS DECIMAL(18,2)) AS fee_from, CAST(b.hi AS DECIMAL(18,2)) AS fee_to,
               count(f.fee) AS n_cases, CAST(coalesce(sum(f.claim), 0) AS DECIMAL(28,2)) AS total_claim
        FROM b LEFT JOIN cur_fees f ON f.fee IS NOT NULL AND (b.lo IS NULL OR f.fee > b.lo)
                                   AND (b.hi IS NULL OR f.fee <= b.hi)
        GROUP BY ALL""",
    "claim_amount_by_cause": """
        SELECT l.cause, count(*) AS n_cases, CAST(sum(f.claim) AS DECIMAL(28,2)) AS total_claim,
               CAST(sum(f.claim) AS DOUBLE) / count(*) AS avg_claim, max(f.claim) AS max_claim
        FROM cur_fees f JOIN lines l USING (source_file, line_no) WHERE f.claim IS NOT NULL GROUP BY l.cause""",
    "payer_rule_mix": """
        SELECT u.case_type, f.amount_rule, count(*) AS n_cases,
               CAST(coalesce(sum(f.implied), 0) AS DECIMAL(28,2)) AS total_implied
        FROM cur_fees f LEFT JOIN upsert u USING (doc_id) GROUP BY ALL""",
    "cause_level_rollup": """
        WITH f AS (SELECT string_split(line, '|') AS x FROM taxonomy),
             names AS (SELECT x[3] AS n1, x[4] AS n2, x[5] AS n3, x[6] AS n4 FROM f),
             pairs AS (
               SELECT DISTINCT * FROM (
                 SELECT 1 AS level, n1 AS cause, 1 AS k, n1 AS anc FROM names UNION ALL
                 SELECT 2, n2, 1, n1 FROM names UNION ALL SELECT 2, n2, 2, n2 FROM names UNION ALL
                 SELECT 3, n3, 1, n1 FROM names UNION ALL SELECT 3, n3, 2, n2 FROM names UNION ALL
                 SELECT 3, n3, 3, n3 FROM names UNION ALL
                 SELECT 4, n4, 1, n1 FROM names UNION ALL SELECT 4, n4, 2, n2 FROM names UNION ALL
                 SELECT 4, n4, 3, n3 FROM names UNION ALL SELECT 4, n4, 4, n4 FROM names)
               WHERE cause IS NOT NULL AND cause <> '' AND anc IS NOT NULL AND anc <> ''),
             tax AS (SELECT DISTINCT level, cause FROM pairs),
             hits AS (SELECT p.k AS level, p.anc AS cause, count(DISTINCT l.doc_id) AS n
                      FROM cur_lines l JOIN pairs p ON p.cause = l.cause AND p.level = l.cause_level
                      GROUP BY ALL)
        SELECT CAST(t.level AS INTEGER) AS level, t.cause, coalesce(h.n, 0) AS n_cases
        FROM tax t LEFT JOIN hits h USING (level, cause)""",
}

SPARK = {
    "lawyer_caseload": C.lawyer_caseload, "officer_caseload": C.officer_caseload,
    "officer_co_sitting_pairs": C.officer_co_sitting_pairs,
    "presiding_judge_lawyer_encounters": C.presiding_judge_lawyer_encounters,
    "law_firm_caseload": C.law_firm_caseload, "law_firm_court_share": C.law_firm_court_share,
    "opposing_firm_pairs": C.opposing_firm_pairs, "co_counsel_firm_pairs": C.co_counsel_firm_pairs,
    "firm_case_gaps": C.firm_case_gaps, "cause_counts": PJ.cause_counts,
    "top_causes_per_court": PJ.top_causes_per_court, "party_type_counts_by_role": PJ.party_type_counts_by_role,
    "frequent_litigants": PJ.frequent_litigants,
    "government_party_share_by_court": PJ.government_party_share_by_court,
    "fee_stats_by_court": FJ.fee_stats_by_court, "claim_band_counts": FJ.claim_band_counts,
    "claim_amount_by_cause": FJ.claim_amount_by_cause, "payer_rule_mix": FJ.payer_rule_mix,
    "cause_level_rollup": PJ.cause_level_rollup,
}


@pytest.mark.parametrize("name", sorted(SQL))
def test_report_matches_sql(spark, sf001, base, name):
    got = spark_rows(SPARK[name](spark, sf001))
    want = duck_rows(base, SQL[name])
    assert sum(want.values()) > 0
    a, b = diff(got, want)
    assert got == want, f"only in Spark: {a}\nonly in SQL: {b}"


def test_top_firms_are_the_top_of_the_shares(spark, sf001):
    shares = C.law_firm_court_share(spark, sf001).collect()
    top = {(r.court, r.rank): (r.firm, r.n_cases) for r in C.top_firms_per_court(spark, sf001).collect()}
    by_court = {}
    for r in shares:
        by_court.setdefault(r.court, []).append((-r.n_cases, r.firm))
    want = {}
    for court, xs in by_court.items():
        for i, (neg, firm) in enumerate(sorted(xs)[:5]):
            want[(court, i + 1)] = (firm, -neg)
    assert top == want


def test_approx_distinct_within_bounds(spark, sf001, base):
    exact = dict(base.execute("""SELECT u.court, count(DISTINCT f.firm) FROM cur_firms f JOIN upsert u USING (doc_id)
                                 WHERE u.court IS NOT NULL GROUP BY 1""").fetchall())
    got = {r.court: r.n_firms_approx for r in C.approx_distinct_firms_by_court(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)
    exact = dict(base.execute("""SELECT cause, count(DISTINCT name) FROM cur_parties WHERE cause IS NOT NULL
                                 GROUP BY 1""").fetchall())
    got = {r.cause: r.n_names_approx for r in PJ.approx_distinct_litigants_by_cause(spark, sf001).collect()}
    assert set(got) == set(exact)
    for k, n in exact.items():
        assert abs(got[k] - n) <= (1 if n < 20 else 0.05 * n)


def test_approx_quantiles_within_bounds(spark, sf001, base):
    rows = base.execute("""SELECT u.court, f.claim FROM cur_fees f JOIN upsert u USING (doc_id)
                           WHERE u.court IS NOT NULL AND f.claim IS NOT NULL""").fetchall()
    by_court = {}
    for court, claim in rows:
        by_court.setdefault(court, []).append(claim)
    got = {r.court: r for r in FJ.approx_claim_quantiles_by_court(spark, sf001).collect()}
    assert set(got) == set(by_court)
    for court, vals in by_court.items():
        vals.sort()
        n = len(vals)
        r = got[court]
        assert r.n_claims == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            target = math.ceil(q * n)
            slack = math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and any(abs(k - target) <= slack for k in range(ranks[0], ranks[-1] + 1))


def test_firm_networks_match_union_find(spark, sf001, base):
    rows = base.execute("SELECT DISTINCT doc_id, firm FROM cur_firms").fetchall()
    by_doc = {}
    for doc, firm in rows:
        by_doc.setdefault(doc, []).append(firm)
    nodes = sorted({f for _, f in rows})
    edges = [(fs[0], f) for fs in by_doc.values() for f in fs[1:]]
    want = union_find(nodes, edges)
    got = {r.firm: (r.component, r.component_size) for r in C.firm_network_components(spark, sf001).collect()}
    assert got == want


def test_lawyer_networks_match_union_find(spark, sf001, base):
    by_doc = {}
    for doc, *who in base.execute("SELECT DISTINCT doc_id, lawyer, firm FROM cur_lawyers").fetchall():
        by_doc.setdefault(doc, []).append("@".join(x for x in who if x is not None))
    nodes = sorted({x for xs in by_doc.values() for x in xs})
    want = union_find(nodes, [(xs[0], x) for xs in by_doc.values() for x in xs[1:]])
    got = {"@".join(x for x in (r.lawyer, r.firm) if x is not None): (r.component, r.component_size)
           for r in C.lawyer_network_components(spark, sf001).collect()}
    assert got == want


def test_firm_rank_matches_power_iteration(spark, sf001):
    pairs = [r for r in C.opposing_firm_pairs(spark, sf001).collect() if r.firm_a != r.firm_b]
    nodes = sorted({r.firm_a for r in pairs} | {r.firm_b for r in pairs})
    idx = {n: i for i, n in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for r in pairs:
        w[idx[r.firm_a], idx[r.firm_b]] += r.n_cases
        w[idx[r.firm_b], idx[r.firm_a]] += r.n_cases
    trans = w / w.sum(axis=0, keepdims=True)
    rank = np.full(len(nodes), 1.0 / len(nodes))
    for _ in range(2000):
        rank = 0.15 / len(nodes) + 0.85 * trans @ rank
    got = {r.firm: r.rank for r in C.firm_opposition_rank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    for n in nodes:
        assert abs(got[n] - rank[idx[n]]) <= 1e-3 * rank[idx[n]]
