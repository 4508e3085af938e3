"""DuckDB SQL stating what some queries return, used to test them.

Each statement runs over views named after the raw tables (judgment_lines,
metadata_lines, cause_lines, surname_lines, company_lines) and returns the
query's columns.  They are written from the rules, independently of the
Spark plans, and the tests compare the two engines.
"""

from __future__ import annotations

# ----------------------------------------------------------------- shared --

JUDGMENTS_CTE = r"""
judgments AS (
  SELECT source_file, line_no, substr(line, 1, instr(line, '|') - 1) AS doc_id,
         substr(line, instr(line, '|') + 1) AS body
  FROM judgment_lines
  WHERE instr(line, '|') > 0 AND length(substr(line, instr(line, '|') + 1)) > 0
)"""

RAW_METADATA_CTE = r"""
raw_metadata AS (
  SELECT source_file, line_no, f[1] AS doc_id, f[2] AS title, f[3] AS court, f[4] AS type_name,
         f[5] AS case_number, f[6] AS year, f[7] AS date
  FROM (SELECT source_file, line_no, string_split(line, '|') AS f,
               regexp_replace(line, '\|+$', '') AS t FROM metadata_lines)
  WHERE t <> '' AND len(string_split(t, '|')) >= 7
)"""

CASE_METADATA_CTE = RAW_METADATA_CTE + r""",
normalized AS (
  SELECT *, translate(case_number, '（〔）〕', '(())') AS cn,
         list_filter(regexp_split_to_array(court, 'NULL|null|VF|[0-9]|[+,\-.>?_·‘、【`]|\x{02CE}\x{0325}'),
                     lambda p: p <> '') AS pieces
  FROM raw_metadata
),
case_metadata AS (
  SELECT source_file, line_no, doc_id, title,
         CASE WHEN len(pieces) > 0 AND length(pieces[-1]) >= 4 THEN pieces[-1] END AS court,
         cn AS case_number,
         CASE WHEN length(year) > 2 THEN year END AS year,
         CASE WHEN length(date) > 5 THEN date END AS date,
         CASE WHEN contains(cn, '初') THEN '一审' WHEN contains(cn, '终') THEN '二审'
              WHEN contains(cn, '特监') OR contains(cn, '督监') THEN '特殊程序'
              WHEN contains(cn, '再') THEN '再审' ELSE '特殊程序' END AS trial_stage,
         CASE WHEN contains(type_name, '刑事') THEN '刑事案件' WHEN contains(type_name, '行政') THEN '行政案件'
              WHEN contains(type_name, '民事') THEN '民事案件' WHEN contains(type_name, '执行') THEN '执行案件'
              WHEN contains(title, '赔偿') THEN '执行案件' END AS case_type,
         CASE WHEN contains(type_name, '刑事') THEN
                CASE WHEN contains(title, '附带') THEN '刑事附带民事判决书' WHEN contains(title, '判决') THEN '刑事判决书'
                     WHEN contains(title, '裁定') THEN '刑事裁定书' WHEN contains(title, '死刑') THEN '执行死刑命令' END
              WHEN contains(type_name, '行政') THEN
                CASE WHEN contains(title, '附带') THEN '行政附带民事判决书' WHEN contains(title, '赔偿判决') THEN '行政赔偿判决书'
                     WHEN contains(title, '判决') THEN '行政判决书' WHEN contains(title, '裁定') THEN '行政裁定书'
                     WHEN contains(title, '调解') THEN '行政赔偿调解书' END
              WHEN contains(type_name, '民事') THEN
                CASE WHEN contains(title, '判决') THEN '民事判决书' WHEN contains(title, '裁定') THEN '民事裁定书'
                     WHEN contains(title, '决定') THEN '民事决定书' WHEN contains(title, '调解') THEN '民事调解书' END
              WHEN contains(type_name, '执行') THEN
                CASE WHEN contains(title, '裁定') THEN '执行裁定书' END
         END AS doc_type
  FROM normalized
)"""

UPSERT_CTE = CASE_METADATA_CTE + r""",
upsert AS (
  SELECT doc_id, source_file, line_no, title, court, case_number, year, date, trial_stage, case_type,
         doc_type, version_count
  FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY source_file DESC, line_no DESC) AS rn,
               count(*) OVER (PARTITION BY doc_id) AS version_count FROM case_metadata)
  WHERE rn = 1
)"""

LATEST_CTE = JUDGMENTS_CTE + r""",
latest AS (
  SELECT doc_id, source_file, line_no, body, n_versions, n_distinct_bodies
  FROM (SELECT *, row_number() OVER (PARTITION BY doc_id ORDER BY source_file DESC, line_no DESC) AS rn,
               count(*) OVER (PARTITION BY doc_id) AS n_versions,
               count(DISTINCT body) OVER (PARTITION BY doc_id) AS n_distinct_bodies
        FROM judgments)
  WHERE rn = 1
)"""

# A judgment date: YYYY-M-D, YYYY/M/D or YYYY年M月D日 that is a real calendar day.
DATE_RE = r"^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|年([0-9]{1,2})月([0-9]{1,2})日)$"


def _parsed_date(col: str) -> str:
    def g(i):
        return f"regexp_extract({col}, '{DATE_RE}', {i})"
    y = f"CAST(nullif({g(1)}, '') AS INTEGER)"
    m = f"CAST(coalesce(nullif({g(2)}, ''), nullif({g(4)}, ''), nullif({g(6)}, '')) AS INTEGER)"
    d = f"CAST(coalesce(nullif({g(3)}, ''), nullif({g(5)}, ''), nullif({g(7)}, '')) AS INTEGER)"
    return (f"CASE WHEN regexp_full_match({col}, '{DATE_RE}') AND {m} BETWEEN 1 AND 12 AND {d} >= 1 "
            f"AND {d} <= day(last_day(make_date({y}, {m}, 1))) THEN make_date({y}, {m}, {d}) END")


SENTENCES_CTE = JUDGMENTS_CTE + r""",
texts AS (
  SELECT source_file, line_no, doc_id,
         replace(replace(replace(regexp_replace(body, '<[^>]*>', '', 'g'), '&#xa0;', ''), chr(10), ''),
                 '&middot;', '·') AS text
  FROM judgments
),
docs AS (
  SELECT source_file, line_no, doc_id, text,
         list_filter(regexp_split_to_array(text, '。+'), lambda s: s <> '') AS sentences
  FROM texts
),
sentence_rows AS (
  SELECT source_file, line_no, doc_id, CAST(i - 1 AS INTEGER) AS sentence_no, sentences[i] AS sentence
  FROM (SELECT *, generate_subscripts(sentences, 1) AS i FROM docs)
)"""

# --------------------------------------------------------------- queries --

READ_JUDGMENTS = "WITH " + JUDGMENTS_CTE + " SELECT * FROM judgments"

READ_CASE_METADATA = "WITH " + RAW_METADATA_CTE + " SELECT * FROM raw_metadata"

READ_CAUSE_TAXONOMY = r"""
SELECT DISTINCT CAST(level AS INTEGER) AS level, cause FROM (
  SELECT 1 AS level, string_split(line, '|')[3] AS cause FROM cause_lines UNION ALL
  SELECT 2, string_split(line, '|')[4] FROM cause_lines UNION ALL
  SELECT 3, string_split(line, '|')[5] FROM cause_lines UNION ALL
  SELECT 4, string_split(line, '|')[6] FROM cause_lines)
WHERE cause IS NOT NULL AND cause <> ''"""

READ_SURNAMES = r"""
SELECT DISTINCT line AS surname, CAST(length(line) AS INTEGER) AS n_chars
FROM surname_lines WHERE length(line) BETWEEN 1 AND 3"""

READ_LABELLED_COMPANIES = "SELECT DISTINCT line AS company FROM company_lines"

QUARANTINE_REJECTED_LINES = r"""
SELECT 'judgment_lines' AS source_table, source_file, line_no,
       CASE WHEN instr(line, '|') = 0 THEN 'no_pipe' ELSE 'no_body' END AS reject_reason, line
FROM judgment_lines WHERE instr(line, '|') = 0 OR length(substr(line, instr(line, '|') + 1)) = 0
UNION ALL
SELECT 'metadata_lines', source_file, line_no, 'too_few_fields', line
FROM metadata_lines
WHERE regexp_replace(line, '\|+$', '') = '' OR len(string_split(regexp_replace(line, '\|+$', ''), '|')) < 7"""

CASE_METADATA = "WITH " + CASE_METADATA_CTE + " SELECT * FROM case_metadata"

CLEAN_COURTS = ("WITH " + CASE_METADATA_CTE +
                " SELECT r.source_file, r.line_no, r.court AS court_raw, c.court FROM raw_metadata r"
                " JOIN case_metadata c USING (source_file, line_no)")

NORMALIZE_CASE_NUMBERS = "WITH " + CASE_METADATA_CTE + " SELECT source_file, line_no, case_number FROM case_metadata"

CLASSIFY_TRIAL_STAGE = ("WITH " + CASE_METADATA_CTE +
                        " SELECT source_file, line_no, case_number, trial_stage FROM case_metadata")

SCREEN_YEAR_DATE = "WITH " + CASE_METADATA_CTE + " SELECT source_file, line_no, year, date FROM case_metadata"

CLASSIFY_CASE_TYPE = "WITH " + CASE_METADATA_CTE + " SELECT source_file, line_no, case_type FROM case_metadata"

CLASSIFY_DOC_TYPE = "WITH " + CASE_METADATA_CTE + " SELECT source_file, line_no, doc_type FROM case_metadata"

CASE_METADATA_UPSERT = "WITH " + UPSERT_CTE + " SELECT * FROM upsert"

WRITE_DELIMITED = ("WITH " + CASE_METADATA_CTE + r"""
SELECT concat_ws('|', coalesce(doc_id, ''), coalesce(title, ''), coalesce(court, ''), coalesce(case_number, ''),
                 coalesce(year, ''), coalesce(date, ''), coalesce(trial_stage, ''), coalesce(case_type, ''),
                 coalesce(doc_type, '')) AS line
FROM case_metadata""")

METADATA_CONFLICTS = ("WITH " + CASE_METADATA_CTE + r"""
SELECT doc_id, n_rows, n_courts, n_case_types, n_stages, n_dates FROM (
  SELECT doc_id, count(*) AS n_rows,
         count(DISTINCT court) + max(CASE WHEN court IS NULL THEN 1 ELSE 0 END) AS n_courts,
         count(DISTINCT case_type) + max(CASE WHEN case_type IS NULL THEN 1 ELSE 0 END) AS n_case_types,
         count(DISTINCT trial_stage) + max(CASE WHEN trial_stage IS NULL THEN 1 ELSE 0 END) AS n_stages,
         count(DISTINCT date) + max(CASE WHEN date IS NULL THEN 1 ELSE 0 END) AS n_dates
  FROM case_metadata GROUP BY doc_id)
WHERE n_rows >= 2 AND (n_courts > 1 OR n_case_types > 1 OR n_stages > 1 OR n_dates > 1)""")

CASES_BY_COURT_TYPE_STAGE = ("WITH " + UPSERT_CTE +
                             " SELECT court, case_type, trial_stage, count(*) AS n_cases FROM upsert"
                             " GROUP BY court, case_type, trial_stage")

MONTHLY_CASES_BY_COURT = ("WITH " + UPSERT_CTE +
                          f" SELECT court, date_trunc('month', {_parsed_date('date')}) AS month, count(*) AS n_cases"
                          " FROM upsert GROUP BY ALL")

ROLLING_CASES_BY_COURT = ("WITH " + UPSERT_CTE + f""",
monthly AS (
  SELECT court, CAST(date_trunc('month', {_parsed_date('date')}) AS DATE) AS month, count(*) AS n_cases
  FROM upsert GROUP BY ALL
),
dated AS (SELECT * FROM monthly WHERE court IS NOT NULL AND month IS NOT NULL),
calendar AS (
  SELECT court, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
  FROM dated GROUP BY court
),
filled AS (
  SELECT c.court, c.month, coalesce(d.n_cases, 0) AS n_cases
  FROM calendar c LEFT JOIN dated d ON c.court = d.court AND c.month = d.month
)
SELECT court, month, n_cases,
       sum(n_cases) OVER (PARTITION BY court ORDER BY month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n_cases_3m
FROM filled""")

TRIAL_STAGE_MIX_BY_YEAR = ("WITH " + UPSERT_CTE + r"""
SELECT year, case_type, trial_stage, n_cases,
       n_cases / sum(n_cases) OVER (PARTITION BY year, case_type) AS share
FROM (SELECT CASE WHEN regexp_full_match(year, '[0-9]{4}') THEN year END AS year, case_type, trial_stage,
             count(*) AS n_cases
      FROM upsert GROUP BY ALL)""")

CASE_TYPE_DOC_TYPE_CUBE = ("WITH " + UPSERT_CTE + r"""
SELECT CASE grouping(case_type, doc_type) WHEN 0 THEN 'both' WHEN 1 THEN 'case_type' ELSE 'total' END AS grouping,
       case_type, doc_type, count(*) AS n_cases
FROM upsert GROUP BY ROLLUP (case_type, doc_type)""")

TOP_COURTS_BY_CASE_TYPE = ("WITH " + UPSERT_CTE + r"""
SELECT case_type, CAST(rank AS INTEGER) AS rank, court, n_cases FROM (
  SELECT case_type, court, n_cases,
         row_number() OVER (PARTITION BY case_type ORDER BY n_cases DESC, court) AS rank
  FROM (SELECT case_type, court, count(*) AS n_cases FROM upsert
        WHERE court IS NOT NULL AND case_type IS NOT NULL GROUP BY ALL))
WHERE rank <= 10""")

LATEST_JUDGMENTS = "WITH " + LATEST_CTE + " SELECT * FROM latest"

DUPLICATE_JUDGMENT_LINES = ("WITH " + JUDGMENTS_CTE + r"""
SELECT doc_id, f.sf AS first_source_file, f.ln AS first_line_no, l.sf AS last_source_file,
       l.ln AS last_line_no, n_copies, body_chars
FROM (SELECT doc_id, min({'sf': source_file, 'ln': line_no}) AS f, max({'sf': source_file, 'ln': line_no}) AS l,
             count(*) AS n_copies, CAST(length(body) AS INTEGER) AS body_chars
      FROM judgments GROUP BY doc_id, body HAVING count(*) >= 2)""")

CONFLICTING_DOC_VERSIONS = ("WITH " + JUDGMENTS_CTE + r"""
SELECT doc_id, count(*) AS n_rows, count(DISTINCT body) AS n_bodies, min(source_file) AS first_source_file,
       max(source_file) AS last_source_file
FROM judgments GROUP BY doc_id HAVING count(DISTINCT body) >= 2""")

JUDGMENTS_WITHOUT_METADATA = ("WITH " + LATEST_CTE + ", " + UPSERT_CTE[len("\n"):] + r"""
SELECT doc_id, source_file, line_no FROM latest WHERE doc_id NOT IN (SELECT doc_id FROM upsert)""")

METADATA_WITHOUT_JUDGMENT = ("WITH " + LATEST_CTE + ", " + UPSERT_CTE[len("\n"):] + r"""
SELECT doc_id, court, date FROM upsert WHERE doc_id NOT IN (SELECT doc_id FROM latest)""")

INGEST_LAG_BY_CRAWL_MONTH = ("WITH " + JUDGMENTS_CTE + ", " + UPSERT_CTE[len("\n"):] + f""",
first_seen AS (
  SELECT doc_id, min(CAST(strptime(regexp_extract(source_file, 'dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})', 1),
                                   '%Y-%m-%d') AS DATE)) AS first_seen
  FROM judgments GROUP BY doc_id
),
lag AS (
  SELECT CAST(date_trunc('month', f.first_seen) AS DATE) AS crawl_month,
         date_diff('day', {_parsed_date('u.date')}, f.first_seen) AS lag_days
  FROM first_seen f JOIN upsert u USING (doc_id)
  WHERE {_parsed_date('u.date')} IS NOT NULL AND f.first_seen IS NOT NULL
)
SELECT crawl_month, count(*) AS n_docs, CAST(min(lag_days) AS INTEGER) AS min_lag_days,
       CAST(max(lag_days) AS INTEGER) AS max_lag_days, avg(lag_days) AS avg_lag_days,
       count(*) FILTER (WHERE lag_days > 365) AS n_over_365
FROM lag GROUP BY crawl_month""")

WORDS_CTE = r"""
words AS (
  SELECT source_file, line_no, CAST(i - 1 AS INTEGER) AS word_no, toks[i] AS word
  FROM (SELECT source_file, line_no, toks, generate_subscripts(toks, 1) AS i
        FROM (SELECT source_file, line_no,
                     CASE WHEN line <> '' AND rtrim(line, ' ') = '' THEN []
                          ELSE string_split(rtrim(line, ' '), ' ') END AS toks
              FROM metadata_lines))
)"""

EXPLODE_WORDS = "WITH " + WORDS_CTE + " SELECT * FROM words"

WORD_COUNT = "WITH " + WORDS_CTE + " SELECT word, count(*) AS n FROM words GROUP BY word"

STRIP_MARKUP = "WITH " + SENTENCES_CTE + " SELECT source_file, line_no, doc_id, text FROM texts"

SPLIT_SENTENCES = "WITH " + SENTENCES_CTE + " SELECT * FROM sentence_rows"

STRIP_ASIDES = ("WITH " + SENTENCES_CTE + r""",
basic AS (SELECT *, regexp_replace(sentence, '[(（][^)）]*[)）]', '', 'g') AS basic FROM sentence_rows)
SELECT source_file, line_no, sentence_no, basic,
       regexp_replace(basic, '[ \t\n\x0B\f\r\\]', '', 'g') AS counsel,
       regexp_replace(sentence, '[ \t\n\x0B\f\r\\?？\x{3000}]|[(（][^)）]*[)）]|\{[^}]*\}|[\[【][^\]】]*[\]】]', '', 'g')
         AS officer
FROM basic""")

SELECT_PREAMBLE = ("WITH " + SENTENCES_CTE + r""",
anchors AS (
  SELECT source_file, line_no, min(sentence_no) FILTER (WHERE contains(sentence, '一案')) AS anchor_no
  FROM sentence_rows GROUP BY source_file, line_no
)
SELECT s.source_file, s.line_no, s.doc_id, s.sentence_no, s.sentence, a.anchor_no IS NOT NULL AS has_anchor
FROM sentence_rows s JOIN anchors a USING (source_file, line_no)
WHERE a.anchor_no IS NULL OR s.sentence_no < a.anchor_no""")

FEES_CTE = SENTENCES_CTE + r""",
fee_first AS (
  SELECT source_file, line_no, doc_id, sentence_no, sentence,
         row_number() OVER (PARTITION BY source_file, line_no ORDER BY sentence_no) AS rn
  FROM sentence_rows WHERE regexp_matches(sentence, '受理费(?s:.)*[担负]')
),
fee_sentences AS (
  SELECT source_file, line_no, doc_id, sentence_no,
         regexp_replace(regexp_replace(sentence, '([0-9])[,，]([0-9])', '\1\2', 'g'),
                        '([0-9])[,，]([0-9])', '\1\2', 'g') AS fee_sentence
  FROM fee_first WHERE rn = 1
),
fee_numbers AS (
  SELECT *, regexp_extract(substr(fee_sentence, instr(fee_sentence, '受理费') + 3),
                           '([0-9]+(?:\.[0-9]+)?)(万?)', 1) AS num,
            regexp_extract(substr(fee_sentence, instr(fee_sentence, '受理费') + 3),
                           '([0-9]+(?:\.[0-9]+)?)(万?)', 2) AS wan
  FROM fee_sentences
),
fees AS (
  SELECT source_file, line_no, doc_id, fee_sentence,
         CASE WHEN num = '' THEN CAST(0 AS DECIMAL(18,2))
              ELSE TRY_CAST(round(TRY_CAST(num AS DECIMAL(38,10)) * CASE WHEN wan = '万' THEN 10000 ELSE 1 END, 2)
                            AS DECIMAL(18,2)) END AS acceptance_fee,
         num <> '' AS fee_found
  FROM fee_numbers
),
claims AS (
  SELECT *, CAST(round(CASE
      WHEN acceptance_fee <= 50 THEN 10000
      WHEN acceptance_fee <= 2300 THEN 10000 + (acceptance_fee - 50) / 0.025
      WHEN acceptance_fee <= 4300 THEN 100000 + (acceptance_fee - 2300) / 0.020
      WHEN acceptance_fee <= 8800 THEN 200000 + (acceptance_fee - 4300) / 0.015
      WHEN acceptance_fee <= 13800 THEN 500000 + (acceptance_fee - 8800) / 0.010
      WHEN acceptance_fee <= 22800 THEN 1000000 + (acceptance_fee - 13800) / 0.009
      WHEN acceptance_fee <= 46800 THEN 2000000 + (acceptance_fee - 22800) / 0.008
      WHEN acceptance_fee <= 81800 THEN 5000000 + (acceptance_fee - 46800) / 0.007
      WHEN acceptance_fee <= 141800 THEN 10000000 + (acceptance_fee - 81800) / 0.006
      ELSE 20000000 + (acceptance_fee - 141800) / 0.005 END, 2) AS DECIMAL(18,2)) AS claim_amount
  FROM fees
),
burden AS (
  SELECT *, CASE WHEN contains(fee_sentence, '，') THEN substr(fee_sentence, instr(fee_sentence, '，') + 1)
                 ELSE fee_sentence END AS burden_text
  FROM claims
),
kept AS (SELECT * FROM burden WHERE length(burden_text) > 2),
t1 AS (SELECT *, regexp_replace(burden_text, '[(（][^)）]*[)）]', '', 'g') AS t FROM kept),
t2 AS (SELECT * REPLACE (CASE WHEN contains(t, '如下')
                          THEN '案件受理' || string_split(t, '案件受理')[-1] ELSE t END AS t) FROM t1),
t3 AS (SELECT * REPLACE (CASE WHEN contains(t, '如不服') THEN regexp_extract(t, '^((?s:.)*)如不服', 1)
                              WHEN contains(t, '不服') THEN regexp_extract(t, '^((?s:.)*)不服', 1)
                              ELSE t END AS t) FROM t2),
t4 AS (SELECT * REPLACE (CASE WHEN contains(t, '审判') THEN regexp_extract(t, '^((?s:.)*)审判', 1)
                              ELSE t END AS t) FROM t3),
t5 AS (SELECT * REPLACE (CASE WHEN regexp_matches(t, '判决|生效')
                                   AND regexp_matches(t, '^((?s:.)*)，([^，]+)，*$')
                                   AND NOT contains(regexp_extract(t, '^((?s:.)*)，([^，]+)，*$', 2), '担')
                              THEN regexp_extract(t, '^((?s:.)*)，([^，]+)，*$', 1) ELSE t END AS t) FROM t4),
split AS (
  SELECT *, t AS trimmed,
         CASE WHEN contains(t, '由') THEN substr(t, 1, instr(t, '由') - 1) ELSE '' END AS cost_text,
         CASE WHEN contains(t, '由') THEN substr(t, instr(t, '由')) ELSE t END AS payer_base
  FROM t5
),
rules AS (
  SELECT *,
    CASE WHEN ends_with(cost_text, '均') THEN replace(cost_text, '均', '') ELSE cost_text END AS c
  FROM split
),
totals AS (
  SELECT *, regexp_extract_all(c, '费(?s:.)*?元(?s:.)*?计((?s:.)*?)元', 1) AS tot FROM rules
),
resolved AS (
  SELECT *,
    CASE WHEN regexp_matches(payer_base, '担(?s:.)*元') THEN 'explicit'
         WHEN NOT contains(payer_base, '担') THEN 'none'
         WHEN length(c) < 2 THEN 'full'
         WHEN len(tot) > 0 THEN 'total'
         WHEN contains(c, '减半') THEN 'half'
         WHEN regexp_matches(payer_base, '(原审原告|原审被告|原告人|被告人|原告|被告|被上诉人|上诉人|原审第三人|第三人|被申诉人|申诉人|再审申请人|申请再审人|被申请人|申请人|申请执行人|被执行人|被异议人|异议人|起诉人|申报人)(?s:.)*担') THEN 'none'
         ELSE 'full' END AS amount_rule
  FROM totals
),
amounts AS (
  SELECT *, CAST(CASE amount_rule WHEN 'full' THEN acceptance_fee
                       WHEN 'total' THEN TRY_CAST(tot[-1] AS DECIMAL(18,2))
                       WHEN 'half' THEN round(acceptance_fee / 2, 2) END AS DECIMAL(18,2)) AS implied_amount
  FROM resolved
)"""

FIND_FEE_SENTENCES = ("WITH " + FEES_CTE +
                      " SELECT source_file, line_no, doc_id, sentence_no, fee_sentence FROM fee_sentences")

EXTRACT_ACCEPTANCE_FEE = ("WITH " + FEES_CTE +
                          " SELECT source_file, line_no, doc_id, acceptance_fee, fee_found FROM fees")

ESTIMATE_CLAIM_AMOUNT = ("WITH " + FEES_CTE +
                         " SELECT source_file, line_no, doc_id, acceptance_fee, claim_amount FROM claims")

EXTRACT_BURDEN_TEXT = "WITH " + FEES_CTE + " SELECT source_file, line_no, doc_id, burden_text FROM kept"

TRIM_FEE_BOILERPLATE = "WITH " + FEES_CTE + " SELECT source_file, line_no, doc_id, trimmed FROM split"

SPLIT_COST_AND_PAYER = ("WITH " + FEES_CTE +
                        " SELECT source_file, line_no, doc_id, cost_text, payer_base AS payer_text FROM split")

RESOLVE_PAYER_AMOUNT = ("WITH " + FEES_CTE +
                        " SELECT source_file, line_no, doc_id, amount_rule, implied_amount FROM amounts")

COURT_FEES = ("WITH " + FEES_CTE + r"""
SELECT source_file, line_no, doc_id, claim_amount, acceptance_fee, burden_text, cost_text,
       CASE WHEN implied_amount IS NOT NULL THEN payer_base || CAST(implied_amount AS VARCHAR) || '元'
            ELSE payer_base END AS payer_text
FROM amounts""")

_CRAWLED = "try_strptime(regexp_extract(source_file, 'dt=([0-9]{4}-[0-9]{2}-[0-9]{2})', 1), '%Y-%m-%d')::DATE"
_VALUES = "title, court, case_number, year, date, trial_stage, case_type, doc_type"

METADATA_AS_OF_CRAWL = "WITH " + JUDGMENTS_CTE + "," + CASE_METADATA_CTE + f""",
j AS (SELECT source_file, line_no, doc_id, {_CRAWLED} AS day FROM judgments),
m AS (SELECT *, {_CRAWLED} AS day FROM case_metadata),
known AS (
  SELECT j.source_file AS f, j.line_no AS n, m.*, row_number() OVER (
    PARTITION BY j.source_file, j.line_no ORDER BY m.day DESC, m.source_file DESC, m.line_no DESC) AS rn
  FROM j JOIN m ON j.doc_id = m.doc_id AND m.day <= j.day
)
SELECT j.source_file, j.line_no, j.doc_id, j.day, k.source_file, k.line_no, {_VALUES}
FROM j LEFT JOIN known k ON k.f = j.source_file AND k.n = j.line_no AND k.rn = 1"""

METADATA_CHANGES_BY_BATCH = "WITH " + CASE_METADATA_CTE + f""",
batches AS (
  SELECT *, row({_VALUES}) AS v, row_number() OVER (PARTITION BY doc_id, day ORDER BY source_file DESC, line_no DESC) AS rn
  FROM (SELECT *, {_CRAWLED} AS day FROM case_metadata) WHERE day IS NOT NULL
),
steps AS (
  SELECT *, lag(day) OVER w AS old_day, lag(v) OVER w AS old FROM batches WHERE rn = 1
  WINDOW w AS (PARTITION BY doc_id ORDER BY day)
),
changed AS (SELECT * FROM steps WHERE old_day IS NULL OR v IS DISTINCT FROM old)
SELECT day, 'gained', doc_id, {_VALUES} FROM changed
UNION ALL
SELECT c.day, 'lost', c.doc_id, {", ".join("b." + x for x in _VALUES.split(", "))}
FROM changed c JOIN batches b ON b.doc_id = c.doc_id AND b.day = c.old_day AND b.rn = 1"""

ORACLE_SQL: dict[str, str] = {
    "metadata_as_of_crawl": METADATA_AS_OF_CRAWL,
    "metadata_changes_by_batch": METADATA_CHANGES_BY_BATCH,
    "read_judgments": READ_JUDGMENTS,
    "read_case_metadata": READ_CASE_METADATA,
    "read_cause_taxonomy": READ_CAUSE_TAXONOMY,
    "read_surnames": READ_SURNAMES,
    "read_labelled_companies": READ_LABELLED_COMPANIES,
    "quarantine_rejected_lines": QUARANTINE_REJECTED_LINES,
    "case_metadata": CASE_METADATA,
    "clean_courts": CLEAN_COURTS,
    "normalize_case_numbers": NORMALIZE_CASE_NUMBERS,
    "classify_trial_stage": CLASSIFY_TRIAL_STAGE,
    "screen_year_date": SCREEN_YEAR_DATE,
    "classify_case_type": CLASSIFY_CASE_TYPE,
    "classify_doc_type": CLASSIFY_DOC_TYPE,
    "case_metadata_upsert": CASE_METADATA_UPSERT,
    "write_delimited": WRITE_DELIMITED,
    "metadata_conflicts": METADATA_CONFLICTS,
    "cases_by_court_type_stage": CASES_BY_COURT_TYPE_STAGE,
    "monthly_cases_by_court": MONTHLY_CASES_BY_COURT,
    "rolling_cases_by_court": ROLLING_CASES_BY_COURT,
    "trial_stage_mix_by_year": TRIAL_STAGE_MIX_BY_YEAR,
    "case_type_doc_type_cube": CASE_TYPE_DOC_TYPE_CUBE,
    "top_courts_by_case_type": TOP_COURTS_BY_CASE_TYPE,
    "latest_judgments": LATEST_JUDGMENTS,
    "duplicate_judgment_lines": DUPLICATE_JUDGMENT_LINES,
    "conflicting_doc_versions": CONFLICTING_DOC_VERSIONS,
    "judgments_without_metadata": JUDGMENTS_WITHOUT_METADATA,
    "metadata_without_judgment": METADATA_WITHOUT_JUDGMENT,
    "ingest_lag_by_crawl_month": INGEST_LAG_BY_CRAWL_MONTH,
    "explode_words": EXPLODE_WORDS,
    "word_count": WORD_COUNT,
    "strip_markup": STRIP_MARKUP,
    "split_sentences": SPLIT_SENTENCES,
    "strip_asides": STRIP_ASIDES,
    "select_preamble": SELECT_PREAMBLE,
    "find_fee_sentences": FIND_FEE_SENTENCES,
    "extract_acceptance_fee": EXTRACT_ACCEPTANCE_FEE,
    "estimate_claim_amount": ESTIMATE_CLAIM_AMOUNT,
    "extract_burden_text": EXTRACT_BURDEN_TEXT,
    "trim_fee_boilerplate": TRIM_FEE_BOILERPLATE,
    "split_cost_and_payer": SPLIT_COST_AND_PAYER,
    "resolve_payer_amount": RESOLVE_PAYER_AMOUNT,
    "court_fees": COURT_FEES,
}
