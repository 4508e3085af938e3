"""Case metadata cleaning: courts, case numbers, stages, types, year and date.

Every rule is a column expression over one row, so ``case_metadata`` is a
single narrow projection of the scan (no exchange in its plan).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from judicata.functions import rules as R
from judicata.functions.text import contains_any

KEY = ["source_file", "line_no"]
CASE_METADATA_COLUMNS = ["source_file", "line_no", "doc_id", "title", "court", "case_number",
                         "year", "date", "trial_stage", "case_type", "doc_type"]


def clean_court(court_raw: Column) -> Column:
    """Last non-empty piece between crawl-noise matches; NULL under 4 characters."""
    pieces = F.filter(F.split(court_raw, R.COURT_NOISE_RE, -1), lambda p: p != "")
    last = F.try_element_at(pieces, F.lit(-1))
    return F.when(F.length(last) >= R.MIN_COURT_CHARS, last)


def normalize_case_number(case_number: Column) -> Column:
    """（ and 〔 become '(', ） and 〕 become ')'."""
    return F.translate(case_number, R.CASE_NUMBER_BRACKETS_FROM, R.CASE_NUMBER_BRACKETS_TO)


def trial_stage(case_number: Column) -> Column:
    """Procedural stage from markers in the (normalised) case number."""
    expr = None
    for words, stage in R.TRIAL_STAGE_RULES:
        cond = contains_any(case_number, words)
        expr = F.when(cond, F.lit(stage)) if expr is None else expr.when(cond, F.lit(stage))
    return expr.otherwise(F.lit(R.TRIAL_STAGE_DEFAULT))


def screen_year(year: Column) -> Column:
    return F.when(F.length(year) > R.MIN_YEAR_CHARS_EXCLUSIVE, year)


def screen_date(date: Column) -> Column:
    return F.when(F.length(date) > R.MIN_DATE_CHARS_EXCLUSIVE, date)


def case_type(type_name: Column, title: Column) -> Column:
    """Criminal, administrative, civil or enforcement case, from type_name then title."""
    expr = None
    for keyword, label, _ in R.CASE_TYPE_BRANCHES:
        cond = F.contains(type_name, F.lit(keyword))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.when(F.contains(title, F.lit(R.COMPENSATION_TITLE_WORD)),
                     F.lit(R.COMPENSATION_CASE_TYPE))


def doc_type(type_name: Column, title: Column) -> Column:
    """Document type from the title, within the type_name branch."""
    expr = None
    for keyword, _, title_rules in R.CASE_TYPE_BRANCHES:
        inner = None
        for word, label in title_rules:
            cond = F.contains(title, F.lit(word))
            inner = F.when(cond, F.lit(label)) if inner is None else inner.when(cond, F.lit(label))
        branch = F.contains(type_name, F.lit(keyword))
        expr = F.when(branch, inner) if expr is None else expr.when(branch, inner)
    return expr


def case_metadata(raw: DataFrame) -> DataFrame:
    """Clean kept metadata rows into one typed row per row.

    ``raw`` holds the seven fields of ``read_case_metadata`` and its key.
    """
    case_number = normalize_case_number(F.col("case_number"))
    return raw.select(
        "source_file", "line_no", "doc_id", "title",
        clean_court(F.col("court")).alias("court"),
        case_number.alias("case_number"),
        screen_year(F.col("year")).alias("year"),
        screen_date(F.col("date")).alias("date"),
        trial_stage(case_number).alias("trial_stage"),
        case_type(F.col("type_name"), F.col("title")).alias("case_type"),
        doc_type(F.col("type_name"), F.col("title")).alias("doc_type"),
    )
