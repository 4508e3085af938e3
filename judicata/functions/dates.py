"""Parsing of judgment dates and crawl dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from judicata.functions import rules as R

# Judgment date layouts: YYYY-M-D, YYYY/M/D and YYYY年M月D日, ASCII digits,
# one or two digits for month and day, nothing else.
JUDGMENT_DATE_RE = "^([0-9]{4})(?:-([0-9]{1,2})-([0-9]{1,2})|/([0-9]{1,2})/([0-9]{1,2})|年([0-9]{1,2})月([0-9]{1,2})日)\\z"
CRAWL_DATE_RE = "dt=([0-9]{4}-[0-9]{2}-[0-9]{2})"


def parse_judgment_date(date: Column) -> Column:
    """The calendar date written in ``date``, or NULL when it is not one."""
    ok = date.rlike(JUDGMENT_DATE_RE)

    def grp(i):
        return F.regexp_extract(date, JUDGMENT_DATE_RE, i)

    year = grp(1).try_cast("int")
    month = F.coalesce(F.nullif(grp(2), F.lit("")), F.nullif(grp(4), F.lit("")),
                       F.nullif(grp(6), F.lit(""))).try_cast("int")
    day = F.coalesce(F.nullif(grp(3), F.lit("")), F.nullif(grp(5), F.lit("")),
                     F.nullif(grp(7), F.lit(""))).try_cast("int")
    iso = F.format_string("%04d-%02d-%02d", year, month, day)
    parsed = F.try_to_date(iso, "yyyy-MM-dd")
    # try_to_date accepts only real calendar dates; round-trip to be sure
    # that no lenient correction took place.
    return F.when(ok & (F.date_format(parsed, "yyyy-MM-dd") == iso), parsed)


def crawl_date(source_file: Column) -> Column:
    """The crawl batch date of the dt=YYYY-MM-DD segment of a file path."""
    return F.try_to_date(F.nullif(F.regexp_extract(source_file, CRAWL_DATE_RE, 1), F.lit("")),
                         "yyyy-MM-dd")


def chinese_dates(text: Column) -> Column:
    """The calendar dates that a text writes in Chinese numerals, in order."""
    def digits(number: Column) -> Column:
        # 十 counts as a digit of its own only at an end: 十五 is 15, 二十 is 20, 二十五 is 25.
        number = F.regexp_replace(F.regexp_replace(number, "^十", "一十"), "十\\z", "〇")
        return F.lpad(F.translate(F.replace(number, F.lit("十"), F.lit("")), R.CHINESE_DIGITS, "0123456789"), 2, "0")

    def date(found: Column) -> Column:
        year = F.translate(F.substring(found, 1, 4), R.CHINESE_DIGITS, "0123456789")
        return F.concat_ws("-", year, digits(F.regexp_extract(found, "年(.+)月", 1)),
                           digits(F.regexp_extract(found, "月(.+)日", 1))).try_cast("date")

    found = F.transform(F.regexp_extract_all(text, F.lit(R.CHINESE_DATE_RE), F.lit(0)), date)
    return F.filter(found, lambda d: d.isNotNull())
