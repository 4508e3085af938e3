"""The newest fact known on a given day, for any number of rows per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from judicata.session import stored


def newest_per_day(facts: DataFrame, key: str, day: str, version: list[str], payload: list[str]) -> DataFrame:
    """(key, day, fact): each day's greatest row by ``version``, with its version and payload in a struct.

    Rows without a day are left out.  The maximum is combined before the
    shuffle, so a key with many rows gives one row a day.
    """
    return (facts.where(F.col(day).isNotNull()).groupBy(key, day)
            .agg(F.max(F.struct(*version, *payload)).alias("fact")))


def as_of(rows: DataFrame, facts: DataFrame, key: str, day: str, version: list[str], payload: list[str]) -> DataFrame:
    """``rows`` with ``fact``: the newest fact of the same key up to the row's day, NULL without one.

    The newest fact has the latest day, then the greatest ``version``.  What
    holds on each day is worked out once per key and day, so a window never
    has more rows than the calendar has days.  The rows then join it on both,
    where Spark can split a key that holds many of them.
    """
    asked = rows.where(F.col(day).isNotNull()).select(key, day).distinct().withColumn("asked", F.lit(True))
    known = newest_per_day(facts, key, day, version, payload)
    so_far = F.last("fact", ignorenulls=True).over(Window.partitionBy(key).orderBy(day))
    days = asked.join(known, [key, day], "full_outer").withColumn("fact", so_far)
    return rows.join(stored(days.where("asked and fact is not null").select(key, day, "fact"), "as_of"), [key, day], "left")
