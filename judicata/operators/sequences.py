"""Ordered sequences within groups that may be very large."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def dated_sequence(rows: DataFrame, group: str, item: str, day: str) -> DataFrame:
    """Number each group's items in (day, item) order and link each to the one before.

    Returns (group, item, day, seq, prev_item, gap_days).  The order is
    computed in two levels so a group holding a large share of all rows is
    never one window partition: items are numbered within (group, day), and
    a per-group window over the group's distinct days (bounded by the
    calendar) supplies each day's offset and the last item before it.
    """
    per_day = rows.groupBy(group, day).agg(F.count(F.lit(1)).alias("__cnt"), F.max(item).alias("__last"))
    wg = Window.partitionBy(group).orderBy(day)
    per_day = (per_day
               .withColumn("__offset", F.coalesce(F.sum("__cnt").over(
                   wg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
               .withColumn("__prev_day", F.lag(day).over(wg))
               .withColumn("__prev_last", F.lag("__last").over(wg)))
    wd = Window.partitionBy(group, day).orderBy(item)
    ranked = rows.withColumn("__rn", F.row_number().over(wd)).withColumn("__lag", F.lag(item).over(wd))
    out = ranked.join(per_day.select(group, day, "__offset", "__prev_day", "__prev_last"), [group, day])
    first = F.col("__rn") == 1
    return out.select(
        group, item, day,
        (F.col("__offset") + F.col("__rn")).cast("int").alias("seq"),
        F.when(first, F.col("__prev_last")).otherwise(F.col("__lag")).alias("prev_" + item),
        F.when(first, F.datediff(day, "__prev_day")).otherwise(F.lit(0)).cast("int").alias("gap_days"))


def trailing_counts(rows: DataFrame, group: str, day: str, days: int) -> DataFrame:
    """(group, day, n_before) for each day of a group: how many of its rows lie 1 to ``days`` days earlier.

    Rows are counted per day before the shuffle, so the moving window of a
    group has no more rows than the calendar has days, whatever the group's size.
    """
    number = F.datediff(day, F.lit("1970-01-01").cast("date"))
    before = Window.partitionBy(group).orderBy(number).rangeBetween(-days, -1)
    return (rows.groupBy(group, day).agg(F.count(F.lit(1)).alias("__n"))
            .select(group, day, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("n_before")))
