"""Distinct counts over any period from small stored summaries of each day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PRECISION = 14  # 16 KB a day at most; the usual error is 0.8 %


def add_daily_sketches(rows: DataFrame, path: str, day: str, value: str) -> None:
    """Append one summary of the distinct non-null values per day to the table at ``path``.

    Days already in the table stay untouched, so each call brings new days only.
    """
    days = rows.where(F.col(day).isNotNull()).groupBy(F.col(day).alias("day")).agg(
        F.hll_sketch_agg(value, PRECISION).alias("sketch"))
    days.write.mode("append").parquet(path)


def distinct_by_period(spark: SparkSession, path: str) -> DataFrame:
    """(first_month, last_month, n_distinct) for every period between two months of the stored days.

    Each period adds one month to the period before it.  The number of rows
    depends on the calendar alone.
    """
    months = (spark.read.parquet(path).groupBy(F.trunc("day", "month").alias("last_month"))
              .agg(F.hll_union_agg("sketch").alias("sketch")))
    starts = F.collect_list("last_month").over(Window.orderBy("last_month"))  # as many rows as there are months
    periods = months.withColumn("starts", starts).withColumn("first_month", F.explode("starts")).drop("starts")
    growing = Window.partitionBy("first_month").orderBy("last_month").rowsBetween(Window.unboundedPreceding, 0)
    return periods.select("first_month", "last_month",
                          F.hll_sketch_estimate(F.hll_union_agg("sketch").over(growing)).alias("n_distinct"))
