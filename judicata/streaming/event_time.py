"""Streaming jobs that know when the crawl has moved past a day.

Files land in the order of their crawl dates, so the newest date seen is the
jobs' clock.  It closes months and gives up on partners that did not arrive,
and lets the jobs forget what can no longer change.  ``land_end_marker`` moves
the clock to the end of time when no more files will come.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from judicata.functions.dates import crawl_date, parse_judgment_date
from judicata.operators import metadata as M
from judicata.sources import readers as RD
from judicata.streaming.jobs import RAW_LINES_SCHEMA, _sink, raw_line_stream

DAYS_OPEN = 90       # a month takes rows until so many days after its end
DAYS_TO_PARTNER = 30
END_OF_INPUT = dt.date(2200, 1, 1)


def land_end_marker(spark: SparkSession, landing_dir: str) -> None:
    """Tell the jobs on a landing folder that no more files will come."""
    row = (f"end/dt={END_OF_INPUT}/end.txt", 0, "")
    spark.createDataFrame([row], RAW_LINES_SCHEMA).coalesce(1).write.mode("append").parquet(landing_dir)


def _clock(day: Column) -> Column:
    """The start of a day as event time, whatever the session's time zone."""
    return F.timestamp_seconds(F.datediff(day, F.lit("1970-01-01").cast("date")).cast("long") * 86400)


# -------------------------------------------------------- monthly counts --

def _closing(month: Column) -> Column:
    return F.date_add(F.last_day(month), DAYS_OPEN)


def _per_month(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows counted per month before the shuffle, with the newest date seen."""
    for batch in batches:
        counts = pa.Table.from_batches([batch]).group_by("month").aggregate([("seen", "max"), ("in_time", "sum")])
        yield from counts.select(["month", "seen_max", "in_time_sum"]).rename_columns(["month", "seen", "n"]) \
            .set_column(2, "n", pc.cast(counts["in_time_sum"], pa.int64())).to_batches()


def _count_until_closed(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add up a month's rows; give out the count when the clock passes its last day, and forget the month."""
    month = key[0]
    if state.hasTimedOut:
        (n,) = state.get
        state.remove()
        yield pd.DataFrame({"month": [month], "n_rows": [n]})
        return
    n = sum(int(frame["n"].sum()) for frame in frames)
    if n and not pd.isnull(month):
        state.update((n + (state.get[0] if state.exists else 0),))
        after = (month.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        closing = after + dt.timedelta(days=DAYS_OPEN - 1) - dt.date(1970, 1, 1)
        state.setTimeoutTimestamp(closing.days * 86_400_000 - 1)


def start_monthly_counts(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                         available_now: bool = True, max_files_per_trigger: int = 1000) -> list[StreamingQuery]:
    """Count metadata rows per month of the judgment date, and close each month for good.

    ``out_dir/closed`` gets a month's count once, when the crawl has passed
    the 90th day after its end.  Rows crawled later than that change no count
    and go to ``out_dir/late``.  Rows without a judgment date or crawl date are left out.
    """
    lines = raw_line_stream(spark, landing_dir, max_files_per_trigger)
    crawled = crawl_date(F.col("source_file"))
    rows = RD.parse_metadata_lines(lines)
    month = F.when(F.col("reject_reason").isNull(), F.trunc(parse_judgment_date(M.screen_date(F.col("date"))), "month"))
    rows = rows.select(month.alias("month"), crawled.alias("crawled")).where("crawled is not null")
    in_time = F.coalesce(F.col("crawled") <= _closing(F.col("month")), F.lit(False))
    # Rows that do not count still move the clock.
    counts = rows.select("month", _clock(F.col("crawled")).alias("seen"), in_time.cast("int").alias("in_time")).mapInArrow(
        _per_month, "month date, seen timestamp, n long")
    closed = counts.withWatermark("seen", "1 day").groupBy("month").applyInPandasWithState(
        _count_until_closed, "month date, n_rows long", "n long", "append", GroupStateTimeout.EventTimeTimeout)
    late = M.case_metadata(RD.read_case_metadata(lines)).withColumn("crawl_date", crawled).withColumn(
        "month", F.trunc(parse_judgment_date(F.col("date")), "month")).where(F.col("crawl_date") > _closing(F.col("month")))
    return [_sink(closed, os.path.join(out_dir, "closed"), os.path.join(checkpoint_dir, "closed"), available_now),
            _sink(late, os.path.join(out_dir, "late"), os.path.join(checkpoint_dir, "late"), available_now)]


def monthly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """(month, n_rows, n_late) of all closed months and all months with late rows."""
    closed = spark.read.schema("month date, n_rows long").parquet(os.path.join(out_dir, "closed"))
    late = spark.read.schema("month date").parquet(os.path.join(out_dir, "late")).groupBy("month").agg(
        F.count(F.lit(1)).alias("n_late"))
    return closed.join(late, "month", "full_outer").select(
        "month", F.coalesce("n_rows", F.lit(0)).alias("n_rows"), F.coalesce("n_late", F.lit(0)).alias("n_late"))


# ------------------------------------------------ judgments and metadata --

def start_matching(spark: SparkSession, judgment_dir: str, metadata_dir: str, out_dir: str, checkpoint_dir: str,
                   available_now: bool = True, max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Pair judgments and metadata of one document that were crawled at most 30 days apart.

    Each pair is written when its second row arrives.  A row without a
    partner is written once, when the crawl of both sides has passed its 30
    days, and is then forgotten.  Lines without a crawl date are left out.
    """
    def side(parsed: DataFrame, name: str) -> DataFrame:
        crawled, kept = crawl_date(F.col("source_file")), F.col("reject_reason").isNull()
        rows = parsed.where(crawled.isNotNull() & (kept | (crawled == F.lit(END_OF_INPUT))))
        # The end markers of both sides must not pair with each other.
        return rows.select(F.when(kept, F.col("doc_id")).otherwise(F.lit(f"\x00end of {name}")).alias(f"{name}_id"), F.col("source_file").alias(f"{name}_source_file"),
                           F.col("line_no").alias(f"{name}_line_no"), _clock(crawled).alias(f"{name}_seen")
                           ).withWatermark(f"{name}_seen", "1 day")

    judgments = side(RD.parse_judgment_lines(raw_line_stream(spark, judgment_dir, max_files_per_trigger)), "judgment")
    metadata = side(RD.parse_metadata_lines(raw_line_stream(spark, metadata_dir, max_files_per_trigger)), "metadata")
    days = f"interval {DAYS_TO_PARTNER} days"
    pairs = judgments.join(metadata, F.expr(
        f"judgment_id = metadata_id and metadata_seen >= judgment_seen - {days} and metadata_seen <= judgment_seen + {days}"),
        "full_outer")
    apart = (F.unix_seconds("metadata_seen") - F.unix_seconds("judgment_seen")) / 86400
    return _sink(pairs.select(F.coalesce("judgment_id", "metadata_id").alias("doc_id"), "judgment_source_file",
                              "judgment_line_no", "metadata_source_file", "metadata_line_no",
                              apart.cast("int").alias("days_apart")), out_dir, checkpoint_dir, available_now)
