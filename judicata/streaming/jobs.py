"""Restartable Structured Streaming jobs over crawled files as they land.

Every job reads a landing folder of raw-line files (Parquet with columns
source_file, line_no, line) as a file stream and keeps its progress in a
checkpoint folder, so a stopped job resumes where it left off: files already
processed are not read again and no row is lost or written twice.

* Stateless jobs (ingest, court fees) write through Spark's file sink, which
  commits each micro-batch exactly once.
* Jobs that regroup rows per batch (parties) use ``foreachBatch`` and write
  each batch into a folder named after its batch id, replaced as a whole if
  the batch is re-run after a failure.
* Jobs that need per-document state across batches (new documents per crawl
  date, live cases per court) keep it in Spark's state store, and each batch
  writes what changed.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from judicata.functions.dates import crawl_date
from judicata.operators import fees as FE
from judicata.operators import metadata as M
from judicata.operators import parties as P
from judicata.operators import versions as V
from judicata.sources import readers as RD

RAW_LINES_SCHEMA = "source_file string, line_no bigint, line string"
COMPACT_EVERY = 50  # batches of the metadata upsert


def raw_line_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int = 1000,
                    fmt: str = "parquet") -> DataFrame:
    """The landing folder as a stream of raw lines, a few files per micro-batch.

    ``fmt="parquet"``: files holding (source_file, line_no, line) rows.
    ``fmt="text"``: crawled text files under the folder, read whole and split
    into numbered lines, with source_file the path relative to the folder.
    """
    reader = spark.readStream.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "parquet":
        return reader.schema(RAW_LINES_SCHEMA).parquet(landing_dir)
    files = (reader.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.txt")
             .text(landing_dir, wholetext=True))
    return RD.split_text_files(files, landing_dir)


def _sink(df: DataFrame, out_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start(out_dir)


def _batch_writer(out_dir: str, build):
    """foreachBatch function writing ``build(batch)`` to ``out_dir/batch_id=N``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}"))
    return write


def _foreach(df: DataFrame, fn, checkpoint: str, available_now: bool, mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.foreachBatch(fn).option("checkpointLocation", checkpoint).outputMode(mode)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


# ------------------------------------------------------------ ingestion --

def start_judgment_ingest(spark: SparkSession, landing_dir: str, table_dir: str, quarantine_dir: str,
                          checkpoint_dir: str, available_now: bool = True,
                          fmt: str = "parquet",
                          max_files_per_trigger: int = 1000) -> list[StreamingQuery]:
    """Parse judgment lines into a table and quarantine rejected lines.

    Two file-sink queries over the same landing folder, each with its own
    checkpoint: parsed rows with their crawl date, and rejected lines.
    """
    lines = raw_line_stream(spark, landing_dir, max_files_per_trigger, fmt=fmt)
    parsed = RD.parse_judgment_lines(lines)
    kept = (parsed.where(F.col("reject_reason").isNull())
            .select("source_file", "line_no", "doc_id", "body",
                    crawl_date(F.col("source_file")).alias("crawl_date")))
    rejected = (parsed.where(F.col("reject_reason").isNotNull())
                .select(F.lit(RD.JUDGMENT_SOURCE).alias("source_table"), "source_file", "line_no",
                        "reject_reason", "line"))
    return [_sink(kept, table_dir, os.path.join(checkpoint_dir, "table"), available_now),
            _sink(rejected, quarantine_dir, os.path.join(checkpoint_dir, "quarantine"), available_now)]


def start_court_fees(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                     available_now: bool = True, fmt: str = "parquet",
                     max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Court-fee rows of each landing file, appended as files are processed."""
    judgments = RD.read_judgments(raw_line_stream(spark, landing_dir, max_files_per_trigger, fmt=fmt))
    return _sink(FE.court_fees(judgments), out_dir, checkpoint_dir, available_now)


def start_case_parties(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       taxonomy: DataFrame, surnames: DataFrame, companies: DataFrame,
                       available_now: bool = True,
                       max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Parties and cause of each landing file; dictionaries are read once and cached."""
    tax, sn, co = taxonomy.cache(), surnames.cache(), companies.cache()

    def build(batch: DataFrame) -> DataFrame:
        return P.case_parties(RD.read_judgments(batch), tax, sn, co)

    return _foreach(raw_line_stream(spark, landing_dir, max_files_per_trigger), _batch_writer(out_dir, build),
                    checkpoint_dir, available_now)


# ------------------------------------------------------- crawl volumes --

def start_crawl_volume(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                       available_now: bool = True,
                       max_files_per_trigger: int = 1000) -> list[StreamingQuery]:
    """Lines, kept and rejected lines per crawl date, and each document's first crawl date.

    ``out_dir/counts`` gets per-batch line counts per crawl date;
    ``out_dir/first_seen`` gets, per batch, the documents whose earliest
    kept crawl date changed, from a streaming aggregation whose state holds
    every document seen so far.
    """
    lines = raw_line_stream(spark, landing_dir, max_files_per_trigger)
    parsed = RD.parse_judgment_lines(lines).select(
        crawl_date(F.col("source_file")).alias("crawl_date"), "doc_id",
        F.col("reject_reason").isNull().alias("kept"))

    def counts(batch: DataFrame) -> DataFrame:
        return batch.groupBy("crawl_date").agg(
            F.count(F.lit(1)).alias("n_lines"), F.count_if("kept").alias("n_kept"),
            F.count_if(~F.col("kept")).alias("n_rejected"))

    q1 = _foreach(parsed, _batch_writer(os.path.join(out_dir, "counts"), counts),
                  os.path.join(checkpoint_dir, "counts"), available_now)
    first = (parsed.where(F.col("kept")).groupBy("doc_id")
             .agg(F.min("crawl_date").alias("first_seen")))
    q2 = _foreach(first, _batch_writer(os.path.join(out_dir, "first_seen"), lambda b: b),
                  os.path.join(checkpoint_dir, "first_seen"), available_now, mode="update")
    return [q1, q2]


def crawl_volume(spark: SparkSession, out_dir: str) -> DataFrame:
    """The crawl-volume table from the stream's outputs."""
    counts = (spark.read.parquet(os.path.join(out_dir, "counts"))
              .groupBy("crawl_date").agg(F.sum("n_lines").alias("n_lines"), F.sum("n_kept").alias("n_kept"),
                                         F.sum("n_rejected").alias("n_rejected")))
    first = (spark.read.parquet(os.path.join(out_dir, "first_seen"))
             .groupBy("doc_id").agg(F.min("first_seen").alias("crawl_date"))
             .groupBy("crawl_date").agg(F.count(F.lit(1)).alias("n_new_docs")))
    first = first.withColumnRenamed("crawl_date", "first_date")  # NULL for files without a date
    return (counts.join(first, F.equal_null("crawl_date", "first_date"), "left")
            .select("crawl_date", F.col("n_lines").cast("long"), F.col("n_kept").cast("long"),
                    F.col("n_rejected").cast("long"),
                    F.coalesce("n_new_docs", F.lit(0)).cast("long").alias("n_new_docs")))


# ------------------------------------------------------------ metadata --

def _court_moves(key: tuple, rows: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep a document's current metadata row; report the court it joins and the one it leaves."""
    old = state.get if state.exists else None
    new = old
    for part in rows:
        for file, line, court in zip(part["source_file"], part["line_no"], part["court"]):
            if new is None or (file, int(line)) > new[:2]:
                new = (file, int(line), court if isinstance(court, str) else None)
    if new != old:
        state.update(new)
    if old is None:
        yield pd.DataFrame({"court": [new[2]], "change": [1]})
    elif new[2] != old[2]:
        yield pd.DataFrame({"court": [new[2], old[2]], "change": [1, -1]})


def start_live_cases(spark: SparkSession, landing_dir: str, out_dir: str, checkpoint_dir: str,
                     available_now: bool = True,
                     max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Number of documents per court, brought up to date by every batch of metadata.

    The state store keeps each document's current row (the greatest
    source_file, then line_no).  A batch yields only the courts that gained
    or lost documents; they are added to the counts of the batch before, and the new
    counts, one row per court, are written to ``out_dir/batch_id=N``.
    """
    rows = M.case_metadata(RD.read_case_metadata(raw_line_stream(spark, landing_dir, max_files_per_trigger)))
    moves = rows.select("doc_id", "source_file", "line_no", "court").groupBy("doc_id").applyInPandasWithState(
        _court_moves, "court string, change long", "source_file string, line_no long, court string", "update",
        GroupStateTimeout.NoTimeout)

    def count(batch: DataFrame, batch_id: int) -> None:
        changes = batch.select("court", F.col("change").alias("n_cases"))
        if batch_id > 0:
            changes = changes.unionByName(spark.read.parquet(os.path.join(out_dir, f"batch_id={batch_id - 1}")))
        (changes.groupBy("court").agg(F.sum("n_cases").alias("n_cases"))
         .write.mode("overwrite").parquet(os.path.join(out_dir, f"batch_id={batch_id}")))

    return _foreach(moves, count, checkpoint_dir, available_now, mode="update")


def live_cases(spark: SparkSession, out_dir: str) -> DataFrame:
    """Cases per court as of the newest batch."""
    counts = spark.read.parquet(out_dir)
    newest = counts.agg(F.max("batch_id")).first()[0]
    return counts.where((F.col("batch_id") == newest) & (F.col("n_cases") > 0)).select("court", "n_cases")


def start_metadata_upsert(spark: SparkSession, landing_dir: str, table_root: str, checkpoint_dir: str,
                          available_now: bool = True, max_files_per_trigger: int = 1000) -> StreamingQuery:
    """Keep the case_metadata table keyed by doc_id up to date, batch by batch.

    Each batch writes only its own rows, one per doc_id, to a folder of its
    own; a batch re-run after a failure replaces that folder.  Every
    ``COMPACT_EVERY`` batches, all rows so far are merged into one table, so a reader
    never has more folders than that to merge.
    """
    def build(batch: DataFrame) -> DataFrame:
        return V.case_metadata_upsert(M.case_metadata(RD.read_case_metadata(batch)))

    stream = raw_line_stream(spark, landing_dir, max_files_per_trigger)
    return _foreach(stream, keyed_batches(table_root, build, V.merge_upserts), checkpoint_dir, available_now)


def keyed_batches(table_root: str, build: Callable[[DataFrame], DataFrame],
                  merge: Callable[[DataFrame], DataFrame]) -> Callable[[DataFrame, int], None]:
    """foreachBatch function keeping a keyed table: ``build`` gives a batch's rows, ``merge`` one row per key of many."""
    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(os.path.join(table_root, f"batch-{batch_id}"))
        if (batch_id + 1) % COMPACT_EVERY == 0:
            merged = _merged(batch.sparkSession, table_root, merge, batch_id - COMPACT_EVERY, batch_id)
            merged.write.mode("overwrite").parquet(os.path.join(table_root, f"merged-{batch_id}"))
    return write


def _merged(spark: SparkSession, table_root: str, merge: Callable[[DataFrame], DataFrame], merged: int,
            last: int) -> DataFrame:
    """The table merged up to one batch (none if negative) with the batches after it."""
    parts = [f"merged-{merged}"] if merged >= 0 else []
    parts += [f"batch-{i}" for i in range(max(merged, -1) + 1, last + 1)]
    return merge(spark.read.parquet(*[os.path.join(table_root, part) for part in parts]))


def keyed_version(spark: SparkSession, table_root: str, merge: Callable[[DataFrame], DataFrame],
                  batch_id: int) -> DataFrame:
    """A table kept by ``keyed_batches`` as of ``batch_id``."""
    return _merged(spark, table_root, merge, (batch_id + 1) // COMPACT_EVERY * COMPACT_EVERY - 1, batch_id)


def newest_batch(spark: SparkSession, table_root: str) -> int | None:
    """The last batch that was written whole, None before the first."""
    done = spark._jvm.org.apache.hadoop.fs.Path(os.path.join(table_root, "batch-*", "_SUCCESS"))
    found = done.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(done)
    return max((int(f.getPath().getParent().getName().split("-")[-1]) for f in found), default=None)


def metadata_upsert_version(spark: SparkSession, table_root: str, batch_id: int) -> DataFrame:
    """The keyed metadata table as of ``batch_id``."""
    return keyed_version(spark, table_root, V.merge_upserts, batch_id)


def run_to_end(queries) -> None:
    """Wait for available-now queries to finish, raising their failure if any."""
    qs = queries if isinstance(queries, list) else [queries]
    for q in qs:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()
