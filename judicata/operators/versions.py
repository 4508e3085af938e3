"""Versions of re-crawled documents: current versions, copies and conflicts.

A document id can arrive several times: as an exact copy, or re-issued with a
changed body or metadata.  The current version is always the one with the
greatest (source_file, line_no), since file paths sort in arrival order.

Grouping is by doc_id.  All aggregates used here are decomposable (max of a
struct, counts, min/max), so Spark combines them map-side before the shuffle
and a doc_id holding a large share of the rows never lands whole in one
task.  Bodies are compared through a SHA-256 fingerprint, so the shuffles
move 32-byte digests instead of judgment texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from judicata.operators.asof import newest_per_day
from judicata.operators.metadata import CASE_METADATA_COLUMNS


def body_fingerprint(body: Column) -> Column:
    """SHA-256 digest of a body, used to compare bodies without moving them."""
    return F.unhex(F.sha2(body, 256))


def current_version_keys(judgments: DataFrame) -> DataFrame:
    """(doc_id, source_file, line_no) of the current line of each doc_id.

    Only small key columns are shuffled.
    """
    cur = F.max(F.struct("source_file", "line_no")).alias("cur")
    return (judgments.groupBy("doc_id").agg(cur)
            .select("doc_id", "cur.source_file", "cur.line_no"))


def current_rows(frame: DataFrame, payload: list[str]) -> DataFrame:
    """The current line's row of each doc_id from a frame with one row per kept line.

    One aggregation carries the payload in the maximum of (source_file,
    line_no, payload...): it is combined map-side, so a doc_id with many
    versions never lands whole in one task, and no second scan or join is
    needed.  Returns doc_id, source_file, line_no and the payload columns.
    """
    cur = F.max(F.struct("source_file", "line_no", *payload)).alias("cur")
    return frame.groupBy("doc_id").agg(cur).select("doc_id", "cur.*")


def latest_judgments(judgments: DataFrame) -> DataFrame:
    """One current version per doc_id with its body and version counts.

    The counts come from keys and digests alone; bodies move once, for the join.
    """
    fp = F.col("fp")
    stats = (judgments.select("doc_id", "source_file", "line_no", body_fingerprint(F.col("body")).alias("fp"))
             .groupBy("doc_id")
             .agg(F.max(F.struct("source_file", "line_no")).alias("cur"),
                  F.count(F.lit(1)).alias("n_versions"),
                  F.count_distinct(fp).alias("n_distinct_bodies"))
             .select("doc_id", F.col("cur.source_file").alias("source_file"),
                     F.col("cur.line_no").alias("line_no"), "n_versions", "n_distinct_bodies"))
    bodies = judgments.select("source_file", "line_no", "body")
    return (stats.join(bodies, ["source_file", "line_no"])
            .select("doc_id", "source_file", "line_no", "body", "n_versions", "n_distinct_bodies"))


def duplicate_judgment_lines(judgments: DataFrame) -> DataFrame:
    """Groups of kept lines with equal doc_id and body, two or more strong."""
    key = F.struct("source_file", "line_no")
    return (judgments
            .select("doc_id", "source_file", "line_no",
                    body_fingerprint(F.col("body")).alias("fp"),
                    F.length("body").alias("body_chars"))
            .groupBy("doc_id", "fp")
            .agg(F.count(F.lit(1)).alias("n_copies"), F.min(key).alias("first"),
                 F.max(key).alias("last"), F.max("body_chars").alias("body_chars"))
            .where(F.col("n_copies") >= 2)
            .select("doc_id",
                    F.col("first.source_file").alias("first_source_file"),
                    F.col("first.line_no").alias("first_line_no"),
                    F.col("last.source_file").alias("last_source_file"),
                    F.col("last.line_no").alias("last_line_no"),
                    "n_copies", F.col("body_chars").cast("int").alias("body_chars")))


def conflicting_doc_versions(judgments: DataFrame) -> DataFrame:
    """doc_ids whose kept lines hold two or more distinct bodies."""
    return (judgments
            .groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.count_distinct(body_fingerprint(F.col("body"))).alias("n_bodies"),
                 F.min("source_file").alias("first_source_file"),
                 F.max("source_file").alias("last_source_file"))
            .where(F.col("n_bodies") >= 2))


# -------------------------------------------------------------- metadata --

_UPSERT_VALUE_COLUMNS = [c for c in CASE_METADATA_COLUMNS if c != "doc_id"]
UPSERT_COLUMNS = ["doc_id"] + _UPSERT_VALUE_COLUMNS + ["version_count"]


def case_metadata_upsert(case_metadata: DataFrame) -> DataFrame:
    """One current case_metadata row per doc_id, with its number of versions."""
    cur = F.max(F.struct(*_UPSERT_VALUE_COLUMNS)).alias("cur")
    return (case_metadata.groupBy("doc_id")
            .agg(cur, F.count(F.lit(1)).alias("version_count"))
            .select("doc_id", *[F.col("cur." + c).alias(c) for c in _UPSERT_VALUE_COLUMNS],
                    "version_count"))


def merge_upserts(parts: DataFrame) -> DataFrame:
    """One row per doc_id from the rows of several upsert tables, each built from metadata lines of its own."""
    cur = F.max(F.struct(*_UPSERT_VALUE_COLUMNS)).alias("cur")
    return (parts.groupBy("doc_id").agg(cur, F.sum("version_count").alias("version_count"))
            .select("doc_id", *[F.col("cur." + c).alias(c) for c in _UPSERT_VALUE_COLUMNS], "version_count"))


def merge_metadata_batch(current: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge one batch of case_metadata rows into an upsert table.

    A batch row counts as a new version only when its (source_file, line_no)
    is greater than the document's current one.  Batches arrive in
    source_file order, so every genuinely new row passes this test, while
    re-applying a batch that is already merged changes nothing.
    """
    cur_keys = current.select("doc_id", F.struct("source_file", "line_no").alias("cur_key"))
    fresh = (batch.join(cur_keys, "doc_id", "left")
             .where(F.col("cur_key").isNull()
                    | (F.struct("source_file", "line_no") > F.col("cur_key")))
             .drop("cur_key"))
    fresh_agg = (fresh.groupBy("doc_id")
                 .agg(F.max(F.struct(*_UPSERT_VALUE_COLUMNS)).alias("new"),
                      F.count(F.lit(1)).alias("n_new")))
    merged = current.select("doc_id", F.struct(*_UPSERT_VALUE_COLUMNS).alias("old"),
                            "version_count").join(fresh_agg, "doc_id", "full_outer")
    pick = F.when(F.col("new").isNotNull(), F.col("new")).otherwise(F.col("old"))
    return merged.select(
        "doc_id", *[pick.getField(c).alias(c) for c in _UPSERT_VALUE_COLUMNS],
        (F.coalesce(F.col("version_count"), F.lit(0)) + F.coalesce(F.col("n_new"), F.lit(0)))
        .alias("version_count"))


METADATA_VALUES = ["title", "court", "case_number", "year", "date", "trial_stage", "case_type", "doc_type"]
CHANGE_COLUMNS = ["crawl_date", "change", "doc_id", *METADATA_VALUES]
GAINED, LOST = "gained", "lost"


def metadata_changes(case_metadata: DataFrame) -> DataFrame:
    """What each crawl batch changes in the current metadata: rows gained and rows lost.

    ``case_metadata`` has a crawl_date; rows without one are left out.  A
    document whose values stay the same gives no row.
    """
    days = newest_per_day(case_metadata, "doc_id", "crawl_date", ["source_file", "line_no"], METADATA_VALUES)
    now = F.struct(*[F.col("fact." + c).alias(c) for c in METADATA_VALUES])
    steps = days.select("doc_id", "crawl_date", now.alias("now")).withColumn(
        "old", F.lag("now").over(Window.partitionBy("doc_id").orderBy("crawl_date")))
    steps = steps.where(~F.equal_null("now", "old"))

    def change(kind: str, values: str) -> Column:
        return F.when(F.col(values).isNotNull(), F.struct(F.lit(kind).alias("change"), F.col(values).alias("row")))

    return (steps.select("crawl_date", "doc_id", F.explode(F.array(change(GAINED, "now"), change(LOST, "old"))).alias("c"))
            .where("c is not null").select("crawl_date", "c.change", "doc_id", "c.row.*"))


def follow_changes(table: DataFrame, changes: DataFrame) -> DataFrame:
    """A copy of the metadata table (doc_id and its values) after the changes of one batch."""
    lost = changes.where(F.col("change") == LOST).select("doc_id")
    gained = changes.where(F.col("change") == GAINED).select("doc_id", *METADATA_VALUES)
    return table.join(lost, "doc_id", "left_anti").select("doc_id", *METADATA_VALUES).unionByName(gained)


def metadata_conflicts(case_metadata: DataFrame) -> DataFrame:
    """doc_ids whose metadata rows disagree on court, case type, stage or date.

    Distinct counts treat NULL as a value of its own (each value is wrapped
    in a struct, which is never NULL itself).
    """
    def n_distinct(c):
        return F.count_distinct(F.struct(c))

    return (case_metadata.groupBy("doc_id")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 n_distinct("court").alias("n_courts"),
                 n_distinct("case_type").alias("n_case_types"),
                 n_distinct("trial_stage").alias("n_stages"),
                 n_distinct("date").alias("n_dates"))
            .where((F.col("n_rows") >= 2)
                   & ((F.col("n_courts") > 1) | (F.col("n_case_types") > 1)
                      | (F.col("n_stages") > 1) | (F.col("n_dates") > 1))))
