"""Mask the names of private individuals in judgment texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from judicata.functions import rules as R

KEY = ["source_file", "line_no"]
MASK = "某"  # follows the surname in place of the given name
LONGEST_SURNAME = 3


def name_masks(lines: DataFrame, surnames: DataFrame) -> DataFrame:
    """(source_file, line_no, pattern, masks) of each line holding typed ``parties``.

    ``masks`` maps the name of each private individual to its masked form.
    ``pattern`` matches these names, the longest first; it is NULL for a line
    without any.
    """
    people = F.array_distinct(F.transform(
        F.filter("parties", lambda p: p["party_type"] == R.PARTY_TYPE_PERSON), lambda p: p["name"]))
    names = lines.select(*KEY, F.explode_outer(people).alias("name"))
    starts = F.array_distinct(F.array(*[F.substring("name", 1, n + 1) for n in range(LONGEST_SURNAME)]))
    found = names.withColumn("start", F.explode_outer(starts)).join(
        surnames.select("surname"), F.col("start") == F.col("surname"), "left")
    masked = found.groupBy(*KEY, "name").agg(F.max_by("surname", F.length("surname")).alias("surname"))
    entry = F.when(F.col("surname").isNotNull(), F.struct(
        (-F.length("name")).alias("order"), "name", F.concat("surname", F.lit(MASK)).alias("mask")))
    per_line = masked.groupBy(*KEY).agg(F.array_sort(F.collect_list(entry)).alias("entries"))
    pattern = F.array_join(F.transform("entries", lambda e: _quoted(e["name"])), "|")
    return per_line.select(*KEY, F.when(F.size("entries") > 0, pattern).alias("pattern"), F.map_from_entries(
        F.transform("entries", lambda e: F.struct(e["name"], e["mask"]))).alias("masks"))


def _quoted(name: Column) -> Column:
    """A pattern that matches ``name`` literally."""
    return F.concat(F.lit("\\Q"), F.replace(name, F.lit("\\E"), F.lit("\\E\\\\E\\Q")), F.lit("\\E"))


def mask_names(texts: DataFrame, masks: DataFrame) -> DataFrame:
    """(doc_id, text, n_masked): the texts with every name found by ``name_masks`` replaced, left to right."""
    found = F.regexp_extract_all("text", F.col("pattern"), F.lit(0))
    between = F.split("text", F.col("pattern"), -1)
    rows = texts.join(masks, KEY).select("doc_id", "text", "masks", found.alias("found"), between.alias("between"))
    # One piece of text more than names: the last one has no name after it.
    joined = F.array_join(F.zip_with("between", "found", lambda piece, name: F.concat(
        piece, F.coalesce(F.element_at("masks", name), F.lit("")))), "")
    return rows.select("doc_id", F.coalesce(joined, "text").alias("text"),
                       F.coalesce(F.size("found"), F.lit(0)).cast("long").alias("n_masked"))
