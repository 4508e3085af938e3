"""Parsing of raw crawled lines into typed rows, with rejected lines kept apart.

Every reader is a narrow projection: no shuffle, one output row per input
row at most, so the readers scale with the scan.  The dictionary readers
deduplicate, which is a small aggregation over fixed-size files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from judicata.session import stored

JUDGMENT_SOURCE = "judgment_lines"
METADATA_SOURCE = "metadata_lines"

REJECT_NO_PIPE = "no_pipe"
REJECT_NO_BODY = "no_body"
REJECT_TOO_FEW_FIELDS = "too_few_fields"

METADATA_FIELDS = ["doc_id", "title", "court", "type_name", "case_number", "year", "date"]
TAXONOMY_LEVELS = 4


# ------------------------------------------------------------ validity --

def filter_valid_records(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split rows carrying ``reject_reason`` into (kept, rejected)."""
    return df.where(F.col("reject_reason").isNull()), df.where(F.col("reject_reason").isNotNull())


# ------------------------------------------------------------- judgments --

def parse_judgment_lines(lines: DataFrame) -> DataFrame:
    """Split each line at its first pipe into doc_id and body.

    Adds ``doc_id``, ``body`` and ``reject_reason`` (NULL for a kept line,
    ``no_pipe`` when the line has no pipe, ``no_body`` when nothing follows
    it).  Nothing is trimmed.
    """
    pipe = F.instr(F.col("line"), "|")
    body = F.substring(F.col("line"), pipe + 1, F.lit(1 << 30))
    return lines.select(
        "source_file", "line_no", "line",
        F.when(pipe > 0, F.substring_index(F.col("line"), "|", 1)).alias("doc_id"),
        F.when(pipe > 0, body).alias("body"),
        F.when(pipe == 0, F.lit(REJECT_NO_PIPE))
         .when(F.length(body) == 0, F.lit(REJECT_NO_BODY))
         .alias("reject_reason"),
    )


def read_judgments(lines: DataFrame) -> DataFrame:
    """Kept judgment lines: (source_file, line_no, doc_id, body)."""
    return filter_valid_records(parse_judgment_lines(lines))[0].select("source_file", "line_no", "doc_id", "body")


def judgment_rejects(lines: DataFrame) -> DataFrame:
    """Rejected judgment lines in the quarantine layout."""
    return (filter_valid_records(parse_judgment_lines(lines))[1]
            .select(F.lit(JUDGMENT_SOURCE).alias("source_table"), "source_file", "line_no",
                    "reject_reason", "line"))


# -------------------------------------------------------------- metadata --

def _metadata_field_count(line: Column) -> Column:
    """Number of pipe-separated fields once trailing empty fields are dropped."""
    trimmed = F.regexp_replace(line, "\\|+\\z", "")
    return F.when(trimmed == "", F.lit(0)).otherwise(F.size(F.split(trimmed, "\\|", -1)))


def parse_metadata_lines(lines: DataFrame) -> DataFrame:
    """Split each metadata line into its seven named fields.

    Fields after the seventh are ignored; an inner empty field is the empty
    string.  ``reject_reason`` is ``too_few_fields`` for a line left with
    under seven fields once trailing empty fields are dropped.
    """
    fields = F.split(F.col("line"), "\\|", -1)
    return lines.select(
        "source_file", "line_no", "line",
        *[F.get(fields, i).alias(name) for i, name in enumerate(METADATA_FIELDS)],
        F.when(_metadata_field_count(F.col("line")) < len(METADATA_FIELDS),
               F.lit(REJECT_TOO_FEW_FIELDS)).alias("reject_reason"),
    )


def read_case_metadata(lines: DataFrame) -> DataFrame:
    """Kept metadata lines with their seven fields, keyed by source_file and line_no."""
    return filter_valid_records(parse_metadata_lines(lines))[0].select("source_file", "line_no", *METADATA_FIELDS)


def metadata_rejects(lines: DataFrame) -> DataFrame:
    """Rejected metadata lines in the quarantine layout."""
    return (filter_valid_records(parse_metadata_lines(lines))[1]
            .select(F.lit(METADATA_SOURCE).alias("source_table"), "source_file", "line_no",
                    "reject_reason", "line"))


def quarantine_rejected_lines(judgment_lines: DataFrame, metadata_lines: DataFrame) -> DataFrame:
    """Every rejected judgment or metadata line with the reason it was rejected."""
    return judgment_rejects(judgment_lines).unionByName(metadata_rejects(metadata_lines))


# ---------------------------------------------------------- dictionaries --

def read_cause_taxonomy(cause_lines: DataFrame) -> DataFrame:
    """Distinct (level, cause) names of the taxonomy.

    Fields 3 to 6 of each line hold the names at levels 1 to 4; a short line
    gives the levels it has, empty names are skipped.
    """
    fields = F.split(F.col("line"), "\\|", -1)
    levels = cause_lines.select(F.posexplode_outer(F.slice(fields, 3, TAXONOMY_LEVELS)).alias("pos", "cause")).where(F.col("cause").isNotNull())
    return (levels.where(F.col("cause") != "")
            .select((F.col("pos") + 1).cast("int").alias("level"), "cause")
            .distinct())


def read_surnames(surname_lines: DataFrame) -> DataFrame:
    """Distinct surname lines of one to three characters, untrimmed."""
    n_chars = F.length(F.col("line"))
    return (surname_lines.where(n_chars.between(1, 3))
            .select(F.col("line").alias("surname"), n_chars.cast("int").alias("n_chars"))
            .distinct())


def read_labelled_companies(company_lines: DataFrame) -> DataFrame:
    """Distinct company lines, exactly as written."""
    return company_lines.select(F.col("line").alias("company")).distinct()


# ------------------------------------------------------- raw text files --

SCHEME_RE = "^[a-zA-Z][a-zA-Z0-9+.-]*:(?://[^/]*)?"  # of a file's address, with the server


def _root_path(spark: SparkSession, root: str) -> str:
    """The full path of a folder or file without its scheme, up to the first name that holds a wildcard."""
    path = spark._jvm.org.apache.hadoop.fs.Path(root)
    full = path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).toUri().getPath()
    names = full.split("/")
    fixed = next((i for i, name in enumerate(names) if any(c in name for c in "*?[{")), len(names))
    return "/".join(names[:fixed]).rstrip("/")


def relative_path(file_path: Column, root_path: str) -> Column:
    """A file's path below ``root_path``, or its name when it is that file itself."""
    address = F.url_decode(F.replace(file_path, F.lit("+"), F.lit("%2B")))
    path = F.regexp_replace(address, SCHEME_RE, "")
    return F.when(path == root_path, F.substring_index(path, "/", -1)).otherwise(
        F.substring(path, len(root_path) + 2, 1 << 30))


def read_text_lines(spark: SparkSession, root: str, pattern: str | None = "*.txt") -> DataFrame:
    """Read text files as (source_file, line_no, line), each large file in several pieces.

    ``root`` is a folder or one file, by a relative, absolute or cluster
    path.  source_file is the path relative to the folder, or the file's
    name; line_no counts from 1.  A line feed, a carriage return or both
    together end a line, and nothing is trimmed.

    Each task numbers the lines of its pieces.  A first pass counts the lines
    of every piece, and their running total within the file is the number
    that a piece starts from.  So lines are numbered where they are read.
    """
    reader = spark.read.option("recursiveFileLookup", "true")
    if pattern and not root.endswith(pattern.lstrip("*")):
        reader = reader.option("pathGlobFilter", pattern)
    files = reader.text(root)
    lines = files.select(F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("piece"),
                         F.monotonically_increasing_id().alias("row"), F.col("value").alias("line"))
    pieces = lines.groupBy("path", "piece").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("path").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    pieces = stored(pieces.select("path", "piece", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1)
                                  .alias("offset")), "file_pieces")
    return lines.join(pieces, ["path", "piece"]).select(
        relative_path(F.col("path"), _root_path(spark, root)).alias("source_file"),
        (F.col("row") + F.col("offset")).alias("line_no"), "line")


def split_text_files(files: DataFrame, root: str) -> DataFrame:
    """Turn whole-file rows (``value``) into numbered lines, as ``read_text_lines`` numbers them."""
    value = F.regexp_replace("value", "(?:\r\n|\r|\n)\\z", "")
    lines = F.when(F.col("value") == "", F.array().cast("array<string>")).otherwise(F.split(value, "\r\n|\r|\n", -1))
    source = relative_path(F.col("_metadata.file_path"), _root_path(files.sparkSession, root))
    return (files.select(source.alias("source_file"), F.posexplode(lines).alias("pos", "line"))
            .select("source_file", (F.col("pos") + 1).cast("long").alias("line_no"), "line"))
