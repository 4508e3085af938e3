"""Order documents for training so that each source follows its own weight schedule.

A schedule says how much of the training data a source supplies at each moment
of training.  Its integral is the source's cumulative demand in words.  The
source's documents, in a shuffled but repeatable order, are read until that
demand is met, several times over if need be.  Inverting the demand gives the moment at which
each document is due, and sorting by it gives the training order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from judicata.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"



def with_targets(sources: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3) -> DataFrame:
    """Add weight and target to (source, source_size): shares by weight, at most ``most`` times the size.

    Sources take the weights in turn by code point, null last.  The words above a
    source's limit go to the others by weight, until none is above its own.
    """
    order = Window.orderBy(F.col("source").isNull(), F.col("source"))
    turn = (F.row_number().over(order) - 1) % len(weights)
    ranked = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")))
    ranked = ranked.withColumn("limit", F.col("source_size") * most)
    # Limits bind in the order of limit per weight.  Before each source in that order, share
    # what is left of the total among it and all later ones.
    fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").isNull(), F.col("source"))
    before, everything = fill.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    level = ranked.withColumn("level", left / weight_left)
    # The level rises while limits bind and falls after that.
    free = F.max(F.when(F.col("limit") >= F.col("level") * F.col("weight"), F.col("level"))).over(everything)
    return (level.withColumn("target", F.least(F.col("limit").cast("double"),
                                               F.coalesce(free * F.col("weight"), F.col("limit").cast("double"))))
            .select("source", "source_size", "weight", "target"))


def due(share: Column, tilt: Column) -> Column:
    """The moment (0 to 1) by which a source has supplied ``share`` of its target.

    Its weight falls linearly from 1 + tilt at the start of training to
    1 - tilt at the end, so the supply by moment t is t + tilt * t * (1 - t).
    """
    b = 1 + tilt
    return 2 * share / (b + F.sqrt(F.greatest(b * b - 4 * tilt * share, F.lit(0.0))))


def mix(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), most: int = 3, tilt: float = 0.5,
        seed: int = 42, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
        whole: bool = False) -> DataFrame:
    """(id, source, size, source_size, target, taken, positions) per document, in order of first use.

    size counts words, runs of characters other than ASCII white space.
    positions lists the moment of each use; taken is the number of words
    used.  A source's last document is cut where its demand ends, or with
    ``whole`` is used in full if at least half of it is due.  Heavier sources come
    earlier in training, lighter ones later, by ``tilt``.  Documents without
    words are never used.  A null source is a source of its own.  Repeated
    rows are separate documents; an empty table gives no rows.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), size.alias("size"))
    draw = F.xxhash64(F.col("id"), F.lit(seed))
    sized = sized.withColumn("draw", draw).withColumn("bucket", F.shiftrightunsigned("draw", 54).cast("int"))
    # Where each part of a source's order begins: at most 1,024 small rows a source.
    parts = sized.groupBy("source", "bucket").agg(F.sum("size").alias("part"))
    by_source = Window.partitionBy("source")
    parts = parts.select(
        "source", "bucket", F.sum("part").over(by_source).alias("source_size"),
        (F.sum("part").over(by_source.orderBy("bucket")) - F.col("part")).alias("part_start"))
    totals = with_targets(parts.select("source", "source_size").distinct(), weights, most)
    parts = parts.alias("p").join(totals.alias("t"), F.col("p.source").eqNullSafe(F.col("t.source"))).select(
        "p.source", "p.bucket", "p.source_size", "p.part_start", "t.weight", "t.target")
    in_part = Window.partitionBy("source", "bucket").orderBy("draw", "id").rowsBetween(Window.unboundedPreceding, 0)
    placed = sized.withColumn("in_part", F.sum("size").over(in_part) - F.col("size"))
    placed = placed.alias("d").join(parts.alias("p"), F.col("d.source").eqNullSafe(F.col("p.source"))
                                    & (F.col("d.bucket") == F.col("p.bucket"))).select(
        "d.id", "d.source", "d.size", "p.source_size", "p.weight", "p.target",
        (F.col("p.part_start") + F.col("d.in_part")).alias("start"))
    demand = F.round("target").cast("long")
    # Use number k of a document begins after k full readings of its source.
    begins = F.transform(F.sequence(F.lit(0), F.lit(most - 1)), lambda k: F.col("start") + k * F.col("source_size"))
    if whole:
        used = F.filter(begins, lambda b: (F.col("size") > 0) & (2 * (demand - b) >= F.col("size")))
        taken = F.size(used) * F.col("size")
    else:
        used = F.filter(begins, lambda b: (F.col("size") > 0) & (b < demand))
        taken = F.aggregate(used, F.lit(0).cast("long"), lambda n, b: n + F.least(F.col("size"), demand - b))
    lean = F.lit(tilt) * (2 * F.col("weight") / max(weights) - 1)
    moments = F.transform(used, lambda b: due(F.least(b / F.greatest("target", F.lit(1.0)), F.lit(1.0)), lean))
    out = placed.select(F.col("id").alias(id_col), F.col("source").alias(source_col), "size", "source_size", "target",
                        taken.cast("long").alias("taken"), moments.alias("positions"))
    return out.orderBy(F.element_at(F.concat("positions", F.array(F.lit(2.0))), 1), id_col)


def training_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of each document the mix of all sources takes, in training order."""
    return mix(read_table(spark, sf_dir, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "positions")
