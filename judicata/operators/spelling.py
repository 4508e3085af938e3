"""Names that differ by one character."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def one_edit_pairs(names: DataFrame) -> DataFrame:
    """(name_a, name_b), a before b, for all distinct names one insertion, deletion or replacement apart.

    Every name is joined on what is left of it without one of its characters.
    Two names of one length that agree on that at the same place differ in
    one replacement; a name that equals what is left of another lacks one
    character.  So equal keys are pairs of the result, and no others are made.

    Each name gives a row per character, far more than its stored size tells.
    So the rows are dealt over all shuffle partitions, however small they seem.
    """
    name = F.col("name")
    parts = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    names = names.repartition(parts, "name")
    shorter = names.select("name", F.explode(F.sequence(F.lit(1), F.length(name))).alias("place")).where("place <= length(name)")
    shorter = shorter.withColumn("rest", F.concat(F.substring(name, F.lit(1), F.col("place") - 1),
                                                  F.substring(name, F.col("place") + 1, F.length(name))))
    same_place = shorter.repartition(parts, "place", "rest")
    replaced = same_place.join(same_place.withColumnRenamed("name", "other"), ["place", "rest"]).where("name < other").select("name", "other")
    # Without any one of several equal neighbours the same is left, so only the first of them counts.
    first = (F.col("place") == 1) | (F.substring(name, F.col("place"), F.lit(1)) != F.substring(name, F.col("place") - 1, F.lit(1)))
    longer = shorter.where(first).select(F.col("rest"), F.col("name").alias("other")).repartition(parts, "rest")
    inserted = names.join(longer, names["name"] == longer["rest"]).select("name", "other")
    return replaced.unionByName(inserted).select(F.least("name", "other").alias("name_a"),
                                                 F.greatest("name", "other").alias("name_b"))
