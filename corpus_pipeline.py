"""From raw documents to packed training sequences, stage by stage.

Each stage takes the documents that the one before it kept, and its result is
stored before the next one starts.  All stages but the last return the columns
of ``documents``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from judicata.llm import jaccard, language, mixing, packing, passages, word_pieces
from judicata.llm.storage import free_name, own_columns
from judicata.session import fresh_path
from judicata.sources.tables import read_table

# Whole texts are handed to Python workers in small batches: large ones take most of an executor's memory
# outside the heap, and the longer the texts, the more of it.
BATCHES = {"spark.sql.execution.arrow.maxRecordsPerBatch": "1000",
           "spark.sql.execution.arrow.maxBytesPerBatch": str(4 << 20)}


Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def in_small_batches(stage: Stage) -> Stage:
    """``stage`` with ``BATCHES`` set.

    They stay set in the session, because most of the stage's work is done
    when the caller stores its result; ``settings_kept`` puts the old ones back.
    """
    @wraps(stage)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        for key, value in BATCHES.items():
            spark.conf.set(key, value)
        return stage(spark, docs, sf_dir)
    return run_stage


@contextmanager
def settings_kept(spark: SparkSession) -> Iterator[None]:
    """Put the session's own batch sizes back afterwards."""
    before = {key: spark.conf.get(key) for key in BATCHES}
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@in_small_batches
def keep_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in no language: null texts, texts without letters, and those no language claims.

    If no document has a language label, there are no languages to claim a
    text, and only null texts and those without letters go.
    """
    model = language.fit(docs, word_pieces.read_pieces())
    if not model.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    name = free_name(docs, "language")
    found = language.identify(docs, model, into=name).where(
        (F.col(f"{name}.lang_pred") != language.UNKNOWN) & (F.col(f"{name}.score") >= 0.5))
    return found.select(own_columns(docs))


@in_small_batches
def keep_first_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document, that with the smallest id, of each group of near copies.

    Rows that repeat both id and text count once.  A document without an id
    gets one made from its text, above all ids below 2**62.
    """
    made = F.lit(1 << 62) + F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1))
    docs = docs.withColumn("doc_id", F.coalesce("doc_id", made.cast(docs.schema["doc_id"].dataType)))
    kept = jaccard.similar_groups(docs).where("doc_id = component_id").select("doc_id")
    name = free_name(docs, "digest")
    return (docs.join(kept, "doc_id", "left_semi").withColumn(name, F.sha2(F.col("text").cast("binary"), 256))
            .dropDuplicates(["doc_id", name]).select(own_columns(docs)))


@in_small_batches
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages that an earlier document has; a document of which nothing is left goes.

    Line breaks, indents and all other white space outside the passages stay.
    """
    name = free_name(docs, "passages")
    cut = (passages.remove_repeated_passages(docs, into=name, keep_space=True)
           .where(f"{name}.n_words > {name}.n_removed"))
    new = {"text": F.col(f"{name}.text"), "n_chars": F.length(f"{name}.text").cast("long")}
    return cut.select([new[c].alias(c) if c in new else old for c, old in zip(docs.columns, own_columns(docs))])


@in_small_batches
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in training order, each as often as its source's weight asks for."""
    name = free_name(docs, "positions")
    uses = (mixing.mix(docs, whole=True).where(F.size("positions") > 0)
            .select("doc_id", F.col("positions").alias(name)).dropDuplicates(["doc_id"]))
    placed = docs.join(uses, "doc_id").withColumn(name, F.explode(name))
    return placed.orderBy(name, "doc_id").select(own_columns(docs))


@in_small_batches
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents in sequences of 2,048, in the order in which the documents are stored."""
    return packing.pack(docs, packing.read_tokenizer(), as_stored=True)


STAGES = [
    ("language", keep_languages),
    ("near copies", keep_first_of_near_copies),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the stored results lie in the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    root = fresh_path(spark, "corpus")
    with settings_kept(spark):
        for number, (_, stage) in enumerate(STAGES):
            path = f"{root}/{number}"
            stage(spark, docs, sf_dir).write.parquet(path)
            docs = spark.read.parquet(path)
    return docs
