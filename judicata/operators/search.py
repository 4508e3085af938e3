"""Ranked text search (BM25) over a stored index of neighbouring characters.

Chinese text has no blanks between words, so terms are pairs of neighbouring
characters.  The index is cut into blocks of documents.  A block is one row
with the terms of its documents in order and, for each, the documents that
hold it.  A search scores every block by itself and passes on only its best
documents, so what it shuffles depends on the queries, not on the texts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_DOCS = 2048
BLOCK_CHARS = 1 << 21
K1, B = 1.2, 0.75  # usual weights of term frequency and document length
# A block is a row of several megabytes, and Spark reads a row group of up to 4,096 rows at once.
GROUP_ROWS = {"parquet.block.row.count.limit": "4"}


def terms(text: str) -> np.ndarray:
    """The text's pairs of neighbouring characters as numbers, in order."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    return points[:-1] << 21 | points[1:]


BLOCK_TYPE = "docs array<string>, lengths array<int>, terms array<long>, df array<int>, postings array<int>, tf array<int>"


def _block(ids: list[str], found: list[tuple[np.ndarray, np.ndarray]], lengths: list[int]) -> pa.RecordBatch:
    term = np.concatenate([f[0] for f in found])
    doc = np.repeat(np.arange(len(found), dtype=np.int32), [len(f[0]) for f in found])
    tf = np.concatenate([f[1] for f in found]).astype(np.int32)
    order = np.argsort(term, kind="stable")
    distinct, df = np.unique(term, return_counts=True)
    columns = [ids, np.array(lengths, np.int32), distinct, df.astype(np.int32), doc[order], tf[order]]
    return pa.RecordBatch.from_arrays([pa.array([c]) for c in columns], ["docs", "lengths", "terms", "df", "postings", "tf"])


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ids, found, lengths = [], [], []
    for batch in batches:
        for name, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            pairs = terms(text.as_py() or "")
            ids.append(name)
            found.append(np.unique(pairs, return_counts=True))
            lengths.append(len(pairs))
            if len(ids) >= BLOCK_DOCS or sum(lengths) >= BLOCK_CHARS:
                yield _block(ids, found, lengths)
                ids, found, lengths = [], [], []
    if ids:
        yield _block(ids, found, lengths)


def write_index(docs: DataFrame, path: str) -> None:
    """Index (doc_id, text) under ``path``: the blocks, and how many documents hold each term."""
    docs.select("doc_id", "text").mapInArrow(_blocks, BLOCK_TYPE).write.options(**GROUP_ROWS).parquet(os.path.join(path, "blocks"))
    blocks = docs.sparkSession.read.parquet(os.path.join(path, "blocks"))
    counts = (blocks.select(F.explode(F.arrays_zip("terms", "df")).alias("t")).groupBy(F.col("t.terms").alias("term"))
              .agg(F.sum("t.df").alias("df")))
    counts.repartitionByRange("term").sortWithinPartitions("term").write.parquet(os.path.join(path, "terms"))


def search(spark: SparkSession, path: str, queries: list[str], best: int = 10) -> DataFrame:
    """(query, rank, doc_id, score): the ``best`` documents of each query by BM25, rounded to 6 decimals.

    Ties go to the smaller doc_id.  Documents without a term of the query are
    never returned, and a query of fewer than two characters finds nothing.
    """
    blocks = spark.read.parquet(os.path.join(path, "blocks"))
    total = blocks.select(F.size("docs").alias("n"), F.aggregate("lengths", F.lit(0).cast("long"), lambda a, x: a + x).alias("chars")) \
        .agg(F.sum("n").alias("n"), F.sum("chars").alias("chars")).first()
    wanted = {q: np.unique(terms(q)) for q in queries}
    asked = spark.createDataFrame([(int(t),) for t in sorted({t for v in wanted.values() for t in v.tolist()})], "term long")
    known = spark.read.parquet(os.path.join(path, "terms")).join(asked, "term", "left_semi")
    df = {r.term: r.df for r in known.collect()}  # no more than the queries have terms
    n = total.n or 0
    weights = []
    for query, own in wanted.items():
        held = [(t, float(np.log(1 + (n - df[t] + 0.5) / (df[t] + 0.5)))) for t in own.tolist() if t in df]
        if held:
            weights.append((query, held))
    shared = spark.sparkContext.broadcast((weights, (total.chars or 0) / n if n else 1.0))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, mean = shared.value
        for batch in batches:
            for i in range(batch.num_rows):
                ids, length, term, df, doc, tf = (c[i].values for c in batch.columns)
                ids, (length, term, df, doc, tf) = ids.to_pylist(), (x.to_numpy() for x in (length, term, df, doc, tf))
                end = np.cumsum(df)
                damp = K1 * (1 - B + B * length / mean)
                place = np.empty(len(ids), np.int64)
                place[sorted(range(len(ids)), key=ids.__getitem__)] = np.arange(len(ids))
                names, docs, scores = [], [], []
                for query, held in weights:
                    score = np.zeros(len(ids))
                    for t, idf in held:
                        k = int(np.searchsorted(term, t))
                        if k < len(term) and term[k] == t:
                            at = slice(end[k] - df[k], end[k])
                            score[doc[at]] += idf * (K1 + 1) * tf[at] / (tf[at] + damp[doc[at]])
                    hit = np.flatnonzero(score)
                    value = np.round(score[hit], 6)
                    top = np.lexsort((place[hit], -value))[:best]
                    names += [query] * len(top)
                    docs += [ids[j] for j in hit[top].tolist()]
                    scores += value[top].tolist()
                yield pa.RecordBatch.from_arrays([pa.array(names, pa.string()), pa.array(docs, pa.string()),
                                                  pa.array(scores, pa.float64())], ["query", "doc_id", "score"])

    order = Window.partitionBy("query").orderBy(F.col("score").desc(), "doc_id")
    found = blocks.select("docs", "lengths", "terms", "df", "postings", "tf").mapInArrow(
        run, "query string, doc_id string, score double")
    return (found.withColumn("rank", F.row_number().over(order).cast("int")).where(F.col("rank") <= best)
            .select("query", "rank", "doc_id", "score"))
