"""Grade documents with an ordinal regression on hashed text.

Ratings are ordered grades.  One weight per hashed text feature gives a
document's score, and increasing thresholds cut the score's axis into grades
(the cumulative-link model), so all grades share the same evidence.  The
result is an expected grade and the probability of reaching a given grade.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from judicata.llm import words as W
from judicata.sources.tables import read_table

U = np.uint64
FEATURE_BITS = 20
STEMS = (5, 6, 7, 8)  # bytes; a word's beginnings stand for its inflected and compound forms
STYLES = 8


class Model(NamedTuple):
    weight: np.ndarray  # of hashed words and stems, then of the style measures
    thresholds: np.ndarray


_LETTERS = np.zeros(256, bool)
_LETTERS[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


def _features(s: W.Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(features, their edges per document, style measures): each word and stem of a text counts once."""
    upper = (s.data >= 65) & (s.data <= 90)
    letters = _LETTERS[s.data]
    spans = W.ranges(s, _LETTERS)
    low = W.lower_ascii(s)
    n = len(s.off) - 1
    doc = np.repeat(np.arange(n), np.diff(spans.edge))
    found = [doc << FEATURE_BITS | (W.hashes(low.data, spans) >> U(64 - FEATURE_BITS)).astype(np.int64)]
    for k in STEMS:
        longer = spans.end - spans.start >= k
        stem = W.hashes(low.data, W.Spans(spans.start[longer], spans.start[longer] + k, spans.edge))
        found.append(doc[longer] << FEATURE_BITS | (stem >> U(64 - FEATURE_BITS)).astype(np.int64))
    pair = W.distinct(np.concatenate(found))
    distinct = np.bincount(W.distinct(found[0]) >> FEATURE_BITS, minlength=n)

    def count(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[s.off])

    size, words = np.maximum(np.diff(s.off), 1), np.maximum(np.diff(spans.edge), 1)
    marks = ~letters & (s.data > 32)
    style = np.stack([count(upper) / size, count(marks) / size, count((s.data >= 48) & (s.data <= 57)) / size,
                      distinct / words, np.log1p(words) / 10, count(s.data == 33) / words,
                      count(s.data == 124) / words, np.ones(n)], axis=1)
    return pair & ((1 << FEATURE_BITS) - 1), np.searchsorted(pair, np.arange(n + 1) << FEATURE_BITS), style


def _logistic(x: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(x / 2))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for s in W.slices(batch.column(0)):
            feature, edge, style = _features(s)
            lists = pa.ListArray.from_arrays(pa.array(edge.astype(np.int32)), pa.array(feature.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(1).slice(s.first, len(style)), lists, pa.array(list(style), pa.list_(pa.float64()))],
                ["grade", "feature", "style"])


def fit(rated: DataFrame, sample: int = 8_000, epochs: int = 80, seen_in: int = 5,
        shrink: float = 2e-4,
        id_col: str = "doc_id", text_col: str = "text", grade_col: str = "grade") -> Model:
    """Learn from about ``sample`` rated texts, picked by a hash of the id; grades are 0, 1, 2, ...

    Rows with a null grade are left out.  Features are computed on the
    executors; only those of the sample reach the driver.  Words and stems
    found in fewer than ``seen_in`` of these texts are ignored, and weak
    weights shrink to zero, so that what remains holds for new texts.
    """
    rated = rated.where(F.col(grade_col).isNotNull())
    n = rated.count()
    parts = 1 << 20
    chosen = rated.where(F.pmod(F.xxhash64(id_col), F.lit(parts)) < int(parts * min(1.0, sample / max(n, 1))) + 1)
    table = chosen.select(F.col(text_col).alias("text"), F.col(grade_col).cast("int").alias("grade")).mapInArrow(
        _extract, "grade int, feature array<int>, style array<double>").toArrow()
    grade = table.column("grade").to_numpy()
    size = (1 << FEATURE_BITS) + STYLES
    weight = np.zeros(size)
    if not len(grade) or grade.max() == 0:
        return Model(weight, np.zeros(0))
    levels = int(grade.max())
    share = [np.clip((grade >= k).mean(), 1e-3, 1 - 1e-3) for k in range(1, levels + 1)]
    thresholds = np.maximum.accumulate([np.log((1 - p) / p) for p in share])
    lists = table.column("feature").combine_chunks()
    feature = lists.flatten().to_numpy()
    row = np.repeat(np.arange(len(grade), dtype=np.int32), lists.value_lengths().to_numpy())
    common = np.bincount(feature, minlength=1 << FEATURE_BITS)[feature] >= seen_in
    feature, row = feature[common], row[common]
    style = np.stack(table.column("style").to_numpy())
    words = slice(0, 1 << FEATURE_BITS)
    above = (grade[:, None] >= np.arange(1, levels + 1)).astype(float)
    # Adaptive gradient steps on the sum of all cumulative log losses.
    first, second = np.zeros(size), np.zeros(size)
    t_first, t_second = np.zeros(levels), np.zeros(levels)
    for step in range(1, epochs + 1):
        score = np.bincount(row, weight[feature], len(grade)) + style @ weight[-STYLES:]
        error = _logistic(score[:, None] - thresholds) - above
        by_text = error.sum(axis=1) / len(grade)
        slope = np.concatenate([np.bincount(feature, by_text[row], 1 << FEATURE_BITS), by_text @ style])
        t_slope = -error.mean(axis=0)
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope ** 2
        t_first, t_second = 0.9 * t_first + 0.1 * t_slope, 0.99 * t_second + 0.01 * t_slope ** 2
        fix = np.sqrt(1 - 0.99 ** step) / (1 - 0.9 ** step)
        pace = 0.1 * fix / (np.sqrt(second) + 1e-4)
        weight -= pace * first
        weight[words] = np.sign(weight[words]) * np.maximum(np.abs(weight[words]) - shrink * pace[words], 0)
        thresholds = np.maximum.accumulate(thresholds - 0.1 * fix * t_first / (np.sqrt(t_second) + 1e-8))
    return Model(weight, thresholds)


def grade(docs: DataFrame, model: Model, keep_from: int = 1, keep_at: float = 0.5, id_col: str = "doc_id",
          text_col: str = "text") -> DataFrame:
    """(id, expected_grade, p_keep, kept) per document.

    p_keep is the probability of a grade of ``keep_from`` or more; kept is
    true from ``keep_at`` on.  A null or empty text has grade 0 and is not
    kept.  A model learned from no ratings, or from one grade, keeps every other text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weight, thresholds = shared.value
        for batch in batches:
            for s in W.slices(batch.column(1)):
                feature, edge, style = _features(s)
                score = W.sums(weight[feature], edge) + style @ weight[-STYLES:]
                tail = _logistic(score[:, None] - thresholds)
                text = np.diff(s.off) > 0
                p = (tail[:, keep_from - 1] if len(thresholds) >= keep_from else np.ones(len(tail))) * text
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(s.first, len(p)), pa.array(tail.sum(axis=1) * text), pa.array(p),
                     pa.array(text & (p >= keep_at))], ["id", "expected_grade", "p_keep", "kept"])

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"id {id_type}, expected_grade double, p_keep double, kept boolean"
                             ).withColumnRenamed("id", id_col)


def ratings(labels: DataFrame) -> DataFrame:
    """(doc_id, grade): 0 toxic, 1 harmless but poor, 2 good."""
    return labels.select("doc_id", F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1)
                         .when(F.col("quality") == 1, 2).alias("grade"))


def graded_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expected grade of every document, and whether it is likely to be harmless."""
    docs = read_table(spark, sf_dir, "documents")
    rated = docs.select("doc_id", "text").join(ratings(read_table(spark, sf_dir, "labels")), "doc_id")
    return grade(docs, fit(rated))
