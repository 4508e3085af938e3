"""Language identification by unigram piece models, summed over all segmentations.

Each language has a probability for every piece of one public vocabulary.  A
word's probability is the sum, over every way to cut it into pieces, of the
product of the pieces' probabilities; the forward algorithm computes that sum
in one pass.  A text's score in a language is the product over its words.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from judicata.llm import words as W
from judicata.llm.word_pieces import WORD_START, read_pieces
from judicata.llm.worker import held, release
from judicata.sources.tables import read_table

UNKNOWN = "und"
LONGEST_PIECE = 12   # bytes; longer pieces of the vocabulary are left out
LONGEST_RUN = 48     # bytes; a longer word is scored as several runs
SCALE = 64.0         # per byte, keeps products within the range of a double

# Letters are ASCII letters and every byte of a non-ASCII character.
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


class Model(NamedTuple):
    languages: list[str]
    pieces: list[bytes]
    prob: np.ndarray  # piece x language


def vocabulary(pieces: list[str]) -> list[bytes]:
    """The pieces as bytes, with a blank for the word start, and every single byte as a fallback."""
    found = {p.replace(WORD_START, " ").encode() for p in pieces}
    usable = {p for p in found if len(p) <= LONGEST_PIECE and b" " not in p[1:]}
    return sorted(usable | {bytes([b]) for b in range(256)})


class _Lattice:
    """All pieces of a set of words: which piece of which length ends at each position."""

    def __init__(self, pieces: list[bytes]):
        data = np.frombuffer(b"".join(pieces), np.uint8)
        end = np.cumsum([len(p) for p in pieces])
        self.table = W.WordTable(lambda new: np.zeros(len(new), np.int64), lambda: None, max(len(pieces), 1024))
        start = np.concatenate([[0], end[:-1]])
        self.table._add(W.hashes(data, W.Spans(start, end, end)), np.arange(len(pieces)))
        self.none = len(pieces)

    def read(self, new: list[bytes]) -> None:
        self.data = np.frombuffer(b"".join(b" " + w for w in new), np.uint8)
        self.size = np.fromiter(map(len, new), np.int64, len(new)) + 1
        self.first = np.cumsum(self.size) - self.size
        n = len(self.data)
        since = np.arange(n) - np.repeat(self.first, self.size) + 1  # bytes of the word up to this one
        self.ends = []
        for k in range(1, LONGEST_PIECE + 1):
            at = np.flatnonzero(since >= k)
            row = np.full(n, self.none)
            if at.size:
                hit = self.table._find(W.hashes(self.data, W.Spans(at + 1 - k, at + 1, at)))
                row[at] = np.where(hit < 0, self.none, hit)
            self.ends.append(row)
        self.by_size = np.argsort(-self.size, kind="stable")
        self.longest = int(self.size.max(initial=0))
        # alive[j]: how many of the longest words have at least j bytes
        self.alive = np.searchsorted(-self.size[self.by_size], -np.arange(self.longest + 1), "right")

    def forward(self, prob: np.ndarray, which: np.ndarray | None = None) -> np.ndarray:
        """alpha at each byte edge (word i's edges start at first[i] + i); ``which``: each word's language."""
        shape = (len(self.data) + len(self.size),) + (prob.shape[1:] if which is None else ())
        alpha = np.zeros(shape)
        base = self.first + np.arange(len(self.size))
        alpha[base] = 1.0
        for j in range(1, self.longest + 1):
            w = self.by_size[:self.alive[j]]
            total = 0.0
            for k in range(1, min(j, LONGEST_PIECE) + 1):
                piece = self.ends[k - 1][self.first[w] + j - 1]
                p = prob[piece] if which is None else prob[piece, which[w]]
                total = total + alpha[base[w] + j - k] * p * SCALE ** k
            alpha[base[w] + j] = total
        return alpha

    def expected(self, prob: np.ndarray, which: np.ndarray, count: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the words, by language."""
        alpha = self.forward(prob, which)
        base = self.first + np.arange(len(self.size))
        beta = np.zeros_like(alpha)
        beta[base + self.size] = count / alpha[base + self.size]
        out = np.zeros(prob.shape)
        for j in range(self.longest, 0, -1):  # beta at edge j is complete once all later edges have been read
            w = self.by_size[:self.alive[j]]
            for k in range(1, min(j, LONGEST_PIECE) + 1):
                piece = self.ends[k - 1][self.first[w] + j - 1]
                flow = prob[piece, which[w]] * SCALE ** k * beta[base[w] + j]
                np.add.at(out, (piece, which[w]), alpha[base[w] + j - k] * flow)
                beta[base[w] + j - k] += flow
        return out


def _padded(prob: np.ndarray) -> np.ndarray:
    """With a last row of zeros, for spans that are no piece."""
    return np.vstack([prob, np.zeros((1, prob.shape[1]))])


def _runs(column: pa.Array, max_bytes: int = 1 << 19) -> Iterator[tuple[W.Slice, W.Spans]]:
    """Runs of letters, in lower case."""
    for s in W.slices(pc.utf8_lower(column), max_bytes):
        yield s, W.ranges(s, _LETTER)


def _short_runs(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(run's number, start, end) after cutting runs over LONGEST_RUN bytes between characters."""
    step = LONGEST_RUN - 3  # a cut moves back by three bytes at most
    n = np.where(end - start > LONGEST_RUN, -(-(end - start) // step), 1)
    run = np.repeat(np.arange(len(n)), n)
    k = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
    cut = start[run] + k * step
    for _ in range(3):
        cut -= (k > 0) & (data[cut] & 0xC0 == 0x80)
    stop = end[run]
    stop[:-1] = np.where(k[1:] > 0, cut[1:], stop[:-1])
    return run, cut, stop


def _expected_pieces(model, languages: list[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        pieces, prob = model.value
        lattice, prob = _Lattice(pieces), _padded(prob)
        total = np.zeros(prob.shape)
        for batch in batches:
            lang = pc.index_in(batch.column(1), pa.array(languages)).to_numpy(zero_copy_only=False)
            for s, spans in _runs(batch.column(0), 1 << 21):  # large, so that words repeat
                which = np.repeat(lang[s.first:s.first + len(s.off) - 1], np.diff(spans.edge))
                run, start, end = _short_runs(s.data, spans.start, spans.end)
                which = which[run]
                h = W.hashes(s.data, spans._replace(start=start, end=end)) + which.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                _, at, count = np.unique(h, return_index=True, return_counts=True)
                if at.size:
                    text = s.data.tobytes()
                    lattice.read([text[a:b] for a, b in zip(start[at].tolist(), end[at].tolist())])
                    total += lattice.expected(prob, which[at], count.astype(float))
        piece, lang = np.nonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(piece), pa.array(lang), pa.array(total[piece, lang])],
                                         ["piece", "lang", "n"])
    return run


def fit(labelled: DataFrame, pieces: list[str], per_language: int = 1000, rounds: int = 2,
        id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang") -> Model:
    """Learn piece probabilities by expectation maximisation from about ``per_language`` texts of each language.

    The texts are picked by a hash of the id.  Rows with a null text or
    language are left out.  The model has a row per piece of the vocabulary
    and a column per language, whatever the size of the table.
    """
    rows = labelled.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(lang_col).count().collect()}
    languages = sorted(counts)
    known = vocabulary(pieces)
    prob = np.full((len(known), len(languages)), 1.0 / len(known))
    if not languages:
        return Model([], known, prob)
    parts = 1 << 20
    draw = F.pmod(F.xxhash64(F.col(id_col)), F.lit(parts))
    chosen = F.lit(False)
    for lang, n in counts.items():
        chosen = chosen | ((F.col(lang_col) == lang) & (draw < int(parts * min(1.0, per_language / n)) + 1))
    sample = rows.where(chosen).select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang"))
    for _ in range(rounds):
        state = labelled.sparkSession.sparkContext.broadcast((known, prob))
        found = (sample.mapInArrow(_expected_pieces(state, languages), "piece long, lang long, n double")
                 .groupBy("piece", "lang").agg(F.sum("n").alias("n")).toPandas())
        weight = np.full(prob.shape, 0.05)
        weight[found["piece"], found["lang"]] += found["n"]
        prob = weight / weight.sum(axis=0)
    return Model(languages, known, prob)


class _Scorer:
    """A table of word scores under one model, a column per language."""

    def __init__(self, model: Model):
        self.lattice, self.prob = _Lattice(model.pieces), _padded(model.prob)
        self.scores, self.used = np.zeros((1 << 14, len(model.languages))), 0
        self.table = W.WordTable(self._compute, self._reset, 1 << 19)

    def _reset(self) -> None:
        self.used = 0

    def _compute(self, new: list[bytes]) -> np.ndarray:
        first = self.used
        while len(self.scores) < first + len(new):
            self.scores = np.concatenate([self.scores, np.zeros_like(self.scores)])
        for i in range(0, len(new), 10_000):
            words = new[i:i + 10_000]
            text, edge = b"".join(words), np.cumsum([0, *map(len, words)])
            of, start, end = _short_runs(np.frombuffer(text, np.uint8), edge[:-1], edge[1:])
            parts = [text[a:b] for a, b in zip(start.tolist(), end.tolist())]
            self.lattice.read(parts)
            last = self.lattice.first + np.arange(len(parts)) + self.lattice.size
            log = np.log(self.lattice.forward(self.prob)[last]) - self.lattice.size[:, None] * np.log(SCALE)
            total = self.scores[self.used:self.used + len(words)]
            total[:] = 0.0
            np.add.at(total, of, log)
            self.used += len(words)
        return np.arange(first, self.used)

    def __call__(self, data: np.ndarray, spans: W.Spans) -> np.ndarray:
        """Each document's score in every language."""
        row = self.table.look_up(data, spans)
        return W.sums(self.scores[row], spans.edge)


def predictor(spark: SparkSession, model: Model) -> Callable[[Column], Column]:
    """A column function from text to struct<lang_pred, score>.

    score is the language's posterior probability.  A null text, a text
    without a letter and any text under a model without languages get ``und``
    with score 0.  Ties go to the language that sorts first.
    """
    from pyspark.sql.functions import arrow_udf

    shared, key = spark.sparkContext.broadcast(model), uuid.uuid4().hex

    def run(text: pa.Array) -> pa.Array:
        model = shared.value
        names = np.array([*model.languages, UNKNOWN], object)
        letters = pc.match_substring_regex(text, r"\p{L}").fill_null(False).to_numpy(zero_copy_only=False)
        best, score = np.full(len(text), len(names) - 1), np.zeros(len(text))
        if model.languages:
            scorer = held(key, lambda: _Scorer(model))
            for s, spans in _runs(text):
                total = scorer(s.data, spans)
                at = slice(s.first, s.first + len(total))
                best[at] = total.argmax(axis=1)
                score[at] = 1.0 / np.exp(total - total.max(axis=1, keepdims=True)).sum(axis=1)
            best[~letters], score[~letters] = len(names) - 1, 0.0
        return pa.StructArray.from_arrays([pa.array(names[best], pa.string()), pa.array(score)], ["lang_pred", "score"])

    return arrow_udf(run, "lang_pred string, score double")


def identify(docs: DataFrame, model: Model, text_col: str = "text", into: str = "language") -> DataFrame:
    """``docs`` with a new struct column ``into`` (lang_pred, score), as ``predictor`` describes."""
    return docs.withColumn(into, predictor(docs.sparkSession, model)(F.col(text_col)))


def held_out(id_col: str = "doc_id"):
    """True for the quarter of documents kept out of learning."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 4 == 2


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of the labelled ones."""
    docs = read_table(spark, sf_dir, "documents")
    model = fit(docs.where(~held_out()), read_pieces())
    return identify(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "language.lang_pred", "language.score")
