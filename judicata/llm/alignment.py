"""Align the tokens of two tokenizers over the same texts.

Both tokenizers cut a text into tokens whose bytes, joined, are the text.
Wherever a token of either ends at the same byte, a group of tokens ends, and
every token of a group is linked with every token of the other side in it.
The cumulative ends of both sides are keys of two dictionaries that lead to
token numbers, and the keys they share, in order, slice both id lists.  Tokens
never run across a blank that follows a word, so each distinct word is aligned
once and texts are put together from words.

How many texts hold an id pair linked says how usual the link is.  The counts
of the most frequent pairs go to every task; the few remaining links are
joined with the exact counts of theirs.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from judicata.llm import words as W
from judicata.llm.packing import PieceIds, read_tokenizer
from judicata.llm.word_pieces import VOCABULARY, WORD_START
from judicata.llm.worker import held
from judicata.session import stored
from judicata.sources.tables import read_table

FREQUENT_PAIRS = 1 << 20  # pairs whose counts every task gets, 13 MB in all


def align(a_ends: list[int], b_ends: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of either side lie before each offset at which a token of both sides ends, the start included."""
    a_at = dict(zip([0, *a_ends], range(len(a_ends) + 1)))
    b_at = dict(zip([0, *b_ends], range(len(b_ends) + 1)))
    shared = sorted(a_at.keys() & b_at.keys())
    return np.array([a_at[end] for end in shared]), np.array([b_at[end] for end in shared])


class _Words:
    """Alignments of the words seen so far; a word starts with its blank."""

    def __init__(self, tokenizer_json: str, model: bytes):
        import sentencepiece

        encoding = PieceIds(tokenizer_json).encoding
        self.encode_a = encoding.encode_ordinary
        self.bytes_a = [encoding.decode_single_token_bytes(i) for i in range(encoding.n_vocab)].__getitem__
        b = self.b = sentencepiece.SentencePieceProcessor(model_proto=model)
        self.size_b = b.get_piece_size()
        bytes_b = [bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i)
                   else b.id_to_piece(i).replace(WORD_START, " ").encode() for i in range(self.size_b)]
        self.bytes_b = bytes_b.__getitem__
        self.blank = b.piece_to_id(WORD_START)
        # A piece with a blank inside could join two words.
        self.apart = not any(b" " in p.lstrip(b" ") for p in bytes_b)
        self.table = W.WordTable(self._compute, self._reset, 1 << 18)
        self._reset()

    def _reset(self) -> None:
        self.groups: list[str] = []
        self.counts = np.zeros((1 << 12, 4), np.int64)  # tokens of either side, groups, 1 if the bytes differ
        self.links, self.edge = np.zeros(1 << 14, np.int64), np.zeros((1 << 12) + 1, np.int64)

    def _compute(self, new: list[bytes]) -> np.ndarray:
        """Align words that follow each other in one text; a word's end is an end of both sides."""
        texts = [word.decode() for word in new]
        a = [self.encode_a(text) for text in texts]
        b = [ids or [self.blank] for ids in self.b.encode([text[1:] for text in texts], num_threads=1)]
        differs = np.array([b"".join(map(self.bytes_a, x)) != word or b"".join(map(self.bytes_b, y)) != word
                            for word, x, y in zip(new, a, b)])
        for i in np.flatnonzero(differs).tolist():
            a[i], b[i] = [], []
        ids_a, ids_b = ([i for ids in side for i in ids] for side in (a, b))
        cut_a, cut_b = align(list(accumulate(map(len, map(self.bytes_a, ids_a)))),
                             list(accumulate(map(len, map(self.bytes_b, ids_b)))))
        n_a, n_b = (np.array([len(ids) for ids in side]) for side in (a, b))
        edge = np.searchsorted(cut_a, np.concatenate([[0], np.cumsum(n_a)]))  # of each word's groups

        # All pairs within each group.
        left, right = np.diff(cut_a), np.diff(cut_b)
        links = np.concatenate([[0], np.cumsum(left * right)])
        of = np.repeat(np.arange(len(left)), left * right)
        pair = np.arange(links[-1]) - links[of]
        keys = (np.array(ids_a, np.int64)[cut_a[of] + pair // right[of]] * self.size_b
                + np.array(ids_b, np.int64)[cut_b[of] + pair % right[of]])

        names_a, names_b = list(map(str, ids_a)), list(map(str, ids_b))
        ends_a, ends_b = cut_a.tolist(), cut_b.tolist()
        named = [f"{','.join(names_a[i:j])}|{','.join(names_b[k:m])}"
                 for i, j, k, m in zip(ends_a, ends_a[1:], ends_b, ends_b[1:])]
        bounds, first = edge.tolist(), len(self.groups)
        self.groups += [";".join(named[i:j]) for i, j in zip(bounds, bounds[1:])]

        last = len(self.groups)
        while len(self.counts) < last:
            self.counts = np.concatenate([self.counts, np.zeros_like(self.counts)])
            self.edge = np.concatenate([self.edge, np.zeros(len(self.edge) - 1, np.int64)])
        self.counts[first:last] = np.stack([n_a, n_b, np.diff(edge), differs], axis=1)
        self.edge[first + 1:last + 1] = self.edge[first] + links[edge[1:]]
        while len(self.links) < self.edge[last]:
            self.links = np.concatenate([self.links, np.zeros_like(self.links)])
        self.links[self.edge[first]:self.edge[last]] = keys
        return np.arange(first, last)

    def __call__(self, s: W.Slice) -> Iterator[tuple[list[int], str, np.ndarray, np.ndarray]]:
        """Of each text: (tokens of either side, groups, links), its groups, its distinct pairs and their links."""
        d = s.data
        cut = np.zeros(len(d), bool)
        if self.apart:
            cut[1:] = (d[1:] == 32) & (d[:-1] > 32) & (d[:-1] < 127)
        cut[s.off[:-1][s.off[1:] > s.off[:-1]]] = True
        start = np.flatnonzero(cut)
        edge = np.searchsorted(start, s.off)
        if not len(start):
            row = np.zeros(0, np.int64)
        else:
            row = self.table.look_up(d, W.Spans(start, np.append(start[1:], len(d)), edge))
        total = W.sums(self.counts[row], edge)
        for i, (a, b) in enumerate(zip(edge[:-1].tolist(), edge[1:].tolist())):
            if total[i, 3] or s.off[i + 1] - s.off[i] < 2:  # a text of nothing but the added blank is empty
                yield [0, 0, 0, 0], "", row[:0], row[:0]
                continue
            at = row[a:b]
            size = self.edge[at + 1] - self.edge[at]
            end = np.cumsum(size)
            pairs, times = np.unique(self.links[np.repeat(self.edge[at] - end + size, size) + np.arange(end[-1])],
                                     return_counts=True)
            yield [*total[i, :3].tolist(), int(end[-1])], ";".join([self.groups[r] for r in at.tolist()]), pairs, times


def _lists(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(p) for p in parts])]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.zeros(0, np.int64), *parts]), kind))


def token_groups(docs: DataFrame, tokenizer_json: str, model: bytes, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """The aligned tokens of every row, by a byte-level BPE file (a) and a SentencePiece model (b).

    Columns: row (a number of its own for each row), the id column, n_a,
    n_b, n_groups, n_links, groups (ids as ``a1,a2|b1;a3|b2,b3``), and pairs
    and times: the distinct linked pairs as ``a * pieces + b``, with their
    number of links.  A blank is put before each text, as the model does.
    Names of special tokens within a text are plain text.  A null or empty
    text, and one that a tokenizer does not give back byte by byte, has no
    tokens.  Long texts are read whole, repeated rows are rows of their own,
    and other columns are ignored.
    """
    spark = docs.sparkSession
    files, key = spark.sparkContext.broadcast((tokenizer_json, model)), uuid.uuid4().hex

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = held(key, lambda: _Words(*files.value))
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            text = pc.binary_join_element_wise("", batch.column(1).fill_null(""), " ")
            for s in W.slices(text, 1 << 18):
                counts, groups, pairs, times = zip(*known(s))
                n = len(counts)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + n)), batch.column(0).slice(s.first, n),
                     *[pa.array(c) for c in np.array(counts, np.int64).T], pa.array(groups, pa.string()),
                     _lists(pairs, pa.int64()), _lists(times, pa.int32())],
                    ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "times"])
                row += n

    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(run, f"row long, id {id_type}, n_a long, n_b long, n_groups long, n_links long, "
                                  "groups string, pairs array<long>, times array<int>").withColumnRenamed("id", id_col)


def _frequent(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(pairs in order, their counts, whether each is its token's best): all from some count on, ``most`` at most."""
    level = F.floor(F.log2("n")).cast("int")
    sizes = dict(counts.groupBy(level.alias("level")).count().collect())
    total, lowest = 0, max(sizes, default=0) + 1
    while lowest > 0 and total + sizes.get(lowest - 1, 0) <= most:
        lowest -= 1
        total += sizes.get(lowest, 0)
    found = counts.where(level >= lowest).select("pair", "n", "best").toPandas().sort_values("pair")
    return tuple(found[c].to_numpy() for c in ("pair", "n", "best"))


def link_counts(groups: DataFrame, pieces: int, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """(row, n_best, count_sum) for each row of a stored ``token_groups`` table.

    A pair's count is the number of rows that hold it linked.  n_best is the
    number of links whose pair has the highest count of its a token, ties
    included; count_sum adds up the counts over all links.
    """
    spark = groups.sparkSession
    n = stored(groups.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n")), "pairs")
    token = F.floor(F.col("pair") / pieces).alias("token")
    top = n.groupBy(token).agg(F.max("n").alias("top"))  # no more rows than the vocabulary has tokens
    counts = stored(n.select("pair", "n", token).join(F.broadcast(top), "token")
                    .select("pair", "n", (F.col("n") == F.col("top")).alias("best")), "pair_counts")
    shared = spark.sparkContext.broadcast(_frequent(counts, frequent_pairs))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, count, best = shared.value
        for batch in batches:
            pair, times = (batch.column(i).flatten().to_numpy() for i in (1, 2))
            edge = np.concatenate([[0], np.cumsum(pc.list_value_length(batch.column(1)).to_numpy())])
            at = np.minimum(np.searchsorted(known, pair), max(len(known) - 1, 0))
            hit = known[at] == pair if len(known) else np.zeros(len(pair), bool)
            value = np.zeros((len(pair), 2), np.int64)
            value[hit, 0], value[hit, 1] = times[hit] * best[at[hit]], times[hit] * count[at[hit]]
            total, left = W.sums(value, edge), np.concatenate([[0], np.cumsum(~hit)])[edge]
            rest = [pa.ListArray.from_arrays(pa.array(left.astype(np.int32)), pa.array(x[~hit])) for x in (pair, times)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(total[:, 0]), pa.array(total[:, 1]), *rest],
                                             ["row", "n_best", "count_sum", "pairs", "times"])

    first = stored(groups.select("row", "pairs", "times").mapInArrow(
        run, "row long, n_best long, count_sum long, pairs array<long>, times array<int>"), "frequent_links")
    rest = (first.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link"))
            .select("row", "link.pairs", "link.times").join(counts.withColumnRenamed("pair", "pairs"), "pairs")
            .select("row", F.when(F.col("best"), F.col("times")).otherwise(0).cast("long").alias("n_best"),
                    (F.col("times") * F.col("n")).alias("count_sum")))
    return (first.select("row", "n_best", "count_sum").unionByName(rest).groupBy("row")
            .agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum")))


def read_model(folder: str | None = None, name: str = VOCABULARY) -> bytes:
    """A SentencePiece model file; the folder defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document, and how usual its links are."""
    import sentencepiece

    model = read_model()
    groups = token_groups(read_table(spark, sf_dir, "documents"), read_tokenizer(), model)
    digest = F.when(F.col("n_a") == 0, F.lit("")).otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    groups = stored(groups.withColumn("groups_sha256", digest).drop("groups"), "token_groups")
    counts = link_counts(groups, sentencepiece.SentencePieceProcessor(model_proto=model).get_piece_size())
    return groups.join(counts, "row").select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                                             "groups_sha256")
