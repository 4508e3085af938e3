"""Pack tokenized documents into sequences of a fixed length: concatenate, then cut.

The first pass tokenizes every document once and stores the ids with their
running total inside the partition, or inside the stretch of a file that a
partition reads.  A prefix sum over the totals of these parts turns them into offsets in the concatenation of all documents, so the second
pass cuts each document at the sequence boundaries by itself, without moving
or sorting tokens.  Only the last sequence is left partly empty.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from judicata.llm import words as W
from judicata.llm.worker import held
from judicata.session import stored
from judicata.sources.tables import read_table

# The split pattern of byte-level BPE vocabularies of this family.
PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
TOKENIZER = "byte_bpe_50k.json"


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in a byte-level BPE file."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class PieceIds:
    """Token ids of texts by a byte-level BPE tokenizer file, remembering the pieces seen.

    A text is cut before white space that follows a character which surely is
    none.  The split pattern always ends a token there, so the pieces' ids
    joined are the text's ids.
    """

    def __init__(self, tokenizer_json: str):
        import tiktoken

        spec = json.loads(tokenizer_json)
        letters = _byte_letters()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in spec["model"]["vocab"].items()
                 if token not in special}
        self.encoding = tiktoken.Encoding("file", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)
        self.table = W.WordTable(self._encode, self._reset)
        self._reset()

    def _reset(self) -> None:
        self.ids, self.at, self.rows = np.zeros(1 << 16, np.uint32), np.zeros(1 << 16, np.int64), 0

    def _encode(self, pieces: list[bytes]) -> np.ndarray:
        encode = self.encoding.encode
        lists = [encode(p.decode(), allowed_special="all") for p in pieces]
        size = np.fromiter(map(len, lists), np.int64, len(lists))
        end = self.at[self.rows] + np.cumsum(size)
        first = self.rows
        while len(self.ids) < end[-1]:
            self.ids = np.concatenate([self.ids, np.zeros_like(self.ids)])
        while len(self.at) <= first + len(lists):
            self.at = np.concatenate([self.at, np.zeros_like(self.at)])
        self.ids[self.at[first]:end[-1]] = np.fromiter((i for x in lists for i in x), np.uint32, int(size.sum()))
        self.at[first + 1:first + 1 + len(lists)] = end
        self.rows += len(lists)
        return np.arange(first, self.rows)

    def __call__(self, s: W.Slice) -> tuple[np.ndarray, np.ndarray]:
        """(all ids, their edges per document)."""
        d = s.data
        solid = (d > 32) & (d < 127)
        solid[1:] |= (d[1:] >= 0x80) & (d[:-1] >= 0xC3) & (d[:-1] <= 0xDF)
        cut = np.zeros(len(d), bool)
        cut[1:] = (d[1:] == 32) | (d[1:] == 10)
        cut[1:] &= solid[:-1]
        cut[s.off[:-1][s.off[1:] > s.off[:-1]]] = True
        start = np.flatnonzero(cut)
        spans = W.Spans(start, np.append(start[1:], len(d)), np.searchsorted(start, s.off))
        if not len(start):
            return np.zeros(0, np.uint32), np.zeros(len(s.off), np.int64)
        row = self.table.look_up(d, spans)
        first, size = self.at[row], self.at[row + 1] - self.at[row]
        end = np.concatenate([[0], np.cumsum(size)])
        ids = self.ids[np.repeat(first - end[:-1], size) + np.arange(end[-1])]
        return ids, end[spans.edge]


class _Parts:
    """Names the part that each row of a partition belongs to, and counts its tokens from there.

    Without file and row numbers, the partition is one part.  Otherwise each
    run of consecutive rows of one file is a part, known by its first row.
    """

    def __init__(self, partition: int):
        self.first, self.origin, self.total = partition, 0, 0
        self.file, self.row = None, -1

    def place(self, count: np.ndarray, file: pa.Array | None, row: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        """(number of the part, tokens before the document in its part) for the next rows."""
        total = self.total + np.concatenate([[0], np.cumsum(count)])
        first, origin = np.full(len(count), self.first), np.full(len(count), self.origin)
        if file is not None:
            new = np.append(file[0].as_py() != self.file or row[0] != self.row + 1, row[1:] != row[:-1] + 1)
            new[1:] |= pc.not_equal(file[1:], file[:-1]).to_numpy(zero_copy_only=False)
            at = np.maximum.accumulate(np.where(new, np.arange(len(new)), -1))
            first, origin = np.where(at < 0, first, row[at]), np.where(at < 0, origin, total[at])
            self.file, self.row = file[-1].as_py(), int(row[-1])
        self.first, self.origin, self.total = int(first[-1]), int(origin[-1]), int(total[-1])
        return first, total[:-1] - origin


def _tokenize(spec, id_type, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held(("piece ids", hash(spec.value)), lambda: PieceIds(spec.value))
        width = np.uint16 if max(encoder.encoding.max_token_value, end_id) < 1 << 16 else np.uint32
        parts = _Parts(TaskContext.get().partitionId())
        for batch in batches:
            for s in W.slices(batch.column(1)):
                ids, edge = encoder(s)
                n = len(s.off) - 1
                count = np.diff(edge) + 1
                all_ids = np.insert(ids, edge[1:], end_id).astype(width)
                offsets = np.concatenate([[0], np.cumsum(count)])
                file = batch.column(2).slice(s.first, n)
                row = None if file.null_count else batch.column(3).slice(s.first, n).to_numpy()
                part, before = parts.place(count, None if row is None else file, row)
                raw = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(
                    (offsets * all_ids.itemsize).astype(np.int32)), pa.py_buffer(all_ids)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(s.first, n), file, pa.array(part), pa.array(before),
                     pa.array(count), raw], ["id", "file", "part", "before", "n", "ids"])
    return run


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first, count = (batch.column(i).to_numpy() for i in (1, 2))
            pieces = (first + count - 1) // length - first // length + 1
            row = np.repeat(np.arange(len(first)), pieces)
            k = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            sequence = first[row] // length + k
            start = np.maximum(sequence * length - first[row], 0)
            end = np.minimum((sequence + 1) * length - first[row], count[row])
            ids = []
            for r, a, b in zip(row.tolist(), start.tolist(), end.tolist()):
                raw = batch.column(3)[r].as_buffer()
                width = np.uint16 if raw.size == 2 * count[r] else np.uint32
                ids.append(np.frombuffer(raw, width)[a:b].astype("<u4").tobytes())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(row)), pa.array(start), pa.array(end - start), pa.array(count[row]),
                 pa.array(sequence), pa.array(first[row] + start - sequence * length), pa.array(ids, pa.binary())],
                ["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])
    return run


def pack(docs: DataFrame, tokenizer_json: str, length: int = 2048, end_id: int = 1,
         id_col: str = "doc_id", text_col: str = "text", as_stored: bool = False) -> DataFrame:
    """Pieces of documents that fill sequences of ``length`` tokens one after another.

    One row per piece: the id column, start (the document's tokens before the
    piece), length, doc_tokens, sequence_id, offset (position in the
    sequence) and ids (unsigned little-endian 32-bit token ids).  Each
    document ends with ``end_id``; a null or empty text is that token alone.
    Repeated rows are packed as often as they occur, an empty table gives no
    rows, and columns other than the two named are ignored.

    Documents come in the order in which Spark reads them, which is not that of
    the files.  With ``as_stored``, ``docs`` must be read from files, and they
    come by file name and then by row.
    """
    spark = docs.sparkSession
    spec = spark.sparkContext.broadcast(tokenizer_json)
    place = [F.lit(None).cast("string"), F.lit(None).cast("long")]
    if as_stored:
        stored_at = docs.metadataColumn("_metadata")
        place = [stored_at["file_path"], stored_at["row_index"]]
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"),
                         place[0].alias("file"), place[1].alias("row"))
    id_type = source.schema["id"].dataType.simpleString()
    tokens = stored(source.mapInArrow(_tokenize(spec, id_type, end_id),
                                      f"id {id_type}, file string, part long, before long, n long, ids binary"), "tokens")
    tokens = tokens.withColumn("file", F.coalesce("file", F.lit("")))
    totals = tokens.groupBy("file", "part").agg(F.sum("n").alias("total"))
    # One row per split of the scan: small at any size of the corpus.  Longer names have higher numbers.
    order = Window.orderBy(F.length("file"), "file", "part")
    base = totals.select("file", "part", (F.sum("total").over(order) - F.col("total")).alias("base"))
    placed = (tokens.join(F.broadcast(base), ["file", "part"])
              .select("id", (F.col("base") + F.col("before")).alias("at"), "n", "ids"))
    out = placed.mapInArrow(_cut(length), f"id {id_type}, start long, length long, doc_tokens long, "
                                          "sequence_id long, offset long, ids binary")
    return out.withColumnRenamed("id", id_col)


def read_tokenizer(folder: str | None = None, name: str = TOKENIZER) -> str:
    """The tokenizer file's content; the folder defaults to the environment variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where each piece of every document lies in sequences of 2,048 tokens, with a checksum of its ids."""
    pieces = pack(read_table(spark, sf_dir, "documents"), read_tokenizer())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")
