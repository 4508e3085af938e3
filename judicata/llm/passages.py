"""Remove passages that an earlier document has word for word.

The first pass sketches the hashes of all windows of consecutive words and
merges the sketches into a filter of repeated ones.  The second pass sends
only windows that pass the filter to an exact grouping by hash, which finds
the first document of each.  A window that occurs in one document only costs a byte or two
of shuffle instead of a row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from judicata.llm import words as W
from judicata.llm.repeats import Repeated, repeated_keys
from judicata.sources.tables import read_table


def _windows(column: pa.Array, n: int) -> Iterator[tuple[W.Slice, np.ndarray, np.ndarray, np.ndarray]]:
    """(slice, document's number, position in the document, hash) of each window."""
    for s in W.slices(column):
        spans = W.words(s)
        at, h = W.ngrams(W.hashes(s.data, spans), spans.edge, n)
        doc = np.searchsorted(spans.edge, at, "right") - 1
        yield s, doc, at - spans.edge[doc], h


def _distinct(n: int):
    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, doc, _, h in _windows(batch.column(0), n):
            order = np.lexsort((h, doc))
            h, doc = h[order], doc[order]
            new = np.ones(len(h), bool)
            new[1:] = (h[1:] != h[:-1]) | (doc[1:] != doc[:-1])
            yield h[new]
    return keys


def _passing(repeated: Repeated, n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for s, doc, _, h in _windows(batch.column(1), n):
                ok = repeated.seen(h)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(h[ok].view(np.int64)), batch.column(0).take(pa.array(doc[ok] + s.first))], ["window", "id"])
    return run


def _found(s: W.Slice, spans: W.Spans, unwanted: np.ndarray, doc: np.ndarray, n: int) -> np.ndarray:
    """The first word's number of every window that its own document is to lose; ``doc``: whose each unwanted hash is."""
    if not len(unwanted):
        return np.zeros(0, np.int64)
    at, h = W.ngrams(W.hashes(s.data, spans), spans.edge, n)
    own = np.searchsorted(spans.edge, at, "right") - 1
    tag = W.mix(np.arange(1, len(s.off), dtype=np.uint64))
    return at[np.isin(h + tag[own], unwanted + tag[doc])]


def _without(s: W.Slice, spans: W.Spans, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(bytes left, their number per document) after cutting each run of unwanted words from first to last letter."""
    first, last = ~keep, ~keep
    first[1:] &= keep[:-1]
    last[:-1] &= keep[1:]
    full = spans.edge[1:] > spans.edge[:-1]
    head, tail = spans.edge[:-1][full], spans.edge[1:][full] - 1
    first[head], last[tail] = ~keep[head], ~keep[tail]
    step = np.zeros(len(s.data) + 1, np.int8)
    step[spans.start[first]] += 1
    step[spans.end[last]] -= 1
    left = np.cumsum(step[:-1], dtype=np.int8) == 0
    return s.data[left], np.diff(np.concatenate([[0], np.cumsum(left)])[s.off])


def _cut(n: int, keep_space: bool):
    def run(text: pa.Array, removed: pa.Array) -> pa.Array:
        kept, n_words, n_removed = [], [], []
        flat = removed.flatten().to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)
        size = removed.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
        edge = np.concatenate([[0], np.cumsum(size)])
        for s in W.slices(text):
            spans = W.words(s)
            docs = np.arange(s.first, s.first + len(s.off) - 1)
            at = _found(s, spans, flat[edge[docs[0]]:edge[docs[-1] + 1]], np.repeat(docs - s.first, size[docs]), n)
            covered = np.zeros(len(spans.start) + 1, np.int64)
            np.add.at(covered, at, 1)
            np.add.at(covered, at + n, -1)
            keep = np.cumsum(covered[:-1]) == 0
            total = np.concatenate([[0], np.cumsum(keep)])
            n_words.append(np.diff(spans.edge))
            n_removed.append(n_words[-1] - np.diff(total[spans.edge]))
            if keep_space:
                kept.append(_without(s, spans, keep))
                continue
            # Copy the kept words, each with the byte after it as a blank, except a document's last.
            start, end = spans.start[keep], spans.end[keep]
            last = np.zeros(len(start), bool)
            bounds = total[spans.edge]
            last[bounds[1:][np.diff(bounds) > 0] - 1] = True
            data = np.append(s.data, np.uint8(32))
            stop = end + ~last
            data[end[~last]] = 32
            step = np.zeros(len(data) + 1, np.int8)
            step[start] += 1
            np.subtract.at(step, stop, 1)
            inside = np.cumsum(step[:-1], dtype=np.int8) > 0
            length = np.concatenate([[0], np.cumsum(stop - start)])[bounds]
            kept.append((data[inside], np.diff(length)))
        offsets = np.concatenate([[0], *[np.asarray(x[1]) for x in kept]]).cumsum().astype(np.int32)
        data = np.concatenate([x[0] for x in kept]) if kept else np.zeros(0, np.uint8)
        strings = pa.Array.from_buffers(pa.string(), len(text), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
        counts = [np.concatenate(x) if x else np.zeros(0, np.int64) for x in (n_words, n_removed)]
        return pa.StructArray.from_arrays([strings, pa.array(counts[0]), pa.array(counts[1])],
                                          ["text", "n_words", "n_removed"])
    return run


def remove_repeated_passages(docs: DataFrame, words: int = 13, id_col: str = "doc_id",
                             text_col: str = "text", into: str = "passages", keep_space: bool = False) -> DataFrame:
    """Every document with a new struct column ``into`` (text, n_words, n_removed).

    A word is removed when it lies in a window of ``words`` consecutive words
    that also starts in a document with a smaller id.  Windows are judged on
    the texts as given.  The struct's text holds the kept words joined by one
    blank; with ``keep_space`` it is the given text without the removed
    passages, and all white space around them stays.  Documents shorter than a window, and null or empty texts, lose nothing; a null text counts as empty.
    Of rows that repeat an id, each loses the passages that it holds itself.  Without an id, a
    document loses nothing.  All input columns stay.
    """
    from pyspark.sql.functions import arrow_udf

    repeated = repeated_keys(docs.select(text_col), text_col, _distinct(words))
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    windows = source.mapInArrow(_passing(repeated, words), f"window long, id {id_type}")
    first = windows.groupBy("window").agg(F.min("id").alias("first"))
    removed = (windows.join(first, "window").where("id > first")
               .groupBy(F.col("id").alias("__id")).agg(F.collect_set("window").alias("__removed")))
    schema = "text string, n_words long, n_removed long"
    cut = arrow_udf(_cut(words, keep_space), schema)
    starts = F.coalesce(removed["__removed"], F.array().cast("array<long>"))
    return docs.join(removed, docs[id_col] == removed["__id"], "left").select(
        *[docs["`" + c.replace("`", "``") + "`"] for c in docs.columns], cut(docs[text_col], starts).alias(into))


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of each document after removing passages of 13 words that an earlier one has."""
    out = remove_repeated_passages(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return out.select("doc_id", "passages.n_words", "passages.n_removed",
                      F.sha2(F.col("passages.text").cast("binary"), 256).alias("kept_sha256"))
