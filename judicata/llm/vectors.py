"""Shared steps of the vector operators: usable vectors, and searching blocks that fit in memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 2048  # queries handed to a search at a time


def usable(vectors: DataFrame, id_col: str, vector_col: str, *more: str) -> DataFrame:
    """(id, vector as doubles, more...): rows whose vector is neither null nor zero and whose components are finite numbers."""
    v = F.col(vector_col).cast("array<double>")
    return (vectors.select(F.col(id_col).alias("id"), v.alias("vector"), *more)
            .where(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .where(F.exists("vector", lambda x: x != 0)))


def matrix(column: pa.Array, dtype=np.float64) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype).reshape(len(column), -1)


def search_blocks(rows: DataFrame, prepare: Callable[[np.ndarray, np.ndarray], Any],
                  search: Callable[[Any, np.ndarray, np.ndarray], Iterator[pa.RecordBatch]],
                  finish: Callable[[Any], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Search each block of vectors with its queries.

    ``rows`` holds (block, query boolean, id, vector).  A block's own vectors
    come first and are handed to ``prepare``; its queries follow in chunks, so
    memory is bounded by the block however many queries it gets.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, own, state = None, [], None
        for batch in batches:
            block = batch.column(0).to_numpy(zero_copy_only=False)
            query = batch.column(1).to_numpy(zero_copy_only=False)
            change = np.flatnonzero((block[1:] != block[:-1]) | (query[1:] != query[:-1])) + 1
            for a, b in zip([0, *change.tolist()], [*change.tolist(), len(block)]):
                if a == b:
                    continue
                if block[a] != current:
                    if state is not None:
                        yield from finish(state)
                    current, own, state = block[a], [], None
                ids = batch.column(2).slice(a, b - a).to_numpy(zero_copy_only=False)
                if not query[a]:
                    own.append((ids, matrix(batch.column(3).slice(a, b - a))))
                    continue
                if state is None:
                    if not own:
                        continue  # queries of a block without vectors
                    state = prepare(np.concatenate([x[0] for x in own]), np.concatenate([x[1] for x in own]))
                    own = []
                for i in range(a, b, CHUNK):
                    j = min(b, i + CHUNK)
                    yield from search(state, ids[i - a:j - a], matrix(batch.column(3).slice(i, j - i)))
        if state is not None:
            yield from finish(state)

    dealt = rows.select("block", "query", "id", "vector").repartition("block").sortWithinPartitions("block", "query", "id")
    return dealt.mapInArrow(run, schema)
