"""Which 64-bit keys occur in two or more documents: a prefilter that never misses one.

Every task sketches the keys of its documents as counters addressed by the
key's leading bits.  A sketch is mostly zeros, so it is stored as the sorted
addresses of its non-zero counters, a byte or two each.  Merged sketches give
counts that can only be too high.  Addresses counted twice or more are folded
into one bitmap of fixed size, which tasks of a later pass hold in memory.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from judicata.llm.worker import release

U = np.uint64
FILTER_BITS = 28          # 32 MB; a fuller bitmap lets more keys pass, and loses none
KEYS_PER_SKETCH = 1 << 21
SLICE_BYTES = 1 << 26     # text behind one slice of the merged sketch


def _pack(cells: np.ndarray) -> bytes:
    """Sorted 32-bit addresses as compressed differences."""
    gaps = np.diff(cells.astype(np.uint32), prepend=np.uint32(0)).view(np.uint8).reshape(-1, 4)
    return zlib.compress(gaps.T.tobytes(), 1)


def _unpack(raw: bytes) -> np.ndarray:
    planes = np.frombuffer(zlib.decompress(raw), np.uint8).reshape(4, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint32).ravel(), dtype=np.uint32)


def _sketch(keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]], slice_bits: int):
    def flush(held: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        address = np.concatenate(held)
        held.clear()
        address >>= U(32 - slice_bits)
        address.sort()
        new = np.ones(len(address), bool)
        new[1:] = address[1:] != address[:-1]
        again = ~new
        again[1:] &= new[:-1]  # the second of equal ones; further ones add nothing
        rows = []
        for part in (address[new], address[again]):
            number = (part >> U(32)).astype(np.int64)
            edge = np.searchsorted(number, np.arange((1 << slice_bits) + 1))
            rows += [(k, _pack(part[edge[k]:edge[k + 1]])) for k in np.flatnonzero(np.diff(edge)).tolist()]
        yield pa.RecordBatch.from_arrays([pa.array([r[0] for r in rows], pa.int64()),
                                          pa.array([r[1] for r in rows], pa.binary())], ["slice", "cells"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        held, size = [], 0
        for batch in batches:
            for found in keys(batch):
                held.append(found)
                size += len(found)
                if size >= KEYS_PER_SKETCH:
                    yield from flush(held)
                    held, size = [], 0
        if size:
            yield from flush(held)
    return run


def _merge(slice_bits: int, filter_bits: int):
    def run(key: tuple, table: pa.Table) -> pa.Table:
        cells = np.sort(np.concatenate([_unpack(x.as_py()) for x in table.column("cells")]))
        repeated = cells[1:][cells[1:] == cells[:-1]]
        address = (U(key[0].as_py()) << U(32)) | repeated.astype(U)
        place = np.unique(address >> U(32 + slice_bits - filter_bits)).astype(np.int64)
        first = int(place[0]) >> 3 if len(place) else 0
        bitmap = np.zeros(((int(place[-1]) >> 3) - first + 1) if len(place) else 0, np.uint8)
        np.bitwise_or.at(bitmap, (place >> 3) - first, np.uint8(1) << (place & 7).astype(np.uint8))
        return pa.table({"first": [first], "bits": pa.array([zlib.compress(bitmap.tobytes(), 1)], pa.binary())})
    return run


class Repeated:
    """The bitmap on the executors; ``seen(keys)`` is true for every repeated key and for few others."""

    def __init__(self, shared, bits: int):
        self.shared, self.bits = shared, bits

    def seen(self, keys: np.ndarray) -> np.ndarray:
        place = (keys >> U(64 - self.bits)).astype(np.int64)
        held = np.frombuffer(self.shared.value, np.uint8)
        return (held[place >> 3] >> (place & 7).astype(np.uint8)) & 1 == 1


def repeated_keys(texts: DataFrame, text_col: str, keys: Callable[[pa.RecordBatch], Iterator[np.ndarray]],
                  filter_bits: int = FILTER_BITS) -> Repeated:
    """Sketch the keys of every row of ``texts`` and return the filter of repeated ones.

    ``keys`` yields arrays of keys in which each document's own are distinct.
    """
    size = texts.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    slice_bits = min(20, max(4, (size // SLICE_BYTES).bit_length()))
    sketches = texts.mapInArrow(_sketch(keys, slice_bits), "slice long, cells binary")
    merged = (sketches.groupBy("slice").applyInArrow(_merge(slice_bits, filter_bits), "first long, bits binary"))
    bitmap = np.zeros(1 << (filter_bits - 3), np.uint8)
    for row in merged.collect():  # together one bitmap of fixed size
        part = np.frombuffer(zlib.decompress(row["bits"]), np.uint8)
        bitmap[row["first"]:row["first"] + len(part)] |= part
    return Repeated(texts.sparkSession.sparkContext.broadcast(bitmap.tobytes()), filter_bits)
