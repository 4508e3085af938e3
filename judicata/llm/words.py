"""Word boundaries and word hashes of whole Arrow text columns, computed with numpy.

A word is a run of bytes other than the ASCII white space 0x20 and 0x09-0x0D.
UTF-8 never uses those bytes inside another character, so texts are split and
hashed as bytes, many documents at a time and without a Python object per word.
Hashes have 64 bits; equal hashes are taken as equal words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

U = np.uint64
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = 0x9E3779B97F4A7C15
_STEP = U(0xD6E8FEB86659FD93)


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit affects every output bit."""
    x = h >> U(30)
    x ^= h
    x *= U(0xBF58476D1CE4E5B9)
    x ^= x >> U(27)
    x *= U(0x94D049BB133111EB)
    x ^= x >> U(31)
    return x


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values of an integer array in ascending order."""
    values = np.sort(values)
    new = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=new[1:])
    return values[new]


_BYTE = mix(np.arange(1, 257, dtype=U) * U(_BASE))
_BLOCK = 1 << 19  # bytes hashed at once; bounds the tables of powers
_powers = [np.ones(1, U), np.ones(1, U)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n-1 of an odd base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(_BLOCK + (1 << 12), n)
        for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            steps = np.full(size, base, U)
            steps[0] = 1
            _powers[i] = np.multiply.accumulate(steps)
    return _powers[0][:n], _powers[1]


class Slice(NamedTuple):
    """Some consecutive rows of a text column as bytes; document i is data[off[i]:off[i+1]]."""
    first: int
    data: np.ndarray
    off: np.ndarray


def slices(column: pa.Array, max_bytes: int = 1 << 19) -> Iterator[Slice]:
    """Cut a text column into runs of rows of about ``max_bytes``; a longer text is a run of its own."""
    column = column.fill_null("")
    kind = np.int64 if pa.types.is_large_string(column.type) else np.int32
    n = len(column)
    if n == 0:
        return
    off = np.frombuffer(column.buffers()[1], kind)[column.offset:column.offset + n + 1].astype(np.int64)
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw is not None and raw.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = min(n, max(i + 1, int(np.searchsorted(off, off[i] + max_bytes, "right")) - 1))
        yield Slice(i, data[off[i]:off[j]], off[i:j + 1] - off[i])
        i = j


class Spans(NamedTuple):
    """Byte ranges of words; those of document i are numbers edge[i] to edge[i+1]."""
    start: np.ndarray
    end: np.ndarray
    edge: np.ndarray


def _ranges(inside: np.ndarray, off: np.ndarray) -> Spans:
    """Runs of True that never cross a document boundary."""
    lead, tail = inside.copy(), inside.copy()
    lead[1:] &= ~inside[:-1]
    tail[:-1] &= ~inside[1:]
    full = off[1:] > off[:-1]
    head, last = off[:-1][full], off[1:][full] - 1
    lead[head], tail[last] = inside[head], inside[last]
    start = np.flatnonzero(lead)
    return Spans(start, np.flatnonzero(tail) + 1, np.searchsorted(start, off))


def words(s: Slice) -> Spans:
    return _ranges(~_SPACE[s.data], s.off)


def ranges(s: Slice, inside: np.ndarray) -> Spans:
    """Runs of bytes for which the 256-entry table ``inside`` is true."""
    return _ranges(inside[s.data], s.off)


def lower_ascii(s: Slice) -> Slice:
    """A-Z in lower case; all other characters stay."""
    upper = (s.data >= 65) & (s.data <= 90)
    return s._replace(data=s.data + (upper * np.uint8(32)))


def hashes(data: np.ndarray, spans: Spans) -> np.ndarray:
    """A 64-bit hash, never 0, of each byte range; ranges come in the order of their starts."""
    out = np.zeros(len(spans.start), U)
    i = 0
    while i < len(out):
        first = int(spans.start[i])
        j = int(np.searchsorted(spans.start, first + _BLOCK))
        start, end = spans.start[i:j] - first, spans.end[i:j] - first
        part = data[first:first + int(end.max())]
        power, inverse = _power_tables(max(len(part), int(start[-1])) + 1)
        total = np.zeros(len(part) + 1, U)
        np.cumsum(_BYTE[part] * power[:len(part)], out=total[1:])
        h = (total[end] - total[start]) * inverse[start]
        out[i:j] = mix(h + (end - start).astype(U)) | U(1)
        i = j
    return out


def ngrams(h: np.ndarray, edge: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word's number, hash) of every run of n words that lies in one document."""
    m = len(h) - n + 1
    if m <= 0:
        return np.zeros(0, np.int64), np.zeros(0, U)
    g = h[:m].copy()
    for j in range(1, n):
        g *= _STEP
        g += h[j:j + m]
    doc = np.repeat(np.arange(len(edge) - 1), np.diff(edge))
    at = np.flatnonzero(doc[:m] == doc[n - 1:])
    return at, mix(g[at])


class WordTable:
    """Values of words already seen by this worker, looked up for whole columns of hashes at once.

    ``compute`` gets the bytes of new words and returns one row number per
    word in storage of its own.  The table holds at most ``limit`` words; when
    full it starts afresh through ``reset``, which only costs time.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], reset: Callable[[], None],
                 limit: int = 1 << 20):
        self.compute, self.reset, self.limit = compute, reset, limit
        self.bits = (2 * limit - 1).bit_length()
        self._clear()

    def _clear(self) -> None:
        self.keys = np.zeros(1 << self.bits, U)
        self.rows = np.zeros(1 << self.bits, np.int64)
        self.used = 0

    def _find(self, h: np.ndarray) -> np.ndarray:
        mask = (1 << self.bits) - 1
        at = (h >> U(64 - self.bits)).astype(np.int64)
        key = self.keys[at]
        out = np.where(key == h, self.rows[at], -1)
        left = np.flatnonzero((key != h) & (key != 0))
        at = at[left]
        while left.size:
            at = (at + 1) & mask
            key = self.keys[at]
            hit = key == h[left]
            out[left[hit]] = self.rows[at[hit]]
            more = ~hit & (key != 0)
            left, at = left[more], at[more]
        return out

    def _add(self, h: np.ndarray, rows: np.ndarray) -> None:
        mask = (1 << self.bits) - 1
        at = (h >> U(64 - self.bits)).astype(np.int64)
        while h.size:
            free = self.keys[at] == 0
            self.keys[at[free]] = h[free]
            placed = free & (self.keys[at] == h)
            self.rows[at[placed]] = rows[placed]
            h, rows, at = h[~placed], rows[~placed], (at[~placed] + 1) & mask

    def look_up(self, data: np.ndarray, spans: Spans) -> np.ndarray:
        """The row number of each word."""
        h = hashes(data, spans)
        out = self._find(h)
        missing = np.flatnonzero(out < 0)
        if missing.size:
            new, first = np.unique(h[missing], return_index=True)
            if self.used + len(new) > self.limit:
                self._clear()
                self.reset()
                missing = np.arange(len(h))
                new, first = np.unique(h, return_index=True)
                if len(new) > self.limit:
                    self.limit, self.bits = len(new), (2 * len(new) - 1).bit_length()
                    self._clear()
            text, at = data.tobytes(), missing[first]
            found = [text[a:b] for a, b in zip(spans.start[at].tolist(), spans.end[at].tolist())]
            self._add(new, self.compute(found))
            self.used += len(new)
            out[missing] = self._find(h[missing])
        return out


def sums(values: np.ndarray, edge: np.ndarray) -> np.ndarray:
    """Per document, the sum of its words' values (rows of a vector or matrix)."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[edge[1:]] - total[edge[:-1]]
