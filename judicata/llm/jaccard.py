"""Documents with similar word n-gram sets: an exact Jaccard join by partitioned signatures.

The hashed universe of n-grams is cut into segments, more of them for larger
sets.  Two similar sets differ in few n-grams, so they agree on most segments;
a signature is the hash of a set's share of one segment.  Sets of like size
use the same segmentation (a *band*).  How many signatures a set must offer
follows from how many differences a partner may have, and it offers the cheapest ones
first: those that no other document has cost nothing.  Very small sets allow
one difference at most; they use one segment and its one-deletion
neighbourhood.  Similar sets agree on all offered signatures but for as many
as they differ in elements, so a pair that shares fewer is no candidate.
Every candidate pair is then verified on the sets themselves.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from judicata.llm import words as W
from judicata.llm.repeats import Repeated, repeated_keys
from judicata.operators.graph import components
from judicata.session import stored
from judicata.sources.tables import read_table

U = np.uint64
FIRST = 8         # signatures by which a document looks for the centre of its group
FEW = 32          # offers of one signature that are simply paired
BLOCK_ROWS = 4096  # of a frequent signature, compared in one task
EACH = 1 << 62  # a segment for every n-gram


def shingle_sets(column: pa.Array, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """(row number, sorted distinct n-gram hashes) of each text; a shorter text is one n-gram."""
    for s in W.slices(column):
        s = W.lower_ascii(s)
        spans = W.words(s)
        h = W.hashes(s.data, spans)
        at, grams = W.ngrams(h, spans.edge, n)
        edge = np.searchsorted(at, spans.edge).tolist()
        for i, (a, b) in enumerate(zip(spans.edge[:-1].tolist(), spans.edge[1:].tolist())):
            if b - a >= n:
                yield s.first + i, W.distinct(grams[edge[i]:edge[i + 1]])
            elif b > a:
                yield s.first + i, W.ngrams(h[a:b], np.array([0, b - a]), b - a)[1]
            else:
                yield s.first + i, np.zeros(0, U)


class Bands:
    """Signatures of sets such that any two with Jaccard similarity >= percent/100 share an offered one."""

    def __init__(self, percent: int):
        self.p, self.q = percent, 100
        # The largest smaller set whose partners differ by one element at most.
        self.small = 0
        while self._differences(self.small + 1) <= 1 and self.small < 1000:
            self.small += 1
        # The smallest size in each band; sizes beyond the last one do not occur.
        self.low = [math.ceil((self.small + 1) * (self.q / self.p) ** (2 * band)) for band in range(64)]

    def _differences(self, size: int, partner: int | None = None) -> int:
        """The most elements in which a set and a similar partner (of any size, or at most so large) differ."""
        partner = size * self.q // self.p if partner is None else partner
        return (self.q - self.p) * (size + partner) // (self.q + self.p)

    def _signatures(self, grams: np.ndarray, band: int, segments: int) -> np.ndarray:
        tag = W.mix(np.array([(band << 1 | (segments == EACH)) + 1], U))
        if segments == EACH:
            return W.distinct(W.mix(grams + tag))
        segment = (grams % U(segments)).astype(np.int64)
        total = np.zeros(segments, U)
        np.add.at(total, segment, grams)  # hashes themselves, so their sum stands for the segment's share
        used = np.flatnonzero(np.bincount(segment, minlength=segments))
        return W.mix(total[used] + W.mix(used.astype(U) + tag))

    def groups(self, grams: np.ndarray) -> Iterator[tuple[np.ndarray, int, int]]:
        """(signatures, how many must be offered, base), for each segmentation that the set takes part in.

        Similar sets share at least the smaller of their bases less the elements in which they differ.
        """
        size = len(grams)
        if size == 0:
            return
        if size <= self.small * self.q // self.p:
            whole = grams.sum(dtype=U)
            yield W.mix(np.append(whole - grams, whole) if size > 1 else whole[None]), size + 1, 0
        if size <= self.small:
            return
        band = bisect_right(self.low, size) - 1
        takes = [(band, self._differences(size))]
        if band and size * self.p < self.low[band] * self.q:  # partners in the band below
            takes.append((band - 1, self._differences(size, self.low[band] - 1)))
        for band, differences in takes:
            found = self._signatures(grams, band, -(-self.low[band + 1] // 2))
            yield found, differences + 1, min(differences + 1, len(found))
            if len(found) <= differences:  # too few segments to be sure that one agrees
                each = self._signatures(grams, band, EACH)
                yield each, differences + 1, min(differences + 1, len(each))


def _all_signatures(bands: Bands, n: int):
    def keys(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, grams in shingle_sets(batch.column(0), n):
            for found, *_ in bands.groups(grams):
                yield W.distinct(found)
    return keys


def _profiles(bands: Bands, repeated: Repeated, n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first: dict[tuple, int] = {}
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            size, same, offered, bases, sets, parity, digest = [], [], [], [], [], [], []
            for i, grams in shingle_sets(batch.column(1), n):
                size.append(len(grams))
                # Two independent 64-bit sums stand for the whole set.
                key = (int(grams.sum(dtype=U)), int(W.mix(grams).sum(dtype=U)), len(grams))
                twin = first.setdefault(key, row + i) if len(grams) else row + i
                keep, base = [np.zeros(0, U)], [np.zeros(0, np.int32)]
                if twin == row + i:
                    for found, needed, least in bands.groups(grams):
                        shared = repeated.seen(found)
                        left = needed - int((~shared).sum())  # the cheapest are those of this document alone
                        if left > 0:
                            keep.append(np.sort(found[shared])[:left])
                            base.append(np.full(len(keep[-1]), least, np.int32))
                keep, base = np.concatenate(keep), np.concatenate(base)
                order = np.argsort(keep)
                keep = keep[order].view(np.int64)
                same.append(None if twin == row + i else twin)
                digest.append(b"".join(k.to_bytes(8, "little") for k in key) if len(keep) else None)
                offered.append(keep)
                bases.append(base[order])
                sets.append(grams.tobytes() if len(keep) else None)
                parity.append(_parity(grams) if len(keep) else None)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(row, row + len(size))), batch.column(0), pa.array(size, pa.int64()),
                 pa.array(same, pa.int64()), pa.array(offered, pa.list_(pa.int64())),
                 pa.array(bases, pa.list_(pa.int32())), pa.array(sets, pa.binary()), pa.array(parity, pa.binary()),
                 pa.array(digest, pa.binary())],
                ["row", "id", "n", "same_as", "signatures", "bases", "grams", "parity", "digest"])
            row += len(size)
    return run


def _parity(grams: np.ndarray) -> bytes:
    """For a few times as many cells as the set has elements: whether an odd number of them fall in the cell."""
    cells = 1 << max(6, (4 * len(grams) - 1).bit_length())
    return np.packbits(np.bincount((grams & U(cells - 1)).astype(np.int64), minlength=cells) & 1, bitorder="little").tobytes()


def _maybe_similar(percent: int):
    """False for pairs whose parities differ in more cells than similar sets may differ in elements."""
    def run(left: pa.Array, right: pa.Array, n_left: pa.Array, n_right: pa.Array) -> pa.Array:
        out = []
        for a, b, n in zip(left, right, pc.add(n_left, n_right).to_pylist()):
            x, y = sorted((np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b)), key=len)
            y = np.bitwise_xor.reduce(y.reshape(-1, len(x)), axis=0)  # cells of the longer one folded onto the shorter
            out.append(int(np.bitwise_count(x ^ y).sum()) * (100 + percent) <= (100 - percent) * n)
        return pa.array(out, pa.bool_())
    return run


def _across(percent: int):
    """Pairs of one signature whose parities allow them to be similar, from different groups so far.

    Rows are sorted by signature and block, and a block holds a bounded number of them.
    """
    def pairs(rows: pa.Table) -> pa.RecordBatch:
        ids, n, group, part = (rows.column(c).to_numpy() for c in ("id", "n", "component", "part"))
        bits = [np.frombuffer(v.as_buffer(), U) for v in rows.column("parity").combine_chunks()]
        width = min(map(len, bits))
        cells = np.stack([np.bitwise_xor.reduce(b.reshape(-1, width), axis=0) for b in bits])
        lo, hi = rows.column("lo")[0].as_py(), rows.column("hi")[0].as_py()
        left, right = np.flatnonzero(part == lo), np.flatnonzero(part == hi)
        found = []
        for i in left.tolist():
            j = right[right > i] if lo == hi else right
            j = j[group[j] != group[i]]
            apart = np.bitwise_count(cells[j] ^ cells[i]).sum(axis=1, dtype=np.int64)
            j = j[apart * (100 + percent) <= (100 - percent) * (n[i] + n[j])]
            found.append(np.stack([np.full(len(j), i), j]))
        i, j = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
        return pa.RecordBatch.from_arrays([pa.array(ids[i]), pa.array(ids[j])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, key = [], None
        for batch in batches:
            at = np.stack([batch.column(k).to_numpy() for k in range(3)])
            cut = np.flatnonzero((at[:, 1:] != at[:, :-1]).any(axis=0)) + 1
            for a, b in zip([0, *cut.tolist()], [*cut.tolist(), batch.num_rows]):
                if a < b:
                    if held and tuple(at[:, a]) != key:
                        yield pairs(pa.Table.from_batches(held))
                        held = []
                    key = tuple(at[:, a])
                    held.append(batch.slice(a, b - a))
        if held:
            yield pairs(pa.Table.from_batches(held))
    return run


def _similar(percent: int):
    def run(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left, right):
            x, y = (np.frombuffer(v.as_buffer(), U) for v in (a, b))
            both = np.concatenate([x, y])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pa.array(out, pa.bool_())
    return run


def similar_groups(docs: DataFrame, percent: int = 75, n: int = 5, id_col: str = "doc_id",
                   text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id): documents grouped by chains of similar n-gram sets.

    Two documents link when the Jaccard similarity of their sets of ``n``-word
    shingles (A-Z in lower case) is at least ``percent`` hundredths.  A text
    shorter than n words is one shingle; an empty or null text links with
    nothing.  component_id is the smallest id in the group, null if it has
    none.  Every row counts as a document of its own: rows that repeat an id
    link by their texts alone, and rows without an id link like all others.
    Very long texts are read whole.  An empty table gives no rows.  Other columns are ignored.
    """
    from pyspark.sql.functions import arrow_udf

    bands = Bands(percent)
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    repeated = repeated_keys(source.select("text"), "text", _all_signatures(bands, n))
    profiles = stored(source.mapInArrow(
        _profiles(bands, repeated, n),
        f"row long, id {id_type}, n long, same_as long, signatures array<long>, bases array<int>, grams binary, "
        "parity binary, digest binary"), "profiles")
    names = profiles.select("row", "id", "n")
    profiles = profiles.drop("id").withColumnRenamed("row", "id")  # from here on, rows stand for documents
    sets = profiles.where(F.col("grams").isNotNull()).select("id", "n", "grams", "parity")
    maybe, verify = (arrow_udf(f(percent), "boolean") for f in (_maybe_similar, _similar))

    def verified(pairs: DataFrame) -> DataFrame:
        def sides(sets: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
            return (sets.select(F.col("id").alias("a"), F.col("n").alias("na"), F.col(column).alias("x")),
                    sets.select(F.col("id").alias("b"), F.col("n").alias("nb"), F.col(column).alias("y")))

        x, y = sides(sets, "parity")  # small, and enough to turn down most pairs
        likely = stored(pairs.join(x, "a").join(y, "b").where(maybe("x", "y", "na", "nb")).select("a", "b"), "pairs")
        asked = stored(likely.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "asked")
        x, y = sides(sets.join(asked, "id", "left_semi"), "grams")
        return stored(likely.join(x, "a").join(y, "b").where(verify("x", "y")).select("a", "b"), "links")

    # Equal sets link without a comparison, and only the first of them takes part in the search.
    digests = profiles.where("digest is not null").select("id", "digest")
    equal = digests.groupBy("digest").agg(F.min("id").alias("a"), F.max("id").alias("last")).where("a < last")
    copies = stored(digests.join(equal, "digest").where("id != a").select("a", F.col("id").alias("b")), "copies")
    # First every document against the most central one that offers the same signature.  The source of a
    # group of copies has few signatures to itself, so it offers the most.  A few signatures will do here,
    # since whatever they miss is found below.
    central = F.struct((-F.size("signatures")).alias("offered"), F.col("id").alias("a"))
    offers = profiles.select("id", central.alias("central"), F.explode(F.slice("signatures", 1, FIRST)).alias("signature"))
    heads = offers.groupBy("signature").agg(F.min("central").alias("head")).select("signature", "head.a")
    shared = (offers.join(heads, "signature").where("id != a").groupBy("a", F.col("id").alias("b"))
              .agg(F.count(F.lit(1)).alias("n")))
    # Of these, only the one it shares most signatures with: one pair a document, however large its group.
    pairs = shared.groupBy("b").agg(F.max(F.struct("n", "a")).alias("best")).select("best.a", "b")
    nearby = profiles.where("same_as is not null").select(F.col("same_as").alias("a"), F.col("id").alias("b"))
    links = verified(pairs.join(copies, "b", "left_anti").select("a", "b")).unionByName(copies).unionByName(nearby)
    groups = _grouped(profiles, links)
    # Then, where a signature still spans several groups, all pairs across them.
    firsts = groups.join(copies, groups["node"] == copies["b"], "left_anti")
    members = stored(profiles.where("grams is not null").join(firsts, profiles["id"] == firsts["node"]).select(
        "id", "n", "component", "signatures", "bases"), "members")  # read twice, moved once
    offer = F.explode(F.arrays_zip("signatures", "bases")).alias("offer")
    spread = members.select("id", "n", "component", offer).select("offer.signatures", "offer.bases", "id", "n", "component").toDF(
        "signature", "base", "id", "n", "component")
    open_ = (spread.groupBy("signature")
             .agg(F.min("component").alias("lo"), F.max("component").alias("hi"), F.count(F.lit(1)).alias("offers"))
             .where("lo < hi").select("signature", "offers"))
    rest = stored(spread.join(open_, "signature"), "offers")
    few = rest.where(F.col("offers") <= FEW)
    x, y = (few.select("signature", F.col("id").alias(side), F.col("n").alias("n" + side),
                       F.col("component").alias("c" + side), F.col("base").alias("base_" + side)) for side in "ab")
    # Pairs that also share a frequent signature may miss the count here; they are found by that one.
    differ = F.floor((100 - percent) * (F.col("na") + F.col("nb")) / (100 + percent))
    across = (x.join(y, "signature").where((F.col("ca") < F.col("cb"))
                                          & (100 * F.least("na", "nb") >= percent * F.greatest("na", "nb")))
              .groupBy("a", "b", "na", "nb", F.least("base_a", "base_b").alias("base"))
              .agg(F.count(F.lit(1)).alias("common")).where(F.col("common") >= F.col("base") - differ)
              .select("a", "b"))
    # A frequent signature is dealt out in blocks, and every pair of its blocks is compared in some task.
    parts = F.ceil(F.col("offers") / BLOCK_ROWS).cast("int")
    part = F.pmod(F.xxhash64("id"), parts).cast("int")
    many = (rest.where(F.col("offers") > FEW).withColumn("part", part)
            .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
            .select("signature", F.least("part", "other").alias("lo"), F.greatest("part", "other").alias("hi"),
                    "part", "id", "n", "component")
            .join(sets.select("id", "parity"), "id")
            .select("signature", "lo", "hi", "part", "id", "n", "component", "parity")
            .repartition("signature", "lo", "hi").sortWithinPartitions("signature", "lo", "hi"))
    across = across.unionByName(many.mapInArrow(_across(percent), "a long, b long")).distinct()
    late = verified(across)
    if not late.isEmpty():
        known = groups.where("node != component").select(F.col("node").alias("a"), F.col("component").alias("b"))
        groups = _grouped(profiles, known.unionByName(late))
    placed = names.join(groups, names["row"] == groups["node"], "left").select(
        "id", "n", F.coalesce("component", "row").alias("component"), F.col("component").isNotNull().alias("grouped"))
    smallest = stored(placed.where("grouped").groupBy("component").agg(F.min("id").alias("component_id")), "smallest")
    return (placed.join(smallest, "component", "left")
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.when(F.col("grouped"), F.col("component_id")).otherwise(F.col("id")).alias("component_id")))


def _grouped(profiles: DataFrame, links: DataFrame) -> DataFrame:
    """(node, component) of all documents that have a link or offer a signature."""
    nodes = (links.select(F.col("a").alias("node")).unionByName(links.select(F.col("b").alias("node")))
             .unionByName(profiles.where("grams is not null").select(F.col("id").alias("node"))))
    return stored(components(nodes, links), "groups")


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share three quarters of their five-word shingles or more."""
    return similar_groups(read_table(spark, sf_dir, "documents"))
