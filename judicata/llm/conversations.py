"""The prefix trie of all conversations: which ones start alike, and what sharing their turns would save.

Every turn gets an id of fixed width, so a conversation is a string of bytes
and a common start of two conversations is a common prefix.  Conversations are
sorted by that string and cut into blocks; each block becomes an adaptive
radix tree, whose nodes at whole turns are nodes of the trie.  Only the nodes
on a block's two edges can continue in other blocks.  They are few, and their
parts are added up at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from judicata.session import stored

WIDTH = 20             # bytes of a turn's id: a digest, and the text's length as a big-endian integer
BLOCK_PATHS = 20_000   # distinct conversations in one tree
BLOCK_BYTES = 1 << 24
CHUNK_IDS = 10_000     # conversation ids held before equal conversations are written out


def with_turn_ids(turns: DataFrame) -> DataFrame:
    """``turns`` with role and text replaced by ``id``; a null role or text counts as empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    code = F.unhex(F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0")))
    return turns.withColumn("id", code).drop("role", "text")


class Node:
    """A node of an adaptive radix tree over byte strings.

    It stands for the bytes of ``key`` from ``start`` to ``end``.  Up to 16
    children are found by scanning their first bytes, up to 48 through an
    index of 256 places, and more directly by byte.
    """

    __slots__ = ("key", "start", "end", "value", "first", "children")

    def __init__(self, key: bytes, start: int, end: int, value=None):
        self.key, self.start, self.end, self.value = key, start, end, value
        self.first: bytearray | None = bytearray()
        self.children: list = []

    def child(self, byte: int) -> "Node | None":
        if self.first is None:
            return self.children[byte]
        at = self.first.find(byte) if len(self.first) < 256 else self.first[byte] - 1
        return self.children[at] if at >= 0 else None

    def put(self, byte: int, node: "Node") -> None:
        """Add a child, or replace the one at that byte; the layout grows when it is full."""
        if self.first is None:
            self.children[byte] = node
            return
        small = len(self.first) < 256
        at = self.first.find(byte) if small else self.first[byte] - 1
        if at >= 0:
            self.children[at] = node
            return
        self.children.append(node)
        n = len(self.children)
        if small and n <= 16:
            self.first.append(byte)
        elif small:
            index = bytearray(256)
            for i, b in enumerate([*self.first, byte], 1):
                index[b] = i
            self.first = index
        elif n <= 48:
            self.first[byte] = n
        else:
            places = [self.children[i - 1] if i else None for i in self.first]
            places[byte] = node
            self.first, self.children = None, places

    def below(self) -> list["Node"]:
        return [c for c in self.children if c is not None]


def _common(a: bytes, b: bytes, start: int, end: int) -> int:
    """Where a and b first differ between start and end."""
    if a[start:end] == b[start:end]:
        return end
    return next(i for i in range(start, end) if i >= len(b) or a[i] != b[i])


def insert(root: Node, key: bytes, value) -> None:
    """Add a key that the tree does not hold yet."""
    node, parent = root, None
    while True:
        at = _common(node.key, key, node.start, node.end)
        if at < node.end:  # split the node's bytes
            upper = Node(node.key, node.start, at)
            node.start = at
            upper.put(node.key[at], node)
            parent.put(upper.key[upper.start], upper)
            node = upper
        if at == len(key):
            node.value = value
            return
        below = node.child(key[at])
        if below is None:
            node.put(key[at], Node(key, at, len(key), value))
            return
        node, parent = below, node


def _chain(key: bytes) -> list[bytes]:
    """A digest for every start of the key at a whole turn, the empty one first."""
    out, h = [], hashlib.md5()
    for at in range(0, len(key) + 1, WIDTH):
        out.append(h.digest())
        h.update(key[at:at + WIDTH])
    return out


def trie_nodes(paths: list[tuple[bytes, int, int, str]]) -> list[dict]:
    """The trie's nodes over (path, smallest id, number of conversations, digest of the ids) in order of paths.

    Nodes on the block's edges have a ``key``, and count only what lies
    below them within the block and not below another such node.
    """
    root = Node(b"", 0, 0)
    for path, *value in paths:
        insert(root, path, value)
    low, high = paths[0][0], paths[-1][0]
    chains = ((low, _chain(low)), (high, _chain(high)))
    rows: list[dict] = []
    done: dict[int, tuple] = {}
    stack = [(root, False)]
    while stack:
        node, ready = stack.pop()
        if not ready:
            stack.append((node, True))
            stack += [(c, False) for c in node.below()]
            continue
        # (conversations, smallest id, closed child nodes, leaves and savings below them)
        n, first, kids, leaves, saved, ends = 0, None, [], 0, 0, None
        for c in node.below():
            part = done.pop(id(c))
            n, kids, leaves, saved = n + part[0], kids + part[2], leaves + part[3], saved + part[4]
            first = part[1] if first is None else min(first, part[1])
        if node.value:
            first = node.value[0] if first is None else min(first, node.value[0])
            n, ends = n + node.value[1], node.value[2]
        last = node.end - node.end % WIDTH
        for at in range(last, node.start - 1 if node is root else node.start, -WIDTH):
            chars = int.from_bytes(node.key[at - 4:at], "big") if at else 0
            row = {"depth": at // WIDTH, "conv_id": first, "n_convs": n, "n_children": len(kids), "n_leaves": leaves,
                   "saved": saved, "ends": ends, "chars": chars, "key": None, "above": None, "parent": None, "under": None}
            edge = next((c for k, c in chains if k[:at] == node.key[:at]), None)
            for k in kids:
                rows[k]["parent"] = first
            if edge:
                row["key"], row["above"] = edge[at // WIDTH], edge[:at // WIDTH]
                for k in kids:
                    rows[k]["parent"], rows[k]["under"] = None, row["key"]
                kids, leaves, saved = [], 0, 0
            else:
                row["n_leaves"] = leaves = leaves or 1
                row["saved"] = saved = saved + (n - 1) * chars
                kids = [len(rows)]
            rows.append(row)
            ends = None
        done[id(node)] = n, first, kids, leaves, saved
    return rows


NODES = pa.schema([("depth", pa.int64()), ("conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()),
                   ("n_leaves", pa.int64()), ("saved", pa.int64()), ("ends", pa.string()), ("chars", pa.int64()),
                   ("key", pa.binary()), ("above", pa.list_(pa.binary())), ("parent", pa.int64()), ("under", pa.binary())])


def _paths(chunk_ids: int):
    """Conversations as byte strings, from turns in order; equal ones share rows with their ids in order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[bytes, list[int]] = {}
        count = size = 0
        conv, parts = None, []

        def close() -> None:
            nonlocal count, size
            if conv is not None:
                path = b"".join(parts)
                held.setdefault(path, []).append(conv)
                count, size = count + 1, size + len(path)

        def flush() -> pa.RecordBatch:
            ids = list(held.values())
            out = pa.RecordBatch.from_arrays(
                [pa.array(held.keys(), pa.binary()), pa.array([x[0] for x in ids], pa.int64()),
                 pa.array([len(x) for x in ids], pa.int64()), pa.array([",".join(map(str, x)) for x in ids], pa.string())],
                ["path", "first", "n", "ids"])
            held.clear()
            return out

        for batch in batches:
            for c, code in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if c != conv:
                    close()
                    if count >= chunk_ids or size >= BLOCK_BYTES:
                        yield flush()
                        count = size = 0
                    conv, parts = c, []
                if code is not None:
                    parts.append(code)
        close()
        if held:
            yield flush()
    return run


def _blocks(block_paths: int):
    """Trie nodes of sorted paths, block by block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        paths: list[tuple] = []
        size = 0
        path, first, n, digest = None, 0, 0, None
        for batch in batches:
            for p, f, k, ids in zip(*(c.to_pylist() for c in batch.columns)):
                if p == path:
                    digest.update(b"," + ids.encode())
                    n += k
                    continue
                if path is not None:
                    paths.append((path, first, n, digest.hexdigest()))
                    size += len(path)
                    if len(paths) >= block_paths or size >= BLOCK_BYTES:
                        yield pa.RecordBatch.from_pylist(trie_nodes(paths), NODES)
                        paths, size = [], 0
                path, first, n, digest = p, f, k, hashlib.sha256(ids.encode())
        if path is not None:
            paths.append((path, first, n, digest.hexdigest()))
            yield pa.RecordBatch.from_pylist(trie_nodes(paths), NODES)
    return run


def prefix_trie(turns: DataFrame, block_paths: int = BLOCK_PATHS, chunk_ids: int = CHUNK_IDS) -> DataFrame:
    """One row per distinct start of conversations, from turns (conv_id, position, id) made by ``with_turn_ids``.

    A row with a null id makes its conversation known without adding a turn.
    Rows without a conv_id are left out; turns at one position are ordered by id.

    conv_id is the smallest conversation with that start, depth its number of
    turns, parent_conv_id the conv_id of the start one turn shorter, n_convs
    the number of conversations, n_children and n_leaves the longer starts right below and the
    ones without any in the subtree.  saved_tokens adds up, over the subtree,
    the characters of each last turn for every conversation but one.
    ends_sha256 is the digest of the ids, in order and joined by commas, of
    the conversations that end there.  An empty table gives no rows.
    """
    ordered = (turns.where("conv_id is not null").select(F.col("conv_id").cast("long"), "id", "position")
               .repartitionByRange("conv_id").sortWithinPartitions("conv_id", "position", "id").select("conv_id", "id"))
    paths = ordered.mapInArrow(_paths(chunk_ids), "path binary, first long, n long, ids string")
    # The ids of equal conversations are hashed in order, so one task reads them all, as few long rows.
    nodes = stored(paths.repartitionByRange("path").sortWithinPartitions("path", "first").mapInArrow(
        _blocks(block_paths), "depth long, conv_id long, n_convs long, n_children long, n_leaves long, saved long, ends string, "
                 "chars long, key binary, above array<binary>, parent long, under binary"), "trie")
    edge = stored(nodes.where("key is not null").groupBy("key").agg(
        F.any_value("depth").alias("depth"), F.any_value("above").alias("above"), F.any_value("chars").alias("chars"),
        F.min("conv_id").alias("conv_id"), F.max("ends").alias("ends"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved")]), "trie_edges")
    parent = F.try_element_at("above", F.lit(-1))
    kids = edge.where("depth > 0").groupBy(parent.alias("key")).agg(F.count(F.lit(1)).alias("more"))
    own = edge.join(kids, "key", "left").withColumn("n_children", F.col("n_children") + F.coalesce("more", F.lit(0)))
    total = (own.select(F.explode(F.concat("above", F.array("key"))).alias("key"),
                        (F.col("n_leaves") + (F.col("n_children") == 0).cast("long")).alias("n_leaves"),
                        (F.col("saved") + (F.col("n_convs") - 1) * F.col("chars")).alias("saved"))
             .groupBy("key").agg(F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved")))
    names = edge.select(F.col("key").alias("under"), F.col("conv_id").alias("parent"))
    edges = (own.drop("n_leaves", "saved").join(total, "key").withColumn("under", parent)
             .join(names, "under", "left"))
    inner = nodes.where("key is null")
    columns = ["conv_id", "depth", "parent", "n_convs", "n_children", "n_leaves", "saved", "ends"]
    out = (inner.where("under is null").select(columns)
           .unionByName(inner.where("under is not null").drop("parent").join(names, "under").select(columns))
           .unionByName(edges.select(columns)))
    nothing = hashlib.sha256(b"").hexdigest()
    return out.select("conv_id", "depth", F.col("parent").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves",
                      F.col("saved").alias("saved_tokens"), F.coalesce("ends", F.lit(nothing)).alias("ends_sha256"))
