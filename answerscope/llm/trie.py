"""Prefix trie of conversations: which first turns they share, and what sharing saves.

Each turn gets a fixed-width big-endian id, so a conversation is a byte string and
the conversations that share turns are neighbours in byte order. The distinct
strings are range-partitioned, and each task puts its range into adaptive radix
trees. Only byte depths at the end of a turn become nodes of the trie.

A node is whole within one tree unless it lies on the path to the tree's first or
last string. Those few border nodes are summed up over all trees at the end, so the
subtree of a very common first turn never has to fit into one task.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b, sha256

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerscope.functions.joins import bounded_broadcast
from answerscope.llm.turns import ID_BYTES, key_of, with_turn_ids
from answerscope.session import staged

# A tree is complete once it holds so many distinct conversations.
TREE_SIZE = 1 << 16
# Nodes of one tree: border nodes have a name in ``node``, children of border nodes its name in ``parent``.
SCHEMA = pa.schema({
    "depth": pa.int32(), "conv_id": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(),
    "n_leaves": pa.int64(), "saved_tokens": pa.int64(), "ends_sha256": pa.string(), "node": pa.binary(), "parent": pa.binary(),
    "size": pa.int64(),
})
PARTIAL = ("depth int, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
           "ends_sha256 string, node binary, parent binary, size long")


class Node:
    """A radix tree node: the bytes that lead to it, and children by their next byte.

    Up to 16 children lie in a list beside their bytes. Up to 48 are found through
    an index of 256 bytes, and beyond that each byte has a place of its own.
    """

    __slots__ = ("prefix", "keys", "children", "entry")

    def __init__(self, prefix: bytes, entry: int | None = None):
        self.prefix = prefix
        self.keys: bytearray | None = bytearray()
        self.children: list[Node | None] = []
        self.entry = entry  # the string that ends here

    def find(self, byte: int) -> int:
        """Place of the child for ``byte`` in ``children``, or -1."""
        if self.keys is None:
            return byte if self.children[byte] else -1
        if len(self.keys) == 256:
            return self.keys[byte] - 1
        return self.keys.find(byte)

    def add(self, byte: int, child: Node) -> None:
        if self.keys is not None and len(self.children) in (16, 48):
            self._grow()
        if self.keys is None:
            self.children[byte] = child
            return
        self.children.append(child)
        if len(self.keys) == 256:
            self.keys[byte] = len(self.children)
        else:
            self.keys.append(byte)

    def _grow(self) -> None:
        if len(self.children) == 16:
            index = bytearray(256)
            for place, byte in enumerate(self.keys, 1):
                index[byte] = place
            self.keys = index
        else:
            self.children = [self.children[place - 1] if place else None for place in self.keys]
            self.keys = None

    def below(self) -> list[Node]:
        return [child for child in self.children if child]


def insert(root: Node, key: bytes, entry: int) -> None:
    """Add a string that the tree does not hold yet."""
    node, at = root, 0
    while at < len(key):
        place = node.find(key[at])
        if place < 0:
            node.add(key[at], Node(key[at:], entry))
            return
        child = node.children[place]
        prefix = child.prefix
        if key.startswith(prefix, at):
            node, at = child, at + len(prefix)
            continue
        same = next((i for i, (a, b) in enumerate(zip(prefix, key[at:])) if a != b), len(key) - at)
        fork = Node(prefix[:same])
        child.prefix = prefix[same:]
        fork.add(child.prefix[0], child)
        node.children[place] = fork
        node, at = fork, at + same
    node.entry = entry


def _path(key: bytes) -> list[bytes]:
    """Names of the trie nodes from the root to ``key``."""
    name = blake2b(digest_size=16)
    names = [name.digest()]
    for at in range(0, len(key), ID_BYTES):
        name.update(key[at:at + ID_BYTES])
        names.append(name.digest())
    return names


def trie_nodes(keys: list[bytes], sizes: list[list[int]], convs: list[int], counts: list[int], ends: list[str]) -> list[list]:
    """Rows of ``SCHEMA`` for the trie of some distinct strings in order.

    Nodes above the first or last string are border nodes: other trees may hold
    more of them. They have a name, and count only what lies in whole nodes below.
    """
    root, final = Node(b""), len(keys) - 1
    for entry, key in enumerate(keys):
        insert(root, key, entry)
    first_path, last_path = _path(keys[0]), _path(keys[-1])
    rows: list[list] = []
    # Sums of finished subtrees: first and last string, members, smallest member, rows that lack a parent, leaves, savings.
    done: dict[int, tuple] = {}
    stack = [(root, 0, False)]
    while stack:
        node, above, ready = stack.pop()
        depth = above + len(node.prefix)
        if not ready:
            stack.append((node, above, True))
            stack += [(child, depth, False) for child in node.below()]
            continue
        parts = [done.pop(id(child)) for child in node.below()]
        if node.entry is not None:
            parts.append((node.entry, node.entry, counts[node.entry], convs[node.entry], [], 0, 0))
        low, high, n, conv = min(p[0] for p in parts), max(p[1] for p in parts), sum(p[2] for p in parts), min(p[3] for p in parts)
        orphans, leaves, saved = [row for p in parts for row in p[4]], sum(p[5] for p in parts), sum(p[6] for p in parts)
        for turns in range(depth // ID_BYTES, above // ID_BYTES if node is not root else -1, -1):
            name = first_path[turns] if low == 0 else last_path[turns] if high == final else None
            size = sizes[low][turns - 1] if turns else 0
            for row in orphans:
                row[2], row[9] = conv, name
            whole = sum(row[8] is None for row in orphans)
            if name is None:
                leaves, saved = leaves or 1, saved + (n - 1) * size
            ended = ends[node.entry] if node.entry is not None and turns * ID_BYTES == depth else None
            rows.append([turns, conv, None, n, whole, leaves, saved, ended, name, None, size])
            orphans = [rows[-1]]
            if name is not None:
                leaves = saved = 0
        done[id(node)] = (low, high, n, conv, orphans, leaves, saved)
    return rows


def _trees(batches: Iterator[pa.RecordBatch], tree_size: int) -> Iterator[pa.RecordBatch]:
    """Trie nodes of sorted rows (key, sizes, conv_id, n_convs, ends)."""
    held: list[pa.RecordBatch] = []

    def nodes(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        found = trie_nodes(*(rows.column(c).to_pylist() for c in range(5)))
        for at in range(0, len(found), 1 << 16):
            columns = map(list, zip(*found[at:at + (1 << 16)]))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, SCHEMA)], schema=SCHEMA)

    for batch in batches:
        held += [batch] * (batch.num_rows > 0)
        if sum(b.num_rows for b in held) >= tree_size:
            yield from nodes(pa.Table.from_batches(held))
            held = []
    if held:
        yield from nodes(pa.Table.from_batches(held))


def _merged_borders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add to each border node what its border children hold, deepest nodes first."""
    nodes = {row["node"]: row for batch in batches for row in batch.to_dict("records")}
    for row in sorted(nodes.values(), key=lambda row: -row["depth"]):
        row["n_leaves"] = row["n_leaves"] or int(not row["n_children"])
        row["saved_tokens"] += (row["n_convs"] - 1) * row["size"]
        if parent := nodes.get(row["parent"]):
            row["parent_conv_id"] = parent["conv_id"]
            parent["n_children"] += 1
            parent["n_leaves"] += row["n_leaves"]
            parent["saved_tokens"] += row["saved_tokens"]
    if nodes:
        merged = pd.DataFrame(list(nodes.values()))
        merged["parent_conv_id"] = merged["parent_conv_id"].astype("Int64")
        yield merged


def _ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members of each string from rows (path, conv_id) in order: path, smallest id, number, digest of their ids.

    The ids are hashed as they come, so any number of copies takes the same memory.
    """
    path, conv, count, digest = None, None, 0, sha256()
    for batch in batches:
        finished = []
        paths, ids = (column.to_pylist() for column in batch.columns)
        begins = [i for i in range(len(paths)) if i == 0 or paths[i] != paths[i - 1]]
        for begin, end in zip(begins, [*begins[1:], len(paths)]):
            if paths[begin] != path:
                if count:
                    finished.append((path, conv, count, digest.hexdigest()))
                path, conv, count, digest = paths[begin], ids[begin], 0, sha256()
            digest.update(("," * (count > 0) + ",".join(map(str, ids[begin:end]))).encode())
            count += end - begin
        if finished:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*finished))), ["path", "conv_id", "n_convs", "ends"])
    if count:
        yield pa.RecordBatch.from_pylist([{"path": path, "conv_id": conv, "n_convs": count, "ends": digest.hexdigest()}])


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None, tree_size: int = TREE_SIZE) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the empty one included.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``. A conversation's turns go by
    ``turn``, null first, and equal numbers by a hash of the turn. A null role or text is
    empty; rows without a conversation are ignored. ``conversations`` may name more
    conversations in ``conv_id``, which have no turn. Other columns are ignored. ``tree_size``
    bounds the memory of a task, not the result.

    Columns: ``conv_id``, the smallest member; ``depth`` in turns; ``parent_conv_id``, null
    at the root; ``n_convs``, the members; ``n_children``; ``n_leaves`` of the subtree;
    ``saved_tokens``, the bytes of text that the subtree holds more than once;
    ``ends_sha256``, the digest of the sorted ids of members that end here. Without
    conversations there are no rows.
    """
    rows = with_turn_ids(turns.where("conv_id is not null")).select(
        "conv_id", F.struct("turn", "id", F.octet_length("text").alias("size")).alias("at"))
    ordered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("at")).alias("turns")).select(
        "conv_id", key_of(F.col("turns.id")).alias("key"), F.col("turns.size").alias("sizes"))
    if conversations is not None:
        empty = conversations.where("conv_id is not null").select("conv_id").distinct().join(ordered, "conv_id", "left_anti")
        ordered = ordered.union(empty.select("conv_id", F.lit(b""), F.array().cast("array<int>")))
    ordered = staged(ordered.withColumn("path", F.unhex(F.md5("key"))), "conversation-keys")
    ends = ordered.select("path", "conv_id").repartition("path").sortWithinPartitions("path", "conv_id").mapInArrow(
        _ends, "path binary, conv_id long, n_convs long, ends string")
    distinct = ordered.select("path", "key", "sizes").distinct().join(ends, "path")
    nodes = staged(
        distinct.select("key", "sizes", "conv_id", "n_convs", "ends").repartitionByRange("key").sortWithinPartitions("key")
        .mapInArrow(lambda batches: _trees(batches, tree_size), PARTIAL), "trie-nodes")
    # Each tree adds at most two paths to the border.
    borders = staged(
        nodes.where("node is not null").groupBy("node", "parent", "depth", "size").agg(
            F.min("conv_id").alias("conv_id"), F.lit(None).cast("long").alias("parent_conv_id"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
            F.max("ends_sha256").alias("ends_sha256"))
        .select(*nodes.columns).coalesce(1).mapInPandas(_merged_borders, PARTIAL), "trie-borders")
    known = bounded_broadcast(borders.select(F.col("node").alias("parent"), F.col("conv_id").alias("merged")))
    whole = nodes.where("node is null").join(known, "parent", "left").withColumn(
        "parent_conv_id", F.coalesce("merged", "parent_conv_id"))
    return whole.drop("merged").unionByName(borders).select(
        "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
        "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)).alias("ends_sha256"))
