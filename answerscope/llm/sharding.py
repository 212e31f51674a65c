"""Shards chosen by weighted hash draws down a tree of regions, racks and shards.

At each node every child draws an exponential variate from a hash of the row's
key and the child's name, divided by the child's weight; the smallest draw wins.
A child so gets rows in proportion to its weight. When weights change, only
draws at nodes above the change differ, so rows move only into or out of those
subtrees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.llm.numbering import numbered

# Bytes that a stored row takes beside its text.
ROW_OVERHEAD = 8
# Places of a given order that are numbered together.
RANGE = 4096


@dataclass(frozen=True)
class Node:
    """A region, a rack or (with ``shard`` set) one shard."""

    name: str
    children: tuple[Node, ...] = ()
    shard: int | None = None
    capacity: float = 1.0

    @property
    def weight(self) -> float:
        return sum(c.weight for c in self.children) if self.children else self.capacity

    @property
    def shards(self) -> int:
        return sum(c.shards for c in self.children) if self.children else 1


def even_tree(regions: int = 3, racks: int = 4, shards: int = 2) -> Node:
    """A tree of equal shards, numbered from 0 from region to region."""
    return Node("", tuple(
        Node(f"region{r}", tuple(
            Node(f"region{r}/rack{k}", tuple(
                Node(f"region{r}/rack{k}/{s}", shard=(r * racks + k) * shards + s) for s in range(shards)
            )) for k in range(racks)
        )) for r in range(regions)
    ))


def with_one_more(tree: Node) -> Node:
    """The tree with one shard more, in a region and rack of its own.

    Only draws at the root gain a candidate, so rows move into the new shard
    and nowhere else.
    """
    name, number = f"region{len(tree.children)}", tree.shards
    leaf = Node(f"{name}/rack0/0", shard=number)
    return Node(tree.name, (*tree.children, Node(name, (Node(f"{name}/rack0", (leaf,)),))))


def _draw(key: Column, child: Column) -> Column:
    uniform = (F.shiftrightunsigned(F.xxhash64(key, child["name"]), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / child["weight"]


def shard_of(key: Column, tree: Node) -> Column:
    """The shard that ``key`` reaches from the root of ``tree``."""
    nodes, depth = [(tree, 0)], 0
    for node, level in nodes:  # grows as it goes: parents come before their children
        nodes += [(c, level + 1) for c in node.children if c.weight > 0]
        depth = max(depth, level)
    number = {node.name: i for i, (node, _) in enumerate(nodes)}
    # The children of each node; a shard leads to itself, so that all paths are equally long.
    below = F.array(*[F.array(*[
        F.struct(F.lit(c.name).alias("name"), F.lit(float(c.weight)).alias("weight"), F.lit(number[c.name]).alias("at"))
        for c in (node.children or (node,)) if c.weight > 0
    ]) for node, _ in nodes])
    at = F.lit(0)
    for _ in range(depth):
        draws = F.transform(below[at], lambda c: F.struct(_draw(key, c).alias("draw"), c["at"].alias("at")))
        at = F.array_min(draws)["at"]
    return F.array(*[F.lit(-1 if node.shard is None else node.shard) for node, _ in nodes])[at]


def assign_shards(docs: DataFrame, tree: Node, id_col: str = "doc_id", text_col: str = "text",
                  position_col: str | None = None) -> DataFrame:
    """Add ``size``, ``text_crc32``, ``law``, ``shard``, ``slot`` and ``grown_shard`` to every row.

    The id and the tree alone decide the shard (law ``key``); ``grown_shard``
    is the shard with one more shard in the tree. ``slot`` numbers the rows of
    a shard from 0 without gaps, in the order of the whole numbers in
    ``position_col`` if it is given and else by a hash. A null text counts as empty; rows without an
    id are placed by their text. Repeated rows share a shard and take slots of
    their own. Input columns with the names of results are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    key = F.coalesce(F.col(id_col).cast("string"), F.concat(F.lit("text "), text))
    placed = (
        docs.withColumns({"__key": key, "__text": text})
        .withColumns({
            "size": (F.octet_length("__text") + ROW_OVERHEAD).cast("long"),
            "text_crc32": F.crc32(F.col("__text").cast("binary")),
            "law": F.lit("key"),
            "shard": shard_of(F.col("__key"), tree).cast("int"),
            "grown_shard": shard_of(F.col("__key"), with_one_more(tree)).cast("int"),
            "__hash": F.xxhash64("__key"),
        })
        .drop("__key", "__text")
    )
    if position_col is None:
        return numbered(placed, "shard", ["__hash", "text_crc32", "size"], "slot").drop("__hash")
    near = F.floor(F.col(position_col) / RANGE)
    return numbered(placed.drop("__hash"), "shard", [position_col], "slot", block=F.coalesce(near, F.lit(-1)))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document among 24 shards in three regions."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs, even_tree()).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
