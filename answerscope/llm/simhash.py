"""SimHash near-duplicates, linked through BK-trees.

A text's fingerprint takes each bit by majority over the hashes of its word
shingles. Fingerprints within a few bits of each other are linked, and linked
documents form components.

The distinct fingerprints are dealt into shards, and each shard gets BK-trees
where its rows are. The trees grow with the corpus, so they are not broadcast.
Instead each fingerprint goes to every shard that may hold a match: the 64 bits
are cut into ``radius + 4`` parts, two matching fingerprints agree in at least
four whole parts, and each choice of four parts is a shard key. A tree then
never holds more fingerprints than the bits outside its key allow.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.llm.components import connected_components
from answerscope.llm.hamming import BKForest, smallest_linked
from answerscope.session import staged

SHINGLE_WORDS = 3
RADIUS = 2
SEED = 42
PARTS_IN_KEY = 4


def _majority(hashes: np.ndarray) -> int:
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = hashes[at:at + (1 << 16)].astype("<u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<i8")[0])


def simhash(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit fingerprint; 0 for a text without words, null included."""
    words = (text or "").encode("utf-8").lower().split()  # on bytes, both act on ASCII only
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *ends[:max(0, len(words) - shingle_words)].tolist()]
    stops = (ends[min(shingle_words, len(words)) - 1:] - 1).tolist()
    digest = xxhash.xxh64_intdigest
    return _majority(np.array([digest(joined[a:b], SEED) for a, b in zip(starts, stops)], np.uint64))


def fingerprints(texts, shingle_words: int = SHINGLE_WORDS):
    """Column of the fingerprints of a text column."""
    @F.pandas_udf("long")
    def of(column: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in column], dtype="int64")

    return of(texts)


def _masks(radius: int) -> list[int]:
    """Bits of each shard key, as signed longs."""
    edges = np.linspace(0, 64, radius + PARTS_IN_KEY + 1).astype(int)
    parts = [sum(1 << b for b in range(lo, hi)) for lo, hi in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(parts, PARTS_IN_KEY)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Columns (mask, key, print) of sorted batches, cut only between keys."""
    held: list[np.ndarray] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        rows = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns])
        other = np.flatnonzero((rows[:2] != rows[:2, -1:]).any(axis=0))
        cut = int(other[-1]) + 1 if len(other) else 0
        if cut or (held and (held[-1][:2, -1] != rows[:2, -1]).any()):
            yield tuple(np.concatenate([*held, rows[:, :cut]], axis=1))
            held = []
        held.append(rows[:, cut:])
    if held:
        yield tuple(np.concatenate(held, axis=1))


def linked_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints (distinct longs ``fp``) within ``radius`` bits.

    Each group gives one edge for each linked fingerprint, not all its pairs.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("mask"), F.col("fp").bitwiseAND(F.lit(m)).alias("key"))
                      for i, m in enumerate(_masks(radius))])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for mask, key, fp in _whole_groups(batches):
            new = np.r_[True, (mask[1:] != mask[:-1]) | (key[1:] != key[:-1])]
            a, b = BKForest(np.cumsum(new), fp.view(np.uint64)).links(radius)
            root = smallest_linked(len(fp), a, b)
            tied = np.flatnonzero(root != np.arange(len(fp)))
            yield pa.RecordBatch.from_arrays([pa.array(fp[tied]), pa.array(fp[root[tied]])], ["a", "b"])

    return (
        prints.select("fp", F.explode(masks).alias("at")).select("at.mask", "at.key", "fp")
        .repartition("mask", "key").sortWithinPartitions("mask", "key")
        .mapInArrow(search, "a long, b long")
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: ``id_col``, ``fingerprint`` (16 hex digits) and ``component_id``.

    ``component_id`` is the smallest id that the document reaches over links,
    its own included; null if no document of the component has an id. Texts
    without words share fingerprint 0 and are linked like any others. Repeated
    rows give repeated results. Other columns are ignored.
    """
    prints = staged(docs.select(F.col(id_col).alias("id"), fingerprints(F.col(text_col), shingle_words).alias("fp")),
                    "fingerprints")
    first = staged(prints.groupBy("fp").agg(F.min("id").alias("first")), "distinct-fingerprints")
    roots = connected_components(linked_fingerprints(first, radius))
    linked = roots.union(roots.select("root", "root").distinct())
    members = first.join(linked, first["fp"] == linked["node"]).select("fp", "root", "first")
    smallest = members.groupBy("root").agg(F.min("first").alias("component"))
    joined = members.join(smallest, "root").select("fp", "component")
    components = first.join(joined, "fp", "left").select(
        "fp", F.when(F.col("component").isNull(), F.col("first")).otherwise(F.col("component")).alias("component_id"))
    return prints.join(components, "fp").select(
        F.col("id").alias(id_col), F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """``docs`` with only the document of the smallest id left of each component.

    Rows without an id stay, as do repeated rows of a document that stays.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, radius)
    extra = found.where(F.col(id_col) != F.col("component_id")).select(id_col).distinct()
    return docs.join(extra.hint("shuffle_hash"), id_col, "left_anti")


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate component of every document."""
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
