"""Sources interleaved to target weights by a proportionally fair (Pfair) schedule.

Each source's rows form blocks. Ideally all sources are served at once, each at a
rate in proportion to its weight, and when one is used up the others share its part.
That ideal gives every block a window: it may start once the ideal has begun to
serve it, and is due when the ideal has finished it. Serving the released block of
the earliest deadline keeps every source less than one block from the ideal, from the
first slot to the last.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.llm.numbering import numbered

BLOCK_ROWS = 16
# Blocks grow with the table, so that about so many are scheduled however many rows there are.
BLOCKS = 1 << 20
# Slots by which rounding may move the begin or end of a window.
ROUNDING = 1e-6


def fluid_slots(blocks: np.ndarray, weights: np.ndarray, served: np.ndarray) -> np.ndarray:
    """Slots after which the ideal has served a source of weight 1 ``served`` blocks,
    were it never used up. Source s has ``blocks[s]`` blocks and then takes no part."""
    ends = blocks / weights
    order = np.argsort(ends)
    ended = np.r_[0, np.cumsum(blocks[order])]
    active = np.r_[np.cumsum(weights[order][::-1])[::-1], 0]
    at = np.searchsorted(ends[order], served)
    return ended[at] + served * active[at]


def schedule(blocks: np.ndarray, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Source and number of the block in each slot."""
    source = np.repeat(np.arange(len(blocks)), blocks)
    block = np.arange(len(source)) - np.repeat(np.cumsum(blocks) - blocks, blocks)
    release = np.floor(fluid_slots(blocks, weights, block / weights[source]) + ROUNDING)
    due = np.ceil(fluid_slots(blocks, weights, (block + 1) / weights[source]) - ROUNDING)
    waiting = np.lexsort((due, release))
    jobs = list(zip(release[waiting].tolist(), due[waiting].tolist(), waiting.tolist()))
    ready: list[tuple[float, int]] = []
    slots, at = np.empty(len(jobs), np.int64), 0
    for now in range(len(jobs)):
        while at < len(jobs) and (jobs[at][0] <= now or not ready):
            heapq.heappush(ready, jobs[at][1:])
            at += 1
        slots[now] = heapq.heappop(ready)[1]
    return source[slots], block[slots]


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, id_col: str = "doc_id",
                source_col: str = "source", block_rows: int | None = None) -> DataFrame:
    """Add ``block``, ``slot`` and ``position`` to every row; ordered by position, sources follow their weights.

    Without ``weights`` each source has the square root of its size as weight, which
    lifts small sources, and rows without a source count as one more source. Given
    weights leave the sources that they do not name to be mixed as one source of
    weight 1. All rows stay: once a source is used up, the others keep their
    proportions. An empty table gives an empty result. Input columns with the names
    of results are replaced.

    A block has ``block_rows`` rows, by default ``BLOCK_ROWS`` or what keeps their number
    near ``BLOCKS``. One count for each source, but no row, passes through the driver.
    """
    named = F.col(source_col).cast("string")
    if weights is not None:
        named = F.when(named.isin(list(weights)), named)
    key = F.coalesce(F.concat(F.lit("="), named), F.lit(""))
    rows = docs.drop("block", "slot", "position").withColumn("__source", key)
    counts = rows.groupBy("__source").agg(F.count(F.lit(1)).alias("n")).orderBy("__source").collect()
    names, sizes = [r["__source"] for r in counts], np.array([r["n"] for r in counts], np.int64)
    if block_rows is None:
        block_rows = max(BLOCK_ROWS, -(-int(sizes.sum()) // BLOCKS))
    shares = np.sqrt(sizes) if weights is None else np.array([float(weights.get(n[1:], 1)) if n else 1.0 for n in names])
    source, block = schedule(-(-sizes // block_rows), shares)

    spark = docs.sparkSession
    slots = spark.createDataFrame(pd.DataFrame({"__number": source, "block": block, "slot": np.arange(len(source))}),
                                  "__number long, block long, slot long")
    numbers = spark.createDataFrame([*zip(names, range(len(names)))], "__source string, __number long")
    # Both tables are bounded: one row for each source, and about BLOCKS more blocks than sources.
    placed = (
        numbered(rows, "__source", [id_col], "__row").withColumn("block", F.expr(f"__row div {block_rows}"))
        .join(F.broadcast(numbers), "__source").join(F.broadcast(slots), ["__number", "block"])
    )
    return placed.withColumn("position", F.col("slot") * block_rows + F.col("__row") % block_rows).select(
        *(c for c in docs.columns if c not in ("block", "slot", "position")), "block", "slot", "position")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix that lifts small sources."""
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source")
    return mix_sources(docs).select("doc_id", "source", "block", "slot", "position")
