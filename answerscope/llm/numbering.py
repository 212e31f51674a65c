"""Gapless row numbers in each group, also where one group holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each group is dealt over this many blocks, so that no task numbers a whole group.
BLOCKS = 1024


def numbered(rows: DataFrame, group: str, order: list[str], into: str, blocks: int = BLOCKS,
             block: Column | None = None) -> DataFrame:
    """Add column ``into``: 0, 1, 2 ... within each value of ``group`` (never null).

    Rows go to blocks by a hash of ``order``; each block numbers its own rows
    in that order and starts where the blocks before it end. Rows equal in
    ``order`` take adjacent numbers in any order. With a ``block`` that never
    falls as ``order`` rises, the numbers follow ``order`` in the whole group.
    """
    if block is None:
        block = F.pmod(F.xxhash64(*order), F.lit(blocks)).cast("int")
    keyed = rows.withColumn("__block", block)
    before = Window.partitionBy(group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        keyed.groupBy(group, "__block").agg(F.count(F.lit(1)).alias("__rows"))
        .withColumn("__start", F.coalesce(F.sum("__rows").over(before), F.lit(0)))
        .drop("__rows")
    )
    within = Window.partitionBy(group, "__block").orderBy(*order)
    return (
        keyed.withColumn("__place", F.row_number().over(within) - 1)
        .join(starts, [group, "__block"])
        .withColumn(into, (F.col("__start") + F.col("__place")).cast("long"))
        .drop("__block", "__place", "__start")
    )
