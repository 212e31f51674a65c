"""Join helpers: size-checked broadcasts, lookups that spare rows without a key, lazy checks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerscope.session import staged

# Largest lookup, by the optimizer's size estimate, that is shipped whole to
# every executor. Beyond it the join is left to the planner (sort-merge with
# adaptive skew splitting).
BROADCAST_BYTE_LIMIT = 64 * 1024 * 1024


def estimated_bytes(df: DataFrame) -> int:
    """The optimizer's size estimate of a plan, without running it."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def bounded_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Hint a broadcast only when the lookup is at most ``max_bytes`` large.

    The optimizer's estimate multiplies table sizes over joins, so it can be
    far too high for a small derived table. Above the limit the lookup is
    therefore written once and judged by its real size. If that is too large
    as well, the written table is returned unhinted and Spark shuffles.
    """
    if estimated_bytes(df) > max_bytes:
        df = staged(df, "lookup")
    return F.broadcast(df) if estimated_bytes(df) <= max_bytes else df


def join_lookup(rows: DataFrame, lookup: DataFrame, key: str, source: DataFrame) -> DataFrame:
    """``rows`` left-joined to a ``lookup`` of unique keys.

    The lookup is broadcast if ``source``, the table that it is a part of, is small
    enough. Otherwise it needs a shuffle; only rows that have a key take part in
    it, the others pass by.
    """
    if estimated_bytes(source) <= BROADCAST_BYTE_LIMIT:
        return rows.join(F.broadcast(lookup), key, "left")
    joined = rows.where(F.col(key).isNotNull()).join(lookup, key, "left")
    return joined.unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True)


def computed_once(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add (or replace) a column whose costly value later filters don't repeat.

    Spark moves a condition on a plain column in front of the steps that derive
    it, and copies their expressions into the condition. For a value derived in
    many steps that code outgrows the compiler. Conditions on an exploded entry stay behind it.
    """
    columns = rows.columns if name in rows.columns else [*rows.columns, name]
    return rows.select([F.explode(F.array(value)).alias(name) if c == name else F.col(c) for c in columns])


def spread_null_keys(key: Column, *salt: Column, buckets: int = 4096) -> Column:
    """A join key that scatters NULL keys over many partitions.

    Rows without a key can never match, but a plain hash shuffle sends all of
    them to one task. The replacement value starts with a control character
    that real keys never hold, and is derived from row content, so it is the
    same when a lost task is recomputed.
    """
    bucket = F.pmod(F.xxhash64(*salt), F.lit(buckets)).cast("string")
    return F.coalesce(key, F.concat(F.lit("\u0000"), bucket))


def require_every_market(df: DataFrame, markets: DataFrame, what: str) -> DataFrame:
    """Fail the job when a configured market has no row in ``df``.

    The check is part of the plan: a per-market count joins back as a filter
    whose expression raises for a market without rows, so the error surfaces
    when the result is computed, without a separate action.
    """
    counts = df.groupBy("market").agg(F.count(F.lit(1)).alias("_rows"))
    check = (
        markets.select("market").distinct()
        .join(counts, "market", "left")
        .select(
            "market",
            F.when(
                F.col("_rows").isNull(),
                F.raise_error(F.concat(F.lit(f"no {what} for market "), F.col("market"))),
            ).otherwise(F.lit(True)).alias("_ok"),
        )
    )
    return df.join(F.broadcast(check.where(F.col("_ok"))), "market", "left_semi")
