"""Brands, topics and ownership per market."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from answerscope.functions.joins import bounded_broadcast
from answerscope.functions.text import fold, fold_key, nonempty, strip

ACTIVE = "active"
DISABLED = "disabled"


def owned_names(markets: DataFrame) -> DataFrame:
    """(market, owned_key): case folds of each market's brand and aliases."""
    return (
        markets.select(
            "market",
            F.explode(F.concat(F.array("owned_asset"), F.coalesce("owned_aliases", F.array()))).alias("_n"),
        )
        .where(F.col("_n").isNotNull())
        .select("market", fold("_n").alias("owned_key"))
        .distinct()
    )


def with_owned_name(df: DataFrame, markets: DataFrame, name_col: str, out_col: str = "_owned_name") -> DataFrame:
    """Add whether ``name_col``, case-folded without trimming, is the
    market's owned brand or one of its aliases."""
    keys = bounded_broadcast(
        owned_names(markets).select(F.col("market").alias("_o_market"), "owned_key", F.lit(True).alias("_hit"))
    )
    keyed = df.withColumn("_name_key", fold(name_col))
    joined = keyed.join(
        keys,
        (F.col("market") == F.col("_o_market")) & (F.col("_name_key") == F.col("owned_key")),
        "left",
    )
    return joined.withColumn(out_col, F.coalesce(F.col("_hit"), F.lit(False))).drop(
        "_name_key", "owned_key", "_hit", "_o_market")


def flag_owned_brands(visibility_daily: DataFrame, markets: DataFrame) -> DataFrame:
    """Per market and exact brand name: owned by an upstream flag on any row,
    or by name."""
    names = (
        visibility_daily.where(F.col("asset.name").isNotNull())
        .groupBy("market", F.col("asset.name").alias("asset"))
        .agg(F.bool_or(F.coalesce(F.col("asset.owned"), F.lit(False))).alias("_flag"))
    )
    return (
        with_owned_name(names, markets, "asset")
        .select("market", "asset", (F.col("_flag") | F.col("_owned_name")).alias("is_owned"))
    )


def tracked_brands(brand_catalog: DataFrame, markets: DataFrame) -> DataFrame:
    """Named catalog brands with ownership: the catalog flag or the name."""
    named = brand_catalog.where(nonempty("name")).select("seq", "market", F.col("name").alias("asset"), "is_owned")
    return with_owned_name(named, markets, "asset").select(
        "seq", "market", "asset",
        (F.coalesce(F.col("is_owned"), F.lit(False)) | F.col("_owned_name")).alias("is_owned"),
    )


def brands_without_catalog(export: DataFrame, markets: DataFrame) -> DataFrame:
    """The brand list of each market when its catalog comes back empty.

    ``export`` holds the score rows exported before, shared by all markets. A
    brand is listed when one of its rows is owned or has a sentiment; spelling
    and ownership are those of its first such row by date, country, topic,
    platform, asset and market. The market's own brand is always listed.

    Rows shrink to a few per brand name before markets are set beside them.
    """
    order = F.struct("date", "country", "topic", "platform", "asset", "market")
    rows = export.withColumn("_key", fold_key("asset")).where("_key <> ''")
    firsts = rows.groupBy(
        "_key", F.coalesce("is_owned", F.lit(False)).alias("_owned"), F.col("positive_sentiment").isNotNull().alias("_felt"),
    ).agg(F.min(order).alias("_order"))
    own = F.transform(F.concat(F.array("owned_asset"), F.coalesce("owned_aliases", F.array().cast("array<string>"))), fold_key)
    every = markets.agg(F.collect_list(F.struct("market", own.alias("own")))).scalar()
    listed = firsts.withColumn("_m", F.explode(every)).select(
        F.col("_m.market").alias("market"), "_key", "_order", strip("_order.asset").alias("asset"),
        (F.col("_owned") | F.coalesce(F.array_contains("_m.own", F.col("_key")), F.lit(False))).alias("is_owned"), "_felt",
    ).where(F.col("is_owned") | F.col("_felt"))
    first = F.min(F.struct("_order", "asset", "is_owned")).alias("_first")
    found = listed.groupBy("market", "_key").agg(first).select("market", "_key", "_first.asset", "_first.is_owned")
    added = markets.select("market", fold_key("owned_asset").alias("_key"), F.col("owned_asset").alias("asset"),
                           F.lit(True).alias("is_owned")).join(found, ["market", "_key"], "left_anti")
    return found.unionByName(added).drop("_key")


def sentiment_share(value: str | Column) -> Column:
    """Positive sentiment as a 0-1 share: NULL or negative is NULL, above 1
    is a percentage and is divided by 100, otherwise unchanged."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.isNull() | (v < 0), F.lit(None).cast("double")).when(v > 1, v / 100.0).otherwise(v)


def active_topics(topics: DataFrame, markets: DataFrame) -> DataFrame:
    """Topics each market ranks on: its active ones (status 'active' or
    NULL), or its 'disabled' ones when it has no active topic. Other
    statuses, 'Active' included, never count. A configured market with
    neither stops the job."""
    named = topics.where(nonempty("name"))
    is_active = (F.col("status") == ACTIVE) | F.col("status").isNull()
    is_disabled = F.col("status") == DISABLED
    flagged = named.select(
        "market",
        F.col("name").alias("topic"),
        F.when(is_active, F.lit(ACTIVE)).when(is_disabled, F.lit(DISABLED)).alias("_status"),
    ).where(F.col("_status").isNotNull()).distinct()
    has_active = flagged.groupBy("market").agg(F.bool_or(F.col("_status") == ACTIVE).alias("_has_active"))
    chosen = (
        flagged.join(has_active, "market")
        .where(F.col("_status") == F.when(F.col("_has_active"), F.lit(ACTIVE)).otherwise(F.lit(DISABLED)))
        .select("market", "topic", F.col("_status").alias("status_used"))
        .distinct()
    )
    missing = F.raise_error(F.concat(F.lit("no active or disabled topic for market "), F.col("market")))
    return markets.select("market").join(chosen, "market", "left").withColumn("topic", F.coalesce("topic", missing))
