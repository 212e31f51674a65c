"""Top-N ranking and the market-wide brand selection.

Rankings run per (market, topic, metric) with ``row_number() <= N``, which
Spark plans as a group limit before the window sort. The selection is the
exact-case union of every topic's lists plus the owned brands; its
first-appearance order drives later tie breaks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from answerscope.functions.joins import bounded_broadcast
from answerscope.functions.text import fold, nonempty
from answerscope.operators.brands import sentiment_share, with_owned_name

# Ranked metrics in selection order, with their sort direction.
METRICS = [
    ("visibility_score", "visibility", False),
    ("share_of_voice", "share_of_voice", False),
    ("average_position", "average_position", True),
]


def top_brands_by_metric(lookback: DataFrame, topics: DataFrame, markets: DataFrame, top_n: int) -> DataFrame:
    """Top ``top_n`` brands per market, listed topic and metric.

    Visibility and share descend, average position ascends; ties by name
    ascending by code point; NULL values are not ranked.
    """
    listed = bounded_broadcast(topics.select("market", "topic"))
    rows = lookback.join(listed, ["market", "topic"], "left_semi")
    stacked = None
    for metric, column, _ascending in METRICS:
        part = rows.select("market", "topic", F.lit(metric).alias("metric"), "asset",
                           F.col(column).cast("double").alias("value"))
        stacked = part if stacked is None else stacked.unionByName(part)
    stacked = stacked.where(F.col("value").isNotNull())
    signed = F.when(F.col("metric") == "average_position", F.col("value")).otherwise(-F.col("value"))
    order = Window.partitionBy("market", "topic", "metric").orderBy(signed.asc(), F.col("asset").asc())
    ranked = stacked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_n)
    ranked = with_owned_name(ranked, markets, "asset", "owned")
    return ranked.select("market", "topic", "metric", F.col("rank").cast("int"), "asset", "value", "owned")


def catalog_names(tracked: DataFrame) -> DataFrame:
    """One catalog row per (market, exact name): the first by catalog order."""
    return tracked.groupBy("market", "asset").agg(
        F.min("seq").alias("seq"), F.min_by("is_owned", "seq").alias("is_owned")
    )


def top_brands_by_sentiment(sentiment_reports: DataFrame, tracked: DataFrame, topics: DataFrame,
                            top_n: int) -> DataFrame:
    """Top ``top_n`` catalog brands per market and listed topic by lookback
    sentiment share, descending; ties in catalog order; NULL shares skipped."""
    catalog = bounded_broadcast(catalog_names(tracked))
    listed = bounded_broadcast(topics.select("market", "topic"))
    rows = (
        sentiment_reports.where(F.col("period") == "lookback")
        .select("market", F.col("topic.name").alias("topic"), "asset",
                sentiment_share("positive_sentiment").alias("positive_sentiment"))
        .where(F.col("positive_sentiment").isNotNull())
        .join(listed, ["market", "topic"], "left_semi")
        .join(catalog, ["market", "asset"])
    )
    order = Window.partitionBy("market", "topic").orderBy(F.col("positive_sentiment").desc(), F.col("seq").asc())
    return (
        rows.withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= top_n)
        .select("market", "topic", F.col("rank").cast("int"), "asset", "positive_sentiment",
                F.col("is_owned").alias("owned"))
    )


def configured_owned(markets: DataFrame) -> DataFrame:
    """(market, configured, cfg_order, is_primary): the owned brand, then its
    aliases, skipping a repeat by case fold."""
    names = markets.select(
        "market",
        F.posexplode(F.concat(F.array("owned_asset"), F.coalesce("owned_aliases", F.array()))).alias("cfg_order", "configured"),
    ).where(F.col("configured").isNotNull())
    first = names.groupBy("market", fold("configured").alias("_key")).agg(F.min("cfg_order").alias("cfg_order"))
    return names.join(first, ["market", "cfg_order"]).select(
        "market", "configured", "cfg_order", (F.col("cfg_order") == 0).alias("is_primary")
    )


def ranked_union(by_metric: DataFrame, by_sentiment: DataFrame) -> DataFrame:
    """Every appearance of a name in the top lists with its order key.

    Order: topics by name; within a topic, each metric list by rank; then
    each topic's sentiment list by rank.
    """
    metric_order = F.when(F.col("metric") == "visibility_score", 0).when(F.col("metric") == "share_of_voice", 1).otherwise(2)
    m = by_metric.select(
        "market", "asset", "owned",
        F.struct(F.lit(0).alias("section"), F.col("topic"), metric_order.alias("list"),
                 F.col("rank")).alias("_order"),
    )
    s = by_sentiment.select(
        "market", "asset", "owned",
        F.struct(F.lit(1).alias("section"), F.col("topic"), F.lit(0).alias("list"),
                 F.col("rank")).alias("_order"),
    )
    return m.unionByName(s)


def ensure_owned_brands(appearances: DataFrame, markets: DataFrame, tracked: DataFrame,
                        alias_scores: DataFrame | None) -> DataFrame:
    """Outcome per market and configured owned name.

    'marked' when a ranked name has the same case fold (asset = that name);
    otherwise 'added' for the owned brand, or for an alias whose visibility
    is above 0, in catalog spelling when the catalog has one; else 'skipped'.
    """
    configured = configured_owned(markets).withColumn("_key", fold("configured"))
    ranked = appearances.groupBy("market", fold("asset").alias("_key")).agg(
        F.min_by("asset", "_order").alias("_marked")
    )
    catalog = tracked.groupBy("market", fold("asset").alias("_key")).agg(F.min_by("asset", "seq").alias("_catalog"))
    out = configured.join(ranked, ["market", "_key"], "left").join(catalog, ["market", "_key"], "left")
    if alias_scores is not None:
        scores = alias_scores.select("market", F.col("alias").alias("configured"), F.col("visibility").alias("_vis"))
        out = out.join(scores, ["market", "configured"], "left")
    else:
        out = out.withColumn("_vis", F.lit(None).cast("double"))
    add = F.col("is_primary") | (F.coalesce(F.col("_vis"), F.lit(0.0)) > 0)
    outcome = (
        F.when(F.col("_marked").isNotNull(), F.lit("marked"))
        .when(add, F.lit("added"))
        .otherwise(F.lit("skipped"))
    )
    asset = (
        F.when(F.col("_marked").isNotNull(), F.col("_marked"))
        .when(add, F.coalesce(F.col("_catalog"), F.col("configured")))
    )
    return out.select("market", "configured", asset.alias("asset"), outcome.alias("outcome"), "cfg_order")


def pending_aliases(appearances: DataFrame, markets: DataFrame) -> DataFrame:
    """Aliases whose case fold matches neither the owned brand nor a ranked
    name; their visibility decides whether they join the selection."""
    configured = configured_owned(markets).where(~F.col("is_primary"))
    primary = markets.select("market", fold("owned_asset").alias("_key"))
    ranked = appearances.select("market", fold("asset").alias("_key"))
    blocked = primary.unionByName(ranked).distinct()
    return (
        configured.withColumn("_key", fold("configured"))
        .join(blocked, ["market", "_key"], "left_anti")
        .select("market", F.col("configured").alias("alias"))
    )


def select_brands(appearances: DataFrame, ensured: DataFrame, markets: DataFrame) -> DataFrame:
    """One row per market and exact-case selected name, with ownership and
    1-based order of first appearance. Added names come last, the owned
    brand first. An empty selection stops the job."""
    added = ensured.where(F.col("outcome") == "added").select(
        "market", "asset", F.lit(True).alias("owned"),
        F.struct(F.lit(2).alias("section"), F.lit(None).cast("string").alias("topic"),
                 F.col("cfg_order").cast("int").alias("list"), F.lit(0).alias("rank")).alias("_order"),
    )
    marked = ensured.where(F.col("outcome") == "marked").select("market", "asset", F.lit(True).alias("_marked"))
    every = appearances.select("market", "asset", "owned", "_order").unionByName(added)
    firsts = every.groupBy("market", "asset").agg(
        F.min("_order").alias("_first"),
        F.bool_or(F.coalesce(F.col("owned"), F.lit(False))).alias("_owned"),
    )
    firsts = firsts.join(marked.distinct(), ["market", "asset"], "left")
    order = Window.partitionBy("market").orderBy("_first")
    selected = firsts.select(
        "market", "asset",
        (F.col("_owned") | F.coalesce(F.col("_marked"), F.lit(False))).alias("is_owned"),
        F.row_number().over(order).cast("int").alias("selection_order"),
    )
    empty = F.raise_error(F.concat(F.lit("empty brand selection for market "), F.col("market")))
    return markets.select("market").join(selected, "market", "left").withColumn("asset", F.coalesce("asset", empty))


def sentiment_eligible(tracked: DataFrame, selected: DataFrame) -> DataFrame:
    """Catalog rows whose case-folded name is in the market's selection, in
    catalog spelling."""
    keys = selected.select("market", fold("asset").alias("_key")).distinct()
    return (
        tracked.where(nonempty("asset"))
        .withColumn("_key", fold("asset"))
        .join(bounded_broadcast(keys), ["market", "_key"], "left_semi")
        .select("market", "seq", "asset")
    )
