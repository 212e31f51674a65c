"""The daily score fact: series, zero fill, sentiment and case collapse.

Grain = (market, date, country, topic, platform, asset). The cube holds every
selected brand in every observed slice; a slice nobody appeared in is never
invented. Rows whose grain differs only in case or padding are collapsed
into one, as a case-insensitive warehouse key would require.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answerscope.functions.joins import bounded_broadcast
from answerscope.functions.text import fold_key, iso_day, let, nonempty
from answerscope.operators.brands import sentiment_share, with_owned_name
from answerscope.operators.geography import with_region

SLICE = ["date", "country", "topic", "platform"]
GRAIN = SLICE + ["asset"]
SCORE_COLUMNS = [
    "market", "date", "country", "region", "topic", "platform", "asset", "is_owned",
    "visibility", "share_of_voice", "average_position", "positive_sentiment",
]


def _starts(markets: DataFrame) -> DataFrame:
    return bounded_broadcast(markets.select("market", iso_day("start_date").alias("_start")))


def series_rows(visibility_daily: DataFrame, selected: DataFrame, markets: DataFrame,
                end: dt.date) -> DataFrame:
    """Report rows of selected brands (exact name) dated start through end."""
    names = bounded_broadcast(selected.select(F.col("market").alias("_n_market"), F.col("asset").alias("_name")))
    rows = visibility_daily.where(F.col("date") < F.lit((end + dt.timedelta(days=1)).isoformat()))
    rows = rows.withColumn("_day", iso_day("date")).where(F.col("_day").isNotNull() & (F.col("_day") <= F.lit(end)))
    rows = rows.join(_starts(markets), "market").where(F.col("_day") >= F.col("_start")).drop("_start")
    return rows.join(names, (F.col("market") == F.col("_n_market")) & (F.col("asset.name") == F.col("_name")),
                     "left_semi").drop("_day")


def visibility_series(visibility_daily: DataFrame, selected: DataFrame, markets: DataFrame,
                      end: dt.date) -> DataFrame:
    """Daily report rows of each market's selected brands, re-sent grains
    included, before filling and collapsing."""
    return series_rows(visibility_daily, selected, markets, end).select(
        "seq", "market", iso_day("date").alias("date"),
        F.col("region.name").alias("country"), F.col("topic.name").alias("topic"),
        F.col("model.name").alias("platform"), F.col("asset.name").alias("asset"),
        F.col("asset.owned").alias("owned"), "visibility_score", "share_of_voice", "average_position",
    )


def flatten_scores(visibility_daily: DataFrame, markets: DataFrame, region_map: DataFrame) -> DataFrame:
    """Report rows as score-fact columns: names unwrapped, region from the
    country, ownership from the flag or the name, sentiment empty."""
    flat = visibility_daily.select(
        "seq", "market", iso_day("date").alias("date"),
        F.col("region.name").alias("country"), F.col("topic.name").alias("topic"),
        F.col("model.name").alias("platform"), F.col("asset.name").alias("asset"),
        F.col("asset.owned").alias("_flag"),
        F.col("visibility_score").alias("visibility"), "share_of_voice", "average_position",
    )
    flat = with_region(flat, region_map)
    flat = with_owned_name(flat, markets, "asset")
    return flat.select(
        "seq", "market", "date", "country", "region", "topic", "platform", "asset",
        (F.coalesce(F.col("_flag"), F.lit(False)) | F.col("_owned_name")).alias("is_owned"),
        "visibility", "share_of_voice", "average_position",
        F.lit(None).cast("double").alias("positive_sentiment"),
    )


def sentiment_series(sentiment_reports: DataFrame, eligible: DataFrame, topics: DataFrame,
                     markets: DataFrame, end: dt.date) -> DataFrame:
    """Daily sentiment share per market and exact grain for eligible brands
    and listed topics; blank grain parts and NULL shares dropped; among
    repeats the highest ``seq`` wins."""
    names = bounded_broadcast(eligible.select("market", "asset").distinct())
    listed = bounded_broadcast(topics.select("market", "topic"))
    rows = (
        sentiment_reports.where(F.col("period") == "day")
        .select(
            "seq", "market", iso_day("date").alias("date"),
            F.col("region.name").alias("country"), F.col("topic.name").alias("topic"),
            F.col("model.name").alias("platform"), "asset",
            sentiment_share("positive_sentiment").alias("share"),
        )
        .where(F.col("date").isNotNull() & (F.col("date") <= F.lit(end)) & F.col("share").isNotNull())
        .where(nonempty("country") & nonempty("topic") & nonempty("platform") & nonempty("asset"))
    )
    rows = rows.join(_starts(markets), "market").where(F.col("date") >= F.col("_start")).drop("_start")
    rows = rows.join(names, ["market", "asset"], "left_semi").join(listed, ["market", "topic"], "left_semi")
    return rows.groupBy("market", *GRAIN).agg(F.max_by("share", "seq").alias("positive_sentiment"))


def complete_grain() -> Column:
    """No part of the grain (date, country, topic, platform, asset) is NULL
    or empty."""
    return (F.col("date").isNotNull() & nonempty("country") & nonempty("topic")
            & nonempty("platform") & nonempty("asset"))


def score_slices(flattened: DataFrame, selected: DataFrame, region_map: DataFrame) -> DataFrame:
    """One row per exact slice (date, country, topic, platform) of a market.

    ``scores`` lists the selected brands that have a row in the slice, in selection
    order, with their metrics. The highest ``seq`` wins an exact repeated grain; a
    brand is owned if any of its rows is. ``observed`` says whether the slice has a
    row with a complete grain, ``series_rows`` counts all its rows, and ``respelled``
    tells slices that differ from another one only in case or padding.

    Filling, sentiment and case variants all work on these rows. The many cells
    of slices times brands only appear at the end, without a shuffle.
    """
    order = bounded_broadcast(selected.select("market", "asset", "selection_order"))
    complete = complete_grain()
    brand_rows = (
        flattened.join(order, ["market", "asset"], "left")
        .withColumn("selection_order", F.when(complete, F.col("selection_order"))).withColumn("_complete", complete)
        .repartition("market", *SLICE)
        .groupBy("market", *SLICE, "selection_order").agg(
            F.count(F.lit(1)).alias("_rows"), F.bool_or("_complete").alias("_complete"),
            F.bool_or(F.coalesce("is_owned", F.lit(False))).alias("is_owned"),
            *[F.max_by(c, "seq").alias(c) for c in ("visibility", "share_of_voice", "average_position")])
    )
    score = F.struct("selection_order", "is_owned", "visibility", "share_of_voice", "average_position")
    slices = brand_rows.groupBy("market", *SLICE).agg(
        F.sum("_rows").alias("series_rows"), F.bool_or("_complete").alias("observed"),
        F.sort_array(F.collect_list(F.when(F.col("selection_order").isNotNull(), score))).alias("scores"),
    )
    same = Window.partitionBy("market", "date", *[fold_key(c) for c in ("country", "topic", "platform")])
    return with_region(slices, region_map).withColumn("respelled", F.count_if("observed").over(same) > 1)


def with_slice_sentiment(slices: DataFrame, sentiment: DataFrame, selected: DataFrame) -> DataFrame:
    """Add ``sentiments``, the daily sentiment shares of the same market and exact
    grain, in selection order. Sentiment without a score row is dropped."""
    order = bounded_broadcast(selected.select("market", "asset", "selection_order"))
    shares = sentiment.join(order, ["market", "asset"]).groupBy("market", *SLICE).agg(
        F.sort_array(F.collect_list(F.struct("selection_order", "positive_sentiment"))).alias("sentiments"))
    return slices.join(shares, ["market", *SLICE], "left")


def cube_brands(slices: DataFrame, selected: DataFrame, markets: DataFrame) -> DataFrame:
    """The selected brands; owned by their selection, by any of their rows or by name."""
    owned_rows = slices.select("market", F.explode("scores").alias("_score")).groupBy(
        "market", F.col("_score.selection_order").alias("selection_order")).agg(F.bool_or("_score.is_owned").alias("_row_owned"))
    named = with_owned_name(selected.join(owned_rows, ["market", "selection_order"], "left"), markets, "asset")
    owned = F.coalesce("is_owned", F.lit(False)) | F.coalesce("_row_owned", F.lit(False)) | F.col("_owned_name")
    return named.select("market", "selection_order", "asset", owned.alias("is_owned"))


def slice_cells(slices: DataFrame, brands: DataFrame, merged: bool = False) -> DataFrame:
    """Score rows of every brand of :func:`cube_brands` in every observed slice.

    Present rows keep their metrics, NULLs included; new cells get visibility and
    share 0 and NULL position and sentiment. With ``merged``, the spellings of
    a brand share one cell by the rules of :func:`collapse_case_variants`.
    """
    best = F.min(F.struct(spelling_rank(F.col("asset")).alias("rank"), "selection_order", "asset"))
    listed = (
        brands.groupBy("market", (fold_key("asset") if merged else F.col("asset")).alias("_key"))
        .agg(best.alias("_best"), F.bool_or("is_owned").alias("is_owned"), F.collect_list("selection_order").alias("orders"))
        .groupBy("market").agg(F.collect_list(F.struct(F.col("_best.asset").alias("asset"), "is_owned", "orders")).alias("_brands"))
    )

    def cell(brand: Column) -> Column:
        own = lambda rows: F.filter(rows, lambda row: F.array_contains(brand["orders"], row["selection_order"]))
        first = lambda rows, name: F.get(F.filter(rows, lambda row: row[name].isNotNull()), F.lit(0))[name].alias(name)

        def metrics(scores: Column) -> Column:
            def most(name: str) -> Column:
                known = F.coalesce(F.array_max(F.transform(scores, lambda row: row[name])), F.lit(0.0))
                alone = (F.size(brand["orders"]) == 1) & (F.size(scores) == 1)
                return F.when(alone, F.get(scores, F.lit(0))[name]).otherwise(F.greatest(known, F.lit(0.0))).alias(name)

            return F.struct(most("visibility"), most("share_of_voice"), first(scores, "average_position"))

        absent = F.struct(F.lit(0.0).alias("visibility"), F.lit(0.0).alias("share_of_voice"),
                          F.lit(None).cast("double").alias("average_position"))
        present = F.exists("scores", lambda row: F.array_contains(brand["orders"], row["selection_order"]))
        sentiment = first(own(F.col("sentiments")), "positive_sentiment") if "sentiments" in slices.columns else (
            F.lit(None).cast("double").alias("positive_sentiment"))
        return F.struct(brand["asset"].alias("asset"), brand["is_owned"].alias("is_owned"),
                        F.when(present, let(own(F.col("scores")), metrics)).otherwise(absent).alias("_score"), sentiment)

    cells = slices.where("observed").join(bounded_broadcast(listed), "market").select(
        "market", *SLICE, "region", F.inline(F.transform("_brands", cell)))
    return cells.select("*", "_score.*").select(*SCORE_COLUMNS)


def zero_fill_scores(flattened: DataFrame, selected: DataFrame, markets: DataFrame,
                     region_map: DataFrame) -> DataFrame:
    """Every selected brand, matched in exact case, in every observed slice;
    rows with a blank grain part don't count as observed."""
    slices = score_slices(flattened, selected, region_map)
    return slice_cells(slices, cube_brands(slices, selected, markets))


def collapsed_cells(slices: DataFrame, brands: DataFrame) -> DataFrame:
    """:func:`slice_cells` with case variants merged.

    Spellings of a brand meet in the row of their slice. Only slices that are
    spelled in several ways themselves are shuffled.
    """
    respelled = collapse_case_variants(slice_cells(slices.where("respelled"), brands), brands)
    return slice_cells(slices.where("not respelled"), brands, merged=True).unionByName(respelled)


def spelling_rank(name: Column) -> Column:
    """Preference among spellings of one brand, lower is better.

    0 first character upper and the rest lower ('Acme labs'); 3 all letters
    lower; 2 all letters upper; 1 any other mix ('Acme Labs', 'AcMe'); 4 empty.
    Case tests compare a text with its upper and lower forms, which needs no
    regular expression.
    """
    first = F.substring(name, 1, 1)
    rest = F.substring(name, 2, 1 << 30)
    first_upper = (first == F.upper(first)) & (first != F.lower(first))
    rest_lower = (rest == F.lower(rest)) & (rest != F.upper(rest))
    all_lower = (name == F.lower(name)) & (name != F.upper(name))
    all_upper = (name == F.upper(name)) & (name != F.lower(name))
    return (
        F.when(name.isNull() | (name == ""), F.lit(4))
        .when(first_upper & rest_lower, F.lit(0))
        .when(all_lower, F.lit(3))
        .when(all_upper, F.lit(2))
        .otherwise(F.lit(1))
    )


def collapse_case_variants(rows: DataFrame, selected: DataFrame | None) -> DataFrame:
    """One row per market, date and trimmed, case-folded country, topic,
    platform and asset.

    A group of one is unchanged. A larger group is ordered by selection
    order, then exact country, topic and platform: ownership is ORed,
    visibility and share take the maximum with NULL as 0, position and
    sentiment the first non-NULL value, the other columns the first row's,
    and the asset the best-ranked spelling (first on ties). Without a
    selection (rows reloaded from files) the order starts at the country.
    """
    if selected is None:
        keyed = rows.withColumn("selection_order", F.lit(None).cast("int"))
    else:
        order_of = bounded_broadcast(selected.select("market", "asset", "selection_order"))
        keyed = rows.join(order_of, ["market", "asset"], "left")
    keys = ["market", "date"] + [f"_k_{c}" for c in ("country", "topic", "platform", "asset")]
    keyed = keyed.withColumns({f"_k_{c}": fold_key(c) for c in ("country", "topic", "platform", "asset")})
    order = [F.col("selection_order").asc_nulls_last(), F.col("country").asc(), F.col("topic").asc(),
             F.col("platform").asc()]
    order_struct = F.struct("selection_order", "country", "topic", "platform")
    group = Window.partitionBy(*keys)
    # One shuffle by the folded grain; every merge value is a window
    # aggregate over the group and the first row by order is kept, so no
    # join back and no sort-based aggregate over struct buffers is needed.
    merged = keyed.select(
        *SCORE_COLUMNS,
        F.row_number().over(group.orderBy(*order)).alias("_rn"),
        F.count(F.lit(1)).over(group).alias("_n"),
        F.max(F.col("is_owned").cast("int")).over(group).alias("_owned"),
        F.max(F.coalesce("visibility", F.lit(0.0))).over(group).alias("_vis"),
        F.max(F.coalesce("share_of_voice", F.lit(0.0))).over(group).alias("_sov"),
        F.min(F.when(F.col("average_position").isNotNull(),
                     F.struct(order_struct.alias("o"), F.col("average_position").alias("v")))).over(group).alias("_pos"),
        F.min(F.when(F.col("positive_sentiment").isNotNull(),
                     F.struct(order_struct.alias("o"), F.col("positive_sentiment").alias("v")))).over(group).alias("_sent"),
        F.min(F.struct(spelling_rank(F.col("asset")).alias("r"), order_struct.alias("o"),
                       F.col("asset").alias("v"))).over(group).alias("_asset"),
    ).where(F.col("_rn") == 1)
    single = F.col("_n") == 1
    return merged.select(
        "market", "date", "country", "region", "topic", "platform",
        F.when(single, F.col("asset")).otherwise(F.col("_asset.v")).alias("asset"),
        F.when(single, F.col("is_owned")).otherwise(F.col("_owned") == 1).alias("is_owned"),
        F.when(single, F.col("visibility")).otherwise(F.col("_vis")).alias("visibility"),
        F.when(single, F.col("share_of_voice")).otherwise(F.col("_sov")).alias("share_of_voice"),
        F.when(single, F.col("average_position")).otherwise(F.col("_pos.v")).alias("average_position"),
        F.when(single, F.col("positive_sentiment")).otherwise(F.col("_sent.v")).alias("positive_sentiment"),
    )


def collapse_repeated(rows: DataFrame) -> DataFrame:
    """:func:`collapse_case_variants` of rows without a selection, few of which have variants.

    Only a hash of each grain is shuffled to find those that repeat. Their rows
    are merged, all others pass by. Grains of one hash merely take part in vain.
    """
    folded = [fold_key(c) for c in ("country", "topic", "platform", "asset")]
    hashed = rows.withColumn("_grain", F.xxhash64("market", "date", *folded))
    repeated = hashed.groupBy("_grain").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    marked = hashed.join(bounded_broadcast(repeated), "_grain", "left")
    merged = collapse_case_variants(marked.where("_n is not null").select(*rows.columns), None)
    return merged.unionByName(marked.where("_n is null").select(*SCORE_COLUMNS))
