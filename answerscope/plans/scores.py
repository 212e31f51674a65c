"""The score cube job: rank, select, fetch series, fill, attach, collapse."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerscope.functions.joins import require_every_market
from answerscope.operators.answers import answers_scan
from answerscope.operators.brands import active_topics, tracked_brands
from answerscope.operators.metrics import alias_visibility, daily_brand_metrics, lookback_brand_metrics
from answerscope.operators.ranking import (
    configured_owned,
    ensure_owned_brands,
    pending_aliases,
    ranked_union,
    select_brands,
    sentiment_eligible,
    top_brands_by_metric,
    top_brands_by_sentiment,
)
from answerscope.operators.scores import (
    collapsed_cells,
    cube_brands,
    flatten_scores,
    score_slices,
    sentiment_series,
    series_rows,
    slice_cells,
    with_slice_sentiment,
)
from answerscope.operators.geography import with_region
from answerscope.operators.brands import with_owned_name
from answerscope.session import staged
from answerscope.settings import RunSettings
from answerscope.sources.tables import Landing


@dataclass
class Selection:
    """Intermediate tables of the brand selection, kept for reuse."""

    topics: DataFrame
    tracked: DataFrame
    lookback: DataFrame
    by_metric: DataFrame
    by_sentiment: DataFrame
    appearances: DataFrame
    pending: DataFrame
    alias_scores: DataFrame
    ensured: DataFrame
    selected: DataFrame


def small_table(df: DataFrame, name: str) -> DataFrame:
    """Write a small, reused intermediate as a table in the shared checkpoint
    folder and read it back as one partition.

    The selection feeds several later steps; without a cut, every use would
    carry (and the optimizer would re-plan) the whole ranking subplan. The
    written table is computed once, survives the loss of an executor, and
    gives later size checks real statistics. Joins among single partitions
    need no shuffle.
    """
    return staged(df, name).coalesce(1)


def brand_selection(land: Landing, settings: RunSettings, with_sentiment: bool = True,
                    with_aliases: bool = True) -> Selection:
    """Rank brands per listed topic over the lookback and build the
    market-wide selection with the owned brand (and aliases with
    visibility) included."""
    end = settings.scan_end()
    topics = active_topics(land.topics, land.markets)
    topics = small_table(topics, "active-topics")
    tracked = tracked_brands(land.brand_catalog, land.markets)
    window = answers_scan(land.answers, land.markets, end, start=settings.lookback_start(),
                          columns=["answer_id", "market", "topic", "mentions"], dedupe=False)
    lookback = lookback_brand_metrics(window)
    by_metric = top_brands_by_metric(lookback, topics, land.markets, settings.top_n)
    if with_sentiment:
        by_sentiment = top_brands_by_sentiment(land.sentiment_reports, tracked, topics, settings.top_n)
    else:
        by_sentiment = by_metric.limit(0).select(
            "market", "topic", "rank", "asset", F.lit(None).cast("double").alias("positive_sentiment"), "owned"
        )
    appearances = ranked_union(by_metric, by_sentiment)
    appearances = small_table(appearances, "ranked-brands")
    pending = pending_aliases(appearances, land.markets)
    if with_aliases:
        history = answers_scan(land.answers, land.markets, end, columns=["answer_id", "market", "mentions"],
                               dedupe=False)
        alias_scores = alias_visibility(history, pending)
    else:
        alias_scores = pending.select("market", "alias", F.lit(0.0).alias("visibility"))
    ensured = ensure_owned_brands(appearances, land.markets, tracked, alias_scores)
    ensured = small_table(ensured, "owned-brands")
    selected = select_brands(appearances, ensured, land.markets)
    selected = small_table(selected, "selected-brands")
    return Selection(topics, tracked, lookback, by_metric, by_sentiment, appearances, pending,
                     alias_scores, ensured, selected)


@dataclass
class Cube:
    """The score cube before its cells are written out."""

    selection: Selection
    slices: DataFrame
    brands: DataFrame

    def cells(self) -> DataFrame:
        """Every selected brand in every observed slice, with its sentiment."""
        return slice_cells(self.slices, self.brands)

    def rows(self) -> DataFrame:
        """The score fact: the cells, one per case-insensitive grain."""
        return collapsed_cells(self.slices, self.brands)


def build_cube(land: Landing, settings: RunSettings, selection: Selection | None = None) -> Cube:
    """Select the brands, then write the scores of each slice as one row.

    The reports are read once. A market without a complete score row stops the job.
    """
    sel = selection or brand_selection(land, settings)
    end = settings.scan_end()
    series = flatten_scores(series_rows(land.visibility_daily, sel.selected, land.markets, end),
                            land.markets, land.region_map)
    eligible = sentiment_eligible(sel.tracked, sel.selected)
    sentiment = sentiment_series(land.sentiment_reports, eligible, sel.topics, land.markets, end)
    slices = staged(
        with_slice_sentiment(score_slices(series, sel.selected, land.region_map), sentiment, sel.selected), "score-slices")
    observed = require_every_market(slices.where("observed"), land.markets, "score rows")
    brands = small_table(cube_brands(observed, sel.selected, land.markets), "score-brands")
    return Cube(sel, slices, brands)


def score_cube(land: Landing, settings: RunSettings, selection: Selection | None = None) -> DataFrame:
    """The daily score fact, one row per market and case-insensitive grain."""
    return build_cube(land, settings, selection).rows()


def score_cube_from_answers(land: Landing, settings: RunSettings) -> DataFrame:
    """Daily visibility of the leading brands and the owned brand per slice,
    computed from answers and zero-filled over observed slices.

    The selection here uses the metric rankings and the owned brand only
    (no sentiment lists, no aliases).
    """
    sel = brand_selection(land, settings, with_sentiment=False, with_aliases=False)
    end = settings.scan_end()
    scanned = answers_scan(land.answers, land.markets, end,
                           columns=["answer_id", "market", "date", "country", "topic", "platform", "mentions"],
                           dedupe=False)
    daily = daily_brand_metrics(scanned)
    names = sel.selected.select("market", "asset")
    rows = daily.join(F.broadcast(names), ["market", "asset"], "left_semi").where(
        F.col("date").isNotNull() & F.col("country").isNotNull() & F.col("topic").isNotNull()
        & F.col("platform").isNotNull()
    )
    slices = rows.select("market", "date", "country", "topic", "platform").distinct()
    grid = slices.join(F.broadcast(names), "market")
    cells = grid.join(rows.select("market", "date", "country", "topic", "platform", "asset", "visibility",
                                  "share_of_voice", "average_position", F.lit(True).alias("_present")),
                      ["market", "date", "country", "topic", "platform", "asset"], "left")
    cells = with_region(cells, land.region_map)
    cells = with_owned_name(cells, land.markets, "asset")
    present = F.coalesce(F.col("_present"), F.lit(False))
    return cells.select(
        "market", "date", "country", "region", "topic", "platform", "asset",
        F.col("_owned_name").alias("is_owned"),
        F.when(present, F.col("visibility")).otherwise(F.lit(0.0)).alias("visibility"),
        F.when(present, F.col("share_of_voice")).otherwise(F.lit(0.0)).alias("share_of_voice"),
        F.when(present, F.col("average_position")).alias("average_position"),
    )


__all__ = [
    "Selection", "brand_selection", "score_cube", "score_cube_from_answers", "configured_owned",
]
