"""Citation fact jobs: full build, incremental refresh, repull and re-enrichment.

Each job returns the fact rows as one lazy plan; the caller publishes them
(see :mod:`answerscope.plans.publish`). Answers are scanned once per job and
copies are removed before the explode, so the shuffle carries answers, not
citations.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from answerscope.functions.joins import bounded_broadcast, require_every_market
from answerscope.functions.text import iso_day, is_blank, strip
from answerscope.operators.answers import answers_scan
from answerscope.operators.authors import (
    apply_author_lookups,
    author_coverage,
    author_with_stored,
    author_worklist,
    with_parsed_author,
    resolved_authors,
    restore_saved_authors,
)
from answerscope.operators.citations import (
    FACT_COLUMNS,
    enrich_parsed,
    explode_citations,
    override_categories,
    with_hosts,
)
from answerscope.operators.geography import market_slice, upgrade_geography
from answerscope.operators.refresh import late_answers, refresh_watermark
from answerscope.session import staged
from answerscope.settings import RunSettings
from answerscope.sources.tables import CITATION_TEXT_COLUMNS, Landing

OUTPUT_COLUMNS = ["market"] + FACT_COLUMNS


def market_starts(markets: DataFrame) -> DataFrame:
    return markets.select("market", iso_day("start_date").alias("_start"))


def built_citations(land: Landing, end: dt.date, starts: DataFrame | None = None,
                    answers: DataFrame | None = None,
                    require_markets: bool = False) -> tuple[DataFrame, DataFrame]:
    """Citation rows of the scanned answers with domain, owned-or-labelled
    category, parsed author, trimmed country and region, then the market's
    category overrides. Keeps answer_id, pos and the parsed author. Also
    returns the rows before enrichment, with hosts and parsed authors.

    ``answers`` replaces the landed answer table (the streaming backfill
    passes its staged answers). With ``require_markets`` a market without
    citations stops the job; the check runs on the exploded rows, before
    enrichment, so it adds only an aggregate over them."""
    source = land.answers if answers is None else answers
    scanned = answers_scan(source, land.markets, end, starts=starts)
    exploded = explode_citations(scanned)
    if require_markets:
        exploded = require_every_market(exploded, land.markets, "citation rows")
    parsed = with_parsed_author(with_hosts(exploded), "author")
    enriched = enrich_parsed(parsed, land.markets, land.region_map, land.suffix_rules)
    enriched = enriched.withColumn("_parsed", F.col("author"))
    return override_categories(enriched, land.domain_overrides, land.markets, land.suffix_rules,
                               enriched=True), parsed


def fill_authors(rows: DataFrame, land: Landing, live_from: DataFrame, instagram: bool = True,
                 candidates: DataFrame | None = None, scope: Sequence[str] = ()) -> DataFrame:
    """Fill blank authors from resolved lookups of keys seen from each
    market's ``live_from`` day on. ``live_from`` is (market, _live).

    ``candidates`` are the same rows before enrichment (URL, host, date and
    parsed author are all the worklist reads); passing them keeps the
    worklist branch of the plan light. ``scope`` is that of the worklist."""
    source = rows if candidates is None else candidates
    live = source.join(bounded_broadcast(live_from), "market", "left")
    worklist = author_worklist(live, F.col("_live"), instagram, scope)
    return apply_author_lookups(rows, worklist, resolved_authors(land.author_lookups), scope)


def citation_rows(land: Landing, settings: RunSettings, answers: DataFrame | None = None,
                  end: dt.date | None = None) -> DataFrame:
    """Full build with tracking columns (answer_id, pos, _parsed). A market
    without rows stops the job."""
    rows = built_citations(land, end or settings.scan_end(), market_starts(land.markets), answers, require_markets=True)[0]
    return fill_authors_everywhere(rows, land, settings.instagram_lookups)


def citation_fact(land: Landing, settings: RunSettings) -> DataFrame:
    """One enriched row per citation of every visibility answer from each
    market's start date through the scan end. Identical rows are separate
    citations and all stay. A market without rows stops the job."""
    return citation_rows(land, settings).select(*OUTPUT_COLUMNS)


def reparse_authors(rows: DataFrame) -> DataFrame:
    """A parsed author wins; else a non-blank stored author stays."""
    parsed = with_parsed_author(rows, "_parsed_now")
    return parsed.withColumn("author", author_with_stored(F.col("_parsed_now"), F.col("author"))).drop("_parsed_now")


def reapply_enrichment(rows: DataFrame, land: Landing, live_from: DataFrame, instagram: bool,
                       candidates: DataFrame | None = None, scope: Sequence[str] = ()) -> DataFrame:
    """Category, author and geography re-derived on fact rows that may come
    from storage: overrides on the stored label (domain computed only when
    blank), a parsed author wins over a non-blank stored one, blank authors
    filled from lookups live from ``live_from``, geography repaired.
    ``candidates`` are the same rows before categories (their authors
    re-parsed the same way) and keep the worklist branch light."""
    out = override_categories(rows, land.domain_overrides, land.markets, land.suffix_rules)
    out = reparse_authors(out)
    light = None if candidates is None else reparse_authors(candidates)
    out = fill_authors(out, land, live_from, instagram, light, scope)
    out = out.withColumn("load_date", F.lit(None).cast("string"))
    geo = upgrade_geography(out.withColumn("date", F.col("date").cast("string")), land.region_map)
    return geo.withColumn("date", F.col("date").cast("date")).drop("load_date")


def citation_incremental_refresh(land: Landing, settings: RunSettings) -> DataFrame:
    """Keep each market's stored rows before its watermark W, rebuild W
    through the scan end from answers, and re-apply enrichment to all.

    Day W is restated; earlier days are never re-read, so late answers for
    them are not picked up. Stored rows of no market are not output.
    """
    marks = refresh_watermark(land.stored_citations, land.markets, land.region_map)
    return refreshed_rows(land, settings, marks.withColumnRenamed("watermark", "_start")).select(*OUTPUT_COLUMNS)


def refreshed_rows(land: Landing, settings: RunSettings, marks: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Stored rows before each market's day ``_start`` in ``marks`` and rows
    built from answers from then on, all enriched. Only built rows have an
    answer_id. ``scope`` is that of the author worklist."""
    marks = bounded_broadcast(marks)
    kept = market_slice(land.stored_citations, land.markets, land.region_map)
    kept = kept.join(marks, "market").where(iso_day("date") < F.col("_start")).drop("_start", "load_date")
    kept = kept.select("market", iso_day("date").alias("date"), *[c for c in CITATION_TEXT_COLUMNS if c != "date"])
    kept = kept.withColumn("answer_id", F.lit(None).cast("long")).withColumn("pos", F.lit(None).cast("int"))
    fresh, fresh_parsed = built_citations(land, settings.scan_end(), marks)
    fresh = fresh.select("market", *FACT_COLUMNS, "answer_id", "pos")
    both = kept.select(*fresh.columns).unionByName(fresh)
    light_cols = ["market", "date", "url", "hostname", "author", "answer_id", "pos"]
    light = kept.select(*light_cols).unionByName(fresh_parsed.select(*light_cols))
    out = reapply_enrichment(both, land, marks.withColumnRenamed("_start", "_live"), settings.instagram_lookups,
                             light, scope)
    return out.select("answer_id", *OUTPUT_COLUMNS)


def run_starts(land: Landing) -> DataFrame:
    """Per market the mode of its daily run and the first day it builds: a
    market with stored rows is refreshed from its latest stored day, a new one
    is built in full from its start date."""
    stored = market_slice(land.stored_citations, land.markets, land.region_map).groupBy("market").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(iso_day("date")).alias("_latest"))
    undated = F.raise_error(F.concat(F.lit("no stored citation date for market "), F.col("market")))
    new = F.col("_rows").isNull()
    return land.markets.join(stored, "market", "left").select(
        "market", F.when(new, "full").otherwise("incremental").alias("mode"),
        F.when(new, iso_day("start_date")).when(F.col("_latest").isNull(), undated).otherwise(F.col("_latest")).alias("_start"))


def citation_daily_run(land: Landing, settings: RunSettings) -> DataFrame:
    """The combined stored fact after the daily run of every market.

    Each market's rows carry its name and mode. Every other stored row stays,
    with both NULL, unless a run replaces it: the row is dated from the run's
    first day on and its country is among the rows that the run built.
    """
    starts = staged(run_starts(land), "run-starts")
    rows = staged(refreshed_rows(land, settings, starts.select("market", "_start"), scope=["market"]), "daily-run")
    rows = require_every_market(rows, land.markets, "citation rows").join(bounded_broadcast(starts), "market")
    read_back = land.markets.select("market", F.explode("countries").alias("country")).join(starts, "market").groupBy(
        "country").agg(F.max("_start").alias("_read_before"))
    built = rows.where("answer_id is not null and country <> ''").groupBy(strip("country").alias("country")).agg(
        F.min("_start").alias("_built_from"))
    stored = upgrade_geography(land.stored_citations, land.region_map).withColumn("date", iso_day("date"))
    stored = stored.join(bounded_broadcast(read_back), "country", "left").join(bounded_broadcast(built), "country", "left")
    covered = (F.col("date") < F.col("_read_before")) | (F.col("date") >= F.col("_built_from"))
    others = stored.where(~F.coalesce(covered, F.lit(False))).withColumns(
        {"market": F.lit(None).cast("string"), "mode": F.lit(None).cast("string")})
    columns = ["market", "mode", *FACT_COLUMNS]
    return rows.select(*columns).unionByName(others.select(*columns))


def late_citations(land: Landing, settings: RunSettings, repaired: DataFrame | None = None) -> DataFrame:
    """Citation rows, named by answer_id and pos, of the answers that landed
    after their day was loaded. Answers in ``repaired`` are left out."""
    marks = refresh_watermark(land.stored_citations, land.markets, land.region_map)
    late = late_answers(land.answers, marks)
    if repaired is not None:
        late = late.join(repaired.select("answer_id").distinct(), "answer_id", "left_anti")
    rows = built_citations(land, settings.scan_end(), market_starts(land.markets), late)[0]
    return fill_authors_everywhere(rows, land, settings.instagram_lookups).select("answer_id", "pos", *OUTPUT_COLUMNS)


def citation_repull_through_latest(land: Landing, settings: RunSettings) -> DataFrame:
    """Rebuild each market from its start date through the earlier of its
    watermark and the scan end, restoring saved authors from the stored fact
    instead of live lookups."""
    end = settings.scan_end()
    marks = refresh_watermark(land.stored_citations, land.markets, land.region_map)
    ends = marks.select("market", F.least(F.col("watermark"), F.lit(end)).alias("_end"))
    rows = built_citations(land, end, market_starts(land.markets))[0]
    rows = rows.join(bounded_broadcast(ends), "market").where(F.col("date") <= F.col("_end")).drop("_end")
    restored = restore_saved_authors(rows, land.stored_citations)
    return restored.select(*OUTPUT_COLUMNS)


@dataclass
class Reenriched:
    rows: DataFrame
    coverage_before: DataFrame
    coverage_after: DataFrame


def citation_reenrich_history(land: Landing, settings: RunSettings) -> Reenriched:
    """Recompute authors, categories and geography on every stored row
    without reading answers; author coverage before and after."""
    stored = land.stored_citations
    geo = upgrade_geography(stored, land.region_map)
    countries = bounded_broadcast(
        land.markets.select("market", F.explode("countries").alias("country")).distinct()
    )
    tagged = geo.join(countries, "country", "left")
    facts = tagged.select("market", iso_day("date").alias("date"),
                          *[c for c in CITATION_TEXT_COLUMNS if c != "date"])
    facts = facts.withColumn("answer_id", F.lit(None).cast("long")).withColumn("pos", F.lit(None).cast("int"))
    # The stored domain decides the category (computed only when blank) but
    # is itself kept as stored.
    facts = facts.withColumn("_stored_domain_kept", F.col("domain"))
    out = override_categories(facts, land.domain_overrides, land.markets, land.suffix_rules)
    out = out.withColumn("domain", F.col("_stored_domain_kept")).drop("_stored_domain_kept")
    out = reparse_authors(out)
    out = fill_authors_everywhere(out, land, settings.instagram_lookups)
    rows = out.select(*OUTPUT_COLUMNS)
    return Reenriched(rows, author_coverage(stored), author_coverage(rows))


def fill_authors_everywhere(rows: DataFrame, land: Landing, instagram: bool) -> DataFrame:
    """Fill blank authors with every row live, rows of no market included. Each
    key in need of an author is then due for lookup, so no worklist is built."""
    resolved = resolved_authors(land.author_lookups)
    return apply_author_lookups(rows, None, resolved if instagram else resolved.where(F.col("site") != "instagram"))


def run_summary(rows: DataFrame, scanned: DataFrame) -> DataFrame:
    """Per-market counts of a build: answers scanned, rows written, date
    range, authors parsed and filled, rows without country."""
    answers = scanned.groupBy("market").agg(F.countDistinct("answer_id").alias("answers"))
    counts = rows.groupBy("market").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count_if(F.col("_parsed").isNotNull()).alias("parsed"),
        F.count_if(F.col("_parsed").isNull() & ~is_blank("author")).alias("filled"),
        F.count_if(F.col("country").isNull()).alias("blank_country"),
    )
    return answers.join(counts, "market", "left").select(
        "market", F.col("answers").cast("long"), F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        "first_date", "last_date",
        F.coalesce("parsed", F.lit(0)).cast("long").alias("parsed"),
        F.coalesce("filled", F.lit(0)).cast("long").alias("filled"),
        F.coalesce("blank_country", F.lit(0)).cast("long").alias("blank_country"),
    )
