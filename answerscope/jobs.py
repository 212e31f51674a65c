"""Entry points over one landed folder: each takes (spark, folder) and
returns the DataFrame of one job or operator.

They replay the landing with its own clock (``SNAPSHOT``): answers were
collected through 2027-01-01, that day still incomplete, and the daily load
ran at 07:00 reporting time the next morning. Jobs that write (exports,
warehouse replaces, the streaming backfill) use fresh folders under the
session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from answerscope.functions.text import iso_day, strip
from answerscope.functions.urls import host_key, site_of
from answerscope.operators import answers as answer_ops
from answerscope.operators import authors as author_ops
from answerscope.operators import brands as brand_ops
from answerscope.operators import citations as citation_ops
from answerscope.operators import competition as rival_ops
from answerscope.operators import dimensions as dim_ops
from answerscope.operators import drivers as driver_ops
from answerscope.operators import geography as geo_ops
from answerscope.operators import merges as merge_ops
from answerscope.operators import metrics as metric_ops
from answerscope.operators import monitoring as monitor_ops
from answerscope.operators import ranking as rank_ops
from answerscope.operators import refresh as refresh_ops
from answerscope.operators import reports as report_ops
from answerscope.operators import scores as score_ops
from answerscope.operators import storage as storage_ops
from answerscope.plans import citations as citation_plans
from answerscope.plans import exports as export_plans
from answerscope.plans import scores as score_plans
from answerscope.session import staged, staging_path
from answerscope.settings import RunSettings
from answerscope.sources import warehouse as wh
from answerscope.sources.tables import CITATION_TEXT_COLUMNS, Landing
from answerscope.streaming import backfill as backfill_ops

# Clock of the landed snapshot: collected through 2027-01-01 (incomplete) and
# loaded at 07:00 Toronto time on 2027-01-02.
SNAPSHOT = RunSettings(as_of=dt.date(2027, 1, 1), load_ts=dt.datetime(2027, 1, 2, 7, 0, 0))
# First day of the author-lookup live window in the replayed daily run.
SNAPSHOT_LIVE_FROM = dt.date(2026, 12, 1)
# Day before which the replayed refresh reads history back.
SNAPSHOT_HISTORY_BEFORE = dt.date(2026, 12, 15)
# Prompts created before this day are the ones that an earlier run stored.
SNAPSHOT_PROMPTS_BEFORE = dt.date(2026, 12, 1)
# Market whose fresh prompt snapshot is merged in the replayed prompt refresh.
SNAPSHOT_PROMPT_MARKET = "atlantic"


def _land(spark: SparkSession, folder: str) -> Landing:
    return Landing(spark, folder)


def _warehouse(spark: SparkSession) -> wh.Warehouse:
    """A fresh warehouse folder, as each replay starts from the landed tables."""
    return wh.Warehouse(spark, staging_path(spark, "warehouse"), export_plans.TABLE_COLUMNS)


def _published_citations(land: Landing, rows: DataFrame, refreshed: bool = False) -> DataFrame:
    """Write a citation build once, merge it into the stored fact, and return the build."""
    batch = staged(rows, "citation-build")
    export_plans.publish_citations(land, SNAPSHOT, batch, _warehouse(land.spark), refreshed)
    return batch


def _scan(land: Landing, columns: list[str] | None = None, dedupe: bool = True) -> DataFrame:
    return answer_ops.answers_scan(land.answers, land.markets, SNAPSHOT.scan_end(), columns=columns, dedupe=dedupe)


def _exploded(land: Landing) -> DataFrame:
    return citation_ops.explode_citations(_scan(land))


def _hosts(land: Landing) -> DataFrame:
    return citation_ops.with_hosts(_exploded(land))


def _enriched(land: Landing) -> DataFrame:
    return citation_ops.enrich_citations(_exploded(land), land.markets, land.region_map, land.suffix_rules)


def _topics(land: Landing) -> DataFrame:
    return brand_ops.active_topics(land.topics, land.markets)


def _selection(land: Landing) -> score_plans.Selection:
    return score_plans.brand_selection(land, SNAPSHOT)


# ------------------------------------------------------------ score cube

def score_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Daily score fact of the selected brands, zero-filled and collapsed; replaces the stored one."""
    cube = score_plans.score_cube(_land(spark, folder), SNAPSHOT)
    stored = export_plans.publish_table(_warehouse(spark), export_plans.SCORES_TABLE, cube, SNAPSHOT.stamp())
    return stored.drop("load_date")


def score_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per-market counts of the score fact that this run builds and publishes."""
    return export_plans.score_run_summary(_land(spark, folder), SNAPSHOT, _warehouse(spark))


def score_cube_from_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Daily visibility from answers of the leading and owned brands."""
    return score_plans.score_cube_from_answers(_land(spark, folder), SNAPSHOT)


def visibility_series(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    sel = _selection(land)
    return score_ops.visibility_series(land.visibility_daily, sel.selected, land.markets, SNAPSHOT.scan_end())


def sentiment_series(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    sel = _selection(land)
    eligible = rank_ops.sentiment_eligible(sel.tracked, sel.selected)
    return score_ops.sentiment_series(land.sentiment_reports, eligible, sel.topics, land.markets, SNAPSHOT.scan_end())


def flatten_scores(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    return score_ops.flatten_scores(land.visibility_daily, land.markets, land.region_map)


def flag_owned_brands(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    return brand_ops.flag_owned_brands(land.visibility_daily, land.markets)


def sentiment_share(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    return land.sentiment_reports.select("seq", brand_ops.sentiment_share("positive_sentiment").alias("share"))


def active_topics(spark: SparkSession, folder: str) -> DataFrame:
    return _topics(_land(spark, folder))


def zero_fill_scores(spark: SparkSession, folder: str) -> DataFrame:
    cells = score_plans.build_cube(_land(spark, folder), SNAPSHOT).cells()
    return cells.withColumn("positive_sentiment", F.lit(None).cast("double"))


def attach_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    return score_plans.build_cube(_land(spark, folder), SNAPSHOT).cells()


def collapse_case_variants(spark: SparkSession, folder: str) -> DataFrame:
    return score_plans.build_cube(_land(spark, folder), SNAPSHOT).rows()


def ensure_owned_brands(spark: SparkSession, folder: str) -> DataFrame:
    sel = _selection(_land(spark, folder))
    return sel.ensured.select("market", "configured", "asset", "outcome")


def sentiment_eligible(spark: SparkSession, folder: str) -> DataFrame:
    sel = _selection(_land(spark, folder))
    return rank_ops.sentiment_eligible(sel.tracked, sel.selected)


def tracked_brands(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    return brand_ops.tracked_brands(land.brand_catalog, land.markets)


def brands_without_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Brand list of each market from the exported score rows, as if its catalog were empty."""
    land = _land(spark, folder)
    export = staged(score_plans.score_cube(land, SNAPSHOT), "score-export")
    return brand_ops.brands_without_catalog(export, land.markets)


def daily_brand_metrics(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    scanned = _scan(land, ["answer_id", "market", "date", "country", "topic", "platform", "mentions"], dedupe=False)
    return metric_ops.daily_brand_metrics(scanned)


def lookback_brand_metrics(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    scanned = answer_ops.answers_scan(land.answers, land.markets, SNAPSHOT.scan_end(),
                                      start=SNAPSHOT.lookback_start(),
                                      columns=["answer_id", "market", "topic", "mentions"], dedupe=False)
    return metric_ops.lookback_brand_metrics(scanned)


def alias_visibility(spark: SparkSession, folder: str) -> DataFrame:
    sel = _selection(_land(spark, folder))
    return sel.alias_scores


def top_brands_by_metric(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    scanned = answer_ops.answers_scan(land.answers, land.markets, SNAPSHOT.scan_end(),
                                      start=SNAPSHOT.lookback_start(),
                                      columns=["answer_id", "market", "topic", "mentions"], dedupe=False)
    lookback = metric_ops.lookback_brand_metrics(scanned)
    return rank_ops.top_brands_by_metric(lookback, _topics(land), land.markets, SNAPSHOT.top_n)


def top_brands_by_sentiment(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    tracked = brand_ops.tracked_brands(land.brand_catalog, land.markets)
    return rank_ops.top_brands_by_sentiment(land.sentiment_reports, tracked, _topics(land), SNAPSHOT.top_n)


def select_brands(spark: SparkSession, folder: str) -> DataFrame:
    return _selection(_land(spark, folder)).selected


# ------------------------------------------------------------ answers

def answers_scan(spark: SparkSession, folder: str) -> DataFrame:
    return _scan(_land(spark, folder))


def complete_days(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    return answer_ops.complete_days(land.answers, SNAPSHOT.today(), SNAPSHOT.lookback_days)


def assign_regions(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    seen = land.answers.select(F.col("region.name").alias("country"))
    return geo_ops.assign_regions(seen, land.region_map)


def region_audit(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    sources = {
        "answers": land.answers.select(F.col("region.name").alias("country")),
        "visibility_daily": land.visibility_daily.select(F.col("region.name").alias("country")),
        "stored_citations": land.stored_citations.select("country"),
    }
    return geo_ops.region_audit(land.region_map, land.markets, sources)


# ------------------------------------------------------------ citations

def citation_fact(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    return _published_citations(land, citation_plans.citation_fact(land, SNAPSHOT))


def citation_incremental_refresh(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    return _published_citations(land, citation_plans.citation_incremental_refresh(land, SNAPSHOT), refreshed=True)


def citation_daily_run(spark: SparkSession, folder: str) -> DataFrame:
    """The combined stored fact after refreshing known markets and building new ones."""
    land = _land(spark, folder)
    rows = staged(citation_plans.citation_daily_run(land, SNAPSHOT), "combined-citations")
    text = rows.withColumn("date", F.date_format("date", "yyyy-MM-dd")).select(*CITATION_TEXT_COLUMNS)
    export_plans.publish_table(_warehouse(spark), export_plans.CITATIONS_TABLE, text, SNAPSHOT.stamp())
    return rows


def late_answer_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Citations of answers that landed after their day was loaded, appended to the stored fact."""
    land = _land(spark, folder)
    warehouse = _warehouse(spark)
    warehouse.replace(export_plans.CITATIONS_TABLE, storage_ops.stamp_load_date(land.stored_citations, SNAPSHOT.stamp()),
                      export_plans.country_slice())
    return export_plans.repair_late_answers(land, SNAPSHOT, warehouse)


def citation_repull_through_latest(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    return _published_citations(land, citation_plans.citation_repull_through_latest(land, SNAPSHOT))


def citation_reenrich_history(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    result = citation_plans.citation_reenrich_history(land, SNAPSHOT)
    rows = staged(result.rows, "reenriched-citations")
    text = rows.withColumn("date", F.date_format("date", "yyyy-MM-dd")).select(*CITATION_TEXT_COLUMNS)
    export_plans.publish_table(_warehouse(spark), export_plans.CITATIONS_TABLE, text, SNAPSHOT.stamp())
    coverage = result.coverage_before.withColumn("moment", F.lit("before")).unionByName(
        author_ops.author_coverage(rows).withColumn("moment", F.lit("after")))
    staged(coverage, "author-coverage")
    return rows


def citation_backfill_stream(spark: SparkSession, folder: str, fresh: bool = False) -> DataFrame:
    """Stream the landed answer files into staging, then build once. A stopped
    run is resumed; ``fresh`` discards its progress."""
    land = _land(spark, folder)
    starts = {r["market"]: r["start_date"] for r in land.markets.select("market", "start_date").collect()}
    source = os.path.join(folder, "answers*.parquet")
    run = backfill_ops.backfill_folders(spark, source, starts, SNAPSHOT.scan_end(), fresh)
    backfill_ops.run_backfill_stream(spark, source, land.markets, SNAPSHOT.scan_end(), run)
    answers = backfill_ops.staged_answers(spark, run)
    rows = citation_plans.citation_rows(land, SNAPSHOT, answers=answers)
    return _published_citations(land, rows.select(*citation_plans.OUTPUT_COLUMNS))


def explode_citations(spark: SparkSession, folder: str) -> DataFrame:
    return _exploded(_land(spark, folder))


def citation_hosts(spark: SparkSession, folder: str) -> DataFrame:
    return _hosts(_land(spark, folder)).select("answer_id", "pos", "url", "hostname", "path")


def registrable_domains(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    return citation_ops.registrable_domains(_hosts(land), land.suffix_rules)


def flag_owned_hosts(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    return citation_ops.flag_owned_hosts(_hosts(land), land.markets, land.suffix_rules)


def category_labels(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    cats = land.answers.select(F.explode("citation_details").alias("_d")).select(
        F.col("_d.citation_category").alias("category"))
    return citation_ops.category_labels(cats)


def override_categories(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    out = citation_ops.override_categories(_enriched(land), land.domain_overrides, land.markets, land.suffix_rules)
    return out.select("answer_id", "pos", "domain", "category")


def enrich_citations(spark: SparkSession, folder: str) -> DataFrame:
    return _enriched(_land(spark, folder)).select(
        "answer_id", "pos", "market", *citation_ops.FACT_COLUMNS)


def upgrade_geography(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    return geo_ops.upgrade_geography(land.stored_citations, land.region_map)


def market_slice(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    return geo_ops.market_slice(land.stored_citations, land.markets, land.region_map)


def sorted_citation_export(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    rows = citation_plans.citation_rows(land, SNAPSHOT).select("answer_id", "pos", *citation_plans.OUTPUT_COLUMNS)
    numbered = export_plans.numbered_in_export_order(rows)
    export_plans.write_sorted_export(numbered, staging_path(spark, "citation-export"))
    return numbered


# ------------------------------------------------------------ authors

def _site_urls(land: Landing, site: str) -> DataFrame:
    """Distinct URLs of citations whose host key is on ``site``."""
    hosts = _hosts(land).select("url", "hostname")
    keyed = hosts.withColumn("_site", site_of(host_key("hostname", "url")))
    return keyed.where(F.col("_site") == site).select("url").distinct()


def reddit_authors(spark: SparkSession, folder: str) -> DataFrame:
    urls = author_ops.with_url_parts(_site_urls(_land(spark, folder), "reddit"), hostname=None, gate=False)
    return urls.select("url", F.col("_up.reddit").alias("author"))


def youtube_authors(spark: SparkSession, folder: str) -> DataFrame:
    urls = author_ops.with_url_parts(_site_urls(_land(spark, folder), "youtube"), hostname=None, gate=False)
    return urls.select("url", F.col("_up.youtube").alias("author"))


def youtube_video_keys(spark: SparkSession, folder: str) -> DataFrame:
    urls = author_ops.with_url_parts(_site_urls(_land(spark, folder), "youtube"), hostname=None, gate=False)
    return urls.select("url", F.col("_up.vkey").alias("video_key"))


def instagram_classes(spark: SparkSession, folder: str) -> DataFrame:
    hosts = _hosts(_land(spark, folder))
    urls = hosts.select(strip("url").alias("url")).where(F.col("url").isNotNull() & (F.col("url") != "")).distinct()
    return author_ops.with_url_parts(urls, hostname=None, gate=False).select("url", "_up.ig.*")


def parse_authors(spark: SparkSession, folder: str) -> DataFrame:
    hosts = _hosts(_land(spark, folder))
    return author_ops.with_parsed_author(hosts).select("answer_id", "pos", "author")


def oembed_authors(spark: SparkSession, folder: str) -> DataFrame:
    return author_ops.oembed_authors(_land(spark, folder).author_lookups)


def author_worklist(spark: SparkSession, folder: str) -> DataFrame:
    return author_ops.author_worklist(_enriched(_land(spark, folder)), F.lit(SNAPSHOT_LIVE_FROM))


def apply_author_lookups(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    enriched = _enriched(land)
    worklist = author_ops.author_worklist(enriched, F.lit(SNAPSHOT_LIVE_FROM))
    out = author_ops.apply_author_lookups(enriched, worklist, author_ops.resolved_authors(land.author_lookups))
    return out.select("answer_id", "pos", "author")


def restore_saved_authors(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    out = author_ops.restore_saved_authors(_enriched(land), land.stored_citations)
    return out.select("answer_id", "pos", "author")


def author_coverage(spark: SparkSession, folder: str) -> DataFrame:
    return author_ops.author_coverage(_land(spark, folder).stored_citations)


# ------------------------------------------------------------ storage

def csv_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    columns = CITATION_TEXT_COLUMNS + ["load_date"]
    path = wh.write_csv(land.stored_citations, staging_path(spark, "csv-roundtrip"), columns)
    return wh.read_csv(spark, path, columns)


def domain_override_map(spark: SparkSession, folder: str) -> DataFrame:
    return citation_ops.domain_override_map(_land(spark, folder).domain_overrides)


def history_scan(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    return refresh_ops.history_scan(land.stored_citations, land.markets, SNAPSHOT_HISTORY_BEFORE)


def table_replace(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    warehouse = wh.Warehouse(spark, staging_path(spark, "warehouse"))
    warehouse.replace("stored_citations", land.stored_citations)
    return warehouse.read("stored_citations")


def conform_stored_citations(spark: SparkSession, folder: str) -> DataFrame:
    return storage_ops.conform_stored_citations(_land(spark, folder).stored_citations)


def stamp_load_date(spark: SparkSession, folder: str) -> DataFrame:
    return storage_ops.stamp_load_date(_land(spark, folder).stored_citations, SNAPSHOT.stamp())


def migrate_citation_history(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    return storage_ops.migrate_citation_history(land.stored_citations, land.region_map)


# ------------------------------------------------------------ refresh and reports

def refresh_watermark(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    return refresh_ops.refresh_watermark(land.stored_citations, land.markets, land.region_map)


def late_answers_missed(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    marks = refresh_ops.refresh_watermark(land.stored_citations, land.markets, land.region_map)
    scanned = _scan(land, ["answer_id", "landed_at", "market", "date", "citations", "citation_details"])
    return refresh_ops.late_answers_missed(scanned, marks)


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    rows = citation_plans.citation_rows(land, SNAPSHOT)
    return citation_plans.run_summary(rows, _scan(land, ["answer_id", "market"]))


def approx_distinct_cited_urls(spark: SparkSession, folder: str) -> DataFrame:
    return refresh_ops.approx_distinct_cited_urls(_exploded(_land(spark, folder)))


# ------------------------------------------------------------ competition reports

def brand_head_to_head(spark: SparkSession, folder: str) -> DataFrame:
    """How often each competitor appears with us in answers, and who comes first."""
    land = _land(spark, folder)
    return rival_ops.brand_head_to_head(_scan(land, ["answer_id", "market", "platform", "mentions"]), land.markets)


def prompt_performance(spark: SparkSession, folder: str) -> DataFrame:
    """Answers, own visibility and strongest competitor of every tracked prompt."""
    land = _land(spark, folder)
    answers = _scan(land, ["answer_id", "market", "date", "prompt", "mentions"])
    return rival_ops.prompt_performance(dim_ops.prompt_snapshot(land.prompts, land.markets), answers, land.markets)


def source_gap_report(spark: SparkSession, folder: str) -> DataFrame:
    """Cited domains whose answers name competitors but not us."""
    land = _land(spark, folder)
    return rival_ops.source_gap_report(_scan(land), land.markets, land.suffix_rules)


def weekly_visibility_change(spark: SparkSession, folder: str) -> DataFrame:
    """Each brand's visibility in the last complete seven days against the seven before."""
    land = _land(spark, folder)
    week_start = SNAPSHOT.today() - dt.timedelta(days=7)
    recent = land.answers.where(F.col("date") >= (week_start - dt.timedelta(days=7)).isoformat())
    answers = answer_ops.answers_scan(recent, land.markets, SNAPSHOT.scan_end(),
                                      columns=["answer_id", "market", "date", "topic", "platform", "mentions"])
    return rival_ops.weekly_visibility_change(answers, week_start)


def visibility_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reported visibility against the visibility computed from the answers."""
    land = _land(spark, folder)
    answers = _scan(land, ["answer_id", *rival_ops.SLICE, "mentions"])
    return rival_ops.visibility_reconciliation(land.visibility_daily, answers, land.markets, SNAPSHOT.scan_end())


# ------------------------------------------------------------ changes and causes

def delivery_gap_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a platform delivered far fewer answers than usual."""
    answers = _scan(_land(spark, folder), ["answer_id", "market", "platform", "date"])
    return monitor_ops.delivery_gap_audit(answers, SNAPSHOT.scan_end())


def answer_stability(spark: SparkSession, folder: str) -> DataFrame:
    """How steadily assistants name the same brands when asked again."""
    land = _land(spark, folder)
    answers = _scan(land, ["answer_id", "market", "date", "platform", "prompt", "country", "mentions"])
    return monitor_ops.answer_stability(answers, land.markets)


def source_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Domains that each platform newly cites, keeps and drops from month to month."""
    land = _land(spark, folder)
    cited = citation_ops.with_registrable_domain(_hosts(land), land.suffix_rules, "hostname")
    return monitor_ops.source_turnover(cited, SNAPSHOT.scan_end())


def mention_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Which domains, platforms, topics and countries go with answers that name us."""
    land = _land(spark, folder)
    return driver_ops.mention_drivers(_scan(land), land.markets, land.suffix_rules)


def cited_creators(spark: SparkSession, folder: str) -> DataFrame:
    """Cited social accounts and how often their answers name us."""
    land = _land(spark, folder)
    return report_ops.cited_creators(citation_plans.citation_rows(land, SNAPSHOT),
                                     _scan(land, ["answer_id", "market", "mentions"]), land.markets)


def monthly_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Our visibility and rank beside our share of the citations, month by month."""
    land = _land(spark, folder)
    return report_ops.monthly_scorecard(score_plans.score_cube(land, SNAPSHOT),
                                        citation_plans.citation_fact(land, SNAPSHOT), land.markets)


def citation_rebuild_preview(spark: SparkSession, folder: str) -> DataFrame:
    """What a full rebuild would keep, lose and add in the stored citations; nothing is published."""
    land = _land(spark, folder)
    stored = geo_ops.upgrade_geography(land.stored_citations, land.region_map).drop("load_date")
    stored = stored.withColumn("date", iso_day("date"))
    batch = staged(citation_plans.citation_fact(land, SNAPSHOT), "citation-build").drop("market")
    return merge_ops.rebuild_preview(stored, merge_ops.replace_country_slices(stored, batch))


# ------------------------------------------------------------ dimensions and merges

def prompts_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Visibility prompts of every market with their status, names unwrapped."""
    land = _land(spark, folder)
    flat = dim_ops.flatten_prompts(land.prompts).where(F.col("analysis_type") == "visibility")
    return flat.select("market", "status", *dim_ops.PROMPT_COLUMNS)


def domain_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Top cited domains per market, topic and month of the citation fact."""
    return report_ops.domain_leaderboard(citation_plans.citation_fact(_land(spark, folder), SNAPSHOT))


def owned_citation_share(spark: SparkSession, folder: str) -> DataFrame:
    """Daily owned share of each market's citations by platform."""
    return report_ops.owned_citation_share(citation_plans.citation_fact(_land(spark, folder), SNAPSHOT))


def prompt_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The current prompts of every market, merged into the prompts stored by an earlier run."""
    land = _land(spark, folder)
    warehouse = _warehouse(spark)
    earlier = land.prompts.where(F.col("created_at") < F.lit(SNAPSHOT_PROMPTS_BEFORE))
    stored = dim_ops.flatten_prompts(earlier).select(*dim_ops.PROMPT_COLUMNS)
    export_plans.publish_table(warehouse, export_plans.PROMPTS_TABLE, stored, SNAPSHOT.stamp())
    snapshot = staged(dim_ops.prompt_snapshot(land.prompts, land.markets), "prompt-snapshot")
    export_plans.publish_prompts(snapshot, SNAPSHOT, warehouse)
    return snapshot


def slicer_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    citations = geo_ops.upgrade_geography(land.stored_citations, land.region_map)
    scores = score_plans.score_cube(land, SNAPSHOT)
    dims = staged(dim_ops.slicer_dimensions(citations, scores), "dimensions")
    export_plans.publish_dimensions(dims, SNAPSHOT, _warehouse(spark))
    return dims


def replace_country_slices(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    stored = geo_ops.upgrade_geography(land.stored_citations, land.region_map).drop("load_date")
    stored = stored.withColumn("date", iso_day("date"))
    batch = staged(citation_plans.citation_fact(land, SNAPSHOT), "citation-build").drop("market")
    merged = staged(merge_ops.replace_country_slices(stored, batch), "merged-citations")
    text = merged.withColumn("date", F.date_format("date", "yyyy-MM-dd")).select(*CITATION_TEXT_COLUMNS)
    export_plans.publish_table(_warehouse(spark), export_plans.CITATIONS_TABLE, text, SNAPSHOT.stamp())
    return merged


def replace_prompt_slices(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    stored = dim_ops.flatten_prompts(land.prompts).select(*dim_ops.PROMPT_COLUMNS)
    batch = dim_ops.prompt_snapshot(land.prompts, land.markets).where(F.col("market") == SNAPSHOT_PROMPT_MARKET)
    return merge_ops.replace_prompt_slices(stored, batch.select(*dim_ops.PROMPT_COLUMNS))


def concat_exports(spark: SparkSession, folder: str) -> DataFrame:
    land = _land(spark, folder)
    sliced = geo_ops.market_slice(land.stored_citations, land.markets, land.region_map)
    names = [r["market"] for r in land.markets.select("market").orderBy("market").collect()]
    parts = [sliced.where(F.col("market") == m).drop("market") for m in names]
    return merge_ops.concat_exports(parts)


def star_schema_refresh(spark: SparkSession, folder: str) -> DataFrame:
    return export_plans.star_schema_refresh(_land(spark, folder), SNAPSHOT,
                                            staging_path(spark, "star-schema"))


def sorted_table_exports(spark: SparkSession, folder: str) -> DataFrame:
    """Score fact, prompts and slicer dimensions as dashboard files, and the place of every row."""
    land = _land(spark, folder)
    scores = staged(score_plans.score_cube(land, SNAPSHOT), "score-export")
    citations = geo_ops.upgrade_geography(land.stored_citations, land.region_map)
    dims = staged(dim_ops.slicer_dimensions(citations, scores), "dimensions")
    tables = {export_plans.SCORES_TABLE: scores.drop("market"),
              export_plans.PROMPTS_TABLE: dim_ops.prompt_snapshot(land.prompts, land.markets).drop("market")}
    tables |= {f"dim_{d}": dims.where(F.col("dimension") == d).select(F.col("value").alias(d)) for d in dim_ops.DIMENSIONS}
    return export_plans.sorted_table_exports(tables, SNAPSHOT, staging_path(spark, "sorted-exports"))


def publish_tables(spark: SparkSession, folder: str) -> DataFrame:
    return export_plans.publish_tables(_land(spark, folder), SNAPSHOT, staging_path(spark, "publish"))

