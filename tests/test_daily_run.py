"""The daily citation run and the repair of late answers, on the smallest landed folder."""

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F
from answerscope.operators.answers import answers_scan
from answerscope.operators.storage import stamp_load_date
from answerscope.plans.citations import OUTPUT_COLUMNS, citation_daily_run, citation_fact, citation_incremental_refresh
from answerscope.plans.exports import CITATIONS_TABLE, TABLE_COLUMNS, repair_late_answers
from answerscope.settings import RunSettings
from answerscope.sources.tables import Landing
from answerscope.sources.warehouse import Warehouse

SETTINGS = RunSettings(as_of=dt.date(2027, 1, 1), load_ts=dt.datetime(2027, 1, 2, 7))


def _rows(df, columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_known_markets_are_refreshed_and_new_ones_built(spark, tiny_folder):
    columns = [c for c in OUTPUT_COLUMNS if c != "author"]  # each market has its own author worklist here
    land = Landing(spark, tiny_folder)
    refreshed = citation_incremental_refresh(land, SETTINGS).where("market <> 'pacific'")
    built = citation_fact(land, SETTINGS).where("market = 'pacific'")
    expected = _rows(refreshed, columns) + _rows(built, columns)

    pacific = [c for r in land.markets.where("market = 'pacific'").collect() for c in r["countries"]]
    place = F.coalesce(F.nullif(F.trim("country"), F.lit("")), F.trim("region"), F.lit(""))
    elsewhere = land.stored_citations.where(~place.isin(pacific))
    # Made up for the test: rows of a country that no run reads back.
    old = elsewhere.limit(3).withColumns({"country": F.lit("USA"), "date": F.lit("2026-09-02"), "url": F.lit("kept")})
    land.stored_citations = elsewhere.unionByName(old)
    run = citation_daily_run(land, SETTINGS)
    assert _rows(run.where("market is not null"), columns) == expected
    assert {tuple(r) for r in run.select("market", "mode").distinct().collect() if r["market"]} == {
        ("atlantic", "incremental"), ("continental", "incremental"), ("pacific", "full")}
    assert run.where("market is null and url = 'kept' and country = 'USA'").count() == 3
