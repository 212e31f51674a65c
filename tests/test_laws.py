"""Laws the jobs must keep, checked on the smallest landed folder."""

import pytest
from pyspark.sql import functions as F

from answerscope import jobs
from answerscope.functions.text import fold, fold_key, strip
from answerscope.operators import dimensions as dim_ops
from answerscope.operators import geography as geo_ops
from answerscope.plans import scores as score_plans
from answerscope.sources.tables import Landing


@pytest.fixture(scope="module")
def land(spark, tiny_folder):
    return Landing(spark, tiny_folder)


def test_citation_fact_keeps_one_row_per_citation(spark, tiny_folder):
    fact = jobs.citation_fact(spark, tiny_folder)
    exploded = jobs.explode_citations(spark, tiny_folder)
    per_market = {r["market"]: r["count"] for r in fact.groupBy("market").count().collect()}
    expected = {r["market"]: r["count"] for r in exploded.groupBy("market").count().collect()}
    assert per_market == expected
    assert set(per_market) == {"atlantic", "continental", "pacific"}


def test_zero_fill_is_slices_times_brands(spark, tiny_folder, land):
    cube = score_plans.build_cube(land, jobs.SNAPSHOT)
    sel, filled = cube.selection, cube.cells()
    slices = filled.select("market", "date", "country", "topic", "platform").distinct().groupBy("market").count()
    brands = sel.selected.groupBy("market").count().withColumnRenamed("count", "brands")
    rows = filled.groupBy("market").count().withColumnRenamed("count", "rows")
    check = slices.join(brands, "market").join(rows, "market").collect()
    assert check and all(r["count"] * r["brands"] == r["rows"] for r in check)


def test_score_cube_grain_is_unique_when_folded(spark, tiny_folder):
    cube = jobs.score_cube(spark, tiny_folder)
    keys = ["market", "date"] + [fold_key(c).alias(c) for c in ("country", "topic", "platform", "asset")]
    folded = cube.select(*keys)
    assert folded.count() == folded.distinct().count() > 0


def test_selection_holds_each_owned_brand(spark, tiny_folder, land):
    selected = jobs.select_brands(spark, tiny_folder)
    owned = land.markets.select("market", fold("owned_asset").alias("k"))
    found = selected.where("is_owned").select("market", fold("asset").alias("k"))
    missing = owned.join(found, ["market", "k"], "left_anti")
    assert missing.count() == 0
    orders = selected.groupBy("market").agg(F.min("selection_order").alias("lo"), F.max("selection_order").alias("hi"),
                                            F.count(F.lit(1)).alias("n")).collect()
    assert all(r["lo"] == 1 and r["hi"] == r["n"] for r in orders)


def test_every_fact_value_has_its_dimension_row(spark, tiny_folder, land):
    citations = geo_ops.upgrade_geography(land.stored_citations, land.region_map)
    dims = dim_ops.slicer_dimensions(citations, None)
    values = citations.select(
        F.substring("date", 1, 10).alias("date"), "topic", "platform", "country", "region"
    ).unpivot([], ["date", "topic", "platform", "country", "region"], "dimension", "value")
    values = values.select("dimension", strip("value").alias("value")).where(F.col("value") != "")
    assert values.join(dims, ["dimension", "value"], "left_anti").count() == 0


def test_enrichment_never_multiplies_rows(spark, tiny_folder):
    assert jobs.enrich_citations(spark, tiny_folder).count() == jobs.explode_citations(spark, tiny_folder).count()
    assert jobs.override_categories(spark, tiny_folder).count() == jobs.explode_citations(spark, tiny_folder).count()
