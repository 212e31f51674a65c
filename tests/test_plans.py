"""Plan shape: no Python UDFs, no Cartesian products; results independent
of how the input is partitioned."""

import pytest
from pyspark.sql import functions as F

from answerscope import jobs
from answerscope.operators import citations as co
from answerscope.plans import citations, scores
from answerscope.session import staged
from answerscope.sources.tables import Landing
from tests.compare import diff, spark_rows

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


@pytest.mark.parametrize("name", ["citation_fact", "daily_brand_metrics", "explode_citations", "author_coverage"])
def test_plans_stay_on_the_jvm_without_cross_joins(spark, tiny_folder, name):
    plan = getattr(jobs, name)(spark, tiny_folder)._jdf.queryExecution().executedPlan().toString()
    assert not [op for op in FORBIDDEN if op in plan]


def test_enrichment_does_not_depend_on_partitioning(spark, tiny_folder):
    land = Landing(spark, tiny_folder)
    scanned = jobs._scan(land)
    one = co.enrich_citations(co.explode_citations(scanned.coalesce(1)), land.markets, land.region_map,
                              land.suffix_rules)
    many = co.enrich_citations(co.explode_citations(scanned.repartition(13, "country")), land.markets,
                               land.region_map, land.suffix_rules)
    cols = one.columns
    only_one, only_many = diff(spark_rows(one, cols), spark_rows(many, cols))
    assert not only_one and not only_many


def test_score_cube_reads_each_report_once(spark, tiny_folder, monkeypatch):
    scans = []

    def counted(df, name):
        scans.append(df._jdf.queryExecution().executedPlan().toString().count("visibility_daily.parquet"))
        return staged(df, name)

    monkeypatch.setattr(scores, "staged", counted)
    rows = scores.score_cube(Landing(spark, tiny_folder), jobs.SNAPSHOT)
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert sum(scans) == 1 and "visibility_daily" not in plan


def test_gap_report_compiles(spark, tiny_folder, compiled_only):
    assert jobs.source_gap_report(spark, tiny_folder).count() > 0


def test_file_impact_compiles(spark, tiny_folder, compiled_only):
    land = Landing(spark, tiny_folder)
    impact = co.category_file_impact(jobs._enriched(land), land.domain_overrides, land.markets, land.suffix_rules)
    assert impact.agg({"citations": "sum"}).first()[0] > 0


def test_ownership_rules_read_ready_keys(spark, tiny_folder):
    land = Landing(spark, tiny_folder)
    hosts = jobs._hosts(land).withColumn("domain", F.col("hostname"))
    plan = co.with_owned_host(hosts, land.markets)._jdf.queryExecution().optimizedPlan().toString()
    check = next(line for line in plan.splitlines() if "exists(" in line)
    assert "regexp_replace" not in check.split("exists(", 1)[1].split(" AS _owned_host", 1)[0]


def test_citation_build_checks_ownership_once(spark, tiny_folder):
    rows = citations.citation_rows(Landing(spark, tiny_folder), jobs.SNAPSHOT)
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("exists(_owned_hosts") == 1


def test_file_rules_meet_counts_of_citations(spark, tiny_folder, monkeypatch):
    land = Landing(spark, tiny_folder)
    cited = spark.range(500).select(F.lit("m").alias("market"), F.lit("a.com").alias("domain"), F.lit("a.com").alias("hostname"),
                                    F.lit("Social").alias("category"))
    rules = spark.createDataFrame([("m", 1, "A.com.", "ugc")], land.domain_overrides.schema)
    met, override = [], co.override_categories

    def counted(rows, *args, **options):
        met.append(rows.count())
        return override(rows, *args, **options)

    monkeypatch.setattr(co, "override_categories", counted)
    impact = co.category_file_impact(cited, rules, land.markets, land.suffix_rules).collect()
    assert met == [1] and [tuple(r) for r in impact] == [("m", "a.com", "Ugc", 500, 500)]
