"""Stored history through merges, migrations and stamps, on rows made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from answerscope.operators.authors import restore_saved_authors, with_url_parts
from answerscope.operators.citations import with_registrable_domain
from answerscope.operators.storage import migrate_citation_history, stamp_load_date
from answerscope.plans.exports import export_order


def test_suffix_rules_of_any_depth_match(spark):
    rules = ["com", "a.b.c.d.e.f.g", "*.ck", "!www.ck", *(f"s{i}.test" for i in range(9000))]
    table = spark.createDataFrame([(r,) for r in rules], "rule string")
    expected = {
        "x.shop.com": "shop.com", "y.x.a.b.c.d.e.f.g": "x.a.b.c.d.e.f.g", "b.a.ck": "b.a.ck", "c.b.a.ck": "b.a.ck",
        "a.www.ck": "www.ck", "m.n.s77.test": "n.s77.test", "unlisted.zone": "zone", "10.0.0.1": "10.0.0.1", "": None,
    }
    hosts = spark.createDataFrame([(h,) for h in expected], "hostname string")
    found = with_registrable_domain(hosts, table, "hostname").collect()
    assert {r["hostname"]: r["domain"] for r in found} == expected


def test_migration_keeps_the_country_of_legacy_rows(spark):
    regions = spark.createDataFrame([("North", ["Canada"])], "region string, countries array<string>")
    newer = spark.createDataFrame([(None, "Canada"), ("Canada", None)], "country string, region string")
    older = spark.createDataFrame([("Canada",)], "region string")
    for table in (newer, older):
        found = migrate_citation_history(table, regions).select("country", "region").distinct().collect()
        assert [tuple(r) for r in found] == [("Canada", "North")]


def test_load_stamps_do_not_depend_on_the_session_zone(spark):
    cells = {"2026-12-01": "2026-12-01 00:00:00", "2026-12-01T08:00:00Z": "2026-12-01 03:00:00",
             "2026-12-01 08:00:00-05:00": "2026-12-01 08:00:00", "2026-12-01 08:00:00": "2026-12-01 08:00:00",
             "": "2027-01-02 07:00:00"}
    rows = spark.createDataFrame([(c, c) for c in cells], "cell string, load_date string")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            stamped = stamp_load_date(rows, dt.datetime(2027, 1, 2, 7)).select("cell", F.col("load_date").cast("string"))
            assert dict(map(tuple, stamped.collect())) == cells
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_exports_treat_null_and_empty_alike(spark):
    rows = spark.createDataFrame([("", "b", 1), (None, "a", 2), (" ", "a", 3)], "country string, topic string, pos int")
    rows = rows.withColumns({"date": F.lit(None).cast("date"), "answer_id": F.lit(1)})
    assert [r["pos"] for r in rows.orderBy(*export_order(["country", "topic"])).collect()] == [2, 1, 3]


def test_an_author_is_read_from_a_url_whose_own_host_is_no_social_site(spark):
    urls = spark.createDataFrame([("https://mirror.example/r/tools/1",)], "url string")
    assert with_url_parts(urls, hostname=None, gate=False).select("_up.reddit").first()[0] == "r/tools"


def test_any_blank_row_can_take_a_saved_author(spark):
    schema = "date date, country string, topic string, platform string, url string, hostname string, author string, answer_id long, pos int"
    key = (dt.date(2026, 12, 1), "Canada", "t", "p", "https://short.example/x")
    rows = spark.createDataFrame([(*key, "short.example", None, 1, 0), (*key, "short.example", "own", 2, 0)], schema)
    stored = spark.createDataFrame([("2026-12-01", *key[1:], "www.instagram.com", "@saved")],
                                   "date string, country string, topic string, platform string, url string, hostname string, author string")
    assert sorted(r["author"] for r in restore_saved_authors(rows, stored).collect()) == ["@saved", "own"]
