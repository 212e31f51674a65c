"""Operator behaviour on small inline rows, odd rows included.

Brands, hosts, prompts and handles here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from answerscope.operators import authors as au
from answerscope.operators import citations as co
from answerscope.operators import geography as geo
from answerscope.operators import scores as sc
from answerscope.operators.brands import sentiment_share
from answerscope.sources.tables import MARKETS, REGION_MAP, SUFFIX_RULES

D1 = dt.date(2026, 9, 14)


@pytest.fixture()
def markets(spark):
    rows = [("m1", "One", "Acme", ["Acme Flex", "acme flex", "Acme Go"], ["acme.com"], ["acme"], ["France", "Spain"], "2026-09-01")]
    return spark.createDataFrame(rows, MARKETS)


@pytest.fixture()
def regions(spark):
    rows = [("Europe", ["France", "Spain", " UK ", ""]), ("Americas", ["Brazil", "USA"])]
    return spark.createDataFrame(rows, REGION_MAP)


@pytest.fixture()
def rules(spark):
    lines = ["// comment", "", "com", "uk", "co.uk", "ck", "*.ck", "!www.ck", "jp", "*.kawasaki.jp", "!city.kawasaki.jp"]
    return spark.createDataFrame([(i, r) for i, r in enumerate(lines)], SUFFIX_RULES)


def test_sentiment_share(spark):
    df = spark.createDataFrame([(None,), (-1.0,), (0.0,), (1.0,), (0.5,), (50.0,), (150.0,)], "v double")
    got = [r[0] for r in df.select(sentiment_share("v")).collect()]
    assert got == [None, None, 0.0, 1.0, 0.5, 0.5, 1.5]


def test_regions_and_unknown_country(spark, regions):
    df = spark.createDataFrame([("Brazil",), ("",), (None,), (" usa ",)], "country string")
    got = [r["region"] for r in geo.with_region(df, regions).collect()]
    assert got == ["Americas", None, None, "Americas"]
    bad = spark.createDataFrame([("Canada",)], "country string")
    with pytest.raises(PySparkException, match="no region"):
        geo.with_region(bad, regions).collect()


def test_legacy_geography(spark, regions):
    cols = "country string, region string"
    df = spark.createDataFrame([(None, "France"), ("Spain", "europe"), ("Spain", "Elsewhere"), ("", ""), (" ", "Europe")], cols)
    df = df.withColumn("load_date", F.lit(None).cast("string"))
    got = [(r["country"], r["region"]) for r in geo.upgrade_geography(df, regions).collect()]
    assert got == [("France", "Europe"), ("Spain", "Europe"), ("Spain", "Europe"), (None, None), (None, None)]


def test_registrable_domains_with_wildcards_and_exceptions(spark, rules):
    hosts = ["www.acme.com", "shop.acme.co.uk", "co.uk", "foo.ck", "bar.foo.ck", "a.www.ck", "x.y.kawasaki.jp",
             "city.kawasaki.jp", "host.unknowntld", "10.0.0.1", " WWW.Example.COM ", ""]
    df = spark.createDataFrame([(h,) for h in hosts], "hostname string")
    got = {r["hostname"]: r["domain"] for r in co.with_registrable_domain(df, rules, "hostname").collect()}
    assert got["www.acme.com"] == "acme.com"
    assert got["shop.acme.co.uk"] == "acme.co.uk"
    assert got["co.uk"] == "co.uk"
    assert got["foo.ck"] == "foo.ck"
    assert got["bar.foo.ck"] == "bar.foo.ck"
    assert got["a.www.ck"] == "www.ck"
    assert got["x.y.kawasaki.jp"] == "x.y.kawasaki.jp"
    assert got["city.kawasaki.jp"] == "city.kawasaki.jp"
    assert got["host.unknowntld"] == "unknowntld"
    assert got["10.0.0.1"] == "10.0.0.1"
    assert got[" WWW.Example.COM "] == "example.com"
    assert got[""] is None


def test_owned_hosts_by_entry_suffix_and_token(spark, markets):
    rows = [("m1", "acme.com", "acme.com"), ("m1", "www.acme.com", "acme.com"), ("m1", "notacme.org", "notacme.org"),
            ("m1", "example.com", "example.com"), ("m1", None, None)]
    df = spark.createDataFrame(rows, "market string, hostname string, domain string")
    got = [r["_owned_host"] for r in co.with_owned_host(df, markets).collect()]
    assert got == [True, True, True, False, False]


def test_category_precedence(spark, markets, rules):
    overrides = spark.createDataFrame(
        [("m1", 1, "﻿ Other.COM. ", "institution"), ("m1", 2, "acme.com", "social"), ("m1", 3, "blank.com", ""),
         ("m1", 4, "other.com", "institution")],
        "market string, line bigint, domain string, category string",
    )
    rows = [("m1", "other.com", "", "other"), ("m1", "media.com", "media.com", "earned_media"),
            ("m1", "www.acme.com", "acme.com", "other"), ("m1", "blank.com", "blank.com", "ugc"),
            ("m1", "www.acme.com", "", "other")]
    df = spark.createDataFrame(rows, "market string, hostname string, domain string, category string")
    got = [r["category"] for r in co.override_categories(df, overrides, markets, rules).collect()]
    assert got == ["Institutions", "Earned Media", "Social", "Ugc", "Social"]


def _explode_input(spark):
    schema = ("answer_id bigint, market string, date date, platform string, topic string, country string, "
              "prompt string, tags array<string>, mentions array<string>, citations array<string>, "
              "citation_details array<struct<url:string,hostname:string,path:string,citation_category:string>>")
    rows = [
        (1, "m1", D1, "P", "T", "France", "", ["a", "b"], ["X", "Y"], ["u0"],
         [("https://a.com/x", None, "/x", "ugc"), ("https://a.com/x", None, "/x", "ugc")]),
        (2, "m1", D1, "P", "T", "France", "q", [], None, ["https://b.com/p;v?x", None], []),
        (3, "m1", D1, "P", "T", "France", "q", None, [], [], None),
    ]
    return spark.createDataFrame(rows, schema)


def test_explode_keeps_identical_citations(spark):
    got = co.explode_citations(_explode_input(spark)).orderBy("answer_id", "pos").collect()
    assert [(r["answer_id"], r["pos"], r["source"]) for r in got] == [(1, 0, "details"), (1, 1, "details"), (2, 0, "citations")]
    assert got[0]["tags"] == "a|b" and got[0]["mentioned"] == "X|Y" and got[0]["prompt"] is None
    assert got[2]["tags"] is None and got[2]["url"] == "https://b.com/p;v?x"
    hosted = co.with_hosts(co.explode_citations(_explode_input(spark))).orderBy("answer_id", "pos").collect()
    assert hosted[2]["hostname"] == "b.com" and hosted[2]["path"] == "/p"
    assert hosted[0]["hostname"] == "a.com" and hosted[0]["path"] == "/x"


SELECTED = "market string, asset string, is_owned boolean, selection_order int"


def _score_rows(spark, rows):
    schema = ("market string, date date, country string, region string, topic string, platform string, asset string, "
              "is_owned boolean, visibility double, share_of_voice double, average_position double, "
              "positive_sentiment double")
    return spark.createDataFrame(rows, schema)


def test_zero_fill_keeps_present_nulls_and_invents_no_slice(spark, markets, regions):
    flat = spark.createDataFrame(
        [(1, "m1", D1, "France", "Europe", "T", "P", "A", False, None, 0.5, 2.0, None),
         (2, "m1", D1, "Spain", "Europe", "T", "P", "C", False, 0.3, 0.3, 1.0, None),
         (3, "m1", D1, "France", "Europe", "T", "P", "A", True, 0.7, 0.5, 2.0, None),
         (0, "m1", D1, "France", "Europe", "", "P", "B", False, 0.9, 0.9, 1.0, None)],
        "seq bigint, market string, date date, country string, region string, topic string, platform string, "
        "asset string, is_owned boolean, visibility double, share_of_voice double, average_position double, "
        "positive_sentiment double",
    )
    flat = flat.where(F.col("seq") != 3).unionByName(flat.where(F.col("seq") == 3).withColumn("visibility", F.lit(None).cast("double")))
    selected = spark.createDataFrame([("m1", "A", False, 1), ("m1", "B", False, 2)],
                                     "market string, asset string, is_owned boolean, selection_order int")
    got = {(r["country"], r["asset"]): r for r in sc.zero_fill_scores(flat, selected, markets, regions).collect()}
    assert set(got) == {("France", "A"), ("France", "B"), ("Spain", "A"), ("Spain", "B")}
    assert got[("France", "A")]["visibility"] is None  # highest seq wins and keeps its NULL
    assert got[("France", "A")]["is_owned"] is True
    assert got[("Spain", "B")]["visibility"] == 0.0 and got[("Spain", "B")]["average_position"] is None


def test_collapse_case_variants(spark):
    rows = [
        ("m1", D1, "France", "Europe", "T", "P", "ACME", True, 0.2, None, None, None),
        ("m1", D1, "France", "Europe", "T", "P", "Acme", False, 0.1, 0.4, 3.0, 0.5),
        ("m1", D1, "France", "Europe", "T", "P", "Acme Labs", False, 0.1, 0.1, 1.0, None),
        ("m1", D1, "France", "Europe", "T", "P", "Acme labs", False, None, 0.2, None, None),
        ("m1", D1, "France", "Europe", "T", "P", "ABC", None, None, None, None, None),
    ]
    selected = spark.createDataFrame([("m1", "ACME", 1), ("m1", "Acme", 2), ("m1", "Acme Labs", 3), ("m1", "Acme labs", 4),
                                      ("m1", "ABC", 5)], "market string, asset string, selection_order int")
    once = sc.collapse_case_variants(_score_rows(spark, rows), selected)
    got = {r["asset"]: r for r in once.collect()}
    assert set(got) == {"Acme", "Acme labs", "ABC"}
    assert (got["Acme"]["visibility"], got["Acme"]["share_of_voice"], got["Acme"]["average_position"],
            got["Acme"]["is_owned"]) == (0.2, 0.4, 3.0, True)
    assert got["Acme labs"]["visibility"] == 0.1 and got["Acme labs"]["average_position"] == 1.0
    assert got["ABC"]["visibility"] is None and got["ABC"]["is_owned"] is None
    twice = sc.collapse_case_variants(once, selected)
    assert sorted(map(tuple, twice.collect())) == sorted(map(tuple, once.collect()))


def test_only_repeated_grains_are_merged(spark, monkeypatch):
    grains = [("France", "ACME"), (" france", "Acme"), ("France", "Other"), (None, "Acme"), ("Spain", "Acme")]
    rows = _score_rows(spark, [("m1", D1, c, "Europe", "T", "P", a, True, 0.2, None, None, None) for c, a in grains])
    whole, merged = sc.collapse_case_variants(rows, None), []
    monkeypatch.setattr(sc, "collapse_case_variants", lambda some, _: merged.append(some.count()) or whole.where("asset = 'Acme' and country ilike '%france'"))
    assert sorted(map(repr, sc.collapse_repeated(rows).collect())) == sorted(map(repr, whole.collect()))
    assert merged == [2]


def _flat_rows(spark, rows):
    schema = ("seq bigint, market string, date date, country string, topic string, platform string, asset string, "
              "is_owned boolean, visibility double, share_of_voice double, average_position double")
    return spark.createDataFrame(rows, schema).withColumn("region", F.lit(None).cast("string"))


def _cube(spark, markets, regions, flat, selected, sentiment=()):
    shares = spark.createDataFrame(list(sentiment), "market string, date date, country string, topic string, platform string, "
                                                    "asset string, positive_sentiment double")
    slices = sc.with_slice_sentiment(sc.score_slices(flat, selected, regions), shares, selected)
    return slices, sc.cube_brands(slices, selected, markets)


def test_sentiment_joins_by_exact_grain(spark, markets, regions):
    flat = _flat_rows(spark, [(1, "m1", D1, "France", "T", "P", "B", False, 0.5, 0.5, 1.0)])
    selected = spark.createDataFrame([("m1", "A", False, 1), ("m1", "B", False, 2)], SELECTED)
    sentiment = [("m1", D1, "France", "T", "P", "A", 0.4), ("m1", D1, "France", "T", "P", "a", 0.9),
                 ("m1", D1, "Spain", "T", "P", "A", 0.8)]
    got = sc.slice_cells(*_cube(spark, markets, regions, flat, selected, sentiment)).collect()
    assert {r["asset"]: (r["visibility"], r["positive_sentiment"]) for r in got} == {"A": (0.0, 0.4), "B": (0.5, None)}


def _citations(spark, rows):
    schema = ("answer_id bigint, pos int, market string, date date, country string, topic string, platform string, "
              "url string, hostname string, author string")
    return spark.createDataFrame(rows, schema)


def test_restore_saved_authors_pairs_in_order(spark):
    url = "https://www.instagram.com/p/Same/"
    rows = [(1, 0, "m1", D1, "France", "T", "P", url, "www.instagram.com", None),
            (1, 1, "m1", D1, "France", "T", "P", url, "www.instagram.com", " "),
            (2, 0, "m1", D1, "France", "T", "P", url, "www.instagram.com", None),
            (3, 0, "m1", D1, "France", "T", "P", url, "www.instagram.com", "@kept")]
    stored = spark.createDataFrame(
        [("2026-09-14", "T", "P", url, "www.instagram.com", "@b", " France "),
         ("2026-09-14 00:00:00", "T", "P", url, "www.instagram.com", "@a", "France")],
        "date string, topic string, platform string, url string, hostname string, author string, country string",
    )
    got = {(r["answer_id"], r["pos"]): r["author"] for r in au.restore_saved_authors(_citations(spark, rows), stored).collect()}
    assert got == {(1, 0): "@a", (1, 1): "@b", (2, 0): None, (3, 0): "@kept"}


def test_lookups_fill_only_worklist_keys(spark):
    old, new = dt.date(2026, 9, 1), dt.date(2026, 10, 1)
    rows = [(1, 0, "m1", old, "France", "T", "P", "https://www.instagram.com/p/OldOnly/", None, None),
            (2, 0, "m1", old, "France", "T", "P", "https://www.instagram.com/p/Shared/", None, None),
            (3, 0, "m1", new, "France", "T", "P", "https://www.instagram.com/reel/Shared/", None, None),
            (4, 0, "m1", new, "France", "T", "P", "https://youtu.be/vid", None, "@stored")]
    df = _citations(spark, rows)
    lookups = spark.createDataFrame(
        [("instagram", "OldOnly", "old_user", None), ("instagram", "Shared", "@shared_user ", None),
         ("youtube", "vid", None, '{"author_url": "https://www.youtube.com/@Chan"}')],
        "site string, key string, author string, payload string",
    ).withColumn("fetched_at", F.current_timestamp())
    worklist = au.author_worklist(df, F.lit(dt.date(2026, 9, 30)))
    assert sorted((r["site"], r["key"]) for r in worklist.collect()) == [("instagram", "Shared")]
    got = {r["answer_id"]: r["author"] for r in au.apply_author_lookups(df, worklist, au.resolved_authors(lookups)).collect()}
    assert got == {1: None, 2: "@shared_user", 3: "@shared_user", 4: "@stored"}


def test_cells_merged_in_their_slice_equal_the_full_merge(spark, markets, regions):
    flat = _flat_rows(spark, [
        (1, "m1", D1, "France", "T", "P", "Acme", True, 0.2, None, None),
        (2, "m1", D1, "france", "T", "P", "Acme", False, 0.1, 0.4, 3.0),
        (3, "m1", D1, "Spain", "T", "P", "ACME", False, None, 0.1, 1.0),
        (4, "m1", D1, "Spain", "T", "P", "Acme", False, None, 0.2, None),
        (5, "m1", D1, "Spain", "T", "P", "Other", False, None, 0.5, 1.0),
        (6, "m1", D1, "Spain", "T ", "Q", "ACME", False, None, None, None),
        (7, "m1", D1, "Spain", "", "Q", "Other", True, 0.9, 0.9, 1.0),
        (8, "m1", D1, "Spain", "T", "Q", "unlisted", True, 0.9, 0.9, 1.0),
    ])
    selected = spark.createDataFrame([("m1", "Acme", False, 1), ("m1", "ACME", False, 2), ("m1", "Other", False, 3)], SELECTED)
    sentiment = [("m1", D1, "Spain", "T", "P", "ACME", 0.3), ("m1", D1, "france", "T", "P", "Acme", 0.6)]
    slices, brands = _cube(spark, markets, regions, flat, selected, sentiment)
    cells = sc.slice_cells(slices, brands)
    assert cells.count() == 5 * 3 and slices.where("observed").count() == 5
    full = sorted(map(repr, sc.collapse_case_variants(cells, selected).collect()))
    assert sorted(map(repr, sc.collapsed_cells(slices, brands).collect())) == full and len(full) == 3 * 2
