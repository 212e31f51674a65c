"""Competition reports on rows made up for the tests."""

import datetime as dt

from answerscope.operators.brands import brands_without_catalog

SCAN = ("answer_id long, market string, date date, platform string, topic string, country string, prompt string, "
        "tags array<string>, mentions array<string>, citations array<string>, "
        "citation_details array<struct<url:string,hostname:string,path:string,citation_category:string>>")
DAY = dt.date(2026, 12, 28)


def _markets(spark):
    return spark.createDataFrame([("m", "Ours", ["Ours Mini"], ["ours.com"], [])], (
        "market string, owned_asset string, owned_aliases array<string>, owned_citation_hosts array<string>, "
        "owned_citation_contains array<string>"))


def _answers(spark, rows):
    """rows: (topic, mentions, cited urls)"""
    return spark.createDataFrame([
        (i, "m", DAY, "p", topic, "Canada", None, None, mentions, urls, None) for i, (topic, mentions, urls) in enumerate(rows)
    ], SCAN)


def test_brands_of_a_market_without_catalog(spark):
    # (market, date, asset, is_owned, positive_sentiment); the other grain columns are alike.
    rows = [("m", 2, "ACME", False, 0.0), ("n", 1, " Acme ", False, 0.5), ("m", 1, "acme", False, None), ("m", 1, "Dull", False, None),
            ("n", 3, "ours mini", False, None), ("n", 3, "Theirs", True, None), ("m", 1, " ", True, 1.0)]
    export = spark.createDataFrame(
        [(m, dt.date(2026, 12, d), "c", "t", "p", a, o, s) for m, d, a, o, s in rows],
        "market string, date date, country string, topic string, platform string, asset string, is_owned boolean, positive_sentiment double")
    found = {tuple(r) for r in brands_without_catalog(export, _markets(spark)).collect()}
    assert found == {("m", "Acme", False), ("m", "ours mini", True), ("m", "Theirs", True), ("m", "Ours", True)}
