"""URL parts, author rules and labels on small inline rows.

URLs, handles and hosts are made up for the tests.
"""

from urllib.parse import urlsplit

import pytest
from pyspark.sql import functions as F

from answerscope.functions.labels import category_label
from answerscope.functions.urls import url_host, url_path
from answerscope.operators import authors as au


def one_column(spark, values, name="url"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def parts(spark, urls, hostname=None):
    rows = [(u, hostname) for u in urls]
    df = spark.createDataFrame(rows, "url string, hostname string")
    out = au.with_url_parts(df, gate=False).select("url", "_up.*").collect()
    return {r["url"]: r for r in out}


def test_reddit_subreddits(spark):
    got = parts(spark, [
        "https://www.reddit.com/r/tools/comments/x/",
        "https://old.reddit.com/R/AskTools/comments/y",
        "https://redd.it/x",
    ])
    assert got["https://www.reddit.com/r/tools/comments/x/"]["parsed"] == "r/tools"
    assert got["https://old.reddit.com/R/AskTools/comments/y"]["parsed"] == "r/AskTools"
    assert got["https://redd.it/x"]["parsed"] is None


def test_youtube_channels(spark):
    got = parts(spark, [
        "https://www.youtube.com/@Chan/videos",
        "https://youtube.com/c/Chan",
        "https://m.youtube.com/user/chan",
        "https://www.youtube.com/channel/UC123",
        "https://www.youtube.com/watch?v=id1",
        "https://youtu.be/id2",
        "https://www.youtube.com/C/Chan",
    ])
    assert got["https://www.youtube.com/@Chan/videos"]["youtube"] == "@Chan"
    assert got["https://youtube.com/c/Chan"]["youtube"] == "@Chan"
    assert got["https://m.youtube.com/user/chan"]["youtube"] == "@chan"
    assert got["https://www.youtube.com/channel/UC123"]["youtube"] == "UC123"
    assert got["https://www.youtube.com/watch?v=id1"]["youtube"] is None
    assert got["https://youtu.be/id2"]["youtube"] is None
    # Markers are case-sensitive.
    assert got["https://www.youtube.com/C/Chan"]["youtube"] is None


def test_youtube_video_keys_agree_across_forms(spark):
    got = parts(spark, [
        "https://www.youtube.com/watch?v=abc",
        "https://youtu.be/abc?si=1",
        "https://www.youtube.com/shorts/abc",
        "https://www.youtube.com/watch?feature=share&v=a%2Bb",
        "https://www.youtube.com/watch?v=",
    ])
    assert got["https://www.youtube.com/watch?v=abc"]["vkey"] == "abc"
    assert got["https://youtu.be/abc?si=1"]["vkey"] == "abc"
    assert got["https://www.youtube.com/shorts/abc"]["vkey"] == "abc"
    assert got["https://www.youtube.com/watch?feature=share&v=a%2Bb"]["vkey"] == "a+b"
    assert got["https://www.youtube.com/watch?v="]["vkey"] is None


def test_instagram_classes(spark):
    got = parts(spark, [
        "https://www.instagram.com/someuser/",
        "https://instagram.com/reel/Code/",
        "https://www.instagram.com/someuser/p/Code2/",
        "https://www.instagram.com/reels/x",
        "https://www.instagram.com/explore/p/x",
        "instagram.com/p/NoScheme",
        "https://example.com/p/x",
    ])
    ig = {u: r["ig"] for u, r in got.items()}
    assert ig["https://www.instagram.com/someuser/"]["url_type"] == "Profile"
    assert ig["https://www.instagram.com/someuser/"]["embedded_username"] == "someuser"
    assert ig["https://instagram.com/reel/Code/"]["url_type"] == "Post"
    assert ig["https://instagram.com/reel/Code/"]["shortcode"] == "Code"
    assert ig["https://instagram.com/reel/Code/"]["embedded_username"] is None
    assert ig["https://instagram.com/reel/Code/"]["normalized_url"] == "https://www.instagram.com/reel/Code/"
    assert ig["https://www.instagram.com/someuser/p/Code2/"]["shortcode"] == "Code2"
    assert ig["https://www.instagram.com/someuser/p/Code2/"]["embedded_username"] == "someuser"
    assert ig["https://www.instagram.com/reels/x"]["url_type"] == "Other Instagram"
    assert ig["https://www.instagram.com/explore/p/x"]["url_type"] == "Post"
    assert ig["https://www.instagram.com/explore/p/x"]["embedded_username"] == "explore"
    assert ig["instagram.com/p/NoScheme"]["normalized_url"] == "https://www.instagram.com/p/NoScheme"
    assert ig["https://example.com/p/x"]["url_type"] == "Non-Instagram"


def test_instagram_author_gets_one_at_sign(spark):
    got = parts(spark, ["https://www.instagram.com/@@someuser/"])
    assert got["https://www.instagram.com/@@someuser/"]["parsed"] == "@someuser"


def test_row_hostname_picks_the_site(spark):
    got = parts(spark, ["https://example.com/r/tools"], hostname="www.reddit.com")
    assert got["https://example.com/r/tools"]["parsed"] == "r/tools"


@pytest.mark.parametrize("url", [
    "https://user:pw@Example.COM:8080/a/b;params?q=1#f",
    "http://example.com",
    "https://example.com/a b/%20c",
    "https://例え.jp/パス",
    "https://host_with_underscore.example.com/x",
    "no-scheme-here/path",
])
def test_url_parts_agree_with_python(spark, url):
    row = one_column(spark, [url]).select(url_host("url").alias("h"), url_path("url").alias("p")).first()
    expected = urlsplit(url)
    host = expected.hostname if "//" in url else None
    path = expected.path.split(";")[0] if "//" in url else None
    assert row["h"] == (host or None)
    assert row["p"] == (path or None)


def test_category_labels(spark):
    df = one_column(spark, ["pr_wire", "earned_institutions", "e-commerce", "institution", "earned_media",
                            "b2b tools", "  ", None, "PR Wire"], "c")
    got = {r["c"]: r["l"] for r in df.select("c", category_label("c").alias("l")).collect()}
    assert got["pr_wire"] == "PR Wire"
    assert got["earned_institutions"] == "Institutions"
    assert got["institution"] == "Institutions"
    assert got["e-commerce"] == "E-Commerce"
    assert got["earned_media"] == "Earned Media"
    assert got["b2b tools"] == "B2B Tools"
    assert got["  "] is None
    assert got[None] is None
    assert got["PR Wire"] == "PR Wire"


def test_labels_match_python_title_case(spark):
    values = ["news_and_media", "ugc", "e-commerce", "reference", "social", "competitor", "o'brien guides"]
    got = {r["c"]: r["l"] for r in one_column(spark, values, "c").select("c", category_label("c").alias("l")).collect()}
    for v in values:
        words = v.replace("_", " ").split()
        expected = " ".join("PR" if w.casefold() == "pr" else w.title() for w in words)
        assert got[v] == expected


def test_oembed_authors(spark):
    # Resolver responses made up for the test, including broken payloads.
    rows = [
        ("youtube", "k1", None, '{"author_url": "https://www.youtube.com/@Handle", "author_name": "Name"}', "2026-11-01 00:00:00"),
        ("youtube", "k2", None, '{"author_name": " Channel Name "}', "2026-11-01 00:00:00"),
        ("youtube", "k3", None, '{"error": "not found"}', "2026-11-01 00:00:00"),
        ("youtube", "k4", None, '{"author_url": "https://www.youtube.com/@Old"', "2026-11-01 00:00:00"),
        ("youtube", "k5", None, '{"author_url": "https://www.youtube.com/@First"}', "2026-11-01 00:00:00"),
        ("youtube", "k5", None, '{"author_url": "https://www.youtube.com/@Later"}', "2026-11-02 00:00:00"),
        ("youtube", "k5", None, None, "2026-11-03 00:00:00"),
    ]
    df = spark.createDataFrame(rows, "site string, key string, author string, payload string, fetched_at string")
    df = df.withColumn("fetched_at", F.to_timestamp("fetched_at"))
    got = {r["key"]: r["author"] for r in au.oembed_authors(df).collect()}
    assert got == {"k1": "@Handle", "k2": "Channel Name", "k3": None, "k4": None, "k5": "@Later"}
