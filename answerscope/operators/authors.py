"""Social authors of citations: subreddits, YouTube channels, Instagram handles.

Authors are parsed from the URL where the URL names them. Otherwise the
post or video key is looked up in landed resolver results (oEmbed responses
and Instagram lookups). Only keys seen in the run's live window are looked
up, and a stored author is never overwritten by a blank.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from answerscope.functions.joins import join_lookup, spread_null_keys
from answerscope.functions.text import fold, is_blank, let, strip
from answerscope.functions.urls import (
    host_key,
    path_segments,
    query_param,
    segment,
    site_of,
    url_host,
    url_path,
)

# First path segments that mark an Instagram post, and the other reserved
# first segments that are not profiles.
INSTAGRAM_POST_MARKERS = ("p", "reel", "tv")
INSTAGRAM_RESERVED = ("p", "reel", "tv", "accounts", "direct", "explore", "reels", "stories")
# First path segments after which a YouTube video id follows.
YOUTUBE_VIDEO_MARKERS = ("watch", "shorts", "embed", "live", "v")

SOCIAL_SITES = ("reddit", "youtube", "instagram", "other")


# Instagram rules read the trimmed URL with 'https://' assumed when no scheme
# separator is present: authority, then everything after it.
_IG_URL = r"^(?:[^/?#]*://)?([^/?#]*)(.*)$"
_WWW = r"^www\."


def _instagram(auth: Column, tail: Column, segs: Column) -> Column:
    """Struct of url_type, normalized_url, shortcode and embedded_username."""
    s1, s2, s3 = segment(segs, 1), segment(segs, 2), segment(segs, 3)
    f1, f2 = fold(s1), fold(s2)
    marker1 = f1.isin(*INSTAGRAM_POST_MARKERS) & s2.isNotNull()
    marker2 = f2.isin(*INSTAGRAM_POST_MARKERS) & s3.isNotNull()
    profile = s1.isNotNull() & ~f1.isin(*INSTAGRAM_RESERVED)
    not_instagram = ~auth.contains("instagram.com")
    url_type = (
        F.when(not_instagram, F.lit("Non-Instagram"))
        .when(marker1 | marker2, F.lit("Post"))
        .when(profile, F.lit("Profile"))
        .otherwise(F.lit("Other Instagram"))
    )
    none = F.lit(None).cast("string")
    host = F.when(auth == "instagram.com", F.lit("www.instagram.com")).otherwise(auth)
    return F.struct(
        url_type.alias("url_type"),
        F.concat(F.lit("https://"), host, tail).alias("normalized_url"),
        F.when(not_instagram, none).when(marker1, s2).when(marker2, s3).alias("shortcode"),
        F.when(not_instagram | marker1, none).when(marker2, s1).when(profile, s1).alias("embedded_username"),
    )


def _video_key(own: Column, segs: Column, v: Column) -> Column:
    """The youtu.be segment, else the 'v' parameter, else the segment after
    watch, shorts, embed, live or v."""
    return (
        F.when((own == "youtu.be") & (F.size(segs) > 0), segment(segs, 1))
        .when(v.isNotNull() & (v != ""), v)
        .when(fold(segment(segs, 1)).isin(*YOUTUBE_VIDEO_MARKERS) & segment(segs, 2).isNotNull(), segment(segs, 2))
    )


def _reddit(segs: Column) -> Column:
    """'r/<name>' from a '/r/<name>' path; the marker ignores case."""
    name = strip(segment(segs, 2))
    return F.when((fold(segment(segs, 1)) == "r") & (name != ""), F.concat(F.lit("r/"), name))


def _youtube(own: Column, segs: Column) -> Column:
    """'@h' from '/@h', '/c/h' or '/user/h'; the bare id from '/channel/id'.
    Markers are case-sensitive; youtu.be links name no channel."""
    first = segment(segs, 1)
    second = strip(segment(segs, 2))
    handle = strip(F.substring(first, 2, 1 << 30))
    return (
        F.when(own == "youtu.be", F.lit(None).cast("string"))
        .when(first.startswith("@"), F.when(handle != "", F.concat(F.lit("@"), handle)))
        .when(first.isin("c", "user") & (second != ""), F.concat(F.lit("@"), second))
        .when((first == "channel") & (second != ""), second)
    )


def instagram_handle(name: Column) -> Column:
    """'@' + name without leading '@' and trimmed; NULL when empty."""
    bare = strip(F.regexp_replace(strip(name), r"^@+", ""))
    return F.when(bare != "", F.concat(F.lit("@"), bare))


def url_parts(url: Column, hostname: Column | None, gate: bool = True) -> Column:
    """Everything the author rules read from a citation, as one struct.

    Fields: site (reddit, youtube, instagram or other, by host key: the
    row hostname when non-blank, else the URL host, without 'www.'), ig
    (Instagram class), vkey (YouTube video key), reddit and youtube (authors
    by those rules), parsed (the author for the row's site), lk_site and
    lk_key (the key under which a missing author can be looked up).
    Intermediate values are bound once with :func:`let`. With ``gate`` the
    parsing runs only for rows whose host key is reddit, youtube or
    instagram (a compiled test); other rows get NULL, as no rule applies.
    """
    h = F.lit(None).cast("string") if hostname is None else hostname
    raw = F.struct(url.alias("u"), h.alias("h"))

    def first(r: Column) -> Column:
        uhost = url_host(r["u"])
        t = strip(r["u"])
        given = strip(r["h"])
        chosen = F.when(given.isNotNull() & (given != ""), F.lower(given)).otherwise(uhost)
        return F.struct(
            r["u"].alias("u"),
            F.regexp_replace(uhost, _WWW, "").alias("own"),
            F.regexp_replace(chosen, _WWW, "").alias("hk"),
            path_segments(url_path(r["u"])).alias("segs"),
            F.lower(F.regexp_extract(t, _IG_URL, 1)).alias("ig_auth"),
            F.regexp_extract(t, _IG_URL, 2).alias("ig_tail"),
            query_param(r["u"], "v").alias("v"),
        )

    def second(p: Column) -> Column:
        ig_segs = path_segments(F.regexp_extract(p["ig_tail"], r"^([^?#]*)", 1))
        return F.struct(
            p["u"].alias("u"), p["own"].alias("own"), p["hk"].alias("hk"), p["segs"].alias("segs"),
            site_of(p["hk"]).alias("site"),
            _instagram(p["ig_auth"], p["ig_tail"], ig_segs).alias("ig"),
            _video_key(p["own"], p["segs"], p["v"]).alias("vkey"),
        )

    def third(q: Column) -> Column:
        site = q["site"]
        reddit = _reddit(q["segs"])
        youtube = _youtube(q["own"], q["segs"])
        parsed = (
            F.when(is_blank(q["u"]), F.lit(None).cast("string"))
            .when(site == "reddit", reddit)
            .when(site == "youtube", youtube)
            .when(site == "instagram", instagram_handle(q["ig"]["embedded_username"]))
        )
        lk_site = (
            F.when((site == "instagram") & (q["ig"]["url_type"] == "Post") & q["ig"]["shortcode"].isNotNull(),
                   F.lit("instagram"))
            .when((site == "youtube") & q["vkey"].isNotNull(), F.lit("youtube"))
        )
        lk_key = F.when(lk_site == "instagram", q["ig"]["shortcode"]).when(lk_site == "youtube", q["vkey"])
        return F.struct(
            site.alias("site"), q["ig"].alias("ig"), q["vkey"].alias("vkey"), reddit.alias("reddit"),
            youtube.alias("youtube"), parsed.alias("parsed"), lk_site.alias("lk_site"), lk_key.alias("lk_key"),
        )

    parts = let(raw, lambda r: let(first(r), lambda p: let(second(p), third)))
    if not gate:
        return parts
    key = host_key(h, url)
    return F.when(site_of(key).isin("reddit", "youtube", "instagram"), parts)


def with_url_parts(df: DataFrame, url: str = "url", hostname: str | None = "hostname",
                   gate: bool = True) -> DataFrame:
    """Add the ``_up`` struct of :func:`url_parts`."""
    return df.withColumn("_up", url_parts(F.col(url), None if hostname is None else F.col(hostname), gate))


def drop_url_parts(df: DataFrame) -> DataFrame:
    return df.drop("_up")


def with_parsed_author(df: DataFrame, out_col: str = "author") -> DataFrame:
    """Add the author parsed from ``url`` and ``hostname``, and the row's
    lookup key as ``_lk_site`` and ``_lk_key``, from one evaluation of the
    URL parts; later author steps reuse the key instead of re-parsing."""
    parts = with_url_parts(df).withColumns({
        out_col: F.col("_up.parsed"),
        "_lk_site": F.col("_up.lk_site"),
        "_lk_key": F.col("_up.lk_key"),
    })
    return drop_url_parts(parts)


def author_with_stored(parsed: Column, stored: Column) -> Column:
    """A parsed author wins; else a non-blank stored author stays."""
    return F.coalesce(parsed, F.when(~is_blank(stored), stored))


# ---------------------------------------------------------------- resolvers

OEMBED = "struct<author_url:string,author_name:string>"


def oembed_authors(author_lookups: DataFrame) -> DataFrame:
    """Author per YouTube key from oEmbed responses: '@handle' of
    author_url, else the trimmed author_name. The latest response that
    yields an author wins; keys with none get NULL."""
    rows = author_lookups.where(F.col("site") == "youtube")
    payload = F.when(strip("payload").startswith("{"), F.from_json("payload", OEMBED))
    rows = rows.withColumn("_p", payload)
    first = segment(path_segments(url_path(strip("_p.author_url"))), 1)
    handle = strip(F.substring(first, 2, 1 << 30))
    from_url = F.when(first.startswith("@") & (handle != ""), F.concat(F.lit("@"), handle))
    name = strip("_p.author_name")
    author = F.coalesce(from_url, F.when(name != "", name))
    rows = rows.withColumn("_author", author)
    return rows.groupBy("key").agg(
        F.max_by("_author", F.when(F.col("_author").isNotNull(), F.col("fetched_at"))).alias("author")
    )


def instagram_authors(author_lookups: DataFrame) -> DataFrame:
    """Handle per Instagram shortcode; the latest non-blank lookup wins."""
    rows = author_lookups.where((F.col("site") == "instagram") & ~is_blank("author"))
    return rows.groupBy("key").agg(
        F.max_by(instagram_handle(F.col("author")), "fetched_at").alias("author")
    )


def resolved_authors(author_lookups: DataFrame) -> DataFrame:
    """(site, key, author) of every resolved key."""
    yt = oembed_authors(author_lookups).where(F.col("author").isNotNull()).withColumn("site", F.lit("youtube"))
    ig = instagram_authors(author_lookups).where(F.col("author").isNotNull()).withColumn("site", F.lit("instagram"))
    return yt.unionByName(ig).select("site", "key", "author")


# ---------------------------------------------------------------- lookups

def with_lookup_key(rows: DataFrame) -> DataFrame:
    """Add ``_lk``, the (site, key) struct under which an author resolves,
    reusing ``_lk_site`` and ``_lk_key`` when the rows carry them."""
    if "_lk_site" in rows.columns and "_lk_key" in rows.columns:
        return rows.withColumn("_lk", F.struct(F.col("_lk_site").alias("site"), F.col("_lk_key").alias("key")))
    parts = with_url_parts(rows)
    return drop_url_parts(parts.withColumn("_lk", F.struct(F.col("_up.lk_site").alias("site"),
                                                           F.col("_up.lk_key").alias("key"))))


def author_worklist(rows: DataFrame, live_from: Column | None, instagram: bool = True,
                    scope: Sequence[str] = ()) -> DataFrame:
    """Distinct (site, key) still needing an author among rows dated from
    ``live_from`` on (or undated), with the URL of the first such row by
    answer and position.

    ``rows`` need answer_id, pos, date, url, hostname and author; ``live_from``
    may be a column (per market), a literal date, or None for every row. With
    ``scope`` (such as market) each value of these columns gets a list of its own.
    """
    live = F.lit(True) if live_from is None else (F.col("date").isNull() | (F.col("date") >= live_from))
    cand = with_lookup_key(rows).where(
        is_blank("author") & ~is_blank("url") & live & F.col("_lk.site").isNotNull()
    )
    if not instagram:
        cand = cand.where(F.col("_lk.site") != "instagram")
    return cand.groupBy(*scope, F.col("_lk.site").alias("site"), F.col("_lk.key").alias("key")).agg(
        F.min_by("url", F.struct("answer_id", "pos")).alias("url")
    )


def apply_author_lookups(rows: DataFrame, worklist: DataFrame | None, resolved: DataFrame,
                         scope: Sequence[str] = ()) -> DataFrame:
    """Fill blank authors from resolved keys that are on the worklist, of the
    row's own ``scope`` if the worklist has one. Without a worklist every
    resolved key counts, as when every row is live.

    The lookup side is worklist keys with an author; adaptive execution
    broadcasts it when small. Rows without a key get a scattered join key so
    they never pile up in one shuffle partition.
    """
    if worklist is not None:
        resolved = resolved.join(worklist.select(*scope, "site", "key"), ["site", "key"])
    found = resolved.select(F.concat_ws("\u0001", *scope, "site", "key").alias("_jk"), F.col("author").alias("_found"))
    keyed = with_lookup_key(rows)
    jk = F.when(
        is_blank("author") & F.col("_lk.site").isNotNull(),
        F.concat_ws("\u0001", *scope, F.col("_lk.site"), F.col("_lk.key")),
    )
    salt = [F.col(c) for c in ("url", "answer_id", "pos", "date", "country", "topic", "platform", "prompt")
            if c in rows.columns]
    keyed = keyed.withColumn("_jk", spread_null_keys(jk, *salt))
    joined = keyed.join(found, "_jk", "left")
    return joined.withColumn(
        "author", F.when(is_blank("author") & F.col("_found").isNotNull(), F.col("_found")).otherwise(F.col("author"))
    ).drop("_jk", "_found", "_lk", "_lk_site", "_lk_key")


SAVED_KEY = ["_day", "_country", "_topic", "_platform", "_url"]


def is_social_video_or_post(hostname: str | Column, url: str | Column) -> Column:
    key = host_key(hostname, url)
    return site_of(key).isin("instagram", "youtube")


def saved_author_pool(stored: DataFrame) -> DataFrame:
    """Stored non-blank Instagram and YouTube authors keyed by day, country,
    topic, platform and URL."""
    pool = stored.where(~is_blank("author") & is_social_video_or_post("hostname", "url"))
    return pool.select(
        F.substring("date", 1, 10).alias("_day"), strip("country").alias("_country"),
        F.col("topic").alias("_topic"), F.col("platform").alias("_platform"), F.col("url").alias("_url"),
        F.col("author").alias("_saved"),
    )


def restore_saved_authors(rows: DataFrame, stored: DataFrame) -> DataFrame:
    """The k-th blank-author row of a key takes the k-th saved author.

    Within a key (day, trimmed country, topic, platform, URL) saved authors
    are ordered by author and blank rows by answer and position; extra rows
    stay NULL and unused saved authors are dropped.

    The saved authors are those of Instagram and YouTube rows. Blank rows whose key
    has none, and all others, stay where they are. The rest meet the pool by key,
    where one window numbers both sides and a second, on the same partitioning,
    pairs them.
    """
    pool = saved_author_pool(stored)
    keyed = rows.withColumns({
        "_day": F.date_format("date", "yyyy-MM-dd"), "_country": strip("country"),
        **{f"_{c}": F.col(c) for c in ("topic", "platform", "url")},
    }).withColumn("_hash", F.when(is_blank("author"), F.xxhash64(*SAVED_KEY)))
    saved = pool.select(F.xxhash64(*SAVED_KEY).alias("_hash"), F.lit(True).alias("_known")).distinct()
    marked = join_lookup(keyed, saved, "_hash", saved).drop("_hash")
    known = F.coalesce("_known", F.lit(False))
    keep = marked.where(~known).select(*rows.columns)
    targets = marked.where(known).drop("_known").withColumns({"_saved": F.lit(None).cast("string"), "_role": F.lit(0)})
    pool_rows = pool.select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in rows.schema.fields],
        *SAVED_KEY, "_saved", F.lit(1).alias("_role"),
    )
    both = targets.unionByName(pool_rows).repartition(*SAVED_KEY)
    rank = Window.partitionBy(*SAVED_KEY, "_role").orderBy("_saved", "answer_id", "pos")
    both = both.withColumn("_k", F.row_number().over(rank))
    pair = Window.partitionBy(*SAVED_KEY, "_k")
    both = both.withColumn("_restored", F.max(F.when(F.col("_role") == 1, F.col("_saved"))).over(pair))
    restored = both.where(F.col("_role") == 0).withColumn("author", F.col("_restored")).select(*rows.columns)
    return keep.unionByName(restored)


def author_coverage(stored: DataFrame) -> DataFrame:
    """Rows and filled authors per site; all four sites always present."""
    site = site_of(host_key("hostname", "url"))
    counts = stored.groupBy(site.alias("site")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(~is_blank("author")).alias("filled")
    )
    spark = stored.sparkSession
    sites = spark.createDataFrame([(s,) for s in SOCIAL_SITES], "site string")
    return sites.join(counts, "site", "left").select(
        "site", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.coalesce("filled", F.lit(0)).cast("long").alias("filled"),
    )
