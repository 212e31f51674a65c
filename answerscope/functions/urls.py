"""URL parts as column expressions.

Spark's ``parse_url`` rejects spaces and ``try_parse_url`` drops hosts with
underscores or non-ASCII letters, while cited URLs hold all of these. The
parts are therefore cut with regular expressions, following the generic URL
syntax: the authority starts after ``//`` and ends at ``/``, ``?`` or ``#``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from answerscope.functions.text import col_, strip


# One pattern for the parts of a URL with '//': optional user info (up to the
# last '@' of the authority), host, optional port, path, and query.
_URL = r"//(?:[^/?#]*@)?([^/?#:]*)(?::[^/?#]*)?([^?#]*)(?:\?([^#]*))?"


def url_host(url: str | Column) -> Column:
    """Lower-cased host without user info or port; NULL without ``//``."""
    u = col_(url)
    host = F.lower(F.regexp_extract(u, _URL, 1))
    return F.when(u.contains("//") & (host != ""), host)


def url_path(url: str | Column) -> Column:
    """Path after the host, up to ``?`` or ``#``, without last-segment params.

    Percent escapes and spaces are kept; an empty path is NULL.
    """
    u = col_(url)
    path = F.regexp_replace(F.regexp_extract(u, _URL, 2), r";[^/]*$", "")
    return F.when(u.contains("//") & (path != ""), path)


def url_query(url: str | Column) -> Column:
    """Query string after ``?`` up to ``#``; NULL when there is none."""
    u = col_(url)
    return F.when(u.contains("?"), F.regexp_extract(u, r"\?([^#]*)", 1))


def path_segments(path: str | Column) -> Column:
    """Non-empty segments of a path, not decoded."""
    return F.array_remove(F.split(F.coalesce(col_(path), F.lit("")), "/"), "")


def segment(segments: Column, index: int) -> Column:
    """1-based segment, NULL when absent."""
    return F.get(segments, index - 1)


def host_key(hostname: str | Column, url: str | Column) -> Column:
    """Site key of a citation: the supplied hostname when non-empty,
    else the URL host; trimmed, lower-cased, without a leading ``www.``."""
    h = col_(hostname)
    chosen = F.when(h.isNotNull() & (strip(h) != ""), F.lower(strip(h))).otherwise(url_host(url))
    return F.regexp_replace(chosen, r"^www\.", "")


def on_site(key: Column, domain: str) -> Column:
    """The host key is ``domain`` or one of its subdomains."""
    return (key == domain) | key.endswith("." + domain)


def site_of(key: Column) -> Column:
    """'reddit', 'youtube', 'instagram' or 'other' for a host key."""
    return (
        F.when(on_site(key, "reddit.com"), F.lit("reddit"))
        .when(on_site(key, "youtube.com") | (key == "youtu.be"), F.lit("youtube"))
        .when(on_site(key, "instagram.com"), F.lit("instagram"))
        .otherwise(F.lit("other"))
    )


def query_param(url: str | Column, name: str) -> Column:
    """First value of a query parameter, percent-decoded with '+' as space."""
    q = url_query(url)
    raw = F.regexp_extract(q, r"(?:^|&)" + name + r"=([^&]*)", 1)
    has = q.rlike(r"(?:^|&)" + name + r"=")
    decoded = F.try_url_decode(raw)
    return F.when(has, F.coalesce(decoded, raw))
