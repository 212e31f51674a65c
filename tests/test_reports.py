"""Citation reports against a brute-force count on inline rows.

Domains and topics are made up for the tests.
"""

import datetime as dt
from collections import Counter, defaultdict

from answerscope.operators import reports

ROWS = [
    ("m1", dt.date(2026, 9, 1), "T", "P", "a.com", "Owned"),
    ("m1", dt.date(2026, 9, 2), "T", "P", "a.com", "Social"),
    ("m1", dt.date(2026, 9, 2), "T", "P", "b.com", None),
    ("m1", dt.date(2026, 9, 2), "T", "Q", None, "Owned"),
    ("m1", dt.date(2026, 10, 1), "T", "P", "b.com", "Owned"),
    ("m2", dt.date(2026, 9, 5), None, "P", "c.com", "Ugc"),
    ("m2", dt.date(2026, 9, 5), None, "P", "c.com", "Ugc"),
]
SCHEMA = "market string, date date, topic string, platform string, domain string, category string"


def test_domain_leaderboard_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r["market"], r["topic"], r["month"], r["domain"]): (r["rank"], r["citations"], r["owned_citations"], r["share"])
           for r in reports.domain_leaderboard(df, top_n=1).collect()}
    groups = defaultdict(Counter)
    owned = Counter()
    for m, d, t, _p, dom, cat in ROWS:
        key = (m, t, d.replace(day=1))
        groups[key][dom] += 1
        owned[key + (dom,)] += cat == "Owned"
    expected = {}
    for key, counts in groups.items():
        total = sum(counts.values())
        ranked = sorted(((-n, dom) for dom, n in counts.items() if dom is not None))
        for rank, (neg, dom) in enumerate(ranked[:1], start=1):
            expected[key + (dom,)] = (rank, -neg, owned[key + (dom,)], -neg / total)
    assert got == expected


def test_owned_citation_share_matches_brute_force(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {(r["market"], r["date"], r["platform"]): (r["citations"], r["owned_citations"])
           for r in reports.owned_citation_share(df).collect()}
    expected = Counter()
    owned = Counter()
    for m, d, _t, p, _dom, cat in ROWS:
        expected[(m, d, p)] += 1
        owned[(m, d, p)] += cat == "Owned"
    assert got == {k: (n, owned[k]) for k, n in expected.items()}
