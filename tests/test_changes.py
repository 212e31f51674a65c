"""Reports on changes, causes and creators, on rows made up for the tests."""

import datetime as dt
import math

import numpy as np

from answerscope.operators import drivers, monitoring, reports
from tests.test_competition import SCAN, _markets

D = dt.date


def test_turnover_counts_returning_domains_as_new(spark):
    rows = [("m", " p ", D(2026, 9, 3), "a.com"), ("m", "p", D(2026, 9, 9), "a.com"), ("m", "p", D(2026, 9, 9), "b.com"),
            ("m", "p", D(2026, 10, 1), "b.com"), ("m", "p", D(2026, 10, 1), None), ("m", "p", D(2026, 12, 1), "a.com"),
            ("m", "", D(2026, 9, 1), None)]
    cited = spark.createDataFrame(rows, "market string, platform string, date date, domain string")
    found = {r["month"].month: tuple(r)[3:] for r in monitoring.source_turnover(cited, D(2026, 12, 31)).collect()}
    assert found == {9: (2, 0, 2, 0, None), 10: (1, 1, 0, 1, 0.5), 11: (0, 0, 0, 1, 0.0), 12: (1, 0, 1, 0, None)}
    assert monitoring.source_turnover(cited.limit(0), D(2026, 12, 31)).count() == 0


def test_a_platform_that_stops_keeps_its_days(spark):
    rows = [("m", None, D(2026, 12, d)) for d in range(1, 9) for _ in range(4)] + [("m", " ", D(2026, 12, 9))]
    answers = spark.createDataFrame(rows, "market string, platform string, date date")
    found = monitoring.delivery_gap_audit(answers, D(2026, 12, 18)).orderBy("date").collect()
    assert [r["answers"] for r in found] == [4] * 8 + [1] + [0] * 9
    assert [r["expected"] for r in found[:9]] == [None] * 7 + [4.0, 4.0] and found[-1]["expected"] == 0.0
    assert [r["date"].day for r in found if r["gap"]] == list(range(9, 17))


def test_consecutive_answers_pair_across_months(spark):
    rows = [(3, D(2026, 10, 2), ["Acme"]), (1, D(2026, 9, 1), ["acme ", "Ours"]), (2, D(2026, 9, 1), ["Zeta", "ours mini"]),
            (4, D(2026, 12, 2), None), (5, D(2026, 12, 3), [" "])]
    answers = spark.createDataFrame([(i, "m", d, "p", "q", None, names) for i, d, names in rows], (
        "answer_id long, market string, date date, platform string, prompt string, country string, mentions array<string>"))
    row = monitoring.answer_stability(answers, _markets(spark)).first()
    assert tuple(row) == ("m", "p", "q", 3, 0.0, 1)


def test_driver_weights_minimise_the_penalised_loss(spark):
    rng = np.random.default_rng(5)
    rows, inputs, owned = [], [], []
    names = [("domain", "a.com"), ("domain", "b.com"), ("platform", "p:1"), ("topic", "t")]
    for i in range(300):
        a, b, p, t = (rng.random(4) < [0.5, 0.1, 0.6, 0.3]).tolist()
        own = bool(rng.random() < 0.2 + 0.5 * a)
        urls = ["https://a.com/1", "https://www.a.com/2"] * a + ["https://b.com/"] * b
        rows.append((i, "m", D(2026, 12, 1), " p:1" if p else "", "t" if t else None, None, None, None,
                     ["OURS" if own else "Acme"], urls, None))
        inputs.append([a, b, p, t, 1])
        owned.append(own)
    rows.append((-1, "never", D(2026, 12, 1), "p:1", None, None, None, None, None, None, None))
    x, y, w = np.array(inputs, float), np.array(owned, float), np.zeros(5)
    penalty = np.diag([1.0, 1, 1, 1, 0])
    for _ in range(30):  # Newton's method
        p = 1 / (1 + np.exp(-x @ w))
        w -= np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + penalty, x.T @ (p - y) + penalty @ w)
    rules = spark.createDataFrame([("com",)], "rule string")
    markets = _markets(spark)
    markets = markets.unionByName(markets.selectExpr("'never' as market", *markets.columns[1:]))
    found = {(r["kind"], r["value"]): r for r in drivers.mention_drivers(spark.createDataFrame(rows, SCAN), markets, rules).collect()}
    assert set(found) == set(names)
    for j, name in enumerate(names):
        assert math.isclose(found[name]["odds_ratio"], math.exp(w[j]), rel_tol=1e-3)
        assert (found[name]["answers"], found[name]["owned_answers"]) == (x[:, j].sum(), (x[:, j] * y).sum())


def test_creators_count_answers_once(spark):
    rows = [(1, 1, "R/x", "reddit.com"), (1, 2, "r/News ", "reddit.com"), (1, 3, "r/news", "www.reddit.com"), (2, 4, "r/news", "reddit.com"),
            (2, 4, "UCab", "youtube.com"), (2, 4, "UCAB", "youtube.com"), (2, 4, "@a", "other.com"), (2, 4, " ", "reddit.com")]
    citations = spark.createDataFrame([("m", i, D(2026, 12, d), a, h, None) for i, d, a, h in rows],
                                      "market string, answer_id long, date date, author string, hostname string, url string")
    answers = spark.createDataFrame([(1, "m", ["ours"]), (2, "m", None)], "answer_id long, market string, mentions array<string>")
    found = {r["author"]: tuple(r)[3:] for r in reports.cited_creators(citations, answers, _markets(spark)).collect()}
    one = lambda n, own, d: (n, 1, own, float(own), D(2026, 12, d), D(2026, 12, d))
    assert found == {"r/news": (3, 2, 1, 0.5, D(2026, 12, 2), D(2026, 12, 4)), "R/x": one(1, 1, 1), "UCab": one(1, 0, 4), "UCAB": one(1, 0, 4)}


def test_scorecard_keeps_rows_of_either_fact(spark):
    day = D(2026, 12, 5)
    scores = [("t", "Ours", 0.5), ("t ", "ours", 0.7), ("t", "Acme", 0.6), ("t", "Zeta", 0.9), ("t", "Dull", None), ("u", "Acme", 0.1)]
    cited = [("t", "Owned"), ("t", None), ("", "Owned")]
    found = {r["topic"]: tuple(r)[4:] for r in reports.monthly_scorecard(
        spark.createDataFrame([("m", "r", t, day, a, v) for t, a, v in scores],
                              "market string, region string, topic string, date date, asset string, visibility double"),
        spark.createDataFrame([("m", "r", t, day, c) for t, c in cited],
                              "market string, region string, topic string, date date, category string"), _markets(spark)).collect()}
    assert found == {"t": (0.6, 2, 2, 1, 0.5), "u": (None, None, 0, 0, None), None: (None, None, 1, 1, 1.0)}
