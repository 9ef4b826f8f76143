"""Reports across reviews, posts and sales against plain recomputation, on rows made up for the tests."""

import datetime as dt
from itertools import combinations
from math import log

import pytest

from gamepulse.operators import matching as M
from gamepulse.operators import posts as PO
from gamepulse.operators import reviews as RV
from gamepulse.operators import trends as TR


def test_outlets_against_their_peers(spark):
    rows = [("g1", "A", 80), ("g1", "A", 60), ("g1", "B", 50), ("g1", "", 90), ("g2", "A", 70), ("g3", "B", 10), ("g3", "C", 30), ("g3", "C", None)]
    df = spark.createDataFrame([(f"{g}/critic-reviews?page=0", c, s) for g, c, s in rows], "url string, critic string, score int")
    expected = {}
    given = [r for r in rows if r[2] is not None]
    for g, c, s in given:
        peers = [x for h, d, x in given if h == g and d != c]
        if peers:
            expected.setdefault(c, []).append((g, s, s - sum(peers) / len(peers)))
    found = {r["critic"]: r for r in RV.critic_outlet_leaning(df).collect()}
    assert set(found) == set(expected)
    for critic, own in expected.items():
        r = found[critic]
        assert (r["reviews"], r["games"]) == (len(own), len({g for g, _, _ in own}))
        assert r["mean_score"] == pytest.approx(sum(s for _, s, _ in own) / len(own))
        assert r["mean_difference"] == pytest.approx(sum(d for _, _, d in own) / len(own))


def test_hashtag_pairs_count_posts_once(spark):
    day = dt.datetime(2024, 5, 31, 12)
    texts = ["#b #a #B #é", "#a #b", "#a #a", None, "", " ".join(f"#t{k}" for k in range(60))]
    df = spark.createDataFrame([(i, day, t) for i, t in enumerate(texts)], "post_id long, datetime timestamp, original_text string")
    found = {(r["hashtag_a"], r["hashtag_b"]): r["posts"] for r in PO.hashtag_cooccurrence(df).collect()}
    expected = {("a", "b"): 2, ("a", "é"): 1, ("b", "é"): 1}
    expected |= {pair: 1 for pair in combinations(sorted(f"t{k}" for k in range(60)), 2)}
    assert found == expected


def test_keywords_of_good_and_bad_reviews(spark):
    rows = [(1, 9, "Great GREAT fun"), (1, 9, "Great GREAT fun"), (2, 8, None), (3, 2, "no fun, don't"), (4, 5, "fun"), (5, None, "fun"), (6, 0, "")]
    df = spark.createDataFrame(rows, "review_id long, score int, review string")
    found = {r["word"]: (r["good_reviews"], r["bad_reviews"], r["lean"]) for r in RV.review_keywords(df).collect()}
    assert set(found) == {"great", "fun", "no", "don", "t"}
    assert found["great"] == (1, 0, pytest.approx(log(1.5 / 1.5) - log(0.5 / 2.5)))
    assert found["fun"] == (1, 1, pytest.approx(0.0))
    assert RV.review_keywords(df.filter("review_id > 9")).count() == 0


def test_posts_lead_sales_by_a_week(spark):
    weeks = [dt.date(2024, 1, 6) + dt.timedelta(7 * k) for k in range(6)]
    volumes = [1, 3, 2, 5, 1, 4]
    posts = [
        (dt.datetime(w.year, w.month, w.day) - dt.timedelta(days=k % 7), "#XboxOne news", 0.5)
        for w, n in zip(weeks, volumes) for k in range(n)
    ]
    sales = [("Xbox One", "Global", w, 10 * n) for w, n in zip(weeks[1:], volumes)] + [("Xbox One", "Global", weeks[0], 7)]
    found = {
        (r["console"], r["lag"]): r
        for r in TR.post_sales_lag(
            spark.createDataFrame(posts, "datetime timestamp, original_text string, compound_score double"),
            spark.createDataFrame(sales, "console string, region string, date date, sales long"),
        ).collect()
    }
    assert len(found) == 34
    lead = found["Xbox One", 1]
    assert (lead["weeks"], lead["volume_correlation"], lead["mood_correlation"]) == (5, pytest.approx(1.0), None)
    assert found["Xbox One", 0]["weeks"] == 6 and found["Xbox One", 5]["volume_correlation"] is None
    assert tuple(found["Xbox Series X", 0])[2:] == (0, None, None)


def test_approximate_status_keeps_every_game(spark):
    games = spark.createDataFrame([("u1", "Drift Moon"), ("u2", "Drift Moon"), ("u3", None), ("u4", "Else")], "url string, name string")
    catalog = spark.createDataFrame([(3, "Moon Drift", None), (4, "moon drift", "Active")], "position int, game string, status string")
    matches = M.fuzzy_title_match(games.select("name"), catalog)
    found = {r["url"]: (r["match"], r["approximate_status"]) for r in M.approximate_status(games, matches).collect()}
    no = (None, "Not Included")
    assert found == {"u1": ("Moon Drift", None), "u2": ("Moon Drift", None), "u3": no, "u4": no}
