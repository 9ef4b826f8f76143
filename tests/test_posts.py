"""Version pick, search, monthly cap and engagement reports, checked against plain-Python results."""

import datetime as dt

from gamepulse.operators import posts as PO

RAW = "id long, date timestamp, raw_content string, lang string, user struct<username:string,followers_count:long>, like_count long, view_count long, reply_count long, retweet_count long, landed_at timestamp"
UTC = dt.timezone.utc


def ts(*a):
    return dt.datetime(*a, tzinfo=UTC)


def test_latest_version_wins(spark):
    # made-up feed rows
    rows = [
        (1, ts(2023, 1, 5), "#xbox v1", "en", ("a", 10), 3, None, 0, 0, ts(2023, 2, 1)),
        (1, ts(2023, 1, 5), "#xbox v2", "en", ("a", 11), 9, 5, 0, 0, ts(2023, 3, 1)),
        (2, ts(2023, 1, 6), "#xbox", "en", None, 1, None, 0, 0, ts(2023, 2, 1)),
        (2, ts(2023, 1, 6), "#xbox", "en", None, 1, None, 0, 0, ts(2023, 2, 1)),
    ]
    got = {r["post_id"]: r for r in PO.project_posts(spark.createDataFrame(rows, RAW)).collect()}
    assert got[1]["original_text"] == "#xbox v2" and got[1]["likes"] == 9 and got[1]["views"] == 5
    assert got[2]["username"] is None and got[2]["followers"] is None and got[2]["views"] == 0
    refetched = {r["id"]: r for r in PO.refetched_posts(spark.createDataFrame(rows, RAW)).collect()}
    assert (refetched[1]["arrivals"], refetched[1]["distinct_versions"], refetched[1]["like_gain"]) == (2, 2, 6)
    assert (refetched[2]["arrivals"], refetched[2]["distinct_versions"], refetched[2]["like_gain"]) == (2, 1, 0)


def projected(spark, rows):
    return spark.createDataFrame(rows, "post_id long, datetime timestamp, original_text string, lang string")


def test_search_rules(spark):
    rows = [
        (1, ts(2023, 1, 1), "#XBOX rocks", "en"),
        (2, ts(2023, 1, 31, 23, 59, 59), "#xbox #GamePass", "en"),
        (3, ts(2023, 2, 1), "#xbox", "en"),
        (4, ts(2023, 1, 10), "#xbox big SALE today", "en"),
        (5, ts(2023, 1, 10), "#xbox", "es"),
        (6, ts(2023, 1, 10), None, "en"),
        (7, ts(2023, 1, 10), "#xboxone and #xbox", "en"),
        (8, ts(2023, 1, 10), "#xbox-series wholesale", "en"),
    ]
    df = projected(spark, rows)
    found = {r["post_id"] for r in PO.search_posts(df, since="2023-01-01", until="2023-02-01").collect()}
    assert found == {1, 2, 7, 8}
    both = {r["post_id"] for r in PO.search_posts(df, hashtags=("xbox", "xboxone"), mode="AND", since="2023-01-01", until="2023-02-01").collect()}
    assert both == {7}


def test_cap_equals_single_ranking(spark):
    rows = [(i, ts(2023, 1 + i % 3, 1 + i % 27, i % 24), "#xbox", "en") for i in range(300)]
    rows += [(1000 + i, ts(2023, 1, 15, 12), "#xbox", "en") for i in range(20)]  # equal timestamps
    df = projected(spark, rows)
    got = {(r["post_id"], r["month"], r["position"]) for r in PO.cap_posts_per_month(df, n=25).collect()}
    expected = set()
    by_month = {}
    for pid, t, _, _ in rows:
        by_month.setdefault(dt.date(t.year, t.month, 1), []).append((t, pid))
    for month, items in by_month.items():
        for pos, (t, pid) in enumerate(sorted(items, reverse=True)[:25], start=1):
            expected.add((pid, month, pos))
    assert got == expected


def test_engagement_reports_against_python(spark, data_dir):
    raw = spark.read.parquet(f"{data_dir}/sf0.001/raw_posts.parquet")
    posts = PO.project_posts(raw).select("username", "datetime", "likes", "views", "replies", "retweets", "followers")
    pdf = posts.toPandas()
    got = {r["username"]: (r["post_count"], r["total_likes"], r["total_retweets"], r["total_followers"]) for r in PO.user_engagement_totals(posts).collect()}
    for name, group in pdf.groupby("username", dropna=False):
        key = None if name != name else name
        followers = group["followers"].dropna()
        exp = (len(group), int(group["likes"].sum()), int(group["retweets"].sum()), int(followers.sum()) if len(followers) else None)
        assert got[key] == exp
    daily = PO.user_daily_engagement(posts)
    assert daily.groupBy().sum("post_count").first()[0] == len(pdf)


def test_author_sentiment(spark):
    rows = [("a", 0.5, "positive"), ("a", -0.5, "negative"), ("a", 0.0, "neutral"), (None, 0.2, "positive")]
    df = spark.createDataFrame(rows, "username string, compound_score double, sentiment string")
    got = {r["username"]: tuple(r)[1:] for r in PO.author_sentiment(df).collect()}
    assert got["a"][0] == 3 and abs(got["a"][1]) < 1e-12
    assert abs(got["a"][2] - 1 / 3) < 1e-12 and abs(got["a"][3] - 1 / 3) < 1e-12
    assert got[None] == (1, 0.2, 1.0, 0.0)
