"""Rating and post reports recomputed in plain Python from the same input rows."""

import math
from collections import defaultdict

import pytest

from gamepulse import jobs
from gamepulse.operators import posts as PO
from gamepulse.operators import ratings as R


@pytest.fixture(scope="module")
def games(spark, data_dir):
    df = jobs._games(spark, f"{data_dir}/sf0.01").cache()
    yield df
    df.unpersist()


def mean(values):
    values = [v for v in values if v is not None]
    return sum(values) / len(values) if values else None


def close(a, b):
    if a is None or b is None:
        return a is b
    return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)


def compare(got: dict, expected: dict):
    assert set(got) == set(expected)
    for key, values in expected.items():
        assert all(close(x, y) if isinstance(y, float) or y is None else x == y for x, y in zip(got[key], values)), key


def test_genre_and_publisher_stats(games):
    rows = [r.asDict() for r in games.collect()]
    by_genre, by_pub = defaultdict(list), defaultdict(list)
    for r in rows:
        if r["genre"] is not None:
            for piece in r["genre"].split(","):
                by_genre[piece.strip(" ")].append(r)
        if r["publisher"] is not None:
            for piece in r["publisher"].split(", "):
                by_pub[piece.strip(" ")].append(r)
    expected = {g: (mean([x["meta_score"] for x in rs]), mean([x["user_score"] for x in rs]), len(rs)) for g, rs in by_genre.items()}
    compare({r["genre"]: tuple(r)[1:] for r in R.genre_stats(games).collect()}, expected)
    expected = {
        p: (len(rs), mean([x["meta_score"] for x in rs]), mean([x["user_score"] for x in rs]),
            sum(1 for x in rs if x["subscription_status"] == "Active"))
        for p, rs in by_pub.items()
    }
    compare({r["publisher"]: tuple(r)[1:] for r in R.publisher_stats(games).collect()}, expected)


def test_year_reports_and_coverage(games):
    rows = [r.asDict() for r in games.collect()]
    years = defaultdict(list)
    for r in rows:
        years[r["release_date"].year if r["release_date"] else None].append(r)
    compare({r["year"]: (r["game_count"],) for r in R.releases_per_year(games).collect()}, {y: (len(rs),) for y, rs in years.items()})
    expected = {y: (mean([x["meta_score"] for x in rs]), mean([x["user_score"] for x in rs])) for y, rs in years.items() if y is not None}
    compare({r["year"]: tuple(r)[1:] for r in R.yearly_performance(games).collect()}, expected)
    consoles = defaultdict(list)
    for r in rows:
        consoles[r["console"]].append(r)
    expected = {
        c: (
            len(rs),
            sum(1 for x in rs if x["subscription_status"] == "Active"),
            sum(1 for x in rs if x["subscription_status"] != "Not Included"),
            mean([x["meta_score"] for x in rs if x["subscription_status"] == "Active"]),
            mean([x["meta_score"] for x in rs if x["subscription_status"] != "Active"]),
        )
        for c, rs in consoles.items()
    }
    compare({r["console"]: tuple(r)[1:] for r in R.catalog_coverage(games).collect()}, expected)


def test_developer_reports(games):
    scores = [r.asDict() for r in R.weighted_scores(games).collect()]
    devs = defaultdict(list)
    for r in scores:
        devs[r["developer"]].append(r)
    stats = {d: (sum(1 for x in rs if x["name"] is not None), mean([x["user_score_weighted"] for x in rs]), mean([x["critic_score_weighted"] for x in rs])) for d, rs in devs.items()}
    compare({r["developer"]: tuple(r)[1:] for r in R.developer_stats(R.weighted_scores(games)).collect()}, stats)
    most = max(v[0] for v in stats.values())
    ranking = R.developer_ranking(R.developer_stats(R.weighted_scores(games))).collect()
    ranks = [r["developer_user_rank"] for r in ranking]
    assert ranks == sorted(ranks, reverse=True)
    for r in ranking:
        n, u, c = stats[r["developer"]]
        assert close(r["developer_user_rank"], 0.7 * u + 0.3 * n / most)
        assert close(r["developer_critic_rank"], 0.7 * c + 0.3 * n / most)


def test_top_hashtags_against_python(spark, data_dir):
    posts = PO.project_posts(spark.read.parquet(f"{data_dir}/sf0.001/raw_posts.parquet"))
    tagged = PO.extra_hashtags(posts)
    counts = defaultdict(int)
    for r in tagged.collect():
        for t in r["extra_hashtags"]:
            counts[t] += 1
    got = [(r["hashtag"], r["frequency"]) for r in PO.top_hashtags(tagged).collect()]
    assert got == sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))
