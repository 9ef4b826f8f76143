"""Fetch-log triage, deciding pages and page extraction on a small made-up fetch log."""

import datetime as dt

import pandas as pd

from gamepulse.operators import pages as P

LD = '<script type="application/ld+json">{"name": "Halo", "gamePlatform": "Xbox", "datePublished": "March 2, 2017", "contentRating": "ESRB T", "genre": ["Shooter", "Action"], "publisher": [{"name": "A"}, {"name": "B"}], "aggregateRating": {"ratingValue": "87"}}</script>'
GAME_OK = f"<html><head>{LD}</head><body><div class='developer'><a>Dev</a></div></body></html>"
REVIEWS_OK = '<div class="review_content"><div class="source">S</div><div class="review_body">x</div></div>'
BANNER = '<div class="review_top review_top_l"><p>There are no critic reviews yet.</p></div>'
AD_FIRST = '<div class="review_content"><div class="ad_slot">ad</div></div><div class="review_content"><div class="source">S</div></div>'

SCHEMA = "url string, kind string, attempt int, status int, fetched_at timestamp, html string, console string, genre string, region string, page int"


def fetch_log(spark, rows):
    t = dt.datetime(2024, 1, 1)
    full = [(u, k, a, s, t, h, "xbox", None, None, 0) for u, k, a, s, h in rows]
    return spark.createDataFrame(full, SCHEMA)


def test_triage_outcomes(spark):
    rows = [
        ("g1", "game", 1, 429, None),
        ("g1", "game", 2, 200, GAME_OK),
        ("g1", "game", 2, 200, GAME_OK),  # logged twice
        ("g2", "game", 1, 404, None),
        ("g3", "game", 1, 200, "<html>no json-ld</html>"),
        ("g3", "game", 2, 500, GAME_OK),
        ("c1", "critic", 1, 200, BANNER),
        ("c2", "critic", 1, 200, AD_FIRST),
        ("c3", "critic", 1, 200, REVIEWS_OK),
        ("l1", "listing", 1, None, None),
        ("l1", "listing", 2, 429, None),
    ] + [("f1", "user", a, 429, None) for a in range(1, 9)]
    got = {r["url"]: (r["outcome"], r["attempt"], r["tries"]) for r in P.page_triage(fetch_log(spark, rows)).collect()}
    assert got == {
        "g1": ("ok", 2, 2),
        "g2": ("dead", 1, 1),
        "g3": ("ok", 2, 2),
        "c1": ("empty", 1, 1),
        "c2": ("retry", None, 1),
        "c3": ("ok", 1, 1),
        "l1": ("retry", None, 2),
        "f1": ("failed", None, 8),
    }


def test_deciding_pages_collapse_repeated_rows(spark):
    rows = [("g1", "game", 1, 429, None), ("g1", "game", 2, 200, GAME_OK), ("g1", "game", 2, 200, GAME_OK)]
    pages = P.deciding_pages(fetch_log(spark, rows), ["game"])
    assert pages.count() == 1
    meta = P.extract_game_metadata(pages).first().asDict()
    assert meta["name"] == "Halo" and meta["platform"] == "Xbox"
    assert meta["release_date"] == dt.date(2017, 3, 2)
    assert meta["maturity_rating"] == "T" and meta["genre"] == "Shooter, Action" and meta["publisher"] == "A, B"
    assert meta["meta_score"] == 87


def test_metadata_defaults(spark):
    page = '<script type="application/ld+json">{"name": "\\u00dcber", "contentRating": "", "aggregateRating": {}}</script>'
    df = spark.createDataFrame([("u", page)], "url string, html string")
    meta = P.extract_game_metadata(df).first().asDict()
    assert meta["name"] == "Über"
    assert meta["release_date"] is None and meta["maturity_rating"] == ""
    assert meta["genre"] == "" and meta["publisher"] == "" and meta["meta_score"] is None
    absent = P.extract_game_metadata(spark.createDataFrame([("u", '<script type="application/ld+json">{}</script>')], "url string, html string"))
    assert absent.first()["maturity_rating"] == "Unspecified"


def test_single_values_and_lists_give_the_same_metadata(spark):
    script = '<script type="application/ld+json">{"name": "N", "genre": %s, "publisher": %s, "gamePlatform": %s}</script>'
    forms = [
        ('["Action"]', '[{"name": "A"}]', '["PC"]'),
        ('"Action"', '{"name": "A"}', '"PC"'),
        ('["Action"]', '["A"]', '"PC"'),
        ('"Action"', '"A"', '["PC"]'),
    ]
    pages = spark.createDataFrame([(str(k), script % form) for k, form in enumerate(forms)], "url string, html string")
    found = P.extract_game_metadata(pages).select("name", "platform", "genre", "publisher").collect()
    assert [tuple(r) for r in found] == [("N", "PC", "Action", "A")] * 4
    nothing = spark.createDataFrame([("u", script % ("null", "[]", "null")), ("v", "<p></p>"), ("w", None)], "url string, html string")
    empty = P.extract_game_metadata(nothing).select("platform", "genre", "publisher").collect()
    assert [tuple(r) for r in empty] == [(None, "", "")] * 3


def test_ratings_typing(spark):
    pages = spark.createDataFrame(
        [
            ("a", '<span class="count"><a>111 reviews</a></span><div class="user">8.4</div><div class="summary"><a>86</a></div><div class="summary"><a>3735 Ratings</a></div>'),
            ("b", '<div class="user">tbd</div><div class="summary"><a>1</a></div><div class="summary"><a>1,234 Ratings</a></div>'),
            ("c", "<p>nothing</p>"),
        ],
        "url string, html string",
    )
    got = {r["url"]: tuple(r)[1:] for r in P.extract_game_ratings(pages).collect()}
    assert got == {"a": ("", 111, 8.4, 3735), "b": ("", 0, None, 0), "c": ("", 0, None, 0)}


def test_identity_falls_back_to_json_ld_together(spark):
    both = '<div class="product_title"><h1> T </h1></div><span class="platform"> P </span>' + LD
    only_heading = '<div class="product_title"><h1>T</h1></div>' + LD
    neither = "<p>x</p>"
    pages = spark.createDataFrame([("a", both), ("b", only_heading), ("c", neither)], "url string, html string")
    got = {r["url"]: (r["game"], r["platform"]) for r in P.extract_game_identity(pages).collect()}
    assert got == {"a": ("T", "P"), "b": ("Halo", "Xbox"), "c": (None, None)}


def test_pager_index(spark):
    pager = '<li class="page last_page"><a class="page_num">{}</a></li>'
    pages = spark.createDataFrame(
        [("a", "critic", pager.format("6")), ("b", "user", "<p/>"), ("c", "listing", pager.format("x"))],
        "url string, kind string, html string",
    )
    got = {r["url"]: r["last_index"] for r in P.last_page_index(pages).collect()}
    assert got == {"a": 5, "b": 0, "c": None}


def test_chart_literal_variants(spark):
    ok = "new Highcharts.StockChart({chart: {x: 1}, series: [{name: 'XS', data: [{x: 1662163200000, y: 66303}, {x: 1662768000000, y: 70385},]}, {name: \"XOne\", data: [{x: 1662163200000, y: 5}]}, ], tooltip: {formatter: function() { return this.y; }}});"
    pages = spark.createDataFrame(
        [("u1", "USA", ok), ("u2", "Japan", "<p>No chart for this region.</p>"), ("u3", "Europe", "StockChart({series: [{name: 'XS', data: [{x: oops}]}]});")],
        "url string, region string, html string",
    )
    parsed = P.parse_charts(pages)
    points = sorted(tuple(r) for r in P.chart_points_from_parsed(parsed).collect())
    assert points == [
        ("USA", "XOne", dt.date(2022, 9, 3), 5),
        ("USA", "XS", dt.date(2022, 9, 3), 66303),
        ("USA", "XS", dt.date(2022, 9, 10), 70385),
    ]
    rejects = {r["url"]: r["reason"] for r in P.chart_rejects(parsed).collect()}
    assert rejects == {"u2": "no chart series", "u3": "unreadable series"}


def test_expand_pages_and_blocklist(spark):
    seeds = spark.createDataFrame([("L", 2), ("M", 0), ("N", None)], "url string, last_index int")
    got = sorted(r["url"] for r in P.expand_pages(seeds, P.LISTING_SUFFIX).collect())
    assert got == ["L&page=0", "L&page=1", "L&page=2", "M&page=0"]
    urls = spark.createDataFrame([("a", "x"), ("b", "x"), ("a", "y")], "url string, console string")
    blocked = spark.createDataFrame([("a",), ("zz",)], "url string")
    assert [tuple(r) for r in P.drop_blocked_urls(urls, blocked).collect()] == [("b", "x")]


SALES_HTML = """
<div id="generalBody"><table><tr></tr><tr><td colspan="15"></td></tr><tr><th>Pos</th></tr>
<tr><td>1</td><td><img src="b.jpg"></td><td><a>Halo Read the review</a></td><td><img alt="XOne" src="x"></td>
<td> Pub </td><td>Dev</td><td>N/A</td><td>4.56m</td><td>NA</td><td></td><td>0.10m</td><td>0.20m</td><td>4th Jul 20</td><td>01th Jan 22</td></tr>
<tr><td>x</td><td></td><td>Gears</td><td></td></tr></table></div>
"""


def test_sales_rows_through_spark(spark):
    pages = spark.createDataFrame([("s1", "Shooter", "XOne", 1, SALES_HTML)], "url string, genre string, console string, page int, html string")
    got = [r.asDict() for r in P.extract_sales_rows(pages).orderBy("row").collect()]
    assert len(got) == 2
    first, second = got
    assert (first["row"], first["rank"], first["game"], first["console"], first["genre"]) == (0, 1, "Halo", "XOne", "Shooter")
    assert first["gamex"] is None and first["publisher"] == "Pub"
    assert (first["total_shipped"], first["total_sales"], first["na_sales"], first["eu_sales"]) == (None, "4.56m", None, None)
    assert (first["release_date"], first["last_update"]) == ("4th Jul 20", "01th Jan 22")
    assert second["rank"] is None and second["game"] == "Gears" and second["console"] is None and second["publisher"] is None


REVIEW_PAGE = (
    '<div class="product_title"><h1> Halo </h1></div><span class="platform">Xbox</span>'
    '<div class="review_content"><div class="source"><a href="https://r.invalid/1">Pixel</a></div>'
    '<div class="date">Mar  25, 2022</div><div class="metascore_w">NR</div><div class="review_body"> ok </div></div>'
    '<div class="review_content"><div class="source">Other</div><div class="date">soon</div>'
    '<div class="metascore_w">90</div><div class="review_body">x</div></div>'
)


def test_critic_reviews_through_spark(spark):
    pages = spark.createDataFrame([("c1", "xbox", REVIEW_PAGE)], "url string, console string, html string")
    got = [r.asDict() for r in P.extract_critic_reviews(pages).orderBy("position").collect()]
    assert [(r["position"], r["game"], r["platform"], r["critic"], r["score"]) for r in got] == [
        (0, "Halo", "Xbox", "Pixel", None),
        (1, "Halo", "Xbox", "Other", 90),
    ]
    assert got[0]["date"] == dt.date(2022, 3, 25) and got[1]["date"] is None
    assert got[0]["review_source"] == "https://r.invalid/1" and got[0]["review"] == "ok"


def test_the_page_pass_hands_on_a_few_pages_at_a_time(spark, monkeypatch):
    pages = spark.createDataFrame([], "url string, html string")
    monkeypatch.setattr(type(pages), "mapInPandas", lambda self, run, schema: run)
    n = 2 * P.PAGES_AT_ONCE + 1
    batch = pd.DataFrame({"url": [str(k) for k in range(n)], "html": [f"<div class='developer'><a>{k}</a></div>" for k in range(n)]})
    parts = list(P.page_pass(pages, ("game",))(iter([batch])))
    assert max(map(len, parts)) == P.PAGES_AT_ONCE
    read = pd.concat(parts)
    assert read["url"].tolist() == read["developer_text"].tolist() == batch["url"].tolist()


def test_the_page_pass_frees_pages_that_spark_holds_on_to(spark, monkeypatch):
    pages, sent = spark.createDataFrame([], "url string, html string"), []
    monkeypatch.setattr(type(pages), "mapInPandas", lambda self, run, schema: sent.append(self.schema["html"].dataType.simpleString()) or run)
    batch = pd.DataFrame({"url": ["a", "b"], "html": ["<div class='developer'><a>\u00dcber \U0001f3ae</a></div>".encode(), None]})
    (read,) = P.page_pass(pages, ("game",))(iter([batch]))
    assert read["developer_text"].tolist() == ["\u00dcber \U0001f3ae", None]
    assert batch["html"].isna().all() and sent == ["binary"]
