"""Small hand-made inputs whose expected rows are written out."""

import datetime as dt

from pyspark.sql import functions as F
from gamepulse.operators import pages as P
from gamepulse.operators import posts as PO
from gamepulse.operators.components import components
from gamepulse.sources import catalog as CAT
from gamepulse.sources import sinks as SK
from gamepulse.session import work_dir


def test_catalog_keeps_empty_first_field_and_blank_lines(spark):
    lines = ["Export", "Game,Status", ",Active", "Moon Drift,", "", " ", '"A, B",Removed']
    df = spark.createDataFrame(list(enumerate(lines, 1)), "line_no long, line string")
    rows = [tuple(r) for r in CAT.read_catalog(df).orderBy("position").collect()]
    assert rows == [(3, None, "Active"), (4, "Moon Drift", None), (6, " ", None), (7, "A, B", "Removed")]


def test_banner_with_inner_divs_means_empty(spark):
    html = '<div class="review_top review_top_l"><div><div>News</div></div><p>There are no user reviews yet</p></div>'
    late = '<div class="review_top review_top_l"><div>x</div></div><p>There are no user reviews yet</p>'
    df = spark.createDataFrame(
        [("a", "user", 1, 200, html), ("b", "user", 1, 200, late)], "url string, kind string, attempt int, status int, html string"
    )
    assert {r["url"]: r["verdict"] for r in P.classify_attempts(df).collect()} == {"a": "empty", "b": "retry"}


def test_chart_series_with_name_after_data(spark):
    html = "new StockChart({series: [{data: [{x: 86400000, y: 7}], name: 'XS'}, {name: 'XB', data: []}], tooltip: {a: [1]}})"
    df = spark.createDataFrame([("u", "USA", html)], "url string, region string, html string")
    points = P.chart_points_from_parsed(P.parse_charts(df)).collect()
    assert [tuple(p) for p in points] == [("USA", "XS", dt.date(1970, 1, 2), 7)]


def test_refetches_a_microsecond_apart_are_two_versions(spark):
    first = dt.datetime(2024, 2, 1, 0, 0, 0, 1)
    rows = [(1, first, 5), (1, first, 5), (1, first + dt.timedelta(microseconds=1), 9)]
    df = spark.createDataFrame(rows, "id long, landed_at timestamp, like_count long")
    row = PO.refetched_posts(df).first()
    assert (row["arrivals"], row["distinct_versions"], row["like_gain"]) == (3, 2, 4)


def test_components_follow_long_chains(spark):
    links = [(k, k + 1) for k in range(300)] + [(1000, 1001), (1001, 1001), (None, 5)]
    found = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 0 for k in range(1, 301)} | {1001: 1000}


def test_interrupted_replacement_leaves_the_previous_version(spark, monkeypatch):
    table = work_dir(spark, "replacement")
    SK.replace_table(spark.range(3), table)
    with monkeypatch.context() as stop:
        stop.setattr(SK, "_write_pointer", lambda *_: (_ for _ in ()).throw(IOError("stopped")))
        try:
            SK.replace_table(spark.range(5), table)
        except IOError:
            pass
    assert SK.read_current(spark, table).count() == 3
    SK.replace_table(spark.range(5).filter(F.col("id") < 0), table)
    assert SK.read_current(spark, table).count() == 0
