"""Scalar column expressions: dates, amounts, month bounds, hashtags and the weighted score."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from gamepulse.functions import columns as C


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_dates_in_every_layout(spark):
    raw = ["3rd Aug 19", "21st Nov 23", "29th Feb 24", "12th May 18", "02th Oct 16", "September 20, 2019",
           "Mar  25,  2022", "  2021-05-06 ", "30th Feb 20", "TBA", "4 Jul 1985", "sept 4, 2020", None]
    got = one_col(spark, raw, C.parse_date_text)
    assert got == [
        dt.date(2019, 8, 3), dt.date(2023, 11, 21), dt.date(2024, 2, 29), dt.date(2018, 5, 12), dt.date(2016, 10, 2),
        dt.date(2019, 9, 20), dt.date(2022, 3, 25), dt.date(2021, 5, 6), None, None, dt.date(1985, 7, 4), None, None,
    ]


def test_amounts(spark):
    raw = ["4.56m", " 0.10m ", "12", "N/A", "", "1,234m", "m", "0.5 m", None]
    assert one_col(spark, raw, C.parse_amount) == [4.56, 0.10, 12.0, None, None, None, None, 0.5, None]


def test_previous_month_bounds(spark):
    days = [dt.date(2022, 2, 15), dt.date(2021, 12, 31), dt.date(2020, 2, 29), dt.date(2022, 1, 1)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = [(r[0], r[1]) for r in df.select(C.previous_month_first("d"), C.previous_month_last("d")).collect()]
    assert got == [
        (dt.date(2022, 1, 1), dt.date(2022, 1, 31)),
        (dt.date(2021, 11, 1), dt.date(2021, 11, 30)),
        (dt.date(2020, 1, 1), dt.date(2020, 1, 31)),
        (dt.date(2021, 12, 1), dt.date(2021, 12, 31)),
    ]


def test_utc_date_ignores_session_zone(spark):
    ts = dt.datetime(2023, 3, 31, 23, 30, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts,)], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        assert df.select(C.utc_date("t"), C.utc_month("t")).first() == (dt.date(2023, 3, 31), dt.date(2023, 3, 1))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_extra_hashtags_keep_order_and_repeats(spark):
    # made-up post texts
    texts = ["#Xbox love #GamePass #indie #Indie #game-night #Café #ゲーム #xboxONE", None, "no tags"]
    got = one_col(spark, texts, C.extra_hashtags)
    assert got == [["gamepass", "indie", "indie", "game", "café", "ゲーム"], [], []]


@pytest.mark.parametrize(
    "side,score,count,expected",
    [
        ("user", 8.4, 1, 7.559417),
        ("user", 8.4, 50, 7.478949),
        ("user", 8.4, 97, 7.401766),
        ("user", 8.4, 3735, 8.198028),
        ("user", 0.5, 10, 0.412772),
        ("critic", 87, 1, 54.839221),
        ("critic", 87, 13, 54.496326),
        ("critic", 87, 111, 80.847491),
    ],
)
def test_weighted_score_worked_values(spark, side, score, count, expected):
    n, k = (97, 3) if side == "user" else (13, 2)
    df = spark.createDataFrame([(float(score), count)], "s double, n long")
    got = df.select(C.weighted_score("s", "n", n, k)).first()[0]
    assert got == pytest.approx(expected, abs=5e-7)


def test_normalized_title(spark):
    titles = ["Halo 3", "Forza: Horizon™", "  Gears  of   War ", "Über Café", "™"]
    assert one_col(spark, titles, C.normalized_title) == ["3 halo", "forza horizon", "gears of war", "ber caf", ""]
