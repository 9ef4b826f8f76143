"""Properties: results do not depend on partitioning; lookups never drop or multiply rows."""

import pytest

from gamepulse import jobs
from gamepulse.operators import matching as M


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.mark.parametrize("name", ["developer_ranking", "top_hashtags", "cap_posts_per_month", "page_triage", "weighted_score_sensitivity"])
def test_results_do_not_depend_on_shuffle_partitions(spark, data_dir, name):
    base = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = rows(getattr(jobs, name)(spark, base))
        spark.conf.set("spark.sql.shuffle.partitions", "7")
        seven = rows(getattr(jobs, name)(spark, base))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert one == seven


def test_status_lookup_keeps_one_row_per_game(spark, data_dir):
    base = f"{data_dir}/sf0.01"
    names = jobs.extract_game_metadata(spark, base).select("url", "name")
    # a catalog with every title twice, statuses differing, plus the real one
    catalog = jobs.read_catalog(spark, base)
    doubled = catalog.unionByName(catalog.selectExpr("position + 100000 AS position", "game", "'Removed' AS status"))
    assert M.subscription_status(names, doubled).count() == names.count()


def test_empty_catalog_matches_nothing(spark):
    names = spark.createDataFrame([("Halo",), (None,)], "name string")
    empty = spark.createDataFrame([], "position long, game string, status string")
    got = [tuple(r) for r in M.fuzzy_title_match(names, empty).collect()]
    assert got == [("Halo", None, None, None, "Not Included")]


@pytest.mark.parametrize("name", ["previous_month_bounds", "cap_posts_per_month", "user_daily_engagement", "chart_points"])
def test_results_do_not_depend_on_session_time_zone(spark, data_dir, name):
    base = f"{data_dir}/sf0.001"
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = getattr(jobs, name)(spark, base)
        utc_rows = rows(utc.select([c for c in utc.columns if c not in ("datetime",)]))
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        other = getattr(jobs, name)(spark, base)
        other_rows = rows(other.select([c for c in other.columns if c not in ("datetime",)]))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc_rows == other_rows
