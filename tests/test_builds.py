"""Builds that write: reruns on one target, and a fetch log without pages."""

import pytest

from gamepulse import jobs
from gamepulse.session import work_dir
from gamepulse.sources.tables import RAW_TABLES, read_table, table_path


def test_games_from_no_pages_replace_the_stored_ones(spark, data_dir):
    raw, target, empty = f"{data_dir}/sf0.001", work_dir(spark, "tables"), work_dir(spark, "no_pages")
    first = jobs.build_games(spark, raw, target)
    rows = sorted(r["url"] for r in first.collect())
    assert rows and sorted(r["url"] for r in jobs.build_games(spark, raw, target).collect()) == rows
    for name in ("page_fetches", "blocked_urls", "catalog_lines"):
        read_table(spark, raw, name).limit(0).write.parquet(table_path(empty, name))
    none = jobs.build_games(spark, empty, target)
    assert none.dtypes == first.dtypes and none.count() == 0


@pytest.fixture(scope="module")
def nothing(spark, data_dir):
    """The raw tables without any rows."""
    empty = work_dir(spark, "no_rows")
    for name in RAW_TABLES:
        read_table(spark, f"{data_dir}/sf0.001", name).limit(0).write.parquet(table_path(empty, name))
    return empty


@pytest.mark.parametrize(
    "name", ["build_game_url_lists", "load_new_post_months", "union_shards", "review_score_model", "merge_post_landings", "console_month_dashboard"]
)
def test_jobs_without_any_input_give_typed_empty_tables(spark, nothing, name):
    found = getattr(jobs, name)(spark, nothing)
    assert found.count() == 0 and "void" not in dict(found.dtypes).values()
