"""Physical plans: Python runs only in page passes and the fuzzy scorer; scans prune and push filters."""

import pytest

from gamepulse import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "name",
    ["page_triage", "project_posts", "clean_post_text", "valence_scores", "polarity_scores", "backfill_post_months",
     "user_daily_engagement", "refetched_posts", "chart_points", "build_hardware_sales", "read_catalog"],
)
def test_no_python_in_jvm_only_queries(spark, data_dir, name):
    if name in ("backfill_post_months", "build_hardware_sales"):
        df = getattr(jobs, "_backfill" if name == "backfill_post_months" else "_hardware")(spark, f"{data_dir}/sf0.001")
    else:
        df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = plan_of(df)
    assert not any(node in plan for node in PYTHON_NODES), plan


def test_flagship_uses_only_the_page_pass(spark, data_dir):
    plan = plan_of(jobs.developer_stats(spark, f"{data_dir}/sf0.001"))
    assert "MapInPandas" in plan
    assert not any(node in plan for node in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF"))
    # the ranking reads the stored statistics, so no page is parsed again
    ranking = plan_of(jobs.developer_ranking(spark, f"{data_dir}/sf0.001"))
    assert not any(node in ranking for node in PYTHON_NODES)


@pytest.mark.parametrize("name", ["weighted_scores", "extract_critic_reviews", "extract_sales_rows", "extract_game_metadata"])
def test_html_is_read_before_any_shuffle(spark, data_dir, name):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
        nodes = df._jdf.queryExecution().executedPlan().toString().splitlines()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    exchanges = [i for i, node in enumerate(nodes) if "Exchange" in node]
    assert exchanges
    # what enters an exchange is the output of the node below it
    assert not any("html#" in nodes[i + 1].split("Condition")[0] and "FileScan" not in nodes[i + 1] for i in exchanges)


def test_scans_prune_columns_and_push_kind_filter(spark, data_dir):
    plan = plan_of(jobs.page_triage(spark, f"{data_dir}/sf0.001"))
    assert "fetched_at" not in plan and "region" not in plan
    games_plan = plan_of(jobs.extract_game_metadata(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters" in games_plan and "EqualTo(kind,game)" in games_plan


def test_post_version_pick_limits_before_the_shuffle(spark, data_dir):
    plan = plan_of(jobs.project_posts(spark, f"{data_dir}/sf0.001"))
    assert "WindowGroupLimit" in plan and "Partial" in plan
