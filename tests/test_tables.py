"""Stored tables: runs side by side, emptied parts, differing shards, landings and the monthly refresh."""

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamepulse import jobs
from gamepulse.__main__ import settings
from gamepulse.operators import pages as P
from gamepulse.operators import reviews as RV
from gamepulse.operators import trends as TR
from gamepulse.plans import games as G
from gamepulse.session import work_dir
from gamepulse.sources import sinks as SK
from gamepulse.sources.tables import read_table, table_path


def rows(df, *columns):
    return sorted((tuple(r) for r in (df.select(*columns) if columns else df).collect()), key=repr)


# ---------------------------------------------------------------- parts


def test_runs_side_by_side_keep_each_others_parts(spark):
    table = work_dir(spark, "test/side") + "/t"
    frame = lambda console, value: spark.createDataFrame([(console, value)] * 3, "console string, v int").repartition(3)
    SK.replace_parts(frame("a", 1).unionByName(frame("b", 1)).unionByName(frame("c", 1)), table, "console")
    for turn in range(2, 5):
        with ThreadPoolExecutor(2) as pool:
            for run in [pool.submit(SK.replace_parts, frame(c, turn), table, "console", [c]) for c in "ab"]:
                run.result()
        assert rows(SK.read_parts(spark, table), "console", "v") == [("a", turn)] * 3 + [("b", turn)] * 3 + [("c", 1)] * 3


def test_a_console_that_lost_its_links_has_an_empty_list(spark):
    path = work_dir(spark, "test/lists") + "/lists"
    urls = spark.createDataFrame([("a", "u1"), ("b", "u2")], "console string, url string")
    SK.write_url_lists(urls, path)
    SK.write_url_lists(urls.filter("console = 'b'"), path, ["a", "b"])
    assert rows(SK.read_url_lists(spark, path)) == [("b", "u2")]
    SK.write_url_lists(urls.limit(0), path, ["a", "b"])
    assert rows(SK.read_url_lists(spark, path)) == []


def test_shards_with_other_columns_and_types_load_as_one_table(spark):
    root = work_dir(spark, "test/shards")
    spark.createDataFrame([(1, 5, "x")], "id int, score int, note string").write.parquet(f"{root}/a")
    spark.createDataFrame([(2, 2**40), (2, 2**40)], "id int, score long").write.parquet(f"{root}/b")
    spark.createDataFrame([(0.5, 3)], "score double, id int").write.parquet(f"{root}/c")
    spark.createDataFrame([], "id int, score int, note string").write.parquet(f"{root}/d")
    table = SK.load_snapshot(spark, root, f"{root}/_table")
    assert table.dtypes == [("id", "int"), ("score", "double"), ("note", "string")]
    assert rows(table) == [(1, 5.0, "x"), (2, float(2**40), None), (2, float(2**40), None), (3, 0.5, None)]
    with pytest.raises(ValueError):  # a folder without shards
        SK.load_snapshot(spark, f"{root}/a", f"{root}/_table")
    assert SK.read_current(spark, f"{root}/_table").count() == 4


# ---------------------------------------------------------------- pages


def test_banners_are_found_at_any_depth(spark):
    tag = "<div class='review_top review_top_l'>"
    text = P.NO_USER_REVIEWS
    cases = [
        (f"{tag}{'<div>' * 7}{text}{'</div>' * 8}", True), (f"{tag}<div><div></div></div><div></div>{text}</div>", True),
        (f"{tag}<div>x</div></div><div>{text}</div>", False), (f"{tag}<p>{text}", True), (f"<div>{text}</div>", False), ("", False),
    ]
    pages = spark.createDataFrame([(k, html) for k, (html, _) in enumerate(cases)], "k int, html string")
    found = pages.select("k", F.coalesce(P.banner_content(F.col("html")).contains(text), F.lit(False))).collect()
    assert dict(map(tuple, found)) == {k: held for k, (_, held) in enumerate(cases)}


def test_url_bitmaps_keep_every_wanted_page_and_few_others(spark):
    pages = spark.range(20_000).select(F.concat(F.lit("u"), "id").alias("url"), "id")
    wanted = pages.filter("id % 100 = 7").select("url")
    for bits, most in ((P.URL_BITS, 201), (1 << 16, 400)):
        kept = {r["id"] for r in P.likely_pages(pages, wanted, bits=bits).collect()}
        assert {k for k in range(20_000) if k % 100 == 7} <= kept and len(kept) <= most
    assert P.likely_pages(pages, wanted.limit(0)).count() == 0


def test_one_console_is_refreshed_alone(spark, data_dir):
    raw, target = f"{data_dir}/sf0.001", work_dir(spark, "test/console")
    everything = rows(jobs.build_games(spark, raw, target))
    rejects = lambda: rows(SK.read_parts(spark, f"{target}/games_rejects"), "url", "console", "outcome")
    before = rejects()
    consoles = SK.stored_parts(spark, f"{target}/games")
    assert rows(jobs.build_games(spark, raw, target, consoles[0])) == everything
    assert rejects() == before


def test_consoles_share_one_pass_over_their_pages(spark, data_dir, monkeypatch):
    raw, passes, judged = f"{data_dir}/sf0.001", [], P.judged_records
    monkeypatch.setattr(P, "judged_records", lambda fetches, kinds, parts: passes.append(*kinds) or judged(fetches, kinds, parts))
    jobs.monthly_refresh(spark, raw, work_dir(spark, "test/shared"), consoles=("xboxone", "xbox"))
    assert sorted(passes) == ["critic", "game", "user"]


def test_shared_pages_give_the_tables_and_rejects_of_each_console(spark, data_dir):
    odd, raw = work_dir(spark, "test/odd"), f"{data_dir}/sf0.001"
    log = read_table(spark, raw, "page_fetches")
    # made up for the test: repeated log rows, pages without html or status, and some that were never fetched
    kept = log.filter((F.col("kind") == "listing") | (F.crc32("url") % 7 > 0))
    lost = F.crc32("url") % 5 == 0
    page = F.col("kind") != "listing"
    changed = kept.withColumns({"html": F.when(~(page & lost), F.col("html")), "status": F.when(~(page & (F.crc32("url") % 11 == 0)), F.col("status"))})
    changed.unionByName(changed.filter(F.crc32("url") % 2 == 0)).write.parquet(table_path(odd, "page_fetches"))
    for name in ("blocked_urls", "catalog_lines"):
        read_table(spark, raw, name).write.parquet(table_path(odd, name))
    fetches, listed = read_table(spark, odd, "page_fetches"), jobs._listed(spark, odd)
    builds = {"game": (jobs.build_games, "games"), "critic": (jobs.build_critic_reviews, "critic_reviews"), "user": (jobs.build_user_reviews, "user_reviews")}
    for kind, (build, name) in builds.items():
        pages = G.pages_by_console(fetches, listed, kind)
        apart, shared = work_dir(spark, "test/apart"), work_dir(spark, "test/shared")
        found = rows(build(spark, odd, apart, "xboxone", listed))
        assert found and rows(build(spark, odd, shared, "xboxone", listed, pages)) == found
        rejects = [rows(SK.read_parts(spark, f"{out}/{name}_rejects"), "url", "console", "outcome") for out in (apart, shared)]
        assert rejects[0] and rejects[0] == rejects[1]


def test_monthly_refresh_reports_its_changes_and_repeats_without_any(spark, data_dir):
    raw, target, earlier = f"{data_dir}/sf0.001", work_dir(spark, "test/monthly"), work_dir(spark, "test/earlier")
    early = F.col("fetched_at") < F.lit("2024-07-01T00:00:00Z").cast("timestamp")
    read_table(spark, raw, "page_fetches").filter(early).write.parquet(table_path(earlier, "page_fetches"))
    for name in ("blocked_urls", "catalog_lines"):
        read_table(spark, raw, name).write.parquet(table_path(earlier, name))
    jobs.monthly_refresh(spark, earlier, target)
    for report in (jobs.monthly_refresh(spark, raw, target), jobs.monthly_refresh(spark, raw, target)):
        found = report.collect()
        assert found and all(r["rows_after"] == r["rows_before"] + r["added"] - r["removed"] for r in found)
    assert all(r["added"] == r["removed"] == r["changed"] == 0 for r in found)
    whole = jobs.build_user_reviews(spark, raw)
    kept = SK.read_parts(spark, f"{target}/user_reviews").select(*whole.columns)
    assert rows(kept) == rows(whole.filter(F.col("console").isin(list(jobs.CONSOLES))))


def test_tables_are_compared_row_by_row(spark):
    schema = "console string, k int, v double"
    before = spark.createDataFrame([("a", 1, 1.0), ("a", 2, None), ("a", 3, 1.0), (None, 1, 1.0)], schema)
    after = spark.createDataFrame([("a", 1, 2.0), ("a", 2, None), ("a", 4, 1.0), (None, 1, None), ("b", 1, 1.0)], schema)
    assert rows(SK.compare_tables(before, after, "console", ("k",))) == sorted([("a", 3, 3, 1, 1, 1), (None, 1, 1, 0, 0, 1), ("b", 0, 1, 1, 0, 0)], key=repr)


# ---------------------------------------------------------------- landings


# ---------------------------------------------------------------- reports


def test_fair_scores_solve_the_penalised_squares(spark):
    chosen = np.random.default_rng(4)
    made = [(int(g), f"c{c}", int(s)) for g, c, s in zip(chosen.integers(0, 12, 150), chosen.integers(0, 9, 150), chosen.integers(20, 100, 150))]
    made += [(50, None, 70), (50, "", 10), (51, "only here", 90)]
    frame = spark.createDataFrame([(f"g{g}/critic-reviews?page={k % 3}", c, s) for k, (g, c, s) in enumerate(made)] + [("g0/critic-reviews?page=0", "c1", None)], "url string, critic string, score int")
    games, critics = sorted({g for g, _, _ in made}), sorted({str(c) for _, c, _ in made})
    mean = sum(s for _, _, s in made) / len(made)
    size = len(games) + len(critics)
    squares, right = 5 * np.eye(size), np.zeros(size)
    for g, c, s in made:
        at = np.zeros(size)
        at[[games.index(g), len(games) + critics.index(str(c))]] = 1
        squares += np.outer(at, at)
        right += at * (s - mean)
    effects = np.linalg.solve(squares, right)
    found = {r["game_url"]: r for r in RV.fair_game_scores(frame).collect()}
    assert len(found) == len(games)
    for k, g in enumerate(games):
        own = [s for h, _, s in made if h == g]
        assert (found[f"g{g}"]["reviews"], found[f"g{g}"]["mean_score"]) == (len(own), pytest.approx(sum(own) / len(own)))
        assert found[f"g{g}"]["fair_score"] == pytest.approx(mean + effects[k], rel=1e-4)
    assert RV.fair_game_scores(frame.limit(0)).count() == 0


def test_dashboard_counts_each_input_once(spark):
    day = dt.date(2024, 5, 3)
    hardware = spark.createDataFrame([("Global", "Xbox One", day, 5), ("Global", "Xbox One", day, 6), ("USA", "Xbox One", day, 99)], "region string, console string, date date, sales long")
    games = spark.createDataFrame([("xboxone", day), ("xbox", None)], "console string, release_date date")
    reviews = spark.createDataFrame([("xboxone", day, 80), ("xboxone", day, None), ("xbox", day, 7)], "console string, date date, score int")
    text = "#XboxOne #xboxseriess"
    posts = spark.createDataFrame([(dt.datetime(2024, 5, 9), text, 0.5), (dt.datetime(2024, 6, 9), "#xbox", 0.1)], "datetime timestamp, original_text string, compound_score double")
    month = dt.date(2024, 5, 1)
    assert rows(TR.console_months(hardware, games, reviews, reviews.limit(0), posts)) == sorted([
        ("Xbox", month, 0, 0, 1, 7.0, 0, None, 0, None), ("Xbox One", month, 11, 1, 2, 80.0, 0, None, 1, 0.5),
        ("Xbox Series X", month, 0, 0, 0, None, 0, None, 1, 0.5),
    ], key=repr)


def test_a_constant_mood_has_no_correlation(spark):
    weeks = [dt.date(2024, 1, 7) + dt.timedelta(days=7 * k) for k in range(9)]
    hardware = spark.createDataFrame([("Global", "Xbox One", w, 10 * k * k) for k, w in enumerate(weeks)], "region string, console string, date date, sales long")
    posts = [(dt.datetime(w.year, w.month, w.day, 9), "#xboxone", 0.1) for k, w in enumerate(weeks) for _ in range(k + 1)]
    lag = TR.post_sales_lag(spark.createDataFrame(posts, "datetime timestamp, original_text string, compound_score double"), hardware)
    now = lag.filter("console = 'Xbox One' and lag = 0").first()
    assert now["weeks"] == 9 and now["mood_correlation"] is None and now["volume_correlation"] > 0.9


def test_settings_are_typed_like_their_defaults():
    found = settings(jobs.monthly_refresh, ["target=/t", "consoles=xbox,xboxone", "approximate=true", "threshold=90"])
    assert found["target"] == "/t" and found["consoles"] == ["xbox", "xboxone"] and found["approximate"] is True and found["threshold"] == 90
    with pytest.raises(ValueError):
        settings(jobs.page_triage, ["console=xbox"])
