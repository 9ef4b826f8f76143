"""Writers: partition-scoped reruns, atomic snapshot replacement, month appends and URL lists."""

import datetime as dt
import os

from gamepulse import session as S
from gamepulse.sources import sinks as SK


def test_shards_replace_only_their_partition(spark):
    root = S.work_dir(spark, "test_shards")
    SK.write_shards(spark.createDataFrame([("a", 1), ("b", 2)], "console string, v int"), f"{root}/t", "console")
    SK.write_shards(spark.createDataFrame([("a", 10)], "console string, v int"), f"{root}/t", "console")
    got = sorted(tuple(r) for r in spark.read.parquet(f"{root}/t").select("console", "v").collect())
    assert got == [("a", 10), ("b", 2)]


def test_replace_table_keeps_one_current_version(spark):
    root = S.work_dir(spark, "test_snapshot")
    SK.replace_table(spark.createDataFrame([(1,)], "v int"), f"{root}/t")
    first = SK.current_version_path(spark, f"{root}/t")
    SK.replace_table(spark.createDataFrame([(2,), (3,)], "v int"), f"{root}/t")
    assert SK.current_version_path(spark, f"{root}/t") != first
    assert sorted(r[0] for r in SK.read_current(spark, f"{root}/t").collect()) == [2, 3]
    # the earlier version stays readable until its readers are done
    assert spark.read.parquet(first).count() == 1


def test_load_new_months_is_idempotent(spark):
    root = S.work_dir(spark, "test_months")
    m1, m2 = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    first = spark.createDataFrame([(m1, 1), (m1, 2)], "month date, post_id long")
    SK.load_new_months(first, f"{root}/posts")
    later = spark.createDataFrame([(m1, 99), (m2, 3)], "month date, post_id long")
    SK.load_new_months(later, f"{root}/posts")
    stored = SK.load_new_months(later, f"{root}/posts")
    assert sorted((r["month"], r["post_id"]) for r in stored.collect()) == [(m1, 1), (m1, 2), (m2, 3)]


def test_url_lists_round_trip(spark):
    root = S.work_dir(spark, "test_lists")
    urls = spark.createDataFrame([("xbox", "https://a.invalid/1"), ("xbox", "https://a.invalid/1"), ("xboxone", "https://a.invalid/2")], "console string, url string")
    SK.write_url_lists(urls, f"{root}/lists")
    got = sorted(tuple(r) for r in SK.read_url_lists(spark, f"{root}/lists").collect())
    assert got == [("xbox", "https://a.invalid/1"), ("xbox", "https://a.invalid/1"), ("xboxone", "https://a.invalid/2")]
    path = S.local_path(f"{root}/lists")
    assert {"console=xbox", "console=xboxone"} <= set(os.listdir(path))


def test_union_shards_keeps_repeats_and_tags(spark):
    a = spark.createDataFrame([(1, "x"), (1, "x")], "id int, v string")
    b = spark.createDataFrame([(2,)], "id int")
    got = sorted((tuple(r) for r in SK.union_shards({"2023-01": a, "2023-02": b}, tag="shard").collect()), key=repr)
    assert got == [(1, "x", "2023-01"), (1, "x", "2023-01"), (2, None, "2023-02")]


def test_parts_are_replaced_together_and_may_become_empty(spark):
    table = S.work_dir(spark, "test_parts") + "/t"
    SK.replace_parts(spark.createDataFrame([("a b", 1), ("c=d", 2), ("e", 3)], "console string, v int"), table, "console")
    after = SK.replace_parts(spark.createDataFrame([("a b", 10), ("f", 4)], "console string, v int"), table, "console", ["a b", "c=d"])
    assert sorted(tuple(r) for r in after.collect()) == [("a b", 10), ("e", 3), ("f", 4)]
    assert sorted(SK.stored_parts(spark, table)) == ["a b", "c=d", "e", "f"]  # an emptied part stays
    none = spark.createDataFrame([], "console string, v int")
    assert SK.replace_parts(none, table, "console", SK.stored_parts(spark, table)).schema == none.schema
    assert SK.read_parts(spark, table).count() == 0


def test_months_without_posts_lose_their_old_rows(spark):
    table = S.work_dir(spark, "test_month_parts") + "/t"
    m1, m2 = dt.date(2023, 1, 1), dt.date(2023, 2, 1)
    SK.replace_parts(spark.createDataFrame([(m1, 1), (m2, 2)], "month date, id long"), table, "month", [m1, m2])
    SK.replace_parts(spark.createDataFrame([(m2, 3)], "month date, id long"), table, "month", [m1, m2])
    assert [tuple(r) for r in SK.read_parts(spark, table, "month date, id long").collect()] == [(m2, 3)]
