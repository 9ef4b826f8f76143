"""Sales grid, page selection, cleaning, and the hardware pivot with its residual region."""

import datetime as dt


RAW = "url string, row int, page int, rank int, gamex string, game string, console string, publisher string, developer string, total_shipped string, total_sales string, na_sales string, eu_sales string, japan_sales string, other_sales string, release_date string, last_update string, genre string"


def points(spark, rows):
    return spark.createDataFrame(rows, "region string, console string, date date, sales long")


def test_global_rank_matches_single_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from gamepulse.operators.ratings import global_rank

    rows = [(g, f"u{i:03d}", float((i * 37) % 11)) for g in (1, 2, 3) for i in range(40)]
    df = spark.createDataFrame(rows, "g int, url string, v double").repartition(5)
    got = global_rank(df, "g", [F.desc("v"), F.asc("url")])
    w = Window.partitionBy("g").orderBy(F.desc("v"), F.asc("url"))
    expected = df.withColumn("rank", F.row_number().over(w).cast("int"))
    assert sorted(tuple(r) for r in got.select("g", "url", "rank").collect()) == sorted(
        tuple(r) for r in expected.select("g", "url", "rank").collect()
    )
