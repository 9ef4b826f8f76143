"""Rating reports over the games table.

All reports are one aggregation keyed on a small domain (developer, genre,
publisher, year, console): Spark plans a map-side partial aggregate, so the
shuffle carries one partial row per key and task, not one row per game.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions import columns as C
from gamepulse.sources.storage import stored

# Saturation count N and weight k of each side of the weighted score.
USER_SATURATION, USER_WEIGHT = 97, 3
CRITIC_SATURATION, CRITIC_WEIGHT = 13, 2
# Share of the developer rank taken by the mean weighted score; the rest is relative catalogue size.
RANK_SCORE_SHARE = 0.7


def rated_games(games: DataFrame) -> DataFrame:
    """Games with both scores and both counts, the input of every weighted report."""
    return games.filter(
        F.col("user_score").isNotNull()
        & F.col("meta_score").isNotNull()
        & (F.col("user_rating_count") > 0)
        & (F.col("critic_reviews_count") > 0)
    )


def weighted_scores(games: DataFrame) -> DataFrame:
    """Count-weighted user and critic scores of the rated games."""
    return rated_games(games).select(
        "url",
        "name",
        "platform",
        "developer",
        "subscription_status",
        C.weighted_score("user_score", "user_rating_count", USER_SATURATION, USER_WEIGHT).alias("user_score_weighted"),
        C.weighted_score("meta_score", "critic_reviews_count", CRITIC_SATURATION, CRITIC_WEIGHT).alias(
            "critic_score_weighted"
        ),
    )


def developer_stats(scores: DataFrame) -> DataFrame:
    """Per developer (exact string): games with a name and mean weighted scores."""
    return scores.groupBy("developer").agg(
        F.count("name").alias("total_games"),
        F.avg("user_score_weighted").alias("avg_weighted_user_score"),
        F.avg("critic_score_weighted").alias("avg_weighted_critic_score"),
    )


def developer_ranking(stats: DataFrame) -> DataFrame:
    """Mix each developer's mean weighted score with its share of the largest catalogue.

    ``stats`` is stored first: it is read twice, and what it is derived from runs once.
    """
    stats = stored(stats, "developer_stats")
    largest = stats.agg(F.max("total_games").alias("_most")).withColumn("_k", F.lit(1))
    # one-row side: broadcasting it is bounded by construction
    joined = stats.withColumn("_k", F.lit(1)).join(F.broadcast(largest), "_k")
    size_share = (1.0 - RANK_SCORE_SHARE) * F.col("total_games") / F.col("_most")
    return joined.select(
        "developer",
        F.col("total_games").alias("dev_game_count"),
        "avg_weighted_user_score",
        "avg_weighted_critic_score",
        (RANK_SCORE_SHARE * F.col("avg_weighted_user_score") + size_share).alias("developer_user_rank"),
        (RANK_SCORE_SHARE * F.col("avg_weighted_critic_score") + size_share).alias("developer_critic_rank"),
    ).orderBy(F.desc("developer_user_rank"), F.asc("developer"))


def _score_means(extra=()):
    return [
        F.avg("meta_score").alias("average_meta_score"),
        F.avg("user_score").alias("average_user_score"),
        *extra,
    ]


def genre_stats(games: DataFrame) -> DataFrame:
    """Split the genre list on commas, trim each piece, then aggregate per piece."""
    pieces = games.select(F.explode(F.split("genre", ",")).alias("_piece"), "meta_score", "user_score")
    trimmed = pieces.select(F.trim("_piece").alias("genre"), "meta_score", "user_score")
    return trimmed.groupBy("genre").agg(*_score_means([F.count(F.lit(1)).alias("game_count")]))


def releases_per_year(games: DataFrame) -> DataFrame:
    """Games per release year; unknown dates form one group."""
    return games.groupBy(F.year("release_date").alias("year")).agg(F.count(F.lit(1)).alias("game_count"))


def yearly_performance(games: DataFrame) -> DataFrame:
    """Mean meta and user score per release year of dated games."""
    dated = games.filter(F.col("release_date").isNotNull())
    return dated.groupBy(F.year("release_date").alias("year")).agg(*_score_means())


def publisher_stats(games: DataFrame) -> DataFrame:
    """Per publisher of the split lists: games, mean scores and subscribed ('Active') games."""
    pieces = games.select(
        F.explode(F.split("publisher", ", ")).alias("_piece"), "meta_score", "user_score", "subscription_status"
    )
    trimmed = pieces.select(F.trim("_piece").alias("publisher"), "meta_score", "user_score", "subscription_status")
    return trimmed.groupBy("publisher").agg(
        F.count(F.lit(1)).alias("game_count"),
        *_score_means([F.count_if(F.col("subscription_status") == "Active").alias("subscribed_games")]),
    )


def catalog_coverage(games: DataFrame) -> DataFrame:
    """Per console: games, Active and listed games, mean meta score of Active and other games."""
    active = F.col("subscription_status") == "Active"
    return games.groupBy("console").agg(
        F.count(F.lit(1)).alias("games"),
        F.count_if(active).alias("active"),
        F.count_if(~F.col("subscription_status").eqNullSafe("Not Included")).alias("listed"),
        F.avg(F.when(active, F.col("meta_score"))).alias("meta_active"),
        F.avg(F.when(~active | F.col("subscription_status").isNull(), F.col("meta_score"))).alias("meta_other"),
    )


SENSITIVITY_SATURATIONS = (25, 50, 97, 200, 400)


def global_rank(df: DataFrame, group: str, order: list, name: str = "rank") -> DataFrame:
    """1-based position of each row within its ``group`` under ``order``, computed without one task per group.

    Rows are range-partitioned and sorted by (group, order); each partition
    numbers its rows, a small table of per-partition counts (one row per
    partition and group) turns those numbers into offsets, and a broadcast
    join of that table adds them. The sorted rows are checkpointed first so
    both passes see the same partitions.
    """
    from gamepulse.session import checkpoint_root

    checkpoint_root(df.sparkSession)
    keys = [F.col(group)] + order
    ordered = df.repartitionByRange(*keys).sortWithinPartitions(*keys)
    numbered = ordered.withColumn("_part", F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id())
    numbered = numbered.checkpoint()
    counts = numbered.groupBy("_part", group).agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    # one row per (partition, group): bounded by the partition count, not the data
    joined = numbered.join(F.broadcast(offsets.select("_part", group, "_offset", "_first")), ["_part", group])
    position = F.col("_offset") + (F.col("_seq") - F.col("_first")) + 1
    return joined.withColumn(name, position.cast("int")).drop("_part", "_seq", "_offset", "_first")


def weighted_score_sensitivity(games: DataFrame, saturations=SENSITIVITY_SATURATIONS, k: int = USER_WEIGHT) -> DataFrame:
    """Weighted user score of each rated game for several saturation counts, with its rank per count."""
    grid = F.array(*[F.lit(int(n)) for n in saturations])
    rows = rated_games(games).select("url", "user_score", "user_rating_count", F.explode(grid).alias("n_saturation"))
    scored = rows.select(
        "url",
        "n_saturation",
        C.weighted_score("user_score", "user_rating_count", F.col("n_saturation").cast("double"), k).alias(
            "user_score_weighted"
        ),
    )
    return global_rank(scored, "n_saturation", [F.desc("user_score_weighted"), F.asc("url")])
