"""Review reports: critic versus user scores, review volume, text sentiment and score quantiles.

Critic and user rows are stacked with a side tag and aggregated once, which
keeps NULL platforms as a group and needs no full outer join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions import columns as C
from gamepulse.sources.storage import stored
from gamepulse.operators.text import POSITIVE_ABOVE

USER_TO_CRITIC_SCALE = 10.0


def _stacked(critic: DataFrame, user: DataFrame) -> DataFrame:
    cols = ["game", "platform", "score", "date"]
    return critic.select(*cols, F.lit("critic").alias("side")).unionByName(
        user.select(*cols, F.lit("user").alias("side"))
    )


def critic_user_score_gap(critic: DataFrame, user: DataFrame) -> DataFrame:
    """Mean critic score against ten times the mean user score, per game and platform."""
    rows = _stacked(critic, user).filter(F.col("game").isNotNull())
    is_critic, is_user = F.col("side") == "critic", F.col("side") == "user"
    agg = rows.groupBy("game", "platform").agg(
        F.count(F.when(is_critic, F.col("score"))).alias("critic_reviews"),
        F.count(F.when(is_user, F.col("score"))).alias("user_reviews"),
        F.avg(F.when(is_critic, F.col("score"))).alias("critic_mean"),
        (F.avg(F.when(is_user, F.col("score"))) * USER_TO_CRITIC_SCALE).alias("user_mean"),
    )
    return agg.withColumn("gap", F.col("critic_mean") - F.col("user_mean"))


def review_volume_by_month(critic: DataFrame, user: DataFrame) -> DataFrame:
    """Critic and user reviews per platform and review month, with the mean user score."""
    rows = _stacked(critic, user).filter(F.col("date").isNotNull())
    is_user = F.col("side") == "user"
    return rows.groupBy("platform", F.trunc("date", "MM").alias("month")).agg(
        F.count_if(F.col("side") == "critic").alias("critic_reviews"),
        F.count_if(is_user).alias("user_reviews"),
        F.avg(F.when(is_user, F.col("score"))).alias("mean_user_score"),
    )


def review_text_sentiment(scored_reviews: DataFrame) -> DataFrame:
    """Per platform and given score: reviews, mean compound score, share scoring positive."""
    rows = scored_reviews.filter(F.col("score").isNotNull())
    return rows.groupBy("platform", "score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("compound_score").alias("avg_compound"),
        F.avg(F.when(F.col("compound_score") > POSITIVE_ABOVE, 1.0).otherwise(0.0)).alias("positive_share"),
    )


# Relative rank error of the quantile sketch: 1 / accuracy of the reviews per platform.
QUANTILE_ACCURACY = 10_000


def approx_review_score_quantiles(user: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Exact review count and sketched median and 90th percentile per platform."""
    scored = user.filter(F.col("score").isNotNull())
    q = F.percentile_approx("score", [0.5, 0.9], accuracy)
    agg = scored.groupBy("platform").agg(F.count(F.lit(1)).alias("reviews"), q.alias("_q"))
    return agg.select(
        "platform", "reviews", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90")
    )


def review_score_distribution(user: DataFrame) -> DataFrame:
    """How many user reviews give each score, per platform, and that count's share of the platform."""
    counts = user.filter(F.col("score").isNotNull()).groupBy("platform", "score").agg(F.count(F.lit(1)).alias("reviews"))
    w = Window.partitionBy("platform")
    return counts.withColumn("share", F.col("reviews") / F.sum("reviews").over(w))


def critic_outlet_leaning(critic: DataFrame) -> DataFrame:
    """Per critic: mean difference of its scores to the mean of the other critics' scores of the same game.

    Games are told apart by their review pages' address. Reviews that no other
    critic shares a game with are left out.
    """
    scored = critic.filter(F.col("score").isNotNull())
    own = scored.groupBy(F.substring_index("url", "/critic-reviews", 1).alias("game"), "critic").agg(
        F.count(F.lit(1)).alias("n"), F.sum("score").alias("s")
    )
    everyone = Window.partitionBy("game")
    others = own.withColumn("peers", F.sum("n").over(everyone) - F.col("n")).withColumn(
        "peer_score", F.sum("s").over(everyone) - F.col("s")
    )
    compared = others.filter(F.col("peers") > 0)
    difference = F.col("s") - F.col("n") * F.col("peer_score") / F.col("peers")
    return compared.groupBy("critic").agg(
        F.sum("n").alias("reviews"),
        F.count(F.lit(1)).alias("games"),
        (F.sum("s") / F.sum("n")).alias("mean_score"),
        (F.sum(difference) / F.sum("n")).alias("mean_difference"),
    )


GOOD_FROM, BAD_UP_TO = 8, 4


def review_keywords(reviews: DataFrame) -> DataFrame:
    """Per word: good and bad reviews that hold it, and the difference of its log odds in the two groups.

    ``reviews`` has ``review_id``, ``score`` and ``review``; rows of one id are copies.
    """
    good = F.col("score") >= GOOD_FROM
    judged = reviews.filter(good | (F.col("score") <= BAD_UP_TO))
    # one-row side
    sizes = judged.agg(
        F.count_distinct(F.when(good, F.col("review_id"))).alias("G"),
        F.count_distinct(F.when(~good, F.col("review_id"))).alias("B"),
    )
    words = F.array_distinct(C.tokens(F.lower("review")))
    held = judged.dropDuplicates(["review_id"]).select(good.alias("good"), F.explode(words).alias("word"))
    counts = held.groupBy("word").agg(
        F.count_if("good").alias("good_reviews"), F.count_if(~F.col("good")).alias("bad_reviews")
    )

    def log_odds(count, size):
        return F.ln((F.col(count) + 0.5) / (F.col(size) - F.col(count) + 0.5))

    lean = log_odds("good_reviews", "G") - log_odds("bad_reviews", "B")
    return counts.join(F.broadcast(sizes)).select("word", "good_reviews", "bad_reviews", lean.alias("lean"))


#: How strongly effects of games and critics with few reviews are drawn to none.
SHRINKAGE = 5


def fair_game_scores(critic_reviews: DataFrame, shrinkage: float = SHRINKAGE, tolerance: float = 1e-4, max_steps: int = 200) -> DataFrame:
    """Scores of games as if the same critics had reviewed them all.

    A score is the overall mean plus an effect of the game and one of the
    critic; effects have the least squares, with a penalty on their own squares.
    Game effects follow from the critics', whose equations are solved by
    conjugate gradients: a step is two joins over the counts of reviews by game
    and critic, and only three numbers of it reach the driver.
    """
    scored = critic_reviews.filter(F.col("score").isNotNull()).select(
        F.substring_index("url", "/critic-reviews", 1).alias("game_url"),
        F.coalesce(F.concat(F.lit("="), "critic"), F.lit("")).alias("critic"),  # no name is a critic too
        F.col("score").cast("double").alias("score"),
    )
    cells = stored(scored.groupBy("game_url", "critic").agg(F.count("*").alias("n"), F.sum("score").alias("total")), "review_cells")
    mean = cells.agg(F.sum("total") / F.sum("n")).first()[0] or 0.0
    games = stored(
        cells.groupBy("game_url").agg(F.sum("n").alias("reviews"), F.sum("total").alias("total")), "reviewed_games"
    )
    above = F.col("total") - F.col("reviews") * mean

    def explained(effects: DataFrame, value: str) -> DataFrame:
        """Per critic: what the games' own effects take from the critic's sum when critics have ``value``."""
        by_game = cells.join(effects.select("critic", value), "critic").groupBy("game_url").agg(F.sum(F.col("n") * F.col(value)).alias("s"))
        shared = by_game.join(games, "game_url").select("game_url", (F.col("s") / (F.col("reviews") + shrinkage)).alias("s"))
        return cells.join(shared, "game_url").groupBy("critic").agg(F.sum(F.col("n") * F.col("s")).alias("shared"))

    weight = F.sum("n") + shrinkage
    start = cells.join(games.select("game_url", (above / (F.col("reviews") + shrinkage)).alias("g")), "game_url").groupBy("critic").agg(
        weight.alias("weight"), F.lit(0.0).alias("effect"), F.sum(F.col("total") - F.col("n") * (F.col("g") + mean)).alias("left")
    )
    critics = stored(start.withColumn("way", F.col("left") / F.col("weight")), "critic_effects")
    size = F.sum(F.col("left") * F.col("left") / F.col("weight"))
    farthest = F.max(F.abs(F.col("left") / F.col("weight")))
    before, far = critics.agg(size, farthest).first()
    for _ in range(max_steps):
        if not far or far < tolerance:
            break
        moved = stored(
            critics.join(explained(critics, "way"), "critic").withColumn("pull", F.col("way") * F.col("weight") - F.col("shared")).drop("shared"),
            "critic_pulls",
        )
        step = before / moved.agg(F.sum(F.col("way") * F.col("pull"))).first()[0]
        nearer = moved.withColumn("effect", F.col("effect") + step * F.col("way")).withColumn("left", F.col("left") - step * F.col("pull"))
        after, far = nearer.agg(size, farthest).first()
        critics = nearer.drop("pull").withColumn("way", F.col("left") / F.col("weight") + F.col("way") * (after / before))
        before = after
    by_critics = cells.join(critics.select("critic", "effect"), "critic").groupBy("game_url").agg(F.sum(F.col("n") * F.col("effect")).alias("s"))
    return games.join(by_critics, "game_url").select(
        "game_url", "reviews", (F.col("total") / F.col("reviews")).alias("mean_score"),
        (F.lit(mean) + (above - F.col("s")) / (F.col("reviews") + shrinkage)).alias("fair_score"),
    )
