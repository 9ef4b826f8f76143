"""Trends across sources: posts about a console against its hardware sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions import columns as C

#: Hashtags that say which console a post is about.
CONSOLE_HASHTAGS = {"Xbox Series X": ("xboxseriesx", "xboxseriess"), "Xbox One": ("xboxone",)}
MAX_LAG_WEEKS = 8
MIN_WEEKS = 3


def _correlation(a: str, b: str) -> F.Column:
    """Pearson correlation; NULL for fewer than three pairs or a constant series."""
    varied = (F.min(a) < F.max(a)) & (F.min(b) < F.max(b))
    correlation = F.try_divide(F.covar_pop(a, b), F.stddev_pop(a) * F.stddev_pop(b))
    return F.when((F.count(F.lit(1)) >= MIN_WEEKS) & varied, correlation)


def _about(text: str = "original_text") -> F.Column:
    """Consoles that a post is about, by its hashtags."""
    tags = C.hashtags(text)
    return F.array_compact(
        F.array(*[F.when(F.arrays_overlap(tags, C.string_array(t)), F.lit(c)) for c, t in CONSOLE_HASHTAGS.items()])
    )


def post_sales_lag(posts: DataFrame, hardware: DataFrame, max_lag: int = MAX_LAG_WEEKS) -> DataFrame:
    """Per console and lag in weeks: weeks compared, and how sales follow the number and the mood of posts.

    ``posts`` has ``datetime``, ``original_text`` and ``compound_score``. A
    week is the seven UTC days that end with a sales date. Posts are added up by
    day before they meet the sales dates.
    """
    sales = hardware.filter(F.col("region") == "Global").select("console", F.col("date").alias("sold"), "sales")
    # in decimals, so that equal scores have exactly equal means
    score = F.col("compound_score").cast("decimal(18, 12)").alias("compound_score")
    daily = posts.select(C.utc_date("datetime").alias("day"), score, F.explode(_about()).alias("console")).groupBy(
        "console", "day"
    ).agg(F.count(F.lit(1)).alias("n"), F.sum("compound_score").alias("mood"))
    ends = F.explode(F.sequence("day", F.date_add("day", 6))).alias("week")
    weekly = (
        daily.select("console", "n", "mood", ends)
        .join(sales.select(F.col("sold").alias("week")).distinct(), "week")
        .groupBy("console", "week")
        .agg(F.sum("n").alias("volume"), (F.sum("mood") / F.sum("n")).cast("double").alias("mood"))
    )
    lags = F.explode(F.sequence(F.lit(-max_lag), F.lit(max_lag))).alias("lag")
    paired = (
        weekly.select("*", lags)
        .withColumn("sold", F.date_add("week", F.col("lag") * 7))
        .join(sales, ["console", "sold"])
        .groupBy("console", "lag")
        .agg(
            F.count(F.lit(1)).alias("weeks"),
            _correlation("sales", "volume").alias("volume_correlation"),
            _correlation("sales", "mood").alias("mood_correlation"),
        )
    )
    grid = posts.sparkSession.range(1).select(F.explode(C.string_array(list(CONSOLE_HASHTAGS))).alias("console")).select("console", lags)
    return grid.join(paired, ["console", "lag"], "left").fillna(0, ["weeks"])


#: Names of the ratings site's consoles in the hardware table.
CONSOLE_NAMES = {"xboxone": "Xbox One", "xbox360": "Xbox 360", "xbox-series-x": "Xbox Series X", "xbox": "Xbox"}


def console_months(hardware: DataFrame, games: DataFrame, critic: DataFrame, user: DataFrame, posts: DataFrame) -> DataFrame:
    """Hardware units, releases, reviews and posts side by side for each console and month that any input has.

    Each input is counted on its own before they meet, so nothing but months is
    joined. Rows without a date are left out; without rows a sum is 0 and a mean NULL.
    """
    named = C.recode("console", CONSOLE_NAMES).alias("console")
    month = lambda date: F.trunc(date, "month").alias("month")
    none = F.lit(None).cast("double")
    inputs = {
        "units": (hardware.filter(F.col("region") == "Global").select("console", month("date"), F.col("sales").cast("double").alias("value")), None),
        "releases": (games.select(named, month("release_date"), none.alias("value")), None),
        "critic_reviews": (critic.select(named, month("date"), F.col("score").cast("double").alias("value")), "critic_score"),
        "user_reviews": (user.select(named, month("date"), F.col("score").cast("double").alias("value")), "user_score"),
        "posts": (
            posts.select(F.explode(_about()).alias("console"), C.utc_month("datetime").alias("month"), F.col("compound_score").alias("value")),
            "mood",
        ),
    }
    counted = [
        rows.filter(F.col("month").isNotNull()).groupBy("console", "month").agg(
            F.lit(name).alias("input"), F.count(F.lit(1)).alias("rows"), F.sum("value").alias("total"), F.avg("value").alias("mean")
        )
        for name, (rows, _) in inputs.items()
    ]
    together = counted[0]
    for rows in counted[1:]:
        together = together.unionByName(rows)
    columns = []
    for name, (_, mean) in inputs.items():
        own = lambda value, name=name: F.max(F.when(F.col("input") == name, F.col(value)))
        columns.append(F.coalesce(own("total" if name == "units" else "rows"), F.lit(0)).cast("bigint").alias(name))
        columns += [own("mean").alias(mean)] if mean else []
    return together.groupBy("console", "month").agg(*columns)
