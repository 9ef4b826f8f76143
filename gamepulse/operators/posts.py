"""Social posts: version selection, search, monthly cap and engagement reports.

The raw feed is the largest table. Every report here is either a narrow
projection or one aggregation with map-side partial aggregation, so a hot
author (one writes about a tenth of all posts) costs one partial row per task,
not a skewed shuffle. The monthly cap counts posts by minute to find where each
month's cap falls, so only the posts of one minute are ranked and no text is
sorted or moved.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.functions import columns as C
from gamepulse.sources.storage import stored

POST_CAP = 20_000


def utc_micros(value) -> int:
    """Epoch microseconds of a date, datetime or ISO string read as UTC."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = dt.datetime(value.year, value.month, value.day)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return int((value - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def latest_versions(raw: DataFrame, keys=("id",)) -> DataFrame:
    """One row per post id (or per ``keys``): the latest ``landed_at``, ties by the largest ``like_count``."""
    w = Window.partitionBy(*keys).orderBy(F.desc("landed_at"), F.desc("like_count"))
    return raw.withColumn("_v", F.row_number().over(w)).filter(F.col("_v") == 1).drop("_v")


PROJECTED_COLUMNS = (
    "post_id", "datetime", "original_text", "lang", "username", "followers", "likes", "views", "replies", "retweets",
)


def project_posts(raw: DataFrame, keys=("id",), keep=()) -> DataFrame:
    """Flatten the latest version of each post and its author to typed columns; views default to 0."""
    latest = latest_versions(raw, keys)
    return latest.select(
        F.col("id").alias("post_id"),
        F.col("date").alias("datetime"),
        F.col("raw_content").alias("original_text"),
        "lang",
        F.col("user.username").alias("username"),
        F.col("user.followers_count").alias("followers"),
        F.col("like_count").alias("likes"),
        F.coalesce(F.col("view_count"), F.lit(0).cast("bigint")).alias("views"),
        F.col("reply_count").alias("replies"),
        F.col("retweet_count").alias("retweets"),
        *keep,
    )


def search_filter(
    hashtags=C.TRACKED_HASHTAGS,
    mode: str = "OR",
    lang: str | None = "en",
    since=None,
    until=None,
    exclude=C.EXCLUDED_WORDS,
    text: str = "original_text",
    time: str = "datetime",
) -> F.Column:
    """Predicate of the post search: tracked hashtags (any or all), language, time range, no excluded word."""
    tags = C.hashtags(F.col(text))
    wanted = C.string_array([h.lower() for h in hashtags])
    if mode.upper() == "AND":
        tag_ok = F.forall(wanted, lambda h: F.array_contains(tags, h))
    else:
        tag_ok = F.arrays_overlap(tags, wanted)
    cond = F.col(text).isNotNull() & tag_ok
    if lang is not None:
        cond = cond & (F.col("lang") == lang)
    if since is not None:
        cond = cond & (F.unix_micros(F.col(time)) >= F.lit(utc_micros(since)))
    if until is not None:
        cond = cond & (F.unix_micros(F.col(time)) < F.lit(utc_micros(until)))
    if exclude:
        cond = cond & ~F.arrays_overlap(C.words(F.col(text)), C.string_array([w.lower() for w in exclude]))
    return cond


def search_posts(posts: DataFrame, **params) -> DataFrame:
    """Posts matching ``search_filter(**params)``."""
    return posts.filter(search_filter(**params))


_NEWEST_FIRST = ("datetime", "post_id")


def _month_cuts(posts: DataFrame, n: int) -> DataFrame:
    """For each month of more than ``n`` posts, the time and id of its n-th newest."""
    minute = F.floor(F.unix_micros("datetime") / 60_000_000).alias("minute")
    timed = posts.select("month", *_NEWEST_FIRST, minute)
    newer = Window.partitionBy("month").orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    counts = timed.groupBy("month", "minute").agg(F.count(F.lit(1)).alias("posts")).withColumn("reached", F.sum("posts").over(newer))
    full = counts.filter((F.col("reached") >= n) & (F.col("reached") - F.col("posts") < n))
    last = full.select("month", "minute", (n - F.col("reached") + F.col("posts")).alias("left"))
    order = [F.desc(c) for c in _NEWEST_FIRST]
    ranked = timed.join(last, ["month", "minute"]).withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order)))
    return ranked.filter(F.col("rank") == F.col("left")).select("month", F.struct(*_NEWEST_FIRST).alias("cut"))


def newest_per_month(selected: DataFrame, n: int = POST_CAP) -> DataFrame:
    """The first n posts of each UTC month, newest first then by falling id, with their ``month``.

    ``selected`` is read three times, twice without its texts: pass a stored table.
    """
    posts = selected.withColumn("month", C.utc_month("datetime"))
    # one row for each calendar month
    kept = posts.join(F.broadcast(_month_cuts(posts, n)), "month", "left")
    return kept.filter(F.col("cut").isNull() | (F.struct(*_NEWEST_FIRST) >= F.col("cut"))).drop("cut")


def cap_posts_per_month(selected: DataFrame, n: int = POST_CAP) -> DataFrame:
    """Id, time and month of the first n posts of each UTC month, with 1-based position."""
    kept = newest_per_month(stored(selected.select(*_NEWEST_FIRST), "selected_ids"), n)
    ranks = F.row_number().over(Window.partitionBy("month").orderBy(*[F.desc(c) for c in _NEWEST_FIRST]))
    return kept.withColumn("position", ranks.cast("int"))


def previous_month_bounds(raw: DataFrame) -> DataFrame:
    """Distinct UTC posting dates with the first and last day of the month before."""
    dates = raw.select(C.utc_date("date").alias("date")).distinct()
    return dates.select("date", C.previous_month_first("date").alias("first_day"), C.previous_month_last("date").alias("last_day"))


def extra_hashtags(posts: DataFrame) -> DataFrame:
    """Untracked hashtags of each post, in text order with repeats."""
    return posts.select("post_id", C.extra_hashtags("original_text").alias("extra_hashtags"))


def refetched_posts(raw: DataFrame) -> DataFrame:
    """Posts that arrived more than once, with how their like counter moved.

    Rows of one post that landed together are copies, so a landing time
    identifies a version and no text is read.
    """
    latest_like = F.max_by("like_count", F.struct("landed_at", "like_count"))
    per_id = raw.select("id", "landed_at", "like_count").groupBy("id").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count_distinct("landed_at").alias("distinct_versions"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        (latest_like - F.min("like_count")).alias("like_gain"),
    )
    return per_id.filter(F.col("arrivals") > 1)


def user_daily_engagement(posts: DataFrame) -> DataFrame:
    """Posts and summed engagement per author and UTC day; followers are averaged."""
    return posts.groupBy("username", C.utc_date("datetime").alias("date")).agg(
        F.count(F.lit(1)).alias("post_count"),
        F.sum("likes").alias("total_likes"),
        F.sum("views").alias("total_views"),
        F.sum("replies").alias("total_replies"),
        F.sum("retweets").alias("total_retweets"),
        F.avg("followers").alias("total_followers"),
    )


def user_engagement_totals(posts: DataFrame) -> DataFrame:
    """Posts and summed likes, retweets and followers per author."""
    return posts.groupBy("username").agg(
        F.count(F.lit(1)).alias("post_count"),
        F.sum("likes").alias("total_likes"),
        F.sum("retweets").alias("total_retweets"),
        F.sum("followers").alias("total_followers"),
    )


def top_hashtags(posts: DataFrame) -> DataFrame:
    """Every extra hashtag with its number of occurrences, most frequent first."""
    tags = posts.select(F.explode("extra_hashtags").alias("hashtag"))
    counts = tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("frequency"))
    return counts.orderBy(F.desc("frequency"), F.asc("hashtag"))


def monthly_sentiment_by_hashtag(posts: DataFrame, tracked=C.TRACKED_HASHTAGS) -> DataFrame:
    """Per month and tracked hashtag: posts, their sentiment mix and mean compound score."""
    wanted = C.string_array(tracked)
    tags = F.array_distinct(F.filter(C.hashtags("original_text"), lambda t: F.array_contains(wanted, t)))
    exploded = posts.select("month", "sentiment", "compound_score", F.explode(tags).alias("hashtag"))
    return exploded.groupBy("month", "hashtag").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count_if(F.col("sentiment") == "positive").alias("positive"),
        F.count_if(F.col("sentiment") == "neutral").alias("neutral"),
        F.count_if(F.col("sentiment") == "negative").alias("negative"),
        F.avg("compound_score").alias("avg_compound"),
    )


# Relative standard error of the distinct-author sketch (HyperLogLog++).
AUTHOR_SKETCH_RSD = 0.005


def approx_distinct_authors_monthly(posts: DataFrame, rsd: float = AUTHOR_SKETCH_RSD) -> DataFrame:
    """Approximate distinct authors per UTC month (HyperLogLog++ with a 0.5% error target)."""
    named = posts.filter(F.col("username").isNotNull())
    return named.groupBy(C.utc_month("datetime").alias("month")).agg(
        F.approx_count_distinct("username", rsd).alias("authors")
    )


HEAVY_SHARE = 0.001


def approx_top_hashtags(posts: DataFrame, share: float = HEAVY_SHARE) -> DataFrame:
    """Hashtags holding at least ``share`` of all hashtag occurrences, with their counts.

    Counts are exact (a partial-aggregated group-by keyed on the hashtag); the
    total comes from a one-row aggregate joined back, never through the driver.
    """
    tags = posts.select(F.explode(C.extra_hashtags("original_text")).alias("hashtag"))
    counts = tags.groupBy("hashtag").agg(F.count(F.lit(1)).alias("frequency"))
    total = counts.agg(F.sum("frequency").alias("_total")).withColumn("_k", F.lit(1))
    # one-row side
    joined = counts.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k")
    return joined.filter(F.col("frequency") >= F.lit(share) * F.col("_total")).select("hashtag", "frequency")


def author_sentiment(posts: DataFrame) -> DataFrame:
    """Per author (NULL a group): posts, mean compound score and the share labelled positive or negative."""
    return posts.groupBy("username").agg(
        F.count(F.lit(1)).alias("posts"),
        F.avg("compound_score").alias("avg_compound"),
        F.avg(F.when(F.col("sentiment") == "positive", 1.0).otherwise(0.0)).alias("positive_share"),
        F.avg(F.when(F.col("sentiment") == "negative", 1.0).otherwise(0.0)).alias("negative_share"),
    )


def hashtag_cooccurrence(posts: DataFrame) -> DataFrame:
    """Posts per UTC month that hold two different extra hashtags, for every such pair.

    Pairs leave a post one hashtag at a time, so a very long list never becomes
    one large value; equal pairs are added up before the shuffle.
    """
    tags = F.array_sort(F.array_distinct(C.extra_hashtags("original_text")))
    tagged = posts.select(C.utc_month("datetime").alias("month"), tags.alias("tags")).filter(F.size("tags") > 1)
    firsts = tagged.select("month", "tags", F.posexplode("tags").alias("i", "hashtag_a"))
    later = F.slice("tags", F.col("i") + 2, F.size("tags"))
    pairs = firsts.select("month", "hashtag_a", F.explode(later).alias("hashtag_b"))
    return pairs.groupBy("month", "hashtag_a", "hashtag_b").agg(F.count(F.lit(1)).alias("posts"))
