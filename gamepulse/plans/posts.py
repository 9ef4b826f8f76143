"""Raw posts to the enriched, month-partitioned ``posts`` table and its reports.

A monthly run covers the calendar month before its run date. The backfill
runs every covered month in one job: one version pick, one search over the
whole span, one cap per month (see ``newest_per_month``)
and one enrichment pass. Months are independent, so this equals running them
one by one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions import columns as C
from gamepulse.operators import posts as PO
from gamepulse.operators.text import Lexicons, sentiment_label
from gamepulse.sources.storage import stored

POSTS_COLUMNS = (
    "post_id", "datetime", "original_text", "cleaned_text", "polarity", "subjectivity", "sentiment",
    "negative_score", "neutral_score", "positive_score", "compound_score", "username", "likes", "views",
    "replies", "retweets", "followers", "extra_hashtags",
)

FIRST_RUN = dt.date(2022, 12, 1)
LAST_RUN = dt.date(2025, 1, 1)


def month_start(d: dt.date) -> dt.date:
    """First day of the month of ``d``."""
    return dt.date(d.year, d.month, 1)


def add_months(d: dt.date, n: int) -> dt.date:
    """First day of the month ``n`` months after ``d``'s month."""
    k = d.year * 12 + (d.month - 1) + n
    return dt.date(k // 12, k % 12 + 1, 1)


def covered_months(first_run: dt.date, last_run: dt.date) -> tuple:
    """First covered month and the exclusive end of the span for runs between two run dates."""
    first = add_months(month_start(first_run), -1)
    if first_run.day != 1:
        first = add_months(first, 1)
    end = month_start(last_run)
    return first, end


def enrich(capped: DataFrame, lex: Lexicons) -> DataFrame:
    """The 18 post columns (plus ``month``): cleaned text, both sentiment models and the label."""
    base = capped.select(
        "month", "post_id", "datetime", "original_text", "username", "likes", "views", "replies", "retweets",
        "followers", C.extra_hashtags("original_text").alias("extra_hashtags"),
    )
    cleaned = lex.add_clean(base)
    scored = lex.add_valence(lex.add_polarity(cleaned))
    return scored.withColumn("sentiment", sentiment_label("compound_score")).select("month", *POSTS_COLUMNS)


def posts_between(
    raw: DataFrame, lex: Lexicons, since: dt.date, until: dt.date, cap: int | None = PO.POST_CAP, **search
) -> DataFrame:
    """Enriched posts whose time falls in ``[since, until)``, with their month.

    ``cap`` bounds the posts of a month (None: no bound); ``search`` holds the
    other settings of ``search_filter``, such as hashtags and language.
    """
    return _enriched(PO.search_posts(PO.project_posts(raw), since=since, until=until, **search), lex, cap)


def _enriched(selected: DataFrame, lex: Lexicons, cap: int | None) -> DataFrame:
    """Enriched posts of a selection, of each month the ``cap`` newest."""
    # stored, as the cap reads it more than once and text expressions are planned best from plain columns
    selected = stored(selected.withColumn("month", C.utc_month("datetime")), "selected_posts")
    return enrich(selected if cap is None else PO.newest_per_month(selected, cap), lex)


def posts_by_file_month(rows: DataFrame, lex: Lexicons, cap: int = PO.POST_CAP) -> DataFrame:
    """Enrich several landed monthly files at once, each exactly as its own monthly run.

    ``rows`` carries ``file_month``. Versions are picked within a file, and a
    file contributes only posts of its own month, so months stay independent.
    """
    projected = PO.project_posts(rows, keys=("file_month", "id"), keep=("file_month",))
    own_month = C.utc_month("datetime") == F.col("file_month")
    return _enriched(PO.search_posts(projected).filter(own_month).drop("file_month"), lex, cap)


def posts_month(raw: DataFrame, lex: Lexicons, month: dt.date, cap: int | None = PO.POST_CAP) -> DataFrame:
    """Enriched posts of one calendar month."""
    start = month_start(month)
    return posts_between(raw, lex, start, add_months(start, 1), cap)


def backfill(raw: DataFrame, lex: Lexicons, first_run=FIRST_RUN, last_run=LAST_RUN, cap: int | None = PO.POST_CAP) -> DataFrame:
    """Enriched posts of every month covered by the runs between two run dates."""
    since, until = covered_months(_as_date(first_run), _as_date(last_run))
    if until <= since:
        return posts_between(raw, lex, since, since, cap)
    return posts_between(raw, lex, since, until, cap)


def month_dates(first_run=FIRST_RUN, last_run=LAST_RUN) -> list:
    """First days of the months that ``backfill`` covers."""
    month, end = covered_months(_as_date(first_run), _as_date(last_run))
    found = []
    while month < end:
        found.append(month)
        month = add_months(month, 1)
    return found


def _as_date(value) -> dt.date:
    if isinstance(value, str):
        return dt.date.fromisoformat(value)
    if isinstance(value, dt.datetime):
        return value.date()
    return value
