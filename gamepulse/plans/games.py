"""Ratings-site builds: listing pages to URL lists, game pages to ``games``, review pages to review tables.

Each build reads only the page kinds it needs (the filter on ``kind`` reaches
the Parquet scan), judges and parses each page of a listed game once where it is
scanned, and joins the narrow records on URL. Builds that share the listed games take them as an argument.
Failed, dead and never-fetched pages never fail a build: they land in a
rejects output with their outcome.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.operators import pages as P
from gamepulse.operators.matching import subscription_status
from gamepulse.sources.catalog import read_catalog
from gamepulse.sources.storage import stored
from gamepulse.sources.tables import conform

GAMES_COLUMNS = (
    "url",
    "console",
    "name",
    "release_date",
    "maturity_rating",
    "genre",
    "platform",
    "developer",
    "publisher",
    "meta_score",
    "critic_reviews_count",
    "user_score",
    "user_rating_count",
    "summary",
    "image",
    "subscription_status",
)

GAMES_SCHEMA = (
    "url string, console string, name string, release_date date, maturity_rating string, genre string, "
    "platform string, developer string, publisher string, meta_score int, critic_reviews_count bigint, "
    "user_score double, user_rating_count bigint, summary string, image string, subscription_status string"
)


@dataclass
class Built:
    """A built table and the pages or rows that could not go into it."""

    table: DataFrame
    rejects: DataFrame


def _rejects(triage: DataFrame) -> DataFrame:
    """Pages that were never usable, with their console and outcome."""
    unusable = F.col("outcome").isNull() | F.col("outcome").isin("dead", "failed", "retry")
    return triage.filter(unusable).select("url", "console", F.coalesce("outcome", F.lit("not fetched")).alias("outcome"))


def listing_links(fetches: DataFrame) -> Built:
    """Game links of every ``ok`` listing page; dead and failed listing pages are the rejects."""
    links = P.extract_game_links(P.deciding_records(fetches, ["listing"], ("listing",)))
    triage = P.page_triage(fetches.filter(F.col("kind") == "listing"))
    return Built(links, triage.filter(F.col("outcome") != "ok").select("url", "outcome"))


def game_url_lists(fetches: DataFrame, blocked_urls: DataFrame) -> Built:
    """Listed game links per console minus blocked URLs (exact match); repeats kept."""
    built = listing_links(fetches)
    kept = P.drop_blocked_urls(built.table, blocked_urls).select("console", "url")
    return Built(kept, built.rejects)


def blocked_game_links(fetches: DataFrame, blocked_urls: DataFrame) -> DataFrame:
    """Listed links that are on the blocklist, counted per console."""
    links = listing_links(fetches).table
    hits = links.join(blocked_urls.select("url"), "url", "left_semi")
    return hits.groupBy("console", "url").agg(F.count(F.lit(1)).alias("occurrences"))


def listed_games(fetches: DataFrame, blocked_urls: DataFrame) -> DataFrame:
    """Distinct listed game URLs with their listing console (the smallest, if listed twice), stored once."""
    lists = game_url_lists(fetches, blocked_urls).table
    return stored(lists.groupBy("url").agg(F.min("console").alias("console")), "listed_games")


def of_console(listed: DataFrame, console: str | None) -> DataFrame:
    """Listed games of one console; of every console for None."""
    return listed if console is None else listed.filter(F.col("console") == console)


#: What the builds read of each kind of page.
PAGE_PARTS = {"game": ("game",), "critic": ("identity", "critic"), "user": ("identity", "user")}


def _game_url(kind: str) -> F.Column:
    """URL of the game that a page belongs to."""
    return F.substring_index("url", P.REVIEW_SUFFIX[kind], 1) if kind in P.REVIEW_SUFFIX else F.col("url")


def judged_pages(fetches: DataFrame, listed: DataFrame, kind: str) -> DataFrame:
    """Verdict and content of the fetched pages of one kind that belong to listed games."""
    wanted = P.likely_pages(fetches.filter(F.col("kind") == kind), listed, _game_url(kind))
    return P.judged_records(wanted, [kind], PAGE_PARTS[kind])


def _stored_pages(fetches: DataFrame, listed: DataFrame, kind: str) -> DataFrame:
    """``judged_pages``, stored; ``fetches`` that were judged and stored before are not read again."""
    return fetches if "verdict" in fetches.columns else stored(judged_pages(fetches, listed, kind), f"{kind}_pages")


def pages_by_console(fetches: DataFrame, listed: DataFrame, kind: str) -> DataFrame:
    """``judged_pages`` with the listing console of their games, stored by console.

    Builds of single consoles take their console's part of it as ``fetches``,
    so that all of them together scan the fetch log once.
    """
    games = listed.select(F.col("url").alias("game_url"), "console")
    judged = judged_pages(fetches, listed, kind).drop("console").withColumn("game_url", _game_url(kind))
    return stored(judged.join(games, "game_url").drop("game_url"), f"{kind}_pages", by="console")


def games_table(fetches: DataFrame, listed: DataFrame, catalog_lines: DataFrame, with_rejects: bool = False) -> Built:
    """The games table: one row per listed URL whose game page triaged ``ok``.

    Callers that also use the rejects say so; then what the pages hold is
    stored, and both tables come from one pass over them.
    """
    judged = (_stored_pages if with_rejects else judged_pages)(fetches, listed, "game")
    records = P.ok_records(judged).drop("console").join(listed, "url")
    games = records.select("url", "console", *P.game_metadata_columns(), *P.game_rating_columns())
    games = conform(subscription_status(games, read_catalog(catalog_lines)).select(*GAMES_COLUMNS), GAMES_SCHEMA)
    triage = P.page_triage(judged).join(listed, "url", "right")
    unusable = F.col("outcome").isNull() | (F.col("outcome") != "ok")
    rejects = triage.filter(unusable).select("url", "console", F.coalesce("outcome", F.lit("not fetched")).alias("outcome"))
    return Built(games, rejects)


def review_records(fetches: DataFrame, listed: DataFrame, kind: str, with_rejects: bool = False) -> Built:
    """Records of the ``ok`` review pages of listed games, with the listing console, and the rejected pages.

    Review page URLs come from expanding each listed game's page 0 pager. Pager,
    outcome and content of a page come from one stored pass over the pages of
    listed games. Callers that also use the rejects say so; then the expanded
    pages and their outcomes are stored for both tables.
    """
    judged = _stored_pages(fetches, listed, kind)
    triage = P.page_triage(judged, with_last_index=True)
    expanded = P.expand_review_pages(listed.select("url"), fetches, triage).filter(F.col("kind") == kind)
    pages = expanded.join(listed.select(F.col("url").alias("game_url"), "console"), "game_url").select(
        F.col("page_url").alias("url"), "console"
    )
    outcomes = triage.join(pages, "url", "right").select("url", "console", "outcome")
    if with_rejects:
        outcomes = stored(outcomes, f"{kind}_outcomes")
        pages = outcomes.select("url", "console")
    records = P.ok_records(judged).drop("console").join(pages, "url")
    return Built(records, _rejects(outcomes))


CRITIC_COLUMNS = ("url", "position", "console", "game", "platform", "critic", "review_source", "score", "review", "date")
USER_COLUMNS = ("url", "position", "console", "game", "platform", "user", "date", "score", "review")


def critic_reviews_table(fetches: DataFrame, listed: DataFrame, with_rejects: bool = False) -> Built:
    """critic_reviews rows of all review pages of listed games, with their rejects."""
    built = review_records(fetches, listed, "critic", with_rejects)
    return Built(P.extract_critic_reviews(built.table).select(*CRITIC_COLUMNS), built.rejects)


def user_reviews_table(fetches: DataFrame, listed: DataFrame, with_rejects: bool = False) -> Built:
    """user_reviews rows of all review pages of listed games, with their rejects."""
    built = review_records(fetches, listed, "user", with_rejects)
    return Built(P.extract_user_reviews(built.table).select(*USER_COLUMNS), built.rejects)
