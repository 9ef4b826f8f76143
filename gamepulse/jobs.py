"""Runnable jobs: each takes a session and the folder holding the raw tables.

A job reads the raw tables it needs (``<base_dir>/<table>.parquet``), runs
the operators and returns the result as a lazy DataFrame. Jobs that write take
the folder of their tables as ``target``: running one again replaces what it
covers there. Without a target they write to a new folder under the session's
shared checkpoint folder. They return what they read back.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse import session as S
from gamepulse.operators import hardware as H
from gamepulse.operators import matching as M
from gamepulse.operators import models as MD
from gamepulse.operators import pages as P
from gamepulse.operators import posts as PO
from gamepulse.operators import ratings as R
from gamepulse.operators import reviews as RV
from gamepulse.operators import sales as SA
from gamepulse.operators import text as TX
from gamepulse.operators import trends as TR
from gamepulse.plans import games as G
from gamepulse.plans import landings as LA
from gamepulse.plans import posts as PPL
from gamepulse.plans import sales as SP
from gamepulse.sources import catalog as CAT
from gamepulse.sources import sinks as SK
from gamepulse.sources.storage import stored
from gamepulse.sources.tables import read_table


def _t(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return read_table(spark, base_dir, name)


def _games(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.games_table(_fetches(spark, base_dir), _listed(spark, base_dir), _t(spark, base_dir, "catalog_lines")).table


def _listed(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.listed_games(_fetches(spark, base_dir), _t(spark, base_dir, "blocked_urls"))


# ---------------------------------------------------------------- pages


def page_triage(spark: SparkSession, base_dir: str) -> DataFrame:
    """One outcome per fetched URL (ok, empty, dead, retry, failed) with the deciding attempt and tries."""
    return P.page_triage(_t(spark, base_dir, "page_fetches"))


def fetch_health_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """URLs per page kind, console and triage outcome, with their mean number of tries."""
    triage = P.page_triage(_t(spark, base_dir, "page_fetches"), by=("kind", "console"))
    return triage.groupBy("kind", "console", "outcome").agg(
        F.count(F.lit(1)).alias("urls"), F.avg("tries").alias("mean_tries")
    )


def last_page_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pager of each ``ok`` review or listing page, read in the JVM during triage."""
    paged = _t(spark, base_dir, "page_fetches").filter(F.col("kind").isin(list(P.PAGED_KINDS)))
    triage = P.page_triage(paged, with_last_index=True)
    return triage.filter(F.col("outcome") == "ok").select("url", "kind", "last_index")


def expand_review_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every critic and user review page URL of each game, page 0 through the last page its pager shows."""
    fetches = _t(spark, base_dir, "page_fetches")
    games = fetches.filter(F.col("kind") == "game").select("url").distinct()
    return P.expand_review_pages(games, fetches)


def extract_game_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Game links of every ok listing page, site-prefixed, in page order with repeats."""
    return G.listing_links(_t(spark, base_dir, "page_fetches")).table


def extract_game_metadata(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed fields of each ok game page's first JSON-LD object."""
    return P.extract_game_metadata(P.deciding_records(_fetches(spark, base_dir), ["game"]))


def extract_game_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Developer, critic review count, user score and user rating count from each ok game page."""
    return P.extract_game_ratings(P.deciding_records(_fetches(spark, base_dir), ["game"], ("game",)))


def extract_game_identity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Title and platform of each ok game or review page (heading, else JSON-LD)."""
    return P.extract_game_identity(P.deciding_records(_fetches(spark, base_dir), ["game", "critic", "user"], ("identity",)))


def extract_critic_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per critic review on ok critic pages, up to the first block without a source."""
    records = P.deciding_records(_fetches(spark, base_dir), ["critic"], ("identity", "critic"))
    return P.extract_critic_reviews(records).drop("console")


def extract_user_reviews(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per user review on ok user pages, up to the first block without a name."""
    records = P.deciding_records(_fetches(spark, base_dir), ["user"], ("identity", "user"))
    return P.extract_user_reviews(records).drop("console")


def extract_genres(spark: SparkSession, base_dir: str) -> DataFrame:
    """Genres offered by the sales site's genre menu, in menu order."""
    return P.extract_genres(P.deciding_pages(_t(spark, base_dir, "page_fetches"), ["genres"]))


def extract_sales_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw positional rows of every ok sales result page, with the searched genre."""
    return P.extract_sales_rows(P.deciding_records(_fetches(spark, base_dir), ["sales"], ("sales",)))


def blocked_game_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed links that are on the blocklist, counted per console (a data-quality report)."""
    return G.blocked_game_links(_t(spark, base_dir, "page_fetches"), _t(spark, base_dir, "blocked_urls"))


# ---------------------------------------------------------------- builds that write


def build_game_url_lists(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write one URL list per console and return the lists read back."""
    built = G.game_url_lists(_t(spark, base_dir, "page_fetches"), _t(spark, base_dir, "blocked_urls"))
    out = target or S.work_dir(spark, "url_lists")
    SK.write_url_lists(built.table, f"{out}/lists", SK.stored_parts(spark, f"{out}/lists"))
    SK.replace_table(built.rejects, f"{out}/listing_rejects")
    return SK.read_url_lists(spark, f"{out}/lists")


def _write_built(built: G.Built, name: str, target: str, console: str | None) -> DataFrame:
    """Replace one console's part (or every part) of a table and of its rejects; return the table."""
    spark, tables = built.table.sparkSession, {f"{name}_rejects": built.rejects, name: built.table}
    for table, rows in tables.items():
        covered = SK.stored_parts(spark, f"{target}/{table}") if console is None else [console]
        written = SK.replace_parts(rows, f"{target}/{table}", "console", covered)
    return written


def _pages_of(spark: SparkSession, base_dir: str, pages: DataFrame | None, console: str | None) -> DataFrame:
    """The part of one console in pages that were read for all; without them the fetch log."""
    return _fetches(spark, base_dir) if pages is None else G.of_console(pages, console)


def build_games(
    spark: SparkSession, base_dir: str, target: str | None = None, console: str | None = None,
    listed: DataFrame | None = None, pages: DataFrame | None = None,
) -> DataFrame:
    """Write ``games`` by console (all of them, or one) and its rejects; return the stored table.

    Builds that run together pass the ``listed`` games, so that listing pages are read once,
    and those of several consoles also their ``pages_by_console``, so that the fetch log is.
    """
    listed = G.of_console(listed or _listed(spark, base_dir), console)
    fetches = _pages_of(spark, base_dir, pages, console)
    built = G.games_table(fetches, listed, _t(spark, base_dir, "catalog_lines"), with_rejects=True)
    return _write_built(built, "games", target or S.work_dir(spark, "games"), console).select(*G.GAMES_COLUMNS)


def build_critic_reviews(
    spark: SparkSession, base_dir: str, target: str | None = None, console: str | None = None,
    listed: DataFrame | None = None, pages: DataFrame | None = None,
) -> DataFrame:
    """Write ``critic_reviews`` of all review pages of listed games by console, and its rejects; return the stored table."""
    listed = G.of_console(listed or _listed(spark, base_dir), console)
    built = G.critic_reviews_table(_pages_of(spark, base_dir, pages, console), listed, with_rejects=True)
    out = target or S.work_dir(spark, "critic_reviews")
    return _write_built(built, "critic_reviews", out, console).select(*G.CRITIC_COLUMNS)


def build_user_reviews(
    spark: SparkSession, base_dir: str, target: str | None = None, console: str | None = None,
    listed: DataFrame | None = None, pages: DataFrame | None = None,
) -> DataFrame:
    """Write ``user_reviews`` of all review pages of listed games by console, and its rejects; return the stored table."""
    listed = G.of_console(listed or _listed(spark, base_dir), console)
    built = G.user_reviews_table(_pages_of(spark, base_dir, pages, console), listed, with_rejects=True)
    out = target or S.work_dir(spark, "user_reviews")
    return _write_built(built, "user_reviews", out, console).select(*G.USER_COLUMNS)


def refresh_console(spark: SparkSession, base_dir: str, target: str, console: str, listed: DataFrame | None = None) -> DataFrame:
    """Rebuild one console's part of the stored games and review tables; return all their rows, one shape for the three."""
    listed = listed or _listed(spark, base_dir)
    games = build_games(spark, base_dir, target, console, listed).select(
        F.lit("games").alias("table_name"), "console", "url", F.lit(0).alias("position"), "name", F.col("meta_score").alias("score")
    )
    for name, build in (("critic_reviews", build_critic_reviews), ("user_reviews", build_user_reviews)):
        reviews = build(spark, base_dir, target, console, listed)
        games = games.unionByName(
            reviews.select(F.lit(name).alias("table_name"), "console", "url", "position", F.col("game").alias("name"), "score")
        )
    return games


#: Consoles of the ratings site whose games and reviews are refreshed each month.
CONSOLES = ("xboxone", "xbox360", "xbox-series-x", "xbox")
#: What tells the rows of a console apart in each table that a refresh replaces.
REFRESHED = {
    "games": ("url",), "critic_reviews": ("url", "position"), "user_reviews": ("url", "position"),
    "game_sales": ("url", "row"), "hardware_sales": ("date", "region"),
}

#: Of these, the tables that a refresh replaces whole.
WHOLE_TABLES = ("game_sales", "hardware_sales")


def _refreshed_table(spark: SparkSession, target: str, name: str) -> DataFrame:
    """A table that ``monthly_refresh`` keeps, as it is now."""
    if name in WHOLE_TABLES:
        return SK.read_current(spark, f"{target}/{name}")
    return SK.read_parts(spark, f"{target}/{name}")


def monthly_refresh(
    spark: SparkSession, base_dir: str, target: str, consoles=CONSOLES, approximate: bool = False, threshold: float = M.DEFAULT_THRESHOLD
) -> DataFrame:
    """Rebuild the five market tables under ``target`` and report, per table and console, which rows this changed.

    The pages of all consoles are read in one pass for each kind. Then every
    console has a run of its own and all runs go side by side, the sales
    tables with them. Runs write to a folder of this refresh; the tables under
    ``target`` are replaced only after every run succeeded. With
    ``approximate`` a game has the status of the most similar catalog title.
    """
    fresh = S.work_dir(spark, "monthly_refresh")
    listed = stored(_listed(spark, base_dir).filter(F.col("console").isin(list(consoles))), "refreshed_games", by="console")
    with ThreadPoolExecutor(len(G.PAGE_PARTS)) as pool:
        read = pool.map(lambda kind: G.pages_by_console(_fetches(spark, base_dir), listed, kind), G.PAGE_PARTS)
        pages = dict(zip(G.PAGE_PARTS, read))

    def console_run(console: str) -> None:
        games = build_games(spark, base_dir, fresh, console, listed, pages["game"])
        if approximate:
            own = stored(games.filter(F.col("console") == console), "games_of_console")
            both = M.approximate_status(own, M.fuzzy_title_match(own.select("name"), read_catalog(spark, base_dir), threshold))
            corrected = both.withColumn("subscription_status", F.col("approximate_status")).select(*G.GAMES_COLUMNS)
            SK.replace_parts(corrected, f"{fresh}/games", "console", [console])
        build_critic_reviews(spark, base_dir, fresh, console, listed, pages["critic"])
        build_user_reviews(spark, base_dir, fresh, console, listed, pages["user"])

    runs = [lambda c=c: console_run(c) for c in consoles]
    runs += [lambda: build_game_sales(spark, base_dir, fresh), lambda: build_hardware_sales(spark, base_dir, fresh)]
    with ThreadPoolExecutor(len(runs)) as pool:
        for run in [pool.submit(run) for run in runs]:
            run.result()
    reports = []
    for name, keys in REFRESHED.items():
        after = _refreshed_table(spark, fresh, name)
        before = _refreshed_table(spark, target, name) if SK.has_table(spark, f"{target}/{name}") else after.limit(0)
        if name not in WHOLE_TABLES:  # consoles without a run stay
            after = after.unionByName(before.filter(~F.coalesce(F.col("console").isin(list(consoles)), F.lit(False))))
        changes = SK.compare_tables(before, after, "console", keys)
        reports.append(stored(changes.select(F.lit(name).alias("table_name"), "*"), f"changes_{name}"))
    for name in REFRESHED:
        after = _refreshed_table(spark, fresh, name)
        if name in WHOLE_TABLES:
            SK.replace_table(after, f"{target}/{name}")
        else:
            SK.replace_parts(after, f"{target}/{name}", "console", consoles)
            rejects = SK.read_parts(spark, f"{fresh}/{name}_rejects", "url string, console string, outcome string")
            SK.replace_parts(rejects, f"{target}/{name}_rejects", "console", consoles)
    return SK.union_shards(reports)


def load_stored_shards(spark: SparkSession, shards: str, target: str) -> DataFrame:
    """Replace the stored games table by all shards that earlier runs left side by side under ``shards``; return it."""
    return SK.load_snapshot(spark, shards, f"{target}/games")


def correct_subscription_status(
    spark: SparkSession, base_dir: str, threshold: float = M.DEFAULT_THRESHOLD, target: str | None = None
) -> DataFrame:
    """Write ``games`` with the subscription status of the most similar catalog title; return each game's old and new status."""
    out = target or S.work_dir(spark, "corrected_games")
    games = build_games(spark, base_dir, f"{out}/exact")
    matches = M.fuzzy_title_match(games.select("name"), read_catalog(spark, base_dir), threshold)
    both = M.approximate_status(games, matches)
    corrected = both.withColumn("subscription_status", F.col("approximate_status")).select(*G.GAMES_COLUMNS)
    SK.replace_parts(corrected, f"{out}/games", "console", SK.stored_parts(spark, f"{out}/games"))
    exact = F.col("subscription_status")
    return both.select(
        "url", "name", exact.alias("exact_status"), "match", "score", "approximate_status",
        (~exact.eqNullSafe(F.col("approximate_status"))).alias("changed"),
    )


# ---------------------------------------------------------------- catalog and ratings


def read_catalog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The catalog export parsed into position, game and status."""
    return CAT.read_catalog(_t(spark, base_dir, "catalog_lines"))


def subscription_status(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog status of every game page's title by exact match ('Not Included' when absent)."""
    metadata = extract_game_metadata(spark, base_dir).select("url", "name")
    return M.subscription_status(metadata, read_catalog(spark, base_dir)).select("url", "name", "subscription_status")


def weighted_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count-weighted user and critic scores of games with both scores and both counts."""
    return R.weighted_scores(_games(spark, base_dir))


def developer_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per developer: weighted games and their mean weighted user and critic scores."""
    return R.developer_stats(weighted_scores(spark, base_dir))


def developer_ranking(spark: SparkSession, base_dir: str) -> DataFrame:
    """Developers scored by mean weighted score and relative catalogue size, best user score first."""
    return R.developer_ranking(developer_stats(spark, base_dir))


def genre_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean scores and game count per genre of the split genre lists."""
    return R.genre_stats(_games(spark, base_dir))


def releases_per_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games per release year, with unknown dates as their own group."""
    return R.releases_per_year(_games(spark, base_dir))


def yearly_performance(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean meta and user score per release year of dated games."""
    return R.yearly_performance(_games(spark, base_dir))


def publisher_stats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Game count, mean scores and subscribed games per publisher of the split publisher lists."""
    return R.publisher_stats(_games(spark, base_dir))


def catalog_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per console: games, subscribed and listed games, and mean meta score in and out of the catalog."""
    return R.catalog_coverage(_games(spark, base_dir))


def weighted_score_sensitivity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weighted user score and rank of every rated game for several saturation counts."""
    return R.weighted_score_sensitivity(_games(spark, base_dir))


# ---------------------------------------------------------------- sales


def _fetches(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "page_fetches")


def _game_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    return SP.game_sales_table(_fetches(spark, base_dir))


def sales_search_grid(spark: SparkSession, base_dir: str) -> DataFrame:
    """Grid over the genre menu; pages run to the highest result page number in the fetch log."""
    fetches = _fetches(spark, base_dir)
    menu = SP.genres(fetches).select("genre").distinct()
    bound = fetches.filter(F.col("kind") == "sales").agg(F.max("page").alias("_max_pages")).withColumn("_k", F.lit(1))
    # one-row side
    genres = menu.withColumn("_k", F.lit(1)).join(F.broadcast(bound), "_k").filter(F.col("_max_pages") >= 1)
    return SA.sales_search_grid(genres, F.col("_max_pages"))


def pages_before_first_empty(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales result pages per genre and console that come before the first page without rows."""
    return SA.pages_before_first_empty(SP.page_row_counts(SP.sales_pages(_fetches(spark, base_dir))))


def clean_game_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed sales rows: amounts in millions, console names expanded, release year."""
    return SA.clean_game_sales(extract_sales_rows(spark, base_dir))


def normalize_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw date string of sales rows and review blocks with its parsed date."""
    return SA.normalize_dates(SP.date_strings(_fetches(spark, base_dir)))


def normalize_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw sales amount string with its value in millions."""
    return SA.normalize_amounts(SA.amount_strings(extract_sales_rows(spark, base_dir)))


def build_game_sales(
    spark: SparkSession, base_dir: str, target: str | None = None, consoles=SA.SALES_CONSOLES, genres=None
) -> DataFrame:
    """Write the cleaned game_sales table, replacing the previous version; read back."""
    out = f"{target or S.work_dir(spark, 'game_sales')}/game_sales"
    SK.replace_table(SP.game_sales_table(_fetches(spark, base_dir), consoles, genres), out)
    return SK.read_current(spark, out)


def sales_by_genre_year(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games and summed sales per genre and release year."""
    return SA.sales_by_genre_year(_game_sales(spark, base_dir))


def top_selling_per_console(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten best-selling games of each console."""
    return SA.top_selling_per_console(_game_sales(spark, base_dir))


def developer_sales_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Games, summed sales and best seller per developer in the sales data."""
    return SA.developer_sales_totals(_game_sales(spark, base_dir))


# ---------------------------------------------------------------- hardware


def chart_points(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly hardware units per region and console from the chart pages (unreadable pages are rejects)."""
    return SP.chart_points(_fetches(spark, base_dir)).table


def filter_chart_points(spark: SparkSession, base_dir: str, consoles=None, start=None, end=None) -> DataFrame:
    """Chart points of some consoles inside a half-open date range (by default: all of them)."""
    return H.filter_chart_points(chart_points(spark, base_dir), consoles, start, end)


def region_sales_pivot(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly units per console and date, one column per region, gaps as zero."""
    return H.region_sales_pivot(chart_points(spark, base_dir))


def _hardware(spark: SparkSession, base_dir: str) -> DataFrame:
    return SP.hardware_sales_table(_fetches(spark, base_dir)).table


def build_hardware_sales(
    spark: SparkSession, base_dir: str, target: str | None = None, consoles=None, regions=None, start=None, end=None
) -> DataFrame:
    """Write hardware_sales (five regions incl. the residual Others) and the chart rejects; read back."""
    built = SP.hardware_sales_table(_fetches(spark, base_dir), consoles, regions, start, end, with_rejects=True)
    out = target or S.work_dir(spark, "hardware_sales")
    SK.replace_table(built.table, f"{out}/hardware_sales")
    SK.replace_table(built.rejects, f"{out}/chart_rejects")
    return SK.read_current(spark, f"{out}/hardware_sales")


def console_regional_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Yearly units per console and region and each region's share of global units."""
    return H.console_regional_share(_hardware(spark, base_dir))


def hardware_weekly_change(spark: SparkSession, base_dir: str) -> DataFrame:
    """Week-over-week change of hardware units per console and region."""
    return H.hardware_weekly_change(_hardware(spark, base_dir))


# ---------------------------------------------------------------- posts


def _lexicons(spark: SparkSession, base_dir: str) -> TX.Lexicons:
    return TX.Lexicons(
        _t(spark, base_dir, "polarity_lexicon"), _t(spark, base_dir, "valence_lexicon"), _t(spark, base_dir, "blocked_terms")
    )


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return _t(spark, base_dir, "raw_posts")


def _projected(spark: SparkSession, base_dir: str) -> DataFrame:
    return PO.project_posts(_raw(spark, base_dir))


def project_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest version of every post, flattened to typed columns."""
    return _projected(spark, base_dir).select(*PO.PROJECTED_COLUMNS)


def search_posts(spark: SparkSession, base_dir: str, since=None, until=None) -> DataFrame:
    """Default search (tracked hashtags, English, no excluded word), over the whole span unless bounded."""
    return PO.search_posts(_projected(spark, base_dir), since=since, until=until).select("post_id", "datetime")


def cap_posts_per_month(spark: SparkSession, base_dir: str, n: int = PO.POST_CAP) -> DataFrame:
    """The first posts of each month (newest first) among the default search, with position."""
    selected = PO.search_posts(_projected(spark, base_dir))
    return PO.cap_posts_per_month(selected, n).select("post_id", "month", "position")


def previous_month_bounds(spark: SparkSession, base_dir: str) -> DataFrame:
    """First and last day of the previous month for every posting date."""
    return PO.previous_month_bounds(_raw(spark, base_dir))


def extra_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Untracked hashtags of every post, in order with repeats."""
    return PO.extra_hashtags(_projected(spark, base_dir))


def clean_post_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cleaned text of every post (links, mentions, hashtags, punctuation and blocked terms removed)."""
    return TX.clean_post_text(_projected(spark, base_dir), _t(spark, base_dir, "blocked_terms"))


def censor_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lower-cased post text with blocked words and phrases masked, and the number of masks."""
    return TX.censor_terms(_projected(spark, base_dir), _t(spark, base_dir, "blocked_terms"))


def polarity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lexicon polarity and subjectivity of every cleaned post."""
    cleaned = clean_post_text(spark, base_dir)
    return TX.polarity_scores(cleaned, _t(spark, base_dir, "polarity_lexicon"), _t(spark, base_dir, "valence_lexicon"))


def valence_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Valence shares and compound score of every cleaned post."""
    return TX.valence_scores(clean_post_text(spark, base_dir), _t(spark, base_dir, "valence_lexicon"))


def sentiment_labels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive, negative or neutral label of every post from its compound score."""
    return TX.sentiment_labels(valence_scores(spark, base_dir))


def refetched_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts that arrived more than once, with arrivals, versions and like gain."""
    return PO.refetched_posts(_raw(spark, base_dir))


def approx_distinct_authors_monthly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate distinct authors per month (HyperLogLog++ sketch)."""
    return PO.approx_distinct_authors_monthly(_projected(spark, base_dir))


def approx_top_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hashtags holding at least a thousandth of all hashtag occurrences, with counts."""
    return PO.approx_top_hashtags(_projected(spark, base_dir))


def hashtag_cooccurrence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts per month that use two extra hashtags together, for every pair that occurs."""
    return PO.hashtag_cooccurrence(_projected(spark, base_dir))


def _scored_posts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts of the default search over all time, with their compound score."""
    posts = PO.search_posts(_projected(spark, base_dir)).select("post_id", "datetime", "original_text")
    cleaned = TX.add_clean(posts, "original_text", TX.Censor(_t(spark, base_dir, "blocked_terms")))
    return TX.add_valence(cleaned, "cleaned_text", TX.valence_map(_t(spark, base_dir, "valence_lexicon")))


def post_sales_lag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Correlation of weekly console sales with the number and mood of posts some weeks before or after."""
    return TR.post_sales_lag(_scored_posts(spark, base_dir), _hardware(spark, base_dir))


def console_month_dashboard(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the dashboard table: sales, releases, reviews and posts of each console and month; read back."""
    listed = _listed(spark, base_dir)
    games = G.games_table(_fetches(spark, base_dir), listed, _t(spark, base_dir, "catalog_lines")).table
    critic, user = (build(_fetches(spark, base_dir), listed).table for build in (G.critic_reviews_table, G.user_reviews_table))
    dashboard = TR.console_months(_hardware(spark, base_dir), games, critic, user, _scored_posts(spark, base_dir))
    out = f"{target or S.work_dir(spark, 'dashboard')}/console_months"
    SK.replace_table(dashboard, out)
    return SK.read_current(spark, out)


def build_market_extract(
    spark: SparkSession,
    base_dir: str,
    target: str | None = None,
    consoles=("XS", "XOne"),
    regions=("USA", "Japan"),
    start=dt.date(2023, 1, 1),
    end=dt.date(2024, 1, 1),
    genres=("Shooter", "Racing"),
    hashtags=("xboxone", "xboxseriesx", "xboxseriess", "gaming"),
    lang: str | None = "es",
    exclude=(),
) -> DataFrame:
    """Write the hardware sales, game sales and posts of one market study; one row per table with its size and total."""
    out = target or S.work_dir(spark, "market_extract")
    posts = PPL.posts_between(
        _raw(spark, base_dir), _lexicons(spark, base_dir), start, end, cap=None, hashtags=hashtags, lang=lang, exclude=exclude
    )
    SK.replace_table(posts.select(*PPL.POSTS_COLUMNS), f"{out}/posts")
    tables = [
        ("hardware_sales", build_hardware_sales(spark, base_dir, out, consoles, regions, start, end), "sales"),
        ("game_sales", build_game_sales(spark, base_dir, out, consoles or SA.SALES_CONSOLES, genres), "total_sales"),
        ("posts", SK.read_current(spark, f"{out}/posts"), "likes"),
    ]
    sums = [
        df.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.coalesce(F.sum(amount).cast("double"), F.lit(0.0)).alias("total"),
        )
        for name, df, amount in tables
    ]
    return sums[0].unionByName(sums[1]).unionByName(sums[2])


# Month built by the single-month job when none is given: the last month the feed covers.
DEFAULT_POST_MONTH = dt.date(2024, 12, 1)


def build_posts_month(
    spark: SparkSession,
    base_dir: str,
    month=DEFAULT_POST_MONTH,
    target: str | None = None,
    cap: int | None = PO.POST_CAP,
    versions: str | None = None,
) -> DataFrame:
    """Write one month of enriched posts as its own part of the posts table; return that month.

    With ``versions``, the folder that ``merge_post_landings`` keeps, only the
    month's part of the latest versions is read instead of the whole feed.
    """
    month = PPL.month_start(PPL._as_date(month))
    raw = LA.latest_versions_of(spark, versions, month) if versions else _raw(spark, base_dir)
    posts = PPL.posts_month(raw, _lexicons(spark, base_dir), month, cap).select("month", *PPL.POSTS_COLUMNS)
    table = SK.replace_parts(posts, f"{target or S.work_dir(spark, 'posts_month')}/posts", "month", [month])
    return table.filter(F.col("month") == month).select(*PPL.POSTS_COLUMNS)


def _backfill(spark: SparkSession, base_dir: str, **settings) -> DataFrame:
    return PPL.backfill(_raw(spark, base_dir), _lexicons(spark, base_dir), **settings)


BACKFILL_COLUMNS = ("month", "post_id", "datetime", "cleaned_text", "sentiment", "compound_score", "username", "extra_hashtags")


def _stored_months(spark: SparkSession, base_dir: str, target: str, first_run, last_run, cap: int | None) -> DataFrame:
    posts = _backfill(spark, base_dir, first_run=first_run, last_run=last_run, cap=cap)
    return SK.replace_parts(posts, f"{target}/posts", "month", PPL.month_dates(first_run, last_run))


def backfill_post_months(
    spark: SparkSession,
    base_dir: str,
    target: str | None = None,
    first_run=PPL.FIRST_RUN,
    last_run=PPL.LAST_RUN,
    cap: int | None = PO.POST_CAP,
) -> DataFrame:
    """Write every covered month as its own part (reruns replace only those months, empty ones too); return the table."""
    out = target or S.work_dir(spark, "posts_backfill")
    return _stored_months(spark, base_dir, out, first_run, last_run, cap).select(*BACKFILL_COLUMNS)


def union_shards(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Stack the stored monthly tables into one posts table that names each row's month; return it."""
    out = target or S.work_dir(spark, "all_posts")
    table = _stored_months(spark, base_dir, out, PPL.FIRST_RUN, PPL.LAST_RUN, PO.POST_CAP)
    months = SK.read_each_part(spark, f"{out}/posts")
    stacked = SK.union_shards(months, tag="month").withColumn("month", F.to_date("month")) if months else table
    SK.replace_table(stacked.select("month", *PPL.POSTS_COLUMNS), f"{out}/all_posts")
    return SK.read_current(spark, f"{out}/all_posts")


def merge_post_landings(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Merge landings not merged yet into the stored table of latest post versions; return the log of what each changed."""
    return LA.merge_landings(_raw(spark, base_dir), target or S.work_dir(spark, "post_versions"))


def top_hashtags(spark: SparkSession, base_dir: str) -> DataFrame:
    """Extra hashtags of all backfilled posts by frequency."""
    return PO.top_hashtags(_backfill(spark, base_dir))


def user_daily_engagement(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts and engagement per author and UTC day over all backfilled posts."""
    return PO.user_daily_engagement(_backfill(spark, base_dir))


def user_engagement_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, likes, retweets and followers per author over all backfilled posts."""
    return PO.user_engagement_totals(_backfill(spark, base_dir))


def monthly_sentiment_by_hashtag(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, sentiment mix and mean compound score per month and tracked hashtag."""
    return PO.monthly_sentiment_by_hashtag(_backfill(spark, base_dir))


def load_new_post_months(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Backfill into monthly partitions, then load the months that the stored table lacks; return the table."""
    out = target or S.work_dir(spark, "posts_load")
    partitions = _stored_months(spark, base_dir, out, PPL.FIRST_RUN, PPL.LAST_RUN, PO.POST_CAP)
    return SK.load_new_months(partitions, f"{out}/posts_table").select("month", "post_id")


def post_reports(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Load all months, then store top hashtags, daily engagement and user totals; one row per table."""
    out = target or S.work_dir(spark, "post_reports")
    months = _stored_months(spark, base_dir, out, PPL.FIRST_RUN, PPL.LAST_RUN, PO.POST_CAP)
    posts = SK.load_new_months(months, f"{out}/posts_table")
    counts = SK.materialize_reports(
        {
            "top_hashtags": PO.top_hashtags(posts),
            "user_daily_engagement": PO.user_daily_engagement(posts),
            "user_engagement_totals": PO.user_engagement_totals(posts),
        },
        f"{out}/reports",
    )
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# ---------------------------------------------------------------- approximate matching


def fuzzy_title_match(spark: SparkSession, base_dir: str, threshold: float = M.DEFAULT_THRESHOLD) -> DataFrame:
    """Best catalog title for every game name by token-sort similarity at or above a threshold."""
    names = extract_game_metadata(spark, base_dir).select("name")
    return M.fuzzy_title_match(names, read_catalog(spark, base_dir), threshold)


def title_entity_clusters(spark: SparkSession, base_dir: str, threshold: float = M.DEFAULT_THRESHOLD) -> DataFrame:
    """Titles of games, sales rows and the catalog grouped into clusters of similar titles."""
    titles = (
        _games(spark, base_dir).select(F.col("name").alias("title"), F.lit("games").alias("source"))
        .unionByName(_game_sales(spark, base_dir).select(F.col("game").alias("title"), F.lit("sales").alias("source")))
        .unionByName(read_catalog(spark, base_dir).select(F.col("game").alias("title"), F.lit("catalog").alias("source")))
    )
    return M.title_clusters(titles, threshold)


# ---------------------------------------------------------------- reviews


def _reviews(spark: SparkSession, base_dir: str) -> tuple[DataFrame, DataFrame]:
    """Critic and user reviews of the same listed games."""
    fetches, listed = _fetches(spark, base_dir), _listed(spark, base_dir)
    return G.critic_reviews_table(fetches, listed).table, G.user_reviews_table(fetches, listed).table


def _user(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.user_reviews_table(_fetches(spark, base_dir), _listed(spark, base_dir)).table


def critic_user_score_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean critic score against ten times the mean user score per game and platform."""
    return RV.critic_user_score_gap(*_reviews(spark, base_dir))


def review_volume_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    """Critic and user reviews per platform and month, with the mean user score."""
    return RV.review_volume_by_month(*_reviews(spark, base_dir))


def critic_outlet_leaning(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much harsher or kinder each critic outlet scores than others reviewing the same games."""
    return RV.critic_outlet_leaning(G.critic_reviews_table(_fetches(spark, base_dir), _listed(spark, base_dir)).table)


def fair_game_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Critic scores of games as if the same critics had reviewed them all."""
    return RV.fair_game_scores(G.critic_reviews_table(_fetches(spark, base_dir), _listed(spark, base_dir)).table)


def review_keywords(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words of archived user reviews with how strongly each marks a good or a bad one."""
    return RV.review_keywords(_t(spark, base_dir, "review_archive"))


def review_text_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """User review texts cleaned like posts and scored with the valence lexicon, against their scores."""
    reviews = _user(spark, base_dir).select("url", "position", "platform", "score", "review")
    cleaned = TX.add_clean(reviews, "review", TX.Censor(_t(spark, base_dir, "blocked_terms"))).drop("review")
    lexicon = TX.valence_map(_t(spark, base_dir, "valence_lexicon"))
    scored = TX.add_valence(cleaned, "cleaned_text", lexicon, key=("url", "position"))
    return RV.review_text_sentiment(scored)


def approx_review_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of user review scores per platform."""
    return RV.approx_review_score_quantiles(_user(spark, base_dir))


def review_score_model(spark: SparkSession, base_dir: str) -> DataFrame:
    """A text model of user review scores; every review with its predicted score."""
    return MD.review_score_model(stored(_user(spark, base_dir), "user_reviews"))


# ---------------------------------------------------------------- stored tables


def load_snapshot_tables(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Write the month's five tables, then replace each stored table from all its parts atomically."""
    out = target or S.work_dir(spark, "snapshots")
    builds = {
        "games": build_games,
        "critic_reviews": build_critic_reviews,
        "user_reviews": build_user_reviews,
        "game_sales": build_game_sales,
        "hardware_sales": build_hardware_sales,
    }
    counts = []
    for name, build in builds.items():
        SK.replace_table(build(spark, base_dir, f"{out}/month"), f"{out}/tables/{name}")
        counts.append((name, SK.read_current(spark, f"{out}/tables/{name}").count()))
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def rating_reports(spark: SparkSession, base_dir: str, target: str | None = None) -> DataFrame:
    """Store the six rating reports, each replacing its previous version; one row per table."""
    out = target or S.work_dir(spark, "rating_reports")
    # build games once; all six reports read the stored table
    games = build_games(spark, base_dir, out)
    scores = R.weighted_scores(games)
    stats = R.developer_stats(scores)
    counts = SK.materialize_reports(
        {
            "weighted_scores": scores,
            "developer_stats": stats,
            "developer_ranking": R.developer_ranking(stats),
            "genre_stats": R.genre_stats(games),
            "releases_per_year": R.releases_per_year(games),
            "yearly_performance": R.yearly_performance(games),
        },
        f"{out}/reports",
    )
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


def sales_vs_ratings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales rows beside rated games with the same normalised title and platform."""
    return M.sales_vs_ratings(_game_sales(spark, base_dir), _games(spark, base_dir))


def genre_sales_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each genre's share of a console's yearly game sales."""
    return SA.genre_sales_share(_game_sales(spark, base_dir))


def review_score_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """User reviews per platform and given score, with each score's share."""
    return RV.review_score_distribution(_user(spark, base_dir))


def catalog_duplicate_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Catalog titles listed more than once, with their statuses (a data-quality report on the export)."""
    return CAT.catalog_duplicate_titles(read_catalog(spark, base_dir))


def author_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posts, mean compound score and positive and negative shares per author over all backfilled posts."""
    return PO.author_sentiment(_backfill(spark, base_dir))
