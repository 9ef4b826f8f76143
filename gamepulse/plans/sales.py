"""Sales-site builds: result pages to ``game_sales``, chart pages to ``hardware_sales``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.operators import hardware as H
from gamepulse.operators import pages as P
from gamepulse.operators import sales as SA
from gamepulse.plans.games import Built
from gamepulse.sources.storage import stored

GAME_SALES_COLUMNS = (
    "url", "row", "rank", "game", "console", "publisher", "developer",
    *SA.AMOUNT_COLUMNS, "genre", "release_year",
)


def genres(fetches: DataFrame) -> DataFrame:
    """Genres of the genre menu page."""
    return P.extract_genres(P.deciding_pages(fetches, ["genres"]))


def sales_pages(fetches: DataFrame) -> DataFrame:
    """Records of every ``ok`` sales result page, stored: its row counts and its rows are both read."""
    return stored(P.deciding_records(fetches, ["sales"], ("sales",)).drop("kind", "attempt", "region"), "sales_pages")


def page_row_counts(records: DataFrame) -> DataFrame:
    """Data rows per parsed sales page (0 without a table)."""
    return records.select(
        "url", "genre", "console", "page", F.coalesce(F.size("rows"), F.lit(0)).cast("bigint").alias("rows")
    )


def game_sales_table(fetches: DataFrame, consoles=SA.SALES_CONSOLES, of_genres=None) -> DataFrame:
    """Cleaned rows of every kept result page: searched genres and consoles, pages before the first empty one.

    Without ``of_genres`` the genres are those of the genre menu.
    """
    searched = fetches.filter((F.col("kind") != "sales") | (F.col("console").isin(list(consoles)) & (F.col("page") >= 1)))
    if of_genres is None:
        records = sales_pages(searched).join(genres(fetches).select("genre").distinct(), "genre", "left_semi")
    else:
        records = sales_pages(searched.filter(F.col("genre").isin(list(of_genres))))
    kept = SA.pages_before_first_empty(page_row_counts(records)).select("genre", "console", "page")
    rows = P.extract_sales_rows(records.join(kept, ["genre", "console", "page"], "left_semi"))
    return SA.clean_game_sales(rows).select(*GAME_SALES_COLUMNS)


def chart_pages(fetches: DataFrame) -> DataFrame:
    """Deciding ``ok`` attempts of the chart pages."""
    return P.deciding_pages(fetches, ["chart"])


def chart_points(fetches: DataFrame, with_rejects: bool = False) -> Built:
    """Chart points with the rejected chart pages. Callers that use both say so; then the pages are read once."""
    parsed = P.parse_charts(chart_pages(fetches))
    if with_rejects:
        parsed = stored(parsed, "charts")
    return Built(P.chart_points_from_parsed(parsed), P.chart_rejects(parsed))


def hardware_sales_table(fetches: DataFrame, consoles=None, regions=None, start=None, end=None, with_rejects: bool = False) -> Built:
    """The hardware_sales table with the rejected chart pages.

    Console codes, regions and a half-open date range narrow the table; None keeps all.
    """
    points = chart_points(fetches, with_rejects)
    table = H.hardware_sales(H.filter_chart_points(points.table, consoles, start, end))
    if regions is not None:
        table = table.filter(F.col("region").isin(list(regions)))
    return Built(table, points.rejects)


def date_strings(fetches: DataFrame) -> DataFrame:
    """Distinct raw date strings of sales rows and review blocks."""
    rows = P.extract_sales_rows(P.deciding_records(fetches, ["sales"], ("sales",)))
    sales_dates = rows.select(F.explode(F.array("release_date", "last_update")).alias("raw"))
    critic = P.deciding_records(fetches, ["critic"], ("critic",))
    user = P.deciding_records(fetches, ["user"], ("user",))
    review_dates = critic.select(F.explode("blocks.date_text").alias("raw")).unionByName(
        user.select(F.explode("blocks.date_text").alias("raw"))
    )
    both = sales_dates.unionByName(review_dates)
    return both.filter(F.col("raw").isNotNull()).distinct()
