"""The subscription catalog export.

The export arrives as one row per CSV line (``line_no``, ``line``): a title
line, a header line, then data lines whose fields may be double-quoted, hold
commas and double their quotes. Fields are split with a regular expression in
the JVM, and the header row locates the Game and Status columns, so the whole
parse is a narrow projection plus a one-row broadcast of the header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER_LINE = 2
_FIELD = r',("(?:[^"]|"")*"|[^,]*)'


def csv_fields(line) -> F.Column:
    """Split one CSV line into its fields, unquoting quoted ones."""
    # a comma before every field, so that an empty first field is one too
    raw = F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD), 1)
    return F.transform(
        raw,
        lambda f: F.when(
            f.rlike(r'^".*"$') & (F.length(f) >= 2),
            F.regexp_replace(F.substring(f, F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def read_catalog(catalog_lines: DataFrame, game_column: str = "Game", status_column: str = "Status") -> DataFrame:
    """Catalog rows: position (the line number), game and status exactly as written.

    Line 1 is dropped, line 2 is the header, empty lines are skipped and
    empty or missing fields are NULL. Repeated titles stay.
    """
    header = catalog_lines.filter(F.col("line_no") == HEADER_LINE).select(
        F.array_position(csv_fields(F.col("line")), game_column).alias("_game_at"),
        F.array_position(csv_fields(F.col("line")), status_column).alias("_status_at"),
        F.lit(1).alias("_k"),
    )
    body = catalog_lines.filter((F.col("line_no") > HEADER_LINE) & (F.col("line") != "")).select(
        F.col("line_no").cast("bigint").alias("position"), csv_fields(F.col("line")).alias("_f"), F.lit(1).alias("_k")
    )
    joined = body.join(F.broadcast(header), "_k", "inner")

    def field(at):
        value = F.when(F.col(at) > 0, F.try_element_at(F.col("_f"), F.col(at).cast("int")))
        return F.when(value != "", value)

    return joined.select("position", field("_game_at").alias("game"), field("_status_at").alias("status"))


def first_status_per_title(catalog: DataFrame) -> DataFrame:
    """One row per catalog title: the status of its earliest line (which may be NULL)."""
    return catalog.filter(F.col("game").isNotNull()).groupBy("game").agg(
        F.min_by("status", "position").alias("status"), F.min("position").alias("position")
    )


def catalog_duplicate_titles(catalog: DataFrame) -> DataFrame:
    """Titles listed more than once in the export, with line count, distinct statuses and the winning status.

    The winning status is that of the earliest line, the one exact matching uses.
    Statuses come from a handful of values, so the per-title set stays small.
    """
    titled = catalog.filter(F.col("game").isNotNull())
    return (
        titled.groupBy("game")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.array_sort(F.collect_set("status")).alias("statuses"),
            F.min_by("status", "position").alias("first_status"),
            F.max_by("status", "position").alias("last_status"),
        )
        .filter(F.col("lines") > 1)
    )
