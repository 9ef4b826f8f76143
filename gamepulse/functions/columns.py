"""Column expressions shared by the operators.

Everything here returns a Spark ``Column`` built from built-in functions, so it
runs in the JVM and, outside higher-order functions, inside generated code.
Dates are computed from epoch microseconds, which makes every "UTC day" and
"UTC month" independent of the session time zone.
"""

from __future__ import annotations

import json

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MILLIS_PER_DAY = 86_400_000

# Hashtags the post search tracks (lower case).
TRACKED_HASHTAGS = (
    "xbox",
    "xboxseriesx",
    "xboxseriess",
    "xboxone",
    "xboxgames",
    "xboxgamepass",
    "xboxlive",
    "xboxcommunity",
    "xboxlivegold",
    "xboxgamepassultimate",
    "gamepassultimate",
)

# Words that exclude a post from the search.
EXCLUDED_WORDS = (
    "sale",
    "discount",
    "buy",
    "shop",
    "promote",
    "click",
    "shopify",
    "playstation",
    "ps5",
    "ps4",
    "nintendo",
    "nintendoswitch",
)

# Sales-site console codes and their full names; XB only occurs in game sales.
GAME_SALES_CONSOLES = {"XS": "Xbox Series X", "XOne": "Xbox One", "X360": "Xbox 360", "XB": "Xbox"}
HARDWARE_CONSOLES = {"XS": "Xbox Series X", "XOne": "Xbox One", "X360": "Xbox 360"}

# Letters, digits and underscore in any script: a "word character".
WORD_CHARS = r"\p{L}\p{N}_"
# ASCII punctuation, removed from post text without leaving a space.
ASCII_PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def col(c) -> Column:
    """A column from a name or a column."""
    return F.col(c) if isinstance(c, str) else c


# ---------------------------------------------------------------- time


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(col(ts)) / MICROS_PER_DAY).cast("int"))


def utc_month(ts) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(ts), "MM")


def epoch_millis_date(ms) -> Column:
    """UTC date of an epoch-milliseconds value."""
    return F.date_from_unix_date(F.floor(col(ms) / MILLIS_PER_DAY).cast("int"))


def previous_month_first(d) -> Column:
    """First day of the month before ``d``'s month."""
    return F.add_months(F.trunc(col(d), "MM"), -1)


def previous_month_last(d) -> Column:
    """Last day of the month before ``d``'s month."""
    return F.date_sub(F.trunc(col(d), "MM"), 1)


# ---------------------------------------------------------------- parsing


# Date layouts accepted for scraped dates, tried in this order. Two-digit years
# come before four-digit ones so that "20" is read as 2020, never as year 20.
DATE_LAYOUTS = ("MMMM d, yyyy", "MMM d, yyyy", "d MMM yy", "d MMM yyyy", "yyyy-MM-dd")


def clean_date_text(s) -> Column:
    """Trim, collapse runs of spaces and drop an ordinal suffix after a digit."""
    s = F.regexp_replace(F.trim(col(s)), r"\s+", " ")
    return F.regexp_replace(s, r"(?i)(\d)(?:st|nd|rd|th)\b", "$1")


def parse_date_text(s, layouts=DATE_LAYOUTS) -> Column:
    """Read ``September 20, 2019``, ``Mar 25, 2022``, ``4th Jul 20`` or ISO dates; NULL otherwise."""
    text = clean_date_text(s)
    return F.coalesce(*[F.try_to_date(text, fmt) for fmt in layouts])


def parse_month_day_year(s, layout: str) -> Column:
    """Read one layout after collapsing spaces; NULL when it does not fit."""
    text = F.regexp_replace(F.trim(col(s)), r"\s+", " ")
    return F.try_to_date(text, layout)


_NUMBER = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"


def parse_amount(s) -> Column:
    """``4.56m`` -> 4.56, ``3`` -> 3.0; anything else NULL. Values stay in millions."""
    text = F.trim(col(s))
    number = F.trim(F.regexp_replace(text, "m$", ""))
    return F.when(number.rlike(_NUMBER), number.try_cast("double"))


def leading_int(s) -> Column:
    """Integer at the start of a string (after spaces), else NULL."""
    digits = F.regexp_extract(col(s), r"^\s*([0-9]+)", 1)
    return F.when(digits != "", digits.try_cast("bigint"))


def int_text(s) -> Column:
    """A whole string that is an integer, else NULL."""
    text = F.trim(col(s))
    return F.when(text.rlike(r"^[+-]?[0-9]+$"), text.try_cast("int"))


def blank_to_null(s, nulls=("", "NA", "N/A")) -> Column:
    """Trimmed text, with empty and not-available markers as NULL."""
    text = F.trim(col(s))
    return F.when(~text.isin(*nulls), text)


def recode(c, mapping: dict) -> Column:
    """Replace values found in ``mapping``; other values pass through."""
    m = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(m, col(c)), col(c))


# ---------------------------------------------------------------- posts


def hashtags(text) -> Column:
    """Lower-cased '#'-prefixed runs of word characters, in text order, repeats kept."""
    found = F.regexp_extract_all(F.coalesce(col(text), F.lit("")), F.lit(f"#([{WORD_CHARS}]+)"), 1)
    return F.transform(found, lambda t: F.lower(t))


def words(text) -> Column:
    """Lower-cased runs of word characters."""
    return F.regexp_extract_all(F.lower(F.coalesce(col(text), F.lit(""))), F.lit(f"[{WORD_CHARS}]+"), 0)


def string_array(values) -> Column:
    """A literal ``array<string>``."""
    return F.array(*[F.lit(v) for v in values]).cast("array<string>")


def extra_hashtags(text, tracked=TRACKED_HASHTAGS) -> Column:
    """Hashtags other than the tracked ones, in order, repeats kept."""
    tracked_arr = string_array(tracked)
    return F.filter(hashtags(text), lambda t: ~F.array_contains(tracked_arr, t))


def strip_links_mentions_tags(text) -> Column:
    """First cleaning steps: links, then mentions, then hashtags are deleted."""
    s = F.coalesce(col(text), F.lit(""))
    s = F.regexp_replace(s, r"(?U)(?:https?://|www\.)\S*", "")
    s = F.regexp_replace(s, r"(?U)@\S*", "")
    s = F.regexp_replace(s, rf"#[{WORD_CHARS}-]*", "")
    return s


def strip_punctuation(text) -> Column:
    """Delete ASCII punctuation (underscore included) without leaving spaces."""
    return F.translate(col(text), ASCII_PUNCTUATION, "")


def tokens(text) -> Column:
    """Runs of letters and digits."""
    return F.regexp_extract_all(col(text), F.lit(r"[\p{L}\p{N}]+"), 0)


# ---------------------------------------------------------------- lookups


def constant_map(entries: dict, value_type: str) -> Column:
    """A constant ``map<string, value_type>`` built from a bounded driver-side dict.

    The map travels as one JSON literal that the optimizer folds once, so the
    plan stays small even for a few thousand entries.
    """
    return F.from_json(F.lit(json.dumps(entries, ensure_ascii=False)), f"map<string,{value_type}>")


# ---------------------------------------------------------------- scores

Z_95 = 1.96


def weighted_score(score, count, saturation, k, z: float = Z_95) -> Column:
    """Count-weighted score: the rating formula of the reports, kept exactly as specified.

    For score s and count n: w = k * min(n / N, 1),
    spread = max(s * (1 - s) / n, 0) + min((k * z * n / N)^2 / (4 * n^2), 0.1),
    weighted = (s + w * z^2 / (2n) - w * z * sqrt(spread)) / (1 + w * z^2 / n).
    Scores are not rescaled.
    """
    s = col(score).cast("double")
    n = col(count).cast("double")
    big_n = saturation if isinstance(saturation, Column) else F.lit(float(saturation))
    w = F.lit(float(k)) * F.least(n / big_n, F.lit(1.0))
    spread = F.greatest(s * (F.lit(1.0) - s) / n, F.lit(0.0)) + F.least(
        F.pow(F.lit(float(k) * z) * n / big_n, 2) / (F.lit(4.0) * n * n), F.lit(0.1)
    )
    z2 = z * z
    return (s + w * z2 / (F.lit(2.0) * n) - w * z * F.sqrt(spread)) / (F.lit(1.0) + w * z2 / n)


def normalized_title(s) -> Column:
    """Token-sort form of a title: drop U+0080..U+00FF, other non-word characters to spaces,
    lower-case, split on white space, sort the tokens and join them with single spaces."""
    t = F.regexp_replace(col(s), r"[\x{80}-\x{FF}]", "")
    t = F.regexp_replace(t, rf"[^{WORD_CHARS}]", " ")
    t = F.lower(F.trim(t))
    parts = F.filter(F.split(t, r"\s+"), lambda x: x != "")
    return F.array_join(F.array_sort(parts), " ")
