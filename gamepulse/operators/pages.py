"""Fetch-log triage and extraction of records from stored pages.

Plan shape, and why:

* ``classify_attempts`` is a narrow projection: each fetch attempt is judged
  with JVM regular expressions (status, no-reviews banner, JSON-LD present,
  first review block valid), so the fetch log never crosses into Python.
* ``page_triage`` groups the small judged rows by URL: one shuffle, keyed on
  ``url``, with map-side partial aggregation.
* ``likely_pages`` leaves out pages that nobody asks for before they are judged or
  read: bitmaps of hashed URLs, of a fixed size, are tested at the scan.
* ``judged_records`` has verdict and content of every attempt, for builds that need both.
* ``deciding_records`` reads every usable attempt where it is scanned and then
  keeps each URL's deciding one: html never meets a shuffle, the log is
  scanned once, and repeated log rows collapse in the same exchange.
* ``page_pass`` parses each page once with ``mapInPandas`` and returns raw
  strings; typing and defaults happen in Spark afterwards.
"""

from __future__ import annotations

import io
import os
import re
import uuid
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from gamepulse.functions import columns as C
from gamepulse.functions.markup import read_page

FAILED_AFTER = 8  # a URL whose every attempt must be retried counts as failed from this many tries

RATINGS_SITE = "https://ratings.invalid"

# Banner texts of review pages that have no reviews yet.
NO_CRITIC_REVIEWS = "There are no critic reviews yet."
NO_USER_REVIEWS = "There are no user reviews yet"


def _div_with_class(token: str) -> str:
    """Regex for the opening tag of a div whose class list holds ``token``."""
    return rf"<div(?=[^>]*\bclass\s*=\s*[\"'](?:[^\"']*\s)?{token}(?:\s[^\"']*)?[\"'])[^>]*>"


_LD_JSON_TAG = r"(?is)<script[^>]*\btype\s*=\s*[\"']?application/ld\+json[\"']?[^>]*>"
_LD_JSON = _LD_JSON_TAG + r"(.*?)</script>"
_BANNER_TAG = (
    r"(?is)<div(?=[^>]*\bclass\s*=\s*[\"'](?=(?:[^\"']*\s)?review_top(?:[\s\"']))"
    r"(?=(?:[^\"']*\s)?review_top_l(?:[\s\"']))[^\"']*[\"'])[^>]*>"
)
_LAST_PAGE_ITEM = (
    r"(?is)<li(?=[^>]*\bclass\s*=\s*[\"'](?=(?:[^\"']*\s)?page(?:[\s\"']))"
    r"(?=(?:[^\"']*\s)?last_page(?:[\s\"']))[^\"']*[\"'])[^>]*>(.*?)</li>"
)
_PAGE_NUM_LINK = r"(?is)<a(?=[^>]*\bclass\s*=\s*[\"'](?:[^\"']*\s)?page_num(?:[\s\"']))[^>]*>(.*?)</a>"
_BLOCK = _div_with_class("review_content")
_FIRST_BLOCK = rf"(?s){_BLOCK}(.*?)(?={_BLOCK}|\z)"


def banner_content(html: F.Column) -> F.Column:
    """What the page's first banner holds, up to the tag that closes it; NULL without a banner.

    A fold over the div tags behind the banner's own counts how many are open,
    so divs may be nested to any depth.
    """
    rest = F.regexp_extract(html, _BANNER_TAG + "(.*)", 1)
    between = F.split(rest, r"(?is)</?div\b[^>]*+>")
    slashes = F.regexp_extract_all(rest, F.lit(r"(?is)<(/?)div\b[^>]*+>"), 1)
    start = F.struct(F.lit(1).alias("open"), F.lit(0).alias("seen"))
    step = lambda s, slash: F.when(s["open"] == 0, s).otherwise(
        F.struct((s["open"] + F.when(slash == "/", -1).otherwise(1)).alias("open"), (s["seen"] + 1).alias("seen"))
    )
    held = F.aggregate(slashes, start, step, lambda s: F.when(s["open"] == 0, s["seen"]).otherwise(s["seen"] + 1))
    return F.when(html.contains("review_top_l") & html.rlike(_BANNER_TAG), F.array_join(F.slice(between, 1, held), "<div>"))


def classify_attempts(fetches: DataFrame) -> DataFrame:
    """Add ``verdict`` to every fetch attempt: dead, retry, empty or ok."""
    html = F.coalesce(F.col("html"), F.lit(""))
    texts = (NO_CRITIC_REVIEWS, NO_USER_REVIEWS)
    # few pages hold the texts anywhere, so few banners are taken apart
    anywhere = html.contains(texts[0]) | html.contains(texts[1])
    no_reviews = F.when(anywhere, banner_content(html).rlike("|".join(map(re.escape, texts))))
    first_block = F.regexp_extract(html, _FIRST_BLOCK, 1)
    has_source = first_block.rlike("(?s)" + _div_with_class("source"))
    has_name = first_block.rlike("(?s)" + _div_with_class("name"))
    kind = F.col("kind")
    verdict = (
        F.when(F.col("status") == 404, "dead")
        .when(F.col("status").isNull() | (F.col("status") == 429), "retry")
        .when(no_reviews, "empty")
        .when((kind == "game") & ~html.rlike(_LD_JSON_TAG), "retry")
        .when((kind == "critic") & ~has_source, "retry")
        .when((kind == "user") & ~has_name, "retry")
        .otherwise("ok")
    )
    return fetches.withColumn("verdict", verdict)


PAGED_KINDS = ("critic", "user", "listing")


def pager_last_index(html_col="html") -> F.Column:
    """Last page index shown by a page's pager, in the JVM: the integer text of the last
    ``a.page_num`` inside the first ``li.page.last_page``, minus 1. No pager gives 0, a
    non-integer text NULL."""
    html = F.coalesce(C.col(html_col), F.lit(""))
    item = F.regexp_extract(html, _LAST_PAGE_ITEM, 1)
    links = F.regexp_extract_all(item, F.lit(_PAGE_NUM_LINK), 1)
    last = F.regexp_replace(F.try_element_at(links, F.lit(-1)), "<[^>]*>", "")
    return F.when(~html.rlike(_LAST_PAGE_ITEM) | (F.size(links) == 0), F.lit(0)).otherwise(C.int_text(last) - 1)


def _paged_last_index() -> F.Column:
    return F.when(F.col("kind").isin(list(PAGED_KINDS)), pager_last_index())


# Verdicts coded so that one integer min() picks the earliest decisive attempt.
_CODES = {"dead": 1, "empty": 2, "ok": 3}


def decision_key() -> F.Column:
    """attempt * 8 + verdict code for attempts that decide; NULL for attempts needing a retry."""
    code = F.create_map(*[F.lit(x) for kv in _CODES.items() for x in kv])
    return F.when(
        F.col("verdict") != "retry", F.col("attempt").cast("long") * 8 + F.try_element_at(code, F.col("verdict"))
    )


def triage_outcomes(agg: DataFrame, by: tuple, max_attempts: int = FAILED_AFTER, keep: tuple = ()) -> DataFrame:
    """Decode ``_key`` (min decision key) and ``tries`` into outcome and deciding attempt."""
    decided_code = F.col("_key") % 8
    outcome = (
        F.when(decided_code == 1, "dead")
        .when(decided_code == 2, "empty")
        .when(decided_code == 3, "ok")
        .when(F.col("tries") >= max_attempts, "failed")
        .otherwise("retry")
    )
    return agg.select(
        "url",
        *by,
        outcome.alias("outcome"),
        (F.col("_key") / 8).cast("int").alias("attempt"),
        F.col("tries").cast("int").alias("tries"),
        *keep,
    )


def page_triage(
    fetches: DataFrame, by: tuple = ("kind",), max_attempts: int = FAILED_AFTER, with_last_index: bool = False
) -> DataFrame:
    """One outcome per URL: that of the lowest attempt not needing a retry.

    A URL whose every attempt needs a retry is ``failed`` from ``max_attempts``
    distinct attempts on, else ``retry``. Repeated log rows count once.
    Output: url, *by, outcome, attempt, tries (and ``last_index``, the pager
    of the deciding attempt of paged kinds, when asked for). ``fetches`` may be
    ``judged_records``; then no html is read.
    """
    extra = ["_li"] if with_last_index else []
    if "verdict" in fetches.columns:
        judged = fetches
    else:
        judged = classify_attempts(fetches.select("url", "attempt", "status", "html", *by))
        if with_last_index:
            judged = judged.withColumn("_li", _paged_last_index())
    judged = judged.select("url", "attempt", "verdict", *by, *extra)
    # One shuffle: hash partitioning on url satisfies both groupings below, so
    # folding repeated attempts and counting distinct attempts need no second exchange.
    per_attempt = judged.repartition("url").groupBy("url", *by, "attempt").agg(
        F.min(decision_key()).alias("_k"), *[F.min(c).alias(c) for c in extra]
    )
    aggs = [F.min("_k").alias("_key"), F.count(F.lit(1)).alias("tries")]
    if with_last_index:
        aggs.append(F.min_by("_li", "_k").alias("_li"))
    agg = per_attempt.groupBy("url", *by).agg(*aggs)
    out = triage_outcomes(agg, by, max_attempts, keep=tuple(extra))
    if with_last_index:
        out = out.withColumn("last_index", F.when(F.col("outcome") == "ok", F.col("_li"))).drop("_li")
    return out


PAGE_COLUMNS = ("url", "kind", "attempt", "html", "console", "genre", "region", "page")


def _first_decisive(rows: DataFrame) -> DataFrame:
    """Each URL's first attempt that needs no retry, if it is ``ok``; ``rows`` carries ``verdict``."""
    w = Window.partitionBy("url", "kind").orderBy("_key")
    ranked = rows.withColumn("_key", decision_key()).withColumn("_r", F.row_number().over(w))
    return ranked.filter((F.col("_r") == 1) & (F.col("verdict") == "ok")).drop("_key", "_r", "verdict")


def _decisive_attempts(fetches: DataFrame, kinds) -> DataFrame:
    """Attempts of some page kinds that need no retry, with html only where it will be read."""
    scoped = fetches.filter(F.col("kind").isin(list(kinds))).select("status", *PAGE_COLUMNS)
    judged = classify_attempts(scoped).filter(F.col("verdict") != "retry").drop("status")
    return judged.withColumn("html", F.when(F.col("verdict") == "ok", F.col("html")))


def deciding_pages(fetches: DataFrame, kinds) -> DataFrame:
    """The html of the deciding attempt of each ``ok`` URL. It is shuffled: for page kinds of few pages."""
    return _first_decisive(_decisive_attempts(fetches, kinds))


def deciding_records(fetches: DataFrame, kinds, parts: tuple = ()) -> DataFrame:
    """What the deciding attempt of each ``ok`` URL holds, as ``read_pages`` reads it."""
    return _first_decisive(read_pages(_decisive_attempts(fetches, kinds), parts))


def judged_records(fetches: DataFrame, kinds, parts: tuple = ()) -> DataFrame:
    """Every attempt of some page kinds with its ``verdict``, pager and, where it is ``ok``, what the page holds."""
    scoped = fetches.filter(F.col("kind").isin(list(kinds))).select("status", *PAGE_COLUMNS)
    judged = classify_attempts(scoped).withColumn("_li", _paged_last_index()).drop("status")
    return read_pages(judged.withColumn("html", F.when(F.col("verdict") == "ok", F.col("html"))), parts)


def ok_records(judged: DataFrame) -> DataFrame:
    """Of ``judged_records``, the deciding attempt of each ``ok`` URL."""
    return _first_decisive(judged.filter(F.col("verdict") != "retry").drop("_li"))


#: Bits of all URL bitmaps together (8 MB), whatever the number of URLs.
URL_BITS = 1 << 26


def likely_pages(pages: DataFrame, urls: DataFrame, url: F.Column | None = None, bits: int = URL_BITS) -> DataFrame:
    """Pages whose ``url`` is among ``urls``, and the few others whose hash meets one of them.

    The URLs' hashes are set in bitmaps of ``bits`` bits in all, small enough
    for every task to hold, so other pages leave at the scan. Join the result
    with ``urls`` to be exact. More URLs than bits only let more pages pass.
    """
    spot = lambda c: F.pmod(F.xxhash64(c), F.lit(bits)) + 1
    bitmaps = urls.select(spot(F.col("url")).alias("_spot")).groupBy(F.bitmap_bucket_number("_spot").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_spot")).alias("_bits")
    )
    placed = pages.withColumn("_spot", spot(F.col("url") if url is None else url))
    bit = F.bitmap_bit_position("_spot")
    byte = F.conv(F.hex(F.substring("_bits", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    held = placed.withColumn("_bucket", F.bitmap_bucket_number("_spot")).join(F.broadcast(bitmaps), "_bucket")
    return held.filter(F.getbit(byte, (bit % 8).cast("int")) == 1).select(*pages.columns)


# ---------------------------------------------------------------- page pass

_SHIPPED: set = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    The archive is written into the session's shared checkpoint folder through
    the Hadoop file system, so every executor can fetch it.
    """
    from gamepulse.session import checkpoint_root

    sc = spark.sparkContext
    ident = id(sc._jsc)
    if ident in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zf:
        for root, _dirs, files in os.walk(package_dir):
            for name in files:
                if name.endswith(".py") or name.endswith(".sql"):
                    full = os.path.join(root, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    target = f"{checkpoint_root(spark)}/gamepulse/code/{uuid.uuid4().hex}/gamepulse.zip"
    jvm = spark._jvm
    path = jvm.org.apache.hadoop.fs.Path(target)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    out = fs.create(path, True)
    try:
        out.write(bytearray(buffer.getvalue()))
    finally:
        out.close()
    sc.addPyFile(target)
    _SHIPPED.add(ident)


PART_SCHEMAS = {
    "identity": [("heading", T.StringType()), ("platform_text", T.StringType())],
    "pager": [("pager_text", T.StringType())],
    "listing": [("links", T.ArrayType(T.StringType()))],
    "game": [
        ("developer_text", T.StringType()),
        ("critic_count_text", T.StringType()),
        ("user_score_text", T.StringType()),
        ("user_count_text", T.StringType()),
    ],
    "critic": [
        (
            "blocks",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("position", T.IntegerType()),
                        T.StructField("critic", T.StringType()),
                        T.StructField("review_source", T.StringType()),
                        T.StructField("score_text", T.StringType()),
                        T.StructField("review", T.StringType()),
                        T.StructField("date_text", T.StringType()),
                    ]
                )
            ),
        )
    ],
    "user": [
        (
            "blocks",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField("position", T.IntegerType()),
                        T.StructField("user", T.StringType()),
                        T.StructField("date_text", T.StringType()),
                        T.StructField("score_text", T.StringType()),
                        T.StructField("review", T.StringType()),
                    ]
                )
            ),
        )
    ],
    "genres": [("genres", T.ArrayType(T.StringType()))],
    "sales": [("has_table", T.BooleanType()), ("rows", T.ArrayType(T.ArrayType(T.StringType())))],
}


#: Pages whose fields are Python objects at a time, whatever the size of Spark's batches.
PAGES_AT_ONCE = 128


def _page_text(html: bytes | str | None) -> str | None:
    return html.decode("utf-8", "replace") if isinstance(html, bytes) else html


def page_pass(pages: DataFrame, parts: tuple) -> DataFrame:
    """Parse each page's html once and add the fields of the named extractors.

    Runs as one ``mapInPandas`` stage with a declared schema: no shuffle, and
    the html column is dropped from the output. What was read leaves the worker
    after every few pages. Pages come as bytes and become text one by one: as
    text, a page with a single emoji takes four bytes for each character.
    """
    ship_package(pages.sparkSession)
    keep = [f for f in pages.schema.fields if f.name != "html"]
    fields = [T.StructField(name, dtype) for part in parts for name, dtype in PART_SCHEMAS[part]]
    schema = T.StructType(keep + fields)
    keep_names = [f.name for f in keep]
    field_names = [f.name for f in fields]
    parts = tuple(parts)

    def run(batches):
        for pdf in batches:
            html, kept = pdf["html"].tolist()[::-1], pdf[keep_names].copy()
            pdf.loc[:, "html"] = None  # Spark holds on to the batch; this way each page is freed when it was read
            for start in range(0, len(kept), PAGES_AT_ONCE):
                out = kept.iloc[start : start + PAGES_AT_ONCE].copy()
                found = [read_page(_page_text(html.pop()), parts) for _ in range(len(out))]
                for name in field_names:
                    out[name] = pd.Series([f.get(name) for f in found], index=out.index, dtype=object)
                yield out

    return pages.withColumn("html", F.col("html").cast("binary")).mapInPandas(run, schema)


#: Page parts that hold no JSON-LD fields.
_MARKUP_ONLY = ("listing", "genres", "sales")


def read_pages(pages: DataFrame, parts: tuple = ()) -> DataFrame:
    """One record per page: its first JSON-LD object (``ld``) and the markup fields of ``parts``, without html.

    The extractors below take such records, or pages that still hold html and
    are then read first. Without ``parts`` no page enters Python.
    """
    if "html" not in pages.columns:
        return pages
    if not parts:
        return pages.withColumn("ld", json_ld()).drop("html")
    if set(parts) <= set(_MARKUP_ONLY):
        return page_pass(pages, parts)
    # the object crosses Python as text: its fields would all become Python objects there
    read = page_pass(pages.withColumn("ld", json_ld_text()), parts)
    return read.withColumn("ld", parsed_json_ld("ld"))


# ---------------------------------------------------------------- JSON-LD

GAME_LD_SCHEMA = (
    "name string, gamePlatform string, description string, image string, datePublished string, "
    "contentRating string, genre array<string>, publisher array<struct<name:string>>, "
    "aggregateRating struct<ratingValue:string>"
)


#: The same, with fields left open that some pages give as one value and others as a list.
_OPEN_LD_SCHEMA = (
    GAME_LD_SCHEMA.replace("gamePlatform string", "gamePlatform variant")
    .replace("genre array<string>", "genre variant")
    .replace("publisher array<struct<name:string>>", "publisher variant")
)


def _one_or_more(value: F.Column) -> F.Column:
    """The elements of a variant list, or a single variant value as a list of one."""
    return F.coalesce(F.try_variant_get(value, "$", "array<variant>"), F.when(value.isNotNull() & ~F.is_variant_null(value), F.array(value)))


def _text(value: F.Column) -> F.Column:
    return F.try_variant_get(value, "$", "string")


def _name(value: F.Column) -> F.Column:
    """The name of an organisation, given as an object or as plain text."""
    named = F.schema_of_variant(value).startswith("OBJECT")
    return F.struct(F.when(named, F.try_variant_get(value, "$.name", "string")).otherwise(_text(value)).alias("name"))


def json_ld_text(html_col="html") -> F.Column:
    """The text of a page's first JSON-LD object; empty without one."""
    return F.regexp_extract(C.col(html_col), _LD_JSON, 1)


def json_ld(html_col="html") -> F.Column:
    """The first JSON-LD object of a page, parsed in the JVM."""
    return parsed_json_ld(json_ld_text(html_col))


def parsed_json_ld(text_col) -> F.Column:
    """A JSON-LD object from its text; single values and lists give the same fields."""
    text = C.col(text_col)
    # one parse for all fields: a lambda's argument is computed once
    parsed = F.array(F.when(text != "", F.from_json(text, _OPEN_LD_SCHEMA)))
    typed = F.transform(
        parsed,
        lambda ld: F.when(
            ld.isNotNull(),
            ld.withField("gamePlatform", F.array_join(F.transform(_one_or_more(ld["gamePlatform"]), _text), ", "))
            .withField("genre", F.transform(_one_or_more(ld["genre"]), _text))
            .withField("publisher", F.transform(_one_or_more(ld["publisher"]), _name)),
        ),
    )
    return typed[0]


def game_metadata_columns(ld: str = "ld") -> list:
    """Typed game fields from a parsed JSON-LD struct column."""
    j = F.col(ld)
    return [
        j["name"].alias("name"),
        j["gamePlatform"].alias("platform"),
        j["description"].alias("summary"),
        j["image"].alias("image"),
        C.parse_month_day_year(j["datePublished"], "MMMM d, yyyy").alias("release_date"),
        F.when(j["contentRating"].isNull(), F.lit("Unspecified"))
        .otherwise(F.regexp_replace(j["contentRating"], "^ESRB ", ""))
        .alias("maturity_rating"),
        F.concat_ws(", ", j["genre"]).alias("genre"),
        F.concat_ws(", ", F.transform(j["publisher"], lambda p: p["name"])).alias("publisher"),
        C.int_text(j["aggregateRating"]["ratingValue"]).alias("meta_score"),
    ]


def extract_json_ld(pages: DataFrame) -> DataFrame:
    """``url`` and the first JSON-LD object of each page as ``GAME_LD_SCHEMA`` (NULL when absent)."""
    return pages.select("url", json_ld(F.coalesce(F.col("html"), F.lit(""))).alias("ld"))


def extract_game_metadata(game_pages: DataFrame) -> DataFrame:
    """Typed fields from the first JSON-LD object of each game page (JVM only)."""
    return read_pages(game_pages).select("url", *game_metadata_columns())


def game_rating_columns() -> list:
    """Typed developer, critic count, user score and user count from raw markup strings."""
    return [
        F.coalesce(F.col("developer_text"), F.lit("")).alias("developer"),
        F.when(F.col("critic_count_text").isNull(), F.lit(0).cast("bigint"))
        .otherwise(C.leading_int("critic_count_text"))
        .alias("critic_reviews_count"),
        F.trim(F.col("user_score_text")).try_cast("double").alias("user_score"),
        F.coalesce(
            F.when(
                F.split(F.trim(F.col("user_count_text")), r"\s+")[0].rlike("^[0-9]+$"),
                F.split(F.trim(F.col("user_count_text")), r"\s+")[0].try_cast("bigint"),
            ),
            F.lit(0).cast("bigint"),
        ).alias("user_rating_count"),
    ]


def extract_game_ratings(game_pages: DataFrame) -> DataFrame:
    """Typed developer, critic count, user score and user count of each game page (one page pass)."""
    return read_pages(game_pages, ("game",)).select("url", *game_rating_columns())


def identity_columns(ld: str = "ld") -> list:
    """Game and platform from the heading and platform tag, else both from JSON-LD."""
    both = F.col("heading").isNotNull() & F.col("platform_text").isNotNull()
    return [
        F.when(both, F.col("heading")).otherwise(F.col(ld)["name"]).alias("game"),
        F.when(both, F.col("platform_text")).otherwise(F.col(ld)["gamePlatform"]).alias("platform"),
    ]


def extract_game_identity(pages: DataFrame) -> DataFrame:
    """Title and platform of each page: heading and platform tag, else both from JSON-LD."""
    return read_pages(pages, ("identity",)).select("url", *identity_columns())


# ---------------------------------------------------------------- pagers and links


def pager_index(text_col="pager_text") -> F.Column:
    """Last page number shown minus one; no pager gives 0, a non-integer NULL."""
    t = F.col(text_col)
    return F.when(t.isNull(), F.lit(0)).otherwise(C.int_text(t) - 1)


def last_page_index(pages: DataFrame) -> DataFrame:
    """Pager index of each page (``url``, ``kind``, ``html``), read in the JVM."""
    return pages.select("url", "kind", pager_last_index().alias("last_index"))


def extract_game_links(listing_pages: DataFrame, site: str = RATINGS_SITE) -> DataFrame:
    """One row per ``a.title`` link of each listing page, site-prefixed, with its 0-based position."""
    return read_pages(listing_pages, ("listing",)).select(
        F.col("url").alias("listing_url"), "console", F.posexplode("links").alias("position", "href")
    ).select(
        "listing_url",
        F.col("position").cast("int").alias("position"),
        "console",
        F.concat(F.lit(site), F.col("href")).alias("url"),
    )


REVIEW_SUFFIX = {"critic": "/critic-reviews?page=", "user": "/user-reviews?page="}
LISTING_SUFFIX = "&page="


def expand_pages(seeds: DataFrame, suffix: str) -> DataFrame:
    """One URL per page 0..``last_index`` of each seed (``url``, ``last_index``); a NULL index gives none."""
    pages = seeds.filter(F.col("last_index").isNotNull()).select(
        F.col("url").alias("seed_url"), F.explode(F.sequence(F.lit(0), F.greatest(F.col("last_index"), F.lit(0)))).alias("page")
    )
    return pages.select(
        "seed_url", F.col("page").cast("int").alias("page"),
        F.concat(F.col("seed_url"), F.lit(suffix), F.col("page").cast("string")).alias("url"),
    )


def drop_blocked_urls(urls: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Remove rows whose ``url`` exactly equals a blocked URL (an anti join; Spark broadcasts a small list)."""
    return urls.join(blocklist.select("url"), "url", "left_anti")


def expand_review_pages(game_urls: DataFrame, fetches: DataFrame, triage: DataFrame | None = None) -> DataFrame:
    """Every review page of each game: page 0 through the last page shown on page 0.

    ``game_urls`` holds distinct ``url`` values. Page 0 that is ``ok`` expands
    to its pager; ``empty`` gives page 0 only; anything else gives nothing.
    The pager is read in the JVM during triage, so no page is parsed here. A
    caller that already triaged the review pages ``with_last_index`` passes
    that triage and the fetch log is not scanned again.
    """
    kinds = F.array(
        *[F.struct(F.lit(k).alias("kind"), F.lit(v).alias("suffix")) for k, v in REVIEW_SUFFIX.items()]
    )
    firsts = game_urls.select(F.col("url").alias("game_url"), F.explode(kinds).alias("k")).select(
        "game_url",
        F.col("k.kind").alias("kind"),
        F.col("k.suffix").alias("suffix"),
        F.concat(F.col("game_url"), F.col("k.suffix"), F.lit("0")).alias("url"),
    )
    if triage is None:
        scoped = fetches.filter(F.col("kind").isin(list(REVIEW_SUFFIX)) & F.col("url").endswith("page=0"))
        triage = page_triage(scoped, with_last_index=True)
    pages0 = firsts.join(triage.select("url", "outcome", "last_index"), "url", "inner")
    top = F.when(F.col("outcome") == "ok", F.col("last_index")).when(F.col("outcome") == "empty", F.lit(0))
    expanded = pages0.filter(top.isNotNull()).select(
        "game_url", "kind", "suffix", F.explode(F.sequence(F.lit(0), F.greatest(top, F.lit(0)))).alias("page")
    )
    return expanded.select(
        "game_url",
        "kind",
        F.col("page").cast("int").alias("page"),
        F.concat(F.col("game_url"), F.col("suffix"), F.col("page").cast("string")).alias("page_url"),
    )


# ---------------------------------------------------------------- reviews


def _review_date(c) -> F.Column:
    return C.parse_month_day_year(c, "MMM d, yyyy")


def extract_critic_reviews(critic_pages: DataFrame) -> DataFrame:
    """One row per critic review, up to the first block without a source."""
    records = read_pages(critic_pages, ("identity", "critic"))
    return records.select("url", "console", *identity_columns(), F.explode("blocks").alias("b")).select(
        "url",
        F.col("b.position").alias("position"),
        "console",
        "game",
        "platform",
        F.col("b.critic").alias("critic"),
        F.col("b.review_source").alias("review_source"),
        C.int_text(F.col("b.score_text")).alias("score"),
        F.col("b.review").alias("review"),
        _review_date(F.col("b.date_text")).alias("date"),
    )


def extract_user_reviews(user_pages: DataFrame) -> DataFrame:
    """One row per user review, up to the first block without a name."""
    records = read_pages(user_pages, ("identity", "user"))
    return records.select("url", "console", *identity_columns(), F.explode("blocks").alias("b")).select(
        "url",
        F.col("b.position").alias("position"),
        "console",
        "game",
        "platform",
        F.col("b.user").alias("user"),
        _review_date(F.col("b.date_text")).alias("date"),
        C.int_text(F.col("b.score_text")).alias("score"),
        F.col("b.review").alias("review"),
    )


# ---------------------------------------------------------------- sales site


def extract_genres(genre_pages: DataFrame) -> DataFrame:
    """Non-empty genre options of the sales site's genre menu, with their 0-based position."""
    return read_pages(genre_pages, ("genres",)).select(F.posexplode("genres").alias("position", "genre")).select(
        F.col("position").cast("int").alias("position"), "genre"
    )


RAW_SALES_COLUMNS = (
    "publisher",
    "developer",
    "total_shipped",
    "total_sales",
    "na_sales",
    "eu_sales",
    "japan_sales",
    "other_sales",
    "release_date",
    "last_update",
)


def extract_sales_rows(sales_pages: DataFrame) -> DataFrame:
    """Raw 15-column rows, one per data row of a sales result page."""
    rows = read_pages(sales_pages, ("sales",)).select("url", "page", "genre", F.posexplode("rows").alias("row", "cells"))

    def cell(i):
        return C.blank_to_null(F.get(F.col("cells"), i))

    game = F.trim(F.replace(F.get(F.col("cells"), 2), F.lit(" Read the review"), F.lit("")))
    return rows.select(
        "url",
        F.col("row").cast("int").alias("row"),
        "page",
        C.int_text(cell(0)).alias("rank"),
        cell(1).alias("gamex"),
        F.when(~game.isin("", "NA", "N/A"), game).alias("game"),
        cell(3).alias("console"),
        *[cell(4 + i).alias(name) for i, name in enumerate(RAW_SALES_COLUMNS)],
        "genre",
    )


# ---------------------------------------------------------------- charts

CHART_SCHEMA = "series array<struct<name:string,data:array<struct<x:bigint,y:bigint>>>>"
# the whole bracketed list, whatever the order of fields in its objects
_SERIES = r"(?s)StockChart\s*\(.*?\bseries\s*:\s*(\[(?:[^\[\]]++|\[[^\[\]]*+\])*+\])"


def parse_charts(chart_pages: DataFrame) -> DataFrame:
    """Read the ``series`` literal of each chart page; page content is never executed.

    Output: url, region, series (NULL when unreadable) and reason.
    """
    raw = F.regexp_extract(F.coalesce(F.col("html"), F.lit("")), _SERIES, 1)
    no_trailing = F.regexp_replace(raw, r",(\s*[\]\}])", "$1")
    parsed = F.from_json(
        F.concat(F.lit("{\"series\": "), no_trailing, F.lit("}")),
        CHART_SCHEMA,
        {"allowUnquotedFieldNames": "true", "allowSingleQuotes": "true", "mode": "PERMISSIVE"},
    )["series"]
    reason = F.when(raw == "", F.lit("no chart series")).when(parsed.isNull(), F.lit("unreadable series"))
    return chart_pages.select("url", "region", parsed.alias("series"), reason.alias("reason"))


def chart_points_from_parsed(parsed: DataFrame) -> DataFrame:
    """One row per chart data point: region, console (series name), UTC date and units."""
    series = parsed.filter(F.col("reason").isNull()).select("region", F.explode("series").alias("s"))
    return series.select("region", F.col("s.name").alias("console"), F.explode("s.data").alias("p")).select(
        "region",
        "console",
        C.epoch_millis_date(F.col("p.x")).alias("date"),
        F.col("p.y").alias("sales"),
    )


def chart_rejects(parsed: DataFrame) -> DataFrame:
    """Chart pages whose series could not be read, with the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("url", "region", "reason")
