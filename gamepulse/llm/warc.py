"""Not-modified captures of a web archive, resolved to the full response they stand for.

A crawler that asks for a page again may get "304 Not Modified": headers and no
body. Such a revisit record means the latest earlier full response of the same
page, provided that its validators (``etag``, ``last-modified``) agree. The
restored response has the stored headers, updated by those that a 304 may carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Headers of a 304 that replace stored ones.
PERMITTED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary", "age", "warning")
#: Captures of one page are compared within spans of this many seconds, so that a busy page fills many tasks.
SPAN_SECONDS = 6 * 3600


def canonical_url(url: Column) -> Column:
    """``url`` without scheme, user, default port, leading ``www.``, fragment and trailing slash.

    The host is in lower case and query parameters are sorted.
    """
    bare = F.regexp_replace(F.regexp_replace(F.trim(url), "#.*$", ""), "^[A-Za-z][A-Za-z0-9+.-]*://", "")
    host = F.lower(F.regexp_extract(bare, "^[^/?]*", 0))
    host = F.regexp_replace(F.regexp_replace(host, "^.*@", ""), "(:80|:443)?$", "")
    rest = F.regexp_replace(bare, "^[^/?]*", "")
    path = F.regexp_replace(F.substring_index(rest, "?", 1), "/+$", "")
    query = F.regexp_extract(rest, "\\?(.+)$", 1)
    ordered = F.array_join(F.array_sort(F.split(query, "&")), "&")
    return F.concat(F.regexp_replace(host, "^www\\.", ""), path, F.when(query == "", F.lit("")).otherwise(F.concat(F.lit("?"), ordered)))


def _lower_keys(headers: Column) -> Column:
    """Headers as entries with lower-case names; of names that then clash, the last one counts."""
    entries = F.map_entries(F.coalesce(headers, F.create_map().cast("map<string,string>")))
    named = F.transform(entries, lambda e: F.struct(F.lower(F.trim(e["key"])).alias("key"), e["value"].alias("value")))
    last = F.filter(named, lambda e, k: ~F.exists(F.slice(named, k + 2, F.size(named)), lambda later: later["key"] == e["key"]))
    return last


def _agree(ours: Column, theirs: Column) -> Column:
    """Whether two validators, if both are there, are equal; a weak etag equals its strong form."""
    plain = lambda v: F.regexp_replace(F.trim(v), "^W/", "")
    return F.coalesce(plain(ours) == plain(theirs), F.lit(True))


def resolve_revisits(records: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Each revisit of ``records`` with the response it stands for.

    ``records`` has ``record_id``, ``kind`` (``response`` or ``revisit``),
    ``url``, ``captured_at``, ``headers`` (map) and ``payload_digest``; other
    columns, such as bodies, are not read. Returns ``record_id``, ``page`` (the
    canonical URL), ``captured_at``, ``outcome``, ``response_id``,
    ``payload_digest`` and the merged ``headers``.

    ``outcome`` is ``resolved``, ``changed`` (the validators disagree) or
    ``missing`` (no earlier response, or no URL or time to look by); the last
    three columns are null unless it is ``resolved``. A response of the same
    instant is not earlier; of responses of one instant the greatest
    ``record_id`` counts. Repeated revisits each keep their row, repeated
    responses count once.
    """
    rows = records.select(
        "record_id", "kind", canonical_url(F.col("url")).alias("page"), "captured_at",
        F.unix_micros("captured_at").alias("at"), _lower_keys(F.col("headers")).alias("entries"), "payload_digest",
    ).withColumn("span", F.floor(F.col("at") / (span_seconds * 1_000_000)))
    # what a revisit takes from a response travels with it, so no response is looked up by its id
    full = F.when(F.col("kind") == "response", F.struct("at", "record_id", "entries", F.col("payload_digest").alias("digest")))
    dated = F.col("page").isNotNull() & F.col("at").isNotNull()
    captures = rows.filter(dated).withColumn("response", full)

    # the last response of each span, and from it the last one before each span
    before = Window.partitionBy("page").orderBy("span").rowsBetween(Window.unboundedPreceding, -1)
    spans = captures.groupBy("page", "span").agg(F.max("response").alias("last"))
    carried = spans.select("page", "span", F.max("last").over(before).alias("carried"))
    earlier = Window.partitionBy("page", "span").orderBy("at").rangeBetween(Window.unboundedPreceding, -1)
    found = (
        captures.withColumn("within", F.max("response").over(earlier))
        .filter(F.col("kind") == "revisit")
        .join(carried, ["page", "span"])
        .withColumn("response", F.coalesce("within", "carried"))
        .select(*rows.columns, "response")
    )
    nowhere = rows.filter((F.col("kind") == "revisit") & ~dated).withColumn("response", F.lit(None).cast(found.schema["response"].dataType))
    revisits = found.unionByName(nowhere).select(
        "*", F.map_from_entries("entries").alias("headers"), F.map_from_entries("response.entries").alias("stored")
    )
    same = _agree(F.col("headers")["etag"], F.col("stored")["etag"]) & _agree(
        F.col("headers")["last-modified"], F.col("stored")["last-modified"]
    )
    outcome = F.when(F.col("response").isNull(), "missing").when(same, "resolved").otherwise("changed")
    sent = F.map_filter("headers", lambda name, _: name.isin(*PERMITTED_HEADERS))
    merged = F.map_concat(F.map_filter("stored", lambda name, _: ~F.array_contains(F.map_keys(sent), name)), sent)
    resolved = F.col("outcome") == "resolved"
    return revisits.drop("payload_digest").withColumn("outcome", outcome).select(
        "record_id", "page", "captured_at", "outcome",
        F.when(resolved, F.col("response.record_id")).alias("response_id"),
        F.when(resolved, F.col("response.digest")).alias("payload_digest"),
        F.when(resolved, merged).alias("headers"),
    )
