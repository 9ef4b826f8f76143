"""Matching game titles to the subscription catalog, exactly or approximately."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.operators.components import components
from pyspark.sql import types as T

from gamepulse.sources.catalog import first_status_per_title

NOT_INCLUDED = "Not Included"


def subscription_status(games: DataFrame, catalog: DataFrame, name_col: str = "name") -> DataFrame:
    """Add ``subscription_status`` by exact title: the earliest catalog line wins.

    No match or a NULL title gives 'Not Included'; a matched line with a NULL
    status stays NULL. The catalog side is one row per title, so the join never
    multiplies game rows.
    """
    firsts = first_status_per_title(catalog).select(
        F.col("game").alias("_title"), F.col("status").alias("_status"), F.lit(True).alias("_matched")
    )
    joined = games.join(firsts, games[name_col] == firsts["_title"], "left")
    status = F.when(F.col("_matched").isNull(), F.lit(NOT_INCLUDED)).otherwise(F.col("_status"))
    return joined.withColumn("subscription_status", status).drop("_title", "_status", "_matched")


# ---------------------------------------------------------------- approximate titles
#
# Score: round-half-even(200 * LCS / (len_a + len_b)) on token-sorted titles.
# A pair scoring at least T has LCS >= r * (la + lb) / 2 with r = (T - 0.5) / 100,
# so its indel distance d = la + lb - 2 * LCS is at most (1 - r) * (la + lb).
# Cutting title a into D + 1 pieces, with D the largest such distance for any
# partner length allowed by the same bound, leaves one piece that occurs
# verbatim in b, with at most as many edits before it as there are pieces before
# it, and likewise behind it. So the piece has moved by no more than that, which
# titles that only share a common word seldom meet. Candidates are found by an
# equi-join on pieces and their places: exact, with no cap on partners. Pairs that
# survive Spark's own edit distance are scored.

DEFAULT_THRESHOLD = 95
#: Characters in a row whose pieces share a join key.
_PLACES = 8
_ANYWHERE = 1 << 20


def lcs_length(a: str, b: str) -> int:
    """Longest common subsequence length, bit-parallel over the characters of ``a``."""
    if not a or not b:
        return 0
    masks: dict = {}
    for i, ch in enumerate(a):
        masks[ch] = masks.get(ch, 0) | (1 << i)
    full = (1 << len(a)) - 1
    v = full
    for ch in b:
        u = v & masks.get(ch, 0)
        v = ((v + u) | (v - u)) & full
    return len(a) - bin(v).count("1")


def similarity(a: str, b: str) -> int:
    """round-half-even(200 * LCS / (len_a + len_b)), in integers; 0 when both are empty."""
    total = len(a) + len(b)
    if total == 0:
        return 0
    q, rem = divmod(200 * lcs_length(a, b), total)
    if 2 * rem > total or (2 * rem == total and q % 2 == 1):
        q += 1
    return q


@F.pandas_udf(T.IntegerType())
def similarity_udf(a: pd.Series, b: pd.Series) -> pd.Series:
    """Vectorised exact similarity of candidate pairs (Arrow batches of strings)."""
    return pd.Series([similarity(x or "", y or "") for x, y in zip(a, b)], dtype="int32")


def _ratio(threshold: float) -> float:
    return (float(threshold) - 0.5) / 100.0


def _partner_range(length, r: float):
    """Partner lengths a title of ``length`` can match at ratio r (inclusive bounds)."""
    lo = F.ceil(length * r / (2.0 - r) - 1e-9)
    hi = F.floor(length * (2.0 - r) / r + 1e-9)
    return lo, hi


def _piece_count(length, r: float):
    """D + 1: pieces needed so that one survives any allowed number of edits."""
    _, hi = _partner_range(length, r)
    return (F.floor((1.0 - r) * (length + hi) + 1e-9) + 1).cast("int")


def _piece(size, text, place, before, after):
    whole = {"len": size, "place": place, "before": before, "after": after}
    return F.struct(text.alias("text"), *[c.cast("int").alias(name) for name, c in whole.items()])


def _pieces(norm, r: float):
    """Pieces of a title as (len, text, place, before, after), the last two being how far it may move from either end.

    A title too short to cut gives its single characters, which may stand anywhere.
    """
    n = F.length(norm)
    k = _piece_count(n, r)
    base = (n / k).cast("int")
    extra = n - base * k  # the last `extra` pieces are one longer

    def piece(j):
        start = j * base + F.greatest(j - (k - extra), F.lit(0))
        size = base + F.when(j >= k - extra, 1).otherwise(0)
        text = F.substring(norm, (start + 1).cast("int"), size.cast("int"))
        return _piece(size, text, start, j, k - 1 - j)

    cut = F.transform(F.sequence(F.lit(0), k - 1), piece)
    chars = F.transform(F.sequence(F.lit(1), n), lambda i: _piece(F.lit(1), F.substring(norm, i, 1), i - 1, F.lit(_ANYWHERE), F.lit(_ANYWHERE)))
    return F.when(n >= k, cut).otherwise(chars)


def _substrings(norm, r: float):
    """Every substring of a title whose length is a piece length of some allowed partner."""
    n = F.length(norm)
    lo, hi = _partner_range(n, r)
    partner_lengths = F.sequence(F.greatest(lo, F.lit(1)).cast("int"), F.greatest(hi, F.lit(1)).cast("int"))

    def lengths_of(m):
        k = _piece_count(m, r)
        base = (m / k).cast("int")
        return F.when(m >= k, F.array(base, base + 1)).otherwise(F.array(F.lit(1)))

    sizes = F.filter(
        F.array_distinct(F.flatten(F.transform(partner_lengths, lengths_of))), lambda s: (s >= 1) & (s <= n)
    )
    return F.flatten(
        F.transform(
            sizes,
            lambda s: F.transform(
                F.sequence(F.lit(1), n - s + 1),
                lambda i: F.struct(s.alias("len"), F.substring(norm, i, s).alias("text"), (i - 1).alias("found")),
            ),
        )
    )


def similar_pairs(left: DataFrame, right: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Pairs of distinct normalised titles (``l``, ``r``) with similarity >= threshold, and their ``score``.

    ``left`` and ``right`` each hold one column ``norm`` (distinct, non-empty).
    """
    ratio = _ratio(threshold)
    if ratio <= 0:
        raise ValueError("thresholds of 0 or less match every pair; use a positive threshold")
    lo, hi = _partner_range(F.length("l"), ratio)
    nearest = F.greatest(F.col("place") - F.col("before"), F.lit(0))
    farthest = F.greatest(F.least(F.col("place") + F.col("before"), hi.cast("int")), nearest)
    stretches = F.sequence(F.floor(nearest / _PLACES), F.floor(farthest / _PLACES))
    pieces = left.select(F.col("norm").alias("l"), F.inline(_pieces(F.col("norm"), ratio))).select(
        "*", F.explode(stretches).alias("stretch")
    )
    subs = right.select(F.col("norm").alias("r"), F.inline(_substrings(F.col("norm"), ratio))).withColumn(
        "stretch", F.floor(F.col("found") / _PLACES)
    )
    moved = F.col("found") - F.col("place")
    edits = F.floor((1.0 - ratio) * (F.length("l") + F.length("r")) + 1e-9)
    candidates = (
        pieces.join(subs, ["len", "text", "stretch"])
        .filter((F.abs(moved) <= F.col("before")) & (F.abs(F.length("r") - F.length("l") - moved) <= F.col("after")))
        .select("l", "r")
        .filter((F.length("r") >= lo) & (F.length("r") <= hi))
        .distinct()
        .filter(F.levenshtein("l", "r") <= edits)
    )
    scored = candidates.withColumn("score", similarity_udf(F.col("l"), F.col("r")))
    return scored.filter(F.col("score") >= threshold)


def fuzzy_title_match(names: DataFrame, catalog: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Best catalog title for each name by token-sort similarity, kept at or above ``threshold``.

    ``names`` has ``name``; ``catalog`` has ``position``, ``game`` and ``status``.
    Ties go to the smallest position. No match gives NULL match, position and
    score and status 'Not Included'.
    """
    from gamepulse.functions.columns import normalized_title

    named = names.select("name").filter(F.col("name").isNotNull()).distinct().withColumn("l", normalized_title("name"))
    cat = catalog.filter(F.col("game").isNotNull()).withColumn("r", normalized_title("game"))
    left = named.select(F.col("l").alias("norm")).filter(F.col("norm") != "").distinct()
    right = cat.select(F.col("r").alias("norm")).filter(F.col("norm") != "").distinct()
    pairs = similar_pairs(left, right, threshold)
    same = left.join(right, "norm").select(F.col("norm").alias("l"), F.col("norm").alias("r"), F.lit(100).alias("score"))
    if threshold <= 100:
        pairs = pairs.unionByName(same)
    hits = pairs.join(cat.select("r", "position", "game", "status"), "r")
    best = hits.groupBy("l").agg(
        F.max_by(
            F.struct("game", "position", "score", "status"), F.struct(F.col("score"), (-F.col("position")).alias("p"))
        ).alias("b")
    )
    out = named.join(best, "l", "left")
    return out.select(
        "name",
        F.col("b.game").alias("match"),
        F.col("b.position").alias("position"),
        F.col("b.score").cast("int").alias("score"),
        F.when(F.col("b").isNull(), F.lit(NOT_INCLUDED)).otherwise(F.col("b.status")).alias("status"),
    )


def approximate_status(games: DataFrame, matches: DataFrame) -> DataFrame:
    """``games`` with the ``match``, ``score`` and ``approximate_status`` that ``fuzzy_title_match`` found for their names."""
    found = matches.select(F.col("name").alias("_name"), "match", "score", F.col("status").alias("_status"), F.lit(True).alias("_found"))
    joined = games.join(found, F.col("name") == F.col("_name"), "left")
    status = F.when(F.col("_found"), F.col("_status")).otherwise(F.lit(NOT_INCLUDED))
    return joined.withColumn("approximate_status", status).drop("_name", "_status", "_found")


# ---------------------------------------------------------------- title clusters

SOURCES = ("games", "sales", "catalog")


def title_clusters(titles: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Cluster titles linked by token-sort similarity >= threshold, links chained transitively.

    ``titles`` has ``title`` and ``source``. The graph joins each title to its
    normalised form and normalised forms to each other, so titles sharing a
    form never produce all pairs. Output: title, cluster (smallest title of the
    component), size (titles in it) and the component's sorted sources.
    """
    from gamepulse.functions.columns import normalized_title

    from gamepulse.session import checkpoint_root

    checkpoint_root(titles.sparkSession)
    # cut lineage once: vertices, edges and the final join all start from this table
    per_title = (
        titles.filter(F.col("title").isNotNull())
        .groupBy("title")
        .agg(F.array_sort(F.collect_set("source")).alias("title_sources"))
        .withColumn("norm", normalized_title("title"))
        .checkpoint()
    )
    norms = per_title.select("norm").filter(F.col("norm") != "").distinct()
    pairs = similar_pairs(norms, norms, threshold).filter(F.col("l") < F.col("r"))
    tag_t, tag_n = F.lit("t:"), F.lit("n:")
    edges = per_title.filter(F.col("norm") != "").select(
        F.concat(tag_t, "title").alias("src"), F.concat(tag_n, "norm").alias("dst")
    ).unionByName(pairs.select(F.concat(tag_n, "l").alias("src"), F.concat(tag_n, "r").alias("dst")))
    roots = components(edges)
    node = F.concat(tag_t, "title")
    rooted = per_title.join(roots, node == roots["node"], "left").select(per_title["*"], F.coalesce("root", node).alias("root"))
    clusters = rooted.groupBy("root").agg(F.min("title").alias("cluster"))
    members = rooted.join(clusters, "root").drop("root")
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("size"))
    # at most three distinct sources per cluster, so the set stays tiny whatever the cluster size
    sources = (
        members.select("cluster", F.explode("title_sources").alias("source"))
        .groupBy("cluster")
        .agg(F.array_sort(F.collect_set("source")).alias("sources"))
    )
    return members.join(sizes, "cluster").join(sources, "cluster").select(
        "title", "cluster", F.col("size").cast("bigint"), "sources"
    )


def sales_vs_ratings(sales: DataFrame, games: DataFrame) -> DataFrame:
    """Sales rows beside rated games with the same normalised title and platform (many-to-many).

    An equi-join on (normalised title, platform): both sides shuffle once on
    the key, and adaptive execution splits a key that turns out skewed.
    """
    from gamepulse.functions.columns import normalized_title

    s = sales.select(
        F.col("url").alias("sales_url"), F.col("row").alias("sales_row"), "game", F.col("console").alias("_platform"),
        "total_sales", normalized_title("game").alias("_title"),
    ).filter(F.col("_title").isNotNull() & F.col("_platform").isNotNull())
    g = games.select(
        F.col("url").alias("games_url"), "platform", "meta_score", "user_score", normalized_title("name").alias("_title")
    ).filter(F.col("_title").isNotNull() & F.col("platform").isNotNull())
    joined = s.join(g, (s["_title"] == g["_title"]) & (s["_platform"] == g["platform"]))
    return joined.select("sales_url", "sales_row", "games_url", "game", "platform", "total_sales", "meta_score", "user_score")
