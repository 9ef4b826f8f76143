"""Catalog parsing, exact status lookup and the blocked approximate title join."""

from hypothesis import given, settings
from hypothesis import strategies as st

from gamepulse.operators import matching as M
from gamepulse.sources.catalog import read_catalog


def catalog_lines(spark, lines):
    return spark.createDataFrame([(i + 1, line) for i, line in enumerate(lines)], "line_no long, line string")


def test_read_catalog_quotes_blanks_and_short_lines(spark):
    lines = [
        "Subscription catalog export",
        "Game,Status,Platforms,Added",
        '"Halo, Reach",Active,Xbox,2020',
        'Say ""Hi""  ,Removed ,Xbox,2021',
        '"He said ""go""",,Xbox,2021',
        "OnlyOneField",
        "",
        "Terraria,Active,Xbox,2019",
    ]
    got = [tuple(r) for r in read_catalog(catalog_lines(spark, lines)).orderBy("position").collect()]
    assert got == [
        (3, "Halo, Reach", "Active"),
        (4, 'Say ""Hi""  ', "Removed "),
        (5, 'He said "go"', None),
        (6, "OnlyOneField", None),
        (8, "Terraria", "Active"),
    ]


def test_subscription_status_rules(spark):
    catalog = spark.createDataFrame(
        [(3, "Terraria", "Active"), (4, "CrossfireX", "Removed"), (5, "Terraria", "Removed"), (6, "Blank", None)],
        "position long, game string, status string",
    )
    games = spark.createDataFrame(
        [("u1", "Terraria"), ("u2", "CrossfireX"), ("u3", "Unknown Title"), ("u4", None), ("u5", "Blank"), ("u6", "terraria")],
        "url string, name string",
    )
    got = dict(M.subscription_status(games, catalog).select("url", "subscription_status").collect())
    assert got == {"u1": "Active", "u2": "Removed", "u3": "Not Included", "u4": "Not Included", "u5": None, "u6": "Not Included"}


def test_fuzzy_examples(spark):
    catalog = spark.createDataFrame(
        [(1, "Halo", "Active"), (2, "Forza Horizon", "Removed"), (3, "Gears of War", "Active")],
        "position long, game string, status string",
    )
    names = spark.createDataFrame([("Halo 3",), ("Gears",)], "name string")
    at60 = {r["name"]: r["match"] for r in M.fuzzy_title_match(names, catalog, 60).collect()}
    at80 = {r["name"]: (r["match"], r["score"]) for r in M.fuzzy_title_match(names, catalog, 80).collect()}
    at20 = {r["name"]: r["match"] for r in M.fuzzy_title_match(names, catalog, 20).collect()}
    assert at60["Halo 3"] == "Halo"
    assert at80["Halo 3"] == ("Halo", 80)
    assert at80["Gears"] == (None, None)
    assert at20["Gears"] == "Gears of War"


def test_similarity_rounds_half_to_even():
    assert M.similarity("abc", "abd") == 67
    assert M.similarity("", "") == 0
    assert M.similarity("a", "") == 0
    # 200 * 1 / 8 = 25.0 ; 200 * 3 / 16 = 37.5 -> 38 ; 200 * 1 / 16 = 12.5 -> 12
    assert M.similarity("a", "abcdefg") == 25
    assert M.similarity("abcxxxxx", "abcyyyyy") == 38
    assert M.similarity("axxxxxxx", "ayyyyyyy") == 12


def brute_best(names, catalog, threshold, norm):
    out = {}
    for n in names:
        best = None
        for pos, game in catalog:
            score = M.similarity(norm(n), norm(game))
            if score >= threshold and (best is None or score > best[1] or (score == best[1] and pos < best[0])):
                best = (pos, score)
        out[n] = best
    return out


def py_norm(s):
    s = "".join(ch for ch in s if not (0x80 <= ord(ch) <= 0xFF))
    s = "".join(ch if (ch.isalpha() or ch.isdigit() or ch == "_") else " " for ch in s)
    return " ".join(sorted(s.lower().split()))


words = st.sampled_from(["halo", "gears", "war", "of", "forza", "3", "2", "the", "edition", "x", "ab", "abc"])
titles = st.lists(words, min_size=1, max_size=4).map(" ".join)


@settings(max_examples=8, deadline=None)
@given(
    names=st.lists(titles, min_size=1, max_size=6, unique=True),
    catalog=st.lists(titles, min_size=1, max_size=8),
    threshold=st.sampled_from([95, 90, 80, 70, 60, 40]),
)
def test_blocked_join_equals_brute_force(spark, names, catalog, threshold):
    cat_rows = [(i + 1, g) for i, g in enumerate(catalog)]
    cat = spark.createDataFrame([(p, g, "Active") for p, g in cat_rows], "position long, game string, status string")
    got = {
        r["name"]: (r["position"], r["score"]) if r["position"] is not None else None
        for r in M.fuzzy_title_match(spark.createDataFrame([(n,) for n in names], "name string"), cat, threshold).collect()
    }
    assert got == brute_best(names, cat_rows, threshold, py_norm)


def test_title_clusters_chain_links(spark):
    titles = spark.createDataFrame(
        [("Halo Reach", "games"), ("halo reach", "catalog"), ("Reach Halo!", "sales"), ("Gears", "games"), ("™", "sales")],
        "title string, source string",
    )
    got = {r["title"]: (r["cluster"], r["size"], r["sources"]) for r in M.title_clusters(titles).collect()}
    assert got["halo reach"] == ("Halo Reach", 3, ["catalog", "games", "sales"])
    assert got["Reach Halo!"] == ("Halo Reach", 3, ["catalog", "games", "sales"])
    assert got["Gears"] == ("Gears", 1, ["games"])
    assert got["™"] == ("™", 1, ["sales"])


def test_title_clusters_equal_union_find(spark, data_dir):
    catalog = read_catalog(spark.read.parquet(f"{data_dir}/sf0.001/catalog_lines.parquet"))
    titles = sorted({r["game"] for r in catalog.collect() if r["game"] is not None})
    rows = [(t, "catalog") for t in titles] + [(t.upper() + "!", "games") for t in titles[:40]]
    got = {r["title"]: (r["cluster"], r["size"]) for r in M.title_clusters(spark.createDataFrame(rows, "title string, source string")).collect()}

    names = sorted({t for t, _ in rows})
    parent = {t: t for t in names}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    norms = {t: py_norm(t) for t in names}
    for i, a in enumerate(names):
        for b in names[i + 1:]:
            if norms[a] and norms[b] and M.similarity(norms[a], norms[b]) >= 95:
                parent[find(a)] = find(b)
    members = {}
    for t in names:
        members.setdefault(find(t), []).append(t)
    expected = {}
    for group in members.values():
        for t in group:
            expected[t] = (min(group, key=lambda s: s.encode("utf-8")), len(group))
    assert got == expected


def test_catalog_duplicate_titles(spark):
    from gamepulse.sources.catalog import catalog_duplicate_titles

    catalog = spark.createDataFrame(
        [(3, "A", "Active"), (9, "A", "Removed"), (5, "A", None), (4, "B", "Active"), (6, None, "Active"), (7, "C", "Leaving Soon"), (8, "C", "Leaving Soon")],
        "position long, game string, status string",
    )
    got = {r["game"]: tuple(r)[1:] for r in catalog_duplicate_titles(catalog).collect()}
    assert got == {"A": (3, ["Active", "Removed"], "Active", "Removed"), "C": (2, ["Leaving Soon"], "Leaving Soon", "Leaving Soon")}
