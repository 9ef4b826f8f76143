"""Post text: cleaning, censoring and two lexicon sentiment models.

Word lists arrive as input tables. Each list is small and fixed (blocked
terms, a polarity lexicon, a valence lexicon), so it is read once and folded
into the plan as a constant: a regular expression for censoring, a ``map`` for
lexicon lookups. Lists beyond a size bound are joined, with the same results. Every post
is then scored by JVM higher-order functions over its own token array, a narrow
projection with no token explode and no shuffle back by post id.
"""

from __future__ import annotations

import re
from itertools import groupby
from os.path import commonprefix

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.functions import columns as C

# Largest lexicon folded into a plan as a constant.
MAX_CONSTANT_WORDS = 50_000
MASK = "****"
# Characters by which a blocked term without letters is found in a long list.
LETTERLESS_KEY = 4

# Polarity model: a preceding negation multiplies polarity by this.
NEGATION_POLARITY = -0.5
# Valence model constants: booster scale by distance, negation factor, 'but' weights,
# emphasis after 'so'/'this', and the normalisation constant of the compound score.
BOOST_SCALE = (1.0, 0.95, 0.9)
NEGATION_VALENCE = -0.74
BEFORE_BUT, AFTER_BUT = 0.5, 1.5
EMPHASIS_WORDS = ("so", "this")
EMPHASIS = 1.25
COMPOUND_ALPHA = 15.0
POSITIVE_ABOVE, NEGATIVE_BELOW = 0.1, -0.1


# ---------------------------------------------------------------- censoring


def _any_of(terms: list) -> str:
    """Regex for the longest matching one of sorted distinct terms; shared beginnings are written once."""
    branches = []
    for _, group in groupby((t for t in terms if t), key=lambda t: t[0]):
        group = list(group)
        start = commonprefix(group)
        branches.append(re.escape(start) + _any_of([t[len(start):] for t in group]))
    return f"(?:{'|'.join(branches)}){'?' if '' in terms else ''}" if branches else ""


def censor_pattern(terms) -> str | None:
    """One regex for any of the terms between non-letters, whatever their number; None without terms."""
    found = _any_of(sorted(set(terms) - {""}))
    return rf"(?<!\p{{L}}){found}(?!\p{{L}})" if found else None


def _term_keys(text: F.Column) -> F.Column:
    """What a blocked term in ``text`` can be found by: its words, neighbouring pairs of them, and short runs without letters."""
    words = F.regexp_extract_all(text, F.lit(r"\p{L}+"), F.lit(0))
    pairs = F.zip_with(words, F.slice(words, F.lit(2), F.size(words)), lambda a, b: F.concat_ws(" ", a, b))
    letterless = F.flatten(
        F.transform(
            F.regexp_extract_all(text, F.lit(r"\P{L}+"), F.lit(0)),
            lambda run: F.flatten(
                F.transform(
                    F.sequence(F.lit(1), F.length(run)),
                    lambda at: F.transform(F.sequence(F.lit(1), F.lit(LETTERLESS_KEY)), lambda n: F.substring(run, at, n)),
                )
            ),
        )
    )
    return F.array_distinct(F.concat(words, pairs, letterless))


class Censor:
    """Blocked terms, lower-cased, masked where no letter touches them.

    Matches are taken from left to right, the longest term first, and never overlap.

    Up to ``MAX_CONSTANT_WORDS`` terms become one regular expression in the
    plan. A longer list stays a table: each text is joined to the terms that
    begin with words it holds, and only those are looked for in it.
    """

    def __init__(self, blocked_terms: DataFrame):
        terms = blocked_terms.select(F.lower(F.trim("term")).alias("term")).filter(F.col("term") != "").distinct()
        few = terms.limit(MAX_CONSTANT_WORDS + 1).collect()
        self.pattern, self.terms = None, None
        if len(few) <= MAX_CONSTANT_WORDS:
            self.pattern = censor_pattern(r["term"] for r in few)
            return
        words = F.regexp_extract_all("term", F.lit(r"\p{L}+"), F.lit(0))
        # a match begins and ends between non-letters, so the term's words are whole words of the text
        key = F.when(F.size(words) > 0, F.array_join(F.slice(words, 1, 2), " ")).otherwise(F.substring("term", 1, LETTERLESS_KEY))
        quoted = F.regexp_replace("term", r"([^\p{L}\p{N}\s])", r"\\$1")
        self.terms = terms.select(key.alias("_key"), F.struct((-F.length("term")).alias("shorter"), quoted.alias("term")).alias("_term"))

    def add_masked(self, df: DataFrame, text: F.Column) -> DataFrame:
        """``df`` with ``_masked``, ``text`` with every match replaced by the mask, and ``_masks``, their number."""
        if self.terms is None:
            if not self.pattern:
                return df.withColumns({"_masked": text, "_masks": F.lit(0)})
            masks = F.size(F.regexp_extract_all(text, F.lit(self.pattern), 0))
            return df.withColumns({"_masked": F.regexp_replace(text, self.pattern, MASK), "_masks": masks})
        # texts that share a hash share their terms, which adds terms to look for but no match
        plain = df.withColumn("_plain", text).withColumn("_hash", F.xxhash64("_plain"))
        keys = plain.select("_hash", F.explode(_term_keys(F.col("_plain"))).alias("_key"))
        wanted = keys.join(self.terms, "_key").groupBy("_hash").agg(F.array_sort(F.collect_set("_term")).alias("_terms"))
        pattern = F.concat(F.lit(r"(?<!\p{L})(?:"), F.array_join("_terms.term", "|"), F.lit(r")(?!\p{L})"))
        found = plain.join(wanted, "_hash", "left").withColumn("_pattern", pattern)
        masked = F.coalesce(F.regexp_replace("_plain", F.col("_pattern"), F.lit(MASK)), F.col("_plain"))
        masks = F.coalesce(F.regexp_count("_plain", F.col("_pattern")), F.lit(0))
        return found.withColumns({"_masked": masked, "_masks": masks}).drop("_plain", "_hash", "_terms", "_pattern")


def censor_terms(posts: DataFrame, blocked_terms: DataFrame) -> DataFrame:
    """Lower-cased text with every blocked word or phrase masked, and the number of masks."""
    lowered = posts.select("post_id", F.lower(F.coalesce(F.col("original_text"), F.lit(""))).alias("_lower"))
    masked = Censor(blocked_terms).add_masked(lowered, F.col("_lower"))
    return masked.select("post_id", F.col("_masked").alias("censored_text"), F.col("_masks").alias("censored_count"))


# ---------------------------------------------------------------- cleaning


def pre_censor_text(text) -> F.Column:
    """Cleaning before censoring: links, mentions, hashtags and punctuation out, lower-cased."""
    return F.lower(C.strip_punctuation(C.strip_links_mentions_tags(text)))


def tokens_to_text(censored, stopwords=()) -> F.Column:
    """Letter-digit tokens of censored text, stopwords dropped, joined by single spaces."""
    toks = C.tokens(censored)
    if stopwords:
        stop = C.string_array(list(stopwords))
        toks = F.filter(toks, lambda t: ~F.array_contains(stop, t))
    return F.array_join(toks, " ")


def add_clean(df: DataFrame, text: str = "original_text", censor_with: Censor | None = None, stopwords=()) -> DataFrame:
    """``df`` with ``cleaned_text``: links, mentions, hashtags, punctuation and blocked terms out; lower-cased tokens joined by spaces."""
    plain = pre_censor_text(text)
    if censor_with is None:
        return df.withColumn("cleaned_text", tokens_to_text(plain, stopwords))
    masked = censor_with.add_masked(df, plain)
    return masked.withColumn("cleaned_text", tokens_to_text("_masked", stopwords)).drop("_masked", "_masks")


def clean_post_text(posts: DataFrame, blocked_terms: DataFrame | None = None, stopwords=()) -> DataFrame:
    """``post_id`` and the cleaned text of each post."""
    censor_with = None if blocked_terms is None else Censor(blocked_terms)
    return add_clean(posts, "original_text", censor_with, stopwords).select("post_id", "cleaned_text")


def text_tokens(cleaned) -> F.Column:
    """Space-separated tokens of a cleaned text."""
    return F.filter(F.split(C.col(cleaned), " "), lambda t: t != "")


# ---------------------------------------------------------------- polarity


class Lookup:
    """A word list used for per-token lookups.

    Up to ``MAX_CONSTANT_WORDS`` entries it becomes a constant map folded into
    the plan (no shuffle). A longer list stays a table: tokens are exploded
    with their positions, joined to it on the word (Spark broadcasts it or
    shuffles by its measured size) and regrouped per text, which is bounded by
    the text's length.
    """

    def __init__(self, table: DataFrame, fields: dict, entry_type: str):
        self.entry_type = entry_type
        entry = F.struct(*[F.col(src).alias(dst) for dst, src in fields.items()])
        self.table = table.select(F.col("word"), entry.alias("entry"))
        rows = self.table.limit(MAX_CONSTANT_WORDS + 1).collect()
        if len(rows) <= MAX_CONSTANT_WORDS:
            entries = {r["word"]: r["entry"].asDict() for r in rows}
            self.column = C.constant_map(entries, entry_type)
        else:
            self.column = None


def polarity_map(polarity_lexicon: DataFrame) -> Lookup:
    """The polarity lexicon as a lookup (word -> polarity, subjectivity, intensity)."""
    fields = {"p": "polarity", "s": "subjectivity", "i": "intensity"}
    return Lookup(polarity_lexicon, fields, "struct<p:double,s:double,i:double>")


def negation_words(valence_lexicon: DataFrame) -> list:
    """Words of the valence lexicon that negate."""
    return sorted({r["word"] for r in valence_lexicon.filter(F.col("negates")).select("word").collect()})


def _clamp(x, lo: float, hi: float):
    return F.greatest(F.lit(lo), F.least(F.lit(hi), x))


def _lookups(df: DataFrame, cleaned: str, lookup: Lookup, prefix: str, key: tuple) -> DataFrame:
    """Add the token array and, aligned with it, each token's lexicon entry (one lookup per token).

    Each array is its own projection: later expressions read it by name, so it
    is computed once per text rather than once per use. ``key`` names
    the columns identifying a text, used only when the word list is a table.
    """
    toks, lex = f"{prefix}_toks", f"{prefix}_lex"
    with_toks = df.withColumn(toks, text_tokens(cleaned))
    if lookup.column is not None:
        return with_toks.withColumn(lex, F.transform(F.col(toks), lambda t: F.try_element_at(lookup.column, t)))
    keys = list(key)
    tokens = with_toks.select(*keys, F.posexplode(toks).alias("_pos", "word"))
    found = tokens.join(lookup.table, "word", "left")
    regrouped = found.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(F.col("_pos"), F.col("entry")))).alias("_pairs")
    )
    entries = F.transform(F.col("_pairs"), lambda p: p["entry"])
    aligned = regrouped.select(*keys, entries.alias(lex))
    empty = F.array().cast(f"array<{lookup.entry_type}>")
    joined = with_toks.join(aligned, keys, "left")
    return joined.withColumn(lex, F.coalesce(F.col(lex), empty))


def add_polarity(df: DataFrame, cleaned: str, lexicon: Lookup, negations: list, key: tuple = ("post_id",)) -> DataFrame:
    """Add ``polarity`` and ``subjectivity``: means over lexicon words, with intensifiers and negation."""
    staged = _lookups(df, cleaned, lexicon, "_pol", key)
    toks, lex = F.col("_pol_toks"), F.col("_pol_lex")
    neg = C.string_array(negations) if negations else F.array().cast("array<string>")

    def score(e, i):
        m = F.get(lex, i - 1)["i"]
        boosted = m.isNotNull()
        p = F.when(boosted, _clamp(e["p"] * m, -1.0, 1.0)).otherwise(e["p"])
        s = F.when(boosted, _clamp(e["s"] * m, 0.0, 1.0)).otherwise(e["s"])
        before = F.when(boosted, F.get(toks, i - 2)).otherwise(F.get(toks, i - 1))
        negated = F.coalesce(F.array_contains(neg, before), F.lit(False))
        p = F.when(negated, p * NEGATION_POLARITY).otherwise(p)
        return F.when(e["p"].isNotNull() & e["s"].isNotNull(), F.struct(p.alias("p"), s.alias("s")))

    scored = staged.withColumn("_pol_scored", F.filter(F.transform(lex, score), lambda x: x.isNotNull()))
    sc = F.col("_pol_scored")
    n = F.size(sc)
    sums = scored.withColumn(
        "_pol_sums",
        F.aggregate(
            sc,
            F.struct(F.lit(0.0).alias("p"), F.lit(0.0).alias("s")),
            lambda acc, x: F.struct((acc["p"] + x["p"]).alias("p"), (acc["s"] + x["s"]).alias("s")),
        ),
    ).withColumn("_pol_n", n)
    out = sums.withColumn(
        "polarity", F.when(F.col("_pol_n") > 0, F.col("_pol_sums.p") / F.col("_pol_n")).otherwise(F.lit(0.0))
    ).withColumn(
        "subjectivity", F.when(F.col("_pol_n") > 0, F.col("_pol_sums.s") / F.col("_pol_n")).otherwise(F.lit(0.0))
    )
    return out.drop("_pol_toks", "_pol_lex", "_pol_scored", "_pol_sums", "_pol_n")


# ---------------------------------------------------------------- valence


def valence_map(valence_lexicon: DataFrame) -> Lookup:
    """The valence lexicon as a lookup (word -> valence, boost, negates)."""
    table = valence_lexicon.withColumn("negates", F.coalesce(F.col("negates"), F.lit(False)))
    return Lookup(table, {"v": "valence", "b": "boost", "n": "negates"}, "struct<v:double,b:double,n:boolean>")


def add_valence(df: DataFrame, cleaned: str, lexicon: Lookup, key: tuple = ("post_id",)) -> DataFrame:
    """Add valence shares and the compound score, looking back three tokens from each scored word."""
    staged = _lookups(df, cleaned, lexicon, "_val", key)
    toks, lex = F.col("_val_toks"), F.col("_val_lex")
    staged = staged.withColumn("_val_but", F.array_position(toks, "but") - 1)  # 0-based, -1 when absent
    first_but = F.col("_val_but")
    emphasis = C.string_array(EMPHASIS_WORDS)

    def valence(e, i):
        v = e["v"]
        direction = F.when(v < 0, F.lit(-1.0)).otherwise(F.lit(1.0))
        boost = F.lit(0.0)
        negated = F.lit(False)
        for d, scale in enumerate(BOOST_SCALE, start=1):
            before = F.get(lex, i - d)
            boost = boost + F.coalesce(before["b"], F.lit(0.0)) * scale
            negated = negated | F.coalesce(before["n"], F.lit(False))
        x = v + direction * boost
        x = F.when(negated, x * NEGATION_VALENCE).otherwise(x)
        x = (
            F.when(first_but < 0, x)
            .when(i < first_but, x * BEFORE_BUT)
            .when(i > first_but, x * AFTER_BUT)
            .otherwise(x)
        )
        emphasised = (i >= 3) & F.coalesce(F.array_contains(emphasis, F.get(toks, i - 1)), F.lit(False))
        x = F.when(emphasised, x * EMPHASIS).otherwise(x)
        return F.coalesce(x, F.lit(0.0))

    vals = staged.withColumn("_val_vals", F.transform(lex, valence))
    zero = F.lit(0.0)

    def step(acc, x):
        return F.struct(
            (acc["t"] + x).alias("t"),
            (acc["pos"] + F.when(x > 0, x + 1.0).otherwise(zero)).alias("pos"),
            (acc["neg"] + F.when(x < 0, F.abs(x) + 1.0).otherwise(zero)).alias("neg"),
            (acc["neu"] + F.when(x == 0, F.lit(1.0)).otherwise(zero)).alias("neu"),
        )

    start = F.struct(zero.alias("t"), zero.alias("pos"), zero.alias("neg"), zero.alias("neu"))
    sums = vals.withColumn("_val_sums", F.aggregate(F.col("_val_vals"), start, step))
    t, pos, neg, neu = (F.col(f"_val_sums.{k}") for k in ("t", "pos", "neg", "neu"))
    whole = pos + neg + neu

    def share(x):
        return F.when(whole > 0, F.round(x / whole, 3)).otherwise(F.lit(0.0))

    compound = F.when(F.size(toks) > 0, F.round(t / F.sqrt(t * t + COMPOUND_ALPHA), 4)).otherwise(F.lit(0.0))
    out = sums.select(
        "*",
        share(neg).alias("negative_score"),
        share(neu).alias("neutral_score"),
        share(pos).alias("positive_score"),
        compound.alias("compound_score"),
    )
    return out.drop("_val_toks", "_val_lex", "_val_but", "_val_vals", "_val_sums")


def sentiment_label(compound) -> F.Column:
    """positive above 0.1, negative below -0.1, otherwise neutral."""
    c = C.col(compound)
    return F.when(c > POSITIVE_ABOVE, "positive").when(c < NEGATIVE_BELOW, "negative").otherwise("neutral")


class Lexicons:
    """The three word lists, read once and folded into constants for a job."""

    def __init__(self, polarity_lexicon: DataFrame, valence_lexicon: DataFrame, blocked_terms: DataFrame):
        self.polarity = polarity_map(polarity_lexicon)
        self.negations = negation_words(valence_lexicon)
        self.valence = valence_map(valence_lexicon)
        self.censor = Censor(blocked_terms)

    def add_clean(self, df: DataFrame, text: str = "original_text") -> DataFrame:
        return add_clean(df, text, self.censor)

    def add_polarity(self, df: DataFrame, cleaned: str = "cleaned_text", key: tuple = ("post_id",)) -> DataFrame:
        return add_polarity(df, cleaned, self.polarity, self.negations, key)

    def add_valence(self, df: DataFrame, cleaned: str = "cleaned_text", key: tuple = ("post_id",)) -> DataFrame:
        return add_valence(df, cleaned, self.valence, key)


def polarity_scores(cleaned: DataFrame, polarity_lexicon: DataFrame, valence_lexicon: DataFrame) -> DataFrame:
    """``post_id``, polarity and subjectivity of each cleaned post."""
    scored = add_polarity(cleaned, "cleaned_text", polarity_map(polarity_lexicon), negation_words(valence_lexicon))
    return scored.select("post_id", "polarity", "subjectivity")


def valence_scores(cleaned: DataFrame, valence_lexicon: DataFrame) -> DataFrame:
    """``post_id``, valence shares and compound score of each cleaned post."""
    scored = add_valence(cleaned, "cleaned_text", valence_map(valence_lexicon))
    return scored.select("post_id", "negative_score", "neutral_score", "positive_score", "compound_score")


def sentiment_labels(scores: DataFrame) -> DataFrame:
    """``post_id``, compound score and label of each scored post."""
    return scores.select("post_id", "compound_score", sentiment_label("compound_score").alias("sentiment"))
