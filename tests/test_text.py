"""Post cleaning, censoring and both sentiment models on small made-up texts and word lists."""

import pytest

from gamepulse.operators import text as TX


def posts(spark, texts):
    return spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "post_id long, original_text string")


CLEANING_CASES = [
    ("Hello, world!", (), "hello world"),
    ("I'm excited to go to the park!", (), "im excited to go to the park"),
    ("We can't wait -- launch day.", (), "we cant wait launch day"),
    ("Thanks @moon_fan for the #speedrun clip", (), "thanks for the clip"),
    ("Patch notes at https://notes.invalid/v2, enjoy", (), "patch notes at enjoy"),
    ("Two {new} maps <soon>", (), "two new maps soon"),
    ("The boss drops the sword", ("the",), "boss drops sword"),
    ("so so", ("so",), ""),
    ("", (), ""),
    ("--- !!", (), ""),
    (None, (), ""),
    ("It’s mail me at someone@example.invalid ok", (), "it s mail me at someone ok"),
]


@pytest.mark.parametrize("text,stop,expected", CLEANING_CASES)
def test_cleaning_cases(spark, text, stop, expected):
    got = TX.clean_post_text(posts(spark, [text]), None, stop).first()["cleaned_text"]
    assert got == expected


def test_censoring_phrases_first_and_whole_words(spark):
    terms = spark.createDataFrame([("dang",), ("Dang it",), ("dang",), ("bozo",)], "term string")
    df = posts(spark, ["Dang it, you DANG bozo! dangerous bozos", None, "dang2 dang-it"])
    got = [(r["censored_text"], r["censored_count"]) for r in TX.censor_terms(df, terms).orderBy("post_id").collect()]
    assert got == [("****, you **** ****! dangerous bozos", 3), ("", 0), ("****2 ****-it", 2)]
    cleaned = TX.clean_post_text(df, terms).orderBy("post_id").collect()
    assert [r["cleaned_text"] for r in cleaned] == ["you dangerous bozos", "", "2 dangit"]


def lexicons(spark):
    polarity = spark.createDataFrame(
        [("happy", 0.8, 1.0, None), ("bad", -0.7, 0.6, None), ("very", None, None, 1.3)],
        "word string, polarity double, subjectivity double, intensity double",
    )
    valence = spark.createDataFrame(
        [("happy", 2.7, None, False), ("bad", -2.5, None, False), ("so", None, 0.293, False),
         ("very", None, 0.293, False), ("barely", None, -0.293, False), ("not", None, None, True)],
        "word string, valence double, boost double, negates boolean",
    )
    return polarity, valence


def scores(spark, texts):
    polarity, valence = lexicons(spark)
    cleaned = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "post_id long, cleaned_text string")
    pol = TX.polarity_scores(cleaned, polarity, valence)
    val = TX.valence_scores(cleaned, valence)
    return [r.asDict() for r in pol.join(val, "post_id").orderBy("post_id").collect()]


def test_golden_sentiment_vector(spark):
    (row,) = scores(spark, ["i am so happy with my xbox"])
    assert row["polarity"] == pytest.approx(0.8)
    assert row["subjectivity"] == pytest.approx(1.0)
    assert row["compound_score"] == pytest.approx(0.6948)
    assert row["positive_score"] == pytest.approx(0.441)
    assert row["neutral_score"] == pytest.approx(0.559)
    assert row["negative_score"] == pytest.approx(0.0)


def test_sentiment_edge_cases(spark):
    empty, none_hit, negated, intensified, but = scores(
        spark, ["", "nothing here", "not happy", "not very happy", "bad but happy"]
    )
    assert (empty["compound_score"], empty["positive_score"], empty["polarity"]) == (0.0, 0.0, 0.0)
    assert none_hit["neutral_score"] == 1.0 and none_hit["compound_score"] == 0.0 and none_hit["polarity"] == 0.0
    # negation: polarity * -0.5, valence * -0.74
    assert negated["polarity"] == pytest.approx(-0.4)
    s = 2.7 * -0.74
    assert negated["compound_score"] == pytest.approx(round(s / (s * s + 15) ** 0.5, 4))
    # intensifier multiplies and clamps; the negation before it still applies
    assert intensified["polarity"] == pytest.approx(-0.5 * min(0.8 * 1.3, 1.0))
    assert intensified["subjectivity"] == pytest.approx(1.0)
    # 'but': before weighs 0.5, after 1.5
    s = -2.5 * 0.5 + 2.7 * 1.5
    assert but["compound_score"] == pytest.approx(round(s / (s * s + 15) ** 0.5, 4))


def test_labels_keep_bounds_neutral(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate([0.5, -0.5, 0.01, 0.1, -0.1])], "post_id long, compound_score double")
    got = [r["sentiment"] for r in TX.sentiment_labels(df).orderBy("post_id").collect()]
    assert got == ["positive", "negative", "neutral", "neutral", "neutral"]


def test_large_lexicons_take_the_join_path_with_equal_results(spark, monkeypatch):
    texts = ["i am so happy with my xbox", "", "not very happy", "bad but happy", "so so bad not bad at all", "nothing"]
    small = scores(spark, texts)
    monkeypatch.setattr(TX, "MAX_CONSTANT_WORDS", 2)
    polarity, valence = lexicons(spark)
    assert TX.polarity_map(polarity).column is None and TX.valence_map(valence).column is None
    large = scores(spark, texts)
    assert large == small


def test_masks_do_not_depend_on_the_length_of_the_term_list(spark):
    terms = ["dang", "Dang it", "bozo", "L bozo", "git gud scrub", "heck", "dang-it", "a b", "b c d", "$cam", ":("]
    filler = [f"filler{k} word" for k in range(5_000)]
    texts = [
        "Dang it, you DANG bozo! dangerous bozos", None, "dang2 dang-it", "dang dang it dang", "l bozo bozo", "a b c d",
        "git gud scrub!git gud scrubs", "dangé heck  heck", "", "dang  it", "Hecking heck-heck", "a $cam :( x$cam",
    ]
    short = spark.createDataFrame([(t,) for t in terms], "term string")
    long = spark.createDataFrame([(t,) for t in terms + filler], "term string")
    df = posts(spark, texts)
    found = [tuple(r) for r in TX.censor_terms(df, short).orderBy("post_id").collect()]
    assert found == [tuple(r) for r in TX.censor_terms(df, long).orderBy("post_id").collect()]
    assert found[5] == (5, "**** c d", 1)
    assert found[11] == (11, "a **** **** x$cam", 2)


def test_joined_terms_mask_like_terms_in_the_plan(spark, monkeypatch):
    terms = ["dang", "Dang it", "dang it all", "bozo", "l bozo", "a.b", "a\\\\Eb", "$cam", ":(", "88", "555-0199", "c++", "(heck)", "ça va", "1st"]
    texts = [
        "Dang it, you DANG bozo! dangerous bozos", None, "", "dang it all, dang it al", "l bozo bozo", "a.b axb a\\\\Eb", "x$cam $cam :(",
        "18889 a88 88", "call 555-0199 now", "c++ c+++ xc++", "((heck))", "ÇA VA? ça vas", "1st 21st 1sts", "nothing here", "dang", "dang",
    ]
    listed, df = spark.createDataFrame([(t,) for t in terms], "term string"), posts(spark, texts)

    def both():
        censored = [tuple(r) for r in TX.censor_terms(df, listed).orderBy("post_id").collect()]
        return censored, [tuple(r) for r in TX.clean_post_text(df, listed).orderBy("post_id").collect()]

    in_plan = both()
    monkeypatch.setattr(TX, "MAX_CONSTANT_WORDS", 3)
    assert TX.Censor(listed).pattern is None
    assert both() == in_plan
    assert in_plan[0][3] == (3, "****, **** al", 2) and in_plan[0][7] == (7, "1****89 a88 ****", 2)


def test_no_blocked_terms(spark):
    none = spark.createDataFrame([("",), (None,)], "term string")
    assert tuple(TX.censor_terms(posts(spark, ["Dang"]), none).first()) == (0, "dang", 0)
