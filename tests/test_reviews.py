"""Review reports over small made-up review tables, and the score model on held-out reviews."""

import datetime as dt


from gamepulse.operators import models as MD
from gamepulse.operators import reviews as RV

CRITIC = "game string, platform string, score int, date date"
USER = "url string, position int, game string, platform string, score int, date date, review string"


def test_score_gap_and_volume(spark):
    d = dt.date(2021, 3, 4)
    critic = spark.createDataFrame([("G", "X", 80, d), ("G", "X", 90, d), ("G", None, 70, None), (None, "X", 50, d)], CRITIC)
    user = spark.createDataFrame([("u", 0, "G", "X", 7, d, "t"), ("u", 1, "G", "X", None, d, "t"), ("u", 2, "H", "X", 9, dt.date(2021, 4, 1), "t")], USER)
    gap = {(r["game"], r["platform"]): tuple(r)[2:] for r in RV.critic_user_score_gap(critic, user.drop("url", "position", "review")).collect()}
    assert gap[("G", "X")] == (2, 1, 85.0, 70.0, 15.0)
    assert gap[("G", None)] == (1, 0, 70.0, None, None)
    assert gap[("H", "X")] == (0, 1, None, 90.0, None)
    assert (None, "X") not in gap
    vol = {(r["platform"], r["month"]): tuple(r)[2:] for r in RV.review_volume_by_month(critic, user.drop("url", "position", "review")).collect()}
    assert vol[("X", dt.date(2021, 3, 1))] == (3, 2, 7.0)
    assert vol[("X", dt.date(2021, 4, 1))] == (0, 1, 9.0)


def test_score_distribution(spark):
    user = spark.createDataFrame([("u", i, "G", "X", s, None, "t") for i, s in enumerate([7, 7, 8, None, 10])], USER)
    got = {r["score"]: (r["reviews"], r["share"]) for r in RV.review_score_distribution(user).collect()}
    assert got == {7: (2, 0.5), 8: (1, 0.25), 10: (1, 0.25)}


def test_score_model_beats_the_mean_on_held_out_reviews(spark):
    # made-up review texts whose words carry the score
    good = ["great fun loved it", "brilliant amazing game", "loved the story great", "amazing fun brilliant"]
    bad = ["broken boring mess", "awful buggy broken", "boring awful waste", "buggy mess awful"]
    rows = []
    for i in range(120):
        text, score = (good[i % 4], 9) if i % 2 == 0 else (bad[i % 4], 2)
        rows.append(("u", i, "G", "X", score, None, text))
    reviews = spark.createDataFrame(rows, USER)
    train = reviews.filter("position % 5 != 0")
    held = reviews.filter("position % 5 = 0")
    model = MD.fit_score_model(train)
    scored = MD.predict_scores(model, held).select("score", "predicted_score").collect()
    mean = sum(r["score"] for r in train.collect()) / train.count()
    model_err = sum((r["score"] - r["predicted_score"]) ** 2 for r in scored) / len(scored)
    mean_err = sum((r["score"] - mean) ** 2 for r in scored) / len(scored)
    assert model_err < 0.25 * mean_err
    assert all(0 <= r["predicted_score"] <= 10 for r in scored)
