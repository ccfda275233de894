"""Alerts, answered complaints, leads and calibrated probabilities, against plain Python on made-up posts."""

import datetime as dt
from itertools import combinations, product
from math import comb

import numpy as np
import pytest

from moodlens.operators.chance import chance_of_as_many, resampled_interval
from moodlens.plans import reactions, trust


def test_chance_equals_all_arrangements():
    for drawn, others, marked in product(range(1, 5), range(1, 5), range(6)):
        arrangements = list(combinations(range(drawn + others), min(marked, drawn + others)))
        for k in range(max(0, marked - others), min(drawn, marked) + 1):
            share = sum(sum(x < drawn for x in a) >= k for a in arrangements) / len(arrangements)
            if marked <= drawn + others:
                assert chance_of_as_many(drawn, k, others, marked - k) == pytest.approx(share, abs=1e-12)


def test_chance_of_large_counts():
    exact = sum(comb(9000, x) * comb(50_000, 3000 - x) for x in range(520, 3001)) / comb(59_000, 3000)
    assert chance_of_as_many(9000, 520, 50_000, 2480) == pytest.approx(exact, rel=1e-9)
    assert 0 < chance_of_as_many(10**9, 10**8 + 20_000, 7 * 10**9, 7 * 10**8) < 0.05


@pytest.mark.parametrize("n, ahead, behind", [(1, 1, 0), (4, 4, 0), (5, 0, 0), (7, 3, 2), (60, 20, 31), (2000, 30, 900)])
def test_interval_holds_the_middle_of_all_resamples(n, ahead, behind):
    sums = np.ones(1)  # by adding one draw after another
    for _ in range(n):
        sums = np.convolve(sums, [behind / n, 1 - (ahead + behind) / n, ahead / n])
    low, high = resampled_interval(n, ahead, behind)
    means = np.arange(-n, n + 1) / n
    assert low <= (ahead - behind) / n <= high
    assert sums[means < low - 1e-12].sum() <= 0.0251 and sums[means <= low + 1e-12].sum() >= 0.0249
    assert sums[means > high + 1e-12].sum() <= 0.0251 and sums[means >= high - 1e-12].sum() >= 0.0249


def test_interval_of_many_posts():
    low, high = resampled_interval(10**8, 3 * 10**7, 2 * 10**7)
    spread = 1.96 * (0.5 - 0.01) ** 0.5 / 10**4
    assert (low, high) == pytest.approx((0.1 - spread, 0.1 + spread), abs=1e-7)


def test_alerts_look_back_seven_days_and_are_raised_once(spark, tmp_path):
    def posts(day, n, negative):
        return [(dt.date(2026, 3, day), "#a", i < negative) for i in range(n)]

    tagged = spark.createDataFrame(posts(1, 2, 0) + posts(8, 2, 2) + posts(16, 3, 3), "day date, tag string, negative boolean")
    found = reactions.daily_alerts(tagged, 0.2)
    row = found.collect()[0]
    assert found.count() == 1 and row["day"].day == 8 and row["alert"]
    assert row["chance"] == pytest.approx(1 / 6)
    for _ in range(2):
        reactions.raise_alerts(found, str(tmp_path / "alerts"))
    assert spark.read.parquet(str(tmp_path / "alerts")).count() == 1


def test_complaints_and_their_answers(spark):
    draw = np.random.default_rng(3)
    names = ["@a", "@b", "@c"]
    posts = []
    for i in range(150):  # made-up posts, several at the same time
        at = dt.datetime(2026, 3, 1) + dt.timedelta(hours=int(draw.integers(0, 120)))
        posts.append((i, at, str(draw.choice(names)), [n for n in names if draw.random() < 0.4], [None, "NEGATIVE", "POSITIVE"][draw.integers(3)]))
    order = sorted(posts, key=lambda p: (p[1], p[0]))
    expected = set()
    for place, (i, at, author, mentions, mood) in enumerate(order):
        for account in mentions if mood == "NEGATIVE" else []:
            if account != author:
                reply = next((k for k in range(place + 1, len(order)) if order[k][2] == account and author in order[k][3]), None)
                after = None if reply is None else next((p[4] for p in order[reply + 1:] if p[2] == author and p[4]), None)
                expected.add((i, account, None if reply is None else order[reply][0],
                              None if reply is None else (order[reply][1] - at).total_seconds(), after))
    frame = spark.createDataFrame(posts, "tweet_id bigint, created_at timestamp, author string, mentions array<string>, nb_sentiment string")
    got = reactions.answered_complaints(frame.drop("nb_sentiment"), frame.where("nb_sentiment is not null")).collect()
    assert len(got) == len(expected) and {tuple(r) for r in got} == expected


def test_leads_of_topics_and_of_all(spark):
    judged = spark.createDataFrame([("x", True, False), ("x", True, True), ("y", False, True), ("y", False, False)], "topic string, classifier boolean, lexicon boolean")
    assert {r["topic"]: (r["n_graded"], r["lead"]) for r in trust.leads(judged).collect()} == {"x": (2, 0.5), "y": (2, -0.5), None: (4, 0.0)}
    assert trust.leads(judged.limit(0)).count() == 0


def test_curve_rises_and_is_straight_between_grades(spark):
    graded = spark.createDataFrame([(-2.0, 0.0), (-1.0, 1.0), (0.0, 0.0), (0.0, 0.0), (2.0, 1.0)], "margin double, positive double")
    scored = spark.createDataFrame([(-9.0,), (-2.0,), (-1.5,), (-1.0,), (0.0,), (1.0,), (2.0,), (9.0,)], "margin double")
    got = [r["probability"] for r in trust.calibrated(scored, trust.fit_curve(graded)).orderBy("margin").collect()]
    assert got == pytest.approx([0, 0, 1 / 6, 1 / 3, 1 / 3, 2 / 3, 1, 1])
    assert trust.calibrated(scored, trust.fit_curve(graded.limit(0))).where("probability is null").count() == 8


def test_curve_errs_less_than_the_classifier(spark, sf0001, tmp_path):
    rows = trust.calibrated_sentiment(spark, sf0001, str(tmp_path)).orderBy("margin").collect()
    chances = [r["probability"] for r in rows]
    assert chances == sorted(chances) and 0 <= chances[0] and chances[-1] <= 1
    errors = spark.read.parquet(str(tmp_path / "errors")).first()
    assert errors["error_after"] < errors["error_before"]
