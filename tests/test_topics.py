"""Themes of made-up posts that draw their words from separate lists."""

import random
from collections import Counter, defaultdict

from moodlens.plans.topics import theme_moods, themed

LISTS = {"food": "bread soup cheese apple lunch dinner cook oven salt plate".split(),
         "sport": "goal match team coach league striker pitch score referee fans".split(),
         "travel": "train ticket station hotel beach flight luggage passport island map".split()}
SCHEMA = "user_id bigint, source string, weighted_class double, nb_sentiment string, words array<string>"


def test_separate_word_lists_become_themes(spark):
    draw = random.Random(3)
    rows = [(k, name, 3.0 if name == "food" else 1.0, "POSITIVE", draw.sample(LISTS[name], 5) + [f"rare{k}"]) for k in range(200) for name in LISTS]
    rows += [(1, "same", 2.0, "NEGATIVE", ["buy", "now", "cheap"])] * 300  # one text many times
    rows += [(2, "none", 2.0, "NEGATIVE", words) for words in ([], None, ["unknown"])]
    posts, terms = themed(spark.createDataFrame(rows, SCHEMA), themes=3)
    found = defaultdict(Counter)
    for row in posts.collect():
        found[row["source"]][row["theme"]] += 1
    main = {name: found[name].most_common(1)[0] for name in LISTS}
    assert len({theme for theme, _ in main.values()}) == 3 and all(n >= 190 for _, n in main.values())
    assert found["none"] == {None: 3} and found["same"] == {None: 300}
    words = {r["theme"]: set(r["terms"]) for r in terms.collect()}
    assert all(len(words[main[name][0]] & set(LISTS[name])) >= 9 for name in LISTS)
    moods = {r["theme"]: r for r in theme_moods(posts, terms).collect()}
    assert sum(r["n_posts"] for r in moods.values()) == len(rows)
    assert moods[main["food"][0]]["mood"] > 0.9 and moods[main["sport"][0]]["mood"] < -0.9 and moods[None]["mood"] == 0


def test_nothing_to_learn_from(spark):
    for rows in ([], [(1, "x", 2.0, "POSITIVE", ["one", "post"])]):
        posts, terms = themed(spark.createDataFrame(rows, SCHEMA))
        assert [r["theme"] for r in posts.collect()] == [None] * len(rows) and theme_moods(posts, terms).count() == len(rows)
