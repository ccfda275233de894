"""Sentence scoring and roll-ups on small hand-made posts."""

import pytest

from moodlens.operators.sentences import LexiconScorer

LEXICON = [("love", 2), ("awesome", 2), ("good", 1), ("happy", 1), ("enjoy", 1), ("bad", -1), ("hate", -2),
           ("awful", -2)]

# text -> (main, average, weighted, label)
EXPECTED = {
    "": (-1, -1.0, -1.0, "NOT_UNDERSTOOD"),
    "...": (-1, -1.0, -1.0, "NOT_UNDERSTOOD"),
    "Awful.": (0, 0.0, 0.0, "NOT_UNDERSTOOD"),
    "Awful. Bad.": (0, 0.5, 0.4, "VERY_NEGATIVE"),
    "Good. Hate.": (3, 1.5, 1.5, "NEGATIVE"),
    "A movie": (2, 2.0, 2.0, "NEUTRAL"),
    "Good": (3, 3.0, 3.0, "POSITIVE"),
    "Bad. I love this movie!": (4, 2.5, 3.454545, "POSITIVE"),
    "Awesome": (4, 4.0, 4.0, "VERY_POSITIVE"),
}


@pytest.mark.parametrize("method", ["inline", "join"])
def test_rollups(spark, method):
    lexicon = spark.createDataFrame(LEXICON, "term string, polarity int")
    texts = list(EXPECTED) + [None]
    posts = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id long, text string")
    scorer = LexiconScorer(lexicon, method=method)
    got = {r["id"]: r for r in scorer.detect(posts, "id", "text").collect()}
    for i, t in enumerate(texts):
        main, avg, weighted, label = EXPECTED[t] if t is not None else EXPECTED[""]
        r = got[i]
        assert (r["main_class"], r["avg_class"], round(r["weighted_class"], 6), r["nlp_sentiment"]) == \
            (main, avg, weighted, label), t


def test_zero_option(spark):
    lexicon = spark.createDataFrame(LEXICON, "term string, polarity int")
    posts = spark.createDataFrame([(1, "Awful."), (2, "")], "id long, text string")
    got = {r["id"]: r["nlp_sentiment"] for r in
           LexiconScorer(lexicon).detect(posts, "id", "text", zero_is_very_negative=True).collect()}
    assert got == {1: "VERY_NEGATIVE", 2: "NOT_UNDERSTOOD"}
