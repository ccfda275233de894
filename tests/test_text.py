"""Column expressions on small hand-made posts, odd cases included."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from moodlens.functions import text as tx

# Made-up posts for the test: (text, tags, clean, strict); '\n' is a newline inside the post
CASES = [
    ("Queue at @TeaHut was 40min, but the oat_latte wasn't bad @Mia_K #LateAgain",
     ["@teahut", "@mia_k", "#lateagain"],
     "Queue at TeaHut was but the wasn bad LateAgain", "Queue at was but the wasn bad"),
    ("RT @bob: 2day http://t.co/Ab1 &amp; more", ["@bob:"], "RT bob http co Ab1 amp more", "bob http co Ab1 amp more"),
    ("café naïve ok #Win2", ["#win2"], "ok Win2", "ok Win2"),
    ("see\n#hidden (#x) a@b.com", [], "see hidden com", "see hidden com"),
    ("Good. Bad! #Mix", ["#mix"], "Good Bad Mix", "Good Bad Mix"),
    ("# 1 :)", ["#"], "", ""),
    ("", [], "", ""),
    (None, [], "", ""),
    ("x  #two #nbsp ＃wide #A #a", ["#two #nbsp", "#a", "#a"], "two nbsp wide", "two nbsp wide"),
    ("a_b x_1 _ab ab_ ́ab ab", [], "ab", "ab"),
]


@pytest.fixture(scope="module")
def posts(spark):
    return spark.createDataFrame([(i, c[0]) for i, c in enumerate(CASES)], "id long, text string")


def _by_id(df, col):
    return {r["id"]: r[col] for r in df.collect()}


def test_extract_tags(posts):
    got = _by_id(posts.select("id", tx.extract_tags("text").alias("t")), "t")
    assert [got[i] for i in range(len(CASES))] == [c[1] for c in CASES]


def test_has_tag_matches_tag_list(posts):
    got = posts.select("id", tx.has_tag("text").alias("h"), F.size(tx.extract_tags("text")).alias("n")).collect()
    assert all(r["h"] == (r["n"] > 0) for r in got)


def test_clean_and_strict(posts):
    clean = _by_id(posts.select("id", tx.clean_text("text").alias("c")), "c")
    strict = _by_id(posts.select("id", tx.clean_text_strict("text").alias("c")), "c")
    assert [clean[i] for i in range(len(CASES))] == [c[2] for c in CASES]
    assert [strict[i] for i in range(len(CASES))] == [c[3] for c in CASES]


def test_sentences(spark):
    rows = [("Awful. Bad.",), ("a ... b",), ("...",), ("",), ("Hi!? ok",), (" \t\r\n x \n",)]
    df = spark.createDataFrame(rows, "text string").select(tx.sentences("text").alias("s"))
    assert [r["s"] for r in df.collect()] == [["Awful.", "Bad."], ["a ...", "b"], [], [], ["Hi!?", "ok"], ["x"]]


def test_tokens_and_label_names(spark):
    df = spark.createDataFrame([("Don't Café UPPER_case x2",)], "t string")
    assert df.select(tx.tokens("t")).first()[0] == ["don", "t", "caf", "upper_case", "x2"]
    labels = spark.createDataFrame([(1.0,), (0.0,), (2.0,), (None,)], "l double")
    assert [r[0] for r in labels.select(tx.label_name("l")).collect()] == ["POSITIVE", "NEGATIVE", "NEUTRAL", "NEUTRAL"]


words = st.text(alphabet=st.sampled_from(list("aZ9_ é#@.!?\t\n'-")), max_size=40)


@settings(max_examples=60, deadline=None)
@given(st.lists(words, min_size=1, max_size=8))
def test_clean_laws(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    once = df.select(tx.clean_text("t").alias("c"), tx.clean_text_strict("t").alias("s"))
    twice = once.select("c", "s", tx.clean_text("c").alias("cc"), tx.clean_text_strict("s").alias("ss"))
    for r in twice.collect():
        assert r["c"] == r["cc"] and r["s"] == r["ss"]
        assert r["c"] == r["c"].strip() and "  " not in r["c"]
        words_c = r["c"].split()
        it = iter(words_c)
        assert all(w in it for w in r["s"].split())  # strict words are a subsequence
