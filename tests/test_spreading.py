"""Values that spread over links, compared with a direct solution; accounts, words and sequences are made up."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from moodlens.operators import company
from moodlens.operators.following import with_next
from moodlens.plans import network


def test_influence_solves_its_equation(spark):
    # made-up posts: @c mentions nobody but itself, @d never writes
    posts = [("@a", ["@b", "@a"]), ("@a", ["@b", "@d"]), ("@b", ["@a", "@c"]), ("@c", ["@c"]), ("@e", [])]
    got = {r["account"]: r for r in network.account_influence(spark.createDataFrame(posts, "account string, mentions array<string>")).collect()}
    names = ["@a", "@b", "@c", "@d", "@e"]
    follow = np.full((5, 5), 1 / 5)  # from row to column
    follow[0], follow[1] = [0, 2 / 3, 0, 1 / 3, 0], [1 / 2, 0, 1 / 2, 0, 0]
    expected = np.linalg.solve(np.eye(5) - 0.85 * follow.T, np.full(5, 0.15 / 5))
    assert [got[n]["influence"] for n in names] == pytest.approx(expected, abs=1e-8)
    assert [got[n]["n_mentioning"] for n in names] == [1, 1, 1, 1, 0]


def test_influence_of_no_posts(spark):
    assert network.account_influence(spark.createDataFrame([], "account string, mentions array<string>")).collect() == []


def test_words_take_the_mood_of_their_company(spark):
    # made-up posts and lexicon
    posts = [["good", "film"], ["film", "good"], ["film", "plot"], ["bad", "plot"], ["alone"], []]
    lexicon = spark.createDataFrame([("good", 3), ("bad", -2), ("unused", 1)], "term string, polarity int")
    got = {r["term"]: r for r in network.moods_by_company(spark.createDataFrame([(p,) for p in posts], "words array<string>"), lexicon).collect()}
    # film = .6 + .85 * (2 * 7 + plot) / 3 and plot = .6 + .85 * (film + 2) / 2
    film, plot = np.linalg.solve([[1, -.85 / 3], [-.85 / 2, 1]], [.6 + .85 * 14 / 3, .6 + .85])
    expected = {"film": film, "plot": plot, "good": .6 + .85 * film, "bad": .6 + .85 * plot, "alone": 4.0}
    assert {t: r["score"] for t, r in got.items()} == pytest.approx(expected, abs=1e-7)
    assert (got["film"]["n_posts"], got["good"]["polarity"], got["film"]["polarity"]) == (3, 3, None)


@pytest.mark.parametrize("length", [1, 3, 1000])
def test_next_mark_for_any_span(spark, length):
    draw = np.random.default_rng(5)
    rows = [(int(k), i, f"m{i}" if draw.random() < 0.2 else None) for i, k in enumerate(draw.integers(0, 4, 120))]
    found = with_next(spark.createDataFrame(rows, "k int, at int, mark string"), ["k"], F.floor(F.col("at") / length), "at", "mark", "next")
    expected = {at: next((m for k2, later, m in rows if k2 == k and later > at and m), None) for k, at, _ in rows}
    assert {r["at"]: r["next"] for r in found.collect()} == expected


def test_word_pairs_in_many_small_parts(spark, monkeypatch):
    draw = np.random.default_rng(2)
    texts = [sorted({f"w{i}" for i in draw.integers(0, 12, size)}) for size in draw.integers(0, 9, 80)]
    expected = Counter((a, b) for words in texts for a in words for b in words if a <= b)
    found = company.shared_texts(spark.createDataFrame([(words,) for words in texts], "words array<string>"))
    assert {(r["a"], r["b"]): r["n"] for r in found.collect()} == expected
    monkeypatch.setattr(company, "PAIRS", 20)
    table = pa.table({"words": texts})
    parts = [*company.added_up(table.to_batches(max_chunksize=7))]
    again = Counter()
    for part in parts:
        again.update({(r["a"], r["b"]): r["n"] for r in part.to_pylist()})
    assert len(parts) > 10 and again == expected


def test_moods_settle_in_few_rounds(spark, monkeypatch):
    """Words that are all linked need a round for each kind of tie among them, not one for each digit."""
    posts = [[f"w{i}", f"w{j}"] for i in range(12) for j in range(i)] + [["good", "w0"]]
    lexicon = spark.createDataFrame([("good", 3)], "term string, polarity int")
    rounds, first = [], DataFrame.first
    monkeypatch.setattr(DataFrame, "first", lambda frame: rounds.append(frame) or first(frame))
    got = {r["term"]: r["score"] - 4 for r in network.moods_by_company(spark.createDataFrame([(p,) for p in posts], "words array<string>"), lexicon).collect()}
    # w0 = .85 * (3 + 11 * other) / 12 and other = .85 * (w0 + 10 * other) / 11
    w0, other = np.linalg.solve([[1, -.85 * 11 / 12], [-.85 / 11, 1 - 8.5 / 11]], [.85 * 3 / 12, 0])
    assert got == pytest.approx({"good": .85 * w0, "w0": w0} | {f"w{i}": other for i in range(1, 12)}, abs=1e-8)
    assert 0 < len(rounds) <= 5
