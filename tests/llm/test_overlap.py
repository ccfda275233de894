"""Groups of overlapping documents, compared with comparing all pairs. All texts are made up."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from moodlens.llm import near_copies, overlap, similar

SCHEMA = "doc_id long, text string, _id string, row int, text_key int, key string, size int, id int"


def grams(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda x: x[0].lower(), text or ""))
    return {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def made_up():
    """Families of texts that differ in some words, so that some link only through others."""
    draw = random.Random(5)
    words = [f"w{k}" for k in range(300)]
    texts = []
    for family in range(12):
        base = draw.choices(words, k=draw.choice([9, 60, 200]))
        for _ in range(12):
            text = list(base)
            for _ in range(draw.choice([0, 0, 1, 1, 2, 4])):
                text[draw.randrange(len(text))] = draw.choice(words)
            texts.append(" ".join(text).upper() if draw.random() < 0.2 else "  ".join(text))
    texts += ["", None, "one", "ONE", "two words", " \t\n", "word " * 4000, "\xa0 \x00", *texts[:5]]
    ids = draw.sample(range(1000), len(texts) - 3) + [None, None, 5]
    return list(zip(ids, texts))


def components(rows, percent):
    group, sets = list(range(len(rows))), [grams(t) for _, t in rows]
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and group[i] != group[j] and 100 * len(a & b) >= percent * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    return group, sets


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, "x", 1, 2, "y", 3, 4) for i, t in made_up()], SCHEMA)


@pytest.mark.parametrize("small", [False, True])
def test_groups_match_comparing_all_pairs(docs, monkeypatch, small):
    if small:  # several cells for each key, and bitmaps that say little
        for name, value in (("CELL", 3), ("CELL_GRAMS", 300), ("BITS_PER_CELL", 1 << 10), ("PLACES", 64)):
            monkeypatch.setattr(overlap, name, value)
    rows = made_up()
    for percent, find in ((75, similar.similar_groups), (85, near_copies.near_copies)):
        group, sets = components(rows, percent)
        least = {g: min((i for (i, _), h in zip(rows, group) if h == g and i is not None), default=None) for g in group}
        want = Counter((i, len(x), least[g]) for (i, _), x, g in zip(rows, sets, group))
        found = find(docs).collect()
        assert Counter((r["doc_id"], r["n_shingles"], r["component_id"]) for r in found) == want
        assert all(r["kept"] == (r["doc_id"] == r["component_id"]) for r in found if "kept" in r)


def test_one_of_each_group_stays_with_all_its_columns(spark, docs):
    rows = made_up()
    group, sets = components(rows, 75)
    kept = similar.keep_one_of_similar(spark, docs, "")
    assert kept.schema == docs.schema
    kept = [(r["doc_id"], r["text"]) for r in kept.collect()]
    place = {}
    for row, g, x in zip(rows, group, sets):
        if x:
            place.setdefault(g, []).append(row)
    assert len(kept) == len(place) + sum(not x for x in sets)
    for members in place.values():
        ids = [i for i, _ in members if i is not None]
        assert [i for i, t in kept if (i, t) in members] == [min(ids) if ids else None]
    assert similar.keep_one_of_similar(spark, docs.limit(0), "").count() == 0
    assert near_copies.near_copies(docs.limit(0)).count() == 0


def test_one_stays_of_near_copies_with_equal_or_no_ids(spark):
    one, two = "a b c d e f g h i j k l m n o p q r s t u v w x y z", "z y x w v u t s r q p o n m l k j i h g f e d c b a"
    texts = [(5, one), (5, one + " end"), (5, one), (None, two), (None, two + " end")]
    kept = similar.keep_one_of_similar(spark, spark.createDataFrame(texts, "doc_id long, text string"), "").collect()
    assert sorted(str(r["doc_id"]) for r in kept) == ["5", "None"]


def test_links_between_groups_need_whole_hashes(spark):
    hashes = np.array([1 << 33, (1 << 33) + 1, 2 << 33, 3 << 33], np.uint64)  # the first two differ in their lower halves only
    sets = spark.createDataFrame([(1, bytearray(hashes.tobytes())), (2, bytearray(hashes[:3].tobytes()))], "node long, grams binary")
    placed = spark.createDataFrame([(7, 1, 4, 1), (7, 2, 3, 2)], "key long, node long, n long, component long")
    assert [set(r) for r in overlap._across(placed, sets, 75).collect()] == [{1, 2}]


def test_rows_that_may_be_wanted(spark, monkeypatch):
    rows, keys = spark.range(5000).select("id", F.xxhash64("id").alias("x")), spark.range(0, 5000, 100).select(F.xxhash64("id").alias("key"))
    wanted, rest = (overlap.may_be_in(rows, F.col("x"), keys, how) for how in ("left_semi", "left_anti"))
    found = {r["id"] for r in wanted.collect()}
    assert set(range(0, 5000, 100)) <= found and len(found) < 60
    assert {r["id"] for r in rest.collect()} == set(range(5000)) - found
