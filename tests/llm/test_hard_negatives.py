"""Hard negatives compared with scoring all rows. All vectors are made up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from moodlens.llm import hard_negatives as h


def brute(rows):
    rows = [(i, label, [math.floor(256 * x) for x in v]) for i, label, v in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    result = []
    for i, label, v in rows:
        if i % 4 == 0:
            scored = sorted((-sum(x * y for x, y in zip(v, w)), j, other) for j, other, w in rows)
            for p, j, _ in [x for x in scored if x[2] == label and x[1] != i][:5]:
                fit = [(n, k) for n, k, other in scored if other != label and 80 * -p <= 100 * -n <= 100 * -p]
                result += [(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(fit[:5], 1)]
    return sorted(result)


def vectors(width):
    draw = random.Random(7)
    centres = [[draw.gauss(0, 1) for _ in range(width)] for _ in range(6)]
    rows = [(k, draw.randrange(3), [x + draw.gauss(0, 0.4) for x in draw.choice(centres)]) for k in range(220)]
    rows += [(k, k % 2, rows[8][2]) for k in range(300, 330)]  # ties
    return rows + [(400, 7, [1.0] * width), (401, None, [1.0] * width), (402, 1, None), (404, 1, [None] * width), (405, 1, [math.nan] * width),
                   (408, 1, [math.inf] * width), (409, 2, [0.5]), (412, 2, [])]


@pytest.mark.parametrize("width,rows,anchors", [(5, 8192, 2048), (40, 50, 20)])
def test_hard_negatives_match_scoring_all_rows(spark, monkeypatch, width, rows, anchors):
    monkeypatch.setattr(h, "ROWS", rows)
    monkeypatch.setattr(h, "ANCHORS", anchors)
    made = vectors(width)
    table = spark.createDataFrame([(*x, 1, 2) for x in made], "vec_id long, label int, embedding array<float>, a int, r int")
    made = [(i, label, v) for i, label, v, *_ in table.collect()]  # as floats
    assert sorted(map(tuple, h.hard_negatives(table, F.col("vec_id") % 4 == 0).collect())) == brute(made)
    assert h.hard_negatives(table.limit(0), F.col("vec_id") % 4 == 0).count() == 0
