"""Learning themes from made-up texts, against plain loops over single words."""

import random

import numpy as np
import pytest

from moodlens.operators.themes import learnt, main_theme


def parts_of(words, counts, mixes):
    """The parts of one text, by the steps of variational inference written out."""
    def drawn(x, steps=30):  # exp(digamma(x)), from the digamma of a far larger number
        far = x + steps
        return np.exp(np.log(far) - 0.5 / far - sum(1 / (x + i) for i in range(steps)))
    now = np.ones(len(mixes))
    for _ in range(100):
        strength, new = drawn(now), np.full(len(mixes), 1 / len(mixes))
        for word, n in zip(words, counts, strict=True):
            share = strength * mixes[:, word]
            new += n * share / share.sum()
        now = new
    return now


def test_main_theme_of_texts_of_any_length(spark):
    draw = np.random.default_rng(4)
    mixes = draw.dirichlet(np.full(40, 0.2), 5) + 1e-9
    rows = []
    for k in range(120):
        words = sorted(draw.choice(40, k % 23, replace=False).tolist())
        rows.append((k, words, draw.integers(1, 4, len(words)).astype(float).tolist()))
    texts = spark.createDataFrame(rows, "id int, words array<int>, counts array<double>")
    found = dict(texts.select("id", main_theme(mixes)("words", "counts")).collect())
    for k, words, counts in rows:
        if not words:
            assert found[k] is None
        else:
            parts = parts_of(words, counts, mixes)
            assert parts[found[k]] >= parts.max() - 0.02


@pytest.mark.parametrize("seed", [1, 2])
def test_learnt_from_every_text(spark, seed):
    draw = random.Random(seed)
    texts = [sorted(draw.sample(range(10 * theme, 10 * theme + 10), draw.randint(3, 8))) for theme in range(4) for _ in range(200)]
    texts += [[40]] * 30 + [[]] * 5  # a word that is always alone
    mixes = learnt(spark.createDataFrame([(t,) for t in texts], "words array<int>"), [f"w{i:02d}" for i in range(41)], 4, seed)
    assert np.allclose(mixes.sum(axis=1), 1)
    assert sorted(mixes[:, 10 * theme:10 * theme + 10].sum(axis=1).argmax() for theme in range(4)) == [0, 1, 2, 3]
    assert all(mixes[:, 10 * theme:10 * theme + 10].sum(axis=1).max() > 0.85 for theme in range(4)) and mixes[:, 40].max() > 0.001
