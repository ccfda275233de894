"""Themes of short texts: mixes of words that the texts draw from (latent Dirichlet allocation).

Most of the learning needs only how often two words share a text, which is counted
once over all texts; the number of such pairs is bounded by the known words, not by
the texts. A few rounds over every text then complete it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from moodlens.operators.company import shared_texts

#: Rounds of learning from all pairs of words, and then from all texts.
PAIR_ROUNDS, TEXT_ROUNDS = 60, 2
#: Each round over the pairs goes so much further than its own estimate; below 2, the rounds still settle.
STRIDE = 1.8
#: The parts of a text are settled when they change by less than this on average, which is looked at after so many steps.
SETTLED, STEPS = 1e-3, 8
#: Texts are worked on together, about so many words at once, when their lengths round up to the same multiple.
CELLS, WIDTH = 1 << 15, 4


def _drawn(parts: np.ndarray) -> np.ndarray:
    """exp(digamma(parts)): how strongly a Dirichlet distribution with these parameters draws from each part."""
    far = parts + 3
    square = 1 / (far * far)
    series = np.log(far) - 0.5 / far - square * (1 / 12 - square * (1 / 120 - square * (1 / 252 - square / 240)))
    return np.exp(series - 1 / parts - 1 / (parts + 1) - 1 / (parts + 2))


def _settled(mixes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``theme, text``: the parts of texts with ``counts`` of ``word, text``, whose words have the ``mixes`` of ``theme, word, text``."""
    themes, _, texts = mixes.shape
    mixes, counts = mixes.astype(np.float32), counts.astype(np.float32)
    parts, left, now = np.empty((themes, texts), np.float32), np.arange(texts), np.ones((themes, texts), np.float32)
    while len(left):
        for _ in range(STEPS):
            before, drawn = now, _drawn(now)
            now = 1 / themes + drawn * np.einsum("nd,knd->kd", counts / np.einsum("knd,kd->nd", mixes, drawn), mixes)
        parts[:, left] = now
        moving = np.abs(now - before).mean(axis=0) >= SETTLED
        left, now, mixes, counts = left[moving], now[:, moving], mixes[:, :, moving], counts[:, moving]
    return parts


def _together(words: pa.ListArray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Some rows of about the same length at a time, where their words (``word, text``) are among all, and which of these places are filled.

    Empty rows are left out.
    """
    sizes = pc.fill_null(pc.list_value_length(words), 0).to_numpy(zero_copy_only=False)
    starts, places = np.cumsum(sizes) - sizes, -(-sizes // WIDTH) * WIDTH
    for width in np.unique(places[places > 0]):
        rows, at = np.flatnonzero(places == width), np.arange(width)[:, None]
        for some in np.array_split(rows, min(len(rows), -(-len(rows) * width // CELLS))):
            filled = at < sizes[some]
            yield some, np.where(filled, starts[some] + at, 0), filled


def _from_pairs(mixes: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each word, how strongly the words beside it pull it to each theme."""
    def pulled(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pulls = []
            for word, others, n in zip(batch["a"].to_numpy(), batch["b"], batch["n"], strict=True):
                beside = mixes[:, others.values.to_numpy()]
                pulls.append(beside @ (n.values.to_numpy() / np.maximum(mixes[:, word] @ beside, 1e-300)))
            yield _by_word(batch["a"], np.array(pulls).reshape(-1, len(mixes)))
    return pulled


def _from_texts(mixes: np.ndarray) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For each word, how many texts draw it from each theme."""
    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros_like(mixes)
        for batch in batches:
            codes = batch["words"].flatten().to_numpy()
            for _, at, filled in _together(batch["words"]):
                words = codes[at]
                beside = mixes[:, words]
                drawn = _drawn(_settled(beside, filled))
                shares = beside * drawn[:, None] * (filled / np.einsum("knd,kd->nd", beside, drawn))
                for theme, share in enumerate(shares):
                    sums[theme] += np.bincount(words.ravel(), share.ravel(), minlength=mixes.shape[1])
        found = np.flatnonzero(sums.any(axis=0))
        yield _by_word(pa.array(found, pa.int32()), sums[:, found].T)
    return added


def _by_word(words: pa.Array, parts: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([words, pa.FixedSizeListArray.from_arrays(pa.array(parts.ravel()), parts.shape[1]).cast(pa.list_(pa.float64()))],
                                      ["word", "parts"])


def _collected(parts: DataFrame, mixes: np.ndarray) -> np.ndarray:
    """The ``parts`` of each ``word`` in the form of ``mixes``: a number per theme and known word."""
    table, result = parts.toArrow(), np.zeros_like(mixes)
    result[:, table["word"].to_numpy()] = table["parts"].combine_chunks().flatten().to_numpy().reshape(-1, len(mixes)).T
    return result


def learnt(texts: DataFrame, vocabulary: list[str], themes: int, seed: int) -> np.ndarray:
    """``theme, word``: the share of each word of the ``vocabulary`` in each theme of the ``texts``.

    ``texts`` has ``words``: sorted, distinct positions in the ``vocabulary``. Every
    text takes part in every round. What passes through the driver is a number per theme and known word.
    """
    texts = texts.where("size(words) > 0").persist(StorageLevel.MEMORY_AND_DISK)
    both = F.array(F.struct("a", "b", "n"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"), "n"))
    beside = (shared_texts(texts).where("a != b").select(F.inline(both)).groupBy("a")
              .agg(F.array_sort(F.collect_list(F.struct("b", "n"))).alias("all")).select("a", "all.b", "all.n").persist(StorageLevel.MEMORY_AND_DISK))
    # by the word, since equally frequent words have no fixed order
    mixes = np.empty((themes, len(vocabulary)))
    mixes[:, np.argsort(vocabulary)] = np.random.default_rng(seed).gamma(100, 1 / 100, mixes.shape)
    mixes /= mixes.sum(axis=1, keepdims=True)
    try:
        for _ in range(PAIR_ROUNDS if beside.count() else 0):
            pulls = _collected(beside.mapInArrow(_from_pairs(mixes), "word int, parts array<double>"), mixes)
            mixes = mixes * (pulls / pulls.max(axis=1, keepdims=True)) ** STRIDE
            mixes /= mixes.sum(axis=1, keepdims=True)
        drawn = mixes + 1e-12
        for _ in range(TEXT_ROUNDS):
            sums = texts.mapInArrow(_from_texts(drawn), "word int, parts array<double>").groupBy("word").agg(
                F.array(*[F.sum(F.col("parts")[theme]) for theme in range(themes)]).alias("parts"))
            counts = _collected(sums, mixes) + 1 / themes
            drawn = _drawn(counts) / _drawn(counts.sum(axis=1, keepdims=True))
        return counts / counts.sum(axis=1, keepdims=True)
    finally:
        beside.unpersist()
        texts.unpersist()


def main_theme(mixes: np.ndarray) -> Callable[[Column, Column], Column]:
    """The theme that most of a text comes from, given its known words (positions) and their counts; null without any."""
    @F.arrow_udf("int")
    def theme(words: pa.Array, counts: pa.Array) -> pa.Array:
        codes, numbers = words.flatten().to_numpy(), counts.flatten().to_numpy()
        found = np.full(len(words), -1, np.int32)
        for rows, at, filled in _together(words):
            found[rows] = _settled(mixes[:, codes[at]], numbers[at] * filled).argmax(axis=0)
        return pa.array(found, mask=found < 0)
    return theme
