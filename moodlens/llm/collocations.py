"""Collocations: phrases of each language whose words occur together far more often than apart.

1. Each task counts the n-grams of a stretch of text into a weighted acyclic
   automaton and cuts it at common bounds into prefix ranges.
2. A range is one task: the union of its parts sums the counts. N-grams that are
   too rare to matter are left out only then.
3. Phrases are cut into two parts in every way. The parts are looked up by
   composing them with the automaton of their range.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.config import run_folder
from moodlens.llm.ngram_automata import CountAutomaton
from moodlens.sources.tables import table_path

#: Bytes of text that a task counts at once, and that a prefix range stands for.
STRETCH, RANGE = 6 << 20, 6 << 20
#: N-grams drawn for each bound between ranges, and the longest part of a word in a bound. They only balance the ranges.
DRAWN, BOUND_BYTES = 40, 24
#: Rows of a language are ranked in so many parts first.
PARTS = 64
_END = b"\n"
_LETTERS = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\x0b\x0c\r\t", b"abcdefghijklmnopqrstuvwxyz" + _END * 9 + b" ")


def words_of(texts: list[str | None]) -> pa.Array:
    """The words of all texts in order, with A-Z in lower case; ``_END`` stands where a piece of text ends."""
    data = _END.join((x or "").encode("utf-8", "replace") for x in texts).translate(_LETTERS) + _END
    words = pc.split_pattern(pa.array([data.replace(_END, b" \n ")], pa.large_binary()), " ").flatten().cast(pa.binary())
    return words.filter(pc.not_equal(pc.binary_length(words), 0))


def _stretches(batches: Iterator[pd.DataFrame]) -> Iterator[tuple[pa.Array, list[int], pa.Array]]:
    """Languages, the number of words of each, and the words, for about ``STRETCH`` bytes of text at a time."""
    texts, size = {}, 0

    def counted() -> tuple[pa.Array, list[int], pa.Array]:
        words = [words_of(x) for x in texts.values()]
        return pa.array([x.encode("utf-8", "replace") for x in texts], pa.binary()), list(map(len, words)), pa.concat_arrays(words)

    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"], strict=True):
            texts.setdefault(lang, []).append(text)
            size += len(text or "")
            if size >= STRETCH:
                yield counted()
                texts, size = {}, 0
    if texts:
        yield counted()


def _bounds(docs: DataFrame, longest: int) -> list[tuple[bytes, ...]]:
    """N-grams that cut the text into ranges of about ``RANGE`` bytes: one for each so much text."""
    count, size = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    ranges = -(-(size or 0) // RANGE)
    if ranges < 2:
        return []
    fraction = min(1.0, 4 * DRAWN * ranges / count)
    every = max(1, int(fraction * size / 6 / DRAWN / ranges))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for langs, lengths, words in _stretches(batches):
            heads = np.repeat(np.arange(len(langs)), lengths)
            places = np.arange(every // 2, len(words) - longest, every)
            parts = [[x[:BOUND_BYTES] for x in words.take(pa.array(places + k)).to_pylist()] for k in range(longest)]
            yield pd.DataFrame({"path": [[langs[int(heads[p])].as_py(), *x] for p, *x in zip(places, *parts, strict=True)]})

    drawn = sorted(tuple(map(bytes, x["path"])) for x in docs.sample(fraction, seed=12).mapInPandas(draw, "path array<binary>").collect())
    return sorted({drawn[k * len(drawn) // ranges] for k in range(1, ranges)}) if drawn else []


def ngram_ranges(docs: DataFrame, longest: int, least: int) -> tuple[DataFrame, list[tuple[bytes, ...]]]:
    """``part, counts``: an automaton for each prefix range, with the n-grams of up to ``longest`` words that occur ``least`` times; and the bounds."""
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    bounds = _bounds(docs, longest)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for stretch in _stretches(batches):
            for counts in CountAutomaton.of_words(*stretch, longest, _END):
                for part, piece in counts.cut(bounds):
                    yield pd.DataFrame({"part": [part], "counts": [piece.to_bytes()]})

    def unite(pieces: pd.DataFrame) -> pd.DataFrame:
        whole = CountAutomaton.union([CountAutomaton.from_bytes(x) for x in pieces["counts"]]).frequent(least)
        return pd.DataFrame({"part": pieces["part"][:1], "counts": [whole.to_bytes()]})

    path = run_folder(docs.sparkSession, "ngrams")
    schema = "part int, counts binary"
    docs.mapInPandas(count, schema).groupBy("part").applyInPandas(unite, schema).write.parquet(path)
    return docs.sparkSession.read.parquet(path), bounds


def _phrases(ranges: DataFrame, longest: int, least: int) -> DataFrame:
    """``lang, phrase, f``; the empty phrase stands for all words of a language in a range."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for data in batch["counts"]:
                counts = CountAutomaton.from_bytes(data)
                for depth in range(1, longest + 2):
                    (langs, *words), weights = counts.paths(depth)
                    fit = np.flatnonzero(weights >= (least if depth > 1 else 0))
                    yield pd.DataFrame({"lang": [langs[x].decode() for x in fit], "phrase": [b" ".join(w[x] for w in words).decode() for x in fit], "f": weights[fit]}, dtype=object)

    return ranges.mapInPandas(read, "lang string, phrase string, f long")


def _looked_up(parts: DataFrame, ranges: DataFrame, bounds: list[tuple[bytes, ...]]) -> DataFrame:
    """``lang, phrase, f`` of the distinct ``lang, phrase`` in ``parts``."""

    def path(lang: str, phrase: str) -> tuple[bytes, ...]:
        return lang.encode(), *phrase.encode().split(b" ")

    @F.pandas_udf("int")
    def range_of(langs: pd.Series, phrases: pd.Series) -> pd.Series:
        return pd.Series([bisect_right(bounds, path(*x)) for x in zip(langs, phrases, strict=True)], dtype="int32")

    def compose(asked: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        langs, phrases = asked["lang"].tolist(), asked["phrase"].tolist()
        found = CountAutomaton.from_bytes(stored["counts"].iloc[0]).composed(list(map(path, langs, phrases))) if langs else []
        return pd.DataFrame({"lang": langs, "phrase": phrases, "f": found}, dtype=object)

    asked = parts.distinct().withColumn("part", range_of("lang", "phrase"))
    return asked.groupBy("part").cogroup(ranges.groupBy("part")).applyInPandas(compose, "lang string, phrase string, f long")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, contained: int = 50, top: int = 2000) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: the ``top`` phrases of each language.

    Phrases have 2 to ``longest`` words, do not cross punctuation or line ends,
    and occur ``least`` times (``a``). Cutting one into two parts that occur
    ``l`` and ``r`` times gives a score of a * a / (l * r) in millionths; its
    weakest cut counts, the first if several are equal. Phrases that occur in
    ``contained`` percent of the cases inside one longer phrase are left out.
    ``n`` counts the language's words. Only ``text`` and ``lang`` are read; a null
    language is ``und``, a null text has no words.
    """
    ranges, bounds = ngram_ranges(docs, longest, least)
    phrases = _phrases(ranges, longest, least)
    candidates = phrases.where("instr(phrase, ' ') > 0").withColumnRenamed("f", "a").withColumn("words", F.split("phrase", " "))
    totals = phrases.where("phrase = ''").groupBy("lang").agg(F.sum("f").alias("n"))

    @F.pandas_udf("long")
    def score(a: pd.Series, left: pd.Series, right: pd.Series) -> pd.Series:
        """In whole numbers of any size."""
        return pd.Series([1_000_000 * x * x // (y * z) for x, y, z in zip(a.tolist(), left.tolist(), right.tolist(), strict=True)], dtype="int64")

    cuts = (candidates.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)")))
            .selectExpr("lang", "phrase", "a", "k", "array_join(slice(words, 1, k), ' ') one", "array_join(slice(words, k + 1, size(words)), ' ') two"))
    counts = _looked_up(cuts.select("lang", F.explode(F.array("one", "two")).alias("phrase")), ranges, bounds)
    weakest = (cuts.join(counts.selectExpr("lang", "phrase one", "f l"), ["lang", "one"]).join(counts.selectExpr("lang", "phrase two", "f r"), ["lang", "two"])
               .withColumn("score", score("a", "l", "r"))
               .groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut")))

    inside = (candidates.where("size(words) > 2").withColumn("size", F.explode(F.expr("sequence(2, size(words) - 1)")))
              .withColumn("start", F.explode(F.expr("sequence(1, size(words) - size + 1)")))
              .groupBy("lang", F.expr("array_join(slice(words, start, size), ' ')").alias("phrase")).agg(F.max("a").alias("longer")))
    kept = weakest.join(inside, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {contained} * a").select("lang", "phrase", "a", "cut.*")

    best = [F.desc("score"), F.desc("a"), "phrase"]
    first = kept.withColumn("rank", F.row_number().over(Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(PARTS))).orderBy(*best))).where(F.col("rank") <= top)
    return (first.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*best)).cast("long")).where(F.col("rank") <= top)
            .join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return collocations(spark.read.parquet(table_path(data_dir, "documents")))
