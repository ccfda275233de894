"""Language identification by prediction by partial matching (PPM).

Each language has a tree of byte contexts of up to ``order`` bytes, counted on
training texts and then frozen. A text's code length under a language is the
sum over its bytes of minus the log probability in the longest context that
has seen the byte, plus the escapes out of the longer ones. The language with
the shortest code wins.

As the counts are frozen, the cost of a byte depends on the ``order`` bytes
before it alone, so tasks price each distinct stretch of ``order + 1`` bytes
once for a block of texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm.labelled import held_out
from moodlens.sources.tables import table_path

#: Longest context in bytes.
ORDER = 3
#: Training documents to expect for each language; a language with fewer gives all it has.
TRAINING_ROWS = 2000
#: Bytes priced together.
BLOCK = 1 << 20
UNDETERMINED = "und"


def stretches(data: bytes, order: int = ORDER) -> np.ndarray:
    """Each byte with the ``order`` bytes before it, as one number; zeros stand before the start."""
    points = np.frombuffer(bytes(order) + data, np.uint8).astype(np.uint64)
    found = np.zeros(len(data), np.uint64)
    for k in range(order + 1):
        found = found << np.uint64(8) | points[k:k + len(data)]
    return found


@dataclass(frozen=True)
class ContextTree:
    """Frozen statistics: by context length, the cost of each seen byte and of each context's escape, in nats."""

    seen: list[tuple[np.ndarray, np.ndarray]]
    escapes: list[tuple[np.ndarray, np.ndarray]]

    @classmethod
    def from_counts(cls, found: np.ndarray, times: np.ndarray, order: int = ORDER) -> ContextTree:
        """From how often each stretch occurs. A context that saw q different bytes in n places escapes with q / (n + q)."""
        seen, escapes = [], []
        for length in range(order + 1):
            grams, place = np.unique(found & np.uint64((1 << 8 * (length + 1)) - 1), return_inverse=True)
            n = np.bincount(place, times)
            contexts, place = np.unique(grams >> np.uint64(8), return_inverse=True)
            total, kinds = np.bincount(place, n), np.bincount(place)
            seen.append((grams, np.log((total + kinds)[place] / n)))
            escapes.append((contexts, np.log((total + kinds) / kinds)))
        return cls(seen, escapes)

    def costs(self, found: np.ndarray) -> np.ndarray:
        """Code length of the last byte of each stretch."""
        total, open_ = np.zeros(len(found)), np.arange(len(found))
        for length in reversed(range(len(self.seen))):
            if not len(open_):
                return total
            grams, cost = self.seen[length]
            mine = found[open_] & np.uint64((1 << 8 * (length + 1)) - 1)
            at = np.minimum(np.searchsorted(grams, mine), len(grams) - 1)
            hit = grams[at] == mine
            total[open_[hit]] += cost[at[hit]]
            open_, mine = open_[~hit], mine[~hit] >> np.uint64(8)
            contexts, cost = self.escapes[length]
            at = np.minimum(np.searchsorted(contexts, mine), len(contexts) - 1)
            total[open_] += np.where(contexts[at] == mine, cost[at], 0)
        total[open_] += np.log(256)
        return total


@dataclass(frozen=True)
class LanguageModel:
    trees: dict[str, ContextTree]
    order: int = ORDER

    def predict(self, texts: Sequence[str | None]) -> list[tuple[str, float]]:
        """Language and its share among all languages' probabilities, for whole texts.

        A null text, one without a letter, or a model without languages gives
        ``und`` and 0.
        """
        result, block, size = [(UNDETERMINED, 0.0)] * len(texts), [], 0
        for at, text in enumerate(texts):
            if self.trees and text and any(map(str.isalpha, text)):
                block.append((at, text.encode("utf-8", "replace")))
                size += len(block[-1][1])
            if block and (size >= BLOCK or at == len(texts) - 1):
                self._price(block, result)
                block, size = [], 0
        if block:
            self._price(block, result)
        return result

    def _price(self, block: list[tuple[int, bytes]], result: list[tuple[str, float]]) -> None:
        found, place = np.unique(np.concatenate([stretches(data, self.order) for _, data in block]), return_inverse=True)
        starts = np.cumsum([0] + [len(data) for _, data in block[:-1]])
        names = sorted(self.trees)
        lengths = np.stack([np.add.reduceat(self.trees[name].costs(found)[place], starts) for name in names])
        best = lengths.argmin(0)
        share = 1 / np.exp(np.maximum(lengths.min(0) - lengths, -700)).sum(0)
        for (at, _), k, s in zip(block, best, share, strict=True):
            result[at] = (names[k], float(s))


def fit_languages(docs: DataFrame, max_rows: int = TRAINING_ROWS, order: int = ORDER) -> LanguageModel:
    """Count contexts over about ``max_rows`` whole texts per language that are not held out.

    The texts are chosen by a hash of their id. Spark sums the counts; what
    reaches the driver is bounded by the distinct stretches of the sample.
    """
    usable = docs.where(~held_out(F.col("doc_id")) & F.col("lang").isNotNull() & F.col("text").isNotNull())
    sizes = usable.groupBy("lang").count()
    chosen = (usable.select("doc_id", "text", "lang").join(F.broadcast(sizes), "lang")
              .where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 40)) / F.lit(float(1 << 40)) < max_rows / F.col("count")).select("lang", "text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                found, times = np.unique(np.concatenate([stretches(x.encode("utf-8", "replace"), order) for x in texts]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "stretch": found.astype(np.int64), "n": times})

    sums = (chosen.mapInPandas(count, "lang string, stretch long, n long")
            .groupBy("lang", "stretch").agg(F.sum("n").alias("n")).toPandas())
    return LanguageModel({lang: ContextTree.from_counts(own["stretch"].to_numpy(np.uint64), own["n"].to_numpy(float), order)
                          for lang, own in sums.groupby("lang")}, order)


def language_of(model: LanguageModel, text: Column) -> Column:
    """A struct of ``lang_pred`` and ``score`` for each whole text."""

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame(model.predict(texts.tolist()), columns=["lang_pred", "score"])

    return predict(text)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document: ``doc_id, held_out, lang_pred, score``.

    Other columns of the documents play no part in the prediction.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_languages(docs)
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of(model, F.col("text")).alias("found"))
            .select("doc_id", "held_out", "found.lang_pred", "found.score"))
