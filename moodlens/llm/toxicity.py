"""Toxic documents, found in text whose obfuscation has been undone.

Whole texts are restored by the noisy-channel decoder, whose character model
is counted over all documents. A logistic regression over the presence of
hashed words and character n-grams then scores the restored text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm.deobfuscate import CLASSES, Deobfuscator, trigram_counts
from moodlens.llm.labelled import held_out, labelled_sample
from moodlens.llm.subwords import Subwords
from moodlens.sources.tables import table_path

#: Labelled documents that training uses at most.
TRAINING_ROWS = 4000
#: Features with the clearest difference between the classes that the regression gets.
FEATURES = 512
TOXIC_FROM = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """``weights``: log-odds that the presence of a hashed feature adds; most are 0."""

    decoder: Deobfuscator
    subwords: Subwords
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of a toxic document; an empty or null text has no features and gets that of the bias."""
        weights = self.weights
        found = self.subwords.buckets(self.decoder.restore(text))
        found = np.unique(found[weights[found] != 0])
        return 1 / (1 + float(np.exp(-np.clip(self.bias + weights[found].sum(), -500, 500))))


def train(decoder: Deobfuscator, texts: Sequence[str | None], labels: Sequence[int],
          subwords: Subwords | None = None, features: int = FEATURES, penalty: float = 0.3, rounds: int = 300) -> ToxicityModel:
    """Pick the features by their signed likelihood ratio, then fit by gradient steps with an L2 ``penalty``.

    With a single class every document scores the smoothed share of label 1.
    """
    subwords = subwords or Subwords(bits=20, shortest=4, longest=6, repeats=False)
    weights, y = np.zeros(1 << subwords.bits, np.float32), np.asarray(labels, float)
    share = (y.sum() + 0.5) / (len(y) + 1)
    if len(set(labels)) < 2:
        return ToxicityModel(decoder, subwords, weights, float(np.log(share / (1 - share))))
    found = [np.unique(subwords.buckets(decoder.restore(x))) for x in texts]
    with_it = [np.zeros(len(weights)), np.zeros(len(weights))]
    for buckets, label in zip(found, labels, strict=True):
        with_it[label][buckets] += 1
    sizes = [(y == 0).sum(), (y == 1).sum()]
    p0, p1 = ((n + 0.5) / (size + 1) for n, size in zip(with_it, sizes, strict=True))
    gain = np.where(p1 > p0, with_it[1] * np.log(p1 / p0), 0)
    picked = np.sort(np.argsort(-gain, kind="stable")[:features])
    x = np.zeros((len(y), len(picked)), np.float32)
    for row, buckets in enumerate(found):
        x[row, np.flatnonzero(np.isin(picked, buckets, assume_unique=True))] = 1
    w, bias, pace = np.zeros(len(picked)), float(np.log(share / (1 - share))), np.full(len(picked) + 1, 1e-8)
    for _ in range(rounds):
        wrong = 1 / (1 + np.exp(-np.clip(x @ w + bias, -500, 500))) - y
        slope = np.append(x.T @ wrong + penalty * w, wrong.sum())
        pace += slope ** 2
        step = 0.3 * slope / np.sqrt(pace)
        w, bias = w - step[:-1], bias - step[-1]
    weights[picked] = w
    return ToxicityModel(decoder, subwords, weights, float(bias))


def character_model(docs: DataFrame) -> Deobfuscator:
    """The decoder with trigrams counted over the whole texts of all ``docs``.

    The counts are summed by Spark; at most ``CLASSES ** 3`` sums reach the driver.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(CLASSES ** 3, np.int64)
        for batch in batches:
            total += trigram_counts(batch["text"])
        seen = np.flatnonzero(total)
        yield pd.DataFrame({"trigram": seen, "n": total[seen]})

    sums = docs.select("text").mapInPandas(count, "trigram long, n long").groupBy("trigram").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(CLASSES ** 3, np.int64)
    counts[sums["trigram"].to_numpy(int)] = sums["n"].to_numpy(int)
    return Deobfuscator.from_counts(counts)


def fit_toxicity(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> ToxicityModel:
    """Count the character model over all documents, then train on at most ``max_rows`` labelled ones."""
    return train(character_model(docs), *labelled_sample(docs, labels, "toxic", max_rows))


def toxicity_score(model: ToxicityModel, text: Column) -> Column:
    """Score of each whole text, from 0 to 1; null and empty texts are scored too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(x) for x in texts], dtype="float64")

    return score(text)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: ``doc_id, held_out, score, predicted``.

    ``predicted`` is 1 from a score of ``TOXIC_FROM``. Other columns of the
    documents play no part; repeated rows get equal scores.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_toxicity(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        toxicity_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))
