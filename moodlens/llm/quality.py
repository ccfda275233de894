"""Document quality from supervised subword embeddings.

Words and character n-grams are hashed to learned vectors. A document is the
average of its vectors, and a softmax over a linear layer gives the
probability of being a good document. Both layers are trained together by
stochastic gradient descent in numpy, on a bounded sample of labelled rows.

Averaging and the linear layer can be swapped, so a trained model keeps one
number per hashed feature, and scoring a text is a lookup and a mean.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.llm.labelled import held_out, labelled_sample
from moodlens.llm.subwords import Subwords
from moodlens.sources.tables import table_path

#: Labelled documents that training uses at most.
TRAINING_ROWS = 2000
#: A document that scores less is rejected.
GOOD_FROM = 0.3


@dataclass(frozen=True)
class QualityModel:
    """``weights``: what each hashed feature adds to the log-odds of a good document."""

    subwords: Subwords
    weights: np.ndarray
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of a good document; an empty or null text gets that of the training rows' bias."""
        found = self.subwords.buckets(text)
        odds = self.bias + (float(self.weights[found].mean()) if len(found) else 0.0)
        return 1 / (1 + float(np.exp(-np.clip(odds, -500, 500))))


def train(texts: Sequence[str | None], labels: Sequence[int], subwords: Subwords | None = None,
          dim: int = 8, steps: int = 10_000, rate: float = 1.0, seed: int = 7) -> QualityModel:
    """Fit vectors of ``dim`` numbers and the softmax layer in ``steps`` steps of one document each.

    With no rows or a single class there is nothing to tell apart: every
    document then scores the smoothed share of label 1.
    """
    subwords, rng = subwords or Subwords(), np.random.default_rng(seed)
    size = 1 << subwords.bits
    share = (sum(labels) + 0.5) / (len(labels) + 1)
    if len(set(labels)) < 2:
        return QualityModel(subwords, np.zeros(size, np.float32), float(np.log(share / (1 - share))))
    vectors = rng.uniform(-1 / dim, 1 / dim, (size, dim)).astype(np.float32)
    output, bias = np.zeros((dim, 2), np.float32), np.zeros(2, np.float32)
    documents = []
    for text in texts:
        buckets, times = np.unique(subwords.buckets(text), return_counts=True)
        documents.append((buckets, (times / max(1, times.sum())).astype(np.float32)))
    order = np.concatenate([rng.permutation(len(documents)) for _ in range(-(-steps // len(documents)))])
    for step, at in enumerate(order):
        buckets, parts = documents[at]
        pace = np.float32(rate * (1 - step / len(order)))
        average = parts @ vectors[buckets]
        logits = average @ output + bias
        wrong = np.exp(logits - logits.max())
        wrong /= wrong.sum()
        wrong[labels[at]] -= 1
        back = output @ wrong
        output -= pace * np.outer(average, wrong)
        bias -= pace * np.float32(0.1) * wrong
        # rare features get the root of their share, or they would hardly move
        vectors[buckets] -= pace * np.float32(dim) * np.outer(np.sqrt(parts), back)
    return QualityModel(subwords, vectors @ (output[:, 1] - output[:, 0]), float(bias[1] - bias[0]))


def fit_quality(docs: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Train on at most ``max_rows`` labelled documents that are not held out."""
    return train(*labelled_sample(docs, labels, "quality", max_rows))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Score of each whole text, from 0 to 1; null and empty texts are scored too."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series([model.score(x) for x in texts], dtype="float64")

    return score(text)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    ``predicted`` is 1 from a score of ``GOOD_FROM``. Other columns of the
    documents play no part; repeated rows get equal scores.
    """
    docs = spark.read.parquet(table_path(data_dir, "documents"))
    model = fit_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return (docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= GOOD_FROM).cast("int")))


def keep_good(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the classifier does not reject, with all their columns.

    A null text is judged like an empty one; ids play no part.
    """
    model = fit_quality(docs, spark.read.parquet(table_path(data_dir, "labels")))
    return docs.where(quality_score(model, F.col("text")) >= GOOD_FROM)
