"""A classifier fitted from term counts, which add up over files, instead of from rows.

The vocabulary, the inverse document frequencies and the per-class sums that
Naive Bayes needs all follow from a few counts per term. Keeping these lets a new
file join the model without reading the earlier ones again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.ml.common import _py2java
from pyspark.ml.feature import CountVectorizerModel, IDFModel
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.operators.classifier import DEFAULT_VOCAB_SIZE, SentimentModel, feature_pipeline, filtered_tokens, fit_on_sums

#: Occurrences in all rows, rows with the term, and occurrences in the training rows of either label.
COUNTS = ("n", "n_docs", "train_0", "train_1")


def counted_terms(rows: DataFrame, text_col: str = "sentence") -> DataFrame:
    """``term`` and its ``COUNTS`` in ``rows`` (``label`` 0 or 1, ``side``), combined before the shuffle."""
    tokens = rows.select("label", (F.col("side") == "train").alias("train"), filtered_tokens(text_col).alias("tokens"))
    once = F.transform(F.array_distinct("tokens"), lambda t: F.struct(t.alias("term"), F.lit(1).alias("doc")))
    every = F.transform("tokens", lambda t: F.struct(t.alias("term"), F.lit(0).alias("doc")))
    occurs = F.col("doc") == 0
    return (tokens.select("label", "train", F.inline(F.concat(once, every))).groupBy("term")
            .agg(F.count_if(occurs).alias("n"), F.sum("doc").alias("n_docs"),
                 *[F.count_if(occurs & F.col("train") & (F.col("label") == c)).alias(f"train_{c}") for c in (0, 1)]))


def added(one: DataFrame, two: DataFrame) -> DataFrame:
    """The counts of both tables of terms together."""
    return one.unionByName(two).groupBy("term").agg(*[F.sum(c).alias(c) for c in COUNTS])


def fitted(terms: DataFrame, n_rows: int, n_train: tuple[int, int], vocab_size: int = DEFAULT_VOCAB_SIZE) -> SentimentModel | None:
    """The model of rows with these counts, or None while a label or every term is missing.

    ``n_rows`` rows were counted, of which ``n_train`` are training rows of label 0
    and 1. The ``vocab_size`` most frequent terms are known to the model; they are
    all that is collected. Terms equally frequent at that limit go by code point.
    """
    if not all(n_train):
        return None
    known = terms.orderBy(F.desc("n"), "term").limit(vocab_size).toPandas()
    if known.empty:
        return None
    idf = np.log((n_rows + 1.0) / (known["n_docs"].to_numpy() + 1.0))
    spark = terms.sparkSession
    sums = pd.DataFrame({"label": [0.0, 1.0], "m": [(known[f"train_{c}"].to_numpy() * idf).tolist() for c in (0, 1)], "n_c": list(n_train)})
    features = _features(spark, known["term"].tolist(), idf, known["n_docs"].tolist(), n_rows)
    return fit_on_sums(features, spark.createDataFrame(sums, "label double, m array<double>, n_c bigint"), 2)


def _features(spark: SparkSession, terms: list[str], idf: np.ndarray, n_docs: list[int], n_rows: int) -> PipelineModel:
    """The fitted feature stages for a known vocabulary."""
    tokenizer, remover, vectorizer, weights = feature_pipeline().getStages()
    counts = CountVectorizerModel.from_vocabulary(terms, vectorizer.getInputCol(), vectorizer.getOutputCol())
    # Python offers no way to make this stage from known values
    jvm, gateway = spark._jvm, spark.sparkContext._gateway
    docs = gateway.new_array(gateway.jvm.long, len(terms))
    for i, n in enumerate(n_docs):
        docs[i] = n
    old = jvm.org.apache.spark.mllib.feature.IDFModel(
        jvm.org.apache.spark.mllib.linalg.Vectors.fromML(_py2java(spark.sparkContext, Vectors.dense(idf))), docs, n_rows)
    scaled = IDFModel(jvm.org.apache.spark.ml.feature.IDFModel(weights.uid, old))
    scaled.setInputCol(weights.getInputCol()).setOutputCol(weights.getOutputCol())
    return PipelineModel([tokenizer, remover, counts, scaled])
