"""Training, evaluating, saving and loading the text classifier.

The training job reads the raw corpus lines, sets malformed lines aside,
fits the features (on all labelled rows, or on the training side only),
splits the rows 80/20 with a seeded hash of the line id, fits Naive Bayes on
the training side, measures hold-out accuracy in one aggregate pass and
saves the whole fitted unit.  It also keeps, per session and input file
version, the fitted model and the lexicon scorer of a data folder, so the
reports over one folder share a single fit.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from moodlens.config import file_versions, path_exists, settle
from moodlens.operators.classifier import (
    DEFAULT_SMOOTHING,
    DEFAULT_VOCAB_SIZE,
    SentimentModel,
    accuracy_summary,
    fit_classifier,
    fit_features,
    split_side,
)
from moodlens.operators.sentences import LexiconScorer
from moodlens.sources import corpus as corpus_src
from moodlens.sources.tables import Tables

REPORT_SCHEMA = ("n_lines bigint, n_malformed bigint, n_train bigint, n_test bigint, "
                 "n_correct bigint, accuracy double")


@dataclass
class TrainingResult:
    model: SentimentModel
    report: DataFrame            # one row, REPORT_SCHEMA
    test_predictions: DataFrame  # hold-out rows with nb_label
    training_rows: DataFrame     # labelled 0/1 rows with their side
    model_path: str | None = None


def labelled_with_side(lines: DataFrame, id_col: str = "line_id") -> DataFrame:
    """Training rows (label 0 or 1) with ``side`` 'train' or 'test'."""
    return corpus_src.training_rows(lines).withColumn("side", split_side(id_col))


def train_and_evaluate(lines: DataFrame, model_path: str | None = None, fit_features_on: str = "all",
                       stop_words: list[str] | None = None, vocab_size: int = DEFAULT_VOCAB_SIZE,
                       smoothing: float = DEFAULT_SMOOTHING) -> TrainingResult:
    """Parse, featurize, split, fit, evaluate and (optionally) save.

    ``fit_features_on='all'`` fits vocabulary and IDF on every labelled row
    before the split (test rows inform the features); ``'train'`` fits them
    on the training side only.
    """
    spark = lines.sparkSession
    rows = labelled_with_side(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = rows.filter(F.col("side") == "train")
        feature_rows = rows if fit_features_on == "all" else train
        features = fit_features(feature_rows, "sentence", stop_words, vocab_size)
        model = fit_classifier(features, train, 2, "sentence", smoothing=smoothing)
        if model_path:
            model.save(model_path)
        cols = corpus_src.parse_columns("line")
        ok = corpus_src.line_status(cols["label"], cols["sentence"]) == F.lit(corpus_src.STATUS_OK)
        counts = lines.select(
            F.count(F.lit(1)).alias("n_lines"),
            F.count_if(ok).alias("n_ok"),
            F.count_if(ok & (split_side("line_id") == F.lit("train"))).alias("n_train"),
        ).first()
        test_pred = model.predict(rows.filter(F.col("side") == "test"), "sentence")
        acc = accuracy_summary(test_pred).first()
        n_train = counts["n_train"]
        report = spark.createDataFrame([(
            counts["n_lines"], counts["n_lines"] - counts["n_ok"], n_train, acc["n_test"],
            acc["n_correct"], acc["accuracy"])], REPORT_SCHEMA)
    finally:
        rows.unpersist()
    return TrainingResult(model, report, test_pred, rows, model_path)


# -- models of a data folder --------------------------------------------------

_MODELS: dict[tuple, TrainingResult] = {}


def corpus_model(spark: SparkSession, data_dir: str, fit_features_on: str = "all") -> TrainingResult:
    """The training job's result for the corpus of ``data_dir``.

    Fitted once per session and corpus file version, so several reports over
    the same corpus share one fit.
    """
    tables = Tables(spark, data_dir)
    path = tables.path("corpus_lines")
    key = (id(spark), path, file_versions(spark, path), fit_features_on)
    if key not in _MODELS:
        result = train_and_evaluate(tables.corpus_lines(), fit_features_on=fit_features_on)
        _MODELS[key] = result
    return _MODELS[key]


def model_exists(spark: SparkSession, path: str) -> bool:
    """True when a saved model's metadata is present at ``path``."""
    settle(spark, path)
    return path_exists(spark, os.path.join(path, "metadata"))


def kept_model(spark: SparkSession, path: str, fit: Callable[[], SentimentModel]) -> SentimentModel:
    """The model saved at ``path``; if there is none, that of ``fit``, which is saved there first.

    A new model appears at ``path`` whole or not at all.
    """
    if model_exists(spark, path):
        return SentimentModel.load(path)
    model = fit()
    model.save(path)
    return model


_SCORERS: dict[tuple, LexiconScorer] = {}


def lexicon_scorer(spark: SparkSession, data_dir: str) -> LexiconScorer:
    """The lexicon scorer of ``data_dir``, built once per session and lexicon file version."""
    tables = Tables(spark, data_dir)
    path = tables.path("lexicon")
    key = (id(spark), path, file_versions(spark, path))
    if key not in _SCORERS:
        _SCORERS[key] = LexiconScorer.of_any_size(tables.lexicon())
    return _SCORERS[key]
