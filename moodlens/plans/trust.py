"""How far to trust the scorers: probabilities that hold against human grades,
and whether one scorer's lead over the other is more than chance.
"""

from __future__ import annotations

import os

from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.config import run_folder
from moodlens.functions import text as tx
from moodlens.operators.chance import lead_interval
from moodlens.operators.classifier import split_side
from moodlens.plans.comparison import lexicon_negative, lexicon_positive
from moodlens.plans.dual import english_tagged
from moodlens.plans.grades import graded_posts
from moodlens.plans.training import corpus_model, lexicon_scorer
from moodlens.sources.tables import Tables


def classifier_right() -> Column:
    """Whether the classifier's label is the human grade."""
    return F.lower("nb_sentiment") == F.col("grade")


def lexicon_right() -> Column:
    """Whether the lexicon scorer is on the side of the human grade."""
    return F.when(F.col("grade") == "positive", lexicon_positive()).otherwise(lexicon_negative())


# -- who leads ----------------------------------------------------------------------


def leads(judged: DataFrame) -> DataFrame:
    """Per topic, and for all together (topic null), the classifier's mean lead over the lexicon with its 95% interval.

    ``judged`` has ``topic`` and whether each scorer is right: ``classifier, lexicon``.
    The interval covers the middle of all possible resamples of a topic's posts,
    which their three counts determine.
    """
    counts = (judged.rollup("topic").agg(F.count("*").alias("n_graded"), F.count_if(F.expr("classifier and not lexicon")).alias("ahead"),
                                         F.count_if(F.expr("lexicon and not classifier")).alias("behind")))
    return (counts.withColumn("interval", lead_interval("n_graded", "ahead", "behind"))
            .select("topic", "n_graded", ((F.col("ahead") - F.col("behind")) / F.col("n_graded")).alias("lead"), "interval.low", "interval.high"))


def scorer_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, how much more often the classifier matches human grades than the lexicon scorer, and how sure that is."""
    graded = graded_posts(Tables(spark, data_dir), ("positive", "negative")).withColumn("clean_text", tx.clean_text("text"))
    scored = corpus_model(spark, data_dir).model.predict(lexicon_scorer(spark, data_dir).detect(graded, "tweet_id", "clean_text"), "clean_text")
    return leads(scored.select("topic", classifier_right().alias("classifier"), lexicon_right().alias("lexicon")))


# -- probabilities --------------------------------------------------------------------


def margin() -> Column:
    """How much the classifier prefers 'positive'; rounded, so that equal texts have equal margins."""
    return F.round(F.col("score_1") - F.col("score_0"), 6)


def fit_curve(graded: DataFrame) -> IsotonicRegressionModel | None:
    """The rising curve of ``positive`` (0 or 1) over ``margin`` with the least squared error; None without rows."""
    points = graded.groupBy("margin").agg(F.avg("positive").alias("positive"), F.count("*").cast("double").alias("weight")).persist()
    try:
        if points.isEmpty():
            return None
        return IsotonicRegression(featuresCol="margin", labelCol="positive", weightCol="weight", predictionCol="probability").fit(points)
    finally:
        points.unpersist()


def calibrated(scored: DataFrame, curve: IsotonicRegressionModel | None) -> DataFrame:
    """``scored`` with the ``probability`` that ``curve`` gives its ``margin``, null without a curve."""
    return scored.withColumn("probability", F.lit(None).cast("double")) if curve is None else curve.transform(scored)


def calibration_errors(graded: DataFrame, curve: IsotonicRegressionModel | None) -> DataFrame:
    """One row: ``n_test`` and the mean squared errors of the classifier's own probability and of the curve's."""
    own = 1 / (1 + F.exp(-F.col("margin")))
    return calibrated(graded, curve).agg(F.count("*").alias("n_test"), F.avg((own - F.col("positive")) ** 2).alias("error_before"),
                                         F.avg((F.col("probability") - F.col("positive")) ** 2).alias("error_after"))


def calibrated_sentiment(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """``tweet_id, margin, probability``: how likely a human grader finds each English tagged post positive.

    The curve is fitted on four fifths of the graded posts and saved as ``curve``
    below ``root``; ``errors`` there holds its errors on the others.
    """
    tables, model = Tables(spark, data_dir), corpus_model(spark, data_dir).model
    root = root or run_folder(spark, "calibrated_sentiment")
    graded = graded_posts(tables, ("positive", "negative")).select("tweet_id", "grade", tx.clean_text("text").alias("clean_text"))
    points = (model.predict(graded, "clean_text")
              .select(margin().alias("margin"), (F.col("grade") == "positive").cast("double").alias("positive"), split_side("tweet_id").alias("side"))
              .persist())
    try:
        curve = fit_curve(points.where("side = 'train'"))
        if curve is not None:
            curve.write().overwrite().save(os.path.join(root, "curve"))
        calibration_errors(points.where("side = 'test'"), curve).write.mode("overwrite").parquet(os.path.join(root, "errors"))
    finally:
        points.unpersist()
    posts = english_tagged(tables.posts()).select("tweet_id", tx.clean_text("text").alias("clean_text"))
    return calibrated(model.predict(posts, "clean_text").select("tweet_id", margin().alias("margin")), curve).select("tweet_id", "margin", "probability")
