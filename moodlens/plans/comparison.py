"""Comparisons that help to choose and mend the scorers: other classifiers,
retrained and adapted models, and the words on which the scorers disagree.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from moodlens.config import run_folder
from moodlens.functions import text as tx
from moodlens.operators.classifier import SentimentModel, accuracy_summary, as_input, train_model
from moodlens.plans.dual import dual_frame, english_tagged
from moodlens.plans.grades import graded_posts
from moodlens.plans.training import corpus_model, labelled_with_side, train_and_evaluate
from moodlens.sources.tables import Tables

#: Weight of the sum of squared term weights in the logistic regression's loss.
PENALTY = 0.005


def lexicon_positive() -> Column:
    """Whether the lexicon scorer finds a post more positive than neutral."""
    return F.col("weighted_class") > 2


def lexicon_negative() -> Column:
    """Whether the lexicon scorer finds a post more negative than neutral; posts without sentences take no side."""
    return (F.col("weighted_class") >= 0) & (F.col("weighted_class") < 2)


# -- words on which the scorers disagree ------------------------------------------


def contradicting_terms(scored: DataFrame) -> DataFrame:
    """Per term of the scored posts: how many contain it, and in how many the scorers take opposite sides."""
    terms = scored.select(
        F.explode(F.array_distinct(tx.tokens("clean_text"))).alias("term"),
        (lexicon_positive() & (F.col("nb_sentiment") == "NEGATIVE")).alias("_lexicon"),
        (lexicon_negative() & (F.col("nb_sentiment") == "POSITIVE")).alias("_classifier"))
    counts = terms.groupBy("term").agg(F.count(F.lit(1)).alias("n_posts"),
                                       F.count_if("_lexicon").alias("n_lexicon_positive"),
                                       F.count_if("_classifier").alias("n_classifier_positive"))
    return counts.withColumn("contradict_share", (F.col("n_lexicon_positive") + F.col("n_classifier_positive")) / F.col("n_posts"))


def disagreement_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words of the scored posts with how often the two scorers contradict each other on them."""
    return contradicting_terms(dual_frame(spark, data_dir))


# -- another classifier ------------------------------------------------------------


def compare_classifiers(model: SentimentModel, rows: DataFrame, penalty: float = PENALTY) -> DataFrame:
    """Hold-out accuracy and mean log-loss of ``model`` and of a logistic regression on its features.

    ``rows`` are labelled sentences with their ``side``. The regression is
    fitted on the 'train' rows with ``penalty`` times the sum of squared
    weights added to the mean log-loss.
    """
    features = PipelineModel(model.pipeline.stages[:-1])
    train = (features.transform(as_input(rows.filter("side = 'train'"), "sentence")).select("label", "idfFeatures")
             .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        logistic = LogisticRegression(featuresCol="idfFeatures", regParam=2 * penalty, standardization=False,
                                      tol=1e-12, maxIter=1000).fit(train)
    finally:
        train.unpersist()
    logistic.setRawPredictionCol("_logistic").setProbabilityCol("").setPredictionCol("")
    test = logistic.transform(features.transform(as_input(model.predict(rows.filter("side = 'test'"), "sentence"), "sentence")))
    # how far the log-odds of label 1 lie on the side of the true label
    odds = F.inline(F.array(
        F.struct(F.lit("naive_bayes").alias("classifier"), (F.col("score_1") - F.col("score_0")).alias("odds")),
        F.struct(F.lit("logistic").alias("classifier"), vector_to_array("_logistic")[1].alias("odds"))))
    against = F.when(F.col("label") == 1.0, -F.col("odds")).otherwise(F.col("odds"))
    right = (F.col("odds") > 0) == (F.col("label") == 1.0)
    log_loss = F.greatest(against, F.lit(0.0)) + F.log1p(F.exp(-F.abs(against)))
    found = (test.select("label", odds).groupBy("classifier")
             .agg(F.count(F.lit(1)).alias("n_test"), F.avg(right.cast("double")).alias("accuracy"), F.avg(log_loss).alias("log_loss")))
    both = rows.sparkSession.createDataFrame([("naive_bayes",), ("logistic",)], "classifier string")
    return (both.join(found, "classifier", "left")
            .select("classifier", F.coalesce("n_test", F.lit(0)).alias("n_test"), "accuracy", "log_loss"))


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus classifier against a logistic regression on the same features and hold-out rows."""
    return compare_classifiers(corpus_model(spark, data_dir).model, labelled_with_side(Tables(spark, data_dir).corpus_lines()))


# -- retraining --------------------------------------------------------------------


@dataclass
class Retraining:
    """What came of a new corpus file: ``current`` is None where there was no earlier one."""

    current: SentimentModel | None
    candidate: SentimentModel
    promoted: bool
    accuracy: DataFrame  # ``model, n_test, n_correct, accuracy``


def retrain(lines: DataFrame, model_path: str) -> Retraining:
    """Keep the better of two models at ``model_path``: one without the newest corpus file, one with it.

    The newest file is the one that sorts last. Both models classify the
    hold-out rows of all files; the candidate is saved unless it gets fewer right.
    """
    newest = lines.agg(F.max("source_file")).first()[0]
    older = lines.filter(F.col("source_file") != newest)
    candidate = train_and_evaluate(lines).model
    test = labelled_with_side(lines).filter("side = 'test'")
    figures = accuracy_summary(candidate.predict(test, "sentence")).select(F.lit("candidate").alias("model"), "*")
    if older.isEmpty():
        candidate.save(model_path)
        return Retraining(None, candidate, True, figures)
    current = train_and_evaluate(older, model_path=model_path).model
    figures = figures.union(accuracy_summary(current.predict(test, "sentence")).select(F.lit("current").alias("model"), "*"))
    right = {r["model"]: r["n_correct"] for r in figures.collect()}
    promoted = right["candidate"] >= right["current"]
    if promoted:
        candidate.save(model_path)
    return Retraining(current, candidate, promoted, figures)


def retrain_and_promote(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Retrain with the newest corpus file and count how the labels of the scored posts change.

    The model kept is at ``model`` below ``root``, both hold-out accuracies at
    ``accuracy``. Without an earlier corpus file there is nothing to compare and no row.
    """
    tables = Tables(spark, data_dir)
    root = root or run_folder(spark, "retrain_and_promote")
    result = retrain(tables.corpus_lines(), os.path.join(root, "model"))
    result.accuracy.write.mode("overwrite").parquet(os.path.join(root, "accuracy"))
    if result.current is None:
        return spark.createDataFrame([], "current_sentiment string, candidate_sentiment string, n_posts bigint, promoted boolean")
    posts = english_tagged(tables.posts()).select(tx.clean_text("text").alias("clean_text"))
    now = result.current.predict(posts, "clean_text").select("clean_text", F.col("nb_sentiment").alias("current_sentiment"))
    return (result.candidate.predict(now, "clean_text").groupBy("current_sentiment", F.col("nb_sentiment").alias("candidate_sentiment"))
            .agg(F.count(F.lit(1)).alias("n_posts")).withColumn("promoted", F.lit(result.promoted)))


# -- adapting to posts ---------------------------------------------------------------


def agreed_posts(scored: DataFrame, graded: DataFrame) -> DataFrame:
    """``sentence, label, side`` of the scored posts on whose side both scorers agree, without the graded ones."""
    label = (F.when(lexicon_positive() & (F.col("nb_sentiment") == "POSITIVE"), F.lit(1.0))
             .when(lexicon_negative() & (F.col("nb_sentiment") == "NEGATIVE"), F.lit(0.0)))
    return (scored.join(graded.select("tweet_id"), "tweet_id", "left_anti")
            .select(F.col("clean_text").alias("sentence"), label.alias("label"), F.lit("train").alias("side"))
            .filter("label is not null"))


def nb_adapt_to_posts(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train also on posts whose label both scorers agree on, and compare both models with human grades.

    The adapted model is saved at ``model_path``.
    """
    tables = Tables(spark, data_dir)
    corpus = corpus_model(spark, data_dir).model
    rows = (labelled_with_side(tables.corpus_lines()).select("sentence", "label", "side").withColumn("added", F.lit(False))
            .union(agreed_posts(dual_frame(spark, data_dir), tables.grades()).withColumn("added", F.lit(True)))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        train = rows.filter("side = 'train'")
        sizes = train.agg(F.count_if(~F.col("added")).alias("corpus"), F.count(F.lit(1)).alias("adapted")).first()
        adapted = train_model(rows, train, text_col="sentence")
    finally:
        rows.unpersist()
    adapted.save(model_path or os.path.join(run_folder(spark, "nb_adapt_to_posts"), "model"))
    graded = graded_posts(tables, ("positive", "negative")).select("grade", tx.clean_text("text").alias("clean_text"))
    first = corpus.predict(graded, "clean_text").select("grade", "clean_text", (F.lower("nb_sentiment") == F.col("grade")).alias("_corpus"))
    totals = adapted.predict(first, "clean_text").agg(
        F.count(F.lit(1)).alias("n_graded"), F.count_if("_corpus").alias("corpus"),
        F.count_if(F.lower("nb_sentiment") == F.col("grade")).alias("adapted"))
    return totals.select("n_graded", F.inline(F.array(*[
        F.struct(F.lit(name).alias("model"), F.lit(sizes[name]).cast("bigint").alias("n_train"), F.col(name).alias("n_correct"))
        for name in ("corpus", "adapted")]))).select(
            "model", "n_train", "n_graded", "n_correct",
            F.try_divide(F.col("n_correct").cast("double"), F.col("n_graded")).alias("accuracy"))
