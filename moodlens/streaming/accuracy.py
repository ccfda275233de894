"""Live accuracy: the stream of posts joined with the stream of human grades."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions import text as tx
from moodlens.operators.classifier import SentimentModel
from moodlens.operators.sentences import LexiconScorer
from moodlens.plans.training import lexicon_scorer
from moodlens.plans.trust import classifier_right, lexicon_right
from moodlens.sources.tables import Tables
from moodlens.sources.tweets import streamable_path, usable_rows
from moodlens.streaming.jobs import StreamRun, _read_batches, _run_batches, _write_batch_table

#: Posts and grades wait this long for each other.
LIMIT = "60 days"
GRADE_SCHEMA = "tweet_id bigint, topic string, grade string, graded_at timestamp"
JUDGED_SCHEMA = "tweet_id bigint, day date, nb_correct boolean, nlp_correct boolean"


def graded_stream(posts: DataFrame, grades: DataFrame, limit: str = LIMIT) -> DataFrame:
    """``tweet_id, text, grade, graded_at`` of posts and their 'positive' or 'negative' grades, whichever lands first.

    Either waits in state until its stream's watermark, ``limit`` behind the
    latest time seen, shows that no partner within ``limit`` can follow.
    Repeats of a row give repeated pairs.
    """
    posts = usable_rows(posts).select("tweet_id", "created_at", "text").withWatermark("created_at", limit)
    grades = (grades.where(F.col("grade").isin("positive", "negative"))
              .select(F.col("tweet_id").alias("graded_id"), "grade", "graded_at").withWatermark("graded_at", limit))
    near = F.expr(f"created_at between graded_at - interval {limit} and graded_at + interval {limit}")
    return posts.join(grades, (F.col("tweet_id") == F.col("graded_id")) & near).select("tweet_id", "text", "grade", "graded_at")


def judged(pairs: DataFrame, model: SentimentModel, scorer: LexiconScorer) -> DataFrame:
    """Whether each scorer is right about the graded posts in ``pairs``, one row per post."""
    cleaned = pairs.dropDuplicates(["tweet_id"]).withColumn("clean_text", tx.clean_text("text"))
    scored = model.predict(scorer.detect(cleaned, "tweet_id", "clean_text"), "clean_text")
    return scored.select("tweet_id", tx.utc_day("graded_at").alias("day"), classifier_right().alias("nb_correct"), lexicon_right().alias("nlp_correct"))


def daily_accuracy(results: DataFrame) -> DataFrame:
    """``day, n_graded, n_nb_correct, n_nlp_correct``; a post that several batches judged counts once."""
    return (results.dropDuplicates(["tweet_id"]).groupBy("day")
            .agg(F.count("*").alias("n_graded"), F.count_if("nb_correct").alias("n_nb_correct"), F.count_if("nlp_correct").alias("n_nlp_correct")))


def stream_live_accuracy(spark: SparkSession, data_dir: str, run: StreamRun | None = None, limit: str = LIMIT) -> DataFrame:
    """Per day of grading, how many landed posts were graded and how often each scorer was right.

    The classifier is saved before the streams start. Each micro-batch writes its
    judged posts under its batch id, so a restart goes on without loss or repeats.
    """
    run = run or StreamRun.fresh(spark, "stream_live_accuracy")
    model, scorer, tables = run.model(spark, data_dir), lexicon_scorer(spark, data_dir), Tables(spark, data_dir)
    grades = spark.readStream.schema(GRADE_SCHEMA)
    if run.max_files_per_trigger:
        grades = grades.option("maxFilesPerTrigger", str(run.max_files_per_trigger))
    pairs = graded_stream(run.source(spark, tables.path("tweets")), grades.parquet(streamable_path(spark, tables.path("tweet_grades"))), limit)
    results = os.path.join(run.output, "results")

    def judge(batch: DataFrame, batch_id: int) -> None:
        batch.persist()  # a large lexicon is joined, which reads the batch twice
        try:
            _write_batch_table(judged(batch, model, scorer), results, batch_id)
        finally:
            batch.unpersist()

    _run_batches(pairs, run, judge)
    return daily_accuracy(_read_batches(spark, results, JUDGED_SCHEMA))
