"""Streams over several landed files: kept models, hourly counts, arrival lags and hourly merges."""

import os

import pytest
from pyspark.sql import functions as F

from frames import spark_rows
from moodlens.config import file_versions
from moodlens.plans import dual, posts
from moodlens.sources.tables import Tables
from moodlens.streaming import jobs
from moodlens.streaming.jobs import StreamRun
from test_streaming import land, publish


@pytest.fixture()
def landed(tmp_path, sf0001):
    return str(tmp_path), land(sf0001, str(tmp_path), 3)


@pytest.mark.parametrize("job", [jobs.stream_hourly_sentiment, jobs.stream_arrival_lag])
def test_restarted_figures_equal_the_batch(spark, landed, tmp_path, job):
    data_dir, files = landed
    landing = os.path.join(data_dir, "tweets.parquet")
    publish(files[:2], landing)
    run = StreamRun.at(spark, str(tmp_path / "run"), max_files_per_trigger=1)
    job(spark, data_dir, run=run)
    publish(files[2:], landing, start=10)
    got, cols = spark_rows(job(spark, data_dir, run=run))
    if job is jobs.stream_hourly_sentiment:
        expected = dual.hourly_sentiment(spark, data_dir)
    else:
        lag = F.timestamp_diff("MICROSECOND", F.col("created_at"), F.col("received_at"))
        expected = (dual.english_tagged(Tables(spark, data_dir).posts())
                    .groupBy(F.window("received_at", "5 seconds")["start"].alias("batch_start"))
                    .agg(F.count("*").alias("n_posts"), (F.avg(lag) / 1e6).alias("avg_lag_seconds"), (F.max(lag) / 1e6).alias("max_lag_seconds")))
    assert got == spark_rows(expected.select(*cols), digits=6)[0]


def test_restart_loads_the_model_of_the_first_start(spark, sf0001, tmp_path):
    run = StreamRun.at(spark, str(tmp_path))
    first = run.model(spark, sf0001)
    again = run.model(spark, str(tmp_path / "no_corpus_here"))
    assert again.vocabulary == first.vocabulary


def test_second_load_or_fit_does_not_train(spark, sf0001, monkeypatch):
    first, _ = spark_rows(posts.load_or_fit(spark, sf0001))
    monkeypatch.delattr(posts, "train_and_evaluate")
    assert spark_rows(posts.load_or_fit(spark, sf0001))[0] == first


def test_upsert_merges_only_hours_with_new_rows(spark, sf0001, tmp_path):
    data_dir, root = str(tmp_path), str(tmp_path / "table")
    for name in ("lexicon", "corpus_lines"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    tweets = Tables(spark, sf0001).tweets()

    def land_hours(first: int, end: int):
        start = F.lit("2026-03-03 00:00:00").cast("timestamp")
        hour = F.timestamp_diff("HOUR", start, F.col("received_at"))
        tweets.filter((F.col("received_at") >= start) & (hour >= first) & (hour < end)).write.mode("append").parquet(str(tmp_path / "tweets.parquet"))

    def written():
        results = os.path.join(root, "results")
        return {hour: file_versions(spark, os.path.join(results, hour)) for hour in os.listdir(results) if "=" in hour}

    land_hours(0, 6)
    jobs.tweet_sentiment_upsert(spark, data_dir, root)
    first = written()
    jobs.tweet_sentiment_upsert(spark, data_dir, root)
    assert written() == first
    land_hours(6, 8)
    table = jobs.tweet_sentiment_upsert(spark, data_dir, root)
    assert first and first.items() < written().items()
    got, cols = spark_rows(table.drop("first_received_at"))
    assert got == spark_rows(dual.dual_sentiment(spark, data_dir).select(*cols))[0]
