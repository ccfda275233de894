"""The service across stops, and what a stop or a late file may not break."""

import os
import shutil

import duckdb
from pyspark.sql import functions as F
from test_streaming import land, publish

from frames import spark_rows
from moodlens.__main__ import main
from moodlens.config import put_in_place
from moodlens.operators.classifier import SentimentModel
from moodlens.operators.sentences import INLINE_LEXICON_LIMIT, LexiconScorer
from moodlens.plans import dual
from moodlens.plans.training import train_and_evaluate
from moodlens.sources.tables import Tables
from moodlens.streaming import jobs


def test_service_goes_on_with_its_model_after_the_corpus_has_changed(spark, sf0001, tmp_path):
    data_dir, landing = str(tmp_path), str(tmp_path / "tweets.parquet")
    files = land(sf0001, data_dir, 3)
    corpus = tmp_path / "corpus_lines.parquet"
    names = {"posts": landing, "corpus": str(corpus), "lexicon": os.path.join(data_dir, "lexicon.parquet")}
    names |= {name: str(tmp_path / "service" / name) for name in ("model", "results", "checkpoint")}
    publish(files[:2], landing)
    main([x for name, path in names.items() for x in (f"--{name}", path)] + ["--replay"])
    trained = train_and_evaluate(Tables(spark, sf0001).corpus_lines())

    os.unlink(corpus)  # a link; another corpus takes its place
    Tables(spark, sf0001).corpus_lines().limit(500).write.parquet(str(corpus))
    publish(files[2:], landing, start=10)
    work = jobs.run_service(spark, jobs.Service(**names), wait_seconds=None).collect()
    assert jobs.run_service(spark, jobs.Service(**names), wait_seconds=None).collect() == work  # nothing new
    received, posts = spark.read.parquet(landing).agg(F.count("*"), F.count_distinct("tweet_id")).first()
    results = jobs.scored_posts(jobs.StreamRun(names["checkpoint"], names["results"], spark))
    assert tuple(work[0]) == (trained.report.first()["accuracy"], received, posts, results.count())
    want = dual.score_posts(Tables(spark, sf0001).posts(), trained.model, LexiconScorer(Tables(spark, sf0001).lexicon()))
    assert spark_rows(results)[0] == spark_rows(want.select(*results.columns))[0]


def test_an_hour_that_lands_late_gives_the_earliest_arrival(spark, sf0001, tmp_path):
    for name in ("lexicon", "corpus_lines"):
        os.symlink(os.path.join(sf0001, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    source, landing = os.path.join(sf0001, "tweets.parquet"), tmp_path / "tweets.parquet"
    os.makedirs(landing)
    post = "SELECT * REPLACE ({} AS received_at, 'en' AS lang, 'a #good day' AS text) FROM (SELECT * FROM '{}' ORDER BY tweet_id LIMIT 3)"
    for part, hour in enumerate((10, 8)):
        query = post.format(f"TIMESTAMPTZ '2026-03-05 {hour:02}:05:00+00'", source)
        duckdb.sql(f"COPY ({query}) TO '{landing}/{part}.parquet' (FORMAT parquet)")
        rows = jobs.tweet_sentiment_upsert(spark, str(tmp_path), str(tmp_path / "table"))
        assert [f"{r['h']:02}" for r in rows.select(F.hour("first_received_at").alias("h")).collect()] == [f"{hour:02}"] * 3
    assert spark_rows(rows.drop("first_received_at"))[0] == spark_rows(dual.dual_sentiment(spark, str(tmp_path)))[0]


def test_a_stop_while_a_model_is_replaced_leaves_one(spark, sf0001, tmp_path):
    path = str(tmp_path / "model")
    model = train_and_evaluate(Tables(spark, sf0001).corpus_lines().limit(400), path).model
    model.save(path)  # a second one takes its place
    assert SentimentModel.load(path).vocabulary == model.vocabulary
    shutil.move(path, path + "_next")  # as if stopped between the two moves
    assert SentimentModel.load(path).vocabulary == model.vocabulary
    (tmp_path / "made").mkdir()
    (tmp_path / "model_next").mkdir()  # as if stopped before the first
    put_in_place(spark, str(tmp_path / "made"), path)
    assert os.listdir(path) == []


def test_a_large_lexicon_is_joined(spark):
    terms = spark.range(INLINE_LEXICON_LIMIT + 1).select(F.concat(F.lit("t"), "id").alias("term"), F.lit(1).alias("polarity"))
    scorer = LexiconScorer.of_any_size(terms)
    posts = spark.createDataFrame([(1, "t5 t7 here. And there"), (2, None)], "tweet_id long, text string")
    assert {r["tweet_id"]: r["main_class"] for r in scorer.detect(posts, "tweet_id", "text").collect()} == {1: 4, 2: -1}
