"""Job-level promises: quarantine, load-or-fit, idempotent reports, reusable features."""

import datetime as dt
import os

from frames import spark_rows
from moodlens.operators.classifier import SentimentModel
from moodlens.operators.features import term_counts
from moodlens.plans import dual, posts
from moodlens.plans.training import corpus_model
from moodlens.sources.tables import Tables
from moodlens.sources.tweets import TWEET_SCHEMA
from moodlens.streaming import jobs
from moodlens.streaming.jobs import StreamRun


def test_ingest_quarantines_and_keeps_earliest(spark, tmp_path):
    t0 = dt.datetime(2026, 3, 2, 10, 0, tzinfo=dt.timezone.utc)
    later = t0 + dt.timedelta(hours=5)
    # made-up deliveries for the test: a redelivery, a row without id, a row without time
    rows = [
        (1, t0, t0 + dt.timedelta(seconds=5), 7, "ann", "en", None, "hello #a"),
        (1, t0, later, 7, "ann", "en", None, "hello #a"),
        (None, t0, t0, 8, "bob", "en", "web", "no id"),
        (2, None, t0, 9, "cy", None, "web", None),
        (3, t0, t0, 9, "cy", "es", "web", ""),
    ]
    data = tmp_path / "data"
    spark.createDataFrame(rows, TWEET_SCHEMA).coalesce(1).write.parquet(str(data / "tweets.parquet"))
    run = StreamRun.at(spark, str(tmp_path / "run"))
    got = {r["tweet_id"]: r for r in jobs.ingest_tweets(spark, str(data), run=run).collect()}
    assert sorted(got) == [1, 3]
    assert got[1]["received_at"].replace(tzinfo=None) == (t0 + dt.timedelta(seconds=5)).replace(tzinfo=None)
    reasons = sorted(r["reason"] for r in spark.read.parquet(os.path.join(run.output, "quarantine")).collect())
    assert reasons == ["missing created_at", "missing tweet_id"]
    again = jobs.ingest_tweets(spark, str(data), run=run)  # restart: nothing new, nothing doubled
    assert sorted(r["tweet_id"] for r in again.collect()) == [1, 3]


def test_load_or_fit_paths_agree(spark, sf0001, tmp_path):
    path = str(tmp_path / "model")
    fitted, cols = spark_rows(posts.load_or_fit(spark, sf0001, model_path=path))
    loaded, _ = spark_rows(posts.load_or_fit(spark, sf0001, model_path=path))
    assert fitted == loaded
    assert fitted == spark_rows(posts.nb_predict(spark, sf0001).select(*cols))[0]


def test_reports_rewrite_replaces(spark, sf0001, tmp_path):
    scored = dual.dual_sentiment(spark, sf0001)
    folder = str(tmp_path / "reports")
    dual.write_reports(scored, folder, batch_id=3)
    dual.write_reports(scored, folder, batch_id=3)
    out = spark.read.parquet(folder)
    assert out.count() == scored.count()
    first = out.first()["report"].split("\n")
    assert first[0].startswith(dual.REPORT_LABELS[0]) and first[-1].startswith(dual.REPORT_LABELS[3])


def test_feature_unit_reused_after_reload(spark, sf0001, tmp_path):
    model = corpus_model(spark, sf0001).model
    path = str(tmp_path / "unit")
    model.save(path)
    reloaded = SentimentModel.load(path)
    p = Tables(spark, sf0001).posts()
    a = spark_rows(term_counts(model, p, "tweet_id", "text"))[0]
    b = spark_rows(term_counts(reloaded, p, "tweet_id", "text"))[0]
    assert a == b and a == spark_rows(term_counts(model, p, "tweet_id", "text"))[0]
