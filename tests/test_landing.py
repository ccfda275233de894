"""Landing posts over several micro-batches gives the posts of one batch."""

import os

import pytest
from pyspark.sql import functions as F

from moodlens.sources.tables import Tables
from moodlens.streaming.jobs import StreamRun, ingest_tweets

# Made-up deliveries for the test: (id, minute of arrival, text); later files hold earlier arrivals of 1 and 2
FILES = [[(1, 9, "late copy"), (2, 5, "second"), (3, 1, "only")], [(1, 4, "earlier"), (2, 7, "later")], [(1, 2, "earliest"), (2, 4, "first")]]


@pytest.fixture
def landed(spark, tmp_path):
    folder = tmp_path / "data"
    for k, rows in enumerate(FILES):
        frame = spark.createDataFrame(rows, "tweet_id long, minute int, text string").select(
            "tweet_id", F.timestamp_seconds(F.lit(1_770_000_000)).alias("created_at"),
            F.timestamp_seconds(F.col("minute") * 60 + 1_770_000_000).alias("received_at"), F.lit(1).cast("long").alias("user_id"),
            F.lit("someone").alias("screen_name"), F.lit("en").alias("lang"), F.lit("web").alias("source"), "text")
        frame.coalesce(1).write.mode("append").parquet(str(folder / "tweets.parquet"))
        for name in os.listdir(folder / "tweets.parquet"):
            if name.startswith("part-") and not os.path.exists(folder / f"seen-{name}"):
                os.utime(folder / "tweets.parquet" / name, (1_770_000_000 + k, 1_770_000_000 + k))
                (folder / f"seen-{name}").touch()
    return str(folder)


def test_earliest_arrival_wins_across_batches_and_restarts(spark, landed, tmp_path):
    run = StreamRun.at(spark, str(tmp_path / "run"), max_files_per_trigger=1)
    want = sorted(map(tuple, Tables(spark, landed).posts().select("tweet_id", "text").collect()))
    assert want == [(1, "earliest"), (2, "first"), (3, "only")]
    for _ in range(2):
        got = ingest_tweets(spark, landed, run=run)
        assert sorted(map(tuple, got.select("tweet_id", "text").collect())) == want
