"""The input tables of a data folder, one Parquet file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession

from moodlens.sources import corpus, tweets


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


# Where an already landed posts table (one row per tweet_id, as written by the
# ingest job) is looked up, by data folder; see ``use_landed_posts``.
_LANDED_POSTS: dict[str, str] = {}


def use_landed_posts(data_dir: str, posts_path: str | None) -> None:
    """Read the posts of ``data_dir`` from ``posts_path`` instead of deduplicating deliveries.

    Landing the posts once (``moodlens.streaming.jobs.ingest_tweets``) and
    pointing the reports at that table saves one full shuffle of all
    deliveries per report.  ``None`` switches back to deduplicating.
    """
    key = os.path.abspath(data_dir)
    if posts_path is None:
        _LANDED_POSTS.pop(key, None)
    else:
        _LANDED_POSTS[key] = posts_path


class Tables:
    """Readers for ``tweets``, ``tweet_grades``, ``corpus_lines`` and ``lexicon``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, name: str) -> str:
        return table_path(self.data_dir, name)

    def tweets(self) -> DataFrame:
        return tweets.read_tweets(self.spark, self.path("tweets"))

    def posts(self, only: DataFrame | None = None, **derived: Column) -> DataFrame:
        """One row per tweet_id, with ``derived`` columns: a landed posts table if one is registered, else deduplicated.

        With ``only``, a table of ``tweet_id``, other posts are left out before their copies are compared.
        """
        landed = _LANDED_POSTS.get(os.path.abspath(self.data_dir))
        if landed:
            return self.spark.read.schema(tweets.TWEET_SCHEMA).parquet(landed).withColumns(derived)
        rows = self.tweets() if only is None else self.tweets().join(only, "tweet_id", "left_semi")
        return tweets.posts(rows.withColumns(derived))

    def corpus_lines(self) -> DataFrame:
        return corpus.read_corpus_lines(self.spark, self.path("corpus_lines"))

    def lexicon(self) -> DataFrame:
        return self.spark.read.parquet(self.path("lexicon"))

    def grades(self) -> DataFrame:
        return self.spark.read.parquet(self.path("tweet_grades"))
