"""Posts as delivered: declared schema, batch and stream readers, and the
clean one-row-per-post table ("the posts").

Delivery is at-least-once: a post can be redelivered, sometimes much later.
Copies that share ``tweet_id`` and ``received_at`` are identical, so the
earliest arrival is a deterministic representative of each post.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from moodlens.config import is_file

TWEET_SCHEMA = T.StructType([
    T.StructField("tweet_id", T.LongType()),
    T.StructField("created_at", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("screen_name", T.StringType()),
    T.StructField("lang", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("text", T.StringType()),
])

TWEET_COLUMNS = [f.name for f in TWEET_SCHEMA.fields]

QUARANTINE_REASON_NO_ID = "missing tweet_id"
QUARANTINE_REASON_NO_TIME = "missing created_at"


def read_tweets(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Batch read of landed posts (Parquet or JSON lines) with the declared schema."""
    return spark.read.schema(TWEET_SCHEMA).format(fmt).load(path)


def streamable_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source accepts.

    The file source watches directories or globs.  A single landed file is
    turned into a one-file glob so it can be replayed as a stream too.
    """
    if is_file(spark, path):
        return path[:-1] + "[" + path[-1] + "]"
    return path


def read_tweet_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      fmt: str = "parquet") -> DataFrame:
    """Landed posts (Parquet or JSON lines) as an unbounded stream, in file order, declared schema."""
    reader = spark.readStream.schema(TWEET_SCHEMA).format(fmt)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(streamable_path(spark, path))


def quarantine_reason() -> F.Column:
    """Why a delivered row cannot be used, or null when it can."""
    return (F.when(F.col("tweet_id").isNull(), F.lit(QUARANTINE_REASON_NO_ID))
            .when(F.col("created_at").isNull(), F.lit(QUARANTINE_REASON_NO_TIME)))


def usable_rows(tweets: DataFrame) -> DataFrame:
    """Rows with both a tweet_id and a created_at."""
    return tweets.filter(F.col("tweet_id").isNotNull() & F.col("created_at").isNotNull())


def quarantined_rows(tweets: DataFrame) -> DataFrame:
    """Unusable rows with their reason."""
    return tweets.withColumn("reason", quarantine_reason()).filter(F.col("reason").isNotNull())


def earliest_arrival(rows: DataFrame, key: str = "tweet_id", order: str = "received_at") -> DataFrame:
    """One row per ``key``: the row with the smallest ``order`` value.

    Planned as a hash exchange on the key with a partial top-1 before the
    shuffle (WindowGroupLimit), so at most one row per key and map task is
    shuffled; the key is a post id, which never concentrates on one task.
    Unlike an aggregate over a struct of all columns, the window lets the
    optimizer prune the scan to the columns a job actually uses.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_last())
    return (rows.withColumn("_arrival_rank", F.row_number().over(w))
            .filter(F.col("_arrival_rank") == 1)
            .drop("_arrival_rank"))


def posts(tweets: DataFrame) -> DataFrame:
    """The posts: usable delivered rows reduced to one row per tweet_id."""
    return earliest_arrival(usable_rows(tweets))


# DuckDB SQL for the posts (one row per tweet_id, earliest delivery), used as
# a common table expression by the expected-result SQL of the jobs.
POSTS_CTE_SQL = """posts AS (
  SELECT * EXCLUDE (arrival_rank) FROM (
    SELECT *, row_number() OVER (PARTITION BY tweet_id ORDER BY received_at) AS arrival_rank
    FROM tweets WHERE tweet_id IS NOT NULL AND created_at IS NOT NULL)
  WHERE arrival_rank = 1)"""
