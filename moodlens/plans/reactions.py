"""Reports that someone acts on: tags whose mood turns, and complaints with their answers."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.config import path_exists, run_folder
from moodlens.functions import text as tx
from moodlens.operators.chance import as_many_by_chance
from moodlens.operators.following import with_next
from moodlens.operators.sentences import NEGATIVE
from moodlens.plans.dual import english_tagged
from moodlens.plans.network import account_name
from moodlens.plans.training import corpus_model
from moodlens.sources.tables import Tables

#: A day's negative posts raise an alert if chance alone gives as many less often than this.
ALERT_BELOW = 0.001
DAYS_BEFORE = 7


def classified(spark: SparkSession, data_dir: str, posts: DataFrame) -> DataFrame:
    """The English tagged ones of ``posts`` with the classifier's label of their cleaned text."""
    return corpus_model(spark, data_dir).model.predict(english_tagged(posts).withColumn("clean_text", tx.clean_text("text")), "clean_text")


# -- alerts -----------------------------------------------------------------------


def daily_alerts(tagged: DataFrame, alert_below: float = ALERT_BELOW) -> DataFrame:
    """Per day and tag of ``tagged`` (``day, tag, negative``): negative posts against the ``DAYS_BEFORE`` days before.

    ``chance`` is the probability of so many negative posts on the day if those of
    both periods fell on their posts at random. Days without earlier posts are left out.
    """
    days = tagged.groupBy("day", "tag").agg(F.count("*").alias("n_posts"), F.count_if("negative").alias("n_negative"))
    # at most one row a day for each tag
    before = Window.partitionBy("tag").orderBy(F.unix_date("day")).rangeBetween(-DAYS_BEFORE, -1)
    return (days.withColumn("n_before", F.sum("n_posts").over(before)).withColumn("n_negative_before", F.sum("n_negative").over(before))
            .where("n_before > 0")
            .withColumn("chance", as_many_by_chance("n_posts", "n_negative", "n_before", "n_negative_before"))
            .withColumn("alert", F.col("chance") < alert_below))


def raise_alerts(figures: DataFrame, path: str) -> None:
    """Append the alerts of ``figures`` that the table at ``path`` does not hold yet; an alert once raised stays."""
    alerts = figures.where("alert").drop("alert")
    if path_exists(figures.sparkSession, path):
        raised = figures.sparkSession.read.schema(alerts.schema).parquet(path)
        alerts = alerts.join(raised.select("day", "tag"), ["day", "tag"], "left_anti").select(*alerts.columns)
    alerts.write.mode("append").parquet(path)


def sentiment_alerts(spark: SparkSession, data_dir: str, root: str | None = None, alert_below: float = ALERT_BELOW) -> DataFrame:
    """Per day and hashtag, whether posts were clearly more negative than in the week before.

    Alerts are added to the table ``alerts`` below ``root``, each day and tag once.
    """
    scored = classified(spark, data_dir, Tables(spark, data_dir).posts())
    tagged = scored.select(tx.utc_day("created_at").alias("day"), F.explode(tx.hashtags("text")).alias("tag"),
                           (F.col("nb_sentiment") == NEGATIVE).alias("negative"))
    root = root or run_folder(spark, "sentiment_alerts")
    # the figures are stored first, so that alerts and result come from one computation
    figures = os.path.join(root, "figures")
    daily_alerts(tagged, alert_below).write.mode("overwrite").parquet(figures)
    raise_alerts(spark.read.parquet(figures), os.path.join(root, "alerts"))
    return spark.read.parquet(figures)


# -- complaints ---------------------------------------------------------------------


def _day_of(at: str) -> Column:
    return F.unix_date(tx.utc_day(F.col(at)["created_at"]))


def answered_complaints(posts: DataFrame, moods: DataFrame) -> DataFrame:
    """``tweet_id, account, answer_id, wait_seconds, next_sentiment`` for each complaint and account it mentions.

    ``posts`` are ``tweet_id, created_at, author, mentions``, and ``moods`` the
    labels (``nb_sentiment``) of some of them, with the same columns. A complaint is
    a negative one that mentions others. Its answer is the first later post in which
    the account mentions the author; the next sentiment is that of the author's first
    labelled post after the answer.
    """
    at = F.struct("created_at", "tweet_id")
    complaints = moods.where(F.col("nb_sentiment") == NEGATIVE).select(
        F.explode("mentions").alias("account"), "author", at.alias("at"), F.lit(None).cast("struct<created_at: timestamp, tweet_id: bigint>").alias("answer"))
    answers = posts.select(F.col("author").alias("account"), F.explode("mentions").alias("author"), at.alias("at"), at.alias("answer"))
    talks = complaints.union(answers).where("account != author")
    waiting = with_next(talks, ["account", "author"], _day_of("at"), "at", "answer", "reply").where("answer is null")
    # the author's labelled posts and the answers to the author, in one sequence
    replies = waiting.select("author", F.coalesce("reply", "at").alias("point"), F.struct("account", "at", "reply").alias("complaint"),
                             F.lit(None).cast("string").alias("mood"))
    labelled = moods.select("author", at.alias("point"), F.lit(None).cast(replies.schema["complaint"].dataType).alias("complaint"), F.col("nb_sentiment").alias("mood"))
    sequence = replies.union(labelled).withColumn("order", F.struct("point", F.col("complaint").isNull().alias("last"), "complaint"))
    found = with_next(sequence, ["author"], _day_of("point"), "order", "mood", "next").where("complaint is not null")
    wait = (F.unix_micros("complaint.reply.created_at") - F.unix_micros("complaint.at.created_at")) / 1e6
    return found.select(F.col("complaint.at.tweet_id").alias("tweet_id"), F.col("complaint.account").alias("account"),
                        F.col("complaint.reply.tweet_id").alias("answer_id"), wait.alias("wait_seconds"),
                        F.when(F.col("complaint.reply").isNotNull(), F.col("next")).alias("next_sentiment"))


def complaint_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which complaints an account answered, after how long, and how the author's next post sounds. Retweets are left out."""
    posts = (Tables(spark, data_dir).posts().where(~tx.text_or_empty("text").startswith("RT @"))
             .withColumns({"author": account_name(), "mentions": tx.mentions("text")}))
    columns = ["tweet_id", "created_at", "author", "mentions"]
    return answered_complaints(posts.select(*columns), classified(spark, data_dir, posts).select(*columns, "nb_sentiment"))
