"""Dual scoring: every English post with a tag or mention gets a label from
the lexicon scorer and one from the trained classifier, both on its cleaned
text; plus the reports built on those labels.

Plan shape: scan -> one hash exchange on tweet_id (keeps the earliest
delivery of each post) -> a narrow projection that filters, cleans, scores
with the inlined lexicon and applies the classifier.  Reports add one
aggregation each; the classifier and the lexicon travel inside the plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from moodlens.functions import text as tx
from moodlens.operators.classifier import SentimentModel
from moodlens.operators.sentences import POSITIVE, VERY_POSITIVE, LexiconScorer
from moodlens.plans.training import corpus_model, lexicon_scorer
from moodlens.sources.tables import Tables
from moodlens.sources.tweets import POSTS_CTE_SQL
from moodlens.plans import corpus as corpus_sql

DUAL_COLUMNS = ["tweet_id", "text", "clean_text", "nlp_sentiment", "nb_sentiment"]


def english_tagged(posts: DataFrame) -> DataFrame:
    """Posts whose language code is exactly 'en' and whose text has a tag."""
    return posts.filter(tx.is_english("lang") & tx.has_tag("text"))


def score_posts(posts: DataFrame, model: SentimentModel, scorer: LexiconScorer) -> DataFrame:
    """Filter, clean and label with both scorers; all post columns are kept."""
    cleaned = english_tagged(posts).withColumn("clean_text", tx.clean_text("text"))
    labelled = scorer.detect(cleaned, "tweet_id", "clean_text")
    predicted = model.predict(labelled, "clean_text")
    return predicted


def dual_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scored English tagged posts of ``data_dir`` with every post column."""
    tables = Tables(spark, data_dir)
    model = corpus_model(spark, data_dir).model
    return score_posts(tables.posts(), model, lexicon_scorer(spark, data_dir))


def dual_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tweet_id, text, clean_text, nlp_sentiment, nb_sentiment`` per kept post."""
    return dual_frame(spark, data_dir).select(*DUAL_COLUMNS)


def label_pair_counts(scored: DataFrame, *keys: str) -> DataFrame:
    return scored.groupBy(*keys, "nlp_sentiment", "nb_sentiment").agg(F.count(F.lit(1)).alias("n_posts"))


def model_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per (lexicon label, classifier label) pair that occurs."""
    return label_pair_counts(dual_sentiment(spark, data_dir))


def hourly_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label pairs per UTC hour of writing (late posts count when written)."""
    scored = dual_frame(spark, data_dir).withColumn("hour", tx.utc_hour("created_at"))
    return label_pair_counts(scored, "hour")


def _positive_shares(scored: DataFrame, key: str) -> DataFrame:
    return scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_posts"),
        (F.count_if(F.col("nb_sentiment") == POSITIVE) / F.count(F.lit(1))).alias("share_nb_positive"),
        (F.count_if(F.col("nlp_sentiment").isin(POSITIVE, VERY_POSITIVE)) / F.count(F.lit(1)))
        .alias("share_nlp_positive"))


def hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hashtag of the scored posts: count and shares of positive labels."""
    scored = dual_frame(spark, data_dir).select(
        F.explode(tx.hashtags("text")).alias("tag"), "nb_sentiment", "nlp_sentiment")
    return _positive_shares(scored, "tag")


def daily_hashtag_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day of writing and hashtag: scored posts and positive shares of both scorers.

    Follows how a tag's mood moves from day to day; summed over days, the
    post counts equal those of :func:`hashtag_sentiment`.
    """
    scored = dual_frame(spark, data_dir).select(
        tx.utc_day("created_at").alias("day"), F.explode(tx.hashtags("text")).alias("tag"),
        "nb_sentiment", "nlp_sentiment")
    return scored.groupBy("day", "tag").agg(
        F.count(F.lit(1)).alias("n_posts"),
        (F.count_if(F.col("nb_sentiment") == POSITIVE) / F.count(F.lit(1))).alias("share_nb_positive"),
        (F.count_if(F.col("nlp_sentiment").isin(POSITIVE, VERY_POSITIVE)) / F.count(F.lit(1)))
        .alias("share_nlp_positive"))


def mention_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mentioned account of the scored posts: count and positive shares."""
    scored = dual_frame(spark, data_dir).select(
        F.explode(tx.mentions("text")).alias("mention"), "nb_sentiment", "nlp_sentiment")
    return _positive_shares(scored, "mention")


def user_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author: latest screen name, post count and positive shares.

    One aggregation with partial (map-side) combining, so an account holding
    a tenth of all posts is reduced on every map task before the shuffle.
    """
    scored = dual_frame(spark, data_dir)
    latest = F.max_by(F.col("screen_name"), F.struct("created_at", "tweet_id"))
    return scored.groupBy("user_id").agg(
        latest.alias("screen_name"),
        F.count(F.lit(1)).alias("n_posts"),
        (F.count_if(F.col("nb_sentiment") == POSITIVE) / F.count(F.lit(1))).alias("share_nb_positive"),
        (F.count_if(F.col("nlp_sentiment").isin(POSITIVE, VERY_POSITIVE)) / F.count(F.lit(1)))
        .alias("share_nlp_positive"))


def review_sample(spark: SparkSession, data_dir: str, per_stratum: int = 20, seed: int = 7) -> DataFrame:
    """Up to ``per_stratum`` scored posts per label pair, chosen by a seeded hash.

    Each row gets a pseudo-random key ``xxhash64(seed, tweet_id)``; the rows
    with the smallest keys in each stratum are kept.  The window ranks are
    pre-limited on the map side (top-k before the shuffle), so a stratum
    holding most of the posts never reaches one task whole.
    """
    scored = dual_sentiment(spark, data_dir)
    w = Window.partitionBy("nlp_sentiment", "nb_sentiment").orderBy("_draw", "tweet_id")
    return (scored.withColumn("_draw", F.xxhash64(F.lit(seed), F.col("tweet_id")))
            .withColumn("_rank", F.row_number().over(w))
            .filter(F.col("_rank") <= per_stratum)
            .select(*DUAL_COLUMNS))


REPORT_LABELS = ("post: ", "words: ", "lexicon: ", "classifier: ")


def report_lines(scored: DataFrame) -> DataFrame:
    """``tweet_id, report``: four labelled lines per scored post."""
    a, b, c, d = REPORT_LABELS
    report = F.concat_ws("\n",
                         F.concat(F.lit(a), tx.text_or_empty("text")),
                         F.concat(F.lit(b), F.col("clean_text")),
                         F.concat(F.lit(c), F.col("nlp_sentiment")),
                         F.concat(F.lit(d), F.col("nb_sentiment")))
    return scored.select("tweet_id", report.alias("report"))


def write_reports(scored: DataFrame, folder: str, batch_id: int | None = None) -> str:
    """Write reports as text under ``folder`` (one sub-folder per batch).

    Writing the same batch again overwrites its sub-folder, so reports are
    never duplicated.
    """
    import os

    target = folder if batch_id is None else os.path.join(folder, f"batch={batch_id}")
    report_lines(scored).write.mode("overwrite").parquet(target)
    return target


def report_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports of the dual-scored posts, written to a fresh folder and read back."""
    from moodlens.config import run_folder

    folder = run_folder(spark, "reports")
    write_reports(dual_sentiment(spark, data_dir), folder)
    return spark.read.parquet(folder)


# -- DuckDB SQL stating the expected result, for tests ------------------------

DUAL_SENTIMENT_SQL = rf"""WITH {corpus_sql.ROWS_CTE_SQL}, {POSTS_CTE_SQL},
kept AS (
  SELECT tweet_id AS id, text AS raw_text,
         array_to_string(list_filter(regexp_extract_all(coalesce(text, ''), '[\p{{L}}\p{{Nd}}\p{{M}}_]+'),
                                     lambda w: regexp_full_match(w, '[A-Za-z][A-Za-z0-9]+')), ' ') AS text
  FROM posts WHERE lang = 'en' AND regexp_matches(text, '(^| )[#@]')),
lex AS (
  SELECT k.id, CAST(least(4, greatest(0, 2 + coalesce(sum(l.polarity), 0))) AS INTEGER) AS cls
  FROM kept k LEFT JOIN (SELECT id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS term FROM kept) t
    ON t.id = k.id
  LEFT JOIN lexicon l ON l.term = t.term GROUP BY k.id)
SELECT k.id AS tweet_id, k.raw_text AS text, k.text AS clean_text,
       CASE WHEN k.text = '' THEN 'NOT_UNDERSTOOD' ELSE
         ['NOT_UNDERSTOOD', 'NEGATIVE', 'NEUTRAL', 'POSITIVE', 'VERY_POSITIVE'][lex.cls + 1] END AS nlp_sentiment,
       CASE WHEN s.score_1 > s.score_0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS nb_sentiment
FROM kept k JOIN lex USING (id) JOIN {corpus_sql.nb_scores_sql('kept')} s USING (id)"""

MODEL_AGREEMENT_SQL = f"""SELECT nlp_sentiment, nb_sentiment, count(*) AS n_posts
FROM ({DUAL_SENTIMENT_SQL}) GROUP BY ALL"""

_DUAL_WIDE_SQL = f"""SELECT d.*, p.user_id, p.screen_name, p.created_at
FROM ({DUAL_SENTIMENT_SQL}) d JOIN (WITH {POSTS_CTE_SQL} SELECT * FROM posts) p USING (tweet_id)"""

HOURLY_SENTIMENT_SQL = f"""SELECT make_timestamp(epoch_us(created_at) // 3600000000 * 3600000000) AS hour,
       nlp_sentiment, nb_sentiment, count(*) AS n_posts
FROM ({_DUAL_WIDE_SQL}) GROUP BY ALL"""

_SHARES_SQL = """count(*) AS n_posts,
       count(*) FILTER (WHERE nb_sentiment = 'POSITIVE') / count(*) AS share_nb_positive,
       count(*) FILTER (WHERE nlp_sentiment IN ('POSITIVE', 'VERY_POSITIVE')) / count(*) AS share_nlp_positive"""

HASHTAG_SENTIMENT_SQL = f"""SELECT tag, {_SHARES_SQL} FROM (
  SELECT unnest(list_distinct(list_filter(list_transform(string_split(text, ' '), lambda x: lower(x)),
                                          lambda x: starts_with(x, '#')))) AS tag, nb_sentiment, nlp_sentiment
  FROM ({DUAL_SENTIMENT_SQL})) GROUP BY tag"""

MENTION_SENTIMENT_SQL = f"""SELECT mention, {_SHARES_SQL} FROM (
  SELECT DISTINCT tweet_id, lower(regexp_extract(tok, '^(@[A-Za-z0-9_]+)', 1)) AS mention, nb_sentiment, nlp_sentiment
  FROM (SELECT tweet_id, unnest(string_split(text, ' ')) AS tok, nb_sentiment, nlp_sentiment
        FROM ({DUAL_SENTIMENT_SQL}))
  WHERE starts_with(tok, '@'))
WHERE mention <> '' GROUP BY mention"""

USER_SENTIMENT_SQL = f"""SELECT user_id, arg_max(screen_name, (created_at, tweet_id)) AS screen_name, {_SHARES_SQL}
FROM ({_DUAL_WIDE_SQL}) GROUP BY user_id"""

DAILY_HASHTAG_SENTIMENT_SQL = f"""SELECT day, tag, {_SHARES_SQL} FROM (
  SELECT (DATE '1970-01-01' + CAST(epoch_us(created_at) // 86400000000 AS INTEGER)) AS day,
         unnest(list_distinct(list_filter(list_transform(string_split(text, ' '), lambda x: lower(x)),
                                          lambda x: starts_with(x, '#')))) AS tag, nb_sentiment, nlp_sentiment
  FROM ({_DUAL_WIDE_SQL})) GROUP BY day, tag"""
