"""Per-post jobs: filters, tags, cleaning, sentence scoring, classifier scoring.

All of them are narrow over their input: the raw-table ones are a scan plus
a projection; the ones over "the posts" add the single hash exchange on
``tweet_id`` that keeps each post's earliest delivery.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.config import checkpoint_root, file_versions, run_folder
from moodlens.functions import text as tx
from moodlens.operators.classifier import SentimentModel, class_probabilities
from moodlens.operators.sentences import ROLLUP_COLUMNS, LexiconScorer, sentiment_bucket
from moodlens.plans.training import corpus_model, kept_model, lexicon_scorer, train_and_evaluate
from moodlens.sources.tables import Tables
from moodlens.sources.tweets import POSTS_CTE_SQL
from moodlens.plans import corpus as corpus_sql

# -- raw delivered rows ---------------------------------------------------------


def language_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows whose language code is exactly 'en' (pushed to the scan)."""
    return Tables(spark, data_dir).tweets().filter(F.col("lang") == "en").select("tweet_id", "lang", "text")


def extract_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hashtag and mention tokens of every delivered row, lower-cased, in order."""
    return Tables(spark, data_dir).tweets().select("tweet_id", tx.extract_tags("text").alias("tags"))


def has_tag_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered rows that carry at least one hashtag or mention."""
    return Tables(spark, data_dir).tweets().filter(tx.has_tag("text")).select("tweet_id", "text")


def clean_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every delivered row's text reduced to its plain ASCII words."""
    return Tables(spark, data_dir).tweets().select("tweet_id", tx.clean_text("text").alias("clean_text"))


def clean_text_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`clean_text`, dropping words with a capital after the first letter."""
    return Tables(spark, data_dir).tweets().select("tweet_id", tx.clean_text_strict("text").alias("clean_text"))


# -- the posts ----------------------------------------------------------------------


def posts_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per tweet_id: its earliest delivery (rows without id or time dropped)."""
    return Tables(spark, data_dir).posts()


def split_sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """``tweet_id, pos, sentence, n_chars`` for every sentence of every post."""
    from moodlens.operators.sentences import split_into_sentences

    return split_into_sentences(posts_table(spark, data_dir), "tweet_id", "text")


def _scorer(spark: SparkSession, data_dir: str) -> LexiconScorer:
    return lexicon_scorer(spark, data_dir)


def sentence_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lexicon class 0..4 of every sentence of every post."""
    scored = _scorer(spark, data_dir).sentence_classes(posts_table(spark, data_dir), "tweet_id", "text")
    return scored.select("tweet_id", "pos", "sentence_class")


def detect_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """All sentence roll-ups and the final label for every post."""
    scored = _scorer(spark, data_dir).detect(posts_table(spark, data_dir), "tweet_id", "text")
    return scored.select("tweet_id", *ROLLUP_COLUMNS)


def main_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class of each post's longest sentence (first wins ties; -1 without one)."""
    return detect_sentiment(spark, data_dir).select("tweet_id", "main_class")


def average_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean sentence class of each post (-1.0 without sentences)."""
    return detect_sentiment(spark, data_dir).select("tweet_id", "avg_class")


def weighted_sentiment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length-weighted mean sentence class of each post (-1.0 without sentences)."""
    return detect_sentiment(spark, data_dir).select("tweet_id", "weighted_class")


def sentiment_bucket_labels(spark: SparkSession, data_dir: str, zero_is_very_negative: bool = False) -> DataFrame:
    """Each post's weighted score and its six-way label."""
    scored = detect_sentiment(spark, data_dir)
    return scored.select("tweet_id", "weighted_class", sentiment_bucket(
        F.col("weighted_class"), zero_is_very_negative, F.col("n_sentences") > 0).alias("nlp_sentiment"))


# -- the classifier on posts ------------------------------------------------------


def nb_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class scores, class and class name of every post's stored text."""
    model = corpus_model(spark, data_dir).model
    return (model.predict(posts_table(spark, data_dir).select("tweet_id", "text"), "text")
            .select("tweet_id", "score_0", "score_1", "nb_label", "nb_sentiment"))


def nb_class_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised class probabilities of every post."""
    return class_probabilities(nb_predict(spark, data_dir)).select("tweet_id", "prob_0", "prob_1", "nb_label")


def feature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted feature unit applied to posts: ``tweet_id, term, count``."""
    from moodlens.operators.features import term_counts

    model = corpus_model(spark, data_dir).model
    return term_counts(model, posts_table(spark, data_dir), "tweet_id", "text")


def score_with_saved_model(spark: SparkSession, model_path: str, posts: DataFrame) -> DataFrame:
    """``tweet_id, nb_label, nb_sentiment`` with the model saved at ``model_path``."""
    model = SentimentModel.load(model_path)
    return model.predict(posts.select("tweet_id", "text"), "text").select("tweet_id", "nb_label", "nb_sentiment")


def model_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the corpus model to a fresh location, load it back and score posts."""
    path = os.path.join(run_folder(spark, "model_load"), "model")
    corpus_model(spark, data_dir).model.save(path)
    return score_with_saved_model(spark, path, posts_table(spark, data_dir))


def load_or_fit_model(spark: SparkSession, model_path: str, corpus_lines: DataFrame) -> SentimentModel:
    """The model saved at ``model_path``; trained on the corpus and saved there first if absent.

    Vocabulary, IDF and classifier always come from the same fit.
    """
    return kept_model(spark, model_path, lambda: train_and_evaluate(corpus_lines).model)


def load_or_fit(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Score posts with the model at ``model_path`` (trained and saved when absent).

    By default each version of the corpus files has a place of its own below
    the checkpoint root, so a later call over the same corpus does not train.
    """
    tables = Tables(spark, data_dir)
    corpus = hashlib.sha256(repr(file_versions(spark, tables.path("corpus_lines"))).encode()).hexdigest()
    path = model_path or os.path.join(checkpoint_root(spark), "moodlens", "models", corpus)
    model = load_or_fit_model(spark, path, tables.corpus_lines())
    return (model.predict(tables.posts().select("tweet_id", "text"), "text")
            .select("tweet_id", "nb_label", "nb_sentiment"))


# -- DuckDB SQL stating the expected result, for tests ------------------------

_TAG_TOKENS_SQL = ("list_transform(list_filter(string_split(coalesce(text, ''), ' '), "
                   "lambda x: starts_with(x, '#') OR starts_with(x, '@')), lambda x: lower(x))")

LANGUAGE_FILTER_SQL = "SELECT tweet_id, lang, text FROM tweets WHERE lang = 'en'"

EXTRACT_TAGS_SQL = f"SELECT tweet_id, {_TAG_TOKENS_SQL} AS tags FROM tweets"

HAS_TAG_FILTER_SQL = f"SELECT tweet_id, text FROM tweets WHERE text IS NOT NULL AND len({_TAG_TOKENS_SQL}) > 0"

_CLEAN_EXPR_SQL = r"""array_to_string(list_filter(
    regexp_extract_all(coalesce(text, ''), '[\p{L}\p{Nd}\p{M}_]+'),
    lambda w: regexp_full_match(w, '[A-Za-z][A-Za-z0-9]+')), ' ')"""

CLEAN_TEXT_SQL = f"SELECT tweet_id, {_CLEAN_EXPR_SQL} AS clean_text FROM tweets"

CLEAN_TEXT_STRICT_SQL = CLEAN_TEXT_SQL.replace("[A-Za-z][A-Za-z0-9]+", "[A-Za-z][a-z0-9]+")

_SENTENCES_CTE_SQL = r"""sentences AS (
  SELECT tweet_id, generate_subscripts(s, 1) - 1 AS pos, unnest(s) AS sentence
  FROM (SELECT tweet_id, regexp_extract_all(coalesce(text, ''),
          '[^.!? \t\r\n](?:[^.!?]*[^.!? \t\r\n])?(?:[ \t\r\n]*[.!?]+)?') AS s FROM posts)),
scored AS (
  SELECT s.tweet_id, s.pos, s.sentence, CAST(length(s.sentence) AS INTEGER) AS n_chars,
         CAST(least(4, greatest(0, 2 + coalesce((
           SELECT sum(l.polarity) FROM (SELECT unnest(regexp_extract_all(lower(s.sentence), '[a-z0-9_]+')) AS t) x
           JOIN lexicon l ON l.term = x.t), 0))) AS INTEGER) AS sentence_class
  FROM sentences s)"""

SPLIT_SENTENCES_SQL = f"""WITH {POSTS_CTE_SQL}, {_SENTENCES_CTE_SQL}
SELECT tweet_id, pos, sentence, n_chars FROM scored"""

SENTENCE_SENTIMENT_SQL = f"""WITH {POSTS_CTE_SQL}, {_SENTENCES_CTE_SQL}
SELECT tweet_id, pos, sentence_class FROM scored"""

DETECT_SENTIMENT_SQL = f"""WITH {POSTS_CTE_SQL}, {_SENTENCES_CTE_SQL},
rollup AS (
  SELECT tweet_id, count(*) AS n, arg_max(sentence_class, n_chars * 100000 - pos) AS main_class,
         avg(sentence_class) AS avg_class,
         sum(sentence_class * n_chars) / sum(n_chars) AS weighted_class
  FROM scored GROUP BY tweet_id),
detected AS (
  SELECT p.tweet_id, CAST(coalesce(r.n, 0) AS INTEGER) AS n_sentences,
         CAST(coalesce(r.main_class, -1) AS INTEGER) AS main_class,
         coalesce(r.avg_class, -1.0) AS avg_class, coalesce(r.weighted_class, -1.0) AS weighted_class
  FROM posts p LEFT JOIN rollup r USING (tweet_id))
SELECT *, CASE WHEN weighted_class <= 0 THEN 'NOT_UNDERSTOOD' WHEN weighted_class < 1 THEN 'VERY_NEGATIVE'
               WHEN weighted_class < 2 THEN 'NEGATIVE' WHEN weighted_class < 3 THEN 'NEUTRAL'
               WHEN weighted_class < 4 THEN 'POSITIVE' WHEN weighted_class < 5 THEN 'VERY_POSITIVE'
               ELSE 'NOT_UNDERSTOOD' END AS nlp_sentiment
FROM detected"""

MAIN_SENTIMENT_SQL = f"SELECT tweet_id, main_class FROM ({DETECT_SENTIMENT_SQL})"
AVERAGE_SENTIMENT_SQL = f"SELECT tweet_id, avg_class FROM ({DETECT_SENTIMENT_SQL})"
WEIGHTED_SENTIMENT_SQL = f"SELECT tweet_id, weighted_class FROM ({DETECT_SENTIMENT_SQL})"
SENTIMENT_BUCKET_SQL = f"SELECT tweet_id, weighted_class, nlp_sentiment FROM ({DETECT_SENTIMENT_SQL})"

NB_PREDICT_SQL = f"""WITH {corpus_sql.ROWS_CTE_SQL}, {POSTS_CTE_SQL},
p AS (SELECT tweet_id AS id, text FROM posts)
SELECT id AS tweet_id, score_0, score_1, CASE WHEN score_1 > score_0 THEN 1.0 ELSE 0.0 END AS nb_label,
       CASE WHEN score_1 > score_0 THEN 'POSITIVE' ELSE 'NEGATIVE' END AS nb_sentiment
FROM {corpus_sql.nb_scores_sql('p')}"""

NB_CLASS_PROBABILITIES_SQL = f"""SELECT tweet_id, 1 / (1 + exp(score_1 - score_0)) AS prob_0,
       1 - 1 / (1 + exp(score_1 - score_0)) AS prob_1,
       CASE WHEN 1 - 1 / (1 + exp(score_1 - score_0)) > 1 / (1 + exp(score_1 - score_0)) THEN 1.0 ELSE 0.0 END
       AS nb_label
FROM ({NB_PREDICT_SQL})"""

MODEL_LOAD_SQL = f"SELECT tweet_id, nb_label, nb_sentiment FROM ({NB_PREDICT_SQL})"

FEATURE_MODEL_SQL = f"""WITH {corpus_sql.ROWS_CTE_SQL}, {POSTS_CTE_SQL}
SELECT tweet_id, term, count(*) AS count FROM (
  SELECT tweet_id, unnest(list_filter(regexp_extract_all(lower(coalesce(text, '')), '[a-z0-9_]+'),
                                      lambda t: NOT list_contains({corpus_sql.STOP_LIST_SQL}, t))) AS term
  FROM posts) JOIN vocab USING (term) GROUP BY ALL"""

INGEST_TWEETS_SQL = f"WITH {POSTS_CTE_SQL} SELECT * FROM posts"

POST_STREAM_SOURCE_SQL = "SELECT * FROM tweets"

STREAM_FILTER_CLEAN_SQL = f"""SELECT tweet_id, text, {_CLEAN_EXPR_SQL} AS clean_text FROM tweets
WHERE lang = 'en' AND regexp_matches(text, '(^| )[#@]')"""
