"""Checks of both scorers against human grades of posts, and a three-class
classifier trained on those grades.

Grades are joined to the posts on ``tweet_id``.  The posts come out of the
deduplication already hash-partitioned by ``tweet_id``, so only the much
smaller grades side is shuffled for the join.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from moodlens.config import run_folder
from moodlens.functions import text as tx
from moodlens.operators.classifier import accuracy_summary, fit_classifier, fit_features, split_side
from moodlens.plans.training import corpus_model, lexicon_scorer
from moodlens.sources.tables import Tables
from moodlens.sources.tweets import POSTS_CTE_SQL
from moodlens.plans import corpus as corpus_sql

GRADE_CLASSES = {"negative": 0.0, "positive": 1.0, "neutral": 2.0}


def graded_posts(tables: Tables, grades_kept: tuple[str, ...]) -> DataFrame:
    """Posts with their (deduplicated) grade, for the listed grades only."""
    grades = (tables.grades().filter(F.col("grade").isin(*grades_kept))
              .dropDuplicates(["tweet_id"]).select("tweet_id", "topic", "grade"))
    return tables.posts(only=grades.select("tweet_id")).join(grades, "tweet_id")


def nb_grades_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic: positive/negative grades and how often the classifier agrees."""
    tables = Tables(spark, data_dir)
    model = corpus_model(spark, data_dir).model
    graded = graded_posts(tables, ("positive", "negative")).withColumn("clean_text", tx.clean_text("text"))
    scored = model.predict(graded, "clean_text")
    ok = ((F.col("grade") == "positive") & (F.col("nb_sentiment") == "POSITIVE")) | \
         ((F.col("grade") == "negative") & (F.col("nb_sentiment") == "NEGATIVE"))
    return (scored.groupBy("topic")
            .agg(F.count(F.lit(1)).alias("n_graded"), F.count_if(ok).alias("n_correct"))
            .withColumn("accuracy", F.col("n_correct") / F.col("n_graded")))


def lexicon_grades_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posts per (human grade, lexicon label) pair."""
    tables = Tables(spark, data_dir)
    graded = graded_posts(tables, ("positive", "negative", "neutral")).withColumn("clean_text", tx.clean_text("text"))
    scored = lexicon_scorer(spark, data_dir).detect(graded, "tweet_id", "clean_text")
    return scored.groupBy("grade", "nlp_sentiment").agg(F.count(F.lit(1)).alias("n_posts"))


def graded_nb_fit(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Train and evaluate a negative/positive/neutral classifier on graded posts.

    Same features, split and classifier as the corpus job, with tweet_id as
    the split key and three classes; the model is saved as one unit.
    """
    tables = Tables(spark, data_dir)
    label = F.create_map(*[x for k, v in GRADE_CLASSES.items() for x in (F.lit(k), F.lit(v))])[F.col("grade")]
    rows = (graded_posts(tables, tuple(GRADE_CLASSES))
            .select("tweet_id", tx.text_or_empty("text").alias("sentence"), label.alias("label"),
                    split_side("tweet_id").alias("side"))
            .persist(StorageLevel.MEMORY_AND_DISK))
    try:
        features = fit_features(rows, "sentence")
        model = fit_classifier(features, rows.filter(F.col("side") == "train"), len(GRADE_CLASSES), "sentence")
        path = model_path or os.path.join(run_folder(spark, "graded_nb_fit"), "model")
        model.save(path)
        acc = accuracy_summary(model.predict(rows.filter(F.col("side") == "test"), "sentence")).first()
        n_train = rows.filter(F.col("side") == "train").count()
    finally:
        rows.unpersist()
    return spark.createDataFrame([(n_train, acc["n_test"], acc["n_correct"], acc["accuracy"])],
                                 "n_train bigint, n_test bigint, n_correct bigint, accuracy double")


# -- DuckDB SQL stating the expected result, for tests ------------------------

_GRADED_SQL = f"""WITH {POSTS_CTE_SQL},
g AS (SELECT DISTINCT tweet_id, topic, grade FROM tweet_grades)
SELECT p.tweet_id, p.text, g.topic, g.grade FROM posts p JOIN g USING (tweet_id)"""

_CLEAN_SQL = r"""array_to_string(list_filter(regexp_extract_all(coalesce(text, ''), '[\p{L}\p{Nd}\p{M}_]+'),
                             lambda w: regexp_full_match(w, '[A-Za-z][A-Za-z0-9]+')), ' ')"""

NB_GRADES_EVALUATION_SQL = f"""WITH {corpus_sql.ROWS_CTE_SQL},
graded AS (SELECT tweet_id AS id, {_CLEAN_SQL} AS text, topic, grade FROM ({_GRADED_SQL})
           WHERE grade IN ('positive', 'negative'))
SELECT topic, count(*) AS n_graded,
       count(*) FILTER (WHERE (grade = 'positive') = (s.score_1 > s.score_0)) AS n_correct,
       count(*) FILTER (WHERE (grade = 'positive') = (s.score_1 > s.score_0)) / count(*) AS accuracy
FROM graded JOIN {corpus_sql.nb_scores_sql('graded')} s USING (id) GROUP BY topic"""

LEXICON_GRADES_EVALUATION_SQL = f"""WITH graded AS (
  SELECT tweet_id AS id, {_CLEAN_SQL} AS text, grade FROM ({_GRADED_SQL})
  WHERE grade IN ('positive', 'negative', 'neutral')),
cls AS (
  SELECT g.id, CAST(least(4, greatest(0, 2 + coalesce(sum(l.polarity), 0))) AS INTEGER) AS cls
  FROM graded g LEFT JOIN (SELECT id, unnest(regexp_extract_all(lower(text), '[a-z0-9_]+')) AS term FROM graded) t
    ON t.id = g.id LEFT JOIN lexicon l ON l.term = t.term GROUP BY g.id)
SELECT grade, CASE WHEN text = '' THEN 'NOT_UNDERSTOOD'
                   ELSE ['NOT_UNDERSTOOD', 'NEGATIVE', 'NEUTRAL', 'POSITIVE', 'VERY_POSITIVE'][cls + 1] END
       AS nlp_sentiment, count(*) AS n_posts
FROM graded JOIN cls USING (id) GROUP BY ALL"""
