"""Laws that hold for any input: split independence, roll-up bounds."""

from pyspark.sql import functions as F

from moodlens.operators.classifier import split_side
from moodlens.plans.training import lexicon_scorer
from moodlens.sources import corpus
from moodlens.sources.tables import Tables


def test_split_is_complete_and_ignores_partitioning(spark, sf001):
    rows = corpus.training_rows(Tables(spark, sf001).corpus_lines())
    one = {r["line_id"]: r["side"] for r in rows.repartition(1).select("line_id", split_side().alias("side")).collect()}
    many = {r["line_id"]: r["side"] for r in rows.repartition(7, "sentence")
            .select("line_id", split_side().alias("side")).collect()}
    assert one == many and set(one.values()) <= {"train", "test"}
    assert len(one) == rows.count()
    share = sum(v == "train" for v in one.values()) / len(one)
    assert 0.75 < share < 0.85


def test_weighted_class_within_sentence_classes(spark, sf001):
    scorer = lexicon_scorer(spark, sf001)
    posts = Tables(spark, sf001).posts()
    bounds = (scorer.sentence_classes(posts, "tweet_id", "text").groupBy("tweet_id")
              .agg(F.min("sentence_class").alias("lo"), F.max("sentence_class").alias("hi")))
    rolled = scorer.detect(posts, "tweet_id", "text").join(bounds, "tweet_id", "left")
    bad = rolled.filter(
        (F.col("n_sentences") > 0)
        & ((F.col("weighted_class") < F.col("lo") - 1e-9) | (F.col("weighted_class") > F.col("hi") + 1e-9)
           | (F.col("avg_class") < F.col("lo") - 1e-9) | (F.col("avg_class") > F.col("hi") + 1e-9)))
    assert bad.count() == 0
    assert rolled.filter((F.col("n_sentences") == 0) & F.col("lo").isNotNull()).count() == 0
