"""Training jobs against plain MLlib pipelines fitted directly on the same rows."""

from pyspark.ml import Pipeline
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import CountVectorizer, IDF, RegexTokenizer, StopWordsRemover
from pyspark.sql import functions as F

from frames import spark_rows
from moodlens.functions import text as tx
from moodlens.operators.classifier import split_side
from moodlens.plans import corpus, grades
from moodlens.plans.training import corpus_model, labelled_with_side
from moodlens.sources.tables import Tables
from moodlens.streaming import jobs
from moodlens.streaming.jobs import StreamRun


def _stages():
    return [RegexTokenizer(inputCol="sentence", outputCol="words", pattern=r"\W+"),
            StopWordsRemover(inputCol="words", outputCol="filtered"),
            CountVectorizer(inputCol="filtered", outputCol="tf", vocabSize=1 << 18),
            IDF(inputCol="tf", outputCol="x")]


def _accuracy(pred):
    r = pred.agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("prediction") == F.col("label")).alias("ok")).first()
    return r["n"], r["ok"]


def test_no_leak_matches_pipeline_fitted_on_train_side(spark, sf0001):
    rows = labelled_with_side(Tables(spark, sf0001).corpus_lines())
    train, test = rows.filter("side = 'train'"), rows.filter("side = 'test'")
    fitted = Pipeline(stages=_stages() + [NaiveBayes(featuresCol="x", smoothing=1.0)]).fit(train)
    n, ok = _accuracy(fitted.transform(test))
    got = corpus.train_and_evaluate_no_leak(spark, sf0001).first()
    assert (got["n_train"], got["n_test"], got["n_correct"]) == (train.count(), n, ok)


def test_graded_fit_matches_direct_pipeline(spark, sf001):
    t = Tables(spark, sf001)
    g = t.grades().filter(F.col("grade") != "irrelevant").dropDuplicates(["tweet_id"])
    label = (F.when(F.col("grade") == "negative", 0.0).when(F.col("grade") == "positive", 1.0).otherwise(2.0))
    rows = (t.posts().join(g, "tweet_id")
            .select(tx.text_or_empty("text").alias("sentence"), label.alias("label"),
                    split_side("tweet_id").alias("side")))
    features = Pipeline(stages=_stages()).fit(rows)
    nb = NaiveBayes(featuresCol="x", smoothing=1.0).fit(features.transform(rows.filter("side = 'train'")))
    n, ok = _accuracy(nb.transform(features.transform(rows.filter("side = 'test'"))))
    got = grades.graded_nb_fit(spark, sf001).first()
    assert (got["n_test"], got["n_correct"]) == (n, ok)


def test_stream_classification_equals_batch(spark, sf0001):
    run = StreamRun.fresh(spark, "test_stream_nb")
    got, cols = spark_rows(jobs.stream_nb_predict(spark, sf0001, run=run))
    model = corpus_model(spark, sf0001).model
    batch = jobs.classify_stream(Tables(spark, sf0001).tweets(), model)
    assert got == spark_rows(batch.select(*cols))[0]
