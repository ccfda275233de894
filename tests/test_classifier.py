"""The classifier on a tiny corpus with values worked out by hand."""

import math

import pytest
from pyspark.ml.feature import StopWordsRemover

from moodlens.operators.classifier import ENGLISH_STOP_WORDS, SentimentModel, train_model

ROWS = [(1, 1.0, "I love this movie"), (2, 1.0, "love love awesome"), (3, 1.0, "awesome movie"),
        (4, 0.0, "I hate this movie"), (5, 0.0, "awful, not awesome")]


@pytest.fixture(scope="module")
def model(spark):
    rows = spark.createDataFrame(ROWS, "line_id long, label double, sentence string")
    return train_model(rows, rows)


def test_stop_words_equal_spark_default(spark):
    assert list(StopWordsRemover.loadDefaultStopWords("english")) == ENGLISH_STOP_WORDS


def test_parameters(spark, model):
    params = {(r["label"], r["term"]): r for r in model.parameter_table(spark).collect()}
    assert sorted({t for _, t in params}) == ["awesome", "awful", "hate", "love", "movie"]
    assert math.isclose(params[(0.0, "love")]["prior"], math.log(3 / 7), abs_tol=1e-6)
    assert math.isclose(params[(1.0, "love")]["prior"], math.log(4 / 7), abs_tol=1e-6)
    assert math.isclose(params[(0.0, "awesome")]["idf"], 0.405465, abs_tol=1e-6)
    assert math.isclose(params[(0.0, "love")]["theta"], -2.080460, abs_tol=1e-6)
    assert math.isclose(params[(1.0, "love")]["theta"], -1.038724, abs_tol=1e-6)


def test_predictions(spark, model):
    texts = [(1, "love"), (2, "not love"), (3, "hate"), (4, "awful movie"), (5, "zzz"), (6, ""), (7, None)]
    df = spark.createDataFrame(texts, "id long, text string")
    got = {r["id"]: r for r in model.predict(df, "text").collect()}
    assert round(got[1]["score_0"], 6) == -2.289363 and round(got[1]["score_1"], 6) == -1.279605
    assert got[2]["nb_label"] == 1.0 and got[3]["nb_label"] == 0.0 and got[4]["nb_label"] == 0.0
    assert all(got[i]["nb_label"] == 1.0 and round(got[i]["score_0"], 6) == -0.847298 for i in (5, 6, 7))
    assert got[3]["nb_sentiment"] == "NEGATIVE"


def test_save_load_round_trip(spark, model, tmp_path):
    path = str(tmp_path / "model")
    model.save(path)
    model.save(path)  # replaces the earlier model
    again = SentimentModel.load(path)
    df = spark.createDataFrame([(1, "love movie"), (2, "hate")], "id long, text string")
    assert model.predict(df, "text").collect() == again.predict(df, "text").collect()


def test_missing_model_raises(spark, tmp_path):
    with pytest.raises(Exception):
        SentimentModel.load(str(tmp_path / "absent"))


def test_one_class_fails(spark):
    rows = spark.createDataFrame([(1, 1.0, "good"), (2, 1.0, "fine")], "line_id long, label double, sentence string")
    with pytest.raises(ValueError):
        train_model(rows, rows)


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_fit_does_not_depend_on_partitions_and_equals_mllib(spark, data):
    import os

    import numpy as np
    from pyspark.ml.classification import NaiveBayes

    from moodlens.operators.classifier import fit_classifier, fit_features
    from moodlens.plans.training import labelled_with_side
    from moodlens.sources.tables import Tables

    rows = labelled_with_side(Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], data)).corpus_lines())
    features = fit_features(rows, "sentence")
    train = rows.filter("side = 'train'")
    direct = NaiveBayes(featuresCol="idfFeatures").fit(features.transform(train))
    for partitions in (1, 200):
        fitted = fit_classifier(features, train.repartition(partitions), 2, "sentence")
        assert np.array_equal(direct.pi.toArray(), fitted.classifier.pi.toArray())
        assert np.allclose(direct.theta.toArray(), fitted.classifier.theta.toArray(), rtol=0, atol=1e-12)
