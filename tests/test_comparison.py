"""Comparisons of the scorers: made-up scored posts with worked-out answers, and laws over whole tables."""

import os

from moodlens.plans import comparison, corpus, dual
from moodlens.sources.tables import Tables


def test_terms_of_opposite_sides(spark):
    # made-up scored posts
    rows = [("Good good film", 3.0, "NEGATIVE"), ("good plot", 1.0, "POSITIVE"), ("film", 2.0, "NEGATIVE"), ("", -1.0, "POSITIVE")]
    scored = spark.createDataFrame(rows, "clean_text string, weighted_class double, nb_sentiment string")
    got = {r["term"]: tuple(r)[1:] for r in comparison.contradicting_terms(scored).collect()}
    assert got == {"good": (2, 1, 1, 1.0), "film": (2, 1, 0, 0.5), "plot": (1, 0, 1, 1.0)}


def test_compared_classifiers_share_the_hold_out_rows(spark, sf0001):
    got = {r["classifier"]: r for r in comparison.classifier_comparison(spark, sf0001).collect()}
    expected = corpus.nb_accuracy(spark, sf0001).first()
    assert {r["n_test"] for r in got.values()} == {expected["n_test"]}
    assert abs(got["naive_bayes"]["accuracy"] - expected["accuracy"]) < 1e-12
    assert 0 < got["logistic"]["log_loss"] < 0.7


def test_retrained_model_labels_every_scored_post(spark, sf0001, tmp_path):
    rows = comparison.retrain_and_promote(spark, sf0001, str(tmp_path)).collect()
    assert sum(r["n_posts"] for r in rows) == dual.dual_sentiment(spark, sf0001).count()
    right = {r["model"]: r["n_correct"] for r in spark.read.parquet(str(tmp_path / "accuracy")).collect()}
    assert {r["promoted"] for r in rows} == {right["candidate"] >= right["current"]}


def test_a_single_corpus_file_has_nothing_to_compare(spark, sf0001, tmp_path):
    lines = Tables(spark, sf0001).corpus_lines()
    one = lines.filter(lines["source_file"] == lines.agg({"source_file": "max"}).first()[0])
    result = comparison.retrain(one, str(tmp_path / "model"))
    assert result.current is None and os.path.isdir(tmp_path / "model")


def test_adapted_model_trains_on_more_rows(spark, sf0001):
    got = {r["model"]: r for r in comparison.nb_adapt_to_posts(spark, sf0001).collect()}
    assert got["adapted"]["n_train"] > got["corpus"]["n_train"]
    assert got["adapted"]["n_graded"] == got["corpus"]["n_graded"] > 0
