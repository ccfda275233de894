"""Cross-validated smoothing search against explicit per-fold MLlib fits."""


import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.sql import functions as F

from moodlens.operators.classifier import fold_of
from moodlens.plans import corpus
from moodlens.plans.training import corpus_model
from moodlens.sources import corpus as corpus_src
from moodlens.sources.tables import Tables


def test_smoothing_search_matches_explicit_folds(spark, sf0001):
    got = {r["smoothing"]: r for r in corpus.nb_smoothing_search(spark, sf0001).collect()}
    model = corpus_model(spark, sf0001).model
    features = PipelineModel([s for s in model.pipeline.stages[:-1]])
    rows = corpus_src.training_rows(Tables(spark, sf0001).corpus_lines()).withColumn("fold", fold_of("line_id"))
    data = features.transform(rows).cache()
    for s in (0.1, 1.0, 5.0):
        accs = []
        for f in range(5):
            held = data.filter(F.col("fold") == f)
            if held.count() == 0:
                continue
            nb = NaiveBayes(featuresCol="idfFeatures", labelCol="label", smoothing=s).fit(data.filter(F.col("fold") != f))
            pred = nb.transform(held)
            accs.append(pred.filter(F.col("prediction") == F.col("label")).count() / held.count())
        assert got[s]["mean_accuracy"] == pytest.approx(sum(accs) / len(accs), abs=1e-9)
    best = [s for s, r in got.items() if r["best"]]
    top = max(r["mean_accuracy"] for r in got.values())
    assert best == [min(s for s, r in got.items() if r["mean_accuracy"] == top)]
