"""A model kept current file by file against one fitted on all files at once."""

import pytest
from pyspark.sql import functions as F

from moodlens.operators.classifier import SentimentModel
from moodlens.plans.arriving import take_in_files
from moodlens.plans.training import labelled_with_side, train_and_evaluate
from moodlens.sources.tables import Tables


def parameters(spark, model):
    table = model.parameter_table(spark).join(model.term_table(spark).select("term", "n_docs"), "term")
    return {(r["label"], r["term"]): (r["idf"], r["prior"], r["theta"], r["n_docs"]) for r in table.collect()}


def test_files_taken_in_one_by_one_give_the_model_of_all(spark, sf0001, tmp_path):
    lines, root = Tables(spark, sf0001).corpus_lines(), str(tmp_path / "kept")
    names = sorted(r[0] for r in lines.select("source_file").distinct().collect())
    first = take_in_files(lines.where(F.col("source_file") == names[0]), root).collect()
    assert [(r["source_file"], r["n_correct"], r["accuracy"]) for r in first] == [(names[0], None, None)]
    got = {r["source_file"]: r for r in take_in_files(lines, root).collect()}  # the first file is offered again
    assert sorted(got) == names and got[names[0]] == first[0]
    for i, name in enumerate(names[1:], 1):
        before = train_and_evaluate(lines.where(F.col("source_file").isin(names[:i]))).model
        rows = labelled_with_side(lines.where(F.col("source_file") == name))
        right = before.predict(rows, "sentence").where("label = nb_label").count()
        assert (got[name]["n_rows"], got[name]["n_correct"]) == (rows.count(), right)
    whole = train_and_evaluate(lines).model
    assert got[names[-1]]["n_terms"] == len(whole.vocabulary)
    kept = SentimentModel.load(f"{root}/model")
    assert kept.num_docs == whole.num_docs
    expected, found = parameters(spark, whole), parameters(spark, kept)
    assert expected.keys() == found.keys()
    assert all(found[k] == pytest.approx(v, abs=1e-9) for k, v in expected.items())
    assert sorted(take_in_files(lines, root).collect()) == sorted(got.values())


def test_no_model_until_both_labels_are_there(spark, tmp_path):
    # made-up lines; ids of 'train' rows do not matter, since each label comes on many of them
    rows = [(i, name, f"{label}\t{text}") for name, label, text, ids in (
        ("a", 1, "lovely plot", range(20)), ("b", 0, "dull plot", range(20, 40)), ("c", 1, "lovely", range(40, 45))) for i in ids]
    rows.append((99, "d", "no label here"))
    lines = spark.createDataFrame(rows, "line_id bigint, source_file string, line string")
    got = sorted(tuple(r) for r in take_in_files(lines, str(tmp_path / "kept")).collect())
    assert got == [("a", 20, 2, None, None), ("b", 20, 3, None, None), ("c", 5, 3, 5, 1.0), ("d", 0, 3, 0, None)]
    assert take_in_files(lines.limit(0), str(tmp_path / "none")).count() == 0
