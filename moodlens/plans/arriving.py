"""Keeping the saved classifier current as corpus files arrive."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from moodlens.config import path_exists, run_folder
from moodlens.operators.classifier import DEFAULT_VOCAB_SIZE
from moodlens.operators.counted import COUNTS, added, counted_terms, fitted
from moodlens.plans.training import labelled_with_side
from moodlens.sources.tables import Tables

TAKEN_SCHEMA = ("step int, source_file string, n_rows bigint, n_terms bigint, n_correct bigint, "
                "all_rows bigint, train_0 bigint, train_1 bigint, terms string")


def take_in_files(lines: DataFrame, root: str) -> DataFrame:
    """Bring the model at ``model`` below ``root`` up to date with the files of ``lines`` that it has not seen.

    Returns a row per file taken in so far: ``source_file, n_rows, n_terms,
    n_correct, accuracy``, where ``n_correct`` tells how many of the file's
    rows the model from before it labels right.

    New files are taken in one by one by name, each read once. ``taken`` lists the
    files with the place of the term counts up to each; earlier files are not
    read again. A file counts as taken in once its row is there, after its counts and the model, so a
    run that is stopped simply takes it in again. Two runs must not share a ``root`` at the same time.
    """
    spark, taken = lines.sparkSession, os.path.join(root, "taken")
    if not path_exists(spark, os.path.join(taken, "_SUCCESS")):
        spark.createDataFrame([], TAKEN_SCHEMA).write.mode("append").parquet(taken)
    known = spark.read.schema(TAKEN_SCHEMA).parquet(taken)
    new = sorted(r[0] for r in lines.select("source_file").distinct().join(known, "source_file", "left_anti").collect())
    last = known.orderBy(F.desc("step")).first() if new else None
    step, all_rows, train = (last["step"], last["all_rows"], (last["train_0"], last["train_1"])) if last else (0, 0, (0, 0))
    terms = spark.read.parquet(last["terms"]) if last else spark.createDataFrame([], "term string, " + ", ".join(f"{c} bigint" for c in COUNTS))
    model = fitted(terms, all_rows, train) if last else None
    for name in new:
        step += 1
        rows = labelled_with_side(lines.where(F.col("source_file") == name)).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            path = os.path.join(root, "terms", f"{step}_{uuid.uuid4().hex}")
            added(terms, counted_terms(rows)).write.parquet(path)
            label = F.col("label")
            judged = rows if model is None else model.predict(rows, "sentence")
            right = F.lit(None).cast("bigint") if model is None else F.count_if(label == F.col("nb_label"))
            here = judged.agg(F.count("*").alias("n_rows"), right.alias("n_correct"),
                              *[F.count_if((F.col("side") == "train") & (label == c)).alias(f"train_{c}") for c in (0, 1)]).first()
        finally:
            rows.unpersist()
        terms = spark.read.parquet(path)
        all_rows, train = all_rows + here["n_rows"], (train[0] + here["train_0"], train[1] + here["train_1"])
        model = fitted(terms, all_rows, train)
        if model is not None:
            model.save(os.path.join(root, "model"))
        row = (step, name, here["n_rows"], min(terms.count(), DEFAULT_VOCAB_SIZE), here["n_correct"], all_rows, *train, path)
        spark.createDataFrame([row], TAKEN_SCHEMA).coalesce(1).write.mode("append").parquet(taken)
    return (spark.read.schema(TAKEN_SCHEMA).parquet(taken)
            .select("source_file", "n_rows", "n_terms", "n_correct", F.try_divide(F.col("n_correct").cast("double"), F.col("n_rows")).alias("accuracy")))


def train_by_file(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Take in the corpus files one after the other, and show how well the model already knew each.

    The state and the model are kept below ``root``, so that a later call reads only new files.
    """
    return take_in_files(Tables(spark, data_dir).corpus_lines(), root or run_folder(spark, "train_by_file"))
