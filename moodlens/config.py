"""Session settings the jobs rely on: where durable intermediate state lives."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints.

    Streaming checkpoints, result tables written to cut lineage and saved
    models of the bundled jobs go below it, so they survive executor loss.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError(f"set {CHECKPOINT_DIR_KEY} to a folder shared by all executors")
    return root


def reliable_checkpoints(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared checkpoint root if it is not yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(checkpoint_root(spark), "moodlens", "rdd"))


def _hadoop_path(spark: SparkSession, path: str) -> tuple:
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at ``path``, in whatever file system it names."""
    store, place = _hadoop_path(spark, path)
    return bool(store.exists(place))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, in whatever file system it names."""
    store, place = _hadoop_path(spark, path)
    return bool(store.exists(place)) and bool(store.getFileStatus(place).isFile())


def file_versions(spark: SparkSession, path: str) -> tuple:
    """Name, size and time of each file of a table, which change when the table does."""
    store, place = _hadoop_path(spark, path)
    return tuple(sorted((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in store.listStatus(place)))


def move(spark: SparkSession, made: str, path: str) -> None:
    """Move what this run wrote at ``made`` to ``path``, where nothing may be yet."""
    store, place = _hadoop_path(spark, path)
    if not store.rename(_hadoop_path(spark, made)[1], place):
        raise OSError(f"could not move {made} to {path}")


def put_in_place(spark: SparkSession, made: str, path: str) -> None:
    """Let what this run wrote at ``made`` take the place of ``path``; what was there is kept beside it.

    A run that is stopped in between leaves the old or the new one, which
    ``settle`` brings to ``path``.
    """
    settle(spark, path)
    path = path.rstrip("/")
    if path_exists(spark, path):
        waiting = f"{path}_next"
        if path_exists(spark, waiting):  # left by a run that was stopped before the old one moved
            move(spark, waiting, f"{path}_unused_{uuid.uuid4().hex}")
        move(spark, made, waiting)
        move(spark, path, f"{path}_until_{uuid.uuid4().hex}")
        made = waiting
    move(spark, made, path)


def settle(spark: SparkSession, path: str) -> None:
    """Finish a replacement of ``path`` that was stopped after the old one had moved away."""
    path = path.rstrip("/")
    if not path_exists(spark, path) and path_exists(spark, f"{path}_next"):
        move(spark, f"{path}_next", path)


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "moodlens", job, uuid.uuid4().hex)
